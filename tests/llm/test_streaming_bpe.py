"""The streaming encoder against the library whose files it reads."""

import os
import random

import pytest

from ledgerflow.llm import streaming_bpe

PARTS = ["a", "b", "e", "s", "t", "é", "́", "Σ", " ", "\n", "1", "'s", "!", "<|endoftext|>", "日", "\x1c", " ", "🙂", "\0", "İ"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    odd = ["", "  \n ", "a" * 5001, "ha" * 3000, "!" * 999, "🙂" * 700, "word " * 5000]
    mixed = ["".join(rng.choice(PARTS) for _ in range(rng.randrange(30))) for _ in range(2000)]
    return odd + mixed + ["".join(rng.choice("aehst") for _ in range(rng.randrange(4000))) for _ in range(100)]


def test_ids_and_decoded_text_equal_the_library(path, texts):
    tokenizers = pytest.importorskip("tokenizers")
    library, encoder = tokenizers.Tokenizer.from_file(path), streaming_bpe.encoder(path)
    for text, expected in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
        ids = encoder.encode(text).tolist()
        assert ids == expected.ids
        decoder = encoder.decoder(written=True)
        assert "".join(decoder.feed(ids[k : k + 3]) for k in range(0, len(ids), 3)) + decoder.finish() == library.decode(ids, skip_special_tokens=False)


def test_decoder_holds_back_unfinished_characters(path):
    encoder = streaming_bpe.encoder(path)
    ids, decoder = encoder.encode("Ein Bär 🙂 日本"), encoder.decoder()
    portions = [decoder.feed([i]) for i in ids]
    assert "".join(portions) + decoder.finish() == "ein bär 🙂 日本 "
    assert not any("�" in portion for portion in portions)
    decoder.feed(encoder.encode("é")[:1])
    cut = encoder.decoder()
    assert cut.feed([encoder.ids["Ã"]]) == "" and cut.finish() == "�"


def test_tokens_leave_the_stream_before_the_word_ends(path):
    merger = streaming_bpe.encoder(path).merger
    read = 0

    def symbols():
        nonlocal read
        for read in range(100_000):
            yield "a"

    stream = merger.stream(symbols())
    for _ in range(100):
        next(stream)
    assert read <= 2 * (merger.lookahead + merger.longest) + 100 * merger.longest


def test_lookahead_of_a_chain_of_rules():
    # "bc" keeps "a" from "b", which lets "a" join what stands before it.
    merges = [("b", "c"), ("a", "b"), ("x", "a")]
    length = {t: len(t) for t in ["a", "b", "c", "x", "bc", "ab", "xa"]}
    assert streaming_bpe.sufficient_lookahead(merges, length) == 3
    with pytest.raises(ValueError):
        streaming_bpe.sufficient_lookahead([("ab", "c"), ("a", "b")], length)


def test_every_row_is_encoded(spark, path):
    rows = [(1, None, 5), (2, "", 5), (3, "One two", 5), (3, "One two", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    found = sorted(streaming_bpe.encoding_digests(docs, path).collect())
    assert [r["n_tokens"] for r in found] == [0, 0, 2, 2] and found[2] == found[3]
    assert streaming_bpe.encoding_digests(docs.limit(0), path).count() == 0
    assert sorted(streaming_bpe.encode_documents(docs, path).collect())[0]["ids"] == []
