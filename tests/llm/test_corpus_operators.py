"""The corpus operators on small made-up rows, compared with plain computations."""

import dataclasses
import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import (
    embedding_dedup,
    exact_dedup,
    html_text,
    minhash_dedup,
    packing,
    pieces,
    pu_learning,
    quality,
    sharding,
    toxicity,
    url_filter,
)

ODD = [None, "", "  \n ", "one", "a b c d e", "A b\tc D e", "a b c d e", "é▁ x  y", "long " * 30_000]


def documents(spark, texts):
    """Documents with an extra column whose name operators use themselves."""
    rows = [(i, t, "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string")


def near_copies():
    """Texts of made-up words: each copy changes a few words of its original."""
    rng = random.Random(5)
    texts = []
    for k in range(12):
        words = [f"w{rng.randrange(10**6)}" for _ in range(60 + 40 * k)]
        for changes in (0, 0, 1, 2, 4, 8):
            own = list(words)
            for _ in range(changes):
                own[rng.randrange(len(own))] = f"x{rng.randrange(10**6)}"
            texts.append(" ".join(own))
    return texts


def lowest_reachable(n, links):
    label = list(range(n))
    for _ in range(n):
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_near_duplicates_equal_all_pairs(spark):
    texts = [*ODD, *near_copies()]
    sets = []
    for text in texts:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set())
    links = [
        (i, j) for i in range(len(texts)) for j in range(i)
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])
    ]
    found = sorted(minhash_dedup.near_duplicates(documents(spark, texts)).collect())
    assert [r["component_id"] for r in found] == lowest_reachable(len(texts), links)
    assert [r["n_shingles"] for r in found] == [len(s) for s in sets]
    assert minhash_dedup.near_duplicates(documents(spark, [])).count() == 0


def test_exact_duplicates(spark):
    docs = documents(spark, ODD)
    docs = docs.unionByName(docs.where("doc_id = 6"))  # a row that occurs twice
    found = sorted(exact_dedup.exact_duplicates(docs).collect())
    keep = {t or "": i for i, t in enumerate(ODD)}
    for row in found:
        text = ODD[row["doc_id"]] or ""
        assert row["keep_id"] == keep[text]
        assert row["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert sum(r["kept"] for r in found) == len(keep)
    unique = exact_dedup.unique_documents(docs)
    assert unique.columns == docs.columns
    assert sorted(r["doc_id"] for r in unique.collect()) == sorted(keep.values())


def near_vectors_by_all_pairs(vectors, labels):
    """Number of links and smallest reachable vector of each, from the full table of cosines."""
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (units @ units.T >= 0.98) & (labels[:, None] == labels) & ~np.eye(len(units), dtype=bool)
    return list(zip(near.sum(1).tolist(), lowest_reachable(len(units), np.argwhere(near).tolist())))


@pytest.mark.parametrize("knot", [0, 300])
def test_near_vectors_equal_all_pairs_in_tiles_and_tables(spark, monkeypatch, knot):
    """Cells of 40 vectors make the label of 1,000 use tables; a knot of near copies keeps it whole."""
    rng = np.random.default_rng(3)
    vectors = np.repeat(rng.standard_normal((250, 32)), 4, axis=0) + rng.standard_normal((1000, 32)) * 0.12
    vectors[:knot] = vectors[0] + rng.standard_normal((knot, 32)) * 0.08
    vectors = np.concatenate([vectors, vectors[500:520], vectors[500:520], vectors[:40]])  # Equal ones, and a small label.
    labels = np.array([1] * 1040 + [2] * 40)
    rows = [(i, v.tolist(), int(k), "own") for i, (v, k) in enumerate(zip(vectors, labels))]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [float("inf")] * 32, [None] * 32, [1.0]]
    rows += [(2000 + i, v, 1, "own") for i, v in enumerate(odd)]
    rows += [(3000, vectors[0].tolist(), None, None), (None, vectors[0].tolist(), 1, None), rows[7]]
    monkeypatch.setattr(embedding_dedup, "CELL", 40)
    schema = "vec_id long, embedding array<double>, label int, component string"
    found = embedding_dedup.near_vectors(spark.createDataFrame(rows, schema)).collect()
    assert len(found) == len(rows)
    by_id = {r["vec_id"]: r for r in found}
    expected = near_vectors_by_all_pairs(vectors, labels)
    assert [(by_id[i]["n_links"], by_id[i]["component_id"]) for i in range(len(vectors))] == expected
    assert all(by_id[i]["n_links"] == 0 and by_id[i]["component_id"] == i and by_id[i]["kept"] for i in [*range(2000, 2007), 3000])
    assert embedding_dedup.near_vectors(spark.createDataFrame([], schema)).count() == 0


def test_packing_covers_every_token_once(spark):
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ["TOKENIZER_DIR"]
    plain = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = [*ODD, "a<|endoftext|>b", "x  <|endoftext|>  <|endoftext|>\n\n y <|endoftext|", "<|endoftext|>"]
    packed = packing.pack(documents(spark, texts), os.path.join(folder, "byte_bpe_50k.tiktoken"), longest=64)
    rows = sorted(packed.collect(), key=lambda r: (r["doc_id"], r["start"]))
    for i, text in enumerate(texts):
        own = [r for r in rows if r["doc_id"] == i]
        assert [t for r in own for t in r["ids"]] == [*plain.encode(text or "", add_special_tokens=False).ids, packing.END]
        assert all(zlib.crc32(np.array(r["ids"], "<u4").tobytes()) == r["ids_crc32"] for r in own)
        assert all(r["length"] & (r["length"] - 1) == 0 and r["length"] <= 64 for r in own)
    assert len({r["sequence_id"] for r in rows}) == len(rows)


def test_pieces_equal_the_library(spark):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rng = random.Random(1)
    texts = ["".join(rng.choice("abeéth  ▁\n.日st🙂\0") for _ in range(rng.randrange(20))) for _ in range(500)] + ODD[1:]
    encoder = pieces.encoder(path)
    for text in texts:
        assert encoder.encode(text) == library.encode(text)
        assert encoder.decode(encoder.encode_text(text)) == library.decode(library.encode(text))
    found = sorted(pieces.encoding_digests(documents(spark, ODD), path).collect())
    assert [r["n_tokens"] for r in found] == [len(library.encode(t or "")) for t in ODD]


def test_shards_are_even_and_moves_are_few(spark, tmp_path):
    docs = documents(spark, [*ODD[:-1], *(["word " * 20] * 3000)])
    rows = sharding.shard(docs, 5, f"{tmp_path}/map", slots=500).collect()
    sizes = [sum(r["size"] for r in rows if r["shard"] == k) for k in range(5)]
    assert max(sizes) < 1.02 * min(sizes) and len(rows) == docs.count()
    for k in range(5):
        places = sorted(r["slot"] for r in rows if r["shard"] == k)
        assert places == list(range(len(places)))
    before = sharding.load_map(spark, f"{tmp_path}/map", 1)
    after = sharding.assign_slots([100] * 500, 6, before)
    assert sum(a != b for a, b in zip(before, after)) <= 500 // 6 + 10


def test_main_text_leaves_out_what_surrounds_the_article():
    # A made-up page.
    page = """<html><head><title>T</title><script>var t="</p>";</script></head><body><header>Site</header>
    <nav><ul><li><a href=/>Home</a></ul></nav><div class="cookie-notice"><div>We use cookies</div> ok</div>
    <article><h1>Cats &amp; dogs</h1><p>First   <b>long</b><br>line """ + "word " * 30 + """<div class=ad>Buy</div>
    <p>End.</article><section id="comments"><p>Nice post """ + "really " * 30 + """</section><footer>&copy;</footer>"""
    assert html_text.main_text(page) == "Cats & dogs\nFirst long line " + "word " * 29 + "word\nEnd."
    assert [html_text.main_text(p) for p in (None, "", "<p", "<nav>x")] == [""] * 2 + [html_text.main_text("<p"), ""]


@pytest.mark.parametrize("block", ["p", "div"])
def test_parts_inside_the_text_do_not_split_it(block):
    # Made-up pages.
    long = "word " * 29 + "word"
    page = f"""<html><head><title>T</title></head><body><div>My site</div><nav>Menu</nav><div><h1>Cats</h1><div class=share>Share</div>
    <{block}>{long}</{block}><div class="ad"><div>Buy</div></div><{block}>End.</{block}></div><div class=ad>Buy</div><div>Imprint</div></body></html>"""
    assert html_text.main_text(page) == f"Cats\n{long}\nEnd."
    assert html_text.main_text(f"<main><h1>Cats</h1><article><p>{long}</article></main><p>Imprint") == f"Cats\n{long}"


def test_url_rules_and_model(spark):
    urls = ["http://WWW.Example.com/en/1?q", "http://a.example.com/en/", "https://x.net/fr/", "http://casino-win.example.org/a", "http://thornbury.example.org/a", "no url", None]
    rows = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    found = sorted(url_filter.judge(rows, url_filter.labelled_urls(spark)).collect())
    assert [(r["host"], r["path"], r["rule"], r["verdict"]) for r in found[:5]] == [
        ("www.example.com", "/en/1", "www.example.com/en/", "allow"), ("a.example.com", "/en/", "example.com/en/", "block"),
        ("x.net", "/fr/", "net/fr/", "block"), ("casino-win.example.org", "/a", None, "block"), ("thornbury.example.org", "/a", None, "allow"),
    ]
    assert [(r["host"], r["path"]) for r in found[5:]] == [("", "")] * 2


def test_a_path_alone_gives_a_url_away(spark):
    paths = ["/casino/poker", "/en/7817", "/science/physics"]
    rows = spark.createDataFrame([(i, f"http://thornbury.example.org{p}") for i, p in enumerate(paths)], "page_id long, url string")
    found = sorted(url_filter.judge(rows, url_filter.labelled_urls(spark)).collect())
    assert [(r["rule"], r["verdict"]) for r in found] == [(None, "block"), (None, "allow"), (None, "allow")]


@pytest.mark.parametrize("operator, target, found, right", [(toxicity, "toxic", 0.75, 0.9), (quality, "quality", 0.97, 0.97)])
def test_held_out_documents_are_found(spark, data_dir, operator, target, found, right):
    folder = f"{data_dir}/sf0.1"
    scored = operator.score_documents(spark, folder).where("held_out")
    judged = np.array(scored.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").select("predicted", target).collect())
    both = (judged == 1).all(1).sum()
    assert both >= found * (judged[:, 1] == 1).sum() and both >= right * (judged[:, 0] == 1).sum()


def test_the_fit_minimises_the_risk_on_all_unlabelled_texts(spark):
    rng = np.random.default_rng(6)
    docs = spark.createDataFrame([(i, " ".join(rng.choice(list("abcdefgh"), 4))) for i in range(3000)], "doc_id long, text string")
    encode = lambda text: np.array(sorted({ord(c) - 97 for c in text[::2]}))
    labels = docs.select("doc_id", (F.col("text").contains("a") & (F.xxhash64("doc_id") % 3 != 0)).cast("int").alias("toxic"))
    encoded = pu_learning.encode_unlabelled(docs, encode, "test")
    full = pu_learning.collect(pu_learning.gather(encoded, labels, "toxic"))
    few = dataclasses.replace(full, unlabelled=np.arange(len(full.label)) < 200)
    own = encoded.where(F.col("doc_id") <= encoded.orderBy("doc_id").take(200)[-1]["doc_id"])
    best, near, far = (np.append(*pu_learning.fit(sample, texts, 8)) for sample, texts in ((full, encoded), (few, encoded), (few, own)))
    assert np.abs(near - best).max() < 0.3 * np.abs(far - best).max()
    # With all texts in the sample nothing is left to correct.
    assert np.allclose(pu_learning.compare(full, encoded, best).slope, 0)


def test_common_words_are_counted_in_all_documents(spark):
    ids = spark.range(300).where(~pu_learning.held_out(F.col("id"))).orderBy(F.xxhash64("id"), "id")
    ids = [r["id"] for r in ids.collect()]
    # Made-up texts: the ten documents that a fit reads lack the word that all others hold.
    docs = spark.createDataFrame([(i, "common" if k >= 10 else "plain") for k, i in enumerate(ids)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(k >= 5)) for k, i in enumerate(ids[:5] + ids[10:15])], "doc_id long, toxic int")
    score = toxicity.train(docs, labels, most=10)
    texts = documents(spark, ["common", "plain"])
    assert len({r["score"] for r in texts.select(score(F.col("text")).alias("score")).collect()}) == 1


def test_classifiers_without_labels_or_documents(spark):
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    for docs in (documents(spark, ODD), documents(spark, [])):
        assert toxicity.clean_documents(docs, labels, most=0.6).count() == docs.count()
        assert quality.good_documents(docs, labels).count() == docs.count()
    assert pu_learning.SAMPLE > 0


def test_article_text_beside_common_markup_stays():
    # Made-up pages.
    long = "word " * 29 + "word"
    page = f"""<body><nav id=menu>Menu</nav><article><p>See <a href="/page?id=share" data-id="ad">the page</a> now.</p>
    <section id="social-history"><p>History.</p></section><svg class="x" /><p>{long}</p><div class="shareButtons">Share</div></article>
    <div class="related-posts">More</div><article><p>Short.</p></article><div id=site-footer>Imprint</div></body>"""
    assert html_text.main_text(page) == f"See the page now.\nHistory.\n{long}\nShort."


def test_every_page_equals_its_article_element(spark, data_dir):
    from html.parser import HTMLParser

    class Article(HTMLParser):
        """All text inside article elements."""

        def __init__(self, page):
            super().__init__()
            self.depth, self.found = 0, []
            self.feed(page)
            self.close()

        def handle_starttag(self, tag, attrs):
            self.depth += tag == "article"

        def handle_endtag(self, tag):
            self.depth -= tag == "article"

        def handle_data(self, data):
            self.found += [data] * bool(self.depth)

    pages = spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet").withColumn("text", F.lit("x"))
    pages = pages.unionByName(pages.limit(3))  # rows that repeat
    expected = sorted((r["page_id"], "".join("".join(Article(r["html"] or "").found).split())) for r in pages.collect())
    found = html_text.extract(pages).collect()
    assert sorted((r["page_id"], "".join(r["text"].split())) for r in found) == expected
    assert html_text.extract(pages.limit(0)).count() == 0


@pytest.mark.parametrize("blank", [" ", "\n"])
def test_a_million_blanks_are_packed(blank):
    tokenizers = pytest.importorskip("tokenizers")
    folder, text = os.environ["TOKENIZER_DIR"], blank * 1_000_000 + "a"
    plain = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    assert packing.encode(text, os.path.join(folder, "byte_bpe_50k.tiktoken")).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_a_large_group_is_not_compared_with_itself():
    import time

    rng = np.random.default_rng(1)
    copies = rng.integers(0, 2**62, 60)
    sets = [np.sort(np.append(copies, i)) for i in range(20_000)] + [np.sort(np.append(copies[:52], np.arange(3)))]
    rows = minhash_dedup.pa.table({"g": [7] * 20_000 + [9], "set": sets})
    start = time.monotonic()
    assert minhash_dedup._across(rows, 75).to_pylist() == [{"g": 7, "h": 9}]
    assert time.monotonic() - start < 20
