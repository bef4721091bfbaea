"""SentencePiece encoding through a table of last tokens.

Byte-pair encodings are consistent: cut an encoding after any token, and what is
left encodes the text before the cut. So the last token of every prefix of a text
is unique. It is the vocabulary entry ending there, found by an automaton, that
may follow the last token of the prefix before it, which a test of the two alone
decides. The ids are then read off backwards.

Pieces never join the end of a word with the space after it, so words are encoded
one by one and frequent ones remembered.
"""

from __future__ import annotations

import hashlib
import re
from functools import cache

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import corpus

SPACE = "\u2581"


class Fits(dict):
    """Whether a token may follow another one: the two alone encode to themselves."""

    def __init__(self, scores: dict[str, float]) -> None:
        self.scores = scores

    def merged(self, text: str) -> list[str]:
        """Join the neighbours of best score, leftmost first, until none can be joined."""
        parts = list(text)
        while pairs := [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]:
            i = min(pairs)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def __missing__(self, pair: tuple[str, str]) -> bool:
        if len(self) >= 1_000_000:
            self.clear()
        self[pair] = fits = self.merged("".join(pair)) == [p for p in pair if p]
        return fits


class PieceEncoder(dict):
    """Encodes and decodes like the model file's own library; as a dict, the encoded words met lately.

    Takes models of type BPE with byte fallback, no text normalisation and a
    space put before every text. Values are ids joined by commas.
    """

    most = 1_000_000

    def __init__(self, path: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.ids = {model.id_to_piece(i): i for i in plain}
        self.texts = {str(i): piece.replace(SPACE, " ").encode() for piece, i in self.ids.items()}
        self.texts |= {str(i): bytes([byte]) for byte, i in self.bytes.items()}
        self.written = {piece: str(i) for piece, i in self.ids.items()}
        self.pieces = {number: piece for piece, number in self.written.items()}
        self.fits = Fits({piece: model.get_score(i) for piece, i in self.ids.items()})
        single = {p for p in self.ids if len(p) == 1}
        if len(self.bytes) < 256 or any(not single.issuperset(p) or SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError(f"{path} is no byte-pair model with byte fallback whose pieces keep to words")
        self.unknown = re.compile(f"([^{re.escape(''.join(single))}])")
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, (piece, len(piece)))
        self.automaton.make_automaton()

    def last_tokens(self, text: str) -> list[str]:
        """The last token of the encoding of ``text[:i + 1]`` at every i; the empty prefix has none, at -1."""
        last: list[str | None] = [None] * len(text) + [""]
        fits = self.fits
        for end, (piece, size) in self.automaton.iter(text):
            if last[end] is None and (before := last[end - size]) is not None and fits[before, piece]:
                last[end] = piece
        return last

    def encode_run(self, text: str) -> list[str]:
        """Tokens of a text of known characters, recovered from its end."""
        last, at, found = self.last_tokens(text), len(text) - 1, []
        while at >= 0:
            found.append(piece := last[at])
            at -= len(piece)
        return found[::-1]

    def __missing__(self, word: str) -> str:
        if len(self) >= self.most:
            self.clear()
        head, tail = self.get(word[:-1]), word[-1:]
        if head and tail in self.written and self.fits[self.pieces.get(head.rpartition(",")[2], ""), tail]:
            # A known word and one more character: its last token stays, if the two fit.
            self[word] = found = f"{head},{self.written[tail]}"
            return found
        written, runs = self.written, []
        for k, run in enumerate(self.unknown.split(SPACE + word.replace(" ", SPACE))):
            runs += [str(self.bytes[b]) for b in run.encode()] if k % 2 else [written[piece] for piece in self.encode_run(run)]
        self[word] = found = ",".join(runs)
        return found

    def words(self, text: str) -> list[str]:
        """Cut before each run of spaces; the first space of a run is left out."""
        text = text.replace(SPACE, " ")
        if "  " in text or text[:1] == " " or text[-1:] == " ":
            return [run[1:] for run in re.findall(" +[^ ]*", " " + text)]
        return text.split(" ") if text else []

    def encode_text(self, text: str | None) -> str:
        """The text's ids, joined by commas."""
        return ",".join(map(self.__getitem__, self.words(text or "")))

    def encode(self, text: str | None) -> list[int]:
        return [int(i) for i in self.encode_text(text).split(",") if i]

    def decode(self, ids: str) -> str:
        """The text of ids joined by commas; the space put before the text is taken off."""
        text = b"".join(map(self.texts.__getitem__, ids.split(","))).decode(errors="replace") if ids else ""
        return text[1:] if text[:1] == " " else text


@cache
def encoder(path: str) -> PieceEncoder:
    """The encoder of a model file, loaded once per process."""
    return PieceEncoder(path)


def encode_documents(docs: DataFrame, model: str) -> DataFrame:
    """doc_id and piece ids (array<int>) of every row with ``doc_id`` and ``text``; null texts have none."""

    @F.pandas_udf("array<int>")
    def ids(texts: pd.Series) -> pd.Series:
        return texts.map(encoder(model).encode)

    return docs.select("doc_id", ids("text").alias("ids"))


def encoding_digests(docs: DataFrame, model: str) -> DataFrame:
    """doc_id, n_tokens, ids_sha256 and decoded_sha256: encode every whole text and decode it again.

    Null and empty texts have no tokens. Repeated rows are encoded each; columns
    other than ``doc_id`` and ``text`` are ignored.
    """

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pd.Series) -> pd.DataFrame:
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        found = map(encoder(model).encode_text, texts)
        rows = [(ids.count(",") + 1 if ids else 0, sha(ids), sha(encoder(model).decode(ids))) for ids in found]
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", digests("text").alias("d")).select("doc_id", "d.*")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of all documents' piece ids and of the texts that they decode to."""
    return encoding_digests(corpus.documents(spark, folder), corpus.tokenizer_file("piece_bpe_32k.model"))
