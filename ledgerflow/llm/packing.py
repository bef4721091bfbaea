"""Pack token sequences by splitting documents into powers of two.

Every document is cut into pieces of the longest sequence length and, for the
rest, of the powers of two that add up to it. Each piece is a sequence of its
own: no sequence crosses documents, and as a batch takes sequences of one
length, none needs padding.
"""

from __future__ import annotations

import base64
import json
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerflow.llm import corpus

END = 1  # Token id that closes every document.
# How the vocabulary's tokenizer cuts a text before merging; possessive repeats only save time.
PATTERN = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


@cache
def tokenizer(path: str) -> tiktoken.Encoding:
    """The byte-level vocabulary in a rank file, with the added tokens that the JSON file of the same name lists."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(path.removesuffix(".tiktoken") + ".json", encoding="utf-8") as described:
        added = {token["content"]: token["id"] for token in json.load(described)["added_tokens"]}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=added)


@cache
def described_tokenizer(path: str) -> Tokenizer:
    """The tokenizer in the JSON file that has the rank file's name."""
    return Tokenizer.from_file(path.removesuffix(".tiktoken") + ".json")


def encode(text: str, vocabulary: str) -> np.ndarray:
    """Ids of a whole text by the rank file, several times faster than the JSON file's tokenizer gives the same ones."""
    try:
        return tokenizer(vocabulary).encode_to_numpy(text, allowed_special="all")
    except ValueError:  # Its pattern matcher gives up on white space of about a million characters.
        return np.array(described_tokenizer(vocabulary).encode(text, add_special_tokens=False).ids, np.uint32)


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """``longest`` as often as it fits, then the binary digits of the rest, largest first."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]


def pack(docs: DataFrame, vocabulary: str, longest: int = 2048, with_ids: bool = True) -> DataFrame:
    """Cut the tokens of ``doc_id``, ``text`` rows into sequences of power-of-two length.

    Returns a row per piece: doc_id, start (the document's tokens before it),
    length, ids_crc32, doc_tokens, sequence_id, offset (always 0, as a sequence
    holds one piece) and, ``with_ids``, the ids. An added token's string in a text
    is that token. ``length`` is the bucket that a
    batch draws from. Null and empty texts are the closing id alone; repeated
    rows are packed each; other columns are ignored.
    """
    if longest & (longest - 1) or longest < 1:
        raise ValueError("the longest sequence must be a power of two")

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(encode(text or "", vocabulary), END).astype("<u4")
                start = 0
                for length in piece_lengths(len(ids), longest):
                    own = ids[start : start + length]
                    rows.append((doc_id, start, length, zlib.crc32(own), len(ids), own.astype(np.int32) if with_ids else None))
                    start += length
            out = pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"])
            yield out.astype({"doc_id": "Int64"}).drop(columns=[] if with_ids else "ids")

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * with_ids
    packed = docs.select("doc_id", "text").mapInPandas(pieces, schema)
    return packed.select(
        *packed.columns[:5], F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"), *packed.columns[5:]
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every token of all documents lies in sequences of at most 2048."""
    return pack(corpus.documents(spark, folder), corpus.tokenizer_file("byte_bpe_50k.tiktoken"), with_ids=False)
