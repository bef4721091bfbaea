"""Byte-pair encoding as a stream with bounded lookahead.

Text that follows can change a merge next to it, which can free a symbol for another
merge before it, and so on. Each such step needs a later rule of the merge list, so
the list itself tells how far back a change can reach. A token that ends further
back is stable: it is given out at once, and only the symbols after it are kept. Memory
stays constant however long a word is.

Decoding is a state machine too: it takes ids in any portions and holds back the
bytes of a character that isn't complete.
"""

from __future__ import annotations

import codecs
import hashlib
import heapq
import json
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerflow.llm import corpus


def sufficient_lookahead(merges: list[tuple[str, str]], length: dict[str, int]) -> int:
    """Symbols after which nothing can change a token any more.

    ``length`` counts the symbols of every token. Compare a text's encoding with that of
    the text cut short: rule by rule, the part on which both agree shrinks
    only when a merge (u, v) crosses its end, and then by u. The next such merge has
    a later rule, whose right side begins with u. The longest chain of such rules is the bound.
    """
    made_by = {u + v: k for k, (u, v) in enumerate(merges)}
    if len(made_by) < len(merges) or any(made_by.get(part, -1) >= k for k, rule in enumerate(merges) for part in rule):
        raise ValueError("every token needs one rule, after the rules of its parts")
    reach: dict[str, int] = {}  # The longest chain of later rules whose first right side begins with a token.
    most = 0
    for u, v in reversed(merges):
        longest = length[u] + reach.get(u, 0)
        most = max(most, longest)
        while True:
            reach[v] = max(reach.get(v, 0), longest)
            if v not in made_by:
                break
            v = merges[made_by[v]][0]
    return most


class Merger:
    """The merge list, its lookahead and the longest token."""

    def __init__(self, merges: list[tuple[str, str]], length: dict[str, int]) -> None:
        self.ranks = {rule: k for k, rule in enumerate(merges)}
        self.length = length
        self.lookahead = sufficient_lookahead(merges, length)
        self.longest = max(length.values())

    def merged(self, parts: list[str]) -> list[str]:
        """Join neighbours by the earliest rule, leftmost first, until no rule fits."""
        if len(parts) > 64:
            return self._merged_long(parts)
        none = len(self.ranks)
        rank = lambda a, b: self.ranks.get((a, b), none)
        fits = list(map(rank, parts, parts[1:]))
        while fits and (least := min(fits)) < none:
            i = fits.index(least)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del fits[i]
            if i:
                fits[i - 1] = rank(parts[i - 1], parts[i])
            if i < len(fits):
                fits[i] = rank(parts[i], parts[i + 1])
        return parts

    def _merged_long(self, parts: list[str]) -> list[str]:
        """The same with a heap of rules that fit, so that time hardly grows faster than the length."""
        ranks, n = self.ranks, len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(ranks[pair], i, pair) for i, pair in enumerate(zip(parts, parts[1:])) if pair in ranks]
        heapq.heapify(heap)
        while heap:
            _, i, pair = heapq.heappop(heap)
            j = after[i]
            if parts[i] != pair[0] or j >= n or parts[j] != pair[1]:
                continue  # One side has been merged since.
            parts[i], parts[j], after[i] = pair[0] + pair[1], "", after[j]
            if after[j] < n:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n and (new := (parts[a], parts[b])) in ranks:
                    heapq.heappush(heap, (ranks[new], a, new))
        return [p for p in parts if p]

    def stream(self, symbols: Iterable[str]) -> Iterator[str]:
        """Tokens of a word's symbols, each given out as soon as it is stable."""
        held: list[str] = []
        room = 2 * (self.lookahead + self.longest)
        for symbol in symbols:
            if len(held) == room:
                end = 0
                for token in self.merged(list(held)):
                    if end + self.length[token] > room - self.lookahead:
                        break
                    end += self.length[token]
                    yield token
                del held[:end]
            held.append(symbol)
        yield from self.merged(held)


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class Decoder:
    """Turns ids into text, in portions of any size."""

    def __init__(self, tokens: dict[int, bytes], separator: bytes = b"") -> None:
        self.tokens, self.separator = tokens, separator
        self.started, self.characters = False, codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Iterable[int]) -> str:
        """The characters that these ids complete."""
        found = self.separator.join(map(self.tokens.__getitem__, ids))
        lead = self.separator if self.started and found else b""
        self.started = self.started or bool(found)
        return self.characters.decode(lead + found)

    def finish(self) -> str:
        """What is left of a character that never became complete."""
        return self.characters.decode(b"", True)


# How the tokenizer cuts text of the first 256 characters, in lower case.
_LETTERS, _DIGITS, _BLANKS = "a-zªµºß-öø-ÿ", "0-9²³¹¼½¾", r"\t-\r \x85\xa0"
LATIN_WORD = re.compile(f"'(?:[stmd]|re|ve|ll)|[{_LETTERS}]+|[{_DIGITS}]|[^{_BLANKS}{_LETTERS}{_DIGITS}]+")
CUT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


class WordEncoder(dict):
    """Encodes like the tokenizer file's own library; as a dict, the ids of the words met lately.

    Takes byte-level models with an ending that marks the last symbol of a word,
    which put text into lower case and cut it by ``CUT``.
    """

    most = 500_000
    remembered = 40  # Longer words hardly repeat.

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        model = described["model"]
        self.ending, self.ids, self.letters = model["end_of_word_suffix"], model["vocab"], byte_letters()
        patterns = [step.get("pattern") for step in described["pre_tokenizer"].get("pretokenizers", [])]
        if {"Regex": CUT} not in patterns or any(c + self.ending not in self.ids for c in self.letters):
            raise ValueError(f"{path} has no byte-level vocabulary of lower-case words with endings")
        length = {token: len(token.removesuffix(self.ending)) for token in self.ids}
        self.merger = Merger([tuple(rule) for rule in model["merges"]], length)
        library = Tokenizer.from_file(path)
        self.normalize, self.cut = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        self.added = {token["content"]: token["id"] for token in described["added_tokens"]}
        self.marks = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")")
        self.of_bytes = {byte: letter for letter, byte in self.letters.items()}
        # Tokens as the file writes them, and as the bytes of the text that they stand for.
        self.written = {i: token.encode() for token, i in (self.ids | self.added).items()}
        self.plain = {i: self.raw(token.removesuffix(self.ending)) + b" " * token.endswith(self.ending) for token, i in self.ids.items()}
        self.plain |= {i: token.encode() for token, i in self.added.items()}

    def raw(self, letters: str) -> bytes:
        return bytes(map(self.letters.__getitem__, letters))

    def symbols(self, word: str) -> list[str]:
        """A word's bytes as letters; the last one carries the ending."""
        letters = word if word.isalpha() and word.isascii() else word.encode().decode("latin-1").translate(self.of_bytes)
        return [*letters[:-1], letters[-1] + self.ending]

    def __missing__(self, word: str) -> array:
        short = len(word) <= self.remembered
        tokens = (self.merger.merged if short else self.merger.stream)(self.symbols(word))
        found = array("I", map(self.ids.__getitem__, tokens))
        if short:
            if len(self) >= self.most:
                self.clear()
            self[word] = found
        return found

    def words(self, text: str) -> list[str]:
        """Cut a text without added tokens into words in lower case."""
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return [self.raw(word).decode() for word, _ in self.cut(self.normalize(text))]
        return LATIN_WORD.findall(text.lower())

    def encode(self, text: str | None) -> array:
        """The ids of a whole text."""
        found = array("I")
        for part in self.marks.split(text or ""):
            if part in self.added:
                found.append(self.added[part])
            elif part:
                found.extend(array("I", chain.from_iterable(map(self.__getitem__, self.words(part)))))
        return found

    def decoder(self, written: bool = False) -> Decoder:
        """A decoder to text, or to the tokens as the file writes them with spaces between."""
        return Decoder(self.written, b" ") if written else Decoder(self.plain)


@cache
def encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, loaded once per process."""
    return WordEncoder(path)


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """doc_id and word-piece ids (array<int>) of every row with ``doc_id`` and ``text``; null texts have none."""

    @F.pandas_udf("array<int>")
    def ids(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: encoder(path).encode(text).tolist())

    return docs.select("doc_id", ids("text").alias("ids"))


def encoding_digests(docs: DataFrame, path: str) -> DataFrame:
    """doc_id, n_tokens, ids_sha256 and decoded_sha256: encode every whole text and decode it again.

    The ids are hashed as little-endian 32-bit integers, the decoded text as the
    library gives it: tokens with spaces between. Null and empty texts have no
    tokens. Repeated rows are encoded each; columns other than ``doc_id`` and
    ``text`` are ignored.
    """

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            ids, decoder = encoder(path).encode(text), encoder(path).decoder(written=True)
            decoded = decoder.feed(ids) + decoder.finish()
            rows.append((len(ids), hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", digests("text").alias("d")).select("doc_id", "d.*")


def document_word_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of all documents' word-piece ids and of what they decode to."""
    return encoding_digests(corpus.documents(spark, folder), corpus.tokenizer_file("word_bpe_49k.json"))
