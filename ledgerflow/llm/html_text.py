"""Main text of web pages by the distribution of text over lines.

Markup is stripped so that every block element is a line. Text lengths are
summed over a sliding window of lines; the sum surges where the article starts
and dives to nothing where it ends. Menus, adverts and other parts that the
markup names count as empty lines, and so does the text of links. Such a part
doesn't interrupt the article if it lies in the element that holds its text.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import corpus

WINDOW = 3  # Lines summed; so many empty lines end a stretch of text.
SURGE = 80  # Characters in a window that mark running text; less on pages that never reach it.

BLOCKS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section select summary
    table tbody td tfoot th thead title tr ul""".split()
)
# Elements that never hold article text.
OUTSIDE = frozenset("aside button dialog footer form head menu nav select title".split())
# Words that name such parts in a class, id or role.
PARTS = frozenset(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie
    cookies disclaimer disqus footer login menu modal nav navbar navigation newsletter notice notices pagination popup
    promo promotion related respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
# Words that may stand beside these in a name: "share-buttons" is such a part, "social-history" is none.
BESIDE = frozenset(
    """area bar block bottom box button buttons container content fixed floating form global icon icons inline inner item
    items js left link links list main outer page panel post posts primary right row secondary section site slot sticky text
    top unit widget wrap wrapper""".split()
)
ARTICLE = frozenset(("article", "main"))
# Elements that frame a page where they stand directly in its body.
FRAME = frozenset("head header footer nav".split())
# Elements that the next one of their kind closes.
SELF_CLOSED = frozenset("dd dt li option p td th tr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg\b(?:\"[^\"]*\"|'[^']*'|[^'\">])*+(?<=/)>"
    r"|<(script|style|noscript|template|iframe|textarea|svg|object)\b[^>]*(?:>.*?(?:</\1\s*>|\Z)|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>"
    r"|</?[a-z!?][^>]*(?:>|\Z)",
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"([^\s=\"'/>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")


def _is_outside(name: str, attributes: str, in_article: bool) -> bool:
    if name in OUTSIDE or name == "header" and not in_article:
        return True
    if not attributes or name in ("html", "body", "main") or name[0] == "h" and name[1:].isdigit():
        return False
    for m in ATTRIBUTE.finditer(attributes):
        if m[1].lower() in ("class", "id", "role"):
            for given in (m[2] or m[3] or m[4] or "").split():
                # Names are written part-name, part_name or partName.
                words = set(re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1-\2", given).lower()))
                parts = words & PARTS or words & {"header"} and not in_article
                if parts and words <= PARTS | BESIDE | {"header"}:
                    return True
    return False


class Blocks:
    """The open block elements, by number, and which of them hold other blocks."""

    def __init__(self) -> None:
        self.open, self.names = [("body", 0)], Counter()
        self.count, self.outer = 0, set()

    def enter(self, name: str) -> int:
        """Close what a new element closes; the number of the element around it."""
        if name in BLOCKS:
            if len(self.open) > 1 and (self.open[-1][0] == "p" or self.open[-1][0] == name in SELF_CLOSED):
                self.names[self.open.pop()[0]] -= 1
            self.outer.add(self.open[-1][1])
        return self.open[-1][1]

    def start(self, name: str) -> None:
        self.enter(name)
        if name not in VOID:
            self.count += 1
            self.names[name] += 1
            self.open.append((name, self.count))

    def end(self, name: str) -> None:
        while self.names[name]:
            closed, _ = self.open.pop()
            self.names[closed] -= 1
            if closed == name:
                break

    def around(self) -> tuple[int, int]:
        """The innermost open element and the one around it."""
        return self.open[-1][1], self.open[max(len(self.open) - 2, 0)][1]


def text_holders(lengths: list[int], around: list[tuple[int, int]], outer: set[int]) -> set[int]:
    """Elements that hold running text themselves or in blocks directly below them."""
    most: dict[int, int] = {}
    for i in range(len(lengths)):
        sums: Counter[int] = Counter()
        for length, (own, above) in zip(lengths[i : i + WINDOW], around[i : i + WINDOW]):
            for element in {own} if own in outer else {own, above}:
                sums[element] += length
        for element, length in sums.items():
            most[element] = max(most.get(element, 0), length)
    surge = min(SURGE, max(most.values(), default=0))
    return {element for element, length in most.items() if length >= surge}


def lines_of(page: str) -> tuple[list[str], list[int], int]:
    """The text of every block, its length and the length in a window from which on text is running text.

    Parts outside the article are empty lines, and links have no length. Where the page marks its
    article, only that has a length, and all of it counts as running text.
    """
    lines, lengths, text = [], [], []
    linked = at = depth = articles = 0
    skipped, in_link = "", False
    marked = re.search(r"<(?:article|main)\b", page, re.I) is not None
    blocks, around = Blocks(), []
    left_out: dict[int, int] = {}  # First empty line of a part and the element that the part lies in.

    def close() -> None:
        nonlocal linked
        if line := " ".join(html.unescape("".join(text)).split()):
            lines.append(line)
            lengths.append(len(line) if articles else 0 if marked else max(len(line) - linked, 0))
            around.append(blocks.around())
        text.clear()
        linked = 0

    def gap() -> None:
        close()
        lines.extend([""] * WINDOW)
        lengths.extend([0] * WINDOW)
        around.extend([(0, 0)] * WINDOW)

    for token in TOKEN.finditer(page):
        if not skipped:
            text.append(page[at : token.start()])
            linked += in_link * (token.start() - at)
        at = token.end()
        name = (token[3] or "").lower()
        if not name:
            continue
        ends = bool(token[2])
        if skipped:
            if name == skipped:
                depth += -1 if ends else name not in SELF_CLOSED
                if depth > 0 or not (ends or name in SELF_CLOSED):
                    continue
                skipped = ""
                if ends:
                    continue
            elif name in ARTICLE and not ends and skipped not in ARTICLE:
                skipped = ""  # The part was never closed.
            else:
                continue
        if name == "a":
            in_link = not ends
        elif name == "br":
            text.append(" ")
        if not ends and name not in VOID and _is_outside(name, token[4], articles > 0):
            close()
            if not articles:
                holder = blocks.enter(name)
                if not (name in FRAME and blocks.open[-1][0] in ("body", "html")):
                    left_out[len(lines)] = holder
                gap()
            skipped, depth = name, 1
        elif name in ARTICLE:
            inner = max(articles + (-1 if ends else 1), 0)
            close() if articles and inner else gap()
            articles = inner
        elif name in BLOCKS:
            close()
            if not marked:
                blocks.end(name) if ends else blocks.start(name)
    if not skipped:
        text.append(page[at:])
    close()
    if left_out and not marked:
        holders = text_holders(lengths, around, blocks.outer)
        inside = {i + k for i, element in left_out.items() if element in holders for k in range(WINDOW)}
        kept = [i for i in range(len(lines)) if i not in inside]
        lines, lengths = [lines[i] for i in kept], [lengths[i] for i in kept]
    return lines, lengths, 1 if marked else SURGE


def main_text(page: str | None) -> str:
    """The article of a page: its blocks joined by line ends, or an empty text."""
    lines, lengths, surge = lines_of(page or "")
    sums = [sum(lengths[i : i + WINDOW]) for i in range(len(lengths))]
    surge = min(surge, max(sums, default=0))
    kept, start = [], 0
    for i in range(len(lines) + 1):
        # A dive: nothing follows for a whole window.
        if i == len(lines) or not any(lines[i : i + WINDOW]):
            if surge and max(sums[start:i], default=0) >= surge:
                kept += filter(None, lines[start:i])
            start = i + 1
    return "\n".join(kept)


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars for every row with ``page_id``, ``url`` and ``html``.

    Null and empty pages, and pages without running text, give an empty text.
    Repeated rows are extracted each; other columns are ignored.
    """

    @F.pandas_udf("string")
    def text(column: pd.Series) -> pd.Series:
        return column.map(main_text)

    found = pages.select("page_id", "url", text("html").alias("text"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract(corpus.pages(spark, folder))
