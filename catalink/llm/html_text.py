"""Main text of web pages by the distribution of text over their lines.

Markup is stripped to lines, one for each block of the page.  Lines inside menus,
headers, footers, side columns, notices, adverts, forms and comments weigh
nothing; any other line weighs as much text as it has.  Weights are summed over a
sliding window of lines.  A stretch of main text begins where the sums surge from
the page's quiet level and ends where they dive back to it, and all lines between
belong to it but those that lie beside the text.

Where the page marks its article or main element, only the lines inside count.
Elsewhere lines that are mostly links weigh nothing either, so that plain lists of
links around the text are no part of it.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Lines in a window; a stretch ends where so many lines in a row weigh nothing.
WINDOW = 3

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
_SIDE = frozenset("nav header footer aside form head button select menu dialog template iframe object svg".split())
_MAIN = frozenset("article main body html".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_SIDE_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|popup|modal|newsletter|subscribe|"
    r"comments?|replies|respond|disqus|nav\w*|menu|breadcrumbs?|header|masthead|footer|copyright|legal|sidebar|side|widget|"
    r"related|recommend\w*|share|sharing|social|search|login|signup|pagination|pager|toolbar)(?:$|[\s_-])",
    re.I,
)
# Comments and elements without markup inside, tags, and the text between them.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|noscript|textarea|title)\b[^>]*>.*?(?:</\1\s*>|$)|<[!?][^>]*>|"
    # Quotes enclose a value only right behind its equals sign.
    r"<(/?)([a-zA-Z][\w:-]*+)((?:[^>=]|=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s>]*+))*+)>",
    re.S | re.I,
)
_NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
# A slash at the end of an address closes nothing.
_SELF_CLOSED = re.compile(r"(?:^|[\s\"'])/$")
_BROKEN_TAG = re.compile("<[a-zA-Z/!?]")
_HIDDEN = re.compile(r"\bhidden\b(?!\s*=\s*[\"']?false)|display\s*:\s*none", re.I)


def _beside(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element holds something beside the text."""
    if name in _MAIN:
        return False
    if name in _SIDE and not (name == "header" and in_article):
        return True
    if not attributes:
        return False
    # A heading's id says what follows, like "comments" or "related".
    names = " ".join(a or b or c for key, a, b, c in _NAMES.findall(attributes) if name not in _HEADINGS or key.lower() != "id")
    return bool(names and _SIDE_NAME.search(names)) or bool(_HIDDEN.search(attributes))


def lines(page: str) -> list[tuple[str, bool, bool, bool]]:
    """Text of each block of a page in page order, and whether it lies beside the
    text, is mostly links, and is in an article or main element."""
    out: list[tuple[str, bool, bool, bool]] = []
    parts: list[str] = []
    linked = 0  # characters of the line inside links
    open_tags: list[tuple[str, bool]] = []  # with whether the element is beside the text
    count: Counter[str] = Counter()  # open elements by name
    aside = 0

    def end_line() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            out.append((text, aside > 0, 2 * linked > len(text), count["article"] + count["main"] > 0))
        parts.clear()
        linked = 0

    def close() -> str:
        nonlocal aside
        tag, side = open_tags.pop()
        aside -= side
        count[tag] -= 1
        return tag

    at = 0
    for found in _TOKEN.finditer(page):
        if found.start() > at:
            text = page[at : found.start()]
            parts.append(text)
            linked += len(text) if count["a"] else 0
        at = found.end()
        name = found[3]
        if not name:
            continue
        name = name.lower()
        if name not in _INLINE:
            end_line()
        if found[2]:
            if count[name]:
                while close() != name:
                    pass
        elif name not in _VOID and not _SELF_CLOSED.search(found[4]):
            # A block ends the paragraph before it, and a list item the one before.
            if open_tags and (open_tags[-1][0] == "p" and name not in _INLINE or open_tags[-1][0] == name == "li"):
                close()
            if name in ("article", "main") and aside and not any(side for tag, side in open_tags if tag not in _SIDE):
                # A menu or header that was never closed ends where the text begins.
                while open_tags:
                    close()
            side = _beside(name, found[4], count["article"] > 0)
            if side:
                end_line()
            open_tags.append((name, side))
            count[name] += 1
            aside += side
    # A tag that the page breaks off in is no text, a lone "<" is.
    parts.append(_BROKEN_TAG.split(page[at:], maxsplit=1)[0])
    end_line()
    return out


def main_text(page: str) -> str:
    """The page's main text, blocks joined by one space; empty if there is none."""
    found = lines(page)
    marked = any(inside and not beside for _, beside, _, inside in found)
    if marked:
        found = [line for line in found if line[3]]
    weights = [0 if beside or (links and not marked) else len(text) for text, beside, links, _ in found]
    # Window sums that end at each line; a surge leaves zero, a dive returns to it.
    sums = [sum(weights[max(0, i - WINDOW + 1) : i + 1]) for i in range(len(weights))]
    kept = []
    for loud, run in groupby(range(len(sums)), key=lambda i: sums[i] > 0):
        if loud:
            run = list(run)
            while not weights[run[-1]]:
                run.pop()
            kept += [found[i][0] for i in run if not found[i][1]]
    return " ".join(kept)


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add ``text``, the main text of each page, and ``n_chars``, its length.

    A NULL or empty page has an empty text, repeated rows each get theirs, and an
    empty table gives no rows.  Columns named ``text`` or
    ``n_chars`` are replaced.
    """

    @F.arrow_udf("string")
    def of_pages(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p) for p in pages.to_pylist()], pa.string())

    found = pages.withColumn("text", of_pages(F.coalesce(F.col(html_col), F.lit(""))))
    return found.withColumn("n_chars", F.length("text").cast("long"))
