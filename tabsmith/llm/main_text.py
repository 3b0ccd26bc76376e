"""The main text of web pages, by the distribution of text over their lines.

A page is read as lines, one for each block of text.  Markup that says what it holds (menus,
footers, adverts, comments and so on) is stripped with its text.  Over the rest, the lengths of
neighbouring lines are summed: where the sums surge the article begins, where they dive it ends,
and all text between is kept, short lines included.  Lines of nothing but links have no length.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from html import unescape
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabsmith.llm.texts import slices

#: Lines summed at a time, and the characters that such a sum has in running text.
WINDOW = 3
SURGE = 90
#: Elements whose content is never text, with what is left open at the end of a page.
UNREAD = "script|style|title|textarea|noscript|iframe|template|svg|math|select|object|video|audio|canvas"
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({UNREAD})(?![\w-])(?:[^>]*/>|.*?(?:</\1\s*>|\Z))"
    r"""|<(/?)([a-z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)(?:>|\Z)|<[/!?][^>]*(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL,
)
ATTRIBUTE = re.compile(r"""(?<![\w-])(class|id|role|style|hidden|aria-hidden)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?(?![\w-])""", re.IGNORECASE)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Elements that run on inside a line; all others begin a new one.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that end with the next line, since pages often leave them open.
LINES = frozenset("p li br hr h1 h2 h3 h4 h5 h6 tr td th dt dd option input link meta base col source track".split())
HEADINGS = frozenset("h1 h2 h3".split())
ARTICLES = frozenset(("article", "main"))
ASIDE = frozenset("nav footer aside form button dialog menu head".split())
#: Words in the class, id or role of an element that say it is no part of the article.
ASIDE_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog disqus "
    "footer form gdpr login menu modal nav navbar navigation newsletter notice notices popup promo promotion recommended related reply replies respond search share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
HEADER_NAMES = frozenset("header masthead topbar".split())
#: Words that name the article's own parts, whatever else the name says.
OWN_NAMES = frozenset("article content entry post story".split())
RIGHTS = re.compile(r"(?:©|\(c\) |copyright )", re.IGNORECASE)


@dataclass
class Line:
    holder: int
    heading: bool
    aside: bool
    pieces: list[str] = field(default_factory=list)
    linked: int = 0


def _names(attributes: str) -> tuple[set[str], bool]:
    """Words of class, id and role, and whether the element is hidden."""
    words: set[str] = set()
    hidden = False
    for name, *values in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name in ("class", "id", "role"):
            words.update(w.lower() for w in NAME_PART.findall(value))
        else:
            hidden |= name == "hidden" or (name == "aria-hidden" and value.lower() == "true") or (name == "style" and "display:none" in value.replace(" ", "").lower())
    return words, hidden


class _Page:
    """Lines of a page with the tree of elements that hold them; element 0 is the page."""

    def __init__(self, html: str) -> None:
        self.parents, self.tags, self.asides, self.lines = [0], ["page"], [False], []
        self.open, self.articles, self.links = [0], 0, 0
        self.line = Line(0, False, False)
        at = 0
        for token in TOKEN.finditer(html):
            self._text(html[at : token.start()])
            at = token.end()
            if token[3]:
                self._tag(token[3].lower(), bool(token[2]), token[4])
        self._text(html[at:])
        self._break()

    def _text(self, raw: str) -> None:
        if raw:
            text = unescape(raw)
            self.line.pieces.append(text)
            self.line.linked += len(text) if self.links else text.isspace() * len(text)

    def _break(self, heading: bool = False, aside: bool = False) -> None:
        if self.line.pieces:
            self.lines.append(self.line)
        self.line = Line(self.open[-1], heading, aside)

    def _aside(self, tag: str, attributes: str) -> bool:
        words, hidden = _names(attributes) if attributes.strip() else (set(), False)
        if tag in ASIDE or hidden or words & ASIDE_NAMES:
            return True
        return not self.articles and (tag == "header" or bool(words & HEADER_NAMES)) and not words & OWN_NAMES

    def _tag(self, tag: str, closes: bool, attributes: str) -> None:
        if tag == "a":
            self.links = int(not closes)
        elif tag in INLINE:
            return
        elif tag in LINES:
            self._break(not closes and tag in HEADINGS, not closes and bool(attributes) and self._aside(tag, attributes))
        elif not closes:
            if tag not in ("html", "body") and not attributes.endswith("/"):
                self.parents.append(self.open[-1])
                self.tags.append(tag)
                self.asides.append(self._aside(tag, attributes))
                self.open.append(len(self.tags) - 1)
                self.articles += tag in ARTICLES
            self._break()
        else:
            # An end tag closes what was left open inside; one without a start closes nothing.
            depth = next((d for d in range(len(self.open) - 1, max(0, len(self.open) - 100), -1) if self.tags[self.open[d]] == tag), None)
            if depth is not None:
                self.articles -= sum(self.tags[e] in ARTICLES for e in self.open[depth:])
                del self.open[depth:]
            self.links = 0
            self._break()

    def shown(self) -> list[Line]:
        """The lines outside of stripped elements.

        An element with an article or a heading and most of the text that isn't stripped anyway
        stays: it is a frame around the page, or was never closed.
        """
        sizes, holds = [0] * len(self.tags), [t in ARTICLES for t in self.tags]
        for line in self.lines:
            sizes[line.holder] += 0 if line.aside else sum(map(len, line.pieces))
            holds[line.holder] |= line.heading and not line.aside
        for e in range(len(self.tags) - 1, 0, -1):
            if not self.asides[e] or (holds[e] and self.tags[e] not in ARTICLES):
                sizes[self.parents[e]] += sizes[e]
                holds[self.parents[e]] |= holds[e]
            else:
                holds[e] = False
        for e in range(1, len(self.tags)):
            self.asides[e] &= not (holds[e] and 2 * sizes[e] > sizes[0])
        for e in range(1, len(self.tags)):
            self.asides[e] |= self.asides[self.parents[e]]
        return [line for line in self.lines if not line.aside and not self.asides[line.holder]]

    def homes(self) -> list[int]:
        """For each element the article that it belongs to, or 0.

        That is the innermost one, or an outer part of the page that holds no other article.
        """
        articles = [0] * len(self.tags)
        for e in range(len(self.tags) - 1, 0, -1):
            articles[e] += self.tags[e] == "article" and not self.asides[e]
            articles[self.parents[e]] += articles[e]
        out = [0] * len(self.tags)
        for e in range(1, len(self.tags)):
            outer = out[self.parents[e]]
            out[e] = e if self.tags[e] in ARTICLES and not (outer and articles[outer] <= 1) else outer
        return out


def surges(lengths: Sequence[int], least: int, window: int = WINDOW) -> list[tuple[int, int]]:
    """``(start, end)`` of each run of lines between a surge and a dive of the window sums.

    A run ends where a whole window is empty, and counts if one of its sums reaches ``least``.
    """
    total = [0, *accumulate(lengths)]
    out, start, last = [], None, 0
    for i, length in enumerate(lengths):
        if not length:
            continue
        if start is not None and i - last > window:
            out.append((start, last + 1))
            start = None
        start, last = i if start is None else start, i
    if start is not None:
        out.append((start, last + 1))
    return [(a, b) for a, b in out if max(total[min(i + window, b)] - total[i] for i in range(a, b)) >= least]


def main_text(html: str) -> list[str]:
    """Blocks of the article in page order, each without markup and with single spaces."""
    page = _Page(html)
    lines = [(" ".join("".join(line.pieces).split()), line) for line in page.shown()]
    homes = page.homes()
    lines = [(text, line) for text, line in lines if text and (homes[line.holder] or not RIGHTS.match(text))]
    lengths = [len(text) if line.heading or line.linked < sum(map(len, line.pieces)) else 0 for text, line in lines]
    if not any(lengths):
        return []
    sums = [sum(lengths[i : i + WINDOW]) for i in range(len(lengths))]
    peak = sums.index(max(sums))
    densest = max(range(peak, min(peak + WINDOW, len(lengths))), key=lambda i: lengths[i])
    home = homes[lines[densest][1].holder]
    if home:
        # The article's own edges are a surge and a dive, however short its lines are.
        own = [i for i, (_, line) in enumerate(lines) if homes[line.holder] == home]
        runs = surges(lengths[own[0] : own[-1] + 1], 1)
        return [text for text, _ in lines[own[0] + runs[0][0] : own[0] + runs[-1][1]]]
    out = []
    for start, end in surges(lengths, min(SURGE, max(sums))):
        titled = next((i for i in range(start, min(start + WINDOW, end)) if lines[i][1].heading), start)
        out += [text for text, _ in lines[titled:end]]
    return out


def _extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        blocks = [main_text(html) for html in part.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(blocks, pa.list_(pa.string()))], names=["id", "blocks"])


def extract_main_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """Per row of ``pages``: ``id_col`` and ``blocks``, the blocks of its main text in page order.

    Null and empty pages, and those with nothing but stripped parts, have no blocks.  Repeated
    rows each get a result row; other columns are left out.  ``id_col`` may be a struct.
    """
    schema = T.StructType([T.StructField("id", pages.schema[id_col].dataType), T.StructField("blocks", T.ArrayType(T.StringType()))])
    plain = pages.select(F.col(id_col).alias("id"), F.coalesce(html_col, F.lit("")).alias("text"))
    return plain.mapInArrow(_extract, schema).select(F.col("id").alias(id_col), "blocks")
