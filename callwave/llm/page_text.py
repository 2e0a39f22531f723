"""The main text of web pages by the distribution of text over line blocks.

Markup is stripped so that every block element becomes a line. The lengths of the lines, without
their links, are summed over a sliding window. A stretch of text begins where this sum surges and
ends where it dives to nothing again; every stretch that is dense enough belongs to the page's text,
without the short loose lines at its borders, such as a menu or a copyright line.
Being marked as an article adds weight to a line. Elements that by their name or class hold menus,
adverts, forms, comments and the like count as lines without text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Collection, Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callwave.llm.exchange import row_schema
from callwave.sources.tables import read_table

#: Comments, declarations and tags. A quote holds a ``>`` only after an equals sign and if it is closed.
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)""", re.S)
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: The words of a name such as ``relatedPosts`` or ``related-posts``.
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "xmp"}
_ASIDE = {"head", "nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "svg", "object", "audio", "video", "canvas"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
    "mark", "q", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
#: Words that mark an element as no part of the article if a class, id or role is about them, as ``site-footer`` or ``footer-links`` is.
_ASIDE_WORDS = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary", "consent",
    "contentinfo", "cookie", "cookies", "disqus", "footer", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup",
    "promo", "related", "search", "share", "sharing", "sidebar", "social", "sponsored", "subscribe", "toolbar", "widget",
}
#: Words for a part or place of an element. After one of those words they don't change what a name is about, but others
#: do: ``search-results`` and ``social-history`` can be text.
_PART_WORDS = {
    "area", "articles", "author", "bar", "block", "body", "bottom", "box", "button", "buttons", "center", "column", "container", "content", "form",
    "icons", "inner", "item", "items", "left", "links", "list", "message", "meta", "outer", "overlay", "panel", "posts", "right", "section", "signup",
    "slot", "text", "thread", "title", "top", "unit", "wrap", "wrapper",
}
#: Before one of the first words they make the name of a layout, as in ``no-sidebar``.
_LAYOUT_WORDS = {"no", "has", "have", "with", "without", "hide", "show"}
#: Elements whose start ends an open paragraph.
_ENDS_PARAGRAPH = {
    "address", "article", "aside", "blockquote", "center", "dd", "details", "dialog", "dir", "div", "dl", "dt", "fieldset", "figcaption", "figure",
    "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "table", "ul",
}
#: Tags inside a table cell end nothing outside of it, except for the table's own.
_CELLS = {"table", "td", "th", "caption"}
_TABLE = _CELLS | {"thead", "tbody", "tfoot", "tr"}
#: Elements that end at the start of the next one: which ones that start ends, and the elements it doesn't reach out of.
_SIBLINGS: dict[str, tuple[Collection[str], Collection[str]]] = {
    "li": ({"li"}, {"ul", "ol", "menu"} | _CELLS), "dt": ({"dt", "dd"}, {"dl"} | _CELLS), "dd": ({"dt", "dd"}, {"dl"} | _CELLS),
    "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}), "tr": ({"tr"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot"}, {"table"}), "tbody": ({"thead", "tbody", "tfoot"}, {"table"}), "tfoot": ({"thead", "tbody", "tfoot"}, {"table"}),
}
#: Elements that hold one block of text, or a list or quotation within a text.
_BLOCKS = {"html", "body", "p", "h1", "h2", "h3", "h4", "h5", "h6", "pre", "blockquote", "ul", "ol", "li", "dl", "dt", "dd", "figure", "figcaption"}
_IN_HEAD = {"base", "link", "meta"}
_SENTENCE_END = re.compile(r"""[.!?:;…。！？।؟]["'”’»)\]]*$""")
_COPYRIGHT = re.compile(r"(?:©|\(c\)|copyright\b)", re.I)

#: A stretch is dense if its fullest window has so many characters, about a sentence.
_DENSE = 50


class Line(NamedTuple):
    text: str
    weight: int
    inside: bool
    box: int
    loose: bool  # in no article, paragraph, heading or list

    def is_text(self, dense: float) -> bool:
        """Whether a stretch of text can begin or end with this line."""
        if _COPYRIGHT.match(self.text) and not self.inside and self.weight < 2 * _DENSE:
            return False
        return not self.loose or self.weight >= dense or bool(_SENTENCE_END.search(self.text))


def _is_aside(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in _ASIDE or tag == "header" and not in_article:
        return True
    if tag in ("html", "body", "article", "main") or "=" not in attributes:
        return False
    for name in " ".join("".join(names) for names in _NAMES.findall(attributes)).split():
        words = [w.lower() for w in _NAME_WORDS.findall(name)]
        while words and words[-1] in _PART_WORDS:
            words.pop()
        if words and words[-1] in _ASIDE_WORDS and not (len(words) > 1 and words[-2] in _LAYOUT_WORDS):
            return True
    return False


class _Open:
    """The open elements, outermost first. End tags may be left out where HTML allows it."""

    def __init__(self) -> None:
        self.names: list[str] = []
        self.boxes: list[int] = []
        self.started = 0
        self.count: Counter[str] = Counter()

    @property
    def in_article(self) -> bool:
        return self.count["article"] + self.count["main"] > 0

    @property
    def is_loose(self) -> bool:
        return not self.names or self.names[-1] in ("html", "body") or self.names[-1] not in _BLOCKS

    def box(self) -> int:
        """The number of the innermost element that can hold several blocks; 0 is the page."""
        return self.boxes[-1] if self.boxes else 0

    def _leave(self, names: Collection[str], within: Collection[str]) -> None:
        """End the innermost element of these names and all in it, unless it lies outside one of ``within``."""
        if not any(self.count[n] for n in names):
            return
        for i in range(len(self.names) - 1, -1, -1):
            if self.names[i] in names:
                self.count.subtract(self.names[i:])
                del self.names[i:], self.boxes[i:]
                return
            if self.names[i] in within:
                return

    def before(self, name: str) -> None:
        """End what the start of such an element ends."""
        if name not in _IN_HEAD:
            self._leave({"head"}, ())
        if name in _SIBLINGS:
            self._leave(*_SIBLINGS[name])
        if name in _ENDS_PARAGRAPH:
            self._leave({"p"}, _CELLS)

    def start(self, name: str) -> None:
        self.started += 1
        self.boxes.append(self.box() if name in _BLOCKS else self.started)
        self.names.append(name)
        self.count[name] += 1

    def end(self, name: str) -> None:
        self._leave({name}, {"table"} if name in _TABLE else _CELLS)


def _length(text: str) -> int:
    """Characters that are not white space."""
    return len("".join(text.split()))


def page_lines(page: str) -> list[Line]:
    """The page's blocks in order: text, its weight, whether it lies in an ``article`` or ``main``
    element, the number of the element that holds the block, and whether it is loose. The weight is the
    length without links; inside those elements links count, and the weight of a dense stretch is added. Outside them, what stands aside gives an empty line, several in a row
    only one."""
    lines: list[Line] = []
    parts: list[str] = []
    at, linked, in_link = 0, 0, False
    opened = _Open()
    skipped: int | None = None  # how many elements are open around the one that stands aside

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            inside = opened.in_article
            lines.append(Line(text, _length(text) + _DENSE if inside else max(0, _length(text) - linked), inside, opened.box(), not inside and opened.is_loose))
        parts.clear()
        linked = 0

    while at < len(page):
        tag = _TAG.search(page, at)
        if skipped is None:
            piece = page[at : tag.start() if tag else len(page)]
            parts.append(piece)
            linked += _length(html.unescape(piece)) if in_link else 0
        if not tag:
            break
        at = tag.end()
        end, name, attributes = tag[1], (tag[2] or "").lower(), tag[3] or ""
        if not name:
            continue
        if name in _RAW and not end:
            rest = re.compile(rf"</{name}\b[^>]*>", re.I).search(page, at)
            at = rest.end() if rest else len(page)
            continue
        if skipped is None:
            if name == "a":
                in_link = not end
            if name == "br":
                parts.append(" ")
            elif name not in _INLINE:
                close()
        if end:
            opened.end(name)
        else:
            opened.before(name)
        if skipped is not None and (len(opened.names) <= skipped or name == "main" and not end):  # the main text never stands aside
            skipped = None
        if end or name in _VOID or name == "svg" and attributes.endswith("/"):
            continue
        if skipped is None and _is_aside(name, attributes, opened.in_article):
            close()
            if not opened.in_article and lines and lines[-1].text:
                lines.append(Line("", 0, False, 0, True))
            skipped = len(opened.names)
        if skipped is not None or name not in _INLINE:
            opened.start(name)
    close()
    return lines


def _stretches(lines: list[Line], window: int) -> Iterator[tuple[int, int, int]]:
    """Where text begins and ends, and the weight of its fullest window. The border of an article ends a stretch."""
    start = 0
    for _, run in groupby(lines, lambda x: x.inside):
        weights = np.array([x.weight for x in run] + [0] * window)
        sums = np.convolve(weights, np.ones(window, int))[window - 1 :][: len(weights)]  # of a line and those after it
        on = np.concatenate([[False], sums > 0, [False]])
        surges, dives = np.flatnonzero(on[1:] & ~on[:-1]), np.flatnonzero(~on[1:] & on[:-1])
        for a, b in zip(surges.tolist(), dives.tolist(), strict=True):
            yield start + a, start + b, int(sums[a:b].max())
        start += len(weights) - window


def _without_border(lines: list[Line], texts: list[int], dense: float) -> tuple[int, int]:
    """The first and last line of a stretch without the loose lines around its text. One before it is taken for its title."""
    solid = [k for k, i in enumerate(texts) if lines[i].is_text(dense)] or [0, len(texts) - 1]
    return texts[solid[0] if solid[0] > 1 else 0], texts[solid[-1]]


def main_text(page: str | None, window: int = 3) -> str:
    """The blocks of all dense stretches joined by one space; empty if the page is null or has no text.

    Two or more short loose lines before a stretch, and all after it, are left out unless they end like a sentence.
    An element that holds dense text gives all from its first text to its last, with short parts and
    blocks of links alone. On a page with hardly any text, a stretch is dense if it has half as much as
    the densest one.
    """
    lines = page_lines(page or "")
    stretches = [*_stretches(lines, window)]
    dense = min(_DENSE, max((weight for *_, weight in stretches), default=0) / 2)
    spans, held = [], Counter[int]()
    for a, b, weight in stretches:
        if weight >= dense:
            texts = [i for i in range(a, b) if lines[i].weight]  # the window sees text before it begins
            spans.append(_without_border(lines, texts, dense))
            for i in texts:
                held[lines[i].box] += lines[i].weight
    ends: dict[int, tuple[int, int]] = {}
    for i, line in enumerate(lines):
        if line.weight and held[line.box] >= dense and line.is_text(dense):
            ends[line.box] = ends.get(line.box, (i, i))[0], i
    depth = np.zeros(len(lines) + 1, int)
    for first, last in [*spans, *ends.values()]:
        depth[first] += 1
        depth[last + 1] -= 1
    return " ".join(line.text for line, kept in zip(lines, depth.cumsum()) if kept and line.text)


def extract_main_text(pages: DataFrame, keep: Sequence[str] = ("page_id", "url"), html_col: str = "html") -> DataFrame:
    """The main text of every whole page; one row for each input row.

    Returns the columns named in ``keep``, ``text`` (empty for a null page or one without text) and
    ``n_chars``, its code points. Repeated rows give the same text; other columns are ignored.
    """
    rows = pages.select(F.struct(*keep).alias("row"), F.col(html_col).cast("string").alias("page"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x.as_py()) for x in batch["page"]]
            yield pa.RecordBatch.from_pydict({"row": batch["row"], "text": pa.array(texts, pa.string()), "n_chars": pa.array(map(len, texts), pa.int64())})

    return rows.mapInArrow(extract, row_schema(rows, text=T.StringType(), n_chars=T.LongType())).select("row.*", "text", "n_chars")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, root, "pages"))
