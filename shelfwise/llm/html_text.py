"""Visible text of web pages, laid out as plain text.

A tree builder follows the tags, closes what HTML lets authors leave open, and
skips what a browser does not show, by its tag, its attributes or a rule of the
page's own style sheets for its tag, class or id.  Blocks are set apart by line
breaks, lists keep their markers and depth, and the cells of a table are aligned in
columns, also beside and below cells that span several.  Where a row has several
cells, each is one line; a single one keeps its lines.

Defined results: NULL html gives an empty text; broken markup never fails, but
is read as a browser's parser would roughly read it; rows that repeat a page_id
are rendered one by one; extra columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_HIDDEN = frozenset("head title script style template noscript iframe object audio video canvas datalist".split())
#: What may stand in a head; anything else ends a head that is left open.
_IN_HEAD = frozenset("html head base link meta title style script noscript template".split())
#: In drawings and formulas: parts that are not shown, elements that hold the
#: text, and those whose content is HTML again.
_UNDRAWN = frozenset("annotation annotation-xml clippath defs desc marker mask metadata pattern symbol".split())
_LABELS = frozenset("text mi mn mo ms mtext".split())
_HTML_WITHIN = frozenset("foreignobject mi mn mo ms mtext".split())
#: HTML elements that end a drawing or formula left open.
_LEAVES_DRAWING = frozenset("b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li menu meta nobr ol p pre ruby s small span strong strike sub sup table tt u ul var".split())
#: Line breaks before and after a block: one starts a line, two leave one empty.
_BREAKS = dict.fromkeys("address article aside blockquote center dd details dialog div dt fieldset figcaption figure footer form header legend li main nav option section select summary tr caption".split(), 1)
_BREAKS |= dict.fromkeys("dl h1 h2 h3 h4 h5 h6 hr ol p pre table ul".split(), 2)

#: An opening tag closes open elements of the first group, unless an element of
#: the second lies between.
_TABLE_PARTS = "thead tbody tfoot".split()
_CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "body": ({"head"}, set()),
} | {tag: ({*_TABLE_PARTS, "caption"}, {"table"}) for tag in _TABLE_PARTS}
_NOT_SHOWN = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.I)

_STYLE_RULE = re.compile(r"([^{}]+)\{([^{}]*)\}")
#: Rules under a condition, such as those for print, and comments.
_CONDITIONAL = re.compile(r"/\*.*?\*/|@[^{};]*\{(?:[^{}]*\{[^{}]*\})*[^{}]*\}", re.S)
_SIMPLE_SELECTOR = re.compile(r"([a-z0-9]*)((?:[.#][\w-]+)?)", re.I)

#: A longer cell moves what follows in its row instead of widening its column, so
#: that one long cell does not pad every row.
_WIDEST_COLUMN = 60


class _Text:
    """Text under construction: runs of white space become one space, and
    neighbouring breaks count once."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self._breaks = 0
        self._space = False
        self.prefix = ""

    def line_break(self, n: int) -> None:
        self._breaks = max(self._breaks, n)

    def add(self, text: str, keep: bool = False) -> None:
        words = text if keep else " ".join(text.split())
        if not words:
            self._space = self._space or bool(text)
            return
        if self._breaks:
            if self.parts:
                self.parts.append("\n" * self._breaks)
        elif self.parts and not keep and (self._space or text[0].isspace()):
            self.parts.append(" ")
        self.parts += (self.prefix, words) if self.prefix else (words,)
        self._breaks, self.prefix = 0, ""
        self._space = not keep and text[-1].isspace()

    def __str__(self) -> str:
        return "".join(self.parts)


class _Table:
    """The cells of a table by row: (column, columns spanned, text)."""

    def __init__(self) -> None:
        self.rows: list[list[tuple[int, int, str]]] = []
        self.taken: dict[int, int] = {}  # columns of this row under cells from above, and for how many more
        self.below: dict[int, int] = {}  # the same for the next row

    def start_row(self) -> None:
        self.rows.append([])
        self.taken = self.below
        self.below = {column: n - 1 for column, n in self.taken.items() if n > 1}

    def add(self, text: str, across: int, down: int) -> None:
        row = self.rows[-1]
        column = row[-1][0] + row[-1][1] if row else 0
        while column in self.taken:
            column += 1
        row.append((column, across, text))
        if down > 1:
            self.below |= dict.fromkeys(range(column, column + across), down - 1)

    def __str__(self) -> str:
        """Columns two spaces apart."""
        rows = [[cell for cell in row if cell[2]] for row in self.rows]
        widths: dict[int, int] = {}
        for row in rows:
            for column, across, text in row:
                fits = across == 1 and len(text) <= _WIDEST_COLUMN and "\n" not in text
                widths[column] = max(widths.get(column, 0), len(text) if fits else 0)
        starts, at = {}, 0
        for column in sorted(widths):
            starts[column] = at
            at += widths[column] + 2
        lines = []
        for row in rows:
            line = ""
            for column, _, text in row:
                if len(row) > 1:
                    text = " ".join(text.split("\n"))
                line = line.ljust(max(starts[column], len(line) + 2 if line else 0)) + text
            if line:
                lines.append(line)
        return "\n".join(lines)


def _span(value: str | None, most: int) -> int:
    return min(int(value), most) if value and value.isdecimal() and int(value) else 1


class _Page(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[str] = []
        self.hidden = 0  # depth of the outermost element that is not shown
        self.drawings = 0  # open drawings and formulas
        self.text = _Text()
        self.outer: list[_Text] = []
        self.paragraphs = 0  # open ones
        self.hiding: set[str] = set()  # selectors of style rules that hide
        self.tables: list[_Table] = []
        self.spans: list[tuple[int, int]] = []  # of the open cells
        self.lists: list[int | None] = []

    def _close_to(self, depth: int) -> None:
        while len(self.open) > depth:
            tag = self.open.pop()
            self.drawings -= tag in ("svg", "math")
            self.paragraphs -= tag == "p"
            self._leave(tag)

    def _close(self, tags: frozenset[str] | set[str], within: frozenset[str] | set[str]) -> None:
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth] in tags:
                return self._close_to(depth)
            if self.open[depth] in within:
                return None
        return None

    def _hidden_by_rule(self, tag: str, own: dict[str, str | None]) -> bool:
        names = ["", *("." + name for name in (own.get("class") or "").split()), "#" + (own.get("id") or "")]
        return any(name in self.hiding or tag + name in self.hiding for name in names)

    def _add_style(self, sheet: str) -> None:
        for selectors, rule in _STYLE_RULE.findall(_CONDITIONAL.sub("", sheet)):
            if _NOT_SHOWN.search(rule):
                simple = [m for m in map(_SIMPLE_SELECTOR.fullmatch, map(str.strip, selectors.split(","))) if m and m[0]]
                self.hiding |= {m[1].lower() + m[2] for m in simple}

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open and self.open[-1] == "head" and tag not in _IN_HEAD:
            self._close_to(len(self.open) - 1)
        if self.drawings and tag in _LEAVES_DRAWING:
            self._close({"svg", "math"}, _HTML_WITHIN)
        if tag in _CLOSES:
            self._close(*_CLOSES[tag])
        if tag in _BREAKS and self.paragraphs:  # no block lies in a paragraph
            self._close({"p"}, {"table", "td", "th", "button", "foreignobject"})
        if not self.hidden:
            if tag in _BREAKS or tag == "br":
                self.text.line_break(_BREAKS.get(tag, 1) if tag not in ("ul", "ol") or not self.lists else 1)
        if tag in _VOID:
            return
        self.open.append(tag)
        self.drawings += tag in ("svg", "math")
        self.paragraphs += tag == "p"
        if self.hidden:
            return
        if self.drawings and tag in _LABELS:  # each has a place of its own
            self.text.add(" ")
        own = dict(attrs) if attrs else {}
        if tag in _HIDDEN or (self.drawings and tag in _UNDRAWN) or "hidden" in own or _NOT_SHOWN.search(own.get("style") or "") or (self.hiding and self._hidden_by_rule(tag, own)):
            self.hidden = len(self.open)
        elif tag in ("ul", "ol"):
            self.lists.append(0 if tag == "ol" else None)
        elif tag == "li":
            number = self.lists[-1] if self.lists else None
            if number is not None:
                self.lists[-1] = number = number + 1
            self.text.prefix = "  " * (len(self.lists) - 1) + ("- " if number is None else f"{number}. ")
        elif tag == "table":
            self.tables.append(_Table())
        elif tag == "tr" and self.tables:
            self.tables[-1].start_row()
        elif tag in ("td", "th") and self.tables:
            if not self.tables[-1].rows:
                self.tables[-1].start_row()
            self.spans.append((_span(own.get("colspan"), 1000), _span(own.get("rowspan"), 65534)))
            self.outer.append(self.text)
            self.text = _Text()

    def _leave(self, tag: str) -> None:
        if self.hidden:
            if len(self.open) < self.hidden:
                self.hidden = 0
            return
        if tag in ("ul", "ol") and self.lists:
            self.lists.pop()
        elif tag in ("td", "th") and self.tables and self.outer:
            cell, self.text = str(self.text), self.outer.pop()
            self.tables[-1].add(cell, *self.spans.pop())
        elif tag == "table" and self.tables:
            self.text.add(str(self.tables.pop()), keep=True)
        if tag in _BREAKS:
            self.text.line_break(_BREAKS[tag] if tag not in ("ul", "ol") or not self.lists else 1)

    def handle_endtag(self, tag: str) -> None:
        if tag == "br":
            self.handle_starttag("br", [])
        else:
            # Cells and tables end only with their own tags or what is around them.
            self._close({tag}, set() if tag in ("table", "body", "html") else {"table"} if tag in ("tr", "td", "th", *_TABLE_PARTS) else {"td", "th", "table"})

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1] == "head" and data.strip(" \t\n\r\f"):
            self._close_to(len(self.open) - 1)
        if self.open and self.open[-1] == "style":
            self._add_style(data)
        if not self.hidden:
            self.text.add(data, keep="pre" in self.open)


def visible_text(html: str | None) -> str:
    """The text that a browser would show for ``html``."""
    page = _Page()
    page.feed(html or "")
    page.close()
    page._close_to(0)
    return str(page.text)


def page_texts(pages: DataFrame) -> DataFrame:
    """Per page: page_id and text."""

    def rendered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"page_id": batch["page_id"], "text": [visible_text(h) for h in batch["html"]]})

    kind = pages.schema["page_id"].dataType.simpleString()
    ids = pages.select(F.col("page_id").cast("string"), "html")
    return ids.mapInPandas(rendered, "page_id string, text string").withColumn("page_id", F.col("page_id").cast(kind))
