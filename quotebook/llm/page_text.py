"""Render the visible text of HTML pages the way a reader sees it laid out.

A tree builder keeps the open elements, closes those whose end tags may be left out,
and skips what isn't shown.  Blocks start new lines, lists get bullets or numbers, and
the cells of a table are aligned in columns.  All visible text is kept, navigation and
footers included.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TAG = re.compile(r"<(?:(!--)|[!?]|(/?)([a-zA-Z][^\s/>]{0,99}))")
_QUOTE_OR_END = re.compile(r"[>\"']")
_ATTRIBUTE = re.compile(r"([^\s=/\"']+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_SPACE = re.compile(r"[ \t\r\n\f]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("head script style template noscript title datalist object iframe svg".split())
# Any other tag ends an open head.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
RAW = frozenset("script style textarea title iframe".split())
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure
    footer form header hr html legend li main menu nav ol optgroup option pre section summary table caption ul""".split())
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre table ul ol dl figure".split())
# An opening tag ends these open elements, looking no further up than the given ones.
_CLOSES_P = BLOCKS | PARAGRAPHS
_IMPLIED = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
            "tr": ({"tr", "td", "th", "caption"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}),
            "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"}), "body": ({"head"}, set()),
            **{part: ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"}) for part in ("thead", "tbody", "tfoot")}}
WIDEST = 40   # cells up to this width are padded; longer text runs on


@dataclass
class _Flow:
    """Lines of text under construction: the page, or one table cell."""

    lines: list[str] = field(default_factory=list)
    line: list[str] = field(default_factory=list)
    gap: bool = False      # a blank line is due before the next text
    space: bool = False    # a space is due before the next word
    lead: str = ""         # bullet or number of a list item that has no text yet
    indent: str = ""

    def end_line(self, blank: bool = False) -> None:
        if self.line:
            self.lines.append("".join(self.line))
            self.line = []
        self.space = False
        self.gap |= blank

    def write(self, text: str) -> None:
        if not self.line:
            if self.gap and self.lines:
                self.lines.append("")
            self.gap = False
            self.line.append(self.indent + self.lead)
            self.lead = " " * len(self.lead)
        elif self.space:
            self.line.append(" ")
        self.space = False
        self.line.append(text)


def _aligned(rows: list[list[list[str]]]) -> list[str]:
    """Lay out rows of cells, each a list of lines, in columns two spaces apart."""
    widths: list[int] = []
    for row in rows:
        widths += [0] * (len(row) - len(widths))
        for i, cell in enumerate(row):
            widths[i] = max([widths[i], *(len(line) for line in cell if len(line) <= WIDEST)])
    found = []
    for row in rows:
        for n in range(max(map(len, row), default=0)):
            parts = [cell[n] if n < len(cell) else "" for cell in row]
            found.append("  ".join(p.ljust(w) for p, w in zip(parts, widths)).rstrip())
    return found


class _Tags:
    """The tags of a page, found in time proportional to the page however many of them stay open.

    A ">" in quotes doesn't end a tag, and what looks like a tag but never ends is text.
    Quotes from which no end was found are remembered, so no stretch is searched twice in vain.
    """

    def __init__(self, html: str) -> None:
        self.html, self.last_end = html, html.rfind(">")
        self.vain: set[int] = set()
        self.sign = (0, -1)    # no quote and no ">" lies between these places

    def _next_sign(self, at: int) -> int:
        if not self.sign[0] <= at <= self.sign[1]:
            found = _QUOTE_OR_END.search(self.html, at)
            self.sign = (at, found.start() if found else len(self.html))
        return self.sign[1]

    def _end(self, at: int) -> int:
        """Place behind the ">" that ends the tag which reaches ``at``, or 0."""
        passed = []
        while (place := self._next_sign(at)) < len(self.html):
            if self.html[place] == ">":
                return place + 1
            if place in self.vain:
                break
            passed.append(place)
            at = self.html.find(self.html[place], place + 1) + 1
            if not at:
                break
        self.vain.update(passed)
        return 0

    def after(self, at: int) -> tuple[int, int, str, str, str] | None:
        """``(start, end, slash, tag, attributes)`` of the next tag; comments and declarations have no tag."""
        html = self.html
        while head := _TAG.search(html, at):
            if head[1]:
                end = html.find("-->", head.end())
                end = end + 3 if end >= 0 else len(html)
            elif head.end() > self.last_end:
                end = 0
            else:
                end = self._end(head.end()) if head[3] else html.index(">", head.end()) + 1
            if end:
                return head.start(), end, head[2] or "", (head[3] or "").lower(), html[head.end():end - 1]
            at = head.start() + 1
        return None


def render(html: str) -> str:
    """The visible text of a page."""
    flows = [_Flow()]
    open_tags: list[str] = []
    counts: Counter[str] = Counter()  # open elements by tag
    hidden: list[int] = []            # depths of elements that hide their content
    tables: list[list[list[list[str]]]] = []
    lists: list[int | None] = []      # next number of each open list, None for bullets
    indents: list[tuple[str, str]] = []
    pre = 0

    def text(raw: str) -> None:
        if open_tags and open_tags[-1] == "head" and _SPACE.sub("", raw):
            close_top()
        if hidden or not raw:
            return
        raw, flow = unescape(raw), flows[-1]
        if pre:
            for n, line in enumerate(raw.replace("\r\n", "\n").split("\n")):
                if n:
                    flow.lines.append("".join(flow.line))
                    flow.line = []
                if line:
                    flow.write(line)
            return
        words = _SPACE.sub(" ", raw)
        if words.strip(" "):
            flow.space |= words[0] == " "
            flow.write(words.strip(" "))
            flow.space = words[-1] == " "
        elif words:
            flow.space = True

    def close_cell() -> None:
        cell = flows.pop()
        cell.end_line()
        if not tables[-1]:
            tables[-1].append([])
        tables[-1][-1].append(cell.lines)

    def close_top() -> None:
        nonlocal pre
        tag = open_tags.pop()
        counts[tag] -= 1
        if hidden:
            if hidden[-1] == len(open_tags):
                hidden.pop()
            return
        if tag in ("td", "th") and tables and len(flows) > 1:
            close_cell()
        elif tag == "table":
            rows, flow = tables.pop(), flows[-1]
            for line in _aligned(rows):
                if line:
                    flow.write(line)
                    flow.end_line()
                else:
                    flow.lines.append("")
            flow.gap = True
        elif tag in BLOCKS or tag in PARAGRAPHS:
            flows[-1].end_line(tag in PARAGRAPHS and not (tag in ("ul", "ol") and len(lists) > 1))
            if tag in ("ul", "ol", "menu") and lists:
                lists.pop()
            elif tag == "li" and indents:
                flows[-1].indent, flows[-1].lead = indents.pop()
            elif tag == "pre":
                pre -= 1

    def close_within(ends: set[str], stops: set[str]) -> None:
        """Close the outermost open element of ``ends`` that lies within the nearest of ``stops``."""
        if not any(counts[tag] for tag in ends):
            return
        found = None
        for depth in range(len(open_tags) - 1, -1, -1):
            if open_tags[depth] in stops:
                break
            if open_tags[depth] in ends:
                found = depth
        while found is not None and len(open_tags) > found:
            close_top()

    def close_nearest(tag: str) -> None:
        """An end tag closes the nearest such element, but doesn't reach out of a table's cell."""
        for depth in range(len(open_tags) - 1, -1, -1):
            if open_tags[depth] == tag:
                while len(open_tags) > depth:
                    close_top()
                return
            if open_tags[depth] == "table":
                return

    def open_tag(tag: str, attributes: str) -> None:
        nonlocal pre
        if open_tags and open_tags[-1] == "head" and tag not in IN_HEAD:
            if tag in ("html", "head"):
                return
            close_top()
        if tag in _IMPLIED:
            close_within(*_IMPLIED[tag])
        elif tag in _CLOSES_P and open_tags and open_tags[-1] == "p":
            close_top()
        values = {}
        if attributes and not hidden:
            values = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(attributes)}
        flow = flows[-1]
        if tag in VOID:
            if hidden or "hidden" in values:
                return
            if tag == "br":
                flow.end_line()
            elif tag == "hr":
                flow.end_line(True)
            elif tag == "img" and values.get("alt", "").strip():
                text(values["alt"])
            elif tag == "input" and values.get("type", "text").lower() in ("submit", "button", "text") and values.get("value"):
                text(values["value"])
            return
        open_tags.append(tag)
        counts[tag] += 1
        if hidden:
            return
        if tag in HIDDEN or "hidden" in values or _HIDING_STYLE.search(values.get("style", "")):
            hidden.append(len(open_tags) - 1)
            return
        if tag == "tr" and tables:
            tables[-1].append([])
        elif tag in ("td", "th") and tables:
            flows.append(_Flow())
        elif tag in BLOCKS or tag in PARAGRAPHS:
            flow.end_line(tag in PARAGRAPHS and not (tag in ("ul", "ol") and lists))
            if tag == "table":
                tables.append([])
            elif tag in ("ul", "ol", "menu"):
                start = values.get("start", "1")
                lists.append((int(start) if re.fullmatch(r"-?[0-9]{1,9}", start) else 1) if tag == "ol" else None)
            elif tag == "li":
                indents.append((flow.indent, flow.lead))
                flow.indent += " " * len(flow.lead)
                number = lists[-1] if lists else None
                flow.lead = "- " if number is None else f"{number}. "
                if number is not None:
                    lists[-1] = number + 1
            elif tag == "pre":
                pre += 1

    at, tags = 0, _Tags(html)
    while found := tags.after(at):
        start, end, slash, tag, attributes = found
        text(html[at:start])
        at = end
        if not tag:
            continue
        if slash:
            if tag == "p" and not counts["p"]:
                flows[-1].end_line(True)
            elif counts[tag]:
                close_nearest(tag)
            continue
        open_tag(tag, attributes)
        if tag in RAW and open_tags and open_tags[-1] == tag:
            closing = re.compile(rf"</{tag}[\s/>]", re.I).search(html, at)
            stop = closing.start() if closing else len(html)
            text(html[at:stop])
            at = stop
    text(html[at:])
    while open_tags:
        close_top()
    flows[0].end_line()
    return "\n".join(flows[0].lines).strip("\n")


def page_texts(pages: DataFrame, carry: list[str], html: str = "html") -> DataFrame:
    """``row`` (the columns named by ``carry``) and the visible ``text`` of every page; null for a null page."""
    frame = pages.select(F.struct(*[F.col(f"`{c}`") for c in carry]).alias("row"), F.col(f"`{html}`").cast("string").alias("html"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [None if page is None else render(page) for page in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.string())], ["row", "text"])

    return frame.mapInArrow(run, frame.withColumnRenamed("html", "text").schema)
