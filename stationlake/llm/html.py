"""The visible text of web pages, laid out as a browser would show it.

A tree builder adds the end tags that HTML lets authors leave out and drops
what is not displayed. The renderer keeps the spacing of blocks, marks list
items and lines up table cells.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Generator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

from stationlake.llm.tables import with_text_columns

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("head title script style template noscript iframe object svg math datalist audio video canvas".split())
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl menu blockquote pre table figure hr".split())
BLOCKS = SPACED | frozenset(
    "address article aside body details dialog dd div dt fieldset figcaption footer form header hgroup html legend li "
    "main nav option search section summary caption tr".split())
CELLS = frozenset({"td", "th"})
LISTS = frozenset({"ul", "ol", "menu"})

# A start tag ends these open elements, unless one of the second set lies between.
_ITEM, _DEFINITION = (frozenset({"li"}), LISTS), (frozenset({"dt", "dd"}), frozenset({"dl"}))
_ROW = (CELLS | {"tr", "caption"}, frozenset({"table"}))
_PART = (_ROW[0] | {"thead", "tbody", "tfoot"}, frozenset({"table"}))
IMPLIED_ENDS = {"li": _ITEM, "dt": _DEFINITION, "dd": _DEFINITION, "tr": _ROW, "thead": _PART, "tbody": _PART, "tfoot": _PART,
                "td": (CELLS | {"caption"}, frozenset({"table", "tr"})), "th": (CELLS | {"caption"}, frozenset({"table", "tr"})),
                "option": (frozenset({"option"}), frozenset({"select"})), "body": (frozenset({"head"}), frozenset())}
_ENDS_P = (frozenset({"p"}), CELLS | {"table", "caption", "button", "object"})
SCOPES = CELLS | {"table", "caption"}
TABLE_PARTS = frozenset("table caption thead tbody tfoot tr td th".split())

MAX_SPAN = 1000  # columns, as browsers allow
MAX_NESTED = 30  # lists and tables nested deeper keep their text and lines, without marks and columns
MAX_COLUMN = 60  # longer cells overflow their column, so that padding stays small

_SPACE = re.compile(r"[ \t\n\r\f]+")
_NO_DISPLAY = re.compile(r"display\s*:\s*none", re.I)
_VISIBILITY = re.compile(r"visibility\s*:\s*(visible|hidden|collapse)", re.I)


@dataclass(slots=True)
class Element:
    tag: str
    attributes: dict[str, str | None]
    children: list[Element | str] = field(default_factory=list)

    def is_displayed(self) -> bool:
        """Whether it takes part in the layout. If not, nothing in it can be visible."""
        a = self.attributes
        return self.tag not in HIDDEN and not ("hidden" in a or a.get("style") and _NO_DISPLAY.search(a["style"]))

    def shows(self, outside: bool) -> bool:
        """Whether its own text is visible. Elements inherit this and may change it back."""
        found = _VISIBILITY.findall(self.attributes.get("style") or "")
        return found[-1].lower() == "visible" if found else outside

    def span(self, name: str) -> int:
        value = self.attributes.get(name) or ""
        return max(1, min(int(value), MAX_SPAN)) if re.fullmatch("[0-9]{1,9}", value) else 1


class TreeBuilder(HTMLParser):
    """Builds the element tree; ``root`` holds it after ``close``."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("html", {})
        self.open = [self.root]
        self.times = Counter()  # how many elements of each tag are open

    def _close_nearest(self, tags: frozenset[str], within: frozenset[str]) -> bool:
        if not any(self.times[tag] for tag in tags):
            return False
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag in tags:
                self.times.subtract(e.tag for e in self.open[k:])
                del self.open[k:]
                return True
            if self.open[k].tag in within:
                return False
        return False

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            self._close_nearest(*_ENDS_P)
        if tag in IMPLIED_ENDS:
            while self._close_nearest(*IMPLIED_ENDS[tag]):
                pass
        element = Element(tag, dict(attrs))
        self.open[-1].children.append(element)
        if tag not in VOID:
            self.open.append(element)
            self.times[tag] += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag == "br":
            self.handle_starttag(tag, [])
        elif tag != "html":
            self._close_nearest(frozenset({tag}), frozenset({"table"}) if tag in TABLE_PARTS else SCOPES)

    def parse_marked_section(self, i, report=1):
        """Sections such as <![if]> are comments in HTML, up to the next >."""
        return self.parse_bogus_comment(i)

    def handle_data(self, data):
        self.open[-1].children.append(data)


def run(task: Generator):
    """Run a generator that yields the generators it waits for, as nested calls but on a stack of its own."""
    stack, value = [task], None
    while stack:
        try:
            stack.append(stack[-1].send(value))
            value = None
        except StopIteration as done:
            stack.pop()
            value = done.value
    return value


class Layout:
    """Lines of text under construction; a blank line is owed between spaced blocks."""

    def __init__(self, shown: bool = True, nested: int = 0):
        self.lines: list[str] = []
        self.inline: list[str] = []
        self.owed = False
        self.shown = shown
        self.nested = nested

    def text(self, data: str) -> None:
        if self.shown:
            self.inline.append(data)

    def end_line(self, force: bool = False) -> None:
        line = _SPACE.sub(" ", "".join(self.inline)).strip(" ")
        self.inline = []
        if line or force:
            self.add([line])

    def add(self, lines: list[str]) -> None:
        if self.owed and self.lines and self.lines[-1]:
            self.lines.append("")
        self.owed = False
        self.lines += lines

    def element(self, e: Element):
        if not e.is_displayed():
            return
        if e.tag == "br":
            self.end_line(force=True)
            return
        outside, self.shown = self.shown, e.shows(self.shown)
        block = e.tag in BLOCKS
        if block:
            self.end_line()
            self.owed |= e.tag in SPACED
        if e.tag == "pre":
            text = preformatted(e, self.shown).strip("\n")
            if text.strip():
                self.add([line.rstrip() for line in text.split("\n")])
        elif e.tag == "table" and self.nested < MAX_NESTED:
            yield self.table(e)
        elif e.tag in LISTS and self.nested < MAX_NESTED:
            yield self.items(e)
        else:
            yield self.content(e)
        if block:
            self.end_line()
            self.owed |= e.tag in SPACED
        elif e.tag in CELLS:
            self.inline.append(" ")
        self.shown = outside

    def content(self, e: Element):
        for child in e.children:
            if isinstance(child, str):
                self.text(child)
            else:
                yield self.element(child)

    def inner(self, e: Element):
        """The lines of an element that is laid out on its own."""
        inner = Layout(e.shows(self.shown), self.nested + 1)
        yield inner.content(e)
        inner.end_line()
        return inner.lines

    def items(self, e: Element):
        """List items with a dash or their number, and what they hold indented below it."""
        start = e.attributes.get("start") or ""
        number = int(start) if re.fullmatch(r"-?[0-9]{1,9}", start) else 1
        for child in e.children:
            if isinstance(child, str):
                self.text(child)
            elif child.tag != "li":
                yield self.element(child)
            elif child.is_displayed():
                self.end_line()
                mark = f"{number}. " if e.tag == "ol" else "- "
                number += 1
                if lines := (yield self.inner(child)):
                    self.add([f"{mark if k == 0 else ' ' * len(mark)}{line}".rstrip() for k, line in enumerate(lines)])
        self.end_line()

    def row(self, tr: Element, taken: dict[int, int]):
        """The cells of a row, each in its column. ``taken`` tells for how many more rows cells from above fill a column."""
        cells: list[list[str]] = []

        def skip():
            while taken.get(len(cells), 0):
                taken[len(cells)] -= 1
                cells.append([])

        shown = tr.shows(self.shown)
        for c in tr.children:
            if isinstance(c, str):
                if c.strip() and shown:
                    skip()
                    cells.append([_SPACE.sub(" ", c).strip(" ")])
            elif c.is_displayed():
                skip()
                inside = Layout(shown, self.nested)
                lines, rows = (yield inside.inner(c)), c.span("rowspan")
                for column in range(len(cells), len(cells) + c.span("colspan")):
                    taken[column] = rows - 1
                    cells.append([])
                cells[-c.span("colspan")] = lines
        for column in taken:  # those behind the last cell
            taken[column] -= column >= len(cells) and taken[column] > 0
        return cells

    def table(self, e: Element):
        """Rows of cells whose columns begin below each other."""
        rows: list[list[list[str]]] = []
        parts, taken = [e], {}
        while parts:
            part = parts.pop()
            if part.tag == "tr":
                rows.append((yield self.row(part, taken)))
                continue
            if part.tag in ("thead", "tbody", "tfoot"):
                taken = {}
            inner = []
            for c in part.children:
                if isinstance(c, Element) and c.tag in TABLE_PARTS and c.tag != "caption":
                    inner += [c] if c.is_displayed() else []
                elif isinstance(c, str):  # what has no place in a table comes before it, as the caption does
                    self.text(c)
                else:
                    yield self.element(c)
            parts += reversed(inner)
        self.end_line()
        widths: list[int] = []
        for cells in rows:
            widths += [0] * (len(cells) - len(widths))
            for k, cell in enumerate(cells):
                widths[k] = max([widths[k], *(len(line) for line in cell if len(line) <= MAX_COLUMN)])
        for cells in rows:
            for line in range(max(map(len, cells), default=0)):
                shown = [cell[line] if line < len(cell) else "" for cell in cells]
                self.add(["  ".join(x.ljust(w) for x, w in zip(shown, widths, strict=False)).rstrip()])


def preformatted(e: Element, shown: bool) -> str:
    """The visible text of an element with its own line breaks; blocks in it begin and end lines."""
    found: list[str] = []
    left: list[tuple[Element | str, bool]] = [(c, shown) for c in reversed(e.children)]
    while left:
        part, shown = left.pop()
        if part == "":  # an edge of a block
            found += ["\n"] if found and not found[-1].endswith("\n") else []
        elif isinstance(part, str):
            found += [part] if shown else []
        elif part.tag == "br":
            found.append("\n")
        elif part.is_displayed():
            edge = [("", shown)] if part.tag in BLOCKS else []
            left += [*edge, *((c, part.shows(shown)) for c in reversed(part.children)), *edge]
    return "".join(found)


def visible_text(html: str | None) -> str:
    """The whole visible text of a page. Null and empty pages have none; broken markup is read as browsers do."""
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return "\n".join(run(Layout().inner(builder.root))).strip("\n")


def extract_text(pages: DataFrame, html_column: str = "html", keep: list[str] | None = None) -> DataFrame:
    """``pages`` with ``text``, the visible text of each page."""
    return with_text_columns(pages, html_column, "text string", lambda: lambda pages: [
        pa.array(map(visible_text, pages.to_pylist()), pa.string())], keep)
