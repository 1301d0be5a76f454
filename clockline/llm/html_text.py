"""Visible text of HTML pages, laid out as a browser would set it.

A small tree builder supplies the end tags that HTML lets authors leave out.
Rendering keeps block spacing, line breaks, list markers and preformatted
text, aligns the cells of tables, and skips what a page does not show.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

VOID = set("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = set("head script style template noscript title datalist iframe audio video canvas".split())
#: Parts of drawings and formulas that are not shown themselves.
UNDRAWN = {"svg": set("defs desc metadata symbol".split()), "math": {"annotation", "annotation-xml"}}
RAW = set("script style textarea title noscript iframe template".split())
#: Blocks, with the blank lines around them.
BLOCKS = dict.fromkeys("p h1 h2 h3 h4 h5 h6 ul ol dl pre table blockquote figure".split(), 1) | dict.fromkeys(
    "html body div article section nav header footer main aside address li dt dd tr form fieldset figcaption details summary caption hr center".split(), 0
)
#: Boxes with lines of their own that may stand within a paragraph.
BOXES = set("textarea select option optgroup text".split())
#: An open element ends when one of these begins ...
ENDED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option", "optgroup"},
    "tr": {"tr", "tbody", "thead", "tfoot"}, "td": {"td", "th", "tr", "tbody", "tfoot"}, "th": {"td", "th", "tr", "tbody", "tfoot"},
    "thead": {"tbody", "tfoot"}, "tbody": {"tbody", "tfoot"}, "head": {"body"}, "p": set(BLOCKS) - {"html", "body", "tr"},
}
#: ... unless one of these stands between.
BARRIERS = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"table"}, "th": {"table"}, "thead": {"table"}, "tbody": {"table"}}
#: What each part of a table stands in, from the inside out. It ends whatever else is open in the table.
PLACES = dict.fromkeys("tbody thead tfoot caption colgroup".split(), ("table",)) | {
    "col": ("colgroup", "table"), "tr": ("tbody", "thead", "tfoot", "table"),
} | dict.fromkeys(("td", "th"), ("tr", "tbody", "thead", "tfoot", "table"))
#: Parts of a table that hold no text of their own.
FRAME = set("table tbody thead tfoot colgroup tr".split())
DEEPEST = 200

MARKUP = re.compile(r"<(?:!--|(/?)(?=([a-zA-Z]))|[!?/])")
REST_OF_TAG = re.compile(r"([^\s/>\"']++)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>")
TAG_SIGNS = re.compile(r"[>\"']")
ATTRIBUTE = re.compile(r"([^\s=/]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|(\S+)))?")
BLANKS = re.compile(r"[ \t\n\r\f]+")


class Node:
    __slots__ = ("tag", "children", "shown", "inked", "start")

    def __init__(self, tag: str, attributes: str = "", inked: bool = True):
        """`shown`: it takes part in the layout. `inked`: its own text can be seen, which elements inside may change."""
        self.tag, self.shown, self.inked, self.start = tag, True, inked, 1
        self.children: list[Node | str] = []
        if not attributes:
            return
        values: dict[str, str] = {}
        for name, *value in ATTRIBUTE.findall(attributes):
            values.setdefault(name.lower(), unescape("".join(value)))
        style = {k.strip().lower(): v.split("!")[0].strip().lower() for k, _, v in (x.partition(":") for x in values.get("style", "").split(";"))}
        self.shown = style["display"] != "none" if style.get("display") else "hidden" not in values
        if tag == "object" and values.get("data"):  # what it holds stands in for missing data only
            self.shown = False
        if style.get("visibility") in ("hidden", "collapse", "visible"):
            self.inked = style["visibility"] == "visible"
        if tag == "ol" and (number := re.match(r"\s*(\d+)", values.get("start", ""))):
            self.start = int(number[1])


class Markup:
    """Reads a page tag by tag, in time in proportion to its length, however broken it is."""

    def __init__(self, html: str):
        self.html, self.last = html, html.rfind(">")
        self.places: list[int] = []
        self.endless = [False]

    def next(self, at: int) -> tuple[int, int, str, str, str] | None:
        """The first tag or comment from `at` on: start, end, "/" of an end tag, name (none for comments), attributes.

        What begins like a tag but never ends is text.
        """
        while found := MARKUP.search(self.html, at):
            start, at = found.span()
            if found[0] == "<!--":
                end = self.html.find("-->", at)
                return start, end + 3 if end >= 0 else len(self.html), "", "", ""
            if at > self.last:
                continue
            if found[2] and not self.endless[bisect_left(self.places, at)]:
                if rest := REST_OF_TAG.match(self.html, at):
                    return start, rest.end(), found[1], rest[1].lower(), rest[2]
                self.find_endless(at)
            if found[1] or not found[2]:  # an end tag with a stray quote, or a declaration
                return start, self.html.index(">", at) + 1, "", "", ""
        return None

    def find_endless(self, start: int) -> None:
        """Note for each quote and `>` from `start` on whether a tag that meets it first never ends.

        One pass from the end of the page backwards: a quote leads to what follows its partner.
        """
        signs = [(m.start(), m[0]) for m in TAG_SIGNS.finditer(self.html, start)]
        self.places, self.endless = [place for place, _ in signs], [True] * (len(signs) + 1)
        partner: dict[str, int] = {}
        for i in range(len(signs) - 1, -1, -1):
            sign = signs[i][1]
            self.endless[i] = sign != ">" and (sign not in partner or self.endless[partner[sign] + 1])
            partner[sign] = i


def parse(html: str) -> Node:
    """The page as a tree, with implied end tags supplied. Elements nested deeper than DEEPEST become siblings."""
    root = Node("html")
    stack, at, page = [root], 0, Markup(html)
    while found := page.next(at):
        start, end, closing, tag, attributes = found
        if start > at:
            add(stack, unescape(html[at:start]))
        at = end
        if not tag:
            continue
        if closing:
            close(stack, {tag}, BARRIERS.get(tag, {"td", "th", "table"} if tag not in ("table", "tr", "tbody", "thead", "tfoot") else set()))
            continue
        for kind in ENDED_BY:
            if tag in ENDED_BY[kind]:
                close(stack, {kind}, BARRIERS.get(kind, {"td", "th", "li", "div", "blockquote", "table", "svg"}))
        if tag in PLACES and table_at(stack):
            while stack[-1].tag not in PLACES[tag]:
                stack.pop()
            if tag in ("td", "th") and stack[-1].tag != "tr":
                stack[-1].children.append(row := Node("tr", inked=stack[-1].inked))
                stack.append(row)
        elif tag == "table" and stack[-1].tag in FRAME:
            close(stack, {"table"}, set())
        node = Node(tag, attributes, stack[-1].inked)
        if any(tag in UNDRAWN[kind] and any(n.tag == kind for n in stack) for kind in UNDRAWN):
            node.shown = False
        add(stack, node)
        if tag in RAW:
            end = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
            add([node], unescape(html[at : end.start() if end else len(html)]))
            at = end.end() if end else len(html)
        elif tag not in VOID and not attributes.endswith("/") and len(stack) < DEEPEST:
            stack.append(node)
    add(stack, unescape(html[at:]))
    return root


def table_at(stack: list[Node]) -> int:
    """Place of the innermost open table; 0 for none."""
    return next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == "table"), 0)


def add(stack: list[Node], child: Node | str) -> None:
    """Put `child` into the innermost open element, or before the open table if it has no place in that."""
    parent, last = stack[-1], len(stack[-1].children)
    stray = child.strip() if isinstance(child, str) else child.tag not in PLACES
    if parent.tag in FRAME and stray and (at := table_at(stack)):
        parent = stack[at - 1]
        last = len(parent.children) - 1
    if parent.inked or isinstance(child, Node):
        parent.children.insert(last, child)


def close(stack: list[Node], tags: set[str], barriers: set[str]) -> None:
    """Close the innermost open element of `tags`, and all inside it, if no barrier is in between."""
    for i in range(len(stack) - 1, 0, -1):
        if stack[i].tag in tags:
            del stack[i:]
            return
        if stack[i].tag in barriers:
            return


class Page:
    """Text laid out line by line: `gap` counts the line breaks due before the next text."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.gap, self.space, self.indent, self.marker = 0, False, "", ""

    def block(self, blank: int) -> None:
        self.gap, self.space = max(self.gap, 1 + blank), False

    def text(self, text: str) -> None:
        words = BLANKS.sub(" ", text)
        if words[:1] == " ":
            self.space, words = True, words[1:]
        if words:
            self.write((" " if self.space and not self.gap and self.parts else "") + words.rstrip(" "))
            self.space = words[-1] == " "

    def write(self, text: str) -> None:
        if self.gap or not self.parts:
            self.parts.append("\n" * (self.gap if self.parts else 0) + self.indent[: len(self.indent) - len(self.marker)] + self.marker)
            self.gap, self.marker = 0, ""
        self.parts.append(text)

    def render(self, node: Node) -> None:
        tag = node.tag
        if tag in HIDDEN or not node.shown:
            return
        if tag == "br":
            self.gap, self.space = self.gap + 1, False
            return
        blank = BLOCKS.get(tag, 0 if tag in BOXES else None)
        if blank is not None:
            nested = tag in ("ul", "ol") and self.indent
            self.block(0 if nested else blank)
        if tag == "table":
            self.table(node)
        elif tag in ("pre", "textarea"):
            lines = "".join(strings(node)).strip("\n").split("\n")
            for line in lines if any(lines) else []:
                self.write(line)
                self.gap += 1
        else:
            number, indent = node.start, self.indent
            for child in node.children:
                if isinstance(child, str):
                    self.text(child)
                elif child.tag == "li" and child.shown:
                    self.marker = f"{number}. " if tag == "ol" else "- "
                    self.indent, number = indent + " " * len(self.marker), number + 1
                    self.render(child)
                    self.indent, self.marker = indent, ""
                else:
                    self.render(child)
        if blank is not None:
            self.block(0 if nested else blank)

    def table(self, node: Node) -> None:
        """Rows as lines, their cells padded to the width of the column."""
        rows, waiting = [], [node]
        while waiting:
            part = waiting.pop()
            if not part.shown:
                continue
            if part.tag == "tr":
                cells = [c for c in part.children if isinstance(c, Node) and c.shown]
                rows.append([" ".join(visible_text(c).split()) for c in cells])
            elif part.tag == "caption":
                self.render(part)
            else:
                waiting += [c for c in reversed(part.children) if isinstance(c, Node)]
        widths = [max(len(r[i]) for r in rows if i < len(r)) for i in range(max(map(len, rows), default=0))]
        for row in rows:
            if line := "  ".join(c.ljust(w) for c, w in zip(row, widths)).rstrip():
                self.write(line)
                self.gap += 1


def strings(node: Node) -> Iterator[str]:
    for child in node.children:
        if isinstance(child, str):
            yield child
        elif child.shown and child.tag not in HIDDEN:
            yield "\n" if child.tag == "br" else "".join(strings(child))


def visible_text(node: Node) -> str:
    page = Page()
    for child in node.children:
        page.text(child) if isinstance(child, str) else page.render(child)
    return "".join(page.parts)


def html_to_text(html: str | None) -> str:
    """All visible text of a page; empty for null."""
    return visible_text(parse(html)) if html else ""


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every row of (page_id, url, html, ...).

    A null or empty page has an empty text; repeated rows stay; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = pa.array([html_to_text(h) for h in batch.column("html").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), text], ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string")
