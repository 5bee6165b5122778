"""Visible text of web pages, laid out as a reader sees it.

A page becomes a tree first: tags that HTML lets authors leave out are implied, void elements hold nothing, and stray end
tags are ignored. Elements that a browser does not show are left out. Then every element is laid out after its
children: blocks stand on lines of their own, paragraphs and headings have a blank line around them, list items get
a bullet or number and an indent, and table cells line up in columns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lowrank.sources.tables import read_table

#: A cell longer than this does not widen its column; its text is still whole.
WIDEST_COLUMN = 40
MOST_COLUMNS = 1000

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/><]*)((?:[^<>"']|"[^"]*"|'[^']*')*+)>""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
_UNSEEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.I)
_VOID = set("area base br col embed hr img input link meta source track wbr".split())
_RAW = set("script style textarea title".split())
_UNSEEN = set("head script style template noscript title meta link datalist iframe object audio video canvas svg".split())
_SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl table blockquote pre figure".split())
_BLOCK = _SPACED | set("html body div section article aside header footer nav main address form fieldset dt dd li tr caption figcaption "
                       "details summary hr br center menu legend option thead tbody tfoot".split())
#: What a start tag closes when it is open, and the elements that shield it.
_CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
    "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"tr"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot"}, {"table"}), "tfoot": ({"thead", "tbody"}, {"table"}), "body": ({"head"}, set()),
}
_PARAGRAPH = ({"p"}, {"table", "td", "th", "li", "div", "section", "article", "body"})


class _Element:
    __slots__ = ("tag", "attributes", "children", "parent")

    def __init__(self, tag: str, attributes: dict[str, str], parent: _Element | None):
        self.tag, self.attributes, self.parent = tag, attributes, parent
        self.children: list = []  # texts, breaks (0: <br>, 1: new line, 2: blank line), line blocks, table rows and lists of these


def _close(element: _Element, tags: set[str], shields: set[str]) -> _Element:
    """The parent of the nearest open element among `tags`, or `element` if a shield comes first."""
    at: _Element | None = element
    while at is not None and at.tag not in shields:
        if at.tag in tags and at.parent is not None:
            return at.parent
        at = at.parent
    return element


def parse(page: str) -> list[_Element]:
    """All elements of a page in the order of their start tags; the first is the root."""
    root = at = _Element("html", {}, None)
    elements, position = [root], 0
    opened = {"html": 1}
    while found := _MARKUP.search(page, position):
        if found.start() > position:
            at.children.append(unescape(page[position : found.start()]))
        position = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if found[1]:
            if opened.get(tag):  # an end tag without a start tag is ignored
                at = _close(at, {tag}, {"table"} if tag in ("td", "th", "tr", "li", "p", "div", "b", "i", "a", "span") else set())
            continue
        if tag in ("html", "body") and opened.get(tag):
            continue
        tags, shields = _CLOSES.get(tag, _PARAGRAPH if tag in _BLOCK and tag != "br" else (set(), set()))
        if tags:
            at = _close(at, tags, shields)
        if tag in ("td", "th") and at.tag != "tr":
            at = _add(at, "tr", {}, elements)
        attributes = {m[1].lower(): (m[2] or "").strip("\"'") for m in _ATTRIBUTE.finditer(found[3])} if found[3] else {}
        new = _add(at, tag, attributes, elements)
        if tag in _RAW:
            end = re.compile(f"</{tag}", re.I).search(page, position)
            stop = end.start() if end else len(page)
            new.children.append(unescape(page[position:stop]))
            position = page.find(">", stop) + 1 or len(page)
        elif tag not in _VOID:
            at = new
            opened[tag] = 1
    if position < len(page):
        at.children.append(unescape(page[position:]))
    return elements


def _add(parent: _Element, tag: str, attributes: dict[str, str], elements: list[_Element]) -> _Element:
    new = _Element(tag, attributes, parent)
    elements.append(new)
    parent.children.append(new.children)
    return new


def _flat(items: list) -> Iterator:
    waiting = [iter(items)]
    while waiting:
        for item in waiting[-1]:
            if isinstance(item, list):
                waiting.append(iter(item))
                break
            yield item
        else:
            waiting.pop()


def _lines(items: list) -> list[str]:
    """Lay out texts, breaks and blocks of finished lines."""
    out: list[str] = []
    text: list[str] = []
    gap = 0
    for item in [*_flat(items), 1]:
        if isinstance(item, str):
            text.append(item)
            continue
        new = [" ".join("".join(text).split())] if text else []
        text = []
        for lines in (new if new and new[0] else [], _table([item[1]]) if isinstance(item, tuple) and item[0] == "row" else
                      item[1] if isinstance(item, tuple) else []):
            if lines:
                if gap == 2 and out:
                    out.append("")
                out += lines
                gap = 1
        if isinstance(item, int):
            gap = max(gap, item)
    return out


def _preformatted(items: list) -> list:
    """Plain text as blocks of its own lines with their spacing; finished blocks and the breaks around them stay."""
    out: list = []
    for plain, run in groupby(_flat(items), lambda x: isinstance(x, str) or x == 0):
        if not plain:
            out += run
            continue
        text = "".join(x if isinstance(x, str) else "\n" for x in run)
        if text.strip():
            out.append(("lines", (text if out else text.lstrip("\n")).removesuffix("\n").split("\n")))
    if out and isinstance(out[-1], tuple) and out[-1][0] == "lines":
        out[-1] = ("lines", "\n".join(out[-1][1]).rstrip("\n").split("\n"))
    return out


def _table(rows: list[list[tuple[int, list[str]]]]) -> list[str]:
    """Rows of cells (columns spanned, lines) with the columns lined up."""
    widths: dict[int, int] = {}
    for row in rows:
        column = 0
        for span, lines in row:
            if span == 1:
                widths[column] = max([widths.get(column, 0), *(len(x) for x in lines if len(x) <= WIDEST_COLUMN)])
            column += span
    out = []
    for row in rows:
        for number in range(max([len(lines) for _, lines in row], default=0)):
            line, column = "", 0
            for span, lines in row:
                width = sum(widths.get(c, 0) + 2 for c in range(column, column + span))
                line += (lines[number] if number < len(lines) else "").ljust(width - 2) + "  "
                column += span
            out.append(line.rstrip())
    return out


def _unseen(element: _Element) -> bool:
    attributes = element.attributes
    return element.tag in _UNSEEN or bool(attributes) and (
        "hidden" in attributes or bool(_UNSEEN_STYLE.search(attributes.get("style", ""))))


def page_text(page: str | None) -> str:
    """The visible text of a page; a null page has none."""
    elements = parse(page or "")
    for element in reversed(elements):  # children come after their parents, so they are laid out before them
        tag, own = element.tag, element.children
        if _unseen(element):
            own.clear()
        elif tag in ("td", "th"):
            span = element.attributes.get("colspan", "1")
            columns = min(max(int(span), 1), MOST_COLUMNS) if span.isdecimal() and len(span) < 6 else 1
            own[:] = [("cell", (columns, _lines(own)))]
        elif tag == "tr":
            parts = list(_flat(own))
            loose = [x for x in parts if not (isinstance(x, tuple) and x[0] == "cell")]
            own[:] = [*loose, ("row", [x[1] for x in parts if isinstance(x, tuple) and x[0] == "cell"])]
        elif tag == "table":
            parts = list(_flat(own))
            loose = [x for x in parts if not (isinstance(x, tuple) and x[0] == "row")]
            own[:] = [2, *loose, 1, ("lines", _table([x[1] for x in parts if isinstance(x, tuple) and x[0] == "row"])), 2]
        elif tag == "pre":
            own[:] = [2, *_preformatted(own), 2]
        elif tag == "br":
            own[:] = [0]
        elif tag in ("ul", "ol"):
            number, marked = 0, []
            for child in own:
                item = child[0] if isinstance(child, list) and len(child) == 1 else None
                if isinstance(item, tuple) and item[0] == "item":
                    number += 1
                    mark = f"{number}. " if tag == "ol" else "- "
                    marked.append(("lines", [(mark if i == 0 else " " * len(mark)) + x if x else x for i, x in enumerate(item[1])]))
                else:
                    marked.append(child)
            nested = element.parent is not None and element.parent.tag == "li"
            own[:] = [1 if nested else 2, marked, 1 if nested else 2]
        elif tag == "li":
            lines = _lines(own)
            listed = element.parent is not None and element.parent.tag in ("ul", "ol")
            own[:] = [("item" if listed else "lines", lines)] if lines else []
        elif tag in _BLOCK:
            space = 2 if tag in _SPACED else 1
            own.insert(0, space)
            own.append(space)
    return "\n".join(_lines(elements[0].children))


def _render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [page_text(page) for page in batch["html"].to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
            ["page_id", "url", "text", "n_chars"])


def visible_text(pages: DataFrame) -> DataFrame:
    """The visible text of `pages` (page_id, url, html): one row per input row with page_id, url, text and n_chars.

    A null or empty page has an empty text. Other columns are ignored.
    """
    return pages.select("page_id", "url", "html").mapInArrow(_render, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every page."""
    return visible_text(read_table(spark, folder, "pages"))
