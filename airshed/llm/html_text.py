"""Visible text of web pages, laid out as a reader sees it.

A tree is built from the tags first, with the end tags that HTML implies: a new
paragraph, list item, row or cell closes the one before it, and the first content
of the page closes the head.  Hidden parts (head,
scripts, ``hidden``, ``display: none`` and the like) are left out; all other text
stays.  Blocks begin on a new line, paragraphs, headings, lists and tables are set
off by an empty one, list items are marked and indented, and the cells of a table
are aligned.

A null page gives null, an empty one an empty text.  Broken markup never fails:
stray end tags are ignored, open elements end with the page, and a tag with an open
quote ends at the next ``>``.  Time grows with the length of a page only.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from airshed.llm.blocks import with_fields

TAG, PLAIN_TAG = (
    re.compile(rf"<!--.*?(?:-->|$)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)({attributes})>", re.S)
    for attributes in (r"""(?:[^"'>]++|"[^"]*"|'[^']*')*+""", "[^>]*")
)
VOID = set("area base br col embed hr img input link meta source track wbr".split())
RAW = set("script style textarea title iframe noembed noframes xmp".split())
HIDDEN = set("head script style title template noscript iframe noembed noframes object datalist svg audio video canvas".split())
SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure hr".split())
BLOCKS = SPACED | set("address article aside body dd details div dt fieldset figcaption footer form header html legend li main nav option section summary tr caption".split())
CLOSED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}, "td": {"td", "th"}, "th": {"td", "th"},
    "tr": {"tr", "td", "th"}, "tbody": {"tbody", "thead", "tr", "td", "th"}, "tfoot": {"tbody", "thead", "tr", "td", "th"}, "body": {"head"},
}
"""Open elements that a start tag ends, up to the list or table that holds them."""
SCOPES = {"ul", "ol", "dl", "table", "select"}
IN_HEAD = set("base basefont bgsound link meta noframes noscript script style template title".split())
"""Elements that may stand in the head; any other one, and text, ends it."""
MAY_HIDE = re.compile(r"hidden|style", re.I)
ATTRIBUTE = re.compile(r"""([^\s/>=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>"']*))?""")
DECLARATION = re.compile(r"""(?<![\w-])([\w-]++)\s*:((?:[^;"'(]|"[^"]*"|'[^']*'|\([^)]*\))*)""")
SPACES = re.compile(r"[ \t\n\r\f]+")


class Node:
    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: str = ""):
        self.tag, self.attributes, self.children = tag, attributes, []


def parse(page: str) -> Node:
    """The tree of a page; children are nodes and strings."""
    root = Node("")
    path, opened = [root], Counter()
    at, done, last, tags = 0, 0, page.rfind(">"), TAG

    def close(depth: int) -> None:
        opened.subtract(x.tag for x in path[depth:])
        del path[depth:]

    def close_within_scope(tags: set[str]) -> None:
        if any(opened[x] > 0 for x in tags):
            last = None
            for depth in range(len(path) - 1, 0, -1):
                if path[depth].tag in SCOPES:
                    break
                if path[depth].tag in tags:
                    last = depth
            if last:
                close(last)

    def leave_head() -> None:
        if path[-1].tag == "head":
            close(next(i for i, x in enumerate(path) if x.tag == "head"))

    def add_text(text: str) -> None:
        if text.strip(" \t\n\r\f"):
            leave_head()
        path[-1].children.append(text)

    while (at := page.find("<", max(at, done))) >= 0 and (at < last or page.startswith("<!--", at)):
        match = tags.match(page, at)
        if match is None and (match := PLAIN_TAG.match(page, at)):
            tags = PLAIN_TAG  # a quote stays open to the end of the page, so quotes mean nothing from here on
        if match is None:
            at += 1
            continue
        if at > done:
            add_text(unescape(page[done:at]))
        done, (end, tag, attributes) = match.end(), match.groups()
        if not tag:
            continue
        tag = tag.lower()
        if end:
            if opened[tag] > 0:
                close(next(i for i in range(len(path) - 1, 0, -1) if path[i].tag == tag))
            continue
        if tag not in IN_HEAD:
            leave_head()
        if tag in BLOCKS:
            close_within_scope({"p"})
        if tag in CLOSED_BY:
            close_within_scope(CLOSED_BY[tag])
        node = Node(tag, attributes)
        path[-1].children.append(node)
        if tag in RAW:
            stop = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, done)
            node.children.append(unescape(page[done : stop.start() if stop else len(page)]))
            done = stop.end() if stop else len(page)
        elif tag not in VOID and not attributes.endswith("/"):
            path.append(node)
            opened[tag] += 1
    if done < len(page):
        add_text(unescape(page[done:]))
    return root


def invisible(attributes: str) -> bool:
    """Whether an element's attributes hide it: ``hidden``, or a style without display or visibility."""
    if not MAY_HIDE.search(attributes):
        return False
    values: dict[str, str] = {}
    for name, value in ATTRIBUTE.findall(attributes):
        values.setdefault(name.lower(), value[1:-1] if value[:1] in ("'", '"') else value)
    style: dict[str, str] = {}
    for name, value in DECLARATION.findall(unescape(values.get("style", "")).lower()):
        value, important, _ = value.partition("!")
        if important or not style.get(name, "").endswith("!"):
            style[name] = value.strip() + important
    return "hidden" in values or style.get("display", "").rstrip("!") == "none" or style.get("visibility", "").rstrip("!") == "hidden"


class Lines:
    """Text under construction, with pending breaks and spaces."""

    def __init__(self):
        self.parts, self.breaks, self.space = [], 0, False

    def add(self, text: str) -> None:
        if self.parts and self.breaks:
            self.parts.append("\n" * self.breaks)
        elif self.parts and self.space:
            self.parts.append(" ")
        self.parts.append(text)
        self.breaks, self.space = 0, False

    def flow(self, text: str) -> None:
        words = SPACES.sub(" ", text)
        self.space |= words[:1] == " "
        if words.strip(" "):
            self.add(words.strip(" "))
            self.space = words[-1] == " "

    def text(self) -> str:
        return "".join(self.parts)


def visible_text(page: str) -> str:
    """Lay out a page; works through the tree with a list of steps, so depth is no limit."""
    out, tables, lists, kept = [Lines()], [], [], 0
    steps: list = [(parse(page), True)]
    while steps:
        node, enter = steps.pop()
        if isinstance(node, str):
            out[-1].add(node.strip("\n")) if kept and node.strip() else out[-1].flow(node)
            continue
        tag = node.tag
        if enter:
            if tag in HIDDEN or invisible(node.attributes):
                continue
            steps.append((node, False))
            steps.extend((x, True) for x in reversed(node.children))
        if tag in BLOCKS:
            out[-1].breaks = max(out[-1].breaks, 2 if tag in SPACED and len(lists) <= (tag in ("ul", "ol") and enter is False) else 1)
        if tag == "br" and enter:
            out[-1].breaks = min(2, out[-1].breaks + 1)
        elif tag == "pre":
            kept += 1 if enter else -1
        elif tag in ("ul", "ol"):
            lists.append([tag, 0]) if enter else lists.pop()
        elif tag == "li" and enter:
            if lists:
                lists[-1][1] += 1
            mark = f"{lists[-1][1]}." if lists and lists[-1][0] == "ol" else "-"
            out[-1].add("  " * max(0, len(lists) - 1) + mark)
            out[-1].space = True
        elif tag == "table":
            if enter:
                tables.append([])
            else:
                rows = tables.pop()
                widths = [max(len(x[i]) for x in rows if i < len(x)) for i in range(max(map(len, rows), default=0))]
                lines = ["  ".join(cell.ljust(width) for cell, width in zip(row, widths)).rstrip() for row in rows]
                if any(lines):
                    out[-1].add("\n".join(filter(None, lines)))
                    out[-1].breaks = 2
        elif tag == "tr" and enter and tables:
            tables[-1].append([])
        elif tag in ("td", "th") and tables:
            if enter:
                out.append(Lines())
            else:
                cell = SPACES.sub(" ", out.pop().text())
                if not tables[-1]:
                    tables[-1].append([])
                tables[-1][-1].append(cell)
    return out[0].text()


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with the visible text of column ``html`` in column visible_text, which replaces one of that name."""
    pages = pages.drop("visible_text")
    plain = pages.toDF(*(f"c{i}" for i in range(len(pages.columns))))
    at = pages.columns.index(html)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if x is None else visible_text(x) for x in (x.as_py() for x in batch.column(at))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "visible_text"])

    return plain.mapInArrow(run, with_fields(plain, visible_text="string")).toDF(*pages.columns, "visible_text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every page."""
    return extract_text(spark.read.parquet(f"{data_dir}/pages.parquet")).drop("html")
