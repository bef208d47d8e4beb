"""A lenient HTML tree over the standard library tokenizer, for extraction inside Spark tasks.

Tree rules, chosen to read scraped pages the way a forgiving scraper does:
- an unclosed element stays open, so later elements nest inside it;
- void elements (``br``, ``img``, ...) and ``<x/>`` close at once;
- an end tag closes the most recent open element of that name and everything opened after it;
  an end tag with no open element of that name is ignored;
- entities are decoded in text and attribute values;
- comments and the text of ``script`` and ``style`` are kept as nodes but are not text;
- white space is text like any other and stays as it is.

No step recurses, and none looks at a page more than once per rule, so deeply nested or very
long pages cost no more than their size.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from html import escape
from html.parser import HTMLParser

# Void elements of the HTML standard: they have no content and no end tag.
VOID_ELEMENTS = frozenset(("area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"))
RAW_TEXT_ELEMENTS = frozenset(("script", "style"))


class Node:
    """An element (``kind == 'element'``), text, comment, raw script/style text, or the root."""

    __slots__ = ("kind", "tag", "attrs", "children", "parent", "data")

    def __init__(self, kind: str, tag: str | None = None, attrs: dict | None = None, data: str = ""):
        self.kind = kind
        self.tag = tag
        self.attrs = attrs or {}
        self.children: list[Node] = []
        self.parent: Node | None = None
        self.data = data

    def append(self, child: "Node") -> None:
        child.parent = self
        self.children.append(child)


class _Builder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("root")
        self.stack = [self.root]
        self.open: Counter[str] = Counter()
        self.pending: list[str] = []

    def parse_marked_section(self, i, report=1):
        """Skip ``<![...]>`` of any kind; the base class raises on keywords it does not know."""
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else -1

    def updatepos(self, i, j):
        """Don't count lines: the base class does so for every piece of a page, and no rule needs them."""
        return j

    def _flush(self) -> None:
        if not self.pending:
            return
        text = "".join(self.pending)
        self.pending = []
        parent = self.stack[-1]
        if parent.tag in RAW_TEXT_ELEMENTS:
            parent.append(Node("raw", data=text))
            return
        parent.append(Node("text", data=text))

    def _element(self, tag: str, attrs) -> Node:
        values = {}
        for key, value in attrs:
            values[key] = "" if value is None else value
        return Node("element", tag=tag, attrs=values)

    def handle_starttag(self, tag, attrs):
        self._flush()
        element = self._element(tag, attrs)
        self.stack[-1].append(element)
        if tag not in VOID_ELEMENTS:
            self.stack.append(element)
            self.open[tag] += 1

    def handle_startendtag(self, tag, attrs):
        self._flush()
        self.stack[-1].append(self._element(tag, attrs))

    def handle_endtag(self, tag):
        self._flush()
        while self.open[tag]:
            closed = self.stack.pop()
            self.open[closed.tag] -= 1
            if closed.tag == tag:
                return

    def handle_data(self, data):
        self.pending.append(data)

    def handle_comment(self, data):
        self._flush()
        self.stack[-1].append(Node("comment", data=data))


def parse_html(html: str | None) -> Node:
    """Parse a page into a tree; ``None`` gives an empty tree."""
    builder = _Builder()
    if html:
        builder.feed(html)
        builder.close()
    builder._flush()
    return builder.root


def elements(node: Node, tag: str | None = None) -> Iterator[Node]:
    """Descendant elements of ``node`` in document order, optionally of one tag."""
    stack = list(reversed(node.children))
    while stack:
        current = stack.pop()
        if current.kind != "element":
            continue
        if tag is None or current.tag == tag:
            yield current
        stack.extend(reversed(current.children))


def find(node: Node, tag: str, test: Callable[[Node], bool] | None = None) -> Node | None:
    """First descendant element with ``tag`` passing ``test``."""
    for element in elements(node, tag):
        if test is None or test(element):
            return element
    return None


def text_of(node: Node) -> str:
    """All text under ``node`` (comments and script/style text excluded)."""
    if node.kind == "text":
        return node.data
    parts: list[str] = []
    stack = list(reversed(node.children))
    while stack:
        current = stack.pop()
        if current.kind == "text":
            parts.append(current.data)
        elif current.kind == "element":
            stack.extend(reversed(current.children))
    return "".join(parts)


def only_string(node: Node | None) -> str | None:
    """The node's single string: its own text, or that of its one child, recursively; else None."""
    while node is not None:
        if node.kind in ("text", "comment", "raw"):
            return node.data
        if len(node.children) != 1:
            return None
        node = node.children[0]
    return None


def next_sibling(node: Node) -> Node | None:
    siblings = node.parent.children if node.parent is not None else []
    for i, sibling in enumerate(siblings):
        if sibling is node:
            return siblings[i + 1] if i + 1 < len(siblings) else None
    return None


def has_class(element: Node, name: str) -> bool:
    """The element's class list (split on white space) includes ``name``."""
    return name in element.attrs.get("class", "").split()


def remove(root: Node, unwanted: Callable[[Node], bool]) -> None:
    """Remove every element under ``root`` that is ``unwanted``, with its content, in one pass."""
    stack = [root]
    while stack:
        node = stack.pop()
        node.children = [c for c in node.children if c.kind != "element" or not unwanted(c)]
        stack.extend(c for c in node.children if c.kind == "element")


def to_html(node: Node) -> str:
    """Serialise a tree back to HTML text."""
    out: list[str] = []
    stack: list[Node | str] = [node]
    while stack:
        current = stack.pop()
        if isinstance(current, str):
            out.append(current)
        elif current.kind == "text":
            out.append(escape(current.data, quote=False))
        elif current.kind == "raw":
            out.append(current.data)
        elif current.kind == "comment":
            out.append(f"<!--{current.data}-->")
        else:
            if current.kind == "element":
                attrs = "".join(f' {k}="{escape(v)}"' for k, v in current.attrs.items())
                out.append(f"<{current.tag}{attrs}>")
                if current.tag in VOID_ELEMENTS:
                    continue
                stack.append(f"</{current.tag}>")
            stack.extend(reversed(current.children))
    return "".join(out)
