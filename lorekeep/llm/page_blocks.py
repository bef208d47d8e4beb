"""The text blocks of an HTML page, with the markup around each, for models that choose among them.

A block is a run of text without a block-level tag inside; inline tags and line breaks do not end
it. References are decoded and white space becomes single spaces. Elements that never show text
(scripts, styles, page titles, input fields) give no blocks.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q ruby rb rp rt s samp small "
    "span strike strong sub sup time tt u var wbr img".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SILENT = frozenset("script style title template noscript textarea select option button iframe object svg math audio video canvas".split())
SECTIONS = frozenset("article aside footer form header main nav section".split())

# An opening tag ends an open element of these tags, as browsers do; nothing else is closed for it.
_ENDS = {tag: ("p",) for tag in "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()}
_ENDS |= {"li": ("p", "li"), "dt": ("p", "dt", "dd"), "dd": ("p", "dt", "dd"), "td": ("p", "td", "th"), "th": ("p", "td", "th"), "tr": ("p", "td", "th", "tr")}
# An element of the first kind inside one of these is not ended from outside it.
_FENCES = {"li": ("ul", "ol"), "dt": ("dl",), "dd": ("dl",), "td": ("table",), "th": ("table",), "tr": ("table",)}
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(slots=True)
class Block:
    """One text block: its text and the names of its features."""

    text: str
    features: tuple[str, ...]


@dataclass(slots=True)
class _Open:
    tag: str
    names: tuple[str, ...]


class BlockReader(HTMLParser):
    """Reads one page; ``blocks`` holds its text blocks in page order."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._stack: list[_Open] = []
        self._open: Counter[str] = Counter()  # open elements by tag
        self._around: Counter[str] = Counter()  # names of the open elements
        self._nearest: list[tuple[str, ...]] = [()]  # of named elements, the innermost last
        self._parts: list[str] = []
        self._linked = self._silent = 0
        self._titled = False

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...]>`` of any kind, where the base class knows only some and stops at others."""
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else -1

    def handle_starttag(self, tag, attrs):
        if tag in INLINE:
            if tag not in VOID:
                self._push(tag, ())
            return
        if tag == "br":
            self._parts.append(" ")
            return
        self._end_block()
        for ended in _ENDS.get(tag, ()):
            if self._open[ended] and not self._fenced(ended):
                self._close(ended)
        if tag not in VOID:
            self._push(tag, names_of(tag, attrs))

    def handle_endtag(self, tag):
        if tag in VOID:
            return
        if tag not in INLINE:
            self._end_block()
        if self._open[tag]:
            self._close(tag)

    def handle_data(self, data):
        if not self._silent:
            self._parts.append(data)
            if self._open["a"]:
                self._linked += len(data)

    def close(self):
        super().close()
        self._end_block()

    def _fenced(self, tag: str) -> bool:
        fences = _FENCES.get(tag)
        if fences is None:
            return False
        for element in reversed(self._stack):
            if element.tag == tag:
                return False
            if element.tag in fences:
                return True
        return False

    def _push(self, tag: str, names: tuple[str, ...]) -> None:
        self._stack.append(_Open(tag, names))
        self._open[tag] += 1
        self._silent += tag in SILENT
        if names:
            self._around.update(names)
            if len(names) > 1 or tag in SECTIONS:
                self._nearest.append(names)

    def _close(self, tag: str) -> None:
        while self._stack:
            element = self._stack.pop()
            self._open[element.tag] -= 1
            self._silent -= element.tag in SILENT
            for name in element.names:
                self._around[name] -= 1
                if not self._around[name]:
                    del self._around[name]
            if element.names and element.names is self._nearest[-1]:
                self._nearest.pop()
            if element.tag == tag:
                return

    def _end_block(self) -> None:
        if not self._parts:
            return
        raw, linked = "".join(self._parts), self._linked
        self._parts, self._linked = [], 0
        text = " ".join(raw.split())
        if not text:
            return
        inside = next((e.tag for e in reversed(self._stack) if e.tag not in INLINE), "")
        self._titled |= inside == "h1"
        features = [*self._around, *("near " + n for n in self._nearest[-1]), "in " + inside, "titled" if self._titled else "untitled"]
        self.blocks.append(Block(text, (*features, *text_features(text, linked / len(raw), inside))))


def names_of(tag: str, attributes: list[tuple[str, str | None]]) -> tuple[str, ...]:
    """What an element is called: its tag, role and the words in its id and classes, whole and by their start."""
    names = ["tag " + tag]
    for key, value in attributes:
        if value and key in ("class", "id", "role"):
            for part in _NAME_PART.findall(value):
                word = part.lower()
                names += ["name " + word, "start " + word[:5]]
    return tuple(dict.fromkeys(names))


def text_features(text: str, linked: float, inside: str) -> tuple[str, ...]:
    size = f"size {int(math.log2(1 + text.count(' ')))}"
    links = "links " + ("none" if linked == 0 else "some" if linked < 0.5 else "most")
    end = "ends " + ("sentence" if text[-1] in ".!?…。\"'»”)" else "open")
    sign = ("copyright",) if "©" in text or "(c)" in text.lower()[:200] else ()
    return (size, links, end, f"{inside} {size}", f"{links} {size}", *sign)


def read_blocks(html: str | None) -> list[Block]:
    """The text blocks of a page; none for null."""
    reader = BlockReader()
    reader.feed(html or "")
    reader.close()
    return reader.blocks
