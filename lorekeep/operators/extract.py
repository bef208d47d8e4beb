"""Extraction of links and records from tables of fetched pages.

Every job here is one pass over a ``(url, ..., html)`` frame: pages are parsed once each inside
``mapInArrow`` tasks (Arrow batches, no shuffle), and the rules below read the parsed tree. Key
columns pass through untouched; extracted values come back as typed Spark columns, so joins,
de-duplication and escaping stay in Spark.

The rules are presets of the three crawled sites, written as small parametrised functions:
links in containers with an id pattern, links in the first table's body cells, the first link of
list items with a class, titled record blocks with labelled fields, and creature pages with a
title, a not-found marker, a section marker and spell anchors.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from lorekeep.operators.html_tree import (
    Node,
    elements,
    find,
    has_class,
    next_sibling,
    only_string,
    parse_html,
    remove,
    text_of,
    to_html,
)

STRINGS = ArrayType(StringType())


# Addresses of the three crawled sites and the rules that read their pages.
CATALOG_SITE = "https://grimoire.example.org/"
CATALOG_LIST_PREFIX = "https://grimoire.example.org/Spells.aspx"
BESTIARY_LIST_PREFIX = "https://bestiary.example.net/bestiary/"
WIKI_LIST_PREFIX = "https://spellwiki.example.com/all-spells/"

CATALOG_LINK_CONTAINER = r"LabelName$"  # id pattern of spans holding catalog links
CATALOG_BLOCK = r"^ctl00_MainContent_DataListTypes_ct"  # id pattern of record blocks
WIKI_LIST_ITEM_CLASS = "page new parent"  # whole class attribute of wiki list items
NOT_FOUND_ARTICLE_ID = "post-404"  # id of the article on a soft not-found page
SECTION_MARKER = "SPECIAL ABILI"  # start of the marker before paragraphs to drop
SPELL_ANCHOR_CLASS = "spell"
PRUNED_TAGS = ("h3", "sup")


@dataclass(frozen=True)
class Field:
    """A labelled field: the node after the first ``label_tag`` whose whole text is ``label``."""

    name: str
    label_tag: str
    label: str
    split: bool
    default: object


# Labelled fields of a catalog record block, with the defaults of a missing field.
CATALOG_FIELDS = (
    Field("levels", "b", "Level", True, []),
    Field("casting_time", "b", "Casting Time", False, ""),
    Field("components", "b", "Components", True, []),
    Field("spell_resistance", "b", "Spell Resistance", False, "False"),
    Field("description", "h3", "Description", False, ""),
)
WIKI_FIELDS = (Field("components", "b", "Components", True, []),)


# ---------------------------------------------------------------------------------------------
# Rules over a parsed page.


def anchors_inside(root: Node, *containers: Callable[[Node], bool]) -> list[str]:
    """hrefs of the anchors that lie inside an element passing the first test, within one passing
    the second, and so on; each anchor once, in document order, however often containers nest."""
    out = []
    stack = [(child, 0) for child in reversed(root.children)]
    while stack:
        node, passed = stack.pop()
        if node.kind != "element":
            continue
        if passed == len(containers):
            if node.tag == "a" and "href" in node.attrs:
                out.append(node.attrs["href"])
        elif containers[passed](node):
            passed += 1
        stack.extend((child, passed) for child in reversed(node.children))
    return out


def links_in_containers(root: Node, tag: str, id_pattern: str) -> list[str]:
    """hrefs of anchors inside any ``tag`` whose id matches ``id_pattern``; equal links repeat."""
    pattern = re.compile(id_pattern)
    return anchors_inside(root, lambda e: e.tag == tag and pattern.search(e.attrs.get("id", "")) is not None)


def prune(root: Node, tags=PRUNED_TAGS) -> Node:
    """Remove every element of the given tags, with its content."""
    remove(root, lambda e: e.tag in tags)
    return root


def table_links(root: Node) -> list[str]:
    """hrefs of anchors in td cells of tr rows of the first table's first tbody."""
    table = find(root, "table")
    body = find(table, "tbody") if table is not None else None
    return [] if body is None else anchors_inside(body, lambda e: e.tag == "tr", lambda e: e.tag == "td")


def first_links_of_items(root: Node, item_class: str) -> list[str]:
    """href of the first anchor of each li whose whole class attribute is ``item_class``."""
    out = []
    for item in elements(root, "li"):
        if item.attrs.get("class") != item_class:
            continue
        anchor = find(item, "a")
        if anchor is not None and "href" in anchor.attrs:
            out.append(anchor.attrs["href"])
    return out


def field_value(scope: Node, field: Field):
    """Value of a labelled field in ``scope``: the single text of the node after the label, stripped."""
    label = find(scope, field.label_tag, lambda e: text_of(e) == field.label)
    if label is None:
        return field.default
    value = only_string(next_sibling(label))
    if value is None:
        return field.default
    value = value.strip()
    return value.split(", ") if field.split else value


def catalog_records(root: Node) -> list[tuple]:
    """``(block, name, levels, casting_time, components, spell_resistance, description)`` per
    record block with a heading, ``block`` counting those from 0 in document order.

    The name is the text of the heading of class ``title``; None where the block has only others.
    """
    pattern = re.compile(CATALOG_BLOCK)
    out = []
    for span in elements(root, "span"):
        sid = span.attrs.get("id")
        if sid is None or not pattern.search(sid) or find(span, "h1") is None:
            continue
        title = find(span, "h1", lambda e: has_class(e, "title"))
        name = None if title is None else text_of(title).strip()
        out.append((len(out), name, *(field_value(span, f) for f in CATALOG_FIELDS)))
    return out


def is_soft_error(root: Node) -> bool:
    return find(root, "article", lambda e: e.attrs.get("id") == NOT_FOUND_ARTICLE_ID) is not None


def prune_after_marker(root: Node) -> Node:
    """Drop the p siblings after the first section marker (a p, else a span id)."""
    marker = find(root, "p", lambda e: (only_string(e) or "").startswith(SECTION_MARKER))
    if marker is None:
        marker = find(root, "span", lambda e: e.attrs.get("id", "").startswith(SECTION_MARKER))
    if marker is None or marker.parent is None:
        return root
    siblings = marker.parent.children
    after = next(i for i, s in enumerate(siblings) if s is marker) + 1
    marker.parent.children = siblings[:after] + [s for s in siblings[after:] if s.tag != "p"]
    return root


def owner_record(root: Node) -> tuple:
    """``(name, spells)`` of a creature page: the text of its first h1 (None without one), and the
    texts of its spell anchors before the section marker, the first of equal ones."""
    title = find(root, "h1")
    prune_after_marker(root)
    spells = dict.fromkeys(text_of(a) for a in elements(root, "a") if has_class(a, SPELL_ANCHOR_CLASS))
    return (None if title is None else text_of(title), list(spells))


def wiki_record(root: Node) -> tuple:
    """``(name, components)`` of a wiki spell page; the name is None without an h1."""
    return (page_title(root, strip=False), field_value(root, WIKI_FIELDS[0]))


def list_links(root: Node, list_url: str) -> list[tuple[str, str]]:
    """``(site, href)`` of the links a list page offers, by the rules of its site."""
    if list_url.startswith(CATALOG_LIST_PREFIX):
        return [("catalog", h) for h in links_in_containers(root, "span", CATALOG_LINK_CONTAINER)]
    if list_url.startswith(BESTIARY_LIST_PREFIX):
        return [("bestiary", h) for h in table_links(prune(root))]
    if list_url.startswith(WIKI_LIST_PREFIX):
        return [("wiki", h) for h in first_links_of_items(root, WIKI_LIST_ITEM_CLASS)]
    return []


# ---------------------------------------------------------------------------------------------
# Spark side: one mapInArrow pass per extraction.

#: Pages turned into Python strings at once; an Arrow batch can hold many times as many.
PAGES_AT_ONCE = 128


def map_pages(
    pages: DataFrame,
    keys: list[str],
    fields: list[StructField],
    rule: Callable[[dict], list[tuple]],
    inputs: tuple[str, ...] = ("html",),
) -> DataFrame:
    """Apply ``rule`` to every page; each returned tuple becomes a row of keys plus ``fields``.

    ``rule`` receives a dict of the ``inputs`` columns of one page. Key columns are copied with
    Arrow ``take`` (no Python conversion); only extracted values pass through Python.
    """
    out_schema = StructType([pages.schema[k] for k in keys] + list(fields))
    field_types = [to_arrow_schema(StructType([f])).field(0).type for f in fields]
    names = [f.name for f in fields]
    columns = list(dict.fromkeys([*keys, *inputs]))

    def run(batches):
        for batch in (b.slice(at, PAGES_AT_ONCE) for b in batches for at in range(0, b.num_rows, PAGES_AT_ONCE)):
            data = {name: batch.column(name).to_pylist() for name in inputs}
            taken: list[int] = []
            values: list[list] = [[] for _ in fields]
            for i in range(batch.num_rows):
                for row in rule({name: data[name][i] for name in inputs}):
                    taken.append(i)
                    for j, v in enumerate(row):
                        values[j].append(v)
            index = pa.array(taken, pa.int64())
            arrays = [batch.column(k).take(index) for k in keys]
            arrays += [pa.array(v, t) for v, t in zip(values, field_types)]
            yield pa.RecordBatch.from_arrays(arrays, names=[*keys, *names])

    return pages.select(*columns).mapInArrow(run, out_schema)


def _catalog_rule(page: dict) -> list[tuple]:
    return catalog_records(parse_html(page["html"]))


def _owner_rule(page: dict) -> list[tuple]:
    root = parse_html(page["html"])
    return [(True, None, None)] if is_soft_error(root) else [(False, *owner_record(root))]


def _wiki_rule(page: dict) -> list[tuple]:
    return [wiki_record(parse_html(page["html"]))]


def _list_rule(page: dict) -> list[tuple]:
    return [(pos, site, href) for pos, (site, href) in enumerate(list_links(parse_html(page["html"]), page["url"]))]


def _soft_error_rule(page: dict) -> list[tuple]:
    return [(is_soft_error(parse_html(page["html"])),)]


def page_title(root: Node, strip: bool = True) -> str | None:
    """All text of the page's first h1 (stripped by default); None without an h1."""
    title = find(root, "h1")
    if title is None:
        return None
    text = text_of(title)
    return text.strip() if strip else text


def _title_rule(page: dict) -> list[tuple]:
    return [(page_title(parse_html(page["html"])),)]


def _pruned_rule(page: dict) -> list[tuple]:
    root = parse_html(page["html"])
    return [(to_html(prune_after_marker(prune(root))),)]


CATALOG_RECORD_FIELDS = [
    StructField("block", IntegerType()),
    StructField("name", StringType()),
    StructField("levels", STRINGS),
    StructField("casting_time", StringType()),
    StructField("components", STRINGS),
    StructField("spell_resistance", StringType()),
    StructField("description", StringType()),
]


def extract_catalog_records(pages: DataFrame, keys: list[str]) -> DataFrame:
    """Keys plus ``block`` and the six catalog fields, one row per titled block."""
    return map_pages(pages, keys, CATALOG_RECORD_FIELDS, _catalog_rule)


def extract_owner_records(pages: DataFrame, keys: list[str]) -> DataFrame:
    """Keys plus ``soft_error, name, spells``, one row per page.

    A soft error has NULL name and spells; a page without a heading has a NULL name only.
    """
    fields = [StructField("soft_error", BooleanType()), StructField("name", StringType()), StructField("spells", STRINGS)]
    return map_pages(pages, keys, fields, _owner_rule)


def extract_wiki_records(pages: DataFrame, keys: list[str]) -> DataFrame:
    """Keys plus ``name, components`` of wiki spell pages."""
    return map_pages(pages, keys, [StructField("name", StringType()), StructField("components", STRINGS)], _wiki_rule)


def extract_list_links(pages: DataFrame, keys: list[str]) -> DataFrame:
    """Keys plus ``pos, site, href`` of every link a list page offers (``url`` is read)."""
    fields = [StructField("pos", IntegerType()), StructField("site", StringType()), StructField("href", StringType())]
    return map_pages(pages, keys, fields, _list_rule, inputs=("url", "html"))


def flag_soft_errors(pages: DataFrame, keys: list[str]) -> DataFrame:
    """Keys plus ``soft_error`` for every page."""
    return map_pages(pages, keys, [StructField("soft_error", BooleanType())], _soft_error_rule)


def page_titles(pages: DataFrame, keys: list[str]) -> DataFrame:
    """Keys plus ``title``: the stripped text of each page's first h1."""
    return map_pages(pages, keys, [StructField("title", StringType())], _title_rule)


def pruned_pages(pages: DataFrame, keys: list[str]) -> DataFrame:
    """Keys plus ``html`` cleaned of h3 and sup and of the paragraphs after the section marker."""
    return map_pages(pages, keys, [StructField("html", StringType())], _pruned_rule)


# ---------------------------------------------------------------------------------------------
# Generic page operators, each one pass over ``(url, html)`` pages with its selector as a
# parameter. The site jobs above combine the same rules in a single parse per page.

LINK_FIELDS = [StructField("pos", IntegerType()), StructField("href", StringType())]


def _positions(values: list) -> list[tuple]:
    return list(enumerate(values))


def container_links(pages: DataFrame, tag: str, id_pattern: str, keys: tuple[str, ...] = ("url",)) -> DataFrame:
    """``keys, pos, href`` of anchors inside ``tag`` elements whose id matches ``id_pattern``."""

    def rule(page):
        return _positions(links_in_containers(parse_html(page["html"]), tag, id_pattern))

    return map_pages(pages, list(keys), LINK_FIELDS, rule)


def body_table_links(pages: DataFrame, drop_tags=PRUNED_TAGS, keys: tuple[str, ...] = ("url",)) -> DataFrame:
    """``keys, pos, href`` of anchors in the first table's body cells, after removing ``drop_tags``."""

    def rule(page):
        return _positions(table_links(prune(parse_html(page["html"]), drop_tags)))

    return map_pages(pages, list(keys), LINK_FIELDS, rule)


def first_links(pages: DataFrame, item_class: str, keys: tuple[str, ...] = ("url",)) -> DataFrame:
    """``keys, pos, href``: the first anchor of each li whose whole class attribute is ``item_class``."""

    def rule(page):
        return _positions(first_links_of_items(parse_html(page["html"]), item_class))

    return map_pages(pages, list(keys), LINK_FIELDS, rule)


def drop_pages_with(pages: DataFrame, tag: str, element_id: str) -> DataFrame:
    """The pages that hold no ``tag`` element with id ``element_id`` (all columns kept)."""

    def rule(page):
        root = parse_html(page["html"])
        found = find(root, tag, lambda e: e.attrs.get("id") == element_id) is not None
        return [] if found else [()]

    return map_pages(pages, list(pages.columns), [], rule)


def titles(pages: DataFrame, strip: bool = True, keys: tuple[str, ...] = ("url",)) -> DataFrame:
    """``keys, title``: text of each page's first h1 (NULL without one)."""

    def rule(page):
        return [(page_title(parse_html(page["html"]), strip),)]

    return map_pages(pages, list(keys), [StructField("title", StringType())], rule)


def prune_elements(pages: DataFrame, tags, keys: tuple[str, ...] = ("url",)) -> DataFrame:
    """``keys, html`` with every element of ``tags`` removed."""

    def rule(page):
        return [(to_html(prune(parse_html(page["html"]), tags)),)]

    return map_pages(pages, list(keys), [StructField("html", StringType())], rule)


def prune_after_section(pages: DataFrame, keys: tuple[str, ...] = ("url",)) -> DataFrame:
    """``keys, html`` without the p siblings that follow the section marker."""

    def rule(page):
        return [(to_html(prune_after_marker(parse_html(page["html"]))),)]

    return map_pages(pages, list(keys), [StructField("html", StringType())], rule)


def labelled_fields(pages: DataFrame, fields=CATALOG_FIELDS, keys: tuple[str, ...] = ("url",)) -> DataFrame:
    """``keys`` plus one column per field: the text after the field's label, with its default."""

    def rule(page):
        root = parse_html(page["html"])
        return [tuple(field_value(root, f) for f in fields)]

    out = [StructField(f.name, STRINGS if f.split else StringType()) for f in fields]
    return map_pages(pages, list(keys), out, rule)


def anchor_texts(pages: DataFrame, anchor_class: str, keys: tuple[str, ...] = ("url",)) -> DataFrame:
    """``keys, texts``: texts of anchors of a class, first of equal texts kept, document order."""

    def rule(page):
        anchors = elements(parse_html(page["html"]), "a")
        return [(list(dict.fromkeys(text_of(a) for a in anchors if has_class(a, anchor_class))),)]

    return map_pages(pages, list(keys), [StructField("texts", STRINGS)], rule)
