"""Search predicates over catalog columns. Empty criteria fold to a constant true at plan time."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lorekeep.functions.levels import parse_levels


def always() -> Column:
    """A predicate that passes every row."""
    return F.lit(True)


def only_element(array: Column, value: str) -> Column:
    """The array is exactly ``[value]`` (case-sensitive); NULL and ``[]`` do not qualify."""
    return F.coalesce((F.size(array) == 1) & (F.get(array, 0) == F.lit(value)), F.lit(False))


def lowered_name(name: Column) -> Column:
    """The name lower-cased, NULL as ''."""
    return F.lower(F.coalesce(name, F.lit("")))


def name_contains(name: Column, text: str) -> Column:
    """Case-insensitive literal substring test; '' passes every row and NULL counts as ''."""
    return lowered_name_contains(lowered_name(name), text)


def lowered_name_contains(lowered: Column, text: str) -> Column:
    """``name_contains`` over a name already passed through ``lowered_name``."""
    if text == "":
        return always()
    return lowered.contains(F.lower(F.lit(text)))


def components_within(components: Column, codes: Iterable[str]) -> Column:
    """Every element contains at least one chosen code as a case-sensitive substring.

    No codes passes every row; an empty or NULL array passes.
    """
    codes = list(dict.fromkeys(codes))
    if not codes:
        return always()

    def covered(element: Column) -> Column:
        element = F.coalesce(element, F.lit(""))
        test = element.contains(codes[0])
        for code in codes[1:]:
            test = test | element.contains(code)
        return test

    return F.forall(F.coalesce(components, F.array().cast("array<string>")), covered)


def normalize_classes(classes: Iterable[str]) -> list[str]:
    """Lower-case and de-duplicate chosen classes, keeping first-seen order."""
    return list(dict.fromkeys(c.lower() for c in classes))


def normalize_logic(logic: str | None) -> str:
    """``AND`` or ``OR`` from a logic word; surrounding spaces and case are ignored."""
    word = "OR" if logic is None else logic.strip(" ").upper()
    if word not in ("AND", "OR"):
        raise ValueError(f"unknown class logic: {logic!r}")
    return word


def class_level(
    levels: Column,
    classes: Sequence[str],
    min_level: int = 0,
    max_level: int | None = None,
    logic: str = "OR",
) -> Column:
    """Class and level facet.

    An entry qualifies when its tag is a chosen class and its level is at least ``min_level``
    (and at most ``max_level`` when given). OR keeps rows with a qualifying entry; AND keeps rows
    whose number of qualifying entries equals the number of chosen classes. No class chosen passes
    every row, whatever the levels.
    """
    return class_level_on_entries(parse_levels(levels), classes, min_level, max_level, logic)


def class_level_on_entries(
    entries: Column,
    classes: Sequence[str],
    min_level: int = 0,
    max_level: int | None = None,
    logic: str = "OR",
) -> Column:
    """``class_level`` over already parsed entries (``array<struct<tag, level>>``)."""
    chosen = normalize_classes(classes)
    word = normalize_logic(logic)
    if not chosen:
        return always()

    def qualifies(entry: Column) -> Column:
        test = entry["tag"].isin(chosen) & (entry["level"] >= F.lit(min_level))
        if max_level is not None:
            test = test & (entry["level"] <= F.lit(max_level))
        return test

    if word == "OR":
        return F.exists(entries, qualifies)
    return F.size(F.filter(entries, qualifies)) == F.lit(len(chosen))


def clean_keywords(keywords: Iterable[str]) -> list[str]:
    """Keywords lower-cased, not trimmed; empty ones dropped; repeats removed."""
    return list(dict.fromkeys(k.lower() for k in keywords if k is not None and k != ""))


def keyword_any(tokens: Column, keywords: Iterable[str]) -> Column:
    """Some keyword equals some token. No keywords passes every row."""
    cleaned = clean_keywords(keywords)
    if not cleaned:
        return always()
    return F.exists(tokens, lambda t: t.isin(cleaned))
