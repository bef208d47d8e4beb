"""Faceted catalog search.

A search has four facets: name text, allowed components, classes with a level range and logic,
and keywords. A row is a hit when it passes all four; an empty facet passes every row and is
left out of the plan altogether. Criteria compile to one boolean ``Column``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lorekeep.functions.levels import parse_levels
from lorekeep.functions.predicates import (
    always,
    class_level_on_entries,
    clean_keywords,
    components_within,
    keyword_any,
    lowered_name,
    lowered_name_contains,
    normalize_classes,
    normalize_logic,
)
from lorekeep.functions.text import result_card
from lorekeep.functions.tokens import catalog_tokens
from lorekeep.operators.index import attach_owners, attach_owners_from_lists
from lorekeep.operators.saved_searches import search_matches


@dataclass(frozen=True)
class SearchCriteria:
    """Immutable search criteria; classes and keywords are normalised and de-duplicated."""

    name_text: str = ""
    components: tuple[str, ...] = ()
    classes: tuple[str, ...] = ()
    min_level: int = 0
    max_level: int | None = None
    logic: str = "OR"
    keywords: tuple[str, ...] = field(default=())

    def __post_init__(self) -> None:
        object.__setattr__(self, "name_text", self.name_text or "")
        object.__setattr__(self, "components", tuple(dict.fromkeys(self.components or ())))
        object.__setattr__(self, "classes", tuple(normalize_classes(self.classes or ())))
        object.__setattr__(self, "logic", normalize_logic(self.logic))
        object.__setattr__(self, "keywords", tuple(clean_keywords(self.keywords or ())))

    def facets(self, lname: Column, components: Column, entries: Column, tokens: Column) -> Column:
        """The conjunction of the non-empty facets over prepared columns."""
        tests: list[Column] = []
        if self.name_text:
            tests.append(lowered_name_contains(lname, self.name_text))
        if self.components:
            tests.append(components_within(components, self.components))
        if self.classes:
            tests.append(
                class_level_on_entries(entries, self.classes, self.min_level, self.max_level, self.logic)
            )
        if self.keywords:
            tests.append(keyword_any(tokens, self.keywords))
        if not tests:
            return always()
        result = tests[0]
        for test in tests[1:]:
            result = result & test
        return result

    def predicate(self) -> Column:
        """The search as one filter over the catalog's columns."""
        return self.facets(
            lowered_name(F.col("name")),
            F.col("components"),
            parse_levels(F.col("levels")),
            catalog_tokens(),
        )


def search(catalog: DataFrame, criteria: SearchCriteria) -> DataFrame:
    """Catalog rows passing the criteria; repeated rows repeat."""
    return catalog.where(criteria.predicate())


def count_matches(catalog: DataFrame, criteria: SearchCriteria) -> DataFrame:
    """One row ``n``: the number of catalog rows the criteria keep."""
    return search(catalog, criteria).agg(F.count(F.lit(1)).alias("n"))


def search_with_owners(catalog: DataFrame, index: DataFrame, criteria: SearchCriteria) -> DataFrame:
    """Hits with the creatures listing them (``[]`` when none) and a three-line ``card``."""
    return with_card(attach_owners(search(catalog, criteria), index))


def search_with_creature_lists(catalog: DataFrame, owners: DataFrame, criteria: SearchCriteria) -> DataFrame:
    """``search_with_owners`` from creature records, grouping only the keys the hits need."""
    return with_card(attach_owners_from_lists(search(catalog, criteria), owners))


def with_card(hits: DataFrame) -> DataFrame:
    return hits.withColumn("card", result_card(F.col("name"), F.col("description"), F.col("creatures")))


def batch_search(catalog: DataFrame, searches: DataFrame) -> DataFrame:
    """``search_id, name, url`` for every saved search and every catalog row it passes."""
    return search_matches(catalog, searches, ["name", "url"])


def hit_counts(catalog: DataFrame, searches: DataFrame) -> DataFrame:
    """``search_id, hits`` for every saved search, 0 included."""
    counts = search_matches(catalog, searches, []).groupBy("search_id").agg(F.count(F.lit(1)).alias("hits"))
    return searches.select("search_id").join(counts, "search_id", "left").select(
        "search_id", F.coalesce("hits", F.lit(0).cast("long")).alias("hits")
    )
