"""Many saved searches against many catalog records at once, as one join.

Saved searches are data: a frame of criteria that may be as long as it likes. Every search is filed
under keys that a record must have to pass it, and each record looks up its own keys:

- a search with keywords under each of them (a record has the tokens it is searched by);
- else one with a name text under the text's first three characters (a record has every run of up to
  three characters of its name);
- else one with classes under each of them (a record has the classes of its level entries);
- any other search, which most records pass, under one key that all records have.

The join on the key then tests the remaining criteria as columns. Spark sends the searches to all
tasks while they are small and otherwise shuffles both sides, splitting keys that are very common.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lorekeep.functions.levels import parse_levels
from lorekeep.functions.predicates import lowered_name
from lorekeep.functions.tokens import catalog_tokens

# Characters of a name text that serve as its key.
TEXT_KEY = 3


# The expressions below are fixed SQL text: one call each when the join is planned. Criteria never
# become part of them.

_LOGIC = "coalesce(upper(trim(class_logic)), 'OR')"
_COMPARABLE = (
    "search_id",
    "lower(coalesce(name_text, '')) AS _s_text",
    "filter(coalesce(components, array()), c -> c IS NOT NULL) AS _s_codes",
    "array_distinct(transform(filter(coalesce(classes, array()), c -> c IS NOT NULL), c -> lower(c))) AS _s_classes",
    f"{_LOGIC} = 'AND' AS _s_all",
    "coalesce(min_level, 0) AS _s_min",
    "max_level AS _s_max",
    "array_distinct(filter(transform(coalesce(keywords, array()), k -> lower(k)), k -> k <> '')) AS _s_words",
)
_SEARCH_KEYS = f"""CASE
  WHEN size(_s_words) > 0 THEN transform(_s_words, k -> concat('word ', k))
  WHEN _s_text <> '' THEN array(concat('text ', substring(_s_text, 1, {TEXT_KEY})))
  WHEN size(_s_classes) > 0 THEN transform(_s_classes, c -> concat('class ', c))
  ELSE array('any') END"""
_RUNS = ", ".join(f"substring(_name, at, {n})" for n in range(1, TEXT_KEY + 1))
_RECORD_KEYS = f"""concat(
  array('any'),
  transform(array_distinct(_tokens), t -> concat('word ', t)),
  transform(array_distinct(flatten(transform(sequence(1, greatest(length(_name), 1)), at -> array({_RUNS})))), r -> concat('text ', r)),
  transform(array_distinct(_entries.tag), c -> concat('class ', c)))"""
_QUALIFYING = """size(filter(_entries, e -> array_contains(_s_classes, e.tag) AND e.level >= _s_min
  AND (_s_max IS NULL OR e.level <= _s_max)))"""
# The criteria other than keywords, which the key itself has matched.
_PASSES = f"""contains(_name, _s_text)
  AND (size(_s_codes) = 0 OR forall(_components, c -> exists(_s_codes, code -> contains(coalesce(c, ''), code))))
  AND (size(_s_classes) = 0 OR CASE WHEN _s_all THEN {_QUALIFYING} = size(_s_classes) ELSE {_QUALIFYING} > 0 END)"""


def filed_searches(searches: DataFrame) -> DataFrame:
    """``search_id``, the criteria in comparable form (``_s_...``) and ``_key``, one row per key.

    The logic word is compared without outer spaces and case, NULL being OR; a search with another
    word is left out, as it matches nothing.
    """
    criteria = searches.where(f"{_LOGIC} IN ('AND', 'OR')").selectExpr(*_COMPARABLE)
    return criteria.withColumn("_key", F.explode(F.expr(_SEARCH_KEYS))).drop("_s_words")


def matching_keys(records: DataFrame, searches: DataFrame, columns: list[str]) -> DataFrame:
    """``search_id``, ``_key``, ``_row`` and ``columns``: every key under which a search finds a record that passes it.

    ``records`` has the columns of the catalog, and may have more. ``_row`` tells repeated records
    apart. ``columns`` may name ``_tokens``, the search tokens of the record.
    """
    # Prepared once per record, before the record is repeated for each key it can be found under.
    prepared = records.select(
        *[c for c in columns if c != "_tokens"],
        F.monotonically_increasing_id().alias("_row"),
        lowered_name(F.col("name")).alias("_name"),
        F.coalesce("components", F.array().cast("array<string>")).alias("_components"),
        parse_levels(F.col("levels")).alias("_entries"),
        catalog_tokens().alias("_tokens"),
    )
    rows = prepared.withColumn("_key", F.explode(F.expr(_RECORD_KEYS)))
    return rows.join(filed_searches(searches), "_key").where(_PASSES).select("search_id", "_key", "_row", *columns)


def search_matches(records: DataFrame, searches: DataFrame, columns: list[str]) -> DataFrame:
    """``search_id`` and ``columns`` for every search and every record that passes it.

    ``records`` has the columns of the catalog, and may have more; a repeated record repeats.
    """
    found = matching_keys(records, searches, columns).drop("_key")
    # A record found under several keys of one search is one match.
    return found.dropDuplicates(["search_id", "_row"]).drop("_row")
