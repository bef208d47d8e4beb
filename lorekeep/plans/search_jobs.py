"""Catalog search jobs, level parsing, tokens and the keyword index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lorekeep.functions.levels import parse_level, parse_levels
from lorekeep.functions.predicates import (
    class_level,
    components_within,
    keyword_any,
    name_contains,
    only_element,
)
from lorekeep.functions.tokens import catalog_tokens, distinct_sorted_tokens
from lorekeep.operators import search as sr
from lorekeep.operators.extract import CATALOG_SITE, extract_catalog_records
from lorekeep.operators.index import attach_owners_from_lists, owners_of_hits
from lorekeep.operators.positions import ranked_top, with_global_position
from lorekeep.operators.relevance import scored_hits
from lorekeep.operators.saved_searches import search_matches
from lorekeep.operators.sql_query import run_sql
from lorekeep.plans.catalog_jobs import catalog_records_by_page
from lorekeep.plans.graph_jobs import site_pagerank
from lorekeep.reports import report_rows
from lorekeep.sources.schemas import CATALOG_COLUMNS
from lorekeep.sources.tables import read_table

# Default parameters of the search jobs.
DEFAULT_NAME_TEXT = "Ard"
DEFAULT_COMPONENTS = ("V", "S")
DEFAULT_CLASSES = ("Stormherald", "thornmage", "HEXWEAVER")
DEFAULT_MIN_LEVEL = 3
DEFAULT_KEYWORDS = ("1 round", "Corbarix", "m/df", "")
DEFAULT_CRITERIA = sr.SearchCriteria(
    name_text="a",
    components=("V", "S", "M"),
    classes=("stormherald", "Thornmage", "hexweaver", "starbinder"),
    min_level=2,
    logic="OR",
    keywords=("1 round", "v", "s"),
)


def _spells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "spells")


def name_contains_search(spark: SparkSession, data_dir: str, text: str = DEFAULT_NAME_TEXT) -> DataFrame:
    """Catalog records whose name contains ``text``, ignoring case."""
    return _spells(spark, data_dir).where(name_contains(F.col("name"), text))


def components_within_search(
    spark: SparkSession, data_dir: str, codes: tuple[str, ...] = DEFAULT_COMPONENTS
) -> DataFrame:
    """Catalog records needing no component beyond ``codes``."""
    return _spells(spark, data_dir).where(components_within(F.col("components"), codes))


def class_level_search(
    spark: SparkSession,
    data_dir: str,
    classes: tuple[str, ...] = DEFAULT_CLASSES,
    min_level: int = DEFAULT_MIN_LEVEL,
    max_level: int | None = None,
    logic: str = "OR",
) -> DataFrame:
    """Catalog records available to ``classes`` from ``min_level`` (to ``max_level``)."""
    return _spells(spark, data_dir).where(class_level(F.col("levels"), classes, min_level, max_level, logic))


def keyword_search(
    spark: SparkSession, data_dir: str, keywords: tuple[str, ...] = DEFAULT_KEYWORDS
) -> DataFrame:
    """Catalog records where some keyword equals a whole token."""
    return _spells(spark, data_dir).where(keyword_any(catalog_tokens(), keywords))


def spell_search(
    spark: SparkSession, data_dir: str, criteria: sr.SearchCriteria = DEFAULT_CRITERIA
) -> DataFrame:
    """Faceted search: hits with the creatures listing them and a text card."""
    return sr.search_with_creature_lists(_spells(spark, data_dir), read_table(spark, data_dir, "creatures"), criteria)


def search_with_folded_owners(
    spark: SparkSession, data_dir: str, criteria: sr.SearchCriteria = sr.SearchCriteria()
) -> DataFrame:
    """Hits with the creatures that list them, ignoring case on both sides."""
    hits = sr.search(_spells(spark, data_dir), criteria)
    return attach_owners_from_lists(hits, read_table(spark, data_dir, "creatures"), fold_case=True)


def creatures_by_spell_search(
    spark: SparkSession, data_dir: str, criteria: sr.SearchCriteria = sr.SearchCriteria(classes=("hexweaver",), min_level=5)
) -> DataFrame:
    """Creatures that list a spell found by a search, with their spells among the hits."""
    return owners_of_hits(read_table(spark, data_dir, "creatures"), sr.search(_spells(spark, data_dir), criteria))


def search_by_page_rank(
    spark: SparkSession, data_dir: str, criteria: sr.SearchCriteria = sr.SearchCriteria(), state_dir: str | None = None
) -> DataFrame:
    """Hits among the records of the current catalog pages, those of the highest ranked pages first."""
    hits = catalog_records_by_page(spark, data_dir).where(criteria.predicate()).select("name", "url")
    ranks = site_pagerank(spark, data_dir, state_dir)
    return hits.join(ranks, hits["url"] == ranks["node"], "left").select("name", "url", "rank").orderBy(F.col("rank").desc_nulls_last())


def new_search_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that came to match a saved search after it was saved, with the time of the first match.

    Every good fetch of a catalog page counts. ``matched_at`` is the earliest fetch of the page in
    which a record of the name passes the search.
    """
    pages = read_table(spark, data_dir, "spell_pages").where((F.col("status") == 200) & F.col("url").startswith(CATALOG_SITE))
    searches = read_table(spark, data_dir, "searches")
    matches = search_matches(extract_catalog_records(pages, ["url", "fetched_at"]), searches, ["url", "name", "fetched_at"])
    first = matches.groupBy("search_id", "url", "name").agg(F.min("fetched_at").alias("matched_at"))
    later = first.join(searches.select("search_id", "asked_at"), "search_id").where(F.col("matched_at") > F.col("asked_at"))
    return later.drop("asked_at")


def spell_search_count(
    spark: SparkSession, data_dir: str, criteria: sr.SearchCriteria = DEFAULT_CRITERIA
) -> DataFrame:
    """Number of catalog records the search keeps."""
    return sr.count_matches(_spells(spark, data_dir), criteria)


def spell_search_preview(
    spark: SparkSession, data_dir: str, criteria: sr.SearchCriteria = DEFAULT_CRITERIA, n: int = 20
) -> DataFrame:
    """The first ``n`` hits of a search by name then url (code-point order), with a 1-based rank."""
    hits = sr.search(_spells(spark, data_dir), criteria)
    order = [F.col("name").asc_nulls_last(), F.col("url").asc_nulls_last()]
    return ranked_top(hits, order, n).select("rank", "name", "url")


# Catalog records with exactly one component, the one given.
ONLY_COMPONENT_QUERY = "SELECT * FROM spells WHERE size(components) = 1 AND components[0] = :code"


def catalog_sql(
    spark: SparkSession, data_dir: str, text: str = ONLY_COMPONENT_QUERY, arguments: dict | None = None
) -> DataFrame:
    """A caller's own SQL query over ``spells`` and ``creatures``, with its number of rows reported.

    ``:name`` in the text stands for the value ``arguments["name"]``. Without a text the result is
    the records whose only component is ``:code``, V unless told otherwise.
    """
    if text == ONLY_COMPONENT_QUERY:
        arguments = {"code": "V", **(arguments or {})}
    tables = {name: read_table(spark, data_dir, name) for name in ("spells", "creatures")}
    result = run_sql(spark, text, tables, arguments)
    report_rows(result, "catalog_sql")
    return result


def verbal_only_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog records whose only component is V, with their number reported."""
    return catalog_sql(spark, data_dir, arguments={"code": "V"})


def verbal_only_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same records through the DataFrame filter."""
    return _spells(spark, data_dir).where(only_element(F.col("components"), "V"))


def batch_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every saved search against the whole catalog: ``search_id, name, url`` per hit."""
    return sr.batch_search(_spells(spark, data_dir), read_table(spark, data_dir, "searches"))


def search_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits per saved search, zero included."""
    return sr.hit_counts(_spells(spark, data_dir), read_table(spark, data_dir, "searches"))


def search_hits_by_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits of every saved search that has keywords, by search and then by relevance, highest first."""
    hits = scored_hits(_spells(spark, data_dir), read_table(spark, data_dir, "searches"), ["name", "url"])
    return hits.orderBy("search_id", F.col("score").desc())


def parsed_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every level entry with its position, class tag and integer level."""
    entries = _spells(spark, data_dir).select("name", "url", F.posexplode("levels").alias("pos", "entry"))
    parsed = parse_level(F.col("entry"))
    return entries.select(
        "name", "url", F.col("pos").cast("int"), "entry", parsed["tag"].alias("tag"), parsed["level"].alias("level")
    )


def spell_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct searchable tokens of each record, sorted."""
    return _spells(spark, data_dir).select("name", "url", distinct_sorted_tokens().alias("tokens"))


def keyword_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token → distinct record names and number of records holding it.

    Names are de-duplicated per token before they are collected, so a common token gathers each
    name once; row counts are summed alongside.
    """
    tokens = _spells(spark, data_dir).select("name", F.explode(F.array_distinct(catalog_tokens())).alias("token"))
    per_name = tokens.groupBy("token", "name").agg(F.count(F.lit(1)).alias("n"))
    return per_name.groupBy("token").agg(
        F.sort_array(F.collect_list("name")).alias("names"), F.sum("n").alias("rows")
    )


def class_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-empty class tags in code-point order with their 0-based position."""
    tags = (
        _spells(spark, data_dir)
        .select(F.explode(parse_levels(F.col("levels"))["tag"]).alias("tag"))
        .where(F.col("tag").isNotNull() & (F.col("tag") != ""))
        .distinct()
    )
    return with_global_position(tags, [F.col("tag")]).select("pos", "tag")


def class_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of level entries per class tag and level."""
    entries = _spells(spark, data_dir).select(F.explode(parse_levels(F.col("levels"))).alias("e"))
    return entries.groupBy(F.col("e.tag").alias("tag"), F.col("e.level").alias("level")).agg(
        F.count(F.lit(1)).alias("entries")
    )


# Reference SQL over tables registered as views under their own names.


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _sql_list(values) -> str:
    return "[" + ", ".join(_quote(v) for v in values) + "]::VARCHAR[]"


_SQL_TOKENS = """list_filter(list_transform(
    list_concat(list_concat(list_concat(list_concat(list_concat(
      string_split(translate(coalesce(description, ''), '.,()"', ''), ' '),
      string_split(translate(coalesce(name, ''), '.,()"', ''), ' ')),
      string_split(translate(coalesce(casting_time, ''), '.,()"', ''), ' ')),
      CASE WHEN casting_time IS NULL THEN []::VARCHAR[] ELSE [casting_time] END),
      flatten(list_transform(coalesce(levels, []::VARCHAR[]), lambda x: coalesce(string_split(x, ' '), []::VARCHAR[])))),
      flatten(list_transform(coalesce(components, []::VARCHAR[]), lambda x: coalesce(string_split(x, ' '), []::VARCHAR[])))),
    lambda t: lower(t)), lambda t: t IS NOT NULL AND t <> '')"""

_SQL_TAG = "lower(string_split({e}, ' ')[1])"
_SQL_LEVEL = (
    "coalesce(TRY_CAST(list_filter(string_split({e}, ' '), lambda p: regexp_full_match(p, '-?[0-9]+'))[1]"
    " AS INTEGER), 0)"
)
_SQL_ENTRIES = (
    "list_transform(coalesce(levels, []::VARCHAR[]), lambda e: {'tag': "
    + _SQL_TAG.format(e="e")
    + ", 'level': "
    + _SQL_LEVEL.format(e="e")
    + "})"
)


def _criteria_sql(c: sr.SearchCriteria) -> str:
    tests = ["TRUE"]
    if c.name_text:
        tests.append(f"contains(lower(coalesce(name, '')), lower({_quote(c.name_text)}))")
    if c.components:
        covered = " OR ".join(f"contains(coalesce(x, ''), {_quote(k)})" for k in c.components)
        tests.append(f"len(list_filter(coalesce(components, []::VARCHAR[]), lambda x: NOT ({covered}))) = 0")
    if c.classes:
        bound = f" AND e.level <= {c.max_level}" if c.max_level is not None else ""
        qualifying = (
            f"len(list_filter({_SQL_ENTRIES}, lambda e: list_contains({_sql_list(c.classes)}, e.tag)"
            f" AND e.level >= {c.min_level}{bound}))"
        )
        tests.append(f"{qualifying} > 0" if c.logic == "OR" else f"{qualifying} = {len(c.classes)}")
    if c.keywords:
        tests.append(f"len(list_filter({_SQL_TOKENS}, lambda t: list_contains({_sql_list(c.keywords)}, t))) > 0")
    return " AND ".join(tests)


_CATALOG = ", ".join(CATALOG_COLUMNS)

NAME_CONTAINS_SEARCH_SQL = (
    f"SELECT {_CATALOG} FROM spells WHERE "
    + _criteria_sql(sr.SearchCriteria(name_text=DEFAULT_NAME_TEXT))
)
COMPONENTS_WITHIN_SEARCH_SQL = (
    f"SELECT {_CATALOG} FROM spells WHERE "
    + _criteria_sql(sr.SearchCriteria(components=DEFAULT_COMPONENTS))
)
CLASS_LEVEL_SEARCH_SQL = (
    f"SELECT {_CATALOG} FROM spells WHERE "
    + _criteria_sql(sr.SearchCriteria(classes=DEFAULT_CLASSES, min_level=DEFAULT_MIN_LEVEL))
)
KEYWORD_SEARCH_SQL = (
    f"SELECT {_CATALOG} FROM spells WHERE " + _criteria_sql(sr.SearchCriteria(keywords=DEFAULT_KEYWORDS))
)
SPELL_SEARCH_COUNT_SQL = f"SELECT count(*) AS n FROM spells WHERE {_criteria_sql(DEFAULT_CRITERIA)}"

SPELL_SEARCH_SQL = f"""
WITH idx AS (
  SELECT spell, list_sort(list(name)) AS creatures
  FROM (SELECT name, unnest(CASE WHEN spells IS NULL OR len(spells) = 0
                                 THEN [NULL::VARCHAR] ELSE spells END) AS spell FROM creatures)
  GROUP BY spell),
hits AS (SELECT {_CATALOG} FROM spells WHERE {_criteria_sql(DEFAULT_CRITERIA)})
SELECT h.*, coalesce(i.creatures, []::VARCHAR[]) AS creatures,
       'Name : ' || coalesce(h.name, '') || chr(10) || 'Description : ' || coalesce(h.description, '')
       || chr(10) || 'Creatures : '
       || coalesce(array_to_string(list_transform(coalesce(i.creatures, []::VARCHAR[]), lambda c: c || ', '), ''), '')
       AS card
FROM hits h LEFT JOIN idx i ON lower(h.name) = i.spell
"""

VERBAL_ONLY_SPELLS_SQL = f"SELECT {_CATALOG} FROM spells WHERE len(components) = 1 AND components[1] = 'V'"

PARSED_LEVELS_SQL = f"""
SELECT name, url, CAST(pos - 1 AS INTEGER) AS pos, entry,
       {_SQL_TAG.format(e="entry")} AS tag, {_SQL_LEVEL.format(e="entry")} AS level
FROM (SELECT name, url, unnest(levels) AS entry, unnest(generate_series(1, len(levels))) AS pos
      FROM spells WHERE levels IS NOT NULL)
"""

SPELL_TOKENS_SQL = f"SELECT name, url, list_sort(list_distinct({_SQL_TOKENS})) AS tokens FROM spells"

KEYWORD_INDEX_SQL = f"""
SELECT token, coalesce(list_sort(list(DISTINCT name) FILTER (WHERE name IS NOT NULL)), []::VARCHAR[]) AS names,
       count(*) AS rows
FROM (SELECT name, unnest(list_distinct({_SQL_TOKENS})) AS token FROM spells)
GROUP BY token
"""

CLASS_VOCABULARY_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY tag) - 1 AS INTEGER) AS pos, tag
FROM (SELECT DISTINCT {_SQL_TAG.format(e="e")} AS tag FROM (SELECT unnest(levels) AS e FROM spells))
WHERE tag IS NOT NULL AND tag <> ''
"""

CLASS_LEVEL_COUNTS_SQL = f"""
SELECT {_SQL_TAG.format(e="e")} AS tag, {_SQL_LEVEL.format(e="e")} AS level, count(*) AS entries
FROM (SELECT unnest(levels) AS e FROM spells)
GROUP BY 1, 2
"""

_SAVED_SQL = f"""
WITH s AS (
  SELECT search_id, coalesce(name_text, '') AS t,
         list_filter(coalesce(components, []::VARCHAR[]), lambda k: k IS NOT NULL) AS comps,
         list_distinct(list_transform(coalesce(classes, []::VARCHAR[]), lambda c: lower(c))) AS cls,
         coalesce(min_level, 0) AS mn, max_level AS mx,
         CASE WHEN class_logic IS NULL THEN 'OR' ELSE upper(trim(class_logic)) END AS logic,
         list_filter(list_transform(coalesce(keywords, []::VARCHAR[]), lambda k: lower(k)),
                     lambda k: k IS NOT NULL AND k <> '') AS kws
  FROM searches),
c AS (SELECT row_number() OVER () AS id, name, url, coalesce(components, []::VARCHAR[]) AS comps, lower(coalesce(name, '')) AS lname,
             {_SQL_ENTRIES} AS entries, {_SQL_TOKENS} AS tokens FROM spells),
q AS (
  SELECT s.search_id, c.name, c.url,
         len(list_filter(c.entries, lambda e: list_contains(s.cls, e.tag) AND e.level >= s.mn
                                         AND (s.mx IS NULL OR e.level <= s.mx))) AS qualifying,
         s.* EXCLUDE (search_id), c.comps AS ccomps, c.lname, c.tokens, c.id
  FROM s, c)
SELECT search_id, name, url, id, kws, tokens FROM q
WHERE logic IN ('AND', 'OR')
  AND (t = '' OR contains(lname, lower(t)))
  AND (len(comps) = 0 OR len(list_filter(ccomps,
         lambda x: NOT list_bool_or(list_transform(comps, lambda k: contains(coalesce(x, ''), k))))) = 0)
  AND (len(cls) = 0 OR (logic = 'OR' AND qualifying > 0) OR (logic = 'AND' AND qualifying = len(cls)))
  AND (len(kws) = 0 OR len(list_filter(tokens, lambda tk: list_contains(kws, tk))) > 0)
"""

BATCH_SEARCH_SQL = f"SELECT search_id, name, url FROM ({_SAVED_SQL})"

SEARCH_HIT_COUNTS_SQL = f"""
SELECT s.search_id, coalesce(h.hits, 0) AS hits
FROM searches s LEFT JOIN (SELECT search_id, count(*) AS hits FROM ({_SAVED_SQL}) GROUP BY search_id) h
  ON s.search_id = h.search_id
"""

SEARCH_HITS_BY_RELEVANCE_SQL = f"""
WITH c AS (SELECT {_SQL_TOKENS} AS tokens FROM spells),
a AS (SELECT count(*) AS records, avg(len(tokens)) AS length FROM c),
n AS (SELECT word, count(*) AS holders FROM (SELECT unnest(list_distinct(tokens)) AS word FROM c) GROUP BY word),
h AS (SELECT *, unnest(list_distinct(kws)) AS word FROM ({_SAVED_SQL})),
f AS (SELECT *, len(list_filter(tokens, lambda t: t = word)) AS repeats FROM h)
SELECT search_id, name, url, sum(ln(1 + (records - holders + 0.5) / (holders + 0.5))
  * 2.2 * repeats / (repeats + 0.3 + 0.9 * len(tokens) / length)) AS score
FROM f JOIN n USING (word), a WHERE repeats > 0 GROUP BY search_id, id, name, url
"""

SPELL_SEARCH_PREVIEW_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY name NULLS LAST, url NULLS LAST) AS INTEGER) AS rank, name, url
FROM spells WHERE {_criteria_sql(DEFAULT_CRITERIA)}
ORDER BY name NULLS LAST, url NULLS LAST LIMIT 20
"""

SEARCH_WITH_FOLDED_OWNERS_SQL = f"""
WITH k AS (SELECT lower(spell) AS key, list_sort(list(name)) AS names
           FROM (SELECT name, unnest(spells) AS spell FROM creatures) WHERE spell IS NOT NULL GROUP BY key)
SELECT {_CATALOG}, coalesce(k.names, []::VARCHAR[]) AS creatures FROM spells LEFT JOIN k ON lower(spells.name) = k.key
"""
