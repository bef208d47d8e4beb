"""Saved searches as data, and SQL with arguments: values are compared as they are."""

import logging

import pytest
from pyspark.errors import AnalysisException, ParseException

from lorekeep.operators.search import SearchCriteria, batch_search, hit_counts, search
from lorekeep.operators.sql_query import run_sql
from lorekeep.plans import search_jobs
from lorekeep.sources.schemas import CATALOG, SEARCH
from lorekeep.sources.tables import read_table
from tests.fixtures import catalog, owners

# Names and criteria made up to hold characters that mean something in SQL or patterns.
AWKWARD = ["${x}", "a'b", "a\\b", "100%", "a_b", "plain", "x' OR 'x'='x", ":code", "é É", "\"q\"", "{x}", "-- c"]


def spells(spark, names):
    return spark.createDataFrame([(n, ["witch 1"], "", ["V"], "", "", f"u{k}") for k, n in enumerate(names)], CATALOG)


def saved(spark, rows):
    """Rows of ``(search_id, name_text, min_level, max_level, components, classes, class_logic, keywords)``."""
    return spark.createDataFrame([(r[0], None, *r[1:]) for r in rows], SEARCH)


def test_criteria_are_literal(spark):
    rows = [(k, text, None, None, None, None, None, None) for k, text in enumerate(AWKWARD)]
    rows += [(100 + k, None, 0, 9, [], [], "or", [text]) for k, text in enumerate(AWKWARD)]
    got = {(r["search_id"], r["name"]) for r in batch_search(spells(spark, AWKWARD), saved(spark, rows)).collect()}
    want = {(k, n) for k, text in enumerate(AWKWARD) for n in AWKWARD if text.lower() in n.lower()}
    words = lambda n: {w for w in n.lower().translate(str.maketrans("", "", '.,()"')).split(" ") if w}
    want |= {(100 + k, n) for k, text in enumerate(AWKWARD) for n in AWKWARD if text.lower() in words(n)}
    assert got == want


def test_saved_searches_agree_with_single_searches(spark):
    texts, codes = ["", "e", "wa", "ward", "WARD"], [(), ("V",), ("V", "S"), ("S", "V", "M")]
    classes, words = [(), ("Wizard",), ("bard", "WIZARD"), ("druid", "wizard", "druid")], [(), ("fire",), ("1 round", "v", "v"), ("iron)", "")]
    rows, want, records = [], set(), catalog(spark, odd=True)
    for t, text in enumerate(texts):
        for n in range(12):
            number = 100 * t + n
            chosen = dict(components=codes[(n + t) % 4], classes=classes[n % 4], min_level=n % 3, max_level=None if n % 2 else 4,
                          logic="AND" if n % 5 == 0 else "OR", keywords=words[(n // 3 + t) % 4])
            rows.append((number, text, chosen["min_level"], chosen["max_level"], list(chosen["components"]), list(chosen["classes"]), f" {chosen['logic'].lower()} ", list(chosen["keywords"])))
            want |= {(number, r["url"]) for r in search(records, SearchCriteria(name_text=text, **chosen)).collect()}
    rows.append((9999, "", 0, 9, [], [], "xor", []))
    searches = saved(spark, rows)
    got = [(r["search_id"], r["url"]) for r in batch_search(records, searches).collect()]
    assert len(got) == len(set(got)) and set(got) == want
    counts = {r["search_id"]: r["hits"] for r in hit_counts(records.unionAll(records), searches).collect()}
    assert counts == {r[0]: 2 * sum(number == r[0] for number, _ in want) for r in rows}


def test_one_catalog_scan_and_no_text(spark, sf0001):
    result = batch_search(read_table(spark, sf0001, "spells"), read_table(spark, sf0001, "searches"))
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 2
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_sql_arguments_are_values(spark, scratch):
    tables = {"spells": spells(spark, AWKWARD), "creatures": owners(spark)}
    for text in AWKWARD:
        found = run_sql(spark, "SELECT name FROM spells WHERE name = :n -- the end", tables, {"n": text})
        assert [r["name"] for r in found.collect()] == [text]
    joined = run_sql(spark, "WITH c AS (SELECT explode(spells) s FROM creatures) SELECT count(*) n, count(*) n FROM c;", tables)
    assert tuple(joined.first()) == (6, 6)
    for text in ("SELECT * FROM spell", "SELECT nam FROM spells", "SELECT * FROM spells WHERE name = :gone"):
        with pytest.raises(AnalysisException):
            run_sql(spark, text, tables)
    with pytest.raises(ParseException):
        run_sql(spark, "DROP TABLE spells", tables)
    assert not spark.catalog.listTables()


def test_catalog_sql_reports_its_rows(spark, scratch, caplog):
    for name, df in (("spells", catalog(spark, odd=True)), ("creatures", owners(spark))):
        df.write.parquet(f"{scratch}/{name}.parquet")
    with caplog.at_level(logging.INFO, "lorekeep"):
        assert [r["name"] for r in search_jobs.catalog_sql(spark, scratch).collect()] == ["Ember Word"]
        assert [r["name"] for r in search_jobs.catalog_sql(spark, scratch, arguments={"code": "S"}).collect()] == ["Odd Sign"]
        assert search_jobs.catalog_sql(spark, scratch, "SELECT name FROM creatures").count() == 5
    assert [r.getMessage() for r in caplog.records] == ["catalog_sql: 1 rows", "catalog_sql: 1 rows", "catalog_sql: 5 rows"]


def test_missing_column_fails_by_name(spark, scratch):
    catalog(spark).drop("levels").write.parquet(f"{scratch}/spells.parquet")
    with pytest.raises(ValueError, match="spells: levels"):
        read_table(spark, scratch, "spells")
