from pyspark.sql import functions as F

from lorekeep.functions.levels import parse_levels
from lorekeep.functions.predicates import class_level, components_within, keyword_any, name_contains, only_element
from lorekeep.functions.tokens import catalog_tokens
from lorekeep.operators.search import SearchCriteria, count_matches, search
from tests.fixtures import catalog, numbers_of


def rows(spark, predicate, odd=False):
    return numbers_of(catalog(spark, odd).where(predicate))


def test_only_element(spark):
    assert rows(spark, only_element(F.col("components"), "V")) == [1]


def test_name_contains_ignores_case(spark):
    assert rows(spark, name_contains(F.col("name"), "ward")) == [4]
    assert rows(spark, name_contains(F.col("name"), "WARD")) == [4]
    assert rows(spark, name_contains(F.col("name"), "")) == [1, 2, 3, 4, 5, 6, 7]


def test_name_contains_is_literal(spark):
    assert rows(spark, name_contains(F.col("name"), "%")) == []
    assert rows(spark, name_contains(F.col("name"), "_")) == []


def test_components_within(spark):
    col = F.col("components")
    assert rows(spark, components_within(col, ["V"])) == [1, 5, 6]
    assert rows(spark, components_within(col, ["V", "S"])) == [1, 2, 5, 6, 7]
    assert rows(spark, components_within(col, ["V", "S", "M"])) == [1, 2, 3, 5, 6, 7]
    assert rows(spark, components_within(col, [])) == [1, 2, 3, 4, 5, 6, 7]


def test_components_null_passes_and_case_counts(spark):
    assert 8 in rows(spark, components_within(F.col("components"), ["V"]), odd=True)
    assert 9 not in rows(spark, components_within(F.col("components"), ["V"]), odd=True)


def test_class_level_or(spark):
    col = F.col("levels")
    assert rows(spark, class_level(col, ["wizard"], 0)) == [1, 3, 4]
    assert rows(spark, class_level(col, ["wizard"], 4)) == [3, 4]
    assert rows(spark, class_level(col, ["druid", "wizard"], 0)) == [1, 2, 3, 4]
    assert rows(spark, class_level(col, ["witch"], 0)) == [7]
    assert rows(spark, class_level(col, ["witch"], 1)) == []
    assert rows(spark, class_level(col, ["WIZARD"], 4, max_level=4)) == [3]


def test_class_level_and_counts_entries(spark):
    col = F.col("levels")
    assert rows(spark, class_level(col, ["druid", "wizard"], 0, logic="AND")) == [3]
    assert rows(spark, class_level(col, ["bard", "wizard"], 0, logic="AND")) == [6]
    assert rows(spark, class_level(col, ["bard"], 0, logic="AND")) == []


def test_no_class_ignores_level(spark):
    assert rows(spark, class_level(F.col("levels"), [], 9)) == [1, 2, 3, 4, 5, 6, 7]


def test_level_parsing(spark):
    parsed = catalog(spark, odd=True).where(F.col("name").isNull()).select(parse_levels(F.col("levels")).alias("p"))
    entries = [(e["tag"], e["level"]) for e in parsed.first()["p"]]
    assert entries == [("wizard", 0), ("", 2), ("wizard", 0), ("wizard", 0)]


def test_keywords(spark):
    tokens = catalog_tokens()
    assert rows(spark, keyword_any(tokens, ["fire"])) == [1]
    assert rows(spark, keyword_any(tokens, ["1 round"])) == [2, 7]
    assert rows(spark, keyword_any(tokens, ["standard action"])) == []
    assert rows(spark, keyword_any(tokens, ["iron"])) == []
    assert rows(spark, keyword_any(tokens, ["iron)"])) == [4]
    assert rows(spark, keyword_any(tokens, ["bright", "door"])) == [1, 4]
    assert rows(spark, keyword_any(tokens, ["FIRE"])) == [1]
    assert rows(spark, keyword_any(tokens, [""])) == [1, 2, 3, 4, 5, 6, 7]


def test_faceted_search(spark):
    criteria = SearchCriteria(
        name_text="e", components=("V", "S"), classes=("cleric", "wizard"), min_level=1,
        keywords=("fire", "heals", "beast"),
    )
    assert numbers_of(search(catalog(spark), criteria)) == [1, 2]
    assert count_matches(catalog(spark), SearchCriteria()).first()["n"] == 7
    assert count_matches(catalog(spark), SearchCriteria(min_level=9)).first()["n"] == 7


def test_unknown_logic_is_rejected():
    import pytest

    with pytest.raises(ValueError):
        SearchCriteria(classes=("bard",), logic="XOR")


def test_default_searches_keep_some_rows_and_drop_some(spark, sf001):
    from lorekeep.plans import search_jobs
    from lorekeep.sources.tables import read_table

    total = read_table(spark, sf001, "spells").count()
    for job in (
        search_jobs.name_contains_search,
        search_jobs.components_within_search,
        search_jobs.class_level_search,
        search_jobs.keyword_search,
        search_jobs.verbal_only_spells,
        search_jobs.spell_search,
    ):
        kept = job(spark, sf001).count()
        assert 0 < kept < total, job.__name__
