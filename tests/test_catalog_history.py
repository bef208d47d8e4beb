"""Catalog changes, consolidation, site comparison and the run from pages to a checked index (made-up pages)."""

import pytest

from lorekeep.operators.search import SearchCriteria
from lorekeep.plans import catalog_jobs, crawl_jobs, search_jobs
from lorekeep.sources.schemas import CATALOG, CATALOG_COLUMNS, OWNERS, SEARCH
from tests.fixtures import catalog, owners
from tests.pages import GRIMOIRE, at, crawl_tables, write_tables


def page(*records):
    """A catalog page of ``(name, level, description)`` records."""
    block = '<span id="ctl00_MainContent_DataListTypes_ct{}"><h1 class="title">{}</h1><b>Level</b> {}<h3>Description</h3>{}</span>'
    return "".join(block.format(k, *r) for k, r in enumerate(records))


def test_catalog_changes(spark, scratch):
    u, v = GRIMOIRE + "u", GRIMOIRE + "v"
    first, second = page(("A", "x 1", "a"), ("B", "x 1", "b"), ("B", "x 2", "b")), page(("B", "x 1", "b"), ("B", "x 3", "c"), ("C", "x 1", ""))
    rows = [(u, at(1), 200, first), (u, at(1), 200, first), (u, at(2), 500, page()), (u, at(3), 200, second), (u, at(4), 200, second),
            (u, at(5), 200, "no records"), (v, at(2), 200, first), ("https://elsewhere/u", at(1), 200, first), ("https://elsewhere/u", at(2), 200, second)]
    got = catalog_jobs.catalog_changes(spark, write_tables(spark, scratch, {"spell_pages": rows})).collect()
    assert sorted(tuple(r) for r in got) == sorted([
        (u, at(3), "A", 0, "removed", []), (u, at(3), "B", 1, "changed", ["levels", "description"]), (u, at(3), "C", 0, "added", []),
        (u, at(5), "B", 0, "removed", []), (u, at(5), "B", 1, "removed", []), (u, at(5), "C", 0, "removed", []),
    ])


def test_consolidated_catalog(spark, scratch):
    rows = catalog(spark, odd=True).collect()
    rows += [("ember word\n", None, None, ["V"], None, None, "w1"), (" EMBER WORD", ["x 1"], "", [], "no", "other", "w2"), rows[0]]
    made = catalog_jobs.consolidate(spark.createDataFrame(rows, CATALOG))
    got = {r["name_key"]: tuple(r)[1:] for r in made.collect()}
    assert len(got) == made.count() == 9
    assert got["ember word"] in [tuple(rows[0]), tuple(rows[-2])]
    shuffled = catalog_jobs.consolidate(spark.createDataFrame(rows[::-1] + rows[3:5], CATALOG).repartition(5))
    assert {r["name_key"]: tuple(r)[1:] for r in shuffled.collect()} == got
    assert {r["name_key"]: tuple(r)[1:] for r in catalog_jobs.consolidate(made.select(CATALOG_COLUMNS)).collect()} == got


def test_crawl_to_checked_index(spark, scratch):
    data = crawl_tables(spark, f"{scratch}/data")
    got = {r["spell"]: (r["creatures"], r["in_catalog"]) for r in crawl_jobs.crawl_to_checked_index(spark, data, f"{scratch}/out").collect()}
    # The imp's page is linked twice. No catalog page names one of its spells.
    assert got == {key: (["Ash Imp"] * 2, False) for key in ("ember word", "Ember Word", "kept")}
    assert spark.read.json(f"{scratch}/out/unmatched").count() == 3
    assert spark.read.option("multiLine", True).json(f"{scratch}/out/catalog").count() == 5


def test_crawl_fails_by_the_name_of_a_missing_column(spark, scratch):
    data = crawl_tables(spark, f"{scratch}/data")
    broken = f"{scratch}/broken"
    for name in ("list_pages", "spell_pages", "creature_pages"):
        df = spark.read.parquet(f"{data}/{name}.parquet")
        (df.drop("status") if name == "creature_pages" else df).write.parquet(f"{broken}/{name}.parquet")
    with pytest.raises(ValueError, match="creature_pages: status"):
        crawl_jobs.crawl_to_checked_index(spark, broken, f"{scratch}/out")


def test_compare_catalog_sites(spark, scratch):
    rows = {r["name_key"]: tuple(r)[1:] for r in catalog_jobs.compare_catalog_sites(spark, crawl_tables(spark, scratch)).collect()}
    assert rows == {
        "salt ward": (["M (salt", "V", "iron)"], None, None), "blank rite": ([], None, None), "imp's word": ([""], None, None),
        "alpha spell": (None, ["M/DF", "S", "V"], None),
    }


def test_owners_of_search_hits(spark, scratch):
    catalog(spark, odd=True).write.parquet(f"{scratch}/spells.parquet")
    more = spark.createDataFrame([("Imp", ["ember word", "Ember WORD", None, "mend flesh"])] * 2, OWNERS)
    owners(spark).unionAll(more).write.parquet(f"{scratch}/creatures.parquet")
    folded = {r["name"]: r["creatures"] for r in search_jobs.search_with_folded_owners(spark, scratch).collect()}
    assert folded["Ember Word"] == ["Ash Imp"] + ["Imp"] * 4 and folded["Call Beast IV"] == ["Bog Hag (Elder)"] and folded["Odd Sign"] == []
    found = search_jobs.creatures_by_spell_search(spark, scratch, SearchCriteria(classes=("wizard", "cleric"))).collect()
    assert sorted(map(tuple, found)) == [("Ash Imp", ["ember word", "mend flesh"]), ("Bog Hag (Elder)", ["mend flesh"])] + [("Imp", ["ember word", "mend flesh"])] * 2


def test_searches_over_the_crawl(spark, scratch):
    u, v = GRIMOIRE + "u", GRIMOIRE + "v"
    pages = [(u, at(1), 200, page(("A", "witch 1", ""))), (u, at(3), 200, page(("A", "witch 4", ""), ("B", "witch 1", ""))), (v, at(2), 200, page(("C", "witch 5", "")))]
    links = [(v, 0, u, at(1)), (u, 0, "x", at(1))]
    write_tables(spark, scratch, {"spell_pages": pages, "site_links": links})
    searches = [(1, at(2), None, 3, None, None, ["witch"], None, None), (2, at(1), None, None, None, None, None, None, None), (3, at(3), "a", 0, 9, [], [], "OR", [])]
    spark.createDataFrame(searches, SEARCH).write.parquet(f"{scratch}/searches.parquet")
    got = search_jobs.new_search_matches(spark, scratch).collect()
    assert sorted(map(tuple, got)) == [(1, u, "A", at(3)), (2, u, "B", at(3)), (2, v, "C", at(2))]
    ranked = [tuple(r) for r in search_jobs.search_by_page_rank(spark, scratch, state_dir=f"{scratch}/ranks").collect()]
    assert [r[1] for r in ranked] == [u, u, v] and ranked[0][2] == pytest.approx(0.36) and ranked[2][2] == pytest.approx(0.2)
