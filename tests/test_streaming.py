import pytest
from pyspark.sql import functions as F

from lorekeep.operators.crawl import good_fetches, latest_good_fetches
from lorekeep.operators.extract import CATALOG_SITE, extract_catalog_records, extract_owner_records
from lorekeep.operators.index import spell_index
from lorekeep.sources.schemas import PAGE_FETCH, SITE_LINK
from lorekeep.sources.tables import read_table
from lorekeep.streaming import page_streams as ps
from tests.compare import duck, rows_of
from tests.pages import SOFT_ERROR_PAGE, at


def split_source(spark, data_dir, name, folder, parts=3):
    """Write a table as ``parts`` files in a folder, to feed a stream in several pieces."""
    df = read_table(spark, data_dir, name).withColumn("_part", F.pmod(F.xxhash64("url", "fetched_at" if name != "site_links" else "found_at"), F.lit(parts)))
    paths = []
    for i in range(parts):
        path = f"{folder}/piece-{i}"
        df.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def feed(spark, paths, source):
    """Move pieces into the stream's source folder one at a time (copies, the originals stay)."""
    for i, path in enumerate(paths):
        spark.read.parquet(path).coalesce(1).write.mode("append").parquet(source)
        yield i


def test_owner_stream_matches_batch(spark, sf001, scratch):
    got = ps.stream_owner_extraction(spark, sf001, f"{scratch}/s")
    pages = good_fetches(read_table(spark, sf001, "creature_pages"))
    want = extract_owner_records(pages, ["url", "fetched_at"]).where(~F.col("soft_error")).select("url", "fetched_at", "name", "spells")
    assert rows_of(got.collect()) == rows_of(want.collect())


def test_owner_stream_survives_restart(spark, sf001, scratch):
    paths = split_source(spark, sf001, "creature_pages", f"{scratch}/pieces")
    source, sink, ckpt = f"{scratch}/src", f"{scratch}/sink", f"{scratch}/ckpt"
    for _ in feed(spark, paths, source):
        ps.run_owner_extraction(spark, source, sink, ckpt)
    # One more start with nothing new must not repeat output.
    ps.run_owner_extraction(spark, source, sink, ckpt)
    got = spark.read.parquet(sink).select("url", "fetched_at", "name", "spells")
    want = ps.stream_owner_extraction(spark, sf001, f"{scratch}/once")
    assert rows_of(got.collect()) == rows_of(want.collect())


def test_catalog_stream_matches_batch(spark, sf001, scratch):
    got = ps.stream_catalog_extraction(spark, sf001, f"{scratch}/s")
    pages = good_fetches(read_table(spark, sf001, "spell_pages"), CATALOG_SITE)
    want = extract_catalog_records(pages, ["url", "fetched_at"])
    assert rows_of(got.collect()) == rows_of(want.collect())


@pytest.mark.parametrize("merge_every", [50, 2])
def test_link_in_degree_survives_restart(spark, sf001, scratch, merge_every):
    paths = split_source(spark, sf001, "site_links", f"{scratch}/pieces")
    source, table, ckpt = f"{scratch}/src", f"{scratch}/changes", f"{scratch}/ckpt"
    for _ in feed(spark, paths, source):
        ps.run_link_in_degree(spark, source, table, ckpt, merge_every=merge_every)
    assert len(ps.change_folders(spark, table)) == (3 if merge_every == 50 else 2)
    got = ps.in_degree_from_changes(spark, table)
    _, want = duck(sf001, ps.STREAM_LINK_IN_DEGREE_SQL)
    assert rows_of(got.collect()) == rows_of(want)


def test_counts_of_one_batch_are_grouped_by_target_only(spark, scratch):
    """Invented links: repeated ones, some without a target, and one that arrives again with others in a later batch."""
    first = [("p", 0, "x", at(1)), ("p", 0, "x", at(1)), ("p", 1, "x", at(1)), ("q", 0, "x", at(1)), ("q", 1, None, at(1)), ("q", 2, "", at(1))]
    source, table, ckpt = f"{scratch}/src", f"{scratch}/changes", f"{scratch}/ckpt"
    for rows, exchanges, want in ((first, 1, {("x", 3, 2)}), ([("p", 0, "x", at(1)), ("p", 0, "x", at(2)), ("r", 0, "y", at(2))], 2, {("x", 4, 2), ("y", 1, 1)})):
        spark.createDataFrame(rows, SITE_LINK).coalesce(1).write.mode("append").parquet(source)
        ps.run_link_in_degree(spark, source, table, ckpt)
        got = ps.in_degree_from_changes(spark, table)
        assert got._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == exchanges
        assert set(map(tuple, got.collect())) == want


@pytest.mark.parametrize("merge_every", [50, 2])
def test_index_stream_matches_latest_batch(spark, sf001, scratch, merge_every):
    paths = split_source(spark, sf001, "creature_pages", f"{scratch}/pieces")
    source, sink, ckpt = f"{scratch}/src", f"{scratch}/latest", f"{scratch}/ckpt"
    for _ in feed(spark, paths, source):
        ps.run_latest_records(spark, source, sink, ckpt, merge_every=merge_every)
    assert len(ps.change_folders(spark, sink)) == (3 if merge_every == 50 else 2)
    got = ps.index_from_latest(spark, sink)
    latest = latest_good_fetches(read_table(spark, sf001, "creature_pages"))
    live = extract_owner_records(latest, ["url"]).where(~F.col("soft_error"))
    want = spell_index(live)
    assert rows_of(got.collect()) == rows_of(want.collect())


def test_index_counts_only_the_latest_good_fetch(spark, scratch):
    """Invented pages: late, repeated, failed and not-found fetches, a page without spells and an empty one."""
    page = lambda name, *spells: f"<h1>{name}</h1>" + "".join(f'<a class="spell">{s}</a>' for s in spells)
    pieces = [
        [("a", at(5), 200, page("Newt", "ward")), ("a", at(5), 200, page("Newt", "ward")), ("b", at(1), 200, page("Bat", "ward")), ("c", at(1), 200, page("Cat"))],
        [("a", at(2), 200, page("Old Newt", "ember")), ("a", at(9), 503, page("Error", "ember")), ("b", at(3), 200, SOFT_ERROR_PAGE), ("d", at(1), 200, "")],
        [("c", at(2), 200, page("Cat", "ward", "ward"))],
    ]
    for rows in pieces:
        spark.createDataFrame(rows, PAGE_FETCH).coalesce(1).write.mode("append").parquet(f"{scratch}/src")
        ps.run_latest_records(spark, f"{scratch}/src", f"{scratch}/latest", f"{scratch}/ckpt")
    records = ps.latest_records(spark, f"{scratch}/latest").select("url", "fetched_at", "live").collect()
    assert sorted((r.url, r.fetched_at.day, r.live) for r in records) == [("a", 5, True), ("b", 3, False), ("c", 2, True), ("d", 1, True)]
    got = ps.index_from_latest(spark, f"{scratch}/latest").collect()
    assert {r.spell: r.creatures for r in got} == {"ward": ["Cat", "Newt"], None: []}


def test_batch_records_are_the_latest_fetches_of_the_stream(spark, sf001, scratch):
    from lorekeep.plans.catalog_jobs import catalog_records_by_page

    streamed = ps.stream_catalog_extraction(spark, sf001, f"{scratch}/s")
    batch = catalog_records_by_page(spark, sf001)
    latest = batch.select("url", "fetched_at").distinct()
    want = streamed.join(latest, ["url", "fetched_at"], "left_semi")
    assert rows_of(batch.collect()) == rows_of(want.select(*batch.columns).collect())


def test_bounded_state_option_keeps_results_within_lateness(spark, sf001, scratch):
    ps.run_owner_extraction(
        spark, ps.stream_source(sf001, "creature_pages"), f"{scratch}/sink", f"{scratch}/ckpt", lateness="3650 days"
    )
    got = spark.read.parquet(f"{scratch}/sink").select("url", "fetched_at", "name", "spells")
    want = ps.stream_owner_extraction(spark, sf001, f"{scratch}/once")
    assert rows_of(got.collect()) == rows_of(want.collect())
