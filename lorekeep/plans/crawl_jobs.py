"""Jobs over the fetched pages: current crawl view, creature records, soft errors, frontier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lorekeep.operators.crawl import follow, good_fetches, harvested_links, latest_good_fetches, target_of
from lorekeep.operators.extract import (
    BESTIARY_LIST_PREFIX,
    extract_list_links,
    extract_owner_records,
    CATALOG_LIST_PREFIX,
    flag_soft_errors,
    page_titles as extract_titles,
    pruned_pages,
)
from lorekeep.operators.index import checked_index, spell_index
from lorekeep.plans.catalog_jobs import build_catalog_from_pages
from lorekeep.reports import report_rows
from lorekeep.session import fresh_path
from lorekeep.sources.json_io import read_json_array, read_json_lines, write_json_array, write_json_lines
from lorekeep.sources.schemas import INDEX, OWNERS
from lorekeep.sources.tables import read_table

PAGE_TABLES = ("spell_pages", "creature_pages", "list_pages")


def latest_page_fetches(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Latest successful fetch of every page url of the three page tables, stored by source."""
    out_dir = out_dir or fresh_path(spark, "latest_fetches")
    latest = latest_good_fetches(_all_pages(spark, data_dir), keys=("source", "url"))
    latest.write.mode("error").partitionBy("source").parquet(out_dir)
    stored = "url string, fetched_at timestamp, html string, source string"
    return spark.read.schema(stored).parquet(out_dir).select("source", "url", "fetched_at", "html")


def _all_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = None
    for name in PAGE_TABLES:
        part = read_table(spark, data_dir, name).withColumn("source", F.lit(name))
        pages = part if pages is None else pages.unionByName(part)
    return pages


def page_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title (stripped text of the first h1, NULL without one) of the latest good fetch of every
    page url of the three page tables."""
    latest = latest_good_fetches(_all_pages(spark, data_dir), keys=("source", "url"), for_parsing=True)
    return extract_titles(latest, ["source", "url", "fetched_at"])


def followed_catalog_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every link harvested from good fetches of the catalog list pages, with its target and the
    time of the target's latest good fetch (NULL when it has none).

    Only fetch times are aggregated for the lookup, so no page text moves.
    """
    links = harvested_links(read_table(spark, data_dir, "list_pages"), CATALOG_LIST_PREFIX)
    fetched = (
        read_table(spark, data_dir, "spell_pages")
        .where(F.col("status") == 200)
        .groupBy("url")
        .agg(F.max("fetched_at").alias("target_fetched_at"))
    )
    joined = links.join(fetched, links["target"] == fetched["url"], "left")
    return joined.select(
        "list_url", links["fetched_at"].alias("list_fetched_at"), "pos", "href", "target", "target_fetched_at"
    )


def build_owners_from_pages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bestiary list pages → followed creature pages → creature records, stored as JSON arrays.

    Soft not-found pages give nothing; a repeated link repeats its record.
    """
    out_dir = out_dir or fresh_path(spark, "creatures")
    links = harvested_links(read_table(spark, data_dir, "list_pages"), BESTIARY_LIST_PREFIX)
    pages = follow(links, read_table(spark, data_dir, "creature_pages"))
    records = extract_owner_records(pages, ["url"]).where(~F.col("soft_error"))
    owners = links.join(records, links["target"] == records["url"]).select(records["name"], records["spells"])
    write_json_array(owners, out_dir)
    return read_json_array(spark, out_dir, OWNERS)


def crawl_to_checked_index(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """From crawled pages to the spell index, each key checked against the catalog of the same crawl.

    Stores every stage under ``out_dir``: ``catalog``, ``creatures``, ``index`` and, for the keys that
    name no catalog record, ``unmatched`` with their creatures, whose number is reported too.
    """
    out_dir = out_dir or fresh_path(spark, "checked_index")
    catalog = build_catalog_from_pages(spark, data_dir, f"{out_dir}/catalog")
    owners = build_owners_from_pages(spark, data_dir, f"{out_dir}/creatures")
    write_json_lines(spell_index(owners), f"{out_dir}/index")
    checked = checked_index(read_json_lines(spark, f"{out_dir}/index", INDEX), catalog)
    write_json_lines(checked.where(~F.col("in_catalog")).select("spell", "creatures"), f"{out_dir}/unmatched")
    report_rows(read_json_lines(spark, f"{out_dir}/unmatched", INDEX), "keys that name no catalog record")
    return checked


def soft_error_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creature fetches that answered 200 but are the not-found page.

    Pages are parsed before copies of a fetch are dropped, so only keys are shuffled.
    """
    pages = read_table(spark, data_dir, "creature_pages").where(F.col("status") == 200)
    return flag_soft_errors(pages, ["url", "fetched_at"]).where("soft_error").select("url", "fetched_at").distinct()


def pruned_creature_pages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Good creature fetches cleaned of h3 and sup elements and of the paragraphs after the
    special-abilities marker, stored as Parquet (``url, fetched_at, html``)."""
    out_dir = out_dir or fresh_path(spark, "pruned_creature_pages")
    pages = good_fetches(read_table(spark, data_dir, "creature_pages"), for_parsing=True)
    pruned_pages(pages, ["url", "fetched_at"]).write.mode("error").parquet(out_dir)
    return spark.read.schema("url string, fetched_at timestamp, html string").parquet(out_dir)


def unfetched_list_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links of each list page's latest good fetch whose target has no good fetch yet.

    Catalog and wiki targets are looked up among spell pages, bestiary targets among creature
    pages, as exact strings.
    """
    latest = latest_good_fetches(read_table(spark, data_dir, "list_pages"))
    links = extract_list_links(latest, ["url"]).select(
        F.col("url").alias("list_url"), "pos", "site", target_of(F.col("site"), F.col("href")).alias("target")
    )
    spell_urls = read_table(spark, data_dir, "spell_pages").where("status = 200").select(
        F.lit(False).alias("_bestiary"), "url"
    )
    creature_urls = read_table(spark, data_dir, "creature_pages").where("status = 200").select(
        F.lit(True).alias("_bestiary"), "url"
    )
    fetched = spell_urls.unionByName(creature_urls).distinct()
    keyed = links.withColumn("_bestiary", F.col("site") == "bestiary")
    return keyed.join(
        fetched,
        (keyed["_bestiary"] == fetched["_bestiary"]) & (keyed["target"] == fetched["url"]),
        "left_anti",
    ).select("list_url", "pos", "target")


# Reference SQL over tables registered as views under their own names.

LATEST_PAGE_FETCHES_SQL = """
SELECT source, url, fetched_at, html FROM (
  SELECT *, row_number() OVER (PARTITION BY source, url ORDER BY fetched_at DESC) AS n FROM (
    SELECT 'spell_pages' AS source, * FROM spell_pages WHERE status = 200
    UNION ALL SELECT 'creature_pages', * FROM creature_pages WHERE status = 200
    UNION ALL SELECT 'list_pages', * FROM list_pages WHERE status = 200))
WHERE n = 1
"""
