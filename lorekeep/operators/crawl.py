"""The crawl as tables: latest good fetches, harvested links followed to pages, link graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lorekeep.functions.text import link_url
from lorekeep.operators.extract import CATALOG_SITE, extract_list_links


def parse_partitions(df: DataFrame) -> int:
    """Partitions for a frame whose rows are parsed next: the session's shuffle partitions.

    Parsing is CPU-bound per row, so pages to parse are spread over a fixed number of tasks
    instead of being merged by size, as adaptive execution would do for small but costly data.
    """
    setting = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    return int(setting) if setting.isdigit() else df.sparkSession.sparkContext.defaultParallelism


def good_fetches(pages: DataFrame, prefix: str | None = None, for_parsing: bool = False) -> DataFrame:
    """Status-200 fetches (optionally of urls with ``prefix``), copies of one fetch collapsed."""
    good = pages.where(F.col("status") == 200)
    if prefix:
        good = good.where(F.col("url").startswith(prefix))
    if for_parsing:
        good = good.repartition(parse_partitions(good), "url", "fetched_at")
    return good.dropDuplicates(["url", "fetched_at"])


def latest_good_fetches(
    pages: DataFrame, prefix: str | None = None, keys: tuple[str, ...] = ("url",), for_parsing: bool = False
) -> DataFrame:
    """The latest status-200 fetch of each url (per ``keys``): ``*keys, fetched_at, html``.

    A ``row_number() == 1`` filter lets Spark keep only each task's latest fetch per key
    before the shuffle, so a url fetched many times moves one page per task. With
    ``for_parsing`` the shuffle is an explicit hash partitioning by key into
    ``parse_partitions`` tasks, so the parse that follows runs in parallel.
    """
    good = pages.where(F.col("status") == 200)
    if prefix:
        good = good.where(F.col("url").startswith(prefix))
    good = good.select(*keys, "fetched_at", "html")
    if for_parsing:
        good = good.repartition(parse_partitions(good), *keys)
    order = Window.partitionBy(*keys).orderBy(F.col("fetched_at").desc())
    return good.withColumn("_n", F.row_number().over(order)).where(F.col("_n") == 1).drop("_n")


def fetched_urls(*tables: DataFrame) -> DataFrame:
    """Distinct urls having a status-200 fetch in any of ``tables`` (``url``)."""
    urls = None
    for t in tables:
        part = t.where(F.col("status") == 200).select("url")
        urls = part if urls is None else urls.unionByName(part)
    return urls.distinct()


def harvested_links(list_pages: DataFrame, prefix: str, keys=("url", "fetched_at")) -> DataFrame:
    """``list_url, fetched_at, pos, site, href, target`` of good fetches of list pages with ``prefix``.

    Targets follow each site's rule: catalog hrefs are escaped and prefixed with the site
    address, bestiary hrefs escaped, wiki hrefs taken as they are.
    """
    links = extract_list_links(good_fetches(list_pages, prefix), list(keys))
    return links.select(
        F.col("url").alias("list_url"),
        *[k for k in keys if k != "url"],
        "pos",
        "site",
        "href",
        target_of(F.col("site"), F.col("href")).alias("target"),
    )


def target_of(site, href):
    """The fetchable address of a harvested href, by the rule of the site it was found on."""
    return (
        F.when(site == "catalog", link_url(href, CATALOG_SITE))
        .when(site == "bestiary", link_url(href))
        .otherwise(href)
    )


def follow(links: DataFrame, pages: DataFrame, prefix: str | None = None) -> DataFrame:
    """The latest good fetch of every url some link (``target``) points at.

    Pages are first narrowed to linked urls (a semi-join on distinct targets), so only those
    pages move to find their latest fetch; each is then parsed once downstream and a repeated
    link repeats the page's records when joined back.
    """
    wanted = links.select(F.col("target").alias("url")).distinct()
    return latest_good_fetches(pages.join(wanted, "url", "left_semi"), prefix, for_parsing=True)

