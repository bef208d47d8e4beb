"""Jobs that build, refresh, clean and exchange the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lorekeep.operators.catalog_history import record_changes
from lorekeep.operators.crawl import follow, harvested_links, latest_good_fetches
from lorekeep.operators.extract import (
    CATALOG_LIST_PREFIX,
    CATALOG_SITE,
    WIKI_LIST_PREFIX,
    extract_catalog_records,
    extract_wiki_records,
)
from lorekeep.session import fresh_path
from lorekeep.sources.json_io import read_json_array, write_json_array
from lorekeep.sources.parted import PartedTable
from lorekeep.sources.schemas import CATALOG, CATALOG_COLUMNS, REQUIRED, VALIDATION_EXTRA
from lorekeep.sources.tables import read_table

# White space removed around names: spaces, tabs, newlines and the other ASCII spaces.
OUTER_SPACE = r"\A\s+|\s+\z"

_RECORD_COLUMNS = ["name", "levels", "casting_time", "components", "spell_resistance", "description"]


def build_catalog_from_pages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Catalog list pages → followed spell pages → one record per titled block, stored as JSON.

    Links come from every good fetch of the catalog's list pages; each is followed to the
    latest good fetch of its exact target, whose blocks give the records (``url`` = target).
    The records are written as JSON array files and returned as read back from them.
    """
    out_dir = out_dir or fresh_path(spark, "catalog")
    list_pages = read_table(spark, data_dir, "list_pages")
    spell_pages = read_table(spark, data_dir, "spell_pages")
    links = harvested_links(list_pages, CATALOG_LIST_PREFIX)
    records = extract_catalog_records(follow(links, spell_pages), ["url"])
    catalog = links.join(records, links["target"] == records["url"]).select(
        *[records[c] for c in _RECORD_COLUMNS], links["target"].alias("url")
    )
    write_json_array(catalog, out_dir)
    return read_json_array(spark, out_dir, CATALOG, ("url",))


def wiki_catalog_scrape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wiki list items → followed spell pages → ``name, components, url`` per followed link."""
    links = harvested_links(read_table(spark, data_dir, "list_pages"), WIKI_LIST_PREFIX)
    pages = follow(links, read_table(spark, data_dir, "spell_pages"))
    records = extract_wiki_records(pages, ["url"])
    return links.join(records, links["target"] == records["url"]).select(
        records["name"], records["components"], links["target"].alias("url")
    )


def catalog_records_by_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the latest good fetch of every catalog page, with each block's position.

    ``url, fetched_at, block`` and the six record fields, one row per titled block; the batch
    view of what the catalog stream extracts, limited to each page's current fetch.
    """
    latest = latest_good_fetches(read_table(spark, data_dir, "spell_pages"), CATALOG_SITE, for_parsing=True)
    return extract_catalog_records(latest, ["url", "fetched_at"])


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records added, removed or altered between successive good fetches of each catalog page."""
    pages = read_table(spark, data_dir, "spell_pages").where((F.col("status") == 200) & F.col("url").startswith(CATALOG_SITE))
    return record_changes(pages, extract_catalog_records(pages, ["url", "fetched_at"]))


def consolidate(catalog: DataFrame) -> DataFrame:
    """``name_key`` and the columns of one whole record for each name, ignoring case and outer white space.

    The record is one with the fewest NULLs; among those the choice depends on their content alone,
    so the order and repetition of rows change nothing.
    """
    nulls = sum((F.col(c).isNull().cast("int") for c in CATALOG_COLUMNS), F.lit(0))
    record = F.struct(*CATALOG_COLUMNS)
    ranked = F.struct(nulls.alias("nulls"), F.xxhash64(record).alias("hash"), record.alias("record"))
    best = catalog.groupBy(F.lower(trim_outer(F.col("name"))).alias("name_key")).agg(F.min(ranked).alias("best"))
    return best.select("name_key", "best.record.*")


def consolidated_catalog(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The catalog with one record per name, stored as Parquet so that names can serve as keys."""
    out_dir = out_dir or fresh_path(spark, "consolidated_catalog")
    result = consolidate(read_table(spark, data_dir, "spells"))
    result.write.mode("error").parquet(out_dir)
    return spark.read.schema(result.schema).parquet(out_dir)


def compare_catalog_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each spell name found on the catalog site or the wiki, with the components each gives it.

    A site's components are the distinct elements over all its records of the name, sorted; NULL
    where it has none. ``agree`` tells whether both sites give the same.
    """
    list_pages, spell_pages = read_table(spark, data_dir, "list_pages"), read_table(spark, data_dir, "spell_pages")
    found = []
    for site, prefix, extract in (("catalog", CATALOG_LIST_PREFIX, extract_catalog_records), ("wiki", WIKI_LIST_PREFIX, extract_wiki_records)):
        records = extract(follow(harvested_links(list_pages, prefix), spell_pages), ["url"]).where(F.col("name").isNotNull())
        key = F.lower(trim_outer(F.col("name")))
        found.append(records.select(F.lit(site).alias("site"), key.alias("name_key"), F.explode_outer("components").alias("component")))

    def components(site: str):
        here = F.col("site") == site
        return F.when(F.max(here), F.array_sort(F.collect_set(F.when(here, F.col("component"))))).alias(f"{site}_components")

    both = found[0].unionByName(found[1]).groupBy("name_key").agg(components("catalog"), components("wiki"))
    return both.withColumn("agree", F.col("catalog_components") == F.col("wiki_components"))


def refresh_catalog(table: PartedTable, spell_pages: DataFrame) -> DataFrame:
    """Upsert a stored catalog with records of each catalog page's latest good fetch.

    A page's records replace every stored row with its url; other rows stay. Only the parts of the
    table that hold refreshed urls are read and written anew. Rerunning with the same pages changes
    nothing.
    """
    good = spell_pages.where((F.col("status") == 200) & F.col("url").startswith(CATALOG_SITE))
    urls = good.select("url").distinct()
    # One number for each touched part of the table.
    touched = [r["part"] for r in urls.select(table.part_of(F.col("url")).alias("part")).distinct().collect()]
    if touched:
        records = extract_catalog_records(latest_good_fetches(good, for_parsing=True), ["url"]).select(*CATALOG_COLUMNS)
        kept = table.read(touched).join(urls, "url", "left_anti").select(*CATALOG_COLUMNS)
        table.replace(records.unionByName(kept), touched)
    return table.read()


def refresh_catalog_from_recrawl(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Refresh a stored catalog (seeded from ``spells`` when new) from the latest page fetches."""
    table = PartedTable(spark, table_dir or fresh_path(spark, "catalog_table"), CATALOG, "url")
    if not table.exists:
        table.replace(read_table(spark, data_dir, "spells"))
    return refresh_catalog(table, read_table(spark, data_dir, "spell_pages"))


def trim_outer(column):
    return F.regexp_replace(column, OUTER_SPACE, "")


def normalize(catalog: DataFrame) -> DataFrame:
    """Scraper defaults in place of NULLs and a trimmed name; applying it twice changes nothing."""
    empty = F.array().cast("array<string>")
    return catalog.select(
        trim_outer(F.col("name")).alias("name"),
        F.coalesce("levels", empty).alias("levels"),
        F.coalesce("casting_time", F.lit("")).alias("casting_time"),
        F.coalesce("components", empty).alias("components"),
        F.coalesce("spell_resistance", F.lit("False")).alias("spell_resistance"),
        F.coalesce("description", F.lit("")).alias("description"),
        "url",
    )


def normalize_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalog record with the scraper's defaults and a trimmed name."""
    return normalize(read_table(spark, data_dir, "spells"))


def check_records(catalog: DataFrame) -> DataFrame:
    """Catalog rows plus ``problems`` (failing checks, in order) and ``valid``."""
    checks = [F.when(F.col("name").isNull() | (trim_outer(F.col("name")) == ""), F.lit("name"))]
    checks += [F.when(F.col(c).isNull(), F.lit(c)) for c in CATALOG_COLUMNS[1:]]
    problems = F.array_compact(F.array(*checks))
    return catalog.select(*CATALOG_COLUMNS, problems.alias("problems")).withColumn(
        "valid", F.size("problems") == 0
    )


def validate_catalog_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check every record; valid ones go to the table ``out_dir/catalog``, the others with their
    problems to ``out_dir/quarantine``. Returns both, as stored."""
    out_dir = out_dir or fresh_path(spark, "validated_catalog")
    checked = check_records(read_table(spark, data_dir, "spells"))
    checked.where("valid").select(*CATALOG_COLUMNS).write.mode("error").parquet(f"{out_dir}/catalog")
    checked.where("NOT valid").select(*CATALOG_COLUMNS, "problems").write.mode("error").parquet(f"{out_dir}/quarantine")
    valid = spark.read.schema(CATALOG).parquet(f"{out_dir}/catalog").withColumn("problems", F.array().cast("array<string>"))
    failing = spark.read.schema(StructType([*CATALOG.fields, *VALIDATION_EXTRA[:1]])).parquet(f"{out_dir}/quarantine")
    return valid.withColumn("valid", F.lit(True)).unionByName(failing.withColumn("valid", F.lit(False)))


def duplicate_catalog_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names held by two or more records, ignoring case and outer white space."""
    spells = read_table(spark, data_dir, "spells").where(F.col("name").isNotNull())
    keyed = spells.withColumn("name_key", F.lower(trim_outer(F.col("name"))))
    return (
        keyed.groupBy("name_key")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.countDistinct("url").alias("urls"),
            F.sort_array(F.collect_set("name")).alias("variants"),
        )
        .where(F.col("records") >= 2)
    )


def load_catalog_json(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Round trip of the catalog through JSON array files and the declared-schema reader."""
    out_dir = out_dir or fresh_path(spark, "catalog_json")
    spells = read_table(spark, data_dir, "spells")
    shards = None if spells.rdd.getNumPartitions() >= 2 else 2
    write_json_array(spells, out_dir, shards=shards)
    return read_json_array(spark, out_dir, CATALOG, REQUIRED["spells"])


# Reference SQL over tables registered as views under their own names.

_CATALOG = ", ".join(CATALOG_COLUMNS)

NORMALIZE_CATALOG_SQL = """
SELECT regexp_replace(name, '^\\s+|\\s+$', '', 'g') AS name,
       coalesce(levels, []::VARCHAR[]) AS levels, coalesce(casting_time, '') AS casting_time,
       coalesce(components, []::VARCHAR[]) AS components,
       coalesce(spell_resistance, 'False') AS spell_resistance,
       coalesce(description, '') AS description, url
FROM spells
"""

VALIDATE_CATALOG_SQL = f"""
SELECT {_CATALOG}, problems, len(problems) = 0 AS valid FROM (
  SELECT *, list_filter([
      CASE WHEN name IS NULL OR regexp_replace(name, '^\\s+|\\s+$', '', 'g') = '' THEN 'name' END,
      CASE WHEN levels IS NULL THEN 'levels' END,
      CASE WHEN casting_time IS NULL THEN 'casting_time' END,
      CASE WHEN components IS NULL THEN 'components' END,
      CASE WHEN spell_resistance IS NULL THEN 'spell_resistance' END,
      CASE WHEN description IS NULL THEN 'description' END,
      CASE WHEN url IS NULL THEN 'url' END], lambda p: p IS NOT NULL) AS problems
  FROM spells)
"""

DUPLICATE_NAMES_SQL = """
SELECT name_key, count(*) AS records, count(DISTINCT url) AS urls, list_sort(list(DISTINCT name)) AS variants
FROM (SELECT *, lower(regexp_replace(name, '^\\s+|\\s+$', '', 'g')) AS name_key FROM spells WHERE name IS NOT NULL)
GROUP BY name_key HAVING count(*) >= 2
"""

LOAD_CATALOG_JSON_SQL = f"SELECT {_CATALOG} FROM spells"
