"""Streaming jobs over fetches and link lists as they arrive.

Every job reads its table as a stream of files, keeps progress and state in a checkpoint
folder, and writes to a sink that commits each micro-batch exactly once, so a restart after a
stop neither loses nor repeats output. Fetches equal in ``(url, fetched_at)`` are one fetch and
are de-duplicated in state; late fetches (an older ``fetched_at``) are processed like any other,
so no watermark drops them. The de-duplication state holds keys only.

Each job function starts the query, runs it until the available input is processed
(``availableNow``) and returns the sink's final contents as a batch frame. ``run_*`` functions
take explicit folders for the source, sink and checkpoint, so a caller can stop and restart.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from lorekeep.operators.extract import CATALOG_SITE, extract_catalog_records, extract_owner_records
from lorekeep.operators.index import spell_index
from lorekeep.session import fresh_path
from lorekeep.sources import storage
from lorekeep.sources.schemas import PAGE_FETCH, SITE_LINK

STRINGS = ArrayType(StringType())


def stream_source(data_dir: str, name: str) -> str:
    """Source path of a stored table for the file stream reader.

    Written as a one-name glob so that a table stored as a single Parquet file and one stored as
    a folder of files are both accepted.
    """
    return f"{data_dir.rstrip('/')}/{{{name}.parquet}}"


def _read_stream(spark: SparkSession, source: str, schema: StructType, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _run_to_end(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _run_changes(
    changes: DataFrame, table: str, checkpoint: str, current: Callable[[SparkSession, str], DataFrame], merge_every: int
) -> None:
    """Write the rows whose state each micro-batch changed to a new folder of ``table``.

    The folder is ``table/batch=<id>/attempt=<uuid>``; a replayed batch writes another attempt and
    readers take one complete attempt per batch, so the table is exact after any restart. After every
    ``merge_every`` batches the ``current`` rows of the table are merged into one folder,
    ``table/merged=<id>/...``.
    """

    def write(changed: DataFrame, batch_id: int) -> None:
        attempt = f"attempt={uuid.uuid4().hex[:12]}"
        changed.write.mode("error").parquet(f"{table}/batch={batch_id}/{attempt}")
        if (batch_id + 1) % merge_every == 0:
            current(changes.sparkSession, table).write.mode("error").parquet(f"{table}/merged={batch_id}/{attempt}")

    _run_to_end(changes.writeStream.outputMode("update").foreachBatch(write), checkpoint)


def change_folders(spark: SparkSession, table: str) -> dict[int, str]:
    """The folders that hold the current rows: the last merged one and the batches after it.

    A batch replayed after it was merged is not read again.
    """
    merged = storage.complete_attempts(spark, table, "merged")
    last = max(merged, default=-1)
    batches = storage.complete_attempts(spark, table, "batch")
    return {**({last: merged[last]} if merged else {}), **{b: path for b, path in batches.items() if b > last}}


def good_fetch_stream(pages: DataFrame, prefix: str | None = None, lateness: str | None = None) -> DataFrame:
    """Status-200 fetches (of urls with ``prefix``), each ``(url, fetched_at)`` once.

    Without ``lateness`` every fetch key stays in state, so a fetch arriving however late is
    still recognised. With ``lateness`` (such as ``"45 days"``) state older than the watermark
    is dropped, bounding state at the price of ignoring fetches later than that.
    """
    good = pages.where(F.col("status") == 200)
    if prefix:
        good = good.where(F.col("url").startswith(prefix))
    if lateness:
        good = good.withWatermark("fetched_at", lateness)
    return good.dropDuplicates(["url", "fetched_at"])


# --- creature records -------------------------------------------------------------------------

OWNER_RECORD = StructType(
    [
        StructField("url", StringType()),
        StructField("fetched_at", TimestampType()),
        StructField("name", StringType()),
        StructField("spells", STRINGS),
    ]
)


def run_owner_extraction(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    lateness: str | None = None,
) -> None:
    """Append one creature record per good, non-soft-error fetch of the creature pages at ``source``."""
    fetches = good_fetch_stream(_read_stream(spark, source, PAGE_FETCH, files_per_batch), lateness=lateness)
    records = extract_owner_records(fetches, ["url", "fetched_at"]).where(~F.col("soft_error"))
    writer = records.select("url", "fetched_at", "name", "spells").writeStream.format("parquet").option("path", sink)
    _run_to_end(writer.outputMode("append"), checkpoint)


def stream_owner_extraction(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Creature records of every good fetch of ``creature_pages``, read as a stream."""
    out_dir = out_dir or fresh_path(spark, "owner_stream")
    run_owner_extraction(spark, stream_source(data_dir, "creature_pages"), f"{out_dir}/records", f"{out_dir}/checkpoint")
    return spark.read.schema(OWNER_RECORD).parquet(f"{out_dir}/records")


# --- catalog records --------------------------------------------------------------------------

CATALOG_RECORD = StructType(
    [
        StructField("url", StringType()),
        StructField("fetched_at", TimestampType()),
        StructField("block", LongType()),
        StructField("name", StringType()),
        StructField("levels", STRINGS),
        StructField("casting_time", StringType()),
        StructField("components", STRINGS),
        StructField("spell_resistance", StringType()),
        StructField("description", StringType()),
    ]
)


def run_catalog_extraction(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    lateness: str | None = None,
) -> None:
    """Append the titled record blocks of every good catalog-page fetch at ``source``."""
    fetches = good_fetch_stream(_read_stream(spark, source, PAGE_FETCH, files_per_batch), CATALOG_SITE, lateness)
    records = extract_catalog_records(fetches, ["url", "fetched_at"])
    writer = records.writeStream.format("parquet").option("path", sink).outputMode("append")
    _run_to_end(writer, checkpoint)


def stream_catalog_extraction(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Catalog records of every good fetch of a catalog page, read as a stream."""
    out_dir = out_dir or fresh_path(spark, "catalog_stream")
    run_catalog_extraction(spark, stream_source(data_dir, "spell_pages"), f"{out_dir}/records", f"{out_dir}/checkpoint")
    stored = spark.read.parquet(f"{out_dir}/records")
    return stored.select(
        "url", "fetched_at", F.col("block").cast("int"), "name", "levels", "casting_time",
        "components", "spell_resistance", "description",
    )


# --- link in-degree ---------------------------------------------------------------------------


def run_link_in_degree(
    spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int | None = None, merge_every: int = 50
) -> None:
    """Keep per ``(href, url)`` link counts in streaming state; write each batch's changes.

    Links are de-duplicated on ``(url, pos, found_at)`` in state, then counted per target and
    linking page in update mode.
    """
    links = _read_stream(spark, source, SITE_LINK, files_per_batch)
    links = links.where(F.col("href").isNotNull() & (F.col("href") != "")).dropDuplicates(["url", "pos", "found_at"])
    counts = links.groupBy("href", "url").agg(F.count(F.lit(1)).alias("n"))
    _run_changes(counts, table, checkpoint, latest_counts, merge_every)


def latest_counts(spark: SparkSession, table: str) -> DataFrame:
    """``href, url, n``: the last count of each pair of target and linking page.

    One folder holds a pair once, so only counts from several folders need to be grouped.
    """
    schema = "href string, url string, n bigint"
    parts = [spark.read.schema(schema).parquet(path).withColumn("at", F.lit(at)) for at, path in change_folders(spark, table).items()]
    if not parts:
        return spark.createDataFrame([], schema)
    if len(parts) == 1:
        return parts[0].drop("at")
    return reduce(DataFrame.unionByName, parts).groupBy("href", "url").agg(F.max_by("n", "at").alias("n"))


def in_degree_from_changes(spark: SparkSession, table: str) -> DataFrame:
    """``href, links, pages`` from the stored count changes."""
    counts = latest_counts(spark, table)
    return counts.groupBy("href").agg(F.sum("n").cast("long").alias("links"), F.count(F.lit(1)).alias("pages"))


def stream_link_in_degree(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Links and linking pages per target, maintained as link lists stream in."""
    out_dir = out_dir or fresh_path(spark, "link_in_degree")
    run_link_in_degree(spark, stream_source(data_dir, "site_links"), f"{out_dir}/changes", f"{out_dir}/checkpoint")
    return in_degree_from_changes(spark, f"{out_dir}/changes")


# --- live spell index -------------------------------------------------------------------------

LATEST_RECORD = StructType(
    [
        StructField("url", StringType()),
        StructField("fetched_at", TimestampType()),
        StructField("live", BooleanType()),
        StructField("name", StringType()),
        StructField("spells", STRINGS),
    ]
)


def run_latest_records(
    spark: SparkSession, source: str, sink: str, checkpoint: str, files_per_batch: int | None = None, merge_every: int = 50
) -> None:
    """Keep each url's latest record in streaming state; write those that a batch touched.

    Pages are parsed before the shuffle (a stateless Arrow pass), and only the newest record of a
    url in each task moves to the per-url state. A record is ``live`` unless its page is a soft
    not-found page.
    """
    fetches = _read_stream(spark, source, PAGE_FETCH, files_per_batch).where(F.col("status") == 200)
    records = extract_owner_records(fetches, ["url", "fetched_at"]).withColumn("live", ~F.col("soft_error"))
    _run_changes(_newest(records), sink, checkpoint, latest_records, merge_every)


def _newest(records: DataFrame) -> DataFrame:
    """The record with the latest ``fetched_at`` of each url."""
    newest = records.groupBy("url").agg(F.max_by(F.struct("fetched_at", "live", "name", "spells"), "fetched_at").alias("r"))
    return newest.select("url", "r.*")


def latest_records(spark: SparkSession, sink: str) -> DataFrame:
    """``url, fetched_at, live, name, spells``: the latest record of each url."""
    folders = change_folders(spark, sink).values()
    if not folders:
        return spark.createDataFrame([], LATEST_RECORD)
    return _newest(spark.read.schema(LATEST_RECORD).parquet(*folders))


def index_from_latest(spark: SparkSession, sink: str) -> DataFrame:
    """The spell index of each url's latest record, soft errors left out."""
    return spell_index(latest_records(spark, sink).where("live").select("name", "spells"))


def stream_index_from_pages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The spell index kept current as creature pages stream in, each url by its latest good fetch."""
    out_dir = out_dir or fresh_path(spark, "index_stream")
    run_latest_records(spark, stream_source(data_dir, "creature_pages"), f"{out_dir}/latest", f"{out_dir}/checkpoint")
    return index_from_latest(spark, f"{out_dir}/latest")


# Reference SQL over tables registered as views under their own names: the final counts.
STREAM_LINK_IN_DEGREE_SQL = """
SELECT href, count(*) AS links, count(DISTINCT url) AS pages
FROM (SELECT DISTINCT url, pos, found_at, href FROM site_links WHERE href IS NOT NULL AND href <> '')
GROUP BY href
"""
