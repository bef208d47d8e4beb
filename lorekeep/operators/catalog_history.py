"""What changed in the catalog from one fetch of a page to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Compared fields of a record, in the order in which differences are listed.
COMPARED = ("levels", "casting_time", "components", "spell_resistance", "description")


def record_changes(fetches: DataFrame, records: DataFrame) -> DataFrame:
    """``url, fetched_at, name, occurrence, change, fields``: records added, removed or changed.

    ``fetches`` lists the compared ``(url, fetched_at)``; ``records`` holds the records found in each,
    with their position ``block``. A page's fetch is compared with the one before it; its first gives
    nothing. Records pair by exact name, and the k-th of a repeated name with the k-th. ``fetched_at``
    is the time of the later fetch. Copies of a fetch or a record count once.
    """
    of_page = Window.partitionBy("url").orderBy("fetched_at")
    times = fetches.select("url", "fetched_at").distinct().select(
        "url", "fetched_at", F.lag("fetched_at").over(of_page).alias("before"), F.lead("fetched_at").over(of_page).alias("after")
    )
    # Long descriptions are compared by their digest, so only short rows move.
    compared = F.struct(*[F.sha2(c, 256).alias(c) if c == "description" else F.col(c) for c in COMPARED])
    named = Window.partitionBy("url", "fetched_at", "name").orderBy("block")
    found = (
        records.select("url", "fetched_at", "name", "block", compared.alias("record"))
        .dropDuplicates(["url", "fetched_at", "block"])
        .withColumn("occurrence", F.row_number().over(named) - 1)
    )
    # Each record takes part twice: as the new state of its own fetch, as the old state of the next.
    sides = F.array(
        F.struct(F.when(F.col("before").isNotNull(), F.col("fetched_at")).alias("at"), F.lit(True).alias("new")),
        F.struct(F.col("after").alias("at"), F.lit(False).alias("new")),
    )
    states = found.join(times, ["url", "fetched_at"]).withColumn("side", F.explode(sides)).where("side.at IS NOT NULL")
    pairs = states.groupBy("url", F.col("side.at").alias("fetched_at"), "name", "occurrence").agg(
        F.max(F.when(F.col("side.new"), F.col("record"))).alias("new"),
        F.max(F.when(~F.col("side.new"), F.col("record"))).alias("old"),
    )
    both = F.col("new").isNotNull() & F.col("old").isNotNull()
    differing = F.array_compact(F.array(*[F.when(both & ~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in COMPARED]))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.size("fields") > 0, "changed")
    return (
        pairs.withColumn("fields", differing)
        .select("url", "fetched_at", "name", F.col("occurrence").cast("int").alias("occurrence"), change.alias("change"), "fields")
        .where(F.col("change").isNotNull())
    )
