"""Global 0-based positions in a sort order without moving all rows into one task.

The frame is range-partitioned and sorted, materialised once, and each partition's starting
offset is computed from per-partition counts (one row per partition, so that side is small
by construction and safe to broadcast).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lorekeep.session import ensure_checkpoint_dir


def with_global_position(df: DataFrame, order: list[Column], name: str = "pos") -> DataFrame:
    """``df`` plus column ``name``: each row's 0-based position in ``order``."""
    ensure_checkpoint_dir(df.sparkSession)
    ordered = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    return (
        ordered.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_row") - F.col("_first")).cast("int"))
        .drop("_part", "_row", "_first", "_offset")
    )


def ranked_top(df: DataFrame, order: list[Column], n: int, name: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with a 1-based ``rank``.

    The limit runs as a per-partition top-k followed by a merge of at most ``n`` rows per
    partition, so only ``n`` rows ever meet in one place.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))
