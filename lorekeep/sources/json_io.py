"""JSON interchange: files holding one JSON array each, and JSON Lines folders.

The two layouts need their own readers: a JSON array file is read whole (``multiLine``), a JSON
Lines folder line by line. Reading one layout with the other reader silently loses rows, so each
writer here has its matching reader.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lorekeep.sources.tables import require_present


def _frame_as_array(batches):
    """Turn a partition's JSON object lines into one JSON array: '[' + first, ',' + rest, ']'."""
    seen = False
    for batch in batches:
        values = batch.column(0)
        n = len(values)
        if n == 0:
            continue
        prefixes = pa.array((["["] if not seen else [","]) + [","] * (n - 1), pa.string())
        seen = True
        framed = pc.binary_join_element_wise(prefixes, values, "")
        yield pa.RecordBatch.from_arrays([framed], ["value"])
    if seen:
        yield pa.RecordBatch.from_arrays([pa.array(["]"], pa.string())], ["value"])


def write_json_array(df: DataFrame, path: str, shards: int | None = None, mode: str = "error") -> None:
    """Write ``df`` as UTF-8 files each holding one JSON array of objects (non-ASCII unescaped).

    One file per partition; ``shards`` repartitions first. NULL fields are left out of objects.
    Objects are serialised by Spark (``to_json``); Python only adds the brackets and commas.
    """
    lines = df.select(F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("value"))
    if shards:
        lines = lines.repartition(shards)
    lines.mapInArrow(_frame_as_array, "value string").write.mode(mode).text(path)


def _bound(df: DataFrame, schema: StructType, required: tuple[str, ...]) -> DataFrame:
    return df.select(
        *[
            (require_present(F.col(f.name), f.name) if f.name in required else F.col(f.name)).alias(f.name)
            for f in schema.fields
        ]
    )


def read_json_array(
    spark: SparkSession, path: str, schema: StructType, required: tuple[str, ...] = ()
) -> DataFrame:
    """Read JSON array files with a declared schema, one row per element.

    A malformed file fails the read; a row lacking a column in ``required`` fails the job.
    """
    df = spark.read.schema(schema).option("multiLine", True).option("mode", "FAILFAST").json(path)
    return _bound(df, schema, required)


def write_json_lines(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write a JSON Lines folder; by default fail if ``path`` exists."""
    df.write.mode(mode).json(path)


def read_json_lines(
    spark: SparkSession, path: str, schema: StructType, required: tuple[str, ...] = ()
) -> DataFrame:
    """Read a JSON Lines folder with a declared schema, one row per line."""
    df = spark.read.schema(schema).option("mode", "FAILFAST").json(path)
    return _bound(df, schema, required)
