"""Reading the document tables, and keeping intermediate tables in shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lorekeep.session import fresh_path
from lorekeep.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def id_type(df: DataFrame, column: str) -> str:
    """Type in which operators carry the ids of ``column``: text as it is, anything else as a whole number."""
    return "string" if df.schema[column].dataType.typeName() == "string" else "long"


def keep(df: DataFrame, name: str = "kept") -> DataFrame:
    """Write a table to the shared folder and read it back, so a lost executor costs no recomputation."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
