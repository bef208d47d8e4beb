"""Reading the stored tables with their declared schemas, and binding frames to a schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lorekeep.sources.schemas import TABLES
from lorekeep.sources.storage import parquet_columns


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema; filters reach the scan.

    Raises ``ValueError`` where the stored table lacks a declared column, which the reader alone
    would fill with NULLs.
    """
    path = table_path(data_dir, name)
    stored = parquet_columns(spark, path)
    if stored is not None:
        require_columns(stored, TABLES[name], name)
    return spark.read.schema(TABLES[name]).parquet(path)


def require_columns(present: list[str], schema: StructType, what: str) -> None:
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"missing columns in {what}: {', '.join(missing)}")


def require_present(column: Column, name: str) -> Column:
    """The column itself, failing the job at run time on a row where it is NULL."""
    return F.when(column.isNull(), F.raise_error(F.lit(f"missing required column: {name}"))).otherwise(
        column
    )


def bind(df: DataFrame, schema: StructType, required: tuple[str, ...] = ()) -> DataFrame:
    """Bind columns by name to a record type.

    Every field of ``schema`` must exist in ``df`` (else ``ValueError``) and is cast to its type;
    extra columns are kept after them. Fields in ``required`` fail the job when a row lacks them.
    """
    require_columns(df.columns, schema, "the frame")
    bound = []
    for field in schema.fields:
        column = F.col(field.name).cast(field.dataType)
        if field.name in required:
            column = require_present(column, field.name)
        bound.append(column.alias(field.name))
    extras = [F.col(c) for c in df.columns if c not in {f.name for f in schema.fields}]
    return df.select(*bound, *extras)
