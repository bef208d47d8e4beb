"""A stored table split by key, in which an update rewrites only the parts that it touches.

Rows lie in parts by the hash of their key. An update writes new folders for its parts and then a new
record, which lists the folder of every current part. Spark marks the record complete with
``_SUCCESS``, and readers take the latest complete one, so a stopped update leaves the table as it was.
Nothing is overwritten or removed. One writer at a time is assumed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lorekeep.sources import storage

_RECORD = "part int, folder string, parts int"


class PartedTable:
    """The table stored at ``path``, split into ``parts`` by ``key`` when it is first written."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: str, parts: int = 32):
        self._spark, self._path, self._schema, self._key = spark, path, schema, key
        self._record = self._latest_record()
        self._folders: dict[int, str] = {}
        self._parts = parts
        if self._record:
            rows = spark.read.schema(_RECORD).parquet(f"{path}/records/{self._record}").collect()
            self._folders = {r["part"]: r["folder"] for r in rows if r["folder"] is not None}
            self._parts = rows[0]["parts"]

    @property
    def exists(self) -> bool:
        return bool(self._record)

    def _latest_record(self) -> str | None:
        records = f"{self._path}/records"
        names = [n for n in storage.children(self._spark, records) if storage.exists(self._spark, f"{records}/{n}/_SUCCESS")]
        return max(names, default=None)

    def part_of(self, key: Column) -> Column:
        """The part that holds rows with ``key``; rows without a key have one too."""
        return F.pmod(F.xxhash64(key), F.lit(self._parts)).cast("int")

    def folders(self) -> dict[int, str]:
        """The folder of each part that holds rows."""
        return dict(self._folders)

    def read(self, parts: list[int] | None = None) -> DataFrame:
        """All rows, or those of some parts."""
        paths = [f"{self._path}/{f}" for p, f in sorted(self._folders.items()) if parts is None or p in parts]
        return self._spark.read.schema(self._schema).parquet(*paths) if paths else self._spark.createDataFrame([], self._schema)

    def replace(self, rows: DataFrame, parts: list[int] | None = None) -> None:
        """Make ``rows`` the content of ``parts`` (all of them by default), which must hold their keys."""
        data = f"data/{uuid.uuid4().hex[:12]}"
        split = rows.select(*self._schema.names).withColumn("_part", self.part_of(F.col(self._key)))
        split.repartition("_part").write.mode("error").partitionBy("_part").parquet(f"{self._path}/{data}")
        written = {int(n.split("=", 1)[1]): f"{data}/{n}" for n in storage.children(self._spark, f"{self._path}/{data}") if n.startswith("_part=")}
        kept = {} if parts is None else {p: f for p, f in self._folders.items() if p not in parts}
        self._folders = {**kept, **written}
        number = int(self._record.split("-")[0]) + 1 if self._record else 1
        self._record = f"{number:08d}-{uuid.uuid4().hex[:12]}"
        record = [(p, f, self._parts) for p, f in self._folders.items()] or [(None, None, self._parts)]
        self._spark.createDataFrame(record, _RECORD).coalesce(1).write.mode("error").parquet(f"{self._path}/records/{self._record}")
