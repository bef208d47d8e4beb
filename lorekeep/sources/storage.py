"""File-system questions answered through Hadoop's FileSystem, so they hold on any shared store."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` ([] when it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def parquet_columns(spark: SparkSession, path: str) -> list[str] | None:
    """Column names in the footer of the first Parquet file at ``path``; None when it holds no file.

    The driver reads that one footer itself, where schema inference would start a Spark job.
    """
    fs, hpath = _fs(spark, path)
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        found = files.next().getPath()
        if found.getName().endswith(".parquet"):
            reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(found, conf))
            try:
                names = [field.getName() for field in reader.getFileMetaData().getSchema().getFields()]
            finally:
                reader.close()
            return names
    return None


def complete_attempts(spark: SparkSession, folder: str, key: str) -> dict[int, str]:
    """For a folder of ``key=<n>/attempt=<id>`` outputs, the first complete attempt of each n.

    Writers never overwrite: every attempt writes its own folder, and readers take one
    attempt per key among those holding a ``_SUCCESS`` marker.
    """
    chosen: dict[int, str] = {}
    for name in children(spark, folder):
        if not name.startswith(f"{key}="):
            continue
        number = int(name.split("=", 1)[1])
        for attempt in sorted(children(spark, f"{folder}/{name}")):
            path = f"{folder}/{name}/{attempt}"
            if attempt.startswith("attempt=") and exists(spark, f"{path}/_SUCCESS"):
                chosen[number] = path
                break
    return chosen
