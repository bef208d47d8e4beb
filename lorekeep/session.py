"""Session helpers: building a local session and finding shared storage for written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "lorekeep") -> SparkSession:
    """A local session for tests and small runs; production jobs receive a cluster session."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for tables a job writes and for checkpoints.

    A cluster names it in ``spark.checkpoint.dir``. Only a local run may leave that unset; a private
    folder is then made and registered as the checkpoint directory.
    """
    conf = spark.sparkContext.getConf()
    base = conf.get("spark.checkpoint.dir", None)
    if base:
        return base.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    base = tempfile.mkdtemp(prefix="lorekeep-")
    spark.sparkContext.setCheckpointDir(base)
    return base


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable directory to write to."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/checkpoints")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder, one per job run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
