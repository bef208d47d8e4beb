from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from lorekeep.plans import index_jobs
from lorekeep.session import fresh_path, shared_dir
from lorekeep.sources.parted import PartedTable
from lorekeep.sources.schemas import OWNERS
from tests.fixtures import owners


def test_shared_dir_follows_the_session(spark):
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    base = shared_dir(spark)
    if configured:
        assert base == configured.rstrip("/")
    assert fresh_path(spark, "x").startswith(base + "/x-")
    assert fresh_path(spark, "x") != fresh_path(spark, "x")


def test_stored_index_is_never_overwritten(spark, sf0001, scratch):
    index_jobs.build_spell_index(spark, sf0001, f"{scratch}/idx")
    with pytest.raises(Exception):
        index_jobs.build_spell_index(spark, sf0001, f"{scratch}/idx")


def test_only_a_local_run_may_use_a_private_folder():
    def session(master, configured=None, registered=None):
        context = SimpleNamespace(
            master=master, getCheckpointDir=lambda: registered, setCheckpointDir=lambda path: None,
            getConf=lambda: SimpleNamespace(get=lambda name, default: configured),
        )
        return SimpleNamespace(sparkContext=context)

    assert shared_dir(session("yarn", "hdfs:///shared/")) == "hdfs:///shared"
    assert shared_dir(session("yarn", registered="hdfs:///given")) == "hdfs:///given"
    assert "lorekeep-" in shared_dir(session("local[2]"))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(session("yarn"))


def test_updates_rewrite_only_their_parts(spark, scratch):
    table = PartedTable(spark, scratch, OWNERS, "name", parts=4)
    assert not table.exists and table.read().count() == 0
    table.replace(spark.createDataFrame([(f"n{k}", ["a"]) for k in range(40)] + [(None, None)], OWNERS))
    before = table.folders()
    part = spark.range(1).select(table.part_of(F.lit("n7"))).first()[0]
    changed = table.read([part]).where("name <> 'n7'").unionAll(spark.createDataFrame([("n7", ["b"])], OWNERS))
    table.replace(changed, [part])
    again = PartedTable(spark, scratch, OWNERS, "name")
    assert {p for p in before if before[p] != again.folders()[p]} == {part}
    rows = {r["name"]: r["spells"] for r in again.read().collect()}
    assert len(rows) == again.read().count() == 41 and rows["n7"] == ["b"] and rows["n8"] == ["a"]
    again.replace(again.read([part]).limit(0), [part])
    assert part not in PartedTable(spark, scratch, OWNERS, "name").folders()
