import json
import os

import pytest

from lorekeep.operators import index as ix
from lorekeep.sources.json_io import read_json_array, read_json_lines, write_json_array, write_json_lines
from lorekeep.sources.schemas import CATALOG, INDEX, OWNERS, REQUIRED
from lorekeep.sources.tables import bind
from tests.compare import rows_of
from tests.fixtures import catalog, owners


def test_json_array_round_trip(spark, scratch):
    df = catalog(spark, odd=True).repartition(3)
    write_json_array(df, f"{scratch}/cat")
    files = [f for f in os.listdir(f"{scratch}/cat") if f.startswith("part-")]
    assert len(files) >= 2
    for name in files:
        with open(f"{scratch}/cat/{name}", encoding="utf-8") as fh:
            assert isinstance(json.load(fh), list)
    back = read_json_array(spark, f"{scratch}/cat", CATALOG)
    assert rows_of(back.collect()) == rows_of(df.collect())


def test_json_array_keeps_non_ascii_unescaped(spark, scratch):
    df = spark.createDataFrame([("Ræd Øx é", None, None, None, None, None, "u")], CATALOG)
    write_json_array(df, f"{scratch}/a")
    text = "".join(open(f"{scratch}/a/{f}", encoding="utf-8").read() for f in os.listdir(f"{scratch}/a") if f.startswith("part-"))
    assert "Ræd Øx é" in text


def test_json_array_missing_required_column_fails(spark, scratch):
    os.makedirs(f"{scratch}/bad")
    with open(f"{scratch}/bad/part-0.json", "w", encoding="utf-8") as fh:
        json.dump([{"url": "u1"}, {"name": "n", "url": "u2"}], fh)
    with pytest.raises(Exception):
        read_json_array(spark, f"{scratch}/bad", CATALOG, REQUIRED["spells"]).collect()


def test_json_lines_round_trip_and_refuses_existing(spark, scratch):
    index = ix.spell_index(owners(spark))
    write_json_lines(index, f"{scratch}/idx")
    back = read_json_lines(spark, f"{scratch}/idx", INDEX)
    assert rows_of(back.collect()) == rows_of(index.collect())
    with pytest.raises(Exception):
        write_json_lines(index, f"{scratch}/idx")


def test_bind_checks_columns(spark):
    df = spark.createDataFrame([("a", ["x"], 1)], "name string, spells array<string>, extra int")
    bound = bind(df, OWNERS, required=("name",))
    assert bound.columns == ["name", "spells", "extra"]
    assert bound.first()["extra"] == 1


def test_bind_rejects_missing_column(spark):
    df = spark.createDataFrame([("a",)], "name string")
    with pytest.raises(ValueError):
        bind(df, INDEX)
