from pyspark.sql import functions as F

from lorekeep.operators import index as ix
from lorekeep.operators.search import SearchCriteria, search_with_owners
from tests.fixtures import catalog, owners


def as_dict(df):
    return {r["spell"]: list(r["creatures"]) for r in df.collect()}


def test_spell_index(spark):
    index = as_dict(ix.spell_index(owners(spark)))
    assert index == {
        "ember word": ["Ash Imp"],
        "mend flesh": ["Ash Imp", "Bog Hag (Elder)"],
        "call beast IV": ["Bog Hag (Elder)"],
        "hedge edge": ["Stone-Ox, Half-Wild +1"],
        "blind/deaf": ["Stone-Ox, Half-Wild +1"],
        None: ["Moth", "Wisp"],
    }


def test_unmatched_keeps_capital_keys_and_drops_null(spark):
    index = ix.spell_index(owners(spark))
    got = sorted(r["spell"] for r in ix.unmatched(index, catalog(spark)).collect())
    assert got == ["blind/deaf", "call beast IV", "hedge edge"]


def test_owners_attached_to_hits(spark):
    hits = search_with_owners(catalog(spark), ix.spell_index(owners(spark)), SearchCriteria())
    creatures = {r["name"]: list(r["creatures"]) for r in hits.collect()}
    assert creatures["Ember Word"] == ["Ash Imp"]
    assert creatures["Mend Flesh"] == ["Ash Imp", "Bog Hag (Elder)"]
    assert creatures["Call Beast IV"] == []
    card = hits.where(F.col("name") == "Mend Flesh").first()["card"]
    assert card == "Name : Mend Flesh\nDescription : Heals wounds; no fire; no frost\nCreatures : Ash Imp, Bog Hag (Elder), "


def test_index_report_line(spark):
    lines = {r["spell"]: r["line"] for r in ix.index_report(ix.spell_index(owners(spark))).collect()}
    assert lines[None] == "Spell : null  Creatures : Moth; Wisp; "
    assert lines["ember word"] == "Spell : ember word  Creatures : Ash Imp; "


def test_referenced_and_unreferenced(spark):
    cat = catalog(spark, odd=True)
    own = spark.createDataFrame([("X", ["Salt Ward", "ember word"])], "name string, spells array<string>")
    assert [r["name"] for r in ix.referenced(cat, own).collect()] == ["Salt Ward"]
    unref = ix.unreferenced(cat, own)
    assert "Ember Word" not in [r["name"] for r in unref.collect()]
    assert unref.where(F.col("name").isNull()).count() == 1


def test_cooccurrence_counts_rows(spark):
    own = spark.createDataFrame(
        [("a", ["x", "y", "x"]), ("a", ["x", "y", "x"]), ("b", ["y", "z", None]), ("c", [])],
        "name string, spells array<string>",
    )
    got = {(r["spell_a"], r["spell_b"]): r["owners"] for r in ix.cooccurrence(own).collect()}
    assert got == {("x", "y"): 2, ("y", "z"): 1}


def test_graph_summary_empty(spark):
    own = spark.createDataFrame([("a", [])], "name string, spells array<string>")
    row = ix.graph_summary(own).first().asDict()
    assert row == dict(edges=0, distinct_edges=0, owners=0, spells=0, max_out_degree=0, max_in_degree=0)
