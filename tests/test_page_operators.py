import tracemalloc

import pyarrow as pa
from pyspark.sql.types import IntegerType, StructField

from lorekeep.operators import extract as x
from tests.pages import BESTIARY_LIST, CATALOG_LIST, ITEM_PAGE, OWNER_PAGE, SOFT_ERROR_PAGE, WIKI_LIST


def pages(spark, *htmls):
    return spark.createDataFrame([(f"u{i}", h) for i, h in enumerate(htmls)], "url string, html string")


def test_link_operators(spark):
    df = pages(spark, CATALOG_LIST, BESTIARY_LIST, WIKI_LIST)
    got = [(r["url"], r["pos"], r["href"]) for r in x.container_links(df, "span", r"LabelName$").orderBy("url", "pos").collect()]
    assert got == [
        ("u0", 0, "SpellDisplay.aspx?ItemName=Salt Ward"),
        ("u0", 1, "SpellDisplay.aspx?ItemName=Imp's Word"),
        ("u0", 2, "SpellDisplay.aspx?ItemName=Salt Ward"),
        ("u0", 3, "SpellDisplay.aspx?ItemName=Missing"),
    ]
    table = [r["href"] for r in x.body_table_links(df).where("url = 'u1'").orderBy("pos").collect()]
    assert table == ["https://bestiary.example.net/monsters/ash imp/"] * 2 + ["https://bestiary.example.net/monsters/lost/"]
    firsts = [r["href"] for r in x.first_links(df, "page new parent").orderBy("pos").collect()]
    assert firsts == ["https://spellwiki.example.com/spells/a/", "https://spellwiki.example.com/spells/none/"]


def test_page_filters_and_pruning(spark):
    df = pages(spark, OWNER_PAGE, SOFT_ERROR_PAGE)
    assert [r["url"] for r in x.drop_pages_with(df, "article", "post-404").collect()] == ["u0"]
    assert {r["url"]: r["title"] for r in x.titles(df).collect()} == {"u0": "Ash Imp", "u1": "Nothing here"}
    pruned = x.prune_after_section(df).where("url = 'u0'").first()["html"]
    assert "dropped" not in pruned and "kept" in pruned
    assert "<h1>" not in x.prune_elements(df, ("h1",)).where("url = 'u0'").first()["html"]
    texts = x.anchor_texts(df, "spell").where("url = 'u0'").first()["texts"]
    assert list(texts) == ["ember word", "Ember Word", "dropped", "kept"]


def test_labelled_fields(spark):
    row = x.labelled_fields(pages(spark, ITEM_PAGE)).first()
    assert list(row["levels"]) == ["wizard 5", "bard 4"]
    assert row["spell_resistance"] == "no" and row["description"] == "Wards a"


def test_pages_of_a_large_batch_are_read_in_parts(spark, monkeypatch):
    df = pages(spark, ITEM_PAGE)
    monkeypatch.setattr(type(df), "mapInArrow", lambda self, run, schema: run)
    run = x.map_pages(df, ["url"], [StructField("size", IntegerType())], lambda page: [(len(page["html"]),)])
    batch = pa.record_batch({"url": [f"u{k}" for k in range(2000)], "html": ["x" * 10_000] * 2000})
    tracemalloc.start()
    rows = [row for part in run([batch]) for row in part.to_pylist()]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == [{"url": f"u{k}", "size": 10_000} for k in range(2000)]
    assert peak < batch.nbytes / 4
