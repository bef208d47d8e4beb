"""The chained stages on a small corpus with awkward rows, and ids that are text."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from lorekeep.llm.languages import fit, identify_languages
from lorekeep.llm.near_duplicates import near_duplicates
from lorekeep.llm.repeated_strings import without_repeated_strings

CLASHING = ["id", "row", "version", "component_id", "kept", "bad", "size", "number"]
OTHERS = {"benchmark": "item_id string, text string", "labels": "doc_id long, quality int"}


def words(seed: int, count: int = 80) -> str:
    chosen = random.Random(seed)
    return " ".join("".join(chosen.choices("abcdefgh", k=6)) for _ in range(count))


def stored(spark, folder, documents, benchmark=()):
    table = spark.createDataFrame(documents, "doc_id long, text string, lang string, source string")
    table.select("*", *[F.lit("own").alias(c) for c in CLASHING]).write.parquet(f"{folder}/documents.parquet")
    for name, schema in OTHERS.items():
        spark.createDataFrame(list(benchmark) if name == "benchmark" else [], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_each_stage_decides_over_what_the_last_one_kept(spark, scratch):
    """Invented texts; the password is made up."""
    texts = [
        (1, words(1)), (2, words(1) + " more"), (3, words(3)), (3, words(3)), (3, words(4)), (4, words(5) + " " + words(99, 40)),
        (5, words(6) + " password=madeup123456 " + words(7)), (6, None), (7, ""), (8, "too short"), (None, words(8)), (None, words(8)), (9, words(1)),
    ]
    folder = stored(spark, scratch, [(k, t, None, "one") for k, t in texts], [("item", words(99, 40)), (None, None)])
    blocks = corpus_pipeline.run(spark, folder).collect()
    assert {doc for b in blocks for doc in b.doc_ids} == {1, 3, 5, None}
    mixed = " ".join(b.text for b in blocks)
    assert "madeup" not in mixed and "[secret]" in mixed
    for text, there in ((words(1), True), (words(3), True), (words(4), True), (words(8), True), (words(5), False), (words(99, 40), False)):
        assert (text.split()[40 if there else 20] in mixed) == there
    assert len({(b.shard, b.slot) for b in blocks}) == len(blocks)


def test_no_documents_give_no_blocks(spark, scratch):
    assert corpus_pipeline.run(spark, stored(spark, scratch, [])).count() == 0


def test_ids_may_be_text(spark):
    rows = [("b", words(1)), ("a", words(1)), ("é", words(2)), (None, words(3)), ("", None)]
    docs = spark.createDataFrame(rows, "doc_id string, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates(docs).collect()} == {"a": "a", "b": "a", "é": "é", None: None, "": ""}
    assert {r.doc_id: r.n_removed > 0 for r in without_repeated_strings(docs).collect()} == {"a": True, "b": True, "é": False, None: False, "": False}
    assert {r.doc_id for r in identify_languages(docs, fit([], [])).collect()} == {r[0] for r in rows}
