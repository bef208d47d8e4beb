"""Documents whose own columns have the names that operators use inside."""

from pyspark.sql import functions as F

from lorekeep.llm.near_duplicates import without_near_duplicates
from lorekeep.llm.quality_rules import judged, learn_from_labels

NAMES = ["bad", "prune", "quality", "_version", "version", "row", "component_id", "id", "stats", "labelled_id"]


def test_columns_keep_their_values(spark):
    texts = [(k, " ".join(f"w{(k // 2) * 50 + n}" for n in range(40))) for k in range(12)] + [(None, None), (12, "")]
    docs = spark.createDataFrame(texts, "doc_id long, text string").select("*", *[F.lit(f"own {n}").alias(n) for n in NAMES])
    labels = spark.createDataFrame([(k, k % 2) for k in range(12)], "doc_id long, quality int")
    kept = judged(docs, learn_from_labels(docs, labels)).where("kept").select("row.*")
    assert kept.columns == docs.columns and kept.count() == 12
    single = without_near_duplicates(docs)
    assert single.columns == docs.columns
    rows = single.collect()
    assert sorted((r["doc_id"] for r in rows if r["doc_id"] is not None)) == [0, 2, 4, 6, 8, 10, 12]
    assert all(r[n] == f"own {n}" for r in rows for n in NAMES)
