"""Benchmark decontamination: the words of each document that repeat a benchmark item word for word.

An item is cut into windows of consecutive words. A document can hold a window only if it holds the
window's rarest shingle, so that shingle alone, the prefix that exact containment needs, is joined.
How rare a shingle is comes from counts over all documents. Where one is found, the window's place
in the document follows from the shingle's position; it must fit the document's length, and the
words there must equal the window's.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lorekeep.llm.tables import keep
from lorekeep.llm.wordcols import back_to_documents, fold, identified, letter_words

SHINGLE_WORDS = 2
#: Windows joined in one pass over the documents; each pass broadcasts that many, some 50 MB.
WINDOWS_PER_PASS = 200_000


def benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, *, window_words: int = 10, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``(id, n_words, n_hit, items)`` per document: words inside windows of benchmark items.

    ``benchmark`` has ``item_id`` and ``text``. Words are runs of ASCII letters and digits or
    non-ASCII characters with A-Z lower-cased. An item with fewer words than a window is one window;
    one without words, text or id is ignored. ``items`` lists the ids found, sorted as strings.
    A null text has no words. Rows that repeat an id each get the result of their own text.
    """
    return _hits(docs, benchmark, window_words, id_column, text_column).drop("version").withColumnRenamed("id", id_column)


def _hits(docs: DataFrame, benchmark: DataFrame, window_words: int, id_column: str, text_column: str) -> DataFrame:
    """``benchmark_hits`` with the ``version`` that tells texts under one id apart."""
    rows = identified(docs, id_column, text_column)
    texts = rows.select("id", "version", letter_words(F.col("text")).alias("words"))
    index = keep(_index(texts, _windows(benchmark, window_words)), "benchmark-index")
    places = _places(texts, index)

    reached = F.max("end").over(Window.partitionBy("id", "version").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce(reached, F.lit(0))))
    hits = (
        places.withColumn("fresh", fresh).groupBy("id", "version")
        .agg(F.sum("fresh").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    )
    counted = texts.select("id", "version", F.size("words").cast("long").alias("n_words"))
    return back_to_documents(counted, hits).select(
        "id",
        "version",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def without_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, max_hit_share: float = 0.0, window_words: int = 10, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``docs`` less those of whose words more than ``max_hit_share`` repeat benchmark items.

    Each text is judged by itself, also where several share an id or have none.
    """
    hits = _hits(docs, benchmark, window_words, id_column, text_column)
    spoiled = hits.where(F.col("n_hit") > max_hit_share * F.col("n_words")).select(F.col("id").alias("spoiled_id"), F.col("version").alias("spoiled_version"))
    version = F.xxhash64(docs[text_column].cast("string"))
    return docs.join(spoiled, docs[id_column].eqNullSafe(spoiled["spoiled_id"]) & (version == spoiled["spoiled_version"]), "left_anti")


def _windows(benchmark: DataFrame, size: int) -> DataFrame:
    """Distinct windows with the items that hold them."""
    words = benchmark.where("item_id is not null").select(
        F.col("item_id").cast("string").alias("item"), letter_words(fold(F.col("text"))).alias("words")
    )
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - size + 1))
    each = words.where(F.size("words") > 0).select("item", F.col("words"), F.explode(starts).alias("start"))
    return each.groupBy(F.slice("words", F.col("start"), size).alias("window")).agg(F.collect_set("item").alias("items"))


def _shingle(words: Column | str, at: Column, size: int) -> Column:
    """Hash of ``size`` words from position ``at``; case is folded wholly, which only adds candidates."""
    return F.xxhash64(*[F.lower(F.get(words, at + k)) for k in range(size)])


def _keyed(texts: DataFrame, size: int) -> DataFrame:
    """A row for each word position with the shingle there.

    The rows carry the document's whole word list, so what follows must be generated code (no lambda
    functions), where a list is passed on by reference, up to the join that leaves few rows. The
    outer form keeps Spark from splitting each text once more just to drop those without words.
    """
    return texts.select("id", "version", "words", F.posexplode_outer("words").alias("at", "word")).withColumn(
        "shingle", _shingle("words", F.col("at"), size)
    )


def _index(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """Each window with its rarest shingle, by counts over all documents, and the shingle's offset."""
    width = F.least(F.lit(SHINGLE_WORDS), F.size("window"))
    offsets = F.sequence(F.lit(0), F.size("window") - width)
    every = keep(
        windows.select("window", "items", width.alias("width"), F.explode(offsets).alias("offset")).withColumn(
            "shingle",
            F.when(F.col("width") == 1, _shingle("window", F.col("offset"), 1)).otherwise(_shingle("window", F.col("offset"), SHINGLE_WORDS)),
        ),
        "benchmark-shingles",
    )
    counts = [
        _keyed(texts, width).join(F.broadcast(part.select("shingle").distinct()), "shingle").groupBy("shingle").count()
        for width, part in _passes(every)
    ]
    counted = every.join(reduce(DataFrame.unionByName, counts), "shingle") if counts else every.withColumn("count", F.lit(0))
    rarest = F.min_by(F.struct("width", "offset", "shingle", "items"), F.struct("count", "offset"))
    return counted.groupBy("window").agg(rarest.alias("rarest")).select("window", "rarest.*")


def _passes(index: DataFrame) -> list[tuple[int, DataFrame]]:
    """Parts of the index small enough to broadcast, each with shingles of one width."""
    parts = []
    for width, rows in sorted(index.groupBy("width").count().collect()):
        passes = math.ceil(rows / WINDOWS_PER_PASS)
        part = index.where(F.col("width") == width)
        parts += [(width, part.where(F.pmod("shingle", F.lit(passes)) == k) if passes > 1 else part) for k in range(passes)]
    return parts


def _places(texts: DataFrame, index: DataFrame) -> DataFrame:
    """``(id, version, start, end, items)`` wherever a document holds a window."""
    found = []
    for width, part in _passes(index):
        near = _keyed(texts, width).join(F.broadcast(part), "shingle").withColumn("start", F.col("at") - F.col("offset"))
        fits = (F.col("start") >= 0) & (F.col("start") + F.size("window") <= F.size("words"))
        there = fold(F.array_join(F.slice("words", F.greatest(F.col("start"), F.lit(0)) + 1, F.size("window")), " "))
        found.append(near.where(fits & (there == F.array_join("window", " "))))
    if not found:
        found = [texts.where("false").select("id", "version", F.lit(0).alias("start"), F.col("words").alias("window"), F.col("words").alias("items"))]
    return reduce(
        DataFrame.unionByName,
        [f.select("id", "version", "start", (F.col("start") + F.size("window")).alias("end"), "items") for f in found],
    ).distinct()
