"""Hits of saved keyword searches, scored so that records holding rare keywords often come first.

The score is BM25: every keyword of the search that the record holds adds its weight, which falls
with the number of records holding it, times how often the record repeats it, dampened and set
against the record's length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lorekeep.functions.tokens import catalog_tokens
from lorekeep.operators.saved_searches import matching_keys

#: How fast repeats of a keyword stop to count, and how much a record's length matters.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def scored_hits(records: DataFrame, searches: DataFrame, columns: list[str]) -> DataFrame:
    """``search_id``, ``columns`` and ``score`` for every hit of every search that has keywords.

    ``records`` has the columns of the catalog; a repeated record repeats, and counts each time in the
    statistics. Keywords are lower-cased; empty ones are ignored, and so are searches left without any.
    """
    found = matching_keys(records, searches.where("exists(keywords, k -> k <> '')"), [*columns, "_tokens"])
    # Such a search is filed under its keywords, so each row is one of them standing in one record.
    held = found.select(
        "search_id", "_row", *columns, F.col("_key").alias("word"), F.size("_tokens").alias("length"),
        F.expr("size(filter(_tokens, t -> concat('word ', t) = _key))").alias("repeats"),
    )
    tokens = records.select(catalog_tokens().alias("tokens"))
    totals = tokens.agg(F.struct(F.count("*").alias("records"), F.avg(F.size("tokens")).alias("length")))
    wanted = searches.select(F.explode(F.expr("transform(keywords, k -> concat('word ', lower(k)))")).alias("word")).distinct()
    holders = (
        tokens.select(F.explode(F.expr("transform(array_distinct(tokens), t -> concat('word ', t))")).alias("word"))
        .join(wanted, "word", "left_semi").groupBy("word").agg(F.count("*").alias("holders"))
    )
    weighed = held.join(holders, "word").withColumn("all", totals.scalar())
    rarity = F.log(1 + (F.col("all.records") - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    length = 1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.col("all.length")
    part = rarity * (SATURATION + 1) * F.col("repeats") / (F.col("repeats") + SATURATION * length)
    return weighed.groupBy("search_id", "_row", *columns).agg(F.sum(part).alias("score")).drop("_row")
