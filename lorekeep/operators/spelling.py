"""Nearest spellings: for each text, the names that take the fewest single-character edits.

Texts and names meet on shared pieces instead of pair by pair. A name is cut into ``limit + 1``
pieces of nearly equal length. With at most ``limit`` edits one piece ``i`` stays whole that has
exactly ``i`` edits before it, so in the text it stands at most ``i`` characters off its own place,
and at most ``limit - i`` off it when counted from the end. Only those few substrings of a text are
looked up, and the edit distance of each pair that meets is then measured.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_names(texts: DataFrame, names: DataFrame, limit: int) -> DataFrame:
    """``text, name, distance``: the names nearest to each text, at most ``limit`` edits away.

    ``texts`` has a column ``text``, ``names`` a column ``name``. Repeated rows count once and NULLs
    never match. Names at the same smallest distance give a row each; a text without a name within
    the limit gives none. Edits insert, delete or replace one code point.
    """
    if limit < 0:
        raise ValueError("limit must not be negative")
    pieces = limit + 1
    begin, end = f"part * size div {pieces}", f"(part + 1) * size div {pieces}"
    filed = (
        names.select("name", F.length("name").alias("size")).where("name IS NOT NULL").distinct()
        .select("name", "size", F.explode(F.sequence(F.lit(0), F.lit(limit))).alias("part"))
        .selectExpr("name", "size", "part", f"substring(name, int({begin}) + 1, int({end} - {begin})) AS piece")
    )
    sizes = F.sequence(F.greatest(F.length("text") - limit, F.lit(0)), F.length("text") + limit)
    probes = (
        texts.select("text").where("text IS NOT NULL").distinct()
        .select("text", F.explode(sizes).alias("size"))
        .select("text", "size", (F.length("text") - F.col("size")).alias("longer"), F.explode(F.sequence(F.lit(0), F.lit(limit))).alias("part"))
        .selectExpr("*", f"greatest(-part, longer - {limit} + part) AS low", f"least(part, longer + {limit} - part) AS high")
        .where("low <= high")
        .selectExpr("text", "size", "part", f"explode(sequence(int({begin}) + low, int({begin}) + high)) AS at", f"int({end} - {begin}) AS width")
        .where("at >= 0 AND at + width <= length(text)")
        .selectExpr("text", "size", "part", "substring(text, at + 1, width) AS piece")
    )
    met = probes.join(filed, ["size", "part", "piece"]).select("text", "name", F.levenshtein("text", "name", limit).alias("distance"))
    nearest = F.rank().over(Window.partitionBy("text").orderBy("distance"))
    return met.where("distance >= 0").distinct().withColumn("_place", nearest).where("_place = 1").drop("_place")
