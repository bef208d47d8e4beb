"""Chat formatting: every dialogue once from each participant's side.

For each speaker the whole dialogue is rendered with that speaker as the assistant and all others as
users who go by their names. Only what the assistant says is to be learned; the mask says where.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def perspectives(
    messages: DataFrame, *, turns_per_part: int = 64, context_turns: int = 8, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text"
) -> DataFrame:
    """``(id, speaker, part, text, learned)``: a dialogue as one of its speakers sees it.

    ``learned`` lists the ranges ``start, end`` (code points, end exclusive) of ``text`` that the
    speaker said, end marker included. A dialogue longer than ``turns_per_part`` turns comes in parts,
    so that no row grows without bound. A later part begins with the last ``system`` message before it
    and the ``context_turns`` turns before it, which are not learned there. ``system`` messages are
    shown to everyone and speak for nobody; a dialogue with nothing else gives no row. Messages of one
    turn stand in order of role, then text. Repeated rows count once, a null text is empty, a null role
    is the speaker ``unknown``, a null turn comes before all others. Messages without a conversation
    are left out.
    """
    if context_turns > turns_per_part:
        raise ValueError("the context of a part must lie within the part before it")
    said = messages.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("id"),
        F.coalesce(F.col(turn_column).cast("long"), F.lit(-1)).alias("turn"),
        F.coalesce(F.col(role_column).cast("string"), F.lit("unknown")).alias("role"),
        F.replace(F.coalesce(F.col(text_column).cast("string"), F.lit("")), F.lit("<|"), F.lit("< |")).alias("said"),
    ).distinct().withColumn("part", F.floor(F.greatest("turn", F.lit(0)) / turns_per_part)).withColumn("new", F.lit(True))
    speakers = said.where("role <> 'system'").select("id", F.col("role").alias("speaker")).distinct()
    said = said.unionByName(_context(said, turns_per_part, context_turns))
    own = F.col("role") == F.col("speaker")
    head = F.when(own, "<|assistant|>\n").when(F.col("role") == "system", "<|system|>\n").otherwise(F.concat(F.lit("<|user name="), F.to_json(F.struct("role")).substr(F.lit(9), F.length(F.to_json(F.struct("role"))) - 9), F.lit("|>\n")))
    seen = said.join(speakers, "id").withColumns({"head": head, "body": F.concat("said", F.lit("<|end|>\n"))})
    order = Window.partitionBy("id", "speaker", "part").orderBy("turn", "role", "said")
    end = F.sum(F.length("head") + F.length("body")).over(order)
    placed = seen.withColumn("end", end).withColumn("at", F.struct((F.col("end") - F.length("body")).alias("start"), "end"))
    grouped = placed.groupBy("id", "speaker", "part").agg(
        F.array_sort(F.collect_list(F.struct("end", F.concat("head", "body").alias("text")))).alias("lines"),
        F.array_sort(F.collect_list(F.when(own & F.col("new"), F.col("at")))).alias("learned"),
    )
    return grouped.select(F.col("id").alias(id_column), "speaker", "part", F.array_join("lines.text", "").alias("text"), "learned")


def _context(said: DataFrame, turns_per_part: int, context_turns: int) -> DataFrame:
    """Messages repeated at the head of each part but the first."""
    system = F.when(F.col("role") == "system", F.struct("turn", "role", "said"))
    parts = said.groupBy("id", "part").agg(F.max(system).alias("told"))
    before = Window.partitionBy("id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    told = parts.select("id", "part", F.last("told", True).over(before).alias("told")).where("told IS NOT NULL").select("id", "part", "told.*")
    recent = said.where((F.col("turn") >= 0) & (F.col("turn") % turns_per_part >= turns_per_part - context_turns))
    recent = recent.withColumn("part", F.col("part") + 1).drop("new").join(parts.select("id", "part"), ["id", "part"], "left_semi")
    return told.unionByName(recent).distinct().withColumn("new", F.lit(False))
