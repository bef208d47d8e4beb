"""From raw documents to a training mix: filter, de-duplicate, decontaminate, mask secrets, mix.

Each stage is a function ``(spark, docs, data_dir) -> DataFrame``. All but the last keep the columns
of ``docs``, whatever their names. A stage's result is stored before the next one reads it. Without
documents every stage gives an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lorekeep.llm.decontamination import without_contaminated
from lorekeep.llm.near_duplicates import without_near_duplicates
from lorekeep.llm.quality_rules import judged, learn_from_labels
from lorekeep.llm.secrets import without_secrets
from lorekeep.llm.source_mix import SourceMix
from lorekeep.llm.tables import keep, read


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the fixed or the learned quality rules reject.

    A null or empty text has too few words and goes. Repeated rows are judged alike.
    """
    rules = learn_from_labels(docs, read(spark, data_dir, "labels"))
    return judged(docs, rules).where("kept").select("row.*")


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Of rows that repeat id and text one stays; a null id comes after all others.
    """
    return without_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item.

    Other documents under the same id, or also without one, stay. Null texts hold no passage.
    """
    return without_contaminated(docs, read(spark, data_dir, "benchmark"))


def secret_masking(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mask; overlapping ones by one. Null texts stay null."""
    return without_secrets(docs)


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Blocks of the training mix, with the documents each was cut from.

    Documents without source are a source of their own; those without words are in no block.
    """
    return SourceMix(docs).blocks()


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_dedup),
    ("benchmark decontamination", decontamination),
    ("secret scan", secret_masking),
    ("source mix", source_mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order over the ``documents`` table."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
