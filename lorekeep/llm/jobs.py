"""Named jobs ``(spark, data_dir) -> DataFrame`` over the document tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lorekeep.llm.decontamination import benchmark_hits
from lorekeep.llm.divergence import source_divergence
from lorekeep.llm.fuzzy_passages import fuzzy_passages
from lorekeep.llm.languages import identify_languages, learn_languages
from lorekeep.llm.licences import licence_mentions
from lorekeep.llm.main_text import learn_main_text, main_text
from lorekeep.llm.near_duplicates import near_duplicates
from lorekeep.llm.perspectives import perspectives
from lorekeep.llm.quality_rules import judged, learn_from_labels
from lorekeep.llm.ranked_search import ranked_documents
from lorekeep.llm.repeated_strings import without_repeated_strings
from lorekeep.llm.secrets import secret_report
from lorekeep.llm.source_mix import SourceMix
from lorekeep.llm.tables import read


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their 3-word shingles, and the one of each to keep."""
    return near_duplicates(read(spark, data_dir, "documents"), shingle_words=3, percent=85)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document inside 10-word passages of benchmark items, and which items."""
    hits = benchmark_hits(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"), window_words=10)
    listed = F.sha2(F.array_join("items", ","), 256)
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), listed.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")
    )


def licences_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document names, and where."""
    return licence_mentions(read(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of each document and whether the fixed and the learned quality rules keep it."""
    docs = read(spark, data_dir, "documents")
    rules = learn_from_labels(docs, read(spark, data_dir, "labels"))
    wanted = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return judged(docs, rules).select("row.doc_id", *[f"stats.{c}" for c in wanted], "kept", "rule")


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in each document, with those that look live to judge by who shares them."""
    report = secret_report(read(spark, data_dir, "documents"))
    return report.select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans", "n_live"
    )


def repeated_strings_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 200-byte strings that stand elsewhere too."""
    left = without_repeated_strings(read(spark, data_dir, "documents"), length=200)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into a mix of one and a half times the corpus."""
    return SourceMix(read(spark, data_dir, "documents")).taken().withColumnRenamed("id", "doc_id")


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation as training text from the side of each of its speakers."""
    return perspectives(read(spark, data_dir, "conversations"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from four fifths of those with a known one."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    docs = read(spark, data_dir, "documents")
    found = identify_languages(docs, learn_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words and more that stand in several documents, small changes allowed."""
    return fuzzy_passages(read(spark, data_dir, "documents"))


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that rank highest for the text of each benchmark item."""
    return ranked_documents(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"), k=10)


def source_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each source's vocabulary is from the others of its language, and by which terms."""
    return source_divergence(read(spark, data_dir, "documents"), min_docs=3, top_terms=200)


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every page without menus, adverts, comments and the like."""
    pages = read(spark, data_dir, "pages")
    found = main_text(pages, learn_main_text(pages))
    return found.withColumn("n_chars", F.length("text").cast("long"))
