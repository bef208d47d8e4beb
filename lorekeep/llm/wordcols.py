"""Column expressions for the words of a text, and joins that carry results back to documents."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def spaced_words(text: Column) -> Column:
    """Words separated by ASCII white space; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def letter_words(text: Column) -> Column:
    """Runs of ASCII letters, digits and any non-ASCII characters, in their own case; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"), "")


def fold(text: Column) -> Column:
    """Lower-case A-Z only, so that other letters keep their case."""
    return F.translate(text, _UPPER, _UPPER.lower())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` with ``value`` computed once, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def identified(docs: DataFrame, id_column: str, text_column: str, *more: Column) -> DataFrame:
    """``(id, version, text)``: ``version`` tells texts under one id apart."""
    text = F.col(text_column).cast("string")
    return docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("version"), text.alias("text"), *more)


def back_to_documents(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Left join of findings per ``(id, version)`` to all documents; null ids match each other."""
    found = found.withColumnsRenamed({"id": "found_id", "version": "found_version"})
    same = F.col("id").eqNullSafe(F.col("found_id")) & (F.col("version") == F.col("found_version"))
    return docs.join(found, same, "left").drop("found_id", "found_version")
