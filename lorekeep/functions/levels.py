"""Parsing level entries such as ``"wizard 3"`` into a class tag and an integer level."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A level is a piece made of an optional minus sign and ASCII digits only.
INTEGER_PIECE = r"\A-?[0-9]+\z"


def entry_tag(entry: Column) -> Column:
    """First single-space piece of the entry, lower-cased (a leading space gives '')."""
    return F.lower(F.get(F.split(entry, " ", -1), 0))


def entry_level(entry: Column) -> Column:
    """First piece that is an integer, as an int; 0 when there is none or it overflows."""
    numbers = F.filter(F.split(entry, " ", -1), lambda piece: piece.rlike(INTEGER_PIECE))
    return F.coalesce(F.get(numbers, 0).try_cast("int"), F.lit(0))


def parse_level(entry: Column) -> Column:
    """``struct<tag string, level int>`` of one level entry."""
    return F.struct(entry_tag(entry).alias("tag"), entry_level(entry).alias("level"))


def parse_levels(levels: Column) -> Column:
    """``array<struct<tag, level>>`` of a levels array; NULL counts as an empty array."""
    return F.transform(F.coalesce(levels, F.array().cast("array<string>")), parse_level)
