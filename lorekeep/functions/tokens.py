"""The searchable tokens of a catalog record.

Name, description and casting time lose the characters ``. , ( ) "`` and split on single spaces;
the untouched casting time is one more token; level and component entries split on single spaces
and keep their punctuation. Tokens are lower-cased and empty ones dropped. Newlines, tabs and other
punctuation do not split, so ``fire;`` is not ``fire``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from free-text fields before splitting.
STRIPPED_CHARACTERS = '.,()"'


def _empty() -> Column:
    return F.array().cast("array<string>")


def _words(text: Column) -> Column:
    return F.coalesce(F.split(F.translate(text, STRIPPED_CHARACTERS, ""), " ", -1), _empty())


def _entry_words(entries: Column) -> Column:
    return F.flatten(
        F.transform(F.coalesce(entries, _empty()), lambda e: F.coalesce(F.split(e, " ", -1), _empty()))
    )


def search_tokens(
    name: Column, description: Column, casting_time: Column, levels: Column, components: Column
) -> Column:
    """All tokens of a record, lower-cased, empty ones dropped, repeats kept."""
    parts = F.concat(
        _words(description),
        _words(name),
        _words(casting_time),
        F.array(casting_time),
        _entry_words(levels),
        _entry_words(components),
    )
    return F.filter(F.transform(parts, F.lower), lambda t: t.isNotNull() & (t != ""))


def catalog_tokens() -> Column:
    """``search_tokens`` over the catalog's own column names."""
    return search_tokens(
        F.col("name"), F.col("description"), F.col("casting_time"), F.col("levels"), F.col("components")
    )


def distinct_sorted_tokens() -> Column:
    """Distinct catalog tokens in code-point order."""
    return F.array_sort(F.array_distinct(catalog_tokens()))
