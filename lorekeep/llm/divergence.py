"""How far the vocabularies of sources diverge, and which terms make the difference.

Within each language, every source's term frequencies are turned into smoothed shares in billionths,
and two vocabularies are compared by the chi-square-like sum of ``(p - q)^2 / q`` over all terms that
enough documents of the language use. Counting is sparse: each document gives its own terms once, and
tasks merge them before anything is shuffled. Shares are dense, since a term a source never uses
counts too; they are computed on blocks of terms of bounded size.

Missing texts, languages and sources count as empty. A source without terms is compared all the same,
with equal shares. Integers are exact at any size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lorekeep.llm.ascii_terms import LETTERS, folding_table, term_counts, texts
from lorekeep.llm.tables import keep

#: Terms of documents gathered in a task before they are merged by source.
MERGED_AT_ONCE = 1 << 20
#: Shares (terms times sources) held at once.
CELLS = 1 << 21
_SCALE = 1_000_000_000

_COUNTS = "lang string, source string, term string, n long, docs long"
_FOUND = "lang string, source string, part string, item string, value long"


@dataclass
class Vocabulary:
    """Figures of one language: its number of kept terms and, for each source, how often it uses them."""

    terms: int = 0
    used: dict[str, int] = field(default_factory=dict)


def term_table(docs: DataFrame, *, min_docs: int = 3, text: Column | None = None) -> DataFrame:
    """``(lang, term, by_source)`` for terms in at least ``min_docs`` documents of a language.

    ``by_source`` lists each source that uses the term with its number of uses. One more row per
    language, with a null term, lists all of its sources.
    """
    empty = F.lit("")
    rows = docs.select(
        F.coalesce(F.col("lang").cast("string"), empty).alias("lang"), F.coalesce(F.col("source").cast("string"), empty).alias("source"),
        (F.col("text") if text is None else text).cast("string").alias("text"),
    )
    # Both groupings are served by one exchange on language and term.
    counted = rows.mapInArrow(_counter(folding_table(LETTERS)), _COUNTS).repartition("lang", "term")
    by_source = counted.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    by_term = by_source.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("by_source"))
    return by_term.where(F.col("term").isNull() | (F.col("docs") >= min_docs)).drop("docs")


def source_divergence(docs: DataFrame, *, min_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """``(lang, source, part, item, value, rank)``: how each source differs from the others of its language.

    Part ``pair`` holds the divergence from every other source. Part ``term`` holds the ``top_terms``
    terms that the source uses most beyond their share in the whole language. Ranks are by value,
    highest first, then by item.
    """
    terms = keep(term_table(docs, min_docs=min_docs), "source-terms")
    found = terms.mapInArrow(_comparer(_vocabularies(terms), top_terms), _FOUND)
    summed = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.col("value").desc(), "item")
    ranked = summed.withColumn("rank", F.row_number().over(order))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top_terms))


def _vocabularies(terms: DataFrame) -> dict[str, Vocabulary]:
    """Figures per language; one number for each source, of which the result holds every pair."""
    found: dict[str, Vocabulary] = {}
    for row in terms.groupBy("lang").agg(F.count("term").alias("terms")).collect():
        found[row["lang"]] = Vocabulary(row["terms"])
    uses = terms.select("lang", F.inline("by_source")).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    for row in uses.orderBy("source").collect():
        found[row["lang"]].used[row["source"]] = row["n"]
    return found


def _counter(table: bytes):
    """Texts to merged term counts by language and source; a null term stands for the source itself."""

    def merged(groups: pa.Table, sizes: list[int], terms: list, counts: list[int]) -> Iterator[pa.RecordBatch]:
        owner = groups.take(pa.array(np.repeat(np.arange(len(sizes)), sizes)))
        rows = owner.append_column("term", pa.array(terms, pa.binary())).append_column("n", pa.array(counts, pa.int64()))
        summed = rows.group_by(["lang", "source", "term"], use_threads=False).aggregate([("n", "sum"), ("n", "count")])
        named = summed.rename_columns({"n_sum": "n", "n_count": "docs"})
        term = pc.cast(named["term"], pa.string())
        yield from named.set_column(named.column_names.index("term"), "term", term).select(["lang", "source", "term", "n", "docs"]).to_batches()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch.select(["lang", "source"])])
            first, sizes, terms, counts = 0, [], [], []
            for at, text in enumerate(texts(batch.column("text"))):
                found = term_counts(text, table)
                terms += [None, *found]
                counts += [0, *found.values()]
                sizes.append(len(found) + 1)
                if len(terms) >= MERGED_AT_ONCE:
                    yield from merged(groups.slice(first), sizes, terms, counts)
                    first, sizes, terms, counts = at + 1, [], [], []
            if sizes:
                yield from merged(groups.slice(first), sizes, terms, counts)

    return count


def shares(counts: np.ndarray, total: int | np.ndarray, terms: int) -> np.ndarray:
    """Smoothed shares in billionths; Python integers take over where 64 bits would not do."""
    largest = int(counts.max(initial=0)) + 1
    if largest > np.iinfo(np.int64).max // _SCALE:
        counts = counts.astype(object)
    return (1 + _SCALE * (counts + 1) // (total + terms)).astype(np.int64)


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def _comparer(vocabularies: dict[str, Vocabulary], top_terms: int):
    """Rows of the term table to parts of the pairs' sums and to each source's candidates for top terms."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch.column("lang")).to_pylist():
                rows = batch.filter(pc.equal(batch.column("lang"), lang))
                height = max(1, CELLS // max(1, len(vocabularies[lang].used)))
                for start in range(0, rows.num_rows, height):
                    yield from _block(lang, rows.slice(start, height))

    def _block(lang: str, rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        figures = vocabularies[lang]
        sources = pa.array(figures.used, pa.string())
        totals = np.array(list(figures.used.values()), np.int64)
        known = pc.is_valid(rows.column("term"))
        rows = rows.filter(known)
        uses = rows.column("by_source").flatten()
        counts = np.zeros((rows.num_rows, len(sources)), np.int64)
        at = np.repeat(np.arange(rows.num_rows), rows.column("by_source").value_lengths().to_numpy())
        counts[at, pc.index_in(uses.field("source"), sources).to_numpy()] = uses.field("n").to_numpy()
        p = shares(counts, totals, figures.terms) if rows.num_rows else counts
        overall = shares(counts.sum(1), int(totals.sum()), figures.terms) if rows.num_rows else counts.sum(1)
        for s, source in enumerate(figures.used):
            apart = divergence(p[:, s : s + 1], p).sum(0)
            others = np.delete(np.arange(len(sources)), s)
            yield _found(lang, source, "pair", sources.take(pa.array(others)), apart[others])
            more = np.flatnonzero((counts[:, s] > 0) & (p[:, s] > overall))
            value = divergence(p[more, s], overall[more])
            if len(more) > top_terms:
                enough = value >= np.partition(value, -top_terms)[-top_terms]
                more, value = more[enough], value[enough]
            yield _found(lang, source, "term", rows.column("term").take(pa.array(more)), value)

    return compare


def _found(lang: str, source: str, part: str, items: pa.Array, values: np.ndarray) -> pa.RecordBatch:
    same = [pa.array([v] * len(items), pa.string()) for v in (lang, source, part)]
    return pa.RecordBatch.from_arrays([*same, items, pa.array(values, pa.int64())], ["lang", "source", "part", "item", "value"])
