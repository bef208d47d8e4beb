"""Ranked lexical search of all documents for many queries, by the Best Position Algorithm.

Scores are sums of term impacts: a term's weight, which falls with the documents that hold it, times
its saturated frequency in the document, all in 64-bit integers. First every document is reduced to
the queries' terms and their frequencies, stored once. Each task then builds impact lists (documents
of a term, highest impact first) for one group of documents after the other. A query reads its lists
from the top, fetches each new document's other impacts directly, and keeps for every list the best
position: the last one up to which all documents have been seen, however they were met. No unseen
document can score more than the impacts at the best positions together; the query leaves the group
once that sum is strictly below its k-th score so far, so ties are never lost. The best of each task
are merged at the end.

Queries are worked on in blocks of bounded text size, so what tasks are sent never grows with the
number of queries. Rows without terms match nothing. A null document id ranks after all others of
the same score; repeated documents and repeated queries are ranked one by one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from lorekeep.llm.ascii_terms import LETTERS_AND_DIGITS, folding_table, term_counts, texts
from lorekeep.llm.tables import keep

#: Characters of query text handled in one pass over the documents.
QUERY_BLOCK = 1 << 21
#: Impacts held at once for direct access: documents of a group times terms of the queries.
GROUP_CELLS = 1 << 23

# Keys under which corpus-wide figures travel beside the document frequencies of terms.
_DOCUMENTS, _TERMS = -1, -2


@dataclass(frozen=True)
class Query:
    """A query's term numbers and how often it repeats each."""

    terms: np.ndarray
    repeats: np.ndarray


@dataclass(frozen=True)
class Weights:
    """Corpus figures that turn term frequencies into impacts."""

    documents: int
    length: int
    of_term: np.ndarray

    @classmethod
    def from_counts(cls, counts: dict[int, int], n_terms: int) -> "Weights":
        n = counts.get(_DOCUMENTS, 0)
        weights = [math.floor(1000 * math.log((2 * n + 2) / (2 * counts.get(t, 0) + 1))) for t in range(n_terms)]
        return cls(n, counts.get(_TERMS, 0), np.array(weights, np.int64))

    def impacts(self, terms: np.ndarray, frequencies: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Impact of each occurrence row, from its term, its frequency and its document's length."""
        damp = 25 + (75 * lengths * self.documents) // self.length
        return self.of_term[terms] * ((1_000_000_000 * frequencies) // (1000 * frequencies + 8 * damp))


class ImpactLists:
    """The impact lists of one group of documents, with direct access to any document's impact."""

    def __init__(self, terms: np.ndarray, rows: np.ndarray, impacts: np.ndarray, n_terms: int, n_rows: int):
        order = np.lexsort((-impacts, terms))
        self._rows, self._impacts = rows[order], impacts[order]
        self._bounds = np.searchsorted(terms[order], np.arange(n_terms + 1))
        self._direct = np.zeros((n_rows, n_terms), np.int64)
        self._direct[rows, terms] = impacts

    def search(self, query: Query, floor: "Best") -> None:
        """Offer ``floor`` every document of the group that can be among the best."""
        present = self._bounds[query.terms] < self._bounds[query.terms + 1]
        terms, repeats = query.terms[present], query.repeats[present]
        starts, ends = self._bounds[terms], self._bounds[terms + 1]
        seen = np.zeros(len(self._direct), bool)
        best, read, step = starts.copy(), starts.copy(), 4
        while len(terms):
            upto = np.minimum(read + step, ends)
            new = np.unique(np.concatenate([self._rows[a:b] for a, b in zip(read, upto)]))
            new = new[~seen[new]]
            seen[new] = True
            floor.offer(new, self._direct[np.ix_(new, terms)] @ repeats)
            # Each list's best position moves over all documents seen, also those met in other lists.
            best = np.maximum(best, upto)
            moving = np.flatnonzero(best < ends)
            while len(moving):
                moving = moving[seen[self._rows[best[moving]]]]
                best[moving] += 1
                moving = moving[best[moving] < ends[moving]]
            read, step = best.copy(), step * 2
            # A list seen to its end has no impact left to give; else the last seen one is the bound.
            bound = int(np.where(best < ends, self._impacts[best - 1], 0) @ repeats)
            if bound < floor.least or not (read < ends).any():
                return


class Best:
    """The k best documents of one query so far; equal scores go to the smaller id, null ids last."""

    def __init__(self, k: int):
        self.k, self.found, self.least = k, [], 1
        self.ids: pa.Array | None = None

    def offer(self, rows: np.ndarray, scores: np.ndarray) -> None:
        good = np.flatnonzero(scores >= self.least)
        if len(good) > self.k:
            kth = np.partition(scores[good], -self.k)[-self.k]
            good = good[scores[good] >= kth]
        if not len(good):
            return
        ids = self.ids.take(pa.array(rows[good])).to_pylist()
        self.found += [(-int(s), i is None, i) for s, i in zip(scores[good], ids)]
        self.found = sorted(self.found, key=lambda f: f[:2] + (() if f[1] else (f[2],)))[: self.k]
        if len(self.found) == self.k:
            self.least = -self.found[-1][0]


def ranked_documents(
    docs: DataFrame,
    queries: DataFrame,
    *,
    k: int = 10,
    id_column: str = "doc_id",
    query_id_column: str = "item_id",
    text_column: str = "text",
) -> DataFrame:
    """``(query id, rank, id, score)``: the ``k`` documents of highest score above 0 for every query row."""
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    id_type, query_type = rows.schema["id"].dataType, queries.schema[query_id_column].dataType
    shape = StructType([StructField(query_id_column, query_type), StructField("rank", IntegerType()), StructField(id_column, id_type), StructField("score", LongType())])
    result = spark.createDataFrame([], shape)
    asked = queries.select(F.col(query_id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    for block in _blocks(asked.toLocalIterator()):
        named = spark.createDataFrame([(n, i) for n, (i, _) in enumerate(block)], StructType([StructField("query", IntegerType()), StructField("query_id", query_type)]))
        found = _ranked_block(rows, [text for _, text in block], k).join(F.broadcast(named), "query")
        result = result.unionByName(found.select(F.col("query_id").alias(query_id_column), "rank", F.col("id").alias(id_column), "score"))
    return result


def _blocks(rows: Iterator) -> Iterator[list[tuple]]:
    block, size = [], 0
    for row in rows:
        block.append((row["id"], row["text"] or ""))
        size += len(block[-1][1])
        if size >= QUERY_BLOCK:
            yield block
            block, size = [], 0
    if block:
        yield block


def _ranked_block(rows: DataFrame, asked: list[str], k: int) -> DataFrame:
    """The best documents for one block of queries: ``query`` (its place in the block), ``rank``, ``id``, ``score``."""
    table = folding_table(LETTERS_AND_DIGITS)
    counted = [term_counts(text.encode(), table) for text in asked]
    numbers = {term: n for n, term in enumerate(sorted(set().union(*counted)))}
    queries = [Query(np.array([numbers[t] for t in c], np.int64), np.array(list(c.values()), np.int64)) for c in counted]
    index_schema = StructType([
        rows.schema["id"], StructField("length", LongType()),
        StructField("terms", ArrayType(IntegerType())), StructField("counts", ArrayType(IntegerType())),
    ])
    index = keep(rows.mapInArrow(_indexer(numbers, table), index_schema), "search-index")
    totals = index.select("length", "terms").mapInArrow(_frequencies(len(numbers)), "term int, n long").groupBy("term").agg(F.sum("n").alias("n"))
    weights = Weights.from_counts({row["term"]: row["n"] for row in totals.collect()}, len(numbers))
    found = index.where(F.size("terms") > 0).mapInArrow(
        _searcher(queries, weights, k), StructType([StructField("query", IntegerType()), rows.schema["id"], StructField("score", LongType())])
    )
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), F.col("id").asc_nulls_last())
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _indexer(numbers: dict[bytes, int], table: bytes):
    """Documents to their length and the query terms in them with frequencies."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ends, terms, counts = [], [0], [], []
            for text in texts(batch.column("text")):
                found = term_counts(text, table)
                lengths.append(found.total())
                for term in found.keys() & numbers.keys():
                    terms.append(numbers[term])
                    counts.append(found[term])
                ends.append(len(terms))
            offsets = pa.array(ends, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(lengths, pa.int64()),
                 pa.ListArray.from_arrays(offsets, pa.array(terms, pa.int32())), pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int32()))],
                ["id", "length", "terms", "counts"],
            )

    return index


def _frequencies(n_terms: int):
    """Documents per term of one task, with its documents that have terms and all their terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, documents, length = np.zeros(n_terms, np.int64), 0, 0
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            documents, length = documents + int((lengths > 0).sum()), length + int(lengths.sum())
            holding += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=n_terms)
        some = np.flatnonzero(holding)
        keys, values = np.append(some, [_DOCUMENTS, _TERMS]), np.append(holding[some], [documents, length])
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int32()), pa.array(values, pa.int64())], ["term", "n"])

    return count


def _searcher(queries: list[Query], weights: Weights, k: int):
    """The best documents of one task for every query, group by group."""
    n_terms = len(weights.of_term)
    group = max(64, GROUP_CELLS // max(1, n_terms))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, ids_type = [Best(k) for _ in queries], None
        for whole in batches:
            for start in range(0, whole.num_rows, group):
                batch = whole.slice(start, group)
                ids, ids_type = batch.column("id"), batch.column("id").type
                terms, counts = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
                sizes = batch.column("terms").value_lengths().to_numpy()
                lengths = np.repeat(batch.column("length").to_numpy(), sizes)
                lists = ImpactLists(terms, np.repeat(np.arange(len(sizes)), sizes), weights.impacts(terms, counts, lengths), n_terms, len(sizes))
                for query, floor in zip(queries, best):
                    floor.ids = ids
                    lists.search(query, floor)
        if ids_type is not None:
            rows = [(q, i, -s) for q, floor in enumerate(best) for s, _, i in floor.found]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], ids_type), pa.array([r[2] for r in rows], pa.int64())],
                ["query", "id", "score"],
            )

    return search
