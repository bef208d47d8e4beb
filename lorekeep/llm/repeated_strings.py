"""Exact repeats: every byte string of a given length that stands twice in the corpus, cut out.

Windows of the length asked for are grouped by hashes; no suffixes are sorted. A window that is alone
in its group leaves. What is still together after the last pass are exactly the repeated strings.

Not every window needs a row of its own. A window is looked up by the least hash among the grams in
it, and neighbouring windows with the same one travel as a single run. Runs that agree in full are
repeated as a whole. Only runs that share the gram but differ around it go on to the next pass,
which has longer grams and so shorter runs; in the last one a gram is a whole window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lorekeep.llm import bytetext
from lorekeep.llm.tables import id_type, keep

#: Share of the full length that each pass groups by.
DEPTHS = (0.5, 0.88, 1.0)

_PIECE = ["id", "version", "at"]
_RUNS = "version int, at long, gram long, whole long, own boolean, start long, count int"


def without_repeated_strings(docs: DataFrame, *, length: int = 200, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, n_bytes, n_removed, n_spans, kept)`` for every row of ``docs``.

    Each text is taken as UTF-8 bytes (null: none). A byte is removed if it lies in a string of
    ``length`` bytes that also starts anywhere else, in the same text or another; overlaps count.
    ``n_spans`` counts the runs of removed bytes and ``kept`` holds the others, as binary. Rows that
    repeat an id are texts of their own. A text shorter than ``length`` stays whole.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    kind = id_type(docs, id_column)
    texts = docs.select(F.col(id_column).cast(kind).alias("id"), F.hash(text).alias("version"), F.lit(0).cast("long").alias("at"), text.alias("body"))
    pieces, spans = texts.where(F.octet_length("body") >= length), []
    for depth in DEPTHS:
        gram = max(1, round(depth * length))
        repeated, unsettled = _sort_pass(pieces, gram, length)
        spans.append(repeated)
        if gram < length:
            wanted = unsettled.groupBy(*_PIECE).agg(F.collect_list(F.struct("start", "count")).alias("runs"))
            pieces = keep(_joined(pieces, wanted, "inner").mapInArrow(_cutter(length), f"id {kind}, version int, at long, body binary"), "pieces")
    covered = spans[0].unionByName(spans[1]).unionByName(spans[2])
    per_text = covered.groupBy("id", "version").agg(F.collect_list(F.struct("start", "end")).alias("runs")).withColumn("at", F.lit(0).cast("long"))
    done = _joined(texts, per_text, "left").mapInArrow(_remover, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
    return done.withColumnRenamed("id", id_column)


def _joined(pieces: DataFrame, runs: DataFrame, how: str) -> DataFrame:
    other = runs.select(F.col("id").alias("other"), F.col("version").alias("other_version"), F.col("at").alias("other_at"), "runs")
    same = F.col("id").eqNullSafe(F.col("other")) & (F.col("version") == F.col("other_version")) & (F.col("at") == F.col("other_at"))
    return pieces.join(other, same, how).select("id", "version", "at", "body", "runs")


def _sort_pass(pieces: DataFrame, gram: int, length: int) -> tuple[DataFrame, DataFrame]:
    """Spans of bytes known to be repeated, and runs of windows that the next pass must look at."""
    runs = pieces.mapInArrow(_runner(gram, length), f"id {id_type(pieces, 'id')}, {_RUNS}")
    groups = runs.groupBy("gram").agg(
        F.count("*").alias("runs"), F.bool_or("own").alias("alone_twice"), (F.min("whole") < F.max("whole")).alias("mixed")
    ).where("runs > 1 or alone_twice")
    live = keep(runs.join(groups, "gram"), "runs")
    spans = lambda rows: rows.select("id", "version", "start", (F.col("start") + F.col("count") + (length - 1)).alias("end"))
    if gram == length:
        return spans(live), live.where("false")
    alike = live.groupBy("gram", "whole").agg(F.count("*").alias("copies"), F.min(F.struct(*_PIECE, "start")).alias("first"))
    told = live.join(alike, ["gram", "whole"])
    repeated = spans(told.where("copies > 1"))
    one = F.col("first").eqNullSafe(F.struct(*_PIECE, "start"))
    return repeated, told.where((F.col("mixed") | F.col("alone_twice")) & one).select(*_PIECE, "start", "count")


def _slices(offsets: np.ndarray, length: int) -> Iterator[tuple[int, int]]:
    """Byte ranges that together hold every window once: a slice reaches into the next by a window less one."""
    for start in range(0, int(offsets[-1]), bytetext.SLICE):
        yield start, min(int(offsets[-1]), start + bytetext.SLICE + length - 1)


def _runner(gram: int, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = bytetext.text_bytes(batch.column("body"))
            for begin, end in _slices(offsets, length):
                part = data[begin:end]
                if len(part) < length:
                    continue
                hasher = bytetext.RangeHasher(part)
                grams = bytetext.mix(hasher.every(gram), 11)
                least = bytetext.least_of(grams, length - gram + 1)
                first, last = np.searchsorted(offsets, [begin, begin + len(least) - 1], "right") - 1
                inside = np.clip(offsets[first : last + 2], begin, begin + len(least))
                ends = np.repeat(offsets[first + 1 : last + 2], np.diff(inside)) - begin
                fits = np.arange(length, length + len(least)) <= ends
                new = np.ones(len(least), bool)
                new[1:] = (least[1:] != least[:-1]) | (ends[1:] != ends[:-1]) | (fits[1:] != fits[:-1])
                starts = np.flatnonzero(new)
                counts = np.diff(np.append(starts, len(least)))
                # A run goes on after its gram was left behind only if the same gram stands there again.
                again = (grams[: len(least)] == least) & ~np.append(new[1:], True)
                own = np.add.reduceat(again, starts, dtype=np.int64) > 0
                good = fits[starts]
                starts, counts, own = starts[good], counts[good], own[good]
                if not len(starts):
                    continue
                whole = bytetext.mix(hasher(starts, starts + counts + length - 1) + counts.astype(np.uint64), 12)
                row = np.searchsorted(offsets, starts + begin, "right") - 1
                picked = pa.array(row)
                at = batch.column("at").take(picked)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").take(picked), batch.column("version").take(picked), at,
                        pa.array(least[starts].view(np.int64)), pa.array(whole.view(np.int64)), pa.array(own),
                        pa.array(starts + begin - offsets[row] + at.to_numpy()), pa.array(counts.astype(np.int32)),
                    ],
                    ["id", "version", "at", "gram", "whole", "own", "start", "count"],
                )

    return run


def _cutter(length: int):
    """The bytes of each run's windows, as a piece of its own that starts ``at`` its place in the text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = bytetext.text_bytes(batch.column("body"))
            runs = batch.column("runs")
            row = pc.list_parent_indices(runs)
            flat = runs.flatten()
            start, count = (flat.field(k).to_numpy() for k in (0, 1))
            which = row.to_numpy()
            begin = offsets[which] + start - batch.column("at").to_numpy()[which]
            body = [data[b : b + n + length - 1].tobytes() for b, n in zip(begin, count)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(row), batch.column("version").take(row), pa.array(start), pa.array(body, pa.binary())],
                ["id", "version", "at", "body"],
            )

    return cut


def _remover(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = bytetext.text_bytes(batch.column("body"))
        runs = batch.column("runs").fill_null([])
        row = pc.list_parent_indices(runs).to_numpy()
        flat = runs.flatten()
        for first, last in bytetext.text_groups(offsets):
            size = int(offsets[last] - offsets[first])
            here = (row >= first) & (row < last)
            base = offsets[row[here]] - offsets[first]
            edge = np.bincount(base + flat.field(0).to_numpy()[here], minlength=size + 1)
            edge = edge - np.bincount(base + flat.field(1).to_numpy()[here], minlength=size + 1)
            gone = np.cumsum(edge[:size]) > 0
            bounds = offsets[first : last + 1] - offsets[first]
            total = np.concatenate([[0], np.cumsum(gone)])
            head = gone.copy()
            head[1:] &= ~gone[:-1]
            inner = bounds[:-1][bounds[:-1] < size]
            head[inner] = gone[inner]
            heads = np.concatenate([[0], np.cumsum(head)])
            left = data[offsets[first] : offsets[last]][~gone].tobytes()
            kept_at = (bounds - total[bounds]).astype(np.int64)
            kept = pa.Array.from_buffers(pa.large_binary(), last - first, [None, pa.py_buffer(kept_at), pa.py_buffer(left)]).cast(pa.binary())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").slice(first, last - first), pa.array(np.diff(bounds)), pa.array(np.diff(total[bounds])),
                    pa.array(np.diff(heads[bounds])), kept,
                ],
                ["id", "n_bytes", "n_removed", "n_spans", "kept"],
            )
