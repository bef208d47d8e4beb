"""Mixing sources to target weights: fixed-length blocks of words, drawn per output shard.

Each source is one long stream of words, its documents in a fixed pseudorandom order, cut into blocks.
A source's share of the mix is a number of blocks; how many of them each output shard takes of each
source is a multinomial draw. A pseudorandom permutation of the source's block numbers names the
blocks that fill its slots; each document finds the slots of its blocks by the inverse permutation, so
no table of slots is built or joined. No block comes twice before every block of its source came once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lorekeep.llm import bytetext
from lorekeep.llm.wordcols import spaced_words

#: Documents whose word counts one task sums up to find their places in the stream.
DOCUMENTS_PER_BUCKET = 10_000


def source_targets(sizes: Sequence[int], weights: Sequence[float], share: float, max_repeats: int) -> list[float]:
    """Words each source gives to a mix of ``share`` times all words, by weight.

    No source gives more than ``max_repeats`` times its size; what that leaves over goes to the
    others by weight, again and again until nobody is above.
    """
    targets, open_sources = [0.0] * len(sizes), set(range(len(sizes)))
    left = share * sum(sizes)
    while open_sources:
        total = sum(weights[k] for k in open_sources)
        full = {k for k in open_sources if left * weights[k] / total >= max_repeats * sizes[k]}
        if not full:
            for k in open_sources:
                targets[k] = left * weights[k] / total
            break
        for k in full:
            targets[k] = float(max_repeats * sizes[k])
        left -= sum(targets[k] for k in full)
        open_sources -= full
    return targets


class SourceMix:
    """A mix of ``docs``: its ``documents`` with their source's target, and the ``pieces`` it takes.

    Sources are ordered by name, null last, and take the ``weights`` in turn. A null or blank text has
    no words and gives nothing. Sources are few: one row for each passes through the driver. The same
    rows give the same mix whatever their order or partitioning.
    """

    def __init__(
        self, docs: DataFrame, *, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_repeats: int = 2, block_words: int = 128,
        blocks_per_shard: int = 8192, seed: int = 17, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
    ):
        text = F.col(text_column).cast("string")
        rows = docs.select(F.col(id_column).alias("id"), F.col(source_column).cast("string").alias("source"), text.alias("text"), spaced_words(text).alias("words"))
        rows = rows.select("id", "source", "text", F.size("words").cast("long").alias("size"), F.xxhash64("words").alias("content"))
        totals = rows.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
        totals.sort(key=lambda t: (t["source"] is None, (t["source"] or "").encode("utf-32-be")))
        sizes = [t["size"] for t in totals]
        targets = source_targets(sizes, [weights[k % len(weights)] for k in range(len(sizes))], share, max_repeats)

        known = [
            F.struct(F.lit(t["source"]).cast("string").alias("named"), F.lit(k).alias("number"), F.lit(t["size"]).cast("long").alias("source_size"), F.lit(target).alias("target"))
            for k, (t, target) in enumerate(zip(totals, targets))
        ]
        none = F.struct(F.lit("").alias("named"), F.lit(-1).alias("number"), F.lit(0).cast("long").alias("source_size"), F.lit(0.0).alias("target"))
        sources = docs.sparkSession.range(1).select(F.inline(F.array(*(known or [none]))))
        self.documents = rows.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("named"))).drop("named")

        buckets = max(1, math.ceil(sum(t["rows"] for t in totals) / DOCUMENTS_PER_BUCKET))
        counts = [math.ceil(size / block_words) for size in sizes]
        quotas = [min(max_repeats * n, round(n * target / size)) if size else 0 for n, target, size in zip(counts, targets, sizes)]
        slots = F.arrow_udf(_slot_finder(counts, quotas, blocks_per_shard, max_repeats, seed), _SLOTS)
        self.pieces = self._pieces(buckets, slots, block_words, seed)

    def _pieces(self, buckets: int, slots: Callable[..., Column], block_words: int, seed: int) -> DataFrame:
        """A row for each part of a document that lies in one block, and each slot which that block fills."""
        order = F.xxhash64("id", F.lit(seed))
        placed = self.documents.where("size > 0").withColumn("order", order).withColumn("bucket", F.pmod("order", F.lit(buckets)))
        starts = placed.groupBy("number", "bucket").agg(F.sum("size").alias("words_in_bucket")).select(
            "number", "bucket", (F.sum("words_in_bucket").over(Window.partitionBy("number").orderBy("bucket")) - F.col("words_in_bucket")).alias("bucket_start")
        )
        before = Window.partitionBy("number", "bucket").orderBy("order", "id", "content").rowsBetween(Window.unboundedPreceding, 0)
        start = F.col("bucket_start") + F.sum("size").over(before) - F.col("size")
        streamed = placed.join(starts, ["number", "bucket"]).withColumn("start", start)
        first_block, last_block = F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.col("size") - 1) / block_words)
        found = streamed.select("id", "source", "number", "size", "start", spaced_words(F.col("text")).alias("words"), slots("number", first_block, last_block).alias("filled"))
        # Every document has a block; the outer form spares a search for those without, which would find the slots twice.
        parts = found.select("id", "source", "number", "size", "start", "words", F.inline_outer("filled"))
        first = F.greatest(F.lit(0), F.col("block") * block_words - F.col("start")).cast("int")
        end = F.least(F.col("size"), (F.col("block") + 1) * block_words - F.col("start")).cast("int")
        cut = parts.withColumn("first_word", first).withColumn("n_words", end - first)
        text = F.array_join(F.slice("words", F.col("first_word") + 1, F.col("n_words")), " ")
        place = F.col("start") + F.col("first_word")
        # The text of a part is cut before its slots are listed, so that no row carries a whole document.
        texts = cut.select("id", "source", "number", "block", place.alias("place"), "first_word", "n_words", text.alias("text"), "slots")
        return texts.select(*[c for c in texts.columns if c != "slots"], F.inline("slots"))

    def blocks(self) -> DataFrame:
        """``(shard, slot, source, doc_ids, text)``: the mixed blocks, each of fixed length but a source's last.

        ``slot`` numbers the blocks of a shard, from 0; in that order its sources are mixed.
        """
        part = F.struct("place", "id", "text")
        whole = self.pieces.groupBy("shard", "slot").agg(F.first("source").alias("source"), F.array_sort(F.collect_list(part)).alias("parts"))
        return whole.select("shard", "slot", "source", F.col("parts.id").alias("doc_ids"), F.array_join("parts.text", " ").alias("text"))

    def taken(self) -> DataFrame:
        """``(id, size, source_size, target, taken)``: how many words the mix takes of each document.

        Rows that repeat an id within a source share one count between them.
        """
        used = self.pieces.groupBy(F.col("id").alias("used_id"), F.col("number").alias("used_number")).agg(F.sum("n_words").alias("taken"))
        rows = self.documents.select("id", "number", "size", "source_size", "target")
        joined = rows.join(used, F.col("id").eqNullSafe(F.col("used_id")) & (F.col("number") == F.col("used_number")), "left")
        return joined.select("id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def shard_counts(quotas: Sequence[int], blocks_per_shard: int, seed: int) -> Iterator[np.ndarray]:
    """How many blocks each output shard takes of each source.

    Each shard is a multinomial draw over what is left of the sources' quotas. What it draws of a
    source beyond its quota is drawn again from the others, so that the quotas are met exactly.
    """
    left, shard = np.array(quotas, np.int64), 0
    while left.any():
        random, taken, wanted = np.random.default_rng([seed, shard]), np.zeros_like(left), min(blocks_per_shard, int(left.sum()))
        while wanted:
            drawn = np.minimum(random.multinomial(wanted, left / left.sum()), left)
            left, taken, wanted = left - drawn, taken + drawn, wanted - int(drawn.sum())
        yield taken
        shard += 1


_SLOTS = "array<struct<block: long, slots: array<struct<shard: int, slot: long>>>>"


def _slot_finder(counts: Sequence[int], quotas: Sequence[int], blocks_per_shard: int, max_repeats: int, seed: int):
    """For runs of blocks of a source, the slots that each block fills: at most one in each turn through the source."""
    drawn = None

    def find(numbers: pa.Array, first_blocks: pa.Array, last_blocks: pa.Array) -> pa.Array:
        nonlocal drawn
        if drawn is None:
            # Each row is a source, each column a shard.
            drawn = np.array(list(shard_counts(quotas, blocks_per_shard, seed)), np.int64).reshape(-1, len(quotas)).T
        before, ends, shard_blocks = np.cumsum(drawn, 0) - drawn, np.cumsum(drawn), drawn.sum(0)
        size, quota = np.array(counts, np.int64), np.array(quotas, np.int64)

        first, last = first_blocks.to_numpy(), last_blocks.to_numpy()
        bounds = np.concatenate([[0], np.cumsum(last - first + 1)])
        number = np.repeat(numbers.to_numpy(), np.diff(bounds)).astype(np.int64)
        block = np.arange(bounds[-1]) - np.repeat(bounds[:-1] - first, np.diff(bounds))
        turns = [t * size[number] + permuted(block, size[number], seed * 1_000_003 + number * 101 + t, inverse=True) for t in range(max_repeats)]
        place = np.stack(turns, 1)
        inside = place < quota[number][:, None]
        source = np.broadcast_to(number[:, None], place.shape)[inside]
        place = place[inside] + (np.cumsum(quota) - quota)[source]
        cell = np.searchsorted(ends, place, "right")
        shard = cell - source * drawn.shape[1]
        within = before.ravel()[cell] + place - (ends - drawn.ravel())[cell]
        slot = permuted(within, shard_blocks[shard], seed * 1_000_033 + shard)

        offsets = np.concatenate([[0], np.cumsum(inside.sum(1))]).astype(np.int32)
        filled = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([pa.array(shard.astype(np.int32)), pa.array(slot)], ["shard", "slot"]))
        return pa.ListArray.from_arrays(bounds.astype(np.int32), pa.StructArray.from_arrays([pa.array(block), filled], ["block", "slots"]))

    return find


def permuted(index: np.ndarray, size: int | np.ndarray, key: int | np.ndarray, inverse: bool = False) -> np.ndarray:
    """The image of each ``index`` under a pseudorandom permutation of ``range(size)``, or under its inverse.

    A four-round Feistel network permutes the next power of four; an image outside the range is
    permuted again until it falls inside. Each index may have a ``size`` and a ``key`` of its own.
    """
    size, key = (np.broadcast_to(np.asarray(v, np.int64), index.shape) for v in (size, key))
    bits = np.frexp(np.maximum(size - 1, 0).astype(float))[1]
    half = np.maximum(1, (bits + 1) // 2).astype(np.uint64)
    out = index.astype(np.uint64)
    outside = np.arange(len(out))
    while len(outside):
        h, k = half[outside], key[outside]
        mask = (np.uint64(1) << h) - np.uint64(1)
        left, right = out[outside] >> h, out[outside] & mask
        for turn in range(4):
            if inverse:
                left, right = right ^ (bytetext.mix(left, k * 4 + 3 - turn) & mask), left
            else:
                left, right = right, left ^ (bytetext.mix(right, k * 4 + turn) & mask)
        out[outside] = (left << h) | right
        outside = outside[out[outside] >= size[outside].astype(np.uint64)]
    return out.astype(np.int64)
