"""The main text of web pages, by a linear-chain conditional random field over their text blocks.

A block's features are the tags, roles and names of the elements around it, and its own length, links
and punctuation. Whether a block belongs to the article is learned together with how the article
continues from block to block, so a short line between two paragraphs stays and a long comment below
them goes. Viterbi finds the likeliest choice for all blocks of a page at once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lorekeep.llm.languages import marginals
from lorekeep.llm.page_blocks import Block, read_blocks
from lorekeep.llm.page_layouts import LayoutMaker

TABLE_SIZE = 1 << 16
#: Characters of html whose blocks are decoded together in a task.
GROUP = 1 << 22
#: Pages longer than this are not among those whose sentences the training pages use.
SAMPLED_PAGE = 100_000


@dataclass
class BlockModel:
    """Learned weights: ``blocks`` by hashed feature and label, ``moves`` between labels; label 1 is the article."""

    blocks: np.ndarray
    moves: np.ndarray


class _Features:
    """Blocks of many pages as one run of feature numbers."""

    def __init__(self) -> None:
        self._known: dict[str, int] = {}
        self.features: list[int] = []
        self.starts: list[int] = []
        self.first: list[int] = [0]

    def add(self, blocks: list[Block]) -> None:
        known = self._known
        for block in blocks:
            self.starts.append(len(self.features))
            for name in block.features:
                number = known.get(name)
                if number is None:
                    number = known[name] = xxhash.xxh64_intdigest(name) % TABLE_SIZE
                self.features.append(number)
        self.first.append(len(self.starts))

    def arrays(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Feature numbers, each block's first feature, and each page's first block."""
        return np.array(self.features, np.int64), np.array(self.starts, np.int64), np.array(self.first, np.int64)


def viterbi(scores: np.ndarray, moves: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The best label of every block, for many pages at once; step ``t`` handles the ``t``-th block of each."""
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    heads, sizes = first[:-1][order], sizes[order]
    longest = int(sizes[0]) if len(sizes) else 0
    active = np.searchsorted(-sizes, -np.arange(longest), "left")
    total, came = scores.copy(), np.zeros(scores.shape, np.int64)
    for t in range(1, longest):
        at = heads[: active[t]] + t
        ways = total[at - 1][:, :, None] + moves
        came[at] = ways.argmax(1)
        total[at] += ways.max(1)
    labels = np.zeros(len(scores), np.int64)
    for t in range(longest - 1, -1, -1):
        at = heads[: active[t]] + t
        labels[at] = total[at].argmax(1)
        going_on = active[t + 1] if t + 1 < longest else 0
        labels[at[:going_on]] = came[at[:going_on] + 1, labels[at[:going_on] + 1]]
    return labels


def fit(pages: list[tuple[str, list[str]]], *, epochs: int = 8, batch: int = 64, seed: int = 3) -> BlockModel:
    """Learn from ``(html, article)`` pages, ``article`` being the article's blocks, by AdaGrad on the likelihood."""
    read, truth = _Features(), []
    for html, article in pages:
        blocks, left = read_blocks(html), Counter(article)
        read.add(blocks)
        for block in blocks:
            truth.append(int(left[block.text] > 0))
            left[block.text] -= 1
    features, starts, first = read.arrays()
    ends, labels = np.append(starts[1:], len(features)), np.eye(2)[np.array(truth, np.int64)]
    weights, moves = np.zeros((TABLE_SIZE, 2)), np.zeros((2, 2))
    weights_seen, moves_seen = np.full_like(weights, 1e-6), np.full_like(moves, 1e-6)
    random = np.random.default_rng(seed)
    for _ in range(epochs if len(truth) else 0):
        order = random.permutation(len(pages))
        for begin in range(0, len(order), batch):
            chosen = order[begin : begin + batch]
            at = np.concatenate([np.arange(first[p], first[p + 1]) for p in chosen])
            if not len(at):
                continue
            bounds = np.concatenate([[0], np.cumsum(np.diff(first)[chosen])])
            spans = ends[at] - starts[at]
            inner = np.concatenate([[0], np.cumsum(spans)])
            flat = features[np.arange(inner[-1]) - np.repeat(inner[:-1] - starts[at], spans)]
            found, expected = marginals(np.add.reduceat(weights[flat], inner[:-1], 0), moves, bounds)
            error = np.repeat(labels[at] - found, spans, 0)
            slope = np.stack([np.bincount(flat, error[:, k], TABLE_SIZE) for k in (0, 1)], 1) - 1e-3 * weights
            weights_seen += slope**2
            weights += 0.2 * slope / np.sqrt(weights_seen)
            after = np.setdiff1d(np.arange(len(at)), bounds)
            change = labels[at[after - 1]].T @ labels[at[after]] - expected
            moves_seen += change**2
            moves += 0.2 * change / np.sqrt(moves_seen)
    return BlockModel(weights, moves)


def learn_main_text(pages: DataFrame, *, sampled_pages: int = 200, training_pages: int = 1500, html_column: str = "html") -> BlockModel:
    """Fit on ``training_pages`` labelled layouts that use sentences of at most ``sampled_pages`` pages.

    The pages are those of at most ``SAMPLED_PAGE`` characters with the smallest hashes of their html.
    Only hashes are compared over all pages; copies of a page count once.
    """
    html = F.col(html_column).cast("string")
    short = pages.where(F.length(html) <= SAMPLED_PAGE).select(html.alias("html"), F.xxhash64(html).alias("hash"))
    last = short.select("hash").distinct().orderBy("hash").limit(sampled_pages).agg(F.max("hash")).first()[0]
    rows = short.where(F.col("hash") <= last).dropDuplicates(["hash"]).orderBy("hash").collect() if last is not None else []
    sentences = [b.text for row in rows for b in read_blocks(row["html"]) if 4 <= b.text.count(" ") <= 80]
    layouts = LayoutMaker(list(dict.fromkeys(sentences)))
    return fit([layouts.page() for _ in range(training_pages)])


def main_text(pages: DataFrame, model: BlockModel, *, keys: tuple[str, ...] = ("page_id", "url"), html_column: str = "html") -> DataFrame:
    """``(keys, text)`` for every row of ``pages``: the article's blocks, one a line.

    A page without html, or without a block of an article, has an empty text. Repeated rows repeat.
    """
    columns = [F.col(c).alias(f"key{n}") for n, c in enumerate(keys)]
    rows = pages.select(*columns, F.col(html_column).cast("string").alias("html"))
    shape = rows.drop("html").withColumn("text", F.lit("")).schema
    return rows.mapInArrow(_extractor(model), shape).withColumnsRenamed({f"key{n}": c for n, c in enumerate(keys)})


def _extractor(model: BlockModel):
    def decode(pages: list[list[Block]]) -> pa.Array:
        read = _Features()
        for blocks in pages:
            read.add(blocks)
        features, starts, first = read.arrays()
        labels = np.zeros(0, np.int64)
        if len(starts):
            labels = viterbi(np.add.reduceat(model.blocks[features], starts, 0), model.moves, first)
        return pa.array(["\n".join(b.text for b, label in zip(blocks, labels[a:]) if label) for blocks, a in zip(pages, first)], pa.string())

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, size, pages = 0, 0, []
            for at, html in enumerate(batch.column("html")):
                page = html.as_py() or ""
                pages.append(read_blocks(page))
                size += len(page)
                if size >= GROUP or at + 1 == batch.num_rows:
                    keys = batch.slice(first, len(pages)).columns[:-1]
                    yield pa.RecordBatch.from_arrays([*keys, decode(pages)], [*batch.schema.names[:-1], "text"])
                    first, size, pages = at + 1, 0, []

    return extract
