"""Fuzzy passages: long stretches of text that stand in several documents with small changes.

Documents meet on seeds, all runs of ``SEED_WORDS`` words. Where at most a fifth of a passage's words
are replaced, added or left out, four in a row are always untouched. Equal texts count as one; of the
others, all that hold a seed are compared with each other. The seeds two documents share are chained: matches in the same order in both, where words skipped between them
cost. A Fenwick tree gives each match its best predecessor. The stretches that a chain spans are then
aligned word by word, and grown at both ends, over changed words too where the passage needs them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lorekeep.llm import bytetext
from lorekeep.llm.tables import keep
from lorekeep.llm.wordcols import spaced_words

SEED_WORDS = 4
#: Cost of a skipped word on either side, in matched words: stretches far apart stay passages of their own.
GAP_COST = 1.0

_DOC = ["id", "version"]


def fuzzy_passages(
    docs: DataFrame, *, min_words: int = 50, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``(id, first_word, n_words, other_id, other_first_word, similarity)`` per repeated passage.

    A passage has at least ``min_words`` words (white-space separated, A-Z lower-cased) of which
    ``percent`` stand in the same order in the other document, four of them in a row somewhere. Every
    two different texts that share one are listed, both ways. Equal texts are one: the smallest id has their passages, and each of the
    others is linked with it over its whole length. Null and short texts have none, rows without an
    id are ignored.
    """
    text = F.col(text_column).cast("string")
    rows = docs.where(F.col(id_column).isNotNull() & text.isNotNull()).select(F.col(id_column).cast("long").alias("id"), F.hash(text).alias("version"), text.alias("text"))
    named = rows.select("id", F.md5("text").alias("digest"), F.size(spaced_words(F.col("text"))).alias("n_words")).where(F.col("n_words") >= min_words)
    originals = named.groupBy("digest").agg(F.min("id").alias("other_id"))
    copies = keep(named.join(originals, "digest").where("id <> other_id").select("id", "n_words", "other_id", "digest").distinct(), "equal-texts")
    texts = rows.join(copies.select("id", "digest"), (rows["id"] == copies["id"]) & (F.md5(rows["text"]) == copies["digest"]), "left_anti")

    seeds = texts.mapInArrow(_seeder(min_words * percent // 100), "id long, version int, place int, seed long")
    doc = F.struct(*_DOC)
    shared = seeds.groupBy("seed").agg(F.min(doc).alias("first"), F.max(doc).alias("last")).where("first <> last").select("seed")
    held = keep(seeds.join(shared, "seed"), "shared-seeds")
    others = held.select("seed", F.struct(*_DOC, "place").alias("other"))
    met = held.join(others, "seed").where("(id, version) < (other.id, other.version)").drop("seed")
    whole = lambda one, other: copies.select(F.col(one).alias("id"), F.lit(0).alias("first_word"), "n_words", F.col(other).alias("other_id"), F.lit(0).alias("other_first_word"), F.lit(1.0).alias("similarity"))
    found = _passages(texts, met, min_words, percent).drop("version").unionByName(whole("id", "other_id")).unionByName(whole("other_id", "id"))
    return found.withColumnsRenamed({"id": id_column, "other_id": f"other_{id_column}"}).distinct()


def _passages(texts: DataFrame, met: DataFrame, min_words: int, percent: int) -> DataFrame:
    """Passages around the seeds on which documents met: ``(id, version, place, other)``."""
    pairs = met.groupBy(*_DOC, F.col("other.id").alias("other_id"), F.col("other.version").alias("other_version")).agg(
        F.collect_set(F.struct("place", F.col("other.place").alias("other_place"))).alias("matches")
    )
    chains = keep(pairs.mapInArrow(_chainer, _CHAINS), "chains")

    sides = chains.select(F.explode(F.array(
        F.struct(*_DOC, F.struct("chain", F.lit(0).alias("side"), F.col("start").alias("start"), F.col("end").alias("end")).alias("part")),
        F.struct(F.col("other_id").alias("id"), F.col("other_version").alias("version"), F.struct("chain", F.lit(1).alias("side"), F.col("other_start").alias("start"), F.col("other_end").alias("end")).alias("part")),
    )).alias("s")).select("s.*")
    wanted = sides.groupBy(*_DOC).agg(F.collect_list("part").alias("parts"))
    words = texts.join(wanted, _DOC).mapInArrow(_cutter(min_words), "chain long, side int, before binary, words binary, after binary")
    part = F.struct("before", "words", "after")
    both = words.groupBy("chain").agg(F.first(F.when(F.col("side") == 0, part), True).alias("one"), F.first(F.when(F.col("side") == 1, part), True).alias("two"))
    aligned = both.mapInArrow(_aligner(min_words, percent), "chain long, before int, after int, similarity double")
    found = chains.join(aligned, "chain").where(100 * F.col("similarity") >= percent)
    place = lambda start, end: (F.col(start) - F.col("before"), F.col(end) - F.col(start) + F.col("before") + F.col("after"))
    (here, size), (there, other_size) = place("start", "end"), place("other_start", "other_end")
    row = lambda *values: F.struct(*[v.alias(name) for v, name in zip(values, ("id", "version", "first_word", "n_words", "other_id", "other_first_word", "similarity"))])
    both_ways = F.array(
        row(F.col("id"), F.col("version"), here, size, F.col("other_id"), there, F.col("similarity")),
        row(F.col("other_id"), F.col("other_version"), there, other_size, F.col("id"), here, F.col("similarity")),
    )
    return found.select(F.inline(both_ways)).where(F.col("n_words") >= min_words)


_CHAINS = "id long, version int, other_id long, other_version int, chain long, start int, end int, other_start int, other_end int"


def _seeder(least: int):
    """Every seed of the texts that have ``least`` words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = bytetext.text_bytes(batch.column("text"))
            for begin, end in bytetext.text_groups(offsets):
                _, _, hashes, first = bytetext.words(data[offsets[begin] : offsets[end]], offsets[begin : end + 1] - offsets[begin], True)
                found, bounds = bytetext.shingles(hashes, first, SEED_WORDS)
                text = np.repeat(np.arange(end - begin), np.diff(bounds))
                chosen = np.flatnonzero(np.diff(first)[text] >= max(least, SEED_WORDS))
                picked = pa.array(text[chosen] + begin)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(picked), batch.column("version").take(picked), pa.array((chosen - bounds[text[chosen]]).astype(np.int32)), pa.array(found[chosen].view(np.int64))],
                    ["id", "version", "place", "seed"],
                )

    return run


def chain(here: np.ndarray, there: np.ndarray) -> list[tuple[int, int, int, int]]:
    """Word ranges ``(start, end, other_start, other_end)`` of the best chains of seed matches.

    Matches on one diagonal that follow each other are one step. A chain's score is the words its
    steps cover less ``GAP_COST`` for each word between them on either side. As that cost is linear,
    the best predecessor is a maximum over all steps that end earlier in the other document.
    """
    order = np.lexsort((there, here))
    here, there = here[order], there[order]
    new = np.append(True, (np.diff(here) != np.diff(there)) | (np.diff(here) > SEED_WORDS))
    at = np.flatnonzero(new)
    last = np.append(at[1:], len(here)) - 1
    steps = np.stack([here[at], here[last] + SEED_WORDS, there[at], there[last] + SEED_WORDS], 1).tolist()
    ranks = {value: k + 1 for k, value in enumerate(sorted({s[3] for s in steps}))}
    ends = sorted(ranks)
    tree: list[tuple[float, int]] = [(float("-inf"), -1)] * (len(ranks) + 1)
    score, previous = [0.0] * len(steps), [-1] * len(steps)
    waiting = sorted(range(len(steps)), key=lambda k: steps[k][1])
    entered = 0
    for k, (start, end, other_start, other_end) in enumerate(steps):
        while entered < len(steps) and steps[waiting[entered]][1] <= start:
            done = waiting[entered]
            entry, spot = (score[done] + GAP_COST * (steps[done][1] + steps[done][3]), done), ranks[steps[done][3]]
            while spot < len(tree):
                tree[spot] = max(tree[spot], entry)
                spot += spot & -spot
            entered += 1
        best, spot = (float("-inf"), -1), int(np.searchsorted(ends, other_start, "right"))
        while spot:
            best = max(best, tree[spot])
            spot -= spot & -spot
        gain = best[0] - GAP_COST * (start + other_start)
        score[k] = end - start + max(0.0, gain)
        previous[k] = best[1] if gain > 0 else -1
    chains, used = [], [False] * len(steps)
    for k in sorted(range(len(steps)), key=lambda k: -score[k]):
        if used[k]:
            continue
        head = k
        used[k] = True
        while previous[head] >= 0 and not used[previous[head]]:
            head = previous[head]
            used[head] = True
        chains.append((steps[head][0], steps[k][1], steps[head][2], steps[k][3]))
    return chains


def _chainer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("matches")
        flat, bounds = lists.flatten(), np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
        here, there = flat.field(0).to_numpy(), flat.field(1).to_numpy()
        rows = [(k, *c) for k in range(len(lists)) for c in chain(here[bounds[k] : bounds[k + 1]], there[bounds[k] : bounds[k + 1]])]
        if not rows:
            continue
        table = np.array(rows, np.int64)
        picked = pa.array(table[:, 0])
        ids = [batch.column(c).take(picked) for c in ("id", "version", "other_id", "other_version")]
        key = np.zeros(len(table), np.uint64)
        for k, values in enumerate([*[c.to_numpy() for c in ids], *table[:, 1:].T]):
            key = bytetext.mix(key + values.astype(np.int64).view(np.uint64), k)
        yield pa.RecordBatch.from_arrays(
            [*ids, pa.array(key.view(np.int64)), *[pa.array(c.astype(np.int32)) for c in table[:, 1:].T]],
            ["id", "version", "other_id", "other_version", "chain", "start", "end", "other_start", "other_end"],
        )


def _cutter(margin: int):
    """Word hashes of each wanted stretch, and of up to ``margin`` words before and after it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = bytetext.text_bytes(batch.column("text"))
            parts = batch.column("parts")
            row = pc.list_parent_indices(parts).to_numpy()
            chain_id, side, start, end = (parts.flatten().field(k).to_numpy() for k in range(4))
            for begin, stop in bytetext.text_groups(offsets):
                _, _, hashes, first = bytetext.words(data[offsets[begin] : offsets[stop]], offsets[begin : stop + 1] - offsets[begin], True)
                mine = np.flatnonzero((row >= begin) & (row < stop))
                low, high = first[row[mine] - begin], first[row[mine] - begin + 1]
                a, b = low + start[mine], low + end[mine]
                piece = lambda x, y: pa.array([hashes[i:j].tobytes() for i, j in zip(x, y)], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(chain_id[mine]), pa.array(side[mine]), piece(np.maximum(low, a - margin), a), piece(a, b), piece(b, np.minimum(high, b + margin))],
                    ["chain", "side", "before", "words", "after"],
                )

    return run


def common_words(one: np.ndarray, two: np.ndarray) -> int:
    """Length of the longest common subsequence within a band around the diagonal."""
    if len(one) == len(two) and (one == two).all():
        return len(one)
    band = 32 + abs(len(one) - len(two))
    padded = np.concatenate([np.zeros(band, np.uint64), two, np.zeros(2 * band + len(one), np.uint64)])
    inside = np.zeros(len(padded), bool)
    inside[band : band + len(two)] = True
    best = np.zeros(2 * band + 2, np.int64)
    for k, word in enumerate(one):
        window = slice(k, k + 2 * band + 1)
        met = (padded[window] == word) & inside[window]
        best[:-1] = np.maximum.accumulate(np.maximum(best[:-1] + met, best[1:]))
        best[-1] = best[-2]
    return int(best.max())


def common_starts(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """For each pair of rows and each length, how many words the first that many of both have in the same order."""
    count, size = one.shape
    row, found = np.zeros((count, size + 1), np.int16), np.zeros((count, size + 1), np.int16)
    for k in range(size):
        row[:, 1:] = np.maximum(row[:, 1:], row[:, :-1] + (two == one[:, k : k + 1]))
        np.maximum.accumulate(row, 1, out=row)
        found[:, k + 1] = row[:, k + 1]
    return found


def grown(common: np.ndarray, sizes: np.ndarray, ends: list[tuple[np.ndarray, np.ndarray, np.ndarray]], min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words to add before and after each stretch, and the similarity then.

    A stretch has ``common`` words in both documents and a size in each. Its ``ends`` are the words
    before it, nearest first, and those after it: a matrix for each document, and how many words both
    have. It grows over equal words. If it is too short then, it takes in changed ones: of all
    ways to reach ``min_words`` the most similar one.
    """
    within = [np.arange(one.shape[1]) < room[:, None] for one, _, room in ends]
    before, after = (np.cumprod((one == two) & inside, 1).sum(1) for (one, two, _), inside in zip(ends, within))
    least, most = sizes.min(0), sizes.max(0)
    similarity = (common + before + after) / (most + before + after)
    short = np.flatnonzero(least + before + after < min_words)
    if len(short):
        first, last = (common_starts(one[short], two[short]) for one, two, _ in ends)
        steps = np.arange(first.shape[1])
        added = steps[:, None] + steps
        share = (common[short, None, None] + first[:, :, None] + last[:, None, :]) / (most[short, None, None] + added)
        rooms = [room[short, None] for _, _, room in ends]
        share[(least[short, None, None] + added < min_words) | (steps > rooms[0])[:, :, None] | (steps > rooms[1])[:, None, :]] = 0
        best = share.reshape(len(short), -1).argmax(1)
        before[short], after[short] = np.divmod(best, len(steps))
        similarity[short] = share.reshape(len(short), -1)[np.arange(len(short)), best]
    return before, after, similarity


def _end_words(column: pa.Array, width: int, backwards: bool) -> tuple[np.ndarray, np.ndarray]:
    """The first, or last, ``width`` words of each row as a matrix filled up with zeros, and how many there are."""
    data, offsets = bytetext.text_bytes(column)
    flat, bounds = np.append(np.frombuffer(data.tobytes(), np.uint64), np.uint64(0)), offsets // 8
    room, step = np.minimum(np.diff(bounds), width), np.arange(width)
    at = bounds[1:, None] - 1 - step if backwards else bounds[:-1, None] + step
    return flat[np.where(step < room[:, None], at, len(flat) - 1)], room


#: Stretches that are grown at once.
_STRETCHES = 500


def _aligner(min_words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(k, _STRETCHES) for whole in batches for k in range(0, len(whole), _STRETCHES)):
            sides = [dict(zip(("before", "words", "after"), batch.column(c).flatten())) for c in ("one", "two")]
            words = [side["words"].to_pylist() for side in sides]
            common = np.array([len(a) // 8 if a == b else common_words(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)) for a, b in zip(*words)])
            sizes = np.array([[len(w) // 8 for w in side] for side in words])
            ends = []
            for name in ("before", "after"):
                (one, room), (two, other_room) = (_end_words(side[name], min_words, name == "before") for side in sides)
                ends.append((one, two, np.minimum(room, other_room)))
            before, after, similarity = grown(common, sizes, ends, min_words)
            chosen = np.flatnonzero(100 * similarity >= percent)
            yield pa.RecordBatch.from_arrays(
                [batch.column("chain").take(pa.array(chosen)), pa.array(before[chosen].astype(np.int32)), pa.array(after[chosen].astype(np.int32)), pa.array(similarity[chosen])],
                ["chain", "before", "after", "similarity"],
            )

    return run
