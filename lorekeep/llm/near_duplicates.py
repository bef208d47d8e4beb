"""Near-duplicate documents: every pair over a Jaccard threshold, as groups, without listing all pairs.

Each document's set of word shingles gets a signature of ``SYMBOLS`` minimum hashes, cut to
``BITS`` bits. Two sets with similarity ``s`` differ in about ``SYMBOLS * (1 - s)`` symbols, so a
signature distance can be named that practically no pair over the threshold exceeds. The signature
is split into chunks, so many that by the pigeonhole principle two signatures within that distance
agree on some chunk but for one symbol. Leaving out each symbol of a chunk in turn gives the keys
on which documents meet.

Documents with equal sets are one entry from the start. Documents that meet are first compared
with one partner only, the one they meet most often among the hubs of their keys: a key's hub is the
document that meets most others on all its keys, which is the original among its copies. What that
leaves apart is compared with one entry of the largest group on each key. Only what is still apart
then is compared pair by pair, but for documents with so many shingles of their own that no partner
can reach the threshold. Links always rest on the full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lorekeep.llm import bytetext
from lorekeep.llm.components import connected_components
from lorekeep.llm.tables import id_type, keep

SYMBOLS = 64
BITS = 16
#: Standard deviations of the signature distance that a pair at the threshold may lie above its mean.
MARGIN = 5.3
#: Hash classes by which shingles are counted to bound an intersection.
CLASSES = 64


def near_duplicates(
    docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """``(id, n_shingles, component_id, kept)`` for every row of ``docs``.

    Two documents are linked when ``100 * |A & B| >= percent * |A | B|`` for their sets of distinct
    shingles of ``shingle_words`` words (white-space separated, A-Z lower-cased; a text with fewer
    words is one shingle). ``component_id`` is the smallest id reachable over links and ``kept``
    marks the document that carries it. A text that is null or without words has an empty set and
    is linked with nothing. Rows without an id stay alone: their component is null and they are
    kept. Rows repeating an id share its component. Other columns of ``docs`` play no part.
    """
    kind = id_type(docs, id_column)
    rows = docs.select(F.col(id_column).cast(kind).alias("id"), F.col(text_column).cast("string").alias("text"))
    signed = keep(rows.mapInArrow(_signer(shingle_words), f"id {kind}, {_SIGNED}"), "signatures")
    alike = signed.where("id is not null and n_shingles > 0").groupBy("digest", "check", "n_shingles")
    entries = alike.agg(F.min("id").alias("entry"), F.first("signature").alias("signature"))
    entries = keep(entries, "signature-entries")

    meetings = keep(_meetings(entries, _chunks(percent)), "meetings")
    names = meetings.select(F.col("entry").alias("id")).distinct()
    met = rows.join(names, "id", "left_semi").mapInArrow(_shingler(shingle_words), f"id {kind}, shingles array<long>")
    sets = keep(met.dropDuplicates(["id"]), "shingle-sets")

    partner = meetings.where("entry <> hub").groupBy("entry", "hub").count().groupBy("entry")
    near = partner.agg(F.max_by("hub", F.struct("count", "hub")).alias("other"))
    links = keep(_verified(near.select(F.col("other").alias("a"), F.col("entry").alias("b")), sets, percent), "links")
    open_keys = _open_keys(meetings, connected_components(links))
    room = _room(open_keys, sets, percent)
    links = keep(links.unionByName(_verified(_samples(open_keys, room, percent), sets, percent)), "links")
    open_keys = _open_keys(open_keys, connected_components(links))
    links = links.unionByName(_verified(_still_apart(open_keys, room, percent), sets, percent))

    groups = connected_components(links).select(F.col("node").alias("entry"), "component")
    found = (
        signed.join(entries.drop("signature"), ["digest", "check", "n_shingles"], "left")
        .join(groups, "entry", "left")
        .select("id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component", "entry")).alias("component"))
    )
    component = F.coalesce("component", "id")
    return found.select(
        F.col("id").alias(id_column),
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )


def without_near_duplicates(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """One row of ``docs`` for each group of near-duplicates: that with the smallest id, null ids last.

    Texts that share an id, or have none, are told apart. Of rows that repeat both id and text one is
    kept. Texts without words are alike only if their ids are too.
    """
    text = F.col(text_column).cast("string")
    named = docs.select(F.xxhash64(F.col(id_column), text).alias("version"), F.col(id_column).alias("id"), text.alias("text"), F.struct("*").alias("row"))
    groups = near_duplicates(named, id_column="version", text_column="text", **options).select("version", "component_id")
    order = F.struct(F.col("id").isNull(), "id", "version")
    ids = named.select("version", "id").distinct()
    chosen = groups.join(ids, "version").groupBy("component_id").agg(F.min_by("version", order).alias("version"))
    return named.join(chosen.select("version"), "version", "left_semi").dropDuplicates(["version"]).select("row.*")


def _chunks(percent: int) -> list[list[int]]:
    """Symbol positions of each chunk, so many chunks that one has at most a single difference."""
    differ = 1 - percent / 100
    distance = math.ceil(SYMBOLS * differ + MARGIN * math.sqrt(SYMBOLS * differ * (1 - differ)))
    count = max(1, min(SYMBOLS // 2, distance // 2 + 1))
    return [list(range(SYMBOLS))[k::count] for k in range(count)]


def _keys(chunks: list[list[int]]) -> Column:
    """For each chunk, a hash of its symbols with each one left out in turn."""
    symbol = lambda at: F.element_at("signature", at + 1)
    return F.array(*[F.xxhash64(F.lit(out), *[symbol(at) for at in chunk if at != out]) for chunk in chunks for out in chunk])


def _meetings(entries: DataFrame, chunks: list[list[int]]) -> DataFrame:
    """``(key, entry, hub)``: entries on keys that several share, with the key's hub."""
    keyed = entries.select("entry", F.explode(_keys(chunks)).alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("holders")).where("holders > 1")
    met = keep(keyed.join(shared, "key"), "shared-keys")
    weight = met.groupBy("entry").agg(F.sum("holders").alias("weight"))
    hubs = met.join(weight, "entry").groupBy("key").agg(F.max_by("entry", F.struct("weight", "entry")).alias("hub"))
    return met.select("key", "entry").join(hubs, "key")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs(a, b)`` whose full sets reach the threshold."""
    first = sets.select(F.col("id").alias("a"), F.col("shingles").alias("left_set"))
    second = sets.select(F.col("id").alias("b"), F.col("shingles").alias("right_set"))
    both = F.size(F.array_intersect("left_set", "right_set"))
    joined = pairs.join(first, "a").join(second, "b")
    counted = joined.select("a", "b", both.alias("both"), (F.size("left_set") + F.size("right_set")).alias("total"))
    return counted.where(100 * F.col("both") >= percent * (F.col("total") - F.col("both"))).select("a", "b")


def _open_keys(meetings: DataFrame, groups: DataFrame) -> DataFrame:
    """``(key, entry, component, largest)`` on keys where several groups meet, ``largest`` being the one with most entries."""
    grouped = meetings.select("key", "entry").join(groups.withColumnRenamed("node", "entry"), "entry", "left")
    grouped = grouped.select("key", "entry", F.coalesce("component", "entry").alias("component"))
    largest = (
        grouped.groupBy("key", "component").count().groupBy("key")
        .agg(F.max_by("component", F.struct("count", "component")).alias("largest"), F.count("*").alias("groups"))
        .where("groups > 1").select("key", "largest")
    )
    return keep(grouped.join(largest, "key"), "open-keys")


def _room(open_keys: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``(entry, n, common, profile)`` of the entries that could reach the threshold with some other.

    A shingle that no other set holds can't be part of an intersection. The others are counted by
    hash class, as two sets share at most the smaller count of each class.
    """
    unsettled = sets.join(open_keys.select(F.col("entry").alias("id")).distinct(), "id", "left_semi")
    alone = (
        unsettled.select("id", F.explode("shingles").alias("shingle")).groupBy("shingle")
        .agg(F.min("id").alias("id"), F.count("*").alias("holders")).where("holders = 1")
        .groupBy("id").agg(F.collect_list("shingle").alias("alone"))
    )
    room = unsettled.join(alone, "id", "left").mapInArrow(_profiler, f"entry {id_type(sets, 'id')}, n int, common int, profile array<int>")
    return keep(room.where(100 * F.col("common") >= percent * F.col("n")), "room")


_SEEKING = ("entry", "component", "n", "common", "profile")


def _possible(percent: int) -> Column:
    """Whether two sets, one in columns that end in ``_a``, may share enough to make up ``percent`` of their union."""
    most = sum(F.least(F.get("profile", F.lit(k)), F.get("profile_a", F.lit(k))) for k in range(CLASSES))
    needed = percent * (F.col("n") + F.col("n_a"))
    return ((100 + percent) * F.least("common", "common_a") >= needed) & ((100 + percent) * most >= needed)


def _samples(open_keys: DataFrame, room: DataFrame, percent: int) -> DataFrame:
    """Pairs of each entry with one entry of the largest group on each of its keys, another one on every key.

    An entry that differs too much from a group's hub is mostly linked with many others of that group.
    One such link settles it, so that it need not be compared with all of them.
    """
    ready = open_keys.join(room, "entry")
    order = F.xxhash64("key", "entry")
    sample = ready.where("component = largest").groupBy("key").agg(F.max_by(F.struct(*[F.col(c).alias(f"{c}_a") for c in _SEEKING]), order).alias("sample"))
    pairs = ready.where("component <> largest").join(sample.select("key", "sample.*"), "key").where(_possible(percent))
    return pairs.select(F.least("entry_a", "entry").alias("a"), F.greatest("entry_a", "entry").alias("b")).distinct()


def _still_apart(open_keys: DataFrame, room: DataFrame, percent: int) -> DataFrame:
    """Pairs that meet, lie in different groups so far, and could reach the threshold.

    What a set can share gives it a range of sizes in which its partners must lie, narrow if it has
    many shingles of its own; sets are joined on key and size, so that near copies which differ too
    much are never compared. On each key only entries outside the key's largest group look for
    partners, as every open pair has one.
    """
    ready = open_keys.join(room, "entry").withColumn("size", _size_class(F.col("n")))
    smallest, largest_size = F.col("n") * percent / 100, F.col("common") * (100 + percent) / percent - F.col("n") + 0.001
    sizes = F.explode(F.sequence(_size_class(smallest), F.greatest(_size_class(smallest), _size_class(largest_size))))
    seeking = ready.where("component <> largest").select("key", sizes.alias("size"), *[F.col(c).alias(f"{c}_a") for c in _SEEKING])
    once = (F.col("component") == F.col("largest")) | (F.col("entry_a") < F.col("entry"))
    pairs = seeking.join(ready, ["key", "size"]).where((F.col("component") != F.col("component_a")) & once & _possible(percent))
    return pairs.select(F.least("entry_a", "entry").alias("a"), F.greatest("entry_a", "entry").alias("b")).distinct()


def _size_class(n: Column) -> Column:
    """Number of the size class of a set; each class is 2 % wider than the one before."""
    return F.floor(F.log(F.greatest(n, F.lit(1.0)) + 1e-6) / math.log(1.02)).cast("int")


_SIGNED = "n_shingles long, digest long, check long, signature array<int>"


def _sets(batch: pa.RecordBatch, size: int) -> Iterator[tuple[int, int, list[np.ndarray]]]:
    """Sorted distinct shingles of each text, for runs of texts."""
    data, offsets = bytetext.text_bytes(batch.column("text"))
    for first, last in bytetext.text_groups(offsets):
        start = offsets[first]
        _, _, hashes, begins = bytetext.words(data[start : offsets[last]], offsets[first : last + 1] - start, True)
        found, bounds = bytetext.shingles(hashes, begins, size)
        yield first, last, [np.unique(found[bounds[k] : bounds[k + 1]]) for k in range(last - first)]


def _signer(size: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, sets in _sets(batch, size):
                counts = np.array([len(s) for s in sets], np.int64)
                some = counts > 0
                begins = (np.cumsum(counts) - counts)[some]
                every = np.concatenate(sets)
                digest, check = np.zeros((2, len(sets)), np.uint64)
                signature = np.zeros((len(sets), SYMBOLS), np.int32)
                if len(every):
                    digest[some] = np.add.reduceat(bytetext.mix(every, 101), begins)
                    check[some] = np.add.reduceat(bytetext.mix(every, 102), begins)
                    for k in range(SYMBOLS):
                        odd = bytetext.mix(np.array([k], np.uint64), 103)[0] | np.uint64(1)
                        least = np.minimum.reduceat((every ^ (every >> np.uint64(29)) ^ odd) * odd, begins)
                        signature[some, k] = (bytetext.mix(least) & np.uint64((1 << BITS) - 1)).astype(np.int32)
                lists = pa.ListArray.from_arrays(
                    np.arange(0, signature.size + 1, SYMBOLS, dtype=np.int32), pa.array(signature.ravel())
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(first, last - first), pa.array(counts), pa.array(digest.view(np.int64)), pa.array(check.view(np.int64)), lists],
                    ["id", "n_shingles", "digest", "check", "signature"],
                )

    return sign


def _shingler(size: int):
    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, sets in _sets(batch, size):
                bounds = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
                lists = pa.ListArray.from_arrays(bounds, pa.array(np.concatenate(sets).view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(first, last - first), lists], ["id", "shingles"])

    return shingle


def _profiler(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each set's size, and its shingles that other sets hold too: how many, and how many of each hash class."""
    for batch in batches:
        every, alone = batch.column("shingles"), batch.column("alone").fill_null([])
        sizes = every.value_lengths().to_numpy()
        profile = np.zeros((len(batch), CLASSES), np.int32)
        for lists, sign in ((every, 1), (alone, -1)):
            row = np.repeat(np.arange(len(batch)), lists.value_lengths().to_numpy())
            kind = (lists.flatten().to_numpy().view(np.uint64) % np.uint64(CLASSES)).astype(np.int64)
            profile += sign * np.bincount(row * CLASSES + kind, minlength=profile.size).reshape(profile.shape).astype(np.int32)
        bounds = np.arange(0, profile.size + 1, CLASSES, dtype=np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(sizes.astype(np.int32)), pa.array(profile.sum(1).astype(np.int32)), pa.ListArray.from_arrays(bounds, pa.array(profile.ravel()))],
            ["entry", "n", "common", "profile"],
        )
