"""Language of each word and document, by a linear-chain conditional random field.

A word's features are itself, its first and last letters and the letter triples in it, hashed into
one weight table. Transitions between the languages of neighbouring words are learned with them, on
sequences spliced from documents of different languages, so that text which switches language midway
is labelled piece by piece. Forward-backward gives each word's probabilities; a document's language
is the one with the highest mean over its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lorekeep.llm import bytetext
from lorekeep.llm.tables import id_type

TABLE_SIZE = 1 << 17
AFFIXES = (1, 2, 3, 4)
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Learned weights: ``words`` by hashed feature and language, ``moves`` from language to language."""

    languages: list[str]
    words: np.ndarray
    moves: np.ndarray


def word_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers of the words of texts: per byte, per word (a row each), the words' starts, each text's first word.

    The last table row, ``TABLE_SIZE``, stands for no feature.
    """
    starts, ends, hashes, first = bytetext.words(data, offsets, True)
    codes = data.astype(np.uint32)
    codes[(data >= 65) & (data <= 90)] += 32
    codes[(data <= 13) & (data >= 9)] = 32
    before, after = np.full((2, len(data)), 32, np.uint32)
    before[1:], after[:-1] = codes[:-1], codes[1:]
    bounds = offsets[:-1][np.diff(offsets) > 0]
    before[bounds] = 32
    after[offsets[1:][np.diff(offsets) > 0] - 1] = 32
    triple = ((before * np.uint32(65_599) + codes) * np.uint32(65_599) + after) * np.uint32(2_654_435_761)
    by_byte = (triple >> np.uint32(15)).astype(np.int64)
    by_byte[codes == 32] = TABLE_SIZE
    hasher = bytetext.RangeHasher(data, True)
    columns = [hashes]
    for k, size in enumerate(AFFIXES):
        columns.append(bytetext.mix(hasher(starts, np.minimum(starts + size, ends)), 20 + k))
        columns.append(bytetext.mix(hasher(np.maximum(ends - size, starts), ends), 40 + k))
    return by_byte, (np.stack(columns, 1) % np.uint64(TABLE_SIZE)).astype(np.int64), starts, first


def emissions(words: np.ndarray, by_byte: np.ndarray, by_word: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Each word's score for each language."""
    if not len(starts):
        return np.zeros((0, words.shape[1]))
    return np.add.reduceat(words[by_byte], starts, 0) + words[by_word].sum(1)


def marginals(scores: np.ndarray, moves: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many sequences at once: word probabilities and expected moves.

    Step ``t`` handles the ``t``-th word of every sequence that has one.
    """
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    heads, lengths = first[:-1][order], lengths[order]
    longest = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(longest), "left")
    local = np.exp(scores - scores.max(1, keepdims=True)) if len(scores) else scores
    step = np.exp(moves)
    ahead, behind = np.empty_like(local), np.ones_like(local)
    for t in range(longest):
        at = heads[: active[t]] + t
        ahead[at] = local[at] if t == 0 else local[at] * (ahead[at - 1] @ step)
        ahead[at] /= ahead[at].sum(1, keepdims=True)
    expected = np.zeros_like(moves)
    for t in range(longest - 1, 0, -1):
        at = heads[: active[t]] + t
        weighed = local[at] * behind[at]
        pair = ahead[at - 1][:, :, None] * step * weighed[:, None, :]
        expected += (pair / pair.sum((1, 2), keepdims=True)).sum(0)
        back = weighed @ step.T
        behind[at - 1] = back / back.sum(1, keepdims=True)
    both = ahead * behind
    return both / both.sum(1, keepdims=True) if len(both) else both, expected


def fit(texts: list[str], languages: list[str], *, epochs: int = 4, batch: int = 400, run_words: int = 12, seed: int = 5) -> LanguageModel:
    """Learn from texts of one language each, by AdaGrad on the likelihood of spliced sequences.

    The texts are cut into runs of about ``run_words`` words, shuffled and joined in fours, half of
    them with runs of their own language, so both staying and switching are seen.
    """
    names = sorted(set(languages))
    data, offsets = bytetext.text_bytes(pa.array(texts, pa.string()))
    by_byte, by_word, starts, first = word_features(data, offsets)
    owner = np.repeat([names.index(x) for x in languages], np.diff(first)).astype(np.int64)
    ends = np.append(starts[1:], len(data))
    random = np.random.default_rng(seed)
    words, moves = np.zeros((TABLE_SIZE + 1, len(names)), np.float32), np.zeros((len(names), len(names)))
    words_seen, moves_seen = np.full_like(words, 1e-6), np.full_like(moves, 1e-6)
    cuts = np.unique(np.concatenate([first, np.arange(0, len(starts), run_words)]))
    cuts = cuts[cuts < len(starts)]
    run_ends = np.append(cuts[1:], len(starts))
    for _ in range(epochs if len(cuts) else 0):
        mixed = random.permutation(len(cuts))
        half = len(mixed) // 2
        mixed[:half] = mixed[:half][np.argsort(owner[cuts[mixed[:half]]], kind="stable")]
        fours = [mixed[k : k + 4] for k in range(0, len(mixed), 4)]
        random.shuffle(fours)
        for begin in range(0, len(fours), batch):
            chosen = fours[begin : begin + batch]
            picked = np.concatenate([np.arange(cuts[r], run_ends[r]) for four in chosen for r in four])
            sizes = [sum(int(run_ends[r] - cuts[r]) for r in four) for four in chosen]
            bounds = np.concatenate([[0], np.cumsum(sizes)])
            spans = ends[picked] - starts[picked]
            inner = np.concatenate([[0], np.cumsum(spans)])
            bytes_at = np.arange(inner[-1]) - np.repeat(inner[:-1] - starts[picked], spans)
            features, truth = by_byte[bytes_at], np.eye(len(names))[owner[picked]]
            found, expected = marginals(emissions(words, features, by_word[picked], inner[:-1]).astype(float), moves, bounds)
            error = truth - found
            flat = np.concatenate([features, by_word[picked].ravel()])
            source = np.concatenate([np.repeat(error, spans, 0), np.repeat(error, by_word.shape[1], 0)])
            slope = np.stack([np.bincount(flat, source[:, k], TABLE_SIZE + 1) for k in range(len(names))], 1)
            slope[TABLE_SIZE] = 0
            words_seen += slope**2
            words += (0.1 * slope / np.sqrt(words_seen)).astype(np.float32)
            after = np.setdiff1d(np.arange(len(picked)), bounds)
            real = truth[after - 1].T @ truth[after]
            moves_seen += (real - expected) ** 2
            moves += 0.1 * (real - expected) / np.sqrt(moves_seen)
    return LanguageModel(names, words, moves)


def learn_languages(
    docs: DataFrame, *, max_texts: int = 400, max_characters: int = 4000, text_column: str = "text", language_column: str = "lang"
) -> LanguageModel:
    """Fit on a sample: from at most ``max_texts`` texts of each language a stretch of ``max_characters`` each.

    Texts are chosen by hash, and so is the place of the stretch in a longer text. Of a text only
    that stretch leaves the task that reads it.
    """
    text, language = F.col(text_column).cast("string"), F.col(language_column).cast("string")
    labelled = docs.where(text.isNotNull() & language.isNotNull()).select(language.alias("language"), text.alias("text"))
    known = labelled.groupBy("language").agg(F.count("*").alias("texts"))
    draw = F.xxhash64("text", F.lit("sample"))
    spare = F.greatest(F.length("text") - max_characters, F.lit(0))
    stretch = F.substring("text", (F.pmod(draw, spare + 1) + 1).cast("int"), F.lit(max_characters))
    # About four times the wanted number, so that sorting does not see every text. Languages are few:
    # the model has a column of weights for each.
    likely = F.pmod(draw, F.lit(1 << 31)) / (1 << 31) < 4 * max_texts / F.col("texts")
    drawn = labelled.join(F.broadcast(known), "language").where(likely).select("language", draw.alias("draw"), stretch.alias("text"))
    order = Window.partitionBy("language").orderBy("draw", "text")
    rows = drawn.withColumn("place", F.row_number().over(order)).where(F.col("place") <= max_texts).orderBy("language", "place").collect()
    return fit([row["text"] for row in rows], [row["language"] for row in rows])


def identify_languages(docs: DataFrame, model: LanguageModel, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, lang_pred, score, runs)`` for every row of ``docs``.

    ``score`` is the mean probability of the language over the text's words. ``runs`` splits the text
    where the language of its words changes: first word, number of words, language. A text that is
    null or has no letter is ``und`` with score 0; so is every text if the model knows no language.
    """
    text = F.col(text_column).cast("string")
    kind = id_type(docs, id_column)
    rows = docs.select(F.col(id_column).cast(kind).alias("id"), F.when(text.rlike(r"\p{L}"), text).alias("text"))
    schema = f"id {kind}, lang_pred string, score double, runs array<struct<first_word: int, n_words: int, lang: string>>"
    return rows.mapInArrow(_labeller(model), schema).withColumnRenamed("id", id_column)


def _labeller(model: LanguageModel):
    names = pa.array([*model.languages, UNKNOWN])
    kind = pa.list_(pa.struct([("first_word", pa.int32()), ("n_words", pa.int32()), ("lang", pa.string())]))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = bytetext.text_bytes(batch.column("text"))
            for begin, end in bytetext.text_groups(offsets, 2 * bytetext.SLICE):
                count = end - begin
                best, score = np.full(count, len(model.languages)), np.zeros(count)
                bounds, items = np.zeros(count + 1, np.int32), (np.zeros(0, np.int32),) * 3
                by_byte, by_word, starts, first = word_features(data[offsets[begin] : offsets[end]], offsets[begin : end + 1] - offsets[begin])
                if len(starts) and model.languages:
                    found, _ = marginals(emissions(model.words, by_byte, by_word, starts).astype(float), model.moves, first)
                    some = np.diff(first) > 0
                    means = np.add.reduceat(found, first[:-1][some], 0) / np.diff(first)[some][:, None]
                    best[some], score[some] = means.argmax(1), np.minimum(means.max(1), 1.0)
                    of_word = found.argmax(1)
                    new = np.append(True, of_word[1:] != of_word[:-1])
                    new[first[:-1][some]] = True
                    at = np.flatnonzero(new)
                    text = np.searchsorted(first, at, "right") - 1
                    bounds = np.searchsorted(at, first).astype(np.int32)
                    items = (at - first[text]).astype(np.int32), np.diff(np.append(at, len(of_word))).astype(np.int32), of_word[at]
                runs = pa.StructArray.from_arrays([pa.array(items[0]), pa.array(items[1]), names.take(pa.array(items[2]))], ["first_word", "n_words", "lang"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(begin, count), names.take(pa.array(best)), pa.array(score), pa.ListArray.from_arrays(pa.array(bounds), runs).cast(kind)],
                    ["id", "lang_pred", "score", "runs"],
                )

    return label
