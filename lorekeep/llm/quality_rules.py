"""Quality rules: a decision list learned from labelled documents, applied as one Spark expression.

Every text is summed up in a few statistics. Sequential covering then learns when a text is bad: a
rule starts empty and grows by the threshold that gains most on one part of the labelled rows, loses
conditions again that don't pay on the rest, and the rows it covers are set aside for the next rule.
The list is read in order, the first rule that holds decides. All counting is done by Spark; the
learned list is a few readable conditions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lorekeep.llm.tables import keep
from lorekeep.llm.wordcols import let, spaced_words

#: Words in a window that counts as repeated when it stands in a text twice.
REPEAT_WORDS = 5
SYMBOLS = "#*$%&|<>"

FEATURES = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
    "words": "cast(n_words as double)",
}


def text_statistics(text: Column) -> list[Column]:
    """``n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words`` of a text; zeros for null.

    Words are separated by ASCII white space; a line counts if it has a word, and as duplicate if an
    equal line came before. ``n_repeat_words`` are the words inside windows of five found twice or more.
    """
    body = F.coalesce(text.cast("string"), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    measured = let(spaced_words(text), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        _repeated(words).cast("long").alias("n_repeat_words"),
    ))
    by_line = let(lines, lambda some: F.struct(
        F.size(some).cast("long").alias("n_lines"), (F.size(some) - F.size(F.array_distinct(some))).cast("long").alias("n_dup_lines")
    ))
    symbols = F.length(body) - F.length(F.regexp_replace(body, f"[{SYMBOLS}]+", ""))
    return [measured.alias("by_word"), by_line.alias("by_line"), symbols.cast("long").alias("n_symbols")]


def _repeated(words: Column) -> Column:
    """Words covered by windows that occur again, from the sorted hashes of all windows."""
    count = F.size(words) - (REPEAT_WORDS - 1)
    hashes = lambda: F.transform(words, lambda w: F.xxhash64(w))
    windows = let(hashes(), lambda h: F.transform(F.slice(h, F.lit(1), F.greatest(count, F.lit(0))), lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(1, REPEAT_WORDS)])))

    def covered(found: Column) -> Column:
        placed = F.sort_array(F.transform(found, lambda x, i: F.struct(x.alias("x"), i.alias("i"))))
        again = let(placed, lambda p: F.filter(p, lambda s, k: (
            F.coalesce(F.get(p, k - 1)["x"] == s["x"], F.lit(False)) | F.coalesce(F.get(p, k + 1)["x"] == s["x"], F.lit(False))
        )))
        starts = F.sort_array(F.transform(again, lambda s: s["i"]))
        reach = let(starts, lambda at: F.transform(at, lambda i, k: F.least(F.lit(REPEAT_WORDS), F.coalesce(F.get(at, k + 1) - i, F.lit(REPEAT_WORDS)))))
        return F.aggregate(reach, F.lit(0), lambda total, n: total + n)

    return F.when(count < 2, 0).otherwise(let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w))))


def measured(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with the statistics and whether the fixed rules fail the text (column ``base_failed``)."""
    names = ["n_words", "word_chars", "n_repeat_words", "n_lines", "n_dup_lines", "n_symbols", "base_failed"]
    row = F.struct(*[docs[c] for c in docs.columns]).alias("row")
    stats = docs.select(row, *text_statistics(docs[text_column])).select("row", "by_word.*", "by_line.*", "n_symbols")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return stats.withColumn("base_failed", failed).select("row", F.struct(*names).alias("stats"))


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def holds(rule: Rule) -> Column:
    column = F.lit(True)
    for condition in rule:
        column = column & condition.column()
    return column


def verdict(rules: list[Rule]) -> Column:
    """The decision list as one expression: the number of the first rule that holds, from 1; else 0."""
    chosen = F.lit(0)
    for number, rule in reversed(list(enumerate(rules, 1))):
        chosen = F.when(holds(rule), number).otherwise(chosen)
    return chosen


def learn_rules(
    labelled: DataFrame, *, max_rules: int = 6, max_conditions: int = 3, bins: int = 32, least_precision: float = 0.9, least_covered: int = 5
) -> list[Rule]:
    """Rules for bad texts from rows with the statistics, a boolean ``bad`` and a boolean ``prune``.

    A rule is accepted while at least ``least_precision`` of what it covers is bad, and it covers
    ``least_covered`` bad rows. Without labelled rows there are no rules.
    """
    rows = keep(labelled.select("bad", "prune", *[F.expr(e).alias(f) for f, e in FEATURES.items()]), "labelled")
    quantiles = rows.select(*[F.percentile_approx(f, [k / bins for k in range(1, bins)], 10_000).alias(f) for f in FEATURES]).first()
    cuts = {f: sorted(set(quantiles[f] or [])) for f in FEATURES}
    plain = {f: F.col(f) for f in FEATURES}
    rules: list[Rule] = []
    open_rows = F.lit(True)
    while len(rules) < max_rules:
        rule: Rule = ()
        while len(rule) < max_conditions:
            inside = rows.where(open_rows & ~F.col("prune") & _on(rule, plain))
            better = _best_condition(inside, cuts)
            if better is None:
                break
            rule = (*rule, better)
        rule = _pruned(rows.where(open_rows & F.col("prune")), rule, plain)
        bad, covered = _covered(rows.where(open_rows), [rule], plain)[0] if rule else (0, 0)
        if bad < least_covered or bad < least_precision * covered:
            break
        rules.append(rule)
        open_rows = open_rows & ~_on(rule, plain)
    return rules


def _on(rule: Rule, columns: dict[str, Column]) -> Column:
    column = F.lit(True)
    for c in rule:
        column = column & (columns[c.feature] > c.threshold if c.above else columns[c.feature] <= c.threshold)
    return column


def _covered(rows: DataFrame, rules: list[Rule], columns: dict[str, Column]) -> list[tuple[int, int]]:
    """For each rule, how many bad rows and how many rows it covers."""
    sums = [F.count_if(_on(rule, columns) & extra) for rule in rules for extra in (F.col("bad"), F.lit(True))]
    flat = rows.select(*[s.alias(f"c{k}") for k, s in enumerate(sums)]).first()
    return [(flat[2 * k], flat[2 * k + 1]) for k in range(len(rules))]


def _best_condition(rows: DataFrame, cuts: dict[str, list[float]]) -> Condition | None:
    """The threshold with the highest information gain on bad rows; null if none raises precision."""
    binned = F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), _bin(f, cuts[f]).alias("bin"))
        for f in cuts if cuts[f]
    ] or [F.struct(F.lit("").alias("feature"), F.lit(0).alias("bin"))])).alias("at")
    counts: dict[str, dict[int, tuple[int, int]]] = {}
    for row in rows.select("bad", binned).groupBy("at.feature", "at.bin").agg(F.count_if("bad").alias("bad"), F.count("*").alias("all")).collect():
        counts.setdefault(row["feature"], {})[row["bin"]] = (row["bad"], row["all"])
    best, gain = None, 0.0
    for feature, by_bin in counts.items():
        bad, every = (sum(c[k] for c in by_bin.values()) for k in (0, 1))
        if not bad or bad == every:
            continue
        low_bad = low_all = 0
        for at, cut in enumerate(cuts.get(feature, [])):
            low_bad, low_all = (low_bad + by_bin.get(at, (0, 0))[0], low_all + by_bin.get(at, (0, 0))[1])
            for above, p, n in ((False, low_bad, low_all), (True, bad - low_bad, every - low_all)):
                value = p * (math.log2(p / n) - math.log2(bad / every)) if p else 0.0
                if value > gain + 1e-9:
                    best, gain = Condition(feature, above, float(cut)), value
    return best


def _bin(feature: str, cuts: list[float]) -> Column:
    """How many of the ascending thresholds the feature exceeds."""
    return F.aggregate(F.lit([float(c) for c in cuts]), F.lit(0), lambda n, cut: n + (F.col(feature) > cut).cast("int"))


def _pruned(rows: DataFrame, rule: Rule, columns: dict[str, Column]) -> Rule:
    """The shortest start of the rule that does best on rows it was not grown on."""
    starts = [rule[:k] for k in range(1, len(rule) + 1)]
    if not starts:
        return rule
    worth = [(2 * bad - covered) / covered if covered else -1.0 for bad, covered in _covered(rows, starts, columns)]
    return starts[worth.index(max(worth))]


def learn_from_labels(
    docs: DataFrame, labels: DataFrame, *, max_labelled: int = 20_000, id_column: str = "doc_id", text_column: str = "text", **options
) -> list[Rule]:
    """Rules from documents with a ``quality`` label (0 is bad); at most ``max_labelled`` labels, chosen by hash."""
    order = F.xxhash64(F.col(id_column), F.lit("labels"))
    chosen = labels.where(F.col(id_column).isNotNull() & F.col("quality").isNotNull()).select(
        F.col(id_column).alias("labelled_id"), (F.col("quality") == 0).alias("bad"), (F.pmod(order, F.lit(3)) == 0).alias("prune"), order.alias("order")
    ).orderBy("order").limit(max_labelled)
    texts = docs.select(F.col(id_column).alias("labelled_id"), F.col(text_column).alias("text"))
    rows = texts.join(F.broadcast(chosen), "labelled_id").select("text", "bad", "prune")
    stats = measured(rows).where("not stats.base_failed")
    return learn_rules(stats.select("row.bad", "row.prune", "stats.*"), **options)


def judged(docs: DataFrame, rules: list[Rule], text_column: str = "text") -> DataFrame:
    """``(row, stats, rule, kept)``: each document, its statistics, the rule that rejects it (0: none).

    Texts with fewer than 10 words, or with over 20 % of words in repeated windows, are never kept;
    null and empty texts are among them.
    """
    seen = measured(docs, text_column).select("row", "stats", "stats.*")
    decided = seen.withColumn("rule", verdict(rules))
    return decided.select("row", "stats", "rule", (~F.col("base_failed") & (F.col("rule") == 0)).alias("kept"))
