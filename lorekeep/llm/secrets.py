"""Secret scan: credentials in texts, told from copied examples by how many owners share them.

Candidates are found by pattern. The hash of each candidate's value is then counted over the whole
corpus by distinct repository and owner: a value that stands with many owners, or in many
repositories of one, is an example from some manual; one that a single owner has in few looks live.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lorekeep.llm.tables import keep
from lorekeep.llm.wordcols import back_to_documents, identified

#: Kind, pattern, the group that holds the value, least length of that group. The first letters of
#: the names are looked at before the names, which rules out most places of a text at little cost.
ALWAYS = [
    ("assign", r"""(?=[AaPpSsTt])(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]
#: Reported only where the value looks live.
IF_LIVE = [
    ("bearer", r"(?i:bearer)\x20+([A-Za-z0-9._~+/=-]{20,})", 1, 20),
    ("login", r"\b[a-z][a-z0-9+.-]{1,20}://[^/\s:@]+:([^/\s:@]{6,})@", 1, 6),
    ("signed", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", 0, 28),
    ("private", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+", 0, 60),
]
KINDS = [kind for kind, *_ in [*ALWAYS, *IF_LIVE]]
#: Plain text that every match of a kind holds; texts without it need no search by pattern.
HOLDS = {"access": "AKIA", "login": "://", "signed": "eyJ", "private": "PRIVATE KEY-----"}


def secret_spans(
    docs: DataFrame, *, max_owners: int = 1, max_repositories: int = 10, id_column: str = "doc_id", text_column: str = "text",
    owner_column: str = "source", repository_column: str = "doc_id",
) -> DataFrame:
    """``(id, version, kind, rank, start, end, owners, repositories, live)``: one row per secret.

    Matches of a kind don't overlap, the leftmost wins. ``start`` and ``end`` (exclusive) count code
    points. ``live`` says that at most ``max_owners`` distinct owners have the value, in at most
    ``max_repositories`` distinct repositories; secrets of the kinds in ``IF_LIVE`` are listed only
    then. A document without owner counts as one unnamed owner, and likewise without repository.

    The matches are stored once, with hashes for their values, as they are both counted and listed.
    """
    rows = identified(docs, id_column, text_column, F.col(owner_column).cast("string").alias("owner"), F.col(repository_column).cast("string").alias("repository"))
    anything = reduce(Column.__or__, [_has(kind, pattern) for kind, pattern, *_ in [*ALWAYS, *IF_LIVE]])
    found = keep(_matches(rows.where(anything)), "secret-matches")
    by_owner = found.select("value", "owner", "repository").distinct().groupBy("value", "owner").agg(F.count("*").alias("repositories"))
    spread = by_owner.groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    judged = found.drop("owner", "repository").distinct().join(spread, "value").withColumn(
        "live", (F.col("owners") <= max_owners) & (F.col("repositories") <= max_repositories)
    )
    return judged.where(F.col("live") | F.col("kind").isin(*[kind for kind, *_ in ALWAYS])).drop("value")


def _has(kind: str, pattern: str) -> Column:
    """Whether the text holds a match of ``pattern``."""
    matches = F.col("text").rlike(pattern)
    return F.col("text").contains(HOLDS[kind]) & matches if kind in HOLDS else matches


def _matches(rows: DataFrame) -> DataFrame:
    """All matches of all kinds; positions follow from the lengths of matches and what lies between."""
    def of_kind(rank: int, pattern: str, group: int) -> Column:
        none = F.array().cast("array<string>")
        has = F.col("text").rlike(pattern)
        between = F.when(has, F.split("text", pattern, -1)).otherwise(none)
        whole = F.when(has, F.regexp_extract_all("text", F.lit(pattern), F.lit(0))).otherwise(none)
        value = F.when(has, F.regexp_extract_all("text", F.lit(pattern), F.lit(group))).otherwise(none)
        return F.struct(F.lit(rank).alias("rank"), F.arrays_zip(between.alias("gap"), whole.alias("whole"), value.alias("value")).alias("pieces"))

    kinds = F.array(*[of_kind(rank, pattern, group) for rank, (_, pattern, group, _) in enumerate([*ALWAYS, *IF_LIVE])])
    listed = rows.select("id", "version", "owner", "repository", F.inline(F.filter(kinds, lambda k: F.size(k["pieces"]) > 0)))
    pieces = listed.select("id", "version", "owner", "repository", "rank", F.posexplode("pieces").alias("at", "piece"))
    pieces = pieces.where("piece.whole is not null").select("id", "version", "owner", "repository", "rank", "at", "piece.*").distinct()
    before = Window.partitionBy("id", "version", "owner", "repository", "rank").orderBy("at")
    end = F.sum(F.length("gap") + F.length("whole")).over(before)
    least = F.element_at(F.array(*[F.lit(n) for *_, n in [*ALWAYS, *IF_LIVE]]), F.col("rank") + 1)
    kind = F.element_at(F.array(*map(F.lit, KINDS)), F.col("rank") + 1)
    placed = pieces.withColumn("end", end).where(F.length("value") >= least)
    return placed.select(
        "id", "version", "owner", "repository", "rank", kind.alias("kind"),
        (F.col("end") - F.length("whole")).alias("start"), "end", F.sha2("value", 256).alias("value"),
    )


def secret_report(docs: DataFrame, **options) -> DataFrame:
    """Per document: secrets of each fixed kind, all spans as ``kind:start:end``, and how many look live.

    Returns ``(id, n_assign, n_access, n_hex, base_spans, spans, n_live)``; the span lists are ordered
    by start, then kind, and comma-joined (empty without any). A null text has no secrets.
    """
    name, text = options.get("id_column", "doc_id"), options.get("text_column", "text")
    spans = secret_spans(docs, **options)
    fixed = F.col("rank") < len(ALWAYS)
    listed = lambda rows: F.array_join(F.transform(F.array_sort(F.collect_list(rows)), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    span = F.struct("start", "rank", "end", "kind")
    found = spans.groupBy("id", "version").agg(
        *[F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind, *_ in ALWAYS],
        listed(F.when(fixed, span)).alias("base_spans"), listed(span).alias("spans"), F.count_if("live").alias("n_live"),
    )
    rows = identified(docs, name, text).drop("text")
    counts = [f"n_{kind}" for kind, *_ in ALWAYS]
    return back_to_documents(rows, found).select(
        F.col("id").alias(name), *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
        *[F.coalesce(c, F.lit("")).alias(c) for c in ("base_spans", "spans")], F.coalesce("n_live", F.lit(0)).cast("long").alias("n_live"),
    )


def without_secrets(docs: DataFrame, *, mask: str = "[secret]", **options) -> DataFrame:
    """``docs`` with every secret in the text replaced by ``mask``; overlapping secrets by one mask."""
    name, text = options.get("id_column", "doc_id"), options.get("text_column", "text")
    order = Window.partitionBy("id", "version").orderBy("start", "end")
    spans = secret_spans(docs, **options).select("id", "version", "start", "end").distinct()
    reached = F.coalesce(F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    cuts = spans.withColumn("reached", reached).where("end > reached").groupBy("id", "version").agg(
        F.array_sort(F.collect_list(F.struct("start", "end", "reached"))).alias("cuts")
    )
    marked = docs.withColumn("row", F.struct(*[docs[c] for c in docs.columns])).select(
        "row", docs[name].alias("id"), F.xxhash64(docs[text].cast("string")).alias("version")
    )
    joined = back_to_documents(marked, cuts)
    body = F.col("row")[text]
    before = lambda c: F.concat(F.substring(body, c["reached"] + 1, c["start"] - c["reached"]), F.lit(mask))
    kept_before = F.transform("cuts", lambda c: F.when(c["start"] >= c["reached"], before(c)).otherwise(""))
    rest = F.substring(body, F.element_at("cuts", -1)["end"] + 1, F.length(body))
    clean = F.when(F.col("cuts").isNull(), body).otherwise(F.concat(F.array_join(kept_before, ""), rest))
    return joined.select(*[(clean if c == text else F.col("row")[c]).alias(c) for c in docs.columns])
