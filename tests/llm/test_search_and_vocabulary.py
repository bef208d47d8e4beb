"""Ranked search and vocabulary divergence against plain Python versions."""

import random

import pytest

from lorekeep.llm import divergence, ranked_search
from tests.llm import plain

WORDS = [a + b for a in ("Ba", "ko", "ti2", "ré") for b in ("lan", "mer", "-x", "É", " 7")]
SCHEMA = "doc_id long, text string, lang string, source string, id string, score int, term string, n int"


def rows():
    """Invented documents, with missing, empty, repeated, tied and long ones among them."""
    made = random.Random(4)
    texts = [" ".join(made.choices(WORDS, weights=range(1, 21), k=made.choice((1, 3, 30, 200)))) for _ in range(300)]
    texts += [None, "", " .,- ", "x" * 5000, "balan " * 40_000, *["tie here"] * 15]
    made_up = [(n, t, made.choice(("en", "en", "de", None)), made.choice(("a", "a", "b", "c", None))) for n, t in enumerate(texts)]
    made_up += [(3, texts[3], "en", "a"), (None, "tie here", "en", "b"), (999, "", "xx", "a"), (998, None, "xx", "b")]
    return [(*r, "clash", 1, "clash", 2) for r in made_up]


@pytest.mark.parametrize("cells", [ranked_search.GROUP_CELLS, 1])
def test_ranked_search(spark, monkeypatch, cells):
    monkeypatch.setattr(ranked_search, "GROUP_CELLS", cells)
    monkeypatch.setattr(ranked_search, "QUERY_BLOCK", 60)
    docs = rows()
    items = [("q1", "Balan, komer komer"), ("q2", "tie"), ("q3", None), ("q4", "missing word"), (None, "réÉ ti2lan 7"), ("q1", "here x")]
    got = ranked_search.ranked_documents(
        spark.createDataFrame(docs, SCHEMA).repartition(3), spark.createDataFrame(items, "item_id string, text string")
    )
    key = lambda r: tuple((v is None, v or 0) if k else str(v) for k, v in enumerate(r))
    assert sorted(map(tuple, got.collect()), key=key) == sorted(plain.ranked([r[:2] for r in docs], items), key=key)


def test_best_positions_stop_early():
    """A query over long lists with a clear winner reads only the tops of the lists."""
    import numpy as np
    import pyarrow as pa

    n, terms = 4000, 3
    impacts = np.concatenate([np.full(n, 5), np.full(n, 5), np.full(n, 5)]).astype(np.int64)
    impacts[[7, n + 7, 2 * n + 7]] = 1000
    lists = ranked_search.ImpactLists(np.repeat(np.arange(terms), n), np.tile(np.arange(n), terms), impacts, terms, n)
    best, offered = ranked_search.Best(1), []
    best.ids = pa.array(range(n))
    offer = best.offer
    best.offer = lambda rows, scores: (offered.extend(rows), offer(rows, scores))
    lists.search(ranked_search.Query(np.arange(terms), np.ones(terms, np.int64)), best)
    assert best.found == [(-3000, False, 7)] and len(offered) < 50


@pytest.mark.parametrize("at_once", [divergence.MERGED_AT_ONCE, 10])
def test_source_divergence(spark, monkeypatch, at_once):
    monkeypatch.setattr(divergence, "MERGED_AT_ONCE", at_once)
    monkeypatch.setattr(divergence, "CELLS", 8 * at_once)
    docs = rows()
    got = divergence.source_divergence(spark.createDataFrame(docs, SCHEMA).repartition(3), top_terms=5)
    assert sorted(map(tuple, got.collect())) == sorted(plain.divergences([r[1:4] for r in docs], top=5))


def test_shares_stay_exact_beyond_64_bits():
    import numpy as np

    counts, total = np.array([3, 20_000_000_000, 70_000_000_000]), 90_000_000_003
    assert list(divergence.shares(counts, total, 3)) == [1 + 10**9 * (int(c) + 1) // (total + 3) for c in counts]


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], SCHEMA), spark.createDataFrame([("q", "word")], "item_id string, text string")
    assert ranked_search.ranked_documents(docs, items).count() == 0
    assert ranked_search.ranked_documents(docs, items.limit(0)).count() == 0
    assert divergence.source_divergence(docs).count() == 0
