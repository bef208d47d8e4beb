"""Nearest spellings against a comparison of all pairs, and the repair of references built on them."""

import random

import pytest

from lorekeep.operators.spelling import nearest_names
from lorekeep.plans.index_jobs import check_unmatched_references, suggest_reference_repairs
from lorekeep.sources.tables import read_table


def edits(one: str, two: str) -> int:
    row = list(range(len(two) + 1))
    for k, a in enumerate(one, 1):
        last, row[0] = row[0], k
        for n, b in enumerate(two, 1):
            last, row[n] = row[n], min(row[n] + 1, row[n - 1] + 1, last + (a != b))
    return row[-1]


def nearest(texts, names, limit):
    found = set()
    for text in set(texts) - {None}:
        far = {name: edits(text, name) for name in set(names) - {None} if abs(len(name) - len(text)) <= limit}
        best = min(far.values(), default=limit + 1)
        found |= {(text, name, best) for name, distance in far.items() if distance == best <= limit}
    return found


@pytest.mark.parametrize("limit", [0, 1, 2, 4])
def test_nearest_names_match_all_pairs(spark, limit):
    """Random short words over few letters, so that most pairs are near and many tie."""
    chosen = random.Random(limit)
    word = lambda: "".join(chosen.choice("abé𝔘 ") for _ in range(chosen.randrange(9)))
    texts, names = [[word() for _ in range(150)] + ["", None, "same", "same"] for _ in range(2)]
    frame = lambda values, name: spark.createDataFrame([(v,) for v in values], f"{name} string")
    got = [tuple(r) for r in nearest_names(frame(texts, "text"), frame(names, "name"), limit).collect()]
    assert len(got) == len(set(got)) and set(got) == nearest(texts, names, limit)


def test_every_unmatched_reference_gets_its_nearest_names(spark, odd):
    plain = lambda text: text.lower().strip(" \t\n\r\f\v")
    keys = [r.spell for r in check_unmatched_references(spark, odd).collect()]
    names = [plain(r.name) for r in read_table(spark, odd, "spells").collect() if r.name is not None]
    near = nearest([plain(k) for k in keys], names, 2)
    want = {(k, name, distance) for k in keys for text, name, distance in near if text == plain(k)}
    want |= {(k, None, None) for k in keys if k not in {w[0] for w in want}}
    got = [tuple(r) for r in suggest_reference_repairs(spark, odd).collect()]
    assert len(got) == len(set(got)) and set(got) == want
