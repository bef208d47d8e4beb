"""Document operators against plain Python versions, on small tables with awkward rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lorekeep.llm import near_duplicates as near
from lorekeep.llm.decontamination import benchmark_hits, without_contaminated
from lorekeep.llm.fuzzy_passages import fuzzy_passages
from lorekeep.llm.languages import fit, identify_languages, learn_languages, marginals
from lorekeep.llm.licences import licence_mentions
from lorekeep.llm.near_duplicates import near_duplicates, without_near_duplicates
from lorekeep.llm.perspectives import perspectives
from lorekeep.llm.quality_rules import Condition, judged, learn_from_labels
from lorekeep.llm.repeated_strings import without_repeated_strings
from lorekeep.llm.secrets import secret_report, secret_spans, without_secrets
from lorekeep.llm.source_mix import SourceMix, permuted, shard_counts, source_targets
from tests.llm import plain

SCHEMA = "doc_id long, text string, lang string, source string, id string, version int, row string"
WORDS = [a + b for a in ("ba", "Ko", "ti", "ré", "zu") for b in ("lan", "mer", "Dus", "ño", "x")]


def sentence(seed: int, count: int) -> str:
    chosen = random.Random(seed)
    return " ".join(chosen.choice(WORDS) for _ in range(count))


@pytest.fixture(scope="module")
def texts():
    """Invented texts: empty, null, short, long, repeated and slightly changed ones, with made-up credentials."""
    base, passage = sentence(1, 120), sentence(2, 70)
    near = base.split()
    near[60] = "changed"
    return [
        None, "", " \n\t ", "one", "a b", base, base, " ".join(near), sentence(3, 40) + "\n" + passage + "\n" + sentence(4, 30),
        sentence(5, 20) + " " + "".join(c.upper() if c.isascii() else c for c in passage) + " end", sentence(6, 3000), "same line\nsame line\nother # $\n" * 8, "x" * 700,
        "Released under the MIT License. under the mit license; Apache License, Version 2.0 and CC BY-NC 4.0",
        'token = "abcdef123456" token=token:abcdefgh é AKIA' + "Z9" * 9 + " " + "0a" * 16, "É ÉCOLE école " * 6,
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, None if k == 2 else "en", [None, "s1", "s2"][k % 3], "x", 1, "y") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def collected(df, *columns):
    return {row[0]: tuple(row)[1:] for row in df.select(*columns).collect()}


def test_near_duplicates(docs, texts):
    for size, percent in ((5, 80), (3, 85)):
        got = collected(near_duplicates(docs, shingle_words=size, percent=percent), "doc_id", "n_shingles", "component_id")
        assert got == plain.near_groups(list(enumerate(texts)), size, percent)


def test_many_near_copies_are_linked_like_pair_by_pair(spark):
    base = sentence(9, 100).split()
    rows = []
    for k in range(60):
        chosen, words = random.Random(k), list(base)
        for _ in range(chosen.randrange(12)):
            words[chosen.randrange(100)] = f"w{chosen.random()}"
        rows.append((k, " ".join(words)))
    got = collected(near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=3, percent=85), "doc_id", "n_shingles", "component_id")
    assert got == plain.near_groups(rows, 3, 85)


def test_copies_far_from_their_original_are_not_compared_with_the_whole_group(spark, monkeypatch):
    """Invented copies of one text, a third of them changed so much that only other copies are near enough."""
    base, rows = [f"w{n}" for n in range(150)], []
    for k in range(300):
        chosen, words = random.Random(k), list(base)
        for at in chosen.sample(range(0, 150, 5), 9 if k % 3 == 0 else 4 if k else 0):
            words[at] = f"new{k}"
        rows.append((k, " ".join(words)))
    compared, verified = [], near._verified

    def counting(pairs, *rest):
        compared.append(pairs.count())
        return verified(pairs, *rest)

    monkeypatch.setattr(near, "_verified", counting)
    got = collected(near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=3, percent=75), "doc_id", "n_shingles", "component_id")
    assert got == plain.near_groups(rows, 3, 75)
    assert sum(compared) < 20 * len(rows)


def test_texts_that_share_an_id_are_dropped_one_by_one(spark):
    base, other, third = sentence(11, 100), sentence(12, 100), sentence(13, 100)
    rows = [(1, base), (2, base + " end"), (2, other), (2, other), (None, third), (None, third), (None, base), (3, None), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = without_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(map(tuple, left.collect()), key=repr) == sorted([(1, base), (2, other), (None, third), (3, None), (4, None)], key=repr)
    benchmark = spark.createDataFrame([("a", base)], "item_id string, text string")
    clean = without_contaminated(docs, benchmark)
    assert sorted(map(tuple, clean.collect()), key=repr) == sorted([(2, other)] * 2 + [(None, third)] * 2 + [(3, None), (4, None)], key=repr)


def test_repeated_strings(docs, texts):
    left = without_repeated_strings(docs, length=60).withColumn("hash", F.sha2("kept", 256))
    assert collected(left, "doc_id", "n_bytes", "n_removed", "n_spans", "hash") == plain.without_repeats(list(enumerate(texts)), 60)


def test_benchmark_hits(spark, docs, texts):
    items = [("b", texts[8][150:400]), ("a", texts[8][150:400]), ("short", "one"), ("none", None), ("blank", "..."), (None, texts[5]), ("case", "école É")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    hits = benchmark_hits(docs, benchmark).withColumn("hash", F.sha2(F.array_join("items", ","), 256)).withColumn("any", F.col("n_hit") > 0)
    want = plain.benchmark_leaks(list(enumerate(texts)), items)
    assert collected(hits, "doc_id", "n_words", "n_hit", F.size("items"), "hash", "any") == want
    clean = without_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {k for k, w in want.items() if not w[4]}


def test_licences(docs, texts):
    got = collected(licence_mentions(docs), "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")
    assert got == plain.licences(list(enumerate(texts)))


def test_licences_of_repeated_rows(spark):
    text = "Released under the MIT License, or the Apache License, Version 2.0"
    rows = spark.createDataFrame([(1, text), (1, text), (1, "other words"), (None, text), (None, text)], "doc_id long, text string")
    got = licence_mentions(rows).select("doc_id", "n_base", "labels").collect()
    assert sorted(map(tuple, got), key=repr) == sorted([(1, 2, "apache-2,mit")] * 2 + [(1, 0, "")] + [(None, 2, "apache-2,mit")] * 2, key=repr)


def test_secrets_are_found_and_masked(docs, texts):
    report = secret_report(docs).withColumn("hash", F.sha2("base_spans", 256))
    assert collected(report, "doc_id", "n_assign", "n_access", "n_hex", "hash") == plain.secrets(list(enumerate(texts)))
    masked = without_secrets(docs)
    assert masked.columns == docs.columns
    after = collected(masked, "doc_id", "text")
    # The second "token" has a value of five characters, too short for a credential.
    assert after[14] == ('[secret]" token=token:abcdefgh é [secret] [secret]',)
    assert after[8] == (texts[8],) and after[0] == (None,)


def test_notices_in_files_name_their_licence(spark):
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
    documentation files (the "Software"), to deal in the Software without restriction, including"""
    lesser = "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of"
    rows = spark.createDataFrame([(1, mit), (2, mit[60:]), (3, lesser), (4, "to deal in software without restriction")], "doc_id long, text string")
    got = collected(licence_mentions(rows), "doc_id", "labels", "n_base", "score")
    assert {k: v[:2] for k, v in got.items()} == {1: ("mit", 0), 2: ("mit", 0), 3: ("lgpl-3", 0), 4: ("", 0)}
    assert got[1][2] == pytest.approx(1) and 0.3 < got[2][2] < got[1][2]


def test_widely_copied_credentials_are_examples(spark):
    """The addresses and their passwords are made up for the test."""
    login = lambda word: f"see https://user:{word}@host.example/"
    rows = [(k, login("copied-around"), "one") for k in range(11)] + [(20, login("kept-private"), "one"), (21, login("shared-pair"), "one"), (22, login("shared-pair"), "two")]
    report = secret_report(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r.doc_id for r in report.collect() if r.n_live} == {20}


def test_secrets_of_repeated_and_nameless_rows(spark):
    """The credentials are made up for the test. Texts are searched once, also where the matches are both counted and listed."""
    text = "a Token: madeup-1234 and SECRET=short"
    rows = [(1, text, "one"), (1, text, "one"), (1, "nothing", "one"), (None, text, None), (None, None, "one"), (2, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = secret_report(docs).select("doc_id", "n_assign", "spans", "n_live").collect()
    none, listed = (0, "", 0), "assign:2:20"
    want = [(1, 1, listed, 0)] * 2 + [(1, *none), (None, 1, listed, 0), (None, *none), (2, *none)]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    plan = secret_spans(docs)._jdf.queryExecution().executedPlan().toString().lower()
    assert "rlike" not in plan and "regexp_extract_all" not in plan


def test_each_kind_of_secret_is_found_alone(spark):
    """Every text holds one credential, made up for the test, or only a part of one."""
    texts = {
        "assign": ["PassWord=madeup1", "my aPi_Key : 'madeup2'", "TOKEN=madeup3", "passwd:madeup4", "sEcret = madeup5", "apikey=madeup6"],
        "access": ["AKIA" + "M4D3UP" * 3], "hex": ["id " + "0f" * 12], "bearer": ["BEARER madeup-madeup-madeup-7"],
        "login": ["db+x://me:madeup8@host"], "signed": ["eyJmadeup123.madeup1234.madeup1234"],
        "private": ["-----BEGIN MADE UP PRIVATE KEY-----" + "madeup" * 5],
        None: ["password", "AKIA", "0f0f", "bearer of news", "https://host/", "eyJ", "PRIVATE KEY-----"],
    }
    rows = [(kind, text) for kind, held in texts.items() for text in held]
    docs = spark.createDataFrame([(k, text, "one") for k, (_, text) in enumerate(rows)], "doc_id long, text string, source string")
    got = secret_spans(docs).select("id", "kind").collect()
    assert sorted(map(tuple, got)) == [(k, kind) for k, (kind, _) in enumerate(rows) if kind]


def test_quality_statistics_and_learned_rules(spark, docs, texts):
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    rule = (Condition("symbols_per_word", True, 0.5),)
    got = collected(judged(docs, [rule]), "row.doc_id", *[f"stats.{c}" for c in columns])
    assert got == plain.quality(list(enumerate(texts)))
    rows = [(k, sentence(k, 60).replace(" ", " ### " if k % 4 == 0 else " "), int(k % 4 != 0)) for k in range(240)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    rules = learn_from_labels(table.drop("quality"), table.drop("text"))
    kept = collected(judged(table, rules), "row.doc_id", "kept")
    assert rules and all(kept[k] == (bool(quality),) for k, _, quality in rows)


def test_fuzzy_passages(docs):
    found = fuzzy_passages(docs).collect()
    assert {8, 9} <= {row.doc_id for row in found}
    assert not {0, 1, 2, 3, 4, 10, 13} & {row.doc_id for row in found}
    assert all(row.n_words >= 50 and row.similarity >= 0.8 for row in found)


def test_edited_passages_are_found(spark):
    """Pairs of invented texts that share a passage of 50 to 80 words with up to a fifth of them changed."""
    rows, want = [], set()
    edits = [(50, (2, 47)), (50, range(4, 50, 5)), (80, range(4, 80, 5)), (65, (1, 2, 30, 31, 62)), (60, range(3, 60, 4))]
    for k, (size, changed) in enumerate(edits):
        passage = [f"p{k}w{n}" for n in range(size)]
        edited = [f"new{n}" if n in changed else word for n, word in enumerate(passage)]
        for side, words in enumerate((passage, edited)):
            fill = [f"f{k}s{side}n{n}" for n in range(60)]
            rows.append((2 * k + side, " ".join(fill[:30] + words + fill[30:])))
        if any(100 * sum(a == b for a, b in zip(passage[n:], edited[n : n + 50])) >= 80 * 50 for n in range(size - 49)):
            want |= {2 * k, 2 * k + 1}
    found = fuzzy_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {row.doc_id for row in found} == want == set(range(8))
    assert all(row.n_words >= 50 and row.similarity >= 0.8 and row.doc_id // 2 == row.other_doc_id // 2 for row in found)


@pytest.mark.parametrize("holders", [(100, 101), (-50, 100)])
def test_passages_of_common_phrases_are_found(spark, holders):
    """Every phrase of the invented passage also stands in documents with lower and with higher ids."""
    passage = [f"w{n}" for n in range(60)]
    fill = lambda doc: [f"d{doc}n{n}" for n in range(40)]
    rows = [(doc, " ".join(fill(doc) + passage[doc % 100 * 10 :][:13] + fill(-doc))) for doc in [*range(6), *range(200, 206)]]
    rows += [(doc, " ".join(fill(doc) + passage + fill(-doc))) for doc in holders]
    found = fuzzy_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(row.doc_id, row.first_word, row.n_words, row.other_doc_id) for row in found} == {(one, 40, 60, other) for one, other in (holders, holders[::-1])}


def test_all_texts_that_share_a_passage_are_linked(spark):
    """Invented texts: five share a passage, some of them another one too, and one has two copies."""
    words = lambda name, size: [f"{name}{n}" for n in range(size)]
    passage, left, right = words("p", 60), words("l", 60), words("r", 60)
    texts = {1: passage + left, 9: passage + right, 4: left + words("x", 9) + passage, 5: right + words("y", 9) + passage, 2: passage + words("z", 30)}
    rows = [(doc, " ".join(text)) for doc, text in texts.items()] + [(7, " ".join(texts[2])), (8, " ".join(texts[2]))]
    found = fuzzy_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    links = {(row.doc_id, row.other_doc_id) for row in found}
    assert links == {(a, b) for a in texts for b in texts if a != b} | {(2, 7), (7, 2), (2, 8), (8, 2)}
    assert {(row.first_word, row.n_words) for row in found if row.doc_id == 7} == {(0, 90)}


def test_source_mix(docs):
    mix = SourceMix(docs, block_words=16)
    rows = mix.taken().collect()
    assert all(row.taken <= 2 * row["size"] for row in rows) and len(rows) == docs.count()
    assert sorted(map(tuple, rows), key=repr) == sorted(map(tuple, SourceMix(docs.repartition(5), block_words=16).taken().collect()), key=repr)
    blocks = mix.blocks().collect()
    assert sum(len(b.text.split()) for b in blocks) == sum(row.taken for row in rows)
    by_shard = {}
    for b in blocks:
        by_shard.setdefault(b.shard, []).append(b.slot)
    assert all(sorted(slots) == list(range(len(slots))) for slots in by_shard.values())
    drawn = np.array(list(shard_counts([5000, 300, 0, 7], 100, 3)))
    assert drawn.sum(0).tolist() == [5000, 300, 0, 7] and set(drawn.sum(1)[:-1]) == {100} and len(set(drawn[:, 1])) > 3
    assert source_targets([100, 100, 100], [5, 2, 1], 1.5, 2) == pytest.approx([200, 500 / 3, 250 / 3])
    assert sorted(permuted(np.arange(1000), 1000, 3)) == list(range(1000))


def test_blocks_find_their_slots_without_a_table_of_slots(docs):
    """Such a table grows with the texts, and joining it would send it to every task through the driver."""
    plan = SourceMix(docs, block_words=16).pieces._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Join" in line and "block#" in line]
    index, sizes, keys = np.arange(500) % 70, np.where(np.arange(500) < 300, 70, 1000), np.arange(500)
    assert permuted(permuted(index, sizes, keys), sizes, keys, inverse=True).tolist() == index.tolist()


def test_languages_switch_within_a_text(spark):
    first, second = "the of and with from this that".split(), "der die und nicht mit von zu".split()
    mixed = lambda words, seed: " ".join(random.Random(seed).choices(words, k=40))
    table = spark.createDataFrame(
        [(k, mixed((first, second)[k % 2], k), ("en", "de")[k % 2]) for k in range(60)], "doc_id long, text string, lang string"
    )
    model = learn_languages(table)
    odd = spark.createDataFrame([(1, mixed(first, 99)), (2, None), (3, "12 34"), (4, mixed(first, 5) + " " + mixed(second, 6))], "doc_id long, text string")
    got = {row.doc_id: row for row in identify_languages(odd, model).collect()}
    assert (got[1].lang_pred, got[2].lang_pred, got[3].lang_pred) == ("en", "und", "und")
    assert [tuple(run) for run in got[4].runs] == [(0, 40, "en"), (40, 40, "de")]
    assert {row.lang_pred for row in identify_languages(odd, fit([], [])).collect()} == {"und"}


def test_marginals_match_enumeration():
    scores, moves = np.random.default_rng(1).normal(size=(4, 2)), np.array([[0.5, -0.2], [0.1, 0.3]])
    weight = np.zeros((4, 2))
    for path in np.ndindex(2, 2, 2, 2):
        total = np.exp(sum(scores[t, s] for t, s in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:])))
        for t, s in enumerate(path):
            weight[t, s] += total
    found, _ = marginals(scores, moves, np.array([0, 4]))
    assert found == pytest.approx(weight / weight.sum(1, keepdims=True))


def test_perspectives(spark):
    rows = [(1, 0, "system", "Be kind"), (1, 1, "ann", "Hi"), (1, 2, "bob", "Yo <|end|>"), (1, 2, "bob", "Yo <|end|>"), (2, None, None, None), (None, 1, "x", "y")]
    got = {(r.conv_id, r.speaker): r for r in perspectives(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    assert set(got) == {(1, "ann"), (1, "bob"), (2, "unknown")}
    ann = got[1, "ann"]
    assert ann.text == '<|system|>\nBe kind<|end|>\n<|assistant|>\nHi<|end|>\n<|user name="bob"|>\nYo < |end|><|end|>\n'
    assert [ann.text[a:b] for a, b in ann.learned] == ["Hi<|end|>\n"]


def plain_perspective(rows, speaker, part, size, context):
    """One part of a dialogue of one message a turn, and what the speaker says in it."""
    told = [r for r in rows if r[0] < part * size and r[1] == "system"][-1:]
    recent = [r for r in rows if part * size - context <= r[0] < part * size and r not in told]
    new = [r for r in rows if r[0] // size == part]
    head = {speaker: "<|assistant|>", "system": "<|system|>"}
    text = "".join(f"{head.get(who, f'<|user name={chr(34)}{who}{chr(34)}|>')}\n{said}<|end|>\n" for _, who, said in [*sorted([*told, *recent]), *new])
    return text, [said + "<|end|>\n" for _, who, said in new if who == speaker]


def test_later_parts_of_a_dialogue_keep_their_context(spark):
    """An invented dialogue of 23 turns between three speakers, with instructions at the start and midway."""
    rows = [(k, "system" if k in (0, 9) else ("ann", "bob", "cy")[k % 3], f"said {k}") for k in range(23)]
    table = spark.createDataFrame([(1, *r) for r in rows], "conv_id long, turn int, role string, text string")
    got = perspectives(table, turns_per_part=5, context_turns=2).collect()
    assert len(got) == 15
    for r in got:
        assert (r.text, [r.text[a:b] for a, b in r.learned]) == plain_perspective(rows, r.speaker, r.part, 5, 2)


def test_empty_tables(spark, docs):
    none, no_items = docs.limit(0), spark.createDataFrame([], "item_id string, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert learn_from_labels(none, labels) == []
    for result in (
        near_duplicates(none), without_repeated_strings(none), benchmark_hits(none, no_items), licence_mentions(none), secret_report(none),
        fuzzy_passages(none), SourceMix(none).taken(), SourceMix(none).blocks(), identify_languages(none, learn_languages(none)),
    ):
        assert result.count() == 0
    assert benchmark_hits(docs, no_items).where("n_hit > 0").count() == 0
