"""Properties over generated small tables (Hypothesis)."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lorekeep.operators import graph as g
from lorekeep.operators import index as ix
from lorekeep.operators.search import SearchCriteria, search
from lorekeep.plans.catalog_jobs import normalize
from lorekeep.sources.schemas import CATALOG, OWNERS

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

words = st.sampled_from(["fire", "Fire", "ice", "call beast IV", "a/b", " x", "é", ""])
names = st.sampled_from(["Ash Imp", "Bog", "Bog ", "Moth\n", "Ωmega"])
owner_rows = st.lists(st.tuples(names, st.one_of(st.none(), st.lists(st.one_of(st.none(), words), max_size=4))), max_size=8)
levels = st.lists(st.sampled_from(["wizard 1", "wizard 3", "bard 2", "Bard 5", "witch", "a/b 4", " wizard 2", "wizard 3;"]), max_size=3)
components = st.lists(st.sampled_from(["V", "S", "M", "M/DF", "iron)", "v"]), max_size=3)
catalog_rows = st.lists(
    st.tuples(
        st.one_of(st.none(), st.sampled_from(["Ember Word", "ember word ", "Salt Ward", "%_x"])),
        st.one_of(st.none(), levels),
        st.one_of(st.none(), st.sampled_from(["1 round", "1 standard action", ""])),
        st.one_of(st.none(), components),
        st.just("no"),
        st.one_of(st.none(), st.sampled_from(["fire, (bright)", "a door", "fire;"])),
        st.just("u"),
    ),
    max_size=8,
)


def multiset(df):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


@SETTINGS
@given(owner_rows)
def test_inverting_twice_restores_pairs(spark, rows):
    owners = spark.createDataFrame(rows, OWNERS)
    index = ix.spell_index(owners)
    back = index.where(F.col("spell").isNotNull()).select(F.explode("creatures").alias("name"), "spell")
    pairs = ix.owner_spell_pairs(owners).where(F.col("spell").isNotNull()).select("name", "spell")
    assert multiset(back) == multiset(pairs)
    total = index.select(F.sum(F.size("creatures"))).first()[0] or 0
    expected = sum(len(s) if s else 1 for _, s in rows)
    assert total == expected


@SETTINGS
@given(owner_rows)
def test_partitioning_does_not_change_index(spark, rows):
    owners = spark.createDataFrame(rows, OWNERS)
    assert multiset(ix.spell_index(owners)) == multiset(ix.spell_index(owners.repartition(5)))


@SETTINGS
@given(catalog_rows, st.lists(st.sampled_from(["wizard", "bard", "WITCH", "a/b"]), min_size=1, max_size=3), st.integers(0, 5))
def test_and_hits_are_or_hits(spark, rows, classes, level):
    cat = spark.createDataFrame(rows, CATALOG)
    both = search(cat, SearchCriteria(classes=tuple(classes), min_level=level, logic="AND"))
    either = search(cat, SearchCriteria(classes=tuple(classes), min_level=level, logic="OR"))
    assert not (multiset(both) - multiset(either))


@SETTINGS
@given(catalog_rows, st.lists(st.sampled_from(["V", "S", "M"]), max_size=2), st.sampled_from(["V", "S", "M", "DF"]))
def test_adding_a_code_never_removes_rows(spark, rows, codes, extra):
    cat = spark.createDataFrame(rows, CATALOG)
    fewer = search(cat, SearchCriteria(components=tuple(codes))) if codes else None
    more = search(cat, SearchCriteria(components=tuple(codes) + (extra,)))
    if fewer is not None:
        assert not (multiset(fewer) - multiset(more))


@SETTINGS
@given(catalog_rows, st.sampled_from(["ward", "WARD", "%", "_", "ember word ", "e"]), st.sampled_from(["fire", "door", "1 round"]))
def test_facets_only_narrow(spark, rows, text, keyword):
    cat = spark.createDataFrame(rows, CATALOG)
    base = multiset(search(cat, SearchCriteria(name_text=text)))
    assert base == multiset(search(cat, SearchCriteria(name_text=text.swapcase())))
    narrowed = multiset(search(cat, SearchCriteria(name_text=text, keywords=(keyword,))))
    assert not (narrowed - base)


@SETTINGS
@given(catalog_rows)
def test_normalize_is_idempotent(spark, rows):
    once = normalize(spark.createDataFrame(rows, CATALOG))
    assert multiset(once) == multiset(normalize(once))


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.sampled_from("ABCDE"), st.sampled_from("ABCDE")), min_size=1, max_size=12))
def test_ranks_sum_to_node_count_when_all_nodes_send(spark, tmp_path_factory, edges):
    nodes = {n for e in edges for n in e}
    edges = edges + [(n, n) for n in nodes]
    df = spark.createDataFrame(edges, "src string, dst string")
    ranks = g.pagerank(df, str(tmp_path_factory.mktemp("pr")), iterations=4)
    assert abs(sum(r["rank"] for r in ranks.collect()) - len(nodes)) < 1e-9
