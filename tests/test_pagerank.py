import pytest
from pyspark.sql import functions as F

from lorekeep.operators import graph as g


def graph(spark, adjacency):
    rows = [(src, dst) for src, links in adjacency for dst in links]
    return spark.createDataFrame(rows, "src string, dst string")


FIVE = [("A", ["B", "C"]), ("B", ["C"]), ("C", ["A"]), ("D", ["C"]), ("E", ["C"])]


def ranks_of(df):
    return {r["node"]: r["rank"] for r in df.collect()}


def brute_force(adjacency, rounds, damping=0.8):
    edges = [(s, d) for s, links in adjacency for d in links]
    nodes = {n for e in edges for n in e}
    out = {}
    for s, _ in edges:
        out[s] = out.get(s, 0) + 1
    rank = {n: 1.0 for n in nodes}
    trace = []
    for _ in range(rounds):
        got = {n: 0.0 for n in nodes}
        for s, d in edges:
            got[d] += rank[s] / out[s]
        rank = {n: (1 - damping) + damping * got[n] for n in nodes}
        trace.append(rank)
    return trace


def test_golden_five_nodes(spark, scratch):
    trace = ranks_of(g.pagerank_trace(graph(spark, FIVE), f"{scratch}/t", iterations=20).where("iteration = 1"))
    assert trace == pytest.approx({"A": 1.0, "B": 0.6, "C": 3.0, "D": 0.2, "E": 0.2})
    final = ranks_of(g.pagerank(graph(spark, FIVE), f"{scratch}/p"))
    expected = {"A": 1.754725478, "B": 0.901867673, "C": 1.943406848, "D": 0.2, "E": 0.2}
    assert final == pytest.approx(expected, abs=1e-9)
    assert sum(final.values()) == pytest.approx(5.0)


def test_repeated_links_self_loops_and_target_only(spark, scratch):
    adjacency = [("P", ["Q", "Q", "R"]), ("Q", ["Q"])]
    trace = g.pagerank_trace(graph(spark, adjacency), f"{scratch}/t", iterations=2)
    by_round = {i: ranks_of(trace.where(F.col("iteration") == i)) for i in (1, 2)}
    assert by_round[1] == pytest.approx({"P": 0.2, "Q": 1.533333333, "R": 0.466666667})
    assert by_round[2] == pytest.approx({"P": 0.2, "Q": 1.533333333, "R": 0.253333333})


def test_resume_gives_same_ranks(spark, scratch):
    edges = graph(spark, FIVE + [("F", ["A", "F"])])
    state = f"{scratch}/state"
    # A run stopped after round 7 has saved round 5; the rerun resumes there.
    run = g.pagerank_rounds(edges, state, iterations=7)
    assert g._saved_rounds(spark, run.folder) == [5, 7]
    resumed = ranks_of(g.pagerank(edges, state, iterations=20))
    fresh = ranks_of(g.pagerank(edges, f"{scratch}/fresh", iterations=20))
    assert resumed == pytest.approx(fresh, abs=1e-12)


def test_until_converged_matches_brute_force(spark, scratch):
    result = g.pagerank_converged(graph(spark, FIVE), f"{scratch}/c", tolerance=1e-6)
    rows = result.collect()
    rounds = rows[0]["rounds"]
    assert all(r["rounds"] == rounds for r in rows)
    trace = brute_force(FIVE, rounds)
    before = trace[-2]
    last = trace[-1]
    assert max(abs(last[n] - before[n]) for n in last) <= 1e-6
    assert max(abs(trace[-3][n] - before[n]) for n in last) > 1e-6
    assert ranks_of(result) == pytest.approx(last, abs=1e-12)


def test_salted_hub_gives_same_ranks(spark, scratch, monkeypatch):
    adjacency = [("hub", [f"n{i}" for i in range(50)])] + [(f"n{i}", ["hub"]) for i in range(50)]
    plain = ranks_of(g.pagerank(graph(spark, adjacency), f"{scratch}/a", iterations=6))
    monkeypatch.setattr(g, "TARGETS_PER_KEY", 10)
    salted = ranks_of(g.pagerank(graph(spark, adjacency), f"{scratch}/b", iterations=6))
    assert salted == pytest.approx(plain, abs=1e-12)
    assert sum(plain.values()) == pytest.approx(51.0)


def test_saved_ranks_serve_only_what_they_belong_to(spark, scratch):
    rounds = brute_force(FIVE, 12)
    assert ranks_of(g.pagerank(graph(spark, FIVE), scratch, iterations=12)) == pytest.approx(rounds[11])
    # Fewer rounds, every round, another damping and a changed graph, all on the same folder.
    assert ranks_of(g.pagerank(graph(spark, FIVE), scratch, iterations=7)) == pytest.approx(rounds[6])
    trace = g.pagerank_trace(graph(spark, FIVE), scratch, iterations=7)
    assert trace.count() == 35 and ranks_of(trace.where("iteration = 6")) == pytest.approx(rounds[5])
    assert g.pagerank_trace(graph(spark, FIVE), scratch, iterations=9).count() == 45
    assert ranks_of(g.pagerank(graph(spark, FIVE), scratch, iterations=3, damping=0.5)) == pytest.approx(brute_force(FIVE, 3, 0.5)[2])
    longer = FIVE + [("A", ["new"])]
    assert ranks_of(g.pagerank(graph(spark, longer), scratch, iterations=7)) == pytest.approx(brute_force(longer, 7)[6])


def test_rounds_do_not_move_edges(spark, monkeypatch):
    monkeypatch.setattr(g, "TARGETS_PER_KEY", 1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        weighted = g.stored_by_key(g.weighted_edges(graph(spark, FIVE)), "src", "salt")
        ranks = weighted.where("self").select(F.col("src").alias("node"), F.lit(1.0).alias("rank"), F.col("dst_salts").alias("salts"))
        plan = g.rank_step(weighted, ranks, 0.8)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    edge_side = plan[plan.index("SortMergeJoin") :].split("Scan ExistingRDD")[0]
    assert "Exchange" not in edge_side and "Sort [" not in edge_side


def test_known_nodes_are_not_gathered_from_the_edges_again(spark):
    nodes = spark.createDataFrame([(n,) for n in "ABCDEZ"], "node string")
    weighted = g.weighted_edges(graph(spark, FIVE), nodes)
    assert "Generate" not in weighted._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(row.src for row in weighted.where("self").collect()) == list("ABCDEZ")


def test_rounds_move_numbers_and_are_computed_once(spark, scratch):
    run = g.pagerank_rounds(graph(spark, FIVE), scratch, iterations=3, keep_every_round=True)
    assert g._round(spark, run.folder, 3).schema["node"].dataType.typeName() == "long"
    # Rounds that share a job would each compute those before them again.
    assert sorted(g._complete_blocks(spark, run.folder)) == g._saved_rounds(spark, run.folder) == [1, 2, 3]
    assert ranks_of(run.named(g._round(spark, run.folder, 3))) == pytest.approx(brute_force(FIVE, 3)[-1])


def test_depth_of_a_long_chain_a_cycle_and_unreached_pages(spark, scratch):
    chain = [(f"p{k}", f"p{k + 1}") for k in range(200)]
    edges = chain + [("p0", "p0"), ("p0", "p1"), ("p3", "p1"), ("p50", "side"), ("x", "y"), ("y", "x"), ("x", "p9")]
    rows = g.crawl_depth(spark.createDataFrame(edges, "src string, dst string"), "p0", f"{scratch}/a").collect()
    depths = {r["node"]: r["depth"] for r in rows}
    assert len(rows) == len(depths)
    assert depths == {**{f"p{k}": k for k in range(201)}, "side": 51, "x": None, "y": None}


def test_depth_from_an_unknown_page(spark, scratch):
    rows = g.crawl_depth(graph(spark, FIVE), "nowhere", scratch).collect()
    assert {r["node"]: r["depth"] for r in rows} == {"nowhere": 0, **dict.fromkeys("ABCDE")}
