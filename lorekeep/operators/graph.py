"""Directed graphs as edge frames, and un-normalised PageRank over them.

PageRank here follows ``r'(v) = (1 - d) + d * sum(r(u) / out(u))`` over edges ``u -> v``, from
rank 1.0 for every node, for a fixed number of rounds or until ranks settle. Nothing is divided by
the node count, a node without inbound edges gets ``1 - d``, and rank reaching a node without
outbound edges is not passed on. Repeated edges and self-loops count in shares and out-degrees.

Execution: nodes are numbered once and the numbering is saved with the graph, so that rounds move
numbers, never names; the result gets its names back in one join. Edges are reduced once to distinct ``(src, dst)`` with a weight ``count / out(src)``,
plus one zero-weight self row per node that carries the node's previous rank, and materialised.
A round is then one join of the rank vector with these rows and one aggregation per target:
every node receives (at least its self row), so the aggregation alone yields the whole new
vector and each node's change, and the plan never refers to a round twice. The rows are stored
partitioned and sorted by the key they are joined on, so a round moves ranks, never edges. Sources
are split over salted join keys by their out-degree, so one hub never lands in a single task.
Rounds run in blocks of ``save_every``, or one by one where each is wanted; each block is written in one job, and a rerun resumes after
the last complete block. Saved ranks lie in a folder named for the graph and the damping they
belong to, so a changed graph starts anew.

``crawl_depth`` searches the same stored edges breadth first.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lorekeep.operators.crawl import parse_partitions
from lorekeep.session import ensure_checkpoint_dir
from lorekeep.sources import storage

# Distinct targets of a source that share one join key; a source has as many keys as it needs.
TARGETS_PER_KEY = 50_000
# Levels of a breadth-first search that one job takes from a frontier of at most this many nodes.
SMALL_FRONTIER = 10_000
LEVELS_AT_ONCE = 4


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """A session setting for the jobs started inside."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def stored_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` checkpointed, partitioned and sorted by ``keys``; joins on them need not move it again."""
    ensure_checkpoint_dir(df.sparkSession)
    # Adaptive execution could merge partitions, and their layout would no longer be known.
    with _setting(df.sparkSession, "spark.sql.adaptive.enabled", "false"):
        return df.repartition(parse_partitions(df), *keys).sortWithinPartitions(*keys).checkpoint(eager=True)


def adjacency_edges(df: DataFrame, src: str, links: str) -> DataFrame:
    """Adjacency lists to ``src, dst`` edges; an empty or NULL list gives none, repeats stay."""
    return df.select(F.col(src).alias("src"), F.explode(links).alias("dst"))


def link_edges(links: DataFrame) -> DataFrame:
    """Edges of crawled link lists: ``url -> href`` for every row with a non-empty href."""
    return links.where(F.col("href").isNotNull() & (F.col("href") != "")).select(
        F.col("url").alias("src"), F.col("href").alias("dst")
    )


def weighted_edges(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """Rows a round joins with the rank vector: ``src, dst, w, salt, dst_salts, self``.

    ``nodes`` lists every node once, those without edges too; without it they are gathered from the edges.

    One row per distinct edge with ``w = multiplicity / out-degree`` and a salt (one for each
    ``TARGETS_PER_KEY`` targets), and one self row per node (``w = 0``, ``self`` true) carrying the node's own rank
    to its aggregation. ``dst_salts`` is the number of salts the target uses when it sends.
    """
    counted = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    per_source = counted.groupBy("src").agg(F.sum("n").alias("out"), F.count(F.lit(1)).alias("targets"))
    per_source = per_source.withColumn("salts", F.ceil(F.col("targets") / TARGETS_PER_KEY).cast("int"))
    salts = per_source.select(F.col("src").alias("node"), "salts")
    linked = counted.join(per_source, "src").select(
        "src", "dst", (F.col("n") / F.col("out")).alias("w"), F.pmod(F.xxhash64("dst"), F.col("salts")).cast("int").alias("salt")
    )
    target_salts = salts.select(F.col("node").alias("dst"), F.col("salts").alias("dst_salts"))
    linked = linked.join(target_salts, "dst", "left").select(
        "src", "dst", "w", "salt", F.coalesce("dst_salts", F.lit(1)).alias("dst_salts"), F.lit(False).alias("self")
    )
    nodes = graph_nodes(edges) if nodes is None else nodes
    own = nodes.select("node").join(salts, "node", "left").select(
        F.col("node").alias("src"),
        F.col("node").alias("dst"),
        F.lit(0.0).alias("w"),
        F.lit(0).alias("salt"),
        F.coalesce("salts", F.lit(1)).alias("dst_salts"),
        F.lit(True).alias("self"),
    )
    return linked.unionByName(own)


def graph_nodes(edges: DataFrame) -> DataFrame:
    """Every node of an edge frame, once."""
    return edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()


def rank_step(weighted: DataFrame, ranks: DataFrame, damping: float) -> DataFrame:
    """One round: ``node, rank, change, salts`` for every node, from ``node, rank, salts``.

    ``ranks`` rows are replicated per salt of their node, joined on ``(src, salt)`` (self rows
    use salt 0), and shares are summed per target with map-side partial sums; the self row
    brings the previous rank along, so the change needs no second look at ``ranks``.
    """
    # Written as SQL expressions: one call each when the round is planned.
    base, scale = f"{1.0 - damping!r}D", f"{damping!r}D"
    sender = ranks.selectExpr("node AS src", "explode(sequence(0, salts - 1)) AS salt", "rank AS _r")
    received = (
        weighted.join(sender, ["src", "salt"])
        .groupBy("dst")
        .agg(
            F.expr("sum(_r * w) AS _in"),
            F.expr("max(CASE WHEN self THEN _r END) AS _prev"),
            F.expr("max(dst_salts) AS salts"),
        )
    )
    return received.selectExpr(
        "dst AS node",
        f"{base} + {scale} * _in AS rank",
        f"abs({base} + {scale} * _in - _prev) AS change",
        "salts",
    )


def _complete_blocks(spark, state_dir: str) -> dict[int, str]:
    """Last round of each complete block → the folder holding it."""
    return storage.complete_attempts(spark, state_dir, "block")


def _saved_rounds(spark, state_dir: str) -> list[int]:
    """Rounds whose rank vectors are stored in complete blocks under ``state_dir``."""
    rounds = []
    for path in _complete_blocks(spark, state_dir).values():
        for name in storage.children(spark, path):
            if name.startswith("iteration="):
                rounds.append(int(name.split("=", 1)[1]))
    return sorted(rounds)


ROUND_SCHEMA = "node long, rank double, change double, salts int"


def _stored_round(spark, block: str, i: int) -> DataFrame:
    """Round ``i`` as stored in the folder of its block, which is empty for a graph without nodes."""
    if storage.exists(spark, f"{block}/iteration={i}"):
        return spark.read.schema(ROUND_SCHEMA).parquet(f"{block}/iteration={i}")
    return spark.createDataFrame([], ROUND_SCHEMA)


def _round(spark, state_dir: str, i: int) -> DataFrame:
    """The stored rank vector of round ``i`` (empty for a graph without nodes)."""
    blocks = _complete_blocks(spark, state_dir)
    for path in blocks.values():
        if storage.exists(spark, f"{path}/iteration={i}"):
            return spark.read.schema(ROUND_SCHEMA).parquet(f"{path}/iteration={i}")
    if blocks:
        return spark.createDataFrame([], ROUND_SCHEMA)
    raise FileNotFoundError(f"round {i} is not stored under {state_dir}")


class RankRun(NamedTuple):
    """Where the rank vectors of a run are stored, its last round, and the numbers of its nodes."""

    folder: str
    last: int
    numbers: DataFrame

    def named(self, ranks: DataFrame) -> DataFrame:
        """``ranks`` with the names of its nodes for their numbers."""
        return ranks.join(self.numbers, "node").withColumn("node", F.col("name")).select(*ranks.columns)


def _fingerprint(edges: DataFrame) -> str:
    """A name for the graph, from its edges in any order, repeats included."""
    row = edges.select(F.xxhash64("src", "dst").alias("h")).agg(
        F.count("h").alias("rows"), F.bit_xor("h").alias("either"), F.sum(F.col("h").cast("decimal(38,0)")).alias("total")
    ).first()
    return f"{row['rows']}-{(row['either'] or 0) & (2**64 - 1):x}-{int(row['total'] or 0) % 2**64:x}"


def _node_numbers(nodes: DataFrame, graph_dir: str) -> DataFrame:
    """``name, node``: the number of every node, saved in ``graph_dir`` by the first run that needs it."""
    spark = nodes.sparkSession
    saved = storage.complete_attempts(spark, graph_dir, "numbers")
    if not saved:
        path = f"{graph_dir}/numbers=0/attempt={uuid.uuid4().hex[:12]}"
        nodes.select(F.col("node").alias("name"), F.monotonically_increasing_id().alias("node")).write.mode("error").parquet(path)
        saved = {0: path}
    return spark.read.schema("name string, node long").parquet(saved[0])


def _numbered(edges: DataFrame, numbers: DataFrame) -> DataFrame:
    """``edges`` between node numbers instead of names."""
    for end in ("src", "dst"):
        names = numbers.select(F.col("name").alias(end), F.col("node").alias(f"{end}_number"))
        edges = edges.join(names, end).drop(end)
    return edges.select(F.col("src_number").alias("src"), F.col("dst_number").alias("dst"))


def pagerank_rounds(
    edges: DataFrame,
    state_dir: str,
    nodes: DataFrame | None = None,
    iterations: int = 20,
    damping: float = 0.8,
    save_every: int = 5,
    tolerance: float | None = None,
    keep_every_round: bool = False,
) -> RankRun:
    """Run PageRank in blocks of ``save_every`` rounds; return the folder and the last round.

    Each block is one job writing ``block=<last>/attempt=<run>/iteration=<i>``, the block's last
    round. When ``keep_every_round`` or ``tolerance`` is set, every round is a block of its own:
    a job that wrote several would compute the earlier ones again for each. With ``tolerance`` the run ends at
    the first round whose largest change is at most ``tolerance``.

    A rerun on the same ``state_dir`` goes on from the latest stored round that it can use: one of
    the same edges, nodes and damping, and not beyond ``iterations``. Nothing written is replaced.
    """
    spark = edges.sparkSession
    every_round = keep_every_round or tolerance is not None
    every_node = graph_nodes(edges)
    graph = _fingerprint(edges)
    if nodes is not None:
        graph += f"-{_fingerprint(nodes.select(F.col('node').alias('src'), F.lit(None).alias('dst')))}"
        every_node = every_node.unionByName(nodes.select("node")).distinct()
    graph_dir = f"{state_dir}/graph={graph}"
    numbers = _node_numbers(every_node, graph_dir)
    weighted = stored_by_key(weighted_edges(_numbered(edges, numbers), numbers), "src", "salt")
    folder = f"{graph_dir}/damping={damping!r}/{'every-round' if every_round else 'last-rounds'}"
    run = uuid.uuid4().hex[:12]
    usable = {last: path for last, path in _complete_blocks(spark, folder).items() if last <= iterations}
    if tolerance is not None:
        for last in sorted(usable):
            settled = _settled_round(spark, usable[last], last, tolerance)
            if settled is not None:
                return RankRun(folder, settled, numbers)
    start = max(usable, default=0)
    if start:
        ranks = _round(spark, folder, start).select("node", "rank", "salts")
    else:
        ranks = weighted.where("self").select(F.col("src").alias("node"), F.lit(1.0).alias("rank"), F.col("dst_salts").alias("salts"))
    while start < iterations:
        last = min(start + (1 if every_round else save_every), iterations)
        for _ in range(start, last):
            ranks = rank_step(weighted, ranks, damping)
        block = ranks.select("node", "rank", "change", "salts", F.lit(last).alias("iteration"))
        watch = None
        if tolerance is not None:
            # The largest change of the round is gathered while it is written.
            watch = Observation(f"changes_{last}")
            block = block.observe(watch, F.max("change").alias("largest"))
        path = f"{folder}/block={last}/attempt={run}"
        # A block is read back from its files, so what its rounds moved can go at once.
        with _setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
            block.write.mode("error").partitionBy("iteration").parquet(path)
        if watch is not None:
            largest = watch.get["largest"]
            if largest is None or largest <= tolerance:
                return RankRun(folder, last, numbers)
        ranks = _stored_round(spark, path, last).select("node", "rank", "salts")
        start = last
    return RankRun(folder, iterations, numbers)


def _settled_round(spark: SparkSession, block: str, last: int, tolerance: float) -> int | None:
    """The first stored round of ``block`` in which no rank changed by more than ``tolerance``."""
    if not any(name.startswith("iteration=") for name in storage.children(spark, block)):
        return last
    largest = spark.read.parquet(block).groupBy("iteration").agg(F.max("change").alias("m")).collect()
    return min((int(r["iteration"]) for r in largest if r["m"] is None or r["m"] <= tolerance), default=None)


def pagerank(
    edges: DataFrame,
    state_dir: str,
    nodes: DataFrame | None = None,
    iterations: int = 20,
    damping: float = 0.8,
    save_every: int = 5,
) -> DataFrame:
    """``node, rank`` after ``iterations`` rounds."""
    run = pagerank_rounds(edges, state_dir, nodes, iterations, damping, save_every)
    return run.named(_round(edges.sparkSession, run.folder, run.last).select("node", "rank"))


def pagerank_trace(
    edges: DataFrame, state_dir: str, iterations: int = 20, damping: float = 0.8
) -> DataFrame:
    """``iteration, node, rank`` for every round from 1 to ``iterations``."""
    spark = edges.sparkSession
    run = pagerank_rounds(edges, state_dir, None, iterations, damping, keep_every_round=True)
    # Runs of different lengths may have stored a round twice; one copy of each is read.
    paths = {}
    for block in _complete_blocks(spark, run.folder).values():
        for name in storage.children(spark, block):
            if name.startswith("iteration=") and int(name.split("=", 1)[1]) <= iterations:
                paths[name] = f"{block}/{name}"
    if not paths:
        return spark.createDataFrame([], "iteration int, node string, rank double")
    rounds = spark.read.option("basePath", run.folder).parquet(*paths.values())
    return run.named(rounds.select(F.col("iteration").cast("int"), "node", "rank"))


def pagerank_converged(
    edges: DataFrame,
    state_dir: str,
    tolerance: float = 1e-6,
    max_iterations: int = 100,
    damping: float = 0.8,
) -> DataFrame:
    """``node, rank, rounds``: rounds run until the largest change is at most ``tolerance``."""
    run = pagerank_rounds(edges, state_dir, None, max_iterations, damping, tolerance=tolerance)
    ranks = _round(edges.sparkSession, run.folder, run.last).select("node", "rank")
    return run.named(ranks).withColumn("rounds", F.lit(run.last).cast("int"))


REACHED = "node string, depth int, salts int"


def crawl_depth(edges: DataFrame, start: str, state_dir: str) -> DataFrame:
    """``node, depth``: the fewest edges from ``start`` to every node, NULL where no path leads.

    Breadth first: each job expands the frontier, drops nodes reached before and writes the new
    ones with their depth to ``state_dir``, until nothing new is found. While the frontier is small
    a job takes several levels at once, so long thin chains need few jobs. There is no depth limit.
    """
    spark = edges.sparkSession
    every_node = graph_nodes(edges).unionByName(spark.createDataFrame([(start,)], "node string")).distinct()
    weighted = stored_by_key(weighted_edges(edges, every_node), "src", "salt")
    links = weighted.where("NOT self").select("src", "salt", "dst", "dst_salts")
    nodes = weighted.where("self").select(F.col("src").alias("node"), F.col("dst_salts").alias("salts"))
    steps, depth, levels = [f"{state_dir}/step=0"], 0, LEVELS_AT_ONCE
    nodes.where(F.col("node") == start).select("node", F.lit(0).alias("depth"), "salts").write.mode("error").parquet(steps[0])
    while True:
        reached = spark.read.schema(REACHED).parquet(*steps)
        level = spark.read.schema(REACHED).parquet(steps[-1]).where(F.col("depth") == depth)
        found = None
        for _ in range(levels):
            sender = level.selectExpr("node AS src", "explode(sequence(0, salts - 1)) AS salt", "depth")
            level = links.join(sender, ["src", "salt"]).groupBy("dst").agg(
                F.expr("min(depth) + 1 AS depth"), F.max("dst_salts").alias("salts")
            ).withColumnRenamed("dst", "node")
            found = level if found is None else found.unionByName(level)
        nearest = found.groupBy("node").agg(F.min("depth").alias("depth"), F.max("salts").alias("salts"))
        depth += levels
        seen = Observation(f"depth_{depth}")
        new = nearest.join(reached, "node", "left_anti").observe(seen, F.count_if(F.col("depth") == depth).alias("frontier"))
        steps.append(f"{state_dir}/step={len(steps)}")
        # Looking for runtime filters takes exponential time on joins of joins, and finds none here.
        with _setting(spark, "spark.sql.optimizer.runtime.bloomFilter.enabled", "false"):
            new.write.mode("error").parquet(steps[-1])
        frontier = seen.get["frontier"]
        if not frontier:
            break
        levels = LEVELS_AT_ONCE if frontier <= SMALL_FRONTIER else 1
    reached = spark.read.schema(REACHED).parquet(*steps).select("node", "depth")
    return nodes.select("node").join(reached, "node", "left")
