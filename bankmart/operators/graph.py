"""Iterative graph algorithms as DataFrame joins and aggregations.

Each iteration is one Spark job: the new state is written to the shared
folder (cutting the lineage, so a lost executor recomputes one
iteration, not all of them), and the figures that steer the loop (labels
changed, rank moved, rank held by dangling nodes) are observed during that
same job rather than by extra passes.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from bankmart.session import ScratchTables, ensure_checkpoint_dir

FEW_LINKS = 100_000
PATIENCE = 20


def _materialise(df: DataFrame, name: str, *metrics) -> tuple[DataFrame, dict]:
    obs = Observation(name)
    out = df.observe(obs, *metrics).checkpoint(eager=True)
    return out, obs.get


def joined_nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every node of a few links (a, b) with the smallest that it reaches."""
    leads: dict = {}

    def smallest(node):
        while leads.setdefault(node, node) != node:
            leads[node] = node = leads[leads[node]]
        return node

    for batch in batches:
        for a, b in zip(batch["a"], batch["b"]):
            low, high = sorted((smallest(a), smallest(b)))
            leads[high] = low
    if leads:
        yield pd.DataFrame({"node": list(leads), "rep": [smallest(node) for node in leads]})


def edge_components(edges: DataFrame) -> DataFrame:
    """Label every node named by `edges` (undirected `src`, `dst`) with the
    smallest node reachable from it.  Returns (node, component).

    Randomised contraction: each round every node picks one representative
    among itself and its neighbours, and the edges are rewritten between
    representatives, until none is left.  The first round picks the smallest
    node, which finishes stars and cliques at once; later rounds order nodes
    by a fresh hash, so that long chains also shrink by a constant share per
    round whatever their numbering.  The last `FEW_LINKS` are joined by one task.  NULL ends and loops link nothing."""
    ensure_checkpoint_dir(edges.sparkSession)
    with ScratchTables(edges.sparkSession) as scratch:
        return _contracted(edges, scratch).checkpoint()


def _contracted(edges: DataFrame, scratch: ScratchTables) -> DataFrame:
    def distinct_links(df: DataFrame, a: str, b: str) -> tuple[DataFrame, int]:
        seen = Observation()
        links = df.where(F.col(a) != F.col(b)).select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()
        links = scratch.write(links.observe(seen, F.count(F.lit(1)).alias("n")))
        return links, seen.get["n"]

    links, left = distinct_links(edges, "src", "dst")
    if left == 0:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    rounds = []
    while left > FEW_LINKS:
        def order(c: str, n: int = len(rounds)):
            return F.struct((F.xxhash64(F.lit(n), c) if n else F.lit(0)).alias("o"), F.col(c).alias("v"))

        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        chosen = scratch.write(both.groupBy("a").agg(F.min(order("b")).alias("m"))
                               .select(F.col("a").alias("node"), F.least("m", order("a"))["v"].alias("rep")))
        rounds.append(chosen)
        moved = (links.join(chosen.select(F.col("node").alias("a"), F.col("rep").alias("ra")), "a")
                 .join(chosen.select(F.col("node").alias("b"), F.col("rep").alias("rb")), "b"))
        links, left = distinct_links(moved, "ra", "rb")
    if left:
        kind = links.schema["a"].dataType.simpleString()
        rounds.append(scratch.write(links.coalesce(1).mapInPandas(joined_nodes, f"node {kind}, rep {kind}")))
    # From the last round back, every node takes on what its choice has become.
    labels = rounds.pop()
    while rounds:
        later = labels.select(F.col("node").alias("rep"), F.col("rep").alias("last"))
        labels = scratch.write(rounds.pop().join(later, "rep", "left").select("node", F.coalesce("last", "rep").alias("rep")))
    smallest = labels.groupBy("rep").agg(F.min("node").alias("component"))
    return labels.join(smallest, "rep").select("node", "component")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every `node` of `nodes` with the smallest node reachable from it
    over the undirected `edges` (`src`, `dst`); a node without edges is its
    own component.  Returns (node, component)."""
    found = edge_components(edges)
    return (nodes.select("node").distinct().join(found, "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))


def pagerank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10) -> DataFrame:
    """PageRank over weighted directed `edges` (src, dst, weight).

    rank(v) = (1 - d) / N + d * (sum of rank(u) * w(u, v) / out(u) over
    edges u -> v + mass of nodes without out-edges / N); ranks sum to 1.
    Iterates until the L1 change is below `tolerance`.  Returns (node, rank).

    Only inner nodes, those with edges both in and out, take part in each
    iteration.  All nodes without in-edges share one rank, the base, and those
    without out-edges hold what the others leave of 1; a last pass over all edges
    gives every node its rank."""
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("out"))
    shares, _ = _materialise(
        edges.join(out_weight, "src").select("src", "dst", (F.col("weight") / F.col("out")).alias("p")),
        "shares", F.count(F.lit(1)).alias("n"))
    ends = (shares.select(F.col("src").alias("node"), F.lit(True).alias("has_out"), F.lit(False).alias("has_in"))
            .unionByName(shares.select(F.col("dst").alias("node"), F.lit(False).alias("has_out"), F.lit(True).alias("has_in"))))
    nodes, seen = _materialise(
        ends.groupBy("node").agg(F.max("has_out").alias("has_out"), F.max("has_in").alias("has_in")),
        "pagerank-nodes", F.count(F.lit(1)).alias("n"), F.count_if(~F.col("has_in")).alias("sources"),
        F.count_if(F.col("has_in") & F.col("has_out")).alias("inner"))
    n, sources = seen["n"], seen["sources"]
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    inner = nodes.where("has_in and has_out").select("node")
    to_inner = shares.join(inner.withColumnRenamed("node", "dst"), "dst", "left_semi")
    # Kept by source over all iterations, so that only ranks are shuffled.
    links = (to_inner.join(inner.withColumnRenamed("node", "src"), "src", "left_semi")
             .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "src").persist())
    fed = (to_inner.join(inner.withColumnRenamed("node", "src"), "src", "left_anti")
           .groupBy(F.col("dst").alias("node")).agg(F.sum("p").alias("fed")))
    ranks, _ = _materialise(
        inner.join(fed, "node", "left").select("node", F.coalesce("fed", F.lit(0.0)).alias("fed"), F.lit(1.0 / n).alias("rank")),
        "pagerank-0", F.count(F.lit(1)).alias("n"))
    base, held = 1.0 / n, seen["inner"] / n

    def next_base() -> float:
        return (1.0 - damping + damping * (1.0 - held - sources * base)) / n

    # The change over all nodes shrinks by the damping factor each time, that of
    # the inner ones not always.  If it has found no new low for `PATIENCE` times, it
    # is what rounding leaves.
    deltas = [float("inf")]
    while deltas[-1] >= tolerance and (len(deltas) <= PATIENCE or min(deltas[-PATIENCE:]) < min(deltas[:-PATIENCE])):
        contrib = (links.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
                   .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("p") * F.col("rank")).alias("c")))
        following = next_base()
        step = (ranks.join(contrib, "node", "left")
                .select("node", "fed", F.col("rank").alias("prev"),
                        (F.lit(following) + F.lit(damping) * (F.col("fed") * F.lit(base) + F.coalesce("c", F.lit(0.0)))).alias("rank")))
        step, seen = _materialise(step, f"pagerank-{len(deltas)}", F.sum(F.abs(F.col("rank") - F.col("prev"))).alias("delta"),
                                  F.sum("rank").alias("held"))
        ranks = step.select("node", "fed", "rank")
        deltas.append((seen["delta"] or 0.0) + n * abs(following - base))
        base, held = following, seen["held"] or 0.0
    links.unpersist()
    received = (shares.join(ranks.select(F.col("node").alias("src"), "rank"), "src", "left")
                .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("p") * F.coalesce("rank", F.lit(base))).alias("c")))
    return nodes.join(received, "node", "left").select(
        "node", (F.lit(next_base()) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("rank"))
