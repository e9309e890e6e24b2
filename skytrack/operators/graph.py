"""Iterative graph computations expressed as DataFrame joins and aggregates.

Loops run on the driver but every step is a distributed join/aggregate; lineage
is cut with reliable checkpoints in the shared checkpoint folder so plans do not
grow with the number of steps and a lost executor recomputes from the last
checkpoint. Only scalars (counts, sums, convergence measures) reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrack.session import cut_lineage, stored


def _matvec(m: DataFrame, y: DataFrame) -> DataFrame:
    """(row, col, v) times vector (node, x) -> (node, x)."""
    return (m.join(y.withColumnRenamed("node", "col"), "col")
            .groupBy(F.col("row").alias("node")).agg(F.sum(F.col("v") * F.col("x")).alias("x")))


def pagerank(edges: DataFrame, nodes: DataFrame, damping: float = 0.85, tol: float = 1e-10,
             steps_per_round: int = 8) -> DataFrame:
    """PageRank with dangling mass spread uniformly; returns (node, pagerank) summing to 1.

    ``edges``: (src, dst, w) with positive weights and src <> dst; ``nodes``: (node).
    With dangling mass redistributed uniformly, the scores are proportional to the
    fixed point of x = (1-d)/N + d P^T x, where P drops dangling rows, so no step needs a
    global term and one division at the end normalises. Steps repeat until a round of them
    changes the scores by less than ``tol`` in total.
    """
    n_nodes = nodes.count()
    if n_nodes == 0:
        return nodes.select(F.col("node"), F.lit(0.0).alias("pagerank")).limit(0)
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    # d * P^T as (row = dst, col = src, v), stored once for all steps.
    a = cut_lineage(edges.join(out_w, "src")
                    .select(F.col("dst").alias("row"), F.col("src").alias("col"),
                            (F.lit(damping) * F.col("w") / F.col("out_w")).alias("v")))
    base = F.lit((1.0 - damping) / n_nodes)
    start = cut_lineage(nodes.select("node", base.alias("x")))
    x = start
    while True:
        new = x
        for _ in range(steps_per_round):
            new = start.unionByName(_matvec(a, new)).groupBy("node").agg(F.sum("x").alias("x"))
        new = cut_lineage(new)
        change, total = (new.join(x.withColumnRenamed("x", "old"), "node")
                         .agg(F.sum(F.abs(F.col("x") - F.col("old"))), F.sum("x")).first())
        x = new
        if change < tol:
            return x.select("node", (F.col("x") / F.lit(total)).alias("pagerank"))


def earliest_arrivals(legs: DataFrame, start: str) -> DataFrame:
    """Earliest same-day arrival at every airport reachable from ``start``.

    ``legs``: (flight_date, origin, dest, dep_time, arr_time). A chain starts with
    any leg from ``start`` and each next leg departs after the previous arrival.
    Label-correcting search by number of legs: E_k(v) is the earliest arrival at v
    with at most k legs, E_{k+1}(v) = min(E_k(v), earliest arrival of a leg u -> v
    departing after E_k(u)). Only airports whose label improved in the last step
    are expanded. n_legs is the step of the last improvement, i.e. the fewest legs
    of a chain arriving at the earliest time. Returns flight_date, airport,
    earliest_arrival, n_legs, without the start airport.
    """
    # The fastest arrival per (date, origin, dest, departure) is all a chain can use.
    best_legs = cut_lineage(
        legs.groupBy("flight_date", "origin", "dest", "dep_time")
        .agg(F.min("arr_time").alias("arr_time")))
    state = cut_lineage(
        best_legs.where((F.col("origin") == start) & (F.col("dest") != start))
        .groupBy("flight_date", F.col("dest").alias("airport"))
        .agg(F.min("arr_time").alias("earliest_arrival"))
        .withColumn("n_legs", F.lit(1)))
    frontier = state
    step = 1
    while True:
        step += 1
        reached = (frontier.select("flight_date", F.col("airport").alias("origin"),
                                   F.col("earliest_arrival").alias("ready"))
                   .join(best_legs, ["flight_date", "origin"])
                   .where((F.col("dep_time") > F.col("ready")) & (F.col("dest") != start))
                   .groupBy("flight_date", F.col("dest").alias("airport"))
                   .agg(F.min("arr_time").alias("cand")))
        merged = state.join(reached, ["flight_date", "airport"], "full_outer")
        improved = F.col("cand").isNotNull() & (
            F.col("earliest_arrival").isNull() | (F.col("cand") < F.col("earliest_arrival")))
        new_state = cut_lineage(merged.select(
            "flight_date", "airport",
            F.when(improved, F.col("cand")).otherwise(F.col("earliest_arrival")).alias("earliest_arrival"),
            F.when(improved, F.lit(step)).otherwise(F.col("n_legs")).alias("n_legs"),
            improved.alias("_improved")))
        frontier = new_state.where("_improved").drop("_improved")
        state = new_state.drop("_improved")
        if frontier.isEmpty():
            break
    return state.select("flight_date", "airport", F.col("earliest_arrival").cast("int"),
                        F.col("n_legs").cast("int"))


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Join each node's neighbours (``large``: the larger ones, else the smaller) to its smallest."""
    pairs = edges
    if large:
        pairs = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    joined = pairs.join(least, "a")
    if large:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            least.select("a", F.col("m").alias("b")))
    return moved.where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges ``a``-``b``; component is its smallest node.

    Alternating star contractions: every step rewires edges towards smaller nodes and keeps
    the components as they are. Neither a component nor its members gather in one
    place, and the number of steps grows with the logarithm of the longest chain.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b")
    last = None
    while True:
        edges = stored(_star(_star(edges, large=True), large=False), "components")
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == last:
            break
        last = now
    # Now every component is a star around its smallest node.
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(edges.select("b", "b").distinct()))
