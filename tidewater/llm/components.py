"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import Written


def _to_least(edges: DataFrame, both_ways: bool) -> DataFrame:
    """One star step: links each node's neighbours to the least node among them and itself.

    ``both_ways`` looks at all neighbours and moves the larger ones; otherwise only
    smaller neighbours count, and the node itself moves too.  The minimum is combined
    before the shuffle, and the join that follows can be split where a node has many edges.
    """
    if both_ways:
        edges = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.min("b").alias("_m")).select(F.col("a").alias("_a"), F.least("_m", "a").alias("_m"))
    moved = edges.join(least, F.col("a") == F.col("_a"))
    if both_ways:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("_m").alias("b")).distinct()
    own = least.select(F.col("_a").alias("a"), F.col("_m").alias("b"))
    return moved.select(F.col("b").alias("a"), F.col("_m").alias("b")).union(own).where("a > b").distinct()


def connected_components(edges: DataFrame) -> Written:
    """For every node of the edges (``a``, ``b``, both long) its ``component``: the least node it is linked with.

    Edges of a node with itself are ignored.  Large-star and small-star steps alternate until
    nothing changes, which takes a number of rounds that grows with the logarithm of the
    number of nodes.  Each round is written out, so that a lost executor costs one round.
    """
    state = Written(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges"
    )
    print_of = None
    while True:
        step = Written(_to_least(_to_least(state.df, True), False), "edges")
        seen = step.df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        state.remove()
        state = step
        if seen == print_of or not seen[0]:
            break
        print_of = seen
    nodes = state.df.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = state.df.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    out = Written(nodes.union(roots), "components")
    state.remove()
    return out
