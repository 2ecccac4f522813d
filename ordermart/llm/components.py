"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.session import checkpoint_dir


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    """``edges`` (a, b) with the smallest b of each a; a busy a is summed up before it is shuffled."""
    return edges.join(edges.groupBy("a").agg(F.min("b").alias("least")), "a")


def connected_components(edges: DataFrame, max_rounds: int = 50) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is named by its smallest node.

    Alternates two steps until nothing changes: every node links its larger
    neighbours, then its smaller ones, to the smallest node it knows. The
    number of edges never grows, and the number of rounds follows the logarithm
    of the longest chain. Each round is written to the checkpoint folder.
    """
    checkpoint_dir(edges.sparkSession)
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    for _ in range(max_rounds):
        both = edges.union(edges.select("b", "a"))
        large = (
            _smallest_neighbour(both)
            .where("b > a")
            .select(F.col("b").alias("a"), F.least("least", "a").alias("b"))
            .distinct()
        )
        known = _smallest_neighbour(large)
        small = known.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = small.union(known.select("a", F.col("least").alias("b"))).distinct().checkpoint()
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        before = state
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
