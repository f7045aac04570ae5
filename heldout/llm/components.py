"""Connected components of a graph that no single machine holds.

Stars: every node in turn links its larger neighbours, then its smaller ones,
to the smallest node it knows.  A few rounds turn each component into one star
around its smallest node.  Minimums are taken by aggregation and joined back,
so a node with very many neighbours is split like any skewed join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heldout.session import RunFolder


def _link_larger(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the smallest of its neighbourhood."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _link_smaller(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them; in ``edges``, a > b."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    others = edges.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return least.select("a", F.col("least").alias("b")).unionByName(others).distinct()


def connected_components(edges: DataFrame, folder: RunFolder) -> DataFrame:
    """``node, component`` for each node but the smallest of its component, whose value names the component.

    ``edges`` has long columns ``a`` and ``b``, in any direction and with
    repeats.  Each round is stored in ``folder``.
    """
    a, b = F.greatest("a", "b"), F.least("a", "b")
    edges = edges.select(a.alias("a"), b.alias("b")).where("a > b")
    before, turn = None, 0
    while True:
        edges = folder.table(_link_smaller(_link_larger(edges)), f"links_{turn}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before, turn = now, turn + 1
