"""Connected components of a graph of any size, by repeated star contraction.

Every round links the neighbours of each node to the smallest of them, first
the larger ones and then the smaller ones. Components become stars in a number
of rounds that grows with the logarithm of their size. A node with very many
links costs one row in an aggregate that is combined before the shuffle, and
its rows in a join that Spark may split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.runtime import materialize


def star_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node but the roots.

    ``edges`` has two columns of one type; their order, repeats and loops do not
    matter, and edges with a NULL end are left out. Each round is written to the
    shared checkpoint folder. No edges give no rows.
    """
    a, b = edges.columns
    pairs = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))
    )
    pairs = materialize(pairs.distinct(), "component-links")
    before = None
    while (now := _digest(pairs)) != before:
        before = now
        pairs = materialize(_link_smaller(_link_larger(pairs)), "component-links")
    return pairs


def _digest(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())


def _link_larger(pairs: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = pairs.union(pairs.select("root", "node")).toDF("at", "to")
    least = both.groupBy("at").agg(F.min("to").alias("least")).select("at", F.least("at", "least").alias("least"))
    return (
        both.where("to > at").join(least, "at").select(F.col("to").alias("node"), F.col("least").alias("root")).distinct()
    )


def _link_smaller(pairs: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = pairs.groupBy("node").agg(F.min("root").alias("least"))
    moved = pairs.join(least, "node").where("root != least").select(F.col("root").alias("node"), F.col("least").alias("root"))
    return moved.union(least).distinct()
