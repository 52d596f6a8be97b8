"""Connected components of a graph that no single machine needs to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalframe.llm.staging import staged


def _hooked(links: DataFrame, upwards: bool) -> DataFrame:
    """Point neighbours of each node at the smallest node among them and itself.

    ``upwards`` moves a node's larger neighbours, otherwise the node and its
    smaller ones.  ``links`` is a stored table with ``a`` > ``b``.
    """
    both = links.union(links.select("b", "a")).toDF("node", "other") if upwards else links.toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least")).select(
        F.col("node").alias("_node"), F.least("node", "least").alias("least")
    )
    # The xor keeps the join from reusing the aggregate's partitioning: both
    # sides are shuffled for the join, so a hub's links can be split.
    joined = both.join(least, F.col("node").bitwiseXOR(F.lit(1)) == F.col("_node").bitwiseXOR(F.lit(1)))
    if upwards:
        return joined.where("other > node").select(F.col("other").alias("a"), F.col("least").alias("b"))
    moved = joined.where("other > least").select(F.col("other").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select(F.col("_node").alias("a"), F.col("least").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``node``, ``root`` for every node that ``links`` (two long columns) touches.

    ``root`` is the smallest node of the component.  Alternating large-star and
    small-star steps shrink every component to a star; each step is a written
    table, and only its size and checksum reach the driver.
    """
    first = links.toDF("x", "y").where("x != y")
    current = staged(first.select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct(), "links")
    seen = None
    while True:
        mark = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen or mark[0] == 0:
            break
        seen = mark
        large = staged(_hooked(current, upwards=True).distinct(), "large-star")
        current = staged(_hooked(large, upwards=False).distinct(), "small-star")
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
