"""Gapless ranks within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELLS = 256


def gapless_rank(df: DataFrame, group: str, order: list[str], name: str, cells: int = CELLS) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each ``group``, in no promised order.

    A group is dealt over ``cells`` cells by a hash of ``order``; rows are
    numbered inside their cell and shifted by the sizes of the cells before it,
    so a group with a third of all rows never meets in one task.  ``df`` must
    be a stored table, since it is read twice; rows that tie in all of
    ``order`` must be interchangeable.
    """
    dealt = df.withColumn("_cell", F.pmod(F.xxhash64(*order), F.lit(cells)).cast("int"))
    sizes = dealt.groupBy(group, "_cell").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select(
        F.col(group).alias("_group"),
        F.col("_cell").alias("_of_cell"),
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_shift"),
    )
    inside = F.row_number().over(Window.partitionBy(group, "_cell").orderBy(*order)) - 1
    return (
        dealt.withColumn("_inside", inside)
        .join(shifts, (F.col(group) == F.col("_group")) & (F.col("_cell") == F.col("_of_cell")))
        .withColumn(name, (F.col("_inside") + F.col("_shift")).cast("long"))
        .drop("_cell", "_inside", "_group", "_of_cell", "_shift")
    )
