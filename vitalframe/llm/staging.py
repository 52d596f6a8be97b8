"""Intermediate tables in the cluster's shared folder, and joins that survive hot keys."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalframe.session import shared_dir


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    This cuts the lineage like ``checkpoint()``, so an executor lost later costs
    no recomputation, but keeps the columns prunable.  The reread table has no
    partitioning, so a join on it is shuffled afresh and adaptive execution may
    split its hot keys.
    """
    path = f"{shared_dir(df.sparkSession).rstrip('/')}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_or_empty(column: str) -> F.Column:
    """A text column with null read as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def without_rows(docs: DataFrame, dropped: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The rows of ``docs`` whose (id, text hash) is not in ``dropped``.

    ``dropped`` has columns ``id`` and ``text_key`` (xxhash64 of the text) and
    distinct rows.  It is left to Spark to broadcast it, by its size on disk.
    """
    gone = dropped.select(F.col("id").alias("_gone_id"), F.col("text_key").alias("_gone_key"))
    match = docs[id_col].eqNullSafe(F.col("_gone_id")) & (F.xxhash64(text_or_empty(text_col)) == F.col("_gone_key"))
    return docs.join(gone, match, "left_anti")
