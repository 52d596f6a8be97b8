"""Parquet table sinks partitioned by load run.

A load writes each run's rows into that run's partition with dynamic
partition overwrite, so rerunning a load replaces the run's rows instead of
adding to them, while other runs' partitions stay untouched.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def ensure_table(spark: SparkSession, path: str, schema: T.StructType, partition_by: Sequence[str]) -> bool:
    """Create an empty partitioned Parquet table at ``path`` if none exists;
    returns whether it was created now."""
    if table_exists(spark, path):
        return False
    empty = spark.createDataFrame([], schema)
    empty.write.mode("append").partitionBy(*partition_by).parquet(path)
    return True


def dealt(df: DataFrame, partition_by: Sequence[str], few_rows: bool = False) -> DataFrame:
    """Bring the rows of each table partition together before they are written.

    ``few_rows`` tells that no partition has more than a few rows, so that writing takes
    one file after another: then every core gets its share of the files.
    """
    if few_rows:
        return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *partition_by)
    # Rebalancing puts a small partition in one file and splits one with most rows.
    return df.hint("rebalance", *partition_by)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str], few_rows: bool = False) -> None:
    """Replace the partitions present in ``df`` and leave every other one alone; see :func:`dealt` for ``few_rows``."""
    (
        dealt(df, partition_by, few_rows).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def clear_partition(spark: SparkSession, path: str, schema: T.StructType, partition: Mapping[str, object]) -> None:
    """Replace one partition of a table by no rows, where it has any; no other partition is looked at."""
    folder = "/".join([path, *(f"{name}={value}" for name, value in partition.items())])
    rest = T.StructType([f for f in schema.fields if f.name not in partition])
    if table_exists(spark, folder) and not spark.read.schema(rest).parquet(folder).isEmpty():
        spark.createDataFrame([], rest).write.mode("overwrite").parquet(folder)


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Append rows to a relational table through JDBC, in parallel per partition."""
    df.write.jdbc(url, table, mode="append", properties=properties or {})

