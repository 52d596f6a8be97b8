"""How indicator values are distributed, from one small summary per load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sinks.tables import overwrite_partitions

#: Size of a sketch: ranks are off by 0.3 % at most in 99 of 100 cases, far less than the 1 % that reports allow.
SKETCH_SIZE = 1200
QUANTILES = {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}
GROUP = ["topic", "data_value_type"]
SUMMARIES = "run_id bigint, topic string, data_value_type string, value_count bigint, min_value decimal(18,6), max_value decimal(18,6), sketch binary"


def summarise_loads(chronic: DataFrame, path: str) -> None:
    """Store a summary per run, topic and value type of ``chronic``'s rows at ``path``; a run summarised again replaces its own."""
    value = F.col("data_value")
    summary = chronic.where(value.isNotNull()).groupBy("run_id", *GROUP).agg(
        F.count(F.lit(1)).alias("value_count"), F.min(value).alias("min_value"), F.max(value).alias("max_value"), F.kll_sketch_agg_double(value.cast("double"), SKETCH_SIZE).alias("sketch")
    )
    overwrite_partitions(summary, path, ["run_id"])


def value_distribution(spark: SparkSession, path: str) -> DataFrame:
    """Counts, extremes and approximate quantiles per topic and value type over all summaries at ``path``."""
    merged = spark.read.schema(SUMMARIES).parquet(path).groupBy(*GROUP).agg(
        F.sum("value_count").alias("value_count"),
        F.count(F.lit(1)).alias("loads"),  # a run has one summary per group
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"),
    )
    quantile = lambda q: F.kll_sketch_get_quantile_double("sketch", F.lit(q))
    return merged.select(*GROUP, "value_count", "loads", "min_value", "max_value", *[quantile(q).alias(name) for name, q in QUANTILES.items()])
