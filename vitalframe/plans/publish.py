"""Publish the eleven standard reports as tables from one read of the inputs."""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import audit, chronic, deaths, vaccination

STANDARD_REPORTS = (
    "deaths_by_state",
    "deaths_by_age_group",
    "weekly_death_trend",
    "top_conditions_by_age",
    "prevalence_percentiles",
    "chronic_yoy_change",
    "chronic_state_burden",
    "vaccination_progress",
    "vaccination_rollout",
    "audit_summary",
    "data_freshness",
)


def standard_reports(
    death_counts: DataFrame,
    chronic_indicators: DataFrame,
    vaccination_counts: DataFrame,
    load_audit: DataFrame,
    as_of: dt.datetime | None = None,
) -> dict[str, DataFrame]:
    """The eleven reports over the given inputs, by name."""
    return {
        "deaths_by_state": deaths.deaths_by_state(death_counts),
        "deaths_by_age_group": deaths.deaths_by_age_group(death_counts),
        "weekly_death_trend": deaths.weekly_death_trend(death_counts),
        "top_conditions_by_age": deaths.top_conditions_by_age(death_counts),
        "prevalence_percentiles": chronic.prevalence_percentiles(chronic_indicators),
        "chronic_yoy_change": chronic.chronic_yoy_change(chronic_indicators),
        "chronic_state_burden": chronic.chronic_state_burden(chronic_indicators),
        "vaccination_progress": vaccination.vaccination_progress(vaccination_counts),
        "vaccination_rollout": vaccination.vaccination_rollout(vaccination_counts),
        "audit_summary": audit.audit_summary(load_audit),
        "data_freshness": audit.data_freshness(death_counts, chronic_indicators, vaccination_counts, as_of),
    }


def publish_reports(
    spark: SparkSession,
    inputs: dict[str, DataFrame],
    target: str,
    as_of: dt.datetime | None = None,
) -> DataFrame:
    """Write each standard report to ``target/<report>`` (replacing any previous
    version) and return one row per report with its published row count.

    ``inputs`` maps the four table names to DataFrames.  Each DataFrame's file
    listing is fixed when it is created, so every report reads the same
    snapshot of the append-only inputs even if a load lands meanwhile.
    """
    reports = standard_reports(
        inputs["death_counts"], inputs["chronic_indicators"], inputs["vaccination_counts"], inputs["load_audit"], as_of
    )

    def publish(name: str, df: DataFrame) -> tuple[str, int]:
        path = os.path.join(target, name)
        df.write.mode("overwrite").parquet(path)
        return name, spark.read.parquet(path).count()

    # The reports are independent jobs; submit them side by side.
    with ThreadPoolExecutor(max_workers=4) as pool:
        counts = list(pool.map(lambda kv: publish(*kv), reports.items()))
    return spark.createDataFrame(counts, "report string, row_count bigint").orderBy(F.col("report"))
