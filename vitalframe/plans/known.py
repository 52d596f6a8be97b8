"""Reports as they stood at past moments, from one pass over the load history."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import DEATH_ROLLUP_STATES, VACCINATION_ROLLUP_LOCATIONS
from .history import CURRENT_SPECS, VERSION_ORDER

#: The first day of each month from February 2023 to January 2025.
MONTH_STARTS = [dt.datetime(2023 + m // 12, m % 12 + 1, 1) for m in range(1, 25)]


def known_versions(history: DataFrame, table: str, moments: Sequence[dt.datetime], columns: Sequence[str]) -> DataFrame:
    """For each moment, the version of every record that was the latest then: ``as_of`` and ``columns``.

    A version loaded before a moment counts from the first such moment until a
    newer one does.  Of the versions between two moments only the last can ever
    count, so a record has at most one row per moment before any window runs.
    """
    key, _ = CURRENT_SPECS[table]
    at = F.array(*[F.lit(m.isoformat(sep=" ")).cast("timestamp_ntz") for m in sorted(set(moments))])
    since = F.size(F.filter(at, lambda m: m <= F.col("ingested_at")))
    payload = [c for c in columns if c not in key]
    latest = F.max(F.struct(*VERSION_ORDER, *payload)).alias("_row")
    kept = history.withColumn("_since", since).where(F.col("_since") < F.size(at)).groupBy(F.xxhash64(*key).alias("_hash"), *key, "_since").agg(latest)
    until = F.lead("_since", 1, len(set(moments))).over(Window.partitionBy("_hash", *key).orderBy("_since"))
    spans = kept.withColumn("_until", until)
    return spans.select(F.explode(F.slice(at, F.col("_since") + 1, F.col("_until") - F.col("_since"))).alias("as_of"), *[F.col(c) if c in key else F.col(f"_row.{c}").alias(c) for c in columns])


def reports_as_known(deaths: DataFrame, vaccination: DataFrame, moments: Sequence[dt.datetime] = MONTH_STARTS) -> DataFrame:
    """Deaths per state and people fully vaccinated per location as known at each moment, ranked."""
    dead = known_versions(deaths, "death_counts", moments, ["state", "covid_19_deaths"])
    dead = dead.where(F.col("covid_19_deaths").isNotNull() & ~F.col("state").isin(*DEATH_ROLLUP_STATES))
    done = known_versions(vaccination, "vaccination_counts", moments, ["location", "series_complete"])
    done = done.where(F.col("series_complete").isNotNull() & ~F.col("location").isin(*VACCINATION_ROLLUP_LOCATIONS))
    values = dead.groupBy("as_of", F.lit("deaths_by_state_current").alias("report"), F.col("state").alias("place")).agg(F.sum("covid_19_deaths").cast("long").alias("value"))
    values = values.unionByName(
        done.groupBy("as_of", F.lit("vaccination_progress_current").alias("report"), F.col("location").alias("place")).agg(F.max("series_complete").alias("value"))
    )
    return values.withColumn("place_rank", F.rank().over(Window.partitionBy("as_of", "report").orderBy(F.col("value").desc())))


def _sql(report: str, table: str, key: Sequence[str], place: str, value: str, counter: str, left_out: Sequence[str]) -> str:
    return f"""
SELECT as_of, '{report}' AS report, {place} AS place, CAST({value} AS BIGINT) AS value,
  CAST(RANK() OVER (PARTITION BY as_of ORDER BY {value} DESC) AS INT) AS place_rank
FROM (
  SELECT m.as_of, t.*, ROW_NUMBER() OVER (PARTITION BY m.as_of, {', '.join(key)} ORDER BY ingested_at DESC, run_id DESC, id DESC) AS rn
  FROM {table} t, (SELECT UNNEST(generate_series(TIMESTAMP '2023-02-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH)) AS as_of) m
  WHERE t.ingested_at < m.as_of)
WHERE rn = 1 AND {counter} IS NOT NULL AND {place} NOT IN ({', '.join(f"'{x}'" for x in left_out)})
GROUP BY as_of, {place}
"""


REPORTS_AS_KNOWN_SQL = "\nUNION ALL\n".join(
    [
        _sql("deaths_by_state_current", "death_counts", CURRENT_SPECS["death_counts"][0], "state", "SUM(covid_19_deaths)", "covid_19_deaths", DEATH_ROLLUP_STATES),
        _sql("vaccination_progress_current", "vaccination_counts", CURRENT_SPECS["vaccination_counts"][0], "location", "MAX(series_complete)", "series_complete", VACCINATION_ROLLUP_LOCATIONS),
    ]
)
