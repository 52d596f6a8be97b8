"""Load-health and freshness reports over the audit log and typed tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exact import pct
from ..schemas import FAILED, PARTIAL, SUCCESS
from .sql_text import pct_sql


def audit_summary(audit: DataFrame) -> DataFrame:
    """Per feed: runs, rows inserted and failed, row success rate, status counts, last completion."""
    out = audit.groupBy("pipeline_name").agg(
        F.count(F.lit(1)).alias("total_runs"),
        F.sum("rows_inserted").cast("bigint").alias("total_rows_inserted"),
        F.sum("rows_failed").cast("bigint").alias("total_rows_failed"),
        pct(F.sum("rows_inserted"), F.sum("rows_fetched"), 2).alias("success_rate_pct"),
        F.count_if(F.col("status") == SUCCESS).alias("successful_runs"),
        F.count_if(F.col("status") == FAILED).alias("failed_runs"),
        F.max("completed_at").alias("last_run"),
    )
    return out.orderBy(F.col("last_run").desc_nulls_first(), F.col("pipeline_name"))


def _as_of_col(as_of: dt.datetime | Column | None) -> Column:
    if as_of is None:
        return F.localtimestamp()
    if isinstance(as_of, Column):
        return as_of.cast("timestamp_ntz")
    # A plain datetime literal would be zoned; pass it as text.
    return F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")


def data_freshness(
    deaths: DataFrame,
    chronic: DataFrame,
    vaccination: DataFrame,
    as_of: dt.datetime | Column | None = None,
) -> DataFrame:
    """Latest load time, age as of ``as_of`` and row count of each typed table."""
    now = _as_of_col(as_of)

    def one(df: DataFrame, label: str) -> DataFrame:
        return df.agg(F.max("ingested_at").alias("last_ingested"), F.count(F.lit(1)).alias("total_records")).select(
            F.lit(label).alias("table_name"),
            "last_ingested",
            (now - F.col("last_ingested")).cast("interval day to second").alias("data_age"),
            F.col("total_records").cast("bigint"),
        )

    out = one(deaths, "covid_deaths").unionByName(one(chronic, "chronic_disease")).unionByName(one(vaccination, "vaccination"))
    return out.orderBy(F.col("last_ingested").desc_nulls_first(), "table_name")


def run_durations(audit: DataFrame) -> DataFrame:
    """Per feed and status: runs, mean and longest duration in seconds."""
    seconds = (F.unix_micros(F.col("completed_at").cast("timestamp")) - F.unix_micros(F.col("started_at").cast("timestamp"))) / F.lit(1e6)
    kept = audit.filter(F.col("completed_at").isNotNull() & F.col("started_at").isNotNull())
    return kept.groupBy("pipeline_name", "status").agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg(seconds).alias("mean_seconds"),
        F.max(seconds).alias("max_seconds"),
    )


def failed_run_errors(audit: DataFrame) -> DataFrame:
    """Failed loads per feed grouped by the first line of their error message."""
    head = F.when(
        F.instr("error_message", "\n") > 0,
        F.substring_index("error_message", "\n", 1),
    ).otherwise(F.col("error_message"))
    return (
        audit.filter(F.col("status") == FAILED)
        .groupBy("pipeline_name", head.alias("error_head"))
        .agg(F.count(F.lit(1)).alias("runs"), F.max("completed_at").alias("last_failure"))
    )


def daily_load_volume(audit: DataFrame) -> DataFrame:
    """Per feed and calendar day of start: runs and rows fetched, inserted and failed."""
    return audit.groupBy("pipeline_name", F.to_date("started_at").alias("day")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum("rows_fetched").cast("bigint").alias("rows_fetched"),
        F.sum("rows_inserted").cast("bigint").alias("rows_inserted"),
        F.sum("rows_failed").cast("bigint").alias("rows_failed"),
        F.count_if(F.col("status").isin("NO_DATA", FAILED)).alias("unloaded_runs"),
    )


def audit_reconciliation(audit: DataFrame, deaths: DataFrame, chronic: DataFrame, vaccination: DataFrame) -> DataFrame:
    """Each audit row's inserted count against the rows its run left in the feed's table.

    The per-run counts are aggregated first (one row per run and feed, map-side
    combined), so the join sees only as many rows as there are runs.
    """
    present = (
        deaths.groupBy("run_id").agg(F.count(F.lit(1)).alias("rows_present")).withColumn("pipeline_name", F.lit("covid_deaths"))
        .unionByName(
            chronic.groupBy("run_id").agg(F.count(F.lit(1)).alias("rows_present")).withColumn("pipeline_name", F.lit("chronic_disease"))
        )
        .unionByName(
            vaccination.groupBy("run_id").agg(F.count(F.lit(1)).alias("rows_present")).withColumn("pipeline_name", F.lit("vaccination"))
        )
    )
    joined = audit.join(present, ["run_id", "pipeline_name"], "left")
    rows_present = F.coalesce(F.col("rows_present"), F.lit(0)).cast("bigint")
    return joined.select(
        "id",
        "run_id",
        "pipeline_name",
        "status",
        "rows_inserted",
        rows_present.alias("rows_present"),
        (rows_present == F.col("rows_inserted")).alias("matches"),
    )


# Reference SQL (DuckDB, tables registered as views under their names).

def load_latency(requests: DataFrame, audit: DataFrame) -> DataFrame:
    """Per fetch, the time from its first page request to its latest audit row."""
    first = requests.filter(F.col("kind") == "page").groupBy("run_id", "feed").agg(F.min("requested_at").alias("first_requested"))
    latest = F.max(F.struct("completed_at", "id", "status")).alias("latest")
    loaded = audit.groupBy("run_id", F.col("pipeline_name").alias("feed")).agg(latest)
    return first.join(loaded, ["run_id", "feed"], "left").select(
        "run_id",
        "feed",
        "first_requested",
        F.col("latest.completed_at").alias("loaded_at"),
        F.col("latest.status").alias("status"),
        (F.expr("timestampdiff(MICROSECOND, first_requested, latest.completed_at)") / 1e6).alias("latency_seconds"),
    )


def missed_feed_records(audit: DataFrame, requests: DataFrame) -> DataFrame:
    """Per successful load, how many of the records its feed had reported were never fetched."""
    counted = requests.filter((F.col("kind") == "count") & F.col("total_records").isNotNull())
    sizes = counted.groupBy("run_id", F.col("feed").alias("pipeline_name")).agg(
        F.max(F.struct("requested_at", "request_id", "total_records"))["total_records"].alias("source_records")
    )
    missed = F.col("source_records") - F.col("rows_fetched")
    return (
        audit.filter(F.col("status").isin(SUCCESS, PARTIAL))
        .join(sizes, ["run_id", "pipeline_name"], "left")
        .select("id", "run_id", "pipeline_name", "rows_fetched", "source_records", F.when(missed < 0, 0).otherwise(missed).alias("missed_records"))
    )


def _median(values: Column) -> Column:
    """Median of an array of numbers, the mean of the middle two when their number is even."""
    ordered, n = F.sort_array(values), F.size(values)
    middle = lambda at: F.get(ordered, F.floor(at).cast("int")).cast("double")
    return (middle((n - 1) / 2) + middle(n / 2)) / 2


def unusual_loads(audit: DataFrame, recent: int = 30, least: int = 3, spread: float = 5.0) -> DataFrame:
    """Successful loads beside the typical size of their feed's ``recent`` loads before them.

    A load is unusual when it differs from their median by more than ``spread``
    times the median deviation from it.  With fewer than ``least`` loads before, nothing is said.
    """
    before = Window.partitionBy("pipeline_name").orderBy("started_at", "id").rowsBetween(-recent, -1)
    rows = audit.filter(F.col("status").isin(SUCCESS, PARTIAL)).select("id", "run_id", "pipeline_name", "rows_fetched", F.collect_list("rows_fetched").over(before).alias("_before"))
    known = F.size("_before") >= least
    typical = rows.withColumn("typical_rows", F.when(known, _median(F.col("_before"))))
    away = lambda n: F.abs(n - F.col("typical_rows"))
    judged = typical.withColumn("typical_deviation", F.when(known, _median(F.transform("_before", away))))
    return judged.withColumn("unusual", away(F.col("rows_fetched")) > spread * F.col("typical_deviation")).drop("_before")



AUDIT_SUMMARY_SQL = f"""
SELECT pipeline_name, COUNT(*) AS total_runs,
  CAST(SUM(rows_inserted) AS BIGINT) AS total_rows_inserted, CAST(SUM(rows_failed) AS BIGINT) AS total_rows_failed,
  {pct_sql('SUM(rows_inserted)', 'SUM(rows_fetched)', 2)} AS success_rate_pct,
  COUNT(*) FILTER (WHERE status = 'SUCCESS') AS successful_runs,
  COUNT(*) FILTER (WHERE status = 'FAILED') AS failed_runs,
  MAX(completed_at) AS last_run
FROM load_audit GROUP BY pipeline_name
"""

DATA_FRESHNESS_SQL = """
SELECT 'covid_deaths' AS table_name, MAX(ingested_at) AS last_ingested,
  TIMESTAMP '2025-01-01 00:00:00' - MAX(ingested_at) AS data_age, COUNT(*) AS total_records FROM death_counts
UNION ALL
SELECT 'chronic_disease', MAX(ingested_at), TIMESTAMP '2025-01-01 00:00:00' - MAX(ingested_at), COUNT(*) FROM chronic_indicators
UNION ALL
SELECT 'vaccination', MAX(ingested_at), TIMESTAMP '2025-01-01 00:00:00' - MAX(ingested_at), COUNT(*) FROM vaccination_counts
"""

RUN_DURATIONS_SQL = """
SELECT pipeline_name, status, COUNT(*) AS runs,
  AVG(epoch_us(completed_at) - epoch_us(started_at)) / 1e6 AS mean_seconds,
  MAX(epoch_us(completed_at) - epoch_us(started_at)) / 1e6 AS max_seconds
FROM load_audit WHERE completed_at IS NOT NULL AND started_at IS NOT NULL
GROUP BY pipeline_name, status
"""

FAILED_RUN_ERRORS_SQL = """
SELECT pipeline_name,
  CASE WHEN strpos(error_message, chr(10)) > 0 THEN substr(error_message, 1, strpos(error_message, chr(10)) - 1)
       ELSE error_message END AS error_head,
  COUNT(*) AS runs, MAX(completed_at) AS last_failure
FROM load_audit WHERE status = 'FAILED' GROUP BY ALL
"""

DAILY_LOAD_VOLUME_SQL = """
SELECT pipeline_name, CAST(started_at AS DATE) AS day, COUNT(*) AS runs,
  CAST(SUM(rows_fetched) AS BIGINT) AS rows_fetched, CAST(SUM(rows_inserted) AS BIGINT) AS rows_inserted,
  CAST(SUM(rows_failed) AS BIGINT) AS rows_failed,
  COUNT(*) FILTER (WHERE status IN ('NO_DATA', 'FAILED')) AS unloaded_runs
FROM load_audit GROUP BY ALL
"""

AUDIT_RECONCILIATION_SQL = """
WITH present AS (
  SELECT 'covid_deaths' AS pipeline_name, run_id, COUNT(*) AS n FROM death_counts GROUP BY run_id
  UNION ALL SELECT 'chronic_disease', run_id, COUNT(*) FROM chronic_indicators GROUP BY run_id
  UNION ALL SELECT 'vaccination', run_id, COUNT(*) FROM vaccination_counts GROUP BY run_id)
SELECT a.id, a.run_id, a.pipeline_name, a.status, a.rows_inserted, CAST(COALESCE(p.n, 0) AS BIGINT) AS rows_present,
  COALESCE(p.n, 0) = a.rows_inserted AS matches
FROM load_audit a LEFT JOIN present p ON a.run_id = p.run_id AND a.pipeline_name = p.pipeline_name
"""

LOAD_LATENCY_SQL = """
WITH f AS (SELECT run_id, feed, MIN(requested_at) AS first_requested FROM feed_requests WHERE kind = 'page' GROUP BY ALL),
a AS (SELECT * FROM load_audit
  QUALIFY ROW_NUMBER() OVER (PARTITION BY run_id, pipeline_name ORDER BY completed_at DESC NULLS LAST, id DESC) = 1)
SELECT f.run_id, f.feed, first_requested, completed_at AS loaded_at, status,
  (epoch_us(completed_at) - epoch_us(first_requested)) / 1e6 AS latency_seconds
FROM f LEFT JOIN a ON a.run_id = f.run_id AND a.pipeline_name = f.feed
"""

MISSED_FEED_RECORDS_SQL = """
WITH c AS (SELECT * FROM feed_requests WHERE kind = 'count' AND total_records IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY run_id, feed ORDER BY requested_at DESC NULLS LAST, request_id DESC) = 1)
SELECT a.id, a.run_id, a.pipeline_name, a.rows_fetched, c.total_records AS source_records,
  CASE WHEN c.total_records IS NOT NULL THEN GREATEST(c.total_records - a.rows_fetched, 0) END AS missed_records
FROM load_audit a LEFT JOIN c ON c.run_id = a.run_id AND c.feed = a.pipeline_name
WHERE a.status IN ('SUCCESS', 'PARTIAL')
"""

UNUSUAL_LOADS_SQL = """
WITH loads AS (
  SELECT id, run_id, pipeline_name, rows_fetched, LIST(rows_fetched) OVER (
    PARTITION BY pipeline_name ORDER BY started_at, id ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS earlier
  FROM load_audit WHERE status IN ('SUCCESS', 'PARTIAL')),
typical AS (SELECT *, CASE WHEN LEN(earlier) >= 3 THEN LIST_AGGREGATE(earlier, 'median') END AS typical_rows FROM loads),
spread AS (SELECT *, CASE WHEN LEN(earlier) >= 3 THEN LIST_AGGREGATE(LIST_TRANSFORM(earlier, lambda x: ABS(x - typical_rows)), 'median') END AS typical_deviation FROM typical)
SELECT id, run_id, pipeline_name, rows_fetched, typical_rows, typical_deviation,
  ABS(rows_fetched - typical_rows) > 5 * typical_deviation AS unusual
FROM spread
"""
