"""Vaccination counter reports over ``vaccination_counts``.

Counters are cumulative per location, so new doses are positive increases
from the location's previous row; repeats give zero and corrections give
negative increases.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exact import pct
from ..operators.shapes import counter_steps, latest_per_key, positive_increments
from ..schemas import VACCINATION_ROLLUP_LOCATIONS
from .sql_text import pct_sql


def vaccination_progress(
    vaccination: DataFrame, exclude: Sequence[str] = VACCINATION_ROLLUP_LOCATIONS
) -> DataFrame:
    """Highest counters per state-level location, completion rate and rank by fully vaccinated."""
    kept = vaccination.filter(
        F.col("location").isNotNull() & ~F.col("location").isin(*exclude) & F.col("series_complete").isNotNull()
    )
    agg = kept.groupBy("location").agg(
        F.max("series_complete").alias("fully_vaccinated"),
        F.max("administered_dose1").alias("at_least_one_dose"),
        F.max("additional_doses").alias("booster_doses"),
    )
    rank = F.rank().over(Window.orderBy(F.col("fully_vaccinated").desc()))
    out = agg.select(
        "location",
        "fully_vaccinated",
        "at_least_one_dose",
        "booster_doses",
        pct(F.col("fully_vaccinated"), F.col("at_least_one_dose"), 1).alias("completion_rate_pct"),
        rank.cast("int").alias("vaccination_rank"),
    )
    return out.orderBy(F.col("fully_vaccinated").desc(), F.col("location"))


def vaccination_rollout(vaccination: DataFrame) -> DataFrame:
    """New first doses per report date from positive counter increases, with a four-row mean."""
    return positive_increments(vaccination, "location", "date", "administered_dose1", "national_weekly_doses").orderBy(
        F.col("date").asc_nulls_last()
    )


def booster_rollout(vaccination: DataFrame) -> DataFrame:
    """New additional doses per report date from positive counter increases, with a four-row mean."""
    return positive_increments(vaccination, "location", "date", "additional_doses", "national_weekly_boosters").orderBy(
        F.col("date").asc_nulls_last()
    )


def completion_rollout(vaccination: DataFrame) -> DataFrame:
    """New completed series per report date from positive counter increases, with a four-row mean."""
    return positive_increments(
        vaccination, "location", "date", "series_complete", "national_weekly_completions"
    ).orderBy(F.col("date").asc_nulls_last())


def location_dose_deltas(vaccination: DataFrame) -> DataFrame:
    """Each first-dose counter row with its change from the location's previous row.

    Rows are ordered by date (NULL last), counter, then id within a location.
    Only the first row of each distinct (location, date, counter) value can
    change; the others are 0.  The steps come from one row per distinct value
    (see :func:`counter_steps`) joined back to the rows; adaptive execution
    splits a join partition that one hot value makes too large.
    """
    steps = counter_steps(vaccination, "location", "date", "administered_dose1").select(
        F.col("location").alias("_loc"), F.col("date").alias("_date"),
        F.col("administered_dose1").alias("_v"), "first_id", "step",
    )
    kept = vaccination.filter(F.col("administered_dose1").isNotNull())
    same = (
        F.col("location").eqNullSafe(F.col("_loc"))
        & F.col("date").eqNullSafe(F.col("_date"))
        & (F.col("administered_dose1") == F.col("_v"))
    )
    joined = kept.join(steps, same, "inner")
    new_doses = F.when(F.col("id") == F.col("first_id"), F.col("step")).otherwise(F.lit(0).cast("bigint"))
    return joined.select("id", "location", "date", "administered_dose1", new_doses.alias("new_doses"))


def counter_corrections(vaccination: DataFrame) -> DataFrame:
    """Per location, how often and by how much the first-dose counter went down.

    Only a distinct value's first row can step down, so the per-value steps
    answer this without going back to the rows.
    """
    steps = counter_steps(vaccination, "location", "date", "administered_dose1")
    down = F.col("step") < 0
    return steps.groupBy("location").agg(
        F.sum("copies").cast("bigint").alias("counter_rows"),
        F.count_if(down).alias("corrections"),
        F.coalesce(F.sum(F.when(down, -F.col("step"))), F.lit(0)).cast("bigint").alias("total_decrease"),
        F.max(F.when(down, -F.col("step"))).cast("bigint").alias("largest_decrease"),
    )


def latest_counters(vaccination: DataFrame) -> DataFrame:
    """The most recent counter report per location (greatest date, NULL last;
    then greatest ingested_at, then id)."""
    # A NULL date must lose to any date: order on (date is not NULL, date, ...).
    ordered = vaccination.withColumn("_has_date", F.col("date").isNotNull())
    out = latest_per_key(
        ordered,
        ["location"],
        ["_has_date", "date", "ingested_at", "id"],
        ["id", "date", "administered_dose1", "series_complete", "additional_doses", "ingested_at"],
    )
    return out.select("location", "id", "date", "administered_dose1", "series_complete", "additional_doses", "ingested_at")


# Reference SQL (DuckDB, tables registered as views under their names).

_ROLLUP_LOCATIONS_SQL = "('US', 'PR', 'VI', 'GU', 'MP', 'AS', 'FM', 'MH', 'PW')"


def _progress_sql(table: str) -> str:
    return f"""
WITH g AS (
  SELECT location, MAX(series_complete) AS fully_vaccinated, MAX(administered_dose1) AS at_least_one_dose,
    MAX(additional_doses) AS booster_doses
  FROM {table}
  WHERE location IS NOT NULL AND location NOT IN {_ROLLUP_LOCATIONS_SQL} AND series_complete IS NOT NULL
  GROUP BY location)
SELECT location, fully_vaccinated, at_least_one_dose, booster_doses,
  {pct_sql('fully_vaccinated', 'at_least_one_dose', 1)} AS completion_rate_pct,
  CAST(RANK() OVER (ORDER BY fully_vaccinated DESC) AS INTEGER) AS vaccination_rank
FROM g
"""


VACCINATION_PROGRESS_SQL = _progress_sql("vaccination_counts")
CURRENT_VACCINATION_ROWS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY date, location ORDER BY ingested_at DESC, run_id DESC, id DESC) AS rn
  FROM vaccination_counts) WHERE rn = 1
"""
VACCINATION_PROGRESS_CURRENT_SQL = _progress_sql(f"({CURRENT_VACCINATION_ROWS_SQL})")


def _rollout_sql(counter: str, out: str) -> str:
    return f"""
WITH d AS (
  SELECT date, {counter} - LAG({counter}) OVER (PARTITION BY location ORDER BY date ASC NULLS LAST, {counter} ASC) AS delta
  FROM vaccination_counts WHERE {counter} IS NOT NULL),
g AS (SELECT date, CAST(SUM(delta) AS BIGINT) AS {out} FROM d WHERE delta > 0 GROUP BY date)
SELECT date, {out}, AVG({out}) OVER (ORDER BY date ASC NULLS LAST ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS rolling_4wk_avg
FROM g
"""


VACCINATION_ROLLOUT_SQL = _rollout_sql("administered_dose1", "national_weekly_doses")
BOOSTER_ROLLOUT_SQL = _rollout_sql("additional_doses", "national_weekly_boosters")
COMPLETION_ROLLOUT_SQL = _rollout_sql("series_complete", "national_weekly_completions")

LOCATION_DOSE_DELTAS_SQL = """
SELECT id, location, date, administered_dose1,
  administered_dose1 - LAG(administered_dose1) OVER (
    PARTITION BY location ORDER BY date ASC NULLS LAST, administered_dose1 ASC, id ASC) AS new_doses
FROM vaccination_counts WHERE administered_dose1 IS NOT NULL
"""

COUNTER_CORRECTIONS_SQL = f"""
WITH d AS ({LOCATION_DOSE_DELTAS_SQL})
SELECT location, COUNT(*) AS counter_rows, COUNT(*) FILTER (WHERE new_doses < 0) AS corrections,
  CAST(COALESCE(SUM(-new_doses) FILTER (WHERE new_doses < 0), 0) AS BIGINT) AS total_decrease,
  CAST(MAX(-new_doses) FILTER (WHERE new_doses < 0) AS BIGINT) AS largest_decrease
FROM d GROUP BY location
"""

LATEST_COUNTERS_SQL = """
SELECT location, id, date, administered_dose1, series_complete, additional_doses, ingested_at FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY location ORDER BY date DESC NULLS LAST, ingested_at DESC, id DESC) AS rn
  FROM vaccination_counts) WHERE rn = 1
"""
