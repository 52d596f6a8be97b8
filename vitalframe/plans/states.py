"""Deaths, chronic disease and vaccination side by side for each state.

The three feeds name states differently: deaths by name, in varying case and
with stray spaces, vaccination by code, indicators by both.  The indicators
therefore give the list of states that the other two are matched to.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.shapes import exact_mean_parts, mean_rounded
from ..schemas import AGE_ADJUSTED_PREVALENCE, VACCINATION_ROLLUP_LOCATIONS
from .history import CURRENT_CHRONIC_INDICATORS_SQL, CURRENT_DEATH_COUNTS_SQL, CURRENT_VACCINATION_COUNTS_SQL, current_rows
from .sql_text import mean_sql
from .vaccination import VACCINATION_PROGRESS_CURRENT_SQL, vaccination_progress


def _plain_name(state: Column) -> Column:
    return F.lower(F.trim(state))


def states(chronic: DataFrame, exclude: Sequence[str] = VACCINATION_ROLLUP_LOCATIONS) -> DataFrame:
    """One row per location code outside the roll-ups with its most frequent
    name (ties to the least; NULL when it has none)."""
    kept = chronic.filter(F.col("location_abbr").isNotNull() & ~F.col("location_abbr").isin(*exclude))
    names = kept.groupBy("location_abbr", "location_desc").agg(F.count(F.lit(1)).alias("_n"))
    named = F.when(F.col("location_desc").isNotNull(), F.struct((-F.col("_n")).alias("n"), F.col("location_desc").alias("name")))
    return names.groupBy("location_abbr").agg(F.min(named).alias("_best")).select("location_abbr", F.col("_best.name").alias("state"))


def state_health_profile(deaths: DataFrame, chronic: DataFrame, vaccination: DataFrame) -> DataFrame:
    """Total deaths, mean age-adjusted prevalence and vaccination per state,
    over the latest version of every record."""
    totals = (
        current_rows(deaths, "death_counts", ["state", "covid_19_deaths"])
        .groupBy(_plain_name(F.col("state")).alias("_name"))
        .agg(F.sum("covid_19_deaths").cast("bigint").alias("total_deaths"))
    )
    prevalent = current_rows(chronic, "chronic_indicators", ["location_abbr", "data_value_type", "data_value"]).filter(
        F.col("data_value_type") == AGE_ADJUSTED_PREVALENCE
    )
    means = exact_mean_parts(prevalent, ["location_abbr"], "data_value").select("location_abbr", mean_rounded(2).alias("avg_prevalence"))
    counters = ["location", "series_complete", "administered_dose1", "additional_doses"]
    progress = vaccination_progress(current_rows(vaccination, "vaccination_counts", counters)).select(
        F.col("location").alias("location_abbr"), "fully_vaccinated", "completion_rate_pct"
    )
    listed = states(chronic)
    return (
        listed.join(totals, _plain_name(F.col("state")) == F.col("_name"), "left")
        .join(means, "location_abbr", "left")
        .join(progress, "location_abbr", "left")
        .select("location_abbr", "state", "total_deaths", "avg_prevalence", "fully_vaccinated", "completion_rate_pct")
    )


def weekly_deaths_and_coverage(deaths: DataFrame, chronic: DataFrame, vaccination: DataFrame) -> DataFrame:
    """Weekly deaths per state beside the latest vaccination count reported by then.

    Weeks and reports of a state are put in one order by date, and each week
    takes the last report before it, so no week is paired with every report.
    """
    weekly = (
        current_rows(deaths, "death_counts", ["state", "end_week", "covid_19_deaths"])
        .filter(F.col("end_week").isNotNull() & F.col("covid_19_deaths").isNotNull())
        .groupBy(_plain_name(F.col("state")).alias("_name"), "end_week")
        .agg(F.sum("covid_19_deaths").cast("bigint").alias("weekly_deaths"))
    )
    listed = states(chronic)
    weeks = listed.join(weekly, _plain_name(F.col("state")) == F.col("_name")).select(
        "location_abbr", F.col("end_week").alias("_day"), F.lit(1).alias("_is_week"), "state", "weekly_deaths"
    )
    reports = (
        current_rows(vaccination, "vaccination_counts", ["date", "location", "series_complete"])
        .filter(F.col("location").isNotNull() & F.col("date").isNotNull() & F.col("series_complete").isNotNull())
        .select(
            F.col("location").alias("location_abbr"),
            F.col("date").alias("_day"),
            F.lit(0).alias("_is_week"),
            F.struct(F.col("date").alias("report_date"), "series_complete").alias("_report"),
        )
    )
    so_far = Window.partitionBy("location_abbr").orderBy("_day", "_is_week").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = weeks.unionByName(reports, allowMissingColumns=True).withColumn("_report", F.last("_report", ignorenulls=True).over(so_far))
    return carried.filter(F.col("_is_week") == 1).select(
        "location_abbr", F.col("_day").alias("end_week"), "state", "weekly_deaths", "_report.report_date", "_report.series_complete"
    )


# Reference SQL (DuckDB, tables registered as views under their names).

_STATES_SQL = """
SELECT location_abbr, FIRST(location_desc ORDER BY n DESC, location_desc) FILTER (WHERE location_desc IS NOT NULL) AS state
FROM (SELECT location_abbr, location_desc, COUNT(*) AS n FROM chronic_indicators
  WHERE location_abbr NOT IN ('US', 'PR', 'VI', 'GU', 'MP', 'AS', 'FM', 'MH', 'PW') GROUP BY ALL)
GROUP BY location_abbr
"""

STATE_HEALTH_PROFILE_SQL = f"""
WITH s AS ({_STATES_SQL}),
d AS (SELECT lower(trim(state)) AS name, CAST(SUM(covid_19_deaths) AS BIGINT) AS total_deaths
  FROM ({CURRENT_DEATH_COUNTS_SQL}) GROUP BY ALL),
c AS (SELECT location_abbr, SUM(data_value) AS s, COUNT(data_value) AS n FROM ({CURRENT_CHRONIC_INDICATORS_SQL})
  WHERE data_value_type = 'Age-adjusted prevalence' AND data_value IS NOT NULL GROUP BY ALL)
SELECT s.location_abbr, s.state, total_deaths, {mean_sql('c.s', 'c.n', 2)} AS avg_prevalence, fully_vaccinated, completion_rate_pct
FROM s LEFT JOIN d ON lower(trim(s.state)) = d.name
  LEFT JOIN c ON c.location_abbr = s.location_abbr
  LEFT JOIN ({VACCINATION_PROGRESS_CURRENT_SQL}) v ON v.location = s.location_abbr
"""

WEEKLY_DEATHS_AND_COVERAGE_SQL = f"""
WITH w AS (
  SELECT s.location_abbr, d.end_week, s.state, CAST(SUM(d.covid_19_deaths) AS BIGINT) AS weekly_deaths
  FROM ({_STATES_SQL}) s JOIN ({CURRENT_DEATH_COUNTS_SQL}) d ON lower(trim(s.state)) = lower(trim(d.state))
  WHERE d.end_week IS NOT NULL AND d.covid_19_deaths IS NOT NULL GROUP BY ALL),
v AS (SELECT * FROM ({CURRENT_VACCINATION_COUNTS_SQL}) WHERE series_complete IS NOT NULL AND date IS NOT NULL)
SELECT w.*, v.date AS report_date, v.series_complete
FROM w ASOF LEFT JOIN v ON w.location_abbr = v.location AND w.end_week >= v.date
"""
