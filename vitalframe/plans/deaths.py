"""Mortality reports over ``death_counts``.

Every report reads all rows as stored; repeated loads of a record count
each time unless the caller passes the current-version rows instead
(see :mod:`vitalframe.plans.history`).  Text keys compare exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exact import pct, round_ratio
from ..operators.shapes import moving_trend, ranked_totals, running_share, top_k_per_group
from ..schemas import DEATH_ROLLUP_STATES, ROLLUP_AGE_GROUPS
from .sql_text import pct_sql, round_ratio_sql


def _outside(col: str, values: Sequence[str]):
    # NOT IN semantics: a NULL key is dropped as well.
    return F.col(col).isNotNull() & ~F.col(col).isin(*values)


def deaths_by_state(deaths: DataFrame, exclude: Sequence[str] = DEATH_ROLLUP_STATES) -> DataFrame:
    """Total deaths per state outside the roll-ups, ranked, with share of the total."""
    kept = deaths.filter(F.col("covid_19_deaths").isNotNull() & _outside("state", exclude))
    out = ranked_totals(kept, "state", "covid_19_deaths", "total_deaths", "death_rank", "pct_of_total")
    return out.orderBy(F.col("total_deaths").desc(), F.col("state").asc())


def deaths_by_age_group(deaths: DataFrame, exclude: Sequence[str] = ROLLUP_AGE_GROUPS) -> DataFrame:
    """Deaths per age group with a running total from largest to smallest and share."""
    kept = deaths.filter(F.col("covid_19_deaths").isNotNull() & _outside("age_group", exclude))
    out = running_share(kept, "age_group", "covid_19_deaths", "deaths", "running_total", "pct_share")
    return out.orderBy(F.col("deaths").desc(), F.col("age_group").asc())


def weekly_death_trend(deaths: DataFrame, rows: int = 4) -> DataFrame:
    """Deaths per reporting week, four-row moving average and change from the previous week."""
    kept = deaths.filter(F.col("covid_19_deaths").isNotNull() & F.col("end_week").isNotNull())
    return moving_trend(kept, [], "end_week", "covid_19_deaths", rows=rows).orderBy("end_week")


def top_conditions_by_age(deaths: DataFrame, k: int = 3, exclude: Sequence[str] = ROLLUP_AGE_GROUPS) -> DataFrame:
    """The ``k`` conditions with the most deaths per age group, ties kept."""
    kept = deaths.filter(
        F.col("covid_19_deaths").isNotNull() & F.col("condition").isNotNull() & _outside("age_group", exclude)
    )
    out = top_k_per_group(kept, "age_group", "condition", "covid_19_deaths", "deaths", "rnk", k)
    return out.orderBy("age_group", "rnk", "condition")


def deaths_by_condition_group(deaths: DataFrame) -> DataFrame:
    """Total deaths per condition group, ranked, with share of all deaths."""
    kept = deaths.filter(F.col("covid_19_deaths").isNotNull() & F.col("condition_group").isNotNull())
    out = ranked_totals(kept, "condition_group", "covid_19_deaths", "total_deaths", "death_rank", "pct_of_total")
    return out.orderBy(F.col("total_deaths").desc(), F.col("condition_group").asc())


def mentions_by_condition(deaths: DataFrame) -> DataFrame:
    """Total condition mentions per condition, ranked, with share of all mentions."""
    kept = deaths.filter(F.col("number_of_mentions").isNotNull() & F.col("condition").isNotNull())
    out = ranked_totals(kept, "condition", "number_of_mentions", "total_mentions", "mention_rank", "pct_of_total")
    return out.orderBy(F.col("total_mentions").desc(), F.col("condition").asc())


def weekly_deaths_by_state(deaths: DataFrame, rows: int = 4) -> DataFrame:
    """Weekly deaths per state with a four-row moving average and weekly change."""
    kept = deaths.filter(
        F.col("covid_19_deaths").isNotNull() & F.col("end_week").isNotNull() & F.col("state").isNotNull()
    )
    return moving_trend(kept, ["state"], "end_week", "covid_19_deaths", rows=rows).orderBy("state", "end_week")


def weekly_deaths_by_age_group(
    deaths: DataFrame, rows: int = 4, exclude: Sequence[str] = ROLLUP_AGE_GROUPS
) -> DataFrame:
    """Weekly deaths per age group with a four-row moving average and weekly change."""
    kept = deaths.filter(
        F.col("covid_19_deaths").isNotNull() & F.col("end_week").isNotNull() & _outside("age_group", exclude)
    )
    return moving_trend(kept, ["age_group"], "end_week", "covid_19_deaths", rows=rows).orderBy(
        "age_group", "end_week"
    )


def top_states_by_condition(deaths: DataFrame, k: int = 3, exclude: Sequence[str] = DEATH_ROLLUP_STATES) -> DataFrame:
    """The ``k`` states with the most deaths per condition, outside the roll-ups, ties kept."""
    kept = deaths.filter(
        F.col("covid_19_deaths").isNotNull() & F.col("condition").isNotNull() & _outside("state", exclude)
    )
    out = top_k_per_group(kept, "condition", "state", "covid_19_deaths", "deaths", "rnk", k)
    return out.orderBy("condition", "rnk", "state")


def excess_deaths_by_week(current: DataFrame, exclude: Sequence[str] = DEATH_ROLLUP_STATES, season: int = 52) -> DataFrame:
    """Each state's deaths per week beside the mean of the same weeks of earlier years.

    Takes the latest version of each record.  Weeks end on Saturday.  A week
    without records has unknown deaths and doesn't shift the comparison, which
    goes back in steps of ``season`` weeks.
    """
    kept = current.filter(F.col("covid_19_deaths").isNotNull() & F.col("end_week").isNotNull() & _outside("state", exclude))
    week_end = F.date_add("end_week", 7 - F.dayofweek("end_week"))
    weeks = kept.groupBy("state", week_end.alias("week_end")).agg(F.sum("covid_19_deaths").cast("bigint").alias("deaths"))
    spans = weeks.groupBy("state").agg(F.min("week_end").alias("_first"), F.max("week_end").alias("_last"))
    spine = spans.select("state", F.explode(F.expr("sequence(_first, _last, interval 7 days)")).alias("week_end"))
    number = F.floor(F.datediff("week_end", F.lit("2000-01-01")) / 7)
    before = Window.partitionBy("state", F.pmod(number, F.lit(season))).orderBy("week_end").rowsBetween(Window.unboundedPreceding, -1)
    full = spine.join(weeks, ["state", "week_end"], "left").select("*", F.sum("deaths").over(before).alias("_sum"), F.count("deaths").over(before).alias("_years"))
    above = F.col("deaths") * F.col("_years") - F.col("_sum")
    return full.select(
        "state",
        "week_end",
        "deaths",
        round_ratio(F.col("_sum"), F.col("_years"), 1).alias("expected_deaths"),
        round_ratio(above, F.col("_years"), 1).alias("excess_deaths"),
        pct(above, F.col("_sum"), 1).alias("excess_pct"),
    )


# Reference SQL (DuckDB, tables registered as views under their names).

_ROLLUP_STATES_SQL = "('United States', 'Puerto Rico', 'New York City')"
_ROLLUP_AGES_SQL = "('All Ages', 'Not stated')"


def _ranked_totals_sql(key: str, measure: str, where: str, total: str, rank: str, table: str = "death_counts") -> str:
    return f"""
WITH g AS (
  SELECT {key}, CAST(SUM({measure}) AS BIGINT) AS {total}
  FROM {table} WHERE {measure} IS NOT NULL AND {where}
  GROUP BY {key}),
t AS (SELECT SUM({total}) AS whole FROM g)
SELECT {key}, {total},
  CAST(RANK() OVER (ORDER BY {total} DESC) AS INTEGER) AS {rank},
  {pct_sql(total, 'whole', 2)} AS pct_of_total
FROM g CROSS JOIN t
"""


DEATHS_BY_STATE_SQL = _ranked_totals_sql(
    "state", "covid_19_deaths", f"state IS NOT NULL AND state NOT IN {_ROLLUP_STATES_SQL}", "total_deaths", "death_rank"
)

DEATHS_BY_CONDITION_GROUP_SQL = _ranked_totals_sql(
    "condition_group", "covid_19_deaths", "condition_group IS NOT NULL", "total_deaths", "death_rank"
)

MENTIONS_BY_CONDITION_SQL = _ranked_totals_sql(
    "condition", "number_of_mentions", "condition IS NOT NULL", "total_mentions", "mention_rank"
)

DEATHS_BY_AGE_GROUP_SQL = f"""
WITH g AS (
  SELECT age_group, CAST(SUM(covid_19_deaths) AS BIGINT) AS deaths
  FROM death_counts
  WHERE covid_19_deaths IS NOT NULL AND age_group IS NOT NULL AND age_group NOT IN {_ROLLUP_AGES_SQL}
  GROUP BY age_group),
t AS (SELECT SUM(deaths) AS whole FROM g)
SELECT age_group, deaths,
  CAST(SUM(deaths) OVER (ORDER BY deaths DESC, age_group ASC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_total,
  {pct_sql('deaths', 'whole', 2)} AS pct_share
FROM g CROSS JOIN t
"""


def _trend_sql(keys: list[str], where: str, table: str = "death_counts") -> str:
    part = f"PARTITION BY {', '.join(keys)} " if keys else ""
    sel = "".join(f"{k}, " for k in keys)
    w = f"{part}ORDER BY end_week ASC NULLS LAST"
    return f"""
WITH g AS (
  SELECT {sel}end_week, CAST(SUM(covid_19_deaths) AS BIGINT) AS weekly_deaths
  FROM {table}
  WHERE covid_19_deaths IS NOT NULL AND end_week IS NOT NULL {where}
  GROUP BY {sel}end_week),
f AS (
  SELECT {sel}end_week, weekly_deaths,
    SUM(weekly_deaths) OVER ({w} ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS s4,
    COUNT(weekly_deaths) OVER ({w} ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS n4,
    LAG(weekly_deaths) OVER ({w}) AS prev_week
  FROM g)
SELECT {sel}end_week, weekly_deaths, {round_ratio_sql('s4', 'n4', 0)} AS moving_avg_4wk,
  CAST(prev_week AS BIGINT) AS prev_week, CAST(weekly_deaths - prev_week AS BIGINT) AS week_over_week_change
FROM f
"""


WEEKLY_DEATH_TREND_SQL = _trend_sql([], "")
WEEKLY_DEATHS_BY_STATE_SQL = _trend_sql(["state"], "AND state IS NOT NULL")
WEEKLY_DEATHS_BY_AGE_GROUP_SQL = _trend_sql(
    ["age_group"], f"AND age_group IS NOT NULL AND age_group NOT IN {_ROLLUP_AGES_SQL}"
)


def _top_k_sql(group: str, item: str, where: str, k: int) -> str:
    return f"""
WITH g AS (
  SELECT {group}, {item}, CAST(SUM(covid_19_deaths) AS BIGINT) AS deaths
  FROM death_counts WHERE covid_19_deaths IS NOT NULL AND {where}
  GROUP BY {group}, {item}),
r AS (SELECT *, CAST(RANK() OVER (PARTITION BY {group} ORDER BY deaths DESC) AS INTEGER) AS rnk FROM g)
SELECT {group}, {item}, deaths, rnk FROM r WHERE rnk <= {k}
"""


TOP_CONDITIONS_BY_AGE_SQL = _top_k_sql(
    "age_group", "condition",
    f"condition IS NOT NULL AND age_group IS NOT NULL AND age_group NOT IN {_ROLLUP_AGES_SQL}", 3,
)
TOP_STATES_BY_CONDITION_SQL = _top_k_sql(
    "condition", "state", f"condition IS NOT NULL AND state IS NOT NULL AND state NOT IN {_ROLLUP_STATES_SQL}", 3
)

# The same reports over the latest version of each record.
CURRENT_DEATH_ROWS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, ROW_NUMBER() OVER (
    PARTITION BY start_week, end_week, state, condition_group, condition, icd10_codes, age_group
    ORDER BY ingested_at DESC, run_id DESC, id DESC) AS rn
  FROM death_counts) WHERE rn = 1
"""
DEATHS_BY_STATE_CURRENT_SQL = _ranked_totals_sql(
    "state", "covid_19_deaths", f"state IS NOT NULL AND state NOT IN {_ROLLUP_STATES_SQL}", "total_deaths",
    "death_rank", f"({CURRENT_DEATH_ROWS_SQL})",
)
WEEKLY_DEATH_TREND_CURRENT_SQL = _trend_sql([], "", f"({CURRENT_DEATH_ROWS_SQL})")


# Reporting quality of the deaths feed.

SUPPRESSED_FLAG = "supp"


def death_suppression_by_state(deaths: DataFrame) -> DataFrame:
    """Per state (exact text, NULL a group): rows, rows suppressed by the
    source (flag exactly 'supp'), their share to 2 decimals, and rows without
    a death count."""
    out = deaths.groupBy("state").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("flag") == SUPPRESSED_FLAG).alias("suppressed_rows"),
        F.count_if(F.col("covid_19_deaths").isNull()).alias("missing_counts"),
    )
    return out.select(
        "state", "rows", "suppressed_rows", pct(F.col("suppressed_rows"), F.col("rows"), 2).alias("suppressed_pct"), "missing_counts"
    ).orderBy(F.col("suppressed_pct").desc_nulls_last(), F.col("state").asc_nulls_last())


def death_reporting_lag(deaths: DataFrame) -> DataFrame:
    """How late death rows are loaded: per whole weeks between the reporting
    week's end and the load day, the rows and the running share of rows
    loaded within that many weeks (rows with a week end only)."""
    lag = F.floor(F.datediff(F.to_date("ingested_at"), F.col("end_week")) / F.lit(7)).cast("bigint")
    per_lag = deaths.filter(F.col("end_week").isNotNull()).groupBy(lag.alias("lag_weeks")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    upto = Window.orderBy("lag_weeks").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_lag.select(
        "lag_weeks",
        "rows",
        pct(F.sum("rows").over(upto), F.sum("rows").over(Window.partitionBy()), 2).alias("cumulative_pct"),
    ).orderBy("lag_weeks")


def condition_group_share_by_state(deaths: DataFrame, exclude: Sequence[str] = DEATH_ROLLUP_STATES) -> DataFrame:
    """Per state outside the roll-ups and condition group: deaths and the
    group's share of the state's deaths, to 2 decimals."""
    kept = deaths.filter(
        F.col("covid_19_deaths").isNotNull() & F.col("condition_group").isNotNull() & _outside("state", exclude)
    )
    agg = kept.groupBy("state", "condition_group").agg(F.sum("covid_19_deaths").cast("bigint").alias("deaths"))
    state_total = F.sum("deaths").over(Window.partitionBy("state"))
    return agg.select("state", "condition_group", "deaths", pct(F.col("deaths"), state_total, 2).alias("pct_of_state")).orderBy(
        "state", F.col("deaths").desc(), "condition_group"
    )


DEATH_SUPPRESSION_BY_STATE_SQL = f"""
SELECT state, COUNT(*) AS rows, COUNT(*) FILTER (WHERE flag = 'supp') AS suppressed_rows,
  {pct_sql("COUNT(*) FILTER (WHERE flag = 'supp')", 'COUNT(*)', 2)} AS suppressed_pct,
  COUNT(*) FILTER (WHERE covid_19_deaths IS NULL) AS missing_counts
FROM death_counts GROUP BY state
"""

DEATH_REPORTING_LAG_SQL = f"""
WITH g AS (
  SELECT CAST(floor(date_diff('day', end_week, CAST(ingested_at AS DATE)) / 7) AS BIGINT) AS lag_weeks, COUNT(*) AS rows
  FROM death_counts WHERE end_week IS NOT NULL GROUP BY 1),
c AS (SELECT lag_weeks, rows, SUM(rows) OVER (ORDER BY lag_weeks ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS upto,
  SUM(rows) OVER () AS total FROM g)
SELECT lag_weeks, rows, {pct_sql('upto', 'total', 2)} AS cumulative_pct FROM c
"""

CONDITION_GROUP_SHARE_BY_STATE_SQL = f"""
WITH g AS (
  SELECT state, condition_group, CAST(SUM(covid_19_deaths) AS BIGINT) AS deaths FROM death_counts
  WHERE covid_19_deaths IS NOT NULL AND condition_group IS NOT NULL AND state IS NOT NULL
    AND state NOT IN {_ROLLUP_STATES_SQL}
  GROUP BY ALL),
t AS (SELECT *, SUM(deaths) OVER (PARTITION BY state) AS state_total FROM g)
SELECT state, condition_group, deaths, {pct_sql('deaths', 'state_total', 2)} AS pct_of_state FROM t
"""

EXCESS_DEATHS_BY_WEEK_SQL = f"""
WITH latest AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (
    PARTITION BY start_week, end_week, state, condition_group, condition, icd10_codes, age_group
    ORDER BY ingested_at DESC, run_id DESC, id DESC) AS rn FROM death_counts) WHERE rn = 1),
weeks AS (
  SELECT state, end_week + CAST(6 - DAYOFWEEK(end_week) AS INTEGER) AS week_end, SUM(covid_19_deaths) AS deaths
  FROM latest WHERE covid_19_deaths IS NOT NULL AND end_week IS NOT NULL
    AND state NOT IN ('United States', 'Puerto Rico', 'New York City') GROUP BY ALL),
spine AS (
  SELECT state, CAST(UNNEST(generate_series(MIN(week_end), MAX(week_end), INTERVAL 7 DAY)) AS DATE) AS week_end FROM weeks GROUP BY state),
compared AS (
  SELECT s.state, s.week_end, ANY_VALUE(w.deaths) AS deaths, SUM(e.deaths) AS total, COUNT(e.deaths) AS years
  FROM spine s LEFT JOIN weeks w USING (state, week_end)
  LEFT JOIN weeks e ON e.state = s.state AND e.week_end < s.week_end AND (s.week_end - e.week_end) % 364 = 0
  GROUP BY s.state, s.week_end)
SELECT state, week_end, CAST(deaths AS BIGINT) AS deaths, {round_ratio_sql('total', 'years', 1)} AS expected_deaths,
  {round_ratio_sql('(deaths * years - total)', 'years', 1)} AS excess_deaths,
  {pct_sql('(deaths * years - total)', 'total', 1)} AS excess_pct
FROM compared
"""
