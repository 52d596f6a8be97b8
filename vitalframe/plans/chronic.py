"""Chronic-disease indicator reports over ``chronic_indicators``.

Means are exact: the decimal sum and count are kept and rounded half away
from zero only in the final projection; orderings use the unrounded mean.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.exact import unscaled
from ..operators.shapes import exact_mean_parts, mean_rounded, period_change, quantile_bands
from ..schemas import AGE_ADJUSTED_PREVALENCE
from .sql_text import mean_sql, round_ratio_sql


def _prevalence_rows(chronic: DataFrame) -> DataFrame:
    return chronic.filter(
        F.col("data_value").isNotNull() & (F.col("data_value_type") == F.lit(AGE_ADJUSTED_PREVALENCE))
    ).withColumn("state", F.col("location_desc"))


def prevalence_percentiles(chronic: DataFrame) -> DataFrame:
    """Mean age-adjusted prevalence per state and category with quartile and percentile rank."""
    out = quantile_bands(_prevalence_rows(chronic), "category", "state", "data_value")
    out = out.select("state", "category", "avg_prevalence", "quartile", "percentile_rank")
    return out.orderBy(F.col("category").asc_nulls_last(), F.col("avg_prevalence").desc(), F.col("state"))


def question_prevalence_quartiles(chronic: DataFrame) -> DataFrame:
    """Mean age-adjusted prevalence per question and state with quartile and percentile rank."""
    out = quantile_bands(_prevalence_rows(chronic), "question", "state", "data_value")
    out = out.select("question", "state", "avg_prevalence", "quartile", "percentile_rank")
    return out.orderBy(F.col("question").asc_nulls_last(), F.col("avg_prevalence").desc(), F.col("state"))


def chronic_yoy_change(chronic: DataFrame) -> DataFrame:
    """Mean value per year and category with change from the previous year present."""
    kept = chronic.filter(F.col("data_value").isNotNull())
    out = period_change(kept, ["category"], "year_start", "data_value")
    out = out.select("yr", "category", "avg_value", "prev_year_value", "yoy_change", "yoy_pct_change")
    return out.orderBy(F.col("category").asc_nulls_last(), F.col("yr").asc_nulls_last())


def chronic_yoy_by_state(chronic: DataFrame) -> DataFrame:
    """Mean value per state, category and year with change from that state's previous year."""
    kept = chronic.filter(F.col("data_value").isNotNull()).withColumn("state", F.col("location_desc"))
    out = period_change(kept, ["state", "category"], "year_start", "data_value")
    out = out.select("state", "category", "yr", "avg_value", "prev_year_value", "yoy_change", "yoy_pct_change")
    return out.orderBy(
        F.col("state").asc_nulls_last(), F.col("category").asc_nulls_last(), F.col("yr").asc_nulls_last()
    )


def chronic_state_burden(chronic: DataFrame, top: int = 20, rank_cut: int = 10, label_cut: int = 5) -> DataFrame:
    """States most often ranked in the top ten across categories, with mean of
    category means and the labels of their top-five categories."""
    kept = chronic.filter(F.col("data_value").isNotNull()).withColumn("state", F.col("location_desc"))
    parts = exact_mean_parts(kept, ["state", "category"], "data_value")
    k = F.rank().over(Window.partitionBy("category").orderBy(F.col("_mean").desc()))
    ranked = parts.select("state", "category", "_sum", "_n", "_mean", k.alias("k"))
    label = F.concat(F.col("category"), F.lit(" (#"), F.col("k").cast("string"), F.lit(")"))
    labels = F.array_sort(
        F.collect_list(
            F.when((F.col("k") <= label_cut) & F.col("category").isNotNull(), F.struct("k", "category", label.alias("l")))
        )
    )
    per_state = ranked.groupBy("state").agg(
        F.count_if(F.col("k") <= rank_cut).cast("bigint").alias("times_in_top10"),
        F.collect_list(F.struct(unscaled(F.col("_sum")).cast("string").alias("total"), F.col("_n").alias("n"))).alias("_means"),
        labels.alias("_labels"),
    )
    joined = F.array_join(F.transform(F.col("_labels"), lambda x: x["l"]), ", ")
    out = per_state.select(
        "state",
        "times_in_top10",
        mean_of_means(F.col("_means")).alias("overall_avg"),
        F.when(F.size("_labels") > 0, joined).alias("top5_categories"),
    )
    return out.orderBy(
        F.col("times_in_top10").desc(), F.col("overall_avg").desc(), F.col("state").asc_nulls_last()
    ).limit(top)


def mean_of_means(means):
    """The mean of means given as (total in millionths, count), rounded half away from zero to 2 decimals.

    Means such as a third have no exact decimal, and a sum of them can lie
    exactly between two hundredths, so this adds fractions in Python.  It sees
    one row per state, with one mean per category.
    """

    def exact(parts) -> float | None:
        if not parts:
            return None
        value = sum(Fraction(int(m["total"]), m["n"]) for m in parts) / len(parts) / 10**4
        hundredths = int(abs(value) + Fraction(1, 2))
        return (hundredths if value >= 0 else -hundredths) / 100

    return F.udf(exact, T.DoubleType())(means)


def topic_top_states(chronic: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` states with the highest mean age-adjusted prevalence per topic, ties kept."""
    kept = _prevalence_rows(chronic).filter(F.col("topic").isNotNull())
    parts = exact_mean_parts(kept, ["topic", "state"], "data_value")
    rnk = F.rank().over(Window.partitionBy("topic").orderBy(F.col("_mean").desc()))
    out = parts.withColumn("rnk", rnk).filter(F.col("rnk") <= k)
    out = out.select("topic", "state", mean_rounded(2).alias("avg_prevalence"), F.col("rnk").cast("int").alias("rnk"))
    return out.orderBy("topic", "rnk", F.col("state").asc_nulls_last())


# Reference SQL (DuckDB, tables registered as views under their names).

_PREVALENCE_WHERE = "data_value IS NOT NULL AND data_value_type = 'Age-adjusted prevalence'"
# An exact ordering key for a mean s / n: its floor at 18 decimals, in integers.
_MEAN_KEY = "(CAST(s * 1000000 AS HUGEINT) * 1000000000000 // n)"


def _quantile_sql(group: str, item_expr: str, item: str) -> str:
    return f"""
WITH g AS (
  SELECT {group}, {item_expr} AS {item}, SUM(data_value) AS s, COUNT(data_value) AS n
  FROM chronic_indicators WHERE {_PREVALENCE_WHERE}
  GROUP BY ALL),
r AS (
  SELECT *, s / n AS m,
    RANK() OVER (PARTITION BY {group} ORDER BY {_MEAN_KEY} ASC) AS rk,
    NTILE(4) OVER (PARTITION BY {group} ORDER BY {_MEAN_KEY} ASC, {item} ASC NULLS LAST) AS q,
    COUNT(*) OVER (PARTITION BY {group}) AS cnt
  FROM g)
SELECT {group}, {item}, {mean_sql('s', 'n', 2)} AS avg_prevalence, CAST(q AS INTEGER) AS quartile,
  CASE WHEN cnt = 1 THEN 0.0 ELSE {round_ratio_sql('100 * (rk - 1)', 'cnt - 1', 1)} END AS percentile_rank
FROM r
"""


PREVALENCE_PERCENTILES_SQL = _quantile_sql("category", "location_desc", "state")
QUESTION_PREVALENCE_QUARTILES_SQL = _quantile_sql("question", "location_desc", "state")


def _yoy_sql(keys: list[str]) -> str:
    sel = "".join(f"{k}, " for k in keys)
    part = ", ".join(k for k in keys)
    return f"""
WITH g AS (
  SELECT {sel}year_start AS yr, CAST(SUM(data_value) * 1000000 AS HUGEINT) AS s1, COUNT(data_value) AS c1
  FROM (SELECT *, location_desc AS state FROM chronic_indicators)
  WHERE data_value IS NOT NULL
  GROUP BY ALL),
p AS (
  SELECT *, LAG(s1) OVER (PARTITION BY {part} ORDER BY yr ASC NULLS LAST) AS s2,
    LAG(c1) OVER (PARTITION BY {part} ORDER BY yr ASC NULLS LAST) AS c2
  FROM g)
SELECT {sel}yr,
  {round_ratio_sql('s1', 'c1 * 1000000', 2)} AS avg_value,
  {round_ratio_sql('s2', 'c2 * 1000000', 2)} AS prev_year_value,
  {round_ratio_sql('s1 * c2 - s2 * c1', 'CAST(c1 AS HUGEINT) * c2 * 1000000', 2)} AS yoy_change,
  CASE WHEN s2 = 0 THEN NULL ELSE {round_ratio_sql('100 * (s1 * c2 - s2 * c1)', 'c1 * s2', 1)} END AS yoy_pct_change
FROM p
"""


CHRONIC_YOY_CHANGE_SQL = _yoy_sql(["category"])
CHRONIC_YOY_BY_STATE_SQL = _yoy_sql(["state", "category"])

TOPIC_TOP_STATES_SQL = f"""
WITH g AS (
  SELECT topic, location_desc AS state, SUM(data_value) AS s, COUNT(data_value) AS n
  FROM chronic_indicators WHERE {_PREVALENCE_WHERE} AND topic IS NOT NULL
  GROUP BY ALL),
r AS (SELECT *, RANK() OVER (PARTITION BY topic ORDER BY {_MEAN_KEY} DESC) AS rnk FROM g)
SELECT topic, state, {mean_sql('s', 'n', 2)} AS avg_prevalence, CAST(rnk AS INTEGER) AS rnk FROM r WHERE rnk <= 5
"""

CHRONIC_STATE_BURDEN_SQL = f"""
WITH g AS (
  SELECT location_desc AS state, category, SUM(data_value) AS s, COUNT(data_value) AS n
  FROM chronic_indicators WHERE data_value IS NOT NULL
  GROUP BY ALL),
r AS (SELECT *, RANK() OVER (PARTITION BY category ORDER BY {_MEAN_KEY} DESC) AS k FROM g),
b AS (
  SELECT state,
    CAST(COUNT(*) FILTER (WHERE k <= 10) AS BIGINT) AS times_in_top10,
    CAST(ROUND(SUM(CAST(s AS DECIMAL(38,12)) / n), 9) * 1000000000000 AS HUGEINT) AS msum,
    COUNT(*) AS mn,
    STRING_AGG(category || ' (#' || CAST(k AS VARCHAR) || ')', ', ' ORDER BY k, category)
      FILTER (WHERE k <= 5 AND category IS NOT NULL) AS top5_categories
  FROM r GROUP BY state),
o AS (SELECT state, times_in_top10, {round_ratio_sql('msum', 'mn * 1000000000000', 2)} AS overall_avg, top5_categories FROM b)
SELECT * FROM o ORDER BY times_in_top10 DESC, overall_avg DESC, state ASC NULLS LAST LIMIT 20
"""
