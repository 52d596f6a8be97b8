"""Hand-computed rounding, tie and NULL cases for the chronic, vaccination and audit reports.

All rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from vitalframe.functions.exact import round_ratio
from vitalframe.plans import audit, chronic, vaccination
from vitalframe.schemas import CHRONIC_INDICATORS, DEATH_COUNTS, LOAD_AUDIT, VACCINATION_COUNTS

TS = dt.datetime(2024, 1, 1)


def _chronic(spark, rows):
    full = [
        (i + 1, 1, TS, year, year, None, state, cat, "t", "q", vtype, Decimal(str(v)) if v is not None else None, "%", None)
        for i, (state, cat, year, vtype, v) in enumerate(rows)
    ]
    return spark.createDataFrame(full, CHRONIC_INDICATORS)


def test_round_ratio_is_exact_at_ties(spark):
    df = spark.createDataFrame([(2300, 80), (-2300, 80), (1, 8), (5, 0), (None, 3)], "n bigint, d bigint")
    got = [r[0] for r in df.select(round_ratio(F.col("n"), F.col("d"), 1)).collect()]
    assert got == [28.8, -28.8, 0.1, None, None]


def test_quartiles_and_percentiles(spark):
    aap = "Age-adjusted prevalence"
    rows = [(f"S{i}", "C", 2020, aap, v) for i, v in enumerate([1, 2, 3, 4, 5, 6])]
    rows += [("Solo", "D", 2020, aap, 7.5), ("X", "C", 2020, "age-adjusted prevalence", 99)]
    got = {(r["state"], r["category"]): (r["quartile"], r["percentile_rank"]) for r in chronic.prevalence_percentiles(_chronic(spark, rows)).collect()}
    assert [got[(f"S{i}", "C")] for i in range(6)] == [(1, 0.0), (1, 20.0), (2, 40.0), (2, 60.0), (3, 80.0), (4, 100.0)]
    assert got[("Solo", "D")] == (1, 0.0)
    assert ("X", "C") not in got


def test_percentile_of_rank_24_of_81(spark):
    rows = [(f"S{i:02d}", "C", 2020, "Age-adjusted prevalence", i) for i in range(81)]
    got = {r["state"]: r["percentile_rank"] for r in chronic.prevalence_percentiles(_chronic(spark, rows)).collect()}
    assert got["S23"] == 28.8


def test_year_over_year_uses_previous_present_year(spark):
    rows = [("S", "C", 2018, "x", 0), ("S", "C", 2020, "x", 5), ("S", "C", None, "x", 10)]
    got = [(r["yr"], r["yoy_change"], r["yoy_pct_change"]) for r in chronic.chronic_yoy_change(_chronic(spark, rows)).collect()]
    assert got == [(2018, None, None), (2020, 5.0, None), (None, 5.0, 100.0)]


def test_top_five_labels_are_null_without_one(spark):
    rows = [(f"S{i}", "C", 2020, "x", 100 - i) for i in range(7)]
    got = {r["state"]: r["top5_categories"] for r in chronic.chronic_state_burden(_chronic(spark, rows)).collect()}
    assert got["S0"] == "C (#1)"
    assert got["S5"] is None


def test_completion_rate_null_on_zero_doses(spark):
    rows = [(1, 1, TS, dt.date(2021, 1, 6), "S1", None, 0, 10, None), (2, 1, TS, dt.date(2021, 1, 6), "S2", None, 80, 23, None)]
    got = {r["location"]: r["completion_rate_pct"] for r in vaccination.vaccination_progress(spark.createDataFrame(rows, VACCINATION_COUNTS)).collect()}
    assert got == {"S1": None, "S2": 28.8}


def test_audit_rate_null_when_nothing_fetched_and_empty_table_first(spark):
    rows = [(1, 1, "vaccination", "https://e", 0, 0, 0, "NO_DATA", TS, TS, "No records returned from API")]
    got = audit.audit_summary(spark.createDataFrame(rows, LOAD_AUDIT)).collect()
    assert [(r["success_rate_pct"], r["successful_runs"], r["failed_runs"]) for r in got] == [(None, 0, 0)]
    deaths = spark.createDataFrame([], DEATH_COUNTS)
    chron = spark.createDataFrame([(1, 1, TS) + (None,) * 11], CHRONIC_INDICATORS)
    vacc = spark.createDataFrame([(1, 1, dt.datetime(2024, 6, 1)) + (None,) * 6], VACCINATION_COUNTS)
    out = audit.data_freshness(deaths, chron, vacc, dt.datetime(2025, 1, 1)).collect()
    assert [r["table_name"] for r in out] == ["covid_deaths", "vaccination", "chronic_disease"]
    assert (out[0]["last_ingested"], out[0]["data_age"], out[0]["total_records"]) == (None, None, 0)
    assert out[2]["data_age"] == dt.timedelta(days=366)
