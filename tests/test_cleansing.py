"""Cleaners: the original test vectors plus edge cases, run as DataFrames."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from vitalframe.functions.cleanse import NUMBER_PATTERN, clean
from vitalframe.plans.ingest import flag_records
from vitalframe.schemas import BATCH_SIZE, FEEDS


def _run(spark, values, kind, limit=None):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    value, violation, infinite = clean(F.col("v"), kind, limit)
    rows = df.select("i", value.alias("x"), violation.alias("bad"), infinite.alias("inf")).orderBy("i").collect()
    return [(r["x"], r["bad"], r["inf"]) for r in rows]


def test_counts_original_vectors(spark):
    got = _run(spark, ["42", "42.9", "1,234", "-5", None, "", "abc"], "int")
    assert [g[0] for g in got] == [42, 42, 1234, -5, None, None, None]
    assert not any(g[1] or g[2] for g in got)


def test_counts_edge_cases(spark):
    got = _run(spark, ["-7.9", " 8 ", "1e3", "1,2,3", "1_000", "nan", "1d", "0x1p3", "true"], "int")
    assert [g[0] for g in got] == [-7, 8, 1000, 123, 1000, None, None, None, None]
    assert not any(g[1] or g[2] for g in got)


def test_counts_infinite_and_out_of_range(spark):
    got = _run(spark, ["inf", "1e400", "-Infinity", "3000000000", "2147483647.9", "-2147483649"], "int")
    assert got == [(None, False, True), (None, False, True), (None, False, True), (None, True, False), (2147483647, False, False), (None, True, False)]


def test_bigint_range(spark):
    got = _run(spark, ["3000000000", "9223372036854775807", "-9223372036854775808"], "bigint")
    assert got == [(3000000000, False, False), (None, True, False), (-9223372036854775808, False, False)]


def test_decimals_original_vectors(spark):
    got = _run(spark, ["3.14", "1,234.56", None, ""], "decimal")
    assert [g[0] for g in got] == [Decimal("3.140000"), Decimal("1234.560000"), None, None]


def test_decimals_edge_cases(spark):
    got = _run(spark, ["0.0000005", "-0.0000005", "1e12", "999999999999.999999", "NaN", "inf", "1e999", "~"], "decimal")
    assert got == [
        (Decimal("0.000001"), False, False),
        (Decimal("-0.000001"), False, False),
        (None, True, False),
        (Decimal("999999999999.999999"), False, False),
        (None, False, False),
        (None, False, False),
        (None, False, False),
        (None, False, False),
    ]


def test_dates(spark):
    got = _run(spark, ["2023-01-15", "2023-01-15T00:00:00.000", None, "", "2021-02-30", "12/31/2022", "2021-03"], "date")
    assert got == [
        (dt.date(2023, 1, 15), False, False),
        (dt.date(2023, 1, 15), False, False),
        (None, False, False),
        (None, False, False),
        (None, True, False),
        (None, True, False),
        (None, True, False),
    ]


def test_text_limits(spark):
    got = _run(spark, ["abcdefghij", "abcdefghijk", "abcdefghij   ", None], "text", 10)
    assert got == [("abcdefghij", False, False), ("abcdefghijk", True, False), ("abcdefghij", False, False), (None, False, False)]


def test_feed_specs():
    assert BATCH_SIZE > 0
    assert set(FEEDS) == {"covid_deaths", "chronic_disease", "vaccination"}
    assert all(spec.endpoint.startswith("https://") for spec in FEEDS.values())


@pytest.mark.parametrize("text", ["1__0", "_1", "1_", "1.2.3", "--1", "+-1"])
def test_malformed_numbers_read_as_null(spark, text):
    assert _run(spark, [text], "int") == [(None, False, False)]


@pytest.mark.parametrize("feed", FEEDS)
def test_each_number_is_read_once(spark, feed):
    """However many checks look at a number, its text is matched once per record."""
    records = spark.createDataFrame([], "run_id long, record_pos long, is_object boolean, raw string, fields map<string,string>")
    plan = flag_records(records, FEEDS[feed])._jdf.queryExecution().optimizedPlan()
    matched = sum(plan.apply(at).verboseString(10_000).count(NUMBER_PATTERN) for at in range(4) if plan.apply(at))
    assert matched == sum(f.kind in ("int", "bigint", "decimal") for f in FEEDS[feed].fields)
