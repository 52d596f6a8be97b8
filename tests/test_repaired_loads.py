"""Loads that once lost or kept the wrong rows; every feed record here is made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from vitalframe import jobs
from vitalframe.functions.cleanse import clean_count, clean_text
from vitalframe.plans.chronic import chronic_state_burden
from vitalframe.plans.loading import ingest_feeds, read_warehouse
from vitalframe.schemas import FEED_PAGES

AT = dt.datetime(2024, 12, 29)


def page(run, feed, offset, body, page_id=None, status=200):
    return (page_id or run * 1000 + offset, run, feed, "https://example.org", offset, AT, status, None, body)


def pages(spark, *rows):
    return spark.createDataFrame(rows, FEED_PAGES)


def death(**more):
    return {"state": "Ashford", "end_week": "2021-03-06", "covid_19_deaths": "5", **more}


def test_half_emoji_and_long_numbers_load(spark):
    half = '[{"state": "Ash\\ud83d", "end_week": "2021-03-06"}]'
    long = json.dumps([death()])[:-2] + ', "extra": ' + "9" * 5000 + "}]"
    warehouse = tempfile.mkdtemp(prefix="repaired-")
    doses = json.dumps([{"date": "2021-03-06", "location": "US"}])
    audit = ingest_feeds(spark, pages(spark, page(1, "covid_deaths", 0, half), page(2, "covid_deaths", 0, long), page(1, "vaccination", 0, doses)), warehouse)
    assert {(r.run_id, r.pipeline_name, r.status, r.rows_inserted) for r in audit.collect()} == {
        (1, "covid_deaths", "SUCCESS", 1),
        (2, "covid_deaths", "SUCCESS", 1),
        (1, "vaccination", "SUCCESS", 1),
    }
    assert {r.state for r in read_warehouse(spark, warehouse, "death_counts").collect()} == {"Ash�", "Ashford"}


def test_rerun_without_rows_leaves_none(spark):
    warehouse = tempfile.mkdtemp(prefix="repaired-")
    mixed = json.dumps([death(), 5])
    ingest_feeds(spark, pages(spark, page(1, "covid_deaths", 0, mixed), page(2, "covid_deaths", 0, mixed)), warehouse)
    ingest_feeds(spark, pages(spark, page(1, "covid_deaths", 0, "[]")), warehouse)
    for name in ("death_counts", "rejected_records"):
        left = spark.read.parquet(os.path.join(warehouse, name))
        assert [r.run_id for r in left.select("run_id").collect()] == [2]


def test_stream_equals_batch_for_small_pages_in_many_files(spark):
    folder = tempfile.mkdtemp(prefix="repaired-")
    bodies = [json.dumps([death(state=f"S{o + i}") for i in range(n)]) for o, n in ((0, 250), (250, 250), (500, 20))]
    rows = pages(spark, *(page(1, "covid_deaths", 250 * n, b) for n, b in enumerate(bodies)), page(2, "covid_deaths", 0, bodies[2]))
    rows.repartition(4).write.parquet(os.path.join(folder, "feed_pages.parquet"))
    key = lambda r: (r.run_id, r.pipeline_name, r.status, r.rows_inserted)
    batch, stream = (sorted(map(key, job(spark, folder).collect())) for job in (jobs.ingest_feeds, jobs.incremental_ingest_stream))
    assert stream == batch == [(1, "covid_deaths", "SUCCESS", 520), (2, "covid_deaths", "SUCCESS", 20)]


def test_values_trim_any_white_space_and_cut_only_spaces(spark):
    df = spark.createDataFrame([("\xa01,234 ", "abc  "), ("\t7\n", "abc \n")], "n string, t string")
    value, _, _ = clean_count(F.col("n"))
    text, violation, _ = clean_text(F.col("t"), 3)
    assert [tuple(r) for r in df.select(value, text, violation).collect()] == [(1234, "abc", False), (7, "abc \n", True)]


def test_mean_of_means_is_exact(spark):
    thirds = {"a": ["0.01", "0", "0"], "b": ["0.01", "0", "0"], "c": ["0.025", "0", "0"]}
    rows = [("Ashford", c, v) for c, values in thirds.items() for v in values]
    df = spark.createDataFrame(rows, "location_desc string, category string, v string")
    burden = chronic_state_burden(df.withColumn("data_value", F.col("v").cast("decimal(18,6)")))
    assert burden.first().overall_avg == 0.01  # the means average exactly 0.005
