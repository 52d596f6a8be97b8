"""Hand-built fetches for each load outcome (every page here is made up for the test)."""

from __future__ import annotations

import json

from vitalframe.plans.ingest import FeedLoad, LoadOptions

SCHEMA = (
    "page_id bigint, run_id bigint, feed string, endpoint string, page_offset bigint, "
    "requested_at timestamp_ntz, http_status int, error string, body string"
)


def _pages(spark, pages):
    rows = [
        (i + 1, run, feed, f"https://example.test/{feed}", off, None, status, None, body)
        for i, (run, feed, off, status, body) in enumerate(pages)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def _deaths(n, start=0, bad=()):
    recs = []
    for i in range(start, start + n):
        recs.append({"state": "Ashford", "end_week": "2021-02-30" if i in bad else "2021-03-06", "covid_19_deaths": "3"})
    return recs


def _paged(run, recs, size=500):
    out = []
    for off in range(0, len(recs), size):
        out.append((run, "covid_deaths", off, 200, json.dumps(recs[off:off + size])))
    return out


def _outcome(spark, pages, options=LoadOptions()):
    rows = FeedLoad(_pages(spark, pages), options).outcomes().collect()
    return {r["run_id"]: (r["rows_fetched"], r["rows_inserted"], r["rows_failed"], r["status"]) for r in rows}


def test_one_bad_date_rolls_back_its_batch(spark):
    pages = _paged(1, _deaths(2500, bad={1200}))
    assert _outcome(spark, pages) == {1: (2500, 1500, 1000, "PARTIAL")}


def test_batch_size_one_fails_only_the_record(spark):
    pages = _paged(1, _deaths(2500, bad={1200}))
    assert _outcome(spark, pages, LoadOptions(batch_size=1)) == {1: (2500, 2499, 1, "PARTIAL")}


def test_failing_records_and_non_objects(spark):
    body = json.dumps([{}, 5, None, {"covid_19_deaths": "inf", "end_week": "2021-02-30"}])
    assert _outcome(spark, [(1, "covid_deaths", 0, 200, body)]) == {1: (4, 1, 3, "PARTIAL")}


def test_every_batch_failing_is_partial_with_nothing_inserted(spark):
    pages = _paged(1, _deaths(1500, bad={10, 1100}))
    assert _outcome(spark, pages) == {1: (1500, 0, 1500, "PARTIAL")}


def test_empty_and_failed_fetches_have_no_data(spark):
    pages = [
        (1, "covid_deaths", 0, 200, "[]"),
        (2, "covid_deaths", 0, 503, "Service Unavailable"),
        (3, "covid_deaths", 0, None, None),
        (4, "covid_deaths", 0, 200, "{}"),
    ]
    got = _outcome(spark, pages)
    assert got == {r: (0, 0, 0, "NO_DATA") for r in (1, 2, 3, 4)}


def test_object_answer_or_failed_page_among_good_ones_fails(spark):
    good = json.dumps(_deaths(500))
    pages = [
        (1, "covid_deaths", 0, 200, '{"error": true, "message": "query timed out"}'),
        (2, "covid_deaths", 0, 200, good),
        (2, "covid_deaths", 500, 429, "Too Many Requests"),
        (3, "covid_deaths", 0, 200, good),
        (3, "covid_deaths", 500, 200, good[: len(good) // 2]),
    ]
    got = _outcome(spark, pages)
    assert got == {1: (0, 0, 0, "FAILED"), 2: (0, 0, 0, "FAILED"), 3: (0, 0, 0, "FAILED")}


def test_repeated_landings_count_once(spark):
    body = json.dumps(_deaths(3))
    rows = [(7, 1, "covid_deaths", "https://example.test/d", 0, None, 200, None, body)] * 3
    df = spark.createDataFrame(rows, SCHEMA)
    out = FeedLoad(df).outcomes().collect()
    assert [(r["pages"], r["rows_fetched"], r["status"]) for r in out] == [(1, 3, "SUCCESS")]


def test_result_does_not_depend_on_partitioning(spark):
    pages = _paged(1, _deaths(2500, bad={1200})) + _paged(2, _deaths(700))
    df = _pages(spark, pages)
    one = sorted(FeedLoad(df.coalesce(1)).outcomes().collect())
    many = sorted(FeedLoad(df.repartition(7)).outcomes().collect())
    assert one == many
