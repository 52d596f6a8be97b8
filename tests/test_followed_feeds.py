"""Feeds that grow, fail for a while or fall silent (all pages made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from vitalframe.plans.loading import fetch_and_load, read_warehouse


def _noted(log, endpoint, offset, limit):
    with open(log, "a") as calls:
        calls.write(json.dumps([endpoint, offset, limit]) + "\n")


def _calls(log):
    with open(log) as calls:
        return [tuple(json.loads(line)) for line in calls]


def test_a_retry_requests_only_what_failed(spark):
    folder = tempfile.mkdtemp(prefix="retried-")
    record = {"state": "Ashford", "covid_19_deaths": "1"}

    def feed(down, log):
        def answer(endpoint, offset, limit, timeout):
            _noted(log, endpoint, offset, limit)
            return (503, None, None) if offset in down else (200, None, json.dumps([record] * max(0, min(500, 1200 - offset))))

        return answer

    fetches = spark.createDataFrame([(1, "covid_deaths", "made-up")], "run_id bigint, feed string, endpoint string")
    asked = []
    for number, (down, status, rows) in enumerate([((0, 1000), "FAILED", 0), ((1000,), "FAILED", 0), ((), "SUCCESS", 1200), ((), "SUCCESS", 1200)]):
        log = os.path.join(folder, f"calls-{number}")
        open(log, "w").close()
        audit = fetch_and_load(spark, fetches, f"{folder}/warehouse", feed(down, log), feeds=["covid_deaths"]).collect()
        assert [(a.status, a.rows_inserted) for a in audit] == [(status, rows)]
        asked.append([offset for _, offset, _ in _calls(log)])
    assert asked == [[0, 500, 1000, 1500], [0, 1000], [1000], []]
    assert read_warehouse(spark, f"{folder}/warehouse", "death_counts").count() == 1200
    assert read_warehouse(spark, f"{folder}/warehouse", "load_audit").count() == 1
