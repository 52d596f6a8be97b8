"""Figures that are kept up to date or summarised per load, against a recount (all rows made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json
import random
import tempfile

from vitalframe.plans.audit import unusual_loads
from vitalframe.plans.deaths import excess_deaths_by_week
from vitalframe.plans.distribution import summarise_loads, value_distribution
from vitalframe.plans.ingest import FeedLoad
from vitalframe.plans.keys import suggest_renamed_keys
from vitalframe.schemas import FEED_PAGES, LOAD_AUDIT


def test_quantiles_hold_their_error_over_many_loads(spark):
    rng, path = random.Random(3), tempfile.mkdtemp(prefix="summaries-") + "/new"
    values = [(run, "t" if k % 3 else None, "v", round(rng.lognormvariate(3, 2), 2)) for run in range(12) for k in range(rng.choice([5, 3000]))]
    rows = spark.createDataFrame(values, "run_id long, topic string, data_value_type string, v double").selectExpr("run_id", "topic", "data_value_type", "cast(v as decimal(18,6)) data_value")
    summarise_loads(rows.where("run_id >= 6"), path)
    summarise_loads(rows.where("run_id <= 6"), path)  # one load again
    for r in value_distribution(spark, path).collect():
        known = [v for _, topic, _, v in values if topic == r.topic]
        assert (r.value_count, float(r.min_value), float(r.max_value), r.loads) == (len(known), min(known), max(known), 12)
        for q in (10, 25, 50, 75, 90):
            found = r[f"p{q}"]
            assert sum(v < found for v in known) / len(known) <= q / 100 + 0.01 and sum(v <= found for v in known) / len(known) >= q / 100 - 0.01


def test_a_missing_week_shifts_no_comparison(spark):
    day = dt.date(2022, 1, 1)  # a Saturday
    rows = [("a", day, 10), ("a", day + dt.timedelta(7), 7), ("a", day + dt.timedelta(364 - 6), 4), ("a", day + dt.timedelta(364), 9), ("a", day + dt.timedelta(728), 20), ("United States", day, 5), (None, day, 5), ("b", None, 1)]
    found = {(r.week_end - day).days // 7: tuple(r)[2:] for r in excess_deaths_by_week(spark.createDataFrame(rows, "state string, end_week date, covid_19_deaths int")).collect()}
    assert sorted(found) == list(range(105))
    assert found[0] == (10, None, None, None) and found[1] == (7, None, None, None) and found[2] == (None, None, None, None)
    assert found[52] == (13, 10.0, 3.0, 30.0) and found[53] == (None, 7.0, None, None) and found[104] == (20, 11.5, 8.5, 73.9)


def test_cut_off_and_doubled_loads_stand_out(spark):
    at = dt.datetime(2024, 1, 1)
    sizes = {"steady": [500] * 40, "noisy": [100, 104, 98, 101, 99, 103, 20, 100, 205, 102]}
    rows = [(n * 100 + k, k, feed, "e", size, size, 0, "FAILED" if size == 101 else "PARTIAL", at + dt.timedelta(k), at, None) for n, (feed, loads) in enumerate(sizes.items()) for k, size in enumerate(loads)]
    found = unusual_loads(spark.createDataFrame(rows, LOAD_AUDIT)).collect()
    assert {(r.pipeline_name, r.rows_fetched) for r in found if r.unusual} == {("noisy", 20), ("noisy", 205)}
    assert sum(r.unusual is None for r in found) == 6 and all(r.rows_fetched != 101 for r in found)


def test_a_misspelt_key_is_matched_once(spark):
    objects = [{"State": "a", "stat": 1, "end_week": 1}, {"state": "b", "end_weeks": 1}, {"end_weekx": 2, "weather": 1}, {"end_week": 1, "flagg": 2}, 5]
    page = lambda feed, body: (1, 1, feed, "e", 0, dt.datetime(2024, 1, 1), 200, None, json.dumps(body))
    pages = spark.createDataFrame([page("covid_deaths", objects), page("chronic_disease", [{"datavalueunit": "%"}])], FEED_PAGES)
    found = {r.declared_key: (r.records, r.suggested_key, r.distance, r.suggested_records) for r in suggest_renamed_keys(FeedLoad(pages)).collect()}
    assert found["state"] == (1, "State", 0, 1) and found["end_week"] == (2, "end_weeks", 1, 1) and found["flag"] == (0, "flagg", 1, 1)
    assert found["datavaluunit"] == (0, "datavalueunit", 1, 1) and found["condition"] == (0, None, None, None)
