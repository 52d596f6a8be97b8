"""Warehouse upkeep: blame for refused records, merges, failed loads, lasting warehouses, declared feeds.

All rows that a test builds are made up for it.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import json
import os
import tempfile

from vitalframe import jobs
from vitalframe.plans import ingest
from vitalframe.plans.ingest import FeedLoad
from vitalframe.plans.loading import load_runs, read_warehouse, table_counts
from vitalframe.plans.quality import rejected_reasons_by_field
from vitalframe.schemas import  FEED_PAGES, FEEDS, VACCINATION

from .test_load_cases import _deaths, _paged, _pages
from .test_load_jobs import _counts, _expected_counts

T0, T1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)


def _folder() -> str:
    return os.path.join(tempfile.mkdtemp(prefix="upkeep-"), "out")


def test_refused_records_are_blamed_on_their_keys(spark):
    records = _deaths(1500, bad={5})
    records[5]["flag"] = records[7]["flag"] = "longer than ten"
    records[9]["covid_19_deaths"] = "inf"
    long_unit = "u" * 51
    units = [{"datavalueunit": long_unit}, {"datavaluunit": "%", "datavalueunit": long_unit}, 5]
    pages = _paged(1, records) + [(1, "chronic_disease", 0, 200, json.dumps(units))]
    got = {(r[0], r[1]): tuple(r)[2:] for r in rejected_reasons_by_field(FeedLoad(_pages(spark, pages))).collect()}
    assert {k: v for k, v in got.items() if any(v)} == {
        ("covid_deaths", "end_week"): (0, 1, 1, 997, 998),
        ("covid_deaths", "flag"): (0, 2, 1, 997, 999),
        ("covid_deaths", "covid_19_deaths"): (1, 0, 0, 0, 1),
        ("chronic_disease", "datavalueunit"): (0, 1, 1, 1, 2),
    }
    assert set(got) == {(name, key) for name, spec in FEEDS.items() for key in spec.source_keys}


def test_runs_load_into_a_lasting_warehouse(spark, sf0001):
    warehouse = _folder()
    got = {(r[0], r[1]): r[2] for r in jobs.load_into_warehouse(spark, sf0001, warehouse).collect()}
    expected = dict(_expected_counts(spark, sf0001))
    for name in ("death_counts", "chronic_indicators", "vaccination_counts", "load_audit"):
        for run, rows in jobs._t(spark, sf0001, name).groupBy("run_id").count().collect():
            expected[(name, run)] = expected.get((name, run), 0) + rows
        table = read_warehouse(spark, warehouse, name)
        assert table.select("id").distinct().count() == table.count()
    assert got == expected
    jobs.load_into_warehouse(spark, sf0001, warehouse)
    assert _counts(spark, warehouse) == expected


def test_runs_share_one_parse(spark, monkeypatch):
    parses, parsed_pages = [], ingest.parsed_pages
    monkeypatch.setattr(ingest, "parsed_pages", lambda pages: parses.append(1) or parsed_pages(pages))
    # Made-up pages of two runs, the second without a record.
    row = lambda run, body: (run, run, "vaccination", "e", 0, dt.datetime(2024, 1, 1), 200, None, body)
    pages = spark.createDataFrame([row(1, '[{"location": "a"}, {"location": "b"}]'), row(2, "[]")], FEED_PAGES)
    warehouse = tempfile.mkdtemp(prefix="runs-")
    load_runs(spark, pages, warehouse, [1, 2, 2])
    assert len(parses) == 1
    got = {(r.table_name, r.run_id): r.row_count for r in table_counts(spark, warehouse).collect()}
    assert got == {("vaccination_counts", 1): 2, ("load_audit", 1): 1, ("load_audit", 2): 1}


def test_declaring_a_built_in_feed_gives_its_rows(spark, sf001):
    declared = dataclasses.replace(VACCINATION, name="declared", table="declared")
    columns = ["run_id", "record_pos", *VACCINATION.columns]
    rows = lambda df: sorted(map(str, df.select(*columns).collect()))
    assert rows(jobs.load_declared_feed(spark, sf001, declared)) == rows(jobs.load_vaccination_feed(spark, sf001))
    supply = jobs.load_declared_feed(spark, sf001)
    assert supply.columns == ["run_id", "record_pos", "date", "location", "distributed"]
    assert supply.where("distributed is not null").count() > 0
