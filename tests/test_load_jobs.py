"""The load job's laws: counts match outcomes, reruns replace, a stopped load resumes cleanly."""

from __future__ import annotations

import os
import tempfile

from vitalframe import jobs
from vitalframe.plans.ingest import FeedLoad
from vitalframe.plans.loading import ingest_feeds, read_warehouse, table_counts
from vitalframe.schemas import FEEDS
from vitalframe.sources.tables import read_table


def _expected_counts(spark, folder):
    out = {}
    for r in FeedLoad(read_table(spark, folder, "feed_pages")).outcomes().collect():
        out[(FEEDS[r["feed"]].table, r["run_id"])] = out.get((FEEDS[r["feed"]].table, r["run_id"]), 0) + r["rows_inserted"]
        out[("load_audit", r["run_id"])] = out.get(("load_audit", r["run_id"]), 0) + 1
    return {k: v for k, v in out.items() if v}


def _counts(spark, warehouse):
    return {(r["table_name"], r["run_id"]): r["row_count"] for r in table_counts(spark, warehouse).collect()}


def test_ingest_laws_and_rerun(spark, sf001):
    pages = read_table(spark, sf001, "feed_pages")
    wh = os.path.join(tempfile.mkdtemp(prefix="wh-"), "w")
    audit = {(r["run_id"], r["pipeline_name"]): r for r in ingest_feeds(spark, pages, wh).collect()}
    for r in audit.values():
        assert r["rows_fetched"] == r["rows_inserted"] + r["rows_failed"]
        assert r["completed_at"] >= r["started_at"]
        if r["status"] == "NO_DATA":
            assert r["error_message"] == "No records returned from API"
        elif r["status"] == "FAILED":
            assert r["error_message"]
        else:
            assert r["error_message"] is None
    first = _counts(spark, wh)
    assert first == _expected_counts(spark, sf001)
    rejected = read_warehouse(spark, wh, "rejected_records").groupBy("run_id", "feed").count().collect()
    assert {(r["run_id"], r["feed"]): r["count"] for r in rejected} == {
        k: v["rows_failed"] for k, v in audit.items() if v["rows_failed"]
    }
    ingest_feeds(spark, pages, wh)
    assert _counts(spark, wh) == first
    for table in ("death_counts", "chronic_indicators", "vaccination_counts"):
        df = read_warehouse(spark, wh, table)
        assert df.select("id").distinct().count() == df.count()


def test_restart_after_stop_matches_clean_run(spark, sf001):
    got = {(r["table_name"], r["run_id"]): r["row_count"] for r in jobs.ingest_restart(spark, sf001).collect()}
    assert got == _expected_counts(spark, sf001)


def test_capped_and_row_level_ingest(spark, sf001):
    capped = jobs.capped_ingest(spark, sf001, max_rows=600).collect()
    assert all(r["rows_fetched"] <= 600 for r in capped)
    normal = {(r["run_id"], r["pipeline_name"]): r["rows_inserted"] for r in jobs.ingest_feeds(spark, sf001).collect()}
    for r in jobs.row_level_ingest(spark, sf001).collect():
        assert r["rows_inserted"] >= normal[(r["run_id"], r["pipeline_name"])]


def test_separate_loads_get_disjoint_ids(spark, sf001):
    pages = read_table(spark, sf001, "feed_pages")
    runs = sorted({r["run_id"] for r in pages.select("run_id").distinct().collect()})
    wh = os.path.join(tempfile.mkdtemp(prefix="wh-"), "w")
    for run in reversed(runs):
        ingest_feeds(spark, pages.filter(f"run_id = {run}"), wh)
    ingest_feeds(spark, pages.filter(f"run_id = {runs[-1]}"), wh)
    # Each load replaced only its own run's partitions.
    assert _counts(spark, wh) == _expected_counts(spark, sf001)
    for table in ("death_counts", "chronic_indicators", "vaccination_counts"):
        df = read_warehouse(spark, wh, table)
        assert df.select("id").distinct().count() == df.count()
    ranges = spark.read.parquet(os.path.join(wh, "id_ranges"))
    assert ranges.count() >= 1
