"""Loading landed pages matches the plain-Python model on every test table set."""

from __future__ import annotations

import json
import os

import pandas as pd
import pytest

from vitalframe.plans.ingest import FeedLoad, LoadOptions
from vitalframe.schemas import FEEDS
from vitalframe.sources.tables import read_table

from .ingest_model import load as model_load
from .ingest_model import parse

SCALES = ["sf0.001", "sf0.01", "sf0.1", "odd"]


def _pages(folder):
    pdf = pd.read_parquet(os.path.join(folder, "feed_pages.parquet"))
    return [
        {k: (None if (v is None or (isinstance(v, float) and pd.isna(v))) else v) for k, v in r.items()}
        for r in pdf.to_dict("records")
    ]


def _clean(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) else v


@pytest.fixture(scope="module", params=SCALES)
def case(request, spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    pages_df = read_table(spark, folder, "feed_pages")
    return folder, pages_df, _pages(folder)


@pytest.mark.parametrize("options", [LoadOptions(), LoadOptions(batch_size=1), LoadOptions(max_rows=600)], ids=str)
def test_fetch_outcomes(case, options):
    _, pages_df, pages = case
    expected, _ = model_load(pages, options.batch_size, options.max_rows)
    got = {
        (r["run_id"], r["feed"]): (r["pages"], r["rows_fetched"], r["rows_inserted"], r["rows_failed"], r["status"])
        for r in FeedLoad(pages_df, options).outcomes().collect()
    }
    assert got == {k: tuple(int(x) if not isinstance(x, str) else x for x in v) for k, v in expected.items()}


@pytest.mark.parametrize("feed", sorted(FEEDS))
def test_typed_records_and_rejections(case, feed):
    _, pages_df, pages = case
    _, typed = model_load(pages)
    spec = FEEDS[feed]
    load = FeedLoad(pages_df)
    got = {(r["run_id"], r["record_pos"]): r.asDict() for r in load.typed(feed).collect()}
    expected = {(k[0], r["record_pos"]): r for k, rows in typed.items() if k[1] == feed for r in rows}
    assert set(got) == set(expected)
    for key, e in expected.items():
        g = got[key]
        assert g["batch_no"] == e["batch_no"]
        assert g["row_error"] == e["row_error"], key
        assert g["violation"] == e["violation"], key
        for c in spec.columns:
            assert _clean(g[c]) == e[c], (key, c, g[c], e[c])
        # The raw text is the element exactly as written, so it parses back to it.
        assert parse(g["raw"]) == e["element"]
    rejected = {(r["run_id"], r["record_pos"]): r["reason"] for r in load.rejected().filter(f"feed = '{feed}'").collect()}
    assert rejected == {k: e["reason"] for k, e in expected.items() if not e["loads"]}
    accepted = {(r["run_id"], r["record_pos"]) for r in load.accepted(feed).collect()}
    assert accepted == {k for k, e in expected.items() if e["loads"]}


def test_raw_text_is_a_slice_of_its_page(case):
    _, pages_df, pages = case
    load = FeedLoad(pages_df)
    bodies = {(p["run_id"], p["feed"]): [] for p in pages}
    for p in pages:
        if p["body"]:
            bodies[(p["run_id"], p["feed"])].append(p["body"])
    for feed in FEEDS:
        for r in load.records(feed).select("run_id", "feed", "raw").collect():
            assert any(r["raw"] in b for b in bodies[(r["run_id"], r["feed"])])


def test_page_records_fields_keep_number_text(spark):
    # Made-up page for the test: numbers in several spellings, a repeated key,
    # a nested value, escapes and every kind of non-object element.
    body = '[{"a": 1e3, "b": 1.50, "c": null, "d": [1, 2], "a": "x", "e": "caf\\u00e9"}, 5, null, "row", [1,2], {}]'
    pages = spark.createDataFrame(
        [(1, 7, "covid_deaths", "https://example.test/deaths", 0, None, 200, None, body)],
        "page_id bigint, run_id bigint, feed string, endpoint string, page_offset bigint, requested_at timestamp_ntz, http_status int, error string, body string",
    )
    load = FeedLoad(pages)
    recs = {r["record_pos"]: r for r in load.records().collect()}
    assert recs[0]["fields"] == {"a": "x", "b": "1.50", "c": None, "d": "[1, 2]", "e": "café"}
    assert [recs[i]["is_object"] for i in range(6)] == [True, False, False, False, False, True]
    assert [recs[i]["raw"] for i in range(1, 6)] == ["5", "null", '"row"', "[1,2]", "{}"]
    assert recs[5]["fields"] == {}
    assert json.loads(recs[0]["raw"])["e"] == "café"
