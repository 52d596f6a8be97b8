"""Key inventory, field profile and fetch health match plain-Python counts."""

from __future__ import annotations

import os

import pytest

from vitalframe.plans import quality
from vitalframe.plans.ingest import FeedLoad
from vitalframe.schemas import FEEDS
from vitalframe.sources.tables import read_table

from .ingest_model import Num, clean_count, clean_date, clean_decimal, clean_text, field_text, load, page_kind
from .test_ingest_matches_model import _pages


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return read_table(spark, folder, "feed_pages"), _pages(folder)


def _distinct(pages):
    seen, out = set(), []
    for p in pages:
        if p["page_id"] not in seen:
            seen.add(p["page_id"])
            out.append(p)
    return out


def _kind(v):
    if v is None:
        return "null"
    if isinstance(v, Num):
        return "number"
    if isinstance(v, str):
        return "string"
    return "other"


def test_record_key_inventory(case):
    pages_df, pages = case
    want = {}
    for p in _distinct(pages):
        kind, elements = page_kind(p["http_status"], p["body"])
        if kind != "array":
            continue
        for e in elements:
            if not isinstance(e, dict):
                continue
            for k, v in e.items():
                row = want.setdefault((p["feed"], k), {"records": 0, "string": 0, "number": 0, "null": 0, "other": 0})
                row["records"] += 1
                row[_kind(v)] += 1
    got = {(r["feed"], r["source_key"]): r for r in quality.record_key_inventory(FeedLoad(pages_df)).collect()}
    assert set(got) == set(want)
    for key, w in want.items():
        g = got[key]
        assert (g["records"], g["string_values"], g["number_values"], g["null_values"], g["other_values"]) == (
            w["records"], w["string"], w["number"], w["null"], w["other"]
        )
        assert g["mapped"] == (key[1] in FEEDS[key[0]].source_keys)


def test_field_quality_profile(case):
    pages_df, pages = case
    _, typed = load(pages)
    want = {}
    for (run_id, feed), rows in typed.items():
        spec = FEEDS[feed]
        for r in rows:
            e = r["element"]
            if not isinstance(e, dict):
                continue
            for f in spec.fields:
                for k in f.keys:
                    c = want.setdefault((feed, k), [0] * 7)
                    c[0] += 1
                    if k not in e:
                        c[1] += 1
                        continue
                    raw = field_text(e[k])
                    if raw is None:
                        c[2] += 1
                        continue
                    if raw == "":
                        c[3] += 1
                    cleaner = {
                        "date": clean_date,
                        "int": lambda v: clean_count(v, "int"),
                        "bigint": lambda v: clean_count(v, "bigint"),
                        "decimal": clean_decimal,
                    }.get(f.kind, lambda v, lim=f.limit: clean_text(v, lim))
                    value, violation, infinite = cleaner(raw)
                    if raw != "" and value is None and not violation and not infinite:
                        c[4] += 1
                    c[5] += violation
                    c[6] += infinite
    got = {
        (r["feed"], r["source_key"]): [r["records"], r["missing"], r["json_null"], r["blank"], r["unparsed"], r["violations"], r["infinite"]]
        for r in quality.field_quality_profile(FeedLoad(pages_df)).collect()
    }
    for key, w in want.items():
        assert got[key] == w, key


def test_page_fetch_health(case):
    pages_df, pages = case
    outcomes, _ = load(pages)
    got = {(r["run_id"], r["feed"]): r for r in quality.page_fetch_health(pages_df, FeedLoad(pages_df)).collect()}
    for (run_id, feed), o in outcomes.items():
        landed = [p for p in pages if (p["run_id"], p["feed"]) == (run_id, feed)]
        distinct = _distinct(landed)
        kinds = [page_kind(p["http_status"], p["body"]) for p in distinct]
        g = got[(run_id, feed)]
        assert g["landed_rows"] == len(landed)
        assert g["pages"] == len(distinct)
        assert g["failed_pages"] == sum(k == "failed" for k, _ in kinds)
        assert g["empty_pages"] == sum(k == "empty" for k, _ in kinds)
        assert g["other_json_pages"] == sum(k == "other" for k, _ in kinds)
        assert g["records"] == sum(len(v) for k, v in kinds if k == "array")
        assert g["status"] == o[4]
