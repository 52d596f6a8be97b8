"""Property checks: random dirty fetches load as the plain-Python model says, on any split.

Every page and value here is generated for the test.
"""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from vitalframe.plans.ingest import FeedLoad, LoadOptions

from .ingest_model import load as model_load

SCHEMA = (
    "page_id bigint, run_id bigint, feed string, endpoint string, page_offset bigint, "
    "requested_at timestamp_ntz, http_status int, error string, body string"
)

COUNTS = st.sampled_from(["3", "1,200", " 7 ", "1e3", "-2", "", "n/a", "NaN", "inf", "1e400", "3000000000", "4.9", "1_000"])
DATES = st.sampled_from(["2021-03-06", "2021-03-06T00:00:00.000", "", "2021-02-30", "12/31/2022", None])
STATES = st.sampled_from(["Ashford", "Ashford ", "United States", "x" * 101, "y" * 100 + "   ", None])
RECORD = st.one_of(
    st.fixed_dictionaries(
        {"state": STATES, "end_week": DATES, "covid_19_deaths": COUNTS},
        optional={"number_of_mentions": st.one_of(COUNTS, st.integers(-5, 10**10)), "flag": st.sampled_from(["supp", "x" * 11])},
    ),
    st.sampled_from([5, None, "row", [1, 2], {}]),
)
PAGE = st.one_of(
    st.lists(RECORD, min_size=0, max_size=40).map(lambda rs: (200, json.dumps(rs))),
    st.sampled_from([(503, "Service Unavailable"), (None, None), (200, '{"error": true}'), (200, "[{")]),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(fetches=st.lists(st.lists(PAGE, min_size=1, max_size=3), min_size=1, max_size=3), batch=st.sampled_from([7, 1000]))
def test_random_fetches_match_model(spark, fetches, batch):
    rows, pid = [], 0
    for run, pages in enumerate(fetches, start=1):
        for i, (status, body) in enumerate(pages):
            pid += 1
            rows.append((pid, run, "covid_deaths", "https://example.test/d", i * 40, None, status, None, body))
    # A repeated landing of the first page.
    rows.append(rows[0])
    expected, _ = model_load([dict(zip(
        ["page_id", "run_id", "feed", "endpoint", "page_offset", "requested_at", "http_status", "error", "body"], r
    )) for r in rows], batch)
    df = spark.createDataFrame(rows, SCHEMA)
    for split in (df.coalesce(1), df.repartition(5)):
        got = {
            (r["run_id"], r["feed"]): (r["pages"], r["rows_fetched"], r["rows_inserted"], r["rows_failed"], r["status"])
            for r in FeedLoad(split, LoadOptions(batch_size=batch)).outcomes().collect()
        }
        assert got == expected
        for g in got.values():
            assert g[1] == g[2] + g[3]
