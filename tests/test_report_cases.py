"""Small hand-computed report cases (rows made up for the test) and split invariance."""

from __future__ import annotations

import datetime as dt

from vitalframe.plans import deaths, vaccination
from vitalframe.schemas import DEATH_COUNTS, VACCINATION_COUNTS

TS = dt.datetime(2024, 1, 1)


def _vacc(spark, rows):
    full = [
        (i + 1, 1, TS, d, loc, None, v, None, None) for i, (loc, d, v) in enumerate(rows)
    ]
    return spark.createDataFrame(full, VACCINATION_COUNTS)


def test_rollout_keeps_positive_increases_only(spark):
    d = [dt.date(2021, 1, 6) + dt.timedelta(days=7 * i) for i in range(5)]
    df = _vacc(spark, [("S1", d[0], 100), ("S1", d[1], None), ("S1", d[2], 150), ("S1", d[3], 140), ("S1", d[4], 170)])
    got = [tuple(r) for r in vaccination.vaccination_rollout(df).collect()]
    assert got == [(d[2], 50, 50.0), (d[4], 30, 40.0)]


def test_dose_deltas_and_corrections_with_repeats(spark):
    d1, d2 = dt.date(2021, 1, 6), dt.date(2021, 1, 13)
    df = _vacc(spark, [("S1", d1, 100), ("S1", d1, 100), ("S1", d2, 90), ("S1", d2, 120), (None, d1, 5), (None, None, 7)])
    got = {r["id"]: r["new_doses"] for r in vaccination.location_dose_deltas(df).collect()}
    assert got == {1: None, 2: 0, 3: -10, 4: 30, 5: None, 6: 2}
    corr = {r["location"]: tuple(r)[1:] for r in vaccination.counter_corrections(df).collect()}
    assert corr == {"S1": (4, 1, 10, 10), None: (2, 0, 0, None)}


def _deaths(spark, rows):
    full = []
    for i, (state, week, n) in enumerate(rows):
        full.append((i + 1, 1, TS, None, None, week, state, "g", "c", None, "All Ages", n, None, None))
    return spark.createDataFrame(full, DEATH_COUNTS)


def test_state_ranks_and_shares(spark):
    w = dt.date(2021, 1, 2)
    df = _deaths(spark, [("A", w, 40), ("B", w, 40), ("C", w, 20), (None, w, 99), ("United States", w, 500)])
    got = sorted(tuple(r) for r in deaths.deaths_by_state(df).collect())
    assert got == [("A", 40, 1, 40.0), ("B", 40, 1, 40.0), ("C", 20, 3, 20.0)]


def test_weekly_trend_uses_present_weeks(spark):
    weeks = [dt.date(2021, 1, 2) + dt.timedelta(days=7 * i) for i in (0, 1, 2, 4, 5)]
    df = _deaths(spark, [("A", w, n) for w, n in zip(weeks, [2, 3, 4, 9, 10])])
    got = [(r["moving_avg_4wk"], r["week_over_week_change"]) for r in deaths.weekly_death_trend(df).collect()]
    assert got == [(2.0, None), (3.0, 1), (3.0, 1), (5.0, 5), (7.0, 1)]
