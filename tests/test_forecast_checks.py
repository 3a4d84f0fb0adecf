"""Backtest, threshold percentiles and skill horizons against plain Python."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from jobsignal.operators import demand, trend
from jobsignal.plans.tables import JobTables

from .conftest import data_dir


def line(counts):
    """Slope, intercept and r2 of the counts over 0, 1, ...; None with too few of them."""
    if len(counts) < 4 or sum(counts) < 12:
        return None
    x, y = np.arange(len(counts)), np.array(counts, float)
    b, a = np.polyfit(x, y, 1)
    total = ((y - y.mean()) ** 2).sum()
    return b, a, (1 - ((y - a - b * x) ** 2).sum() / total if total else 0.0)


def ahead(counts, weeks):
    fit = line(counts)
    return fit and sum(max(0.0, fit[1] + fit[0] * (len(counts) - 1 + k)) for k in range(1, weeks + 1))


def same(got, expected):
    return got is None if expected is None else got == pytest.approx(expected, abs=2e-6)


@pytest.fixture(scope="module")
def tables(spark):
    return JobTables(spark, data_dir("sf0.01"))


@pytest.fixture(scope="module")
def series(tables):
    found = defaultdict(dict)
    for r in tables.weekly.collect():
        found[r.job_role][r.week_start] = r.postings
    return found


def test_backtest(tables, series):
    cut = max(w for s in series.values() for w in s) - timedelta(weeks=8)
    got = {r.job_role: r for r in trend.forecast_backtest(tables.weekly).collect()}
    assert got.keys() == series.keys()
    for role, s in series.items():
        before = [s[w] for w in sorted(s) if w <= cut]
        naive = sum(n for w, n in s.items() if cut - timedelta(weeks=8) < w <= cut)
        r = got[role]
        assert (r.train_weeks, r.naive_8w, r.actual_8w) == (len(before), naive, sum(s.values()) - sum(before))
        assert same(r.forecast_8w, ahead(before, 8))


def test_threshold_percentiles(tables, series):
    fits = [f for s in series.values() if (f := line([s[w] for w in sorted(s)]))]
    slopes, r2s = sorted(abs(f[0]) for f in fits), sorted(f[2] for f in fits)
    rows = sorted(trend.trend_threshold_percentiles(tables.weekly).collect())
    assert [r.percentile for r in rows] == list(range(10, 100, 10))
    for r in rows:
        at = math.ceil(r.percentile * len(fits) / 100) - 1
        assert (r.slope_threshold, r.r2_threshold) == pytest.approx((slopes[at], r2s[at]), abs=2e-6)
        clear = [round(f[0], 6) for f in fits if round(f[2], 6) >= r.r2_threshold]
        up, down = sum(b > r.slope_threshold for b in clear), sum(b < -r.slope_threshold for b in clear)
        assert (r.growing, r.declining, r.stable) == (up, down, len(fits) - up - down)
    assert trend.trend_threshold_percentiles(tables.weekly.limit(0)).count() == 0


def test_skill_horizons(tables):
    first = {}
    for r in tables.clean.filter("first_seen IS NOT NULL").select("job_link", "first_seen").collect():
        first[r.job_link] = min(r.first_seen, first.get(r.job_link, r.first_seen))
    weeks = defaultdict(Counter)
    for r in tables.tokens.select("job_link", "skill").collect():
        if r.job_link in first:
            day = first[r.job_link].date()
            weeks[r.skill][day - timedelta(days=day.weekday())] += 1
    got = {r.skill: r for r in demand.skill_forecast_horizons(tables.tokens, tables.clean).collect()}
    assert got.keys() == weeks.keys()
    for skill, s in weeks.items():
        counts = [s[w] for w in sorted(s)]
        assert all(same(got[skill][f"forecast_{h}w"], ahead(counts, h)) for h in (4, 8, 12))
