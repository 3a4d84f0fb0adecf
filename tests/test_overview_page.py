"""The overview page's numbers against counting in plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from jobsignal.operators import reports
from jobsignal.plans.tables import JobTables

from .conftest import data_dir


def top(values, n=None):
    return dict(sorted(Counter(values).items(), key=lambda kv: (-kv[1], kv[0].encode()))[:n])


def test_panels(spark):
    jobs = JobTables(spark, data_dir("sf0.001")).merged
    lo, hi = dt.date(2024, 2, 1), dt.date(2024, 5, 31)
    f = reports.DashboardFilter(country="United States", date_range=(lo, hi))
    first, last = (dt.datetime.combine(day, dt.time()) for day in (lo, hi))
    rows = [r for r in jobs.collect() if r.search_country == "United States" and r.first_seen and first <= r.first_seen <= last]
    got = {}
    for r in reports.overview_page(spark, jobs, f).collect():
        assert r.item not in got.setdefault(r.panel, {})
        got[r.panel][r.item] = r.value
    assert got == {
        "metrics": {"total": len(rows), "companies": len({r.company for r in rows}), "locations": len({r.search_city for r in rows})},
        "job_title": top((r.job_title for r in rows), 10),
        "weekday": dict.fromkeys(reports.WEEKDAYS, 0) | Counter(r.first_seen.strftime("%A") for r in rows),
        "job_level": top(r.job_level for r in rows),
        "city": top((r.search_city for r in rows), 10),
        "day_of_month": top(str(r.first_seen.day) for r in rows),
        "role": top((r.search_position for r in rows), 20),
        "company": top((r.company for r in rows), 10),
    }
    none = reports.overview_page(spark, jobs, reports.DashboardFilter(company="no such company")).collect()
    assert len(none) == 10 and {r.panel for r in none} == {"metrics", "weekday"} and not any(r.value for r in none)
