"""Dashboard filters and reports over the merged postings."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from jobsignal.operators import reports
from jobsignal.plans import jobs
from jobsignal.plans.tables import JobTables

from .conftest import data_dir


@pytest.fixture(scope="module")
def merged(spark):
    return jobs.merged_postings(spark, data_dir("odd")).cache()


FILTERS = [
    reports.DashboardFilter(),
    reports.DashboardFilter(company="Unknown"),
    reports.DashboardFilter(country="Canada"),
    reports.DashboardFilter(company="Unknown", country="United States"),
    reports.DashboardFilter(date_range=(dt.date(2024, 2, 1), dt.date(2024, 3, 1))),
    reports.DashboardFilter(company="All", country="United States", date_range=(dt.date(2024, 1, 1), dt.date(2024, 6, 30))),
]


@pytest.mark.parametrize("f", FILTERS)
def test_filters_against_python(merged, f):
    rows = merged.select("company", "search_country", "first_seen").collect()

    def keep(r):
        if f.company not in (None, "All") and r.company != f.company:
            return False
        if f.country not in (None, "All") and r.search_country != f.country:
            return False
        if f.date_range:
            lo, hi = (dt.datetime.combine(d, dt.time()) for d in f.date_range)
            return r.first_seen is not None and lo <= r.first_seen <= hi
        return True

    want = sum(1 for r in rows if keep(r))
    assert reports.filtered_posting_count(merged, f).first().postings == want
    metrics = reports.overview_metrics(merged, f).first()
    assert metrics.total == want
    days = reports.postings_by_weekday(merged.sparkSession, merged, f).collect()
    assert [d.day_of_week for d in days] == reports.WEEKDAYS
    assert sum(d.postings for d in days) == sum(1 for r in rows if keep(r) and r.first_seen is not None)


def test_upper_date_bound_is_midnight(spark):
    df = spark.createDataFrame(
        [("a", "c", "US", dt.datetime(2024, 3, 1, 0, 0)), ("b", "c", "US", dt.datetime(2024, 3, 1, 10, 0)), ("c", "c", "US", None)],
        "job_link string, company string, search_country string, first_seen timestamp",
    )
    f = reports.DashboardFilter(date_range=(dt.date(2024, 3, 1), dt.date(2024, 3, 1)))
    assert reports.filtered_posting_count(df, f).first().postings == 1


def test_like_pattern_keeps_wildcards(spark):
    df = spark.createDataFrame([("Data_Analyst",), ("DataXAnalyst",), ("a\\b",), ("50% Nurse",)], "job_role string")
    ranked = df.withColumn("rank", F.monotonically_increasing_id())
    for col in ["course_opportunity_score", "volume", "salary_proxy", "breadth_score", "trend_30d"]:
        ranked = ranked.withColumn(col, F.lit(0.0))
    ranked = ranked.withColumn("opportunity_label", F.lit("Saturated"))
    roles = lambda s: sorted(r.job_role for r in reports.job_explorer(ranked, search=s).collect())
    assert roles("a_a") == ["DataXAnalyst", "Data_Analyst"]
    assert roles("a\\b") == ["a\\b"]
    assert roles("50%") == ["50% Nurse"]


def test_ranking_reports(spark):
    t = JobTables(spark, data_dir("odd"), min_volume=20)
    ranked = t.ranked.cache()
    rows = ranked.collect()
    tot = reports.ranking_totals(ranked).first()
    assert tot.total_topics == len(rows) and tot.total_jobs == sum(r.volume for r in rows)
    assert tot.high_opp + tot.emerging + tot.saturated == len(rows)
    top = reports.top_topics_by_score(ranked, 5).collect()
    assert [r.job_role for r in top] == [r.job_role for r in sorted(rows, key=lambda r: r.rank)[:5]]
    roll = {r.opportunity_label: r for r in reports.label_rollup(ranked).collect()}
    assert sum(r.n_topics for r in roll.values()) == len(rows)
    lead = reports.trend_leaders(ranked, 3).collect()
    assert [r.job_role for r in lead] == [r.job_role for r in sorted(rows, key=lambda r: (-r.trend_30d, r.job_role))[:3]]
    canada = reports.filtered_topic_rankings(ranked, t.merged, country="Canada").collect()
    posted = {r.search_position for r in t.merged.filter("search_country = 'Canada'").collect()}
    assert {r.job_role for r in canada} == {r.job_role for r in rows if r.job_role in posted}


def test_date_range_defaults_without_dates(spark):
    df = spark.createDataFrame([("a", None)], "job_link string, first_seen timestamp")
    r = reports.filter_date_range(df).first()
    assert r.min_date == dt.date(2024, 1, 1) and r.max_date == dt.date.today()
