"""Every job that has reference SQL returns the same rows as the SQL, on a sample and on the
copy of the tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from jobsignal.plans import jobs
from jobsignal.plans.reference_sql import all_reference_sql, score_topics_sql
from jobsignal.plans.tables import JobTables

from .conftest import assert_same_rows, data_dir, duck

FOLDERS = ["sf0.01", "odd"]
NAMES = sorted(all_reference_sql())
# Fitted trend figures are rounded; where the exact value sits on a rounding tie, the two
# engines' floating-point sums may fall on either side, so one rounding unit is allowed.
TOLERANCE = {"role_trend_forecast": 0.1 + 1e-9, "trend_horizons": 0.1 + 1e-9}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, name, folder):
    base = data_dir(folder)
    got = getattr(jobs, name)(spark, base).collect()
    want = duck(base).execute(all_reference_sql()[name]).fetchall()
    assert_same_rows(got, want, tol=TOLERANCE.get(name, 0.0))


@pytest.mark.parametrize("folder", FOLDERS)
def test_score_topics_with_low_floor(spark, folder):
    base = data_dir(folder)
    got = JobTables(spark, base, min_volume=15).ranked.collect()
    want = duck(base).execute(score_topics_sql(15)).fetchall()
    assert len(got) > 5
    assert_same_rows(got, want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_ranking_reports_with_low_floor(spark, folder):
    from jobsignal.operators import reports, topics
    from jobsignal.plans import reference_sql as R

    base = data_dir(folder)
    t = JobTables(spark, base, min_volume=15, max_links=30)
    con = duck(base)
    cases = [
        (reports.ranking_totals(t.ranked), R.ranking_totals_sql(15), 0.0),
        (reports.top_topics_by_score(t.ranked), R.top_topics_by_score_sql(15), 0.0),
        (reports.volume_vs_salary(t.ranked), R.volume_vs_salary_sql(15), 0.0),
        (reports.trend_leaders(t.ranked), R.trend_leaders_sql(15), 0.0),
        (reports.label_rollup(t.ranked), R.label_rollup_sql(15), 0.0),
        (topics.topic_breakdown(t.clean, t.ranked, "search_country"), R.topic_breakdown_sql("search_country", 15), 0.0),
        (topics.topic_breakdown(t.clean, t.ranked, "job_level"), R.topic_breakdown_sql("job_level", 15), 0.0),
        (t.first_links.select("job_role", "job_link"), R.first_links_per_role_sql(15, 30), 0.0),
        # Shares are rounded on the exact binary value, which SQL cannot state; one unit allowed.
        (topics.topic_theme_mix_rules(t.role_mentions, t.seeds), R.topic_theme_mix_rules_sql(15, 30), 1e-4 + 1e-12),
        (reports.job_explorer(t.ranked, search="nurse"), R.job_explorer_sql(15, search="nurse"), 0.0),
        (reports.job_explorer(t.ranked, label="Saturated"), R.job_explorer_sql(15, label="Saturated"), 0.0),
        (reports.filtered_topic_rankings(t.ranked, t.merged, country="Canada"), R.filtered_topic_rankings_sql(15, country="Canada"), 0.0),
        (reports.filtered_topic_rankings(t.ranked, t.merged, label="Emerging", top_n=5), R.filtered_topic_rankings_sql(15, label="Emerging", top_n=5), 0.0),
    ]
    assert t.ranked.count() > 5
    for df, sql, tol in cases:
        assert_same_rows(df.collect(), con.execute(sql).fetchall(), tol=tol)
