"""Ranking snapshots against scoring the postings up to each month's end."""

from __future__ import annotations

import calendar
import datetime as dt
import random

from pyspark.sql import functions as F

from jobsignal.operators.history import ranking_history
from jobsignal.operators.topics import score_topics
from jobsignal.plans.tables import JobTables

from .conftest import data_dir

CLEAN = "search_position string, search_city string, search_country string, company string, job_type string, job_level string, first_seen timestamp"


def check(clean, min_volume):
    got = {}
    for r in ranking_history(clean, min_volume).collect():
        got.setdefault(r.as_of, {})[r.job_role] = (r["rank"], r.volume, r.course_opportunity_score, r.opportunity_label, r.rank_change)
    days = [r[0] for r in clean.select(F.trunc("first_seen", "month")).distinct().collect() if r[0]]
    before, some = {}, 0
    for day in sorted(days):
        end = day.replace(day=calendar.monthrange(day.year, day.month)[1])
        known = clean.filter(F.col("first_seen") < F.lit(end + dt.timedelta(days=1)))
        ranks = {r.job_role: r for r in score_topics(known, min_volume).collect()}
        want = {
            role: (r["rank"], r.volume, r.course_opportunity_score, r.opportunity_label, before[role] - r["rank"] if role in before else None)
            for role, r in ranks.items()
        }
        assert got.get(end, {}) == want
        before, some = {role: r["rank"] for role, r in ranks.items()}, some + len(ranks)
    assert some and sum(map(len, got.values())) == some


def test_every_snapshot_equals_the_ranking_of_its_time(spark):
    check(JobTables(spark, data_dir("sf0.001")).clean, 5)


def test_months_without_postings_of_a_role_or_without_any(spark):
    draw = random.Random(3)
    rows = []
    for month in (1, 2, 3, 6, 7):
        for role in "abcde":
            if draw.random() < 0.6:
                for _ in range(draw.randint(1, 6)):
                    seen = dt.datetime(2023, month, draw.choice([1, 14, 28]), 23)
                    rows.append((role, draw.choice("xyz"), "US", draw.choice("pq"), draw.choice(["Remote", "Hybrid", "Onsite"]), "Mid senior", seen))
    rows.append(("a", "x", "US", "p", "Remote", "Associate", None))
    clean = spark.createDataFrame(rows, CLEAN)
    check(clean, 3)
    assert ranking_history(clean.limit(0)).count() == 0
