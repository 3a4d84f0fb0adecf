"""Sketch-based queries stay within their stated error against exact answers."""

from __future__ import annotations

from jobsignal.operators import approx
from jobsignal.plans import jobs

from .conftest import data_dir


def test_role_breadth(spark):
    base = data_dir("sf0.01")
    exact = {r.job_role: r for r in jobs.topic_aggregate(spark, base).collect()}
    est = jobs.approx_role_breadth(spark, base).collect()
    assert len(est) == len(exact)
    for r in est:
        e = exact[r.job_role]
        assert r.volume == e.volume
        for got, want in [(r.company_count_est, e.company_count), (r.city_count_est, e.city_count)]:
            assert got == want if want <= 100 else abs(got - want) <= 0.05 * want


def test_top_skills(spark):
    base = data_dir("sf0.01")
    exact = {r.skill: r.skill_count for r in jobs.skill_frequency_clean(spark, base).collect()}
    total = sum(exact.values())
    got = jobs.approx_top_skills(spark, base).collect()
    assert len(got) == min(100, len(exact))
    for r in got:
        assert abs(r.count_est - exact[r.skill]) <= 0.001 * total
    kth = sorted(exact.values(), reverse=True)[min(100, len(exact)) - 1]
    must = {s for s, c in exact.items() if c > kth + 0.002 * total}
    assert must <= {r.skill for r in got}


def test_quantiles(spark):
    base = data_dir("sf0.01")
    feats = jobs.posting_features(spark, base).select("search_position", "n_skills").collect()
    groups = {}
    for r in feats:
        groups.setdefault(r.search_position, []).append(r.n_skills)
    for r in jobs.approx_skills_per_posting_quantiles(spark, base).collect():
        vals = sorted(groups[r.job_role])
        n = len(vals)
        assert r.rows == n
        slack = max(1, int(0.01 * n))
        for q, v in [(0.5, r.p50), (0.9, r.p90)]:
            target = q * n
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= slack + 1


def test_empty_text_counts_as_a_value(spark):
    rows = [("role", "", "x"), ("role", "a", ""), ("role", "b", "")]
    clean = spark.createDataFrame(rows, "search_position string, company string, search_city string")
    assert approx.approx_role_breadth(clean).collect() == [("role", 3, 3, 2)]
