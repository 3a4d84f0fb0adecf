"""Skill pairs and matrices against brute-force counting."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from jobsignal.plans import jobs

from .conftest import data_dir


def test_skill_cooccurrence_counts_whole_rows(spark):
    base = data_dir("sf0.001")
    merged = jobs.merged_postings(spark, base).select("skills_norm").collect()
    c = Counter()
    for r in merged:
        s = sorted({p.strip() for p in r.skills_norm.split(",") if p.strip() not in ("", "nan")})[:40]
        c.update(combinations(s, 2))
    want = sorted(((-n, a, b) for (a, b), n in c.items()))[:100]
    got = [(-r.cooccur_count, r.skill_a, r.skill_b) for r in jobs.skill_cooccurrence(spark, base).collect()]
    assert sorted(got) == want
