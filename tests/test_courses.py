"""Similar roles and the course portfolio against plain Python."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from jobsignal.operators import courses
from jobsignal.plans.tables import JobTables

from .conftest import data_dir


def gathered(clean, tokens, least):
    asked = defaultdict(set)
    for r in tokens.collect():
        asked[r.job_link].add(r.skill)
    roles = defaultdict(set)
    for r in clean.collect():
        if r.job_link in asked:
            roles[r.search_position].add(r.job_link)
    everywhere = Counter(s for skills in asked.values() for s in skills)
    return asked, {r: links for r, links in roles.items() if len(links) >= least}, everywhere


def surplus(asked, links, everywhere):
    """Share of the role's postings minus share of all, for every skill of the input."""
    own = Counter(s for link in links for s in asked[link])
    return own, {s: Fraction(own[s], len(links)) - Fraction(everywhere[s], len(asked)) for s in everywhere}


def check_similar(clean, tokens, least):
    asked, roles, everywhere = gathered(clean, tokens, least)
    profiles = {r: [float(x) for x in surplus(asked, links, everywhere)[1].values()] for r, links in roles.items()}
    sizes = {r: math.sqrt(sum(x * x for x in p)) for r, p in profiles.items()}
    got = defaultdict(list)
    for r in sorted(courses.similar_roles(clean, tokens, least).collect(), key=lambda r: r["rank"]):
        got[r.job_role].append((r["rank"], r.similar_role, r.similarity))
    assert set(got) == (set(roles) if len(roles) > 1 else set())
    for role, found in got.items():
        likeness = {}
        for other in roles:
            if other != role:
                size = sizes[role] * sizes[other]
                likeness[other] = sum(map(float.__mul__, profiles[role], profiles[other])) / size if size else 0.0
        want = sorted(likeness.items(), key=lambda x: (-round(x[1], 12), x[0]))[:5]
        assert [f[:2] for f in found] == [(i, o) for i, (o, _) in enumerate(want, 1)]
        assert all(math.isclose(f[2], w, abs_tol=1e-9) for f, (_, w) in zip(found, want))
    return len(got)


def check_portfolio(clean, tokens, least):
    asked, roles, everywhere = gathered(clean, tokens, least)
    serves, taught = {}, {}
    for role, links in roles.items():
        own, stands_out = surplus(asked, links, everywhere)
        taught[role] = set(sorted(own, key=lambda s: (-stands_out[s], s))[:10])
        serves[role] = {link for link, skills in asked.items() if len(skills & taught[role]) >= 3}
    want, done = [], set()
    while len(want) < 10 and serves:
        best = min(serves, key=lambda r: (-len(serves[r] - done), r))
        new = serves[best] - done
        if not new:
            break
        done |= new
        want.append((len(want) + 1, best, ",".join(sorted(taught[best])), len(new), len(done), len(done) / len(asked)))
    assert sorted(map(tuple, courses.course_portfolio(clean, tokens, least).collect())) == want
    return len(want)


@pytest.fixture(scope="module")
def small(spark):
    draw = random.Random(4)
    postings, tokens = [], []
    for link in range(300):
        kind = draw.randrange(6)
        postings += [(f"l{link}", f"role {kind}")] * draw.randint(1, 2)
        # Some postings are found under a second role; roles 7 and 8 have the same postings.
        postings += [(f"l{link}", "role 7"), (f"l{link}", "role 8")] if link % 9 == 0 else []
        tokens += [(f"l{link}", 1, f"skill {draw.randrange(4 * kind, 4 * kind + 14)}") for _ in range(draw.randint(0, 8))]
    return spark.createDataFrame(postings, "job_link string, search_position string"), spark.createDataFrame(tokens, "job_link string, position bigint, skill string")


@pytest.mark.parametrize("check", [check_similar, check_portfolio])
def test_small_and_given_tables(spark, small, check):
    assert check(*small, 20) > 3
    t = JobTables(spark, data_dir("sf0.001"))
    assert check(t.clean, t.tokens, 5) > 3


def test_courses_that_serve_a_posting(spark):
    asked = spark.createDataFrame([(list("abcx"),), (list("cdefg"),), (list("ab"),), ([],), (list("abcdef"),)], "skills array<string>")
    taught = [("r", s) for s in "abc"] + [("s", s) for s in "cdef"] + [("t", s) for s in "xyz"]
    got = [r.courses for r in courses.serving_courses(asked, ["r", "s", "t"], taught).collect()]
    assert sorted(got) == [[0], [0, 1], [1]]


def test_roles_in_several_blocks(small, monkeypatch):
    monkeypatch.setattr(courses, "ROLES_PER_BLOCK", 2)
    monkeypatch.setattr(courses, "SKILLS_AT_ONCE", 3)
    assert check_similar(*small, 10) > 3


def test_one_role_with_every_posting_and_no_rows(spark, small):
    clean, tokens = small
    # A role that holds every posting has a profile of zeros.
    everything = clean.union(clean.selectExpr("job_link", "'any' as search_position"))
    assert check_similar(everything, tokens, 20) > 3
    for f in (courses.similar_roles, courses.course_portfolio):
        assert f(clean.limit(0), tokens.limit(0)).count() == 0
