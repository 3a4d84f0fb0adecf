"""Skill demand by state and by role against brute-force counting."""

from __future__ import annotations

from collections import Counter, defaultdict

from jobsignal.operators import demand, locations
from jobsignal.plans.tables import JobTables

from .conftest import data_dir


def _top(counter_by_group, n=10):
    out = {}
    for g, c in counter_by_group.items():
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:n]
        out[g] = [(s, m, i + 1) for i, (s, m) in enumerate(ranked)]
    return out


def test_state_and_role_demand(spark):
    t = JobTables(spark, data_dir("odd"), min_volume=40)
    tokens = t.tokens.collect()
    parsed = locations.parse_job_locations(t.clean, t.areas).collect()
    link_states = defaultdict(set)
    for r in parsed:
        if r.state:
            link_states[r.job_link].add(r.state)
    by_state = defaultdict(Counter)
    for r in tokens:
        for s in link_states.get(r.job_link, ()):
            by_state[s][r.skill] += 1
    got = defaultdict(list)
    for r in demand.skill_demand_by_state(t.tokens, locations.parse_job_locations(t.clean, t.areas)).collect():
        got[r.state].append((r.skill, r.mentions, r.rank))
    assert {k: sorted(v, key=lambda x: x[2]) for k, v in got.items()} == _top(by_state)

    roles = {r.job_role for r in t.ranked.collect()}
    link_roles = defaultdict(set)
    for r in t.clean.collect():
        if r.search_position in roles:
            link_roles[r.job_link].add(r.search_position)
    by_role = defaultdict(Counter)
    for r in tokens:
        for role in link_roles.get(r.job_link, ()):
            by_role[role][r.skill] += 1
    got = defaultdict(list)
    for r in demand.role_top_skills(t.tokens, t.clean, t.ranked).collect():
        got[r.job_role].append((r.skill, r.mentions, r.rank))
    assert {k: sorted(v, key=lambda x: x[2]) for k, v in got.items()} == _top(by_role)


def test_company_concentration_brute_force(spark):
    t = JobTables(spark, data_dir("odd"))
    per = defaultdict(Counter)
    for r in t.clean.select("search_position", "company").collect():
        per[r.search_position][r.company] += 1
    got = {r.job_role: r for r in demand.company_concentration(t.clean).collect()}
    assert set(got) == set(per)
    for role, c in per.items():
        vol = sum(c.values())
        counts = sorted(c.values(), reverse=True)
        r = got[role]
        assert (r.volume, r.companies) == (vol, len(c))
        assert r.top1_share == round(counts[0] / vol, 4)
        assert r.top_share == round(sum(counts[:3]) / vol, 4)
        assert abs(r.hhi - round(sum(x * x for x in counts) / vol**2, 4)) < 1e-12


def test_role_skill_gap_brute_force(spark):
    import datetime as dt

    t = JobTables(spark, data_dir("odd"), min_volume=40)
    roles = {r.job_role for r in t.ranked.collect()}
    clean = t.clean.collect()
    anchor = max(r.first_seen for r in clean if r.first_seen is not None)
    span = dt.timedelta(days=30)
    link_windows = set()
    for r in clean:
        if r.search_position in roles and r.first_seen is not None:
            if r.first_seen >= anchor - span:
                link_windows.add((r.job_link, r.search_position, 1))
            elif r.first_seen >= anchor - 2 * span:
                link_windows.add((r.job_link, r.search_position, 0))
    by_link = defaultdict(list)
    for link, role, w in link_windows:
        by_link[link].append((role, w))
    m = defaultdict(lambda: [0, 0])
    for r in t.tokens.collect():
        for role, w in by_link.get(r.job_link, ()):
            m[(role, r.skill)][w] += 1
    tot = defaultdict(lambda: [0, 0])
    for (role, _), (m0, m1) in m.items():
        tot[role][0] += m0
        tot[role][1] += m1
    want = defaultdict(list)
    for (role, skill), (m0, m1) in m.items():
        s1 = round(m1 / tot[role][1], 4) if tot[role][1] else 0.0
        s0 = round(m0 / tot[role][0], 4) if tot[role][0] else 0.0
        want[role].append((-round(s1 - s0, 4), skill, s1, s0))
    got = defaultdict(list)
    for r in demand.role_skill_gap(t.tokens, t.clean, t.ranked).collect():
        got[r.job_role].append((r.rank, r.skill, r.share_recent, r.share_before, r.share_change))
    assert set(got) == set(want)
    for role, rows in want.items():
        top = sorted(rows)[:10]
        expect = [(i + 1, skill, s1, s0, -neg) for i, (neg, skill, s1, s0) in enumerate(top)]
        assert sorted(got[role]) == expect


def test_skill_trend_forecast_brute_force(spark):
    import datetime as dt

    t = JobTables(spark, data_dir("odd"))
    week = lambda ts: (ts - dt.timedelta(days=ts.weekday())).date()
    link_weeks = {(r.job_link, week(r.first_seen)) for r in t.clean.collect() if r.first_seen is not None}
    weeks_of = defaultdict(set)
    for link, w in link_weeks:
        weeks_of[link].add(w)
    series = defaultdict(Counter)
    for r in t.tokens.collect():
        for w in weeks_of.get(r.job_link, ()):
            series[r.skill][w] += 1
    got = {r.skill: r for r in demand.skill_trend_forecast(t.tokens, t.clean).collect()}
    assert set(got) == set(series)
    for skill, c in series.items():
        ys = [c[w] for w in sorted(c)]
        r = got[skill]
        if sum(ys) < 12 or len(ys) < 4:
            assert r.trend_label == "Insufficient data" and r.trend_slope is None
            continue
        xs = list(range(len(ys)))
        xm, ym = sum(xs) / len(xs), sum(ys) / len(ys)
        b = sum((x - xm) * (y - ym) for x, y in zip(xs, ys)) / sum((x - xm) ** 2 for x in xs)
        assert abs(r.trend_slope - round(b, 3)) <= 1e-3 + 1e-9
        assert r.trend_label in {"Growing", "Declining", "Stable"}


def test_mentions_are_not_grouped_or_sorted_by_link(spark, capsys):
    t = JobTables(spark, data_dir("sf0.001"))
    demand.skill_weekly_mentions(t.tokens, t.clean).explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan
    assert "keys=[job_link" not in "".join(line for line in plan.splitlines() if "skill#" in line and "Aggregate" in line)
