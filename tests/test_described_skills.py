"""Skills named in texts against a search for each skill."""

from __future__ import annotations

import regex

from jobsignal.functions.text import NA_TEXTS
from jobsignal.operators.described import described_skills
from jobsignal.operators.skills import clean_skill_tokens, link_skill_lists, linked_skill_rows, skill_frequency
from jobsignal.plans.tables import JobTables

from .conftest import data_dir


def plain_described(clean, skills, summaries, tokens, known):
    links = {r.job_link for r in clean.collect()}
    patterns = {s: regex.compile(rf"(?<![\p{{L}}\p{{Nd}}]){regex.escape(s)}(?![\p{{L}}\p{{Nd}}])") for s in known}
    found = {}
    for table, in_summary in ((skills, False), (summaries, True)):
        for link, text in table.collect():
            if link in links and text is not None and text not in NA_TEXTS:
                text = " ".join(text.lower().split())
                for s, p in patterns.items():
                    if s in text and p.search(text):
                        found[link, s] = [False, found.get((link, s), [0, False])[1] or in_summary]
    for r in tokens.collect():
        if r.skill in known:
            found.setdefault((r.job_link, r.skill), [False, False])[0] = True
    return sorted((*k, *v) for k, v in found.items())


def check(clean, skills, summaries, top):
    tokens = clean_skill_tokens(linked_skill_rows(skills, clean))
    frequent = skill_frequency(tokens, top)
    want = plain_described(clean, skills, summaries, tokens, {r.skill for r in frequent.collect()})
    assert sorted(map(tuple, described_skills(clean, skills, summaries, tokens, frequent).collect())) == want
    by_link = link_skill_lists(linked_skill_rows(skills, clean))
    assert sorted(map(tuple, described_skills(clean, skills, summaries, by_link, frequent).collect())) == want
    return want


def test_named_skills(spark):
    clean = spark.createDataFrame([("a",), ("b",), ("b",), ("c",)], "job_link string")
    lists = [("a", "Data Analysis, c++, r"), ("b", "data analysis tools, analysis"), ("c", None), ("x", "data analysis"), ("c", "naïve bayes")]
    texts = [
        ("a", "Our work:\n data  ANALYSIS; R&D, c++."), ("b", "C++11 or rc++ and metadata analysis"), ("b", "nan"),
        ("c", "(analysis)"), ("c", ""), ("c", None), ("x", "analysis"), ("a", "word " * 50_000 + "analysis"), ("c", "naïve bayesé, r2"),
    ]
    want = check(clean, spark.createDataFrame(lists, "job_link string, job_skills string"), spark.createDataFrame(texts, "job_link string, job_summary string"), 100)
    assert ("b", "data analysis", False, False) in want and ("a", "c++", True, True) in want
    none = spark.createDataFrame([], "job_link string, job_skills string")
    assert not check(clean, none, spark.createDataFrame(texts, "job_link string, job_summary string"), 100)


def test_given_tables(spark):
    t = JobTables(spark, data_dir("odd"))
    assert any(not r[2] for r in check(t.clean, t.feeds.skills.select("job_link", "job_skills"), t.feeds.summaries.select("job_link", "job_summary"), 300))
