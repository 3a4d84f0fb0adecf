"""Skill tokens, noise rules, skill strings and seed themes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from jobsignal.functions.noise import core_noise
from jobsignal.functions.text import normalise
from jobsignal.operators import skills
from jobsignal.plans.tables import JobTables

from .conftest import data_dir


def _eval(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_normalise_handles_unicode_space(spark):
    got = _eval(spark, ["  Project  Management \t", "A  B", None], normalise)
    assert got == ["project management", "a b", None]


@pytest.mark.parametrize(
    "phrase,noise",
    [
        ("ai", True), ("sql", False), ("health insurance", True), ("test coverage", False),
        ("dental coverage", True), ("paid time off", True), ("paid search", False),
        ("paid travel", True), ("bachelor's degree", True), ("w2 only", True), ("401k", True),
        ("401(k)", False), ("laptop", True), ("laptop setup", False), ("security clearance", True),
    ],
)
def test_core_noise(spark, phrase, noise):
    assert _eval(spark, [phrase], core_noise) == [noise]


def test_tokens_keep_positions_and_rewrite(spark):
    # Made-up skill cells for the test.
    rows = [("l1", "SQL, problemsolving,,ai , Paid Time Off, Python ,"), ("l1", "NA"), ("l2", None), ("l3", "None")]
    df = spark.createDataFrame(rows, "job_link string, job_skills string")
    got = [(r.job_link, r.position, r.skill) for r in skills.clean_skill_tokens(df).orderBy("job_link", "position").collect()]
    assert got == [("l1", 1, "sql"), ("l1", 2, "problem solving"), ("l1", 6, "python")]


def test_skill_strings_cell_and_token_modes(spark):
    rows = [("l1", "Zeta Skill"), ("l1", "alpha, beta"), ("l1", "alpha, health insurance"), ("l1", "Zeta Skill"), ("l2", "ab")]
    df = spark.createDataFrame(rows, "job_link string, job_skills string")
    cell = {r.job_link: r.skills_norm for r in skills.posting_skill_lists(df).collect()}
    assert cell == {"l1": "alpha, beta,zeta skill,zeta skill"}
    tok = {r.job_link: (r.skills_norm, r.n_tokens) for r in skills.posting_skill_lists_token(df).collect()}
    # Cells in byte order of their text: "alpha, beta" < "alpha, health insurance" < "zeta skill".
    assert tok == {"l1": ("alpha,beta,alpha,zeta skill,zeta skill", 5)}


def test_noise_flags_cover_every_phrase(spark):
    rows = [("l1", "SQL, 401k, visa sponsorship"), ("l2", "sql")]
    df = spark.createDataFrame(rows, "job_link string, job_skills string")
    got = {r.skill: (r.occurrences, r.is_noise, r.core_noise) for r in skills.noise_skill_flags(df).collect()}
    assert got == {"sql": (2, False, False), "401k": (1, True, True), "visa sponsorship": (1, True, False)}


def test_full_rule_tokens_drop_more_noise(spark):
    # Made-up skill cells for the test.
    rows = [("l1", "SQL, visa sponsorship, 5 years of experience, Python"), ("l2", "sql, dental")]
    df = spark.createDataFrame(rows, "job_link string, job_skills string")
    got = sorted((r.job_link, r.position, r.skill) for r in skills.clean_skill_tokens_full_rule(df).collect())
    assert got == [("l1", 1, "sql"), ("l1", 4, "python"), ("l2", 1, "sql")]


def test_link_skills_are_the_distinct_tokens(spark):
    t = JobTables(spark, data_dir("odd"))
    got = [tuple(r) for r in skills.link_skills(t.linked_skills).collect()]
    assert len(got) == len(set(got))
    assert set(got) == {(r.job_link, r.skill) for r in t.tokens.collect()}
