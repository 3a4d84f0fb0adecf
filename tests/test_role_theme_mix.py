"""Theme mix over all postings of a role, on a few rows made up for the test."""

from __future__ import annotations

from jobsignal.functions.themes import OTHER_THEME, SeedKeywords
from jobsignal.operators import topics


def test_seed_labels_come_first_and_zeros_are_listed(spark):
    seeds = SeedKeywords((("sql", "Data"), ("nurs", "Health")), ("Data", "Health"))
    links = spark.createDataFrame([("a", "Analyst"), ("a", "Nurse"), ("b", "Analyst")], "job_link string, job_role string")
    cells = [("a", "SQL, juggling, nursing care"), ("a", "sql"), ("b", None), ("b", "spreadsheets, juggling")]
    skills = spark.createDataFrame(cells, "job_link string, job_skills string")
    learned = spark.createDataFrame([("sql", "Health"), ("spreadsheets", "Data")], "skill string, ml_theme string")
    got = topics.role_theme_mix_full(topics.role_skill_mentions(skills, links), learned, seeds)
    assert sorted(tuple(r) for r in got.collect()) == [
        ("Analyst", "Data", 3, 0, 1, 0.3333),
        ("Analyst", OTHER_THEME, 3, 0, 2, 0.6667),
        ("Analyst", "Health", 3, 0, 0, 0.0),
        ("Nurse", "Data", 4, 2, 2, 0.5),
        ("Nurse", OTHER_THEME, 4, 0, 1, 0.25),
        ("Nurse", "Health", 4, 1, 1, 0.25),
    ]
