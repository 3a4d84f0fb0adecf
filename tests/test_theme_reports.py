"""Reports on posting categories and skill themes, on small tables with known answers."""

from __future__ import annotations

import pytest

from jobsignal.operators import reports


@pytest.fixture(scope="module")
def categorised(spark):
    rows = [
        ("data", "sql, python"),
        ("data", "sql,  nan, NaN, "),
        ("care", "first aid, sql"),
        ("care", None),
        (None, "sql, python"),
    ]
    return spark.createDataFrame(rows, "category string, skills_norm string")


@pytest.fixture(scope="module")
def theme_map(spark):
    rows = [("sql", 9, "data", 0.9), ("python", 7, "data", 0.6), ("first aid", 7, "care", 1.0), ("filing", 5, "office", 0.59)]
    return spark.createDataFrame(rows, "skill string, skill_count bigint, ml_theme string, ml_confidence double")


def test_categories_are_distinct_and_sorted(categorised):
    assert [r.category for r in reports.posting_categories(categorised).collect()] == ["care", "data"]


def test_top_skills_of_one_category(categorised):
    assert {tuple(r) for r in reports.top_skills_in_category(categorised, "data").collect()} == {("data", "sql", 2), ("data", "python", 1)}
    assert [tuple(r) for r in reports.top_skills_in_category(categorised, "data", n=1).collect()] == [("data", "sql", 2)]
    assert reports.top_skills_in_category(categorised, "none").collect() == []


def test_top_skills_of_every_choice(categorised):
    everything = {("All", "sql", 4), ("All", "python", 2)}
    got = reports.top_skills_in_category(categorised, n=2).collect()
    assert {tuple(r) for r in got} == everything | {("data", "sql", 2), ("data", "python", 1), ("care", "first aid", 1), ("care", "sql", 1)}
    assert {tuple(r) for r in reports.top_skills_in_category(categorised, "All", n=2).collect()} == everything
    assert {(r["skill"], r["count"]) for r in reports.skill_frequency_raw(categorised, 2).collect()} == {x[1:] for x in everything}


def test_confident_themes_include_the_threshold_and_order_ties_by_name(theme_map):
    assert [r.skill for r in reports.confident_skill_themes(theme_map).collect()] == ["sql", "first aid", "python"]
    assert [r.skill for r in reports.confident_skill_themes(theme_map, min_conf=0.7, n=1).collect()] == ["sql"]


def test_theme_counts_sum_confident_skills(theme_map):
    assert [tuple(r) for r in reports.theme_counts(theme_map).collect()] == [("data", 2, 16), ("care", 1, 7)]


def test_theme_mentions_of_ranked_roles(spark, theme_map):
    rows = [("nurse", "First Aid, sql"), ("nurse", "first aid"), ("clerk", "filing, unknown"), ("unranked", "sql"), ("nurse", ""), ("clerk", None)]
    postings = spark.createDataFrame(rows, "search_position string, skills_norm string")
    ranked = spark.createDataFrame([("nurse",), ("clerk",), ("idle",)], "job_role string")
    got = {tuple(r) for r in reports.theme_mix_page(postings, ranked, theme_map).collect()}
    assert got == {("nurse", "care", 2), ("nurse", "data", 1), ("clerk", "office", 1)}
