"""Theme classifier: rule rows exact, valid predictions, reproducible, held-out accuracy."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from jobsignal.functions.themes import OTHER_THEME
from jobsignal.operators import theme_model
from jobsignal.plans.tables import JobTables

from .conftest import data_dir, norm_rows


@pytest.fixture(scope="module")
def tables(spark):
    return JobTables(spark, data_dir("sf0.01"))


def test_char_ngrams(spark):
    df = spark.createDataFrame([("sql db",)], "s string")
    grams = df.select(theme_model.char_ngrams(F.col("s"))).first()[0]
    assert grams == [" sq", "sql", "ql ", " sql", "sql ", " sql ", " db", "db ", " db "]


def test_map_rows(tables):
    rows = tables.theme_map.collect()
    themes = set(tables.seeds.themes)
    assert len(rows) == tables.tokens.select("skill").distinct().count() or len(rows) == 5000
    for r in rows:
        assert r.ml_theme in themes
        assert 0 < r.ml_confidence <= 1
        if r.rule_theme != OTHER_THEME:
            assert r.ml_theme == r.rule_theme and r.ml_confidence == 1.0
    rule = sorted(tuple(r) for r in theme_model.skill_theme_rule_rows(tables.skill_ranks, tables.seeds).collect())
    assert rule == sorted(tuple(r) for r in rows if r.rule_theme != OTHER_THEME)


def test_rerun_gives_same_map(spark, tables):
    again = JobTables(spark, data_dir("sf0.01")).theme_map.collect()
    assert norm_rows(again) == norm_rows(tables.theme_map.collect())


def test_categories_cover_roles(tables):
    cats = tables.categories.collect()
    assert len(cats) == tables.clean.select("search_position").distinct().count()
    assert all(r.category in tables.seeds.themes for r in cats)
    assert all(r.category == r.rule_theme for r in cats if r.rule_theme != OTHER_THEME)


def test_held_out_accuracy(tables):
    labelled = tables.training_set
    train, test = labelled.randomSplit([0.8, 0.2], seed=11)
    model = theme_model.train_theme_model(train)
    scored = model.predict(test, "skill")
    acc = scored.select(F.avg((F.col("ml_theme") == F.col("seed_theme")).cast("double"))).first()[0]
    assert acc >= 0.6


def test_check_predicts_every_skill_unseen(tables, monkeypatch):
    trained = []
    real = theme_model.train_theme_model

    def noting(training_set):
        trained.append({r.skill for r in training_set.select("skill").collect()})
        return real(training_set)

    monkeypatch.setattr(theme_model, "train_theme_model", noting)
    rows = theme_model.theme_model_check(tables.training_set, folds=3).collect()
    seeds = {r.skill: r.seed_theme for r in tables.training_set.collect()}
    assert {r.skill: r.seed_theme for r in rows} == seeds and len(rows) == len(seeds)
    # Each skill is left out by exactly one model.
    assert len(trained) == 3 and all(sum(s not in t for t in trained) == 1 for s in seeds)
    assert all(r.predicted_theme in set(seeds.values()) and 0 < r.confidence <= 1 for r in rows)
    themes = list(seeds.values())
    assert sum(r.predicted_theme == r.seed_theme for r in rows) > max(map(themes.count, themes))


def test_too_few_labels_fail(spark, tables):
    with pytest.raises(theme_model.TooFewLabels, match="seed-labelled"):
        theme_model.skill_theme_training_set(tables.skill_ranks, tables.seeds, min_labeled=100_000)
