"""The full noise rule on phrases with known verdicts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from jobsignal.functions import noise
from jobsignal.operators import skills
from jobsignal.sources.feeds import read_table

from .conftest import data_dir

# Made-up phrases; None marks a skill.
VERDICTS = {
    "employer pension": "benefits", "dental plan": "benefits", "bonus scheme": "benefits",
    "bachelor of science": "credentials", "phd": "credentials", "ged": "credentials",
    "visa sponsorship": "terms", "rotating shifts": "terms", "w2": "terms",
    "veteran status": "people", "3 years in sales": "time", "12+ months": "time",
    "and other": "fragment", "strong skills": "fragment", "...": "fragment", "": "fragment",
    "paid leave": "core", "go": "core", "laptop": "core",
    "python": None, "shift planning": None, "agent training": None, "naïve bayes": None, "test coverage": None, "24 bit audio": None,
}


def test_verdicts(spark):
    df = spark.createDataFrame([(p,) for p in VERDICTS], "skill string")
    got = {r.skill: r.rule for r in df.select("skill", noise.noise_rule(F.col("skill")).alias("rule")).collect()}
    assert got == VERDICTS


def test_null_phrase_is_noise(spark):
    assert spark.range(1).select(noise.full_noise(F.lit(None).cast("string")).alias("n")).first().n


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_core_noise_is_noise_in_the_full_rule(spark, folder):
    phrases = skills.noise_skill_flags(read_table(spark, data_dir(folder), "job_skills"))
    assert phrases.filter("is_noise").count() and phrases.filter("not is_noise").count()
    assert phrases.filter(noise.core_noise(F.col("skill")) & ~F.col("is_noise")).isEmpty()
