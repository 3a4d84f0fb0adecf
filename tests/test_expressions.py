"""Property tests of the hand-built column expressions against plain Python definitions."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import numpy as np

from jobsignal.functions.numeric import round_half_even, round_half_even_scaled, round_half_up_scaled
from jobsignal.functions.text import WHITE_SPACE, normalise, utrim

_WS_RUN = re.compile("[" + re.escape(WHITE_SPACE) + "]+")


def py_normalise(s: str) -> str:
    return _WS_RUN.sub(" ", s).strip(" ").lower()


def py_utrim(s: str) -> str:
    return s.strip(WHITE_SPACE)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=200), st.sampled_from([1, 3, 4]))
def test_round_half_even_matches_python(spark, values, places):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_half_even(F.col("x"), places)).collect()]
    assert got == [round(v, places) for v in values]


_TEXT = st.text(alphabet=st.sampled_from(list("ab Zé,\t\n") + [" ", " ", "　", "​", "İ"]), max_size=12)


@settings(max_examples=30, deadline=None)
@given(st.lists(_TEXT, min_size=1, max_size=100))
def test_normalise_and_trim_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select(normalise(F.col("s")).alias("n"), utrim(F.col("s")).alias("t")).collect()
    for v, r in zip(values, rows):
        assert r.t == py_utrim(v)
        if "İ" not in v:  # dotted capital I lower-cases differently across runtimes
            assert r.n == py_normalise(v)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=200), st.sampled_from([1, 4]))
def test_scaled_rounding_matches_numpy(spark, values, places):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_half_even_scaled(F.col("x"), places)).collect()]
    assert got == [float(np.round(v, places)) for v in values]


def test_the_two_roundings_differ_on_a_binary_tie(spark):
    df = spark.createDataFrame([(14 / 320,)], "x double")
    r = df.select(round_half_even(F.col("x"), 4).alias("exact"), round_half_even_scaled(F.col("x"), 4).alias("scaled")).first()
    assert (r.exact, r.scaled) == (round(14 / 320, 4), float(np.round(14 / 320, 4))) == (0.0437, 0.0438)


def test_half_up_scaled_on_ties(spark):
    vals = [0.25, 12.65, -2.25, 45.35, 1.05]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r[0] for r in df.select(round_half_up_scaled(F.col("x"), 1)).collect()]
    want = [float(np.sign(v) * np.floor(abs(v) * 10 + 0.5) / 10) for v in vals]
    assert got == want
