"""Nearest vectors against all distances."""

from __future__ import annotations

import math

import numpy as np

from jobsignal.llm import vector_search

ODD = [None, [], [0.0] * 16, [math.nan] * 16, [math.inf] + [1.0] * 15, [None] + [1.0] * 15, [1.0] * 3, [1.0, 1.0, 2.0]]


def found(frame):
    out = {}
    for r in frame.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    return out


def test_nearest_are_found_in_order(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "LEAST_ROWS", 300)
    draw = np.random.default_rng(2)
    vectors = np.repeat(draw.standard_normal((40, 16)), 20, axis=0) + draw.standard_normal((800, 16)) * 0.3
    vectors[100:150] = vectors[100]
    table = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors.tolist() + ODD)], "vec_id bigint, embedding array<double>, score string")
    got = found(vector_search.nearest(table, table.filter("vec_id % 10 = 0 or vec_id >= 800")))
    hits = 0
    for q in range(0, 800, 10):
        apart = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        apart[q] = np.inf
        want = np.lexsort((np.arange(800), apart))[:10]
        assert [r for r, _, _ in got[q]] == list(range(1, 11))
        assert [(s, v) for _, v, s in got[q]] == sorted((apart[v], v) for _, v, _ in got[q])
        hits += len(set(want.tolist()) & {v for _, v, _ in got[q]})
    assert hits >= 0.95 * 800
    # Copies of a vector: those with the smallest keys, without the query itself.
    assert [v for _, v, _ in got[120]] == list(range(100, 110)) and got[100][0] == (1, 101, 0.0)
    # The two sound vectors of another length find each other only.
    assert {q: r for q, r in got.items() if q >= 800} == {806: [(1, 807, 1.0)], 807: [(1, 806, 1.0)]}


def test_very_small_and_very_large_vectors(spark):
    rows = [(0, [1e-170, 0.0]), (1, [3e-170, 0.0]), (2, [2e-170, 0.0]), (3, [1e200, 0.0]), (4, [3e200, 0.0])]
    table = spark.createDataFrame(rows, "vec_id int, embedding array<double>")
    got = found(vector_search.nearest(table, table))
    assert [v for _, v, _ in got[0]] == [2, 1, 3, 4] and [v for _, v, _ in got[3]][-1] == 4
    assert got[4][0][1:] == (3, 2e200)


def test_no_vectors(spark):
    table = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    assert vector_search.nearest(table, table).count() == 0
