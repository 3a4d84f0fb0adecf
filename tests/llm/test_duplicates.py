"""Near-duplicate documents and vectors against comparing all pairs."""

from __future__ import annotations

import math
import random
import re

import numpy as np

from jobsignal.llm import embedding_dedup, near_dedup
from jobsignal.llm.components import connected_components

from .rows import documents


def roots(n, linked):
    root = list(range(n))
    for _ in range(n):
        for a in range(n):
            for b in range(n):
                if linked(a, b):
                    root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(10)] + [(50, k) for k in range(40, 49)] + [(7, 7)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint"), "a", "b").collect()}
    assert got == {**{i: 0 for i in range(11)}, **{i: 40 for i in (*range(40, 49), 50)}}


def test_groups_equal_all_pairs(spark):
    draw = random.Random(3)
    base = [draw.choice("abcdefghij") + str(draw.randint(0, 99)) for _ in range(90)]
    texts = [None, "", "  ", "One", "one", "two"]
    for changes in (0, 0, 1, 2, 3, 5, 9, 20):
        words = list(base)
        for i in draw.sample(range(90), changes):
            words[i] = "new" + str(draw.randint(0, 999))
        texts.append(" ".join(words))
    for size in (2, 5):
        sets = []
        for t in texts:
            w = re.findall(r"\S+", (t or "").lower())
            sets.append({tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
        want = roots(len(texts), lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]))
        got = {r.doc_id: r for r in near_dedup.groups(documents(spark, texts), size=size).collect()}
        assert [(got[i].n_shingles, got[i].component_id) for i in range(len(texts))] == [(len(s), r) for s, r in zip(sets, want)]
        kept = near_dedup.keep_one_each(documents(spark, texts), size=size)
        assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want))
    assert near_dedup.groups(documents(spark, texts).limit(0)).count() == 0


def test_vector_links_equal_all_pairs(spark):
    draw = np.random.default_rng(4)
    centres = draw.standard_normal((6, 16))
    vectors = [(c + draw.standard_normal(16) * 0.1).tolist() for c in centres for _ in range(8)]
    vectors += [vectors[0], vectors[0], [2 * x for x in vectors[0]]]
    odd = [None, [], [0.0] * 16, [math.nan] * 16, [math.inf] * 16, [None] + [1.0] * 15, [1.0] * 3]
    frame = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id bigint, embedding array<double>")
    got = {r.vec_id: r for r in embedding_dedup.groups(frame).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    want = roots(len(vectors), lambda a, b: near[a, b])
    assert [got[i].component_id for i in range(len(vectors))] == want
    assert [got[i].n_links for i in range(len(vectors))] == (near.sum(axis=1) - 1).tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(len(vectors), len(got)))


def test_tiny_vectors_link_and_an_empty_table_has_no_groups(spark):
    rows = [(0, [1e-170, 0.0]), (1, [1e-170, 0.0]), (2, [1.0, 0.0]), (3, [0.0, 5e-324])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_dedup.groups(table).collect()}
    assert got == {0: (2, 0), 1: (2, 0), 2: (2, 0), 3: (0, 3)}
    assert embedding_dedup.groups(table.limit(0)).count() == 0


def test_sketches_never_show_more_differences_than_there_are():
    draw = np.random.default_rng(1)
    for common, only in ((0, 5), (150, 12), (3000, 400)):
        values = draw.integers(0, 1 << 52, common + 2 * only, np.uint64)
        one, other = values[: common + only], np.r_[values[:common], values[common + only :]]
        a, b, none = near_dedup.sketches(np.r_[one, other], np.array([len(one), len(other), 0])).reshape(3, -1)
        differ = sum(int(x).bit_count() for x in (a ^ b).view(np.uint64))
        assert 0 < differ <= 2 * only and not none.any()
