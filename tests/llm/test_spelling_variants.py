"""Spelling variants against comparing all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

from jobsignal.llm import spelling_variants
from jobsignal.llm.spelling_variants import document_words, variants

from .rows import documents


def one_apart(a, b):
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain_variants(counts):
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [x for x in words if one_apart(w, x)] for w in words}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda x: (-words[x], x), default=None)
        form[w] = best if best and words[best] >= 5 * words[w] else None
    rows = set()
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, words[w], len(near[w]), form[w], words.get(form[w]), root))
    return rows


def made_counts():
    """Words of few letters, so that many are close, with counts up to many times each other's."""
    draw = random.Random(8)
    words = {"".join(draw.choice("aéz") for _ in range(draw.randint(5, 9))) for _ in range(500)}
    return {w: draw.choice([4, 5, 6, 30, 31, 160, 900, 5000]) for w in words} | {"q" * 3000: 5, "q" * 3001: 25}


def variant_rows(frame):
    return {(r.word, r.n, r.n_near, r.form, r.form_n, r.root) for r in frame.collect()}


def test_variants_equal_comparing_all_pairs(spark, monkeypatch):
    counts = made_counts()
    want = plain_variants(counts)
    assert any(form and form != root for _, _, _, form, _, root in want)
    halves = [(w, n // 2, "x") for w, n in counts.items()] + [(w, n - n // 2, "y") for w, n in counts.items()] + [(None, 9, "z")]
    words = spark.createDataFrame(halves, "word string, n bigint, form string")
    assert variant_rows(variants(words)) == want
    assert variants(words.limit(0)).count() == 0
    # Blocks in several chunks, compared in several cells.
    monkeypatch.setattr(spelling_variants, "CHUNK", 7)
    monkeypatch.setattr(spelling_variants, "CELL_WORDS", 50)
    assert variant_rows(variants(words)) == want


def test_words_are_runs_of_latin_letters(spark):
    texts = [None, "", "It's ÀÉ÷ß x2yāb Straße-straße STRASSE", "naïve naïve"]
    got = document_words(documents(spark, texts)).collect()
    want = {(2, w): 1 for w in ("it", "s", "ÀÉ÷ß", "x", "y", "b", "strasse")} | {(2, "straße"): 2, (3, "naïve"): 2}
    assert Counter({(r.doc_id, r.word): r.n for r in got}) == want
    assert document_words(documents(spark, texts).limit(0)).count() == 0
