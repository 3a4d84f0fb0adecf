"""Usual spellings against comparing every two spellings."""

from __future__ import annotations

import random
from collections import Counter

from jobsignal.operators.spellings import skill_spellings


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) < 7 or len(b) - len(a) > 1 or a == b:
        return False
    if len(a) == len(b):
        differ = [(x, y) for x, y in zip(a, b) if x != y]
        return len(differ) == 1 and not any(c.isdecimal() for c in differ[0])
    return any(b[:i] + b[i + 1 :] == a and not b[i].isdecimal() for i in range(len(b)))


def plain_spellings(skills):
    counts = Counter(skills)
    points = {}
    for s in counts:
        more = [t for t in counts if counts[t] > counts[s] and near(s, t)]
        if more:
            points[s] = min(more, key=lambda t: (-counts[t], t))

    def end(s):
        return end(points[s]) if s in points else s

    merged = Counter()
    for s, c in counts.items():
        merged[end(s)] += c
    return sorted((s, c, end(s), merged[end(s)]) for s, c in counts.items())


def test_spellings_equal_comparing_all(spark):
    draw = random.Random(12)
    skills = []
    for usual in ("project management", "data analysis", "welding", "welder 1", "level 12 care", "café service", "😀 design work"):
        # Misspelled on purpose, up to three errors from the usual form.
        for _ in range(60):
            s = usual
            for _ in range(draw.choice([0, 0, 1, 1, 2, 3])):
                i = draw.randrange(len(s))
                s = s[:i] + draw.choice(["", "a", "1", s[i] + "b", " "]) + s[i + 1 :]
            skills += [s] * draw.choice([1, 1, 2, 3, 9])
    # A chain in which each spelling points to the next, repeated letters, and a very long phrase twice.
    for i in range(12):
        skills += ["x" * i + "y" * (12 - i)] * (i + 1)
    skills += ["aaaaaaa", "aaaaaaaa", "aaaaaaaa", "long " * 400, "long " * 400, "long " * 399 + "lung "]
    frame = spark.createDataFrame([(s,) for s in skills], "skill string")
    want = plain_spellings(skills)
    assert sorted(map(tuple, skill_spellings(frame).collect())) == want
    assert any(s != end for s, _, end, _ in want)
    assert skill_spellings(frame.limit(0)).count() == 0
