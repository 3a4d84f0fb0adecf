"""Runs of words against testing every period at every place."""

from __future__ import annotations

import random
import re

from jobsignal.llm import word_runs

from .rows import TEXTS, documents


def plain_runs(words):
    """Every (start, length, period) of six words and four periods or more, by trying all periods."""
    found = []
    for p in range(1, len(words) // 4 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            run = words[i : j + p]
            if len(run) >= max(6, 4 * p) and not any(run[q:] == run[:-q] for q in range(1, p)):
                found.append((i, len(run), p))
            i = max(j, i + 1)
    return sorted(found)


def plain_collapse(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_texts():
    """Phrases of few words, many of them repeated, some cut short at the end."""
    draw = random.Random(5)
    texts = []
    for _ in range(300):
        words = []
        while len(words) < draw.randint(0, 70):
            phrase = [draw.choice("abcd"[: draw.randint(1, 4)]) for _ in range(draw.randint(1, 7))]
            words += phrase * draw.choice([1, 1, 2, 4, 6])
            words = words[: len(words) - draw.randint(0, 2)]
        texts.append(draw.choice([" ", "\n", "\t "]).join(words))
    return texts


def test_runs_equal_trying_all_periods(spark):
    texts = TEXTS + made_texts() + ["É é " * 9, "x " * 5, "x " * 6, "la la land " * 3000 + "end"]
    got = {r.doc_id: r for r in word_runs.find_runs(documents(spark, texts)).collect()}
    assert len(got) == len(texts)
    some = 0
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        want = plain_runs(words) if len(words) < 1000 else [(0, 9000, 3)] if i == len(texts) - 1 else []
        some += len(want)
        assert got[i].n_words == len(words) and [tuple(r) for r in got[i].runs] == want
        assert got[i].collapsed == plain_collapse(words, want)
        best = min(want, key=lambda r: (-r[1] / r[2], r), default=None)
        assert (got[i].strongest and tuple(got[i].strongest)) == best
    assert some > 100


def test_no_documents_no_runs(spark):
    assert word_runs.find_runs(documents(spark).limit(0)).count() == 0
