"""Chat examples against building every example in plain Python. All conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from jobsignal.llm import chat_format

TURNS = "conv_id bigint, turn int, role string, text string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def by_conversation(rows):
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        turns[conv].append(((turn is not None, turn or 0), role or "", text or ""))
    return {conv: [t[1:] for t in sorted(said)] for conv, said in turns.items()}


def test_examples_without_control_strings(spark):
    draw = random.Random(5)
    rows = [
        (conv, draw.choice([None, *range(6)]), draw.choice(["user", "assistant", "system", None]), draw.choice([None, "", "hi", "two\nlines", "é😀"]))
        for conv in range(60)
        for _ in range(draw.randint(1, 9))
    ]
    want = set()
    for conv, turns in by_conversation(rows).items():
        parts = [f"<|{role}|>{text}<|end|>" for role, text in turns]
        ends = [i for i, (role, _) in enumerate(turns) if role == "assistant" or i == len(turns) - 1]
        for n, i in enumerate(ends):
            role, text = turns[i]
            want.add((conv, n, "".join(parts[: i + 1]), len("".join(parts[:i])) + len(role) + 4, len(text) if role == "assistant" else None))
    got = chat_format.format_examples(spark.createDataFrame(rows, TURNS))
    assert set(map(tuple, got.collect())) == want


def test_digests_read_back_equal_those_of_the_turns(spark):
    draw = random.Random(9)
    pieces = ["<|end|>", "<|user|>", "</s>", "[INST]", "[/INST]", "<\\|", "\\", "<", "|>", "ok ", "é😀", "\n"]
    rows = [
        (conv, turn, draw.choice(["user", "assistant", "a|>b"]), "".join(draw.choices(pieces, k=draw.randint(0, 7))))
        for conv in range(80)
        for turn in range(draw.randint(1, 8))
    ]
    # One conversation far longer than the others.
    rows += [(999, turn, ("user", "assistant")[turn % 2], f"turn {turn}") for turn in range(1200)]
    want = set()
    for conv, turns in by_conversation(rows).items():
        said = "".join(text for role, text in turns if role == "assistant")
        want.add((conv, len(turns), digest("".join(f"{role}\n{text}\n" for role, text in turns)), len(said), digest(said)))
    got = chat_format.summarise(chat_format.format_examples(spark.createDataFrame(rows, TURNS)))
    assert {tuple(r)[:5] for r in got.collect()} == want
    assert chat_format.format_examples(spark.createDataFrame([], TURNS)).count() == 0


def test_further_columns_with_the_names_used_inside(spark):
    rows = spark.createDataFrame([(1, 0, "user", "a"), (1, 1, "assistant", "b")], TURNS)
    extra = rows.selectExpr("*", "'x' as parts", "'y' as at", "'z' as turns", "1 as example")
    assert chat_format.format_examples(extra).collect() == chat_format.format_examples(rows).collect()
