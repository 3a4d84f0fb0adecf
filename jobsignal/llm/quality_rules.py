"""Quality rules: reject junk documents with a cascade ordered by rejections per cost.

Every rule is a DataFrame expression that is true for a document to reject. A bounded sample shows
what each rule costs and how many documents it rejects; the cascade then asks the rules in the
order of rejections per second and stops at the first that rejects. The order changes how much work
is done, never the verdict.

Defined cases: a null or blank text has no words and is rejected as too short; an empty table gives
an empty result; repeated rows are judged one by one; further columns pass through ``keep_good``
unchanged, whatever their names.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import let, words

MIN_WORDS = 10
WINDOW = 5
MAX_REPEAT_PERCENT = 20
# Rows that the cost and the rejections of the rules are estimated on; they only set the order.
SAMPLE_ROWS = 1000
SAMPLE_CHARS = 10_000
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = "[#*$%&|<>]"


@dataclass(frozen=True)
class Rule:
    """``rejects(text, words)`` is true for documents to drop."""

    name: str
    rejects: Callable[[Column, Column], Column]


def word_chars(w: Column) -> Column:
    return F.length(F.array_join(w, "")).cast("long")


def symbols(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(SYMBOLS)), F.lit(0)).cast("long")


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    worded = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike("[^ \\t-\\r]"))
    return let(worded, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def repeated_words(w: Column, size: int = WINDOW) -> Column:
    """Words that lie in a window of ``size`` words found twice or more in the text.

    Windows are compared by 64-bit hashes. Sorting (hash, position) puts equal windows next to each
    other, so the cost follows n log n for any number of repeats; a text whose hashes are all
    distinct stops there.
    """

    def covered(s: Column) -> Column:
        def same(x: Column, k: Column) -> Column:
            return x["h"].eqNullSafe(F.get(s, k)["h"])

        again = F.filter(s, lambda x, k: same(x, k - 1) | same(x, k + 1))
        return F.size(F.array_distinct(F.flatten(F.transform(again, lambda x: F.sequence(x["i"], x["i"] + size - 1)))))

    def count(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(placed, covered))

    hashes = F.transform(F.sequence(F.lit(0), F.size(w) - size), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(size)]))
    return F.when(F.size(w) < size, 0).otherwise(let(hashes, count)).cast("long")


def capitals(text: Column) -> Column:
    return F.length(F.regexp_replace(F.coalesce(text, F.lit("")), r"\P{Lu}+", "")).cast("long")


def stuttered_words(w: Column) -> Column:
    """Words equal to the word before them."""
    return F.size(F.filter(w, lambda x, i: x.eqNullSafe(F.get(w, i - 1)))).cast("long")


TOO_SHORT = Rule("too_short", lambda text, w: F.size(w) < MIN_WORDS)
REPETITIVE = Rule("repetitive", lambda text, w: 100 * repeated_words(w) > MAX_REPEAT_PERCENT * F.size(w))
# What the base rules leave: symbol noise and tables, shouting, odd word lengths, repeated lines, stutter.
FURTHER_RULES = (
    Rule("symbols", lambda text, w: 10 * symbols(text) > 3 * F.size(w)),
    Rule("uppercase", lambda text, w: 2 * capitals(text) > word_chars(w)),
    Rule("word_length", lambda text, w: (word_chars(w) < 2 * F.size(w)) | (word_chars(w) > 15 * F.size(w))),
    Rule("duplicate_lines", lambda text, w: 2 * duplicate_lines(text) > F.size(F.split(text, "\n"))),
    Rule("stutter", lambda text, w: 10 * stuttered_words(w) > 3 * F.size(w)),
)
ALL_RULES = (TOO_SHORT, REPETITIVE, *FURTHER_RULES)


def order_rules(docs: DataFrame, rules: Sequence[Rule], text: str = "text", rows: int = SAMPLE_ROWS) -> list[Rule]:
    """The rules by rejections per second on the first ``rows`` documents, best first.

    Only the order of evaluation rests on this sample (at most ``rows`` texts, cut to SAMPLE_CHARS).
    """
    spark = docs.sparkSession
    sample = docs.select(F.left(F.col(text), F.lit(SAMPLE_CHARS)).alias("text")).limit(rows).collect()
    held = spark.createDataFrame(sample, "text string").select("text", words(F.col("text")).alias("w")).persist()

    def timed(condition: Column) -> tuple[int, float]:
        start = time.perf_counter()
        hits = held.agg(F.count_if(condition)).first()[0]
        return hits, time.perf_counter() - start

    timed(F.lit(True))
    idle = timed(F.lit(True))[1]
    worth = {}
    for rule in rules:
        hits, seconds = timed(rule.rejects(F.col("text"), F.col("w")))
        worth[rule.name] = (hits + 1) / max(seconds - idle, 1e-3)
    held.unpersist()
    return sorted(rules, key=lambda r: -worth[r.name])


def passes(text: Column, w: Column, rules: Sequence[Rule]) -> Column:
    """True when no rule rejects; rules after the first rejection are not evaluated."""
    verdict = F.when(F.lit(False), False)
    for rule in rules:
        verdict = verdict.when(F.coalesce(rule.rejects(text, w), F.lit(False)), False)
    return verdict.otherwise(True)


def measure(docs: DataFrame, key: str = "doc_id", text: str = "text", further: Sequence[Rule] = FURTHER_RULES) -> DataFrame:
    """One row per document: its key, the base measures, whether they fail it, and the verdict.

    The base measures are wanted for every document, so they are all computed; the further rules
    run as a cascade on the documents that the base rules leave.
    """
    t = F.col(text)
    ordered = order_rules(docs, further, text)

    def judged(m: Column, w: Column) -> Column:
        failed = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])
        kept = F.when(failed, False).otherwise(passes(t, w, ordered))
        return F.struct(*[m[c].alias(c) for c in MEASURES], failed.alias("base_failed"), kept.alias("kept"))

    def measured(w: Column) -> Column:
        values = (F.size(w).cast("long"), word_chars(w), symbols(t), duplicate_lines(t), repeated_words(w))
        return let(F.struct(*[v.alias(c) for c, v in zip(MEASURES, values)]), lambda m: judged(m, w))

    return docs.select(F.col(key).alias(key), let(words(t), measured).alias("_m")).select(key, "_m.*")


def keep_good(docs: DataFrame, text: str = "text", rules: Sequence[Rule] = ALL_RULES) -> DataFrame:
    """The documents that no rule rejects, with all their columns."""
    t = F.col(text)
    ordered = order_rules(docs, rules, text)
    return docs.filter(let(words(t), lambda w: passes(t, w, ordered)))
