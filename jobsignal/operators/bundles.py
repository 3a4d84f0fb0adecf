"""Skill bundles: the pairs and triples of skills that postings often ask for together.

A bundle is in no more rows than any part of it, so the search goes by size: only frequent skills form
pairs, and only pairs that are all frequent form a triple. A row holds few skills on average, so few can
be in a given share of all rows; that bounds the tables of frequent skills and pairs at every
scale. The rows themselves are never joined with each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import stored
from .skills import cell_tokens

MIN_PERCENT = 2
MIN_ROWS = 5


def _later(items: Column | str, position: Column) -> Column:
    """The items after the 0-based ``position``."""
    return F.slice(items, position + 2, F.size(items))


def skill_bundles(linked_skills: DataFrame, min_percent: int = MIN_PERCENT, min_rows: int = MIN_ROWS) -> DataFrame:
    """Pairs and triples of cleaned skills in ``min_percent`` of the skill rows and ``min_rows`` at least.

    Every skill of a row counts, once. ``share`` is the part of the rows with a skill that hold the
    whole bundle, ``lift`` that share over what independent skills would give.
    """
    # A filter or an explode computes the expression it tests once more, so both kinds of sets are stored first.
    all_skills = F.array_sort(F.array_distinct(cell_tokens(F.col("job_skills"))))
    sets = stored(linked_skills.select(all_skills.alias("items")), "skill-sets").filter(F.size("items") > 0)
    n = sets.count()

    def counted(rows: DataFrame, *parts: str) -> DataFrame:
        counts = rows.groupBy(*parts).agg(F.count(F.lit(1)).alias("row_count"))
        return counts.filter((F.col("row_count") >= min_rows) & (100 * F.col("row_count") >= min_percent * n))

    singles = stored(counted(sets.select(F.explode("items").alias("a")), "a"), "frequent-skills")
    names = [row["a"] for row in singles.select("a").collect()]
    frequent = stored(sets.select(F.filter("items", lambda skill: skill.isin(names)).alias("items")), "frequent-skill-sets")
    firsts = frequent.filter(F.size("items") > 1).select("items", F.posexplode("items").alias("i", "a"))
    in_pairs = firsts.select("items", "a", F.explode(_later("items", F.col("i"))).alias("b"))
    pairs = stored(counted(in_pairs, "a", "b"), "frequent-pairs")

    ab, ac, bc = (pairs.select(F.col("a").alias(x), F.col("b").alias(y)) for x, y in ("ab", "ac", "bc"))
    possible = stored(ab.join(ac, "a").filter("b < c").join(bc, ["b", "c"]), "possible-triples")
    triples = counted(in_pairs.join(possible, ["a", "b"]).filter(F.array_contains("items", F.col("c"))), "a", "b", "c")

    def rated(bundles: DataFrame, *parts: str) -> DataFrame:
        share, expected = F.col("row_count") / n, F.lit(1.0)
        for part in parts:
            bundles = bundles.join(singles.select(F.col("a").alias(part), F.col("row_count").alias(f"with_{part}")), part)
            expected = expected * (F.col(f"with_{part}") / n)
        return bundles.select(
            F.concat_ws(",", *parts).alias("skills"), F.lit(len(parts)).cast("bigint").alias("size"), "row_count",
            share.alias("share"), (share / expected).alias("lift"),
        )

    return rated(pairs, "a", "b").union(rated(triples, "a", "b", "c"))
