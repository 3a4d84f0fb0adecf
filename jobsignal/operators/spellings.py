"""Skill spellings: trace misspelled and differently written skills to their usual spelling.

Two spellings are near if one added, dropped or replaced character turns one into the other. They are found
through what is left when one character is dropped: two spellings that leave the same at the same place
differ in that character only, and a spelling that equals what another leaves lacks one of its
characters. Digits are never dropped, so "level 1" and "level 2" stay apart. A group of spellings
that leave the same needs only its most frequent member, so pairs within it are never listed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored

MIN_LENGTH = 7


def _what_is_left(skill: Column) -> Column:
    """(place, rest) for every character but digits: a digest of the skill without it."""
    places = F.filter(F.sequence(F.lit(1), F.length(skill)), lambda i: ~F.substring(skill, i, F.lit(1)).rlike(r"\p{Nd}"))

    def without(i: Column) -> Column:
        return F.concat(F.substring(skill, F.lit(1), i - 1), F.substring(skill, i + 1, F.length(skill)))

    return F.transform(places, lambda i: F.struct(i.alias("place"), F.md5(without(i)).alias("rest")))


def usual_neighbours(counts: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """(skill, canonical): the most frequent near spelling of each, where it is more frequent than itself."""
    # The least of these is the most frequent, then the first in order.
    rated = counts.filter(F.length("skill") >= min_length).select("skill", F.struct((-F.col("skill_count")).alias("rating"), "skill").alias("self"))
    left = stored(rated.select("skill", "self", F.inline(_what_is_left(F.col("skill")))), "spellings-left")
    replaced = left.select("self", F.min("self").over(Window.partitionBy("rest", "place")).alias("near"))
    shorter = rated.select(F.md5("skill").alias("rest"), F.col("self").alias("short"))
    dropped = left.join(shorter, "rest").select("self", "short")
    near = replaced.union(dropped).union(dropped.select("short", "self"))
    more = near.filter(F.col("near.rating") < F.col("self.rating"))
    return more.groupBy(F.col("self.skill").alias("skill")).agg(F.min("near").alias("near")).select("skill", F.col("near.skill").alias("canonical"))


def skill_spellings(tokens: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Every spelling with its count, its usual spelling, and the count of all spellings that share it.

    A spelling points to its most frequent near one; the usual spelling is where the pointers end. Each
    round doubles the steps taken, so long chains need few rounds.
    """
    counts = stored(tokens.groupBy("skill").agg(F.count(F.lit(1)).alias("skill_count")), "spelling-counts")
    ends = stored(usual_neighbours(counts, min_length), "spelling-pointers")
    while True:
        onward = ends.select(F.col("skill").alias("canonical"), F.col("canonical").alias("next"))
        if ends.join(onward, "canonical", "left_semi").isEmpty():
            break
        ends = stored(ends.join(onward, "canonical", "left").select("skill", F.coalesce("next", "canonical").alias("canonical")), "spelling-pointers")
    traced = counts.join(ends, "skill", "left").withColumn("canonical", F.coalesce("canonical", "skill"))
    merged = traced.groupBy("canonical").agg(F.sum("skill_count").alias("merged_count"))
    return traced.join(merged, "canonical").select("skill", "skill_count", "canonical", "merged_count")
