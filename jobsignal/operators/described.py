"""Described skills: known skills that a posting names in its texts, next to those that it lists."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import is_na_text, normalise
from .skills import skills_by_link


def named_skills(texts: DataFrame, known: list[str]) -> DataFrame:
    """(job_link, in_summary, skills): the places in ``known`` of all skills that stand in a text as whole
    words. Texts that name none are left out.

    One pass over a text finds all skills, overlapping ones too, however many are known.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = ahocorasick.Automaton()
        for i, skill in enumerate(known):
            finder.add_word(skill, (i, len(skill)))
        finder.make_automaton()

        def apart(c: str) -> bool:
            kind = unicodedata.category(c) if c else ""
            return not kind.startswith("L") and kind != "Nd"

        for batch in batches:
            rows, skills = [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                found = {i for end, (i, n) in finder.iter(text) if apart(text[end + 1 : end + 2]) and apart(text[end - n : end - n + 1] if end >= n else "")}
                if found:
                    rows.append(row)
                    skills.append(list(found))
            named = batch.select(["job_link", "in_summary"]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([*named.columns, pa.array(skills, pa.list_(pa.int32()))], ["job_link", "in_summary", "skills"])

    if not known:
        return texts.select("job_link", "in_summary", F.array().cast("array<int>").alias("skills")).limit(0)
    return texts.mapInArrow(run, "job_link string, in_summary boolean, skills array<int>")


def described_skills(clean: DataFrame, skills: DataFrame, summaries: DataFrame, tokens: DataFrame, frequent: DataFrame) -> DataFrame:
    """One row per posting and skill of ``frequent`` (a bounded top list) that it lists or names.

    ``listed``: the skill is in the posting's skill list. ``in_summary``: a description names it. Rows that
    aren't listed are what the list lacks.

    Texts are searched where they are read. What is joined and grouped afterwards is one row per text
    with the numbers of its skills, which become rows of their own only at the end. ``tokens`` holds one row
    per skill of a posting, or one row per posting with its distinct ``skills``.
    """
    known = [r["skill"] for r in frequent.select("skill").collect()]

    @F.arrow_udf("array<int>")
    def numbers(lists: pa.Array) -> pa.Array:
        at = pc.index_in(lists.flatten(), value_set=pa.array(known, pa.string()))
        return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(lists.value_lengths().to_numpy())], pa.int32()), at)

    texts = summaries.select("job_link", F.col("job_summary").alias("text"), F.lit(True).alias("in_summary")).union(
        skills.select("job_link", "job_skills", F.lit(False))
    )
    named = named_skills(texts.filter(~is_na_text(F.col("text"))).select("job_link", "in_summary", normalise(F.col("text")).alias("text")), known)
    in_summary, none = F.col("in_summary"), F.lit(None).cast("array<int>")
    found = named.select("job_link", F.when(in_summary, F.col("skills")).alias("described"), F.when(~in_summary, F.col("skills")).alias("in_list"), none.alias("listed")).union(
        skills_by_link(tokens).select("job_link", none, none, F.array_compact(numbers("skills")))
    )
    kinds = ("described", "in_list", "listed")
    by_link = found.groupBy("job_link").agg(*(F.array_distinct(F.flatten(F.collect_list(c))).alias(c) for c in kinds))
    by_link = by_link.join(clean.select("job_link").hint("shuffle_hash"), "job_link", "left_semi")
    each = by_link.select("job_link", F.explode(F.array_distinct(F.concat(*kinds))).alias("number"), "listed", "described")
    names = clean.sparkSession.createDataFrame(list(enumerate(known)), "number int, skill string")
    flags = (F.array_contains(c, F.col("number")).alias(a) for c, a in (("listed", "listed"), ("described", "in_summary")))
    return each.select("job_link", "number", *flags).join(F.broadcast(names), "number").select("job_link", "skill", "listed", "in_summary")
