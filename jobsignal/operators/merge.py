"""The wide posting table: cleaned postings, their skill strings and summaries, and features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import is_na_text, normalise, split_commas
from .postings import CLEAN_COLUMNS
from .skills import is_kept_token


def merged_postings(clean: DataFrame, skill_lists: DataFrame, summaries: DataFrame) -> DataFrame:
    """Left-join skill strings and summaries onto cleaned postings.

    Summary rows are not de-duplicated: a link with m postings and k summaries gives m*k rows, as in
    the published table. Summaries are the bulk of the data, so they stream past the postings of
    their partition and are never sorted.
    """
    listed = clean.join(skill_lists.select("job_link", "skills_norm"), "job_link", "left")
    out = listed.hint("shuffle_hash").join(summaries.select("job_link", "job_summary"), "job_link", "left")
    summary = F.when(is_na_text(F.col("job_summary")), F.lit("")).otherwise(F.col("job_summary"))
    return out.select(
        *CLEAN_COLUMNS,
        F.coalesce(F.col("skills_norm"), F.lit("")).alias("skills_norm"),
        summary.alias("job_summary"),
    )


def count_clean_skills(skills_norm) -> F.Column:
    """Number of pieces of a skills string that survive the token rules (repeats counted)."""
    pieces = F.transform(split_commas(skills_norm), normalise)
    return F.size(F.filter(pieces, is_kept_token)).cast("bigint")


def posting_features(merged: DataFrame) -> DataFrame:
    """Add title length, cleaned skill count and the combined text used for text models."""
    return merged.select(
        "*",
        F.length("job_title").cast("bigint").alias("job_title_len"),
        F.when(F.col("skills_norm") == "", F.lit(0).cast("bigint")).otherwise(count_clean_skills(F.col("skills_norm"))).alias("n_skills"),
        F.concat(F.col("job_title"), F.lit("\n"), F.col("job_summary"), F.lit("\nskills: "), F.col("skills_norm")).alias("combined_text"),
    )


def jobs_table(features: DataFrame, categories: DataFrame) -> DataFrame:
    """Postings with features and the theme category of their role.

    ``categories`` has one row per distinct role; adaptive execution broadcasts it when
    its measured size allows.
    """
    small = categories.select("search_position", "category")
    return features.join(small, "search_position", "left").select(
        *features.columns, "category"
    )
