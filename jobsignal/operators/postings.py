"""Cleaning and auditing of the raw postings feed.

``clean_postings`` and ``rejected_postings`` split the feed by one shared predicate, so every raw
row lands in exactly one of them. The other operators audit the feed: re-scraped links, the latest
version per link (mergeable batch by batch), a per-column quality profile and feed rows whose link
has no cleaned posting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import parse_posting_date
from ..functions.noise import NOISE_ROLES
from ..functions.text import NA_TEXTS, is_na_text, normalise, utrim
from ..schemas import POSTING_TEXT_COLUMNS

CLEAN_COLUMNS = [
    "job_link", "job_title", "job_type", "job_level", "job_location", "search_position",
    "search_city", "search_country", "company", "first_seen",
]
# Descriptive columns whose missing values become the text 'Unknown'.
UNKNOWN_FILLED = [
    "job_title", "job_type", "job_level", "job_location", "search_city", "search_country", "company",
]
RAW_COLUMNS = ["job_link", "last_processed_time"] + POSTING_TEXT_COLUMNS

MISSING_KEY = "missing_key"
NOISE_ROLE = "noise_role"


def reject_reason() -> Column:
    """Why the cleaning step drops a raw row; null for a kept row."""
    missing = is_na_text(F.col("job_link")) | is_na_text(F.col("search_position"))
    noise = normalise(F.col("search_position")).isin(NOISE_ROLES)
    return F.when(missing, F.lit(MISSING_KEY)).when(noise, F.lit(NOISE_ROLE))


def _cleaned_columns(keep_processed_time: bool) -> list[Column]:
    cols: list[Column] = [F.col("job_link")]
    if keep_processed_time:
        cols.append(F.col("last_processed_time"))
    for c in CLEAN_COLUMNS[1:]:
        if c in UNKNOWN_FILLED:
            v = F.when(is_na_text(F.col(c)), F.lit("Unknown")).otherwise(utrim(F.col(c)))
            if c == "job_title":
                v = F.lower(v)
            cols.append(v.alias(c))
        elif c == "search_position":
            cols.append(utrim(F.col(c)).alias(c))
        elif c == "first_seen":
            cols.append(parse_posting_date(F.col(c)).alias(c))
    return cols


def clean_postings(raw: DataFrame, keep_processed_time: bool = False) -> DataFrame:
    """Keep rows with a key and a real role; trim, fill 'Unknown', lower titles, parse dates.

    Repeated rows are kept: duplicates are real scrapes and are counted by the reports.
    """
    return raw.filter(reject_reason().isNull()).select(_cleaned_columns(keep_processed_time))


def rejected_postings(raw: DataFrame) -> DataFrame:
    """Raw rows the cleaning step drops, unchanged, with ``reject_reason``."""
    return raw.select(*RAW_COLUMNS, reject_reason().alias("reject_reason")).filter(
        F.col("reject_reason").isNotNull()
    )


def posting_duplicate_report(raw: DataFrame) -> DataFrame:
    """Links scraped more than once: rows, distinct versions and the processing time span."""
    whole_row = F.struct(*[F.col(c) for c in RAW_COLUMNS])
    return (
        raw.groupBy("job_link")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(whole_row).alias("distinct_rows"),
            F.min("last_processed_time").alias("first_processed"),
            F.max("last_processed_time").alias("last_processed"),
        )
        .filter(F.col("row_count") >= 2)
    )


LATEST_COLUMNS = [
    "job_link", "last_processed_time", "job_title", "job_type", "job_level", "job_location",
    "search_position", "search_city", "search_country", "company", "first_seen",
]


def latest_versions(cleaned_with_time: DataFrame) -> DataFrame:
    """One row per link: the version with the greatest ``last_processed_time``.

    Ties on time are broken by the greatest whole row, so the choice is deterministic and
    ``latest_versions(a ∪ latest_versions(b)) == latest_versions(a ∪ b)``: results can be merged
    batch by batch. ``max`` of a struct is a partial aggregate, so a hot link is reduced map-side.
    """
    rest = [c for c in LATEST_COLUMNS if c not in ("job_link",)]
    best = F.max(F.struct(*[F.col(c) for c in rest])).alias("v")
    return cleaned_with_time.groupBy("job_link").agg(best).select("job_link", *[F.col(f"v.{c}").alias(c) for c in rest])


def latest_posting_per_link(raw: DataFrame) -> DataFrame:
    """Clean the feed keeping ``last_processed_time`` and reduce to the latest version per link."""
    return latest_versions(clean_postings(raw, keep_processed_time=True))


def merge_latest(current: DataFrame, batch_raw: DataFrame) -> DataFrame:
    """Upsert a new raw batch into a current-postings table: a stored row is replaced only by a
    later version of the same link."""
    incoming = clean_postings(batch_raw, keep_processed_time=True).select(LATEST_COLUMNS)
    return latest_versions(current.select(LATEST_COLUMNS).unionByName(incoming))


def posting_quality_profile(raw: DataFrame) -> DataFrame:
    """Per raw column: nulls, NA texts, blanks, unparsable dates and exact distinct values.

    The table is unpivoted to (column_name, value) so one two-phase distinct aggregation serves
    all columns instead of one expanded copy of the data per column.
    """
    parts = []
    for i, c in enumerate(RAW_COLUMNS):
        is_text = c != "last_processed_time"
        v = F.col(c).cast("string")
        parts.append(
            F.struct(
                F.lit(i).alias("ordinal"),
                F.lit(c).alias("column_name"),
                v.alias("value"),
                F.lit(is_text).alias("is_text"),
                F.lit(c == "first_seen").alias("is_date"),
            )
        )
    long = raw.select(F.inline(F.array(*parts)))
    value = F.col("value")
    text = F.col("is_text")
    blank = value.isNotNull() & (utrim(value) == "")
    na_text = value.isNotNull() & value.isin([t for t in NA_TEXTS if t != ""])
    unparsed = (
        F.col("is_date") & value.isNotNull() & ~value.isin(NA_TEXTS) & ~blank
        & parse_posting_date(value).isNull()
    )
    return (
        long.groupBy("ordinal", "column_name")
        .agg(
            F.count(F.lit(1)).alias("rows_total"),
            F.count_if(value.isNull()).alias("null_count"),
            F.count_if(text & na_text).alias("na_text_count"),
            F.count_if(text & blank).alias("blank_count"),
            F.count_if(unparsed).alias("unparsed_count"),
            F.count_distinct(value).alias("distinct_count"),
        )
        .orderBy("ordinal")
        .drop("ordinal")
    )


def orphan_feed_rows(clean: DataFrame, skills: DataFrame, summaries: DataFrame) -> DataFrame:
    """Skill and summary rows whose link matches no cleaned posting, counted per (feed, link)."""
    links = clean.select("job_link")

    def orphans(feed: DataFrame, name: str) -> DataFrame:
        return (
            feed.select("job_link")
            .join(links, "job_link", "left_anti")
            .groupBy("job_link")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("feed"), "job_link", "rows")
        )

    return orphans(skills, "job_skills").unionByName(orphans(summaries, "job_summaries"))
