"""Explicit schemas of the raw feeds and lookups; nothing is inferred."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampNTZType

POSTING_TEXT_COLUMNS = [
    "job_title", "company", "job_location", "first_seen", "search_city", "search_country",
    "search_position", "job_level", "job_type",
]

JOB_POSTINGS = StructType(
    [StructField("job_link", StringType()), StructField("last_processed_time", TimestampNTZType())]
    + [StructField(c, StringType()) for c in POSTING_TEXT_COLUMNS]
)
JOB_SKILLS = StructType([StructField("job_link", StringType()), StructField("job_skills", StringType())])
JOB_SUMMARIES = StructType([StructField("job_link", StringType()), StructField("job_summary", StringType())])
THEME_KEYWORDS = StructType(
    [
        StructField("keyword", StringType()),
        StructField("theme", StringType()),
        StructField("theme_order", IntegerType()),
        StructField("keyword_order", IntegerType()),
    ]
)
GEO_AREAS = StructType([StructField("area_name", StringType()), StructField("area_kind", StringType())])

TABLE_SCHEMAS = {
    "job_postings": JOB_POSTINGS,
    "job_skills": JOB_SKILLS,
    "job_summaries": JOB_SUMMARIES,
    "theme_keywords": THEME_KEYWORDS,
    "geo_areas": GEO_AREAS,
}


class SchemaMismatch(ValueError):
    """An input table lacks a column of its schema or holds it with another type."""


def validate(df: DataFrame, schema: StructType, name: str) -> DataFrame:
    """Check that every expected column exists with the expected type; return the projection."""
    have = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in schema.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(f"{f.name} is {have[f.name].simpleString()}, expected {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select([f.name for f in schema.fields])
