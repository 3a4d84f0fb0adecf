"""Read the three scraped feeds and two lookups from a folder of parquet tables.

The files' own schema is checked against the declared one (``schemas.TABLE_SCHEMAS``), so a missing
or mistyped column stops a job before it does any work; Spark prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from .. import schemas


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table ``{base_dir}/{name}.parquet``, after checking that its files hold the declared
    columns with their types; a mismatch is raised before any row is read."""
    schema, path = schemas.TABLE_SCHEMAS[name], table_path(base_dir, name)
    schemas.validate(spark.read.parquet(path), schema, name)
    return spark.read.schema(schema).parquet(path)


@dataclass
class Feeds:
    """The raw inputs of every job: three feeds and two lookups."""

    postings: DataFrame
    skills: DataFrame
    summaries: DataFrame
    theme_keywords: DataFrame
    geo_areas: DataFrame


def read_feeds(spark: SparkSession, base_dir: str) -> Feeds:
    """Lazily read all inputs of a table folder."""
    return Feeds(
        postings=read_table(spark, base_dir, "job_postings"),
        skills=read_table(spark, base_dir, "job_skills"),
        summaries=read_table(spark, base_dir, "job_summaries"),
        theme_keywords=read_table(spark, base_dir, "theme_keywords"),
        geo_areas=read_table(spark, base_dir, "geo_areas"),
    )
