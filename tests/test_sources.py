"""Explicit-schema reading of the feeds from parquet and from quoted multi-line CSV."""

from __future__ import annotations

import csv
import os

import pytest

from jobsignal import schemas
from jobsignal.sources.feeds import read_table

from .conftest import data_dir


@pytest.mark.parametrize("columns,fault", [("job_link int, job_skills string", "job_link is int"), ("job_link string, other string", "missing column job_skills")])
def test_table_with_wrong_columns_is_refused(spark, scratch_dir, columns, fault):
    path = os.path.join(scratch_dir, "job_skills.parquet")
    spark.createDataFrame([], columns).write.parquet(path)
    with pytest.raises(schemas.SchemaMismatch, match=fault):
        read_table(spark, scratch_dir, "job_skills")


def test_table_has_its_declared_schema(spark):
    assert read_table(spark, data_dir("sf0.001"), "job_skills").schema == schemas.JOB_SKILLS
