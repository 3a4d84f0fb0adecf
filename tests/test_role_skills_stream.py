"""Skill demand per role from two streams: any order of arrival, and a restart in between."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from jobsignal import schemas
from jobsignal.plans.tables import JobTables
from jobsignal.streaming import ingest

from .conftest import data_dir


def rows(frame):
    return {(r.job_role, r.skill): r.postings for r in frame.collect()}


@pytest.mark.parametrize("first, second", [("job_postings", "job_skills"), ("job_skills", "job_postings")])
def test_counts_do_not_depend_on_order_or_restarts(spark, scratch_dir, first, second):
    t = JobTables(spark, data_dir("sf0.001"))
    roles = t.clean.select("job_link", F.col("search_position").alias("job_role")).distinct()
    asked = roles.join(t.tokens.select("job_link", "skill").distinct(), "job_link")
    want = rows(asked.groupBy("job_role", "skill").agg(F.count("*").alias("postings")))
    source, out = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")

    def arrive(name, part, frame):
        frame.coalesce(1).write.parquet(os.path.join(source, f"{name}-{part}.parquet"))

    tables = {name: spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{name}.parquet")) for name in (first, second)}
    arrive(second, "none", tables[second].limit(0))
    for name, complete in ((first, False), (second, True)):
        for part, half in enumerate(tables[name].randomSplit([0.5, 0.5], seed=1)):
            arrive(name, part, half)
        ingest.start_role_skills(spark, source, out, files_per_trigger=1).awaitTermination()
        assert rows(ingest.current_role_skills(spark, out)) == (want if complete else {})


def test_state_holds_skill_lists_not_single_skills(spark, scratch_dir):
    query = ingest.start_role_skills(spark, data_dir("sf0.001"), scratch_dir)
    query.awaitTermination()
    held = max(sum(op["numRowsTotal"] for op in p["stateOperators"]) for p in query.recentProgress)
    assert 0 < held < JobTables(spark, data_dir("sf0.001")).tokens.count() / 2
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass").endswith("HDFSBackedStateStoreProvider")
    # All that the join keeps of a partition lies in one store, not in folders of one store each.
    assert os.path.isdir(f"{scratch_dir}/_checkpoint/state/0/0") and not glob.glob(f"{scratch_dir}/_checkpoint/state/*/0/*-*/")


def test_lists_are_dealt_out_once_and_repeated_lists_count_once(spark, scratch_dir):
    source, out = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")

    def arrive(name, part, rows):
        schema = schemas.TABLE_SCHEMAS[name]
        frame = spark.createDataFrame([tuple(row.get(c) for c in schema.fieldNames()) for row in rows], schema)
        frame.coalesce(1).write.parquet(os.path.join(source, f"{name}-{part}.parquet"))

    def posting(link, role):
        return {"job_link": link, "search_position": role}

    def cell(link, skills):
        return {"job_link": link, "job_skills": skills}

    arrive("job_postings", 1, [posting("a", "analyst"), posting("a", "analyst"), posting("a", "tester"), posting("b", "analyst"), posting("c", None)])
    arrive("job_skills", 1, [cell("a", "python, sql"), cell("a", "python, sql"), cell("a", "SQL,  spark"), cell("b", None), cell("b", "laptop, "), cell("c", "python")])
    ingest.start_role_skills(spark, source, out).awaitTermination()
    arrive("job_postings", 2, [posting("a", "analyst"), posting("d", "analyst")])
    arrive("job_skills", 2, [cell("a", "python, sql"), cell("b", "python"), cell("d", "spark, python, python")])
    query = ingest.start_role_skills(spark, source, out)
    query.awaitTermination()
    assert rows(ingest.current_role_skills(spark, out)) == {
        ("analyst", "python"): 3, ("analyst", "sql"): 1, ("analyst", "spark"): 2,
        ("tester", "python"): 1, ("tester", "sql"): 1, ("tester", "spark"): 1,
    }
    # One step drops repeated roles, one matches: lists only pass the second.
    assert [len(p["stateOperators"]) for p in query.recentProgress if p["numInputRows"]] == [2]
