"""Streaming jobs: final tables equal the batch results, and a stop plus restart loses and
repeats nothing."""

from __future__ import annotations

import os

from jobsignal.operators import postings, skills
from jobsignal.operators.topics import topic_aggregate
from jobsignal.plans import jobs
from jobsignal.sources.feeds import read_table
from jobsignal.streaming import ingest

from .conftest import data_dir, norm_rows


def _split_feed(spark, base, name, parts, out):
    df = read_table(spark, base, name)
    pieces = df.randomSplit([1.0] * parts, seed=3)
    paths = []
    for i, p in enumerate(pieces):
        path = os.path.join(out, f"stage{i}")
        p.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _drop(spark, staged, src, name, i):
    """Move one staged part into the source folder as ``{name}-{i}.parquet``."""
    files = [f for f in os.listdir(staged) if f.endswith(".parquet")]
    os.link(os.path.join(staged, files[0]), os.path.join(src, f"{name}-{i}.parquet"))


def test_ingest_resumes_without_loss_or_repeat(spark, scratch_dir):
    base = data_dir("odd")
    src = os.path.join(scratch_dir, "src")
    os.makedirs(src)
    staged = _split_feed(spark, base, "job_postings", 3, scratch_dir)
    out = os.path.join(scratch_dir, "out")
    _drop(spark, staged[0], src, "job_postings", 0)
    ingest.start_postings_ingest(spark, src, out).awaitTermination()
    for i in (1, 2):
        _drop(spark, staged[i], src, "job_postings", i)
    ingest.start_postings_ingest(spark, src, out, files_per_trigger=1).awaitTermination()
    ingest.start_postings_ingest(spark, src, out).awaitTermination()
    raw = read_table(spark, base, "job_postings")
    assert norm_rows(ingest.ingested_clean(spark, out).collect()) == norm_rows(postings.clean_postings(raw).collect())
    assert norm_rows(ingest.ingested_quarantine(spark, out).collect()) == norm_rows(postings.rejected_postings(raw).collect())


def test_replayed_batch_is_read_once(spark, scratch_dir):
    from jobsignal.streaming import sinks

    df = spark.createDataFrame([("a", 1)], "k string, v int")
    table = os.path.join(scratch_dir, "t")
    sinks.append_batch(df, table, 0)
    sinks.append_batch(df, table, 0)
    sinks.append_batch(spark.createDataFrame([("a", 2)], "k string, v int"), table, 1)
    assert [tuple(r) for r in sinks.read_latest(spark, table, ["k"], df.schema).collect()] == [("a", 2)]


def test_running_counts_equal_batch(spark, scratch_dir):
    base = data_dir("odd")
    src = os.path.join(scratch_dir, "src")
    os.makedirs(src)
    staged = _split_feed(spark, base, "job_postings", 2, scratch_dir)
    out = os.path.join(scratch_dir, "vol")
    _drop(spark, staged[0], src, "job_postings", 0)
    ingest.start_role_volume(spark, src, out).awaitTermination()
    first = {r.job_role: r.volume for r in ingest.current_role_volume(spark, out).collect()}
    _drop(spark, staged[1], src, "job_postings", 1)
    ingest.start_role_volume(spark, src, out).awaitTermination()
    final = {r.job_role: tuple(r)[1:] for r in ingest.current_role_volume(spark, out).collect()}
    want = {r.job_role: (r.volume, r.remote_count, r.hybrid_count, r.senior_count)
            for r in topic_aggregate(postings.clean_postings(read_table(spark, base, "job_postings"))).collect()}
    assert final == want
    assert all(final[k][0] >= v for k, v in first.items())


def test_weekly_counts_and_skill_frequency_jobs(spark):
    base = data_dir("odd")
    weekly = {(r.job_role, r.week_start): (r.postings, r.late_rows) for r in jobs_weekly(spark, base)}
    clean = postings.clean_postings(read_table(spark, base, "job_postings"), keep_processed_time=True)
    want = {}
    for r in ingest.with_lateness(clean).collect():
        p, l = want.get((r.search_position, r.week_start), (0, 0))
        want[(r.search_position, r.week_start)] = (p + (not r.late), l + r.late)
    assert weekly == want
    assert any(l for _, l in weekly.values())
    freq = {r.skill: r.skill_count for r in ingest.streaming_skill_frequency_job(spark, base).collect()}
    tokens = jobs.clean_skill_tokens(spark, base)
    assert freq == {r.skill: r.skill_count for r in skills.skill_counts(tokens).collect()}


def jobs_weekly(spark, base):
    return ingest.streaming_weekly_role_counts_job(spark, base).collect()


def test_weeks_are_emitted_once_closed(spark, scratch_dir):
    import datetime as dt

    from pyspark.sql import functions as F

    raw = read_table(spark, data_dir("odd"), "job_postings")
    cutoff = dt.datetime(2024, 4, 1)
    early = raw.filter(F.col("last_processed_time") < F.lit(cutoff))
    late = raw.filter(~(F.col("last_processed_time") < F.lit(cutoff)))
    src = os.path.join(scratch_dir, "src")
    os.makedirs(src)
    for i, part in enumerate([early, late]):
        part.coalesce(1).write.parquet(os.path.join(scratch_dir, f"stage{i}"))
    out = os.path.join(scratch_dir, "weekly")
    _drop(spark, os.path.join(scratch_dir, "stage0"), src, "job_postings", 0)
    ingest.start_weekly_role_counts(spark, src, out).awaitTermination()
    every = ingest.current_weekly_role_counts(spark, out).collect()
    closed = ingest.current_weekly_role_counts(spark, out, closed_only=True).collect()
    emitted = ingest.emitted_weekly_role_counts(spark, out).collect()
    clock = early.agg(F.max("last_processed_time")).first()[0]
    assert 0 < len(closed) < len(every)
    for r in every:
        closes = dt.datetime.combine(r.week_start, dt.time()) + dt.timedelta(days=21)
        assert (r in closed) == (closes <= clock)
    assert sorted(emitted) == sorted(closed)
    # The rest of the feed arrives after a restart: every week closes, late rows are corrected.
    _drop(spark, os.path.join(scratch_dir, "stage1"), src, "job_postings", 1)
    ingest.start_weekly_role_counts(spark, src, out).awaitTermination()
    final = sorted(ingest.current_weekly_role_counts(spark, out).collect())
    assert sorted(ingest.emitted_weekly_role_counts(spark, out).collect()) == final
    assert sorted(jobs_weekly(spark, data_dir("odd"))) == final


def test_streams_read_folders_of_part_files(spark, scratch_dir):
    feed = read_table(spark, data_dir("sf0.001"), "job_postings")
    feed.repartition(3).write.parquet(os.path.join(scratch_dir, "job_postings.parquet"))
    got = {r.job_role: r.volume for r in ingest.streaming_role_volume_job(spark, scratch_dir).collect()}
    want = {r.search_position: r["count"] for r in postings.clean_postings(feed).groupBy("search_position").count().collect()}
    assert want and got == want
