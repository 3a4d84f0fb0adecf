"""Streaming ingest of the postings and skills feeds, and counts kept up to date as rows arrive.

Sources are folders into which the scraper drops parquet files (``job_postings*.parquet``,
``job_skills*.parquet``); each stream reads them with the explicit feed schema and records its
progress in a checkpoint folder, so a restarted job resumes where it stopped. Sinks are the
replay-safe append logs of ``sinks`` or Spark's exactly-once file sink.

Running counts use Spark's stateful streaming aggregation in update mode: each micro-batch emits
only the keys it changed, which are appended to an upsert log; the current table is the latest row
per key. Counts only grow, and the final table equals the batch aggregation over all rows.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, DateType, LongType, StringType, StructField, StructType, TimestampType

from .. import schemas
from ..functions.text import split_commas
from ..operators.postings import clean_postings, latest_versions, rejected_postings
from ..operators.skills import cell_tokens, clean_skill_tokens, linked_skill_rows
from ..operators.topics import score_topics
from ..session import checkpoint_root, new_run_dir
from ..sources.feeds import read_table
from . import sinks

LATENESS_DAYS = 14


def read_feed_stream(spark: SparkSession, source_dir: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``{name}*.parquet`` of ``source_dir``, files or folders of part files, with the feed's
    schema."""
    reader = spark.readStream.schema(schemas.TABLE_SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{source_dir}/{name}*.parquet")


def _start(df: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, output_mode: str, available_now: bool) -> StreamingQuery:
    w = df.writeStream.outputMode(output_mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


# --- postings ingest ---------------------------------------------------------------------------


class StreamGroup:
    """Several streaming queries over one source that run and stop together."""

    def __init__(self, queries: list[StreamingQuery]):
        self.queries = queries

    def awaitTermination(self) -> None:
        for q in self.queries:
            q.awaitTermination()

    def stop(self) -> None:
        for q in self.queries:
            q.stop()

    def exception(self):
        return next((q.exception() for q in self.queries if q.exception() is not None), None)


def start_postings_ingest(spark: SparkSession, source_dir: str, out_dir: str, files_per_trigger: int | None = None, available_now: bool = True) -> StreamGroup:
    """Clean arriving postings into ``out_dir/clean``; quarantine dropped rows in ``out_dir/quarantine``.

    Each output is its own query with Spark's parquet file sink, whose metadata log commits every
    micro-batch exactly once: after a restart the source resumes from the checkpoint and a replayed
    batch does not add its files twice.
    """

    def sink(df: DataFrame, name: str) -> StreamingQuery:
        w = (
            df.writeStream.format("parquet")
            .option("path", os.path.join(out_dir, name))
            .option("checkpointLocation", os.path.join(out_dir, "_checkpoint", name))
            .outputMode("append")
        )
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
        return w.start()

    raw = read_feed_stream(spark, source_dir, "job_postings", files_per_trigger)
    return StreamGroup([sink(clean_postings(raw), "clean"), sink(rejected_postings(raw), "quarantine")])


CLEAN_SCHEMA = StructType(
    [StructField(c, StringType()) for c in
     ["job_link", "job_title", "job_type", "job_level", "job_location", "search_position", "search_city", "search_country", "company"]]
    + [StructField("first_seen", TimestampType())]
)


def ingested_clean(spark: SparkSession, out_dir: str) -> DataFrame:
    return sinks.read_file_sink(spark, os.path.join(out_dir, "clean"), CLEAN_SCHEMA)


def ingested_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = StructType(schemas.JOB_POSTINGS.fields + [StructField("reject_reason", StringType())])
    return sinks.read_file_sink(spark, os.path.join(out_dir, "quarantine"), schema)


# --- running role volume -----------------------------------------------------------------------

ROLE_VOLUME_SCHEMA = StructType(
    [StructField("job_role", StringType())]
    + [StructField(c, LongType()) for c in ["volume", "remote_count", "hybrid_count", "senior_count"]]
)


def start_role_volume(spark: SparkSession, source_dir: str, out_dir: str, files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep per-role posting, remote, hybrid and senior counts up to date."""
    clean = clean_postings(read_feed_stream(spark, source_dir, "job_postings", files_per_trigger))
    counts = clean.groupBy(F.col("search_position").alias("job_role")).agg(
        F.count(F.lit(1)).alias("volume"),
        F.count_if(F.col("job_type") == "Remote").alias("remote_count"),
        F.count_if(F.col("job_type") == "Hybrid").alias("hybrid_count"),
        F.count_if(F.col("job_level") == "Mid senior").alias("senior_count"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        sinks.append_batch(batch, os.path.join(out_dir, "log"), batch_id)

    return _start(counts, handle, os.path.join(out_dir, "_checkpoint"), "update", available_now)


def current_role_volume(spark: SparkSession, out_dir: str) -> DataFrame:
    return sinks.read_latest(spark, os.path.join(out_dir, "log"), ["job_role"], ROLE_VOLUME_SCHEMA)


# --- weekly counts with a lateness allowance -----------------------------------------------------

WEEKLY_SCHEMA = StructType(
    [StructField("job_role", StringType()), StructField("week_start", DateType())]
    + [StructField(c, LongType()) for c in ["postings", "late_rows"]]
    + [StructField("last_arrival", TimestampType())]
)


def with_lateness(clean_with_time: DataFrame, lateness_days: int = LATENESS_DAYS) -> DataFrame:
    """Add week_start and ``late``: processed more than the allowance after the week ended.

    Lateness is a property of the row (its processing time against its own week), so the result
    does not depend on the order in which rows arrive.
    """
    week = F.date_trunc("week", F.col("first_seen"))
    closes = week + F.expr(f"INTERVAL {7 + lateness_days} DAYS")
    return (
        clean_with_time.filter(F.col("first_seen").isNotNull())
        .withColumn("week_start", week.cast("date"))
        .withColumn("late", F.col("last_processed_time").cast("timestamp") > closes)
    )


def _week_close(week_start, lateness_days: int):
    return week_start.cast("timestamp") + F.expr(f"INTERVAL {7 + lateness_days} DAYS")


def _last_closed_week(clock: dt.datetime, lateness_days: int) -> Column:
    """The latest day on which a week may have begun that is closed at ``clock``; a constant, so that
    the log's partitions can be pruned by it."""
    return F.lit(clock - dt.timedelta(days=7 + lateness_days)).cast("date")


def start_weekly_role_counts(spark: SparkSession, source_dir: str, out_dir: str, lateness_days: int = LATENESS_DAYS, files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Weekly postings per role; rows processed after a week's allowance are tallied as late.

    Every micro-batch appends the changed (role, week) counts to ``log`` (partitioned by week so
    later reads prune), advances the stream's arrival clock - the latest processing time seen,
    stored per batch in ``clock`` - and emits into ``emitted`` the weeks whose allowance the clock
    has just passed, plus corrected rows of weeks closed earlier that received late rows. Of the log
    it reads only the partitions of the weeks it closes, so each week is read once. A
    replayed batch recomputes the same clock and appends identical rows, which readers collapse.
    """
    raw = read_feed_stream(spark, source_dir, "job_postings", files_per_trigger)
    rows = with_lateness(clean_postings(raw, keep_processed_time=True), lateness_days)
    counts = rows.groupBy(F.col("search_position").alias("job_role"), "week_start").agg(
        F.count_if(~F.col("late")).alias("postings"),
        F.count_if("late").alias("late_rows"),
        F.max(F.col("last_processed_time").cast("timestamp")).alias("last_arrival"),
    )
    log_dir, clock_dir, emitted_dir = (os.path.join(out_dir, d) for d in ("log", "clock", "emitted"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            sinks.append_batch(batch, log_dir, batch_id, partition_by=["week_start"])
            clocks = sinks.read_log(spark, clock_dir, CLOCK_SCHEMA)
            prev = clocks.filter(F.col(sinks.BATCH_COLUMN) < batch_id).select(F.max("clock")).first()[0]
            now = batch.select(F.max("last_arrival")).first()[0]
            clock = max(c for c in (prev, now) if c is not None) if (prev or now) else None
            sinks.append_batch(spark.createDataFrame([(clock,)], CLOCK_SCHEMA), clock_dir, batch_id)
            if clock is None:
                return
            week, last = F.col("week_start"), _last_closed_week(clock, lateness_days)
            closed_before = (week <= _last_closed_week(prev, lateness_days)) if prev is not None else F.lit(False)
            current = current_weekly_role_counts(spark, out_dir, lateness_days=lateness_days, keep_arrival=True)
            newly_closed = current.filter((week <= last) & ~closed_before)
            corrected = batch.filter(closed_before)
            sinks.append_batch(newly_closed.unionByName(corrected), emitted_dir, batch_id)
        finally:
            batch.unpersist()

    return _start(counts, handle, os.path.join(out_dir, "_checkpoint"), "update", available_now)


CLOCK_SCHEMA = StructType([StructField("clock", TimestampType())])


def current_weekly_role_counts(spark: SparkSession, out_dir: str, closed_only: bool = False, lateness_days: int = LATENESS_DAYS, keep_arrival: bool = False) -> DataFrame:
    """Current weekly counts per (role, week).

    With ``closed_only``, only weeks whose allowance has passed on the stream's own clock - the
    latest processing time that has arrived - are returned: those are final except for rows that
    are late by definition, which keep being tallied in ``late_rows``.
    """
    cur = sinks.read_latest(spark, os.path.join(out_dir, "log"), ["job_role", "week_start"], WEEKLY_SCHEMA)
    if closed_only:
        clock = cur.select(F.max("last_arrival")).scalar()
        cur = cur.filter(_week_close(F.col("week_start"), lateness_days) <= clock)
    return cur if keep_arrival else cur.drop("last_arrival")


def emitted_weekly_role_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Weeks as the stream emitted them once closed, with late corrections applied."""
    return sinks.read_latest(spark, os.path.join(out_dir, "emitted"), ["job_role", "week_start"], WEEKLY_SCHEMA).drop("last_arrival")


# --- running skill frequency ---------------------------------------------------------------------

SKILL_COUNT_SCHEMA = StructType([StructField("skill", StringType()), StructField("skill_count", LongType())])


def start_skill_frequency(spark: SparkSession, source_dir: str, postings: DataFrame, out_dir: str, files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Running counts of cleaned skills; skill rows join the (static) cleaned postings by link.

    The distinct links of the cleaned postings are computed once and checkpointed before the
    stream starts, so each micro-batch joins stored links instead of re-cleaning the feed.
    """
    checkpoint_root(spark)
    links = clean_postings(postings).select("job_link").distinct().checkpoint(eager=True)
    skills = read_feed_stream(spark, source_dir, "job_skills", files_per_trigger)
    tokens = clean_skill_tokens(linked_skill_rows(skills, links))
    counts = tokens.groupBy("skill").agg(F.count(F.lit(1)).alias("skill_count"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        sinks.append_batch(batch, os.path.join(out_dir, "log"), batch_id)

    return _start(counts, handle, os.path.join(out_dir, "_checkpoint"), "update", available_now)


def current_skill_frequency(spark: SparkSession, out_dir: str) -> DataFrame:
    return sinks.read_latest(spark, os.path.join(out_dir, "log"), ["skill"], SKILL_COUNT_SCHEMA)


# --- skill demand per role from two live feeds -----------------------------------------------------

MATCH_SCHEMA = StructType([StructField("job_link", StringType()), StructField("job_role", StringType()), StructField("skills", ArrayType(StringType()))])
# State that grows with the feeds stays on disk; of it, an executor holds this much in memory.
# The last setting keeps a partition of a join in one store instead of four, each of which has a fixed size on disk.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "500",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


def start_role_skills(spark: SparkSession, source_dir: str, out_dir: str, files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Match the roles of postings with their skill lists, while both arrive as separate feeds.

    A stream-stream join holds the postings' new (link, role) pairs and the skill lists in its state until
    their counterpart arrives, however late. A micro-batch only adds its new matches to a log; nothing
    stored is read or changed. The state keeps every row, since a counterpart may always follow: it grows
    with the feeds, is spread by link and lies on disk. A list stays one text, its skills joined with ',',
    as they would take more room in an array and many times the room in rows. Repeated lists are left to the
    reader: to drop them here, all lists would have to be dealt out once more, and as roles don't repeat, a
    list is matched once per role of its link at most.
    """
    postings = clean_postings(read_feed_stream(spark, source_dir, "job_postings", files_per_trigger))
    roles = postings.select("job_link", F.col("search_position").alias("job_role")).dropDuplicates()
    skills = F.array_join(F.array_distinct(cell_tokens(F.col("job_skills"))), ",")
    lists = read_feed_stream(spark, source_dir, "job_skills", files_per_trigger).select("job_link", skills.alias("skills"))
    matches = roles.join(lists, "job_link")

    def handle(batch: DataFrame, batch_id: int) -> None:
        found = batch.filter("skills != ''").withColumn("skills", split_commas(F.col("skills")))
        sinks.append_batch(found, os.path.join(out_dir, "log"), batch_id)

    # A query keeps the settings that it was started with.
    before = {name: spark.conf.get(name, None) for name in STATE_ON_DISK}
    try:
        for name, value in STATE_ON_DISK.items():
            spark.conf.set(name, value)
        return _start(matches, handle, os.path.join(out_dir, "_checkpoint"), "append", available_now)
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def current_role_skills(spark: SparkSession, out_dir: str) -> DataFrame:
    """Postings per role and skill: of all lists of a link, and of replayed batches, each skill counts once."""
    log = sinks.read_log(spark, os.path.join(out_dir, "log"), MATCH_SCHEMA)
    lists = F.collect_set(F.array_join("skills", ","))
    per_link = log.groupBy("job_link", "job_role").agg(F.array_distinct(split_commas(F.array_join(lists, ","))).alias("skills"))
    return per_link.select("job_role", F.explode("skills").alias("skill")).groupBy("job_role", "skill").agg(F.count(F.lit(1)).alias("postings"))


# --- live ranking ------------------------------------------------------------------------------------

RANKING_MIN_VOLUME = 20
RANKING_COLUMNS = ["rank", "job_role", "volume", "city_count", "company_count", "course_opportunity_score", "opportunity_label", "trend_30d"]


def start_latest_postings(spark: SparkSession, source_dir: str, out_dir: str, files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep the latest version of every posting while postings arrive, in any order.

    The state holds one version per link. A micro-batch logs the links it has rows of, each with the version
    that holds now, so an older version that arrives late logs the same one again.
    """
    arriving = clean_postings(read_feed_stream(spark, source_dir, "job_postings", files_per_trigger), keep_processed_time=True)

    def handle(batch: DataFrame, batch_id: int) -> None:
        sinks.append_batch(batch, os.path.join(out_dir, "log"), batch_id)

    return _start(latest_versions(arriving), handle, os.path.join(out_dir, "_checkpoint"), "update", available_now)


def current_ranking(spark: SparkSession, out_dir: str, min_volume: int = RANKING_MIN_VOLUME) -> DataFrame:
    """The topic ranking over the latest version of every posting that has arrived so far.

    A version takes the place of the one before in the log's current table, and with it in every count: a
    city or company that only the earlier version named is gone from its role.
    """
    fields = latest_versions(clean_postings(spark.createDataFrame([], schemas.JOB_POSTINGS), keep_processed_time=True)).schema
    return score_topics(sinks.read_latest(spark, os.path.join(out_dir, "log"), ["job_link"], fields), min_volume).select(RANKING_COLUMNS)


# --- jobs: run a stream over a table folder to completion and return its table -----------------


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def streaming_postings_ingest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the postings feed of ``base_dir`` through the cleaning step; the clean table."""
    out = new_run_dir(spark, "streaming_postings_ingest")
    _run(start_postings_ingest(spark, base_dir, out))
    return ingested_clean(spark, out)


def streaming_role_volume_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the postings feed; the running per-role counts once every row has arrived."""
    out = new_run_dir(spark, "streaming_role_volume")
    _run(start_role_volume(spark, base_dir, out))
    return current_role_volume(spark, out)


def streaming_weekly_role_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the postings feed; weekly counts per role with late rows tallied."""
    out = new_run_dir(spark, "streaming_weekly_role_counts")
    _run(start_weekly_role_counts(spark, base_dir, out))
    return current_weekly_role_counts(spark, out)


def streaming_skill_frequency_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the skills feed against the postings of ``base_dir``; running skill counts."""
    out = new_run_dir(spark, "streaming_skill_frequency")
    _run(start_skill_frequency(spark, base_dir, read_table(spark, base_dir, "job_postings"), out))
    return current_skill_frequency(spark, out)


def streaming_role_skills_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream both feeds of ``base_dir``; postings per role and skill once every row has arrived."""
    out = new_run_dir(spark, "streaming_role_skills")
    _run(start_role_skills(spark, base_dir, out))
    return current_role_skills(spark, out)


def live_ranking_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the postings feed of ``base_dir``; the topic ranking once every row has arrived."""
    out = new_run_dir(spark, "live_ranking")
    _run(start_latest_postings(spark, base_dir, out))
    return current_ranking(spark, out)
