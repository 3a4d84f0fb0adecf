"""The topic ranking as it stood at each month's end.

Counts up to a month are running sums over (role, month) rows. A distinct count is a running sum too: a
city or an employer counts for a role from the month in which it first appears there. So the postings
are read once, however many months there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .topics import rank_topics

MIN_VOLUME = 20
RUNNING = ["volume", "remote_count", "hybrid_count", "senior_count", "city_count", "company_count"]


def monthly_changes(dated: DataFrame) -> DataFrame:
    """Per (job_role, month): postings of each kind, and cities and companies new to the role."""
    role = F.col("search_position").alias("job_role")
    month = F.trunc("first_seen", "month").alias("month")
    counts = dated.groupBy(role, month).agg(
        F.count(F.lit(1)).alias("volume"),
        F.count_if(F.col("job_type") == "Remote").alias("remote_count"),
        F.count_if(F.col("job_type") == "Hybrid").alias("hybrid_count"),
        F.count_if(F.col("job_level") == "Mid senior").alias("senior_count"),
    )
    values = F.inline(F.array(*(F.struct(F.lit(k).alias("kind"), F.col(c).alias("value")) for k, c in (("city", "search_city"), ("company", "company")))))
    seen = dated.select(role, month, values).filter("value is not null").groupBy("job_role", "kind", "value").agg(F.min("month").alias("month"))
    new = seen.groupBy("job_role", "month").agg(*(F.count_if(F.col("kind") == k).alias(f"{k}_count") for k in ("city", "company")))
    return counts.join(new, ["job_role", "month"], "left").fillna(0)


def ranking_history(clean: DataFrame, min_volume: int = MIN_VOLUME) -> DataFrame:
    """One row per month's end and role ranked then: as_of, rank, job_role, volume, score, label, and
    rank_change against the month before (positive for a rise, null if it wasn't ranked)."""
    dated = clean.filter(F.col("first_seen").isNotNull())
    changes = monthly_changes(dated)
    months = dated.agg(F.array_sort(F.collect_set(F.trunc("first_seen", "month")))).scalar()
    # Months without a posting of the role carry its counts on.
    began = changes.groupBy("job_role").agg(F.min("month").alias("began"))
    spine = began.select("job_role", "began", F.posexplode(months).alias("snapshot", "month")).filter("month >= began").drop("began")
    so_far = Window.partitionBy("job_role").orderBy("month")
    topics = spine.join(changes, ["job_role", "month"], "left").select(
        "job_role", "snapshot", "month", *(F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in RUNNING)
    )
    ranked = rank_topics(topics.filter(F.col("volume") >= min_volume), "snapshot")
    by_role = Window.partitionBy("job_role").orderBy("snapshot")
    follows = F.lag("snapshot").over(by_role) == F.col("snapshot") - 1
    return ranked.select(
        F.last_day("month").alias("as_of"), "rank", "job_role", "volume", "course_opportunity_score", "opportunity_label",
        F.when(follows, F.lag("rank").over(by_role) - F.col("rank")).alias("rank_change"),
    )
