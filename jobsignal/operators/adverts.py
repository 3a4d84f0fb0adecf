"""Vacancies: the postings with which an employer advertises the same job again and again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import normalise

MAX_GAP_DAYS = 30
JOB = ["company", "job_title", "job_location"]


def vacancies(clean: DataFrame, max_gap_days: int = MAX_GAP_DAYS) -> DataFrame:
    """One row per vacancy: company, title and place in normal form, its first and last day and its postings.

    Postings that agree in all three texts advertise one job; a gap of more than ``max_gap_days`` days
    between two of them starts a new vacancy. Postings without a date, company, title or place are left
    out. Only a job's distinct days are put in order, so a job with very many postings stays a small group.
    """
    dated = clean.filter(F.col("first_seen").isNotNull())
    adverts = dated.select(*(normalise(F.col(c)).alias(c) for c in JOB), F.to_date("first_seen").alias("day"), "job_link")
    for c in JOB:
        adverts = adverts.filter(~F.col(c).isin("", "unknown"))
    adverts = adverts.distinct()
    in_order = Window.partitionBy(*JOB).orderBy("day")
    gap = F.date_diff("day", F.lag("day").over(in_order))
    days = adverts.select(*JOB, "day").distinct().withColumn("starts", F.when(gap.isNull() | (gap > max_gap_days), F.col("day")))
    days = days.select(*JOB, "day", F.max("starts").over(in_order).alias("opened"))
    # A link scraped on several days of a vacancy is one posting.
    links = adverts.join(days, [*JOB, "day"]).groupBy(*JOB, "opened", "job_link").agg(F.max("day").alias("day"))
    return links.groupBy(*JOB, "opened").agg(F.max("day").alias("last_posted"), F.count(F.lit(1)).alias("postings"))
