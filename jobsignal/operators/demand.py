"""Skill demand by region and by role: which skills the postings of a state or a role ask for.

Tokens stream past a hash table of their links' states or roles and are counted right there per
(state, skill) or (role, skill). There are few such groups, so a task's memory follows the links
it looks up, not the mentions: those are neither sorted nor grouped by link, nor moved a second
time. The per-group top ``n`` is a
``row_number() <= n`` that Spark plans as a window group limit before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import round_half_even
from . import trend
from .topics import window_flags

TOP_SKILLS = 10


def _of_links(tokens: DataFrame, links: DataFrame) -> DataFrame:
    """Every mention with each row of ``links`` (distinct rows) that has its link."""
    return tokens.select("job_link", "skill").join(links.hint("shuffle_hash"), "job_link")


def _top_per_group(counts: DataFrame, group: str, n: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(group).orderBy(F.col("mentions").desc(), F.col("skill")))
    return counts.withColumn("rank", rank.cast("bigint")).filter(F.col("rank") <= n)


def skill_demand_by_state(tokens: DataFrame, parsed_locations: DataFrame, n: int = TOP_SKILLS) -> DataFrame:
    """Per parsed state, its ``n`` most mentioned skills over the skill rows of its postings.

    A link counts once per state it is posted in, however many posting rows repeat it.
    """
    link_states = parsed_locations.filter(F.col("state") != "").select("job_link", "state").distinct()
    counts = (
        _of_links(tokens, link_states)
        .groupBy("state", "skill")
        .agg(F.count(F.lit(1)).alias("mentions"))
    )
    return _top_per_group(counts, "state", n).select("state", "skill", "mentions", "rank")


def role_top_skills(tokens: DataFrame, clean: DataFrame, ranked: DataFrame, n: int = TOP_SKILLS) -> DataFrame:
    """Per ranked role, its ``n`` most mentioned skills over the skill rows of its postings."""
    link_roles = (
        clean.select("job_link", F.col("search_position").alias("job_role"))
        .join(ranked.select("job_role"), "job_role", "left_semi")
        .distinct()
    )
    counts = (
        _of_links(tokens, link_roles)
        .groupBy("job_role", "skill")
        .agg(F.count(F.lit(1)).alias("mentions"))
    )
    return _top_per_group(counts, "job_role", n).select("job_role", "skill", "mentions", "rank")


def company_concentration(clean: DataFrame, top: int = 3) -> DataFrame:
    """Per role, how concentrated its postings are among employers.

    volume and companies (distinct, 'Unknown' counts as one); top1_share and top_share (the ``top``
    largest employers' share of the volume); hhi, the Herfindahl index (sum of squared employer
    shares, 1.0 when one employer posts everything). Postings are counted per (role, company)
    first, a partial aggregation that absorbs a hot employer; the top employers per role come from
    a window group limit, the index from one more aggregation - no per-role list is collected.
    """
    per = clean.groupBy(F.col("search_position").alias("job_role"), "company").agg(F.count(F.lit(1)).alias("n"))
    stats = per.groupBy("job_role").agg(
        F.sum("n").cast("bigint").alias("volume"),
        F.count(F.lit(1)).alias("companies"),
        F.max("n").alias("_top1"),
        F.sum(F.col("n").cast("double") * F.col("n")).alias("_sq"),
    )
    rank = F.row_number().over(Window.partitionBy("job_role").orderBy(F.col("n").desc(), F.col("company")))
    tops = per.withColumn("_r", rank).filter(F.col("_r") <= top).groupBy("job_role").agg(F.sum("n").alias("_topn"))
    vol = F.col("volume").cast("double")
    return stats.join(tops, "job_role").select(
        "job_role",
        "volume",
        "companies",
        round_half_even(F.col("_top1") / vol, 4).alias("top1_share"),
        round_half_even(F.col("_topn") / vol, 4).alias("top_share"),
        round_half_even(F.col("_sq") / (vol * vol), 4).alias("hhi"),
    )


def role_skill_gap(tokens: DataFrame, clean: DataFrame, ranked: DataFrame, n: int = TOP_SKILLS) -> DataFrame:
    """Per ranked role, the ``n`` skills whose share of skill mentions rose most between the two
    latest 30-day windows (the windows of the 30-day trend), the skill-level view of that trend.

    share_recent / share_before = the skill's mentions over all mentions of the role's postings
    first seen in that window (0 when absent); share_change = their difference.
    """
    flagged = window_flags(clean).join(ranked.select(F.col("job_role").alias("search_position")), "search_position", "left_semi")
    link_windows = (
        flagged.select(
            "job_link",
            F.col("search_position").alias("job_role"),
            F.when(F.col("_w1"), F.lit(1)).when(F.col("_w0"), F.lit(0)).alias("window"),
        )
        .filter(F.col("window").isNotNull())
        .distinct()
    )
    mentions = (
        _of_links(tokens, link_windows)
        .groupBy("job_role", "skill")
        .agg(
            F.count_if(F.col("window") == 1).alias("m1"),
            F.count_if(F.col("window") == 0).alias("m0"),
        )
    )
    role = Window.partitionBy("job_role")
    t1, t0 = F.sum("m1").over(role), F.sum("m0").over(role)
    shares = mentions.select(
        "job_role",
        "skill",
        round_half_even(F.when(t1 > 0, F.col("m1") / t1).otherwise(F.lit(0.0)), 4).alias("share_recent"),
        round_half_even(F.when(t0 > 0, F.col("m0") / t0).otherwise(F.lit(0.0)), 4).alias("share_before"),
    ).withColumn("share_change", round_half_even(F.col("share_recent") - F.col("share_before"), 4))
    rank = F.row_number().over(Window.partitionBy("job_role").orderBy(F.col("share_change").desc(), F.col("skill")))
    return shares.withColumn("rank", rank.cast("bigint")).filter(F.col("rank") <= n)


def skill_weekly_mentions(tokens: DataFrame, clean: DataFrame) -> DataFrame:
    """Mentions per (skill, Monday of the week a posting was first seen), numbered per skill.

    A link counts once per week it was seen in, however many posting rows repeat it.
    """
    link_weeks = (
        clean.filter(F.col("first_seen").isNotNull())
        .select("job_link", F.date_trunc("week", F.col("first_seen")).cast("date").alias("week_start"))
        .distinct()
    )
    weekly = (
        _of_links(tokens, link_weeks)
        .groupBy("skill", "week_start")
        .agg(F.count(F.lit(1)).alias("mentions"))
    )
    idx = F.row_number().over(Window.partitionBy("skill").orderBy("week_start")) - 1
    return weekly.withColumn("week_index", idx.cast("bigint"))


def skill_trend_forecast(tokens: DataFrame, clean: DataFrame, forecast_weeks: int = trend.FORECAST_WEEKS) -> DataFrame:
    """Weekly trend of each skill's mentions: slope, r2, forecast and label, fitted exactly like
    the role trends (the series are handed to the same fit under the role column names)."""
    weekly = skill_weekly_mentions(tokens, clean).select(
        F.col("skill").alias("job_role"), "week_start", F.col("mentions").alias("postings"), "week_index"
    )
    fitted = trend.role_trend_forecast(weekly, forecast_weeks)
    return fitted.withColumnRenamed("job_role", "skill")


def skill_forecast_horizons(tokens: DataFrame, clean: DataFrame, horizons: tuple[int, ...] = (4, 8, 12)) -> DataFrame:
    """Forecast mentions of each skill over several horizons from one weekly fit.

    A mention counts in the week its link was first seen; mentions of links without a date are
    left out, and skills with too few mentions or weeks have no forecast.
    """
    first = clean.groupBy("job_link").agg(F.min("first_seen").alias("first_seen")).filter("first_seen IS NOT NULL")
    weeks = first.select("job_link", F.date_trunc("week", "first_seen").alias("week_start"))
    weekly = _of_links(tokens, weeks).groupBy(F.col("skill").alias("job_role"), "week_start").agg(F.count(F.lit(1)).alias("postings"))
    week = F.row_number().over(Window.partitionBy("job_role").orderBy("week_start")) - 1
    fit = trend.trend_fit(weekly.withColumn("week_index", week.cast("bigint")))
    sums = (F.when(F.col("enough"), F.round(trend.forecast_sum(h), 6)).alias(f"forecast_{h}w") for h in horizons)
    return fit.select(F.col("job_role").alias("skill"), *sums)
