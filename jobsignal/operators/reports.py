"""Dashboard reports over the published tables.

Filters are Column predicates built from a ``DashboardFilter`` (never spliced SQL text), so
Catalyst pushes them into the scan of the postings table. Every top-k orders by the count and then
the key, so equal counts give a stable answer.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numeric import round_half_up_scaled
from .common import top_k
from .pairs import report_skill_pieces

ALL = "All"
WEEKDAYS = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]
LABELS = ["High Opportunity", "Emerging", "Saturated"]


@dataclass(frozen=True)
class DashboardFilter:
    """Company, country and date range of the dashboard sidebar; 'All' or None drops a term.

    The upper date bound is compared at 00:00 of that day: a posting later on day ``hi`` is out,
    and a posting without a date fails once a range is set.
    """

    company: str | None = ALL
    country: str | None = ALL
    date_range: tuple[dt.date, dt.date] | None = None

    def predicate(self) -> Column:
        cond = F.lit(True)
        if self.company not in (None, ALL):
            cond = cond & (F.col("company") == F.lit(self.company))
        if self.country not in (None, ALL):
            cond = cond & (F.col("search_country") == F.lit(self.country))
        if self.date_range is not None:
            lo, hi = self.date_range
            lo_ts, hi_ts = (F.lit(day).cast("timestamp") for day in (lo, hi))
            cond = cond & (F.col("first_seen") >= lo_ts) & (F.col("first_seen") <= hi_ts)
        return cond

    def apply(self, df: DataFrame) -> DataFrame:
        return df.filter(self.predicate())


NO_FILTER = DashboardFilter()


def _count_by(df: DataFrame, key: Column | str, name: str) -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def _top_by(df: DataFrame, key: str, name: str, n: int) -> DataFrame:
    return top_k(_count_by(df, key, name), n, [F.col(name).desc(), F.col(key).asc()])


def filtered_posting_count(jobs: DataFrame, f: DashboardFilter = NO_FILTER) -> DataFrame:
    return f.apply(jobs).agg(F.count(F.lit(1)).alias("postings"))


def overview_metrics(jobs: DataFrame, f: DashboardFilter = NO_FILTER) -> DataFrame:
    return f.apply(jobs).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_distinct("company").alias("companies"),
        F.count_distinct("search_city").alias("locations"),
    )


def top_job_titles(jobs: DataFrame, f: DashboardFilter = NO_FILTER, n: int = 10) -> DataFrame:
    return _top_by(f.apply(jobs), "job_title", "listings", n)


def postings_by_weekday(spark: SparkSession, jobs: DataFrame, f: DashboardFilter = NO_FILTER) -> DataFrame:
    """All seven days Sunday..Saturday, zero when a day has no posting."""
    counts = _count_by(
        f.apply(jobs).filter(F.col("first_seen").isNotNull()).select(F.date_format("first_seen", "EEEE").alias("day_of_week")),
        "day_of_week",
        "n",
    )
    spine = spark.createDataFrame([(i + 1, d) for i, d in enumerate(WEEKDAYS)], "day_order bigint, day_of_week string")
    return (
        spine.join(counts, "day_of_week", "left")
        .select("day_order", "day_of_week", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("postings"))
        .orderBy("day_order")
    )


def postings_by_level(jobs: DataFrame, f: DashboardFilter = NO_FILTER) -> DataFrame:
    return _count_by(f.apply(jobs), "job_level", "postings").orderBy("job_level")


def top_search_cities(jobs: DataFrame, f: DashboardFilter = NO_FILTER, n: int = 10) -> DataFrame:
    return _top_by(f.apply(jobs), "search_city", "postings", n)


def day_of_month_histogram(jobs: DataFrame, f: DashboardFilter = NO_FILTER) -> DataFrame:
    dated = f.apply(jobs).filter(F.col("first_seen").isNotNull())
    return _count_by(dated.select(F.dayofmonth("first_seen").cast("bigint").alias("day")), "day", "postings").orderBy("day")


def sampled_day_of_month(jobs: DataFrame, f: DashboardFilter = NO_FILTER, sample_rows: int = 10_000) -> DataFrame:
    """Day-of-month histogram over at most ``sample_rows`` arbitrary filtered rows, the capped
    sample a chart draws its density from."""
    dated = f.apply(jobs).filter(F.col("first_seen").isNotNull()).select("first_seen").limit(sample_rows)
    return _count_by(dated.select(F.dayofmonth("first_seen").cast("bigint").alias("day")), "day", "postings").orderBy("day")


def top_search_positions(jobs: DataFrame, f: DashboardFilter = NO_FILTER, n: int = 20) -> DataFrame:
    return _top_by(f.apply(jobs), "search_position", "postings", n)


def top_companies(jobs: DataFrame, f: DashboardFilter = NO_FILTER, n: int = 10) -> DataFrame:
    return _top_by(f.apply(jobs), "company", "job_postings", n)


def overview_page(spark: SparkSession, jobs: DataFrame, f: DashboardFilter = NO_FILTER) -> DataFrame:
    """Every number of the overview page in long form: (panel, item, value).

    Without a posting that passes the filters, the metrics and weekdays remain, all 0.
    """
    metrics = overview_metrics(jobs, f)
    named = F.explode(F.array(*(F.struct(F.lit(c).alias("item"), F.col(c).alias("value")) for c in metrics.columns)))
    panels = {
        "metrics": metrics.select(named.alias("m")).select("m.item", "m.value"),
        "job_title": top_job_titles(jobs, f),
        "weekday": postings_by_weekday(spark, jobs, f).drop("day_order"),
        "job_level": postings_by_level(jobs, f),
        "city": top_search_cities(jobs, f),
        "day_of_month": day_of_month_histogram(jobs, f),
        "role": top_search_positions(jobs, f),
        "company": top_companies(jobs, f),
    }
    rows = (df.toDF("item", "value").select(F.lit(panel).alias("panel"), F.col("item").cast("string"), "value") for panel, df in panels.items())
    return reduce(DataFrame.union, rows)


def filter_companies(jobs: DataFrame, n: int = 50) -> DataFrame:
    counts = _count_by(jobs, "company", "n")
    return top_k(counts, n, [F.col("n").desc(), F.col("company").asc()], rank_col="rank").select("company", "rank")


def filter_countries(jobs: DataFrame, n: int = 50) -> DataFrame:
    counts = _count_by(jobs.filter(F.col("search_country").isNotNull()), "search_country", "n")
    return top_k(counts, n, [F.col("n").desc(), F.col("search_country").asc()], rank_col="rank").select("search_country", "rank")


def filter_date_range(jobs: DataFrame, default_start: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """First and last posting date; without any date, ``default_start`` and today."""
    agg = jobs.agg(F.min("first_seen").alias("lo"), F.max("first_seen").alias("hi"))
    return agg.select(
        F.coalesce(F.col("lo").cast("date"), F.lit(default_start)).alias("min_date"),
        F.coalesce(F.col("hi").cast("date"), F.current_date()).alias("max_date"),
    )


def known_countries(jobs: DataFrame) -> DataFrame:
    return (
        jobs.select("search_country")
        .filter(F.col("search_country").isNotNull() & (F.col("search_country") != "Unknown"))
        .distinct()
        .orderBy("search_country")
    )


def skill_frequency_raw(jobs: DataFrame, n: int = 25) -> DataFrame:
    """Most frequent skill texts of the published skills strings (no noise rule)."""
    tokens = jobs.select(F.explode(report_skill_pieces(F.col("skills_norm"))).alias("skill"))
    return _top_by(tokens, "skill", "count", n)


def top_skills_in_category(jobs: DataFrame, category: str | None = None, n: int = 20) -> DataFrame:
    """The most frequent skills of one category, of all postings (``ALL``), or by default of both: one list
    for every choice of the page. Skills are counted once per category; 'All' adds these counts up."""
    if category not in (None, ALL):
        jobs = jobs.filter(F.col("category") == category)
    pieces = jobs.select("category", F.explode(report_skill_pieces(F.col("skills_norm"))).alias("skill"))
    counts = pieces.groupBy("category", "skill").agg(F.count(F.lit(1)).alias("n"))
    choices = {None: F.array(F.lit(ALL), F.col("category")), ALL: F.array(F.lit(ALL))}.get(category, F.array("category"))
    listed = counts.select(F.explode(choices).alias("category"), "skill", "n").filter("category is not null")
    summed = listed.groupBy("category", "skill").agg(F.sum("n").alias("count"))
    best = Window.partitionBy("category").orderBy(F.col("count").desc(), F.col("skill").asc())
    return summed.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= n).drop("place")


def posting_categories(jobs: DataFrame) -> DataFrame:
    return jobs.select("category").filter(F.col("category").isNotNull()).distinct().orderBy("category")


# ---------------------------------------------------------------------------------------------
# Opportunity page: reports on the ranked topics (one row per role) and the skill theme map.


def ranking_totals(ranked: DataFrame) -> DataFrame:
    label = F.col("opportunity_label")
    return ranked.agg(
        F.coalesce(F.sum("volume"), F.lit(0)).cast("bigint").alias("total_jobs"),
        F.count(F.lit(1)).alias("total_topics"),
        F.count_if(label == LABELS[0]).alias("high_opp"),
        F.count_if(label == LABELS[1]).alias("emerging"),
        F.count_if(label == LABELS[2]).alias("saturated"),
    )


def top_mapped_skills(theme_map: DataFrame, n: int = 50) -> DataFrame:
    return top_k(theme_map.select("skill", "skill_count"), n, [F.col("skill_count").desc(), F.col("skill").asc()])


RANKING_COLUMNS = [
    "rank", "job_role", "course_opportunity_score", "opportunity_label", "volume", "salary_proxy",
    "breadth_score", "trend_30d",
]


def filtered_topic_rankings(ranked: DataFrame, jobs: DataFrame, label: str = ALL, country: str = ALL, top_n: int = 50) -> DataFrame:
    """Ranked topics by label and by a country where the role is posted."""
    out = ranked
    if label != ALL:
        out = out.filter(F.col("opportunity_label") == F.lit(label))
    if country != ALL:
        roles = jobs.filter(F.col("search_country") == F.lit(country)).select(F.col("search_position").alias("job_role"))
        out = out.join(roles, "job_role", "left_semi")
    return top_k(out.select(RANKING_COLUMNS), top_n, [F.col("rank").asc()])


def top_topics_by_score(ranked: DataFrame, n: int = 50) -> DataFrame:
    cols = ["job_role", "course_opportunity_score", "opportunity_label"]
    return top_k(ranked, n, [F.col("course_opportunity_score").desc(), F.col("job_role").asc()]).select(cols)


def volume_vs_salary(ranked: DataFrame, n: int = 100) -> DataFrame:
    cols = ["job_role", "volume", "salary_proxy", "breadth_score", "opportunity_label"]
    return top_k(ranked, n, [F.col("volume").desc(), F.col("job_role").asc()]).select(cols)


def trend_leaders(ranked: DataFrame, n: int = 50) -> DataFrame:
    return top_k(ranked, n, [F.col("trend_30d").desc(), F.col("job_role").asc()]).select("job_role", "trend_30d")


def like_pattern(search: str) -> str:
    """'%search%' for LIKE, where '%' and '_' in ``search`` stay wildcards and nothing escapes.

    Spark's LIKE treats backslash as an escape, so a literal backslash is doubled.
    """
    return "%" + search.lower().replace("\\", "\\\\") + "%"


def job_explorer(ranked: DataFrame, search: str = "", label: str = ALL, limit: int = 200) -> DataFrame:
    out = ranked
    if search:
        out = out.filter(F.lower(F.col("job_role")).like(like_pattern(search)))
    if label != ALL:
        out = out.filter(F.col("opportunity_label") == F.lit(label))
    return top_k(out.select(RANKING_COLUMNS), limit, [F.col("rank").asc()])


def label_rollup(ranked: DataFrame) -> DataFrame:
    return ranked.groupBy("opportunity_label").agg(
        F.count(F.lit(1)).alias("n_topics"),
        round_half_up_scaled(F.avg("course_opportunity_score"), 1).alias("avg_score"),
        F.sum("volume").cast("bigint").alias("total_postings"),
    ).orderBy(F.col("avg_score").desc(), F.col("opportunity_label"))


def confident_skill_themes(theme_map: DataFrame, min_conf: float = 0.6, n: int = 300) -> DataFrame:
    kept = theme_map.filter(F.col("ml_confidence") >= F.lit(min_conf))
    return top_k(kept, n, [F.col("skill_count").desc(), F.col("skill").asc()]).select("skill", "skill_count", "ml_theme", "ml_confidence")


def theme_counts(theme_map: DataFrame, min_conf: float = 0.6) -> DataFrame:
    kept = theme_map.filter(F.col("ml_confidence") >= F.lit(min_conf))
    return kept.groupBy("ml_theme").agg(
        F.count(F.lit(1)).alias("n_skills"), F.sum("skill_count").cast("bigint").alias("total_mentions")
    ).orderBy(F.col("total_mentions").desc(), F.col("ml_theme"))


def theme_mix_page(jobs: DataFrame, ranked: DataFrame, theme_map: DataFrame) -> DataFrame:
    """Mentions per (ranked role, learned theme) from the published skills strings.

    The theme map is bounded by its ``top_n`` parameter and broadcast; postings are first reduced
    to ranked roles with a non-empty skills string.
    """
    rows = jobs.filter(F.col("skills_norm").isNotNull() & (F.col("skills_norm") != "")).join(
        ranked.select(F.col("job_role").alias("search_position")), "search_position", "left_semi"
    )
    pieces = F.transform(F.split(F.col("skills_norm"), ",", -1), lambda x: F.lower(F.trim(x)))
    tokens = rows.select(F.col("search_position").alias("job_role"), F.explode(pieces).alias("skill"))
    per_token = tokens.groupBy("job_role", "skill").agg(F.count(F.lit(1)).alias("n"))
    mapped = per_token.join(F.broadcast(theme_map.select("skill", "ml_theme")), "skill", "inner")
    return mapped.groupBy("job_role", "ml_theme").agg(F.sum("n").cast("bigint").alias("mention_count"))
