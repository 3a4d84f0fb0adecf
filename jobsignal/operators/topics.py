"""Job roles as course topics: per-role aggregate, 30-day change, scores, ranks and breakdowns.

Everything before the volume floor is one distributed aggregation over the postings (with
map-side partial aggregation, so a hot role costs no more than any other). After the floor the
table has one row per role - bounded by the role vocabulary, a few hundred to a few thousand rows
- so min-max scaling and ranking use global windows on that small table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import round_half_even, round_half_even_scaled
from ..functions.themes import OTHER_THEME, SeedKeywords, seed_theme
from ..functions.text import is_na_text
from .skills import cell_tokens

# Scoring weights and thresholds of the opportunity score.
MIN_VOLUME = 2000
SALARY_WEIGHTS = {"remote_rate": 0.40, "senior_rate": 0.35, "hybrid_rate": 0.25}
BREADTH_WEIGHTS = {"city_count": 0.5, "company_count": 0.5}
SCORE_WEIGHTS = {"volume_score": 0.40, "salary_score": 0.35, "breadth_score": 0.25}
HIGH_OPPORTUNITY = 60.0
EMERGING = 40.0
TREND_WINDOW_DAYS = 30

AGGREGATE_COLUMNS = [
    "job_role", "volume", "remote_count", "hybrid_count", "senior_count", "city_count",
    "company_count", "country_count", "last_seen",
]
SCORE_COLUMNS = [
    "rank", "job_role", "volume", "remote_count", "hybrid_count", "senior_count", "city_count",
    "company_count", "country_count", "last_seen", "remote_rate", "hybrid_rate", "senior_rate",
    "salary_proxy", "log_volume", "volume_score", "salary_score", "breadth_score",
    "course_opportunity_score", "opportunity_label", "trend_30d",
]


def _topic_aggs() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("volume"),
        F.count_if(F.col("job_type") == "Remote").alias("remote_count"),
        F.count_if(F.col("job_type") == "Hybrid").alias("hybrid_count"),
        F.count_if(F.col("job_level") == "Mid senior").alias("senior_count"),
        F.count_distinct("search_city").alias("city_count"),
        F.count_distinct("company").alias("company_count"),
        F.count_distinct("search_country").alias("country_count"),
        F.max("first_seen").alias("last_seen"),
    ]


def _window_flags(clean: DataFrame) -> DataFrame:
    """Mark rows of the last 30 days (w1) and the 30 days before (w0), anchored on the latest date.

    The anchor is one scalar subquery (a partial max over the date column), so no cross join and
    no round trip through the Spark driver; each row's age against it decides both windows. With
    no date at all both flags are false.
    """
    anchor = clean.select(F.max("first_seen")).scalar()
    age = F.unix_micros(anchor) - F.unix_micros(F.col("first_seen"))
    span = TREND_WINDOW_DAYS * 86_400 * 1_000_000
    return clean.withColumn("_age", age).select(
        "*",
        F.coalesce(F.col("_age") <= span, F.lit(False)).alias("_w1"),
        F.coalesce((F.col("_age") > span) & (F.col("_age") <= 2 * span), F.lit(False)).alias("_w0"),
    ).drop("_age")


def window_flags(clean: DataFrame) -> DataFrame:
    """Cleaned postings with ``_w1`` (last 30 days) and ``_w0`` (the 30 days before) flags."""
    return _window_flags(clean)


def _trend(c1: Column, c0: Column) -> Column:
    """c1 - c0 when the role appears in both windows, else 0 (a role new to the last window gets 0)."""
    return F.when((c1 > 0) & (c0 > 0), (c1 - c0).cast("double")).otherwise(F.lit(0.0))


def topic_aggregate(clean: DataFrame) -> DataFrame:
    """Per role: postings, remote/hybrid/senior counts, distinct cities/companies/countries, last date."""
    return clean.groupBy(F.col("search_position").alias("job_role")).agg(*_topic_aggs()).select(AGGREGATE_COLUMNS)


def role_trend_30d(clean: DataFrame) -> DataFrame:
    """Per role: postings in the last 30 days (c1), in the 30 days before (c0) and the change."""
    flagged = _window_flags(clean)
    agg = flagged.groupBy(F.col("search_position").alias("job_role")).agg(
        F.count_if("_w1").alias("c1"), F.count_if("_w0").alias("c0")
    )
    return agg.select("job_role", "c1", "c0", _trend(F.col("c1"), F.col("c0")).alias("trend_30d"))


def _minmax(c: str, *by: str) -> Column:
    """(x - min) / (max - min) * 100 over all rows of the (small) topic table, or over those with the same
    ``by``; 0 when flat."""
    w = Window.partitionBy(*by)
    lo, hi = F.min(c).over(w), F.max(c).over(w)
    return F.when(hi.isNull() | (hi == lo), F.lit(0.0)).otherwise((F.col(c) - lo) / (hi - lo) * 100.0)


def opportunity_label(score: Column) -> Column:
    return (
        F.when(score >= HIGH_OPPORTUNITY, F.lit("High Opportunity"))
        .when(score >= EMERGING, F.lit("Emerging"))
        .otherwise(F.lit("Saturated"))
    )


def score_topics(clean: DataFrame, min_volume: int = MIN_VOLUME) -> DataFrame:
    """Score and rank roles with at least ``min_volume`` postings as course opportunities.

    One aggregation computes the topic counts and both 30-day windows; the floor is applied
    before scaling, as the scores are relative to the kept roles only.
    """
    flagged = _window_flags(clean)
    topics = (
        flagged.groupBy(F.col("search_position").alias("job_role"))
        .agg(*_topic_aggs(), F.count_if("_w1").alias("_c1"), F.count_if("_w0").alias("_c0"))
        .filter(F.col("volume") >= min_volume)
    )
    return rank_topics(topics.withColumn("trend_30d", _trend(F.col("_c1"), F.col("_c0")))).select(SCORE_COLUMNS)


def rank_topics(topics: DataFrame, *by: str) -> DataFrame:
    """Add rates, scores, label and rank to topics with their counts, each value of ``by`` ranked for itself."""
    vol = F.col("volume")
    rated = topics.select(
        "*",
        (F.col("remote_count") / vol).alias("remote_rate"),
        (F.col("hybrid_count") / vol).alias("hybrid_rate"),
        (F.col("senior_count") / vol).alias("senior_rate"),
        F.log1p(vol.cast("double")).alias("log_volume"),
    ).withColumn(
        "salary_proxy",
        sum((F.col(c) * w for c, w in SALARY_WEIGHTS.items()), F.lit(0.0)),
    )
    scored = (
        rated.withColumn("volume_score", _minmax("log_volume", *by))
        .withColumn("salary_score", _minmax("salary_proxy", *by))
        .withColumn("breadth_score", sum((_minmax(c, *by) * w for c, w in BREADTH_WEIGHTS.items()), F.lit(0.0)))
    )
    score = round_half_even_scaled(sum((F.col(c) * w for c, w in SCORE_WEIGHTS.items()), F.lit(0.0)), 1)
    labelled = scored.withColumn("course_opportunity_score", score).withColumn(
        "opportunity_label", opportunity_label(F.col("course_opportunity_score"))
    )
    best_first = Window.partitionBy(*by).orderBy(F.col("course_opportunity_score").desc(), F.col("job_role").asc())
    return labelled.withColumn("rank", F.row_number().over(best_first).cast("bigint"))


def topic_breakdown(clean: DataFrame, ranked: DataFrame, dimension: str) -> DataFrame:
    """Postings per (ranked role, ``dimension``) value.

    Counts are aggregated first and only then restricted to ranked roles, so the semi join sees
    one row per (role, value) instead of one per posting.
    """
    counts = clean.groupBy(F.col("search_position").alias("job_role"), F.col(dimension)).agg(
        F.count(F.lit(1)).alias("volume")
    )
    return counts.join(ranked.select("job_role"), "job_role", "left_semi").select("job_role", dimension, "volume")


MAX_LINKS_PER_ROLE = 2000
# Hash buckets a role's rows are split into before its first links are taken, and how many of them are
# merged at a time.
LINK_BUCKETS, LINK_FAN_IN = 64, 8


def first_links_per_role(
    clean: DataFrame, ranked: DataFrame, max_links: int = MAX_LINKS_PER_ROLE, buckets: int = LINK_BUCKETS
) -> DataFrame:
    """Per ranked role its first ``max_links`` posting rows by link; ``slot`` numbers them.

    A hot role may hold a large share of all rows, so the top-k runs as a tree: first the ``max_links``
    smallest links within each (role, hash bucket of the link), spread over ``buckets`` tasks; then
    ``LINK_FAN_IN`` buckets at a time are merged into one, until one is left. However many buckets there
    are, a merge sees ``LINK_FAN_IN * max_links`` rows at most. The result is exact: a row among a role's
    first k is also among the first k of each of its buckets.
    """
    rows = clean.select(F.col("search_position").alias("job_role"), "job_link").join(
        ranked.select("job_role"), "job_role", "left_semi"
    )
    place = F.row_number().over(Window.partitionBy("job_role", "_bucket").orderBy("job_link")).cast("bigint")
    first = rows.withColumn("_bucket", F.pmod(F.xxhash64("job_link"), F.lit(buckets)))
    while True:
        first = first.withColumn("slot", place).filter(F.col("slot") <= max_links)
        if buckets == 1:
            return first.select("job_role", "job_link", "slot")
        buckets = -(-buckets // LINK_FAN_IN)
        first = first.withColumn("_bucket", F.floor(F.col("_bucket") / LINK_FAN_IN))


def picked_link_roles(first_links: DataFrame) -> DataFrame:
    """Each picked link once, owned by the greatest role that picked it."""
    return first_links.groupBy("job_link").agg(F.max("job_role").alias("job_role"))


def role_skill_mentions(linked_skills: DataFrame, first_links: DataFrame, count_missing_cells: bool = True) -> DataFrame:
    """Mentions per (role, token) over the skill rows of each role's picked links.

    With ``count_missing_cells`` (the published behaviour), a row whose cell is missing text
    counts one mention with a null token, themed as ``OTHER_THEME``; without it such rows add
    nothing. Tokens are aggregated before theming so themes are computed per distinct
    (role, token), not per mention.
    """
    rows = linked_skills.join(picked_link_roles(first_links), "job_link", "inner")
    missing = F.array(F.lit(None).cast("string")) if count_missing_cells else F.array().cast("array<string>")
    toks = F.when(is_na_text(F.col("job_skills")), missing).otherwise(cell_tokens(F.col("job_skills")))
    return (
        rows.select("job_role", F.explode(toks).alias("token"))
        .groupBy("job_role", "token")
        .agg(F.count(F.lit(1)).alias("mentions"))
    )


def _theme_shares(themed: DataFrame) -> DataFrame:
    per_theme = themed.groupBy("job_role", "skill_theme").agg(F.sum("mentions").cast("bigint").alias("skill_mentions"))
    total = F.sum("skill_mentions").over(Window.partitionBy("job_role"))
    return per_theme.withColumn("share", round_half_even(F.col("skill_mentions") / total, 4)).select(
        "job_role", "skill_theme", "skill_mentions", "share"
    )


def topic_theme_mix_rules(mentions: DataFrame, seeds: SeedKeywords) -> DataFrame:
    """Share of mentions per seed theme for each role."""
    theme = F.when(F.col("token").isNull(), F.lit(OTHER_THEME)).otherwise(seed_theme(F.col("token"), seeds))
    return _theme_shares(mentions.withColumn("skill_theme", theme))


def topic_theme_mix(mentions: DataFrame, theme_map: DataFrame, seeds: SeedKeywords) -> DataFrame:
    """Share of mentions per theme for each role, learned theme first, seed label as fallback.

    ``theme_map`` holds at most its ``top_n`` skills, a bound set by parameter, so it is broadcast.
    """
    mapped = mentions.join(
        F.broadcast(theme_map.select(F.col("skill").alias("token"), "ml_theme")), "token", "left"
    )
    rule = F.when(F.col("token").isNull(), F.lit(OTHER_THEME)).otherwise(seed_theme(F.col("token"), seeds))
    return _theme_shares(mapped.withColumn("skill_theme", F.coalesce(F.col("ml_theme"), rule)))


def role_theme_mix_full(mentions: DataFrame, theme_map: DataFrame, seeds: SeedKeywords) -> DataFrame:
    """Mentions and share of every theme for each role, seed label first, learned theme as fallback.

    Every role has one row per theme, zeros included; ``seeded_mentions`` are those that a seed
    keyword decides.
    """
    seeded = F.when(F.col("token").isNull(), F.lit(OTHER_THEME)).otherwise(seed_theme(F.col("token"), seeds))
    themed = (
        mentions.join(theme_map.select(F.col("skill").alias("token"), "ml_theme"), "token", "left")
        .withColumn("seeded", seeded)
        .withColumn("theme", F.when(F.col("seeded") != OTHER_THEME, F.col("seeded")).otherwise(F.coalesce("ml_theme", F.lit(OTHER_THEME))))
    )

    def counted(column: str, theme: str) -> Column:
        return F.sum(F.when(F.col(column) == theme, F.col("mentions")).otherwise(0))

    per_theme = F.array(
        *(
            F.struct(
                F.lit(theme).alias("skill_theme"),
                (F.lit(0).cast("bigint") if theme == OTHER_THEME else counted("seeded", theme)).alias("seeded_mentions"),
                counted("theme", theme).alias("skill_mentions"),
            )
            for theme in (*(t for t in seeds.themes if t != OTHER_THEME), OTHER_THEME)
        )
    )
    roles = themed.groupBy("job_role").agg(F.sum("mentions").alias("role_mentions"), per_theme.alias("themes"))
    rows = roles.select("job_role", "role_mentions", F.explode("themes").alias("t"))
    share = round_half_even(F.col("t.skill_mentions") / F.col("role_mentions"), 4).alias("share")
    return rows.select("job_role", "t.skill_theme", "role_mentions", "t.seeded_mentions", "t.skill_mentions", share)
