"""Weekly posting trends per role: weekly counts, a least-squares line, labels and forecasts.

A role's weekly series has at most one point per week (26 over the data's span), so after the
distributed weekly count the fit is one more aggregation per role with Spark's ``regr_*``
aggregates; the forecast sum is an ``aggregate`` over ``sequence(1, N)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import round_half_even

FORECAST_WEEKS = 8
MIN_WEEKS = 4
R2_THRESHOLD = 0.30
SLOPE_THRESHOLD = 1.0
INSUFFICIENT = "Insufficient data"


def weekly_role_counts(clean: DataFrame) -> DataFrame:
    """Postings per (role, Monday of the week); ``week_index`` numbers the non-empty weeks 0, 1 ..."""
    weekly = (
        clean.filter(F.col("first_seen").isNotNull())
        .groupBy(
            F.col("search_position").alias("job_role"),
            F.date_trunc("week", F.col("first_seen")).cast("date").alias("week_start"),
        )
        .agg(F.count(F.lit(1)).alias("postings"))
    )
    idx = F.row_number().over(Window.partitionBy("job_role").orderBy("week_start")) - 1
    return weekly.withColumn("week_index", idx.cast("bigint"))


def trend_fit(weekly: DataFrame, min_weeks: int = MIN_WEEKS) -> DataFrame:
    """Unrounded least-squares fit per role with its sufficiency flag.

    Columns: job_role, slope, intercept, r2 (1 - residual / total sum of squares, clipped to
    [0, 1], 0 for a flat series), x_last, enough (at least 3*min_weeks dated rows and min_weeks
    weeks). Sums are taken over centred values, and residuals from the fitted line, all as
    window aggregates over one partitioning by role, then one aggregation on that partitioning.
    """
    role = Window.partitionBy("job_role")
    y = F.col("postings").cast("double")
    x = F.col("week_index").cast("double")
    centred = weekly.select(
        "job_role", "postings", "week_index", x.alias("x"), y.alias("y"),
        (x - F.avg(x).over(role)).alias("dx"), (y - F.avg(y).over(role)).alias("dy"),
        F.avg(x).over(role).alias("xm"), F.avg(y).over(role).alias("ym"),
    )
    # A single-week series has no spread in x: the slope is null and the role is insufficient.
    slope = F.try_divide(F.sum(F.col("dx") * F.col("dy")).over(role), F.sum(F.col("dx") * F.col("dx")).over(role))
    fitted = centred.withColumn("slope", slope).withColumn("intercept", F.col("ym") - F.col("slope") * F.col("xm"))
    resid = F.col("y") - (F.col("slope") * F.col("x") + F.col("intercept"))
    fit = fitted.groupBy("job_role").agg(
        F.sum("postings").alias("n_rows"),
        F.count(F.lit(1)).alias("n_weeks"),
        F.first("slope").alias("slope"),
        F.first("intercept").alias("intercept"),
        F.sum(resid * resid).alias("ss_res"),
        F.sum(F.col("dy") * F.col("dy")).alias("ss_tot"),
        F.max("week_index").alias("x_last"),
    )
    r2 = F.when(
        F.col("ss_tot") > 0, F.least(F.lit(1.0), F.greatest(F.lit(0.0), 1 - F.try_divide(F.col("ss_res"), F.col("ss_tot"))))
    ).otherwise(F.lit(0.0))
    enough = (F.col("n_rows") >= 3 * min_weeks) & (F.col("n_weeks") >= min_weeks) & F.col("slope").isNotNull()
    return fit.select("job_role", "slope", "intercept", r2.alias("r2"), "x_last", enough.alias("enough"))


def forecast_sum(weeks: int) -> Column:
    """Sum over the next ``weeks`` weeks of the fitted line, each week floored at 0."""
    steps = F.sequence(F.lit(1), F.lit(weeks))
    return F.aggregate(
        steps,
        F.lit(0.0),
        lambda acc, k: acc + F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope") * (F.col("x_last") + k)),
    )


def trend_label(slope: Column, r2: Column) -> Column:
    return (
        F.when((slope > SLOPE_THRESHOLD) & (r2 >= R2_THRESHOLD), F.lit("Growing"))
        .when((slope < -SLOPE_THRESHOLD) & (r2 >= R2_THRESHOLD), F.lit("Declining"))
        .otherwise(F.lit("Stable"))
    )


def role_trend_forecast(weekly: DataFrame, forecast_weeks: int = FORECAST_WEEKS, min_weeks: int = MIN_WEEKS) -> DataFrame:
    """Per role: slope and r2 (3 decimals), the ``forecast_weeks`` forecast and a trend label."""
    fit = trend_fit(weekly, min_weeks)
    ok = F.col("enough")
    none = F.lit(None).cast("double")
    return fit.select(
        "job_role",
        F.when(ok, round_half_even(F.col("slope"), 3)).otherwise(none).alias("trend_slope"),
        F.when(ok, round_half_even(F.col("r2"), 3)).otherwise(none).alias("trend_r2"),
        F.when(ok, round_half_even(forecast_sum(forecast_weeks), 1)).otherwise(none).alias(f"forecast_{forecast_weeks}w"),
        F.when(ok, trend_label(F.col("slope"), F.col("r2"))).otherwise(F.lit(INSUFFICIENT)).alias("trend_label"),
    )


def trend_horizons(weekly: DataFrame, horizons: tuple[int, ...] = (4, 8, 12), min_weeks: int = MIN_WEEKS) -> DataFrame:
    """Several forecast horizons side by side from one fit per role."""
    fit = trend_fit(weekly, min_weeks)
    none = F.lit(None).cast("double")
    return fit.select(
        "job_role",
        *[F.when(F.col("enough"), round_half_even(forecast_sum(h), 1)).otherwise(none).alias(f"forecast_{h}w") for h in horizons],
    )


def topic_rankings_with_trend(ranked: DataFrame, forecast: DataFrame) -> DataFrame:
    """Ranked topics with the weekly trend fit; missing fits give 0 slope/r2 and no forecast."""
    joined = ranked.join(forecast, "job_role", "left")
    return joined.select(
        "rank", "job_role", "volume", "course_opportunity_score", "opportunity_label", "trend_30d",
        F.coalesce(F.col("trend_slope"), F.lit(0.0)).alias("trend_slope"),
        F.coalesce(F.col("trend_r2"), F.lit(0.0)).alias("trend_r2"),
        F.col("forecast_8w"),
        F.coalesce(F.col("trend_label"), F.lit(INSUFFICIENT)).alias("trend_label"),
    )


def forecast_backtest(weekly: DataFrame, weeks: int = FORECAST_WEEKS, min_weeks: int = MIN_WEEKS) -> DataFrame:
    """Per role the forecast of the last ``weeks`` weeks from the weeks before, and what happened.

    ``naive`` repeats the postings of the ``weeks`` calendar weeks before the tested ones. A role
    without enough earlier weeks has no forecast; sums without postings are 0.
    """
    last = weekly.select(F.max("week_start")).scalar()
    ago = F.floor(F.datediff(last, F.col("week_start")) / (7 * weeks))
    aged = weekly.withColumn("ago", ago)
    fit = trend_fit(aged.filter("ago > 0"), min_weeks)
    seen = aged.groupBy("job_role").agg(
        F.count_if(F.col("ago") > 0).alias("train_weeks"),
        *(F.coalesce(F.sum(F.when(F.col("ago") == k, F.col("postings"))), F.lit(0)).alias(f"{name}_{weeks}w") for name, k in (("naive", 1), ("actual", 0))),
    )
    forecast = F.when(F.col("enough"), F.round(forecast_sum(weeks), 6)).alias(f"forecast_{weeks}w")
    return seen.join(fit, "job_role", "left").select("job_role", "train_weeks", forecast, f"naive_{weeks}w", f"actual_{weeks}w")


def trend_threshold_percentiles(weekly: DataFrame, min_weeks: int = MIN_WEEKS) -> DataFrame:
    """How many roles would grow, decline or stay stable with thresholds at the 10th to 90th percentile.

    Thresholds are values that occur among the fitted roles: the smallest that the given share of
    the roles does not exceed. Without a fitted role there are no rows.
    """
    fits = trend_fit(weekly, min_weeks).filter("enough").select(F.round("slope", 6).alias("slope"), F.round("r2", 6).alias("r2"))
    steps = [(10 * k, f"percentile_disc(0.{k}) WITHIN GROUP (ORDER BY {{}})") for k in range(1, 10)]
    levels = fits.agg(
        F.array(
            *(
                F.struct(
                    F.lit(p).cast("bigint").alias("percentile"),
                    F.expr(at.format("abs(slope)")).alias("slope_threshold"),
                    F.expr(at.format("r2")).alias("r2_threshold"),
                )
                for p, at in steps
            )
        )
    ).scalar()
    tried = fits.select("slope", "r2", F.explode(levels).alias("level")).select("slope", "r2", "level.*")
    clear = F.col("r2") >= F.col("r2_threshold")
    up, down = clear & (F.col("slope") > F.col("slope_threshold")), clear & (F.col("slope") < -F.col("slope_threshold"))
    return tried.groupBy("percentile", "slope_threshold", "r2_threshold").agg(
        F.count_if(up).alias("growing"), F.count_if(down).alias("declining"), F.count_if(~up & ~down).alias("stable")
    )
