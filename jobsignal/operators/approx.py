"""Approximate variants for very large inputs: mergeable sketches with stated error bounds.

All three are ordinary partial aggregates - each map task builds a small sketch, the sketches are
merged after the shuffle - so memory per task is bounded whatever the group sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Theta sketch size: 2^14 nominal entries. Counts up to that size are exact; beyond, the
# relative standard error is about 1 / sqrt(2^14), under 1%.
THETA_LG_NOMINAL = 14
# Frequent-items sketch capacity for the top-k search.
TOP_K_TRACKED = 10_000
# Relative accuracy of the quantile sketch (1 / accuracy of the group size).
QUANTILE_ACCURACY = 10_000


def approx_role_breadth(clean: DataFrame) -> DataFrame:
    """Per role: exact volume and theta-sketch estimates of distinct companies and cities.

    Sketches skip empty texts, so a fixed sign is put before each value.
    """

    def est(c: str) -> F.Column:
        return F.expr(f"theta_sketch_estimate(theta_sketch_agg(concat('=', {c}), {THETA_LG_NOMINAL}))")

    return clean.groupBy(F.col("search_position").alias("job_role")).agg(
        F.count(F.lit(1)).alias("volume"),
        est("company").cast("bigint").alias("company_count_est"),
        est("search_city").cast("bigint").alias("city_count_est"),
    )


def approx_top_skills(tokens: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent skills from one frequent-items sketch pass with estimated counts."""
    top = tokens.agg(F.expr(f"approx_top_k(skill, {k}, {TOP_K_TRACKED})").alias("top"))
    return top.select(F.inline("top")).select(F.col("item").alias("skill"), F.col("count").cast("bigint").alias("count_est"))


def approx_skills_per_posting_quantiles(features: DataFrame) -> DataFrame:
    """Per role: exact row count and approximate median and 90th percentile of ``n_skills``."""
    q = F.percentile_approx("n_skills", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        features.groupBy(F.col("search_position").alias("job_role"))
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
        .select("job_role", "rows", F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p90"))
    )
