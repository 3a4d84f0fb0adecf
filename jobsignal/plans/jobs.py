"""One job per report or table: ``job(spark, base_dir) -> DataFrame`` with default parameters.

``base_dir`` is a folder holding the parquet tables job_postings, job_skills, job_summaries,
theme_keywords and geo_areas. Each job reads only what it needs; Spark prunes the rest.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import adverts, approx, bundles, courses, demand, described, history, locations, pairs, postings, reports, skills, theme_model, topics, trend
from ..operators.reports import NO_FILTER, DashboardFilter
from ..session import new_run_dir
from .tables import JobTables
from .tables_io import CurrentPostings, publish_result

# --- postings feed ------------------------------------------------------------------------


def clean_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned postings: keyed, real roles, trimmed text, 'Unknown' fills, parsed dates."""
    return JobTables(spark, base_dir).clean


def rejected_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows the cleaning drops, with the reason, written to a quarantine table."""
    return publish_result(spark, "quarantine", postings.rejected_postings(JobTables(spark, base_dir).feeds.postings))


def posting_duplicate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links scraped more than once, their versions and processing-time span."""
    return postings.posting_duplicate_report(JobTables(spark, base_dir).feeds.postings)


def latest_posting_per_link(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest cleaned version of every posting link, merged into a current-postings table."""
    current = CurrentPostings(spark, new_run_dir(spark, "current_postings"))
    return current.merge(JobTables(spark, base_dir).feeds.postings)


def posting_quality_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per raw column: nulls, NA texts, blanks, unparsable dates, distinct values."""
    return postings.posting_quality_profile(JobTables(spark, base_dir).feeds.postings)


def orphan_feed_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Skill and summary rows whose link has no cleaned posting."""
    t = JobTables(spark, base_dir)
    return postings.orphan_feed_rows(t.clean, t.feeds.skills, t.feeds.summaries)


# --- skills and the merged table -------------------------------------------------------------


def clean_skill_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalised, noise-free skill tokens of linked skill rows with their position."""
    return JobTables(spark, base_dir).tokens


def noise_skill_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct skill phrase with its full-rule and core-rule noise verdicts."""
    return skills.noise_skill_flags(JobTables(spark, base_dir).feeds.skills)


def posting_skill_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """One skills string per posting; noisy cells dropped whole."""
    return JobTables(spark, base_dir).skill_lists


def posting_skill_lists_token(spark: SparkSession, base_dir: str) -> DataFrame:
    """One skills string per posting; noise filtered per token."""
    return skills.posting_skill_lists_token(JobTables(spark, base_dir).linked_skills)


def merged_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned postings with their skills string and summaries."""
    return JobTables(spark, base_dir).merged


def posting_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merged postings with title length, skill count and combined text."""
    return JobTables(spark, base_dir).features


def skill_frequency_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 5000 most frequent cleaned skills with their rank."""
    return skills.skill_frequency(JobTables(spark, base_dir).tokens, theme_model.MAP_TOP_N)


def seed_theme_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct cleaned skill with its seed theme and deciding keyword."""
    t = JobTables(spark, base_dir)
    return skills.seed_theme_labels(t.tokens, t.seeds)


# --- theme model ---------------------------------------------------------------------------


def skill_theme_training_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seed-labelled frequent skills that train the theme classifier."""
    return JobTables(spark, base_dir).training_set


def train_skill_theme_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the theme classifier; one row per theme with its training fit."""
    t = JobTables(spark, base_dir)
    return theme_model.training_summary(t.training_set, t.model)


def theme_model_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Themes predicted for the labelled skills by models that never saw them."""
    return theme_model.theme_model_check(JobTables(spark, base_dir).training_set)


def skill_theme_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 5000 most frequent skills with rule theme, learned theme and confidence (written)."""
    return publish_result(spark, "skill_theme_map", JobTables(spark, base_dir).theme_map)


def skill_theme_rule_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The seed-labelled rows of the theme map."""
    t = JobTables(spark, base_dir)
    return theme_model.skill_theme_rule_rows(t.skill_ranks, t.seeds)


def positions_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Theme category of every distinct job role."""
    return JobTables(spark, base_dir).categories


def jobs_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The published postings table with features and category (written)."""
    return publish_result(spark, "jobs", JobTables(spark, base_dir).jobs)


# --- topics --------------------------------------------------------------------------------


def topic_aggregate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per role postings, work types, seniority, breadth and last date."""
    return topics.topic_aggregate(JobTables(spark, base_dir).clean)


def role_trend_30d(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per role change between the two latest 30-day windows."""
    return topics.role_trend_30d(JobTables(spark, base_dir).clean)


def score_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ranked course topics, written as the topic_rankings table."""
    return publish_result(spark, "topic_rankings", JobTables(spark, base_dir).ranked)


def ranking_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The topic ranking as it stood at each month's end, with the change of every rank."""
    return history.ranking_history(JobTables(spark, base_dir).clean)


def topic_country_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Postings per ranked role and search country (written)."""
    t = JobTables(spark, base_dir)
    return publish_result(spark, "topic_country_volume", topics.topic_breakdown(t.clean, t.ranked, "search_country"))


def topic_type_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Postings per ranked role and job type (written)."""
    t = JobTables(spark, base_dir)
    return publish_result(spark, "topic_type_volume", topics.topic_breakdown(t.clean, t.ranked, "job_type"))


def topic_level_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Postings per ranked role and job level (written)."""
    t = JobTables(spark, base_dir)
    return publish_result(spark, "topic_level_volume", topics.topic_breakdown(t.clean, t.ranked, "job_level"))


def first_links_per_role(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first 2000 posting links of every ranked role."""
    return JobTables(spark, base_dir).first_links


def topic_theme_mix_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of seed-theme mentions per ranked role."""
    t = JobTables(spark, base_dir)
    return topics.topic_theme_mix_rules(t.role_mentions, t.seeds)


def topic_theme_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of learned-theme mentions per ranked role, written as the published theme mix."""
    t = JobTables(spark, base_dir)
    return publish_result(spark, "topic_theme_mix", topics.topic_theme_mix(t.role_mentions, t.theme_map, t.seeds))


def role_theme_mix_full(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of mentions per theme for every role, over all of its postings."""
    t = JobTables(spark, base_dir)
    links = t.clean.select("job_link", F.col("search_position").alias("job_role"))
    return topics.role_theme_mix_full(topics.role_skill_mentions(t.linked_skills, links), t.theme_map, t.seeds)


# --- trends --------------------------------------------------------------------------------


def weekly_role_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly postings per role with the index of non-empty weeks."""
    return JobTables(spark, base_dir).weekly


def role_trend_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly trend line, label and 8-week forecast per role."""
    return trend.role_trend_forecast(JobTables(spark, base_dir).weekly)


def trend_horizons(spark: SparkSession, base_dir: str) -> DataFrame:
    """4, 8 and 12-week forecasts per role from one fit."""
    return trend.trend_horizons(JobTables(spark, base_dir).weekly)


def topic_rankings_with_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ranked topics with the weekly trend fit."""
    t = JobTables(spark, base_dir)
    return trend.topic_rankings_with_trend(t.ranked, trend.role_trend_forecast(t.weekly))


# --- locations -----------------------------------------------------------------------------


def parse_job_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    """City, state and country of every cleaned posting."""
    t = JobTables(spark, base_dir)
    return locations.parse_job_locations(t.clean, t.areas)


def location_toplists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 25 cities, countries and states by postings (written)."""
    t = JobTables(spark, base_dir)
    return publish_result(spark, "location_toplists", locations.location_toplists(t.clean, t.areas))


# --- skill pairs ---------------------------------------------------------------------------


def skill_bundle_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 250 most common pairs of cleaned skills within a skill row."""
    return pairs.skill_bundle_pairs(JobTables(spark, base_dir).linked_skills)


def skill_pairs_full(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 250 most common pairs of cleaned skills within a skill row, over all skills of each row."""
    return pairs.skill_pairs_full(JobTables(spark, base_dir).linked_skills)


def skill_bundles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs and triples of skills that at least 2 % of the skill rows ask for together, with their lift."""
    return bundles.skill_bundles(JobTables(spark, base_dir).linked_skills)


def skill_cooccurrence(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 100 most common skill pairs within published posting rows."""
    return pairs.skill_cooccurrence(JobTables(spark, base_dir).merged)


def sampled_skill_cooccurrence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Skill pairs over a capped arbitrary subset of 50,000 posting rows, as a chart samples."""
    return pairs.skill_cooccurrence(JobTables(spark, base_dir).merged.limit(50_000))


def cooccurrence_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Symmetric pair matrix over the 15 most connected skills, long form."""
    return pairs.cooccurrence_matrix(pairs.skill_cooccurrence(JobTables(spark, base_dir).merged))


def skill_category_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of the 15 top mapped skills per posting category, long form."""
    t = JobTables(spark, base_dir)
    return pairs.skill_category_matrix(t.jobs, t.theme_map)


# --- overview page -------------------------------------------------------------------------

# The choice that the overview page opens with.
SPRING_US = DashboardFilter(country="United States", date_range=(dt.date(2024, 2, 1), dt.date(2024, 5, 31)))


def filtered_posting_count(spark: SparkSession, base_dir: str, f: DashboardFilter = NO_FILTER) -> DataFrame:
    """Postings under the dashboard filters (none set)."""
    return reports.filtered_posting_count(JobTables(spark, base_dir).merged, f)


def overview_metrics(spark: SparkSession, base_dir: str, f: DashboardFilter = NO_FILTER) -> DataFrame:
    """Postings, distinct companies and search cities under the filters."""
    return reports.overview_metrics(JobTables(spark, base_dir).merged, f)


def top_job_titles(spark: SparkSession, base_dir: str, f: DashboardFilter = NO_FILTER) -> DataFrame:
    """The ten most common job titles."""
    return reports.top_job_titles(JobTables(spark, base_dir).merged, f)


def postings_by_weekday(spark: SparkSession, base_dir: str, f: DashboardFilter = NO_FILTER) -> DataFrame:
    """Postings per weekday of first sighting, all seven days."""
    return reports.postings_by_weekday(spark, JobTables(spark, base_dir).merged, f)


def postings_by_level(spark: SparkSession, base_dir: str, f: DashboardFilter = NO_FILTER) -> DataFrame:
    """Postings per job level."""
    return reports.postings_by_level(JobTables(spark, base_dir).merged, f)


def top_search_cities(spark: SparkSession, base_dir: str, f: DashboardFilter = NO_FILTER) -> DataFrame:
    """The ten search cities with most postings."""
    return reports.top_search_cities(JobTables(spark, base_dir).merged, f)


def day_of_month_histogram(spark: SparkSession, base_dir: str, f: DashboardFilter = NO_FILTER) -> DataFrame:
    """Postings per day of month of first sighting, whole data."""
    return reports.day_of_month_histogram(JobTables(spark, base_dir).merged, f)


def sampled_day_of_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Day-of-month histogram over a capped arbitrary subset of 10,000 dated rows."""
    return reports.sampled_day_of_month(JobTables(spark, base_dir).merged)


def top_search_positions(spark: SparkSession, base_dir: str, f: DashboardFilter = NO_FILTER) -> DataFrame:
    """The twenty searched roles with most postings."""
    return reports.top_search_positions(JobTables(spark, base_dir).merged, f)


def top_companies(spark: SparkSession, base_dir: str, f: DashboardFilter = NO_FILTER) -> DataFrame:
    """The ten companies with most postings."""
    return reports.top_companies(JobTables(spark, base_dir).merged, f)


def overview_page(spark: SparkSession, base_dir: str, f: DashboardFilter = SPRING_US) -> DataFrame:
    """Every number of the overview page for one choice of filters, from the published postings table."""
    return reports.overview_page(spark, jobs_table(spark, base_dir), f)


def filter_companies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Company choices of the filter: the fifty largest."""
    return reports.filter_companies(JobTables(spark, base_dir).merged)


def filter_countries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Country choices of the filter: the fifty largest non-null."""
    return reports.filter_countries(JobTables(spark, base_dir).merged)


def filter_date_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Default date-filter bounds."""
    return reports.filter_date_range(JobTables(spark, base_dir).merged)


def known_countries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Known search countries, sorted."""
    return reports.known_countries(JobTables(spark, base_dir).merged)


def skill_frequency_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 25 most frequent skill texts of the postings table."""
    return reports.skill_frequency_raw(JobTables(spark, base_dir).merged)


def top_skills_in_category(spark: SparkSession, base_dir: str, category: str | None = None) -> DataFrame:
    """Top 20 skills among postings of every category and of all (default), or of one choice."""
    return reports.top_skills_in_category(JobTables(spark, base_dir).jobs, category)


def posting_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category values present in the postings table."""
    return reports.posting_categories(JobTables(spark, base_dir).jobs)


# --- opportunity page ------------------------------------------------------------------------


def ranking_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Postings and topics in the ranking, topics per label."""
    return reports.ranking_totals(JobTables(spark, base_dir).ranked)


def top_mapped_skills(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 most frequent skills of the theme map."""
    return reports.top_mapped_skills(skills.skill_frequency(JobTables(spark, base_dir).tokens, theme_model.MAP_TOP_N))


def filtered_topic_rankings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 best ranked topics (no label or country filter)."""
    t = JobTables(spark, base_dir)
    return reports.filtered_topic_rankings(t.ranked, t.merged)


def top_topics_by_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 highest scoring topics."""
    return reports.top_topics_by_score(JobTables(spark, base_dir).ranked)


def volume_vs_salary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 100 largest topics with salary proxy and breadth."""
    return reports.volume_vs_salary(JobTables(spark, base_dir).ranked)


def trend_leaders(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 topics with the largest 30-day rise."""
    return reports.trend_leaders(JobTables(spark, base_dir).ranked)


def job_explorer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ranked topics searched by role text (no search text, all labels)."""
    return reports.job_explorer(JobTables(spark, base_dir).ranked)


def label_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Topics, mean score and postings per label."""
    return reports.label_rollup(JobTables(spark, base_dir).ranked)


def confident_skill_themes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 300 most frequent skills mapped with confidence >= 0.6."""
    return reports.confident_skill_themes(JobTables(spark, base_dir).theme_map)


def theme_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Skills and mentions per theme among confident mappings."""
    return reports.theme_counts(JobTables(spark, base_dir).theme_map)


def theme_mix_page(spark: SparkSession, base_dir: str) -> DataFrame:
    """Theme mentions per ranked role from the published skills strings."""
    t = JobTables(spark, base_dir)
    return reports.theme_mix_page(t.merged, t.ranked, t.theme_map)


# --- approximate variants ----------------------------------------------------------------------


def approx_role_breadth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per role exact volume and sketch-estimated distinct companies and cities."""
    return approx.approx_role_breadth(JobTables(spark, base_dir).clean)


def approx_top_skills(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 100 most frequent cleaned skills from a bounded-memory frequency sketch."""
    return approx.approx_top_skills(JobTables(spark, base_dir).tokens)


def approx_skills_per_posting_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of skills per posting row per role."""
    return approx.approx_skills_per_posting_quantiles(JobTables(spark, base_dir).features)


# --- skill demand by region and role -------------------------------------------------------------


def skill_demand_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most mentioned skills of postings in each parsed state."""
    t = JobTables(spark, base_dir)
    return demand.skill_demand_by_state(t.tokens, locations.parse_job_locations(t.clean, t.areas))


def role_top_skills(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most mentioned skills of each ranked role."""
    t = JobTables(spark, base_dir)
    return demand.role_top_skills(t.tokens, t.clean, t.ranked)


def company_concentration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Employer concentration of every role: top-1 and top-3 employer shares, Herfindahl index."""
    return demand.company_concentration(JobTables(spark, base_dir).clean)


def role_skill_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ranked role, the ten skills whose share of mentions rose most in the last 30 days."""
    t = JobTables(spark, base_dir)
    return demand.role_skill_gap(t.tokens, t.clean, t.ranked)


def skill_trend_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly mention trend, label and 8-week forecast of every cleaned skill."""
    t = JobTables(spark, base_dir)
    return demand.skill_trend_forecast(t.tokens, t.clean)


def skill_forecast_horizons(spark: SparkSession, base_dir: str) -> DataFrame:
    """4, 8 and 12-week forecasts of the mentions of every cleaned skill."""
    t = JobTables(spark, base_dir)
    return demand.skill_forecast_horizons(t.tokens, t.clean)


def forecast_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast of the last eight weeks per role from the weeks before, next to the actual postings."""
    return trend.forecast_backtest(JobTables(spark, base_dir).weekly)


def trend_threshold_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trend label counts under thresholds taken from the percentiles of the fitted roles."""
    return trend.trend_threshold_percentiles(JobTables(spark, base_dir).weekly)


# --- courses and vacancies ---------------------------------------------------------------------------


def similar_roles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five roles whose postings ask for the most similar skills, for every role."""
    t = JobTables(spark, base_dir)
    return courses.similar_roles(t.clean, skills.link_skill_lists(t.linked_skills))


def course_portfolio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten courses that together prepare for the most postings."""
    t = JobTables(spark, base_dir)
    return courses.course_portfolio(t.clean, skills.link_skill_lists(t.linked_skills))


def described_skills(spark: SparkSession, base_dir: str) -> DataFrame:
    """The frequent skills that every posting lists or names in its texts."""
    t = JobTables(spark, base_dir)
    return described.described_skills(t.clean, t.feeds.skills, t.feeds.summaries, skills.link_skill_lists(t.linked_skills), skills.skill_frequency(t.tokens))


def vacancies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vacancies, each with all postings that advertise it again."""
    return adverts.vacancies(JobTables(spark, base_dir).clean)
