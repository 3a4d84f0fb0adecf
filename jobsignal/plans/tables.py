"""Shared intermediate tables of one input folder, built lazily and at most once per object.

Every job below starts from the same chain - cleaned postings, linked skill rows, tokens, the
merged posting table, the ranked topics, the theme model. ``JobTables`` declares each step once so
that the jobs only pick the step they report on; nothing is computed until an action runs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..functions.location import GeoAreas
from ..functions.themes import SeedKeywords
from ..operators import merge, postings, skills, theme_model, topics, trend
from ..session import stored
from ..sources.feeds import Feeds, read_feeds


class JobTables:
    """Lazy DataFrames derived from the feeds of ``base_dir`` with the given parameters."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str | None = None,
        feeds: Feeds | None = None,
        min_volume: int = topics.MIN_VOLUME,
        max_links: int = topics.MAX_LINKS_PER_ROLE,
        train_top_n: int = theme_model.TRAIN_TOP_N,
        map_top_n: int = theme_model.MAP_TOP_N,
        min_labeled: int = theme_model.MIN_LABELED,
    ):
        if feeds is None:
            if base_dir is None:
                raise ValueError("give base_dir or feeds")
            feeds = read_feeds(spark, base_dir)
        self.spark = spark
        self.feeds = feeds
        self.min_volume = min_volume
        self.max_links = max_links
        self.train_top_n = train_top_n
        self.map_top_n = map_top_n
        self.min_labeled = min_labeled

    def checkpoint(self, *names: str) -> "JobTables":
        """Write the named tables once into the session's checkpoint folder and use them from
        there: later branches read the columns they need of the stored rows instead of re-reading and
        re-cleaning the feeds, and a lost executor costs a re-read of stored files, not a recompute."""
        for name in names:
            self.__dict__[name] = stored(getattr(self, name), name)
        return self

    # inputs and lookups -------------------------------------------------------------------
    @cached_property
    def seeds(self) -> SeedKeywords:
        return SeedKeywords.from_table(self.feeds.theme_keywords)

    @cached_property
    def areas(self) -> GeoAreas:
        return GeoAreas.from_table(self.feeds.geo_areas)

    # postings -----------------------------------------------------------------------------
    @cached_property
    def clean(self) -> DataFrame:
        return postings.clean_postings(self.feeds.postings)

    @cached_property
    def linked_skills(self) -> DataFrame:
        return skills.linked_skill_rows(self.feeds.skills, self.clean)

    @cached_property
    def tokens(self) -> DataFrame:
        return skills.clean_skill_tokens(self.linked_skills)

    @cached_property
    def skill_lists(self) -> DataFrame:
        return skills.posting_skill_lists(self.linked_skills)

    @cached_property
    def merged(self) -> DataFrame:
        return merge.merged_postings(self.clean, self.skill_lists, self.feeds.summaries)

    @cached_property
    def features(self) -> DataFrame:
        return merge.posting_features(self.merged)

    # topics -------------------------------------------------------------------------------
    @cached_property
    def ranked(self) -> DataFrame:
        """Ranked topics: one row per role, kept once because size checks and joins reuse it."""
        return topics.score_topics(self.clean, self.min_volume).persist()

    @cached_property
    def weekly(self) -> DataFrame:
        return trend.weekly_role_counts(self.clean)

    @cached_property
    def first_links(self) -> DataFrame:
        # One hash bucket per shuffle partition (at least the default), so a hot role's first
        # stage spreads over as many tasks as the cluster is configured to shuffle into.
        buckets = max(topics.LINK_BUCKETS, int(self.spark.conf.get("spark.sql.shuffle.partitions")))
        return topics.first_links_per_role(self.clean, self.ranked, self.max_links, buckets)

    @cached_property
    def role_mentions(self) -> DataFrame:
        return topics.role_skill_mentions(self.linked_skills, self.first_links)

    # theme model --------------------------------------------------------------------------
    @cached_property
    def skill_ranks(self) -> DataFrame:
        """Ranked frequent skills, enough ranks for training and for the map; at most that many
        rows, kept once because training, the map and its reports all read it."""
        return skills.skill_frequency(self.tokens, max(self.train_top_n, self.map_top_n)).persist()

    @cached_property
    def training_set(self) -> DataFrame:
        return theme_model.skill_theme_training_set(self.skill_ranks, self.seeds, self.train_top_n, self.min_labeled)

    @cached_property
    def model(self) -> theme_model.ThemeModel:
        return theme_model.train_theme_model(self.training_set)

    @cached_property
    def theme_map(self) -> DataFrame:
        return theme_model.skill_theme_map(self.skill_ranks, self.seeds, self.model, self.map_top_n)

    @cached_property
    def categories(self) -> DataFrame:
        """Category per distinct role: one row per role, kept once for its size check and join."""
        return theme_model.positions_category(self.clean, self.seeds, self.model).persist()

    @cached_property
    def jobs(self) -> DataFrame:
        return merge.jobs_table(self.features, self.categories)
