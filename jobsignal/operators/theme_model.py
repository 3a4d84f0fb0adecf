"""Weakly supervised skill-theme classifier.

Seed keywords label only some skills. The labelled frequent skills train a text classifier on
character 3-5-grams (each word padded with a space on both sides), which then assigns a theme and
a confidence to unlabelled skills and job roles. Seed labels always win over the model.

Training data is bounded by ``top_n`` (the most frequent skills), so fitting is a small Spark ML
job; scoring is a distributed ``transform``. The n-grams are built with SQL array functions, not
Python.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, CountVectorizer, CountVectorizerModel, Normalizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import round_half_even_scaled
from ..functions.text import normalise
from ..functions.themes import OTHER_THEME, SeedKeywords, seed_theme

TRAIN_TOP_N = 8000
MAP_TOP_N = 5000
MIN_LABELED = 200
NGRAM_MIN = 3
NGRAM_MAX = 5
MIN_DOC_FREQ = 2
REG_PARAM = 1e-3
MAX_ITER = 200
TOLERANCE = 1e-3
TRAIN_PARTITIONS = 4
FOLDS = 5


class TooFewLabels(ValueError):
    """Fewer seed-labelled skills exist than the classifier needs."""


def char_ngrams(text: Column) -> Column:
    """Character n-grams (3..5) of every word, each word padded as ' word '."""
    words = F.filter(F.split(text, " ", -1), lambda w: w != "")

    def word_grams(w: Column) -> Column:
        p = F.concat(F.lit(" "), w, F.lit(" "))
        n_chars = F.length(p)
        sizes = F.sequence(F.lit(NGRAM_MIN), F.least(F.lit(NGRAM_MAX), n_chars))
        return F.flatten(
            F.transform(sizes, lambda n: F.transform(F.sequence(F.lit(1), n_chars - n + 1), lambda i: F.substr(p, i, n)))
        )

    return F.flatten(F.transform(words, word_grams))


def skill_theme_training_set(ranks: DataFrame, seeds: SeedKeywords, top_n: int = TRAIN_TOP_N, min_labeled: int = MIN_LABELED) -> DataFrame:
    """Frequent skills with a seed label; fails when fewer than ``min_labeled`` exist.

    ``ranks`` is a ``skill_frequency`` table covering at least the first ``top_n`` ranks.
    """
    freq = ranks.filter(F.col("rank") <= top_n)
    labelled = freq.select("skill", "skill_count", seed_theme(F.col("skill"), seeds).alias("seed_theme")).filter(
        F.col("seed_theme") != OTHER_THEME
    )
    # At most top_n rows; kept so the count below and every fitting pass read it once.
    labelled = labelled.persist()
    n = labelled.count()
    if n < min_labeled:
        raise TooFewLabels(f"only {n} seed-labelled skills among the top {top_n}; at least {min_labeled} are needed")
    return labelled


@dataclass
class ThemeModel:
    """A fitted pipeline and the theme name of each class index."""

    pipeline: PipelineModel
    themes: list[str]

    def predict(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add ``ml_theme`` and ``ml_confidence`` (highest class probability, 4 decimals)."""
        feats = df.withColumn("_grams", char_ngrams(F.col(text_col)))
        scored = self.pipeline.transform(feats)
        probs = vector_to_array(F.col("probability"))
        best = F.array_max(probs)
        names = F.array(*[F.lit(t) for t in self.themes])
        idx = F.array_position(probs, best).cast("int")
        out = scored.withColumn("ml_theme", F.element_at(names, idx)).withColumn("ml_confidence", round_half_even_scaled(best, 4))
        return out.drop("_grams", "_tf", "_tfidf", "_features", "rawPrediction", "probability", "prediction")


def train_theme_model(training_set: DataFrame) -> ThemeModel:
    """Fit n-gram counts -> IDF -> L2 normalise -> multinomial logistic regression.

    Rows are hash-partitioned and sorted by skill first, so the same data always meets the
    optimiser in the same order and a rerun reproduces the same model.
    """
    data = (
        training_set.select("skill", "seed_theme")
        .repartition(TRAIN_PARTITIONS, "skill")
        .sortWithinPartitions("skill")
        .withColumn("_grams", char_ngrams(F.col("skill")))
    )
    # All n-grams count, in alphabetical order: the order of a fit's own vocabulary can change.
    found = CountVectorizer(inputCol="_grams", outputCol="_tf", minDF=MIN_DOC_FREQ, vocabSize=2**31 - 1).fit(data)
    counter = CountVectorizerModel.from_vocabulary(sorted(found.vocabulary), inputCol="_grams", outputCol="_tf")
    indexer = StringIndexer(inputCol="seed_theme", outputCol="_label", stringOrderType="alphabetAsc")
    stages = [
        indexer,
        counter,
        IDF(inputCol="_tf", outputCol="_tfidf"),
        Normalizer(inputCol="_tfidf", outputCol="_features", p=2.0),
        LogisticRegression(
            featuresCol="_features", labelCol="_label", family="multinomial", regParam=REG_PARAM,
            maxIter=MAX_ITER, tol=TOLERANCE, standardization=False,
        ),
    ]
    fitted = Pipeline(stages=stages).fit(data)
    labels = list(fitted.stages[0].labels)
    # The indexer is only needed to build labels; scoring starts at the n-gram counts.
    scoring = PipelineModel(stages=fitted.stages[1:])
    return ThemeModel(scoring, labels)


def theme_model_check(training_set: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Every labelled skill with the theme that a model trained on other skills predicts.

    The skills of each theme are dealt over the folds in turn, so every model learns every theme that
    has two skills or more. The result is as small as the training set.
    """
    turn = F.row_number().over(Window.partitionBy("seed_theme").orderBy(F.xxhash64("skill"), "skill"))
    dealt = training_set.select("skill", "seed_theme").withColumn("fold", turn % folds).persist()
    predicted = [
        train_theme_model(dealt.filter(F.col("fold") != k)).predict(dealt.filter(F.col("fold") == k), "skill") for k in range(folds)
    ]
    rows = functools.reduce(DataFrame.unionByName, predicted)
    return rows.select("skill", "seed_theme", F.col("ml_theme").alias("predicted_theme"), F.col("ml_confidence").alias("confidence"))


def training_summary(training_set: DataFrame, model: ThemeModel) -> DataFrame:
    """Per theme: labelled skills and the share the fitted model assigns back to that theme."""
    scored = model.predict(training_set, "skill")
    return scored.groupBy(F.col("seed_theme").alias("theme")).agg(
        F.count(F.lit(1)).alias("labelled_skills"),
        F.round(F.avg((F.col("ml_theme") == F.col("seed_theme")).cast("double")), 4).alias("train_accuracy"),
        F.round(F.avg("ml_confidence"), 4).alias("mean_confidence"),
    ).orderBy("theme")


def skill_theme_map(ranks: DataFrame, seeds: SeedKeywords, model: ThemeModel, top_n: int = MAP_TOP_N) -> DataFrame:
    """Top ``top_n`` skills with rule theme, learned theme and confidence (1.0 for seed rows)."""
    freq = ranks.filter(F.col("rank") <= top_n).select("skill", "skill_count")
    ruled = freq.withColumn("rule_theme", seed_theme(F.col("skill"), seeds))
    scored = model.predict(ruled, "skill")
    is_rule = F.col("rule_theme") != OTHER_THEME
    return scored.select(
        "skill",
        "skill_count",
        "rule_theme",
        F.when(is_rule, F.col("rule_theme")).otherwise(F.col("ml_theme")).alias("ml_theme"),
        F.when(is_rule, F.lit(1.0)).otherwise(F.col("ml_confidence")).alias("ml_confidence"),
    )


def skill_theme_rule_rows(ranks: DataFrame, seeds: SeedKeywords, top_n: int = MAP_TOP_N) -> DataFrame:
    """The seed-labelled rows of the theme map; independent of any model."""
    freq = ranks.filter(F.col("rank") <= top_n).select("skill", "skill_count")
    theme = seed_theme(F.col("skill"), seeds)
    return freq.select("skill", "skill_count", theme.alias("rule_theme"), theme.alias("ml_theme"), F.lit(1.0).alias("ml_confidence")).filter(
        F.col("rule_theme") != OTHER_THEME
    )


def positions_category(clean: DataFrame, seeds: SeedKeywords, model: ThemeModel) -> DataFrame:
    """Theme category per distinct job role: seed label of the normalised role, else the model's."""
    roles = clean.select("search_position").distinct().withColumn("_norm", normalise(F.col("search_position")))
    ruled = roles.withColumn("rule_theme", seed_theme(F.col("_norm"), seeds))
    scored = model.predict(ruled, "_norm")
    category = F.when(F.col("rule_theme") != OTHER_THEME, F.col("rule_theme")).otherwise(F.col("ml_theme"))
    return scored.select("search_position", "rule_theme", category.alias("category"))
