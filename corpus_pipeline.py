"""Corpus pipeline: from raw documents to packed training windows.

``STAGES`` lists the stages in order. Each takes (spark, docs, folder) and returns a DataFrame; all
but the last return the columns of ``documents``. ``run`` writes each stage's result to the
session's shared checkpoint folder and reads it back as the next stage's documents, so a lost
executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobsignal.llm import line_dedup, near_dedup, packing, quality_rules
from jobsignal.llm.frames import store
from jobsignal.llm.queries import WINDOW_END_ID, WORD_TOKENIZER, table, tokenizer


def drop_junk(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_good(docs)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that too many documents of their source share."""
    return line_dedup.drop_boilerplate(docs, length="n_chars")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_dedup.keep_one_each(docs)


def pack_windows(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the documents in training windows, with their token ids."""
    return packing.pack(docs, tokenizer(WORD_TOKENIZER), WINDOW_END_ID)


STAGES = [
    ("quality_rules", drop_junk),
    ("line_dedup", drop_boilerplate_lines),
    ("near_dedup", drop_near_duplicates),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed windows of the whole ``documents`` table."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, sf_dir), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
