"""The operators with production parameters over a folder of the input tables.

Each function takes (spark, folder) and returns a DataFrame over the whole of its table,
``{folder}/{name}.parquet``. Tokenizer files are found in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_dir
from . import embedding_dedup, line_dedup, lm_scoring, near_dedup, packing, piece_codec, quality_rules, token_files, vector_search

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
# Ids put after each document in token files and in packed windows.
FILE_END_ID, WINDOW_END_ID = 1, 2


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and the verdict of the rules for every document."""
    return quality_rules.measure(table(spark, folder, "documents"))


def piece_encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Size and digests of every document's SentencePiece ids and of the text they decode to."""
    coded = piece_codec.encode(table(spark, folder, "documents"), tokenizer(PIECE_MODEL))
    return coded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document is in, on two-word shingles."""
    return near_dedup.groups(table(spark, folder, "documents"), size=2)


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place, size and checksum of every document in token files written from the table."""
    path = new_run_dir(spark, "token-files")
    token_files.write_token_files(table(spark, folder, "documents"), path, tokenizer(WORD_TOKENIZER), FILE_END_ID)
    found = token_files.read_token_files(spark.read.parquet(path))
    return found.select("doc_id", "start", (F.length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of every document, one in ten held out from learning."""
    return lm_scoring.score(table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of every document in training windows, with checksums of their ids."""
    pieces = packing.pack(table(spark, folder, "documents"), tokenizer(WORD_TOKENIZER), WINDOW_END_ID)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that too many documents of its source share."""
    return line_dedup.drop_boilerplate(table(spark, folder, "documents"), length="n_chars")


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The links and the group of near copies of every vector."""
    return embedding_dedup.groups(table(spark, folder, "embeddings"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = table(spark, folder, "embeddings")
    return vector_search.nearest(vectors, vectors.filter("vec_id % 100 = 0"))


def run_digests(found: DataFrame) -> DataFrame:
    """Number of runs, the strongest run and digests of all runs and of the collapsed text, from the
    result of ``word_runs.find_runs``."""
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "strongest.start",
        "strongest.length",
        "strongest.period",
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
