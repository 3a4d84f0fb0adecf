"""Token-id files: entropy-coded ids of all documents in key order, decodable in parallel.

A file holds frames of whole documents. Each frame has one frequency table (token ids and their
shares of 2**SCALE_BITS) that all its blocks use, and blocks of BLOCK tokens coded by a range
asymmetric numeral system. The tokens of a block are dealt in turn to LANES coder states that share
the block's word stream. A block's final states, the length of its stream and the CRC-32 of its ids
are its checkpoint: any block can be decoded, and checked, without the others.

Frames are rows of a Parquet table, so they lie wherever Spark can write, are committed with the
job, and are read in parallel. Documents are laid out by range of their key; a frame knows its file
number and its place in the file, and the few file totals give every document its place in the
whole sequence.

Defined cases: null texts count as empty and consist of the end id; null keys come first; repeated
keys follow each other in the order of their texts; an empty table gives no frames; further
columns are not stored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .frames import binary_array, map_batches, text_slices
from .word_table import encode_with_end, tokenizer_words

SCALE_BITS = 20
LANES, STEPS = 64, 256
BLOCK = LANES * STEPS
FRAME_TOKENS = 1 << 21
# States stay in [2**31, 2**63); a step moves at most one 32-bit word to or from the stream.
LOW = np.uint64(1 << 31)
WORD = np.uint64(32)
FRAME_SCHEMA = (
    "file int, frame int, file_offset bigint, doc_ids array<bigint>, doc_tokens array<bigint>, symbols array<int>, "
    "frequencies array<int>, states binary, block_words array<int>, block_crc32 array<bigint>, stream binary"
)
ARROW_FRAME = pa.schema(
    [("file", pa.int32()), ("frame", pa.int32()), ("file_offset", pa.int64())]
    + [(c, pa.list_(pa.int64())) for c in ("doc_ids", "doc_tokens")]
    + [(c, pa.list_(pa.int32())) for c in ("symbols", "frequencies")]
    + [("states", pa.binary()), ("block_words", pa.list_(pa.int32())), ("block_crc32", pa.list_(pa.int64())), ("stream", pa.binary())]
)


def frequencies(counts: np.ndarray) -> np.ndarray:
    """Shares of 2**SCALE_BITS, at least 1 each, close to the counts."""
    total = 1 << SCALE_BITS
    share = np.maximum(1, counts * (total - len(counts)) // counts.sum())
    share[np.argmax(share)] += total - share.sum()
    return share


def block_sums(ids: np.ndarray) -> list[int]:
    raw = ids.astype("<u4")
    return [zlib.crc32(raw[i : i + BLOCK]) for i in range(0, len(raw), BLOCK)]


def encode_blocks(ids: np.ndarray) -> dict:
    """The coded form of one frame's ids."""
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    place = np.zeros(len(counts), np.int64)
    place[symbols] = np.arange(len(symbols))
    share = frequencies(counts[symbols])
    blocks = -(-len(ids) // BLOCK)
    padded = np.full(blocks * BLOCK, np.argmax(share))
    padded[: len(ids)] = place[ids]
    # One row per step; in it, the lanes of all blocks side by side.
    steps = padded.reshape(blocks, STEPS, LANES).transpose(1, 0, 2).reshape(STEPS, -1)
    width = share.astype(np.uint64)
    base = (np.cumsum(share) - share).astype(np.uint64)
    state = np.full(blocks * LANES, LOW)
    moved = np.zeros(steps.shape, bool)
    words = np.zeros(steps.shape, np.uint32)
    for s in range(STEPS - 1, -1, -1):
        w = width[steps[s]]
        moved[s] = state >= w << np.uint64(63 - SCALE_BITS)
        words[s] = state & np.uint64(0xFFFFFFFF)
        state = np.where(moved[s], state >> WORD, state)
        whole = state // w
        state = (whole << np.uint64(SCALE_BITS)) + (state - whole * w) + base[steps[s]]
    moved, words = (x.reshape(STEPS, blocks, LANES).transpose(1, 0, 2) for x in (moved, words))
    return {
        "symbols": symbols.astype(np.int32),
        "frequencies": share.astype(np.int32),
        "states": state.astype("<u8").tobytes(),
        "block_words": moved.sum(axis=(1, 2)).astype(np.int32),
        "block_crc32": np.array(block_sums(ids), np.int64),
        "stream": words[moved].astype("<u4").tobytes(),
    }


def decode_blocks(n: int, symbols: np.ndarray, share: np.ndarray, states: bytes, block_words: np.ndarray, sums: list[int], stream: bytes) -> np.ndarray:
    """The first ``n`` ids of a run of whole blocks; raises ValueError where a checksum differs."""
    blocks = len(block_words)
    slot = np.repeat(np.arange(len(share)), share)
    width = share.astype(np.uint64)
    # Position of a slot within its symbol's share.
    within = np.arange(1 << SCALE_BITS, dtype=np.uint64) - np.repeat((np.cumsum(share) - share).astype(np.uint64), share)
    state = np.frombuffer(states, "<u8").reshape(blocks, LANES).astype(np.uint64)
    words = np.r_[np.frombuffer(stream, "<u4").astype(np.uint64), np.uint64(0)]
    at = (np.cumsum(block_words) - block_words).astype(np.int64)
    out = np.empty((STEPS, blocks, LANES), np.int32)
    for s in range(STEPS):
        low = (state & np.uint64((1 << SCALE_BITS) - 1)).astype(np.int64)
        found = slot[low]
        out[s] = symbols[found]
        state = width[found] * (state >> np.uint64(SCALE_BITS)) + within[low]
        short = state < LOW
        taken = np.cumsum(short, axis=1)
        place = np.where(short, at[:, None] + taken - 1, len(words) - 1)
        state = np.where(short, state << WORD | words[place], state)
        at += taken[:, -1]
    ids = out.transpose(1, 0, 2).reshape(-1)[:n]
    if block_sums(ids) != list(sums):
        raise ValueError("a block of a token file does not match its checksum")
    return ids


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Encode every whole text, with ``end_id`` after it, into the new folder ``path``."""

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = tokenizer_words(tokenizer_path)
        file, frame, offset = TaskContext.get().partitionId(), 0, 0
        held: list[tuple[list, np.ndarray, np.ndarray]] = []

        def flush() -> pa.RecordBatch:
            ids = np.concatenate([x[1] for x in held])
            row = {
                "file": file, "frame": frame, "file_offset": offset, "doc_ids": [k for x in held for k in x[0]],
                "doc_tokens": np.concatenate([x[2] for x in held]), **encode_blocks(ids),
            }
            return pa.RecordBatch.from_pylist([row], ARROW_FRAME)

        for batch in batches:
            for part in text_slices(batch):
                held.append((part.column(0).to_pylist(), *encode_with_end(table, part.column(1), end_id)))
                if sum(len(x[1]) for x in held) >= FRAME_TOKENS:
                    yield flush()
                    frame, offset, held = frame + 1, offset + sum(len(x[1]) for x in held), []
        if held:
            yield flush()

    rows = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange("key", F.xxhash64("text")).sortWithinPartitions("key", "text")
    map_batches(ordered, frames, FRAME_SCHEMA).write.parquet(path)


def read_token_files(frames: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row per document of the token files: key, start (ids of all documents before it) and ids
    (little-endian unsigned 32-bit)."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x in batch.to_pylist():
                lengths = np.array(x["doc_tokens"], np.int64)
                ids = decode_blocks(
                    int(lengths.sum()), np.array(x["symbols"], np.int32), np.array(x["frequencies"], np.int64),
                    x["states"], np.array(x["block_words"], np.int64), x["block_crc32"], x["stream"],
                )
                starts = x["start"] + np.cumsum(lengths) - lengths
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x["doc_ids"], pa.int64()), pa.array(starts), binary_array(ids.astype("<u4"), 4 * lengths)], ["key", "start", "ids"]
                )

    # One row per file, so the running total is small however much the files hold.
    tokens = F.aggregate("doc_tokens", F.lit(0).cast("bigint"), lambda a, x: a + x)
    totals = frames.groupBy("file").agg(F.sum(tokens).alias("tokens"))
    before = totals.select("file", (F.sum("tokens").over(Window.orderBy("file")) - F.col("tokens")).alias("before"))
    placed = frames.join(before, "file").withColumn("start", F.col("before") + F.col("file_offset")).drop("before")
    return map_batches(placed, documents, "key bigint, start bigint, ids binary").withColumnRenamed("key", key)
