"""Packing by lexical retrieval: fill each training window with documents that resemble its first.

Documents are encoded once and stored. They are put in an order by content and cut into shards of
about SHARD_TOKENS tokens, so documents that resemble each other meet in a shard however large the
corpus is. The order compares every document with the same PIVOTS documents and sorts by the
pivots it resembles most, best first: the more documents there are, the more places of that list
tell shards apart. Documents with one list, such as copies, are spread over as many shards as they
fill.

Each shard has a BM25 inverted index over its documents' token ids; document frequencies come from
the whole corpus. A window starts with a seed document (or the rest of the one that the
last window cut), and the index returns the unused documents that score best against the seed until
the window is full.

Windows hold ``window`` tokens. The last tokens of a shard form windows of smaller powers of two,
so no window needs padding.

Defined cases: null texts count as empty and consist of the end id; documents longer than a window
run on in the next ones; repeated keys and rows are packed each for itself; equal scores go by the
order in the shard; an empty table gives no pieces; further columns are not carried along.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import binary_array, map_batches, ship_package, store, text_slices
from .word_table import encode_with_end, largest_id, tokenizer_words

WINDOW = 4096
SHARD_TOKENS = 1 << 20
# Text encoded at a time: the more, the fewer distinct words are looked up.
ENCODED_BYTES = 8 << 20
# A place in the order is one number: the best pivots, 7 bits each, and 14 bits that part equal lists.
PIVOTS, PIVOT_BITS, BEST_PIVOTS, SPREAD_BITS = 128, 7, 7, 14
# Documents drawn for each shard to find where the order is cut.
CUT_SAMPLE = 64
K1, B = 1.2, 0.75
PIECES = "key {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


def count_terms(ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct ids of each document with their counts, both flat, and how many each document has."""
    n = len(lengths)
    # Short numbers sort in half the time.
    kind, bits = (np.uint32, 16) if max(n, int(ids.max(initial=0)) + 1) <= 1 << 16 else (np.uint64, 32)
    pairs, counts = np.unique(np.repeat(np.arange(n, dtype=kind) << kind(bits), lengths) | ids.astype(kind), return_counts=True)
    return (pairs & kind((1 << bits) - 1)).astype(np.int32), counts, np.bincount((pairs >> kind(bits)).astype(np.int64), minlength=n)


def encode_terms(docs: DataFrame, tokenizer_path: str, end_id: int, key: str, text: str, kind: np.dtype) -> DataFrame:
    """Per document: a row number, the key, its ids, and its distinct ids, both as bytes of ``kind``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = tokenizer_words(tokenizer_path)
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for part in text_slices(batch, most=ENCODED_BYTES):
                ids, lengths = encode_with_end(table, part.column(1), end_id)
                n = len(lengths)
                terms, _, sizes = count_terms(ids, lengths)
                columns = [pa.array(np.arange(row, row + n)), part.column(0), *(binary_array(x.astype(kind), kind.itemsize * n) for x, n in ((ids, lengths), (terms, sizes)))]
                row += n
                yield pa.RecordBatch.from_arrays(columns, ["row", "key", "ids", "terms"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return map_batches(rows, run, f"row bigint, key {docs.schema[key].dataType.simpleString()}, ids binary, terms binary")


def flat_values(column: pa.Array, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """The values of a column of packed arrays, one after the other, and where each row ends."""
    if not len(column):
        return np.zeros(0, kind), np.zeros(0, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]].view(kind), (offsets[1:] - offsets[0]) // kind.itemsize


def document_frequencies(encoded: DataFrame, kind: np.dtype) -> np.ndarray:
    """In how many documents each id occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(0, np.int64)
        for batch in batches:
            more = np.bincount(flat_values(batch.column(0), kind)[0], minlength=len(found))
            more[: len(found)] += found
            found = more
        terms = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(found[terms])], ["term", "n"])

    # Bounded by the tokenizer's vocabulary.
    found = map_batches(encoded.select("terms"), run, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    frequency = np.zeros(int(found["term"].max()) + 1 if len(found) else 1)
    frequency[found["term"]] = found["n"]
    return frequency


def bm25(idf: np.ndarray, counts: np.ndarray, length: np.ndarray | int, mean_length: float) -> np.ndarray:
    return idf * counts * (K1 + 1) / (counts + K1 * (1 - B + B * length / mean_length))


def pivot_weights(encoded: DataFrame, kind: np.dtype, idf: np.ndarray, mean_length: float) -> np.ndarray:
    """Unit BM25 vectors of PIVOTS documents, by term and pivot; pivots alike stand side by side."""
    rows = encoded.filter(F.length("terms") > kind.itemsize).select("row").orderBy(F.xxhash64("row"), "row").limit(PIVOTS).collect()
    drawn = encoded.filter(F.col("row").isin([r["row"] for r in rows])).select("row", "ids").collect()
    weights = np.zeros((len(idf), PIVOTS), np.float32)
    for i, row in enumerate(sorted(drawn, key=lambda r: r["row"])):
        terms, counts = np.unique(np.frombuffer(row["ids"], kind), return_counts=True)
        weights[terms, i] = bm25(idf[terms], counts, counts.sum(), mean_length)
    weights /= np.maximum(np.linalg.norm(weights, axis=0), 1e-9)
    alike = weights.T @ weights
    chain = [0]
    for _ in range(PIVOTS - 1):
        alike[:, chain[-1]] = -1
        chain.append(int(np.argmax(alike[chain[-1]])))
    return weights[:, chain]


def deal(encoded: DataFrame, kind: np.dtype, idf: np.ndarray, mean_length: float, n_docs: int, shards: int) -> DataFrame:
    """``encoded`` with the shard of each document."""
    if shards == 1:
        return encoded.withColumn("shard", F.lit(0).cast("bigint"))
    weights = pivot_weights(encoded, kind, idf, mean_length)
    # Most terms are in no pivot and add nothing; the rows of the others fit a processor's cache.
    told = weights.any(axis=1)
    pivots = encoded.sparkSession.sparkContext.broadcast((np.where(told, np.cumsum(told) - 1, -1), weights[told]))

    @F.arrow_udf("bigint")
    def place(terms: pa.Array, spread: pa.Array) -> pa.Array:
        row_of, rows = pivots.value
        flat, ends = flat_values(terms, kind)
        flat = row_of[flat]
        used = flat >= 0
        flat, ends = flat[used], np.r_[0, np.cumsum(used)][ends]
        likeness = np.array([rows[x].sum(axis=0) for x in np.split(flat, ends[:-1])])
        number, each = np.zeros(len(terms), np.int64), np.arange(len(terms))
        for _ in range(BEST_PIVOTS):
            best = likeness.argmax(axis=1)
            likeness[each, best] = -1
            number = number << PIVOT_BITS | best
        return pa.array(number << SPREAD_BITS | spread.to_numpy())

    spread = F.pmod(F.xxhash64("row"), F.lit(1 << SPREAD_BITS))
    every = max(1, n_docs // (CUT_SAMPLE * shards))
    drawn = encoded.filter(F.pmod(F.xxhash64("row", F.lit(1)), F.lit(every)) == 0)
    sample = drawn.select(place("terms", spread).alias("place"), F.length("ids").alias("size")).toPandas().sort_values(["place", "size"])
    reached = np.cumsum(sample["size"].to_numpy())
    cuts = sample["place"].to_numpy()[np.searchsorted(reached, reached[-1] * np.arange(1, shards) / shards)] if len(sample) else np.zeros(0, np.int64)

    @F.arrow_udf("bigint")
    def shard(places: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(cuts, places.to_numpy(), side="right"))

    return encoded.withColumn("shard", shard(place("terms", spread)))


class Index:
    """BM25 inverted index of one shard: postings by term, as flat arrays."""

    def __init__(self, terms: np.ndarray, counts: np.ndarray, sizes: np.ndarray, lengths: np.ndarray, idf: np.ndarray, mean_length: float):
        doc = np.repeat(np.arange(len(sizes)), sizes)
        used = idf[terms] > 0
        terms, counts, doc = terms[used], counts[used], doc[used]
        weight = bm25(idf[terms], counts, lengths[doc], mean_length)
        order = np.argsort(terms, kind="stable")
        self.n = len(sizes)
        self.docs, self.weights = doc[order], weight[order]
        self.sizes = np.bincount(terms, minlength=len(idf))
        self.ends = np.cumsum(self.sizes)
        self.terms, self.firsts = terms, np.searchsorted(doc, np.arange(self.n + 1))

    def scores(self, seed: int) -> np.ndarray:
        """The score of every document of the shard for the terms of one."""
        terms = self.terms[self.firsts[seed] : self.firsts[seed + 1]]
        if not len(terms):
            return np.zeros(self.n)
        runs = [slice(end - size, end) for end, size in zip(self.ends[terms].tolist(), self.sizes[terms].tolist())]
        docs, weights = (np.concatenate([x[r] for r in runs]) for x in (self.docs, self.weights))
        return np.bincount(docs, weights, minlength=self.n)


def fill_windows(lengths: np.ndarray, index: Index, window: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that hold every token once."""
    unused = np.ones(len(lengths), bool)
    left, sequence, next_seed = int(lengths.sum()), 0, 0
    doc, start = -1, 0
    pieces = []
    while left:
        room = size = min(window, 1 << (left.bit_length() - 1))
        near: Iterator[int] = iter(())
        if doc < 0:
            next_seed += int(np.argmax(unused[next_seed:]))
            doc, start = next_seed, 0
            unused[doc] = False
        seed, ranked = doc, False
        while room:
            if doc < 0:
                if not ranked:
                    others = np.flatnonzero(unused)
                    near, ranked = iter(others[np.argsort(-index.scores(seed)[others], kind="stable")].tolist()), True
                doc, start = next(near), 0
                unused[doc] = False
            length = min(room, int(lengths[doc]) - start)
            pieces.append((doc, start, length, sequence, size - room))
            room -= length
            start += length
            if start == lengths[doc]:
                doc = -1
        left -= size
        sequence += 1
    return pieces


def pack(docs: DataFrame, tokenizer_path: str, end_id: int, key: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """One row per piece: its document's key, start, length and ids (little-endian unsigned 32-bit),
    the document's tokens, the sequence and the piece's offset in it."""
    # Narrow ids leave half as much to compress, shuffle and store.
    kind = np.dtype("<u2" if max(largest_id(tokenizer_path), end_id) < 1 << 16 else "<u4")
    encoded = store(encode_terms(docs, tokenizer_path, end_id, key, text, kind), "packing-tokens", compression="zstd")
    n_docs, tokens = encoded.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.length("ids")) / kind.itemsize, F.lit(0))).first()
    frequency = document_frequencies(encoded, kind)
    idf = np.maximum(0, np.log((n_docs - frequency + 0.5) / (frequency + 0.5)))
    mean_length = tokens / max(n_docs, 1)
    shards = max(1, round(tokens / SHARD_TOKENS))

    def fill(shard: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("row").combine_chunks()
        data = [np.frombuffer(x.as_buffer(), kind) for x in table["ids"]]
        lengths = np.array([len(x) for x in data])
        terms, counts, sizes = count_terms(np.concatenate(data), lengths)
        pieces = np.array(fill_windows(lengths, Index(terms, counts, sizes, lengths, idf, mean_length), window))
        doc, start, length, sequence, offset = pieces.T
        ids = np.concatenate([data[d][s : s + n] for d, s, n in zip(doc, start, length)]).astype("<u4")
        columns = [
            table["key"].take(pa.array(doc)), pa.array(start), pa.array(length), binary_array(ids, 4 * length),
            pa.array(lengths[doc]), pa.array((shard[0].as_py() << 32) + sequence), pa.array(offset),
        ]
        return pa.table(columns, names=["key", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    ship_package(docs.sparkSession)
    schema = PIECES.format(kind=docs.schema[key].dataType.simpleString())
    dealt = deal(encoded, kind, idf, mean_length, n_docs, shards).select("shard", "row", "key", "ids")
    return dealt.groupBy("shard").applyInArrow(fill, schema).withColumnRenamed("key", key)
