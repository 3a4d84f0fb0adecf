"""LM scoring by online logistic context mixing over the bits of words.

A text is its words (A-Z in lower case) and one end. A word is spelled byte by byte, with a space
after it, and each bit is predicted from several hashed contexts: the last one, two and three bytes
of the word and the whole of it so far. A context's counts of zeros and ones give a log-odds input;
a logistic mixer, with one set of weights for each level of evidence, adds the inputs up; a last
map corrects the mixed probability where it has been wrong.

The word before is a context too, the end of the last text before a first word. What followed it in
training texts, by share of its occurrences, is mixed with the spelled probability; the weight
depends on how often the context was met and is learned from all training texts. A training text's
own pairs are taken out of the counts, both to learn and to score it, or it would vouch for itself.
The sum of the logarithms over a text's words is its log-probability.

Contexts of the spelling end at the start of a word: counts are taken over all training words
weighted by how often they occur, and each distinct word is spelled once.
The mixer learns online from every training word, each time with that word's own occurrence taken
out of the counts, so it learns how far to trust them on new text. Tables have a fixed size.

Documents are scored in slices. A slice is stored as its distinct words and the number of each token's
word. Its words and pairs of words, in the order of their hashes, are dealt to buckets, each of which
holds a range of hashes of all slices; counts and prices return in the same order. A frequent word or
pair is so one entry per slice, and neither places nor keys travel back. All of this is kept and moved
as compressed arrays, since the pairs outweigh the texts many times when each is a row.

Defined cases: null and blank texts consist of the end; repeated rows are scored alike; without any
training text every bit has probability 1/2; an empty table gives an empty result; further columns
are not carried along.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import map_batches, ship_package, store, text_slices
from .hashing import BASE, BASE_INVERSE, mix, powers

HELD_OUT_FOLDS = 10
SMOOTHING = 0.1
SLICE_TEXT = 16 << 20
# Slots of each context's table, as powers of two: one, two, three bytes, the word so far.
TABLE_BITS = (16, 19, 21, 23)
OFFSETS = np.cumsum((0, *(1 << b for b in TABLE_BITS)))
CHUNK_SLOTS = 1 << 16
EVIDENCE_LEVELS, CORRECTION_CELLS = 12, 33
WORDS_PER_TASK = 1 << 20
# Entries of all slices that one bucket adds up, about.
WORDS_PER_BUCKET, PAIRS_PER_BUCKET = 1 << 17, 1 << 20
STEP_BYTES = 1 << 16
LEARN_BYTES = 1 << 14
LEARNING_RATE = 0.02
PRIOR = 0.4
# Levels of how often a word before was met, and steps of evidence (quarters of a power of ten).
PAIR_LEVELS, PAIR_STEPS, LOWEST_STEP = 32, 128, -32
SCORED = {
    "held_out": "boolean", "n_tokens": "bigint", "n_known": "bigint", "train_tokens": "bigint",
    "base_score": "double", "score": "double", "bits_per_byte": "double",
}


def pack(values: np.ndarray) -> bytes:
    """An array as compressed bytes, the lowest byte of every value first, then the next."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpack(data: bytes, kind: str) -> np.ndarray:
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    return np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind)[:, 0]


def short(values: np.ndarray) -> np.ndarray:
    """Single precision rounded to 16 bits of fraction, which leaves the lowest byte empty."""
    bits = values.astype("<f4").view("<u4")
    return np.where(np.isfinite(values), bits + np.uint32(0x80) & np.uint32(0xFFFFFF00), bits).view("<f4")


def pack_words(words: list[bytes]) -> bytes:
    return pack(np.frombuffer(b"\n".join(words), np.uint8)) if len(words) > 1 or words[0] else b""


def unpack_words(data: bytes) -> list[bytes]:
    return unpack(data, "u1").tobytes().split(b"\n") if data else [b""]


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, each text with an empty one as its end, and how many each text has."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    # A space after the last word leaves an empty text behind it when the words are parted.
    ended = pc.if_else(pc.equal(trimmed, ""), "", pc.binary_join_element_wise(trimmed, "", " "))
    words = pc.ascii_split_whitespace(ended)
    return words.flatten(), words.value_lengths().to_numpy().astype(np.int64)


def slices(docs: DataFrame, key: str, text: str) -> DataFrame:
    """One row per slice: the keys of its documents, their token counts (below zero if held out), its
    distinct words, and the number of each token's word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in text_slices(batch, most=SLICE_TEXT):
                keys = part.column(0)
                held = np.array([zlib.crc32(str(k).encode()) % HELD_OUT_FOLDS == 0 for k in keys.to_pylist()])
                words, lengths = split_words(part.column(1))
                coded = words.dictionary_encode()
                at = coded.indices.to_numpy()
                # Small numbers for frequent words take the least room.
                frequent = np.argsort(-np.bincount(at), kind="stable")
                rank = np.empty(len(frequent), "<u4")
                rank[frequent] = np.arange(len(frequent))
                row = {
                    "slice": number, "n_tokens": len(at), "n_words": len(frequent), "lengths": pack(np.where(held, -lengths, lengths)),
                    "words": pack_words(coded.dictionary.take(pa.array(frequent)).cast(pa.binary()).to_pylist()), "tokens": pack(rank[at]),
                }
                listed = pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), keys)
                yield pa.RecordBatch.from_arrays([listed, *(pa.array([x]) for x in row.values())], ["keys", *row])
                number += 1

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = f"keys array<{kind}>, slice bigint, n_tokens bigint, n_words bigint, lengths binary, words binary, tokens binary"
    return map_batches(rows, run, schema)


class Slice:
    """A stored slice: its words, the number of each token's word, and which tokens are learned from."""

    def __init__(self, row: dict):
        lengths = unpack(row["lengths"], "<i8")
        self.held_out, self.lengths = lengths < 0, np.abs(lengths)
        self.words, self.tokens = unpack_words(row["words"]), unpack(row["tokens"], "<u4").astype(np.int64)
        self.learned = np.repeat(~self.held_out, self.lengths)
        self.hashes = hash_array(np.array(self.words, object), categorize=False)

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The words of each distinct pair, its hash, and the number of each token's pair."""
        before = np.r_[0, self.tokens[:-1]]
        before[np.cumsum(self.lengths) - self.lengths] = self.tokens[self.lengths[0] - 1]
        pairs, which = np.unique(before << 32 | self.tokens, return_inverse=True)
        first, second = pairs >> 32, pairs & 0xFFFFFFFF
        return first, second, mix(self.hashes[first] * BASE + self.hashes[second]), which

    def trained(self, which: np.ndarray, n: int) -> np.ndarray:
        """How often each of ``n`` words or pairs occurs in training documents."""
        return np.bincount(which[self.learned], minlength=n).astype("<i8")


def deal(lists: DataFrame, buckets: int, of_pairs: bool) -> DataFrame:
    """The words or pairs of every slice by bucket, in the order of their hashes, with their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                part = Slice(row)
                hashes, which = part.pairs()[2:] if of_pairs else (part.hashes, part.tokens)
                order = np.argsort(hashes, kind="stable")
                hashes, met = hashes[order], part.trained(which, len(hashes))[order]
                bucket = ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
                found, starts = np.unique(bucket, return_index=True)
                runs = [slice(a, b) for a, b in zip(starts, [*starts[1:], len(bucket)])]
                # Hashes in order differ by little, which leaves less to store.
                held = [pack(np.diff(hashes[r], prepend=np.uint64(0))) if of_pairs else pack_words([part.words[i] for i in order[r]]) for r in runs]
                columns = [found, np.full(len(found), row["slice"]), held, [pack(met[r]) for r in runs]]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["bucket", "slice", "held", "met"])

    return map_batches(lists.select("slice", "lengths", "words", "tokens"), run, "bucket bigint, slice bigint, held binary, met binary")


def add_up(table: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words of a bucket and their counts; the word of each entry, and where slices end."""
    held = [unpack_words(x) for x in table["held"].to_pylist()]
    words = pa.array(chain.from_iterable(held), pa.binary()).dictionary_encode()
    which = words.indices.to_numpy()
    met = np.concatenate([unpack(x, "<i8") for x in table["met"].to_pylist()])
    return words.dictionary, np.bincount(which, met).astype("<i8"), which, np.cumsum(list(map(len, held)))[:-1]


def returned(table: pa.Table, ends: np.ndarray, c: np.ndarray, price: np.ndarray | None = None) -> pa.Table:
    """Counts and prices of a bucket's entries, one row per slice."""
    prices = [None] * len(table) if price is None else list(map(pack, np.split(price, ends)))
    return pa.table({"slice": table["slice"], "bucket": table["bucket"], "c": list(map(pack, np.split(c, ends))), "price": pa.array(prices, pa.binary())})


RETURNED = "slice bigint, bucket bigint, c binary, price binary"


def count_words(lists: DataFrame, buckets: int) -> DataFrame:
    """Every distinct word with its occurrences in training documents."""

    def add(table: pa.Table) -> pa.Table:
        words, c, _, _ = add_up(table)
        return pa.table({"word": words, "c": c})

    return deal(lists, buckets, False).groupBy("bucket").applyInArrow(add, "word binary, c bigint")


class Bits:
    """The bits of a list of words with the table slots of their contexts."""

    def __init__(self, words: list[bytes]):
        self.bytes = np.frombuffer(b" ".join(words) + b" ", np.uint8).astype(np.uint64)
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        starts = np.cumsum(lengths) - lengths
        self.word = np.repeat(np.arange(len(words)), lengths)
        inside = np.arange(len(self.bytes)) - starts[self.word]
        recent = np.zeros(len(self.bytes), np.uint64)
        contexts = []
        for back in (1, 2, 3):
            earlier = np.r_[np.zeros(back, np.uint64), self.bytes[:-back]][: len(self.bytes)]
            recent = recent << np.uint64(8) | np.where(inside >= back, earlier, 0).astype(np.uint64)
            contexts.append(recent)
        sums = np.r_[np.uint64(0), np.cumsum((self.bytes + np.uint64(1)) * powers(BASE, len(self.bytes)), dtype=np.uint64)[:-1]]
        begun = (sums - sums[starts][self.word]) * powers(BASE_INVERSE, len(self.bytes))[starts][self.word]
        self.contexts = [mix((c + np.uint64(k)) * BASE) for k, c in enumerate([*contexts, begun])]

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(word, bit, slots by context) for a run of bytes and one bit of each at a time."""
        for start in range(0, len(self.bytes), STEP_BYTES):
            run = slice(start, start + STEP_BYTES)
            value = self.bytes[run]
            for k in range(8):
                node = (np.uint64(1 << k) | value >> np.uint64(8 - k)) * BASE
                slots = np.stack(
                    [((c[run] ^ node) * BASE_INVERSE >> np.uint64(64 - b)).astype(np.int64) + o for c, b, o in zip(self.contexts, TABLE_BITS, OFFSETS)]
                )
                yield self.word[run], (value >> np.uint64(7 - k) & np.uint64(1)).astype(np.int64), slots


def inputs(zeros: np.ndarray, ones: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of each context, and the level of evidence behind the longest."""
    zeros, ones = np.maximum(zeros, 0), np.maximum(ones, 0)
    level = np.minimum(np.log2(1 + zeros[-1] + ones[-1]).astype(np.int64), EVIDENCE_LEVELS - 1)
    return np.log((ones + PRIOR) / (zeros + PRIOR)), level


def squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -20, 20)))


def cell(mixed: np.ndarray) -> np.ndarray:
    """Where a mixed log-odds value lies in the correction map."""
    return np.rint(np.clip(mixed, -8, 8) * 2).astype(np.int64) + CORRECTION_CELLS // 2


def word_batches(table: pa.RecordBatch, most: int = LEARN_BYTES) -> Iterator[pa.RecordBatch]:
    return text_slices(table, "word", most)


def count_bits(vocabulary: DataFrame, tasks: int) -> np.ndarray:
    """How often each slot saw a zero and a one, weighted by the words' occurrences.

    Words met once are left out of the whole-word context: they would fill its table, and taken
    out of the counts, as the mixer learns, they say nothing there.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Numpy adds at places of a flat array several times as fast as at pairs of places.
        seen = np.zeros(2 * OFFSETS[-1], np.float32)
        for batch in batches:
            for part in word_batches(batch, 1 << 20):
                weight = part.column("c").to_numpy().astype(np.float32)
                for word, bit, slots in Bits(part.column("word").to_pylist()):
                    w = weight[word]
                    slots += bit * OFFSETS[-1]
                    for s in slots[:-1]:
                        np.add.at(seen, s, w)
                    again = w > 1
                    np.add.at(seen, slots[-1][again], w[again])
        chunks = seen.reshape(2, -1, CHUNK_SLOTS).transpose(1, 0, 2)
        for i, x in enumerate(chunks):
            if x.any():
                yield pa.RecordBatch.from_arrays([pa.array([i]), pa.array([pack(x.astype("<f4").ravel())], pa.binary())], ["chunk", "seen"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(unpack(x.as_py(), "<f4").astype(np.float64) for x in table["seen"]).reshape(2, -1)
        total *= np.minimum(1, 60_000 / np.maximum(total.sum(axis=0), 1))
        return pa.table({"chunk": table["chunk"][:1], "seen": pa.array([total.astype("<f2").tobytes()], pa.binary())})

    parts = map_batches(vocabulary.coalesce(tasks), run, "chunk bigint, seen binary")
    found = np.zeros((OFFSETS[-1] // CHUNK_SLOTS, 2, CHUNK_SLOTS), np.float16)
    for row in parts.groupBy("chunk").applyInArrow(add, "chunk bigint, seen binary").toLocalIterator():
        found[row["chunk"]] = np.frombuffer(row["seen"], "<f2").reshape(2, -1)
    return found.transpose(1, 0, 2).reshape(2, -1)


def learn_mixer(vocabulary: DataFrame, tasks: int, table) -> tuple[np.ndarray, np.ndarray]:
    """Mixer weights by level of evidence, and the correction map, from all training words."""
    shape = (EVIDENCE_LEVELS, len(TABLE_BITS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        zeros, ones = table.value
        weights, total = np.full(shape, 1 / len(TABLE_BITS)), 0.0
        hits = np.zeros(2 * EVIDENCE_LEVELS * CORRECTION_CELLS)
        for batch in batches:
            for part in word_batches(batch):
                times = part.column("c").to_numpy().astype(np.float64)
                total += times.sum()
                for word, bit, slots in Bits(part.column("word").to_pylist()):
                    x, level = inputs(zeros[slots].astype(np.float32) - (1 - bit), ones[slots].astype(np.float32) - bit)
                    mixed = (weights[level].T * x).sum(axis=0)
                    w = times[word]
                    np.add.at(hits, (bit * EVIDENCE_LEVELS + level) * CORRECTION_CELLS + cell(mixed), w)
                    error = w * (bit - squash(mixed))
                    share = np.bincount(level, w, EVIDENCE_LEVELS) + 1e-9
                    slope = np.stack([np.bincount(level, error * k, EVIDENCE_LEVELS) for k in x], axis=1)
                    weights += LEARNING_RATE * slope / share[:, None]
        if total:
            yield pa.RecordBatch.from_pylist([{"total": total, "weights": weights.tobytes(), "hits": hits.tobytes()}])

    weights, total, hits = np.zeros(shape), 0.0, np.zeros((2, EVIDENCE_LEVELS, CORRECTION_CELLS))
    for row in map_batches(vocabulary.coalesce(tasks), run, "total double, weights binary, hits binary").toLocalIterator():
        weights += row["total"] * np.frombuffer(row["weights"]).reshape(shape)
        total += row["total"]
        hits += np.frombuffer(row["hits"]).reshape(hits.shape)
    centre = squash((np.arange(CORRECTION_CELLS) - CORRECTION_CELLS // 2) / 2)
    return weights / max(total, 1), (hits[1] + 20 * centre) / (hits.sum(axis=0) + 20)


def price_words(lists: DataFrame, buckets: int, table, weights: np.ndarray, correction: np.ndarray) -> DataFrame:
    """The count and the log10 probability of every slice's words."""

    def price(words: pa.Array) -> Iterator[np.ndarray]:
        zeros, ones = table.value
        for part in word_batches(pa.record_batch([words], ["word"]), 1 << 20):
            total = np.zeros(part.num_rows)
            for word, bit, slots in Bits(part.column("word").to_pylist()):
                x, level = inputs(zeros[slots].astype(np.float32), ones[slots].astype(np.float32))
                mixed = (weights[level].T * x).sum(axis=0)
                p = (squash(mixed) + correction[level, cell(mixed)]) / 2
                total += np.bincount(word, np.log10(np.where(bit, p, 1 - p)), len(total))
            yield total

    def add(found: pa.Table) -> pa.Table:
        words, c, which, ends = add_up(found)
        return returned(found, ends, c[which], np.concatenate(list(price(words)))[which].astype("<f4"))

    return deal(lists, buckets, False).groupBy("bucket").applyInArrow(add, RETURNED)


def count_pairs(lists: DataFrame, buckets: int) -> DataFrame:
    """How often each pair of a slice occurs in all training documents."""

    def add(found: pa.Table) -> pa.Table:
        pairs = [np.cumsum(unpack(x, "<u8"), dtype=np.uint64) for x in found["held"].to_pylist()]
        met = np.concatenate([unpack(x, "<i8") for x in found["met"].to_pylist()])
        _, which = np.unique(np.concatenate(pairs), return_inverse=True)
        return returned(found, np.cumsum(list(map(len, pairs)))[:-1], np.bincount(which, met).astype("<i8")[which])

    return deal(lists, buckets, True).groupBy("bucket").applyInArrow(add, RETURNED)


def evidence(pair: np.ndarray, before: np.ndarray, price: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The level of the word before, and the power of ten by which a pair's share of its occurrences
    exceeds the spelled probability."""
    with np.errstate(divide="ignore"):
        power = np.where(pair > 0, np.log10(np.maximum(pair, 0)) - np.log10(np.maximum(before, 1)) - price, -np.inf)
    return np.minimum(np.ceil(np.log2(1 + np.maximum(before, 0))).astype(np.int64), PAIR_LEVELS - 1), power


def pair_weights(hits: np.ndarray) -> np.ndarray:
    """The most likely weight of the word before at each level, from pairs by level and evidence."""
    odds = np.r_[0, 10.0 ** ((np.arange(1, PAIR_STEPS) + LOWEST_STEP) / 4)]
    weights = np.full((PAIR_LEVELS, 1), 0.5)
    for _ in range(200):
        due = weights * odds / (weights * odds + 1 - weights)
        weights = ((hits * due).sum(axis=1, keepdims=True) + 0.5) / (hits.sum(axis=1, keepdims=True) + 1)
    # A word that was never met says nothing of the next.
    weights[0] = 0
    return weights[:, 0]


def score(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: held_out (not learned from), token counts, the smoothed unigram score,
    the model's log10 probability, and its bits per byte of words."""
    spark = docs.sparkSession
    ship_package(spark)
    lists = store(slices(docs, key, text), "word-lists")
    tokens, entries = lists.agg(F.coalesce(F.sum("n_tokens"), F.lit(0)), F.coalesce(F.sum("n_words"), F.lit(0))).first()
    word_buckets, pair_buckets = entries // WORDS_PER_BUCKET + 1, tokens // PAIRS_PER_BUCKET + 1
    known = store(count_words(lists, word_buckets).filter("c > 0"), "word-counts")
    distinct, total = known.agg(F.count(F.lit(1)), F.coalesce(F.sum("c"), F.lit(0))).first()
    tasks = math.ceil(max(distinct, 1) / WORDS_PER_TASK)
    table = spark.sparkContext.broadcast(count_bits(known, tasks))
    weights, correction = learn_mixer(known, tasks, table)
    found = price_words(lists, word_buckets, table, weights, correction).union(count_pairs(lists, pair_buckets))

    def add(listed: pa.Table, found: pa.Table) -> pa.Table:
        row = listed.to_pylist()[0]
        part = Slice(row)
        first, second, hashes, at = part.pairs()
        found = found.sort_by("bucket")
        of_words = pc.is_valid(found["price"])

        def by_hash(rows: pa.Table, column: str, kind: str, hashes: np.ndarray) -> np.ndarray:
            values = np.empty(len(hashes), kind)
            values[np.argsort(hashes, kind="stable")] = np.concatenate([unpack(x, kind) for x in rows[column].to_pylist()])
            return values

        c, price = (by_hash(found.filter(of_words), x, kind, part.hashes) for x, kind in (("c", "<i8"), ("price", "<f4")))
        counts = by_hash(found.filter(pc.invert(of_words)), "c", "<i8", hashes)
        price = price.astype(np.float64)
        base = np.log10((c + SMOOTHING) / (total + SMOOTHING * (distinct + 1)))
        text = np.repeat(np.arange(len(part.lengths)) << 32, part.lengths)

        def own(x: np.ndarray) -> np.ndarray:
            _, which, times = np.unique(text | x, return_inverse=True, return_counts=True)
            return np.where(part.learned, times[which], 0)

        before, word = first[at], second[at]
        level, power = evidence(counts[at] - own(at), c[before] - own(before), price[word])
        step = np.where(np.isinf(power), 0, np.clip(np.rint(4 * np.maximum(power, -99)) - LOWEST_STEP, 1, PAIR_STEPS - 1)).astype(np.int64)
        hits = np.bincount((level * PAIR_STEPS + step)[part.learned], minlength=PAIR_LEVELS * PAIR_STEPS).astype(np.float64)
        size = np.fromiter(map(len, part.words), np.int64, len(part.words)) + 1
        starts = np.cumsum(part.lengths) - part.lengths
        sums = {"n_known": (c > 0).astype(np.int64), "base_score": base, "spelled": price, "n_bytes": size}
        weighed = {name: pack(np.add.reduceat(x[word], starts)) for name, x in sums.items()}
        weighed |= {"lengths": row["lengths"], "levels": pack(level.astype(np.uint8)), "powers": pack(short(power)), "hits": hits.tobytes()}
        return pa.table({"keys": listed["keys"], **{name: [x] for name, x in weighed.items()}})

    kind = docs.schema[key].dataType.simpleString()
    schema = f"keys array<{kind}>, n_known binary, base_score binary, spelled binary, n_bytes binary, lengths binary, levels binary, powers binary, hits binary"
    listed = lists.select(F.col("slice").alias("of"), "keys", "lengths", "words", "tokens")
    weighed = store(listed.groupBy("of").cogroup(found.groupBy("slice")).applyInArrow(add, schema), "pair-evidence")
    hits = np.zeros((PAIR_LEVELS, PAIR_STEPS))
    for row in weighed.select("hits").toLocalIterator():
        hits += np.frombuffer(row["hits"]).reshape(hits.shape)
    with np.errstate(divide="ignore"):
        follows, spelled = np.log(pair_weights(hits)), np.log1p(-pair_weights(hits))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, row in zip(batch.column("keys"), batch.drop_columns("keys").to_pylist()):
                lengths, level, power = (unpack(row[x], kind) for x, kind in (("lengths", "<i8"), ("levels", "u1"), ("powers", "<f4")))
                n_known, n_bytes, base, score = (unpack(row[x], kind) for x, kind in (("n_known", "<i8"), ("n_bytes", "<i8"), ("base_score", "<f8"), ("spelled", "<f8")))
                n_tokens = np.abs(lengths)
                gain = np.logaddexp(follows[level] + power.astype(np.float64) * math.log(10), spelled[level]) / math.log(10)
                score = score + np.add.reduceat(gain, np.cumsum(n_tokens) - n_tokens)
                columns = [lengths < 0, n_tokens, n_known, np.full(len(lengths), total), base, score, -score * math.log2(10) / n_bytes]
                yield pa.RecordBatch.from_arrays([keys.values, *map(pa.array, columns)], [key, *SCORED])

    types = ", ".join(f"{name} {kind}" for name, kind in SCORED.items())
    return map_batches(weighed.drop("hits"), finish, f"`{key}` {kind}, {types}")
