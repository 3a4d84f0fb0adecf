"""MinHash near-dedup with tensored banding, exact verification and connected components.

Documents are sets of word shingles; two are linked when their Jaccard similarity reaches the
threshold. A table key joins two half keys, one from each of two small collections, so
2 x HALVES half keys of ROWS minhashes each stand for HALVES**2 tables: a pair at similarity s meets
in one with probability (1 - (1 - s**ROWS)**HALVES)**2, which is 0.998 at 0.8 and over 0.9999 at 0.9.

Equal sets are one class from the start, so copies never form pairs. Half keys that only one class
has are dropped before keys are formed. Members of a bucket are first compared with its most
central class. Pairs of one bucket that are in different components after that are then compared
too, unless small parity sketches of their sets, which never show more differences than there are,
already rule a link out. So no link between components is missed, and a large group of near copies
does not turn into all its pairs. Every link is confirmed on the full shingle sets.

Defined cases: words are split at ASCII white space and compared with A-Z in lower case; a text with
fewer words than a shingle is one shingle; null and blank texts have none and link with nothing;
repeated rows are copies of each other; the smallest key of a component stands for it; an empty
table gives an empty result; all columns pass through ``keep_one_each`` unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .frames import WHITE_SPACE, list_array, map_batches, store, text_slices, unused
from .hashing import BASE, BASE_INVERSE, mix, powers

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
HALVES, ROWS = 10, 3
# 64-bit words of a parity sketch.
SKETCH_WORDS = 16
# Documents of one step; their number within it takes the top bits of a sort key.
DOC_BITS = 12
VALUE_BITS = np.uint64(64 - DOC_BITS)
RANDOM = np.random.default_rng(20240501)
BYTE_VALUES = RANDOM.integers(1, 1 << 63, 256, np.uint64)
BYTE_VALUES[ord("A") : ord("Z") + 1] = BYTE_VALUES[ord("a") : ord("z") + 1]
IS_SPACE = np.isin(np.arange(256), [ord(c) for c in WHITE_SPACE])
FLIPS, FACTORS = RANDOM.integers(1, 1 << 63, (2, 2 * HALVES * ROWS), np.uint64)
FACTORS |= np.uint64(1)


def shingle_sets(texts: list[str | None], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Flat distinct shingle hashes of at most 2**DOC_BITS texts, and the size of each text's set.

    Words are hashed all at once: a running sum of byte values times powers of an odd base gives
    every word's polynomial hash as a difference, brought to one scale by the inverse power.
    """
    encoded = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    raw = np.frombuffer(b"\n".join(encoded) + b"\n", np.uint8)
    space = IS_SPACE[raw]
    first = np.flatnonzero(~space & np.r_[True, space[:-1]])
    last = np.flatnonzero(~space & np.r_[space[1:], True])
    sums = np.r_[np.uint64(0), np.cumsum(BYTE_VALUES[raw] * powers(BASE, len(raw)), dtype=np.uint64)]
    word = mix((sums[last + 1] - sums[first]) * powers(BASE_INVERSE, len(raw))[first])
    ends = np.cumsum([len(x) + 1 for x in encoded])
    doc = np.searchsorted(ends, first, side="right")
    words = np.bincount(doc, minlength=len(texts))
    begin = np.cumsum(words) - words

    whole = np.flatnonzero(doc[size - 1 :] == doc[: len(doc) - size + 1]) if len(doc) >= size else np.zeros(0, np.int64)
    short = np.flatnonzero((words > 0) & (words < size))
    hashes = []
    for start, count in ((whole, np.full(len(whole), size)), (begin[short], words[short])):
        h = word[start]
        for k in range(1, size):
            more = count > k
            h[more] = mix(h[more] * BASE + word[start[more] + k])
        hashes.append(h)
    owner = np.r_[doc[whole], short].astype(np.uint64)
    keys = np.unique(owner << VALUE_BITS | np.concatenate(hashes) >> np.uint64(DOC_BITS))
    return keys & ((np.uint64(1) << VALUE_BITS) - np.uint64(1)), np.bincount((keys >> VALUE_BITS).astype(np.int64), minlength=len(texts))


def signatures(values: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A fingerprint and the 2 x HALVES half keys of every set; zeros for empty sets."""
    prints, halves = np.zeros(len(sizes), np.int64), np.zeros((len(sizes), 2 * HALVES), np.int64)
    full = np.flatnonzero(sizes)
    if len(full):
        starts = (np.cumsum(sizes) - sizes)[full]
        prints[full] = mix(np.add.reduceat(mix(values * BASE), starts) + sizes[full].astype(np.uint64)).view(np.int64)
        for half in range(2 * HALVES):
            key = np.full(len(full), half, np.uint64)
            for i in range(half * ROWS, (half + 1) * ROWS):
                key = mix(key * BASE + np.minimum.reduceat((values ^ FLIPS[i]) * FACTORS[i], starts))
            halves[full, half] = key.view(np.int64)
    return prints, halves


def sketches(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Per set SKETCH_WORDS words whose bits say whether an odd number of its hashes falls on them.

    Hashes that two sets share cancel out, so each bit in which their sketches differ stands for at
    least one hash that only one of them has.
    """
    bits = 64 * SKETCH_WORDS
    place = np.repeat(np.arange(len(sizes)) * bits, sizes) + (values % np.uint64(bits)).astype(np.int64)
    odd = (np.bincount(place, minlength=len(sizes) * bits) & 1).astype(np.uint8)
    return np.packbits(odd).view(np.int64)


def _sets(docs: DataFrame, key: str, text: str, size: int, full: bool) -> DataFrame:
    """Per document its key, set size, class (fingerprint) and half keys, or its sketch and full set instead."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, most_rows=1 << DOC_BITS):
                values, sizes = shingle_sets(part.column(1).to_pylist(), size)
                prints, halves = signatures(values, sizes)
                columns = {"key": part.column(0), "n": pa.array(sizes), "class": pa.array(prints)}
                if full:
                    columns["sketch"] = list_array(sketches(values, sizes), np.full(len(sizes), SKETCH_WORDS))
                    columns["hashes"] = list_array(values.view(np.int64), sizes)
                else:
                    columns["hashes"] = list_array(halves.reshape(-1), np.full(len(sizes), 2 * HALVES))
                yield pa.RecordBatch.from_pydict(columns)

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return map_batches(rows, run, f"key {kind}, n bigint, class bigint, {'sketch array<bigint>, ' if full else ''}hashes array<bigint>")


def _table_keys(classes: DataFrame) -> DataFrame:
    """(bucket, l, class, n, c), l being the left half key and c the bucket's classes, for every bucket of more than one class."""
    halves = classes.select("class", "n", F.posexplode("halves").alias("half", "hash"))
    shared = halves.groupBy("hash").agg(F.count(F.lit(1)).alias("c")).filter("c > 1").select("hash")
    side = halves.join(shared, "hash", "left_semi").groupBy("class", "n").agg(
        F.collect_list(F.when(F.col("half") < HALVES, F.col("hash"))).alias("left"),
        F.collect_list(F.when(F.col("half") >= HALVES, F.col("hash"))).alias("right"),
    )
    keys = side.withColumn("l", F.explode("left")).select("class", "n", "l", F.explode("right").alias("r")).select(
        F.xxhash64("l", "r").alias("bucket"), "l", "class", "n"
    )
    return keys.join(keys.groupBy("bucket").agg(F.count(F.lit(1)).alias("c")).filter("c > 1"), "bucket")


def _leaders(keys: DataFrame) -> DataFrame:
    """(bucket, b) with the class of each bucket that meets most others in all its buckets.

    The text that a group's copies were made from resembles each of them more than they resemble
    one another, and so meets most of them; compared with it, the group is linked at once.
    """
    weights = keys.groupBy("class").agg(F.sum("c").alias("met"))
    best = keys.join(weights, "class").groupBy("bucket").agg(F.max(F.struct("met", "class")).alias("best"))
    return best.select("bucket", F.col("best.class").alias("b"))


def _class_sets(wanted: DataFrame, docs: DataFrame, classes: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """(class, sketch, hashes) of each wanted class, taken from one of its documents."""
    members = classes.join(wanted, "class", "left_semi").select(F.col("least").alias(key))
    sets = _sets(docs.join(members, key, "left_semi"), key, text, size, full=True)
    return store(sets, "shingle-sets", compression="zstd").dropDuplicates(["class"]).select("class", "sketch", "hashes")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    a, b = (sets.select(F.col("class").alias(c), F.col("hashes").alias(f"{c}_set")) for c in "ab")
    common = F.size(F.array_intersect("a_set", "b_set"))
    union = F.size("a_set") + F.size("b_set") - common
    return pairs.join(a, "a").join(b, "b").filter(100 * common >= percent * union).select("a", "b")


def groups(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """One row per document: key, n_shingles, component_id (its smallest key) and kept."""
    signed = store(_sets(docs, key, text, size, full=False), "minhash-signatures")
    classes = store(
        signed.filter("n > 0").groupBy("class", "n").agg(F.min("key").alias("least"), F.first("hashes").alias("halves")), "shingle-classes"
    )
    keys = store(_table_keys(classes), "minhash-keys")
    leaders = _leaders(keys)
    near = F.expr(f"100 * least(n, m) >= {percent} * greatest(n, m)")
    sizes = classes.select(F.col("class").alias("b"), F.col("n").alias("m"))
    star = keys.join(leaders, "bucket").filter("class <> b").select(F.col("class").alias("a"), "b", "n").distinct()
    star = store(star.join(sizes, "b").filter(near).select("a", "b"), "near-pairs")
    paired = star.select(F.col("a").alias("class")).union(star.select("b")).distinct()
    links = store(_confirmed(star, _class_sets(paired, docs, classes, key, text, size), percent), "near-links")
    found = connected_components(links, "a", "b")

    # Pairs that share a bucket but no component yet. They meet in fewer places by their left half
    # keys, and one of the two is always outside the component that is the most common there.
    placed = keys.join(found.withColumnRenamed("node", "class"), "class", "left").withColumn("root", F.coalesce("root", "class"))
    mixed = placed.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low <> high").select("bucket")
    placed = store(placed.join(mixed, "bucket", "left_semi").select("l", "class", "n", "root").distinct(), "open-buckets")
    sets = _class_sets(placed.select("class").distinct(), docs, classes, key, text, size)
    main = placed.groupBy("l", "root").count().groupBy("l").agg(F.max(F.struct("count", "root")).alias("most")).select("l", "most.root")
    members = placed.join(sets.select("class", "sketch"), "class")
    others = members.select("l", *(F.col(c).alias(f"b_{c}") for c in ("class", "n", "root", "sketch")))
    differ = sum((F.bit_count(F.col("sketch")[i].bitwiseXOR(F.col("b_sketch")[i])) for i in range(SKETCH_WORDS)), F.lit(0))
    # Sets of n and m hashes of which d are in one only have the similarity (n + m - d) / (n + m + d).
    possible = (100 + percent) * differ <= (100 - percent) * (F.col("n") + F.col("b_n"))
    rest = members.join(main, ["l", "root"], "left_anti").join(others, "l").filter((F.col("root") != F.col("b_root")) & possible)
    rest = rest.select(F.greatest("class", "b_class").alias("a"), F.least("class", "b_class").alias("b")).distinct()
    tried = star.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    rest = store(rest.join(tried, ["a", "b"], "left_anti"), "near-pairs")
    if not rest.isEmpty():
        more = store(_confirmed(rest, sets, percent), "near-links")
        if not more.isEmpty():
            found = connected_components(more.union(found), "a", "b")

    rooted = classes.select("class", "least").join(found.withColumnRenamed("node", "class"), "class", "left")
    rooted = rooted.withColumn("root", F.coalesce("root", "class"))
    smallest = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    component = rooted.join(smallest, "root").select("class", "component_id")
    id_ = F.coalesce("component_id", "key")
    judged = signed.select("key", "n", F.when(F.col("n") > 0, F.col("class")).alias("class")).join(component, "class", "left")
    return judged.select(F.col("key").alias(key), F.col("n").alias("n_shingles"), id_.alias("component_id"), F.col("key").eqNullSafe(id_).alias("kept"))


def keep_one_each(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """The documents without those that another one stands for."""
    (gone,) = unused(docs, "gone")
    dropped = groups(docs, key, text, size, percent).filter("not kept").select(F.col(key).alias(gone))
    return docs.join(dropped, F.col(key) == F.col(gone), "left_anti")
