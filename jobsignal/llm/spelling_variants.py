"""Spelling variants: each word of a vocabulary with the far more frequent word one letter away.

Two words that differ by one inserted, deleted or replaced letter share the first or the last half of
the shorter one's letters. So a word is compared in four blocks: with words of its own length or one letter
more, and with words of one letter less, that have either half in common. A large block is dealt into
chunks, and each pair of chunks is compared for itself.

Words are compared by a bit-sliced index: for every position and letter, one bit for each word of the
block that has the letter there. A word is looked up letter by letter. Bit-parallel steps carry
the set that agrees so far along with the three sets that have used up their one difference: a replaced
letter keeps the position, a missing or an additional letter shifts it by one.

A word's form is its most frequent near word, if that is ``ratio`` times as frequent. Forms of forms
lead to the root.

Defined cases: null and empty texts have no words; a word given in several rows counts for the sum of
them, null words for nothing; equal frequencies go by code-point order; an empty table gives an
empty result; further columns are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import map_batches, ship_package, store, text_slices

LEAST_LETTERS, LEAST_COUNT, RATIO = 6, 5, 5
# Most words of a chunk, words compared by one index on average, and indexes of a task.
CHUNK, CELL_WORDS, TASK_CELLS = 2048, 4096, 16
# Latin letters in lower-cased UTF-8: a to z and U+00C0 to U+00FF.
LETTERS = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")


def document_words(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, word, n): how often each run of Latin letters occurs in each whole text, A-Z lower-cased."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                found = [Counter(LETTERS.findall(t.lower())) if t else {} for t in part.column(1).cast(pa.binary()).to_pylist()]
                sizes = np.fromiter(map(len, found), np.int64, len(found))
                words = pa.array(chain.from_iterable(found), pa.binary(), size=int(sizes.sum())).cast(pa.string())
                counts = np.fromiter(chain.from_iterable(x.values() for x in found), np.int64, len(words))
                keys = part.column(0).take(pa.array(np.repeat(np.arange(len(found)), sizes)))
                yield pa.RecordBatch.from_arrays([keys, words, pa.array(counts)], ["key", "word", "n"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return map_batches(rows, count, f"key {kind}, word string, n bigint").withColumnRenamed("key", key)


def bit_rows(labels: np.ndarray, kinds: int, width: int) -> np.ndarray:
    """For each label below ``kinds``, the bits of the items that have it, as 64-bit words."""
    marks = np.zeros((kinds, width * 64), bool)
    marks[labels, np.arange(len(labels))] = True
    return np.packbits(marks, axis=1, bitorder="little").view("<u8")


def near_pairs(words: list[str], own: np.ndarray, other: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (a, b) where word b differs from word a by exactly one letter, own[b] == other[a], and the
    shorter of them (either, if equally long) has least[a] letters.

    ``words`` come longest first.
    """
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    flat = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
    alphabet, codes = np.unique(flat, return_inverse=True)
    begins = np.cumsum(lengths) - lengths
    width = -(-len(words) // 64)
    nothing = np.zeros((len(alphabet), width), "<u8")

    def index(position: int) -> np.ndarray:
        having = int(np.searchsorted(-lengths, -position))
        return bit_rows(codes[begins[:having] + position], len(alphabet), width) if having else nothing

    agree = bit_rows(own, int(max(own.max(), other.max())) + 1, width)[other]
    replaced, missing, added = (np.zeros_like(agree) for _ in range(3))
    before, here, after = nothing, index(0), index(1)
    for i in range(int(lengths[0])):
        having = int(np.searchsorted(-lengths, -i))
        letter = codes[begins[:having] + i]
        a, r, m, p = agree[:having], replaced[:having], missing[:having], added[:having]
        same = here[letter]
        p |= a
        p &= after[letter]
        m &= before[letter]
        m |= a
        r &= same
        r |= a & ~same
        a &= same
        before, here, after = here, after, index(i + 2)
    # The last row is for lengths that no word has.
    known, of = np.unique(lengths, return_inverse=True)
    sized = bit_rows(of, len(known) + 1, width)

    def long(wanted: np.ndarray) -> np.ndarray:
        at = np.searchsorted(known, wanted)
        return sized[np.where(np.r_[known, -1][at] == wanted, at, len(known))]

    not_shorter = replaced & long(lengths) | (added | agree) & long(lengths + 1)
    near = np.where((lengths == least)[:, None], not_shorter, missing & long(lengths - 1))
    rows, columns = np.nonzero(near)
    item, bit = np.nonzero(np.unpackbits(near[rows, columns].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    return rows[item], columns[item] * 64 + bit


def compare_block(cell: pa.Table) -> pa.Table:
    """For each word of the cell's blocks with near words there: their number, and the most frequent."""
    words = cell["word"].to_pylist()
    order = sorted(range(len(words)), key=lambda i: -len(words[i]))
    words = [words[i] for i in order]
    n, end, least, block, chunk, partner = (cell[c].to_numpy()[order] for c in ("n", "end", "least", "block", "chunk", "partner"))
    # A word meets the words of its own block that are in the partner chunk.
    labels = np.unique(np.r_["1", [block, chunk], [block, partner]], axis=1, return_inverse=True)[1].reshape(2, -1)
    a, b = near_pairs(words, labels[0], labels[1], least)
    # Pairs that share both halves meet twice; those of the blocks by first letters count.
    half = (least // 2).tolist()
    again = np.array([end[i] == 1 and words[i][: half[i]] == words[j][: half[i]] for i, j in zip(a.tolist(), b.tolist())], bool)
    a, b = a[~again], b[~again]
    place = np.empty(len(words), np.int64)
    place[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
    best = np.lexsort((place[b], -n[b], a))
    a, b = a[best], b[best]
    first = np.flatnonzero(np.r_[True, a[1:] != a[:-1]]) if len(a) else np.zeros(0, np.int64)
    return pa.table({
        "word": pa.array([words[i] for i in a[first].tolist()], pa.string()),
        "n_near": np.diff(np.r_[first, len(a)]),
        "near_n": n[b[first]],
        "near": pa.array([words[i] for i in b[first].tolist()], pa.string()),
    })


def near_words(vocabulary: DataFrame, size: int) -> DataFrame:
    """(word, n_near, near_n, near) for the words of a ``vocabulary`` of ``size`` rows (word, n) that
    have near words: their number, and the most frequent one with its count."""
    length = F.char_length("word")
    entries = vocabulary.select("word", "n", F.explode(F.array(length, length - 1)).alias("least"))
    half = (F.col("least") / 2).cast("int")
    ends = F.array(
        F.struct(F.lit(0).alias("end"), F.substr("word", F.lit(1), half).alias("letters")),
        F.struct(F.lit(1).alias("end"), F.substr("word", -half, half).alias("letters")),
    )
    entries = entries.select("word", "n", "least", F.inline(ends))
    key = ["least", "end", "letters"]
    sizes = entries.groupBy(key).agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
    chunks = sizes.select(*key, F.ceil(F.col("members") / CHUNK).alias("chunks"))
    dealt = entries.join(chunks, key).withColumn("chunk", F.pmod(F.xxhash64("word"), "chunks"))
    met = dealt.withColumn("partner", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("chunks") - 1)))
    met = met.withColumn("block", F.xxhash64(*key, F.least("chunk", "partner"), F.greatest("chunk", "partner")))
    cells = max(1, 4 * size // CELL_WORDS)
    ship_package(vocabulary.sparkSession)
    # The work of a task follows its words, not their bytes, so the number of tasks is set here.
    found = (
        met.select("word", "n", "end", "least", "block", "chunk", "partner", F.pmod("block", F.lit(cells)).alias("cell"))
        .repartition(-(-cells // TASK_CELLS), "cell")
        .groupBy("cell")
        .applyInArrow(compare_block, "word string, n_near bigint, near_n bigint, near string")
    )
    best = F.min(F.struct(-F.col("near_n"), "near")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", (-F.col("best.col1")).alias("near_n"), "best.near"
    )


def follow(forms: DataFrame, most_steps: int) -> DataFrame:
    """(word, root) for every (word, form) of chains with ``most_steps`` forms at most. Each round
    doubles the steps taken."""
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range((most_steps - 1).bit_length()):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = store(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")
    return roots


def variants(words: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT, ratio: int = RATIO) -> DataFrame:
    """One row for each word of ``words`` (word, n) with enough letters and occurrences: word, n,
    n_near, form and form_n (null without a form) and root (the word itself without a form)."""
    if least_letters < 3 or ratio < 2:
        raise ValueError("words need three letters at least, and forms twice the count")
    counted = words.filter(F.char_length("word") >= least_letters).groupBy("word").agg(F.sum("n").alias("n"))
    vocabulary = store(counted.filter(F.col("n") >= least_count), "vocabulary")
    size, most = vocabulary.agg(F.count(F.lit(1)), F.coalesce(F.max("n"), F.lit(0))).first()
    has_form = F.col("near_n") >= ratio * F.col("n")
    judged = store(
        vocabulary.join(near_words(vocabulary, size), "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"),
            F.when(has_form, F.col("near")).alias("form"), F.when(has_form, F.col("near_n")).alias("form_n"),
        ),
        "near-words",
    )
    # Counts grow by ``ratio`` from form to form, which bounds a chain.
    steps = 1
    while least_count * ratio ** (steps + 1) <= most:
        steps += 1
    roots = follow(judged.filter("form is not null"), steps)
    return judged.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
