"""Periodic runs of words: stretches that repeat a phrase over and over, found by their Lyndon roots.

The first phase of a suffix sorter by grouping needs no sorted suffixes to tell the longest Lyndon
word at every place: a group holds the places that start with one Lyndon word, groups are taken from
the highest to the lowest, and each hands its word on to the nearest lower place before it. Done
under an order of the words and under its reverse, this yields a Lyndon root of every run. Comparing
the text with itself one period on, both ways from the root, gives the run's whole extent.

Only parts whose every four words in a row come up again in the same part are searched. A run of
four periods and six words has that property throughout, so it lies in one such part.

Defined cases: a word is anything between the six ASCII white-space characters; null, empty and
blank texts have no words and no runs; repeated keys and rows are judged each for itself; an empty
table gives an empty result; further columns are not carried along.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import map_batches, ragged, text_slices
from .hashing import BASE, mix

# A run is at least so many words long and has at least so many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4
GRAM = 4
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
RUN_TYPE = "struct<start:bigint,length:bigint,period:bigint>"
WALL = -1


def repeating_parts(codes: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The parts of the given ranges in which every GRAM words in a row come up twice or more."""
    while len(starts):
        grams = np.maximum(stops - starts - GRAM + 1, 0)
        at = ragged(starts, grams)
        value = np.repeat(np.arange(len(starts), dtype=np.uint64), grams)
        for k in range(GRAM):
            value = mix(value * BASE + codes[at + k].astype(np.uint64))
        ordered = np.sort(value)
        twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        if not len(twice):
            return starts[:0], stops[:0]
        found = twice[np.minimum(np.searchsorted(twice, value), len(twice) - 1)] == value
        # Ends of the stretches of neighbouring places within one range.
        part = np.repeat(np.arange(len(starts)), grams)[found]
        place = at[found]
        first = np.r_[True, (np.diff(place) != 1) | (np.diff(part) != 0)]
        begin = place[first]
        end = place[np.r_[first[1:], True]] + GRAM
        long = end - begin >= LEAST_WORDS
        before = int((stops - starts).sum())
        starts, stops = begin[long], end[long]
        if int((stops - starts).sum()) == before:
            break
    return starts, stops


def lyndon_lengths(codes: np.ndarray, reverse: bool = False) -> np.ndarray:
    """Length of the longest Lyndon word that starts at each place; a WALL ends a word.

    ``codes`` starts with a WALL. ``reverse`` turns the order of the codes round.
    """
    order = np.argsort(-codes if reverse else codes, kind="stable")
    order = order[codes[order] != WALL]
    edges = np.flatnonzero(np.diff(codes[order])) + 1
    members: list[list[int]] = [x.tolist() for x in np.split(order, edges)]
    groups = len(members)
    width = [1] * groups
    # The next lower group; new groups come in just above the one that they leave.
    lower, upper = list(range(-1, groups - 1)), [*range(1, groups), -1]
    group = np.full(len(codes), -1, np.int64)
    group[order] = np.repeat(np.arange(groups), [len(x) for x in members])
    group = group.tolist()
    # Leads from a place that is done to one before it; the others lead to themselves.
    before = list(range(len(codes)))
    lengths = [0] * len(codes)
    now = groups - 1 if len(order) else -1
    while now >= 0:
        here = [i for i in members[now] if group[i] == now]
        members[now] = []
        own = width[now]
        for i in here:
            before[i] = i - 1
            lengths[i] = own
        times: dict[int, int] = {}
        for i in here:
            while (j := before[i]) != i:
                before[i] = i = before[j]
            times[i] = times.get(i, 0) + 1
        moved = defaultdict(list)
        for i, n in times.items():
            if group[i] >= 0:
                moved[n, group[i]].append(i)
        for n, old in sorted(moved, reverse=True) if len(moved) > 1 else moved:
            places, new = moved[n, old], len(members)
            members.append(places)
            width.append(width[old] + n * own)
            for i in places:
                group[i] = new
            above = upper[old]
            lower.append(old)
            upper.append(above)
            upper[old] = new
            if above >= 0:
                lower[above] = new
        now = lower[now]
    return np.array(lengths, np.int64)


def equal_ahead(data: bytes, a: int, b: int, most: int, step: int) -> int:
    """How many four-byte codes from ``a`` on equal those from ``b`` on, going by ``step`` (1 or -1)."""
    n, size = 0, 1
    while size:
        size = min(size, most - n)
        if step > 0:
            same = data[4 * (a + n) : 4 * (a + n + size)] == data[4 * (b + n) : 4 * (b + n + size)]
        else:
            same = data[4 * (a - n - size + 1) : 4 * (a - n + 1)] == data[4 * (b - n - size + 1) : 4 * (b - n + 1)]
        if same:
            n += size
            size *= 2
        else:
            size //= 2
            most = min(most, n + 2 * size + 1)
    return n


def runs(codes: np.ndarray) -> np.ndarray:
    """(start, length, period) of every run between the WALLs of ``codes``, by start and period."""
    places, periods = [], []
    for reverse in (False, True):
        length = lyndon_lengths(codes, reverse)
        at = np.flatnonzero(length)
        at = at[at + 3 * length[at] <= len(codes)]
        p = length[at]
        # From the first root of a run on there are three periods at least.
        good = (codes[at] == codes[at + p]) & (codes[at + p - 1] == codes[at + 2 * p - 1]) & (codes[at + p] == codes[at + 2 * p])
        places.append(at[good])
        periods.append(p[good])
    data = codes.astype("<i4").tobytes()
    done: dict[int, int] = {}
    found = []
    for i, p in sorted(set(zip(np.concatenate(places).tolist(), np.concatenate(periods).tolist()))):
        if i + p <= done.get(p, 0):
            continue
        ahead = equal_ahead(data, i, i + p, len(codes) - i - p, 1)
        if ahead < 2 * p:
            continue
        start = i - equal_ahead(data, i - 1, i + p - 1, i, -1)
        done[p] = stop = i + p + ahead
        if stop - start >= max(LEAST_WORDS, LEAST_PERIODS * p):
            found.append((start, stop - start, p))
    return np.array(sorted(found), np.int64).reshape(-1, 3)


def runs_of_texts(codes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text of each run, and (start, length, period) with the start counted within its text."""
    ends = np.cumsum(sizes)
    starts, stops = repeating_parts(codes, ends - sizes, ends)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros((0, 3), np.int64)
    lengths = stops - starts
    walled = np.full(int(lengths.sum()) + len(lengths) + 1, WALL, np.int64)
    begins = np.cumsum(lengths + 1) - lengths
    walled[ragged(begins, lengths)] = codes[ragged(starts, lengths)]
    found = runs(walled)
    part = np.searchsorted(begins, found[:, 0], side="right") - 1
    found[:, 0] += starts[part] - begins[part]
    text = np.searchsorted(ends, found[:, 0], side="right")
    found[:, 0] -= (ends - sizes)[text]
    order = np.lexsort((found[:, 2], found[:, 0], text))
    return text[order], found[order]


def strongest(found: list[tuple[int, int, int]]) -> tuple[int, int, int]:
    """The run with most periods, compared exactly; the first of equals."""
    best = found[0]
    for run in found[1:]:
        if run[1] * best[2] > best[1] * run[2]:
            best = run
    return best


def collapse(words: list[bytes], found: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that a run repeats after its first period."""
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in found:
        change[start + period] += 1
        change[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0).tolist()]


def find_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per text: key, n_words, runs (by start, then period), the strongest of them (most
    periods, then the smallest start and period; null without runs) and the collapsed text, in which
    every run is left with its first period."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                words = [t.split() if t else [] for t in part.column(1).cast(pa.binary()).to_pylist()]
                number: defaultdict[bytes, int] = defaultdict(lambda: len(number))
                sizes = np.fromiter(map(len, words), np.int64, len(words))
                codes = np.fromiter((number[w] for ws in words for w in ws), np.int64, int(sizes.sum()))
                texts, found = runs_of_texts(codes, sizes)
                of_text: list[list[tuple[int, int, int]]] = [[] for _ in words]
                for t, run in zip(texts.tolist(), found.tolist()):
                    of_text[t].append(tuple(run))
                short = [b" ".join(collapse(ws, rs) if rs else ws) for ws, rs in zip(words, of_text)]
                as_rows = [[dict(zip(("start", "length", "period"), r)) for r in rs] for rs in of_text]
                best = [dict(zip(("start", "length", "period"), strongest(rs))) if rs else None for rs in of_text]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sizes), pa.array(as_rows, pa.list_(RUN)), pa.array(best, RUN), pa.array(short, pa.binary()).cast(pa.string())],
                    ["key", "n_words", "runs", "strongest", "collapsed"],
                )

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return map_batches(
        rows, search, f"key {kind}, n_words bigint, runs array<{RUN_TYPE}>, strongest {RUN_TYPE}, collapsed string"
    ).withColumnRenamed("key", key)
