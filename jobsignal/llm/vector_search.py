"""Nearest vectors by counting collisions in windows around the query.

Every vector is projected on FUNCTIONS random lines, and each line keeps its vectors sorted by their
place on it. A query opens a window around its own place on every line. The windows widen together with
the radius that they stand for, so no line is ever cut into fixed buckets. A vector that lies in enough
windows is verified by its exact distance. A vector within the radius does so with probability RECALL
at least. A query is done once its ``k`` nearest verified vectors lie within the radius, or every
vector has been verified.

Rows are dealt into blocks of bounded size and queries into groups; each task searches one block for
one group, and the nearest of all blocks are merged. Of equal vectors only the ``k + 1`` smallest keys
can be in a result, so the others are left out before the search.

Defined cases: vectors that are null, empty, zero or hold a null or non-finite component take no part;
vectors of different lengths are never compared; rows with a query's own key are no candidates for it;
equal distances go by the smaller key; an empty table gives an empty result; further columns are ignored.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .frames import ship_package, store

RECALL = 0.95
FUNCTIONS = 60
# Width of a window for radius 1. A radius grows by GROWTH when its windows hold too little, and twofold
# while no vector lies in half of them.
WIDTH, GROWTH, FIRST = 2.72, 1.15, 32
# Blocks follow the table's size between these bounds; a group of queries has no more than GROUP_ROWS.
LEAST_ROWS, MOST_ROWS, BLOCKS = 1 << 13, 1 << 17, 64
GROUP_ROWS = 1 << 14
SEED = 11


@functools.cache
def threshold(functions: int = FUNCTIONS, width: float = WIDTH, recall: float = RECALL) -> int:
    """The most windows that a vector right at the radius lies in with probability ``recall``."""
    inside = math.erf(width / 2 / math.sqrt(2))
    missed = 0.0
    for n in range(functions + 1):
        missed += math.comb(functions, n) * inside**n * (1 - inside) ** (functions - n)
        if missed > 1 - recall:
            return n
    return functions


def distances(rows: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Euclidean distances, also where squares leave the range of doubles."""
    with np.errstate(over="ignore", invalid="ignore", under="ignore"):
        apart = rows - query
        out = np.sqrt((apart * apart).sum(axis=1))
        odd = np.flatnonzero(~((out > 1e-140) & (out < 1e150)))
        if len(odd):
            largest = np.abs(apart[odd]).max(axis=1)
            scaled = apart[odd] / np.where(largest > 0, largest, 1)[:, None]
            out[odd] = np.nan_to_num(largest * np.sqrt((scaled * scaled).sum(axis=1)), nan=np.inf, posinf=np.inf)
    return out


class Block:
    """Vectors of one length with their sorted places on every line."""

    def __init__(self, keys: np.ndarray, vectors: np.ndarray):
        self.keys, self.vectors = keys, vectors
        self.lines = np.random.default_rng([SEED, vectors.shape[1]]).standard_normal((FUNCTIONS, vectors.shape[1]))
        # A power of two keeps the numbers exact.
        self.scale = math.ldexp(1.0, -math.frexp(float(np.abs(vectors).max()))[1])
        places = self.lines @ (vectors * self.scale).T
        self.order = np.argsort(places, axis=1)
        self.places = np.take_along_axis(places, self.order, axis=1)
        # Room for differences between equal places that were computed in different batches.
        self.slack = 1e-9 * float(np.abs(places).max())

    def search(self, key: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Keys and distances of the ``k`` nearest vectors found, nearest first."""
        with np.errstate(over="ignore", invalid="ignore"):
            centre = np.nan_to_num(self.lines @ (query * self.scale))
        size, lines = len(self.keys), np.arange(FUNCTIONS)
        # The windows so far: places [low, high) of every line.
        low = high = np.array([np.searchsorted(p, c) for p, c in zip(self.places, centre)])
        hits, new = np.zeros(size, np.int64), self.keys != key
        keys, near = np.zeros(0, np.int64), np.zeros(0)
        # The first windows reach a small share of the block, later ones one vector more at least.
        radius, reach = 0.0, max(1, size // FIRST)
        while True:
            below = np.where(low > 0, centre - self.places[lines, np.maximum(low - reach, 0)], np.inf)
            above = np.where(high < size, self.places[lines, np.minimum(high + reach, size) - 1] - centre, np.inf)
            step, reach = float(np.median(np.minimum(below, above))), 1
            grown = GROWTH if hits[new].max(initial=0) > FUNCTIONS // 2 else 2
            radius = max(radius * grown, 2 * step / WIDTH)
            half = radius * WIDTH / 2 + self.slack
            wider = [(p.searchsorted(c - half), p.searchsorted(c + half, side="right")) for p, c in zip(self.places, centre)]
            left, right = np.minimum(low, [x[0] for x in wider]), np.maximum(high, [x[1] for x in wider])
            rims = zip(self.order, left.tolist(), low.tolist(), high.tolist(), right.tolist())
            hits += np.bincount(np.concatenate([x for line, a, b, c, d in rims for x in (line[a:b], line[c:d])]), minlength=size)
            low, high = left, right
            found = np.flatnonzero((hits >= threshold()) & new)
            if len(found):
                new[found] = False
                keys, near = np.r_[keys, self.keys[found]], np.r_[near, distances(self.vectors[found], query)]
                best = np.lexsort((keys, near))[:k]
                keys, near = keys[best], near[best]
            if not new.any() or len(keys) == k and near[-1] * self.scale <= radius:
                return keys, near


def sound(vector: Column) -> Column:
    """Whether a vector of doubles has finite components only, and one that isn't zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For each row of ``queries``, its ``k`` nearest rows of ``vectors``: query_id, rank (from 1),
    the row's key and score (the Euclidean distance). Both tables have an integer key and a vector."""

    def rows(table: DataFrame) -> DataFrame:
        found = table.select(F.col(key).cast("bigint").alias("key"), F.col(vector).cast("array<double>").alias("vector"))
        return found.filter(F.col("key").isNotNull() & sound(F.col("vector")))

    copies = Window.partitionBy("vector").orderBy("key")
    held = store(rows(vectors).withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= k + 1).drop("copy"), "search-rows")
    asked = store(rows(queries).dropDuplicates(["key"]), "search-queries")
    size = held.count()
    blocks = max(1, -(-size // min(MOST_ROWS, max(LEAST_ROWS, size // BLOCKS))))
    groups = max(1, -(-asked.count() // GROUP_ROWS))

    def cells(table: DataFrame, block: Column, group: Column) -> DataFrame:
        return table.select("key", "vector", block.alias("block"), group.alias("group")).groupBy("block", "group")

    def dealt(n: int) -> Column:
        return F.pmod(F.xxhash64("key"), F.lit(n))

    def each(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint")))

    def search(candidates: pa.Table, wanted: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, ...]] = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        tables = [dict(split_by_length(t)) for t in (candidates, wanted)]
        for length, (ids, queries_) in tables[1].items():
            if length in tables[0]:
                block = Block(*tables[0][length])
                for q, v in zip(ids.tolist(), queries_):
                    keys, near = block.search(q, v, k)
                    out.append((np.full(len(keys), q), keys, near))
        return pa.table(dict(zip(("query_id", "key", "score"), map(np.concatenate, zip(*out)))))

    ship_package(vectors.sparkSession)
    found = cells(held, dealt(blocks), each(groups)).cogroup(cells(asked, each(blocks), dealt(groups))).applyInArrow(
        search, "query_id bigint, key bigint, score double"
    )
    best = Window.partitionBy("query_id").orderBy("score", "key")
    ranked = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("key").alias(key), "score")


def split_by_length(table: pa.Table) -> Iterator[tuple[int, tuple[np.ndarray, np.ndarray]]]:
    """The keys and the matrix of the vectors of each length."""
    keys = table["key"].to_numpy()
    column = table["vector"].combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    values, begins = column.values.to_numpy(), column.offsets.to_numpy()[:-1]
    for length in np.unique(sizes).tolist():
        at = np.flatnonzero(sizes == length)
        yield length, (keys[at], values[begins[at][:, None] + np.arange(length)])
