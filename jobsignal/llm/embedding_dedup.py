"""Embedding near-dedup: random-hyperplane signs in several tables, exact cosine, components.

A vector's signs against BITS random hyperplanes are its bucket in one table; vectors of a bucket
are compared by exact cosine in double precision. The number of bits follows the number of vectors,
so buckets stay small, and the number of tables follows from the bits, so that a pair right at the
threshold meets in at least one table with probability RECALL at every size (closer pairs: more).

Equal vectors are one class from the start. A bucket with more than CHUNK classes is split into
chunks that are compared pair by pair in different tasks. A pair that meets in several tables is
counted in the first of them only, so links are counted without listing all pairs.

Defined cases: vectors that are null, empty, zero or hold a null or non-finite component link with
nothing; vectors of different lengths are never compared; repeated rows are copies of each other;
an empty table gives an empty result; further columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .frames import map_batches, ship_package, store

SIMILAR = 0.9
RECALL = 0.98
CHUNK = 1024
CELL_ROWS = 8192
SEED = 7


def table_shape(vectors: int, similar: float = SIMILAR, recall: float = RECALL) -> tuple[int, int]:
    """Bits of a table key and number of tables."""
    bits = min(60, max(8, round(math.log2(max(vectors, 2))) - 4))
    meet = (1 - math.acos(similar) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - recall) / math.log(1 - meet))


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest member that each of ``n`` nodes reaches over the edges (a, b)."""
    root = np.arange(n)
    while True:
        new = root.copy()
        np.minimum.at(new, a, root[b])
        np.minimum.at(new, b, root[a])
        new = new[new]
        if (new == root).all():
            return root
        root = new


def compare(part: dict[str, np.ndarray], similar: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each block of one bucket: classes with a link, their links, and a class they connect to."""
    order = np.lexsort((part["second"], part["first"], part["bucket"], part["table"]))
    keys = np.stack([part[c][order] for c in ("table", "bucket", "first", "second")])
    starts = np.flatnonzero(np.r_[True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)])
    for start, stop in zip(starts, np.r_[starts[1:], len(order)]):
        if stop - start < 2:
            continue
        rows, table = order[start:stop], keys[0, start]
        vectors = np.stack([np.frombuffer(part["vector"][i], "<f8") for i in rows])
        a, b = np.nonzero(np.triu(vectors @ vectors.T >= similar, 1))
        if keys[2, start] != keys[3, start]:
            across = part["chunk"][rows[a]] != part["chunk"][rows[b]]
            a, b = a[across], b[across]
        if not len(a):
            continue
        signs = np.stack([np.frombuffer(part["signs"][i], "<i8") for i in rows])
        earlier = np.zeros(len(a), bool)
        for t in range(table):
            earlier |= signs[a, t] == signs[b, t]
        sizes, new = part["size"][rows], ~earlier
        links = np.bincount(a[new], sizes[b[new]], len(rows)) + np.bincount(b[new], sizes[a[new]], len(rows))
        linked = np.unique(np.r_[a, b])
        classes = part["class"][rows]
        yield classes[linked], links[linked].astype(np.int64), classes[local_roots(len(rows), a, b)[linked]]


def groups(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", similar: float = SIMILAR) -> DataFrame:
    """One row per vector: key, n_links, component_id (the smallest key of its component) and kept."""
    kind = vectors.schema[key].dataType.simpleString()
    values = F.col(vector).cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = F.coalesce(finite & F.exists(values, lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col(key).alias("key"), F.when(sound, values).alias("vector"))
    rows = rows.withColumn("class", F.when(F.col("vector").isNotNull(), F.xxhash64("vector")))
    classes = store(
        rows.filter("class is not null").groupBy("class").agg(F.min("key").alias("least"), F.count(F.lit(1)).alias("size"), F.first("vector").alias("vector")),
        "vector-classes",
    )
    count = classes.count()
    bits, tables = table_shape(count, similar)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        weights = 1 << np.arange(bits, dtype=np.int64)
        for batch in batches:
            units, signs = [], []
            for x in batch.column(2):
                v = np.array(x.values, np.float64)
                v /= np.abs(v).max()
                v /= np.linalg.norm(v)
                if len(v) not in planes:
                    planes[len(v)] = np.random.default_rng([SEED, len(v)]).standard_normal((tables * bits, len(v)))
                codes = ((planes[len(v)] @ v > 0).reshape(tables, bits) * weights).sum(axis=1)
                units.append(v.astype("<f8").tobytes())
                signs.append(codes.astype("<i8").tobytes())
            sizes = pa.array([len(u) for u in units], pa.int64())
            found = pa.array([np.frombuffer(s, "<i8") for s in signs], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(units, pa.binary()), pa.array(signs, pa.binary()), sizes, found],
                ["class", "size", "vector", "signs", "width", "codes"],
            )

    signed = map_batches(
        classes.select("class", "size", "vector"), sign, "class bigint, size bigint, vector binary, signs binary, width bigint, codes array<bigint>"
    )
    placed = store(signed, "vector-signs")
    entries = placed.select("class", "width", F.posexplode("codes").alias("table", "code"))
    entries = entries.select("class", "table", F.xxhash64("width", "code").alias("bucket"))
    chunks = entries.groupBy("table", "bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    chunks = chunks.select("table", "bucket", F.ceil(F.col("n") / CHUNK).alias("chunks"))
    dealt = entries.join(chunks, ["table", "bucket"]).withColumn("chunk", F.pmod(F.xxhash64("class"), "chunks"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("chunks") - 1)))
    blocks = dealt.withColumns({"first": F.least("chunk", "other"), "second": F.greatest("chunk", "other")})
    cells = max(1, count * tables // CELL_ROWS)
    blocks = blocks.withColumn("cell", F.pmod(F.xxhash64("table", "bucket", "first", "second"), F.lit(cells))).drop("chunks", "other")

    def link(table: pa.Table) -> pa.Table:
        part = {c: table[c].to_numpy() for c in table.column_names}
        found = list(compare(part, similar))
        columns = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("class", "links", "near"), columns)))

    ship_package(vectors.sparkSession)
    full = blocks.join(placed.select("class", "size", "vector", "signs"), "class")
    linked = store(full.groupBy("cell").applyInArrow(link, "class bigint, links bigint, near bigint"), "vector-links")
    found = connected_components(linked.filter("class <> near"), "class", "near").withColumnRenamed("node", "class")
    rooted = classes.select("class", "least", "size").join(found, "class", "left").withColumn("root", F.coalesce("root", "class"))
    smallest = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    counts = linked.groupBy("class").agg(F.sum("links").alias("links"))
    judged = rooted.join(smallest, "root").join(counts, "class", "left").select(
        "class", "component_id", (F.coalesce("links", F.lit(0)) + F.col("size") - 1).alias("n_links")
    )
    id_ = F.coalesce("component_id", "key")
    return rows.select("key", "class").join(judged, "class", "left").select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        id_.cast(kind).alias("component_id"), F.col("key").eqNullSafe(id_).alias("kept"),
    )
