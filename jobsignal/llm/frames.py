"""Small helpers shared by the operators: column names, word expressions, stored tables, batches."""

from __future__ import annotations

import tempfile
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_dir

# A word is a run of anything but the six ASCII white-space characters.
WHITE_SPACE = " \t\n\x0b\f\r"
# Text that one step of a batch function works on at a time, so memory does not follow the rows.
SLICE_BYTES = 4 << 20


def words(text: Column) -> Column:
    """The words of a text in order; null and blank texts have none.

    Plain replacements and a split at one character take half the time of a split by pattern.
    """
    spaced = F.coalesce(text, F.lit(""))
    for c in WHITE_SPACE[1:]:
        spaced = F.replace(spaced, F.lit(c), F.lit(" "))
    return F.array_remove(F.split(spaced, " "), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def unused(df: DataFrame, *names: str) -> list[str]:
    """Column names based on ``names`` that ``df`` does not have yet, in any letter case."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        out.append(name)
    return out


def store(df: DataFrame, what: str, **options: str) -> DataFrame:
    """Write ``df`` once to the session's shared checkpoint folder and read it back.

    Later steps then start from files that outlive executors, and Spark knows the table's size.
    """
    path = new_run_dir(df.sparkSession, what)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``mapInArrow`` with this package at hand on the executors, wherever it lies on the driver."""
    ship_package(df.sparkSession)
    return df.mapInArrow(run, schema)


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package's source to the executors, once per application."""
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    package = Path(__file__).resolve().parents[1]
    archive = Path(tempfile.mkdtemp(prefix="package-")) / f"{package.name}.zip"
    with zipfile.ZipFile(archive, "w") as z:
        for source in sorted(package.rglob("*.py")):
            z.write(source, source.relative_to(package.parent))
    context.addPyFile(str(archive))
    _shipped.add(context.applicationId)


def text_slices(batch: pa.RecordBatch, column: str = "text", most: int = SLICE_BYTES, most_rows: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of whole rows with about ``most`` bytes of text each (a longer text
    forms a run of its own)."""
    sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        base = ends[start - 1] if start else 0
        stop = max(start + 1, min(start + most_rows, int(np.searchsorted(ends, base + most, side="right"))))
        yield batch.slice(start, stop - start)
        start = stop


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of the concatenated ranges [start, start + length)."""
    lengths = lengths.astype(np.int64)
    total = int(lengths.sum())
    if not total:
        return np.zeros(0, np.int64)
    ends = np.cumsum(lengths)
    return np.arange(total, dtype=np.int64) + np.repeat(starts.astype(np.int64) - (ends - lengths), lengths)


def list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """A list column from flat values and the length of each row."""
    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def binary_array(data: np.ndarray, byte_lengths: np.ndarray) -> pa.Array:
    """A binary column from one flat array and the bytes that each row takes of it."""
    offsets = np.zeros(len(byte_lengths) + 1, np.int32)
    np.cumsum(byte_lengths, out=offsets[1:])
    return pa.Array.from_buffers(pa.binary(), len(byte_lengths), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])
