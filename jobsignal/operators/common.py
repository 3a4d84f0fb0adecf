"""Small helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: list[Column], rank_col: str | None = None) -> DataFrame:
    """The ``k`` first rows under ``order`` (a ``TakeOrderedAndProject``), optionally numbered.

    Every map task keeps only its own ``k`` best rows, so the final single task sees at most
    ``k`` rows per input partition whatever the table size.
    """
    limited = df.orderBy(*order).limit(k)
    if rank_col is None:
        return limited
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
