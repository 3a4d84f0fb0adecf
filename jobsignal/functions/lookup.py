"""Bounded lookups: small reference tables brought to the Spark driver only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row

# Row bound for a lookup table that is turned into literals.
MAX_LOOKUP_ROWS = 10_000


class LookupTooLarge(ValueError):
    """A table expected to be a small lookup holds more rows than the bound allows."""


def collect_bounded(df: DataFrame, max_rows: int = MAX_LOOKUP_ROWS, what: str = "lookup") -> list[Row]:
    """Collect at most ``max_rows`` rows; fail instead of pulling an unbounded table."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise LookupTooLarge(f"{what} holds more than {max_rows} rows; refusing to collect it")
    return rows
