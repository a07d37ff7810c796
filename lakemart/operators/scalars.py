"""Attaching table-wide aggregates (one-row frames) to every row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a one-row frame (a global aggregate) to each row.

    ``one_row`` must be a global aggregation (``df.agg(...)`` / ``groupBy()``),
    which yields exactly one row; it is broadcast, so ``df`` is not shuffled and
    no pairs are formed beyond one per row of ``df``.
    """
    return df.join(F.broadcast(one_row), how="cross")
