"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.session import shared_dir


def stored(df: DataFrame) -> DataFrame:
    """Compute a table once and keep it in the shared checkpoint folder.

    Later steps read the stored rows, so a lost executor never restarts the work
    before this point, and every reader sees the same rows.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def utf8(text: str = "text"):
    """The text as UTF-8 bytes, with null as empty."""
    return F.coalesce(F.col(text), F.lit("")).cast("binary")


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch | None],
                schema: str) -> DataFrame:
    """Apply a function to Arrow batches within each partition."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                out = function(batch)
                if out is not None and out.num_rows:
                    yield out
    return df.mapInArrow(run, schema)


def with_texts(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The columns of the struct ``row`` with a new ``text``; where it isn't the ``same``, n_chars follows it."""
    def column(name: str):
        old = F.col("row").getField(name)
        if name == "n_chars":
            return F.when(F.col("same"), old).otherwise(F.length("text").cast("long"))
        return F.col("text") if name == "text" else old

    return rows.select(*[column(c).alias(c) for c in columns])
