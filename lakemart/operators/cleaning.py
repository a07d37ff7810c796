"""Stamping and cleaning operators used by the layer loaders."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

AUDIT_COLUMNS = ("insert_dt", "update_dt")
LOAD_COLUMN = "load_date"
KEY_BUCKET = "key_bucket"   # of tables cut by a hash of their match key


def _date_lit(value: dt.date | str | None):
    if value is None:
        return F.current_date()
    return F.lit(value if isinstance(value, str) else value.isoformat()).cast("date")


def _ts_lit(value: dt.datetime | str | None):
    if value is None:
        return F.current_timestamp()
    v = value if isinstance(value, str) else value.isoformat(sep=" ")
    return F.lit(v).cast("timestamp")


def stamp_load_date(df: DataFrame, load_date: dt.date | str | None = None) -> DataFrame:
    """Add ``load_date`` (today unless given)."""
    return df.withColumn(LOAD_COLUMN, _date_lit(load_date))


def stamp_audit(df: DataFrame, now: dt.datetime | str | None = None) -> DataFrame:
    """Add ``insert_dt`` and ``update_dt``, both ``now``."""
    ts = _ts_lit(now)
    return df.withColumns({"insert_dt": ts, "update_dt": ts})


def strip_audit(df: DataFrame) -> DataFrame:
    """Drop the load date, audit stamps and key bucket, leaving the business columns."""
    return df.drop(LOAD_COLUMN, KEY_BUCKET, *AUDIT_COLUMNS)


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows holding a NULL in any column, or NaN in any floating column."""
    return df.na.drop(how="any", subset=list(subset) if subset else None)
