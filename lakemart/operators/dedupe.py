"""Row-identity operators: distinct rows, newest version, smallest row, latest load.

All of them are single aggregations (hash or sort based, with a partial
aggregation before the shuffle), so a hot key is combined map-side instead of
landing whole in one task, and NULL keys group together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame, cluster_by: str | None = None) -> DataFrame:
    """Exact repeated rows count once (NULLs equal NULLs, NaN equals NaN).

    By default copies are collapsed map-side before the shuffle, so a row
    repeated a third of the table costs one row on the network. ``cluster_by``
    instead hash-partitions on that column first so a later join on it reuses
    the shuffle; use it only where copies are known to be few.
    """
    if cluster_by:
        df = df.repartition(cluster_by)
    return df.dropDuplicates()


def _ordering_struct(order_cols: Sequence[str], rest: Sequence[str],
                     nulls_last: bool) -> Column:
    fields: list[Column] = []
    for i, c in enumerate(order_cols):
        if nulls_last:
            fields.append(F.col(c).isNull().alias(f"__n{i}"))
        fields.append(F.col(c).alias(c))
    fields.extend(F.col(c).alias(c) for c in rest)
    return F.struct(*fields)


def extreme_per_key(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str],
                    largest: bool, nulls_last: bool = False) -> DataFrame:
    """One row per key: the row that is largest (or smallest) in ``order_cols``.

    Remaining columns break ties, so the pick is deterministic. Implemented as
    ``max``/``min`` of a struct: a partial aggregation runs before the shuffle.
    """
    keys = list(keys)
    order_cols = list(order_cols)
    rest = [c for c in df.columns if c not in keys and c not in order_cols]
    s = _ordering_struct(order_cols, rest, nulls_last)
    agg = F.max(s) if largest else F.min(s)
    out = df.groupBy(*keys).agg(agg.alias("__pick"))
    return out.select(*keys, *[F.col(f"__pick.{c}").alias(c) for c in order_cols + rest]) \
        .select(*df.columns)


def newest_per_key(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]) -> DataFrame:
    """Keep each key's row with the largest ``order_cols`` (NULLs lowest).

    Verbatim copies collapse automatically; among different rows tied on
    ``order_cols`` the one greatest in the remaining columns wins.
    """
    return extreme_per_key(df, keys, order_cols, largest=True)


def smallest_per_key(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str],
                     nulls_last: bool = True) -> DataFrame:
    """Keep each key's row smallest in ``order_cols``, NULLs last by default."""
    return extreme_per_key(df, keys, order_cols, largest=False, nulls_last=nulls_last)


def latest_partition(df: DataFrame, column: str = "load_date") -> DataFrame:
    """Rows whose ``column`` equals the table-wide maximum; empty in, empty out.

    The maximum is a scalar subquery, so on a table partitioned by ``column``
    the filter prunes partitions at scan time.
    """
    newest = df.select(F.max(column)).scalar()
    return df.where(F.col(column) == newest)


def dedupe_latest(df: DataFrame, keys: Sequence[str] | None = None,
                  load_column: str = "load_date",
                  audit_columns: Sequence[str] = ("insert_dt", "update_dt")) -> DataFrame:
    """One row per distinct business row, carrying the newest load date it appeared on.

    Business columns default to every column except the load date and audit
    stamps; NULLs match NULLs.
    """
    skip = {load_column, *audit_columns}
    keys = list(keys) if keys else [c for c in df.columns if c not in skip]
    return df.groupBy(*keys).agg(F.max(load_column).alias(load_column))
