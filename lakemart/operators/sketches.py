"""Approximate aggregates built from mergeable sketches.

Each sketch is combined map-side (partial aggregation), so a group holding a
large share of the rows is summarised in every task and merged, never
gathered whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.operators.scalars import with_scalars
from lakemart.session import shared_dir


def approx_distinct(df: DataFrame, keys: Sequence[str], column: str, out: str,
                    rsd: float = 0.01, exact_below: int = 100) -> DataFrame:
    """Distinct count of ``column`` per group: HyperLogLog++, exact for small groups.

    Groups whose estimate is under twice ``exact_below`` are recounted exactly
    from (key, value) pairs restricted to those groups, so counts under
    ``exact_below`` are exact while large groups only ever ship sketches.
    The projected input and the per-group estimates are checkpointed once, so
    the (possibly costly) input plan runs a single time for both passes.
    """
    keys = list(keys)
    shared_dir(df.sparkSession)
    base = df.select(*keys, column).checkpoint()
    est = base.groupBy(*keys).agg(F.approx_count_distinct(column, rsd).alias("__est")).checkpoint()
    small = est.where(F.col("__est") < 2 * exact_below).select(*keys)
    exact = (base.join(small, keys, "left_semi")
             .groupBy(*keys).agg(F.count_distinct(column).alias("__exact")))
    return (est.join(exact, keys, "left")
            .select(*keys, F.coalesce("__exact", "__est").cast("bigint").alias(out)))


def approx_median(df: DataFrame, keys: Sequence[str], column: str, out: str,
                  accuracy: int = 10000) -> DataFrame:
    """Per group: a value whose rank is within count/accuracy of the middle, and the count."""
    return df.where(F.col(column).isNotNull()).groupBy(*keys).agg(
        F.percentile_approx(column, 0.5, accuracy).alias(out),
        F.count(F.lit(1)).alias("lines"))


def heavy_hitters(df: DataFrame, column: str, share: float = 0.01, out: str = "count") -> DataFrame:
    """Values holding at least ``share`` of all rows, with their counts.

    Counting per value is one partial-then-final aggregation (each task ships
    at most one counter per distinct value it saw); the total comes from the
    same counters, so the data is read once.
    """
    per = df.groupBy(column).agg(F.count(F.lit(1)).alias(out))
    total = per.agg(F.sum(out).alias("__total"))
    return (with_scalars(per, total)
            .where(F.col(out) >= F.lit(share) * F.col("__total"))
            .select(column, F.col(out).cast("bigint").alias(out)))
