"""Exact quantiles per key from counts of sorted values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def grouped_quantiles(df: DataFrame, keys: Sequence[str], value: str, quantiles: Mapping[str, str]) -> DataFrame:
    """Per key, for each named fraction such as ``{"median": "1/2"}``, the smallest value that at least this share doesn't exceed.

    NULL values don't count; keys without values are absent. Equal values are counted before they are
    brought together by key, so a key with a third of all rows costs its distinct values, which are then
    read in order and never held as one array.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count("*").alias("n"))
    key = Window.partitionBy(*keys)
    ranked = counts.select(*keys, value, F.sum("n").over(key.orderBy(value)).alias("reached"), F.sum("n").over(key).alias("total"))

    def boundary(share: Fraction):
        return F.min(F.when(F.col("reached") * share.denominator >= F.col("total") * share.numerator, F.col(value)))

    return ranked.groupBy(*keys).agg(*[boundary(Fraction(q)).alias(name) for name, q in quantiles.items()])
