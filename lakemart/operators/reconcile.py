"""Comparing two tables: schema differences, row differences, matching counts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def compare_schemas(spark: SparkSession, source: DataFrame, target: DataFrame) -> DataFrame:
    """Columns missing on either side or typed differently.

    Returns ``column_name, source_type, target_type, difference`` with
    ``difference`` one of ``only_source``, ``only_target``, ``type``.
    """
    s = {f.name: f.dataType.simpleString() for f in source.schema.fields}
    t = {f.name: f.dataType.simpleString() for f in target.schema.fields}
    rows = []
    for name in list(s) + [n for n in t if n not in s]:
        if name not in t:
            rows.append((name, s[name], None, "only_source"))
        elif name not in s:
            rows.append((name, None, t[name], "only_target"))
        elif s[name] != t[name]:
            rows.append((name, s[name], t[name], "type"))
    return spark.createDataFrame(
        rows, "column_name string, source_type string, target_type string, difference string")


@dataclass
class Reconciliation:
    schema_diff: DataFrame
    rows: DataFrame


def reconcile(spark: SparkSession, source: DataFrame, target: DataFrame,
              join_columns: Sequence[str], compare_columns: Sequence[str]) -> Reconciliation:
    """Rows only in ``source``, only in ``target``, or differing in a compared column.

    The schemas are compared first; every join and compared column must exist on
    both sides. Comparison is NULL-safe and byte-exact for text. ``rows`` has
    ``join_columns..., status_kind, diff_columns`` (``diff_columns`` lists the
    differing compared columns in the given order; empty unless ``mismatch``).
    """
    schema_diff = compare_schemas(spark, source, target)
    need = list(join_columns) + list(compare_columns)
    missing = [c for c in need if c not in source.columns or c not in target.columns]
    if missing:
        raise ValueError(f"columns missing on one side: {missing}")
    keys = list(join_columns)
    s = source.select(*keys, *[F.col(c).alias(f"s__{c}") for c in compare_columns],
                      F.lit(True).alias("__in_s"))
    t = target.select(*keys, *[F.col(c).alias(f"t__{c}") for c in compare_columns],
                      F.lit(True).alias("__in_t"))
    j = s.join(t, keys, "full_outer")
    diffs = F.filter(
        F.array(*[F.when(~F.col(f"s__{c}").eqNullSafe(F.col(f"t__{c}")), F.lit(c))
                  for c in compare_columns]),
        lambda x: x.isNotNull())
    in_s, in_t = F.col("__in_s").isNotNull(), F.col("__in_t").isNotNull()
    kind = (F.when(in_s & ~in_t, "only_source")
            .when(in_t & ~in_s, "only_target")
            .when(F.size(diffs) > 0, "mismatch"))
    rows = (j.select(*keys, kind.alias("status_kind"),
                     F.when(in_s & in_t, diffs).otherwise(F.array().cast("array<string>"))
                     .alias("diff_columns"))
            .where(F.col("status_kind").isNotNull()))
    return Reconciliation(schema_diff, rows)


def count_matching_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """How many rows of ``left`` equal a row of ``right``, counting multiplicity.

    One aggregation over the union of both sides keyed by every column (NULLs
    equal); returns ``rows_left, rows_equal``.
    """
    cols = left.columns
    u = (left.select(*cols, F.lit(1).alias("__l"), F.lit(0).alias("__r"))
         .unionByName(right.select(*cols, F.lit(0).alias("__l"), F.lit(1).alias("__r"))))
    per = u.groupBy(*cols).agg(F.sum("__l").alias("l"), F.sum("__r").alias("r"))
    return per.agg(F.coalesce(F.sum("l"), F.lit(0)).cast("bigint").alias("rows_left"),
                   F.coalesce(F.sum(F.least("l", "r")), F.lit(0)).cast("bigint").alias("rows_equal"))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)
