"""Upsert (MERGE) on plain DataFrames, without a transactional table format.

The merge is written as ``union`` + one ``groupBy`` on the match key rather than
a full outer join: a single shuffle, a partial aggregation before it, NULL keys
matching each other for free, and no per-key fan-out.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.operators.cleaning import AUDIT_COLUMNS, KEY_BUCKET, LOAD_COLUMN, _ts_lit


def business_columns(df: DataFrame) -> list[str]:
    """Every column except the load date, audit stamps and key bucket."""
    skip = {LOAD_COLUMN, KEY_BUCKET, *AUDIT_COLUMNS, "is_new"}
    return [c for c in df.columns if c not in skip]


def merge_upsert(target: DataFrame | None, source: DataFrame,
                 keys: Sequence[str] | None = None,
                 now: dt.datetime | str | None = None,
                 preserve_insert_dt: bool = True,
                 with_is_new: bool = False) -> DataFrame:
    """Merge ``source`` into ``target`` (which carries ``insert_dt``/``update_dt``).

    * The match key defaults to every business column of ``source``; NULLs match.
    * Matched keys take the source's values, keep the target's ``insert_dt``
      (unless ``preserve_insert_dt`` is false) and get ``update_dt = now``.
    * Source keys absent from the target are inserted with both stamps ``now``.
    * Target keys absent from the source stay as they are.
    * Repeated source rows collapse, so a rerun of the same source changes
      nothing but ``update_dt``.
    """
    business = business_columns(source)
    keys = list(keys) if keys else business
    non_keys = [c for c in business if c not in keys]
    ts = _ts_lit(now)

    src = source.select(*business).withColumns({
        "insert_dt": ts, "update_dt": ts, "__src": F.lit(True)})
    if target is None:
        both = src
    else:
        tgt = target.select(*business, *AUDIT_COLUMNS).withColumn("__src", F.lit(False))
        both = tgt.unionByName(src)

    in_src = F.col("__src")
    aggs = [
        F.max(in_src.cast("int")).alias("__in_src"),
        F.max((~in_src).cast("int")).alias("__in_tgt"),
        F.max(F.when(~in_src, F.col("insert_dt"))).alias("__tgt_ins"),
        F.max(F.when(~in_src, F.col("update_dt"))).alias("__tgt_upd"),
        F.max(F.when(in_src, F.col("insert_dt"))).alias("__src_ts"),
    ]
    if non_keys:
        # The source's version wins over the target's; among several source rows
        # for one key the largest is taken so the result is deterministic.
        aggs.append(F.max(F.struct(in_src.alias("s"), *[F.col(c) for c in non_keys])).alias("__v"))
    merged = both.groupBy(*keys).agg(*aggs)

    matched_or_new = F.col("__in_src") == 1
    insert_dt = (F.coalesce(F.col("__tgt_ins"), F.col("__src_ts")) if preserve_insert_dt
                 else F.when(matched_or_new, F.col("__src_ts")).otherwise(F.col("__tgt_ins")))
    update_dt = F.when(matched_or_new, F.col("__src_ts")).otherwise(F.col("__tgt_upd"))
    cols = {c: F.col(c) for c in keys}
    cols.update({c: F.col(f"__v.{c}") for c in non_keys})
    out = merged.select(*[cols[c].alias(c) for c in business],
                        insert_dt.alias("insert_dt"), update_dt.alias("update_dt"),
                        (F.col("__in_tgt") == 0).alias("is_new"))
    return out if with_is_new else out.drop("is_new")
