"""Check tables that were moved from another warehouse against their old versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.operators.reconcile import reconcile
from lakemart.plans.layers import Lake


def migrated_differences(lake: Lake, warehouse: DataFrame, migrated: DataFrame, key: str, column: str) -> DataFrame:
    """Compare two versions of a table over all columns and list the keys whose ``column`` differs.

    Returns the key, warehouse_value and migrated_value. Keeps in gold how many keys differ in each
    compared column (``migration_differences``, columns without differences included) and which keys are
    in one version only (``migration_missing``). NULLs equal each other.
    """
    lake.create_layers()
    compared = [c for c in migrated.columns if c != key]
    rows = reconcile(lake.spark, warehouse, migrated, [key], compared).rows
    rows = lake.replace(rows, "silver", "migration_rows")
    differing = rows.select(F.explode("diff_columns").alias("column_name")).groupBy("column_name").agg(F.count("*").alias("n"))
    every = lake.spark.createDataFrame([(c,) for c in compared], "column_name string")
    lake.replace(every.join(differing, "column_name", "left").select("column_name", F.coalesce("n", F.lit(0)).alias("keys_differing")),
                 "gold", "migration_differences")
    lake.replace(rows.where("status_kind <> 'mismatch'").select(key, "status_kind"), "gold", "migration_missing")
    found = rows.where(F.array_contains("diff_columns", column)).select(key)
    return (found.join(warehouse.select(key, F.col(column).alias("warehouse_value")), key)
            .join(migrated.select(key, F.col(column).alias("migrated_value")), key))
