"""Status history of orders, built from their change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemart.sources.tables import read_table


def status_history(feed: DataFrame) -> DataFrame:
    """One row per period in which an order kept its status.

    Versions follow each other by updated_at. Neighbouring versions with the same
    status (nulls are equal) form one period, which ends where the next one begins;
    the last has no end. Repeated rows and the order of the feed don't matter.
    """
    versions = feed.select("order_id", "updated_at", "status").distinct()
    by_time = Window.partitionBy("order_id").orderBy("updated_at", "status")
    starts = (versions.withColumn("version", F.row_number().over(by_time))
              .withColumn("previous", F.lag("status").over(by_time))
              .where((F.col("version") == 1) | ~F.col("status").eqNullSafe(F.col("previous"))))
    by_version = Window.partitionBy("order_id").orderBy("version")
    return starts.select(
        "order_id", F.row_number().over(by_version).alias("period_no"), "status", F.col("updated_at").alias("valid_from"),
        F.lead("updated_at").over(by_version).alias("valid_to"),
        F.lead("version").over(by_version).isNull().alias("is_current"))


def order_status_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Status periods of every order in the change feed."""
    return status_history(read_table(spark, folder, "purchase_orders"))
