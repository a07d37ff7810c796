"""Reading the raw source extracts: one Parquet file (or folder) per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The raw tables of the marketplace and its physical stores.
MARKETPLACE_TABLES = (
    "customer_accounts", "purchase_orders", "order_lines", "order_reviews",
    "order_payments", "catalog_products", "marketplace_sellers", "zip_geolocation",
)
RETAIL_TABLES = (
    "customer_accounts", "purchase_orders", "order_lines", "catalog_products",
    "store_sites", "store_inventory",
)
OPERATIONS_TABLES = ("warehouse_jobs", "support_tickets")
ALL_TABLES = (
    "store_sites", "catalog_products", "marketplace_sellers", "zip_geolocation",
    "store_inventory", "customer_accounts", "purchase_orders", "order_lines",
    "order_reviews", "order_payments", "warehouse_jobs", "support_tickets",
)


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Lazily scan one raw table; Catalyst prunes columns and pushes filters into it."""
    return spark.read.parquet(table_path(source_dir, name))


class Tables:
    """Named, lazily opened raw tables under one folder.

    ``tables.order_lines`` or ``tables["order_lines"]`` returns a scan; nothing is
    read until an action runs.
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]
