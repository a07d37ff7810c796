"""Keep daily store sales right when order changes arrive late.

The job remembers each order's current version. A late change can only move figures of the day and
store that the order counted for before, and of those it counts for now; these are computed again,
compared with the stored figures, and written back day by day.
"""

from __future__ import annotations

from types import SimpleNamespace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.plans import retail
from lakemart.plans.layers import Lake
from lakemart.plans.loading import changed_orders
from lakemart.sources.tables import Tables

SALES, CHANGES, STATE = "gold_daily_store_sales", "daily_store_sales_changes", "orders_current"
CELL = ["order_date", "store_id"]
CENT_PART = 0.005   # smaller differences of revenue aren't reported


def _cells(orders: DataFrame) -> DataFrame:
    return orders.select(F.to_date("order_date").alias("order_date"), "store_id").where("store_id is not null")


def sales_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Days and stores that are in only one of two versions of daily store sales, or whose figures differ."""
    b, a = (df.select(*CELL, F.col("store_name").alias(f"name_{side}"), F.col("total_orders").alias(f"orders_{side}"),
                      F.col("revenue").alias(f"revenue_{side}")) for side, df in (("before", before), ("after", after)))
    moved = (F.coalesce(F.abs(F.col("revenue_before") - F.col("revenue_after")) > CENT_PART, F.lit(False))
             | (F.col("revenue_before").isNull() != F.col("revenue_after").isNull()))
    return (b.join(a, CELL, "full_outer").where(moved | ~F.col("orders_before").eqNullSafe(F.col("orders_after")))
            .select(*CELL, F.coalesce("name_after", "name_before").alias("store_name"),
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("orders_before", "orders_after")],
                    "revenue_before", "revenue_after"))


def refresh_daily_sales(lake: Lake, tables: Tables, feed: DataFrame) -> DataFrame:
    """Bring the gold daily store sales up to date with ``feed`` and return the days and stores that changed.

    ``feed`` holds new rows of the order change feed; rows that were applied before are harmless, so a run
    that stopped is simply repeated. Lines, customers, stores and products are read from ``tables``. Only
    partitions of touched days are rewritten, and days without sales are dropped. The changes are also kept in gold.
    """
    lake.create_layers()
    changed, state = changed_orders(lake, STATE, feed)
    left = state.join(changed.select("order_id"), "order_id", "left_semi")
    cells = _cells(left).union(_cells(changed)).distinct().checkpoint()

    now = state.join(changed.select("order_id"), "order_id", "left_anti").unionByName(changed)
    at = cells.select(F.col("order_date").alias("day"), F.col("store_id").alias("store"))
    concerned = now.join(at, (F.to_date("order_date") == F.col("day")) & (F.col("store_id") == F.col("store")), "left_semi")
    others = {n: tables[n] for n in ("order_lines", "customer_accounts", "store_sites", "catalog_products")}
    after = retail.daily_store_sales(retail.sold_lines(SimpleNamespace(purchase_orders=concerned, **others))).checkpoint()

    sales = lake.read("gold", SALES).select(*after.columns) if lake.exists("gold", SALES) else after.limit(0)
    report = lake.replace(sales_changes(sales.join(cells, CELL, "left_semi"), after), "gold", CHANGES)
    days = cells.select("order_date").distinct()
    rewritten = sales.join(days, "order_date", "left_semi").join(cells, CELL, "left_anti").unionByName(after).checkpoint()
    lake.write_partition(rewritten, "gold", SALES, "order_date")
    for day, in sales.select("order_date").distinct().join(days, "order_date").join(rewritten, "order_date", "left_anti").collect():
        lake.spark.sql(f"ALTER TABLE {lake.name('gold', SALES)} DROP IF EXISTS PARTITION (order_date = DATE'{day}')")
    lake.upsert(changed, "silver", STATE, keys=["order_id"])
    return report
