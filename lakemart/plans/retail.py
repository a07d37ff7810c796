"""Retail mart: silver enrichment of orders, lines and stock, and the gold marts.

Silver views of the raw tables follow one rule: exact repeated rows count once,
and an order is its newest version (largest ``updated_at``). The "sold lines"
are order lines joined to known products and to orders of known customers and
stores; the gold marts aggregate them.

Join strategy: stores and products are bounded reference lists, so the
planner broadcasts them (adaptive execution checks their runtime size against
``spark.sql.autoBroadcastJoinThreshold`` and falls back to a shuffle join).
Lines are deduplicated with copies collapsed map-side before the shuffle,
then meet orders on ``order_id``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions.money import as_money, money_sum
from lakemart.functions.rules import stock_status
from lakemart.operators.dedupe import distinct_rows, newest_per_key
from lakemart.operators.quantiles import grouped_quantiles
from lakemart.operators.scalars import with_scalars
from lakemart.plans.layers import Lake, run_concurrently
from lakemart.sources.tables import Tables

AS_OF = "2025-01-01"
COMPLETED = "completed"


# -- silver views ---------------------------------------------------------------
def current_orders(orders: DataFrame) -> DataFrame:
    """Newest version of each order (largest ``updated_at``; ties by greater status)."""
    return newest_per_key(orders, ["order_id"], ["updated_at", "status"])


def silver_orders(orders: DataFrame, customers: DataFrame, stores: DataFrame) -> DataFrame:
    """Current orders with the customer's name and the store's name.

    Inner joins: orders with a NULL or unknown customer or store vanish.
    """
    cust = customers.select("customer_id", "first_name", "last_name",
                            "customer_unique_id", "customer_state")
    return (current_orders(orders)
            .join(cust, "customer_id")
            .join(stores.select("store_id", "store_name"), "store_id")
            .select("order_id", "customer_id", "first_name", "last_name", "store_id",
                    "store_name", "order_date", "status", "customer_unique_id",
                    "customer_state"))


SILVER_ORDERS_COLUMNS = ["order_id", "customer_id", "first_name", "last_name", "store_id",
                         "store_name", "order_date", "status"]


def silver_order_items(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct order lines with product name and category; unknown products vanish.

    ``total_price`` is carried as stored, never recomputed.
    """
    prods = products.select("product_id", F.col("name").alias("product_name"), "category")
    return (distinct_rows(lines)
            .join(prods, "product_id")
            .select("order_id", "order_item_id", "product_id", "product_name", "category",
                    "quantity", "unit_price", "total_price"))


def silver_inventory(inventory: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Newest count per (store, product) with store and product names."""
    newest = newest_per_key(inventory, ["store_id", "product_id"], ["counted_at"])
    return (newest
            .join(stores.select("store_id", "store_name"), "store_id")
            .join(products.select("product_id", F.col("name").alias("product_name")), "product_id")
            .select("store_id", "store_name", "product_id", "product_name", "stock"))


def sold_lines(t: Tables) -> DataFrame:
    """Silver order items joined to silver orders on ``order_id``.

    Lines meet orders first and products last: if the product list ever
    outgrows the broadcast threshold, the per-order steps that follow can still
    reuse the ``order_id`` partitioning of the order join.
    """
    orders = silver_orders(t.purchase_orders, t.customer_accounts, t.store_sites)
    prods = t.catalog_products.select("product_id", F.col("name").alias("product_name"), "category")
    return (distinct_rows(t.order_lines)
            .join(orders, "order_id")
            .join(prods, "product_id"))


SOLD_COLUMNS = ["order_id", "customer_id", "first_name", "last_name", "store_id", "store_name", "order_date",
                "status", "total_price"]


def store_sold_lines(t: Tables, lake: Lake) -> DataFrame:
    """Write the columns of the sold lines that the marts need to silver once, so each mart reads those alone."""
    return lake.replace(sold_lines(t).select(*SOLD_COLUMNS), "silver", "sold_lines")


# -- gold marts -------------------------------------------------------------------
def daily_store_sales(lines: DataFrame) -> DataFrame:
    """Per calendar day and store: distinct completed orders and their revenue.

    Only status exactly ``completed`` counts (case and blanks matter).
    """
    return (lines.where(F.col("status") == COMPLETED)
            .groupBy(F.to_date("order_date").alias("order_date"), "store_id", "store_name")
            .agg(F.count_distinct("order_id").alias("total_orders"),
                 money_sum("total_price").alias("revenue")))


def top_products_by_revenue(lines: DataFrame, products: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` products with the largest revenue over all distinct lines.

    Every status counts, as do lines of orders never sent. Ties by product id.
    """
    prods = products.select("product_id", F.col("name").alias("product_name"), "category")
    per = (distinct_rows(lines).join(prods, "product_id")
           .groupBy("product_id", "product_name", "category")
           .agg(F.sum("quantity").cast("bigint").alias("total_quantity_sold"),
                money_sum("total_price").alias("total_revenue")))
    return per.orderBy(F.desc_nulls_last("total_revenue"), F.asc("product_id")).limit(k)


def inventory_health(inventory: DataFrame, low: int = 10) -> DataFrame:
    """Add ``stock_status``: Out of Stock at 0, Low Stock under ``low``, else In Stock."""
    return inventory.withColumn("stock_status", stock_status(F.col("stock"), low))


def customer_features(lines: DataFrame, as_of: str | dt.date = AS_OF) -> DataFrame:
    """Per customer, features of completed orders.

    ``median_order_value`` is the lower median of the customer's line values
    (exact); NULL line values are skipped everywhere.

    Planned in two parts that meet on ``customer_id`` without a further
    shuffle: (1) lines are first reduced to one row per order -- the sold lines
    are already hash-partitioned by ``order_id``, so this step shuffles
    nothing -- and the per-order rows are rolled up per customer; (2) the
    median comes from counts of equal line values, so a customer with very many
    lines is reduced before its values meet in one task. No
    ``Expand`` multiplies the lines for the two distinct counts.
    """
    as_of = as_of if isinstance(as_of, str) else as_of.isoformat()
    done = lines.where(F.col("status") == COMPLETED)
    # names depend on the account id alone, so grouping by them keeps a hash aggregate
    per_order = (done.groupBy("order_id", "customer_id", "first_name", "last_name", "store_id")
                 .agg(F.sum(as_money("total_price")).alias("value"),
                      F.count("total_price").alias("priced_lines"),
                      F.min("order_date").alias("first_date"),
                      F.max("order_date").alias("last_date")))
    per_customer = (per_order.groupBy("customer_id", "first_name", "last_name")
                    .agg(F.count(F.lit(1)).alias("total_orders"),
                         F.count_distinct("store_id").alias("unique_stores_visited"),
                         F.sum("value").alias("value"),
                         F.sum("priced_lines").alias("priced_lines"),
                         F.min("first_date").alias("first_order_date"),
                         F.max("last_date").alias("last_order_date")))
    medians = grouped_quantiles(done, ["customer_id"], "total_price", {"median_order_value": "1/2"})
    lifetime = F.col("value").cast("double")
    return (per_customer.join(medians, "customer_id", "left")
            .select("customer_id", "first_name", "last_name", "total_orders",
                    "unique_stores_visited", lifetime.alias("lifetime_value"),
                    F.when(F.col("priced_lines") > 0, lifetime / F.col("priced_lines"))
                    .alias("avg_order_value"),
                    "first_order_date", "last_order_date",
                    F.datediff(F.lit(as_of).cast("date"), F.to_date("last_order_date"))
                    .alias("days_since_last_order"),
                    "median_order_value"))


def store_price_quantiles(lines: DataFrame, n: int = 5, accuracy: int = 10000) -> DataFrame:
    """Per store, ``n + 1`` boundaries of completed line values at fractions i/n.

    Position 0 and n are the exact minimum and maximum; the inner ones come
    from ``percentile_approx`` (rank error at most count/accuracy), a mergeable
    sketch, so a large store is summarised map-side, not gathered in one task.
    """
    fracs = [i / n for i in range(1, n)]
    done = lines.where((F.col("status") == COMPLETED) & F.col("total_price").isNotNull())
    per = done.groupBy("store_id").agg(
        F.min("total_price").alias("lo"), F.max("total_price").alias("hi"),
        F.percentile_approx("total_price", fracs, accuracy).alias("mid"))
    bounds = F.concat(F.array("lo"), F.col("mid"), F.array("hi"))
    return per.select("store_id", F.posexplode(bounds).alias("position", "boundary")) \
        .select("store_id", F.col("position").cast("int"), "boundary")


def daily_sales_all_status(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per calendar day: distinct orders and revenue over every status."""
    cur = current_orders(orders).select("order_id", "order_date")
    return (distinct_rows(lines).join(cur, "order_id")
            .groupBy(F.to_date("order_date").alias("order_day"))
            .agg(F.count_distinct("order_id").alias("total_orders"),
                 money_sum("total_price").alias("revenue")))


def total_completed_orders(daily: DataFrame) -> DataFrame:
    """Sum of daily distinct completed orders over all days and stores."""
    return daily.agg(F.coalesce(F.sum("total_orders"), F.lit(0)).cast("bigint").alias("total_orders"))


def last_month_store_revenue(daily: DataFrame, as_of: str | dt.date = AS_OF,
                             by_store: bool = True) -> DataFrame:
    """Completed revenue in the calendar month before ``as_of``, per store or overall."""
    as_of = as_of if isinstance(as_of, str) else as_of.isoformat()
    this_month = F.trunc(F.lit(as_of).cast("date"), "month")
    prev_month = F.add_months(this_month, -1)
    month = daily.where((F.col("order_date") >= prev_month) & (F.col("order_date") < this_month))
    if not by_store:
        return month.agg(money_sum("revenue").alias("revenue"))
    return month.groupBy("store_id", "store_name").agg(money_sum("revenue").alias("revenue"))


def person_order_summary(lines: DataFrame) -> DataFrame:
    """Per person (``customer_unique_id``): accounts used, orders, completed spend.

    Lines are first reduced to one row per order (no shuffle: sold lines are
    partitioned by ``order_id``), so only per-order rows reach the per-person
    aggregation and its one remaining distinct count.
    """
    spend = F.when(F.col("status") == COMPLETED, as_money("total_price"))
    per_order = (lines.groupBy("order_id", "customer_id", "customer_unique_id")
                 .agg(F.sum(spend).alias("spend")))
    return (per_order.groupBy("customer_unique_id")
            .agg(F.count_distinct("customer_id").alias("accounts"),
                 F.count(F.lit(1)).alias("orders"),
                 F.coalesce(F.sum("spend").cast("double"), F.lit(0.0)).alias("completed_spend")))


# -- jobs: (spark, source folder) -> result ------------------------------------------
def retail_silver_build(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Build and replace the three silver tables; report their row counts."""
    t = Tables(spark, source_dir)
    lake = lake or Lake.fresh(spark, "retail_silver")
    built = {
        "orders": silver_orders(t.purchase_orders, t.customer_accounts, t.store_sites)
        .select(*SILVER_ORDERS_COLUMNS),
        "order_items": silver_order_items(t.order_lines, t.catalog_products),
        "inventory": silver_inventory(t.store_inventory, t.store_sites, t.catalog_products),
    }
    stored = run_concurrently({n: (lambda n=n, df=df: lake.replace(df, "silver", n))
                               for n, df in built.items()})
    return _row_counts(stored)


def _row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in tables.items():
        row = df.groupBy().count().select(F.lit(name).alias("table_name"),
                                          F.col("count").alias("rows"))
        out = row if out is None else out.unionByName(row)
    return out


def silver_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    df = silver_orders(t.purchase_orders, t.customer_accounts, t.store_sites).select(*SILVER_ORDERS_COLUMNS)
    return Lake.fresh(spark, "silver_orders").replace(df, "silver", "orders")


def silver_order_items_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    df = silver_order_items(t.order_lines, t.catalog_products)
    return Lake.fresh(spark, "silver_order_items").replace(df, "silver", "order_items")


def silver_inventory_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    df = silver_inventory(t.store_inventory, t.store_sites, t.catalog_products)
    return Lake.fresh(spark, "silver_inventory").replace(df, "silver", "inventory")


def daily_store_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    df = daily_store_sales(sold_lines(Tables(spark, source_dir)))
    return Lake.fresh(spark, "daily_store_sales").replace(df, "gold", "gold_daily_store_sales")


def top_products_by_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    df = top_products_by_revenue(t.order_lines, t.catalog_products)
    return Lake.fresh(spark, "top_products").replace(df, "gold", "gold_top_products")


def inventory_health_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    df = inventory_health(silver_inventory(t.store_inventory, t.store_sites, t.catalog_products))
    return Lake.fresh(spark, "inventory_health").replace(df, "gold", "gold_inventory_health")


def customer_features_job(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Customer features, stored in gold; models and scalers read the stored table."""
    lake = Lake.fresh(spark, "customer_features")
    lines = store_sold_lines(Tables(spark, source_dir), lake)
    return lake.replace(customer_features(lines, as_of), "gold", "gold_customer_features")


def retail_gold_build(spark: SparkSession, source_dir: str, as_of: str = AS_OF,
                      lake: Lake | None = None) -> DataFrame:
    """Build the four gold marts in one lake; report each mart's row count."""
    t = Tables(spark, source_dir)
    lake = lake or Lake.fresh(spark, "retail_gold")
    lake.create_layers()
    lines = store_sold_lines(t, lake)
    marts = {
        "gold_daily_store_sales": daily_store_sales(lines),
        "gold_top_products": top_products_by_revenue(t.order_lines, t.catalog_products),
        "gold_inventory_health": inventory_health(
            silver_inventory(t.store_inventory, t.store_sites, t.catalog_products)),
        "gold_customer_features": customer_features(lines, as_of),
    }
    stored = run_concurrently({n: (lambda n=n, df=df: lake.replace(df, "gold", n))
                               for n, df in marts.items()})
    return _row_counts(stored)


def customer_cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per month of first purchase, how many of its customers buy again in each later month.

    Counts current completed orders of known accounts; a person with several accounts is one
    customer. Months without purchases appear with 0, up to the month of the latest order.
    """
    person = customers.select("customer_id", "customer_unique_id").distinct()
    months = (current_orders(orders).where(F.col("status") == COMPLETED).join(person, "customer_id")
              .select("customer_unique_id", F.trunc(F.to_date("order_date"), "month").alias("month")).distinct())
    first = months.groupBy("customer_unique_id").agg(F.min("month").alias("cohort_month"))
    after = F.months_between("month", "cohort_month").cast("int")
    active = (months.join(first, "customer_unique_id").groupBy("cohort_month", after.alias("months_after"))
              .agg(F.count("*").alias("active")))
    # from here on one row per pair of months
    active = active.groupBy("cohort_month").agg(
        F.map_from_entries(F.collect_list(F.struct("months_after", "active"))).alias("by_month"))
    last = active.agg(F.max(F.expr("add_months(cohort_month, array_max(map_keys(by_month)))")).alias("last_month"))
    span = F.sequence(F.lit(0), F.months_between("last_month", "cohort_month").cast("int"))
    return (with_scalars(active, last).select("cohort_month", "by_month", F.explode(span).alias("months_after"))
            .select("cohort_month", "months_after", F.col("by_month")[F.lit(0)].alias("customers"),
                    F.coalesce(F.try_element_at("by_month", F.col("months_after")), F.lit(0)).cast("bigint").alias("active"))
            .withColumn("retention", F.col("active") / F.col("customers")))


def customer_cohort_retention_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return customer_cohort_retention(t.purchase_orders, t.customer_accounts)


def store_price_quantiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return store_price_quantiles(sold_lines(Tables(spark, source_dir)))


def daily_sales_all_status_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return daily_sales_all_status(t.purchase_orders, t.order_lines)


def total_completed_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return total_completed_orders(daily_store_sales(sold_lines(Tables(spark, source_dir))))


def last_month_store_revenue_job(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    return last_month_store_revenue(daily_store_sales(sold_lines(Tables(spark, source_dir))), as_of)


def person_order_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return person_order_summary(sold_lines(Tables(spark, source_dir)))
