"""Sketch-based and reconciling reports over the raw marketplace tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemart.functions.money import MONEY
from lakemart.operators.dedupe import distinct_rows
from lakemart.operators.sketches import approx_distinct, approx_median, heavy_hitters
from lakemart.plans.retail import COMPLETED, current_orders, sold_lines
from lakemart.sources.tables import Tables


def distinct_customers_by_store_month(orders: DataFrame) -> DataFrame:
    """Per store and calendar month: distinct customers (HLL++, exact under 100)."""
    cur = current_orders(orders).where(F.col("store_id").isNotNull()) \
        .withColumn("month", F.trunc(F.to_date("order_date"), "month"))
    return approx_distinct(cur, ["store_id", "month"], "customer_id", "customers")


def median_line_by_state(lines: DataFrame) -> DataFrame:
    """Per customer state: approximate median completed line value and exact line count."""
    done = lines.where(F.col("status") == COMPLETED)
    return approx_median(done, ["customer_state"], "total_price", "median_value") \
        .select("customer_state", "median_value", "lines")


def heavy_sellers(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Sellers holding at least ``share`` of all order lines (repeats counted)."""
    return heavy_hitters(lines, "seller_id", share, out="lines_est")


def order_payment_mismatch(orders: DataFrame, lines: DataFrame, payments: DataFrame,
                           tolerance: float = 0.01) -> DataFrame:
    """Orders whose payments differ from goods plus freight by more than ``tolerance``.

    Lines and payments are summed per order first (partial aggregation), then
    joined to the current orders on the same key. Amounts are summed as
    decimals, so a difference of exactly the tolerance is never flagged
    because of binary rounding.
    """
    def money(c):
        return F.coalesce(F.col(c), F.lit(0)).cast(MONEY)

    goods = (distinct_rows(lines).groupBy("order_id")
             .agg(F.sum(money("total_price") + money("freight_value")).alias("goods")))
    paid = distinct_rows(payments).groupBy("order_id").agg(F.sum(money("payment_value")).alias("paid"))
    zero = F.lit(0).cast(MONEY)
    per = (current_orders(orders).select("order_id")
           .join(goods, "order_id", "left").join(paid, "order_id", "left")
           .select("order_id", F.coalesce("goods", zero).alias("goods"),
                   F.coalesce("paid", zero).alias("paid")))
    diff = F.col("paid") - F.col("goods")
    return (per.where(F.abs(diff) > F.lit(str(tolerance)).cast(MONEY))
            .select("order_id", F.col("goods").cast("double"), F.col("paid").cast("double"),
                    diff.cast("double").alias("diff")))


def products_bought_together(lines: DataFrame, k: int = 5, block: int = 256) -> DataFrame:
    """Per product, the ``k`` others that most orders hold together with it, ties by product id.

    An order counts once for each pair of its products, whatever its size. Products of an order are cut into
    blocks and pairs of blocks are spread over the tasks, so a very large order neither stays in one task
    nor repeats its whole list. Pairs are counted within tasks before they are exchanged, so a product in a
    third of all orders costs one row per partner and task. ``share`` is taken of the orders with the product.
    """
    held = lines.select("order_id", "product_id").where("order_id is not null and product_id is not null").distinct()
    orders = held.groupBy("product_id").agg(F.count("*").alias("orders"))
    baskets = held.groupBy("order_id").agg(F.array_sort(F.collect_list("product_id")).alias("items")).where("size(items) > 1")
    cut = F.expr(f"transform(sequence(0, (size(items) - 1) div {block}), i -> slice(items, i * {block} + 1, {block}))")
    pairs = (baskets.select(cut.alias("blocks"))
             .select(F.posexplode("blocks").alias("i", "left"), "blocks")
             .select("left", F.explode(F.expr("slice(blocks, i + 1, size(blocks))")).alias("right")).hint("rebalance")
             .select(F.explode("left").alias("a"), "right").select("a", F.explode("right").alias("b")).where("a < b")
             .groupBy("a", "b").agg(F.count("*").alias("orders_together")))
    both = pairs.selectExpr("inline(array(struct(a as product_id, b as other_product_id, orders_together), "
                            "struct(b as product_id, a as other_product_id, orders_together)))")
    best = Window.partitionBy("product_id").orderBy(F.desc("orders_together"), "other_product_id")
    return (both.withColumn("rank", F.row_number().over(best).cast("int")).where(F.col("rank") <= k).join(orders, "product_id")
            .select("product_id", "rank", "other_product_id", "orders_together", (F.col("orders_together") / F.col("orders")).alias("share")))


def approx_distinct_customers_by_store_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return distinct_customers_by_store_month(Tables(spark, source_dir).purchase_orders)


def approx_median_line_by_state_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return median_line_by_state(sold_lines(Tables(spark, source_dir)))


def approx_heavy_sellers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return heavy_sellers(Tables(spark, source_dir).order_lines)


def order_payment_mismatch_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return order_payment_mismatch(t.purchase_orders, t.order_lines, t.order_payments)


def products_bought_together_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return products_bought_together(Tables(spark, source_dir).order_lines)
