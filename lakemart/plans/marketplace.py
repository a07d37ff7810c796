"""Marketplace gold: the order-detail fact and the reports built on it.

The fact joins order lines to their order, product, seller and customer, to
the customer's zip geolocation, and to the order's reviews and payments. Per
fact key (order, customer, seller, product, line, person, review) one row is
kept -- the smallest in geolocation then payment columns, NULLs last -- and
rows with any NULL or NaN are dropped.

How it is planned for scale:

* The fan-out is removed before the joins. Within one fact key the candidate
  rows are {the order's geolocation points} x {the order's payments}, so the
  kept row pairs the smallest geolocation row of the zip with the smallest
  payment of the order (reviews likewise keep one version per review id).
  Each is reduced with one aggregation (a partial aggregation runs before the
  shuffle), and the fact never holds the product. This relies on the sources'
  keys: one row per product, seller and account id, and one line per
  (order_id, order_item_id) once verbatim copies are removed.
* Rows without a geolocation, review or payment are dropped by the NULL rule
  anyway, so those joins are inner joins.
* Exact copies are collapsed map-side before any shuffle (a line repeated a
  third of the table costs one row on the network). Lines, orders, reviews
  and payments then all meet on ``order_id``; the join chain reuses that one
  partitioning, and adaptive skew-join handling splits a hot order. Products,
  sellers and the reduced geolocation are bounded lists and get broadcast when
  their runtime size is under the broadcast threshold.
* Orders meet customers on ``customer_id`` before meeting the lines, so the
  shuffle on the customer key moves orders, not lines; adaptive skew-join
  handling splits a hot customer's partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from lakemart.functions.money import money_sum
from lakemart.operators.cleaning import drop_incomplete
from lakemart.operators.dedupe import distinct_rows, smallest_per_key
from lakemart.plans.layers import Lake
from lakemart.plans.retail import current_orders
from lakemart.sources.tables import Tables
from lakemart.sources.warehouse import ServingWarehouse

FACT_COLUMNS = [
    "order_id", "customer_id", "store_id", "order_date", "status", "updated_at",
    "order_item_id", "product_id", "seller_id", "quantity", "unit_price", "total_price",
    "freight_value", "shipping_limit_date", "name", "category", "price", "weight_g",
    "seller_zip_code_prefix", "seller_city", "seller_state", "customer_unique_id",
    "first_name", "last_name", "customer_zip_code_prefix", "customer_city", "customer_state",
    "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng", "geolocation_city",
    "geolocation_state", "review_id", "review_score", "review_comment_title",
    "review_comment_message", "review_creation_date", "review_answer_timestamp",
    "payment_sequential", "payment_type", "payment_installments", "payment_value",
]
FACT_KEY = ["order_id", "customer_id", "seller_id", "product_id", "order_item_id",
            "customer_unique_id", "review_id"]
GEO_ORDER = ["geolocation_lat", "geolocation_lng", "geolocation_city", "geolocation_state"]
PAYMENT_ORDER = ["payment_sequential", "payment_type", "payment_installments", "payment_value"]
REVIEW_ORDER = ["review_score", "review_comment_title", "review_comment_message",
                "review_creation_date", "review_answer_timestamp"]


def order_details(t: Tables) -> DataFrame:
    """The order-detail fact (see the module notes for the plan)."""
    lines = distinct_rows(t.order_lines)
    geo = smallest_per_key(t.zip_geolocation, ["geolocation_zip_code_prefix"], GEO_ORDER)
    pay = smallest_per_key(t.order_payments, ["order_id"], PAYMENT_ORDER)
    rev = smallest_per_key(t.order_reviews, ["order_id", "review_id"], REVIEW_ORDER)
    orders = (current_orders(t.purchase_orders)
              .join(t.customer_accounts, "customer_id")
              .join(geo, F.col("customer_zip_code_prefix") == F.col("geolocation_zip_code_prefix")))
    fact = (lines
            .join(orders, "order_id")
            .join(rev, "order_id")
            .join(pay, "order_id")
            .join(t.catalog_products, "product_id")
            .join(t.marketplace_sellers, "seller_id"))
    return drop_incomplete(fact.select(*FACT_COLUMNS))


# -- reports on the fact (``price`` means the line's total_price) ---------------------
def _top(df: DataFrame, value: str, key: str, k: int) -> DataFrame:
    return df.orderBy(F.desc(value), F.asc(key)).limit(k)


def customer_order_count(fact: DataFrame) -> DataFrame:
    """Fact rows per customer (a line with two reviews counts twice)."""
    return fact.groupBy("customer_id").agg(F.count(F.lit(1)).alias("total_orders"))


def seller_review(fact: DataFrame) -> DataFrame:
    """Mean review score per seller, weighted by fact rows."""
    return fact.groupBy("seller_id").agg(F.avg("review_score").alias("avg_review_score"))


def seller_revenue(fact: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` sellers with the largest summed line value; ties by seller id."""
    per = fact.groupBy("seller_id").agg(money_sum("total_price").alias("total_revenue"))
    return _top(per, "total_revenue", "seller_id", k)


def most_sold_products(fact: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` products with the most fact rows; ties by product id."""
    per = fact.groupBy("product_id").agg(F.count(F.lit(1)).alias("total_sold"))
    return _top(per, "total_sold", "product_id", k)


def top_customers_by_spend(fact: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` customers with the largest summed line value; ties by customer id."""
    per = fact.groupBy("customer_id").agg(money_sum("total_price").alias("total_spend"))
    return _top(per, "total_spend", "customer_id", k)


def top_seller_products(fact: DataFrame, k: int = 5) -> DataFrame:
    """Per seller, fact rows with rank <= k by line value; ties share a rank.

    The rank filter is planned as a window group limit, applied once before the
    shuffle on ``seller_id`` and once after, so a seller holding a large share
    of the lines sends only its top rows (and their ties) across the network.
    """
    w = Window.partitionBy("seller_id").orderBy(F.desc("total_price"))
    return (fact.withColumn("rank", F.rank().over(w).cast("int"))
            .where(F.col("rank") <= k))


def order_details_preview(fact: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most expensive fact rows; ties by order, line and review id."""
    return fact.orderBy(F.desc("total_price"), "order_id", "order_item_id", "review_id").limit(n)


REPORTS = {
    "customer_order_count": customer_order_count,
    "seller_review": seller_review,
    "seller_revenue": seller_revenue,
    "top_products": most_sold_products,
    "top_seller_products": top_seller_products,
}


# -- jobs ----------------------------------------------------------------------------
def order_details_job(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Build the fact and replace the gold ``order_details`` table (schema merged)."""
    lake = lake or Lake.fresh(spark, "order_details")
    return lake.write_gold(order_details(Tables(spark, source_dir)), "order_details")


def serving_publish(spark: SparkSession, source_dir: str,
                    warehouse: ServingWarehouse | None = None) -> DataFrame:
    """Build the fact once, publish it and the five reports, replacing earlier copies.

    The fact is written to gold first and the reports read the stored table, so
    the eight-table join runs once. Returns one row per published table.
    """
    lake = Lake.fresh(spark, "serving_publish")
    fact = order_details_job(spark, source_dir, lake)
    warehouse = warehouse or ServingWarehouse(spark)
    published = {"order_details": warehouse.publish(fact, "order_details")}
    for name, report in REPORTS.items():
        published[name] = warehouse.publish(report(fact), name)
    out = None
    for name, df in published.items():
        row = df.groupBy().count().select(F.lit(name).alias("table_name"),
                                          F.col("count").alias("rows"))
        out = row if out is None else out.unionByName(row)
    return out


def _report_job(report, publish_as: str | None):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        result = report(order_details(Tables(spark, source_dir)))
        if publish_as is None:
            return result
        return ServingWarehouse(spark).publish(result, publish_as)
    job.__doc__ = (report.__doc__ or "") + (f"\n\nPublished as ``{publish_as}``." if publish_as else "")
    job.__name__ = f"{report.__name__}_job"
    return job


customer_order_count_job = _report_job(customer_order_count, "customer_order_count")
seller_review_job = _report_job(seller_review, "seller_review")
seller_revenue_job = _report_job(seller_revenue, "seller_revenue")
most_sold_products_job = _report_job(most_sold_products, "top_products")
top_customers_by_spend_job = _report_job(top_customers_by_spend, None)
top_seller_products_job = _report_job(top_seller_products, "top_seller_products")
order_details_preview_job = _report_job(order_details_preview, None)
