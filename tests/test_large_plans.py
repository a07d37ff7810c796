"""Results under the plan shapes of large inputs: no broadcasts, skewed partitions split."""

import pytest

from lakemart.plans import marketplace, marketplace_sql, retail, retail_sql
from lakemart.sources.tables import ALL_TABLES, Tables
from tests.oracle import assert_same, duck

LARGE = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1024",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1024",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture
def large_plans(spark):
    before = {k: spark.conf.get(k, None) for k in LARGE}
    for k, v in LARGE.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_marts_and_fact_without_broadcasts(large_plans, sf01):
    spark = large_plans
    t = Tables(spark, sf01)
    con = duck(sf01, ALL_TABLES)
    lines = retail.sold_lines(t)
    assert_same(retail.daily_store_sales(lines), con, retail_sql.DAILY_STORE_SALES_SQL)
    assert_same(retail.customer_features(lines), con, retail_sql.CUSTOMER_FEATURES_SQL)
    fact = marketplace.order_details(t)
    plan_fact = fact._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" not in plan_fact
    assert_same(fact, con, marketplace_sql.ORDER_DETAILS_SQL)
    assert_same(marketplace.top_seller_products(fact), con, marketplace_sql.TOP_SELLER_PRODUCTS_SQL)
