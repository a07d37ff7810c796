"""The same SQL checks over the small tables with NULLs, repeats and repeated keys."""

from lakemart.plans import insights, insights_sql, marketplace, marketplace_sql, retail, retail_sql
from lakemart.sources.tables import ALL_TABLES, Tables
from tests.oracle import assert_same, duck


def test_retail_marts_on_odd_tables(spark, odd):
    t = Tables(spark, odd)
    con = duck(odd, ALL_TABLES)
    lines = retail.sold_lines(t)
    assert_same(retail.daily_store_sales(lines), con, retail_sql.DAILY_STORE_SALES_SQL)
    assert_same(retail.customer_features(lines), con, retail_sql.CUSTOMER_FEATURES_SQL)
    assert_same(retail.top_products_by_revenue(t.order_lines, t.catalog_products), con,
                retail_sql.TOP_PRODUCTS_BY_REVENUE_SQL)
    assert_same(retail.inventory_health(
        retail.silver_inventory(t.store_inventory, t.store_sites, t.catalog_products)),
        con, retail_sql.INVENTORY_HEALTH_SQL)


def test_fact_and_reports_on_odd_tables(spark, odd):
    t = Tables(spark, odd)
    con = duck(odd, ALL_TABLES)
    fact = marketplace.order_details(t).cache()
    assert_same(fact, con, marketplace_sql.ORDER_DETAILS_SQL)
    assert_same(marketplace.top_seller_products(fact), con, marketplace_sql.TOP_SELLER_PRODUCTS_SQL)
    assert_same(marketplace.seller_revenue(fact), con, marketplace_sql.SELLER_REVENUE_SQL)


def test_payment_mismatch_on_odd_tables(spark, odd):
    t = Tables(spark, odd)
    assert_same(insights.order_payment_mismatch(t.purchase_orders, t.order_lines, t.order_payments),
                duck(odd, ALL_TABLES), insights_sql.ORDER_PAYMENT_MISMATCH_SQL)
