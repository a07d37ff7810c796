import pytest

from lakemart.plans import marketplace as mk
from lakemart.plans import marketplace_sql as msql
from lakemart.sources.tables import MARKETPLACE_TABLES, Tables
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module")
def fact(spark, sf01):
    return mk.order_details(Tables(spark, sf01)).cache()


@pytest.fixture(scope="module")
def con(sf01):
    return duck(sf01, MARKETPLACE_TABLES)


def test_fact_matches_literal_sql(fact, con):
    assert fact.columns == mk.FACT_COLUMNS
    assert_same(fact, con, msql.ORDER_DETAILS_SQL)


@pytest.mark.parametrize("report, sql", [
    (mk.customer_order_count, msql.CUSTOMER_ORDER_COUNT_SQL),
    (mk.seller_review, msql.SELLER_REVIEW_SQL),
    (mk.seller_revenue, msql.SELLER_REVENUE_SQL),
    (mk.most_sold_products, msql.MOST_SOLD_PRODUCTS_SQL),
    (mk.top_customers_by_spend, msql.TOP_CUSTOMERS_BY_SPEND_SQL),
    (mk.top_seller_products, msql.TOP_SELLER_PRODUCTS_SQL),
    (mk.order_details_preview, msql.ORDER_DETAILS_PREVIEW_SQL),
])
def test_reports_match_sql(fact, con, report, sql):
    assert_same(report(fact), con, sql)


def test_preview_is_ordered(fact):
    prices = [r.total_price for r in mk.order_details_preview(fact).collect()]
    assert prices == sorted(prices, reverse=True)


def test_serving_publish_writes_all_tables(spark, sf001):
    rows = {r.table_name: r.rows for r in mk.serving_publish(spark, sf001).collect()}
    assert set(rows) == {"order_details", *mk.REPORTS}
    assert rows["order_details"] > 0
