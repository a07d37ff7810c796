from lakemart.plans import retail, retail_sql
from lakemart.sources.tables import RETAIL_TABLES, Tables
from tests.oracle import assert_same, duck


def test_daily_store_sales_matches_sql(spark, sf01):
    df = retail.daily_store_sales(retail.sold_lines(Tables(spark, sf01)))
    assert_same(df, duck(sf01, RETAIL_TABLES), retail_sql.DAILY_STORE_SALES_SQL)


def test_customer_features_matches_sql(spark, sf01):
    df = retail.customer_features(retail.sold_lines(Tables(spark, sf01)))
    assert_same(df, duck(sf01, RETAIL_TABLES), retail_sql.CUSTOMER_FEATURES_SQL)


def test_silver_tables_match_sql(spark, sf01):
    t = Tables(spark, sf01)
    con = duck(sf01, RETAIL_TABLES)
    assert_same(retail.silver_orders(t.purchase_orders, t.customer_accounts, t.store_sites)
                .select(*retail.SILVER_ORDERS_COLUMNS), con, retail_sql.SILVER_ORDERS_SQL)
    assert_same(retail.silver_order_items(t.order_lines, t.catalog_products), con,
                retail_sql.SILVER_ORDER_ITEMS_SQL)
    assert_same(retail.inventory_health(
        retail.silver_inventory(t.store_inventory, t.store_sites, t.catalog_products)),
        con, retail_sql.INVENTORY_HEALTH_SQL)


def test_small_marts_match_sql(spark, sf01):
    t = Tables(spark, sf01)
    con = duck(sf01, RETAIL_TABLES)
    lines = retail.sold_lines(t)
    daily = retail.daily_store_sales(lines)
    assert_same(retail.top_products_by_revenue(t.order_lines, t.catalog_products), con,
                retail_sql.TOP_PRODUCTS_BY_REVENUE_SQL)
    assert_same(retail.daily_sales_all_status(t.purchase_orders, t.order_lines), con,
                retail_sql.DAILY_SALES_ALL_STATUS_SQL)
    assert_same(retail.total_completed_orders(daily), con, retail_sql.TOTAL_COMPLETED_ORDERS_SQL)
    assert_same(retail.last_month_store_revenue(daily), con,
                retail_sql.LAST_MONTH_STORE_REVENUE_SQL)
    assert_same(retail.person_order_summary(lines), con, retail_sql.PERSON_ORDER_SUMMARY_SQL)


def test_daily_store_sales_job_writes_gold(spark, sf001):
    out = retail.daily_store_sales_job(spark, sf001)
    assert out.count() > 0
    assert out.columns == ["order_date", "store_id", "store_name", "total_orders", "revenue"]


def test_store_price_quantiles_are_monotone(spark, sf01):
    q = retail.store_price_quantiles(retail.sold_lines(Tables(spark, sf01))).collect()
    by_store = {}
    for r in q:
        by_store.setdefault(r.store_id, []).append((r.position, r.boundary))
    for bounds in by_store.values():
        vals = [b for _, b in sorted(bounds)]
        assert len(vals) == 6 and vals == sorted(vals)


def test_store_price_quantiles_rank_bound(spark, sf01):
    lines = retail.sold_lines(Tables(spark, sf01))
    q = {}
    for r in retail.store_price_quantiles(lines).collect():
        q.setdefault(r.store_id, {})[r.position] = r.boundary
    vals = {}
    for r in lines.where("status = 'completed' AND total_price IS NOT NULL").collect():
        vals.setdefault(r.store_id, []).append(r.total_price)
    for store, v in vals.items():
        v.sort()
        n = len(v)
        assert q[store][0] == v[0] and q[store][5] == v[-1]
        tol = max(1, 0.01 * n)
        for pos in range(1, 5):
            b = q[store][pos]
            lo = sum(1 for x in v if x < b) + 1
            hi = sum(1 for x in v if x <= b)
            target = pos / 5 * n
            assert lo - tol <= target <= hi + tol, (store, pos)


def test_build_reports_match_sql(spark, sf01):
    con = duck(sf01, RETAIL_TABLES)
    assert_same(retail.retail_silver_build(spark, sf01), con, retail_sql.RETAIL_SILVER_BUILD_SQL)
    assert_same(retail.retail_gold_build(spark, sf01), con, retail_sql.RETAIL_GOLD_BUILD_SQL)


def test_last_month_revenue_overall_equals_store_sum(spark, sf01):
    daily = retail.daily_store_sales(retail.sold_lines(Tables(spark, sf01)))
    per_store = retail.last_month_store_revenue(daily).collect()
    (overall,) = retail.last_month_store_revenue(daily, by_store=False).collect()
    assert abs(overall.revenue - sum(r.revenue for r in per_store)) < 1e-6


def test_cohort_retention(spark, sf01, odd):
    for folder in (sf01, odd):
        con = duck(folder, ["purchase_orders", "customer_accounts"])
        assert_same(retail.customer_cohort_retention_job(spark, folder), con, retail_sql.COHORT_RETENTION_SQL)


def test_features_are_built_from_one_scan_of_the_lines(spark, sf01):
    plan = retail.customer_features_job(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "order_lines" not in plan
