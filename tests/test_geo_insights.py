from lakemart.plans import geo, insights, insights_sql, retail
from lakemart.sources.tables import MARKETPLACE_TABLES, Tables
from tests.oracle import assert_same, duck, rows_of_duck


def test_zip_centroids(spark, sf01):
    assert_same(geo.zip_centroids(Tables(spark, sf01).zip_geolocation),
                duck(sf01, ["zip_geolocation"]), insights_sql.ZIP_CENTROIDS_SQL)


def test_nearest_seller_zips_matches_brute_force(spark, sf01):
    t = Tables(spark, sf01)
    df = geo.nearest_seller_zips(t.customer_accounts, t.marketplace_sellers, t.zip_geolocation)
    assert df.schema.simpleString() == \
        "struct<customer_zip:int,rank:int,seller_zip:int,distance:double>"
    assert_same(df, duck(sf01, MARKETPLACE_TABLES), insights_sql.NEAREST_SELLER_ZIPS_SQL)


def test_payment_mismatch(spark, sf01):
    t = Tables(spark, sf01)
    df = insights.order_payment_mismatch(t.purchase_orders, t.order_lines, t.order_payments)
    assert_same(df, duck(sf01, MARKETPLACE_TABLES), insights_sql.ORDER_PAYMENT_MISMATCH_SQL)


def test_heavy_sellers_exact(spark, sf01):
    df = insights.heavy_sellers(Tables(spark, sf01).order_lines)
    assert_same(df, duck(sf01, ["order_lines"]), insights_sql.HEAVY_SELLERS_EXACT_SQL)


def test_distinct_customers_within_bounds(spark, sf01):
    got = {(r.store_id, r.month): r.customers for r in
           insights.distinct_customers_by_store_month(Tables(spark, sf01).purchase_orders).collect()}
    want = rows_of_duck(duck(sf01, ["purchase_orders"]),
                        insights_sql.DISTINCT_CUSTOMERS_BY_STORE_EXACT_SQL)
    assert len(got) == len(want)
    for store, month, n in want:
        est = got[(store, month)]
        assert est == n if n < 100 else abs(est - n) <= 0.05 * n


def test_median_by_state_rank_bound(spark, sf01):
    t = Tables(spark, sf01)
    lines = retail.sold_lines(t)
    med = {r.customer_state: r for r in insights.median_line_by_state(lines).collect()}
    vals = {}
    for r in lines.where("status = 'completed' AND total_price IS NOT NULL").collect():
        vals.setdefault(r.customer_state, []).append(r.total_price)
    for state, v in vals.items():
        v.sort()
        m = med[state]
        assert m.lines == len(v)
        lo = sum(1 for x in v if x < m.median_value)
        hi = sum(1 for x in v if x <= m.median_value)
        mid = (len(v) + 1) / 2
        tol = max(1, 0.01 * len(v))
        assert lo + 1 - tol <= mid <= hi + tol


def test_products_bought_together(spark, sf01):
    df = insights.products_bought_together(Tables(spark, sf01).order_lines, block=2)
    assert_same(df, duck(sf01, ["order_lines"]), insights_sql.PRODUCTS_BOUGHT_TOGETHER_SQL)


def test_pairs_of_a_very_large_order_count(spark):
    # made-up lines for the test: one order with 700 products, two small ones, a repeated line
    lines = [("big", f"p{i:03}") for i in range(700)] + [("x", "p001"), ("x", "p699"), ("x", "p699"), ("y", "p005"), (None, "p001")]
    got = insights.products_bought_together(spark.createDataFrame(lines, "order_id string, product_id string"))
    rows = {(r.product_id, r["rank"]): (r.other_product_id, r.orders_together, r.share) for r in got.collect()}
    assert len(rows) == 3500
    assert rows["p001", 1] == ("p699", 2, 1.0) and rows["p001", 2] == ("p000", 1, 0.5)
    assert rows["p005", 5] == ("p004", 1, 0.5) and rows["p000", 1] == ("p001", 1, 1.0)


def test_knn_with_a_hot_cell_matches_brute_force(spark):
    import math
    import random

    from lakemart.operators.spatial import knn_join
    rnd = random.Random(5)
    # made-up points: a dense cluster holding most points, plus scattered ones and exact ties
    pts = [(i, 10 + rnd.random() * 0.01, 20 + rnd.random() * 0.01) for i in range(300)]
    pts += [(300 + i, rnd.uniform(0, 50), rnd.uniform(0, 50)) for i in range(60)]
    pts += [(400, 30.0, 30.0), (401, 30.0, 30.0)]
    qs = [(i, 10 + rnd.random() * 0.01, 20 + rnd.random() * 0.01) for i in range(200)]
    qs += [(1000 + i, rnd.uniform(-5, 55), rnd.uniform(-5, 55)) for i in range(40)]
    qs += [(2000, 30.0, 30.0)]
    p = spark.createDataFrame(pts, "pid long, x double, y double")
    q = spark.createDataFrame(qs, "qid long, x double, y double")
    got = {}
    for r in knn_join(q, p, k=4, max_group=32).collect():
        got.setdefault(r.qid, []).append((r.rank, r.pid))
    for qid, x, y in qs:
        want = sorted(pts, key=lambda t: (math.sqrt((x - t[1]) ** 2 + (y - t[2]) ** 2), t[0]))[:4]
        assert [pid for _, pid in sorted(got[qid])] == [t[0] for t in want]
