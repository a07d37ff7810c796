import datetime as dt

from pyspark.sql import functions as F

from lakemart.operators.cleaning import stamp_audit
from lakemart.operators.merge import merge_upsert
from lakemart.plans import loading
from lakemart.plans.layers import Lake
from lakemart.sources.tables import Tables


def test_bronze_ingest_replaces_a_day_and_keeps_others(spark, sf001):
    lake = Lake.fresh(spark, "t_bronze")
    first = {r.table_name: r.rows_loaded for r in
             loading.marketplace_bronze_ingest(spark, sf001, "2025-01-01", lake).collect()}
    assert first["order_lines"] == Tables(spark, sf001).order_lines.count()
    loading.marketplace_bronze_ingest(spark, sf001, "2025-01-01", lake).collect()
    loading.marketplace_bronze_ingest(spark, sf001, "2025-01-02", lake).collect()
    per_day = {r.load_date: r["count"] for r in
               lake.read("bronze", "order_lines").groupBy("load_date").count().collect()}
    assert per_day == {dt.date(2025, 1, 1): first["order_lines"],
                       dt.date(2025, 1, 2): first["order_lines"]}


def test_silver_upsert_is_idempotent(spark, sf001):
    lake = Lake.fresh(spark, "t_silver")
    r1 = {r.table_name: (r.source_rows, r.silver_rows) for r in
          loading.marketplace_silver_upsert(spark, sf001, "2025-01-01", "2025-01-01 00:00:00", lake).collect()}
    before = lake.read("silver", "order_lines").drop("update_dt").collect()
    r2 = {r.table_name: (r.source_rows, r.silver_rows) for r in
          loading.marketplace_silver_upsert(spark, sf001, "2025-01-02", "2025-01-02 00:00:00", lake).collect()}
    after = lake.read("silver", "order_lines")
    assert r1 == r2
    assert sorted(map(str, before)) == sorted(map(str, after.drop("update_dt").collect()))
    assert after.where(F.col("update_dt") != F.lit("2025-01-02 00:00:00").cast("timestamp")).count() == 0
    distinct = Tables(spark, sf001).order_lines.distinct().count()
    assert r1["order_lines"][1] == distinct


def test_merge_keeps_insert_dt_and_matches_nulls(spark):
    # made-up rows for the test, one with a NULL column
    tgt = stamp_audit(spark.createDataFrame([(1, None), (2, "b")], "k int, v string"),
                      "2024-01-01 00:00:00")
    src = spark.createDataFrame([(1, None), (1, None), (3, "c")], "k int, v string")
    out = merge_upsert(tgt, src, now="2024-02-01 00:00:00", with_is_new=True)
    rows = {(r.k, r.v): (str(r.insert_dt), str(r.update_dt), r.is_new) for r in out.collect()}
    assert rows == {
        (1, None): ("2024-01-01 00:00:00", "2024-02-01 00:00:00", False),
        (2, "b"): ("2024-01-01 00:00:00", "2024-01-01 00:00:00", False),
        (3, "c"): ("2024-02-01 00:00:00", "2024-02-01 00:00:00", True),
    }


def test_keyed_merge_updates_values(spark):
    # made-up rows for the test
    tgt = stamp_audit(spark.createDataFrame([(1, "a")], "k int, v string"), "2024-01-01 00:00:00")
    src = spark.createDataFrame([(1, "z")], "k int, v string")
    (row,) = merge_upsert(tgt, src, keys=["k"], now="2024-02-01 00:00:00").collect()
    assert row.v == "z" and str(row.insert_dt) == "2024-01-01 00:00:00"


def test_order_feed_upsert_is_batch_independent(spark, sf001):
    orders = Tables(spark, sf001).purchase_orders
    whole = loading.apply_order_feed(None, orders)
    half = loading.apply_order_feed(None, orders.where(F.col("order_id") < "8"))
    rest = loading.apply_order_feed(half, orders.where(F.col("order_id") >= "8"))
    again = loading.apply_order_feed(rest, orders)
    key = lambda r: r.order_id
    assert sorted(whole.collect(), key=key) == sorted(again.collect(), key=key)
    assert whole.count() == orders.select("order_id").distinct().count()


def test_validation_reasons_cover_every_line(spark, sf01):
    t = Tables(spark, sf01)
    out = loading.validate_lines(t.order_lines, t.purchase_orders, t.catalog_products)
    assert out.count() == t.order_lines.count()
    dup = out.where(F.col("reason") == "duplicate").count()
    assert dup == t.order_lines.count() - t.order_lines.distinct().count()
    assert out.where(F.col("reason").isNull() & (F.col("quantity") <= 0)).count() == 0


def test_csv_roundtrip_is_exact(spark, sf01):
    rows = {r.table_name: (r.rows_read, r.rows_equal)
            for r in loading.csv_ingest_job(spark, sf01).collect()}
    t = Tables(spark, sf01)
    assert rows["store_sites"] == (t.store_sites.count(),) * 2
    assert rows["order_reviews"] == (t.order_reviews.count(),) * 2


def test_csv_sample_has_ten_source_rows(spark, sf01):
    back = loading.csv_sample_export_job(spark, sf01)
    assert back.count() == 10
    src = Tables(spark, sf01).order_reviews
    assert back.exceptAll(src).count() == 0


def test_bronze_without_history_keeps_one_day(spark, sf001):
    lake = Lake.fresh(spark, "t_bronze_flat")
    t = Tables(spark, sf001)
    lake.bronze_ingest({"store_sites": t.store_sites}, "2025-01-01", keep_history=False).collect()
    lake.bronze_ingest({"store_sites": t.store_sites}, "2025-01-02", keep_history=False).collect()
    days = [r.load_date for r in lake.read("bronze", "store_sites").select("load_date").distinct().collect()]
    assert days == [dt.date(2025, 1, 2)]


def test_validation_spreads_a_huge_copy_group(spark):
    # made-up line repeated 25 times, expanded in slices of 4 copies
    row = ("o1", 1, "p1", "s1", 1, 2.0, 2.0, 0.5, dt.datetime(2024, 1, 1))
    lines = spark.createDataFrame([row] * 25, ", ".join([
        "order_id string", "order_item_id int", "product_id string", "seller_id string",
        "quantity int", "unit_price double", "total_price double", "freight_value double",
        "shipping_limit_date timestamp_ntz"]))
    orders = spark.createDataFrame([("o1",)], "order_id string")
    products = spark.createDataFrame([("p1",)], "product_id string")
    out = loading.validate_lines(lines, orders, products, copies_per_task=4)
    reasons = sorted((r.reason or "") for r in out.collect())
    assert reasons == [""] + ["duplicate"] * 24


def test_warehouse_overwrite_replaces_and_error_mode_refuses(spark, sf001):
    import pytest
    from pyspark.errors import AnalysisException

    from lakemart.sources.warehouse import ServingWarehouse
    wh = ServingWarehouse(spark)
    sites = Tables(spark, sf001).store_sites
    wh.publish(sites, "sites")
    back = wh.publish(sites.limit(3), "sites", mode="overwrite")
    assert back.count() == 3
    with pytest.raises(AnalysisException):
        wh.publish(sites, "sites", mode="errorifexists")
    assert wh.read("sites").count() == 3


def test_gold_write_adds_columns_and_keeps_old_ones(spark):
    # made-up rows for the test
    lake = Lake.fresh(spark, "t_gold_merge")
    lake.write_gold(spark.createDataFrame([("a", 1, "x")], "k string, v int, old string"), "t")
    out = lake.write_gold(spark.createDataFrame([("b", 2, 3.5), ("c", None, None)],
                                                "k string, v int, new double"), "t")
    assert out.columns == ["k", "v", "old", "new"]
    rows = sorted(out.collect())
    assert [r.k for r in rows] == ["b", "c"]
    assert all(r.old is None for r in rows) and rows[0].new == 3.5


def test_merge_can_refresh_insert_dt(spark):
    # made-up rows for the test
    tgt = stamp_audit(spark.createDataFrame([(1, "a")], "k int, v string"), "2024-01-01 00:00:00")
    src = spark.createDataFrame([(1, "a")], "k int, v string")
    (row,) = merge_upsert(tgt, src, now="2024-02-01 00:00:00", preserve_insert_dt=False).collect()
    assert str(row.insert_dt) == "2024-02-01 00:00:00" == str(row.update_dt)
