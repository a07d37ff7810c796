"""Late order changes, exact quantiles per key and checks of moved tables. All rows are made up for the tests."""

import datetime as dt
import random
from fractions import Fraction

from pyspark.sql import functions as F

from lakemart.operators.quantiles import grouped_quantiles
from lakemart.plans import retail
from lakemart.plans.layers import Lake
from lakemart.plans.migration import migrated_differences
from lakemart.plans.restatement import SALES, refresh_daily_sales
from lakemart.sources.tables import Tables


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_refreshed_sales_equal_a_new_build(spark, sf001):
    t = Tables(spark, sf001)
    lake = Lake.fresh(spark, "t_restate")
    early = F.col("updated_at") < F.lit("2024-06-01").cast("timestamp_ntz")
    refresh_daily_sales(lake, t, t.purchase_orders.where(early))
    before = lake.read("gold", SALES).select("order_date", "store_id", F.input_file_name().alias("file")).collect()
    changes = refresh_daily_sales(lake, t, t.purchase_orders)
    got = lake.read("gold", SALES)
    want = retail.daily_store_sales(retail.sold_lines(t))
    assert rows(got.select(*want.columns)) == rows(want)
    moved = {r.order_date for r in changes.collect()}
    files = {r.file for r in got.select(F.input_file_name().alias("file")).collect()}
    kept = [r for r in before if r.file in files]
    assert moved and kept and not moved & {r.order_date for r in kept}
    assert refresh_daily_sales(lake, t, t.purchase_orders).isEmpty()


def test_a_cancelled_order_empties_its_day(spark):
    at = dt.datetime(2024, 1, 5, 10)
    fields = "order_id string, customer_id string, store_id string, order_date timestamp_ntz, status string, updated_at timestamp_ntz"
    orders = spark.createDataFrame([("o", "c", "s", at, "completed", at), ("p", "c", "s", at + dt.timedelta(1), "completed", at)], fields)
    late = spark.createDataFrame([("o", "c", "s", at, "cancelled", at + dt.timedelta(9)), ("o", "c", "s", at, "open", at - dt.timedelta(9))], fields)
    tables = {
        "order_lines": spark.createDataFrame([("o", 1, "x", None), ("p", 1, "x", 2.5)], "order_id string, order_item_id int, product_id string, total_price double"),
        "customer_accounts": spark.createDataFrame([("c", "A", "B", "u", "NY")], "customer_id string, first_name string, last_name string, customer_unique_id string, customer_state string"),
        "store_sites": spark.createDataFrame([("s", "Shop")], "store_id string, store_name string"),
        "catalog_products": spark.createDataFrame([("x", "Pen", None)], "product_id string, name string, category string"),
    }
    lake = Lake.fresh(spark, "t_cancel")
    assert refresh_daily_sales(lake, tables, orders).count() == 2
    assert rows(refresh_daily_sales(lake, tables, late)) == [(at.date(), "s", "Shop", 1, 0, None, None)]
    assert [r.total_orders for r in lake.read("gold", SALES).collect()] == [1]
    assert spark.sql(f"SHOW PARTITIONS {lake.name('gold', SALES)}").count() == 1


def test_quantiles_equal_a_sort_of_all_values(spark):
    draw = random.Random(2)
    data = [(draw.choice("aaaabc"), draw.choice([None, 0.0, 1.5, 2.25, draw.random()])) for _ in range(900)]
    data += [("only null", None), (None, 3.0), ("one", -1.0)]
    wanted = {"low": "1/3", "median": "1/2", "high": "3/5", "top": "1"}
    want = {}
    for key in {k for k, _ in data}:
        values = sorted(v for k, v in data if k == key and v is not None)
        if values:
            want[key] = tuple(next(v for i, v in enumerate(values) if Fraction(i + 1, len(values)) >= Fraction(q)) for q in wanted.values())
    got = grouped_quantiles(spark.createDataFrame(data, "k string, v double"), ["k"], "v", wanted)
    assert {r.k: tuple(r)[1:] for r in got.collect()} == want


def test_moved_table_is_compared_over_all_columns(spark):
    lake = Lake.fresh(spark, "t_moved")
    old = spark.createDataFrame([(1, 2.0, "a"), (2, None, "b"), (3, 1.0, None), (4, 1.0, "x")], "id int, v double, t string")
    new = spark.createDataFrame([(1, 1.0, "a"), (2, None, "c"), (3, 1.0, None), (5, 1.0, "x")], "id int, v double, t string")
    assert rows(migrated_differences(lake, old, new, "id", "v")) == [(1, 2.0, 1.0)]
    assert rows(lake.read("gold", "migration_differences")) == [("t", 1), ("v", 1)]
    assert rows(lake.read("gold", "migration_missing")) == [(4, "only_source"), (5, "only_target")]
