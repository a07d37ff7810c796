"""Daily CSV drops through bronze and silver to gold, and upserts that rewrite only some buckets."""

from pyspark.sql import functions as F
from lakemart.plans.layers import Lake
from lakemart.plans.marketplace import order_details


def rows(df, *columns):
    return sorted(map(str, df.select(*columns).collect())) if columns else sorted(map(str, df.collect()))


def test_upsert_rewrites_only_the_buckets_of_its_rows(spark):
    lake = Lake.fresh(spark, "t_buckets")
    source = spark.range(1000).select("id", (F.col("id") * 2).alias("v"))
    lake.upsert(source, "silver", "t", keys=["id"], now="2024-01-01 00:00:00", rows_per_bucket=100)

    def files():
        return {r[0] for r in lake.read("silver", "t").select(F.input_file_name()).distinct().collect()}

    before = files()
    assert len(before) == 10
    changed = spark.createDataFrame([(7, -1), (7, -1)], "id long, v long")
    after = lake.upsert(changed, "silver", "t", keys=["id"], now="2024-01-02 00:00:00")
    assert len(before - files()) == 1 and len(files()) == 10
    assert after.count() == 1000
    assert [(r.id, r.v, str(r.insert_dt)) for r in after.where("update_dt > '2024-01-01'").where("id = 7").collect()] == [(7, -1, "2024-01-01 00:00:00")]
    # a new column type reaches every bucket
    wider = lake.upsert(spark.createDataFrame([(5000, 1.5)], "id long, v double"), "silver", "t", keys=["id"], rows_per_bucket=500)
    assert wider.count() == 1001 and wider.where("id = 7").first().v == -1.0
    assert wider.select("key_bucket").distinct().count() == 3


def test_upsert_of_nothing_and_into_an_empty_table(spark):
    lake = Lake.fresh(spark, "t_empty_upsert")
    none = spark.createDataFrame([], "id long, v string")
    assert lake.upsert(none, "silver", "t").isEmpty()
    one = spark.createDataFrame([(None, "a"), (None, "a")], "id long, v string")
    assert lake.upsert(one, "silver", "t").count() == 1
    assert lake.upsert(none, "silver", "t").count() == 1
