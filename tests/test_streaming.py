import tempfile

import pytest
from pyspark.sql import functions as F

from lakemart.plans import loading, retail
from lakemart.plans.layers import Lake
from lakemart.sources.tables import Tables
from lakemart.streaming.feeds import (DailyRevenueStream, OrderStateStream, dedupe_lines,
                                      read_stream, run_to_end)


def _split(df, folder, parts):
    """Write ``df`` as ``parts`` separate drops of Parquet files under ``folder``."""
    df = df.withColumn("__part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for p in range(parts):
        df.where(F.col("__part") == p).drop("__part").write.mode("overwrite").parquet(f"{folder}/drop{p}")


def test_line_dedupe_resumes_from_checkpoint(spark, sf001):
    lines = Tables(spark, sf001).order_lines
    root = tempfile.mkdtemp(prefix="stream-")
    src, sink, ckpt = f"{root}/in", f"{root}/sink", f"{root}/ckpt"
    _split(lines, f"{root}/stage", 2)
    spark.read.parquet(f"{root}/stage/drop0").write.parquet(f"{src}/a")
    run_to_end(dedupe_lines(read_stream(spark, f"{src}/*", lines.schema), sink, ckpt))
    first = spark.read.parquet(sink).count()
    # the second drop arrives after a restart with the same checkpoint; a repeat
    # of the first drop arrives too and must not be passed on again
    spark.read.parquet(f"{root}/stage/drop1").write.parquet(f"{src}/b")
    spark.read.parquet(f"{root}/stage/drop0").write.parquet(f"{src}/c")
    run_to_end(dedupe_lines(read_stream(spark, f"{src}/*", lines.schema), sink, ckpt))
    out = spark.read.parquet(sink)
    assert first > 0
    assert out.count() == lines.distinct().count()
    assert out.distinct().count() == out.count()


def test_order_state_table_equals_the_batch_merge_after_every_batch(spark, sf001):
    orders = Tables(spark, sf001).purchase_orders
    root = tempfile.mkdtemp(prefix="stream-")
    _split(orders, f"{root}/stage", 3)
    state = OrderStateStream(Lake.fresh(spark, "t_order_stream"), f"{root}/checkpoint")
    seen = orders.limit(0)
    for i in (1, 2, 0):
        drop = spark.read.parquet(f"{root}/stage/drop{i}")
        drop.write.parquet(f"{root}/in/d{i}")
        seen = seen.union(drop)
        run_to_end(state.start(read_stream(spark, f"{root}/in/*", orders.schema, files_per_batch=100)))
        want, got = loading.apply_order_feed(None, seen), state.current()
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_daily_revenue_stream_equals_batch_across_restarts(spark, sf001):
    t = Tables(spark, sf001)
    root = tempfile.mkdtemp(prefix="stream-")
    _split(t.purchase_orders, f"{root}/stage_orders", 2)
    _split(t.order_lines, f"{root}/stage_lines", 2)
    job = DailyRevenueStream(Lake.fresh(spark, "t_revenue_stream"), f"{root}/checkpoint", t)

    def run():
        run_to_end(job.start(read_stream(spark, f"{root}/orders/*", t.purchase_orders.schema, files_per_batch=100),
                             read_stream(spark, f"{root}/lines/*", t.order_lines.schema, files_per_batch=100)))

    # lines of a drop may arrive before their orders; the query restarts between drops
    for i in (1, 0):
        spark.read.parquet(f"{root}/stage_lines/drop{i}").write.parquet(f"{root}/lines/d{i}")
        run()
        spark.read.parquet(f"{root}/stage_orders/drop{i}").write.parquet(f"{root}/orders/d{i}")
    run()
    want = retail.daily_store_sales(retail.sold_lines(t))
    got = job.result()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_a_batch_that_stopped_midway_is_not_counted_twice(spark, sf001, monkeypatch):
    t = Tables(spark, sf001)
    lake = Lake.fresh(spark, "t_stopped_batch")
    job = DailyRevenueStream(lake, "unused", t)
    half = F.pmod(F.xxhash64("order_id"), F.lit(2)) == 0
    upsert = Lake.upsert

    def stopping(self, source, layer, table, **kw):
        if table == job.COUNTED:
            raise Stop
        return upsert(self, source, layer, table, **kw)

    for number, batch in enumerate([job.events(t.purchase_orders.where(half), t.order_lines), job.events(t.purchase_orders, t.order_lines)]):
        monkeypatch.setattr(Lake, "upsert", stopping)
        with pytest.raises(Stop):
            job.apply(batch, number)
        monkeypatch.setattr(Lake, "upsert", upsert)
        job.apply(batch, number)
    want, got = retail.daily_store_sales(retail.sold_lines(t)), job.result()
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


class Stop(Exception):
    pass


def test_incremental_loader_restarts_cleanly(spark):
    # made-up feed rows for the test: two days, one repeated row, one NULL store
    feed = spark.createDataFrame([
        ("o1", "c1", "s1", "2024-01-01 10:00:00", "open", "2024-01-01 10:00:00"),
        ("o1", "c1", "s1", "2024-01-01 10:00:00", "open", "2024-01-01 10:00:00"),
        ("o2", "c2", None, "2024-01-01 11:00:00", "open", "2024-01-01 11:00:00"),
        ("o1", "c1", "s1", "2024-01-01 10:00:00", "completed", "2024-01-02 09:00:00"),
    ], "order_id string, customer_id string, store_id string, order_date string, status string, "
       "updated_at string").withColumns({
        "order_date": F.col("order_date").cast("timestamp_ntz"),
        "updated_at": F.col("updated_at").cast("timestamp_ntz")})
    lake = Lake.fresh(spark, "t_incremental")
    loader = loading.IncrementalLoader(lake, "orders", "updated_at", now="2024-01-03 00:00:00")

    def stop_at(step):
        def on_step(name):
            if name == step:
                raise Stop(name)
        return on_step

    day1 = feed.where(F.to_date("updated_at") <= F.lit("2024-01-01").cast("date"))
    for step in ("bronze", "silver", "log"):
        try:
            loader.run(day1, on_step=stop_at(step))
        except Stop:
            pass
    loader.run(day1)
    try:
        loader.run(feed, on_step=stop_at("silver"))
    except Stop:
        pass
    loader.run(feed)
    loader.run(feed)
    silver = lake.read("silver", "orders").drop("insert_dt", "update_dt", "load_date")
    assert silver.count() == 3
    assert silver.exceptAll(feed.distinct()).count() == 0
