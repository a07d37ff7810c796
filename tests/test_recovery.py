"""Loads that stop midway, arrive in parts or come back empty."""

import pytest
from pyspark.sql import functions as F

from lakemart.plans.layers import Lake
from lakemart.plans.loading import IncrementalLoader


class Stop(Exception):
    pass


@pytest.mark.parametrize("part", [None, "part"])
def test_replacement_stopped_at_any_step_keeps_the_rows(spark, monkeypatch, part):
    lake = Lake.fresh(spark, "t_replace")
    run = type(spark).sql

    def rows(n):
        return spark.range(n).withColumn("part", F.col("id") % 2)

    for stop_at in range(1, 9):
        lake.replace(rows(3), "silver", "t", part)
        seen = []

        def stopping(self, query, *args, **kw):
            seen.append(query)
            if len(seen) == stop_at:
                raise Stop
            return run(self, query, *args, **kw)

        monkeypatch.setattr(type(spark), "sql", stopping)
        try:
            lake.replace(rows(5), "silver", "t", part)
        except Stop:
            pass
        monkeypatch.setattr(type(spark), "sql", run)
        assert lake.exists("silver", "t")
        assert lake.read("silver", "t").count() in (3, 5)
        assert lake.replace(lake.read("silver", "t").limit(2), "silver", "t", part).count() == 2


def test_reloading_a_day_without_rows_empties_it(spark):
    lake = Lake.fresh(spark, "t_empty_day")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    lake.bronze_ingest({"t": rows}, "2024-01-01").collect()
    lake.bronze_ingest({"t": rows}, "2024-01-02").collect()
    assert lake.bronze_ingest({"t": rows.limit(0)}, "2024-01-02").first()["rows_loaded"] == 0
    assert {str(r.load_date) for r in lake.read("bronze", "t").collect()} == {"2024-01-01"}


def test_rows_that_arrive_later_on_a_day_reach_silver(spark):
    lake = Lake.fresh(spark, "t_late")
    feed = spark.sql("""select * from values (1, timestamp_ntz '2024-01-01 09:00:00'), (2, timestamp_ntz '2024-01-02 11:00:00'),
                        (3, timestamp_ntz '2024-01-02 23:00:00'), (4, timestamp_ntz '2024-01-03 01:00:00') as t(id, at)""")
    loader = IncrementalLoader(lake, "feed", "at", now="2024-01-05 00:00:00")
    loader.run(feed.where("id <= 2"))
    loader.run(feed.where("id <= 3"))
    assert sorted(r.id for r in loader.run(feed).collect()) == [1, 2, 3, 4]
