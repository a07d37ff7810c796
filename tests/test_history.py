"""Status periods of orders."""

from lakemart.plans.history import status_history


def test_periods_follow_each_other(spark):
    feed = spark.createDataFrame([
        ("a", 5, "open"), ("a", 1, "open"), ("a", 2, "open"), ("a", 3, "shipped"), ("a", 3, "shipped"),
        ("b", 1, None), ("b", 2, None), ("b", 4, "Open"), ("b", 6, "open"),
    ], "order_id string, updated_at int, status string")
    rows = [tuple(r) for r in status_history(feed).orderBy("order_id", "period_no").collect()]
    assert rows == [
        ("a", 1, "open", 1, 3, False), ("a", 2, "shipped", 3, 5, False), ("a", 3, "open", 5, None, True),
        ("b", 1, None, 1, 4, False), ("b", 2, "Open", 4, 6, False), ("b", 3, "open", 6, None, True),
    ]


def test_empty_feed_has_no_periods(spark):
    assert status_history(spark.createDataFrame([], "order_id string, updated_at int, status string")).isEmpty()
