"""Physical-plan checks: the shapes that keep the jobs scalable."""

import pytest

from lakemart.plans import insights, marketplace, models, retail, retrieval
from lakemart.sources.tables import Tables


def plan_of(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def t(spark, sf001):
    return Tables(spark, sf001)


def test_marts_stay_on_the_jvm(t):
    lines = retail.sold_lines(t)
    for df in (retail.daily_store_sales(lines), retail.customer_features(lines),
               marketplace.order_details(t)):
        plan = plan_of(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scans_are_pruned_and_filtered(t):
    plan = plan_of(retail.daily_store_sales(retail.sold_lines(t)))
    # the customer table is read for its key only
    assert "ReadSchema: struct<customer_id:string>" in plan
    assert "PushedFilters: [IsNotNull(order_id)]" in plan


def test_per_seller_top_k_is_limited_before_the_shuffle(t):
    plan = plan_of(marketplace.top_seller_products(marketplace.order_details(t)))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_global_top_k_is_take_ordered(t):
    fact = marketplace.order_details(t)
    assert "TakeOrderedAndProject" in plan_of(marketplace.seller_revenue(fact))


def test_bm25_limits_per_query_before_the_shuffle(spark, t):
    docs = retrieval.review_documents(t.order_reviews)
    plan = plan_of(retrieval.bm25_top_k(docs, retrieval.query_table(spark)))
    assert "WindowGroupLimit" in plan


def test_lines_are_shuffled_once_on_order_id(t):
    plan = plan_of(retail.daily_store_sales(retail.sold_lines(t)))
    line_exchanges = [ln for ln in plan.split("\n")
                      if "Exchange hashpartitioning(order_id" in ln]
    assert len(line_exchanges) <= 2  # the lines and the orders, each once


def test_mismatch_report_has_no_python(t):
    plan = plan_of(insights.order_payment_mismatch(t.purchase_orders, t.order_lines,
                                                   t.order_payments))
    assert "Python" not in plan


def test_latest_partition_prunes_at_scan(spark, t):
    from lakemart.operators.dedupe import latest_partition
    from lakemart.plans.layers import Lake
    lake = Lake.fresh(spark, "t_prune")
    lake.bronze_ingest({"store_sites": t.store_sites}, "2025-01-01").collect()
    lake.bronze_ingest({"store_sites": t.store_sites}, "2025-01-02").collect()
    df = latest_partition(lake.read("bronze", "store_sites"))
    plan = plan_of(df)
    assert "PartitionFilters: [isnotnull(load_date" in plan and "Subquery" in plan
    assert {r.load_date.isoformat() for r in df.collect()} == {"2025-01-02"}


def test_tier_training_joins_no_customers(spark):
    rows = [(f"c{i}" if i else None, float(i * 40), i % 7, i % 3, float(i), i % 90, None if i % 5 == 0 else float(i)) for i in range(60)]
    feats = spark.createDataFrame(rows, "customer_id string, lifetime_value double, total_orders long, unique_stores_visited long, "
                                        "avg_order_value double, days_since_last_order int, median_order_value double")
    scored = models.tier_classifier(feats, layers=(4,), max_iter=5).predictions
    assert {(r.customer_id, r.actual_tier) for r in scored.collect()} == {
        (r.customer_id, r.value_tier) for r in models.with_value_tier(feats).collect() if r.customer_id}
    plan = plan_of(scored)
    assert "HashJoin" not in plan and "SortMergeJoin" not in plan
