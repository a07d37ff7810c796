import pytest
from pyspark.sql import functions as F

from lakemart.functions.text import strip_code_fences
from lakemart.plans import operations as ops
from lakemart.sources.tables import ALL_TABLES, Tables


def test_route_tickets_rules(spark):
    # made-up tickets for the test
    t = spark.createDataFrame([
        ("A-1", "Model PREDICTS revenue", ["DE"], "bug"),
        ("A-2", None, None, None),
        ("A-3", "deploy the pipeline", ["analyst", "x"], "task"),
    ], "key string, summary string, labels array<string>, type string")
    got = {(r.key, r.step_no): r.role for r in ops.route_tickets(t).collect()}
    assert got == {
        ("A-1", 1): "prod_support", ("A-1", 2): "data_scientist",
        ("A-1", 3): "data_engineer", ("A-1", 4): "data_analyst",
        ("A-2", 1): "prod_support",
        ("A-3", 1): "prod_support", ("A-3", 2): "data_engineer", ("A-3", 3): "data_analyst",
    }


def test_job_cost_rounding_and_nulls(spark):
    # made-up job log rows for the test
    jobs = spark.createDataFrame([
        ("j1", "u@x", "2024-01-02 00:00:00", "SELECT", "q", 2 ** 40),
        ("j2", "u@x", "2024-01-03 00:00:00", None, "q", None),
        ("j3", "v@x", "2024-01-03 00:00:00", None, "q", 5),
    ], "job_id string, user_email string, creation_time string, statement_type string, "
       "query string, total_bytes_processed bigint").withColumn(
        "creation_time", F.col("creation_time").cast("timestamp_ntz"))
    rows = ops.job_cost_report(jobs, "u@x").collect()
    assert [r.job_id for r in rows] == ["j2", "j1"]
    assert rows[0].gb_processed is None and rows[0].estimated_cost_usd is None
    assert rows[1].gb_processed == 1024.0 and rows[1].estimated_cost_usd == 5.0
    monthly = {r.user_email: r for r in ops.job_cost_by_user_month(jobs).collect()}
    assert monthly["u@x"].jobs == 2 and monthly["u@x"].total_bytes == 2 ** 40


def test_expect_nonempty_on_empty(spark):
    (r,) = ops.expect_nonempty(spark.range(0)).collect()
    assert r.ok is False and r.row_count == 0


def test_baseline_mean_skips_unparseable(spark):
    # made-up values for the test
    df = spark.createDataFrame([("1", 1), ("3", 2), ("x", 3), ("NaN", 4), (None, 5)],
                               "y string, f int")
    (r,) = ops.baseline_mean(df, "y").collect()
    assert r.mean_target == 2.0 and r.row_count == 5 and r.feature_columns == ["f"]
    with pytest.raises(ValueError):
        ops.baseline_mean(df, "missing")


def test_strip_code_fences(spark):
    # made-up generated text for the test
    df = spark.createDataFrame([("  ```sql\nSELECT 1\n```  ",), ("\t```\nSELECT 2```\n",)], "t string")
    got = [r.s for r in df.select(strip_code_fences(F.col("t")).alias("s")).collect()]
    assert got == ["SELECT 1", "SELECT 2"]


def test_schema_documents_and_prompts(spark, sf001):
    docs = ops.schema_documents(ops.column_catalog(spark, sf001))
    by = {r.table_name: r.document for r in docs.collect()}
    assert set(by) == set(ALL_TABLES)
    assert by["store_sites"] == "Table: store_sites\nColumns: store_id, store_name, city, state"
    prompts = ops.render_prompts(Tables(spark, sf001).support_tickets, docs).collect()
    ctx = "\n".join(by[k] for k in sorted(by))
    for p in prompts:
        assert p.prompt.startswith("Schema:\n" + ctx + "\nQuestion: ")
        assert p.prompt.endswith("\nSQL:")


def test_table_health(spark, sf001):
    rows = {r.table_name: (r.rows, r.ok) for r in ops.table_health_job(spark, sf001).collect()}
    assert len(rows) == 5 and all(ok for _, ok in rows.values())


def test_table_reconciles_with_itself_and_reports_changes(spark, sf001):
    from lakemart.operators.reconcile import reconcile
    orders = Tables(spark, sf001).purchase_orders.dropDuplicates(["order_id"])
    same = reconcile(spark, orders, orders, ["order_id"], ["customer_id", "status"])
    assert same.rows.count() == 0 and same.schema_diff.count() == 0
    changed = orders.withColumn("status", F.when(F.col("order_id") < "4", F.lit("x"))
                                .otherwise(F.col("status"))).drop("store_id")
    res = reconcile(spark, orders, changed, ["order_id"], ["customer_id", "status"])
    assert {r.column_name for r in res.schema_diff.collect()} == {"store_id"}
    kinds = {r.status_kind for r in res.rows.collect()}
    assert kinds <= {"mismatch"}
    assert all(r.diff_columns == ["status"] for r in res.rows.collect())


def test_command_line_lists_and_runs(spark, sf001, tmp_path, capsys):
    from lakemart.__main__ import main
    from lakemart.jobs import JOBS
    assert main(["--list"]) == 0
    assert set(capsys.readouterr().out.split()) == set(JOBS)
    assert main(["payment-mismatch", sf001, str(tmp_path / "out")]) == 0
    assert spark.read.parquet(str(tmp_path / "out")).columns == ["order_id", "goods", "paid", "diff"]


def test_operations_match_sql(spark, sf01):
    from lakemart.plans import loading, operations_sql
    from tests.oracle import assert_same, duck
    con = duck(sf01, ALL_TABLES)
    t = Tables(spark, sf01)
    assert_same(ops.job_cost_by_user_month(t.warehouse_jobs), con,
                operations_sql.JOB_COST_BY_USER_MONTH_SQL)
    assert_same(ops.route_tickets(t.support_tickets), con, operations_sql.ROUTE_TICKETS_SQL)
    assert_same(loading.drop_incomplete_lines(spark, sf01), con,
                operations_sql.DROP_INCOMPLETE_LINES_SQL)


def test_reports_match_sql(spark, sf01):
    from lakemart.plans import loading, loading_sql, operations_sql
    from tests.oracle import assert_same, duck
    con = duck(sf01, ALL_TABLES)
    for job, sql in [
        (ops.schema_documents_job, operations_sql.SCHEMA_DOCUMENTS_SQL),
        (ops.render_prompts_job, operations_sql.RENDER_PROMPTS_SQL),
        (ops.job_cost_report_job, operations_sql.JOB_COST_REPORT_SQL),
        (ops.baseline_mean_job, operations_sql.BASELINE_MEAN_SQL),
        (ops.table_health_job, operations_sql.TABLE_HEALTH_SQL),
        (loading.order_lines_validation, loading_sql.ORDER_LINES_VALIDATION_SQL),
        (loading.marketplace_silver_upsert, loading_sql.MARKETPLACE_SILVER_UPSERT_SQL),
        (loading.csv_ingest_job, loading_sql.CSV_INGEST_SQL),
    ]:
        assert_same(job(spark, sf01), con, sql)


def test_adhoc_and_publish_match_sql(spark, sf01):
    from lakemart.plans import marketplace, marketplace_sql, operations_sql
    from tests.oracle import assert_same, duck
    con = duck(sf01, ALL_TABLES)
    assert_same(ops.adhoc_sql_views_job(spark, sf01), con, operations_sql.ADHOC_SQL_VIEWS_SQL)
    assert_same(marketplace.serving_publish(spark, sf01), con, marketplace_sql.SERVING_PUBLISH_SQL)
