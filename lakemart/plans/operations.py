"""Operations: warehouse job costs, ticket routing, checks, schema documents, prompts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions.text import strip_code_fences
from lakemart.operators.reconcile import union_all
from lakemart.operators.scalars import with_scalars
from lakemart.plans.layers import Lake, run_concurrently
from lakemart.sources.tables import ALL_TABLES, Tables, read_table

USD_PER_TIB = 5.0


# -- warehouse job costs ------------------------------------------------------------------
def _cost(bytes_col):
    return bytes_col / F.pow(F.lit(2.0), 40) * F.lit(USD_PER_TIB)


def job_cost_report(jobs: DataFrame, user_email: str, job_id: str | None = None,
                    k: int = 100, usd_per_tib: float = USD_PER_TIB) -> DataFrame:
    """A user's jobs (optionally one job), newest ``k`` first, with GB and cost.

    ``gb_processed = bytes / 2^30``; ``estimated_cost_usd`` is bytes / 2^40 times
    the price, rounded half up to cents; both NULL when bytes are NULL. A job
    logged twice appears twice.
    """
    sel = jobs.where(F.col("user_email") == F.lit(user_email))
    if job_id is not None:
        sel = sel.where(F.col("job_id") == F.lit(job_id))
    b = F.col("total_bytes_processed")
    out = sel.select(
        "job_id", "user_email", "creation_time", "statement_type", "query",
        "total_bytes_processed",
        (b / F.pow(F.lit(2.0), 30)).alias("gb_processed"),
        F.round(b / F.pow(F.lit(2.0), 40) * F.lit(usd_per_tib), 2).alias("estimated_cost_usd"))
    return out.orderBy(F.desc("creation_time"), F.asc("job_id")).limit(k)


def busiest_user(jobs: DataFrame) -> str | None:
    """The user with the most logged jobs (ties: smallest e-mail) -- a scalar lookup."""
    top = (jobs.groupBy("user_email").count()
           .orderBy(F.desc("count"), F.asc("user_email")).limit(1).first())
    return None if top is None else top["user_email"]


def job_cost_by_user_month(jobs: DataFrame, usd_per_tib: float = USD_PER_TIB) -> DataFrame:
    """Per user and month: distinct jobs, scanned bytes and estimated cost (unrounded)."""
    one = jobs.dropDuplicates(["job_id"])
    return (one.groupBy("user_email",
                        F.trunc(F.to_date("creation_time"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("jobs"),
                 F.coalesce(F.sum("total_bytes_processed"), F.lit(0)).cast("bigint")
                 .alias("total_bytes"))
            .withColumn("estimated_cost_usd",
                        F.col("total_bytes") / F.pow(F.lit(2.0), 40) * F.lit(usd_per_tib)))


# -- support tickets ----------------------------------------------------------------------
# Routing rules in order: role, words matched as substrings of the summary,
# labels matched as whole values (all lower case).
ROUTING_RULES = (
    ("data_scientist", ("model", "predict"), ("ds",)),
    ("data_engineer", ("pipeline", "deploy", "engineer"), ("de",)),
    ("data_analyst", ("revenue", "orders"), ("analyst",)),
)
ALWAYS_ROLE = "prod_support"


def route_tickets(tickets: DataFrame, rules=ROUTING_RULES, always: str = ALWAYS_ROLE) -> DataFrame:
    """One row per ticket and role: ``key, step_no, role``; case never matters."""
    summary = F.lower(F.coalesce(F.col("summary"), F.lit("")))
    labels = F.transform(F.coalesce(F.col("labels"), F.array().cast("array<string>")),
                         lambda x: F.lower(x))
    roles = [F.lit(always)]
    for role, words, labs in rules:
        cond = F.lit(False)
        for w in words:
            cond = cond | summary.contains(w)
        for lab in labs:
            cond = cond | F.array_contains(labels, lab)
        roles.append(F.when(cond, F.lit(role)))
    planned = tickets.select("key", F.array_compact(F.array(*roles)).alias("roles"))
    return planned.select("key", F.posexplode("roles").alias("pos", "role")) \
        .select("key", (F.col("pos") + 1).cast("int").alias("step_no"), "role")


# -- checks --------------------------------------------------------------------------------
def expect_nonempty(df: DataFrame) -> DataFrame:
    """One row: ``ok`` (any rows) and ``row_count``."""
    return df.agg(F.count(F.lit(1)).alias("row_count")) \
        .select((F.col("row_count") > 0).alias("ok"), "row_count")


def table_health(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: ``table_name, rows, ok`` (rows > 0)."""
    return union_all([df.agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(n).alias("table_name"), "rows", (F.col("rows") > 0).alias("ok"))
                      for n, df in tables.items()])


def baseline_mean(df: DataFrame, target: str) -> DataFrame:
    """Mean-predictor baseline: ``target, mean_target, row_count, feature_columns``.

    Target values are read as numbers; unparseable, NaN and NULL ones are
    skipped. A missing target column raises.
    """
    if target not in df.columns:
        raise ValueError(f"target column {target!r} not in {df.columns}")
    v = F.col(target).cast("string").try_cast("double")
    usable = F.when(~F.isnan(v), v)
    features = [c for c in df.columns if c != target]
    return df.agg(F.avg(usable).alias("mean_target"), F.count(F.lit(1)).alias("row_count")) \
        .select(F.lit(target).alias("target"), "mean_target", "row_count",
                F.array(*[F.lit(c) for c in features]).cast("array<string>").alias("feature_columns"))


def record_metrics(lake: Lake, run: str, metrics: DataFrame, table: str = "run_metrics") -> None:
    """Append a run's metrics (one or more rows) to a metrics table in gold."""
    lake.create_layers()
    row = metrics.select(F.lit(run).alias("run"), F.current_timestamp().alias("recorded_at"),
                         F.to_json(F.struct(*metrics.columns)).alias("metrics"))
    row.write.mode("append").format(lake.fmt).saveAsTable(lake.name("gold", table))


# -- schema documents and prompts ---------------------------------------------------------
def column_catalog(spark: SparkSession, source_dir: str,
                   tables: Sequence[str] = ALL_TABLES) -> DataFrame:
    """``table_name, position, column_name`` from the stored schemas (metadata only)."""
    rows = [(t, i, f.name) for t in tables
            for i, f in enumerate(read_table(spark, source_dir, t).schema.fields)]
    return spark.createDataFrame(rows, "table_name string, position int, column_name string")


def schema_documents(catalog: DataFrame) -> DataFrame:
    """One text per table: ``Table: <name>`` newline ``Columns: <c1, c2, ...>``."""
    cols = F.transform(F.array_sort(F.collect_list(F.struct("position", "column_name"))),
                       lambda x: x["column_name"])
    return catalog.groupBy("table_name").agg(
        F.concat(F.lit("Table: "), F.col("table_name"), F.lit("\nColumns: "),
                 F.array_join(cols, ", ")).alias("document"))


def render_prompts(tickets: DataFrame, documents: DataFrame) -> DataFrame:
    """Per ticket with a summary: the schema context and its question in one prompt."""
    ctx = documents.agg(F.array_join(
        F.transform(F.array_sort(F.collect_list(F.struct("table_name", "document"))),
                    lambda x: x["document"]), "\n").alias("context"))
    asked = tickets.where(F.col("summary").isNotNull()).select("key", "summary")
    return with_scalars(asked, ctx).select(
        "key", F.concat(F.lit("Schema:\n"), F.col("context"), F.lit("\nQuestion: "),
                        F.col("summary"), F.lit("\nSQL:")).alias("prompt"))


# -- jobs ----------------------------------------------------------------------------------
def job_cost_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cost report for the user who logged the most jobs."""
    jobs = Tables(spark, source_dir).warehouse_jobs
    return job_cost_report(jobs, busiest_user(jobs) or "")


def job_cost_by_user_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return job_cost_by_user_month(Tables(spark, source_dir).warehouse_jobs)


def route_tickets_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return route_tickets(Tables(spark, source_dir).support_tickets)


def schema_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return schema_documents(column_catalog(spark, source_dir))


def render_prompts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    docs = schema_documents(column_catalog(spark, source_dir))
    return render_prompts(Tables(spark, source_dir).support_tickets, docs)


def sql_over_views(spark: SparkSession, sql: str, views: Mapping[str, DataFrame]) -> DataFrame:
    """Register each frame as a temporary view and run ``sql`` over them (lazily)."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def _gold_views(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    from lakemart.plans import marketplace, retail
    t = Tables(spark, source_dir)
    lines = retail.store_sold_lines(t, Lake.fresh(spark, "gold_views"))
    return {
        "daily_store_sales": retail.daily_store_sales(lines),
        "top_products_by_revenue": retail.top_products_by_revenue(t.order_lines, t.catalog_products),
        "inventory_health": retail.inventory_health(
            retail.silver_inventory(t.store_inventory, t.store_sites, t.catalog_products)),
        "customer_features": retail.customer_features(lines),
        "marketplace_order_details": marketplace.order_details(t),
    }


def table_health_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the gold outputs into one lake and check each is non-empty."""
    lake = Lake.fresh(spark, "table_health")
    stored = run_concurrently({n: (lambda n=n, df=df: lake.replace(df, "gold", n))
                               for n, df in _gold_views(spark, source_dir).items()})
    return table_health(stored)


# A sample analyst question: revenue, order count and stock alerts per store.
SAMPLE_ANALYST_SQL = """
SELECT s.store_id, s.store_name, s.revenue, s.total_orders,
       coalesce(i.low_or_out, 0) AS products_low_or_out
FROM (SELECT store_id, any_value(store_name) AS store_name, sum(revenue) AS revenue,
             sum(total_orders) AS total_orders
      FROM daily_store_sales GROUP BY store_id) s
LEFT JOIN (SELECT store_id, count(*) AS low_or_out FROM inventory_health
           WHERE stock_status <> 'In Stock' GROUP BY store_id) i
  ON s.store_id = i.store_id
"""


def adhoc_sql_views_job(spark: SparkSession, source_dir: str, sql: str = SAMPLE_ANALYST_SQL) -> DataFrame:
    """Register the retail gold marts as views and run an analyst's SQL over them."""
    views = {k: v for k, v in _gold_views(spark, source_dir).items()
             if k != "marketplace_order_details"}
    return sql_over_views(spark, sql, views)


def baseline_mean_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean baseline for a customer's order count, recorded with the run."""
    from lakemart.plans import retail
    feats = retail.customer_features_job(spark, source_dir)
    df = feats.select(F.col("total_orders").alias("y"), "avg_order_value", "lifetime_value")
    lake = Lake.fresh(spark, "baseline_mean")
    result = lake.replace(baseline_mean(df, "y"), "gold", "baseline_mean")
    record_metrics(lake, "baseline_mean", result.select("mean_target", "row_count"))
    return result
