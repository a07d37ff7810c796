"""Loading jobs: bronze landing, silver upserts, restartable daily loads,
the order change feed, line validation and file exports.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakemart.operators.cleaning import LOAD_COLUMN, drop_incomplete
from lakemart.operators.dedupe import newest_per_key
from lakemart.operators.merge import merge_upsert
from lakemart.operators.reconcile import count_matching_rows, union_all
from lakemart.plans.layers import Lake, run_concurrently
from lakemart.session import shared_dir
from lakemart.sources.files import csv_export, csv_scan, csv_scan_strings
from lakemart.sources.tables import MARKETPLACE_TABLES, RETAIL_TABLES, Tables

DEFAULT_LOAD_DATE = "2025-01-01"
DEFAULT_NOW = "2025-01-01 00:00:00"


# -- bronze and silver ---------------------------------------------------------------
def marketplace_bronze_ingest(spark: SparkSession, source_dir: str,
                              load_date: str = DEFAULT_LOAD_DATE,
                              lake: Lake | None = None) -> DataFrame:
    """Land the eight marketplace tables in bronze, stamped with ``load_date``."""
    t = Tables(spark, source_dir)
    lake = lake or Lake.fresh(spark, "bronze_ingest")
    return lake.bronze_ingest({n: t[n] for n in MARKETPLACE_TABLES}, load_date)


def marketplace_silver_upsert(spark: SparkSession, source_dir: str,
                              load_date: str = DEFAULT_LOAD_DATE, now: str = DEFAULT_NOW,
                              lake: Lake | None = None) -> DataFrame:
    """Land the marketplace tables, then upsert each one's newest load into silver."""
    lake = lake or Lake.fresh(spark, "silver_upsert")
    marketplace_bronze_ingest(spark, source_dir, load_date, lake).collect()
    done = run_concurrently({n: (lambda n=n: lake.silver_upsert(n, now=now))
                             for n in MARKETPLACE_TABLES})
    return union_all(list(done.values())).select("table_name", "source_rows", "silver_rows")


def retail_bronze_snapshot(spark: SparkSession, source_dir: str,
                           lake: Lake | None = None) -> DataFrame:
    """Copy the six retail tables whole into bronze, replacing the last snapshot."""
    t = Tables(spark, source_dir)
    lake = lake or Lake.fresh(spark, "retail_bronze")
    def copy(name: str) -> DataFrame:
        stored = lake.replace(t[name], "bronze", name)
        return stored.groupBy().count().select(
            F.lit(name).alias("table_name"), F.col("count").alias("rows_copied"))

    lake.create_layers()
    done = run_concurrently({n: (lambda n=n: copy(n)) for n in RETAIL_TABLES})
    return union_all(list(done.values()))


# -- restartable daily loads ---------------------------------------------------------
class IncrementalLoader:
    """Daily bronze-to-silver loads that can stop anywhere and be restarted.

    Each run takes every day of the feed after the last *complete* day, lands
    those days in bronze (replacing only their partitions), upserts them into
    silver (NULL-safe on all business columns, so a repeated day never doubles
    a row), and only then records the days as complete in a load log. The newest
    day stays open, as more of its rows may arrive, and is loaded again by the next run. A run
    that stops midway leaves the log unchanged, so the next run redoes the
    same days idempotently.

    The day is a function of the business columns (the date of
    ``date_column``), so a row can only match rows of its own day: silver is
    partitioned by that day and a run rewrites just the days it loads, making
    a daily load cost one day, not the whole table.
    """

    def __init__(self, lake: Lake, table: str, date_column: str, now: str | None = None):
        self.lake = lake
        self.table = table
        self.date_column = date_column
        self.now = now
        self.log_table = f"{table}__load_log"

    def last_complete(self) -> DataFrame:
        """One row: ``last_day`` (NULL before the first complete load)."""
        if not self.lake.exists("silver", self.log_table):
            return self.lake.spark.range(1).select(F.lit(None).cast("date").alias("last_day"))
        return self.lake.read("silver", self.log_table).agg(F.max("load_date").alias("last_day"))

    def run(self, feed: DataFrame, on_step: Callable[[str], None] | None = None) -> DataFrame:
        step = on_step or (lambda name: None)
        lake = self.lake
        lake.create_layers()
        shared_dir(lake.spark)
        last = self.last_complete().first()["last_day"]
        pending = feed.withColumn(LOAD_COLUMN, F.to_date(F.col(self.date_column)))
        if last is not None:
            pending = pending.where(F.col(LOAD_COLUMN) > F.lit(last))
        lake.write_partition(pending, "bronze", self.table)
        step("bronze")
        bronze = lake.read("bronze", self.table)
        new_rows = bronze if last is None else bronze.where(F.col(LOAD_COLUMN) > F.lit(last))
        days = new_rows.select(LOAD_COLUMN).distinct()
        target = None
        if lake.exists("silver", self.table):
            target = lake.read("silver", self.table).join(days, LOAD_COLUMN, "left_semi")
        merged = merge_upsert(target, new_rows.drop(LOAD_COLUMN), now=self.now) \
            .withColumn(LOAD_COLUMN, F.to_date(F.col(self.date_column)))
        # materialised first: the partitions being replaced are also being read
        lake.write_partition(merged.checkpoint(), "silver", self.table)
        step("silver")
        newest = days.agg(F.max(LOAD_COLUMN).alias("newest"))
        complete = days.join(F.broadcast(newest), F.col(LOAD_COLUMN) < F.col("newest")).drop("newest")
        (complete.write.mode("append").format(lake.fmt)
         .saveAsTable(lake.name("silver", self.log_table)))
        step("log")
        return lake.read("silver", self.table).drop(LOAD_COLUMN)


# -- order change feed -----------------------------------------------------------------
ORDER_COLUMNS = ["order_id", "customer_id", "store_id", "order_date", "status", "updated_at"]


def apply_order_feed(state: DataFrame | None, feed: DataFrame) -> DataFrame:
    """Merge a batch of the order feed into the current-state table.

    Newest ``updated_at`` wins per ``order_id``; ties go to the greater status
    (NULL lowest). The merge is a max over versions, hence idempotent and
    independent of batch order and size.
    """
    rows = feed.select(*ORDER_COLUMNS)
    if state is not None:
        rows = state.select(*ORDER_COLUMNS).unionByName(rows)
    return newest_per_key(rows, ["order_id"], ["updated_at", "status"])


def changed_orders(lake: Lake, table: str, feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The new versions that ``feed`` brings to a silver table of current orders, and the table's present rows.

    The table may not exist yet. Rows of the feed that were merged before bring nothing.
    """
    shared_dir(lake.spark)
    state = lake.read("silver", table).select(*ORDER_COLUMNS) if lake.exists("silver", table) else feed.select(*ORDER_COLUMNS).limit(0)
    known = state.join(feed.select("order_id").distinct(), "order_id", "left_semi").select(*ORDER_COLUMNS)
    return apply_order_feed(known, feed).subtract(known).checkpoint(), state


def order_feed_upsert(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Apply the whole order feed to a current-state orders table in silver."""
    lake = lake or Lake.fresh(spark, "order_feed")
    state = lake.read("silver", "orders_current") if lake.exists("silver", "orders_current") else None
    merged = apply_order_feed(state, Tables(spark, source_dir).purchase_orders)
    return lake.replace(merged, "silver", "orders_current")


# -- validation ---------------------------------------------------------------------------
LINE_COLUMNS = ["order_id", "order_item_id", "product_id", "seller_id", "quantity",
                "unit_price", "total_price", "freight_value", "shipping_limit_date"]


def validate_lines(lines: DataFrame, orders: DataFrame, products: DataFrame,
                   copies_per_task: int = 100_000) -> DataFrame:
    """Every raw line with ``reason`` (NULL when good), first failing check wins:
    duplicate, unknown_order, unknown_product, bad_quantity, missing_price.

    Verbatim copies are counted with one aggregation (combined map-side, no
    window over a copy group); the first copy is checked and the others are
    duplicates. A copy group is re-expanded in slices of at most
    ``copies_per_task`` rows spread over tasks, so a line repeated a third of
    the table is neither materialised in one array nor written by one task.
    """
    copies = lines.groupBy(*LINE_COLUMNS).agg(F.count(F.lit(1)).alias("__n"))
    known_orders = orders.select("order_id").distinct().withColumn("__ko", F.lit(True))
    known_products = products.select("product_id").distinct().withColumn("__kp", F.lit(True))
    checked = (copies.join(known_orders, "order_id", "left")
               .join(known_products, "product_id", "left"))
    first_reason = (F.when(F.col("__ko").isNull(), "unknown_order")
                    .when(F.col("__kp").isNull(), "unknown_product")
                    .when(F.col("quantity") <= 0, "bad_quantity")
                    .when(F.col("total_price").isNull(), "missing_price"))
    c = F.lit(copies_per_task)
    slices = F.sequence(F.lit(0), ((F.col("__n") - 1) / c).cast("long"))
    sliced = checked.select(*LINE_COLUMNS, "__n", first_reason.alias("__first"),
                            F.explode(slices).alias("__slice"))
    sliced = sliced.repartition("__slice", *LINE_COLUMNS[:2])
    lo = F.col("__slice") * c + 1
    hi = F.least(F.col("__n"), (F.col("__slice") + 1) * c)
    exploded = sliced.select(*LINE_COLUMNS, "__first",
                             F.explode(F.sequence(lo, hi)).alias("__copy"))
    reason = F.when(F.col("__copy") > 1, "duplicate").otherwise(F.col("__first"))
    return exploded.select(*LINE_COLUMNS, reason.alias("reason"))


def order_lines_validation(spark: SparkSession, source_dir: str,
                           lake: Lake | None = None) -> DataFrame:
    """Validate raw lines; good ones go to silver, bad ones to a quarantine table."""
    t = Tables(spark, source_dir)
    lake = lake or Lake.fresh(spark, "line_validation")
    checked = validate_lines(t.order_lines, t.purchase_orders, t.catalog_products)
    stored = lake.replace(checked, "bronze", "order_lines_checked")
    good = lake.replace(stored.where(F.col("reason").isNull()).drop("reason"),
                        "silver", "order_lines")
    bad = lake.replace(stored.where(F.col("reason").isNotNull()), "silver",
                       "order_lines_quarantine")
    return good.withColumn("reason", F.lit(None).cast("string")).unionByName(bad)


def drop_incomplete_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines without any NULL, or NaN in a floating column; repeats kept."""
    return drop_incomplete(Tables(spark, source_dir).order_lines)


# -- CSV files and the serving warehouse ----------------------------------------------------
def csv_roundtrip_report(spark: SparkSession, frames: dict[str, DataFrame], folder: str,
                         lake: Lake | None = None) -> DataFrame:
    """Write each frame as headered CSV, land it in bronze with inferred types, count rows equal to the source."""
    lake = lake or Lake.fresh(spark, "csv_landing")
    reports = []
    for name, df in frames.items():
        path = f"{folder}/{name}"
        csv_export(df, path)
        landed = lake.replace(csv_scan(spark, path), "bronze", name)
        m = count_matching_rows(landed.select(*[F.col(f.name).cast(f.dataType) for f in df.schema.fields]), df)
        reports.append(m.select(F.lit(name).alias("table_name"),
                                F.col("rows_left").alias("rows_read"), "rows_equal"))
    return union_all(reports)


def ingest_text_csv(lake: Lake, path: str, schema: StructType, table: str) -> DataFrame:
    """Read headered CSV as text, convert it to ``schema`` and set aside rows with unreadable values.

    An unreadable value becomes NULL and its column is named in ``bad_columns``. Rows without
    such columns go to the bronze table, the others with their original text to
    ``<table>_quarantine``. Returns all rows, converted.
    """
    text = csv_scan_strings(lake.spark, path)
    typed = [F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields]
    bad = F.array_compact(F.array(*[F.when(F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull(), f.name)
                                    for f in schema.fields]))
    text = text.select(*schema.names, bad.alias("bad_columns"))
    good = lake.replace(text.where("size(bad_columns) = 0").select(*typed), "bronze", table)
    others = lake.replace(text.where("size(bad_columns) > 0"), "bronze", f"{table}_quarantine")
    return (good.withColumn("bad_columns", F.array().cast("array<string>"))
            .unionByName(others.select(*typed, "bad_columns")))


def csv_sample_export(spark: SparkSession, df: DataFrame, folder: str, n: int = 10) -> DataFrame:
    """Write an ``n``-row sample of ``df`` as one headered CSV file; return it read back."""
    csv_export(df, folder, limit=n, single_file=True)
    return csv_scan(spark, folder, schema=df.schema)


def result_csv_export(spark: SparkSession, df: DataFrame, folder: str) -> DataFrame:
    """Write a result as headered CSV files; return the files read back with its schema."""
    csv_export(df, folder)
    return csv_scan(spark, folder, schema=df.schema)


# -- jobs over files and the serving warehouse ----------------------------------------------
def csv_ingest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export store sites and reviews as CSV, ingest them back, count exact matches."""
    from lakemart.session import run_dir
    t = Tables(spark, source_dir)
    return csv_roundtrip_report(spark, {"store_sites": t.store_sites,
                                        "order_reviews": t.order_reviews},
                                run_dir(spark, "csv_ingest"))


def csv_sample_export_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """A ten-row CSV sample of the reviews, read back from the written file."""
    from lakemart.session import run_dir
    return csv_sample_export(spark, Tables(spark, source_dir).order_reviews,
                             run_dir(spark, "csv_sample"))


def result_csv_export_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily store sales exported as CSV files and read back."""
    from lakemart.plans import retail
    from lakemart.session import run_dir
    daily = retail.daily_store_sales(retail.sold_lines(Tables(spark, source_dir)))
    return result_csv_export(spark, daily, run_dir(spark, "result_csv"))


def warehouse_roundtrip_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish customer features to the serving warehouse and read them back."""
    from lakemart.plans import retail
    from lakemart.sources.warehouse import ServingWarehouse
    feats = retail.customer_features_job(spark, source_dir)
    return ServingWarehouse(spark).publish(feats, "customer_features", mode="overwrite")
