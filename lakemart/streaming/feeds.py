"""Structured Streaming versions of the incremental jobs.

All three read folders of Parquet files as streams and keep exactly-once
results across restarts through their checkpoint folders:

* :func:`dedupe_lines` -- streaming ``dropDuplicates`` (state store keyed by the
  whole row, no watermark because no row may be dropped for lateness) into an
  append-only Parquet sink.
* :class:`OrderStateStream` -- each micro-batch is merged into a silver table of
  current orders, which holds the batch result after every batch.
* :class:`DailyRevenueStream` -- orders and lines as one stream; each micro-batch
  moves the figures of the days and stores that its orders count for.

The tables are rewritten in the buckets that a batch has rows for. Applying a batch
twice changes nothing, so a batch that stopped midway is simply run again.
"""

from __future__ import annotations

from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakemart.functions.money import as_money
from lakemart.operators.reconcile import union_all
from lakemart.plans import retail
from lakemart.plans.layers import Lake
from lakemart.plans.loading import ORDER_COLUMNS, changed_orders
from lakemart.session import shared_dir
from lakemart.sources.tables import Tables


def read_stream(spark: SparkSession, folder: str, schema, files_per_batch: int = 1) -> DataFrame:
    """A folder of Parquet files as a stream, ``files_per_batch`` files per micro-batch."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


# -- verbatim-duplicate removal ----------------------------------------------------------
def dedupe_lines(stream: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Pass each distinct row on once (NULLs equal) to an append-only Parquet sink."""
    return (stream.dropDuplicates().writeStream.format("parquet").outputMode("append")
            .option("path", sink).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


# -- current state of orders --------------------------------------------------------------
class OrderStateStream:
    """The newest version of each order, kept in the silver table ``orders_current`` of a lake."""

    TABLE = "orders_current"

    def __init__(self, lake: Lake, checkpoint: str):
        lake.create_layers()
        self.lake, self.checkpoint = lake, checkpoint

    def start(self, stream: DataFrame) -> StreamingQuery:
        def merge(batch: DataFrame, batch_id: int) -> None:
            changed, _ = changed_orders(self.lake, self.TABLE, batch)
            self.lake.upsert(changed, "silver", self.TABLE, keys=["order_id"])

        return (stream.writeStream.foreachBatch(merge).option("checkpointLocation", self.checkpoint)
                .trigger(availableNow=True).start())

    def current(self) -> DataFrame:
        """The current-state table; it exists from the first batch on."""
        return self.lake.read("silver", self.TABLE).select(*ORDER_COLUMNS)


# -- daily completed revenue per store --------------------------------------------------------
VERSION = ["updated_at", "status", "customer_id", "store_id", "order_date"]   # newest first by these
FIGURES = ["total_orders", "value", "priced"]


class DailyRevenueStream:
    """Daily completed revenue per store, kept current from streamed orders and lines.

    A streaming aggregation keeps each order's newest version and its distinct lines. When a micro-batch
    touches an order, what it counts for now is computed by the rules of the batch mart, and what it counted
    for before is taken back. The differences are added to the touched rows of the gold table
    ``daily_revenue``; each row knows the last batch that moved it, so a batch that runs again is not
    counted twice. One lake serves one checkpoint folder. Sums are decimals, so taking back is exact.

    Work per batch follows the batch; state is one row per order, as no event may be dropped for lateness.
    ``tables`` gives the customers, stores and products known at the time of a batch.
    """

    TABLE, COUNTED = "daily_revenue", "orders_counted"
    CELL = ["order_date", "store_id"]

    def __init__(self, lake: Lake, checkpoint: str, tables: Tables):
        lake.create_layers()
        self.lake, self.checkpoint, self.tables = lake, checkpoint, tables

    def events(self, orders: DataFrame, lines: DataFrame) -> DataFrame:
        """Both streams as one: per touched order its newest version and all distinct lines."""
        line = F.struct(*[c for c in lines.columns if c != "order_id"])
        version = F.struct(*VERSION)
        both = (orders.select("order_id", version.alias("version"))
                .unionByName(lines.select("order_id", line.alias("line")), allowMissingColumns=True))
        return both.groupBy("order_id").agg(F.max("version").alias("version"), F.collect_set("line").alias("lines"))

    def counted(self, batch: DataFrame) -> DataFrame:
        """What each order of a batch counts for: its day, store and figures, or NULLs if for nothing."""
        known = {n: self.tables[n] for n in ("customer_accounts", "store_sites", "catalog_products")}
        sold = retail.sold_lines(SimpleNamespace(
            purchase_orders=batch.where("version is not null").select("order_id", "version.*"),
            order_lines=batch.select("order_id", F.inline("lines")), **known))
        per_order = (sold.where(F.col("status") == retail.COMPLETED)
                     .groupBy("order_id", F.to_date("order_date").alias("order_date"), "store_id", "store_name")
                     .agg(F.sum(as_money("total_price")).alias("value"), F.count("total_price").alias("priced")))
        return batch.select("order_id").join(per_order, "order_id", "left")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Move the figures of the days and stores that the orders of a batch count for."""
        now = self.counted(batch).checkpoint()
        parts = [now.select(*self.CELL, "store_name", F.lit(1).alias("total_orders"), F.coalesce("value", F.lit(0)).alias("value"), "priced")]
        if self.lake.exists("silver", self.COUNTED):
            before = self.lake.read("silver", self.COUNTED).join(now.select("order_id"), "order_id", "left_semi")
            parts.append(before.select(*self.CELL, "store_name", F.lit(-1).alias("total_orders"), (-F.coalesce("value", F.lit(0))).alias("value"),
                                       (-F.col("priced")).alias("priced")))
        moved = (union_all(parts).where("order_date is not null").groupBy(*self.CELL, "store_name")
                 .agg(*[F.sum(c).alias(c) for c in FIGURES]).withColumn("batch", F.lit(batch_id)))
        if self.lake.exists("gold", self.TABLE):
            held = self.lake.read("gold", self.TABLE).select(*self.CELL, *[F.col(c).alias(f"held_{c}") for c in [*FIGURES, "batch"]])
            moved = (moved.join(held, self.CELL, "left").where(f"held_batch is null or held_batch < {batch_id}")
                     .select(*self.CELL, "store_name", *[(F.col(c) + F.coalesce(f"held_{c}", F.lit(0))).alias(c) for c in FIGURES], "batch"))
        self.lake.upsert(moved.withColumn("value", F.col("value").cast("decimal(38,6)")).checkpoint(), "gold", self.TABLE, keys=self.CELL)
        self.lake.upsert(now, "silver", self.COUNTED, keys=["order_id"])

    def start(self, orders: DataFrame, lines: DataFrame) -> StreamingQuery:
        shared_dir(self.lake.spark)
        return (self.events(orders, lines).writeStream.outputMode("update").foreachBatch(self.apply)
                .option("checkpointLocation", self.checkpoint).trigger(availableNow=True).start())

    def result(self) -> DataFrame:
        """The table's days and stores with sales; it exists from the first batch on."""
        return (self.lake.read("gold", self.TABLE).where("total_orders > 0")
                .select(*self.CELL, "store_name", "total_orders",
                        F.when(F.col("priced") > 0, F.col("value").cast("double")).alias("revenue")))
