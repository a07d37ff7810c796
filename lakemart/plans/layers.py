"""The bronze / silver / gold layers as catalog databases.

A :class:`Lake` names three databases (optionally prefixed, so several lakes can
share one session) whose files live under one root folder on shared storage.
It provides the loaders of the layered design:

* bronze -- raw rows stamped with ``load_date``, partitioned by it; loading a
  day again replaces only that day (dynamic partition overwrite);
* silver -- one row per distinct business row, upserted from the newest bronze
  load, with ``insert_dt`` / ``update_dt`` stamps; tables are cut into buckets by a
  hash of the match key, and an upsert rewrites the buckets that it has rows for;
* gold   -- query results replaced in full, with additive schema evolution.

Plain Parquet tables cannot be overwritten while being read, so replacements
are written to a staging table first and swapped in by rename.
"""

from __future__ import annotations

import datetime as dt
import math
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.operators.cleaning import AUDIT_COLUMNS, KEY_BUCKET, LOAD_COLUMN, stamp_load_date, strip_audit
from lakemart.operators.dedupe import latest_partition
from lakemart.operators.merge import business_columns, merge_upsert
from lakemart.session import run_dir, shared_dir

LAYERS = ("bronze", "silver", "gold")
ROWS_PER_BUCKET = 1_000_000


def run_concurrently(tasks: Mapping[str, Callable[[], DataFrame]],
                     max_workers: int = 4) -> dict[str, DataFrame]:
    """Run independent table jobs from several driver threads.

    Each task submits its own Spark jobs; running small per-table jobs side by
    side keeps the cluster busy instead of waiting on each in turn.
    """
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


class Lake:
    """Three layer databases under ``root``, named ``prefix + layer``."""

    def __init__(self, spark: SparkSession, root: str | None = None, prefix: str = "",
                 layers: Sequence[str] = LAYERS, fmt: str = "parquet"):
        self.spark = spark
        self.root = (root or f"{shared_dir(spark)}/lakemart/lake").rstrip("/")
        self.prefix = prefix
        self.layers = tuple(layers)
        self.fmt = fmt

    @classmethod
    def fresh(cls, spark: SparkSession, label: str, **kw) -> "Lake":
        """A new, empty lake for one run: its own folder and database names."""
        tag = uuid.uuid4().hex[:10]
        lake = cls(spark, root=run_dir(spark, label), prefix=f"lm_{tag}_", **kw)
        lake.create_layers()
        return lake

    # -- naming ------------------------------------------------------------
    def db(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def name(self, layer: str, table: str) -> str:
        return f"`{self.db(layer)}`.`{table}`"

    def _settle(self, layer: str, table: str) -> None:
        """Finish or undo a replacement that stopped midway: a table set aside comes back if no new one took its place."""
        aside = f"{table}__before"
        if self.spark.catalog.tableExists(f"{self.db(layer)}.{aside}"):
            if self.spark.catalog.tableExists(f"{self.db(layer)}.{table}"):
                self._find_partitions(layer, table)
                self.spark.sql(f"DROP TABLE {self.name(layer, aside)}")
            else:
                self.spark.sql(f"ALTER TABLE {self.name(layer, aside)} RENAME TO {self.name(layer, table)}")
                self._find_partitions(layer, table)

    def _find_partitions(self, layer: str, table: str) -> None:
        """After a table was renamed, let the catalog know where its partitions lie now."""
        if any(c.isPartition for c in self.spark.catalog.listColumns(f"{self.db(layer)}.{table}")):
            self.spark.sql(f"MSCK REPAIR TABLE {self.name(layer, table)} SYNC PARTITIONS")

    def exists(self, layer: str, table: str) -> bool:
        self._settle(layer, table)
        return self.spark.catalog.tableExists(f"{self.db(layer)}.{table}")

    def read(self, layer: str, table: str) -> DataFrame:
        return self.spark.table(self.name(layer, table))

    def create_layers(self) -> DataFrame:
        """Create the layer databases if absent; returns one row per layer."""
        for layer in self.layers:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.db(layer)}` "
                           f"LOCATION '{self.root}/{self.db(layer)}.db'")
        rows = [(layer, self.db(layer), f"{self.root}/{self.db(layer)}.db") for layer in self.layers]
        return self.spark.createDataFrame(rows, "layer string, database string, location string")

    # -- writers -------------------------------------------------------------
    def replace(self, df: DataFrame, layer: str, table: str, partition_col: str | None = None) -> DataFrame:
        """Replace a table with ``df`` (which may read the table itself), partitioned by ``partition_col`` if given.

        The old table is set aside until the new one is in place, so a stop at any point loses nothing.
        """
        full = self.name(layer, table)
        if partition_col and not self.exists(layer, table):
            self._create(df, full, partition_col)
            return self.spark.table(full)
        staging = self.name(layer, f"{table}__staging")
        self.spark.sql(f"DROP TABLE IF EXISTS {staging}")
        self._create(df, staging, partition_col)
        if self.exists(layer, table):
            self.spark.sql(f"ALTER TABLE {full} RENAME TO {self.name(layer, f'{table}__before')}")
            # before another table takes the old name, or dropping this one would drop the other's partitions
            self._find_partitions(layer, f"{table}__before")
        self.spark.sql(f"ALTER TABLE {staging} RENAME TO {full}")
        self._settle(layer, table)
        return self.spark.table(full)

    def write_gold(self, df: DataFrame, table: str, layer: str = "gold") -> DataFrame:
        """Replace a gold table's rows, evolving its schema additively.

        New columns are appended; stored columns missing from ``df`` stay as
        NULL, so readers of the old schema keep working.
        """
        if self.exists(layer, table):
            old = self.read(layer, table)
            df = old.limit(0).unionByName(df, allowMissingColumns=True)
        return self.replace(df, layer, table)

    def _create(self, df: DataFrame, full: str, partition_col: str | None) -> None:
        writer = df.write.mode("overwrite").format(self.fmt)
        if partition_col:
            # one shuffle by partition value: few files per partition, and adaptive
            # execution splits a partition value that holds too many rows
            writer = (df.hint("rebalance", partition_col).write.mode("overwrite").format(self.fmt)
                      .partitionBy(partition_col).option("partitionOverwriteMode", "dynamic"))
        writer.saveAsTable(full)

    def write_partition(self, df: DataFrame, layer: str, table: str, partition_col: str = LOAD_COLUMN) -> None:
        """Write ``df`` into a table partitioned by ``partition_col``.

        Only the partitions present in ``df`` are replaced, so rerunning a day replaces that day and
        keeps the others. The table itself carries that mode, so the session's setting doesn't matter.
        """
        full = self.name(layer, table)
        if self.exists(layer, table):
            columns = self.read(layer, table).columns
            df.select(*columns).hint("rebalance", partition_col).write.insertInto(full, overwrite=True)
        else:
            self._create(df, full, partition_col)

    def write_day(self, df: DataFrame, layer: str, table: str, day: str, keep_history: bool = True) -> None:
        """Replace one ``load_date`` of a table with ``df``, also where ``df`` has no rows.

        All rows go to one partition, so they are written where they are read, without a shuffle.
        """
        if not keep_history or not self.exists(layer, table):
            (stamp_load_date(df, day).write.mode("overwrite").format(self.fmt).partitionBy(LOAD_COLUMN)
             .saveAsTable(self.name(layer, table)))
            return
        columns = [c for c in self.read(layer, table).columns if c != LOAD_COLUMN]
        self.spark.sql(f"INSERT OVERWRITE TABLE {self.name(layer, table)} PARTITION ({LOAD_COLUMN} = DATE'{day}') "
                       "SELECT * FROM {rows}", rows=df.select(*columns))

    # -- layered loaders -------------------------------------------------------
    def bronze_ingest(self, tables: Mapping[str, DataFrame],
                      load_date: dt.date | str, keep_history: bool = True) -> DataFrame:
        """Land raw tables in bronze stamped with ``load_date``.

        With ``keep_history`` (the default) a load replaces only its own day;
        without it each load replaces the whole table, so one day remains.
        Returns one row per table: ``table_name, rows_loaded, load_date``,
        counted from the landed partition.
        """
        self.create_layers()
        d = load_date if isinstance(load_date, str) else load_date.isoformat()

        def land(name: str, df: DataFrame) -> DataFrame:
            self.write_day(df, "bronze", name, d, keep_history)
            landed = self.read("bronze", name).where(F.col(LOAD_COLUMN) == F.lit(d).cast("date"))
            return landed.groupBy().count().select(
                F.lit(name).alias("table_name"), F.col("count").alias("rows_loaded"),
                F.lit(d).cast("date").alias("load_date"))

        jobs = {n: (lambda n=n, df=df: land(n, df)) for n, df in tables.items()}
        reports = run_concurrently(jobs)
        return reduce(DataFrame.unionByName, reports.values())

    def upsert(self, source: DataFrame, layer: str, table: str, keys: Sequence[str] | None = None,
               now: dt.datetime | str | None = None, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
        """Merge ``source`` into a table, matching on ``keys`` (all business columns unless given), NULLs equal.

        The table is cut into buckets by a hash of the keys, so a source row can only match rows of its
        own bucket: only buckets with source rows are read and rewritten. A load that reaches every bucket,
        or changes a column's type, replaces the table and sizes the buckets anew. A merge that stopped
        midway is completed by running it again.
        """
        keys = list(keys or business_columns(source))

        def bucket(of: int):
            return F.concat(F.pmod(F.xxhash64(*keys), F.lit(of)).cast("string"), F.lit(f" of {of}"))

        target = None
        if self.exists(layer, table):
            stored = self.read(layer, table)
            last = stored.select(KEY_BUCKET).first()
            of = int(last[0].split(" of ")[1]) if last else 1
            same_types = all(f in stored.schema.fields for f in source.select(*business_columns(source)).schema.fields)
            if of > 1 and same_types:
                touched = [r[0] for r in source.select(bucket(of)).distinct().collect()]   # at most one name per bucket
                if len(touched) < of:
                    part = merge_upsert(stored.where(F.col(KEY_BUCKET).isin(touched)), source, keys=keys, now=now)
                    # stored first: the partitions being replaced are also being read
                    shared_dir(self.spark)
                    self.write_partition(part.withColumn(KEY_BUCKET, bucket(of)).checkpoint(), layer, table, KEY_BUCKET)
                    return self.read(layer, table)
            target = stored.select(*[(F.col(f.name) if f.name in stored.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                                     for f in source.schema.fields], *AUDIT_COLUMNS)
        rows = source.count() + (target.count() if target is not None else 0)
        merged = merge_upsert(target, source, keys=keys, now=now)
        return self.replace(merged.withColumn(KEY_BUCKET, bucket(math.ceil(rows / rows_per_bucket) or 1)), layer, table, KEY_BUCKET)

    def silver_upsert(self, table: str, now: dt.datetime | str | None = None,
                      keys: Sequence[str] | None = None) -> DataFrame:
        """Upsert the newest bronze load of ``table`` into silver.

        Only the newest ``load_date`` partition is read; it is deduplicated
        before merging; the match is NULL-safe on every business column (or
        ``keys``); matched rows keep ``insert_dt``. Returns one report row:
        ``table_name, source_rows, silver_rows``.
        """
        self.create_layers()
        latest = strip_audit(latest_partition(self.read("bronze", table)))
        silver = self.upsert(latest, "silver", table, keys=keys, now=now)
        src = latest.groupBy().count().select(F.col("count").alias("source_rows"))
        dst = silver.groupBy().count().select(F.col("count").alias("silver_rows"))
        return src.crossJoin(dst).select(F.lit(table).alias("table_name"),
                                         "source_rows", "silver_rows")
