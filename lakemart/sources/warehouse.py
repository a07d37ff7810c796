"""The serving warehouse: an external store reached through a Spark connector.

Any DataFrame data source works: a path-based format (Parquet, ORC, Delta when
installed) under ``root``, or a table-based one such as ``jdbc`` where the table
name goes into the ``dbtable`` option. Publishing supports Spark's save modes,
so ``overwrite`` replaces an earlier copy and ``errorifexists`` refuses to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakemart.session import run_dir

TABLE_FORMATS = {"jdbc"}


class ServingWarehouse:
    def __init__(self, spark: SparkSession, fmt: str = "parquet",
                 options: dict[str, str] | None = None, root: str | None = None):
        self.spark = spark
        self.fmt = fmt
        self.options = dict(options or {})
        self.root = (root or run_dir(spark, "serving")).rstrip("/")

    def _target(self, table: str) -> dict[str, str]:
        if self.fmt in TABLE_FORMATS:
            return {**self.options, "dbtable": table}
        return {**self.options, "path": f"{self.root}/{table}"}

    def publish(self, df: DataFrame, table: str, mode: str = "overwrite") -> DataFrame:
        """Write ``df`` as ``table``; returns the published copy read back."""
        df.write.format(self.fmt).options(**self._target(table)).mode(mode).save()
        return self.read(table)

    def read(self, table: str) -> DataFrame:
        return self.spark.read.format(self.fmt).options(**self._target(table)).load()
