"""Exact nearest-neighbour search that skips parts of the index.

Index rows are cut into cells around pivots, each stored with its radius. By the triangle inequality a cell
whose rim is farther from a query than ``k`` rows are known to be can't hold one of its neighbours, so it is
never read. The result is that of comparing all rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.plans.retrieval import best_k, block_scorer

CHUNK_KEYS = ("review_id", "order_id", "chunk_no")
ROWS_PER_CELL, MOST_CELLS = 2_000, 1_024
SLACK = 1e-6   # covers rounding in distances, so that a cell is rather read once too often


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((x * x).sum(1)[:, None] + (y * y).sum(1)[None, :] - 2 * (x @ y.T), 0))


def build_cells(index: DataFrame, path: str, rows_per_cell: int = ROWS_PER_CELL, mode: str = "errorifexists") -> str:
    """Store ``index`` (keys and embedding) under ``path``, cut into cells; returns the path.

    Pivots are rows drawn by a hash, at most 1,024, so they fit into every task.
    """
    number = min(MOST_CELLS, max(1, -(-index.count() // rows_per_cell)))
    drawn = index.select("embedding").distinct().orderBy(F.xxhash64("embedding")).limit(number).collect()
    pivots = np.array([r.embedding for r in drawn], np.float64)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                far = _distances(np.stack(rows["embedding"].to_list()).astype(np.float64), pivots)
                yield rows.assign(cell=far.argmin(axis=1).astype("int32"), distance=far.min(axis=1))

    fields = ", ".join(f"`{name}` {kind}" for name, kind in index.dtypes)
    (index.mapInPandas(assign, f"{fields}, cell int, distance double").hint("rebalance", "cell")
     .write.mode(mode).partitionBy("cell").parquet(f"{path}/rows"))
    spark = index.sparkSession
    stored = spark.read.schema(f"{fields}, distance double, cell int").parquet(f"{path}/rows")
    pivot = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(pivots)], "cell int, pivot array<double>")
    (stored.groupBy("cell").agg(F.max("distance").alias("radius"), F.count("*").alias("rows")).join(pivot, "cell")
     .withColumn("schema", F.lit(f"{fields}, cell int")).write.mode(mode).parquet(f"{path}/cells"))
    return path


def cells_to_read(queries: DataFrame, cells: list, k: int) -> DataFrame:
    """For each query the cells that may hold one of its ``k`` nearest rows: (query_id, embedding, cell)."""
    pivots = np.array([c.pivot for c in cells])
    radius, rows, names = (np.array([c[name] for c in cells]) for name in ("radius", "rows", "cell"))

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for asked in batches:
            for query, vector in zip(asked["query_id"], asked["embedding"]):
                far = _distances(np.array([vector], np.float64), pivots)[0]
                whole = np.argsort(far + radius)    # cells by the distance within which all their rows lie
                enough = min(np.searchsorted(np.cumsum(rows[whole]), k), len(whole) - 1)
                near = names[far - radius <= (far + radius)[whole[enough]] + SLACK]
                yield pd.DataFrame({"query_id": query, "embedding": [vector] * len(near), "cell": near})

    return queries.mapInPandas(choose, "query_id string, embedding array<float>, cell int")


def search_cells(spark: SparkSession, path: str, queries: DataFrame, k: int = 4, keys: Sequence[str] = CHUNK_KEYS,
                 max_block: int = 2048) -> DataFrame:
    """The ``k`` nearest index rows per query (query_id, embedding) by distance, ties by keys.

    Large cells are searched in blocks of about ``max_block`` rows.
    """
    keys = list(keys)
    cells = spark.read.parquet(f"{path}/cells").collect()   # at most 1,024 rows
    if not cells:
        return best_k(spark.read.parquet(f"{path}/cells").selectExpr("'' as query_id", *[f"null as {c}" for c in keys], "0D as score"), keys, k, "l2")
    blocks = F.create_map(*[F.lit(int(x)) for c in cells for x in (c.cell, -(-c.rows // max_block))])
    asked = cells_to_read(queries, cells, k)
    wanted = [r.cell for r in asked.select("cell").distinct().collect()]
    index = spark.read.schema(cells[0].schema).parquet(f"{path}/rows").where(F.col("cell").isin(wanted))
    rows = index.select(*keys, "embedding", "cell", F.pmod(F.xxhash64(*keys), blocks[F.col("cell")]).cast("int").alias("block"))
    asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0), blocks[F.col("cell")] - 1)))
    types = ", ".join(f"`{c}` {index.schema[c].dataType.simpleString()}" for c in keys)
    found = (asked.groupBy("cell", "block").cogroup(rows.groupBy("cell", "block"))
             .applyInPandas(block_scorer(keys, k, "l2"), f"query_id string, {types}, score double"))
    return best_k(found, keys, k, "l2")
