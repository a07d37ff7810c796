"""Exact k-nearest-neighbour join in the plane without forming all pairs.

Points on both sides are bucketed into square grid cells. A query only needs
the points of the 3 x 3 cells around its own: every point within one cell
width of the query lies there, so once the query's k-th candidate distance is
at most the cell width its answer is exact, ties included. Queries not yet
settled move to a grid twice as coarse; the last grid's cell spans all
coordinates, where the neighbourhood covers every point.

Work per task is bounded even when one cell holds a large share of the
points or queries: each cell's points and its visiting queries are split into
salt buckets of at most ``max_group`` rows, every (cell, point salt, query
salt) group computes its distances with one vectorised NumPy block per chunk
of queries, and only each query's k nearest (with ties) leave the group. No
query x point pair is materialised as a row.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemart.session import shared_dir

_CAND_SCHEMA = "qid long, pid long, distance double"


def _offsets():
    """The 3 x 3 neighbourhood as an array of (dx, dy) cell offsets."""
    return F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                     for dx in (-1, 0, 1) for dy in (-1, 0, 1)])


def _salts(n_col, size: int):
    """Number of salt buckets so no bucket exceeds ``size`` rows."""
    return F.greatest(F.lit(1), F.ceil(n_col / F.lit(size))).cast("int")


def _local_top_k(k: int, chunk: int = 1024):
    def run(_, q: pd.DataFrame, p: pd.DataFrame) -> pd.DataFrame:
        if q.empty or p.empty:
            return pd.DataFrame({"qid": pd.Series(dtype="int64"), "pid": pd.Series(dtype="int64"),
                                 "distance": pd.Series(dtype="float64")})
        pts = p[["px", "py"]].to_numpy(dtype=np.float64)
        pid = p["pid"].to_numpy()
        qxy = q[["x", "y"]].to_numpy(dtype=np.float64)
        qid = q["qid"].to_numpy()
        take = min(k, len(pts))
        frames = []
        for s in range(0, len(qxy), chunk):
            dx = qxy[s:s + chunk, 0][:, None] - pts[None, :, 0]
            dy = qxy[s:s + chunk, 1][:, None] - pts[None, :, 1]
            d = np.sqrt(dx * dx + dy * dy)
            kth = np.partition(d, take - 1, axis=1)[:, take - 1]
            qi, pi = np.nonzero(d <= kth[:, None])
            frames.append(pd.DataFrame({"qid": qid[s:s + chunk][qi], "pid": pid[pi],
                                        "distance": d[qi, pi]}))
        return pd.concat(frames, ignore_index=True)
    return run


def knn_join(queries: DataFrame, points: DataFrame, k: int = 4,
             max_group: int = 4096, points_per_cell: int = 64) -> DataFrame:
    """For each query ``(qid, x, y)`` the ``k`` nearest ``(pid, x, y)`` points.

    Distance is Euclidean in the input units; ties by ``pid`` ascending.
    Returns ``qid, rank, pid, distance``. The first grid holds about
    ``points_per_cell`` points per cell on average (from one small aggregate
    over the bounding box and count), enough that most queries settle in the
    first round while a query's distance work stays a few hundred points.
    """
    spark = queries.sparkSession
    shared_dir(spark)
    # both inputs are materialised once: every level reads them again
    pending = queries.select(F.col("qid").cast("long"), F.col("x").cast("double"),
                             F.col("y").cast("double")).checkpoint()
    pts = points.select(F.col("pid").cast("long"), F.col("x").cast("double").alias("px"),
                        F.col("y").cast("double").alias("py")).checkpoint()
    both = (pending.select("x", "y", F.lit(False).alias("p"))
            .unionByName(pts.select(F.col("px").alias("x"), F.col("py").alias("y"),
                                    F.lit(True).alias("p"))))
    px, py = F.when(F.col("p"), F.col("x")), F.when(F.col("p"), F.col("y"))
    box = both.agg(F.min("x"), F.max("x"), F.min("y"), F.max("y"), F.count(px),
                   F.min(px), F.max(px), F.min(py), F.max(py)).first()
    if box[0] is None or box[4] == 0:
        return spark.createDataFrame([], "qid long, rank int, pid long, distance double")
    span = max(box[1] - box[0], box[3] - box[2], 1e-9)
    area = max(box[6] - box[5], 1e-9) * max(box[8] - box[7], 1e-9)
    cell = min(max(math.sqrt(area * max(points_per_cell, k) / box[4]), span * 1e-6), span)
    results = []
    while True:
        last = cell >= span
        pc = pts.select("pid", "px", "py", F.floor(F.col("px") / cell).alias("cx"),
                        F.floor(F.col("py") / cell).alias("cy"))
        qc = pending.select("qid", "x", "y", F.explode(_offsets()).alias("o")).select(
            "qid", "x", "y", (F.floor(F.col("x") / cell) + F.col("o.dx")).alias("cx"),
            (F.floor(F.col("y") / cell) + F.col("o.dy")).alias("cy"))
        p_n = pc.groupBy("cx", "cy").agg(_salts(F.count(F.lit(1)), max_group).alias("ps"))
        q_n = qc.groupBy("cx", "cy").agg(_salts(F.count(F.lit(1)), max_group).alias("qs"))
        cells = p_n.join(q_n, ["cx", "cy"])
        p_side = (pc.join(cells, ["cx", "cy"])
                  .withColumn("psalt", F.pmod(F.xxhash64("pid"), F.col("ps")))
                  .withColumn("qsalt", F.explode(F.sequence(F.lit(0), F.col("qs") - 1))))
        q_side = (qc.join(cells, ["cx", "cy"])
                  .withColumn("qsalt", F.pmod(F.xxhash64("qid"), F.col("qs")))
                  .withColumn("psalt", F.explode(F.sequence(F.lit(0), F.col("ps") - 1))))
        keys = ["cx", "cy", "psalt", "qsalt"]
        cand = (q_side.select(*keys, "qid", "x", "y").groupBy(*keys)
                .cogroup(p_side.select(*keys, "pid", "px", "py").groupBy(*keys))
                .applyInPandas(_local_top_k(k), _CAND_SCHEMA))
        w = Window.partitionBy("qid").orderBy("distance", "pid")
        top = cand.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
        if last:
            results.append(top)
            break
        top = top.checkpoint()
        kth = top.groupBy("qid").agg(F.count(F.lit(1)).alias("n"), F.max("distance").alias("dk"))
        settled = kth.where((F.col("n") >= k) & (F.col("dk") <= cell)).select("qid")
        results.append(top.join(settled, "qid", "left_semi"))
        pending = pending.join(settled, "qid", "left_anti").checkpoint()
        if pending.isEmpty():
            break
        cell *= 2
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out.select("qid", "rank", "pid", "distance")
