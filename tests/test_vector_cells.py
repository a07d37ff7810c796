"""Searching cells of the index equals comparing all rows, and reads fewer of them."""

import numpy as np

from lakemart.plans.retrieval import vector_top_k
from lakemart.plans.vector_cells import build_cells, cells_to_read, search_cells


def frame(spark, vectors, key):
    return spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], f"{key}, embedding array<float>")


def hits(df):
    return sorted((r.query_id, r["rank"], r.id, round(r.score, 6)) for r in df.collect())


def test_cells_give_the_nearest_rows_and_skip_far_ones(spark, tmp_path):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 8)) * 9
    rows = np.concatenate([c + rng.normal(size=(60, 8)) for c in centres] + [np.repeat(centres[:1], 9, axis=0)]).astype(np.float32)
    index = frame(spark, rows, "id long")
    asked = spark.createDataFrame([(f"q{i}", (c + 0.1).tolist()) for i, c in enumerate(centres)] + [("far", [99.0] * 8)],
                                  "query_id string, embedding array<float>")
    path = build_cells(index, f"{tmp_path}/cells", rows_per_cell=30)
    got = search_cells(spark, path, asked, k=7, keys=["id"], max_block=16)
    want = vector_top_k(asked, index, k=7, keys=["id"])
    assert hits(got) == hits(want)
    cells = spark.read.parquet(f"{path}/cells").collect()
    assert cells_to_read(asked, cells, 7).count() < 0.5 * len(cells) * asked.count()


def test_few_and_no_rows(spark, tmp_path):
    asked = spark.createDataFrame([("q", [1.0, 0.0])], "query_id string, embedding array<float>")
    two = frame(spark, np.eye(2, dtype=np.float32), "id long")
    assert [r.id for r in search_cells(spark, build_cells(two, f"{tmp_path}/two"), asked, k=5, keys=["id"]).orderBy("rank").collect()] == [0, 1]
    assert search_cells(spark, build_cells(two.limit(0), f"{tmp_path}/none"), asked, keys=["id"]).isEmpty()
