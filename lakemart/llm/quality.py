"""Score the quality of documents from statistics of their text.

Random Fourier features turn a short vector of document statistics into an
approximation of a Gaussian kernel. Each partition sums its part of the normal
equations, ridge regression is solved from the totals, and an isotonic curve
fitted on rows kept back turns the result into a probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.llm.tables import map_batches, stored, utf8

FEATURES = 192      # random features
WIDTH = 3.0         # of the kernel, in deviations of the statistics
RIDGE = 1e-3        # penalty for each training row
STATISTICS = 13

_KINDS = np.full(256, 5)                       # 5: other ASCII signs
_KINDS[ord("A"):ord("Z") + 1] = 0
_KINDS[ord("a"):ord("z") + 1] = 1
_KINDS[ord("0"):ord("9") + 1] = 2
_KINDS[[9, 11, 12, 13, 32]] = 3
_KINDS[10] = 4
_KINDS[128:] = 6


def statistics(text: bytes) -> list[float]:
    """Length, make-up by kinds of characters, and repetition of words and lines."""
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    kinds = np.bincount(_KINDS, counts, minlength=7) / max(len(text), 1)
    share = counts[counts > 0] / max(len(text), 1)
    words = text.split()
    uses = Counter(words)
    lines = text.split(b"\n")
    n = max(len(words), 1)
    return [np.log1p(len(text)), *kinds, float(-(share * np.log(share)).sum()), len(text) / n,
            np.log1p(len(uses)) - np.log1p(len(words)), max(uses.values(), default=0) / n, len(set(lines)) / len(lines)]


@dataclass
class QualityModel:
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    raw: np.ndarray       # knots of the calibration curve
    calibrated: np.ndarray

    def expand(self, stats: np.ndarray) -> np.ndarray:
        """The random features of rows of statistics, with a constant and the statistics themselves."""
        rng = np.random.default_rng(11)
        turn = rng.normal(size=(STATISTICS, FEATURES)) / WIDTH
        shift = rng.uniform(0, 2 * np.pi, FEATURES)
        x = np.clip((stats - self.centre) / self.scale, -8, 8)
        return np.hstack([np.cos(x @ turn + shift) * np.sqrt(2 / FEATURES), x / 8, np.ones((len(x), 1))])

    def score(self, stats: np.ndarray) -> np.ndarray:
        raw = self.expand(stats) @ self.weights
        # a small share of the raw score keeps the order of documents on flat parts of the curve
        return 0.999 * np.interp(raw, self.raw, self.calibrated) + 0.001 * np.clip(raw, 0, 1)


def isotonic(values: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best rising curve through mean labels at sorted values, as knots for interpolation."""
    blocks: list[list[float]] = []  # weight, mean label, least and greatest value
    for v, y, n in zip(values, labels, counts):
        blocks.append([n, y, v, v])
        while len(blocks) > 1 and blocks[-2][1] >= blocks[-1][1]:
            n2, y2, _, high = blocks.pop()
            n1, y1, low, _ = blocks.pop()
            blocks.append([n1 + n2, (n1 * y1 + n2 * y2) / (n1 + n2), low, high])
    return np.array([v for b in blocks for v in b[2:]]), np.array([b[1] for b in blocks for _ in range(2)])


def _partition_sums(rows: DataFrame, model: QualityModel) -> tuple[np.ndarray, np.ndarray]:
    """Sum z z' and z y over all rows: within partitions first, then over a few groups of partitions."""
    size = FEATURES + STATISTICS + 1

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size + 1))
        for b in batches:
            z = model.expand(np.array(b.column(0).to_pylist(), float).reshape(-1, STATISTICS))
            total += z.T @ np.column_stack([z, b.column(1).to_numpy(zero_copy_only=False)])
        yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], ["total"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((np.frombuffer(x) for b in batches for x in b.column(0).to_pylist()), np.zeros(size * (size + 1)))
        yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], ["total"])

    parts = rows.select("stats", "label").mapInArrow(sums, "total binary").repartition(8).mapInArrow(merge, "total binary")
    total = sum(np.frombuffer(r.total) for r in parts.toLocalIterator()).reshape(size, size + 1)
    return total[:, :-1], total[:, -1]


def held_out(doc_id: str = "doc_id"):
    """Whether a document belongs to the fifth that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality") -> QualityModel:
    """Learn from all labelled documents outside the held-out fifth.

    Another fifth calibrates the scores. Without any labelled row every score is 0.5.
    """
    def measured(batch: pa.RecordBatch) -> pa.RecordBatch:
        stats = [statistics(t) for t in batch.column(1).to_pylist()]
        return pa.record_batch([batch.column(0), pa.array(stats, pa.list_(pa.float64()))], ["doc_id", "stats"])

    known = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
             .groupBy(F.col("doc_id").cast("long")).agg(F.max(F.col(label)).cast("double").alias("label")))
    stats = map_batches(docs.where(~held_out()).select(F.col("doc_id").cast("long"), utf8().alias("body")),
                        measured, "doc_id long, stats array<double>")
    rows = stored(stats.join(known, "doc_id").withColumn(
        "calibrates", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1))
    moments = rows.select(*[f(F.col("stats")[i]).alias(f"{f.__name__}{i}")
                            for f in (F.avg, F.stddev_pop) for i in range(STATISTICS)]).first()
    model = QualityModel(np.zeros(STATISTICS), np.ones(STATISTICS), np.zeros(FEATURES + STATISTICS + 1),
                         np.array([0.0]), np.array([0.5]))
    if moments[0] is None:
        return model
    model.centre, model.scale = np.array(moments[:STATISTICS]), np.maximum(moments[STATISTICS:], 1e-6)
    left, right = _partition_sums(rows.where("not calibrates"), model)
    model.weights = np.linalg.solve(left + (RIDGE * left[-1, -1] + 1e-6) * np.eye(len(left)), right)

    def raw_score(batch: pa.RecordBatch) -> pa.RecordBatch:
        x = np.array(batch.column(0).to_pylist(), float).reshape(-1, STATISTICS)
        return pa.record_batch([pa.array(model.expand(x) @ model.weights), batch.column(1)], ["raw", "label"])

    if rows.where("calibrates").isEmpty():
        rows = rows.withColumn("calibrates", F.lit(True))
    curve = (map_batches(rows.where("calibrates").select("stats", "label"), raw_score, "raw double, label double")
             .groupBy(F.round(F.least(F.greatest("raw", F.lit(-1.0)), F.lit(2.0)), 3).alias("raw"))
             .agg(F.avg("label").alias("label"), F.count("*").alias("n")).orderBy("raw").toPandas())
    model.raw, model.calibrated = isotonic(curve["raw"].to_numpy(), curve["label"].to_numpy(), curve["n"].to_numpy())
    return model


def score(model: QualityModel, text: str = "text"):
    """A column with the probability that a text is of good quality. Null counts as empty."""
    @F.pandas_udf("double")
    def scores(bodies: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([statistics(b) for b in bodies]).reshape(-1, STATISTICS)))

    return scores(utf8(text))
