"""Exact top-k search over integer vectors by exhaustive term-at-a-time accumulation.

A component's position is a term, its value a weight. Candidates are cut into
blocks that hold a list of postings for each term. Each query scatters its
weighted postings, term by term, into one array of scores for the whole block, a
partial selection keeps the best, and the blocks' selections are merged. Blocks
of queries meet blocks of candidates in an ordinary join, so no side has to fit
into one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemart.llm.tables import stored
from lakemart.llm.whole_numbers import as_longs, exact, peak, scaled

SCALE = 64
CANDIDATES, QUERIES = 8192, 1024   # vectors in a block
BLOCK = "vec_ids binary, rows binary, terms binary, weights binary"


def _blocks(vectors: DataFrame, number: int) -> DataFrame:
    """Gather vectors into blocks: their ids in order, and (row, term, component) of all components that count."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = pa.Table.from_batches(list(batches), pa.schema([("vec_id", pa.int64()), ("vector", pa.list_(pa.float64()))]))
        if not held.num_rows:
            return
        held = held.sort_by("vec_id").combine_chunks()
        vector = held.column("vector").combine_chunks()
        values = vector.flatten().to_numpy(zero_copy_only=False)
        sizes = np.diff(vector.offsets.to_numpy())
        rows = np.repeat(np.arange(len(sizes)), sizes)
        terms = np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        counts = (values < 0) | (values >= 1 / SCALE)
        order = np.flatnonzero(counts)[np.argsort(terms[counts], kind="stable")]
        yield pa.record_batch([pa.array([x.tobytes()], pa.binary()) for x in (
            held.column("vec_id").to_numpy(), rows[order].astype(np.int32), terms[order].astype(np.int32), values[order])],
            ["vec_ids", "rows", "terms", "weights"])

    return stored(vectors.repartition(number).mapInArrow(gather, BLOCK))


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, best first, ties to the smaller id."""
    if len(scores) > k:
        least = np.partition(scores, -k)[-k]
        above, level = np.flatnonzero(scores > least), np.flatnonzero(scores == least)
        keep = np.concatenate([above, level[np.argsort(ids[level], kind="stable")][:k - len(above)]])
    else:
        keep = np.arange(len(scores))
    return keep[np.lexsort((ids[keep], -scores[keep]))]


class _Postings:
    """One block, its components listed by term."""

    def __init__(self, ids: bytes, rows: bytes, terms: bytes, weights: bytes):
        self.ids, self.weights = np.frombuffer(ids, np.int64), scaled(np.frombuffer(weights, np.float64), SCALE)
        self.rows, terms = np.frombuffer(rows, np.int32), np.frombuffer(terms, np.int32)
        self.terms, begins = np.unique(terms, return_index=True)
        self.slices = dict(zip(self.terms.tolist(), zip(begins.tolist(), [*begins[1:].tolist(), len(terms)])))
        self.peak = peak(self.weights)

    def vectors(self) -> Iterator[tuple[int, list[tuple[int, int]]]]:
        """Each vector as its id and its (term, weight) pairs."""
        held: list[list[tuple[int, int]]] = [[] for _ in self.ids]
        for term, (a, b) in self.slices.items():
            for row, weight in zip(self.rows[a:b].tolist(), self.weights[a:b].tolist()):
                held[row].append((term, int(weight)))
        return zip(self.ids.tolist(), held)

    def lists(self, highest: float) -> dict[int, tuple[np.ndarray | slice, np.ndarray]]:
        """Rows and weights by term, for queries whose weights are at most ``highest``.

        The numbers are as narrow as exact sums allow. A term that most rows hold has a
        weight for every row, so that it is added without looking up positions.
        """
        most = highest * self.peak * len(self.terms)
        kind = np.int32 if most < 2**31 else np.int64 if most < 2**62 else object
        out = {}
        for term, (a, b) in self.slices.items():
            rows, weights = self.rows[a:b], self.weights[a:b]
            weights = exact(weights) if kind is object else weights.astype(kind)
            if 2 * len(rows) > len(self.ids):
                every = np.zeros(len(self.ids), kind)
                every[rows] = weights
                rows, weights = slice(None), every
            out[term] = rows, weights
        return out


def search(ids: np.ndarray, lists: dict[int, tuple[np.ndarray | slice, np.ndarray]], query: int,
           terms: list[tuple[int, int]], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the k best rows of a block for one query, whose own row doesn't count."""
    known = [(*lists[term], weight) for term, weight in terms if term in lists]
    scores = np.zeros(len(ids), known[0][1].dtype if known else np.int64)
    for rows, weights, weight in known:
        scores[rows] += weights * weight
    own = np.searchsorted(ids, query)
    if own < len(ids) and ids[own] == query:
        scores, ids = np.delete(scores, own), np.delete(ids, own)
    top = best(scores, ids, k)
    return ids[top], as_longs(scores[top])


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        current, asked, queries = None, None, []

        def flush():
            ids = [i for q, (i, _) in found.items()]
            return pa.record_batch([
                pa.array(np.repeat(np.array(list(found), np.int64), [len(i) for i in ids])),
                pa.array(np.concatenate(ids)), pa.array(np.concatenate([s for _, s in found.values()]))],
                ["query_id", "vec_id", "score"])

        for batch in batches:
            for i in range(batch.num_rows):
                row = [c[i].as_py() for c in batch.columns]
                if row[0] != current:
                    if found:
                        yield flush()
                    found, current = {}, row[0]
                    asked = _Postings(*row[:4])
                    queries = list(asked.vectors())
                block = _Postings(*row[4:])
                lists = block.lists(asked.peak)
                for query, terms in queries:
                    ids, scores = search(block.ids, lists, query, terms, k)
                    if query in found:
                        ids, scores = np.append(found[query][0], ids), np.append(found[query][1], scores)
                        top = best(scores, ids, k)
                        ids, scores = ids[top], scores[top]
                    found[query] = ids, scores
        if found:
            yield flush()
    return run


def top_k(vectors: DataFrame, is_query, k: int = 20) -> DataFrame:
    """For each query vector the k other vectors with the highest integer inner product.

    ``vectors`` has vec_id and embedding (an array of numbers); ``is_query`` is a
    condition on vec_id. Each component x counts as floor(64 * x). Returns query_id, rank
    (from 1), vec_id and score; equal scores go to the smaller vec_id.

    Vectors that are null, or hold a null or non-finite component, take no part, nor do rows
    without vec_id. Of rows that repeat a vec_id the one with the least embedding counts. Vectors may differ in
    length; missing components are zeros. Scores beyond the range of a long are held at its ends.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = stored(vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
                   .where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & finite)
                   .groupBy("vec_id").agg(F.min("vector").alias("vector")))
    asked = valid.where(is_query)
    number, blocks = (math.ceil(rows.count() / size) or 1 for rows, size in ((valid, CANDIDATES), (asked, QUERIES)))
    queries = _blocks(asked, blocks).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(number - 1))))
    candidates = _blocks(valid, number).withColumn("part", F.spark_partition_id())
    q, c = queries.alias("q"), candidates.alias("c")
    names = ("vec_ids", "rows", "terms", "weights")
    found = (q.join(c, F.col("q.part") == F.col("c.part"))
             .select(*[F.col(f"q.{n}").alias(f"q_{n}") for n in names], *[F.col(f"c.{n}").alias(f"c_{n}") for n in names])
             .mapInArrow(_search(k), "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
