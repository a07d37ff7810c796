"""Hard negatives for contrastive training, found in STR-packed R-trees.

Vectors are cut into trees by label and leading component. Within a tree they are
packed by sort-tile-recursive: sorted by one component and cut into slabs, each slab
sorted by the next one, until a slab fits into a leaf. A box bounds every component
of its vectors, which bounds each term of an inner product and so the score of
everything below it. A search takes the box with the highest bound first; boxes whose
scores lie outside the wanted windows, or strictly below the k-th best, are never opened.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemart.llm.tables import stored
from lakemart.llm.whole_numbers import EXACT, as_longs, exact, peak, scaled

SCALE = 256
TREE, ANCHORS = 8192, 512   # vectors in a tree, anchors that search it in one task
LEAF, FAN_OUT = 256, 8
LEADING = 4                 # components that deal vectors to trees, after the label


def tiled(rows: np.ndarray, vectors: np.ndarray, components: list[int]) -> list[np.ndarray]:
    """Sort-tile-recursive packing: cut ``rows`` into leaves of at most ``LEAF`` neighbours."""
    leaves = math.ceil(len(rows) / LEAF)
    if leaves == 1:
        return [rows]
    if not components:
        return np.array_split(rows, leaves)
    rows = rows[np.argsort(vectors[rows, components[0]], kind="stable")]
    slabs = math.ceil(leaves ** (1 / len(components)))
    return [leaf for slab in np.array_split(rows, slabs) for leaf in tiled(slab, vectors, components[1:])]


def packed(labels: np.ndarray, vectors: np.ndarray) -> list[np.ndarray]:
    """The leaves of a tree. Rows of one label stay together, and only labels of few rows share a leaf."""
    spread = [np.max(c) - np.min(c) for c in vectors.T]
    widest = sorted(range(len(spread)), key=lambda c: spread[c], reverse=True)
    rows = np.argsort(labels, kind="stable")
    runs, begin = [], 0
    for end in [*(np.flatnonzero(np.diff(labels[rows])) + 1).tolist(), len(rows)]:
        if end - begin >= LEAF or end == len(rows):
            runs.append(rows[begin:end])
            begin = end
    return [leaf for run in runs for leaf in tiled(run, vectors, widest)]


def matrix(vectors: pa.ListArray) -> np.ndarray:
    """Vectors as rows of one array, shorter ones filled up with zeros."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), sizes.max(initial=0)))
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


class Tree:
    """Packed vectors under boxes; each level's boxes hold ``FAN_OUT`` neighbours of the level below."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, ends: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.begins = np.append(0, ends)
        self.levels = []   # of each level the least and greatest components and labels of its boxes
        bounds, begins = (vectors, vectors, labels, labels), self.begins[:-1]
        while not self.levels or len(bounds[0]) > 1:
            bounds = tuple(f.reduceat(x, begins, axis=0) for f, x in zip((np.minimum, np.maximum) * 2, bounds))
            begins = np.arange(0, len(bounds[0]), FAN_OUT)
            self.levels.append(bounds)

    def best(self, own: int, label: int, same: bool, vector: np.ndarray,
             lows: np.ndarray, highs: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window of scores the ids and scores of the k best rows within it, best first.

        Rows count if their label is (``same``) or isn't the given one. Equal scores go to the smaller id.
        """
        found = [(np.zeros(0, np.int64), np.zeros(0, vector.dtype)) for _ in lows]
        least, highest = lows.tolist(), highs.max()   # what a row must reach for each window; rises with the k-th best
        floor = min(least)
        up, down = np.maximum(vector, 0), np.minimum(vector, 0)

        def opened(level: int, begin: int, end: int) -> None:
            low, high, first, last = (x[begin:end] for x in self.levels[level])
            top, bottom = high @ up + low @ down, low @ up + high @ down
            wanted = (first <= label) & (label <= last) if same else (first != label) | (last != label)
            for i in np.flatnonzero(wanted & (top >= floor) & (bottom <= highest)).tolist():
                heapq.heappush(queue, (-top[i], level, begin + i))

        queue: list[tuple[float, int, int]] = []
        opened(len(self.levels) - 1, 0, 1)
        while queue and -queue[0][0] >= floor:
            _, level, box = heapq.heappop(queue)
            if level:
                opened(level - 1, box * FAN_OUT, (box + 1) * FAN_OUT)
                continue
            begin, end = self.begins[box], self.begins[box + 1]
            scores = self.vectors[begin:end] @ vector
            rows = np.flatnonzero(scores >= floor)
            if not len(rows):
                continue
            scores, rows = scores[rows], rows + begin
            ids, counts = self.ids[rows], (self.labels[rows] == label) == same
            counts &= ids != own
            for w, (held, reached) in enumerate(found):
                fit = counts & (scores >= least[w]) & (scores <= highs[w])
                if fit.any():
                    held, reached = np.append(held, ids[fit]), np.append(reached, scores[fit])
                    order = np.lexsort((held, -reached))[:k]
                    found[w] = held[order], reached[order]
                    if len(order) == k:
                        least[w] = reached[order[-1]]
            floor = min(least)
        return found


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = [batch for batch in batches if batch.num_rows]
    if held:
        held = pa.Table.from_batches(held).combine_chunks()
        leaves = packed(held.column("label").to_numpy(), matrix(held.column("vector").chunk(0)))
        held = held.take(np.concatenate(leaves)).combine_chunks()
        columns = [held.column(c).chunk(0) for c in ("id", "label", "vector")] + [pa.array(np.cumsum([len(x) for x in leaves]))]
        yield pa.record_batch([pa.ListArray.from_arrays([0, len(c)], c) for c in columns], ["ids", "labels", "vectors", "ends"])


def pack_trees(vectors: DataFrame, number: int) -> DataFrame:
    """Cut (id, label, vector) into packed trees, one per row, with ``tree`` from 0 to below ``number``."""
    leading = [F.coalesce(F.try_element_at("vector", F.lit(i + 1)), F.lit(0.0)) for i in range(LEADING)]
    trees = (vectors.repartitionByRange(number, "label", *leading, "id")
             .mapInArrow(_pack, "ids array<long>, labels array<long>, vectors array<array<double>>, ends array<long>"))
    return stored(trees.withColumn("tree", F.spark_partition_id()))


def search(anchors: DataFrame, trees: DataFrame, slices: int, same: bool, k: int) -> DataFrame:
    """The k best rows of a tree for each anchor and window of scores.

    ``anchors`` has id, label, vector, tree (the one to search) and windows, a list of (positive, low, high)
    that scores must keep to, where a null bound is open. A task searches one tree for one of ``slices``
    parts of the anchors. Returns (anchor, window, id, score).
    """
    def run(asked: pa.Table, tree: pa.Table) -> pa.Table:
        out = [[], [], [], []]
        if asked.num_rows and tree.num_rows:
            ids, labels, vectors, ends = (tree.column(c).combine_chunks().flatten() for c in ("ids", "labels", "vectors", "ends"))
            there = scaled(matrix(vectors), SCALE)
            here = scaled(matrix(asked.column("vector").combine_chunks()), SCALE)
            common = min(here.shape[1], there.shape[1])
            here, there = here[:, :common], there[:, :common]
            if not peak(here) * peak(there) * common < EXACT:
                here, there = exact(here), exact(there)
            built = Tree(ids.to_numpy(), labels.to_numpy(), there, ends.to_numpy())
            for own, label, vector, windows in zip(asked.column("id").to_pylist(), asked.column("label").to_pylist(),
                                                   here, asked.column("windows").to_pylist()):
                lows = np.array([-math.inf if w["low"] is None else w["low"] for w in windows], vector.dtype)
                highs = np.array([math.inf if w["high"] is None else w["high"] for w in windows], vector.dtype)
                for w, (found, scores) in zip(windows, built.best(own, label, same, vector, lows, highs, k)):
                    for column, values in zip(out, (np.full(len(found), own), np.full(len(found), w["positive"] or 0),
                                                    found, as_longs(scores))):
                        column.append(values)
        return pa.table([pa.array(np.concatenate([np.zeros(0, np.int64), *c])) for c in out],
                        ["anchor", "window", "id", "score"])

    dealt = anchors.select("id", "label", "vector", "windows", F.col("tree").alias("searched"),
                           F.pmod(F.xxhash64("id"), F.lit(slices)).cast("int").alias("part"))
    spread = trees.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
    return (dealt.groupBy("searched", "part").cogroup(spread.groupBy("tree", "slice"))
            .applyInArrow(run, "anchor long, window long, id long, score long"))


def hard_negatives(vectors: DataFrame, is_anchor, positives: int = 5, negatives: int = 3,
                   low: int = 50, high: int = 95) -> DataFrame:
    """For each anchor and each of its positives, the best scored rows of other labels that stay below the positive.

    ``vectors`` has vec_id, embedding (an array of numbers) and label; ``is_anchor`` is a condition on vec_id. A score
    is the inner product of two vectors whose components x count as floor(256 * x). An anchor's positives are its
    best other rows of the same label. Negatives score from ``low`` to ``high`` percent of the positive. Equal scores
    go to the smaller vec_id. Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.

    Rows without vec_id or label, and vectors that are null or hold a null or non-finite component, take no part. Of rows
    that repeat a vec_id the one with the least vector and label counts. Vectors may differ in length; missing
    components are zeros. Scores beyond the range of a long are held at its ends.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = stored(vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
                                  F.col("embedding").cast("array<double>").alias("vector"))
                   .where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite)
                   .groupBy("id").agg(F.min(F.struct("vector", "label")).alias("row")).select("id", "row.*"))
    anchors = valid.withColumnRenamed("id", "vec_id").where(is_anchor).withColumnRenamed("vec_id", "id")
    number, slices = (math.ceil(rows.count() / size) or 1 for rows, size in ((valid, TREE), (anchors, ANCHORS)))
    trees = pack_trees(valid, number)

    free = F.array(F.struct(F.lit(None).cast("long").alias("positive"), F.lit(None).cast("long").alias("low"),
                            F.lit(None).cast("long").alias("high")))
    own_label = trees.select("tree", F.explode(F.array_distinct("labels")).alias("label"))
    best = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    paired = stored(search(anchors.join(own_label, "label").withColumn("windows", free), trees, slices, True, positives)
                    .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= positives)
                    .select("anchor", F.col("id").alias("positive"), F.col("score").alias("positive_score")))

    share = F.col("positive_score").cast("decimal(38,0)")
    window = F.struct("positive", F.ceil(share * low / 100).cast("long").alias("low"),
                      F.floor(share * high / 100).cast("long").alias("high"))
    windows = (paired.withColumn("window", window).where("window.low <= window.high")
               .groupBy(F.col("anchor").alias("id")).agg(F.collect_list("window").alias("windows")))
    every_tree = anchors.join(windows, "id").withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(number - 1))))
    best = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    found = (search(every_tree, trees, slices, False, negatives).withColumn("rank", F.row_number().over(best))
             .where(F.col("rank") <= negatives).withColumnRenamed("window", "positive"))
    return found.join(paired, ["anchor", "positive"]).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
        F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
