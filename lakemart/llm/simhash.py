"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A fingerprint has 64 bits; texts that share most word shingles differ in few of
them. To find all pairs within a few bits, fingerprints are dealt to the leaves of a
vantage-point tree: at each branch, those within a radius of a vantage point go
inside, the others outside. By the triangle inequality, a pair that the branch parts
lies near the boundary, so outer fingerprints that are close to it also visit the
inner side. The upper tree is fitted on a sample and deals all fingerprints to
shards; each shard grows its own tree and compares what meets in a leaf.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.llm.components import components
from lakemart.llm.tables import stored, utf8

SHINGLE_WORDS = 3
SEED = 42
WORDS = 1 << 16        # words hashed at a time
SHARD = 1 << 14        # fingerprints meant for a shard
SAMPLE = 1 << 18       # most fingerprints that the upper tree is fitted on
SAMPLE_SHARE = 1 / 64  # and the largest part of all
SAMPLE_LEAF = 64       # fewest sampled fingerprints for a shard
LEAF = 256             # fingerprints that are compared one by one
VANTAGES = 8           # vantage points tried for a branch


def fingerprint(text: bytes) -> bytes:
    """The 64 bits that are set in over half the hashes of a text's three-word shingles, repeats included.

    A text of one or two words is one shingle; a text without words has no bit set. Long texts
    are hashed in runs of words.
    """
    ones, n, before, rest = np.zeros(64, np.int64), 0, [], text.lower()
    while rest:
        words = rest.split(None, WORDS)
        rest = words.pop() if len(words) > WORDS else b""
        words = before + words
        if len(words) < SHINGLE_WORDS:
            shingles = [b" ".join(words)] if words and not n else []
        else:
            shingles = map(b" ".join, zip(words, words[1:], words[2:]))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
        n += len(hashes)
        before = words[1 - SHINGLE_WORDS:]
    return np.packbits(2 * ones > n).tobytes()


class Branch(NamedTuple):
    """Fingerprints within ``radius`` of ``vantage`` are inside. A leaf is a number."""
    vantage: np.uint64
    radius: int
    inside: Branch | int
    outside: Branch | int


def grow(points: np.ndarray, leaf: int, reach: int, numbers: Iterator[int]) -> Branch | int:
    """A vantage-point tree over distinct fingerprints, with at most ``leaf`` of them in a leaf.

    Of several vantage points and radii that leave a quarter on each side, the branch takes
    those with the fewest fingerprints near the boundary. A set that none of them divides stays a leaf.
    """
    if len(points) <= leaf:
        return next(numbers)
    choices = []
    for vantage in points[::max(1, len(points) // VANTAGES)]:
        within = np.cumsum(np.bincount(np.bitwise_count(points ^ vantage), minlength=65 + reach))
        fair = np.flatnonzero((4 * within >= len(points)) & (4 * within <= 3 * len(points)))
        choices += [(within[r + reach] - within[r], r, vantage) for r in fair.tolist() if r <= 64]
    if not choices:
        return next(numbers)
    _, radius, vantage = min(choices)
    near = np.bitwise_count(points ^ vantage) <= radius
    return Branch(vantage, radius, grow(points[near], leaf, reach, numbers), grow(points[~near], leaf, reach, numbers))


def deal(tree: Branch | int, own: np.ndarray, guests: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The leaves with their own fingerprints and the guests that may be within ``reach`` of these.

    Each pair of fingerprints within reach has one leaf where at least one is at home and both are present.
    """
    if isinstance(tree, int):
        yield tree, own, guests
        return
    far, guests_far = (np.bitwise_count(x ^ tree.vantage) for x in (own, guests))
    near = far <= tree.radius
    visitors = np.concatenate([own[~near & (far <= tree.radius + reach)], guests[guests_far <= tree.radius + reach]])
    yield from deal(tree.inside, own[near], visitors, reach)
    yield from deal(tree.outside, own[~near], guests[guests_far + reach > tree.radius], reach)


def joined_in_leaf(own: np.ndarray, guests: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that hold together what lies within ``reach`` in a leaf: each fingerprint with the first one it leads to."""
    every = np.concatenate([own, guests])
    pairs = [np.nonzero(np.bitwise_count(own[i:i + LEAF, None] ^ every) <= reach) for i in range(0, len(own), LEAF)]
    a = np.concatenate([x + i * LEAF for i, (x, _) in enumerate(pairs)])
    b = np.concatenate([y for _, y in pairs])
    first = np.arange(len(every))
    while True:
        known = first.copy()
        np.minimum.at(first, a, known[b])
        np.minimum.at(first, b, known[a])
        first = first[first]
        if (first == known).all():
            break
    linked = np.flatnonzero(first != np.arange(len(every)))
    return every[linked], every[first[linked]]


def close_links(points: DataFrame, reach: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``reach`` bits of each other.

    ``points`` has the column fingerprint. A group of n close fingerprints gives in the order of n links, not all its pairs.
    """
    share = min(SAMPLE_SHARE, SAMPLE / max(1, points.count()))
    picked = points.where(F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 30)) < int(share * (1 << 30)))
    sample = np.array([r.fingerprint for r in picked.limit(2 * SAMPLE).collect()], np.int64).view(np.uint64)
    tree = grow(np.sort(sample), max(SAMPLE_LEAF, int(SHARD * share)), reach, count())

    def to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, own, guests in deal(tree, batch.column(0).to_numpy().view(np.uint64), np.zeros(0, np.uint64), reach):
                yield pa.record_batch([pa.array(np.full(len(own) + len(guests), shard, np.int32)),
                                       pa.array(np.concatenate([own, guests]).view(np.int64)),
                                       pa.array(np.arange(len(own) + len(guests)) >= len(own))],
                                      ["shard", "fingerprint", "guest"])

    def within_shard(rows: pa.Table) -> pa.Table:
        found, guest = rows.column("fingerprint").to_numpy().view(np.uint64), rows.column("guest").to_numpy()
        own = np.sort(found[~guest])
        leaves = deal(grow(own, LEAF, reach, count()), own, found[guest], reach)
        links = [joined_in_leaf(o, g, reach) for _, o, g in leaves if len(o)]
        a, b = (np.concatenate([x[side] for x in links]).view(np.int64) for side in (0, 1))
        return pa.table({"a": a, "b": b})

    return (points.select("fingerprint").mapInArrow(to_shards, "shard int, fingerprint long, guest boolean")
            .groupBy("shard").applyInArrow(within_shard, "a long, b long"))


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bits = b"".join(fingerprint(text.as_py()) for text in batch.column(1))
        yield pa.record_batch([batch.column(0), pa.array(np.frombuffer(bits, ">i8").astype(np.int64))],
                              ["doc_id", "fingerprint"])


def similar_documents(docs: DataFrame, reach: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``reach`` bits.

    ``docs`` has doc_id and text; other columns are ignored. Returns for each row doc_id, fingerprint
    (16 hexadecimal digits) and component_id, the smallest doc_id of its group.

    Texts without words, nulls included, have the fingerprint zero and are linked like any other. Rows that
    repeat a doc_id count each with its own text. A row without doc_id gets its group's id, null if the group has none.
    """
    signed = stored(docs.select(F.col("doc_id").cast("long"), utf8()).mapInArrow(_sign, "doc_id long, fingerprint long"))
    points = stored(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    groups = components(stored(close_links(points, reach))).withColumnRenamed("id", "fingerprint")
    grouped = points.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    tops = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = grouped.join(tops, "component").select("fingerprint", "component_id")
    return (signed.join(named, "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))
