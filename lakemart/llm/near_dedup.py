"""Near-duplicate documents by an LSH forest over MinHash signatures.

Documents are sets of five-word shingles. Equal sets are folded into one member
first. A signature is cut into several paths; each path gives one sorted order,
and documents that stand next to each other with a long enough common prefix
are candidates: in a crowded region of an order neighbours agree to a greater
depth, in a sparse one the least depth is enough. Candidates are confirmed on
the full shingle sets, so sketches never decide a link.

Regions whose members the neighbours did not join into one component are then
finished exactly: their members are compared wherever their rarest shingles
allow the threshold to be met at all.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemart.llm.components import components, joined
from lakemart.llm.shingles import mix, shingle_sets
from lakemart.llm.tables import map_batches, stored, utf8

ORDERS = 14        # sorted orders of the forest
DEPTH = 8          # hashes on a path
LEAST_DEPTH = 4    # hashes two neighbours must share to be candidates
HASH_BYTES = 4

_rng = np.random.default_rng(7)
_FACTORS = _rng.integers(1, 2**63, (ORDERS * DEPTH, 1), dtype=np.uint64) | np.uint64(1)


def min_hashes(shingles: np.ndarray) -> bytes:
    """The signature of a non-empty set: the least value under each hash, big-endian."""
    least = np.full(len(_FACTORS), 2**64 - 1, np.uint64)
    for i in range(0, len(shingles), 4096):
        np.minimum(least, (shingles[None, i:i + 4096] * _FACTORS).min(axis=1), out=least)
    return (mix(least) >> np.uint64(32)).astype(">u4").tobytes()


def _signatures(batch: pa.RecordBatch) -> pa.RecordBatch:
    ids, sizes, keys, paths = batch.column(0), [], [], []
    for s in shingle_sets(batch.column(1).to_pylist()):
        sizes.append(len(s))
        keys.append(np.array([s.sum(), np.bitwise_xor.reduce(mix(s))], np.uint64).tobytes() if len(s) else None)
        paths.append(min_hashes(s) if len(s) else None)
    return pa.record_batch([ids, pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                            pa.array(paths, pa.binary())], ["doc_id", "n_shingles", "set_key", "paths"])


def _neighbours(batches):
    """Pair each row with the one before it; hand on the first and last row for the seams."""
    before = None
    width = LEAST_DEPTH * HASH_BYTES
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        order, path, ids, size = (c.to_pylist() for c in batch.columns)
        here = list(zip(order, path, ids, size))
        rows = []
        if before is None:
            rows.append((None, None, *here[0]))
        for x, y in zip([before, *here] if before else here, here if before else here[1:]):
            if x[0] == y[0] and x[1][:width] == y[1][:width]:
                rows.append((x[2], y[2], None, None, None, None))
        before = last = here[-1]
        yield _seam_batch(rows)
    if last:
        yield _seam_batch([(None, None, *last)])


def _seam_batch(rows) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.int64(), pa.int64())
    return pa.record_batch([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)],
                           ["a", "b", "tree", "path", "id", "size"])


def forest(members: DataFrame) -> DataFrame:
    """One row for each member and order: (tree, path, id, size)."""
    span = DEPTH * HASH_BYTES
    paths = F.array(*[F.substring("paths", i * span + 1, span) for i in range(ORDERS)])
    return members.select(F.posexplode(paths).alias("tree", "path"), "id", "size")


def neighbour_pairs(trees: DataFrame) -> DataFrame:
    """Distinct pairs (a, b) that are neighbours in some order with a long enough common prefix."""
    found = stored(trees.repartitionByRange("tree", "path", "id").sortWithinPartitions("tree", "path", "id")
                   .mapInArrow(_neighbours, "a long, b long, tree int, path binary, id long, size long"))
    # two rows a partition at most: neighbours that a partition's end has parted
    seams = found.where("id is not null").select("tree", "path", "id").distinct()
    along = Window.orderBy("tree", "path", "id")
    region = F.struct("tree", F.substring("path", 1, LEAST_DEPTH * HASH_BYTES))
    parted = (seams.select(F.lag("id").over(along).alias("a"), F.col("id").alias("b"),
                           (F.lag(region).over(along) == region).alias("same")).where("same"))
    return (found.where("a is not null").select("a", "b").union(parted.select("a", "b"))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Keep the pairs whose shingle sets overlap by at least ``percent`` of their union."""
    def check(batch: pa.RecordBatch) -> pa.RecordBatch:
        left, right = (shingle_sets(batch.column(i).to_pylist()) for i in (2, 3))
        linked = []
        for x, y in zip(left, right):
            both = len(np.intersect1d(x, y, assume_unique=True))
            linked.append(100 * both >= percent * (len(x) + len(y) - both))
        return pa.record_batch([c.filter(pa.array(linked)) for c in batch.columns[:2]], ["a", "b"])

    sides = [texts.select(F.col("id").alias(c), F.col("body").alias(f"{c}_body")) for c in "ab"]
    return map_batches(pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "a_body", "b_body"),
                       check, "a long, b long")


def rare_shingles(texts: DataFrame, percent: int) -> DataFrame:
    """The shingles that decide whether a set can reach ``percent`` with a set of another component.

    ``texts`` has (id, component, body). Each set is sorted from its rarest
    shingle on; two sets above the threshold must share one early enough in both
    lists for the rest to make up the overlap, so later ones are left out.
    Returns (id, component, size, token, place).
    """
    def tokens(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = list(shingle_sets(batch.column(2).to_pylist()))
        sizes = np.array([len(s) for s in sets])
        rows = pa.array(np.repeat(np.arange(len(sets)), sizes))
        return pa.record_batch([batch.column(0).take(rows), batch.column(1).take(rows),
                                pa.array(np.repeat(sizes, sizes).astype(np.int64)),
                                pa.array(np.concatenate(sets).view(np.int64))],
                               ["id", "component", "size", "token"])

    listed = map_batches(texts.select("id", "component", "body"), tokens,
                         "id long, component long, size long, token long")
    shared = (listed.groupBy("token").agg(F.count("*").alias("uses"), F.min("component").alias("low"),
                                          F.max("component").alias("high")).where("uses > 1"))
    return (listed.join(shared, "token", "left")
            .withColumn("place", F.row_number().over(
                Window.partitionBy("id").orderBy(F.coalesce("uses", F.lit(1)), "token")))
            .where(F.expr(f"low <> high and 100 * (size - place + 1) >= {percent} * size"))
            .select("id", "component", "size", "token", "place"))


def _reachable(percent: int) -> str:
    """Whether two sets that share a token at their places can still overlap enough."""
    return (f"(100 + {percent}) * (1 + least(x.size - x.place, y.size - y.place))"
            f" >= {percent} * (x.size + y.size)")


def central_pairs(rare: DataFrame, percent: int) -> DataFrame:
    """Pair each set with the most central set of each of its tokens: the one with fewest rarer shingles.

    In a group of edited copies that is the copy nearest to the original, to
    which most others are linked, so a few pairs per document join the group.
    """
    centre = rare.groupBy("token").agg(F.min(F.struct("place", "id", "size", "component")).alias("y")).select("token", "y.*")
    return (rare.alias("x").join(centre.alias("y"), "token")
            .where("x.component <> y.component and " + _reachable(percent))
            .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct())


def remaining_pairs(rare: DataFrame, percent: int) -> DataFrame:
    """All pairs of different components that could still reach ``percent``."""
    return (rare.alias("x").join(rare.alias("y"), F.expr(
                "x.token = y.token and x.id < y.id and x.component <> y.component and " + _reachable(percent)))
            .select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct())


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Group documents that are linked by a shingle overlap of ``percent`` or more.

    ``docs`` has doc_id and text; other columns are ignored. Returns for each row
    doc_id, n_shingles, component_id (the smallest linked doc_id) and kept (true
    for the one document of a group that stays).

    Texts without words, nulls included, have no shingles and are linked with
    nothing. Rows that share a doc_id count as one document. A row without
    doc_id is never grouped: its component_id is null and it is kept.
    """
    signed = stored(map_batches(docs.select(F.col("doc_id").cast("long"), utf8().alias("body")), _signatures,
                                "doc_id long, n_shingles long, set_key binary, paths binary"))
    members = stored(signed.where("doc_id is not null and set_key is not null").groupBy("set_key", "n_shingles")
                     .agg(F.min("doc_id").alias("id"), F.first("paths").alias("paths"))
                     .select("id", F.col("n_shingles").alias("size"), "set_key", "paths"))
    trees = forest(members)
    pairs = stored(neighbour_pairs(trees))

    def bodies(ids: DataFrame) -> DataFrame:
        return docs.select(F.col("doc_id").cast("long").alias("id"), utf8().alias("body")).join(ids, "id")

    texts = stored(bodies(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()))
    links = stored(confirmed(pairs, texts, percent))
    groups = components(links)

    regions = (trees.join(groups, "id", "left")
               .select("tree", F.substring("path", 1, LEAST_DEPTH * HASH_BYTES).alias("region"), "id",
                       F.coalesce("component", "id").alias("component")))
    open_regions = (regions.groupBy("tree", "region").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                    .where("low <> high").select("tree", "region"))
    rest = stored(regions.join(open_regions, ["tree", "region"]).select("id", "component").distinct())
    rare = stored(rare_shingles(texts.join(rest, "id"), percent))
    for pairs_of in (central_pairs, remaining_pairs):
        more = stored(confirmed(pairs_of(rare, percent), texts, percent))
        if not more.isEmpty():
            tops = rare.select("id", "component").distinct()
            sides = [tops.select(F.col("id").alias(c), F.col("component").alias(f"{c}_top")) for c in "ab"]
            groups = joined(groups, more.join(sides[0], "a").join(sides[1], "b")
                            .select(F.col("a_top").alias("a"), F.col("b_top").alias("b")))
            rare = stored(rare.drop("component").join(groups, "id", "left")
                          .withColumn("component", F.coalesce("component", "id")))

    sets = members.join(groups, "id", "left").select(
        "set_key", F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))
    own = F.coalesce("component_id", "doc_id")
    return (signed.drop("paths").join(sets, ["set_key", "n_shingles"], "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), own).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
