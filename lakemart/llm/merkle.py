"""Document fingerprints: Merkle trees over sections, paragraphs and phrases.

A line is a paragraph, eight paragraphs are a section, and the leaves of a
paragraph are phrases of up to eight words. Every node is the hash of its
children, so equal roots mean equal texts, and where two trees differ only the
differing branches need a look.

A fingerprint is a string of three parts: the root, the sections, and short
codes of the leaves, ``root|section.section|leaf.leaf,leaf``; commas part
paragraphs. It is built from SQL functions alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemart.llm.tables import stored

PHRASE = r"\s*+(?:\S++\s*+){1,8}+|\s++"
SECTION = 8
CODE = 6  # hexadecimal digits of a leaf or section in the listing


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add the fingerprint of a text column. Null counts as empty."""
    lines = F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)
    leaves = F.transform(lines, lambda line: F.transform(F.regexp_extract_all(line, F.lit(PHRASE), F.lit(0)), F.md5))
    df = df.withColumn("_leaves", leaves)
    df = df.withColumn("_paragraphs", F.transform("_leaves", lambda p: F.md5(F.array_join(p, ""))))
    last = F.floor((F.size("_paragraphs") - 1) / SECTION).cast("int")
    df = df.withColumn("_sections", F.transform(
        F.sequence(F.lit(0), last),
        lambda i: F.md5(F.array_join(F.slice("_paragraphs", i * SECTION + 1, F.lit(SECTION)), ""))))
    codes = F.array_join(F.transform("_leaves", lambda p: F.array_join(
        F.transform(p, lambda x: F.substring(x, 1, CODE)), ".")), ",")
    root = F.sha2(F.array_join("_sections", ""), 256)
    sections = F.array_join(F.transform("_sections", lambda x: F.substring(x, 1, CODE)), ".")
    return df.withColumn(name, F.concat_ws("|", root, sections, codes)).drop("_leaves", "_paragraphs", "_sections")


def likeness(a: str, b: str) -> Column:
    """Share of distinct phrases that two fingerprints have in common, from 0 to 1 (equal texts)."""
    x, y = (F.array_distinct(F.split(F.substring_index(c, "|", -1), "[.,]")) for c in (a, b))
    shared = 2.0 * F.size(F.array_intersect(x, y)) / (F.size(x) + F.size(y))
    same = F.substring_index(a, "|", 1) == F.substring_index(b, "|", 1)
    return F.when(same, 1.0).otherwise(shared)


def changed_sections(a: str, b: str) -> Column:
    """Numbers, from 0, of the sections in which two fingerprinted texts differ."""
    x, y = (F.split(F.split(F.col(c), r"\|")[1], r"\.") for c in (a, b))
    numbers = F.sequence(F.lit(0), F.greatest(F.size(x), F.size(y)) - 1)
    return F.filter(numbers, lambda i: ~F.get(x, i).eqNullSafe(F.get(y, i)))


def following_ids(docs: DataFrame) -> DataFrame:
    """For each doc_id the next smaller one, and for the smallest the largest: (doc_id, next_id).

    Ids are sorted by ranges, one task each; only the ends of the ranges are then put in one order.
    """
    ids = stored(docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
                 .repartitionByRange("doc_id").withColumn("range", F.spark_partition_id()))
    inside = ids.withColumn("next_id", F.lag("doc_id").over(Window.partitionBy("range").orderBy("doc_id")))
    ends = ids.groupBy("range").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    along = Window.orderBy("range")
    seams = ends.select(F.col("low").alias("doc_id"), F.coalesce(
        F.lag("high").over(along), F.max("high").over(along.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    ).alias("seam_id"))
    return inside.join(F.broadcast(seams), "doc_id", "left").select(
        "doc_id", F.coalesce("next_id", "seam_id").alias("next_id"))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text and an edited version of it, and compare.

    The edit replaces the last half of the characters by the first ones of the
    next document in descending order of doc_id (the largest follows the smallest).
    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, and the
    likeness of the fingerprint to the edited text's (near_edited) and to the next
    document's (near_next).

    Null texts count as empty. Where several rows share a doc_id, each is compared
    with the same next document, whose least text counts. A row without doc_id has
    no next document: nothing replaces its last half, and near_next is null.
    """
    def clean(rows: DataFrame) -> DataFrame:
        return rows.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))

    texts = clean(docs)
    order = stored(following_ids(docs))
    half = stored(texts.groupBy("doc_id").agg(F.max(F.floor(F.length("text") / 2)).cast("int").alias("half"))
                  .join(order, "doc_id").select(F.col("doc_id").alias("for_id"), "half", F.col("next_id").alias("doc_id")))
    # whole texts move once, by doc_id: both sides of the last join start from the same exchange, which
    # Spark only recognises as the same while it holds plain columns
    placed = clean(docs.where("doc_id is not null").select("doc_id", "text").repartition("doc_id"))
    following = with_fingerprint(placed.join(half, "doc_id"), "text", "next_fingerprint").select(
        F.col("for_id").alias("doc_id"), F.struct(F.expr("substring(text, 1, half)").alias("head"), "next_fingerprint").alias("next"))
    following = following.groupBy("doc_id").agg(F.min("next").alias("next"))

    def own(rows: DataFrame) -> DataFrame:
        return (with_fingerprint(rows, "text", "fingerprint").withColumn("n_chars", F.length("text").cast("long"))
                .withColumn("half", F.floor(F.col("n_chars") / 2).cast("int"))
                .select("doc_id", "n_chars", "half", "fingerprint", F.expr("substring(text, 1, int(n_chars) - half)").alias("kept")))

    alone = own(texts.where("doc_id is null")).withColumn("next", F.lit(None).cast(following.schema["next"].dataType))
    rows = own(placed).join(following, "doc_id", "left").unionByName(alone).select(
        "doc_id", "n_chars", "fingerprint", F.col("next.next_fingerprint").alias("next_fingerprint"),
        F.expr("concat(kept, coalesce(substring(next.head, 1, half), ''))").alias("edited"))
    rows = with_fingerprint(rows.withColumn("edited_sha256", F.sha2("edited", 256)), "edited", "edited_fingerprint")
    return rows.select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                       likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
                       likeness("fingerprint", "next_fingerprint").alias("near_next"))
