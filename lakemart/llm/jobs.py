"""Corpus jobs over the tables of a source folder, each a function of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.llm import (licenses, line_dedup, merkle, near_dedup, packing, pieces, pii, quality, simhash,
                          toxicity, vector_search)
from lakemart.sources.tables import read_table

GOOD_ENOUGH = 0.3   # quality score from which a document is kept


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth vector the 20 others with the highest integer inner product."""
    return vector_search.top_k(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; predicted is 1 from a score of 0.5 on."""
    docs = read_table(spark, folder, "documents")
    model = toxicity.fit(docs, read_table(spark, folder, "labels"))
    return (docs.select("doc_id", quality.held_out().alias("held_out"), toxicity.score(model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, without passages that an earlier one holds."""
    return line_dedup.drop_repeated_lines(read_table(spark, folder, "documents"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle fingerprints of all documents, compared with an edited version and the next document."""
    return merkle.compare_with_edits(read_table(spark, folder, "documents"))


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of several lengths."""
    return packing.pack(read_table(spark, folder, "documents"))


def license_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices and texts in every document."""
    return licenses.scan_licenses(read_table(spark, folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as ids of tokenizer pieces, checked by decoding them."""
    return pieces.encode_texts(read_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose five-word shingles overlap by 85 percent or more."""
    return near_dedup.near_duplicates(read_table(spark, folder, "documents"), percent=85)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; predicted is 1 from a score of 0.3 on."""
    docs = read_table(spark, folder, "documents")
    model = quality.fit(docs, read_table(spark, folder, "labels"))
    return (docs.select("doc_id", quality.held_out().alias("held_out"), quality.score(model).alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD_ENOUGH).cast("int")))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the exact formats, and all spans.

    The counts and the digest cover the exact formats; spans also lists what the trees accept.
    """
    found = pii.find_pii(read_table(spark, folder, "documents"))

    def count(kind: str):
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(F.col("id").alias("doc_id"), *[count(k) for k in pii.KINDS],
                        F.sha2(pii.listed("base"), 256).alias("base_sha256"), pii.listed("spans").alias("spans"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are linked by steps of two bits or fewer."""
    return simhash.similar_documents(read_table(spark, folder, "documents"))
