"""Turn raw documents into packed training sequences.

Each stage takes (spark, docs, folder), where docs are the documents that the
stage before kept and folder holds the source tables, and returns a DataFrame.
All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.llm import line_dedup, near_dedup, packing, pii, quality
from lakemart.llm.jobs import GOOD_ENOUGH
from lakemart.session import run_dir
from lakemart.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.fit(docs, read_table(spark, folder, "labels"))
    return docs.where(quality.score(model) >= GOOD_ENOUGH)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete passages that an earlier document holds."""
    return line_dedup.drop_repeated_lines(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    gone = near_dedup.near_duplicates(docs, percent=80).where(~F.col("kept")).select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind."""
    return pii.mask_pii(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("repeated_lines", drop_repeated_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder.

    Each stage's result is written to the shared folder and read again, so a stage never repeats the work before it.
    """
    docs, out = read_table(spark, folder, "documents"), run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
