"""Keyword search by BM25, over documents at hand or over a stored inverted index.

The index holds one posting per term and document, cut into parts by a hash of the term and sorted by
term within a part. A search reads the parts of its terms, and Parquet statistics skip what lies between
them, so its cost follows the postings of the asked terms, not the size of the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemart.functions.text import tokens
from lakemart.operators.scalars import with_scalars

DOC_KEYS = ["review_id", "order_id"]
DOCUMENTS_PER_PART = 200_000


def _tokenised(docs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct documents with their tokens; ``document`` is the hash of the text, which tells apart two texts under the same keys."""
    return docs.withColumn("document", F.xxhash64("text")).select(*keys, "document", tokens(F.col("text")).alias("tokens"))


def _statistics(toks: DataFrame) -> DataFrame:
    return toks.agg(F.count("*").alias("corpus_size"), F.avg(F.size("tokens")).alias("mean_length"))


def _postings(toks: DataFrame, keys: Sequence[str], wanted: DataFrame | None = None) -> DataFrame:
    """One row per document and term: frequency, document length, and the number of documents with the term."""
    terms = toks.select(*keys, "document", F.size("tokens").alias("length"), F.explode("tokens").alias("term"))
    if wanted is not None:
        terms = terms.join(wanted, "term", "left_semi")
    counted = terms.groupBy(*keys, "document", "length", "term").agg(F.count("*").alias("frequency"))
    return counted.join(counted.groupBy("term").agg(F.count("*").alias("documents")), "term")


def _query_terms(queries: DataFrame) -> DataFrame:
    return queries.select("query_id", F.explode(F.array_distinct(tokens(F.col("text")))).alias("term")).distinct()


def _ranked(postings: DataFrame, statistics: DataFrame, terms: DataFrame, keys: Sequence[str],
            k: int, k1: float, b: float) -> DataFrame:
    n, d, tf = F.col("corpus_size"), F.col("documents"), F.col("frequency")
    idf = F.log(F.lit(1.0) + (n - d + 0.5) / (d + 0.5))
    norm = F.lit(k1) * (F.lit(1 - b) + F.lit(b) * F.col("length") / F.col("mean_length"))
    scored = (with_scalars(postings, statistics).join(terms, "term").withColumn("part_score", idf * tf * F.lit(k1 + 1) / (tf + norm))
              .groupBy("query_id", *keys, "document").agg(F.sum("part_score").alias("score")).where(F.col("score") > 0))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), *[F.asc(c) for c in [*keys, "document"]])
    return (scored.withColumn("rank", F.row_number().over(best).cast("int")).where(F.col("rank") <= k)
            .select("query_id", "rank", *keys, "document", "score"))


def bm25_top_k(docs: DataFrame, queries: DataFrame, k: int = 10, k1: float = 1.2, b: float = 0.75,
               keys: Sequence[str] = DOC_KEYS) -> DataFrame:
    """Okapi BM25 (Robertson and Zaragoza, 2009): the ``k`` best documents per query.

    score = sum over distinct query tokens t of idf(t) * tf * (k1 + 1) /
    (tf + k1 * (1 - b + b * len / avglen)), idf = ln(1 + (N - df + 0.5) / (df + 0.5)).
    Only documents with score > 0 rank; ties by the document keys. For repeated searches of
    the same documents, store an index.
    """
    toks, terms = _tokenised(docs, keys), _query_terms(queries)
    return _ranked(_postings(toks, keys, terms.select("term").distinct()), _statistics(toks), terms, keys, k, k1, b)


def build_keyword_index(docs: DataFrame, path: str, keys: Sequence[str] = DOC_KEYS, mode: str = "errorifexists",
                        documents_per_part: int = DOCUMENTS_PER_PART) -> str:
    """Store the inverted index of distinct documents (keys and text) under ``path``; returns the path.

    An index that exists is kept (the write fails) unless ``mode`` says otherwise.
    """
    toks = _tokenised(docs, keys)
    postings = _postings(toks, keys)
    parts = F.greatest(F.lit(1), F.ceil(F.col("corpus_size") / documents_per_part)).cast("int")
    statistics = _statistics(toks).withColumns({"parts": parts, "schema": F.lit(f"{_ddl(postings)}, part int")})
    statistics.write.mode(mode).parquet(f"{path}/statistics")
    parts = docs.sparkSession.read.parquet(f"{path}/statistics").first()["parts"]
    (postings.withColumn("part", _part(parts)).hint("rebalance", "part").sortWithinPartitions("part", "term")
     .write.mode(mode).partitionBy("part").parquet(f"{path}/postings"))
    return path


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in df.dtypes)


def _part(parts: int):
    return F.pmod(F.xxhash64("term"), F.lit(parts)).cast("int")


def search_keyword_index(spark: SparkSession, path: str, queries: DataFrame, k: int = 10, k1: float = 1.2, b: float = 0.75,
                         keys: Sequence[str] = DOC_KEYS) -> DataFrame:
    """The same result as :func:`bm25_top_k`, from the postings of the asked terms alone."""
    statistics = spark.read.parquet(f"{path}/statistics")
    terms = _query_terms(queries)
    facts = statistics.first()
    asked = [r.part for r in terms.select(_part(facts["parts"]).alias("part")).distinct().collect()]   # at most all parts
    found = _in_parts(spark.read.schema(facts["schema"]).parquet(f"{path}/postings"), asked, terms)
    return _ranked(found, statistics.select("corpus_size", "mean_length"), terms, keys, k, k1, b)


def _in_parts(postings: DataFrame, parts: Sequence[int], terms: DataFrame) -> DataFrame:
    """The postings that can match: in the parts of the terms, from the first asked term to the last."""
    span = terms.agg(F.min("term").alias("low"), F.max("term").alias("high")).first()
    return postings.where(F.col("part").isin(list(parts)) & F.col("term").between(F.lit(span.low), F.lit(span.high))).drop("part")
