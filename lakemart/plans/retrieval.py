"""Text retrieval over the review corpus: chunking, embeddings, an index,
BM25 keyword search, context assembly and question answering.

Everything is a join between a table of questions and a table of documents;
no document set is gathered in one place. Keyword search restricts the
exploded document terms to the query terms with a broadcast semi-join before
any shuffle, and the per-query top-k is a window group limit, applied before
and after the shuffle, so a query matching most documents is not funnelled
whole into one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.feature import HashingTF, Normalizer, RegexTokenizer
from pyspark.ml.functions import predict_batch_udf, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakemart.functions.chunking import recursive_split
from lakemart.functions.text import TOKEN_PATTERN
from lakemart.plans.keyword_index import DOC_KEYS, bm25_top_k, build_keyword_index, search_keyword_index
from lakemart.plans.operations import column_catalog, schema_documents
from lakemart.session import run_dir
from lakemart.sources.tables import Tables

# Sample keyword queries over the reviews (id, text).
SAMPLE_QUERIES = (
    ("q1", "late delivery"),
    ("q2", "produto chegou quebrado"),
    ("q3", "wrong color size"),
)
NO_ANSWER = "No answer found."


def review_documents(reviews: DataFrame) -> DataFrame:
    """Distinct (review_id, order_id, text) of reviews with a message."""
    return (reviews.where(F.col("review_comment_message").isNotNull())
            .select(*DOC_KEYS, F.col("review_comment_message").alias("text"))
            .dropDuplicates())


def query_table(spark: SparkSession, queries: Sequence[tuple[str, str]] = SAMPLE_QUERIES) -> DataFrame:
    return spark.createDataFrame(list(queries), "query_id string, text string")


# -- chunking ------------------------------------------------------------------------------
def chunk_fixed(docs: DataFrame, size: int = 500, overlap: int = 50,
                keys: Sequence[str] = DOC_KEYS) -> DataFrame:
    """Fixed-width chunks: chunk i is code points [i*(size-overlap), ... + size).

    Chunk i exists for i = 0 and whenever i*(size-overlap) + overlap < length,
    so chunks cover the text and neighbours share ``overlap`` code points.
    Pure column expressions (``sequence`` + ``posexplode``), no Python.
    """
    step = size - overlap
    n = F.length("text")
    count = F.when(n <= overlap, F.lit(1)).otherwise(
        F.ceil((n - F.lit(overlap)) / F.lit(step)).cast("int"))
    exploded = docs.select(*keys, "text",
                           F.explode(F.sequence(F.lit(0), count - 1)).alias("chunk_no"))
    return exploded.select(*keys, F.col("chunk_no").cast("int"),
                           F.expr(f"substring(text, chunk_no * {step} + 1, {size})").alias("text"))


def chunk_recursive(docs: DataFrame, size: int = 500, overlap: int = 50,
                    keys: Sequence[str] = DOC_KEYS) -> DataFrame:
    """Chunks split on paragraph, line, word, then character boundaries.

    The splitter runs per text in an Arrow-batched pandas UDF; Spark spreads
    the texts over tasks. Chunks hold at most ``size`` characters.
    """
    @F.pandas_udf(T.ArrayType(T.StringType()))
    def split(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: recursive_split(t, size, overlap))

    return docs.select(*keys, F.posexplode(split("text")).alias("chunk_no", "text")) \
        .select(*keys, F.col("chunk_no").cast("int"), "text")


# -- embeddings ----------------------------------------------------------------------------
Encoder = Callable[[list[str]], np.ndarray]


def embed_text(df: DataFrame, text_col: str = "text", encoder: Encoder | None = None,
               dim: int = 256, out: str = "embedding",
               encoder_factory: Callable[[], Encoder] | None = None,
               batch_size: int = 64) -> DataFrame:
    """Add a float vector per text.

    A caller's model runs through ``predict_batch_udf``: ``encoder_factory``
    (or a plain ``encoder``) is turned into the model once per Python worker
    and fed fixed-size batches of texts, returning an array of shape (n, d).
    The default is a lexical encoder on the JVM: letter/digit tokens hashed
    into ``dim`` buckets, L2-normalised.
    """
    if encoder is None and encoder_factory is None:
        pipe = Pipeline(stages=[
            RegexTokenizer(inputCol=text_col, outputCol="__tok", pattern=TOKEN_PATTERN, gaps=False),
            HashingTF(inputCol="__tok", outputCol="__tf", numFeatures=dim),
            Normalizer(inputCol="__tf", outputCol="__vec", p=2.0),
        ])
        model = pipe.fit(df.limit(0))
        return model.transform(df).withColumn(out, vector_to_array("__vec", "float32")) \
            .drop("__tok", "__tf", "__vec")

    factory = encoder_factory or (lambda: encoder)

    def make_predict_fn():
        model = factory()

        def predict(texts: np.ndarray) -> np.ndarray:
            return np.asarray(model([str(t) for t in texts]), dtype=np.float32)
        return predict

    encode = predict_batch_udf(make_predict_fn, return_type=T.ArrayType(T.FloatType()),
                               batch_size=batch_size)
    return df.withColumn(out, encode(F.coalesce(F.col(text_col), F.lit(""))))


def build_index(docs: DataFrame, path: str, encoder: Encoder | None = None,
                size: int = 500, overlap: int = 50,
                encoder_factory: Callable[[], Encoder] | None = None,
                mode: str = "errorifexists") -> DataFrame:
    """Chunk, embed and persist the corpus as Parquet; returns the stored index.

    An existing index at ``path`` is kept (the write fails) unless ``mode`` says otherwise.
    """
    chunks = chunk_recursive(docs, size, overlap)
    embed_text(chunks, encoder=encoder, encoder_factory=encoder_factory) \
        .write.mode(mode).parquet(path)
    return docs.sparkSession.read.parquet(path)


# -- vector search -----------------------------------------------------------------------------
def vector_top_k(queries: DataFrame, index: DataFrame, k: int = 4, metric: str = "l2",
                 keys: Sequence[str] = ("review_id", "order_id", "chunk_no"),
                 max_block: int = 2048) -> DataFrame:
    """Exact ``k`` nearest index rows per query by embedding.

    ``queries`` has ``query_id, embedding``; ``index`` has ``keys..., embedding``.
    Both sides are dealt into blocks of about ``max_block`` rows by a hash of their keys.
    Each block of queries meets each block of the index in a task of its own, which scores
    them with one matrix product and passes on ``k`` rows per query; a window group limit
    picks the best of those. ``metric`` is ``l2`` (ascending distance) or ``dot``
    (descending similarity); ties by keys.
    """
    keys = list(keys)
    key_schema = ", ".join(f"{c} {index.schema[c].dataType.simpleString()}" for c in keys)

    def dealt(rows: DataFrame, by: Sequence[str], own: str, other: str, blocks: int, others: int) -> DataFrame:
        return (rows.select(*by, "embedding", F.pmod(F.xxhash64(*by), F.lit(blocks)).alias(own))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long")))))

    n, m = (max(1, -(-side.count() // max_block)) for side in (queries, index))
    asked = dealt(queries, ["query_id"], "query_block", "index_block", n, m).groupBy("query_block", "index_block")
    rows = dealt(index, keys, "index_block", "query_block", m, n).groupBy("query_block", "index_block")
    found = asked.cogroup(rows).applyInPandas(block_scorer(keys, k, metric), f"query_id string, {key_schema}, score double")
    return best_k(found, keys, k, metric)


def block_scorer(keys: Sequence[str], k: int, metric: str) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """A function that scores a block of queries against a block of rows and passes on ``k`` rows per query."""
    def score(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or rows.empty:
            return pd.DataFrame(columns=["query_id", *keys, "score"])
        rows = rows.sort_values(keys, ignore_index=True)
        x, q = (np.stack(side["embedding"].to_list()).astype(np.float64) for side in (rows, asked))
        values = np.round(q @ x.T, 12)   # equal scores tie in every block
        if metric == "l2":
            squares = (q * q).sum(1)[:, None] + (x * x).sum(1)[None, :] - 2 * (q @ x.T)
            values = np.sqrt(np.maximum(np.round(squares, 12), 0.0))
        order = values if metric == "l2" else -values
        last = np.partition(order, min(k, len(rows)) - 1, axis=1)[:, min(k, len(rows)) - 1]
        best = []
        for line, bound in zip(order, last):
            near = np.flatnonzero(line <= bound)
            best.append(near[np.argsort(line[near], kind="stable")][:k])
        picked = rows.loc[np.concatenate(best), keys].reset_index(drop=True)
        picked.insert(0, "query_id", np.repeat(asked["query_id"].to_numpy(), [len(b) for b in best]))
        picked["score"] = np.concatenate([line[b] for line, b in zip(values, best)])
        return picked

    return score


def best_k(found: DataFrame, keys: Sequence[str], k: int, metric: str) -> DataFrame:
    """The ``k`` best of the rows that blocks passed on for each query, ties by keys."""
    primary = F.asc("score") if metric == "l2" else F.desc("score")
    w = Window.partitionBy("query_id").orderBy(primary, *[F.asc(c) for c in keys])
    return (found.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k).select("query_id", "rank", *keys, "score"))


# -- keyword search --------------------------------------------------------------------------
def assemble_context(hits: DataFrame, docs: DataFrame, max_rank: int = 4,
                     keys: Sequence[str] = DOC_KEYS) -> DataFrame:
    """Per query: the texts of its top hits in rank order, joined by a newline."""
    top = hits.where(F.col("rank") <= max_rank).join(docs.withColumn("document", F.xxhash64("text")), [*keys, "document"])
    texts = F.transform(F.array_sort(F.collect_list(F.struct("rank", "text"))),
                        lambda x: x["text"])
    return top.groupBy("query_id").agg(F.array_join(texts, "\n").alias("context"))


# -- question answering ----------------------------------------------------------------------
Generator = Callable[[str, str], str]
PROMPT_TEMPLATE = "Use the context to answer.\nContext:\n%s\nQuestion: %s\nAnswer:"


def first_line_answer(prompt: str, context: str) -> str:
    """Offline extractive generator: the first line of the retrieved context."""
    return context.split("\n", 1)[0].strip()


def fill_template(df: DataFrame, template: str = PROMPT_TEMPLATE) -> DataFrame:
    """Fill ``%s`` slots of ``template`` with each row's context and question."""
    return df.withColumn("prompt", F.format_string(template, F.coalesce("context", F.lit("")),
                                                   F.col("question")))


def generated(prompts: DataFrame, generate: Generator, needs_context: bool = True) -> DataFrame:
    """Add ``answer`` and ``error`` to rows with ``prompt`` and ``context``.

    ``generate(prompt, context)`` runs in an Arrow-batched UDF. An empty answer gets the
    fixed fallback, as does an empty context where one is needed; an exception is kept in
    the ``error`` of its own row instead of failing the job.
    """
    def one(prompt: str, context: str | None) -> tuple[str, str | None]:
        if needs_context and not (context or "").strip():
            return NO_ANSWER, None
        try:
            answer = generate(prompt, context)
        except Exception as exc:
            return NO_ANSWER, f"{type(exc).__name__}: {exc}"
        return (answer if answer and answer.strip() else NO_ANSWER), None

    @F.pandas_udf("answer string, error string")
    def run(prompt: pd.Series, context: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([one(p, c) for p, c in zip(prompt, context)], columns=["answer", "error"])

    return prompts.withColumn("__r", run("prompt", "context")).select("*", "__r.answer", "__r.error").drop("__r")


def answer_questions(questions: DataFrame, docs: DataFrame,
                     generate: Generator = first_line_answer, k: int = 4, index: str | None = None) -> DataFrame:
    """Retrieve by keywords, assemble context, prompt and generate an answer per question.

    ``index`` is the path of the documents' keyword index, if there is one.
    """
    asked = questions.select("query_id", "text")
    hits = search_keyword_index(docs.sparkSession, index, asked, k=k) if index else bm25_top_k(docs, asked, k=k)
    ctx = assemble_context(hits, docs, max_rank=k)
    asked = questions.select("query_id", F.col("text").alias("question")) \
        .join(ctx, "query_id", "left")
    return generated(fill_template(asked), generate).select("query_id", "question", "context", "answer", "error")


def second_line_answer(prompt: str, context: str) -> str:
    """Offline stand-in for a model that writes SQL: names the closest table."""
    return prompt.split("\n")[1]


def answer_tickets(tickets: DataFrame, documents: DataFrame, generate: Generator = second_line_answer,
                   k: int = 4) -> DataFrame:
    """Answer each ticket with a summary from the ``k`` schema documents closest to it by embedding.

    ``documents`` has ``table_name, document``. Only similarities above 0 count, so a context can be empty.
    """
    asked = tickets.where(F.col("summary").isNotNull()).select("key", "summary").distinct()
    questions = embed_text(asked.select("summary").distinct(), "summary").select(F.col("summary").alias("query_id"), "embedding")
    hits = (vector_top_k(questions, embed_text(documents, "document"), k=k, metric="dot", keys=["table_name"])
            .where(F.col("score") > 0).join(documents, "table_name"))
    texts = F.transform(F.array_sort(F.collect_list(F.struct("rank", "document"))), lambda x: x["document"])
    context = hits.groupBy(F.col("query_id").alias("summary")).agg(F.array_join(texts, "\n").alias("context"))
    prompts = asked.join(context, "summary", "left").select("key", F.coalesce("context", F.lit("")).alias("context"), "summary")
    prompts = prompts.select("key", "context", F.concat(F.lit("Schema:\n"), "context", F.lit("\nQuestion: "), "summary",
                                                        F.lit("\nSQL:")).alias("prompt"))
    return generated(prompts, generate, needs_context=False).select("key", "prompt", "answer")


# -- jobs --------------------------------------------------------------------------------------
def _docs(spark: SparkSession, source_dir: str) -> DataFrame:
    return review_documents(Tables(spark, source_dir).order_reviews)


def review_chunks_fixed_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return chunk_fixed(_docs(spark, source_dir))


def review_chunks_recursive_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return chunk_recursive(_docs(spark, source_dir))


def review_embeddings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return embed_text(chunk_recursive(_docs(spark, source_dir)))


def review_index_build_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_index(_docs(spark, source_dir), f"{run_dir(spark, 'review_index')}/index")


def review_vector_search_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the review index, cut it into cells, embed the sample questions alike, search the cells."""
    from lakemart.plans.vector_cells import build_cells, search_cells
    folder = run_dir(spark, "review_index")
    index = build_index(_docs(spark, source_dir), f"{folder}/index")
    cells = build_cells(index, f"{folder}/cells")
    return search_cells(spark, cells, embed_text(query_table(spark)).select("query_id", "embedding"), k=4)


def _keyword_index(spark: SparkSession, docs: DataFrame) -> str:
    return build_keyword_index(docs, f"{run_dir(spark, 'review_keywords')}/index")


def review_bm25_search_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the keyword index of the reviews and search it with the sample queries."""
    index = _keyword_index(spark, _docs(spark, source_dir))
    return search_keyword_index(spark, index, query_table(spark)).drop("document")


def assemble_context_job(spark: SparkSession, source_dir: str) -> DataFrame:
    docs = _docs(spark, source_dir)
    return assemble_context(search_keyword_index(spark, _keyword_index(spark, docs), query_table(spark)), docs)


def answer_questions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    docs = _docs(spark, source_dir)
    return answer_questions(query_table(spark), docs, index=_keyword_index(spark, docs))


def ticket_answers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    documents = schema_documents(column_catalog(spark, source_dir))
    return answer_tickets(Tables(spark, source_dir).support_tickets, documents)
