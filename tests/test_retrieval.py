import math
import re
from collections import Counter

import pytest

from lakemart.functions.chunking import chunk_spans, recursive_split
from lakemart.plans import retrieval as rt
from lakemart.plans import retrieval_sql
from lakemart.sources.tables import Tables
from tests.oracle import assert_same, duck

TOKEN = re.compile(r"[^\W_]+")


@pytest.fixture(scope="module")
def docs(spark, sf01):
    return rt.review_documents(Tables(spark, sf01).order_reviews).cache()


def test_fixed_chunks_match_sql(spark, sf01, docs):
    assert_same(rt.chunk_fixed(docs), duck(sf01, ["order_reviews"]),
                retrieval_sql.REVIEW_CHUNKS_FIXED_SQL)


def test_fixed_chunks_cover_and_overlap(spark):
    # made-up texts for the test, including an empty one and multi-byte characters
    texts = ["", "a" * 50, "é" * 500, "x" * 501 + "ü" * 949]
    df = spark.createDataFrame([(str(i), "o", t) for i, t in enumerate(texts)],
                               "review_id string, order_id string, text string")
    got = {}
    for r in rt.chunk_fixed(df).collect():
        got.setdefault(int(r.review_id), []).append((r.chunk_no, r.text))
    for i, t in enumerate(texts):
        chunks = [c for _, c in sorted(got[i])]
        rebuilt = chunks[0] + "".join(c[50:] for c in chunks[1:])
        assert rebuilt == t
        assert all(len(c) <= 500 for c in chunks)


def test_recursive_chunks_are_bounded(spark, docs):
    out = rt.chunk_recursive(docs).collect()
    assert out and all(len(r.text) <= 500 for r in out)
    assert recursive_split("", 500, 50) == []


def _bm25_brute(docs, queries, k=10):
    toks = {(r.review_id, r.order_id): [t.lower() for t in TOKEN.findall(r.text.lower())]
            for r in docs}
    n = len(toks)
    avg = sum(len(v) for v in toks.values()) / n
    df = Counter(t for v in toks.values() for t in set(v))
    out = {}
    for qid, text in queries:
        terms = set(TOKEN.findall(text.lower()))
        scores = []
        for key, v in toks.items():
            tf = Counter(v)
            s = sum(math.log(1 + (n - df[t] + 0.5) / (df[t] + 0.5)) * tf[t] * 2.2
                    / (tf[t] + 1.2 * (0.25 + 0.75 * len(v) / avg)) for t in terms if tf[t])
            if s > 0:
                scores.append((-s, key))
        out[qid] = [(key, -s) for s, key in sorted(scores)[:k]]
    return out


def test_bm25_matches_brute_force(spark, docs):
    got = {}
    for r in rt.bm25_top_k(docs, rt.query_table(spark)).collect():
        got.setdefault(r.query_id, []).append((r.rank, (r.review_id, r.order_id), r.score))
    want = _bm25_brute(docs.collect(), rt.SAMPLE_QUERIES)
    for qid, hits in want.items():
        mine = [(key, s) for _, key, s in sorted(got.get(qid, []))]
        assert [k for k, _ in mine] == [k for k, _ in hits]
        for (_, a), (_, b) in zip(mine, hits):
            assert math.isclose(a, b, rel_tol=1e-9)


def test_context_and_answers(spark, docs):
    ctx = {r.query_id: r.context for r in
           rt.assemble_context(rt.bm25_top_k(docs, rt.query_table(spark)), docs).collect()}
    assert ctx
    # made-up questions for the test; the generator is a stub
    qs = spark.createDataFrame([("a", "late delivery"), ("b", "zzqqxx")], "query_id string, text string")

    def gen(prompt, context):
        if "late" not in prompt:
            raise RuntimeError("stub failure")
        return "stub answer"

    ans = {r.query_id: r for r in rt.answer_questions(qs, docs, gen).collect()}
    assert ans["b"].answer == rt.NO_ANSWER and ans["b"].error is None
    assert ans["a"].answer in ("stub answer", rt.NO_ANSWER)


def test_embeddings_unit_norm(spark, docs):
    rows = rt.embed_text(docs.limit(20)).select("embedding").collect()
    for r in rows:
        norm = math.sqrt(sum(x * x for x in r.embedding))
        assert norm == pytest.approx(1.0, abs=1e-5) or norm == 0.0
    custom = rt.embed_text(docs.limit(5), encoder=lambda ts: [[len(t), 1.0] for t in ts])
    assert all(len(r.embedding) == 2 for r in custom.collect())


def test_vector_top_k_matches_brute_force(spark):
    import numpy as np
    rng = np.random.default_rng(3)
    # made-up vectors for the test, with one exact duplicate to exercise ties
    vecs = rng.standard_normal((300, 8)).astype("float32")
    vecs[7] = vecs[5]
    index = spark.createDataFrame(
        [(f"r{i}", "o", 0, [float(x) for x in v]) for i, v in enumerate(vecs)],
        "review_id string, order_id string, chunk_no int, embedding array<double>").repartition(5)
    qv = rng.standard_normal((20, 8))
    qv[0] = vecs[5]
    queries = spark.createDataFrame([(f"q{j}", [float(x) for x in v]) for j, v in enumerate(qv)],
                                    "query_id string, embedding array<double>")
    for metric in ("l2", "dot"):
        got = {}
        for r in rt.vector_top_k(queries, index, k=4, metric=metric, max_block=7).collect():
            got.setdefault(r.query_id, []).append((r.rank, r.review_id))
        for j, q in enumerate(qv):
            if metric == "l2":
                s = np.sqrt(((vecs.astype("float64") - q) ** 2).sum(1))
                order = sorted(range(300), key=lambda i: (round(s[i], 9), f"r{i}"))
            else:
                s = vecs.astype("float64") @ q
                order = sorted(range(300), key=lambda i: (-round(s[i], 9), f"r{i}"))
            assert [rid for _, rid in sorted(got[f"q{j}"])] == [f"r{i}" for i in order[:4]]


def test_chunks_are_substrings_that_cover_the_text():
    # made-up text for the test: paragraphs, lines, a very long word, blank lines
    text = ("alpha beta gamma\n\n\n" + "delta epsilon " * 80 + "\nzeta eta\n\n" + "x" * 1300 + " theta \n")
    spans = chunk_spans(text, 500, 50)
    assert spans[0][0] == 0 and spans[-1][1] == len(text)
    assert all(0 < b - a <= 500 for a, b in spans)
    assert all(0 <= before[1] - after[0] <= 50 and after[0] > before[0] for before, after in zip(spans, spans[1:]))
    assert recursive_split(text) == [text[a:b] for a, b in spans]
    assert recursive_split("") == recursive_split(None) == recursive_split(" \n ") == []


def test_two_messages_under_one_key_are_two_documents(spark):
    docs = spark.createDataFrame([("r", "o", "parcel late"), ("r", "o", "parcel from İstanbul"), ("s", "o", "fine")],
                                 "review_id string, order_id string, text string")
    queries = spark.createDataFrame([("q", "late parcel"), ("i", "İstanbul")], "query_id string, text string")
    hits = rt.bm25_top_k(docs, queries)
    assert sorted((r.query_id, r["rank"], r.review_id) for r in hits.collect()) == [("i", 1, "r"), ("q", 1, "r"), ("q", 2, "r")]
    context = {r.query_id: r.context for r in rt.assemble_context(hits, docs).collect()}
    assert context == {"q": "parcel late\nparcel from İstanbul", "i": "parcel from İstanbul"}


def test_bm25_and_context_match_sql(spark, sf01, docs):
    from lakemart.plans import retrieval_sql
    from tests.oracle import assert_same, duck
    con = duck(sf01, ["order_reviews"])
    hits = rt.bm25_top_k(docs, rt.query_table(spark))
    assert_same(hits.drop("document"), con, retrieval_sql.REVIEW_BM25_SEARCH_SQL)
    assert_same(rt.assemble_context(hits, docs), con, retrieval_sql.ASSEMBLE_CONTEXT_SQL)


def test_tickets_are_answered_from_the_closest_tables(spark):
    # made-up tickets and schemas for the test
    tickets = spark.createDataFrame([("A-1", "stock per store"), ("A-2", "zzz"), ("A-3", None)], "key string, summary string")
    documents = spark.createDataFrame([("stock", "Table: stock\nColumns: store, stock"), ("mail", "Table: mail\nColumns: body")],
                                      "table_name string, document string")
    got = {r.key: r for r in rt.answer_tickets(tickets, documents).collect()}
    assert set(got) == {"A-1", "A-2"}
    assert got["A-1"].answer == "Table: stock"
    assert got["A-2"].prompt == "Schema:\n\nQuestion: zzz\nSQL:" and got["A-2"].answer == rt.NO_ANSWER

    def fails_once(prompt, context):
        if "zzz" in prompt:
            raise ValueError("no such thing")
        return "fine"

    assert {r.key: r.answer for r in rt.answer_tickets(tickets, documents, fails_once).collect()} == {
        "A-1": "fine", "A-2": rt.NO_ANSWER}
