"""The stored keyword index gives what a search of the documents gives, and reads only what it needs."""

from lakemart.plans.keyword_index import bm25_top_k, build_keyword_index, search_keyword_index
from lakemart.plans.retrieval import query_table, review_documents
from lakemart.sources.tables import Tables


def rows(df):
    return [(*r[:-1], round(r[-1], 9)) for r in sorted(df.collect())]


def test_index_search_equals_a_search_of_the_documents(spark, sf01, tmp_path):
    docs = review_documents(Tables(spark, sf01).order_reviews)
    index = build_keyword_index(docs, f"{tmp_path}/index", documents_per_part=100)
    queries = query_table(spark, [("a", "late delivery"), ("b", "produto chegou quebrado"), ("c", "no such xyzzy"), ("d", ""), ("e", "produto produto")])
    want = rows(bm25_top_k(docs, queries, k=7))
    assert want and rows(search_keyword_index(spark, index, queries, k=7)) == want


def test_search_reads_only_the_parts_of_its_terms(spark, tmp_path):
    # made-up documents for the test
    docs = spark.createDataFrame([(i, f"word{i} common") for i in range(200)], "id int, text string")
    index = build_keyword_index(docs, f"{tmp_path}/index", keys=["id"], documents_per_part=10)
    found = search_keyword_index(spark, index, query_table(spark, [("q", "word7")]), keys=["id"])
    assert [r.id for r in found.collect()] == [7]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "part" in plan[plan.index("PartitionFilters"):].split("PushedFilters")[0]
    assert "GreaterThanOrEqual(term,word7)" in plan
    nothing = query_table(spark, [("q", "...")])
    assert search_keyword_index(spark, index, nothing, keys=["id"]).isEmpty()


def test_index_of_no_documents_finds_nothing(spark, tmp_path):
    index = build_keyword_index(spark.createDataFrame([], "id int, text string"), f"{tmp_path}/index", keys=["id"])
    assert search_keyword_index(spark, index, query_table(spark), keys=["id"]).isEmpty()
