"""Expected-result SQL (DuckDB dialect) for the retrieval queries with exact results."""

REVIEW_CHUNKS_FIXED_SQL = """
WITH docs AS (
  SELECT DISTINCT review_id, order_id, review_comment_message AS text
  FROM order_reviews WHERE review_comment_message IS NOT NULL),
n AS (SELECT *, length(text) AS len,
             CASE WHEN length(text) <= 50 THEN 1 ELSE CAST(ceil((length(text) - 50) / 450.0) AS INTEGER) END AS cnt
      FROM docs)
SELECT review_id, order_id, CAST(i AS INTEGER) AS chunk_no, substring(text, i * 450 + 1, 500) AS text
FROM n, range(cnt) AS r(i)
"""

REVIEW_BM25_SEARCH_SQL = r"""
WITH docs AS (
  SELECT DISTINCT review_id, order_id, review_comment_message AS text
  FROM order_reviews WHERE review_comment_message IS NOT NULL),
toks AS (SELECT review_id, order_id, text,
                regexp_extract_all(lower(text), '[\p{L}\p{N}]+') AS t FROM docs),
stats AS (SELECT count(*) AS n, avg(len(t)) AS avglen FROM toks),
q AS (SELECT * FROM (VALUES ('q1', 'late delivery'), ('q2', 'produto chegou quebrado'),
                            ('q3', 'wrong color size')) q(query_id, text)),
qt AS (SELECT DISTINCT query_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}]+')) AS term
       FROM q),
dt AS (SELECT review_id, order_id, len(t) AS dl, unnest(t) AS term FROM toks),
tf AS (SELECT review_id, order_id, dl, term, count(*) AS tf FROM dt
       WHERE term IN (SELECT term FROM qt) GROUP BY ALL),
dfreq AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
sc AS (
  SELECT qt.query_id, tf.review_id, tf.order_id,
         sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * tf * 2.2
             / (tf + 1.2 * (0.25 + 0.75 * dl / avglen))) AS score
  FROM tf JOIN dfreq USING (term) JOIN qt USING (term) CROSS JOIN stats
  GROUP BY ALL)
SELECT query_id, rank, review_id, order_id, score FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, review_id, order_id)
                 AS INTEGER) AS rank
  FROM sc WHERE score > 0) WHERE rank <= 10
"""

ASSEMBLE_CONTEXT_SQL = "WITH hits AS (" + REVIEW_BM25_SEARCH_SQL + r"""),
docs AS (
  SELECT DISTINCT review_id, order_id, review_comment_message AS text
  FROM order_reviews WHERE review_comment_message IS NOT NULL)
SELECT query_id, string_agg(text, chr(10) ORDER BY rank) AS context
FROM hits JOIN docs USING (review_id, order_id) WHERE rank <= 4 GROUP BY query_id
"""
