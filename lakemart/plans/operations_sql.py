"""Expected-result SQL (DuckDB dialect) for the operations queries."""

from lakemart.plans.marketplace_sql import ORDER_DETAILS_SQL
from lakemart.plans.operations import SAMPLE_ANALYST_SQL
from lakemart.plans.retail_sql import (CUSTOMER_FEATURES_SQL, DAILY_STORE_SALES_SQL,
                                       INVENTORY_HEALTH_SQL, TOP_PRODUCTS_BY_REVENUE_SQL)
from lakemart.sources.tables import ALL_TABLES

JOB_COST_BY_USER_MONTH_SQL = """
SELECT user_email, CAST(date_trunc('month', creation_time) AS DATE) AS month,
       count(*) AS jobs, CAST(coalesce(sum(total_bytes_processed), 0) AS BIGINT) AS total_bytes,
       coalesce(sum(total_bytes_processed), 0) / pow(2, 40) * 5 AS estimated_cost_usd
FROM (SELECT DISTINCT * FROM warehouse_jobs)
GROUP BY 1, 2
"""

ROUTE_TICKETS_SQL = """
WITH t AS (
  SELECT key, lower(coalesce(summary, '')) AS s,
         coalesce(list_transform(labels, lambda x: lower(x)), []::VARCHAR[]) AS l
  FROM support_tickets),
roles AS (
  SELECT key, 1 AS o, 'prod_support' AS role FROM t
  UNION ALL SELECT key, 2, 'data_scientist' FROM t
    WHERE contains(s, 'model') OR contains(s, 'predict') OR list_contains(l, 'ds')
  UNION ALL SELECT key, 3, 'data_engineer' FROM t
    WHERE contains(s, 'pipeline') OR contains(s, 'deploy') OR contains(s, 'engineer')
       OR list_contains(l, 'de')
  UNION ALL SELECT key, 4, 'data_analyst' FROM t
    WHERE contains(s, 'revenue') OR contains(s, 'orders') OR list_contains(l, 'analyst'))
SELECT key, CAST(row_number() OVER (PARTITION BY key ORDER BY o) AS INTEGER) AS step_no, role
FROM roles
"""

DROP_INCOMPLETE_LINES_SQL = """
SELECT * FROM order_lines
WHERE COLUMNS(*) IS NOT NULL
  AND NOT isnan(unit_price) AND NOT isnan(total_price) AND NOT isnan(freight_value)
"""

TABLE_HEALTH_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows, count(*) > 0 AS ok FROM ({sql})"
    for name, sql in [("daily_store_sales", DAILY_STORE_SALES_SQL),
                      ("top_products_by_revenue", TOP_PRODUCTS_BY_REVENUE_SQL),
                      ("inventory_health", INVENTORY_HEALTH_SQL),
                      ("customer_features", CUSTOMER_FEATURES_SQL),
                      ("marketplace_order_details", ORDER_DETAILS_SQL)])

BASELINE_MEAN_SQL = """
SELECT 'y' AS target, avg(total_orders) AS mean_target, count(*) AS row_count,
       ['avg_order_value', 'lifetime_value'] AS feature_columns
FROM (""" + CUSTOMER_FEATURES_SQL + """)
"""

_TABLE_LIST = ", ".join(f"'{t}'" for t in ALL_TABLES)

SCHEMA_DOCUMENTS_SQL = """
SELECT table_name,
       'Table: ' || table_name || chr(10) || 'Columns: '
         || string_agg(column_name, ', ' ORDER BY ordinal_position) AS document
FROM information_schema.columns WHERE table_name IN (""" + _TABLE_LIST + """)
GROUP BY table_name
"""

RENDER_PROMPTS_SQL = """
WITH docs AS (""" + SCHEMA_DOCUMENTS_SQL + """),
ctx AS (SELECT string_agg(document, chr(10) ORDER BY table_name) AS context FROM docs)
SELECT key, 'Schema:' || chr(10) || context || chr(10) || 'Question: ' || summary || chr(10) || 'SQL:'
       AS prompt
FROM support_tickets, ctx WHERE summary IS NOT NULL
"""

JOB_COST_REPORT_SQL = """
WITH busiest AS (
  SELECT user_email FROM warehouse_jobs GROUP BY user_email
  ORDER BY count(*) DESC, user_email LIMIT 1)
SELECT job_id, user_email, creation_time, statement_type, query, total_bytes_processed,
       total_bytes_processed / pow(2, 30) AS gb_processed,
       round(total_bytes_processed / pow(2, 40) * 5, 2) AS estimated_cost_usd
FROM warehouse_jobs WHERE user_email = (SELECT user_email FROM busiest)
ORDER BY creation_time DESC, job_id LIMIT 100
"""


def adhoc_sql_over_gold(analyst_sql: str) -> str:
    """The analyst's SQL with the gold marts it names defined as common table expressions."""
    return ("WITH daily_store_sales AS (" + DAILY_STORE_SALES_SQL + "),\n"
            "inventory_health AS (" + INVENTORY_HEALTH_SQL + ")\n" + analyst_sql)


ADHOC_SQL_VIEWS_SQL = adhoc_sql_over_gold(SAMPLE_ANALYST_SQL)
