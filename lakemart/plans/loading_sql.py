"""Expected-result SQL (DuckDB dialect) for the loading queries."""

from lakemart.plans.retail_sql import CUSTOMER_FEATURES_SQL, DAILY_STORE_SALES_SQL
from lakemart.sources.tables import MARKETPLACE_TABLES, RETAIL_TABLES

MARKETPLACE_BRONZE_INGEST_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows_loaded, DATE '2025-01-01' AS load_date FROM {t}"
    for t in MARKETPLACE_TABLES)

MARKETPLACE_SILVER_UPSERT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS source_rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS silver_rows"
    for t in MARKETPLACE_TABLES)

RETAIL_BRONZE_SNAPSHOT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows_copied FROM {t}" for t in RETAIL_TABLES)

CSV_INGEST_SQL = """
SELECT 'store_sites' AS table_name, count(*) AS rows_read, count(*) AS rows_equal FROM store_sites
UNION ALL
SELECT 'order_reviews', count(*), count(*) FROM order_reviews
"""

RESULT_CSV_EXPORT_SQL = DAILY_STORE_SALES_SQL

WAREHOUSE_ROUNDTRIP_SQL = CUSTOMER_FEATURES_SQL

ORDER_LINES_VALIDATION_SQL = """
WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY order_id, order_item_id, product_id, seller_id,
                                  quantity, unit_price, total_price, freight_value,
                                  shipping_limit_date) AS copy_no
  FROM order_lines)
SELECT order_id, order_item_id, product_id, seller_id, quantity, unit_price, total_price,
       freight_value, shipping_limit_date,
       CASE WHEN copy_no > 1 THEN 'duplicate'
            WHEN order_id NOT IN (SELECT order_id FROM purchase_orders) THEN 'unknown_order'
            WHEN product_id NOT IN (SELECT product_id FROM catalog_products) THEN 'unknown_product'
            WHEN quantity <= 0 THEN 'bad_quantity'
            WHEN total_price IS NULL THEN 'missing_price' END AS reason
FROM numbered
"""
