"""Expected-result SQL (DuckDB dialect) for the exact parts of the insight reports."""

from lakemart.plans.retail_sql import SOLD_LINES_SQL

ORDER_PAYMENT_MISMATCH_SQL = """
WITH orders AS (SELECT DISTINCT order_id FROM purchase_orders),
goods AS (SELECT order_id, sum(CAST(coalesce(total_price, 0) AS DECIMAL(24,6))
                               + CAST(coalesce(freight_value, 0) AS DECIMAL(24,6))) AS goods
          FROM (SELECT DISTINCT * FROM order_lines) GROUP BY order_id),
paid AS (SELECT order_id, sum(CAST(payment_value AS DECIMAL(24,6))) AS paid
         FROM (SELECT DISTINCT * FROM order_payments) GROUP BY order_id),
per AS (SELECT o.order_id, coalesce(g.goods, 0) AS goods, coalesce(p.paid, 0) AS paid
        FROM orders o LEFT JOIN goods g USING (order_id) LEFT JOIN paid p USING (order_id))
SELECT order_id, CAST(goods AS DOUBLE) AS goods, CAST(paid AS DOUBLE) AS paid,
       CAST(paid - goods AS DOUBLE) AS diff
FROM per WHERE abs(paid - goods) > 0.01
"""

ZIP_CENTROIDS_SQL = """
SELECT geolocation_zip_code_prefix, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng,
       count(*) AS points, count(DISTINCT lower(geolocation_city)) AS cities
FROM (SELECT DISTINCT * FROM zip_geolocation) GROUP BY geolocation_zip_code_prefix
"""

NEAREST_SELLER_ZIPS_SQL = """
WITH cent AS (
  SELECT geolocation_zip_code_prefix AS zip, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
  FROM (SELECT DISTINCT * FROM zip_geolocation) GROUP BY 1),
cz AS (SELECT DISTINCT customer_zip_code_prefix AS zip FROM customer_accounts),
sz AS (SELECT DISTINCT seller_zip_code_prefix AS zip FROM marketplace_sellers),
pairs AS (
  SELECT c.zip AS customer_zip, s.zip AS seller_zip,
         sqrt((a.lat - b.lat) ^ 2 + (a.lng - b.lng) ^ 2) AS distance
  FROM cz c JOIN cent a ON c.zip = a.zip CROSS JOIN sz s JOIN cent b ON s.zip = b.zip)
SELECT customer_zip, rank, seller_zip, distance FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY customer_zip ORDER BY distance, seller_zip)
                 AS INTEGER) AS rank FROM pairs) WHERE rank <= 4
"""

HEAVY_SELLERS_EXACT_SQL = """
SELECT seller_id, count(*) AS lines_est FROM order_lines GROUP BY seller_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM order_lines)
"""

DISTINCT_CUSTOMERS_BY_STORE_EXACT_SQL = """
WITH cur AS (SELECT * FROM purchase_orders
             QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC,
                                        status DESC NULLS LAST) = 1)
SELECT store_id, CAST(date_trunc('month', order_date) AS DATE) AS month,
       count(DISTINCT customer_id) AS customers
FROM cur WHERE store_id IS NOT NULL GROUP BY 1, 2
"""

MEDIAN_LINE_BY_STATE_COUNTS_SQL = SOLD_LINES_SQL + """
SELECT customer_state, count(total_price) AS lines FROM sold_lines
WHERE status = 'completed' AND total_price IS NOT NULL GROUP BY customer_state
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT order_id, product_id FROM order_lines),
orders AS (SELECT product_id, count(*) AS orders FROM held GROUP BY 1),
pairs AS (SELECT a.product_id, b.product_id AS other_product_id, count(*) AS orders_together
          FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY 1, 2),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY product_id ORDER BY orders_together DESC, other_product_id) AS INTEGER) AS rank
           FROM pairs)
SELECT product_id, rank, other_product_id, orders_together, orders_together / orders AS share
FROM ranked JOIN orders USING (product_id) WHERE rank <= 5
"""
