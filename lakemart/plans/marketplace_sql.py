"""Expected-result SQL (DuckDB dialect) for the order-detail fact and its reports.

The fact is stated literally: distinct raw rows, newest order version, inner
and left joins, the per-key pick, then the NULL/NaN drop.
"""

ORDER_DETAILS_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_lines),
orders AS (
  SELECT * FROM (SELECT DISTINCT * FROM purchase_orders)
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC,
                             status DESC NULLS LAST) = 1
),
joined AS (
  SELECT o.order_id, o.customer_id, o.store_id, o.order_date, o.status, o.updated_at,
         l.order_item_id, l.product_id, l.seller_id, l.quantity, l.unit_price, l.total_price,
         l.freight_value, l.shipping_limit_date, p.name, p.category, p.price, p.weight_g,
         s.seller_zip_code_prefix, s.seller_city, s.seller_state,
         c.customer_unique_id, c.first_name, c.last_name, c.customer_zip_code_prefix,
         c.customer_city, c.customer_state,
         g.geolocation_zip_code_prefix, g.geolocation_lat, g.geolocation_lng,
         g.geolocation_city, g.geolocation_state,
         r.review_id, r.review_score, r.review_comment_title, r.review_comment_message,
         r.review_creation_date, r.review_answer_timestamp,
         y.payment_sequential, y.payment_type, y.payment_installments, y.payment_value
  FROM lines l
  JOIN orders o ON l.order_id = o.order_id
  JOIN (SELECT DISTINCT * FROM catalog_products) p ON l.product_id = p.product_id
  JOIN (SELECT DISTINCT * FROM marketplace_sellers) s ON l.seller_id = s.seller_id
  JOIN (SELECT DISTINCT * FROM customer_accounts) c ON o.customer_id = c.customer_id
  LEFT JOIN (SELECT DISTINCT * FROM zip_geolocation) g
         ON c.customer_zip_code_prefix = g.geolocation_zip_code_prefix
  LEFT JOIN (SELECT DISTINCT * FROM order_reviews) r ON l.order_id = r.order_id
  LEFT JOIN (SELECT DISTINCT * FROM order_payments) y ON l.order_id = y.order_id
),
picked AS (
  SELECT * FROM joined
  QUALIFY row_number() OVER (
    PARTITION BY order_id, customer_id, seller_id, product_id, order_item_id,
                 customer_unique_id, review_id
    ORDER BY geolocation_lat NULLS LAST, geolocation_lng NULLS LAST,
             geolocation_city NULLS LAST, geolocation_state NULLS LAST,
             payment_sequential NULLS LAST, payment_type NULLS LAST,
             payment_installments NULLS LAST, payment_value NULLS LAST,
             review_score NULLS LAST, review_comment_title NULLS LAST,
             review_comment_message NULLS LAST, review_creation_date NULLS LAST,
             review_answer_timestamp NULLS LAST) = 1
)
SELECT * FROM picked
WHERE COLUMNS(*) IS NOT NULL
  AND NOT isnan(unit_price) AND NOT isnan(total_price) AND NOT isnan(freight_value)
  AND NOT isnan(price) AND NOT isnan(geolocation_lat) AND NOT isnan(geolocation_lng)
  AND NOT isnan(payment_value)
"""

_FACT = "WITH order_details AS (" + ORDER_DETAILS_SQL + ")\n"

CUSTOMER_ORDER_COUNT_SQL = _FACT + """
SELECT customer_id, count(*) AS total_orders FROM order_details GROUP BY customer_id
"""

SELLER_REVIEW_SQL = _FACT + """
SELECT seller_id, avg(review_score) AS avg_review_score FROM order_details GROUP BY seller_id
"""

SELLER_REVENUE_SQL = _FACT + """
SELECT seller_id, sum(total_price) AS total_revenue FROM order_details GROUP BY seller_id
ORDER BY total_revenue DESC, seller_id LIMIT 100
"""

MOST_SOLD_PRODUCTS_SQL = _FACT + """
SELECT product_id, count(*) AS total_sold FROM order_details GROUP BY product_id
ORDER BY total_sold DESC, product_id LIMIT 100
"""

TOP_CUSTOMERS_BY_SPEND_SQL = _FACT + """
SELECT customer_id, sum(total_price) AS total_spend FROM order_details GROUP BY customer_id
ORDER BY total_spend DESC, customer_id LIMIT 100
"""

TOP_SELLER_PRODUCTS_SQL = _FACT + """
SELECT * FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY seller_id ORDER BY total_price DESC) AS INTEGER) AS rank
  FROM order_details) WHERE rank <= 5
"""

ORDER_DETAILS_PREVIEW_SQL = _FACT + """
SELECT * FROM order_details
ORDER BY total_price DESC, order_id, order_item_id, review_id LIMIT 10
"""

SERVING_PUBLISH_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows FROM ({sql})"
    for name, sql in [("order_details", ORDER_DETAILS_SQL),
                      ("customer_order_count", CUSTOMER_ORDER_COUNT_SQL),
                      ("seller_review", SELLER_REVIEW_SQL),
                      ("seller_revenue", SELLER_REVENUE_SQL),
                      ("top_products", MOST_SOLD_PRODUCTS_SQL),
                      ("top_seller_products", TOP_SELLER_PRODUCTS_SQL)])
