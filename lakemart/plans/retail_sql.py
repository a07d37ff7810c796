"""Expected-result SQL (DuckDB dialect) stating what the retail queries return.

Each constant runs over views named like the raw tables and is used by the
tests to check the Spark plans row for row.
"""

SOLD_LINES_SQL = """
WITH orders_current AS (
  SELECT order_id, customer_id, store_id, order_date, status, updated_at
  FROM purchase_orders
  QUALIFY row_number() OVER (PARTITION BY order_id
            ORDER BY updated_at DESC, status DESC NULLS LAST, customer_id DESC NULLS LAST,
                     store_id DESC NULLS LAST, order_date DESC NULLS LAST) = 1
),
silver_orders AS (
  SELECT o.order_id, o.customer_id, c.first_name, c.last_name, o.store_id, s.store_name,
         o.order_date, o.status, c.customer_unique_id, c.customer_state
  FROM orders_current o
  JOIN customer_accounts c ON o.customer_id = c.customer_id
  JOIN store_sites s ON o.store_id = s.store_id
),
silver_items AS (
  SELECT l.order_id, l.order_item_id, l.product_id, p.name AS product_name, p.category,
         l.quantity, l.unit_price, l.total_price
  FROM (SELECT DISTINCT * FROM order_lines) l
  JOIN catalog_products p ON l.product_id = p.product_id
),
sold_lines AS (
  SELECT i.*, o.customer_id, o.first_name, o.last_name, o.store_id, o.store_name,
         o.order_date, o.status, o.customer_unique_id, o.customer_state
  FROM silver_items i JOIN silver_orders o ON i.order_id = o.order_id
)
"""

DAILY_STORE_SALES_SQL = SOLD_LINES_SQL + """
SELECT CAST(order_date AS DATE) AS order_date, store_id, any_value(store_name) AS store_name,
       count(DISTINCT order_id) AS total_orders, sum(total_price) AS revenue
FROM sold_lines WHERE status = 'completed'
GROUP BY 1, 2
"""

SILVER_ORDERS_SQL = SOLD_LINES_SQL + """
SELECT order_id, customer_id, first_name, last_name, store_id, store_name, order_date, status
FROM silver_orders
"""

SILVER_ORDER_ITEMS_SQL = SOLD_LINES_SQL + """
SELECT * FROM silver_items
"""

SILVER_INVENTORY_SQL = """
WITH newest AS (
  SELECT * FROM store_inventory
  QUALIFY row_number() OVER (PARTITION BY store_id, product_id
            ORDER BY counted_at DESC, stock DESC NULLS LAST) = 1
)
SELECT n.store_id, s.store_name, n.product_id, p.name AS product_name, n.stock
FROM newest n JOIN store_sites s ON n.store_id = s.store_id
JOIN catalog_products p ON n.product_id = p.product_id
"""

INVENTORY_HEALTH_SQL = """
SELECT *, CASE WHEN stock = 0 THEN 'Out of Stock' WHEN stock < 10 THEN 'Low Stock'
               ELSE 'In Stock' END AS stock_status
FROM (""" + SILVER_INVENTORY_SQL + """)
"""

TOP_PRODUCTS_BY_REVENUE_SQL = """
SELECT l.product_id, p.name AS product_name, p.category,
       sum(l.quantity) AS total_quantity_sold, sum(l.total_price) AS total_revenue
FROM (SELECT DISTINCT * FROM order_lines) l JOIN catalog_products p ON l.product_id = p.product_id
GROUP BY 1, 2, 3
ORDER BY total_revenue DESC NULLS LAST, product_id
LIMIT 20
"""

CUSTOMER_FEATURES_SQL = SOLD_LINES_SQL + """
SELECT customer_id, any_value(first_name) AS first_name, any_value(last_name) AS last_name,
       count(DISTINCT order_id) AS total_orders, count(DISTINCT store_id) AS unique_stores_visited,
       sum(total_price) AS lifetime_value, avg(total_price) AS avg_order_value,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       CAST(date_diff('day', CAST(max(order_date) AS DATE), DATE '2025-01-01') AS INTEGER)
         AS days_since_last_order,
       quantile_disc(total_price, 0.5) AS median_order_value
FROM sold_lines WHERE status = 'completed'
GROUP BY customer_id
"""

DAILY_SALES_ALL_STATUS_SQL = """
WITH orders_current AS (
  SELECT * FROM purchase_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
)
SELECT CAST(o.order_date AS DATE) AS order_day, count(DISTINCT l.order_id) AS total_orders,
       sum(l.total_price) AS revenue
FROM (SELECT DISTINCT * FROM order_lines) l JOIN orders_current o ON l.order_id = o.order_id
GROUP BY 1
"""

TOTAL_COMPLETED_ORDERS_SQL = """
SELECT CAST(coalesce(sum(total_orders), 0) AS BIGINT) AS total_orders
FROM (""" + DAILY_STORE_SALES_SQL + """)
"""

LAST_MONTH_STORE_REVENUE_SQL = """
SELECT store_id, any_value(store_name) AS store_name, sum(revenue) AS revenue
FROM (""" + DAILY_STORE_SALES_SQL + """)
WHERE order_date >= DATE '2024-12-01' AND order_date < DATE '2025-01-01'
GROUP BY store_id
"""

PERSON_ORDER_SUMMARY_SQL = SOLD_LINES_SQL + """
SELECT customer_unique_id, count(DISTINCT customer_id) AS accounts,
       count(DISTINCT order_id) AS orders,
       coalesce(sum(CASE WHEN status = 'completed' THEN total_price END), 0.0) AS completed_spend
FROM sold_lines GROUP BY customer_unique_id
"""

RETAIL_SILVER_BUILD_SQL = """
SELECT 'orders' AS table_name, count(*) AS rows FROM (""" + SILVER_ORDERS_SQL + """)
UNION ALL SELECT 'order_items', count(*) FROM (""" + SILVER_ORDER_ITEMS_SQL + """)
UNION ALL SELECT 'inventory', count(*) FROM (""" + SILVER_INVENTORY_SQL + """)
"""

RETAIL_GOLD_BUILD_SQL = """
SELECT 'gold_daily_store_sales' AS table_name, count(*) AS rows FROM (""" + DAILY_STORE_SALES_SQL + """)
UNION ALL SELECT 'gold_top_products', count(*) FROM (""" + TOP_PRODUCTS_BY_REVENUE_SQL + """)
UNION ALL SELECT 'gold_inventory_health', count(*) FROM (""" + INVENTORY_HEALTH_SQL + """)
UNION ALL SELECT 'gold_customer_features', count(*) FROM (""" + CUSTOMER_FEATURES_SQL + """)
"""

COHORT_RETENTION_SQL = """
WITH newest AS (
    SELECT * FROM (SELECT DISTINCT order_id, customer_id, order_date, status, updated_at FROM purchase_orders)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, status DESC NULLS LAST) = 1),
bought AS (
    SELECT DISTINCT customer_unique_id AS person, CAST(date_trunc('month', order_date) AS DATE) AS month
    FROM newest JOIN customer_accounts USING (customer_id) WHERE status = 'completed'),
cohort AS (SELECT person, min(month) AS cohort_month FROM bought GROUP BY person),
sizes AS (SELECT cohort_month, count(*) AS customers FROM cohort GROUP BY cohort_month),
grid AS (
    SELECT cohort_month, customers, CAST(unnest(range(
        date_diff('month', cohort_month, (SELECT max(month) FROM bought)) + 1)) AS INT) AS months_after FROM sizes),
seen AS (
    SELECT cohort_month, date_diff('month', cohort_month, month) AS months_after, count(*) AS active
    FROM bought JOIN cohort USING (person) GROUP BY ALL)
SELECT cohort_month, months_after, customers, coalesce(active, 0) AS active, coalesce(active, 0) / customers AS retention
FROM grid LEFT JOIN seen USING (cohort_month, months_after)
"""
