"""Expected-result SQL (DuckDB dialect) for the label and scaling queries."""

from lakemart.plans.retail_sql import CUSTOMER_FEATURES_SQL

_FEATURES = "WITH features AS (" + CUSTOMER_FEATURES_SQL + ")\n"

VALUE_TIER_SQL = _FEATURES + """
SELECT customer_id, lifetime_value,
       CASE WHEN lifetime_value < 500 THEN 'low' WHEN lifetime_value < 1500 THEN 'medium'
            ELSE 'high' END AS value_tier
FROM features
"""

CHURN_LABEL_SQL = _FEATURES + """
SELECT customer_id, days_since_last_order,
       CAST(CASE WHEN days_since_last_order > 60 THEN 1 ELSE 0 END AS INTEGER) AS label
FROM features
"""

ENCODE_LABELS_SQL = "WITH tiers AS (" + VALUE_TIER_SQL + """),
codes AS (SELECT value_tier, CAST(dense_rank() OVER (ORDER BY value_tier) - 1 AS INTEGER) AS label_code
          FROM (SELECT DISTINCT value_tier FROM tiers))
SELECT t.customer_id, t.value_tier, c.label_code FROM tiers t JOIN codes c USING (value_tier)
"""

_FIVE = ["total_orders", "unique_stores_visited", "avg_order_value", "days_since_last_order",
         "median_order_value"]


def _scaled(expr: str) -> str:
    return ", ".join(expr.format(c=c) + f" AS {c}" for c in _FIVE)


STANDARD_SCALE_SQL = _FEATURES + """
, stats AS (SELECT """ + ", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in _FIVE) + """
            FROM features)
SELECT customer_id, """ + _scaled(
    "CASE WHEN {c} IS NULL THEN NULL WHEN s_{c} = 0 THEN 0.0 ELSE ({c} - m_{c}) / s_{c} END") + """
FROM features, stats
"""

MINMAX_SCALE_SQL = _FEATURES + """
, stats AS (SELECT """ + ", ".join(f"min({c}) AS lo_{c}, max({c}) AS hi_{c}" for c in _FIVE) + """
            FROM features)
SELECT customer_id, """ + _scaled(
    "CASE WHEN {c} IS NULL THEN NULL WHEN hi_{c} = lo_{c} THEN 0.0 "
    "ELSE ({c} - lo_{c}) / (hi_{c} - lo_{c}) END") + """
FROM features, stats
"""

MINMAX_INVERSE_SQL = _FEATURES + """
SELECT customer_id, """ + _scaled("CAST({c} AS DOUBLE)") + """
FROM features
"""
