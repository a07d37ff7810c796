"""Named jobs, each a function of (spark, source folder) returning its result."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lakemart.plans import (geo, insights, loading, marketplace, models, operations, retail,
                            retrieval)

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "bronze-ingest": loading.marketplace_bronze_ingest,
    "silver-upsert": loading.marketplace_silver_upsert,
    "retail-bronze-snapshot": loading.retail_bronze_snapshot,
    "order-feed-upsert": loading.order_feed_upsert,
    "validate-lines": loading.order_lines_validation,
    "retail-silver": retail.retail_silver_build,
    "retail-gold": retail.retail_gold_build,
    "daily-store-sales": retail.daily_store_sales_job,
    "customer-features": retail.customer_features_job,
    "order-details": marketplace.order_details_job,
    "serving-publish": marketplace.serving_publish,
    "job-costs": operations.job_cost_by_user_month_job,
    "route-tickets": operations.route_tickets_job,
    "table-health": operations.table_health_job,
    "churn": models.retail_churn_job,
    "value-tier-model": models.tier_classifier_job,
    "review-index": retrieval.review_index_build_job,
    "review-search": retrieval.review_bm25_search_job,
    "nearest-seller-zips": geo.nearest_seller_zips_job,
    "payment-mismatch": insights.order_payment_mismatch_job,
}
