"""Geolocation: zip-prefix centroids and nearest seller prefixes per customer prefix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.operators.spatial import knn_join
from lakemart.sources.tables import Tables


def zip_centroids(geo: DataFrame) -> DataFrame:
    """Per zip prefix over distinct points: mean lat/lng, point count, distinct cities (any case)."""
    return (geo.dropDuplicates()
            .groupBy("geolocation_zip_code_prefix")
            .agg(F.avg("geolocation_lat").alias("lat"), F.avg("geolocation_lng").alias("lng"),
                 F.count(F.lit(1)).alias("points"),
                 F.count_distinct(F.lower("geolocation_city")).alias("cities")))


def nearest_seller_zips(customers: DataFrame, sellers: DataFrame, geo: DataFrame,
                        k: int = 4) -> DataFrame:
    """For each customer zip prefix with a centroid, the ``k`` nearest seller prefixes."""
    cent = zip_centroids(geo).select(F.col("geolocation_zip_code_prefix").alias("zip"),
                                     F.col("lng").alias("x"), F.col("lat").alias("y"))
    cz = customers.select(F.col("customer_zip_code_prefix").alias("zip")).distinct() \
        .join(cent, "zip").withColumnRenamed("zip", "qid")
    sz = sellers.select(F.col("seller_zip_code_prefix").alias("zip")).distinct() \
        .join(cent, "zip").withColumnRenamed("zip", "pid")
    return knn_join(cz, sz, k=k).select(
        F.col("qid").cast("int").alias("customer_zip"), "rank",
        F.col("pid").cast("int").alias("seller_zip"), "distance")


def zip_centroids_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return zip_centroids(Tables(spark, source_dir).zip_geolocation)


def nearest_seller_zips_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return nearest_seller_zips(t.customer_accounts, t.marketplace_sellers, t.zip_geolocation)
