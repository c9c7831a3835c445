"""Jobs about shoppers over both months: ``job(spark, data_dir)``.

They read the checked month and the valid events of the raw export together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartflow.operators import baskets, sales
from cartflow.plans.inputs import merged_events
from cartflow.sources.tables import staged


def monthly_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases, buyers, revenue and its share per month and category, beside the month before."""
    return sales.monthly_sales(merged_events(spark, data_dir))


def customer_value_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every buyer scored from 1 to 5 on how recently, how often and for how much they bought."""
    return sales.with_value_scores(staged(sales.buyer_values(merged_events(spark, data_dir)), "buyers"))


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products put in the cart and not bought afterwards, with time and price."""
    return sales.abandoned_carts(merged_events(spark, data_dir))


def purchase_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase with the views that led to it and how the price changed meanwhile."""
    return sales.purchase_journeys(merged_events(spark, data_dir))


def also_viewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every product the ten others that most users viewed in the same session."""
    return baskets.also_viewed(merged_events(spark, data_dir))


def frequent_product_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequences of products that many users view in the same order within a session."""
    return baskets.frequent_paths(merged_events(spark, data_dir))
