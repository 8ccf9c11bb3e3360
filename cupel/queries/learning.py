"""Queries that train models on the snapshot and return their predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cupel.learning.categories import train_and_predict_categories
from cupel.learning.recommendations import train_and_recommend
from cupel.learning.segments import train_and_assign_segments
from cupel.operators.clean import normalize_text_fields
from cupel.sources.tables import load
from cupel.storage import new_scratch_path


def learn_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories for held-out catalog products and for unlabeled products in orders."""
    orders = normalize_text_fields(load(spark, data_dir, "raw_orders"))
    catalog = load(spark, data_dir, "product_catalog")
    predictions, _ = train_and_predict_categories(
        orders, catalog, new_scratch_path(spark, "model")
    )
    return predictions


def learn_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster archive customers into five segments by order count and average order value."""
    return train_and_assign_segments(
        load(spark, data_dir, "silver_archive"), new_scratch_path(spark, "model")
    )


def learn_product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new products per archive customer and evaluate against their later orders."""
    silver = load(spark, data_dir, "silver_archive")
    later_orders = normalize_text_fields(load(spark, data_dir, "raw_orders"))
    recommendations, _ = train_and_recommend(
        silver, later_orders, new_scratch_path(spark, "model")
    )
    return recommendations
