"""Analytics queries over the silver archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cupel.operators import analytics, baskets, prices, sketches
from cupel.sinks.tables import overwrite_parquet
from cupel.sources.tables import load
from cupel.storage import new_scratch_path


def category_supplier_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the gold measures by category, by supplier, by both and overall."""
    return analytics.category_supplier_totals(load(spark, data_dir, "silver_archive"))


def customer_status_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each customer's spending by status."""
    return analytics.spending_by_status(load(spark, data_dir, "silver_archive"))


def customer_spend_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by spending, with individual and cumulative revenue shares."""
    return analytics.rank_customers(load(spark, data_dir, "silver_archive"))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue in each category."""
    return analytics.top_products(load(spark, data_dir, "silver_archive"))


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per category and load date, with the week-over-week change."""
    return analytics.revenue_trend(load(spark, data_dir, "silver_archive"))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and revenue by month for each monthly cohort of new customers."""
    return analytics.cohort_retention(load(spark, data_dir, "silver_archive"))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows priced over 10x or under 0.1x the product median, e.g. decimal point errors."""
    return prices.find_price_outliers(load(spark, data_dir, "silver_archive"))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs with at least three customers in common."""
    return baskets.find_frequent_pairs(load(spark, data_dir, "silver_archive"))


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per category, by month and overall, from stored sketches."""
    monthly_sketches_df = sketches.build_customer_sketches(
        load(spark, data_dir, "silver_archive")
    )
    return sketches.estimate_distinct_customers(
        overwrite_parquet(monthly_sketches_df, new_scratch_path(spark, "sketches"))
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value in each category."""
    return sketches.estimate_order_value_quantiles(
        load(spark, data_dir, "silver_archive")
    )
