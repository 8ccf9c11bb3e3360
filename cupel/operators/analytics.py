"""Analytical reports on the stored silver table that complement the per-customer gold summary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    explode,
    lit,
    row_number,
    substring,
    unix_date,
    when,
)

from cupel.functions.money import Money, revenue
from cupel.functions.numbers import is_finite
from cupel.functions.times import parse_date
from cupel.operators import summary
from cupel.operators.baskets import WALK_IN_NAME
from cupel.operators.skew import join_large_lookup, with_running_totals
from cupel.storage import materialize

PIVOT_STATUSES = ("COMPLETED", "PENDING", "PROCESSING")


def _expand_grouping_sets(df: DataFrame) -> DataFrame:
    """Replicate each row per grouping ``level``, nulling the dimensions that the level excludes."""
    level = col("level")
    dimensions = ("category", "supplier")
    return df.withColumn(
        "level", explode(lit(["both", *dimensions, "total"]))
    ).withColumns(
        {name: when(level.isin("both", name), col(name)) for name in dimensions}
    )


def category_supplier_totals(silver: DataFrame) -> DataFrame:
    """Compute gold measures and customer counts by category, by supplier, by both and overall.

    Amounts are aggregated at the finest grain and then rolled up. Only the customer counts, which
    are not additive, need the larger shuffle of a distinct count.
    """
    keys = ["category", "supplier"]
    buyers = _expand_grouping_sets(silver.select(*keys, "customer_name").distinct())
    customer_counts = buyers.groupBy("level", *keys).agg(
        count_distinct("customer_name").alias("names")
    )
    # Unlike cube(), this keeps the grand total row when silver is empty.
    default_total = silver.sparkSession.sql(
        "SELECT 'total' AS level, 0 AS total_orders, 0 AS names"
    )
    totals = (
        _expand_grouping_sets(summary.compute_partial_aggregates(silver, keys))
        .unionByName(customer_counts, allowMissingColumns=True)
        .unionByName(default_total, allowMissingColumns=True)
        .groupBy("level", *keys)
        .agg(*summary.partial_merge_exprs(), F.sum("names").alias("customers"))
    )
    return summary.with_spend_measures(totals).drop(
        "priced_rows", "spent_cents", "spent_excess"
    )


def spending_by_status(silver: DataFrame) -> DataFrame:
    """Pivot each customer's spending by status: completed, pending, processing and other."""
    status = col("status")
    order_lines = silver.select(
        "customer_name",
        "id",
        when(status.isin(*PIVOT_STATUSES), status).otherwise("OTHER").alias("status"),
        *Money.of("total_price").columns("line"),
    )

    def sum_spend(status_name: str) -> Column:
        total = Money.named("line").only_if(status == status_name).sum()
        return total.or_zero().amount().alias(f"{status_name.lower()}_spent")

    return order_lines.groupBy("customer_name").agg(
        count("id").alias("total_orders"),
        count(when(status == "COMPLETED", col("id"))).alias("completed_orders"),
        *map(sum_spend, (*PIVOT_STATUSES, "OTHER")),
    )


def rank_customers(silver: DataFrame, slices: int | None = None) -> DataFrame:
    """Rank non-null customers with positive spend, adding individual and cumulative shares.

    Ranks are computed over the distinct totals, in slices, so that no single task has to process
    the global sort or a large group of ties.
    """
    spent = Money.named("spent")
    keys = ["spent_cents", "spent_excess"]
    customers = materialize(
        silver.dropna(subset=["customer_name"])
        .groupBy("customer_name")
        .agg(*revenue().columns("spent"))
        .filter(spent.amount() > 0)
    )
    ties = customers.groupBy(*keys).agg(
        count("*").alias("peers"), *spent.sum().columns("pool")
    )
    sum_cols = ["peers", "pool_cents", "pool_excess"]
    running_totals = with_running_totals(ties, [], spent.descending(), sum_cols, slices)
    grand_total = Money.named("total_pool")
    ranks = running_totals.select(
        *keys,
        (col("running_peers") - col("peers") + 1).alias("spend_rank"),
        (spent / grand_total).alias("share"),
        (Money.named("running_pool") / grand_total).alias("cumulative_share"),
    )
    return join_large_lookup(customers, ranks, keys, "inner").select(
        "customer_name",
        spent.amount().alias("total_spent"),
        *ranks.columns[len(keys) :],
    )


def top_products(silver: DataFrame, per_category: int = 10) -> DataFrame:
    """Return the top products by revenue in each category.

    Spark applies the limit in every task before the shuffle, so a large category causes no skew.
    """
    products = (
        silver.dropna(subset=["product"])
        .filter(is_finite("total_price"))
        .groupBy("category", "product")
        .agg(
            *revenue().columns("sold"),
            count("*").alias("order_rows"),
            F.sum("quantity").alias("units"),
        )
    )
    product_revenue = Money.named("sold")
    rank_window = Window.partitionBy("category").orderBy(
        *product_revenue.descending(), "product"
    )
    return products.select(
        "category",
        row_number().over(rank_window).alias("position"),
        "product",
        product_revenue.amount().alias("revenue"),
        "order_rows",
        "units",
    ).filter(col("position") <= per_category)


def revenue_trend(silver: DataFrame) -> DataFrame:
    """Compute revenue by category and load date, its rolling 7-day sum and week-over-week change.

    The windows run over daily aggregates, so their size is bounded by the number of days.
    """
    daily_totals = (
        silver.groupBy("category", substring("processed_at", 1, 10).alias("day"))
        .agg(count("*").alias("order_rows"), *revenue().or_zero().columns("sold"))
        .withColumn("day", parse_date(col("day")))
        .dropna(subset=["day"])
    )
    date_window = Window.partitionBy("category").orderBy(unix_date("day"))
    daily_revenue = Money.named("sold")
    rolling_revenue = daily_revenue.sum(date_window.rangeBetween(-6, 0))
    lagged_revenue = daily_revenue.sum(date_window.rangeBetween(-7, -7)).or_zero()
    return daily_totals.select(
        "category",
        "day",
        "order_rows",
        daily_revenue.amount().alias("revenue"),
        rolling_revenue.amount().alias("revenue_7d"),
        (daily_revenue - lagged_revenue).amount().alias("week_change"),
    )


def cohort_retention(silver: DataFrame, walk_in_name: str = WALK_IN_NAME) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by their first load month.

    The window runs over one row per customer and month, regardless of order volume.
    """
    monthly_spend = (
        silver.filter(~col("customer_name").isin("", walk_in_name))
        .groupBy("customer_name", substring("processed_at", 1, 7).alias("month"))
        .agg(*revenue().columns("spent"))
        .withColumn("month", parse_date(concat("month", lit("-01"))))
        .dropna(subset=["month"])
    )
    spent = Money.named("spent").sum().or_zero()
    cohorts = (
        monthly_spend.withColumn(
            "cohort", F.min("month").over(Window.partitionBy("customer_name"))
        )
        .groupBy("cohort", "month")
        .agg(count("*").alias("customers"), spent.amount().alias("revenue"))
    )
    cohort_size = F.max("customers").over(Window.partitionBy("cohort"))
    return cohorts.select(
        "cohort",
        "month",
        "customers",
        (col("customers") / cohort_size).alias("retention"),
        "revenue",
    )
