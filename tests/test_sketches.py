"""Tests that approximate aggregations stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

from cupel.queries import analytics, quality
from cupel.queries import shared_sql as sql


def test_approx_distinct_customers_are_within_five_percent(lake):
    exact_counts = lake.rows(
        """SELECT category, processed_at[:7] AS month, count(*), count(DISTINCT customer_name)
        FROM silver_archive GROUP BY GROUPING SETS ((category, month), (category))"""
    )
    estimates = lake.run(analytics.approx_distinct_customers).collect()
    estimates_by_group = {(row.category, row.month): row for row in estimates}
    assert len(estimates) == len(exact_counts)
    for category, month, row_count, customer_count in exact_counts:
        estimate = estimates_by_group[category, month]
        assert estimate.order_rows == row_count
        assert abs(estimate.approx_customers - customer_count) <= max(
            2, customer_count / 20
        )


def test_approx_quantiles_are_input_values_within_rank_tolerance(lake):
    values_by_category = dict(
        lake.rows(
            """SELECT category, list(total_price ORDER BY total_price) FROM silver_archive
            WHERE isfinite(total_price) GROUP BY category"""
        )
    )
    estimates = lake.run(analytics.approx_order_value_quantiles).collect()
    assert sorted(row.category for row in estimates) == sorted(values_by_category)
    for row in estimates:
        values = values_by_category[row.category]
        assert row.value_count == len(values)
        assert (row.min_value, row.max_value) == (values[0], values[-1])
        rank_tolerance = len(values) / 1000 + 1
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= quantile * len(values)
                <= max_rank + rank_tolerance
            )


def test_hot_keys_include_all_above_one_percent_and_none_below_half_percent(lake):
    estimates = lake.run(quality.approx_hot_keys).collect()
    for column in ("customer_name", "product", "status"):
        count_query = (
            f"WITH {sql.TRIMMED} SELECT {column}, count(*) FROM trimmed GROUP BY 1"
        )
        exact_counts = dict(lake.rows(count_query))
        total = sum(exact_counts.values())
        approx_counts = {
            row.value: row.approx_rows for row in estimates if row.column_name == column
        }
        assert {
            value
            for value, row_count in exact_counts.items()
            if row_count >= total / 100
        } <= set(approx_counts)
        for value, estimate in approx_counts.items():
            assert exact_counts[value] >= total / 200
            assert abs(estimate - exact_counts[value]) <= total / 400
