"""DuckDB reference SQL for the exact (non-approximate) :mod:`cupel.queries.analytics` queries."""

from cupel.queries import shared_sql as sql

CATEGORY_SUPPLIER_TOTALS = f"""
WITH {sql.ARCHIVE}
SELECT ['both', 'category', 'supplier', 'total'][grouping(category, supplier) + 1] AS level,
       category, supplier, count(DISTINCT customer_name) AS customers, {sql.MEASURES}
FROM archive GROUP BY CUBE (category, supplier)
"""


def _spent(condition: str) -> str:
    return sql.cents_to_amount(f"coalesce(sum(cents) FILTER ({condition}), 0)")


SPENDING_BY_STATUS = f"""
WITH {sql.ARCHIVE}
SELECT customer_name, count(id) AS total_orders,
       count(id) FILTER (status = 'COMPLETED') AS completed_orders,
       {_spent("status = 'COMPLETED'")} AS completed_spent,
       {_spent("status = 'PENDING'")} AS pending_spent,
       {_spent("status = 'PROCESSING'")} AS processing_spent,
       {_spent("coalesce(status, '') NOT IN ('COMPLETED', 'PENDING', 'PROCESSING')")} AS other_spent
FROM archive GROUP BY customer_name
"""

CUSTOMER_RANKS = f"""
WITH {sql.ARCHIVE},
spenders AS (
    SELECT customer_name, sum(cents) AS spent FROM archive
    WHERE customer_name IS NOT NULL GROUP BY customer_name HAVING spent > 0)
SELECT customer_name, {sql.cents_to_amount("spent")} AS total_spent,
       rank() OVER (ORDER BY spent DESC) AS spend_rank,
       spent::DOUBLE / sum(spent) OVER () AS share,
       (sum(spent) OVER (ORDER BY spent DESC))::DOUBLE / sum(spent) OVER () AS cumulative_share
FROM spenders
"""

TOP_PRODUCTS = f"""
WITH {sql.ARCHIVE}
SELECT category,
       row_number() OVER (PARTITION BY category ORDER BY sum(cents) DESC, product)::INTEGER
           AS position,
       product, {sql.cents_to_amount("sum(cents)")} AS revenue, count(*) AS order_rows,
       sum(quantity)::BIGINT AS units
FROM archive WHERE product IS NOT NULL AND isfinite(total_price)
GROUP BY category, product QUALIFY position <= 10
"""

REVENUE_TREND = rf"""
WITH {sql.ARCHIVE},
days AS (
    SELECT category, TRY_CAST(left(processed_at, 10) AS DATE) AS day, count(*) AS order_rows,
           coalesce(sum(cents), 0) AS cents
    FROM archive WHERE left(processed_at, 10) ~ '\d\d\d\d-\d\d-\d\d' AND day IS NOT NULL
    GROUP BY 1, 2)
SELECT d.category, d.day, d.order_rows, {sql.cents_to_amount("d.cents")} AS revenue,
       {sql.cents_to_amount("sum(e.cents) FILTER (e.day > d.day - 7)")} AS revenue_7d,
       {sql.cents_to_amount("d.cents - coalesce(sum(e.cents) FILTER (e.day = d.day - 7), 0)")} AS week_change
FROM days d JOIN days e ON d.category = e.category AND e.day BETWEEN d.day - 7 AND d.day
GROUP BY d.category, d.day, d.order_rows, d.cents
"""

PRICE_OUTLIERS = """
WITH priced AS (FROM silver_archive WHERE product IS NOT NULL AND isfinite(amount) AND amount > 0),
medians AS (
    SELECT product, list_sort(list(amount))[(count(*) + 1) // 2] AS median_amount
    FROM priced GROUP BY product HAVING count(*) >= 5)
SELECT id, customer_name, product, amount, median_amount,
       CASE WHEN amount > 10 * median_amount THEN 'high'
            WHEN median_amount > 10 * amount THEN 'low' END AS direction
FROM priced JOIN medians USING (product) WHERE direction IS NOT NULL
"""

PRODUCT_PAIRS = """
WITH purchases AS (
    SELECT *, count(*) OVER (PARTITION BY product) AS buyers
    FROM (SELECT DISTINCT customer_name, product FROM silver_archive
          WHERE customer_name NOT IN ('', 'Counter Guest') AND product <> ''))
SELECT a.product AS product_a, b.product AS product_b, count(*) AS customers,
       a.buyers AS buyers_a, b.buyers AS buyers_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT customer_name) FROM purchases)
           / a.buyers / b.buyers AS lift
FROM purchases a JOIN purchases b ON a.customer_name = b.customer_name AND a.product < b.product
GROUP BY a.product, b.product, a.buyers, b.buyers HAVING count(*) >= 3
"""

COHORTS = f"""
WITH {sql.ARCHIVE},
dated AS (
    SELECT customer_name, cents, TRY_CAST(processed_at[:7] || '-01' AS DATE) AS month
    FROM archive
    WHERE customer_name NOT IN ('', 'Counter Guest') AND month IS NOT NULL
      AND regexp_matches(processed_at, '^[0-9]{{4}}-[0-9]{{2}}')),
members AS (SELECT customer_name, min(month) AS cohort FROM dated GROUP BY customer_name)
SELECT cohort, month, count(DISTINCT customer_name) AS customers,
       customers / (SELECT count(*) FROM members m WHERE m.cohort = members.cohort) AS retention,
       {sql.cents_to_amount("coalesce(sum(cents), 0)")} AS revenue
FROM dated JOIN members USING (customer_name) GROUP BY cohort, month
"""
