"""DuckDB reference SQL for :mod:`cupel.queries.catalog`."""

from cupel.queries import shared_sql as sql

FILLED_CATALOG_DATA = f"""
WITH {sql.TRIMMED}, {sql.CATALOG}
SELECT file_id, line_no, o.product, coalesce(category, 'Uncategorized') AS category,
       coalesce(supplier, 'Unknown') AS supplier, c.product IS NOT NULL AS matched
FROM trimmed o LEFT JOIN catalog c ON o.product = c.product
"""

DUPLICATE_PRODUCTS = f"""
WITH {sql.CLEANED}, {sql.CATALOG},
doubled AS (
    SELECT product, count(*) AS catalog_rows, count(DISTINCT [category, supplier]) AS variants
    FROM catalog WHERE product IS NOT NULL GROUP BY product HAVING count(*) > 1)
SELECT product, catalog_rows, variants, count(file_id) AS order_rows,
       order_rows * (catalog_rows - 1) AS extra_rows,
       {sql.cents_to_amount("coalesce(sum(cents), 0) * (catalog_rows - 1)")} AS extra_revenue
FROM doubled LEFT JOIN cleaned USING (product) GROUP BY product, catalog_rows, variants
"""

UNMATCHED_PRODUCTS = f"""
WITH {sql.CLEANED}, {sql.CATALOG}
SELECT product, count(*) AS order_rows, count(DISTINCT customer_name) AS customers,
       {sql.cents_to_amount("sum(cents)")} AS revenue,
       min(uploaded_at) AS first_seen, max(uploaded_at) AS last_seen
FROM cleaned ANTI JOIN catalog USING (product) GROUP BY product
"""

MARGINS = f"""
WITH {sql.ARCHIVE}, {sql.CATALOG},
sales AS (
    SELECT product, supplier, sum(quantity)::BIGINT AS units, sum(cents) AS cents FROM archive
    WHERE product IS NOT NULL AND quantity IS NOT NULL AND isfinite(total_price)
    GROUP BY product, supplier),
costs AS (
    SELECT product, supplier, min({sql.cents("unit_cost")}) AS cost
    FROM catalog GROUP BY product, supplier)
SELECT product, supplier, units, {sql.cents_to_amount("cents")} AS revenue, {sql.cents_to_amount("cost")} AS unit_cost,
       {sql.cents_to_amount("cents - units * cost")} AS margin,
       (cents - units * cost)::DOUBLE / nullif(cents, 0) AS margin_rate
FROM sales LEFT JOIN costs USING (product, supplier)
"""

EDITION_CHANGES = f"""
WITH {sql.CATALOG}, {sql.EDITIONS},
calendar AS (
    SELECT published_at, row_number() OVER (ORDER BY published_at) AS number
    FROM (SELECT DISTINCT published_at FROM editions)),
entries AS (
    SELECT number, product, count(*) AS size,
           list_sort(list((category, supplier, unit_cost))) AS whole,
           list_sort(list((category, supplier))) AS visible
    FROM (SELECT 0 AS number, * FROM catalog
          UNION ALL BY NAME SELECT * FROM editions JOIN calendar USING (published_at))
    WHERE product IS NOT NULL GROUP BY number, product)
SELECT published_at, product,
       CASE WHEN old.size IS NULL THEN 'added' WHEN new.size IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       coalesce(old.size, 0) AS rows_before, coalesce(new.size, 0) AS rows_after,
       old.visible IS DISTINCT FROM new.visible AS affects_silver
FROM (SELECT * REPLACE (number + 1 AS number) FROM entries) old
FULL JOIN entries new USING (number, product)
JOIN calendar USING (number)
WHERE old.whole IS DISTINCT FROM new.whole
"""

CATALOG_DATA_AS_OF_UPLOAD = f"""
WITH {sql.TRIMMED}, {sql.CATALOG}, {sql.EDITIONS},
dated AS (
    SELECT o.*, published_at AS edition
    FROM trimmed o ASOF LEFT JOIN (SELECT DISTINCT published_at FROM editions)
         ON uploaded_at >= published_at)
SELECT file_id, line_no, o.product, edition, coalesce(category, status, 'General') AS category,
       coalesce(supplier, 'Unknown') AS supplier
FROM dated o LEFT JOIN (FROM editions UNION ALL BY NAME FROM catalog) c
     ON o.product = c.product AND edition IS NOT DISTINCT FROM published_at
"""
