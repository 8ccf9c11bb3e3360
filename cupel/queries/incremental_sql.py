"""DuckDB reference SQL for :mod:`cupel.queries.incremental`, computed without batching."""

from cupel.queries import shared_sql as sql

MERGED_GOLD = f"""
WITH {sql.SILVER}, {sql.ARCHIVE}
SELECT customer_name, {sql.MEASURES},
       CASE WHEN bool_and(new) THEN 'inserted' WHEN bool_or(new) THEN 'updated'
            ELSE 'unchanged' END AS change
FROM (SELECT customer_name, id, cents, true AS new FROM silver
      UNION ALL SELECT customer_name, id, cents, false FROM archive)
GROUP BY customer_name
"""

CURRENT_ORDERS = f"""
WITH {sql.CLEANED}
SELECT DISTINCT ON (id)
       id, customer_name, product, amount, quantity, total_price, status, file_id, uploaded_at
FROM cleaned WHERE id IS NOT NULL
ORDER BY id, uploaded_at DESC, file_id DESC, line_no DESC
"""

LINES_OF_CURRENT_FILES = f"""
WITH {sql.SENT}
SELECT file_id, line_no, object_key, id, customer_name, product, amount, quantity, status
FROM sent
WHERE object_key IN (SELECT object_key FROM bucket_listing WHERE bucket = 'orders-ingest')
QUALIFY rank() OVER (PARTITION BY object_key ORDER BY uploaded_at DESC, file_id DESC) = 1
"""

CATALOG_VERSIONS = f"""
WITH {sql.EDITIONS},
calendar AS (
    SELECT published_at, row_number() OVER w AS number, lead(published_at) OVER w AS replaced_at
    FROM (SELECT DISTINCT published_at FROM editions) WINDOW w AS (ORDER BY published_at)),
runs AS (
    SELECT *, number - row_number() OVER (PARTITION BY product, category, supplier, unit_cost
                                          ORDER BY number) AS run
    FROM (SELECT DISTINCT * FROM editions WHERE product IS NOT NULL)
    JOIN calendar USING (published_at))
SELECT product, category, supplier, unit_cost, min(published_at) AS valid_from,
       arg_max_null(replaced_at, number) AS valid_to
FROM runs GROUP BY product, category, supplier, unit_cost, run
"""
