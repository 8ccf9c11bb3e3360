"""DuckDB reference SQL for :mod:`cupel.queries.maintenance`, independent of file layout."""

from cupel.queries import shared_sql as sql

GOLD_FROM_ARCHIVE = f"""
WITH {sql.ARCHIVE}
SELECT customer_name, {sql.MEASURES}, {sql.RUN_TIMESTAMP} AS last_updated
FROM archive GROUP BY customer_name
"""

COMPLETED_SUMMARY = f"""
WITH {sql.ARCHIVE}
SELECT customer_name, {sql.MEASURES} FROM archive WHERE status = 'COMPLETED' GROUP BY customer_name
"""

UNCHANGED_ARCHIVE = "SELECT * FROM silver_archive"

STORED_ARCHIVE = "SELECT * REPLACE (nullif(status, '') AS status) FROM silver_archive"

ARCHIVE_BY_STATUS = f"""
WITH {sql.ARCHIVE}
SELECT nullif(status, '') AS status, count(*) AS row_count, {sql.cents_to_amount("sum(cents)")} AS revenue
FROM archive GROUP BY 1
"""

REPAIRED_ARCHIVE = f"""
WITH {sql.EDITIONS},
repairs AS (
    SELECT DISTINCT ON (product) product, supplier, category FROM editions
    WHERE published_at = (SELECT max(published_at) FROM editions) AND supplier IS NOT NULL
    ORDER BY product, supplier, category NULLS LAST)
SELECT s.* REPLACE (coalesce(r.category, s.category) AS category,
                    coalesce(r.supplier, s.supplier) AS supplier, nullif(status, '') AS status)
FROM silver_archive s LEFT JOIN repairs r ON r.product = if(s.supplier = 'Unknown', s.product, NULL)
"""

ARCHIVE_WITHOUT_DORMANT_NAMES = """
WITH dormant AS (
    SELECT customer_name AS name FROM silver_archive s
    WHERE NOT EXISTS (SELECT 1 FROM raw_orders r
                      WHERE r.customer_name <> '' AND trim(r.customer_name, ' ') = s.customer_name)
    GROUP BY 1 HAVING max(processed_at) < '2023-07-01')
SELECT s.* REPLACE (if(trim(id, ' ') = name, NULL, id) AS id,
                    if(name IS NULL, customer_name, NULL) AS customer_name,
                    nullif(status, '') AS status)
FROM silver_archive s LEFT JOIN dormant ON customer_name = name
"""
