"""DuckDB reference SQL for :mod:`cupel.queries.refresh`."""

from cupel.queries import shared_sql as sql

GOLD_FROM_RAW_ORDERS = f"""
WITH {sql.SILVER}
SELECT customer_name, {sql.MEASURES}, {sql.RUN_TIMESTAMP} AS last_updated
FROM silver GROUP BY customer_name
"""

SILVER_FROM_RAW_ORDERS = f"WITH {sql.SILVER} SELECT {sql.SILVER_COLUMNS} FROM silver"

SILVER_FROM_RESELLER = f"""
WITH {sql.RESELLER}, {sql.CATALOG}
SELECT {sql.SILVER_COLUMNS} FROM ({sql.select_enriched_orders("reseller")})
"""

STORED_SILVER_FROM_RESELLER = f"""
SELECT * REPLACE (nullif(status, '') AS status) FROM ({SILVER_FROM_RESELLER})
"""

GOLD_FROM_JSON_UPLOADS = f"""
WITH {sql.FEEDS}, {sql.CATALOG}, cleaned AS ({sql.select_feed_orders("records")})
SELECT customer_name, {sql.MEASURES}
FROM ({sql.select_enriched_orders("cleaned")}) WHERE format = 'json' GROUP BY customer_name
"""

SILVER_BY_FORMAT_AND_STATUS = f"""
WITH {sql.FEEDS}, {sql.CATALOG}, {sql.RESELLER},
cleaned AS (
    SELECT format, product, status, cents FROM ({sql.select_feed_orders("lowered")})
    UNION ALL SELECT 'parquet', product, status, cents FROM reseller)
SELECT format, nullif(status, '') AS status, count(*) AS silver_rows,
       {sql.cents_to_amount("sum(cents)")} AS revenue
FROM ({sql.select_enriched_orders("cleaned")}) GROUP BY 1, 2
"""

GOLD_FROM_ACCEPTED_FILES = f"""
WITH {sql.SILVER}
SELECT customer_name, {sql.MEASURES}, {sql.RUN_TIMESTAMP} AS last_updated
FROM silver
WHERE file_id IN (SELECT file_id FROM bucket_listing
                  WHERE bucket = 'orders-ingest' AND {sql.is_raw_file("object_key")})
GROUP BY customer_name
"""

LAYER_TOTALS = f"""
WITH {sql.SILVER}
SELECT (SELECT count(*) FROM cleaned) AS raw_rows,
       (SELECT count(*) FROM cleaned ANTI JOIN catalog USING (product)) AS unmatched_rows,
       count(*) AS silver_rows,
       (SELECT count(*) FROM (SELECT DISTINCT customer_name FROM silver)) AS gold_customers,
       count(id) AS gold_orders,
       (SELECT {sql.cents_to_amount("coalesce(sum(cents), 0)")} FROM cleaned) AS raw_total,
       {sql.cents_to_amount("coalesce(sum(cents), 0)")} AS silver_total,
       silver_total AS gold_total
FROM silver
"""

GOLD_FROM_VISIBLE_RAW_FILES = f"""
WITH {sql.SILVER}
SELECT customer_name, {sql.MEASURES}
FROM silver WHERE regexp_full_match(object_key, 'raw/[^/_.][^/]*') GROUP BY customer_name
"""

GOLD_FROM_CSV_UPLOADS = f"""
WITH {sql.FEEDS}, {sql.CATALOG}, cleaned AS ({sql.select_feed_orders("lowered")})
SELECT customer_name, {sql.MEASURES}
FROM ({sql.select_enriched_orders("cleaned")}) WHERE format = 'csv' GROUP BY customer_name
"""
