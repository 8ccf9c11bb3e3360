"""DuckDB reference SQL for :mod:`cupel.queries.steps`."""

from cupel.queries import shared_sql as sql
from cupel.queries.refresh_sql import GOLD_FROM_RAW_ORDERS


def _select_from_both_feeds(column: str) -> str:
    return f"""
    WITH {sql.CLEANED}, {sql.RESELLER}
    SELECT 'raw_orders' AS feed, {column} FROM cleaned
    UNION ALL
    SELECT 'reseller_orders', {column} FROM (SELECT * REPLACE (id::VARCHAR AS id) FROM reseller)"""


def _select_per_line(columns: str, source: str) -> str:
    return f"WITH {sql.SILVER} SELECT file_id, line_no, {columns} FROM {source}"


def _select_per_event(columns: str, condition: str = "true") -> str:
    return f"""
    WITH {sql.EVENTS} SELECT event_id, {columns} FROM verdicts WHERE position = 0 AND {condition}"""


CUSTOMERS = _select_from_both_feeds("customer_name")
STATUSES = _select_from_both_feeds("status")
IDS = _select_from_both_feeds("id")
QUANTITIES = _select_from_both_feeds("quantity")
AMOUNTS = _select_from_both_feeds("amount")

TRIMMED_KEYS = _select_per_line("customer_name, product", "cleaned")
LINE_TOTALS = _select_per_line("amount, quantity, total_price", "cleaned")
CLEANED_LINES = _select_per_line(
    "id, customer_name, product, amount, quantity, status, total_price", "cleaned"
)
CATALOG_MATCHES = _select_per_line(
    "product, category, supplier", "cleaned LEFT JOIN catalog USING (product)"
)
CATEGORIES = _select_per_line("category", "silver")
SUPPLIERS = _select_per_line("supplier", "silver")
PROCESSED_TIMESTAMPS = _select_per_line("processed_at", "silver")

FILLED_RESELLER_ORDERS = f"""
WITH {sql.RESELLER}, {sql.CATALOG}
SELECT id, product, coalesce(category, 'Uncategorized') AS category,
       coalesce(supplier, 'Unknown') AS supplier
FROM reseller LEFT JOIN catalog USING (product)
"""

ORDER_COUNTS = f"SELECT customer_name, total_orders FROM ({GOLD_FROM_RAW_ORDERS})"
SPENDING = f"SELECT customer_name, total_spent FROM ({GOLD_FROM_RAW_ORDERS})"
MEAN_ORDER_VALUES = (
    f"SELECT customer_name, avg_order_value FROM ({GOLD_FROM_RAW_ORDERS})"
)
RAW_ROW_COUNT = "SELECT count(*) AS raw_rows FROM raw_orders"
CUSTOMER_COUNT = f"SELECT count(*) AS customers FROM ({GOLD_FROM_RAW_ORDERS})"

RECORD_OBJECTS = _select_per_event(
    "bucket, object_key", "has_records AND verdict <> 'ERROR'"
)
DETAIL_OBJECTS = _select_per_event(
    "bucket, object_key", "NOT has_records AND verdict <> 'ERROR'"
)
DECODED_KEYS = _select_per_event(
    "sent_key, object_key", "has_records AND verdict <> 'ERROR'"
)
ACCEPTED_KEYS = _select_per_event("object_key", "verdict = 'VALIDATED'")
MALFORMED_EVENTS = _select_per_event("payload", "verdict = 'ERROR'")
RESPONSES = _select_per_event("""status_code,
    if(verdict = 'VALIDATED', json_object('status', verdict, 'bucket', bucket, 'key', object_key),
       json_merge_patch('{}', json_object('status', verdict, 'reason', reason))
    )::VARCHAR AS body""")

CREATIONS_AND_DELETIONS = f"""
WITH {sql.EVENTS}
SELECT event_id, detail_bucket AS bucket, detail_key AS object_key FROM messages
WHERE source = 'aws.s3' AND detail_type IN ('Object Created', 'Object Deleted')
  AND detail_bucket IS NOT NULL
"""
