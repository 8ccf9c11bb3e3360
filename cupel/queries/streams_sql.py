"""Batch equivalents of the queries in :mod:`cupel.queries.streams`, written in DuckDB SQL."""

from cupel.queries import shared_sql as sql
from cupel.queries.refresh_sql import GOLD_FROM_RAW_ORDERS

GOLD_IF_TRIGGERED = f"""
WITH {sql.EVENTS}
FROM ({GOLD_FROM_RAW_ORDERS}) WHERE EXISTS (FROM triggers WHERE {sql.is_raw_file("detail_key")})
"""

HOURLY_VALIDATION_COUNTS = f"""
WITH {sql.EVENTS}
SELECT date_trunc('hour', event_time) AS hour_start, verdict,
       count(DISTINCT event_id) AS event_count,
       count(DISTINCT event_id) FILTER (sent_at > event_time + INTERVAL 10 MINUTE) AS late_events
FROM verdicts WHERE position = 0 GROUP BY 1, 2
"""

ARRIVAL_SESSIONS = f"""
WITH {sql.EVENTS},
arrivals AS (
    SELECT DISTINCT event_id, detail_bucket AS bucket, event_time FROM messages
    WHERE source = 'aws.s3' AND detail_type = 'Object Created' AND detail_bucket IS NOT NULL),
gaps AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY bucket ORDER BY event_time)
                           + INTERVAL 10 MINUTE AS opens
    FROM arrivals),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY bucket ORDER BY event_time) AS burst
    FROM gaps)
SELECT bucket, min(event_time) AS burst_start, max(event_time) AS burst_end, count(*) AS event_count
FROM numbered GROUP BY bucket, burst
"""

OBJECT_INVENTORY = f"""
WITH {sql.EVENTS}
SELECT DISTINCT ON (bucket, object_key) bucket, object_key, created AS present,
       if(created AND json_type(size) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                  AND TRY_CAST(size AS DOUBLE) % 1 = 0,
          TRY_CAST(size AS BIGINT), NULL) AS size_bytes,
       event_time AS changed_at
FROM notices ORDER BY bucket, object_key, event_time DESC, created, event_id DESC, position DESC
"""

RELEASED_AND_PENDING_ROWS = f"""
WITH {sql.EVENTS},
lines AS (
    SELECT file_id,
           (SELECT min(sent_at) FROM triggers
            WHERE {sql.is_raw_file("detail_key")} AND detail_key = object_key
              AND uploaded_at BETWEEN event_time - INTERVAL 1 HOUR AND event_time) AS announced
    FROM raw_orders)
SELECT file_id, count(announced) AS released_rows, count(*) - count(announced) AS waiting_rows,
       min(announced) AS announced_at
FROM lines GROUP BY file_id
"""

DISTINCT_LINES = f"""
WITH {sql.TRIMMED},
lines AS (SELECT id, customer_name, product, amount, quantity, status FROM trimmed)
SELECT DISTINCT * FROM lines WHERE id IS NOT NULL UNION ALL FROM lines WHERE id IS NULL
"""
