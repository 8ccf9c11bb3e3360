"""DuckDB reference SQL for :mod:`cupel.queries.events`."""

from cupel.queries import shared_sql as sql

EVENT_VALIDATION_RESULTS = f"""
WITH {sql.EVENTS}
SELECT event_id, status_code, verdict, bucket, object_key, reason FROM verdicts WHERE position = 0
"""

RECORD_VALIDATION_RESULTS = f"""
WITH {sql.EVENTS}
SELECT DISTINCT event_id, position, bucket, object_key, status_code, verdict
FROM verdicts WHERE has_records
"""

TRIGGER_EVENTS = f"""
WITH {sql.EVENTS} SELECT event_id, event_time, detail_key AS object_key FROM triggers
"""

TRIGGERS_BY_CAUSE = f"""
WITH {sql.EVENTS}
SELECT event_time::DATE AS day,
       CASE WHEN {sql.json_string("message", "$.detail.object.key")} IS NULL THEN 'no_key'
            WHEN detail_key ^@ 'silver/' OR detail_key ^@ 'gold/' THEN 'own_output'
            WHEN ends_with(detail_key, '/') THEN 'folder_marker'
            WHEN NOT detail_key ^@ 'raw/' THEN 'outside_raw'
            WHEN NOT {sql.is_data_file("detail_key")} THEN 'rejected'
            ELSE 'raw_file' END AS cause,
       count(*) AS deliveries, count(DISTINCT event_id) AS event_count
FROM triggers GROUP BY 1, 2
"""

LISTING_DISCREPANCIES = f"""
WITH {sql.EVENTS},
told AS (
    SELECT bucket, object_key, max(event_time) FILTER (created) AS last_created,
           max(event_time) FILTER (NOT created) AS last_deleted
    FROM notices GROUP BY bucket, object_key)
SELECT bucket, object_key, 'unannounced' AS finding, last_created, uploaded_at
FROM bucket_listing LEFT JOIN told USING (bucket, object_key)
WHERE last_created IS NULL OR last_created < uploaded_at
UNION ALL
SELECT bucket, object_key, 'vanished', last_created, NULL
FROM told ANTI JOIN bucket_listing USING (bucket, object_key)
WHERE last_created IS NOT NULL AND (last_deleted IS NULL OR last_deleted < last_created)
"""

INPUT_FILES = rf"""
WITH visible AS (
    SELECT *, string_split(object_key, '/') AS parts FROM bucket_listing
    WHERE left(parts[-1], 1) NOT IN ('', '_', '.')),
in_raw AS (
    SELECT bucket, object_key, 'raw_folder' AS mode FROM visible
    WHERE len(parts) = 2 AND parts[1] = 'raw' AND {sql.is_data_file("object_key")}),
chosen AS (
    FROM in_raw
    UNION ALL
    SELECT bucket, object_key, 'root_csv' FROM visible ANTI JOIN in_raw USING (bucket)
    WHERE len(parts) = 1 AND ends_with(object_key, '.csv'))
SELECT *, lower(string_split(object_key, '.')[-1]) AS format FROM chosen
UNION ALL
SELECT DISTINCT bucket, NULL, 'skip', NULL FROM bucket_listing ANTI JOIN chosen USING (bucket)
"""

FOLDER_USAGE = """
WITH placed AS (
    SELECT *, string_split(object_key, '/') AS parts, unnest(range(len(parts)))::INTEGER AS depth
    FROM bucket_listing WHERE NOT ends_with(object_key, '/'))
SELECT bucket, if(depth = 0, '', array_to_string(parts[:depth], '/') || '/') AS folder, depth,
       count(*) AS file_count, sum(size_bytes)::BIGINT AS total_bytes,
       count(*) FILTER (size_bytes < 1048576) AS small_files, max(uploaded_at) AS last_upload
FROM placed GROUP BY 1, 2, 3
"""

COMPACTION_GROUPS = f"""
WITH small AS (
    SELECT *, regexp_replace(object_key, '[^/]*$', '') AS folder,
           lower(string_split(object_key, '.')[-1]) AS format
    FROM bucket_listing WHERE {sql.is_data_file("object_key")} AND size_bytes < 1048576
        AND NOT contains('/' || object_key, '/_') AND NOT contains('/' || object_key, '/.')),
placed AS (
    SELECT *, sum(size_bytes) OVER (PARTITION BY bucket, folder, format ORDER BY object_key) AS upto
    FROM small)
SELECT bucket, folder, format, ((upto - size_bytes) // 134217728)::BIGINT AS group_no,
       count(*) AS file_count, sum(size_bytes)::BIGINT AS total_bytes,
       min(object_key) AS first_key, max(object_key) AS last_key
FROM placed GROUP BY ALL HAVING count(*) > 1
"""
