"""DuckDB reference SQL for :mod:`cupel.queries.feeds`."""

from cupel.queries import shared_sql as sql
from cupel.schemas import ORDER_FIELDS

_FIELDS = ", ".join(f"{sql.cell(repr(name))} AS {name}" for name in ORDER_FIELDS)

CSV_LINES = f"""
WITH {sql.FEEDS}
SELECT file_id, {_FIELDS}, len(cells) <> len(names) AS malformed
FROM lowered WHERE format = 'csv'
"""

JSON_LINES = f"""
WITH {sql.FEEDS}
SELECT * REPLACE ({sql.number("amount")} AS amount, {sql.units("quantity")} AS quantity)
FROM (SELECT file_id, {_FIELDS}, if(names IS NULL, line, NULL) AS corrupt_line
      FROM records WHERE format = 'json')
"""

CSV_COLUMN_TYPES = rf"""
WITH {sql.FEEDS},
columns AS (
    SELECT file_id, generate_subscripts(names, 1)::INTEGER AS position,
           nullif(unnest(names), '') AS column_name
    FROM headers),
filled AS (
    SELECT *, regexp_full_match(v, '[+-]?\d+') AS digits,
           regexp_full_match(v, '\d\d\d\d-\d\d-\d\d') AS dashed
    FROM (SELECT file_id, generate_subscripts(cells, 1) AS position, unnest(cells) AS v
          FROM records WHERE format = 'csv')
    WHERE v IS NOT NULL)
SELECT file_id, position, column_name,
       CASE WHEN count(v) = 0 THEN 'string'
            WHEN bool_and(digits AND TRY_CAST(v AS INTEGER) IS NOT NULL) THEN 'int'
            WHEN bool_and(digits AND TRY_CAST(v AS BIGINT) IS NOT NULL) THEN 'bigint'
            WHEN bool_and(regexp_full_match(v, ' *({sql.NUMBER_PATTERN}|NaN) *')) THEN 'double'
            WHEN bool_and(lower(v) IN ('true', 'false')) THEN 'boolean'
            WHEN bool_and(dashed AND TRY_CAST(v AS DATE) IS NOT NULL) THEN 'date'
            ELSE 'string' END AS inferred_type,
       count(v) AS value_count
FROM columns LEFT JOIN filled USING (file_id, position)
GROUP BY file_id, position, column_name
"""

JSON_FIELD_TYPES = f"""
WITH {sql.FEEDS},
fields AS (
    SELECT file_id, place, key AS field,
           CASE WHEN type IN ('BIGINT', 'UBIGINT')
                THEN if(TRY_CAST(value AS BIGINT) IS NULL, 'double', 'bigint')
                ELSE MAP {{'DOUBLE': 'double', 'BOOLEAN': 'boolean', 'OBJECT': 'struct',
                           'ARRAY': 'array', 'VARCHAR': 'string'}}[type] END AS kind
    FROM lines, json_each(document)
    WHERE format = 'json'
    QUALIFY id = max(id) OVER (PARTITION BY file_id, place, key))
SELECT field,
       CASE WHEN min(kind) = max(kind) THEN min(kind)
            WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(DISTINCT file_id) AS file_count, count(*) AS line_count, count(kind) AS value_count
FROM fields GROUP BY field
"""

FILE_LAYOUTS = f"""
WITH {sql.FEEDS},
named AS (
    SELECT file_id, list_transform(flatten(list(names)), lambda name: lower(name)) AS names
    FROM (SELECT file_id, names FROM headers
          UNION ALL SELECT file_id, names FROM records WHERE format = 'json')
    GROUP BY file_id),
readable AS (
    SELECT file_id, coalesce(names, []) AS columns,
           (SELECT count(*) FROM records r WHERE r.file_id = files.file_id) AS row_count
    FROM files LEFT JOIN named USING (file_id) WHERE format IS NOT NULL)
SELECT file_id, format, row_count,
       {sql.first_present_column("customer_name", "customer_id", "id")} AS customer_source,
       if(list_contains(columns, 'id'), 'id', customer_source) AS id_source,
       {sql.first_present_column("status", "category")} AS status_source,
       list_contains(columns, 'amount') AS has_amount,
       list_contains(columns, 'quantity') AS has_quantity,
       CASE WHEN format IS NULL THEN 'unsupported' WHEN row_count = 0 THEN 'empty'
            WHEN NOT list_contains(columns, 'product') THEN 'no_product'
            WHEN customer_source IS NULL THEN 'no_customer' ELSE 'ready' END AS outcome
FROM files LEFT JOIN readable USING (file_id)
"""

CLEANED_CSV_LINES = f"""
WITH {sql.FEEDS}
SELECT file_id, id, customer_name, product, amount, quantity, total_price, status
FROM ({sql.select_feed_orders("lowered")}) WHERE format = 'csv'
"""

HEADER_MISMATCHES = f"""
WITH {sql.FEEDS},
found AS (SELECT file_id, list_transform(names, lambda name: lower(name)) AS names FROM headers)
SELECT file_id,
       coalesce(list_aggregate(list_transform({list(ORDER_FIELDS)}, lambda name, place:
           if(names[place] = name, NULL, concat(name, '=', names[place]))), 'string_agg'), '')
           AS misread,
       greatest(len(names) - {len(ORDER_FIELDS)}, 0)::INTEGER AS extra_columns,
       len(lines) - 1 AS row_count
FROM found JOIN files USING (file_id) WHERE names <> {list(ORDER_FIELDS)}
"""
