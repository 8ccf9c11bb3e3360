"""Reusable DuckDB SQL fragments for the cleaning, money, feed and event rules.

Upper-case constants named after a relation are CTEs for a ``WITH`` clause. They are kept simple
and written independently of the Spark code so that comparing the two is a meaningful check.
"""

RUN_TIMESTAMP = "'2024-01-01T00:00:00.000Z'"
NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


def number(text: str) -> str:
    value = f"TRY_CAST({text} AS DOUBLE)"
    return f"if(regexp_full_match({text}, ' *{NUMBER_PATTERN} *') AND isfinite({value}), {value}, NULL)"


def units(text: str) -> str:
    return f"TRY_CAST(trunc({number(text)}) AS INTEGER)"


def cents(value: str, multiplier: str = "1") -> str:
    return f"round(TRY_CAST(({value})::VARCHAR AS DECIMAL(36, 18)) * {multiplier} * 100)::HUGEINT"


def cents_to_amount(value: str) -> str:
    return f"(({value})::VARCHAR || 'e-2')::DOUBLE"


def is_data_file(key: str) -> str:
    return rf"regexp_matches(lower({key}), '\.(csv|json|parquet)$')"


def is_raw_file(key: str) -> str:
    return f"(starts_with({key}, 'raw/') AND {is_data_file(key)})"


def verdict(key: str) -> str:
    return f"""CASE WHEN {key} IS NULL THEN 'ERROR'
        WHEN {is_data_file(key)} OR ends_with({key}, '/') THEN 'VALIDATED' ELSE 'REJECTED' END"""


def json_string(document: str, path: str) -> str:
    return f"if(json_type({document}, '{path}') = 'VARCHAR', {document} ->> '{path}', NULL)"


def url_decode(key: str) -> str:
    """Build SQL to URL-decode per character, so each invalid UTF-8 sequence yields one U+FFFD."""
    continuation_byte = "%[89AB][[:xdigit:]]"
    char_pattern = "|".join(
        [
            f"%(?:F0%[9AB]|F[1-3]%[89AB]|F4%8)[[:xdigit:]](?:{continuation_byte}){{0,2}}",
            f"%(?:E0%[AB]|E[1-9ABCEF]%[89AB]|ED%[89])[[:xdigit:]](?:{continuation_byte})?",
            f"%(?:C[2-9A-F]|D[[:xdigit:]]){continuation_byte}",
            "%[[:xdigit:]]{2}",
            ".",
        ]
    )
    return f"""if({key} = '', '', array_to_string(list_transform(
        regexp_extract_all(replace({key}, '+', ' '), '(?is){char_pattern}'),
        lambda part: coalesce(try(url_decode(part)), chr(65533))), ''))"""


def select_cleaned_orders(source: str) -> str:
    """Build a query that cleans orders from a relation with the six order fields as strings."""
    return f"""
    SELECT *, {cents("amount", "quantity")} AS cents, {cents_to_amount("cents")} AS total_price
    FROM (SELECT * REPLACE (trim(customer_name, ' ') AS customer_name,
                            trim(product, ' ') AS product,
                            {number("amount")} AS amount, {units("quantity")} AS quantity)
          FROM {source})"""


def select_cleaned_catalog(source: str) -> str:
    return f"""
    SELECT * REPLACE (trim(nullif(product, ''), ' ') AS product,
                      nullif(category, '') AS category, nullif(supplier, '') AS supplier)
    FROM {source}"""


def select_enriched_orders(source: str) -> str:
    return f"""
    SELECT o.*, coalesce(c.category, o.status, 'General') AS category,
           coalesce(c.supplier, 'Unknown') AS supplier, {RUN_TIMESTAMP} AS processed_at
    FROM {source} o LEFT JOIN catalog c ON o.product = c.product"""


SILVER_COLUMNS = """id, customer_name, product, category, supplier, amount, quantity, total_price,
    status, processed_at"""

MEASURES = f"""count(id) AS total_orders, {cents_to_amount("sum(cents)")} AS total_spent,
    {cents_to_amount("sign(sum(cents)) * ((2 * abs(sum(cents)) + count(cents)) // (2 * count(cents)))")}
        AS avg_order_value"""

STATUS_CODE = (
    "CASE verdict WHEN 'VALIDATED' THEN 200 WHEN 'REJECTED' THEN 400 ELSE 500 END"
)

SENT = """sent AS (
    SELECT * REPLACE (nullif(id, '') AS id, nullif(customer_name, '') AS customer_name,
                      nullif(product, '') AS product, nullif(amount, '') AS amount,
                      nullif(quantity, '') AS quantity, nullif(status, '') AS status)
    FROM raw_orders)"""

TRIMMED = f"""{SENT}, trimmed AS (
    SELECT * REPLACE (trim(customer_name, ' ') AS customer_name, trim(product, ' ') AS product)
    FROM sent)"""

CLEANED = f"{SENT}, cleaned AS ({select_cleaned_orders('sent')})"

CATALOG = f"catalog AS ({select_cleaned_catalog('product_catalog')})"

EDITIONS = f"editions AS ({select_cleaned_catalog('catalog_editions')})"

SILVER = f"{CLEANED}, {CATALOG}, silver AS ({select_enriched_orders('cleaned')})"

ARCHIVE = f"archive AS (SELECT *, {cents('total_price')} AS cents FROM silver_archive)"

RESELLER = f"""reseller AS (
    SELECT customer_id AS id, customer_id::VARCHAR AS customer_name,
           trim(product, ' ') AS product, if(isfinite(amount), amount, NULL) AS amount,
           1 AS quantity, category AS status, {cents("amount")} AS cents,
           {cents_to_amount("cents")} AS total_price
    FROM reseller_orders)"""

# Parse feed files into one row per non-blank line, then one row per record with its column
# names and values. select_feed_orders then collects each file's full set of columns.
FEEDS = r"""
files AS (
    SELECT file_id, nullif(regexp_extract(lower(object_key), '\.(csv|json)$', 1), '') AS format,
           list_filter(regexp_split_to_array(body, '\r?\n'),
                       lambda line: regexp_matches(line, '[^[:space:]]')) AS lines
    FROM feed_files),
lines AS (
    SELECT *,
           list_transform(
               regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
               lambda field: if(regexp_full_match(field, '"(?:[^"]|"")*"'),
                                replace(field[2:-2], '""', '"'), field)) AS fields,
           if(json_type(try(line::JSON)) = 'OBJECT', try(line::JSON), NULL) AS document
    FROM (SELECT file_id, format, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
          FROM files WHERE format IS NOT NULL)),
headers AS (SELECT file_id, fields AS names FROM lines WHERE format = 'csv' AND place = 1),
records AS (
    SELECT file_id, format, line, names,
           list_transform(fields, lambda field: nullif(field, '')) AS cells
    FROM lines JOIN headers USING (file_id) WHERE place > 1
    UNION ALL
    SELECT file_id, format, line, list_reverse(json_keys(document)),
           list_reverse(document ->> '$.*')
    FROM lines WHERE format = 'json'),
lowered AS (SELECT * REPLACE (list_transform(names, lambda n: lower(n)) AS names) FROM records)"""


def cell(name: str) -> str:
    return f"cells[list_position(names, {name})]"


def first_present_column(*names: str) -> str:
    return f"list_filter({list(names)}, lambda name: list_contains(columns, name))[1]"


def select_feed_orders(source: str) -> str:
    """Build a query that cleans orders from feed records, resolving columns per file."""
    customer_col = first_present_column("customer_name", "customer_id", "id")
    status_col = first_present_column("status", "category")
    return select_cleaned_orders(f"""(
    SELECT file_id, format, {cell(f"if(list_contains(columns, 'id'), 'id', {customer_col})")} AS id,
           {cell(customer_col)} AS customer_name, {cell("'product'")} AS product,
           if(list_contains(columns, 'amount'), {cell("'amount'")}, '0') AS amount,
           if(list_contains(columns, 'quantity'), {cell("'quantity'")}, '1') AS quantity,
           if({status_col} IS NULL, 'COMPLETED', {cell(status_col)}) AS status
    FROM {source}
    JOIN (SELECT file_id, list_distinct(flatten(list(names))) AS columns
          FROM {source} GROUP BY file_id) USING (file_id)
    WHERE list_contains(columns, 'product') AND {customer_col} IS NOT NULL)""")


# Parse one row per event, then explode to one row per referenced object: each Records entry,
# or the detail field if the event has no records.
EVENTS = f"""
messages AS (
    SELECT *, try(payload::JSON) AS message, message ->> '$.source' AS source,
           message ->> '$."detail-type"' AS detail_type,
           message ->> '$.detail.bucket.name' AS detail_bucket,
           message ->> '$.detail.object.key' AS detail_key,
           coalesce(json_array_length(message, '$.Records'), 0) > 0 AS has_records
    FROM file_events),
entries AS (
    SELECT *, unnest(message -> '$.Records[*]') AS record,
           generate_subscripts(message -> '$.Records[*]', 1)::INTEGER - 1 AS position
    FROM messages WHERE has_records),
objects AS (
    SELECT * EXCLUDE (record), record ->> '$.s3.bucket.name' AS bucket,
           {json_string("record", "$.s3.object.key")} AS sent_key,
           if(bucket IS NULL, NULL, {url_decode("sent_key")}) AS object_key,
           record -> '$.s3.object.size' AS size,
           CASE WHEN starts_with(record ->> '$.eventName', 'ObjectCreated') THEN true
                WHEN starts_with(record ->> '$.eventName', 'ObjectRemoved') THEN false
           END AS created
    FROM entries
    UNION ALL BY NAME
    SELECT *, 0 AS position, detail_bucket AS bucket,
           {json_string("message", "$.detail.object.key")} AS object_key,
           message -> '$.detail.object.size' AS size,
           CASE detail_type WHEN 'Object Created' THEN true WHEN 'Object Deleted' THEN false
           END AS created
    FROM messages WHERE NOT has_records),
verdicts AS (
    SELECT * REPLACE (if(object_key IS NULL, NULL, bucket) AS bucket),
           {verdict("object_key")} AS verdict, {STATUS_CODE} AS status_code,
           if(verdict = 'REJECTED', 'Unsupported file extension', NULL) AS reason
    FROM objects),
notices AS (
    SELECT * FROM objects
    WHERE bucket IS NOT NULL AND object_key IS NOT NULL AND created IS NOT NULL),
triggers AS (
    SELECT * FROM messages
    WHERE source = 'aws.s3' AND detail_type = 'Object Created'
      AND detail_bucket = 'orders-ingest')"""
