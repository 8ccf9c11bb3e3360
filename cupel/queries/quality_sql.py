"""DuckDB reference SQL for :mod:`cupel.queries.quality`."""

from cupel.queries import shared_sql as sql
from cupel.schemas import ORDER_FIELDS

QUARANTINED_ROWS = f"""
SELECT file_id, line_no, id, customer_name, product, amount, quantity, status,
       concat_ws(',',
           if(coalesce(trim(id, ' '), '') = '', 'missing_id', NULL),
           if(coalesce(trim(customer_name, ' '), '') = '', 'missing_customer', NULL),
           if(coalesce(trim(product, ' '), '') = '', 'missing_product', NULL),
           if({sql.number("amount")} IS NULL, 'bad_amount', NULL),
           CASE WHEN {sql.units("quantity")} IS NULL THEN 'bad_quantity'
                WHEN {sql.number("quantity")} % 1 <> 0 THEN 'fractional_quantity' END) AS reasons
FROM raw_orders WHERE reasons <> ''
"""

COLUMN_PROFILE = f"WITH {sql.SENT}" + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS missing,
           count(*) FILTER ({name} LIKE ' %' OR {name} LIKE '% ') AS padded,
           count(DISTINCT {name}) AS distinct_values, max(length({name}))::INTEGER AS max_length,
           first({name} ORDER BY uses DESC, {name}) AS top_value,
           coalesce(max(uses), 0) AS top_count
    FROM (SELECT {name}, count({name}) OVER (PARTITION BY {name}) AS uses FROM sent)"""
    for name in ORDER_FIELDS
)

UPLOAD_QUALITY = f"""
WITH {sql.CLEANED}, {sql.CATALOG},
faults AS (
    SELECT file_id, uploaded_at, id IS NULL AS no_id, coalesce(customer_name, '') = '' AS no_name,
           amount IS NULL OR quantity IS NULL AS no_price,
           NOT EXISTS (FROM catalog c WHERE c.product = o.product) AS no_match
    FROM cleaned o)
SELECT file_id, min(uploaded_at) AS uploaded_at, count(*) AS row_count,
       count(*) FILTER (no_id) AS missing_ids, count(*) FILTER (no_name) AS missing_customers,
       count(*) FILTER (no_price) AS unpriced_rows, count(*) FILTER (no_match) AS unmatched_rows,
       count(*) FILTER (NOT (no_id OR no_name OR no_price OR no_match)) / count(*) AS clean_share
FROM faults GROUP BY file_id
"""

DUPLICATE_IDS = f"""
WITH {sql.TRIMMED}
SELECT id, count(*) AS row_count, count(DISTINCT file_id) AS uploads,
       count(DISTINCT [customer_name, product, amount, quantity, status]) AS variants,
       CASE WHEN variants = 1 THEN 'copy'
            WHEN count(DISTINCT [customer_name, product, amount, quantity]) = 1 THEN 'status_update'
            ELSE 'conflict' END AS kind,
       min(uploaded_at) AS first_seen, max(uploaded_at) AS last_seen
FROM trimmed WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""

DUPLICATE_FILES = f"""
WITH {sql.SENT},
uploads AS (
    SELECT file_id, min(uploaded_at) AS uploaded_at, count(*) AS row_count,
           list_sort(list([id, customer_name, product, amount, quantity, status])) AS content
    FROM sent GROUP BY file_id)
SELECT file_id,
       first(file_id) OVER (PARTITION BY content ORDER BY uploaded_at, file_id) AS original_file_id,
       row_count
FROM uploads QUALIFY file_id <> original_file_id
"""

STATUS_TRANSITIONS = f"""
WITH {sql.SENT},
stays AS (
    FROM sent WHERE id IS NOT NULL
    WINDOW w AS (PARTITION BY id ORDER BY uploaded_at, file_id, line_no)
    QUALIFY row_number() OVER w = 1 OR status IS DISTINCT FROM lag(status) OVER w),
moves AS (
    SELECT id, lag(status) OVER w AS from_status, status AS to_status,
           epoch_us(uploaded_at) - epoch_us(lag(uploaded_at) OVER w) AS micros
    FROM stays WINDOW w AS (PARTITION BY id ORDER BY uploaded_at, file_id, line_no))
SELECT from_status, to_status, count(*) AS moves, count(DISTINCT id) AS order_count,
       sum(micros)::DOUBLE / count(*) / 3600000000 AS mean_hours
FROM moves WHERE micros IS NOT NULL GROUP BY from_status, to_status
"""

DAILY_BACKLOG = f"""
WITH {sql.SENT},
standings AS (
    SELECT DISTINCT ON (id, day) id, uploaded_at::DATE AS day, status FROM sent WHERE id IS NOT NULL
    ORDER BY id, day, uploaded_at DESC, file_id DESC, line_no DESC),
changes AS (
    FROM standings WINDOW w AS (PARTITION BY id ORDER BY day)
    QUALIFY row_number() OVER w = 1 OR status IS DISTINCT FROM lag(status) OVER w),
stays AS (
    SELECT status, day AS since, lead(day) OVER (PARTITION BY id ORDER BY day) AS until
    FROM changes),
days AS (SELECT DISTINCT status, unnest([since, until]) AS day FROM stays)
SELECT d.status, day, count(*) FILTER (since = day) AS entered,
       count(*) FILTER (until = day) AS moved_on,
       count(*) FILTER (since <= day AND coalesce(until > day, true)) AS open_orders
FROM days d JOIN stays s ON d.status IS NOT DISTINCT FROM s.status
WHERE day IS NOT NULL GROUP BY d.status, day
"""

OVERLAPPING_FILES = f"""
WITH {sql.TRIMMED},
traced AS (
    SELECT file_id, id, count(*) OVER (PARTITION BY file_id) AS row_count,
           first(file_id) OVER (PARTITION BY {", ".join(ORDER_FIELDS)}
                                ORDER BY uploaded_at, file_id) AS source
    FROM trimmed),
sources AS (
    SELECT file_id, row_count, source, count(*) AS lines FROM traced
    WHERE id IS NOT NULL AND source <> file_id GROUP BY ALL)
SELECT file_id, row_count, sum(lines)::BIGINT AS repeated_rows,
       first(source ORDER BY lines DESC, source) AS source_file_id, max(lines) AS source_rows
FROM sources GROUP BY file_id, row_count
"""

OVERSTATED_CUSTOMERS = f"""
WITH {sql.SILVER},
views AS (
    SELECT 'total' AS view, customer_name, id, cents FROM silver
    UNION ALL SELECT 'sent', customer_name, id, cents FROM cleaned
    UNION ALL SELECT 'net', customer_name, id, cents FROM cleaned
    QUALIFY id IS NULL OR 1 = row_number() OVER (
        PARTITION BY id ORDER BY uploaded_at DESC, file_id DESC, line_no DESC)),
sums AS (
    SELECT customer_name, count(id) FILTER (view = 'total') AS total_orders,
           count(id) FILTER (view = 'net') AS net_orders,
           coalesce(sum(cents) FILTER (view = 'total'), 0) AS total,
           coalesce(sum(cents) FILTER (view = 'sent'), 0) AS sent,
           coalesce(sum(cents) FILTER (view = 'net'), 0) AS net
    FROM views GROUP BY customer_name)
SELECT customer_name, total_orders, net_orders, {sql.cents_to_amount("total")} AS total_spent,
       {sql.cents_to_amount("net")} AS net_spent, {sql.cents_to_amount("sent - net")} AS repeat_excess,
       {sql.cents_to_amount("total - sent")} AS catalog_excess
FROM sums WHERE total_orders <> net_orders OR total <> net
"""

PRICE_REPAIRS = rf"""
WITH {sql.CLEANED},
medians AS (
    SELECT product, quantile_disc(amount, 0.5) AS usual FROM cleaned WHERE amount > 0
    GROUP BY product HAVING count(*) >= 5),
reread AS (
    SELECT file_id, line_no, c.product,
           regexp_replace(s.amount, '^\s*[$€£]?\s*|\s*[$€£]?\s*$', '', 'g') AS bare_amount,
           regexp_replace(s.quantity, '(?i)^\s+|\s*(x|pcs?|pieces?|units?)?\s*$', '', 'g')
               AS bare_units,
           coalesce(c.amount, if(regexp_full_match(bare_amount, '[+-]?\d+(\.\d+|,\d\d?)?'),
                                 {sql.number("replace(bare_amount, ',', '.')")}, NULL)) AS stated,
           coalesce(c.quantity, if(regexp_full_match(bare_units, '[+-]?\d+'),
                                   {sql.units("bare_units")}, NULL)) AS units
    FROM cleaned c JOIN sent s USING (file_id, line_no)
    WHERE c.amount IS NULL OR c.quantity IS NULL)
SELECT file_id, line_no, coalesce(stated, usual) AS amount, units AS quantity,
       if(stated IS NULL, 'usual_price', 'notation') AS basis,
       {sql.cents_to_amount(sql.cents("amount * units"))} AS total_price
FROM reread LEFT JOIN medians USING (product) WHERE amount * units IS NOT NULL
"""
