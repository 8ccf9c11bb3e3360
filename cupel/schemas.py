"""Data lake table schemas, declared explicitly to avoid schema inference on read."""

ORDER_FIELDS = ("id", "customer_name", "product", "amount", "quantity", "status")
ORDER_STRING_SCHEMA = ", ".join(f"{name} string" for name in ORDER_FIELDS)

# Sort key that determines which raw row is the latest, regardless of arrival order.
UPLOAD_SORT_COLUMNS = ("uploaded_at", "file_id", "line_no")

RAW_ORDERS = f"{ORDER_STRING_SCHEMA}, file_id bigint, line_no bigint, object_key string, uploaded_at timestamp_ntz"
RESELLER_ORDERS = "customer_id bigint, product string, amount double, category string, supplier string"
FEED_FILES = "file_id bigint, object_key string, uploaded_at timestamp_ntz, body string"
CATALOG = "product string, category string, supplier string, unit_cost double"
CATALOG_EDITIONS = f"published_at timestamp_ntz, {CATALOG}"
BUCKET_LISTING = (
    "file_id bigint, bucket string, object_key string, size_bytes bigint, "
    "uploaded_at timestamp_ntz"
)
BINARY_FILES = "path string, modificationTime timestamp, length bigint, content binary"
FILE_EVENTS = (
    "event_id bigint, event_time timestamp_ntz, sent_at timestamp_ntz, payload string"
)

SILVER_COLUMNS = (
    "id",
    "customer_name",
    "product",
    "category",
    "supplier",
    "amount",
    "quantity",
    "total_price",
    "status",
    "processed_at",
)
GOLD_MEASURES = ("total_orders", "total_spent", "avg_order_value")
GOLD_COLUMNS = ("customer_name", *GOLD_MEASURES, "last_updated")
GOLD = (
    "customer_name string, total_orders bigint, total_spent double, avg_order_value double, "
    "last_updated string"
)
EXACT_GOLD = f"{GOLD}, spent_cents decimal(38,0), spent_excess double"


def silver(id_type: str = "string") -> str:
    """Return the silver schema. The order id keeps its data type from the source feed."""
    return (
        f"id {id_type}, customer_name string, product string, category string, supplier string, "
        "amount double, quantity int, total_price double, status string, processed_at string"
    )
