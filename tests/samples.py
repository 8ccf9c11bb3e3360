"""Synthetic order files and event notifications for the tests."""

from __future__ import annotations

import json

ORDERS_CSV_HEADER = "id,customer_name,product,amount,quantity,status\n"
CATALOG_CSV = "product,category,supplier,unit_cost\nPen,Office,North,0.5\n"


def make_order_csv(customer_name: str, status: str = "COMPLETED") -> str:
    return f"{ORDERS_CSV_HEADER}1,{customer_name},Pen,1.50,2,{status}\n"


def location(key, bucket="b") -> dict:
    return {"bucket": {"name": bucket}, "object": {"key": key}}


def records(*keys, **fields) -> str:
    return json.dumps({"Records": [{"s3": location(key)} for key in keys], **fields})


def detail(key, bucket="b", source="aws.s3", kind="Object Created") -> str:
    return json.dumps(
        {"source": source, "detail-type": kind, "detail": location(key, bucket)}
    )


def make_weekly_upload(spark, week_index: int):
    """Return one upload of 500 raw orders, dated `week_index` weeks after 2023-01-01."""
    lines_df = spark.range(500, numPartitions=1).toDF("line_no")
    return lines_df.selectExpr(
        f"concat('{week_index}-', line_no) AS id",
        *(f"'1' AS {name}" for name in ORDERS_CSV_HEADER.strip().split(",")[1:]),
        f"{week_index}L AS file_id",
        "line_no",
        f"'raw/{week_index}.csv' AS object_key",
        f"TIMESTAMP_NTZ '2023-01-01' + INTERVAL {week_index} WEEKS AS uploaded_at",
    )
