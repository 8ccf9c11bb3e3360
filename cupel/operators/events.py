"""Parse and validate S3 event notifications and match them against trigger rules.

A ``payload`` uses one of two envelopes: a ``Records`` array with form-encoded keys, or a single
``detail`` object with an unencoded key. Each payload is parsed once, malformed payloads never fail
a job, and the last value wins for duplicate JSON keys. Except for :func:`audit_triggers` and
:func:`validate_records`, all transformations are stateless and support streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    get,
    isnotnull,
    posexplode,
    posexplode_outer,
    size,
    struct,
    to_json,
    try_variant_get,
    when,
)

from cupel.functions import object_keys
from cupel.functions.evaluation import with_pushdown_barrier
from cupel.functions.json_text import integer_at, parse_json_variant, string_at, text_at

# Source, event types and event names used in S3 notifications.
S3_EVENT_SOURCE = "aws.s3"
CREATED_TYPE = "Object Created"
DELETED_TYPE = "Object Deleted"
CREATED_NAME = "ObjectCreated"
DELETED_NAME = "ObjectRemoved"

# Validation response values.
STATUS_CODES = {"VALIDATED": 200, "REJECTED": 400, "ERROR": 500}
REJECTION_REASON = "Unsupported file extension"

INGESTION_BUCKET = "orders-ingest"
OUTPUT_PREFIXES = ("silver/", "gold/")

# Payload fields to parse.
_LOCATION_SHAPE = {"bucket": {"name": None}, "object": {"key": None, "size": None}}
_MESSAGE_SHAPE = {
    "Records": [{"eventName": None, "s3": _LOCATION_SHAPE}],
    "source": None,
    "detail-type": None,
    "detail": _LOCATION_SHAPE,
}


@dataclass(frozen=True)
class TriggerRule:
    """Event pattern that triggers a run. Matching is exact; ``buckets=None`` allows any bucket."""

    sources: Sequence[str] = (S3_EVENT_SOURCE,)
    event_types: Sequence[str] = (CREATED_TYPE,)
    buckets: Sequence[str] | None = (INGESTION_BUCKET,)


INGESTION_RULE = TriggerRule()


def _with_parsed_message(events: DataFrame) -> DataFrame:
    return events.withColumn(
        "message",
        with_pushdown_barrier(parse_json_variant(col("payload"), _MESSAGE_SHAPE)),
    )


def _with_entries(events: DataFrame) -> DataFrame:
    """Add ``has_records`` and an ``entries`` array of the records, or the message if it has none."""
    records = try_variant_get("message", "$.Records", "array<variant>")
    entries = when(col("has_records"), col("records")).otherwise(array("message"))
    return (
        _with_parsed_message(events)
        .withColumn("records", records)
        .withColumn("has_records", isnotnull("records") & (size("records") > 0))
        .withColumn("entries", entries)
    )


def _get_location_field(
    extractor: Callable[[Column, str], Column], path: str
) -> Column:
    """Extract ``path`` from ``entry.s3`` or ``entry.detail``, depending on the envelope."""
    record_value, detail_value = (
        extractor(col("entry"), f"$.{field}.{path}") for field in ("s3", "detail")
    )
    return when(col("has_records"), record_value).otherwise(detail_value)


def _with_object_location(entries: DataFrame) -> DataFrame:
    """Add the ``bucket`` and ``object_key`` of each ``entry``, and the undecoded ``sent_key``.

    A ``Records`` entry without a bucket name also gets a null ``object_key``.
    """
    locations = entries.withColumns(
        {
            "bucket": _get_location_field(text_at, "bucket.name"),
            "sent_key": _get_location_field(string_at, "object.key"),
        }
    )
    raw_key = col("sent_key")
    return locations.withColumn(
        "object_key",
        when(~col("has_records"), raw_key).when(
            isnotnull("bucket"), object_keys.decode_key(raw_key)
        ),
    )


def with_validation_result(objects: DataFrame) -> DataFrame:
    """Validate each ``object_key`` by extension, adding ``status_code``, ``verdict`` and ``reason``.

    Data files and folder markers pass; other keys are rejected. A null key is an error and also
    sets ``bucket`` to null.
    """
    key = col("object_key")
    is_valid = object_keys.is_data_file(key) | object_keys.is_folder_marker(key)
    results = objects.withColumn(
        "verdict",
        when(key.isNull(), "ERROR").when(is_valid, "VALIDATED").otherwise("REJECTED"),
    )
    verdict = col("verdict")
    status_cases = (when(verdict == name, code) for name, code in STATUS_CODES.items())
    return results.withColumns(
        {
            "bucket": when(key.isNotNull(), col("bucket")),
            "status_code": coalesce(*status_cases),
            "reason": when(verdict == "REJECTED", REJECTION_REASON),
        }
    )


def with_response_body(validation_results: DataFrame) -> DataFrame:
    """Add a JSON ``body`` to each validation result for consumers that expect a response."""
    verdict = col("verdict")
    status = verdict.alias("status")
    success_response = struct(status, "bucket", col("object_key").alias("key"))
    body = when(
        verdict == "VALIDATED", to_json(success_response, {"ignoreNullFields": "false"})
    ).otherwise(to_json(struct(status, "reason")))
    return validation_results.withColumn("body", body)


def extract_first_objects(events: DataFrame) -> DataFrame:
    """Add each event's ``envelope`` type and the ``bucket`` and ``object_key`` of its first object.

    ``sent_key`` is the key before decoding.
    """
    entries = _with_object_location(
        _with_entries(events).withColumn("entry", get("entries", 0))
    )
    envelope = when(col("has_records"), "records").otherwise("detail").alias("envelope")
    return entries.select(*events.columns, envelope, "sent_key", "bucket", "object_key")


def validate_events(events: DataFrame) -> DataFrame:
    """Validate the first object in each event and append the result columns."""
    return with_validation_result(extract_first_objects(events)).select(
        *events.columns, "status_code", "verdict", "bucket", "object_key", "reason"
    )


def validate_records(events: DataFrame) -> DataFrame:
    """Validate every record in batched notifications, deduplicating redelivered events."""
    entries = _with_entries(events).select(
        "event_id", "has_records", posexplode("records").alias("position", "entry")
    )
    objects = _with_object_location(entries).select(
        "event_id", "position", "bucket", "object_key"
    )
    return with_validation_result(objects.distinct()).select(
        *objects.columns, "status_code", "verdict"
    )


def filter_by_rule(events: DataFrame, rule: TriggerRule = INGESTION_RULE) -> DataFrame:
    """Return events that match ``rule``, adding ``bucket`` and ``object_key`` from ``detail``.

    ``has_key`` is true when the key is present and is a string.
    """
    message = col("message")
    bucket = text_at(message, "$.detail.bucket.name")
    matches_rule = (
        text_at(message, "$.source").isin(*rule.sources)
        & text_at(message, "$['detail-type']").isin(*rule.event_types)
        & (bucket.isNotNull() if rule.buckets is None else bucket.isin(*rule.buckets))
    )
    return (
        _with_parsed_message(events)
        .filter(matches_rule)
        .select(
            *events.columns,
            bucket.alias("bucket"),
            text_at(message, "$.detail.object.key").alias("object_key"),
            string_at(message, "$.detail.object.key").isNotNull().alias("has_key"),
        )
    )


def filter_raw_file_events(
    events: DataFrame, rule: TriggerRule = INGESTION_RULE
) -> DataFrame:
    """Return events that match ``rule`` and refer to a data file in the raw folder."""
    return filter_by_rule(events, rule).filter(
        object_keys.is_raw_file(col("object_key"))
    )


def extract_object_changes(events: DataFrame) -> DataFrame:
    """Return one row per object creation or deletion, from either envelope type."""
    entries = _with_object_location(
        _with_entries(events).select(
            "event_id",
            "event_time",
            "has_records",
            posexplode_outer("entries").alias("position", "entry"),
        )
    )
    event_name, detail_type = (
        text_at(col("entry"), path) for path in ("$.eventName", "$['detail-type']")
    )
    is_create_record = when(event_name.startswith(CREATED_NAME), True).when(
        event_name.startswith(DELETED_NAME), False
    )
    is_create_detail = when(detail_type == CREATED_TYPE, True).when(
        detail_type == DELETED_TYPE, False
    )
    object_change = struct(
        "bucket",
        "object_key",
        when(col("has_records"), is_create_record)
        .otherwise(is_create_detail)
        .alias("created"),
        _get_location_field(integer_at, "object.size").alias("size_bytes"),
    )
    return (
        entries.withColumn("notice", with_pushdown_barrier(object_change))
        .select("event_id", "event_time", "position", "notice.*")
        .dropna(subset=["bucket", "object_key", "created"])
    )


def audit_triggers(events: DataFrame, rule: TriggerRule = INGESTION_RULE) -> DataFrame:
    """Count runs triggered by ``rule`` per day and cause. Only ``raw_file`` events need a run."""
    key = col("object_key")
    cause = (
        when(~col("has_key"), "no_key")
        .when(key.rlike(f"^(?:{'|'.join(OUTPUT_PREFIXES)})"), "own_output")
        .when(object_keys.is_folder_marker(key), "folder_marker")
        .when(~key.startswith(object_keys.RAW_PREFIX), "outside_raw")
        .when(~object_keys.is_data_file(key), "rejected")
        .otherwise("raw_file")
    )
    return (
        filter_by_rule(events, rule)
        .groupBy(col("event_time").cast("date").alias("day"), cause.alias("cause"))
        .agg(
            count("*").alias("deliveries"),
            count_distinct("event_id").alias("event_count"),
        )
    )
