"""Jobs that validate input and write the results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

from cupel.operators import events, quality
from cupel.sinks.tables import overwrite_parquet


def write_event_validation_results(file_events_df: DataFrame, path: str) -> DataFrame:
    """Write each event's validation result and JSON response body; return the written table."""
    results_df = events.with_response_body(events.validate_events(file_events_df))
    return overwrite_parquet(results_df.drop("payload"), path)


def write_object_validation_results(listing_df: DataFrame, path: str) -> DataFrame:
    """Write each object's validation result and JSON response body; return the written table."""
    objects_df = listing_df.select("file_id", "bucket", "object_key")
    return overwrite_parquet(
        events.with_response_body(events.with_validation_result(objects_df)), path
    )


def quarantine_orders(raw_orders: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Run the schema checks on raw orders and return the accepted and quarantined rows.

    They are written to the ``outcome=accepted`` and ``outcome=quarantined`` partitions of ``path``
    in a single write, so the input is read once and each row goes to exactly one partition.
    """
    outcome = when(isnull("reasons"), "accepted").otherwise("quarantined")
    checked_df = quality.with_failed_checks(raw_orders).withColumn("outcome", outcome)
    written_df = overwrite_parquet(checked_df, path, "outcome")
    is_accepted = col("outcome") == "accepted"
    return written_df.filter(is_accepted).drop("outcome", "reasons"), written_df.filter(
        ~is_accepted
    ).drop("outcome")
