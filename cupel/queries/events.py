"""Queries over file event notifications and the bucket listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cupel.operators import events, listing
from cupel.plans.validation import write_event_validation_results
from cupel.queries.inputs import file_events
from cupel.sinks.layout import TARGET_FILE_BYTES
from cupel.sources.tables import load
from cupel.storage import new_scratch_path


def validate_file_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the validation result for each file event."""
    results_df = write_event_validation_results(
        file_events(spark, data_dir), new_scratch_path(spark, "verdicts")
    )
    return results_df.select(
        "event_id", "status_code", "verdict", "bucket", "object_key", "reason"
    )


def validate_all_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every record in each batched notification, not only the first."""
    return events.validate_records(file_events(spark, data_dir))


def route_trigger_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that match the trigger rule."""
    matched_df = events.filter_by_rule(file_events(spark, data_dir))
    return matched_df.select("event_id", "event_time", "object_key")


def self_trigger_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the runs started by the trigger rule, by day and cause."""
    return events.audit_triggers(file_events(spark, data_dir))


def event_listing_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile notifications with the bucket listing and return the mismatched objects."""
    return listing.reconcile_with_events(
        load(spark, data_dir, "bucket_listing"), file_events(spark, data_dir)
    )


def select_input_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files that the main job would read in each bucket."""
    return listing.input_files(load(spark, data_dir, "bucket_listing"))


def folder_usage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files, bytes and small files under each folder to identify compaction candidates."""
    return listing.compute_folder_usage(load(spark, data_dir, "bucket_listing"))


def compaction_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each folder's small files for compaction to the default target file size."""
    return listing.plan_compaction_groups(
        load(spark, data_dir, "bucket_listing"), TARGET_FILE_BYTES
    )
