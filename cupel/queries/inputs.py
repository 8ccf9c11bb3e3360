"""Loaders for snapshot tables that need preprocessing before being passed to operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cupel.operators.skew import repartition_for_parallelism
from cupel.sources.feed_blocks import split_uploads_into_blocks
from cupel.sources.tables import load, load_stream


def load_feed_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed files and split them into blocks of lines."""
    return split_uploads_into_blocks(load(spark, data_dir, "feed_files"))


def file_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the file events, repartitioned for parallel parsing."""
    return repartition_for_parallelism(load(spark, data_dir, "file_events"))


def load_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the file events as a streaming DataFrame, repartitioned for parallel parsing."""
    static_df = load(spark, data_dir, "file_events")
    return repartition_for_parallelism(
        load_stream(spark, data_dir, "file_events"), source=static_df
    )
