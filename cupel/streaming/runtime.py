"""Shared helpers for starting streaming queries and deduplicating streams."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from cupel import storage
from cupel.errors import ForeignTableError

# Duplicates must be detected however late they arrive, so state is kept on disk, not on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _apply_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily set any unset state store configs so that a starting query inherits them."""
    unset_keys = [key for key in STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def validate_output_checkpoint(
    spark: SparkSession, output_path: str, checkpoint_path: str
) -> None:
    """Reject a new checkpoint with non-empty output: its batches would be mistaken for replays."""
    is_new_checkpoint = not storage.exists(spark, f"{checkpoint_path}/metadata")
    if is_new_checkpoint and storage.glob_exists(spark, f"{output_path}/*"):
        raise ForeignTableError(
            f"{output_path} is not empty; a new stream needs a new folder"
        )


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    output_path: str,
    checkpoint_path: str,
    interval: str | None = None,
    cache: bool = False,
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its id to ``process_batch``.

    The handler must be idempotent, as batches can be replayed. With an ``interval`` such as
    ``"1 minute"`` the query keeps running. Without one it processes the available data and stops.

    ``cache`` materializes the whole batch before calling the handler. Stateful streams need this:
    state is only committed when the batch is computed, which the handler may skip on a replay.
    """
    spark = stream.sparkSession
    validate_output_checkpoint(spark, output_path, checkpoint_path)

    def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            batch_df.persist().write.save(format="noop", mode="append")
            process_batch(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.outputMode("update").trigger(**trigger)
    with _apply_state_settings(spark):
        return writer.foreachBatch(
            process_cached_batch if cache else process_batch
        ).start(checkpointLocation=checkpoint_path)


def deduplicate_stream(stream: DataFrame, least: Sequence[str] = ()) -> DataFrame:
    """Emit each distinct row once, in the batch where it first arrives, without a watermark.

    ``dropDuplicates`` would send all duplicates of a row to one task. An aggregation combines them
    before the shuffle, and a row is new as long as it has appeared in only one batch. Columns in
    ``least`` are excluded from the deduplication key and take their minimum value.
    """
    return (
        stream.withColumn("batch_time", current_timestamp())
        .groupBy(*stream.drop(*least).columns)
        .agg(
            *(F.min(name).alias(name) for name in least),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
        .filter("is_new")
        .drop("is_new")
    )
