"""Tables maintained incrementally from a stream of file events.

None of them uses a watermark: events can be days late and must still be counted. Each batch
appends its pre-aggregated rows, which are merged with earlier ones on read or during compaction.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when
from pyspark.sql.streaming import StreamingQuery

from cupel.functions.times import (
    duration_micros,
    epoch_micros,
    floor_to_multiple,
    hour_start,
)
from cupel.operators import events
from cupel.operators.repeats import newest_per_key
from cupel.sinks.merge import MergeOnReadTable
from cupel.streaming.runtime import deduplicate_stream, start_foreach_batch

TEN_MINUTES = timedelta(minutes=10)


class Monitor(ABC):
    """Base class for merge-on-read tables that map events to rows and reduce across batches."""

    SCHEMA: str

    def __init__(self, spark: SparkSession, path: str):
        self._table = MergeOnReadTable(spark, path, self.SCHEMA, self._reduce)

    def read(self) -> DataFrame:
        return self._table.read()

    def compact(self) -> None:
        """Replace the stored batches with their merged result. The stream must not be running."""
        self._table.compact()

    def follow(
        self, file_events: DataFrame, checkpoint_path: str, interval: str | None = None
    ) -> StreamingQuery:
        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._table.add(batch_id, batch_df)

        rows = self._rows(file_events)
        return start_foreach_batch(
            rows, write_batch, self._table.path, checkpoint_path, interval, cache=True
        )

    @abstractmethod
    def _rows(self, file_events: DataFrame) -> DataFrame: ...

    @abstractmethod
    def _reduce(self, df: DataFrame) -> DataFrame: ...


class ValidationCounts(Monitor):
    """Hourly event counts by validation result, with each event counted once."""

    KEYS = ("hour_start", "verdict")
    SCHEMA = "hour_start timestamp_ntz, verdict string, event_count bigint, late_events bigint"

    def __init__(
        self, spark: SparkSession, path: str, late_threshold: timedelta = TEN_MINUTES
    ):
        super().__init__(spark, path)
        self._late_after = late_threshold

    def _rows(self, file_events: DataFrame) -> DataFrame:
        event_time = col("event_time")
        delay = epoch_micros(col("sent_at")) - epoch_micros(event_time)
        validated = events.validate_events(file_events).select(
            "event_id",
            hour_start(event_time).alias("hour_start"),
            "verdict",
            (delay > duration_micros(self._late_after))
            .cast("int")
            .alias("late_events"),
        )
        return deduplicate_stream(validated, least=["late_events"]).withColumn(
            "event_count", lit(1)
        )

    def _reduce(self, df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("event_count", "late_events"))
        return df.groupBy(*self.KEYS).agg(*sums)


def merge_sessions(sessions: DataFrame, gap: timedelta) -> DataFrame:
    """Merge sessions of the same bucket that overlap or are at most ``gap`` apart.

    Sessions that start in the same ``gap``-wide time bin always belong together and are merged
    first. This limits the window function's input to one row per bin, even for a hot bucket.
    """
    gap_micros = duration_micros(gap)
    start = epoch_micros(col("burst_start"))
    end = epoch_micros(col("burst_end"))
    agg_exprs = [
        F.min("burst_start").alias("burst_start"),
        F.max("burst_end").alias("burst_end"),
        F.sum("event_count").alias("event_count"),
    ]
    binned = sessions.groupBy(
        "bucket", floor_to_multiple(start, max(gap_micros, 1))
    ).agg(*agg_exprs)

    window = Window.partitionBy("bucket").orderBy("burst_start")
    session_cutoff = (
        F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1)) + gap_micros
    )
    return (
        binned.withColumn("opens", start > session_cutoff)
        .withColumn("burst", count_if("opens").over(window))
        .groupBy("bucket", "burst")
        .agg(*agg_exprs)
        .drop("burst")
    )


class ArrivalSessions(Monitor):
    """File arrivals sessionized per bucket, so that one refresh can cover a whole session.

    Sessions are never finalized: a late event can extend a session or merge two of them.
    """

    SCHEMA = "bucket string, burst_start timestamp_ntz, burst_end timestamp_ntz, event_count bigint"

    def __init__(self, spark: SparkSession, path: str, gap: timedelta = TEN_MINUTES):
        super().__init__(spark, path)
        self._gap = gap

    def _rows(self, file_events: DataFrame) -> DataFrame:
        created_events = events.filter_by_rule(
            file_events, events.TriggerRule(buckets=None)
        )
        event_time = col("event_time")
        return deduplicate_stream(
            created_events.select("event_id", "bucket", event_time)
        ).withColumns(
            {"burst_start": event_time, "burst_end": event_time, "event_count": lit(1)}
        )

    def _reduce(self, df: DataFrame) -> DataFrame:
        return merge_sessions(df, self._gap)


class ObjectInventory(Monitor):
    """The latest change for each object, unaffected by duplicate or out-of-order events."""

    KEYS = ("bucket", "object_key")
    # Sort keys that determine the latest change: on a timestamp tie, deletion wins over creation.
    PRECEDENCE = ("changed_at", "deleted", "event_id", "position")
    SCHEMA = (
        "bucket string, object_key string, size_bytes bigint, changed_at timestamp_ntz, "
        "deleted boolean, event_id bigint, position int"
    )

    def read(self) -> DataFrame:
        is_present = (~col("deleted")).alias("present")
        return super().read().select(*self.KEYS, is_present, "size_bytes", "changed_at")

    def _rows(self, file_events: DataFrame) -> DataFrame:
        is_created = col("created")
        return events.extract_object_changes(file_events).select(
            *self.KEYS,
            when(is_created, col("size_bytes")).alias("size_bytes"),
            col("event_time").alias("changed_at"),
            (~is_created).alias("deleted"),
            "event_id",
            "position",
        )

    def _reduce(self, df: DataFrame) -> DataFrame:
        return newest_per_key(df, self.KEYS, self.PRECEDENCE)
