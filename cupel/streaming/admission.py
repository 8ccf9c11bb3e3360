"""Streaming stages before silver: deduplicate order lines, and buffer orders until notified."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    explode,
    inline,
    isnotnull,
    lit,
    sequence,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from cupel import schemas, storage
from cupel.functions.times import duration_micros, epoch_micros, floor_to_multiple
from cupel.operators import events
from cupel.operators.clean import normalize_text_fields
from cupel.operators.skew import join_large_lookup
from cupel.sinks.tables import BATCH_COLUMN, append_batch, overwrite_partitions
from cupel.sources.tables import create_empty_df, read_table_or_empty
from cupel.streaming.runtime import deduplicate_stream, start_foreach_batch

_UPLOAD_KEY_COLUMNS = ["object_key", "uploaded_at"]
_WEEK_MICROS = duration_micros(timedelta(weeks=1))


class DistinctOrders:
    """Deduplicates order lines across files, no matter how late the duplicates arrive.

    Previously seen lines are kept in the stream's on-disk state store. Each batch looks up its
    lines there and never scans the output table.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def read(self) -> DataFrame:
        return read_table_or_empty(self._spark, self._path, schemas.ORDER_STRING_SCHEMA)

    def follow(
        self, raw_orders: DataFrame, checkpoint_path: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query. Lines without an id are all kept, as they may be real repeat orders."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            append_batch(batch_df, self._path, batch_id)

        lines = normalize_text_fields(raw_orders).select(*schemas.ORDER_FIELDS)
        has_id = isnotnull("id")
        deduplicated = deduplicate_stream(lines.filter(has_id)).unionByName(
            lines.filter(~has_id)
        )
        return start_foreach_batch(
            deduplicated, write_batch, self._path, checkpoint_path, interval
        )


def min_over_matching_notifications(
    uploads: DataFrame, notifications: DataFrame, column: str, max_delay: timedelta
) -> DataFrame:
    """Return the minimum of ``column`` over the matching notifications of each notified upload.

    A notification matches if it has the same ``object_key`` and occurs at the upload time or up to
    ``max_delay`` later. With time split into bins of that width, this range covers the end of one
    bin and the start of the next. Running minima from both ends of each bin therefore resolve all
    uploads at once, avoiding a many-to-many join of uploads and notifications on hot keys.
    """
    bin_width = duration_micros(max_delay) + 1

    def explode_scan_positions(backward_time: Column, forward_time: Column) -> Column:
        return inline(
            array(
                *(
                    struct(
                        lit(sign).alias("direction"),
                        floor_to_multiple(time, bin_width).alias("cell"),
                        (sign * time).alias("step"),
                    )
                    for sign, time in ((-1, backward_time), (1, forward_time))
                )
            )
        )

    upload_ts = epoch_micros(col("uploaded_at"))
    event_ts = epoch_micros(col("event_time"))
    upload_points = (
        uploads.select(*_UPLOAD_KEY_COLUMNS)
        .distinct()
        .select("*", explode_scan_positions(upload_ts, upload_ts + bin_width - 1))
    )
    notification_points = (
        notifications.groupBy("object_key", "event_time")
        .agg(F.min(column).alias(column))
        .select("object_key", column, explode_scan_positions(event_ts, event_ts))
    )
    scan_window = Window.partitionBy("object_key", "direction", "cell").orderBy("step")
    return (
        upload_points.unionByName(notification_points, allowMissingColumns=True)
        .select(*_UPLOAD_KEY_COLUMNS, F.min(column).over(scan_window).alias(column))
        .dropna()
        .groupBy(*_UPLOAD_KEY_COLUMNS)
        .agg(F.min(column).alias(column))
    )


def _week_index(time: Column, offset: timedelta = timedelta(0)) -> Column:
    """Return the index of the week containing ``time + offset``, counted from the epoch."""
    week_start = floor_to_multiple(
        epoch_micros(time) + duration_micros(offset), _WEEK_MICROS
    )
    return call_function("div", week_start, lit(_WEEK_MICROS))


def _split_uploads_and_notifications(
    arrivals: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Split arrivals into ``(uploads, notifications)``."""
    is_upload = isnotnull("file_id")
    uploads = arrivals.filter(is_upload).drop("event_time", "sent_at", BATCH_COLUMN)
    return uploads, arrivals.filter(~is_upload)


class NotifiedOrders:
    """Releases uploaded orders once a valid notification for their file has also arrived.

    Either may arrive first and neither expires, so pending rows are kept in append-only tables
    under ``path`` rather than in the state of a stream-stream join. ``arrivals`` has one row per
    upload and per notification. ``orders/state=released`` is the output, and
    ``orders/state=parked`` holds the orders that arrived before their notification.

    All three are partitioned by week. An upload and its notification are at most ``max_delay``
    apart, so a batch reads only the partitions near its own arrivals, however old the stream is.
    """

    ARRIVAL = ("file_id", "object_key", "uploaded_at", "event_time", "sent_at")
    ARRIVALS_SCHEMA = (
        "file_id bigint, object_key string, uploaded_at timestamp_ntz, event_time timestamp_ntz, "
        "sent_at timestamp_ntz, count bigint"
    )

    def __init__(
        self, spark: SparkSession, path: str, max_delay: timedelta = timedelta(hours=1)
    ):
        self._spark = spark
        self._path = path
        self._wait = max_delay

    def released(self) -> DataFrame:
        return read_table_or_empty(
            self._spark, f"{self._path}/orders/state=released", schemas.RAW_ORDERS
        )

    def progress(self) -> DataFrame:
        """Return the released and waiting row counts and first notification time for each file."""
        arrivals = read_table_or_empty(
            self._spark, f"{self._path}/arrivals", self.ARRIVALS_SCHEMA
        )
        uploads, notifications = _split_uploads_and_notifications(arrivals)
        notified = min_over_matching_notifications(
            uploads, notifications, "sent_at", self._wait
        )
        released = self.released().select("file_id", lit(True).alias("released"))
        return (
            join_large_lookup(uploads, notified, _UPLOAD_KEY_COLUMNS)
            .unionByName(released, allowMissingColumns=True)
            .groupBy("file_id")
            .agg(
                count("released").alias("released_rows"),
                (F.sum("count") - count("released")).alias("waiting_rows"),
                F.min("sent_at").alias("announced_at"),
            )
        )

    def follow(
        self,
        raw_orders: DataFrame,
        file_events: DataFrame,
        checkpoint_path: str,
        rule: events.TriggerRule = events.INGESTION_RULE,
        interval: str | None = None,
    ) -> StreamingQuery:
        notifications = events.filter_raw_file_events(file_events, rule).select(
            "object_key", "event_time", "sent_at"
        )
        arrivals = raw_orders.unionByName(notifications, allowMissingColumns=True)
        return start_foreach_batch(
            arrivals, self._release, self._path, checkpoint_path, interval
        )

    def _release(self, arrivals: DataFrame, batch_id: int) -> None:
        """Release each order once, in the first batch where it and its notification both exist."""
        batch_col = col(BATCH_COLUMN)
        time = coalesce("uploaded_at", "event_time")
        with storage.ScratchSpace(self._spark) as scratch:
            new_arrivals = scratch.store(arrivals.groupBy(*self.ARRIVAL).count())
            partitioned = new_arrivals.withColumns(
                {"week": _week_index(time), BATCH_COLUMN: lit(batch_id)}
            )
            overwrite_partitions(
                partitioned, f"{self._path}/arrivals", "week", BATCH_COLUMN
            )

            candidate_week = explode(
                sequence(_week_index(time, -self._wait), _week_index(time, self._wait))
            )
            weeks = [
                week
                for (week,) in new_arrivals.select(candidate_week).distinct().collect()
            ]
            stored_arrivals = self._in_weeks("arrivals", self.ARRIVALS_SCHEMA, weeks)
            notified = scratch.store(
                min_over_matching_notifications(
                    *_split_uploads_and_notifications(stored_arrivals),
                    BATCH_COLUMN,
                    self._wait,
                )
            )

            pending = self._in_weeks("orders/state=parked", schemas.RAW_ORDERS, weeks)
            pending = pending.filter(batch_col < batch_id).drop(BATCH_COLUMN)
            releasable = join_large_lookup(
                pending,
                notified.filter(batch_col == batch_id),
                _UPLOAD_KEY_COLUMNS,
                "inner",
            )
            orders, _ = _split_uploads_and_notifications(arrivals)
            partition_cols = {
                "state": when(batch_col.isNull(), "parked").otherwise("released"),
                "week": _week_index(col("uploaded_at")),
                BATCH_COLUMN: lit(batch_id),
            }
            routed = join_large_lookup(
                orders, notified, _UPLOAD_KEY_COLUMNS
            ).unionByName(releasable)
            overwrite_partitions(
                routed.withColumns(partition_cols),
                f"{self._path}/orders",
                *partition_cols,
            )

    def _in_weeks(self, table_name: str, schema: str, weeks: list[int]) -> DataFrame:
        """Read the given week partitions of a table without listing any other partitions."""
        table_path = f"{self._path}/{table_name}"
        schema = f"{schema}, {BATCH_COLUMN} bigint"
        partition_paths = (f"{table_path}/week={week}" for week in weeks)
        existing_paths = [
            path for path in partition_paths if storage.exists(self._spark, path)
        ]
        if not existing_paths:
            return create_empty_df(self._spark, schema)
        return self._spark.read.load(
            existing_paths, "parquet", schema, basePath=table_path
        ).drop("week")
