"""Order status transitions and backlog, derived from the status updates in uploads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    lag,
    lead,
    lit,
    posexplode,
    row_number,
    struct,
)

from cupel.functions.times import epoch_micros
from cupel.operators.clean import nullify_empty_fields
from cupel.operators.repeats import newest_per_key
from cupel.operators.skew import SLICE_COLUMN, with_range_slice, join_large_lookup
from cupel.schemas import UPLOAD_SORT_COLUMNS
from cupel.storage import materialize

_MICROS_PER_HOUR = 3_600_000_000


def _extract_status_updates(raw_orders: DataFrame) -> DataFrame:
    """Return every status update with an order id. Null is treated as a distinct status."""
    return (
        nullify_empty_fields(raw_orders)
        .dropna(subset=["id"])
        .select("id", "status", *UPLOAD_SORT_COLUMNS)
    )


def _build_status_history(updates: DataFrame, num_slices: int | None) -> DataFrame:
    """Pair each status interval of an id (``stay``) with the previous interval (``before``).

    Histories are processed in slices, so no task has to sort all rows of a hot id. A slice's first
    interval may continue the previous slice's last one, which changes its start time, so a second
    pass reconciles the first, second and last interval of each slice.
    """
    interval = col("stay")
    sliced = with_range_slice(
        updates, ["id", *UPLOAD_SORT_COLUMNS], num_slices
    ).withColumn(
        "stay", struct("status", epoch_micros(col("uploaded_at")).alias("since"))
    )

    def merge_intervals(
        df: DataFrame, window: WindowSpec, can_merge: Column
    ) -> DataFrame:
        previous = lag(interval).over(window)
        is_same_status = previous.isNotNull() & previous["status"].eqNullSafe(
            interval["status"]
        )
        merged = df.withColumn("continues", is_same_status & can_merge).filter(
            "not continues"
        )
        return merged.withColumn("before", previous)

    slice_window = Window.partitionBy("id", SLICE_COLUMN).orderBy(*UPLOAD_SORT_COLUMNS)
    intervals = merge_intervals(sliced, slice_window, lit(True)).withColumns(
        {
            "place": row_number().over(slice_window),
            "last": lead(interval).over(slice_window).isNull(),
        }
    )
    position = col("place")
    id_window = Window.partitionBy("id").orderBy(SLICE_COLUMN, position)
    boundaries = merge_intervals(
        intervals.filter((position <= 2) | col("last")), id_window, position == 1
    )
    transitions = intervals.filter(position > 2).unionByName(
        boundaries.filter(position <= 2)
    )
    return transitions.select("id", "before", "stay").dropna(subset=["before"])


def summarize_status_transitions(
    raw_orders: DataFrame, num_slices: int | None = None
) -> DataFrame:
    """Count the transitions between each pair of statuses and compute the mean hours they take."""
    updates = _extract_status_updates(raw_orders)
    status = coalesce("status", lit(""))
    changed_ids = materialize(
        updates.groupBy("id")
        .agg((F.min(status) != F.max(status)).alias("moves"))
        .filter("moves")
        .select("id")
    )
    transitions = _build_status_history(
        join_large_lookup(updates, changed_ids, ["id"], "left_semi"), num_slices
    )
    duration_micros = (col("stay.since") - col("before.since")).cast("decimal(20,0)")
    return transitions.groupBy(
        col("before.status").alias("from_status"), col("stay.status").alias("to_status")
    ).agg(
        count("*").alias("moves"),
        count_distinct("id").alias("order_count"),
        (F.sum(duration_micros).cast("double") / count("*") / _MICROS_PER_HOUR).alias(
            "mean_hours"
        ),
    )


def compute_status_backlog(raw_orders: DataFrame) -> DataFrame:
    """Count the orders in each status at the end of each day on which any entered or left it.

    Only an order's last update per day is used, so both windows are bounded by the number of days.
    """
    updates = _extract_status_updates(raw_orders).withColumn(
        "day", col("uploaded_at").cast("date")
    )
    current = struct("status")
    previous = col("before")
    changes = (
        newest_per_key(updates, ["id", "day"], UPLOAD_SORT_COLUMNS)
        .withColumn(
            "before", lag(current).over(Window.partitionBy("id").orderBy("day"))
        )
        .filter(~previous.eqNullSafe(current))
        .select("day", posexplode(array(current, previous)).alias("leaving", "side"))
        .dropna(subset=["side"])
    )
    running_window = Window.partitionBy("status").orderBy("day")
    return (
        changes.groupBy("side.status", "day")
        .agg(
            F.sum(1 - col("leaving")).alias("entered"),
            F.sum("leaving").alias("moved_on"),
        )
        .withColumn(
            "open_orders", F.sum(col("entered") - col("moved_on")).over(running_window)
        )
    )
