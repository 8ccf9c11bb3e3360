"""Joins and ordered scans that stay parallel under key skew."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    get,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from cupel import sizing
from cupel.operators.search import array_literal
from cupel.storage import materialize

SLICE_COLUMN = "slice"

_HASH_SLOTS = 4096
_SAMPLE_ROWS = 50_000
_MIN_REPARTITION_BYTES = 256 * 1024


def salt(num_salts: Column | int) -> Column:
    """Return a salt in ``[0, num_salts)`` that distributes the rows of one key.

    Uses the partition id: unlike a random salt, it is stable across task retries, and unlike a
    row hash, it also separates exact duplicates.
    """
    return spark_partition_id() % num_salts


def _hash_slot(keys: Sequence[str]) -> Column:
    return pmod(xxhash64(*keys), lit(_HASH_SLOTS)).cast("int")


def _join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    slot_counts: Mapping[int, int],
) -> DataFrame:
    """Join with the keys of hot hash slots salted in proportion to their ``slot_counts``.

    Only lookup rows in those slots are replicated, once per salt; null keys are salted too.
    The salt also forces a dedicated shuffle on both sides, which adaptive execution needs in
    order to split any partitions that are still too large.
    """
    num_splits = min(
        4 * sizing.get_shuffle_partitions(rows.sparkSession), _HASH_SLOTS // 4
    )
    split_size = max(sum(slot_counts.values()) / num_splits, 1)
    slot_salts = [
        math.ceil(slot_counts.get(slot, 1) / split_size) for slot in range(_HASH_SLOTS)
    ]
    num_salts = get(array_literal(slot_salts, "int"), _hash_slot(keys))
    replicated = lookup.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return (
        rows.withColumn("_salt", salt(num_salts))
        .join(replicated, [*keys, "_salt"], how)
        .drop("_salt")
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows``, which may be skewed on ``keys``, to a much smaller table in a single pass.

    A lookup that passes the size check is broadcast to avoid shuffling ``rows``. Otherwise, hot
    keys are estimated from the first rows and salted; adaptive execution handles any missed.
    If ``rows`` has an observation attached, ``sample_from`` must be the same data without it.
    ``how`` is left, inner, left_semi or left_anti, and join key types must match on both sides.
    """
    if sizing.fits_broadcast(lookup):
        return rows.join(broadcast(lookup), list(keys), how)
    sample = (
        (rows if sample_from is None else sample_from)
        .select(_hash_slot(keys))
        .take(_SAMPLE_ROWS)
    )
    return _join_salted(rows, lookup, keys, how, Counter(slot for (slot,) in sample))


def join_large_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join like :func:`join_lookup`, but count all keys instead of sampling them.

    Use this when the join keys are cheap to scan twice.
    """
    if sizing.fits_broadcast(lookup):
        return rows.join(broadcast(lookup), list(keys), how)
    return _join_salted(
        rows, lookup, keys, how, dict(rows.groupBy(_hash_slot(keys)).count().collect())
    )


def with_range_slice(
    rows: DataFrame, order: Sequence[Column | str], num_slices: int | None = None
) -> DataFrame:
    """Range-partition the rows evenly by ``order`` and add the partition id as ``slice``.

    A window over (group, slice) then processes a bounded part of even the largest group. The
    result is materialized because range bounds are sampled and would differ on recomputation.
    """
    partitioned = (
        rows.repartitionByRange(num_slices, *order)
        if num_slices
        else rows.repartitionByRange(*order)
    )
    return materialize(partitioned.withColumn(SLICE_COLUMN, spark_partition_id()))


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    measures: Sequence[str],
    num_slices: int | None = None,
) -> DataFrame:
    """Add the inclusive cumulative sum ``running_<measure>`` and the group's ``total_<measure>``.

    ``order`` must be unique within each group of ``keys``; with no keys, all rows form one group.
    Each slice is summed independently, then offset by the totals of the preceding slices.
    """
    grouped = rows.withColumn("_group", struct(*keys) if keys else lit(0))
    sliced = with_range_slice(grouped, [*keys, *order], num_slices)
    slice_keys = ["_group", SLICE_COLUMN]

    group_window = Window.partitionBy("_group")
    offset_window = group_window.orderBy(SLICE_COLUMN)
    offsets = (
        sliced.groupBy(*slice_keys)
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select(
            *slice_keys,
            *(
                F.sum(name).over(group_window).alias(f"total_{name}")
                for name in measures
            ),
            struct(
                *(
                    (F.sum(name).over(offset_window) - col(name)).alias(name)
                    for name in measures
                )
            ).alias("_before"),
        )
    )

    running_window = (
        Window.partitionBy(*slice_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        f"running_{name}": col("_before")[name] + F.sum(name).over(running_window)
        for name in measures
    }
    return (
        sliced.join(offsets, slice_keys)
        .withColumns(running_totals)
        .drop("_before", *slice_keys)
    )


def repartition_for_parallelism(
    rows: DataFrame, source: DataFrame | None = None
) -> DataFrame:
    """Repartition ``rows`` across all cores if ``source`` has too few splits to use them all.

    Intended for data that is small on disk but expensive to parse. Sources with a split per core
    are skipped so that large inputs avoid a shuffle, as are sources too small to benefit.
    """
    spark = rows.sparkSession
    cores = spark.sparkContext.defaultParallelism
    size = sizing.estimate_size_bytes(rows if source is None else source)
    has_few_splits = size < cores * sizing.get_max_partition_bytes(spark)
    return (
        rows.repartition(cores)
        if has_few_splits and size > _MIN_REPARTITION_BYTES
        else rows
    )
