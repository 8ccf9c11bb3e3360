"""Date and time helpers. Lake timestamps are naive UTC; the session time zone is never used."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    hour,
    lit,
    make_dt_interval,
    pmod,
    rpad,
    substring,
    timestamp_add,
    unix_micros,
    when,
)

_EPOCH = datetime(1970, 1, 1)


def format_run_timestamp(run_time: datetime | None = None) -> str:
    """The audit stamp of a run, like ``2024-01-01T00:00:00.000Z``. A naive time is taken as UTC."""
    dt = run_time or datetime.now(UTC)
    if dt.tzinfo:
        dt = dt.astimezone(UTC).replace(tzinfo=None)
    return dt.isoformat(timespec="milliseconds") + "Z"


def format_timestamp_column(timestamp: Column) -> Column:
    """Format a timestamp column to match :func:`format_run_timestamp`."""
    text = timestamp.cast("string")
    day, time, millis = (substring(text, *span) for span in ((1, 10), (12, 8), (21, 3)))
    return concat(day, lit("T"), time, lit("."), rpad(millis, 3, "0"), lit("Z"))


def timestamp_literal(dt: datetime) -> Column:
    return lit(dt.isoformat()).cast("timestamp_ntz")


def epoch_micros(timestamp: Column) -> Column:
    seconds = (timestamp - timestamp_literal(_EPOCH)).cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("bigint")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timezone-aware timestamp to ``timestamp_ntz`` in UTC."""
    return timestamp_add(
        "microsecond", unix_micros(timestamp), timestamp_literal(_EPOCH)
    )


def duration_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def floor_to_multiple(number: Column, step: int) -> Column:
    """Round down to the nearest multiple of ``step``."""
    return number - pmod(number, lit(step))


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which uses the session time zone."""
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(timestamp))


def parse_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date; null if invalid. A plain cast also accepts ``2023-1``."""
    return when(
        text.rlike(r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )
