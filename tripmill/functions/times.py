"""Arithmetic on timestamps without a time zone (``TIMESTAMP_NTZ``).

Spark's ``date_trunc``, ``date_format`` and ``unix_seconds`` first convert such a timestamp to
an instant in the session time zone, which shifts values that fall into a daylight-saving gap.
The functions here use interval arithmetic instead and return the same result in every time zone.
"""

from __future__ import annotations

from datetime import datetime
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmill.functions.expressions import ColumnOrName, as_column

DateUnit = Literal["day", "month"]

EPOCH = datetime(1970, 1, 1)
_SECONDS_BEFORE_EPOCH = int((EPOCH - datetime.min).total_seconds())


def time_literal(moment: datetime) -> Column:
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def truncate_date(moment: ColumnOrName, unit: DateUnit) -> Column:
    """Truncate a timestamp to its date or to the first day of its month."""
    day = as_column(moment).cast("date")
    return day if unit == "day" else F.trunc(day, unit)


def epoch_seconds(moment: ColumnOrName) -> Column:
    """Return seconds since the Unix epoch, rounded down, treating the timestamp as UTC."""
    # The cast truncates towards zero; counting from year 1 makes that equivalent to floor.
    return (as_column(moment) - time_literal(datetime.min)).cast(
        "bigint"
    ) - _SECONDS_BEFORE_EPOCH


def epoch_millis(moment: ColumnOrName) -> Column:
    """Return milliseconds since the Unix epoch, rounded down, treating the timestamp as UTC."""
    seconds = (as_column(moment) - time_literal(EPOCH)).cast("decimal(20,6)")
    return F.floor(seconds * 1000).cast("bigint")


def from_epoch_millis(millis: ColumnOrName) -> Column:
    """Convert milliseconds since the Unix epoch to a ``TIMESTAMP_NTZ`` in UTC."""
    return time_literal(EPOCH) + F.expr("INTERVAL '0.001' SECOND") * as_column(millis)


def duration_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end`` minus ``start`` in seconds, after truncating each to the second."""
    return epoch_seconds(end) - epoch_seconds(start)


def duration_minutes(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the minute boundaries crossed from ``start`` to ``end``: 10:00:59 to 10:01:00 gives 1."""
    return F.floor(epoch_seconds(end) / 60) - F.floor(epoch_seconds(start) / 60)


def format_time(moment: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, dropping any fractional seconds."""
    return F.substring_index(as_column(moment).cast("string"), ".", 1)


def count_distinct_days_of_month(moment: ColumnOrName) -> Column:
    """Aggregate one month's timestamps into a distinct day count. A bitmask avoids a distinct count's shuffle."""
    day_bit = F.call_function(
        "shiftleft", F.lit(1), F.dayofmonth(as_column(moment).cast("date")) - 1
    )
    return F.zeroifnull(F.bit_count(F.bit_or(day_bit)))
