"""UTC calendar arithmetic on epoch milliseconds.

Spark's date functions depend on the session time zone. These use integer arithmetic instead, so a
trade is assigned the same day, hour and bucket wherever the job runs. Any 64-bit value is accepted,
so a corrupt timestamp neither fails the job nor causes its row to be dropped.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticklane.functions.columns import ColumnOrName, as_column

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

EARLIEST_MS, LATEST_MS = -(2**63), 2**63 - 1
# The range of Spark's DateType, which stores days since the epoch as a 32-bit integer.
CALENDAR_START_MS = -(2**31) * DAY_MS
CALENDAR_END_MS = 2**31 * DAY_MS - 1

# The Gregorian calendar repeats every 400 years.
_CYCLE_YEARS, _CYCLE_MS = 400, 146_097 * DAY_MS


def parse_instant(text: str) -> int:
    """Parse an ISO-8601 date or datetime to epoch milliseconds, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    if parsed.tzinfo is None:
        parsed = parsed.replace(tzinfo=timezone.utc)
    return (parsed - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(
        milliseconds=1
    )


def saturating_subtract(time_ms: ColumnOrName, other_ms: int | Column) -> Column:
    """Subtract timestamps or durations, clamping to the 64-bit range on overflow."""
    time_ms = as_column(time_ms).cast("bigint")
    other_ms = F.lit(other_ms)
    limit = F.when(time_ms < other_ms, EARLIEST_MS).when(time_ms > other_ms, LATEST_MS)
    return F.coalesce(F.try_subtract(time_ms, other_ms), limit)


def bucket_start(time_ms: ColumnOrName, width_ms: int | Column) -> Column:
    """Return the start of the timestamp's epoch-aligned, half-open bucket, clamped to ``EARLIEST_MS``."""
    time_ms = as_column(time_ms)
    offset_ms = F.pmod(time_ms, F.lit(width_ms))
    return F.when(time_ms < offset_ms + EARLIEST_MS, EARLIEST_MS).otherwise(
        time_ms - offset_ms
    )


def bucket_number(time_ms: ColumnOrName, width_ms: int) -> Column:
    """Return the index of the timestamp's bucket, counted from the epoch."""
    time_ms = as_column(time_ms)
    return F.call_function("div", time_ms, F.lit(width_ms)) - (
        time_ms % width_ms < 0
    ).cast("int")


def hour_of_day(time_ms: ColumnOrName) -> Column:
    """Return the UTC hour, from 0 to 23."""
    return F.pmod(bucket_number(time_ms, HOUR_MS), F.lit(24)).cast("int")


def event_time(time_ms: ColumnOrName) -> Column:
    """Convert to a millisecond-precision timestamp, or null if out of range (about 292,000 years from the epoch)."""
    time_ms = as_column(time_ms)
    max_timestamp_ms = LATEST_MS // 1_000
    return F.timestamp_millis(
        F.when(time_ms.between(-max_timestamp_ms, max_timestamp_ms), time_ms)
    )


def utc_date(time_ms: ColumnOrName) -> Column:
    """Return the UTC date, or null if out of range (about 5.8 million years from the epoch)."""
    return F.date_from_unix_date(bucket_number(time_ms, DAY_MS).try_cast("int"))


def iso_timestamp(time_ms: ColumnOrName) -> Column:
    """UTC text cut to whole seconds, such as ``2025-01-02T03:04:05.000Z``. A year outside 0 to 9999 has a sign."""
    cycle_seconds = bucket_number(
        F.pmod(as_column(time_ms), F.lit(_CYCLE_MS)), SECOND_MS
    )
    cycle_timestamp = F.timestamp_add(
        "SECOND", cycle_seconds, F.lit("1970-01-01").cast("timestamp_ntz")
    )
    year = F.year(cycle_timestamp) + bucket_number(time_ms, _CYCLE_MS) * _CYCLE_YEARS
    sign = F.when(year < 0, "-").when(year > 9_999, "+").otherwise("")
    year_digits = F.abs(year).cast("string")
    padded_year = F.when(F.abs(year) < 1_000, F.lpad(year_digits, 4, "0")).otherwise(
        year_digits
    )
    month_day_time = F.replace(
        F.substr(cycle_timestamp.cast("string"), F.lit(5)), F.lit(" "), F.lit("T")
    )
    return F.concat(sign, padded_year, month_day_time, F.lit(".000Z"))


def iso_date(time_ms: ColumnOrName) -> Column:
    """Return the date part of ``iso_timestamp``, which is defined for every 64-bit value."""
    return F.substring_index(iso_timestamp(time_ms), "T", 1)
