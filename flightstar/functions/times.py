"""Time arithmetic in UTC.

`date_format`, `timestampdiff` and `timestamp_seconds` all use the session time zone, which shifts times that fall in a
daylight-saving gap. These helpers don't. Arguments named `*_sql` accept a column name or any SQL expression.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

# The epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.
FIRST_SECOND = -62_135_596_800
LAST_SECOND = 253_402_300_799

CALENDAR_PARTS = ("year", "month", "day", "hour", "minute", "second")

# Snapshots are collected every half hour.
RUN_INTERVAL_SECONDS = 1800

SNAPSHOT_LABEL_PATTERN = r"\A\d{4}-\d{2}-\d{2} \d{2}:\d{2}\z"


def epoch_to_utc(seconds_sql: str) -> Column:
    """Convert epoch seconds to a timestamp, or null outside the years 1 to 9999."""
    in_range = f"{seconds_sql} BETWEEN {FIRST_SECOND} AND {LAST_SECOND}"
    return F.expr(
        f"CASE WHEN {in_range} THEN timestampadd(SECOND, {seconds_sql}, {EPOCH_SQL}) END"
    )


def epoch_micros(timestamp_sql: str) -> Column:
    """Convert a timestamp to microseconds since the epoch."""
    return F.expr(
        f"CAST(CAST({timestamp_sql} - {EPOCH_SQL} AS DECIMAL(20, 6)) * 1000000 AS BIGINT)"
    )


def time_bucket(timestamp_sql: str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains a timestamp, counting from the epoch."""
    micros = epoch_micros(timestamp_sql)
    width = F.lit(bucket_seconds * 1_000_000)
    return F.call_function("div", micros - F.pmod(micros, width), width)


def seconds_between(start_sql: str, end_sql: str) -> Column:
    """Return the whole seconds between two timestamps, truncated toward zero."""
    return F.expr(f"CAST({end_sql} - {start_sql} AS BIGINT)")


def calendar_parts(seconds_sql: str) -> dict[str, Column]:
    """Extract the `CALENDAR_PARTS` from epoch seconds, as a mapping for `withColumns`."""
    utc = epoch_to_utc(seconds_sql)
    extractors = (F.year, F.month, F.dayofmonth, F.hour, F.minute, F.second)
    return {part: extract(utc) for part, extract in zip(CALENDAR_PARTS, extractors)}


def snapshot_label(timestamp_sql: str = "snapshot_ts") -> Column:
    """Format a snapshot timestamp as its published label, 'yyyy-MM-dd HH:mm'."""
    return F.expr(f"substr(CAST({timestamp_sql} AS STRING), 1, 16)")


def snapshot_date(timestamp_sql: str = "snapshot_ts") -> Column:
    """Return the UTC date of a snapshot."""
    return F.expr(f"CAST({timestamp_sql} AS DATE)")


def parse_snapshot_label(label: Column) -> Column:
    """Parse a snapshot label into a timestamp, or null if it is malformed or not a valid date and time."""
    return F.when(label.rlike(SNAPSHOT_LABEL_PATTERN), label.try_cast("timestamp_ntz"))


def to_naive_utc(timestamp: datetime | date | str) -> datetime:
    """Convert a datetime, date or ISO 8601 string to a naive UTC datetime. Naive input is assumed to be UTC."""
    parsed = datetime.fromisoformat(str(timestamp))
    return (
        parsed.astimezone(timezone.utc).replace(tzinfo=None)
        if parsed.tzinfo
        else parsed
    )


def utc_literal(timestamp: datetime | date | str) -> Column:
    """Build a literal to compare with `snapshot_ts`. `F.lit` would interpret a datetime in the system time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{to_naive_utc(timestamp)}'")
