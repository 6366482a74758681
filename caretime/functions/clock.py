"""Date, timestamp and duration helpers that are independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    signum,
    timestamp_seconds,
    to_utc_timestamp,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = SECONDS_PER_HOUR * MICROS_PER_SECOND


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC, treating naive values as UTC."""
    return dt.replace(tzinfo=UTC) if dt.tzinfo is None else dt.astimezone(UTC)


def get_iana_zones(spark: SparkSession) -> list[str]:
    """Return the IANA time zones Spark supports; converting an unsupported zone fails the job."""
    java = spark._jvm.java
    jvm_zones = java.lang.String.join(
        ",", java.time.ZoneId.getAvailableZoneIds()
    ).split(",")
    # Java includes non-IANA SystemV names and supports three IANA zones only as aliases.
    zones = {zone for zone in jvm_zones if not zone.startswith("SystemV/")} | {
        "EST",
        "HST",
        "MST",
    }
    return sorted(zones)


def to_local_date(timestamp: Column | str, zone: Column | str = "UTC") -> Column:
    """Return the calendar date of a timestamp in ``zone``."""
    local_ts = timestamp if _is_utc(zone) else from_utc_timestamp(timestamp, zone)
    return date_from_unix_date(
        floor(unix_seconds(local_ts) / SECONDS_PER_DAY).cast("int")
    )


def truncate_to_month(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def start_of_day(day: Column | str, zone: Column | str = "UTC") -> Column:
    """Return the timestamp at which a calendar day starts in ``zone``."""
    local_ts = timestamp_seconds(unix_date(day).cast("long") * SECONDS_PER_DAY)
    return local_ts if _is_utc(zone) else to_utc_timestamp(local_ts, zone)


def truncate_to_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    epoch_hours = floor(unix_seconds(timestamp) / SECONDS_PER_HOUR)
    return timestamp_seconds(epoch_hours * SECONDS_PER_HOUR)


def whole_seconds(timestamp: Column | str) -> Column:
    """Truncate a timestamp to whole seconds."""
    return timestamp_seconds(unix_seconds(timestamp))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of second boundaries crossed from ``start`` to ``end``."""
    return unix_seconds(end) - unix_seconds(start)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact duration from ``start`` to ``end`` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def rounded_hours(seconds: Column) -> Column:
    """Convert seconds to hours with two decimal places, rounding half away from zero.

    Rounding in units of 36 seconds (0.01 hours) avoids floating-point error, which would round
    3618 seconds to 1.00 hours instead of 1.01.
    """
    return ((seconds + signum(seconds) * 18) / 36).cast("long") / 100


def _is_utc(zone: Column | str) -> bool:
    return isinstance(zone, str) and zone == "UTC"
