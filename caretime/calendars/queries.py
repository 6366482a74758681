"""Queries for calendar events, occurrences, recurrence exceptions and rejected calendars."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, greatest, least, lit

from caretime.calendars.horizon import Horizon
from caretime.calendars.parsing import (
    extract_recurrence_exceptions,
    get_rejected_calendars,
    extract_typed_events,
)
from caretime.functions.clock import seconds_between
from caretime.layers.tables import REJECTED_CALENDARS
from caretime.snapshot import DEFAULT_AS_OF, Snapshot
from caretime.sources.warehouse import Warehouse


def calendar_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one typed row per event in the valid calendars, before recurrence expansion."""
    return extract_typed_events(
        Snapshot(spark, source_dir).calendars, ["parent_id"]
    ).select(
        "parent_id",
        "uid",
        "start_at",
        "end_at",
        "tzid",
        "all_day",
        "rrule",
        "recurrence_at",
    )


def schedule_rejects(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine invalid calendars with their raw text, and count them by parent and reason."""
    warehouse = Warehouse(spark, target)
    warehouse.replace(
        REJECTED_CALENDARS,
        get_rejected_calendars(Snapshot(spark, source_dir).calendars),
    )
    by_reason = warehouse[REJECTED_CALENDARS].groupBy("parent_id", "reason")
    return by_reason.agg(count("*").alias("n_rows"))


def calendar_occurrences(
    spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each parent's distinct occurrences within ten years before and after ``as_of``."""
    return Snapshot(spark, source_dir, as_of).occurrences


def occurrences_between(
    spark: SparkSession,
    source_dir: str,
    start: datetime = datetime(2025, 10, 20, tzinfo=UTC),
    end: datetime = datetime(2025, 11, 10, tzinfo=UTC),
) -> DataFrame:
    """Return the unclipped occurrences that overlap a time window, with the overlap in seconds."""
    window = Horizon(start, end)
    if window.start >= window.end:
        raise ValueError("The window must start before it ends")
    overlap_seconds = seconds_between(
        greatest("start_at", lit(window.start)), least("end_at", lit(window.end))
    )
    occurrences = Snapshot(spark, source_dir).occurrences_within(window)
    return occurrences.withColumn("seconds_in_window", overlap_seconds)


def schedule_exceptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the exceptions to the regular schedule: skipped, added and moved occurrences."""
    return extract_recurrence_exceptions(
        Snapshot(spark, source_dir).calendars, ["parent_id"]
    )
