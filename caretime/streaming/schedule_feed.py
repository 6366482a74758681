"""Expand calendars as edits arrive, keeping the last valid version when an edit is invalid."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when
from pyspark.sql.streaming import StreamingQuery

from caretime.calendars.horizon import Horizon
from caretime.calendars.parsing import parse_calendars, get_rejected_calendars
from caretime.calendars.recurrence import expand_calendars
from caretime.functions.clock import as_utc, seconds_between
from caretime.plans.changes import IS_UPSERT, applied_changes_table, record_new_changes
from caretime.session import run_concurrently
from caretime.sources.warehouse import Warehouse
from caretime.streaming.runner import start_stream

OCCURRENCES = "current_occurrences"
REJECTED_EDITS = "quarantined_calendar_edits"


def refresh_occurrences(
    warehouse: Warehouse,
    schedules: DataFrame,
    changes: DataFrame,
    horizon: Horizon,
    every: str | None = None,
) -> StreamingQuery:
    """Initialize from ``schedules`` and replace a parent's occurrences on each newer valid edit."""
    if OCCURRENCES not in warehouse:
        initial = expand_calendars(parse_calendars(schedules), ["parent_id"], horizon)
        warehouse.replace(OCCURRENCES, initial)

    def quarantine_edits(txn: Warehouse, parsed: DataFrame) -> None:
        rejected = get_rejected_calendars(parsed.filter(IS_UPSERT)).distinct()
        txn.upsert(REJECTED_EDITS, rejected, rejected.select("change_id"))

    def upsert_occurrences(txn: Warehouse, parsed: DataFrame) -> None:
        valid_changes = parsed.filter(f"reason IS NULL OR NOT {IS_UPSERT}").drop(
            "calendar"
        )
        applied = record_new_changes(txn, OCCURRENCES, valid_changes, "parent_id")
        occurrences = expand_calendars(
            applied.filter(IS_UPSERT), ["parent_id"], horizon
        )
        txn.upsert(OCCURRENCES, occurrences, applied.select("parent_id"))

    def process_batch(txn: Warehouse, parsed: DataFrame) -> None:
        run_concurrently(
            txn.spark,
            lambda: quarantine_edits(txn, parsed),
            lambda: upsert_occurrences(txn, parsed),
        )

    return start_stream(
        "occurrences", parse_calendars(changes), warehouse, process_batch, every
    )


def refresh_status(warehouse: Warehouse, upcoming_from: datetime) -> DataFrame:
    """Summarize the last applied change, rejections and occurrences for each parent in the feed."""
    applied = warehouse[applied_changes_table(OCCURRENCES)]
    rejected_counts = warehouse[REJECTED_EDITS].groupBy("parent_id").count()
    feed_parents = applied.join(rejected_counts, "parent_id", "full")
    is_upcoming = col("start_at") >= as_utc(upcoming_from)
    occurrence_stats = (
        warehouse[OCCURRENCES]
        .join(feed_parents, "parent_id", "left_semi")
        .groupBy("parent_id")
        .agg(
            count("*").alias("n_occurrences"),
            F.sum(seconds_between("start_at", "end_at")).alias("total_seconds"),
            F.min(when(is_upcoming, col("start_at"))).alias("next_start_at"),
        )
    )
    return feed_parents.join(occurrence_stats, "parent_id", "left").selectExpr(
        "parent_id",
        "change_id AS applied_change_id",
        "coalesce(count, 0) AS rejected_changes",
        "coalesce(n_occurrences, 0) AS n_occurrences",
        "coalesce(total_seconds, 0) AS total_seconds",
        "next_start_at",
    )
