"""Standalone jobs for each bronze, silver and gold table and its intermediate steps.

Jobs that write a table do so under ``target`` (by default a new shared scratch folder) and return
the written rows without audit columns. Set ``ordered`` to sort the result for display.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from caretime.calendars.parsing import extract_typed_events
from caretime.calendars.recurrence import expand_events
from caretime.functions.clock import micros_between
from caretime.layers import bronze, silver, tables
from caretime.layers.storing import load, store, store_schedule_dates
from caretime.operators import grid, periods
from caretime.snapshot import DEFAULT_AS_OF, Snapshot
from caretime.sources.schemas import RAW_AGREEMENTS
from caretime.sources.warehouse import Warehouse


def _write_and_reload(
    rows: DataFrame, table: str, target: str | None, ordered: bool = False
) -> DataFrame:
    warehouse = Warehouse(rows.sparkSession, target)
    store(warehouse, table, rows)
    return load(warehouse, table, ordered)


def bronze_households(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Load households without filtering or cleaning."""
    return _write_and_reload(
        Snapshot(spark, source_dir).households, tables.HOUSEHOLDS, target
    )


def bronze_parents(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Load parents, including those without a matching household."""
    return _write_and_reload(
        Snapshot(spark, source_dir).parents, tables.PARENTS, target
    )


def bronze_schedules(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Load raw calendar text verbatim, including malformed calendars."""
    return _write_and_reload(
        Snapshot(spark, source_dir).schedules, tables.SCHEDULES, target
    )


def bronze_agreements(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load agreements with parsed bounds; ``strict`` fails the job on a malformed range."""
    df = bronze.agreements(
        Snapshot(spark, source_dir).raw(RAW_AGREEMENTS), strict=strict
    )
    return _write_and_reload(df, tables.AGREEMENTS, target)


def bronze_agreement_details(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Load agreement reasons, including duplicates."""
    return _write_and_reload(
        Snapshot(spark, source_dir).details, tables.DETAILS, target
    )


def schedule_dates(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    ordered: bool = False,
) -> DataFrame:
    """Expand calendars into one row per occurrence and day, and quarantine invalid calendars."""
    snapshot = Snapshot(spark, source_dir, as_of)
    warehouse = Warehouse(spark, target)
    store_schedule_dates(warehouse, snapshot.schedules, snapshot.horizon)
    return load(warehouse, tables.SCHEDULE_DATES, ordered)


def schedule_dates_recurring(
    spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return schedule dates for recurring events, excluding one-off events and overrides."""
    snapshot = Snapshot(spark, source_dir, as_of)
    events = extract_typed_events(snapshot.calendars, ["parent_id"])
    recurring_events = events.filter("rrule IS NOT NULL AND recurrence_at IS NULL")
    return silver.schedule_dates(
        expand_events(recurring_events, ["parent_id"], snapshot.horizon)
    )


def daily_schedule_time(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    ordered: bool = False,
) -> DataFrame:
    """Aggregate scheduled time per parent and day, splitting blocks at midnight."""
    df = Snapshot(spark, source_dir, as_of).schedule_time
    return _write_and_reload(df, tables.SCHEDULE_TIME, target, ordered)


def daily_additional_time(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    ordered: bool = False,
) -> DataFrame:
    """Aggregate net transferred time and transfer reasons per parent and day."""
    df = Snapshot(spark, source_dir).additional_time
    return _write_and_reload(df, tables.ADDITIONAL_TIME, target, ordered)


def daily_report(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    ordered: bool = False,
) -> DataFrame:
    """Build the report of scheduled, transferred and net care time per parent and report date."""
    df = Snapshot(spark, source_dir, as_of).report_by_month
    return _write_and_reload(df, tables.REPORT, target, ordered)


def parsed_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each agreement's range string with its parsed start and end timestamps."""
    agreements = bronze.deduplicate_agreements(Snapshot(spark, source_dir).agreements)
    return agreements.select("agreement_id", "during", "start_time", "end_time")


def split_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split each agreement by UTC day at microsecond precision, keeping zero-length segments."""
    agreements = bronze.deduplicate_agreements(Snapshot(spark, source_dir).agreements)
    return periods.split_days(agreements, "start_time", "end_time").select(
        "agreement_id",
        "report_date",
        "piece_start",
        "piece_end",
        micros_between("piece_start", "piece_end").alias("overlap_micros"),
    )


def daily_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the whole seconds transferred per agreement and day, omitting days with none."""
    agreements = bronze.deduplicate_agreements(Snapshot(spark, source_dir).agreements)
    segments = periods.daily_overlap(agreements, "start_time", "end_time")
    return segments.select("agreement_id", "report_date", "seconds")


def double_entry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the transfer audit trail: one debit and one credit per agreement and day."""
    agreements = bronze.deduplicate_agreements(Snapshot(spark, source_dir).agreements)
    return silver.build_ledger_entries(agreements).select(
        "agreement_id",
        "report_date",
        "transfer_type",
        "parent_id",
        "counterpart_id",
        "signed_seconds",
    )


def date_spine(
    spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the dates covered by the report."""
    return Snapshot(spark, source_dir, as_of).spine


def all_parents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the parents covered by the report, with their households."""
    return Snapshot(spark, source_dir).members


def dense_grid(
    spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the cross join of the report's parents and dates, without metrics."""
    snapshot = Snapshot(spark, source_dir, as_of)
    member_dates = grid.dense_grid(snapshot.members, snapshot.spine)
    return member_dates.select("report_date", *snapshot.members.columns)
