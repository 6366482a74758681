"""End-to-end jobs from a source directory to warehouse tables, returning results or a summary.

Tables are written under ``target``, which defaults to a new shared scratch folder.
"""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from caretime.layers.storing import load
from caretime.layers.tables import REPORT, SCHEDULE_TIME
from caretime.plans import checking, current_agreements, erasure, incremental, publish
from caretime.plans.build import TABLES, build, is_built
from caretime.plans.changes import build_arrival_batch_filters
from caretime.plans.inventory import (
    compute_row_hashes,
    row_counts,
    summarize_table_changes,
)
from caretime.quality.checks import summarize_check_results
from caretime.session import materialize, run_concurrently
from caretime.snapshot import DEFAULT_AS_OF, Snapshot
from caretime.sources.raw import read_raw
from caretime.sources.schemas import (
    AGREEMENT_CHANGES,
    HOUSEHOLD_CHANGES,
    PARENT_CHANGES,
    SCHEDULE_CHANGES,
)
from caretime.sources.warehouse import Warehouse


def _ensure_table_built(
    table: str,
    spark: SparkSession,
    source_dir: str,
    target: str | None,
    as_of: datetime,
) -> Warehouse:
    """Return the warehouse at ``target``, building it up to ``table`` first if needed."""
    warehouse = Warehouse(spark, target)
    if not is_built(warehouse, table):
        build(warehouse, source_dir, as_of, up_to=table)
    return warehouse


def build_all_layers(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Run a full refresh from the five sources to the report and return row counts per table."""
    warehouse = Warehouse(spark, target)
    return row_counts(warehouse, build(warehouse, source_dir, as_of))


def run_checks(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Run all checks on the source and warehouse tables and return a status per table."""
    warehouse = _ensure_table_built(REPORT, spark, source_dir, target, as_of)
    checking.check_warehouse(warehouse)
    return summarize_check_results(warehouse[checking.CHECK_RESULTS])


def store_check_failures(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Write every check's failing rows to audit tables and return failure counts per record."""
    warehouse = _ensure_table_built(REPORT, spark, source_dir, target, as_of)
    checking.store_failures(warehouse)
    return checking.count_failures_by_record(warehouse)


def merge_agreement_changes(
    spark: SparkSession, source_dir: str, target: str | None = None, batches: int = 3
) -> DataFrame:
    """Merge the agreement change feed in batches and return the current agreements."""
    snapshot = Snapshot(spark, source_dir)
    warehouse = Warehouse(spark, target)
    current_agreements.initialize(warehouse, snapshot.agreements)
    current_agreements.process_backlog(
        warehouse, snapshot.raw(AGREEMENT_CHANGES), batches
    )
    return warehouse[current_agreements.CURRENT_AGREEMENTS]


def merge_schedule_changes(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Merge calendar edits into the schedule time table and return the days that changed."""
    warehouse = _ensure_table_built(SCHEDULE_TIME, spark, source_dir, target, as_of)
    changes = read_raw(spark, source_dir, SCHEDULE_CHANGES)
    return incremental.merge_schedule_changes(warehouse, changes)


def incremental_daily_report(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Apply agreement and schedule changes to the report and return the restated net times."""
    return incremental.update_report(
        _ensure_table_built(REPORT, spark, source_dir, target, as_of),
        read_raw(spark, source_dir, AGREEMENT_CHANGES),
        read_raw(spark, source_dir, SCHEDULE_CHANGES),
    )


def merge_parent_changes(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    batches: int = 3,
) -> DataFrame:
    """Merge the parent and household change feeds in batches and return the restated rows."""
    warehouse = _ensure_table_built(REPORT, spark, source_dir, target, as_of)
    feeds = [
        read_raw(spark, source_dir, name)
        for name in (PARENT_CHANGES, HOUSEHOLD_CHANGES)
    ]
    restatements = [
        incremental.merge_member_changes(
            warehouse, *(feed.filter(batch_filter) for feed in feeds)
        )
        for batch_filter in build_arrival_batch_filters(batches, *feeds)
    ]
    return incremental.consolidate_restatements(restatements)


def advance_horizon(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    as_of: datetime = datetime(2026, 4, 1, 6, 30, tzinfo=UTC),
) -> DataFrame:
    """Advance the warehouse horizon to ``as_of`` and return the restated net times."""
    warehouse = _ensure_table_built(REPORT, spark, source_dir, target, DEFAULT_AS_OF)
    return incremental.advance_horizon(warehouse, as_of)


def erase_departed_parents(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Erase parents with closed accounts from all layers and return change counts per table."""
    warehouse = _ensure_table_built(REPORT, spark, source_dir, target, as_of)
    # Erasure removes the original rows, so materialize only their hashes for the comparison.
    jobs = (
        partial(materialize, compute_row_hashes(load(warehouse, table)))
        for table in TABLES
    )
    hashes_before = dict(zip(TABLES, run_concurrently(spark, *jobs)))
    deleted_parents = erasure.get_deleted_parents(
        read_raw(spark, source_dir, PARENT_CHANGES)
    )
    erasure.erase_parents(warehouse, deleted_parents)
    return summarize_table_changes(hashes_before, warehouse)


def publish_checked_report(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish the report's valid household days, withhold the rest, and count both by month."""
    warehouse = Warehouse(spark, target)
    publish.validate_and_publish(
        warehouse, Snapshot(spark, source_dir, as_of).staged_report
    )
    return publish.publication_summary(warehouse)


def export_parent_documents(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Export the report as one JSON document per parent and month, and read them back."""
    warehouse = Warehouse(spark, target)
    publish.export_documents(
        warehouse, Snapshot(spark, source_dir, as_of).active_report
    )
    return publish.read_documents(warehouse)
