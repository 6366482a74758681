"""Read and write the bronze, silver and gold tables."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from caretime.calendars.horizon import Horizon
from caretime.calendars.parsing import parse_and_materialize, get_rejected_calendars
from caretime.calendars.recurrence import expand_calendars
from caretime.layers import silver
from caretime.layers.tables import (
    ADDITIONAL_TIME,
    REJECTED_CALENDARS,
    REPORT,
    SCHEDULE_DATES,
    SCHEDULE_TIME,
    get_table_layer,
    with_audit_columns,
    drop_audit_columns,
)
from caretime.session import run_concurrently
from caretime.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Sort keys per table as {column: ascending}. Files are unordered, so sorting is opt-in on read.
_TABLE_SORT_ORDER = {
    SCHEDULE_DATES: {"schedule_id": True, "event_date": True},
    SCHEDULE_TIME: {"report_date": False, "household_id": True, "parent_id": True},
    ADDITIONAL_TIME: {"report_date": False, "parent_id": True},
    REPORT: {"report_date": False, "household_id": True, "parent_id": True},
}


def with_table_audit_columns(table: str, rows: DataFrame) -> DataFrame:
    """Add the audit columns for ``table``. The schedule dates table has none."""
    return (
        rows
        if table == SCHEDULE_DATES
        else with_audit_columns(rows, get_table_layer(table))
    )


def store(warehouse: Warehouse, table: str, rows: DataFrame) -> None:
    """Overwrite a layer table. The three daily aggregate tables are partitioned by month."""
    is_daily = table in (SCHEDULE_TIME, ADDITIONAL_TIME, REPORT)
    warehouse.replace(
        table,
        with_table_audit_columns(table, rows),
        "report_date" if is_daily else None,
    )


def load(warehouse: Warehouse, table: str, ordered: bool = False) -> DataFrame:
    """Read a table without its audit columns, optionally sorted for display."""
    df = drop_audit_columns(warehouse[table])
    if not ordered:
        return df
    sort_order = _TABLE_SORT_ORDER.get(table, {df.columns[0]: True})
    return df.orderBy(
        *(F.asc(name) if asc else desc(name) for name, asc in sort_order.items())
    )


def report_rejects(rejected: DataFrame, table: str) -> None:
    """Log the number of skipped calendars per rejection reason."""
    for reason, count in rejected.groupBy("reason").count().collect():
        logger.warning(
            "Skipped %d calendar(s) for reason '%s'; see table %s", count, reason, table
        )


def store_schedule_dates(
    warehouse: Warehouse, schedules: DataFrame, horizon: Horizon
) -> None:
    """Parse calendars once, write schedule dates for the valid ones and quarantine the rest."""
    parsed = parse_and_materialize(schedules)

    def write_dates(txn: Warehouse) -> None:
        occurrences = expand_calendars(parsed, ["parent_id"], horizon)
        store(txn, SCHEDULE_DATES, silver.schedule_dates(occurrences))

    def quarantine_rejects(txn: Warehouse) -> None:
        txn.replace(REJECTED_CALENDARS, get_rejected_calendars(parsed))
        report_rejects(txn[REJECTED_CALENDARS], REJECTED_CALENDARS)

    with warehouse.transaction() as txn:
        run_concurrently(
            warehouse.spark, lambda: write_dates(txn), lambda: quarantine_rejects(txn)
        )
