"""Backfill a single month of the stored report."""

from datetime import date, datetime, timedelta

from caretime.calendars.horizon import Horizon
from caretime.layers import gold, silver
from caretime.layers.storing import with_table_audit_columns
from caretime.layers.tables import REPORT
from caretime.operators.grid import dense_grid
from caretime.plans.build import BACKFILLED_MONTHS
from caretime.session import materialize
from caretime.snapshot import Snapshot
from caretime.sources.warehouse import Warehouse


def backfill_month(warehouse: Warehouse, snapshot: Snapshot, month: date) -> None:
    """Overwrite the report month containing ``month`` using the current source data.

    Only blocks and agreements that overlap the month are expanded, and files for other months are
    neither read nor written. Upstream layers are left unchanged, so updates that would restate the
    report from them are rejected until the next full build.
    """
    month_start = datetime(month.year, month.month, 1)
    horizon = Horizon(month_start, (month_start + timedelta(days=31)).replace(day=1))

    schedule_time = materialize(snapshot.schedule_time_within(horizon))
    agreements = snapshot.agreements.filter(horizon.admits("start_time", "end_time"))
    additional_time = silver.daily_additional_time(agreements, snapshot.details)
    additional_time = additional_time.filter(horizon.holds_day("report_date"))

    cells = dense_grid(
        snapshot.members.select("parent_id"), gold.date_spine(schedule_time)
    )
    report_df = gold.report_rows(
        cells, schedule_time, additional_time, snapshot.members
    )
    with warehouse.transaction() as tables:
        tables.replace_month(
            REPORT, with_table_audit_columns(REPORT, report_df), month_start.date()
        )
        backfilled_months = {
            *tables.note(BACKFILLED_MONTHS, []),
            f"{month_start:%Y-%m}",
        }
        tables.set_note(BACKFILLED_MONTHS, sorted(backfilled_months))
