"""Update built tables incrementally, recomputing only what changed.

Each job commits all its tables atomically, with the same result as a full refresh. Previously
applied changes are ignored. Only the affected months of the daily tables are read.
"""

import dataclasses
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, min_by, struct

from caretime.calendars.horizon import Horizon
from caretime.calendars.parsing import parse_and_materialize, get_rejected_calendars
from caretime.calendars.recurrence import expand_calendars
from caretime.functions.clock import as_utc, to_local_date
from caretime.layers import bronze, gold, silver
from caretime.layers.gold import REPORT_KEYS
from caretime.layers.storing import load, report_rejects, with_table_audit_columns
from caretime.layers.tables import (
    ADDITIONAL_TIME,
    AGREEMENTS,
    DETAILS,
    HOUSEHOLDS,
    PARENTS,
    REJECTED_CALENDARS,
    REPORT,
    REPORT_DATES,
    SCHEDULE_DATES,
    SCHEDULE_TIME,
    SCHEDULES,
    drop_audit_columns,
)
from caretime.operators.grid import dense_grid
from caretime.operators.joins import (
    broadcast_if_small,
    null_safe_join,
    filter_by_keys,
    union_all,
)
from caretime.plans.build import Build, require_layers_in_sync, load_household_members
from caretime.plans.changes import IS_UPSERT, record_new_changes
from caretime.session import materialize, run_concurrently
from caretime.sources.warehouse import Warehouse

_BLOCK_KEYS = ["parent_id", "start_at", "end_at"]


def merge_schedule_changes(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    """Merge calendar changes and return the parent-days whose scheduled time changed."""
    with _update_transaction(warehouse) as tables:
        changed_days = _merge_calendars(tables, changes)
        if REPORT in Build.latest(tables).tables:
            _restate_report(tables, changed_days.select(REPORT_KEYS), warehouse)
    columns = {
        f"{version}_seconds": f"{version}.total_schedule_seconds"
        for version in ("old", "new")
    }
    return _with_action(changed_days, **columns)


def update_report(
    warehouse: Warehouse, agreement_changes: DataFrame, schedule_changes: DataFrame
) -> DataFrame:
    """Merge both feeds and return the report's inserts, deletes and net time updates."""
    with _update_transaction(warehouse) as tables:
        changed_cells = run_concurrently(
            warehouse.spark,
            lambda: _merge_calendars(tables, schedule_changes).select(REPORT_KEYS),
            lambda: _merge_agreements(tables, agreement_changes),
        )
        return _get_net_time_changes(
            _restate_report(tables, union_all(changed_cells), warehouse)
        )


def advance_horizon(warehouse: Warehouse, as_of: datetime | None = None) -> DataFrame:
    """Move the horizon to ``as_of`` (default: now) and return changes as ``update_report`` does.

    Calendars are expanded only between the old and new positions of each horizon boundary.
    """
    old_build = Build.latest(warehouse)
    new_build = dataclasses.replace(
        old_build, as_of=as_utc(as_of or datetime.now(UTC)).isoformat()
    )
    bounds = (old_build.horizon.start, new_build.horizon.start), (
        old_build.horizon.end,
        new_build.horizon.end,
    )
    delta_ranges = [
        Horizon(min(pair), max(pair) + timedelta(seconds=1)) for pair in bounds
    ]
    with _update_transaction(warehouse) as tables:
        parsed = parse_and_materialize(load(tables, SCHEDULES))
        blocks = union_all(
            expand_calendars(parsed, ["parent_id"], delta_range)
            for delta_range in delta_ranges
        )
        sign = new_build.horizon.admits().cast("int") - old_build.horizon.admits().cast(
            "int"
        )
        changed_days = _apply_block_changes(
            tables, blocks.distinct().withColumn("sign", sign)
        )
        tables.set_note("build", vars(new_build))
        return _get_net_time_changes(
            _restate_report(tables, changed_days.select(REPORT_KEYS), warehouse)
        )


def merge_member_changes(
    warehouse: Warehouse, parent_changes: DataFrame, household_changes: DataFrame
) -> DataFrame:
    """Merge both feeds and return the restated report cells with their ``old`` and ``new`` values.

    A change to a parent's name, household or household name restates all dates for that parent.
    """
    with _update_transaction(warehouse) as tables:

        def merge_feed(
            table: str, changes: DataFrame, to_bronze: Callable, key: str
        ) -> None:
            new_changes = record_new_changes(tables, table, changes, "id")
            keys = new_changes.select("id").toDF(key)
            _upsert(tables, table, to_bronze(new_changes.filter(IS_UPSERT)), keys)

        run_concurrently(
            warehouse.spark,
            partial(merge_feed, PARENTS, parent_changes, bronze.parents, "parent_id"),
            partial(
                merge_feed,
                HOUSEHOLDS,
                household_changes,
                bronze.households,
                "household_id",
            ),
        )
        members = load_household_members(tables)
        version_counts = (
            load_household_members(warehouse)
            .union(members)
            .groupBy(members.columns)
            .count()
        )
        affected_ids = materialize(
            version_counts.filter("count = 1").select("parent_id").distinct()
        )

        schedule_dates = materialize(
            tables.lookup(SCHEDULE_DATES, affected_ids.toDF("schedule_id"))
        )
        scheduled_cells = materialize(
            silver.get_scheduled_segments(schedule_dates).select(REPORT_KEYS).distinct()
        )
        old_days = tables.lookup(SCHEDULE_TIME, scheduled_cells)
        _replace_schedule_days(
            tables, old_days, silver.daily_schedule_time(schedule_dates, members)
        )
        cells = dense_grid(affected_ids, warehouse[REPORT_DATES].select("report_date"))
        return _restate_report(tables, cells, warehouse)


def consolidate_restatements(restatements: list[DataFrame]) -> DataFrame:
    """Return the net report changes from several ``merge_member_changes`` results, given in run order."""
    runs = union_all(df.withColumn("run", lit(i)) for i, df in enumerate(restatements))
    consolidated = runs.groupBy(REPORT_KEYS).agg(
        min_by("old", "run").alias("old"), max_by("new", "run").alias("new")
    )
    new_fields = ("parent_name", "household_id", "household_name", "net_time_seconds")
    columns = {"old_household_id": "old.household_id"} | {
        name: f"new.{name}" for name in new_fields
    }
    return _with_action(consolidated.filter("NOT old <=> new"), **columns)


@contextmanager
def _update_transaction(warehouse: Warehouse) -> Iterator[Warehouse]:
    require_layers_in_sync(warehouse)
    with warehouse.transaction() as tables:
        yield tables


def _upsert(
    tables: Warehouse, table: str, rows: DataFrame, replacing: DataFrame
) -> None:
    tables.upsert(table, with_table_audit_columns(table, rows), replacing)


def _apply_diff(
    tables: Warehouse, table: str, old: DataFrame, new: DataFrame
) -> DataFrame:
    """Apply the diff from ``old`` to ``new`` to a daily table; return changed cells with both versions."""
    payload = struct(*drop_audit_columns(old).drop(*REPORT_KEYS).columns)
    old = old.select(*REPORT_KEYS, payload.alias("old"))
    new = new.select(*REPORT_KEYS, payload.alias("new"))
    changed = materialize(old.join(new, REPORT_KEYS, "full").filter("NOT old <=> new"))
    upserts = changed.filter("new IS NOT NULL").select(*REPORT_KEYS, "new.*")
    _upsert(tables, table, upserts, changed.select(REPORT_KEYS))
    return changed


def _with_action(changed: DataFrame, **columns: str) -> DataFrame:
    action = "IF(old IS NULL, 'inserted', IF(new IS NULL, 'deleted', 'updated'))"
    aliased_exprs = (f"{expr} AS {name}" for name, expr in columns.items())
    return changed.selectExpr(*REPORT_KEYS, f"{action} AS action", *aliased_exprs)


def _get_net_time_changes(changed: DataFrame) -> DataFrame:
    columns = {
        f"{version}_net_seconds": f"{version}.net_time_seconds"
        for version in ("old", "new")
    }
    return _with_action(changed, **columns).filter(
        "NOT old_net_seconds <=> new_net_seconds"
    )


def _merge_calendars(tables: Warehouse, changes: DataFrame) -> DataFrame:
    """Replace the changed calendars and the blocks that differ between their old and new versions."""
    new_changes = record_new_changes(tables, SCHEDULES, changes, "parent_id")
    parent_ids = new_changes.select("parent_id")
    new_calendars = bronze.schedules(new_changes.filter(IS_UPSERT))
    old_calendars = drop_audit_columns(tables.lookup(SCHEDULES, parent_ids))
    parsed = parse_and_materialize(
        new_calendars.withColumn("sign", lit(1)).unionByName(
            old_calendars.withColumn("sign", lit(-1))
        )
    )
    blocks = expand_calendars(
        parsed, ["parent_id", "sign"], Build.latest(tables).horizon
    )
    rejected = get_rejected_calendars(parsed.filter("sign > 0")).drop("sign")
    changed_days, *_ = run_concurrently(
        tables.spark,
        partial(
            _apply_block_changes,
            tables,
            blocks.groupBy(_BLOCK_KEYS).agg(F.sum("sign").alias("sign")),
        ),
        partial(_upsert, tables, SCHEDULES, new_calendars, parent_ids),
        partial(tables.upsert, REJECTED_CALENDARS, rejected, parent_ids),
        partial(report_rejects, rejected, REJECTED_CALENDARS),
    )
    return changed_days


def _apply_block_changes(tables: Warehouse, blocks: DataFrame) -> DataFrame:
    """Insert blocks with ``sign`` 1, delete those with -1, and return the changed days."""
    blocks = materialize(blocks.filter("sign != 0"))
    added, removed = (
        silver.schedule_dates(blocks.filter(f"sign = {sign}")) for sign in (1, -1)
    )
    block_keys = blocks.select(_BLOCK_KEYS).withColumnRenamed(
        "parent_id", "schedule_id"
    )
    cells, _ = run_concurrently(
        tables.spark,
        lambda: materialize(
            silver.get_scheduled_segments(added.union(removed))
            .select(REPORT_KEYS)
            .distinct()
        ),
        partial(_upsert, tables, SCHEDULE_DATES, added, block_keys),
    )
    old_days = materialize(tables.lookup(SCHEDULE_TIME, cells))
    totals = silver.adjust_scheduled_totals(old_days, added, removed)
    return _replace_schedule_days(
        tables,
        old_days,
        totals.join(_get_members_for_cells(tables, cells), "parent_id"),
    )


def _replace_schedule_days(
    tables: Warehouse, old_days: DataFrame, new_days: DataFrame
) -> DataFrame:
    """Store changed schedule time and adjust each date's count of scheduled members."""
    changed_days = _apply_diff(tables, SCHEDULE_TIME, old_days, new_days)
    count_deltas = changed_days.selectExpr(
        "report_date", "int(old IS NULL) - int(new IS NULL) AS n_members"
    )
    counts = (
        tables[REPORT_DATES].union(count_deltas).groupBy("report_date").sum("n_members")
    )
    tables.replace(
        REPORT_DATES, counts.toDF(*count_deltas.columns).filter("n_members > 0")
    )
    return changed_days


def _merge_agreements(tables: Warehouse, changes: DataFrame) -> DataFrame:
    """Merge agreement changes; recompute and return the cells covered by the old or new versions."""
    new_changes = record_new_changes(tables, AGREEMENTS, changes, "id")
    ids = new_changes.selectExpr("id AS agreement_id")
    old_rows = drop_audit_columns(tables.lookup(AGREEMENTS, ids))
    new_rows = bronze.agreements(new_changes.filter(IS_UPSERT))
    entries = silver.build_ledger_entries(old_rows.unionByName(new_rows))
    cells = materialize(entries.select(REPORT_KEYS).distinct())
    _upsert(tables, AGREEMENTS, new_rows, ids)

    # Reasons cannot be subtracted, so re-aggregate each affected day from all its agreements.
    candidate_ids = materialize(_find_candidate_agreements(tables[AGREEMENTS], cells))
    totals = silver.daily_additional_time(
        tables.lookup(AGREEMENTS, candidate_ids),
        tables.lookup(DETAILS, candidate_ids.toDF("additional_agreements_id")),
    )
    _upsert(tables, ADDITIONAL_TIME, filter_by_keys(totals, cells), cells)
    return cells


def _find_candidate_agreements(agreements: DataFrame, cells: DataFrame) -> DataFrame:
    """Return the IDs of agreements that overlap either party's date range in ``cells``."""
    date_ranges = cells.groupBy("parent_id").agg(
        F.min("report_date").alias("first_date"),
        F.max("report_date").alias("last_date"),
    )
    parties = agreements.withColumn(
        "parent_id", F.expr("stack(2, from_parent_id, to_parent_id)")
    )
    overlapping = null_safe_join(
        parties, broadcast_if_small(date_ranges, cells.count()), ["parent_id"]
    ).filter(
        (to_local_date("start_time") <= col("last_date"))
        & (to_local_date("end_time") >= col("first_date"))
    )
    return overlapping.select("agreement_id").distinct()


def _get_members_for_cells(tables: Warehouse, cells: DataFrame) -> DataFrame:
    parents = tables.lookup(PARENTS, cells.select("parent_id").distinct())
    return silver.get_household_members(parents, tables[HOUSEHOLDS])


def _restate_report(
    tables: Warehouse, changed: DataFrame, committed: Warehouse
) -> DataFrame:
    """Rewrite the changed cells, plus every member's row for added or removed report dates."""
    old_dates, new_dates = (
        state[REPORT_DATES].select("report_date") for state in (committed, tables)
    )
    changed_dates = (
        old_dates.union(new_dates)
        .groupBy("report_date")
        .count()
        .filter("count = 1")
        .drop("count")
    )
    if not changed_dates.isEmpty():
        member_ids = load_household_members(tables).select("parent_id")
        changed = changed.unionByName(dense_grid(member_ids, changed_dates))
    cells = materialize(changed.distinct())

    daily_tables = REPORT, SCHEDULE_TIME, ADDITIONAL_TIME
    lookups = (partial(tables.lookup, table, cells) for table in daily_tables)
    old_rows, *inputs = run_concurrently(
        tables.spark, *lookups, partial(_get_members_for_cells, tables, cells)
    )
    new_rows = gold.report_rows(
        cells.join(new_dates, "report_date", "left_semi"), *inputs
    )
    return _apply_diff(tables, REPORT, old_rows, new_rows)
