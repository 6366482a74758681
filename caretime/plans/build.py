"""Full refresh of the nine tables, with support for resumed and partial builds."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame

from caretime.calendars.horizon import Horizon
from caretime.functions.clock import as_utc
from caretime.layers import bronze, gold, silver
from caretime.layers.storing import load, store, store_schedule_dates
from caretime.layers.tables import (
    ADDITIONAL_TIME,
    AGREEMENTS,
    DETAILS,
    HOUSEHOLDS,
    PARENTS,
    REPORT,
    REPORT_DATES,
    SCHEDULE_DATES,
    SCHEDULE_TIME,
    SCHEDULES,
)
from caretime.plans.changes import reset_applied_changes
from caretime.session import run_concurrently
from caretime.sources import schemas
from caretime.sources.raw import conform_to_schema, read_raw
from caretime.sources.warehouse import Warehouse

# Each table's direct dependencies. Tables in the same stage are built concurrently.
_STAGES = (
    {
        HOUSEHOLDS: [schemas.RAW_HOUSEHOLDS],
        PARENTS: [schemas.RAW_PARENTS],
        SCHEDULES: [schemas.RAW_SCHEDULES],
        AGREEMENTS: [schemas.RAW_AGREEMENTS],
        DETAILS: [schemas.RAW_DETAILS],
    },
    {SCHEDULE_DATES: [SCHEDULES]},
    {
        SCHEDULE_TIME: [SCHEDULE_DATES, PARENTS, HOUSEHOLDS],
        ADDITIONAL_TIME: [AGREEMENTS, DETAILS],
    },
    {REPORT: [SCHEDULE_TIME, ADDITIONAL_TIME, PARENTS, HOUSEHOLDS]},
)
_INPUTS = {table: inputs for stage in _STAGES for table, inputs in stage.items()}
TABLES = tuple(_INPUTS)

BACKFILLED_MONTHS = "backfilled_months"

_BRONZE_TRANSFORMS = {
    HOUSEHOLDS: bronze.households,
    PARENTS: bronze.parents,
    SCHEDULES: bronze.schedules,
    AGREEMENTS: bronze.agreements,
    DETAILS: bronze.details,
}


@dataclass(frozen=True)
class Build:
    """Parameters of a full refresh, recorded in the warehouse before it starts."""

    id: str
    source_dir: str
    as_of: str
    tables: list[str]

    @classmethod
    def latest(cls, warehouse: Warehouse) -> "Build":
        metadata = warehouse.note("build")
        if metadata is None:
            raise ValueError(f"No build has been started in {warehouse.root}")
        return cls(**metadata)

    @property
    def horizon(self) -> Horizon:
        return Horizon.around(datetime.fromisoformat(self.as_of))


def is_built(warehouse: Warehouse, table: str) -> bool:
    """Return whether the latest build has completed this table, and therefore its dependencies."""
    metadata = warehouse.note("build")
    return metadata is not None and warehouse.note(f"built/{table}") == metadata["id"]


def require_layers_in_sync(warehouse: Warehouse) -> None:
    """Raise if the report has been backfilled, so it is not restated from stale upstream layers."""
    if months := warehouse.note(BACKFILLED_MONTHS):
        raise ValueError(
            f"This would undo the backfill of {', '.join(months)}; run a full build first"
        )


def load_household_members(warehouse: Warehouse) -> DataFrame:
    return silver.get_household_members(warehouse[PARENTS], warehouse[HOUSEHOLDS])


def get_downstream_tables(name: str) -> list[str]:
    """Return the direct and transitive dependents of a source or table, in build order."""
    downstream: list[str] = []
    for table, inputs in _INPUTS.items():
        if not {name, *downstream}.isdisjoint(inputs):
            downstream.append(table)
    return downstream


def build(
    warehouse: Warehouse, source_dir: str, as_of: datetime, up_to: str = REPORT
) -> list[str]:
    """Rebuild ``up_to`` and its upstream tables (all nine by default) and return their names.

    Calendars are expanded ten years before and after ``as_of``.
    """
    if up_to not in TABLES:
        raise ValueError(f"{up_to} is none of {', '.join(TABLES)}")
    tables = [
        table
        for table in TABLES
        if table == up_to or up_to in get_downstream_tables(table)
    ]
    new_build = Build(uuid4().hex, source_dir, as_utc(as_of).isoformat(), tables)
    warehouse.set_note("build", vars(new_build))
    return resume_build(warehouse)


def resume_build(warehouse: Warehouse) -> list[str]:
    """Resume the latest build with its original sources and horizon; return the newly built tables.

    A table counts as complete only if this build published it, so partially written tables and
    tables from earlier builds are rebuilt.
    """
    latest_build = Build.latest(warehouse)
    pending = [
        table
        for table in latest_build.tables
        if warehouse.note(f"built/{table}") != latest_build.id
    ]
    # Open all sources first so a missing column fails the build before anything is overwritten.
    source_names = [
        name
        for table in pending
        if table in _BRONZE_TRANSFORMS
        for name in _INPUTS[table]
    ]
    sources = {
        name: read_raw(warehouse.spark, latest_build.source_dir, name)
        for name in source_names
    }
    _build_tables(warehouse, latest_build, pending, sources)
    return pending


def rebuild_downstream(
    warehouse: Warehouse, source: str, source_df: DataFrame | None = None
) -> list[str]:
    """Atomically rebuild the tables downstream of a changed source and return their names.

    Unless ``source_df`` is given, the source is reread from the latest build's source directory.
    """
    if source not in schemas.RAW_TABLES:
        raise ValueError(f"{source} is none of {', '.join(schemas.RAW_TABLES)}")
    require_layers_in_sync(warehouse)
    latest_build = Build.latest(warehouse)
    if source_df is None:
        source_df = read_raw(warehouse.spark, latest_build.source_dir, source)
    stale_tables = [
        table for table in get_downstream_tables(source) if table in latest_build.tables
    ]
    with warehouse.transaction() as tables:
        _build_tables(
            tables,
            latest_build,
            stale_tables,
            {source: conform_to_schema(source_df, source)},
        )
    return stale_tables


def rebuild_derived_layers(tables: Warehouse) -> None:
    """Rebuild the latest build's silver and gold tables from the stored bronze tables."""
    latest_build = Build.latest(tables)
    _build_tables(
        tables, latest_build, set(latest_build.tables) - _BRONZE_TRANSFORMS.keys(), {}
    )


def _build_tables(
    warehouse: Warehouse,
    latest_build: Build,
    names: Collection[str],
    sources: Mapping[str, DataFrame],
) -> None:
    def build_and_commit(table: str) -> None:
        with warehouse.transaction() as tables:
            _build_table(tables, table, sources, latest_build.horizon)
            tables.set_note(f"built/{table}", latest_build.id)

    for stage in _STAGES:
        run_concurrently(
            warehouse.spark,
            *(partial(build_and_commit, name) for name in stage if name in names),
        )


def _build_table(
    tables: Warehouse, table: str, sources: Mapping[str, DataFrame], horizon: Horizon
) -> None:
    if table in _BRONZE_TRANSFORMS:
        [source] = _INPUTS[table]
        store(tables, table, _BRONZE_TRANSFORMS[table](sources[source]))
        reset_applied_changes(tables, table)
    elif table == SCHEDULE_DATES:
        store_schedule_dates(tables, load(tables, SCHEDULES), horizon)
    elif table == SCHEDULE_TIME:
        schedule_time = silver.daily_schedule_time(
            tables[SCHEDULE_DATES], load_household_members(tables)
        )
        store(tables, table, schedule_time)
        tables.replace(REPORT_DATES, gold.count_scheduled_members(tables[table]))
    elif table == ADDITIONAL_TIME:
        store(
            tables,
            table,
            silver.daily_additional_time(tables[AGREEMENTS], tables[DETAILS]),
        )
    else:
        daily_time = tables[SCHEDULE_TIME], tables[ADDITIONAL_TIME]
        date_spine = tables[REPORT_DATES].select("report_date")
        sparse_report = gold.build_sparse_report(
            *daily_time, load_household_members(tables), date_spine
        )
        store(tables, table, gold.daily_report(sparse_report, date_spine))
        tables.set_note(BACKFILLED_MONTHS, [])
