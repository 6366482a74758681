"""Run data quality checks on a built warehouse and its sources."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from caretime.operators.joins import union_all
from caretime.plans.build import TABLES, Build
from caretime.quality.checks import (
    Check,
    Tables,
    get_all_failing_rows,
    evaluate_checks,
    has_errors,
)
from caretime.quality.suite import ALL_CHECKS
from caretime.session import run_concurrently
from caretime.snapshot import Snapshot
from caretime.sources.warehouse import Warehouse

CHECK_RESULTS = "check_results"


def check_warehouse(warehouse: Warehouse) -> bool:
    """Store each check's name, severity and failure count; return whether all error-level checks pass."""
    warehouse.replace(
        CHECK_RESULTS,
        evaluate_checks(ALL_CHECKS, _load_tables_to_check(warehouse)).hint("rebalance"),
    )
    return not has_errors(warehouse[CHECK_RESULTS])


def failing_rows(warehouse: Warehouse, table: str, check_name: str) -> DataFrame:
    """Return the rows that currently fail the given check."""
    return _get_check(table, check_name).failing_rows(_load_tables_to_check(warehouse))


def store_failures(warehouse: Warehouse) -> None:
    """Store the complete failing rows of every check, overwriting those of the previous run.

    Each checked table has one audit table, whose rows are tagged with ``check_name``.
    """
    checked_tables = _load_tables_to_check(warehouse)
    with warehouse.transaction() as tables:

        def write_audit_table(table: str) -> None:
            checks = [check for check in ALL_CHECKS if check.table == table]
            tables.replace(
                audit_table(table), get_all_failing_rows(checks, checked_tables)
            )

        run_concurrently(
            warehouse.spark,
            *(partial(write_audit_table, table) for table in checked_tables),
        )


def audit_table(table: str) -> str:
    """Return the name of the audit table that stores the failing rows of ``table``."""
    return f"failures_{table}"


def load_failures(warehouse: Warehouse, table: str, check_name: str) -> DataFrame:
    """Load the rows that ``store_failures`` wrote for one check, with only that check's columns."""
    columns = failing_rows(warehouse, table, check_name).columns
    return (
        warehouse[audit_table(table)]
        .filter(col("check_name") == check_name)
        .select(columns)
    )


def count_failures_by_record(warehouse: Warehouse) -> DataFrame:
    """Count stored failures by table, check, record ID and record date."""

    def select_failure_keys(table: str, columns: list[str]) -> DataFrame:
        date_expr = next(
            (name for name in ("event_date", "report_date") if name in columns), "NULL"
        )
        return warehouse[audit_table(table)].selectExpr(
            f"{table!r} AS table_name",
            "check_name",
            f"{'parent_id' if date_expr == 'report_date' else columns[0]} AS row_id",
            f"date({date_expr}) AS row_date",
        )

    records = union_all(
        select_failure_keys(table, df.columns)
        for table, df in _load_tables_to_check(warehouse).items()
    )
    return records.groupBy(records.columns).agg(count("*").alias("failures"))


def _get_check(table: str, name: str) -> Check:
    for check in ALL_CHECKS:
        if (check.table, check.name) == (table, name):
            return check
    raise KeyError(f"{table} has no check {name}")


def _load_tables_to_check(warehouse: Warehouse) -> Tables:
    snapshot = Snapshot(warehouse.spark, Build.latest(warehouse).source_dir)
    return snapshot.raw_tables | {table: warehouse[table] for table in TABLES}
