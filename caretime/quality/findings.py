"""Detailed reports of check failures, used to locate and fix invalid data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, when

from caretime.layers.tables import ADDITIONAL_TIME, REPORT, get_table_layer
from caretime.operators.joins import union_all
from caretime.quality.checks import (
    RowRule,
    Tables,
    ZeroSumCheck,
    failed_rule_names,
    foreign_key,
)
from caretime.quality.suite import (
    DAILY_HOURS_RANGE,
    LEDGER_ZERO_SUM_CHECK,
    REPORT_HOURS_IN_RANGE,
)
from caretime.sources.schemas import (
    RAW_AGREEMENTS,
    RAW_DETAILS,
    RAW_HOUSEHOLDS,
    RAW_PARENTS,
    RAW_SCHEDULES,
)

_SOURCE_RELATIONSHIPS = (
    foreign_key(RAW_PARENTS, "household_id", RAW_HOUSEHOLDS, "id"),
    foreign_key(RAW_SCHEDULES, "parent_id", RAW_PARENTS, "id"),
    foreign_key(RAW_AGREEMENTS, "from_parent_id", RAW_PARENTS, "id"),
    foreign_key(RAW_AGREEMENTS, "to_parent_id", RAW_PARENTS, "id"),
    foreign_key(RAW_DETAILS, "additional_agreements_id", RAW_AGREEMENTS, "id"),
)
_REPORT_ZERO_SUM_CHECK = ZeroSumCheck(
    table=REPORT,
    name="zero_sum_reported_transfers",
    group="report_date",
    amount="additional_time_seconds",
)


def missing_values(tables: Tables) -> DataFrame:
    """Count nulls by table, column and ``row_id`` (the value of the table's first column)."""

    def find_nulls(table: str, df: DataFrame) -> DataFrame:
        name_exprs = ", ".join(
            f"IF(`{name}` IS NULL, {name!r}, NULL)" for name in df.columns
        )
        return df.filter(
            " OR ".join(f"`{name}` IS NULL" for name in df.columns)
        ).selectExpr(
            f"{table!r} AS table_name",
            f"`{df.columns[0]}` AS row_id",
            f"explode(array_compact(array({name_exprs}))) AS column_name",
        )

    nulls = union_all(find_nulls(table, df) for table, df in tables.items())
    return nulls.groupBy(*nulls.columns).agg(count("*").alias("n_rows"))


def find_duplicate_keys(tables: Tables) -> DataFrame:
    """Find duplicate keys in each table's first column; ``n_versions`` is 1 for identical rows."""

    def find_duplicates(table: str, df: DataFrame) -> DataFrame:
        key = col(df.columns[0])
        versions = df.filter(key.isNotNull()).groupBy(*df.columns).count()
        return (
            versions.groupBy(lit(table).alias("table_name"), key.alias("key_value"))
            .agg(F.sum("count").alias("n_rows"), count("*").alias("n_versions"))
            .filter("n_rows > 1")
        )

    return union_all(find_duplicates(table, df) for table, df in tables.items())


def find_dangling_references(raw_tables: Tables) -> DataFrame:
    """Find source foreign keys that reference a missing household, parent or agreement."""
    return union_all(
        check.missing_values(raw_tables).selectExpr(
            f"{check.table!r} AS table_name",
            f"{check.column!r} AS column_name",
            f"{check.column} AS missing_id",
            "n_rows",
        )
        for check in _SOURCE_RELATIONSHIPS
    )


def find_invalid_ranges(agreements: DataFrame, rules: Sequence[RowRule]) -> DataFrame:
    """Return one row per agreement and failed range rule, with its source row count."""
    failures = agreements.withColumn("check_name", explode(failed_rule_names(rules)))
    by_rule = failures.groupBy("agreement_id", "check_name", "during")
    return by_rule.agg(count("*").alias("n_rows"))


def count_range_notations(agreements: DataFrame) -> DataFrame:
    """Count range strings by ``opening`` and ``closing`` bracket (null if absent)."""
    return (
        agreements.filter("during IS NOT NULL")
        .groupBy(
            expr("IF(left(during, 1) IN ('[', '('), left(during, 1), NULL) AS opening"),
            expr(
                "IF(right(during, 1) IN (']', ')'), right(during, 1), NULL) AS closing"
            ),
        )
        .agg(
            count("*").alias("n_rows"),
            expr("count_if(start_time IS NULL OR end_time IS NULL) AS n_unreadable"),
        )
    )


def impossible_hours(report: DataFrame) -> DataFrame:
    """Find the report's scheduled and net hours ``below`` or ``above`` the valid daily range."""
    min_hours, max_hours = DAILY_HOURS_RANGE
    hours = col("hours")
    return (
        report.unpivot(
            ["report_date", "parent_id"],
            list(REPORT_HOURS_IN_RANGE),
            "column_name",
            "hours",
        )
        .filter(~hours.between(min_hours, max_hours))
        .withColumn("side", when(hours < min_hours, "below").otherwise("above"))
    )


def find_unbalanced_days(additional_time: DataFrame, report: DataFrame) -> DataFrame:
    """Find the days on which transfers do not sum to zero in the ledger or the report.

    The report includes only one side of a transfer if it does not cover the other parent.
    """
    tables = {ADDITIONAL_TIME: additional_time, REPORT: report}
    return union_all(
        check.unbalanced_groups(tables).selectExpr(
            f"{get_table_layer(check.table)!r} AS layer",
            "report_date",
            "imbalance AS imbalance_seconds",
            "n_nonzero AS n_parents",
        )
        for check in (LEDGER_ZERO_SUM_CHECK, _REPORT_ZERO_SUM_CHECK)
    )
