"""Queries that run each layer's data quality checks and report the failing records."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from caretime.functions.clock import to_local_date
from caretime.layers import silver, tables
from caretime.operators.joins import union_all
from caretime.quality import findings, suite, validation
from caretime.quality.checks import Check, Tables, evaluate_checks
from caretime.session import materialize, run_concurrently
from caretime.snapshot import DEFAULT_AS_OF, Snapshot
from caretime.sources.warehouse import Warehouse


def _get_check_results(checks: Sequence[Check], input_tables: Tables) -> DataFrame:
    results = evaluate_checks(checks, input_tables)
    return results.selectExpr(
        "table_name", "check_name", "failures", "failures = 0 AS passed"
    )


def _get_member_tables(snapshot: Snapshot) -> dict[str, DataFrame]:
    return {tables.HOUSEHOLDS: snapshot.households, tables.PARENTS: snapshot.parents}


def source_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check the raw tables for nulls and duplicate keys before building downstream layers."""
    return _get_check_results(
        suite.SOURCE_CHECKS, Snapshot(spark, source_dir).raw_tables
    )


def bronze_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check the bronze layer's nulls, key uniqueness, referential integrity and parsed ranges."""
    snapshot = Snapshot(spark, source_dir)
    input_tables = {
        tables.SCHEDULES: snapshot.schedules,
        tables.AGREEMENTS: snapshot.agreements,
        tables.DETAILS: snapshot.details,
    }
    return _get_check_results(
        suite.BRONZE_CHECKS, _get_member_tables(snapshot) | input_tables
    )


def silver_checks(
    spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Check the silver layer, including the 24-hour limit and that transfers sum to zero."""
    snapshot = Snapshot(spark, source_dir, as_of)
    occurrences, additional_time = run_concurrently(
        spark,
        lambda: materialize(snapshot.occurrences),
        lambda: materialize(snapshot.additional_time),
    )
    dates = silver.schedule_dates(occurrences)
    input_tables = {
        tables.SCHEDULE_DATES: dates,
        tables.SCHEDULE_TIME: materialize(
            silver.daily_schedule_time(dates, snapshot.members)
        ),
        tables.ADDITIONAL_TIME: additional_time,
    }
    return _get_check_results(
        suite.SILVER_CHECKS, _get_member_tables(snapshot) | input_tables
    )


def gold_checks(
    spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Check every row of the final report."""
    snapshot = Snapshot(spark, source_dir, as_of)
    # These checks read only the dates from the schedule time table, so the date spine suffices.
    input_tables = {
        tables.SCHEDULE_TIME: snapshot.spine,
        tables.REPORT: snapshot.staged_report,
    }
    return _get_check_results(
        suite.GOLD_CHECKS, _get_member_tables(snapshot) | input_tables
    )


def hours_checks(
    spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Check that rounded hours are consistent with seconds in all three daily tables."""
    snapshot = Snapshot(spark, source_dir, as_of)
    input_tables = {
        tables.SCHEDULE_TIME: silver.daily_schedule_time(
            snapshot.member_dates, snapshot.members
        ),
        tables.ADDITIONAL_TIME: snapshot.additional_time,
        tables.REPORT: snapshot.report,
    }
    return _get_check_results(suite.HOURS_RULES, input_tables)


def over_given(
    spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Find the days on which a parent's net outgoing transfers exceed their scheduled time."""
    snapshot = Snapshot(spark, source_dir, as_of)
    outgoing = snapshot.additional_time.select(
        "report_date", "parent_id", "total_transfer_seconds"
    )
    outgoing = outgoing.filter("total_transfer_seconds < 0")
    date_ranges = outgoing.groupBy("parent_id").agg(
        F.min("report_date").alias("first_date"),
        F.max("report_date").alias("last_date"),
    )
    occurrences = snapshot.occurrences.join(date_ranges, "parent_id").filter(
        (to_local_date("start_at") <= col("last_date"))
        & (to_local_date("end_at") >= col("first_date"))
    )
    schedule_time = silver.daily_schedule_time(
        silver.schedule_dates(occurrences), snapshot.members
    )
    return suite.over_given(schedule_time, outgoing)


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the source records with null values, by column."""
    return findings.missing_values(Snapshot(spark, source_dir).raw_tables)


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find duplicate source keys, distinguishing exact duplicates from conflicting versions."""
    return findings.find_duplicate_keys(Snapshot(spark, source_dir).raw_tables)


def check_relationship(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find source foreign keys with no matching row in the referenced table."""
    return findings.find_dangling_references(Snapshot(spark, source_dir).raw_tables)


def check_range(
    spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Find report hours outside 0 to 24, skipping all-zero rows because they cannot fail."""
    return findings.impossible_hours(Snapshot(spark, source_dir, as_of).active_report)


def check_expression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find agreements whose range is reversed, has invalid brackets or was shifted by parsing."""
    return findings.find_invalid_ranges(
        Snapshot(spark, source_dir).agreements, suite.RANGE_RULES
    )


def check_interval_shape(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count total and unparseable source ranges for each bracket notation."""
    return findings.count_range_notations(Snapshot(spark, source_dir).agreements)


def check_zero_sum(
    spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Find the days on which transfers do not sum to zero in the ledger or the report."""
    snapshot = Snapshot(spark, source_dir, as_of)
    return findings.find_unbalanced_days(
        snapshot.additional_time, snapshot.active_report
    )


def validate_agreements(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Store valid agreements, quarantine invalid ones, and return both with their status."""
    snapshot = Snapshot(spark, source_dir)
    warehouse = Warehouse(spark, target)
    validation.store_validated(warehouse, snapshot.agreements, snapshot.parents)
    output_tables = (validation.ACCEPTED_AGREEMENTS, validation.QUARANTINED_AGREEMENTS)
    return union_all(warehouse[table] for table in output_tables).select(
        "agreement_id",
        "from_parent_id",
        "to_parent_id",
        "start_time",
        "end_time",
        "status",
        "same_household",
        "copies",
    )
