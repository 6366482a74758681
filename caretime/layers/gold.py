"""Gold layer: scheduled, transferred and net time per member and report date.

Most report rows are all zeros, so the report is far larger than its inputs. These rows are
generated after the last shuffle, and jobs that only sum the report can skip them.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    first,
    isnotnull,
    lag,
    lead,
    when,
)

from caretime.functions.clock import truncate_to_month, rounded_hours
from caretime.operators.grid import dense_grid
from caretime.operators.joins import broadcast_if_small, union_all
from caretime.session import run_concurrently, task_count
from caretime.sources.layout import MONTH

REPORT_KEYS = ["report_date", "parent_id"]

_REPORT_ROWS_PER_TASK = 4_000_000


def date_spine(schedule_time: DataFrame) -> DataFrame:
    """Return the report dates: the distinct days on which any member has scheduled time."""
    return schedule_time.select("report_date").distinct()


def count_scheduled_members(schedule_time: DataFrame) -> DataFrame:
    """Count scheduled members per report date. ``n_members`` can be updated incrementally."""
    return schedule_time.groupBy("report_date").agg(count("*").alias("n_members"))


def build_sparse_report(
    schedule_time: DataFrame,
    additional_time: DataFrame,
    members: DataFrame,
    spine: DataFrame,
) -> DataFrame:
    """Build the report without zero-filled rows in one shuffle, sorted by month within partitions.

    Each row holds the metrics for its ``own_date`` and covers the gap until ``next_date``. Each
    member's month starts with a placeholder row whose ``own_date`` is null. The partition count
    scales with the size of the dense report. Computing that size runs an action on ``spine``, so
    it should be materialized first.
    """
    month = truncate_to_month("report_date").alias(MONTH)
    n_members, (n_dates, n_months) = run_concurrently(
        spine.sparkSession,
        members.count,
        spine.agg(count("*"), count_distinct(month)).first,
    )
    min_partitions = math.ceil(n_members * n_dates / _REPORT_ROWS_PER_TASK)
    n_partitions = max(min_partitions, task_count(spine.sparkSession))
    buckets_per_month = math.ceil(n_partitions / max(n_months, 1))
    bucket_sql = f"(year({MONTH}) * 12L + month({MONTH})) * {buckets_per_month} + pmod(hash(parent_id), {buckets_per_month})"

    placeholders = dense_grid(members, spine.select(month).distinct()).selectExpr(
        "parent_id",
        MONTH,
        "struct(parent_name, household_id, household_name) AS member",
    )
    metrics = union_all(
        [
            _select_schedule_metrics(schedule_time),
            _select_transfer_metrics(additional_time),
        ]
    )
    is_transfer = isnotnull("transferred")
    window = Window.partitionBy(MONTH, "task", "parent_id").orderBy(
        "report_date", "is_transfer"
    )
    is_same_day = lag("report_date").over(window) == col("report_date")
    same_day_scheduled = when(is_same_day, lag("scheduled").over(window))
    return (
        union_all([placeholders, metrics.select("*", month)])
        .withColumns(
            {
                "task": expr(f"int(pmod({bucket_sql}, {n_partitions}))"),
                "is_transfer": is_transfer,
            }
        )
        .repartitionById(n_partitions, "task")
        .select(
            MONTH,
            "parent_id",
            first("member")
            .over(window.rowsBetween(Window.unboundedPreceding, 0))
            .alias("member"),
            col("report_date").alias("own_date"),
            lead("report_date").over(window).alias("next_date"),
            coalesce("scheduled", same_day_scheduled).alias("scheduled"),
            "transferred",
        )
        .filter("member IS NOT NULL")
    )


def daily_report(sparse_report: DataFrame, spine: DataFrame) -> DataFrame:
    """Densify the report within partitions to one row per date and member, including ``MONTH``.

    Unlike a generator such as ``explode``, the join preserves the month ordering in Spark's plan,
    so the write needs no extra sort.
    """
    dates = spine.select("report_date", truncate_to_month("report_date").alias(MONTH))
    dense_report = sparse_report.join(
        broadcast_if_small(dates, spine.count()), MONTH
    ).filter(
        """(own_date IS NULL OR own_date <= report_date)
           AND (next_date IS NULL OR report_date < next_date)"""
    )
    has_metrics = col("own_date") == col("report_date")
    metric_cols = {
        name: when(has_metrics, col(name)) for name in ("scheduled", "transferred")
    }
    return _select_report_columns(
        dense_report.withColumns(metric_cols).select("*", "member.*"), MONTH
    )


def active_report(
    schedule_time: DataFrame,
    additional_time: DataFrame,
    members: DataFrame,
    spine: DataFrame,
) -> DataFrame:
    """Build only the report rows that have a schedule block or an agreement."""
    transfers_in_spine = additional_time.join(spine, "report_date", "left_semi")
    metrics = _select_schedule_metrics(schedule_time).join(
        _select_transfer_metrics(transfers_in_spine), REPORT_KEYS, "full"
    )
    return _select_report_columns(metrics.join(members, "parent_id"))


def report_rows(
    keys_df: DataFrame,
    schedule_time: DataFrame,
    additional_time: DataFrame,
    members: DataFrame,
) -> DataFrame:
    """Build the report rows for the given ``(report_date, parent_id)`` keys."""
    return _select_report_columns(
        keys_df.join(_select_schedule_metrics(schedule_time), REPORT_KEYS, "left")
        .join(_select_transfer_metrics(additional_time), REPORT_KEYS, "left")
        .join(members, "parent_id")
    )


def _select_schedule_metrics(schedule_time: DataFrame) -> DataFrame:
    return schedule_time.selectExpr(
        *REPORT_KEYS,
        "struct(total_schedule_seconds AS seconds, num_schedule_blocks AS n) AS scheduled",
    )


def _select_transfer_metrics(additional_time: DataFrame) -> DataFrame:
    return additional_time.selectExpr(
        *REPORT_KEYS,
        """struct(total_transfer_seconds AS seconds, num_agreements AS n,
                  transfer_reasons AS reasons) AS transferred""",
    )


def _select_report_columns(rows: DataFrame, *extra_columns: str) -> DataFrame:
    scheduled = expr("coalesce(scheduled.seconds, 0)")
    additional = expr("coalesce(transferred.seconds, 0)")
    net = scheduled + additional
    return rows.select(
        *REPORT_KEYS,
        "parent_name",
        "household_id",
        "household_name",
        scheduled.alias("schedule_time_seconds"),
        rounded_hours(scheduled).alias("schedule_time_hours"),
        expr("coalesce(scheduled.n, 0)").alias("num_schedule_blocks"),
        additional.alias("additional_time_seconds"),
        rounded_hours(additional).alias("additional_time_hours"),
        expr("coalesce(transferred.n, 0)").alias("num_additional_agreements"),
        col("transferred.reasons").alias("additional_agreement_reasons"),
        net.alias("net_time_seconds"),
        rounded_hours(net).alias("net_time_hours"),
        *extra_columns,
    )
