"""Data quality checks for agreements and reconciliation of the ledger with the report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from caretime.functions.clock import micros_between, truncate_to_month, seconds_between
from caretime.layers.silver import aggregate_agreement_bookings, build_ledger_entries
from caretime.operators.joins import null_safe_join, union_all
from caretime.operators.periods import split_by_month
from caretime.operators.timeline import sum_within_intervals, sweep_intervals
from caretime.session import materialize

_GIVER_KEYS = ["from_parent_id"]


def _split_agreements_by_month(accepted: DataFrame) -> DataFrame:
    transfers = accepted.select(
        "agreement_id",
        "from_parent_id",
        col("start_time").alias("start_at"),
        col("end_time").alias("end_at"),
        seconds_between("start_time", "end_time").alias("agreed_seconds"),
    )
    return materialize(split_by_month(transfers))


def find_uncovered_agreements(accepted: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Return agreements not fully covered by the giver's calendar, checking each independently."""
    transfers = _split_agreements_by_month(accepted)
    blocks = split_by_month(
        occurrences.withColumnRenamed("parent_id", "from_parent_id")
    )
    transfer_months = transfers.select(*_GIVER_KEYS, "month").distinct()
    blocks = null_safe_join(
        blocks, transfer_months, [*_GIVER_KEYS, "month"], "left_semi"
    )
    segments = sweep_intervals(
        union_all([transfers, blocks]),
        _GIVER_KEYS,
        blocks=expr("int(agreement_id IS NULL)"),
    )
    coverage = sum_within_intervals(
        transfers,
        segments,
        _GIVER_KEYS,
        by=["agreement_id", "from_parent_id", "agreed_seconds"],
        backed_seconds=when(col("blocks") > 0, seconds_between("start_at", "end_at")),
    )
    shortfall = coverage.withColumn(
        "unbacked_seconds", expr("agreed_seconds - backed_seconds")
    )
    return shortfall.filter("unbacked_seconds > 0")


def find_overlapping_agreements(accepted: DataFrame) -> DataFrame:
    """Return agreements that overlap others from the same giver, without a pairwise self-join.

    An agreement overlaps those already active at its start and those that start during it.
    """
    transfers = _split_agreements_by_month(accepted)
    segments = sweep_intervals(transfers, _GIVER_KEYS, running=lit(1))
    join_keys = [*_GIVER_KEYS, "month", "start_at"]
    starts = transfers.filter("is_first_piece")
    start_counts = starts.groupBy(join_keys).agg(count("*").alias("beginning"))
    segments = materialize(segments.join(start_counts, join_keys, "left"))

    overlap_totals = sum_within_intervals(
        transfers,
        segments,
        _GIVER_KEYS,
        by=["agreement_id"],
        begun=col("beginning"),
        overlapped_seconds=when(
            col("running") > 1, seconds_between("start_at", "end_at")
        ),
    )
    return (
        starts.join(overlap_totals.filter("overlapped_seconds > 0"), "agreement_id")
        .join(segments, join_keys)
        .selectExpr(
            "agreement_id",
            "from_parent_id",
            "running - beginning + begun - 1 AS n_overlapping",
            "overlapped_seconds",
        )
    )


def double_submissions(accepted: DataFrame) -> DataFrame:
    """Return agreements that duplicate an earlier one's parents and period under a new ID.

    The original has the earliest ``created_at`` (nulls last), with ties broken by the lowest ID.
    """
    dedup_keys = ["from_parent_id", "to_parent_id", "start_time", "end_time"]
    sort_key_sql = "struct(created_at IS NULL AS is_undated, created_at, agreement_id)"
    duplicate_groups = (
        accepted.groupBy(dedup_keys)
        .agg(
            expr(f"min({sort_key_sql}) AS original"), count("*").alias("n_submissions")
        )
        .filter("n_submissions > 1")
    )
    return (
        null_safe_join(accepted, duplicate_groups, dedup_keys)
        .filter("agreement_id != original.agreement_id")
        .select(
            "agreement_id",
            col("original.agreement_id").alias("original_id"),
            seconds_between("start_time", "end_time").alias("surplus_seconds"),
            micros_between("original.created_at", "created_at").alias("delay_micros"),
        )
    )


def reconcile_ledger(
    agreements: DataFrame, details: DataFrame, members: DataFrame, spine: DataFrame
) -> DataFrame:
    """Return monthly ledger totals by ``fate``: reported, or dropped for a missing parent or date.

    ``agreed_seconds`` counts each agreement once, ``booked_seconds`` as often as the report does.
    """
    status_sql = """CASE WHEN is_member IS NULL THEN 'no_parent'
                   WHEN is_report_date IS NULL THEN 'no_date' ELSE 'reported' END AS fate"""
    metric_cols = ("n_entries", "agreed_seconds", "booked_seconds")
    return (
        build_ledger_entries(aggregate_agreement_bookings(agreements, details))
        .join(members.selectExpr("parent_id", "true AS is_member"), "parent_id", "left")
        .groupBy("report_date", "transfer_type", "is_member")
        .agg(
            count("*").alias("n_entries"),
            expr("sum(signed_seconds) AS agreed_seconds"),
            expr("sum(signed_seconds * bookings) AS booked_seconds"),
        )
        .join(spine.withColumn("is_report_date", lit(True)), "report_date", "left")
        .groupBy(
            truncate_to_month("report_date").alias("month"),
            "transfer_type",
            expr(status_sql),
        )
        .agg(*(F.sum(name).alias(name) for name in metric_cols))
    )
