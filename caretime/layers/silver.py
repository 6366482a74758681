"""Silver layer: calendars and agreements aggregated into time per parent and UTC day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    expr,
    first,
    flatten,
    lit,
    sort_array,
)

from caretime.functions.clock import MICROS_PER_SECOND, micros_between, rounded_hours
from caretime.operators.joins import union_all
from caretime.operators.ledger import RECEIVED, double_entry
from caretime.operators.periods import clip_to_day, daily_overlap, explode_days

# The report's placeholder for a missing reason and its delimiter between multiple reasons.
NO_REASON = "No reason provided"
REASON_SEPARATOR = "; "

# A self-transfer posts both ledger entries to the same parent and day but must be counted once.
IS_SECOND_ENTRY = f"transfer_type = '{RECEIVED}' AND parent_id <=> counterpart_id"


def get_household_members(parents: DataFrame, households: DataFrame) -> DataFrame:
    """Join parents to their households. Unmatched parents are excluded from the report."""
    return parents.join(households, "household_id").select(
        "parent_id", "parent_name", "household_id", "household_name"
    )


def schedule_dates(occurrences: DataFrame) -> DataFrame:
    """Explode each distinct occurrence into one row per day spanned, without clipping its times."""
    exploded = explode_days(occurrences, "start_at", "end_at", "event_date")
    return exploded.selectExpr(
        "parent_id AS schedule_id", "event_date", "start_at", "end_at"
    )


def get_scheduled_segments(dates: DataFrame) -> DataFrame:
    """Clip schedule blocks to each date, keeping segments with a positive duration (``micros``)."""
    return dates.select(
        col("event_date").alias("report_date"),
        col("schedule_id").alias("parent_id"),
        micros_between(*clip_to_day("start_at", "end_at", "event_date")).alias(
            "micros"
        ),
    ).filter("micros > 0")


def compute_scheduled_totals(dates: DataFrame) -> DataFrame:
    """Sum scheduled time per calendar owner and day. Overlapping blocks each count in full."""
    return _aggregate_daily_totals(get_scheduled_segments(dates), count("*"))


def adjust_scheduled_totals(
    totals: DataFrame, added: DataFrame, removed: DataFrame
) -> DataFrame:
    """Incrementally update scheduled totals with added and removed schedule dates."""
    micros_sql = f"bigint(total_schedule_seconds * {MICROS_PER_SECOND}) AS micros"
    totals_and_deltas = (
        totals.selectExpr(
            "report_date", "parent_id", micros_sql, "num_schedule_blocks AS n"
        ),
        get_scheduled_segments(added).withColumn("n", lit(1)),
        get_scheduled_segments(removed).withColumns(
            {"micros": -col("micros"), "n": lit(-1)}
        ),
    )
    return _aggregate_daily_totals(union_all(totals_and_deltas), F.sum("n")).filter(
        "num_schedule_blocks > 0"
    )


def _aggregate_daily_totals(segments: DataFrame, n_blocks: Column) -> DataFrame:
    seconds = F.sum("micros") / MICROS_PER_SECOND
    return segments.groupBy("report_date", "parent_id").agg(
        seconds.alias("total_schedule_seconds"),
        rounded_hours(seconds).alias("total_schedule_hours"),
        n_blocks.alias("num_schedule_blocks"),
    )


def daily_schedule_time(dates: DataFrame, members: DataFrame) -> DataFrame:
    """Return daily scheduled totals per member, enriched with name and household."""
    metric_cols = (
        "total_schedule_seconds",
        "total_schedule_hours",
        "num_schedule_blocks",
    )
    totals = compute_scheduled_totals(dates).join(members, "parent_id")
    return totals.select("report_date", *members.columns, *metric_cols)


def build_ledger_entries(agreements: DataFrame, zone: str = "UTC") -> DataFrame:
    """Build one debit and one credit per agreement row and day with a positive overlap."""
    segments = daily_overlap(agreements, "start_time", "end_time", zone=zone)
    return double_entry(segments, "from_parent_id", "to_parent_id")


def aggregate_agreement_bookings(
    agreements: DataFrame, details: DataFrame
) -> DataFrame:
    """Aggregate to one row per agreement, with its distinct ``reasons`` and ``bookings`` count.

    The report counts each agreement row once per details row. Multiplying the two row counts gives
    the same totals while avoiding a many-to-many join.
    """
    transfer_cols = ("from_parent_id", "to_parent_id", "start_time", "end_time")
    agreements_agg = agreements.groupBy("agreement_id").agg(
        count("*").alias("copies"), *(first(name).alias(name) for name in transfer_cols)
    )
    details_agg = details.groupBy(
        col("additional_agreements_id").alias("agreement_id")
    ).agg(
        count("*").alias("n_details"),
        collect_set(coalesce("reason", lit(NO_REASON))).alias("reasons"),
    )
    return agreements_agg.join(details_agg, "agreement_id", "left").select(
        "agreement_id",
        *transfer_cols,
        (col("copies") * coalesce("n_details", lit(1))).alias("bookings"),
        coalesce("reasons", array(lit(NO_REASON))).alias("reasons"),
    )


def daily_additional_time(agreements: DataFrame, details: DataFrame) -> DataFrame:
    """Aggregate net transferred time (received minus given) and reasons per parent and day.

    Map-side aggregation limits skew: a parent with millions of outgoing agreements contributes only
    one shuffle row per task and day. Only distinct reasons are collected, which the output needs
    anyway.
    """
    reasons = sort_array(array_distinct(flatten(collect_set("reasons"))))
    seconds = F.sum(col("signed_seconds") * col("bookings"))
    return (
        build_ledger_entries(aggregate_agreement_bookings(agreements, details))
        .groupBy("report_date", "parent_id")
        .agg(
            seconds.alias("total_transfer_seconds"),
            rounded_hours(seconds).alias("total_transfer_hours"),
            count_if(~expr(IS_SECOND_ENTRY)).alias("num_agreements"),
            array_join(reasons, REASON_SEPARATOR).alias("transfer_reasons"),
        )
    )
