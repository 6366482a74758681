"""Streaming jobs for new agreements: ingestion, reason matching and alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, sha2, unhex
from pyspark.sql.streaming import StreamingQuery

from caretime.functions.clock import MICROS_PER_HOUR, micros_between
from caretime.layers import bronze
from caretime.layers.gold import REPORT_KEYS
from caretime.layers.silver import NO_REASON
from caretime.layers.tables import with_audit_columns
from caretime.operators.joins import null_safe_join, filter_by_keys, union_all
from caretime.operators.periods import daily_overlap
from caretime.quality.validation import accepted_agreements
from caretime.session import materialize, run_concurrently
from caretime.sources.warehouse import Warehouse
from caretime.streaming.runner import (
    deduplicate_stream,
    start_stream,
    compute_updated_totals,
)

INGESTED_AGREEMENTS = "bronze_streamed_agreements"
UNREADABLE_AGREEMENTS = "quarantined_streamed_agreements"
ARRIVALS = "agreement_and_reason_arrivals"
AGREEMENT_REASONS = "agreement_reasons"
GIVEN_TIME = "daily_given_time"
OVER_GIVEN_ALERTS = "over_given_alerts"


def _parse_new_agreements(raw_agreements: DataFrame) -> DataFrame:
    return bronze.agreements(deduplicate_stream(raw_agreements, "id"))


def ingest(
    warehouse: Warehouse, raw_agreements: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Deduplicate, parse and append agreements, quarantining those with an unparseable range."""
    is_parsed = "start_time IS NOT NULL AND end_time IS NOT NULL"

    def process_batch(txn: Warehouse, batch_df: DataFrame) -> None:
        bronze_df = with_audit_columns(batch_df, "bronze")
        run_concurrently(
            txn.spark,
            lambda: txn.append(INGESTED_AGREEMENTS, bronze_df.filter(is_parsed)),
            lambda: txn.append(
                UNREADABLE_AGREEMENTS, bronze_df.filter(f"NOT ({is_parsed})")
            ),
        )

    return start_stream(
        "ingest", _parse_new_agreements(raw_agreements), warehouse, process_batch, every
    )


def pair_with_reasons(
    warehouse: Warehouse,
    raw_agreements: DataFrame,
    raw_details: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Join each agreement to the reasons created between one hour before and one day after it.

    An agreement is stored as unexplained until a matching reason arrives, however late. Both sides
    are buffered in an arrivals table, because a stream-stream join could not split a skewed
    agreement with very many reasons. Rows with a null creation time stay in that table, unmatched.
    """
    reasons = raw_details.filter("reason IS NOT NULL")
    arrivals = union_all(
        [
            raw_agreements.selectExpr("id AS agreement_id", "created_at"),
            reasons.selectExpr(
                "additional_agreements_id AS agreement_id", "created_at", "reason"
            ),
        ]
    )

    def upsert_reasons(
        txn: Warehouse, batch_df: DataFrame, prior_arrivals: DataFrame
    ) -> None:
        matches = materialize(_find_new_matches(batch_df, prior_arrivals))
        matched_ids = matches.select("agreement_id").distinct()
        unmatched = (
            batch_df.filter("reason IS NULL AND created_at IS NOT NULL")
            .join(matched_ids, "agreement_id", "left_anti")
            .selectExpr(
                "agreement_id", "created_at AS agreed_at", f"{NO_REASON!r} AS reason"
            )
        )
        updates = union_all([matches, unmatched]).withColumn(
            "explained", isnotnull("reason_at")
        )
        txn.upsert(
            AGREEMENT_REASONS, updates, matched_ids.withColumn("explained", lit(False))
        )

    def process_batch(txn: Warehouse, batch_df: DataFrame) -> None:
        prior_arrivals = txn[ARRIVALS] if ARRIVALS in txn else batch_df.filter("false")
        run_concurrently(
            txn.spark,
            lambda: txn.append(ARRIVALS, batch_df),
            lambda: upsert_reasons(txn, batch_df, prior_arrivals),
        )

    # Deduplicate on a hash of each reason to keep its full text out of the state store.
    arrivals = arrivals.withColumn("digest", unhex(sha2("reason", 256)))
    deduped = deduplicate_stream(arrivals, "agreement_id", "created_at", "digest").drop(
        "digest"
    )
    return start_stream("reasons", deduped, warehouse, process_batch, every)


def _find_new_matches(batch_df: DataFrame, prior_arrivals: DataFrame) -> DataFrame:
    """Return agreement-reason pairs within the time window that have either side in this batch."""
    related_arrivals = filter_by_keys(
        prior_arrivals, batch_df.select("agreement_id").distinct()
    )
    arrivals = union_all([batch_df.withColumn("is_new", lit(True)), related_arrivals])
    agreements = arrivals.filter("reason IS NULL").selectExpr(
        "agreement_id", "created_at AS agreed_at", "is_new"
    )
    reasons = arrivals.filter("reason IS NOT NULL").selectExpr(
        "agreement_id", "reason", "created_at AS reason_at", "is_new AS is_new_reason"
    )
    delay = micros_between("agreed_at", "reason_at")
    return (
        null_safe_join(agreements, reasons, ["agreement_id"])
        .filter(delay.between(-MICROS_PER_HOUR, 24 * MICROS_PER_HOUR))
        .filter("is_new OR is_new_reason")
        .select("agreement_id", "agreed_at", "reason", "reason_at")
    )


def alert_on_over_giving(
    warehouse: Warehouse,
    raw_agreements: DataFrame,
    parents: DataFrame,
    schedule_time: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain one alert per parent and day on which given time exceeds scheduled time.

    Only accepted agreements count. Received time is not subtracted, so the excess can grow but an
    alert is never retracted.
    """

    def process_batch(txn: Warehouse, batch_df: DataFrame) -> None:
        overlaps = daily_overlap(
            accepted_agreements(batch_df, parents), "start_time", "end_time"
        )
        by_parent_day = overlaps.groupBy(
            "report_date", col("from_parent_id").alias("parent_id")
        )
        deltas = by_parent_day.agg(F.sum("seconds").alias("given_seconds"))
        totals = compute_updated_totals(txn, GIVEN_TIME, deltas, REPORT_KEYS)
        scheduled_seconds = "bigint(coalesce(total_schedule_seconds, 0))"
        min_date, max_date = totals.agg(
            F.min("report_date"), F.max("report_date")
        ).first()
        in_range = col("report_date").between(min_date, max_date)
        alerts = (
            totals.join(
                filter_by_keys(
                    schedule_time.filter(in_range), totals.select(REPORT_KEYS)
                ),
                REPORT_KEYS,
                "left",
            )
            .selectExpr(
                "parent_id",
                "report_date",
                "given_seconds",
                f"{scheduled_seconds} AS scheduled_seconds",
                f"given_seconds - {scheduled_seconds} AS excess_seconds",
            )
            .filter("excess_seconds > 0")
        )
        run_concurrently(
            txn.spark,
            lambda: txn.upsert(
                GIVEN_TIME, totals, totals.select(REPORT_KEYS), "report_date"
            ),
            lambda: txn.upsert(
                OVER_GIVEN_ALERTS, alerts, totals.select(REPORT_KEYS), "report_date"
            ),
        )

    return start_stream(
        "alerts", _parse_new_agreements(raw_agreements), warehouse, process_batch, every
    )
