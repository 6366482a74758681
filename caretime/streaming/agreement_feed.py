"""Streaming jobs over the agreement change feed: daily totals and feed health metrics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from caretime.functions.clock import MICROS_PER_HOUR, truncate_to_hour, micros_between
from caretime.layers.gold import REPORT_KEYS
from caretime.layers.silver import IS_SECOND_ENTRY, build_ledger_entries
from caretime.operators.joins import filter_by_keys
from caretime.plans import current_agreements
from caretime.plans.current_agreements import CURRENT_AGREEMENTS
from caretime.sources.warehouse import Warehouse
from caretime.streaming.runner import (
    deduplicate_stream,
    start_stream,
    compute_updated_totals,
)

DAILY_TRANSFERS = "daily_transfers"
CHANGE_ACTIVITY = "hourly_change_activity"


def _with_weight(agreements: DataFrame, weight: int) -> DataFrame:
    return agreements.withColumn("weight", lit(weight))


def _daily_totals(weighted_agreements: DataFrame) -> DataFrame:
    """Aggregate agreements by parent and day; a ``weight`` of -1 retracts an agreement."""
    is_given = "transfer_type = 'given'"
    return (
        build_ledger_entries(weighted_agreements)
        .filter("parent_id IS NOT NULL")
        .groupBy(REPORT_KEYS)
        .agg(
            expr(f"sum(IF({is_given}, weight * seconds, 0)) AS given_seconds"),
            expr(f"sum(IF({is_given}, 0, weight * seconds)) AS received_seconds"),
            expr("sum(weight * signed_seconds) AS net_seconds"),
            expr(f"sum(IF({IS_SECOND_ENTRY}, 0, weight)) AS num_agreements"),
        )
    )


def track_daily_transfers(
    warehouse: Warehouse,
    agreements: DataFrame,
    changes: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each parent's daily given and received time, initialized from ``agreements``.

    Each micro-batch retracts the superseded versions and adds the new ones, so only the affected
    days are written.
    """
    if DAILY_TRANSFERS not in warehouse:
        with warehouse.transaction() as txn:
            current_agreements.initialize(txn, agreements)
            initial = _with_weight(txn[CURRENT_AGREEMENTS], 1)
            txn.replace(
                DAILY_TRANSFERS, _daily_totals(initial), by_month_of="report_date"
            )

    def process_batch(txn: Warehouse, batch_df: DataFrame) -> None:
        previous_snapshot = txn[CURRENT_AGREEMENTS]
        applied = current_agreements.merge_batch(txn, batch_df)
        old_versions = filter_by_keys(
            previous_snapshot, applied.selectExpr("id AS agreement_id")
        )
        new_versions = current_agreements.get_upsert_rows(applied)
        weighted = _with_weight(old_versions, -1).unionByName(
            _with_weight(new_versions, 1)
        )
        totals = compute_updated_totals(
            txn, DAILY_TRANSFERS, _daily_totals(weighted), REPORT_KEYS
        )
        txn.upsert(
            DAILY_TRANSFERS,
            totals.filter("num_agreements > 0"),
            totals.select(REPORT_KEYS),
        )

    return start_stream("daily_transfers", changes, warehouse, process_batch, every)


def watch_activity(
    warehouse: Warehouse, changes: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Count deliveries, distinct changes, deletes and late arrivals per event-time hour."""
    deliveries = changes.select(
        "change_id",
        "op",
        truncate_to_hour("updated_at").alias("hour_start"),
        micros_between("updated_at", "received_at").alias("delay"),
    )
    # Deduplicated rows supply the change metrics; hour-only rows count every delivery.
    hourly_metrics = (
        deduplicate_stream(deliveries, "change_id")
        .unionByName(deliveries.select("hour_start"), allowMissingColumns=True)
        .groupBy("hour_start")
        .agg(
            expr("count_if(change_id IS NULL) AS n_deliveries"),
            expr("count(change_id) AS n_changes"),
            expr("count_if(op = 'delete') AS n_deletes"),
            expr(f"count_if(delay > {MICROS_PER_HOUR}) AS n_late"),
            expr("max(delay) AS max_delay_micros"),
        )
    )

    def process_batch(txn: Warehouse, batch_df: DataFrame) -> None:
        txn.upsert(CHANGE_ACTIVITY, batch_df, batch_df.select("hour_start"))

    return start_stream(
        "change_activity",
        hourly_metrics,
        warehouse,
        process_batch,
        every,
        output_mode="update",
    )
