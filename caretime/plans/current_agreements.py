"""Maintain a table of each agreement's current version from the change feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from caretime.layers import bronze
from caretime.plans.changes import (
    IS_UPSERT,
    build_arrival_batch_filters,
    record_new_changes,
)
from caretime.sources.warehouse import Warehouse

CURRENT_AGREEMENTS = "current_agreements"


def initialize(warehouse: Warehouse, agreements: DataFrame) -> None:
    """Create the table from the deduplicated bronze agreements if it does not exist."""
    if CURRENT_AGREEMENTS not in warehouse:
        initial_df = bronze.deduplicate_agreements(agreements).withColumn(
            "last_change_id", lit(None).cast("long")
        )
        warehouse.replace(CURRENT_AGREEMENTS, initial_df)


def get_upsert_rows(changes: DataFrame) -> DataFrame:
    """Convert changes to rows in the table's schema, excluding deletes."""
    upserts = bronze.agreements(changes.filter(IS_UPSERT), "change_id")
    return upserts.withColumnRenamed("change_id", "last_change_id")


def merge_batch(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    """Merge one batch atomically and return the changes that were applied."""
    with warehouse.transaction() as tables:
        new_changes = record_new_changes(tables, CURRENT_AGREEMENTS, changes, "id")
        ids = new_changes.selectExpr("id AS agreement_id")
        tables.upsert(CURRENT_AGREEMENTS, get_upsert_rows(new_changes), replacing=ids)
    return new_changes


def process_backlog(warehouse: Warehouse, changes: DataFrame, num_batches: int) -> None:
    """Process a backlog in arrival order, in batches that cover equal time intervals.

    Completed batches stay committed if the run is interrupted, and replaying them is idempotent.
    """
    for batch_filter in build_arrival_batch_filters(num_batches, changes):
        merge_batch(warehouse, changes.filter(batch_filter))
