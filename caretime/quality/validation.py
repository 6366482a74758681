"""Agreement validation and quarantine of invalid records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, first

from caretime.functions.clock import whole_seconds
from caretime.session import materialize, run_concurrently
from caretime.sources.warehouse import Warehouse

ACCEPTED_AGREEMENTS = "accepted_agreements"
QUARANTINED_AGREEMENTS = "quarantined_agreements"

_STATUS_EXPR = """CASE
    WHEN from_parent_id IS NULL OR to_parent_id IS NULL THEN 'missing_parent'
    WHEN start_time IS NULL OR end_time IS NULL THEN 'unreadable_range'
    WHEN start_time >= end_time THEN 'empty_range'
    WHEN from_parent_id = to_parent_id THEN 'self_transfer'
    WHEN from_is_known AND to_is_known THEN 'accepted'
    ELSE 'unknown_parent'
END"""


def classify_agreements(agreements: DataFrame, parents: DataFrame) -> DataFrame:
    """Deduplicate agreements, truncate their bounds to seconds and add a validation ``status``.

    The status is the first validation error found, or ``accepted`` if there is none.
    """
    passthrough_columns = ("from_parent_id", "to_parent_id", "during", "created_at")
    deduplicated = agreements.groupBy("agreement_id").agg(
        *(first(column).alias(column) for column in passthrough_columns),
        *(
            whole_seconds(first(bound)).alias(bound)
            for bound in ("start_time", "end_time")
        ),
        count("*").alias("copies"),
    )
    for side in ("from", "to"):
        parent_lookup = parents.selectExpr(
            f"parent_id AS {side}_parent_id",
            f"household_id AS {side}_household_id",
            f"true AS {side}_is_known",
        )
        deduplicated = deduplicated.join(parent_lookup, f"{side}_parent_id", "left")
    return deduplicated.withColumns(
        {
            "status": expr(_STATUS_EXPR),
            "same_household": expr(
                "coalesce(from_household_id = to_household_id, false)"
            ),
        }
    ).drop("from_is_known", "to_is_known")


def accepted_agreements(agreements: DataFrame, parents: DataFrame) -> DataFrame:
    """Return deduplicated agreements of positive duration between two distinct, known parents."""
    return classify_agreements(agreements, parents).filter("status = 'accepted'")


def store_validated(
    warehouse: Warehouse, agreements: DataFrame, parents: DataFrame
) -> None:
    """Store accepted agreements and quarantine the rest with their status and range string."""
    classified = materialize(classify_agreements(agreements, parents))
    is_accepted = col("status") == "accepted"
    with warehouse.transaction() as txn:
        run_concurrently(
            warehouse.spark,
            lambda: txn.replace(ACCEPTED_AGREEMENTS, classified.filter(is_accepted)),
            lambda: txn.replace(
                QUARANTINED_AGREEMENTS, classified.filter(~is_accepted)
            ),
        )
