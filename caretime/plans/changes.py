"""Apply change data capture (CDC) feeds with late, duplicate or out-of-order records."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    max_by,
    struct,
    timestamp_micros,
    unix_micros,
)

from caretime.operators.joins import union_all
from caretime.session import materialize
from caretime.sources.warehouse import Warehouse

IS_UPSERT = "op != 'delete'"


def applied_changes_table(table: str) -> str:
    """Return the name of the table that tracks the last change applied to each key of ``table``."""
    return f"{table}_applied_changes"


def get_latest_changes(changes: DataFrame, *keys: str) -> DataFrame:
    """Return the change with the highest ``change_id`` per key, using map-side aggregation."""
    value_columns = [column for column in changes.columns if column not in keys]
    latest = changes.groupBy(*keys).agg(
        max_by(struct(*value_columns), "change_id").alias("change")
    )
    return latest.select(*keys, "change.*")


def record_new_changes(
    tables: Warehouse, table: str, changes: DataFrame, key: str
) -> DataFrame:
    """Record and return each key's latest change if it is newer than the last applied to ``table``.

    The caller must apply the returned changes in the same transaction. Tracking records are retained
    after a delete, so an older, late-arriving change cannot restore the row.
    """
    tracking_table = applied_changes_table(table)
    new_changes = get_latest_changes(changes, key)
    if tracking_table in tables:
        applied = tables.lookup(tracking_table, changes.select(key).distinct())
        new_changes = (
            new_changes.join(
                applied.withColumnRenamed("change_id", "applied_id"), key, "left"
            )
            .filter("applied_id IS NULL OR applied_id < change_id")
            .drop("applied_id")
        )
    new_changes = materialize(new_changes)
    tables.upsert(
        tracking_table,
        new_changes.select(key, "change_id"),
        replacing=new_changes.select(key),
    )
    return new_changes


def build_arrival_batch_filters(num_batches: int, *feeds: DataFrame) -> list[Column]:
    """Return predicates that split the feeds into equal ``received_at`` intervals, oldest first."""
    arrival_micros = unix_micros("received_at")
    arrivals = union_all(feed.select("received_at") for feed in feeds)
    min_micros, max_micros = (
        arrivals.agg(F.min(arrival_micros), F.max(arrival_micros)).fillna(0).first()
    )
    step = (max_micros - min_micros) // num_batches + 1
    bounds = [
        timestamp_micros(lit(bound))
        for bound in range(min_micros, max_micros + step + 1, step)
    ]
    received_at = col("received_at")
    return [
        (start <= received_at) & (received_at < end) for start, end in pairwise(bounds)
    ]


def reset_applied_changes(tables: Warehouse, table: str) -> None:
    """Clear change tracking after a full reload of ``table`` so all changes can be replayed."""
    tables.forget(applied_changes_table(table))
