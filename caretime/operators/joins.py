"""Joins and unions shared by all jobs."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col

# About 30 MB of IDs and dates.
_MAX_BROADCAST_KEYS = 400_000


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), parts)


def null_safe_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join on shared key columns using null-safe equality.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a
    shuffle, which is not the case when one side was just grouped by the join keys. Null-safe keys
    hash differently, so this join always gets its own shuffles and qualifies for skew handling.
    """
    key_aliases = {key: f"_other_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return rows.join(other.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def can_broadcast(n_keys: int) -> bool:
    """Return whether ``n_keys`` narrow rows fit within the broadcast limit."""
    return n_keys <= _MAX_BROADCAST_KEYS


def broadcast_if_small(keys: DataFrame, n_keys: int) -> DataFrame:
    """Add a broadcast hint to narrow rows if their count is within the limit; otherwise shuffle."""
    return broadcast(keys) if can_broadcast(n_keys) else keys


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join a large table with ``keys``, which should be materialized so counting is cheap.

    AQE alone would start shuffling the table before finding that the keys are small enough to
    broadcast.
    """
    return null_safe_join(
        rows, broadcast_if_small(keys, keys.count()), keys.columns, "left_semi"
    )


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], **aggs: Column
) -> DataFrame:
    """Join group aggregates onto each row, avoiding a window's single task per group."""
    per_group = rows.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggs.items())
    )
    return null_safe_join(rows, per_group, keys)
