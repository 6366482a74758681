"""Per-key interval merging, sweep-line and aggregation operators that tolerate skewed keys.

These operators take *segments*: intervals in whole seconds split by ``split_by_month``, with columns
``month``, ``start_at`` and ``end_at``. No window partition holds a key's full history. Segments are
pre-aggregated by timestamp, which limits each key to one row per second of a month, and cross-month
operations need only the first and last row of each month.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    expr,
    lag,
    lead,
    struct,
    when,
)

from caretime.functions.clock import start_of_day
from caretime.operators.joins import null_safe_join

Combiner = Callable[[str], Column]

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)


def merge_intervals(
    segments: DataFrame, keys: Sequence[str], **agg_funcs: Combiner
) -> DataFrame:
    """Merge overlapping or adjacent segments within each key and month.

    ``agg_funcs`` maps additional columns to an aggregate function: ``F.sum``, ``F.min`` or ``F.max``.
    """
    per_start = _aggregate_by_start(segments, [*keys, "month"], agg_funcs)
    return _merge_sorted_intervals(per_start, [*keys, "month"], agg_funcs)


def merge_across_months(
    merged: DataFrame, keys: Sequence[str], **agg_funcs: Combiner
) -> DataFrame:
    """Combine merged segments that meet at a month boundary into complete intervals."""
    is_interior = (col("start_at") > start_of_day("month")) & (
        col("end_at") < start_of_day(add_months("month", 1))
    )
    grouped = merged.withColumn("_inside", when(is_interior, col("month")))
    return _merge_sorted_intervals(grouped, [*keys, "_inside"], agg_funcs).drop(
        "_inside"
    )


def sweep_intervals(
    segments: DataFrame,
    keys: Sequence[str],
    owner: str | None = None,
    **weights: Column,
) -> DataFrame:
    """Split each key's month at every endpoint and sum ``weights`` over the active segments.

    Each row runs from its ``start_at`` to the next; a month's last row has a null ``end_at``.
    ``owner`` names a column to take from the latest-ending segment started so far. When exactly one
    segment is active, the value comes from that segment.
    """
    endpoints = _explode_endpoints(segments)
    endpoint_aggs = [
        F.sum(weight * col("_sign")).alias(name) for name, weight in weights.items()
    ]
    window = Window.partitionBy(*keys, "month").orderBy("_at")
    running_aggs = [
        F.sum(name).over(window.rowsBetween(*_CUMULATIVE_FRAME)).alias(name)
        for name in weights
    ]
    if owner:
        endpoint_aggs.append(
            F.max(when(col("_sign") > 0, struct("end_at", owner))).alias("_last")
        )
        running_aggs.append(
            F.max("_last")
            .over(window.rowsBetween(*_CUMULATIVE_FRAME))[owner]
            .alias(owner)
        )
    return (
        endpoints.groupBy(*keys, "month", "_at")
        .agg(*endpoint_aggs)
        .select(
            *keys,
            "month",
            col("_at").alias("start_at"),
            lead("_at").over(window).alias("end_at"),
            *running_aggs,
        )
    )


def with_previous_interval(
    segments: DataFrame, keys: Sequence[str], *columns: str
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the key's preceding segment.

    Segments with the same key must not overlap.
    """
    payload = struct(*columns)
    month_window = Window.partitionBy(*keys, "month").orderBy("start_at")
    is_interior = col("previous").isNotNull() & col("_next").isNotNull()
    cross_month_window = Window.partitionBy(*keys, "_inside").orderBy("start_at")
    return (
        segments.withColumns(
            {
                "previous": lag(payload).over(month_window),
                "_next": lead("start_at").over(month_window),
            }
        )
        .withColumn("_inside", when(is_interior, col("month")))
        .withColumn(
            "previous", coalesce("previous", lag(payload).over(cross_month_window))
        )
        .drop("_next", "_inside")
    )


def sum_within_intervals(
    segments: DataFrame,
    swept: DataFrame,
    keys: Sequence[str],
    by: Sequence[str],
    **measures: Column,
) -> DataFrame:
    """Sum ``measures`` over the ``swept`` rows that fall within each ``by`` group's segments.

    The segments must have been included in the sweep. Each sum is the difference between the running
    totals at a segment's endpoints, so it costs two rows regardless of how many swept rows it spans.
    """
    preceding_window = (
        Window.partitionBy(*keys, "month")
        .orderBy("start_at")
        .rowsBetween(*_PRECEDING_FRAME)
    )
    running_totals = swept.select(
        *keys,
        "month",
        col("start_at").alias("_at"),
        *(
            F.sum(measure).over(preceding_window).alias(name)
            for name, measure in measures.items()
        ),
    )
    endpoint_totals = null_safe_join(
        _explode_endpoints(segments), running_totals, [*keys, "month", "_at"]
    )
    return endpoint_totals.groupBy(*by).agg(
        *(expr(f"coalesce(sum(-_sign * {name}), 0) AS {name}") for name in measures)
    )


def _explode_endpoints(segments: DataFrame) -> DataFrame:
    return segments.selectExpr("*", "stack(2, start_at, 1, end_at, -1) AS (_at, _sign)")


def _aggregate_by_start(
    segments: DataFrame, keys: list[str], agg_funcs: dict[str, Combiner]
) -> DataFrame:
    return segments.groupBy(*keys, "start_at").agg(
        F.max("end_at").alias("end_at"),
        *(func(name).alias(name) for name, func in agg_funcs.items()),
    )


def _merge_sorted_intervals(
    segments: DataFrame, keys: list[str], agg_funcs: dict[str, Combiner]
) -> DataFrame:
    """Collapse each run of overlapping or adjacent segments into one row (gaps and islands)."""
    window = Window.partitionBy(*keys).orderBy("start_at")
    is_contiguous = F.max("end_at").over(window.rowsBetween(*_PRECEDING_FRAME)) >= col(
        "start_at"
    )
    islands = segments.withColumn(
        "_opens", when(is_contiguous, None).otherwise(col("start_at"))
    )
    islands = islands.withColumn(
        "start_at", F.max("_opens").over(window.rowsBetween(*_CUMULATIVE_FRAME))
    )
    return _aggregate_by_start(islands, keys, agg_funcs)
