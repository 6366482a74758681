"""Running aggregates over ordered groups that may be too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count,
    desc,
    greatest,
    least,
    spark_partition_id,
    zeroifnull,
)

from caretime.operators.joins import null_safe_join
from caretime.session import materialize, task_count_for

# Maps each output column to its aggregate type (``sum``, ``min`` or ``max``) and input expression.
Aggregates = Mapping[str, tuple[str, Column]]

_AGGREGATE_FUNCTIONS = {
    "sum": (F.sum, lambda local, carry: zeroifnull(local) + zeroifnull(carry)),
    "min": (F.min, least),
    "max": (F.max, greatest),
}


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    before: Aggregates | None = None,
    after: Aggregates | None = None,
) -> DataFrame:
    """Add aggregates over the preceding (``before``) or following (``after``) rows of each key.

    ``order`` must be unique within each key. Over an empty frame, sum is 0 and min/max are null.

    A standard window would sort each key in a single task. Instead, rows are range partitioned
    evenly, windows run within each partition, and keys that span several partitions merge in the
    other partitions' partial aggregates.
    """
    directions = [(before or {}, asc), (after or {}, desc)]
    agg_specs = [
        (name, *spec, sort_fn)
        for aggs, sort_fn in directions
        for name, spec in aggs.items()
    ]

    def build_preceding_window(
        partition_cols: Sequence[str], order_cols: Sequence[str], sort_fn
    ) -> Window:
        window = Window.partitionBy(*partition_cols).orderBy(*map(sort_fn, order_cols))
        return window.rowsBetween(Window.unboundedPreceding, -1)

    # Range boundaries are sampled, so materialize to give both reads below the same partitions.
    repartitioned = df.repartitionByRange(task_count_for(df), *keys, *order)
    partitioned = materialize(repartitioned.withColumn("_slice", spark_partition_id()))

    partial_aggs = partitioned.groupBy(*keys, "_slice").agg(
        *(
            _AGGREGATE_FUNCTIONS[agg_type][0](expr).alias(name)
            for name, agg_type, expr, _ in agg_specs
        )
    )
    carryover = partial_aggs.select(
        *keys,
        "_slice",
        count("*").over(Window.partitionBy(*keys)).alias("_n_slices"),
        *(
            _AGGREGATE_FUNCTIONS[agg_type][0](name)
            .over(build_preceding_window(keys, ["_slice"], sort_fn))
            .alias(f"_carried_{name}")
            for name, agg_type, _, sort_fn in agg_specs
        ),
    )
    # Only a partition's first and last keys can span partitions, so the broadcast holds at most
    # two rows per partition.
    carryover = broadcast(carryover.filter("_n_slices > 1"))

    result_cols = []
    for name, agg_type, expr, sort_fn in agg_specs:
        agg_fn, merge_fn = _AGGREGATE_FUNCTIONS[agg_type]
        local_agg = agg_fn(expr).over(
            build_preceding_window([*keys, "_slice"], order, sort_fn)
        )
        result_cols.append(merge_fn(local_agg, col(f"_carried_{name}")).alias(name))
    return null_safe_join(partitioned, carryover, [*keys, "_slice"], "left").select(
        *df.columns, *result_cols
    )
