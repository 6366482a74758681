"""Size-balanced sharding by range partitioning on sampled splitters.

Rows are sampled in proportion to their size, sample quantiles become splitters, and the exact size
of each range is computed. A range is oversized if it crosses a shard boundary or is too large for
one task; only those ranges are resampled and split further. Every row ends up in the shard that
contains its midpoint, regardless of which rows were sampled.
"""

import itertools
import math
from collections import Counter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from caretime.session import materialize

_PARTS_PER_SHARD_END = 64
_SAMPLES_PER_PART = 8


def assign_shards(
    records: DataFrame,
    key: Column,
    size: Column,
    n_shards: int,
    range_size: int = 1 << 28,
) -> DataFrame:
    """Add a zero-based ``shard`` and a zero-based ``slot`` within it, ordered by ``key``.

    The key can be any orderable type, and nulls sort first. Records with equal keys may be split
    across shards. Sizes that are null or below 1 count as 1. A shard's size deviates from the mean
    by less than the largest record at its boundaries, and some shards may be empty for small
    inputs. Each task ranks at most ``range_size`` worth of records at a time.

    The splitters are broadcast; their count scales with shards and tasks, not with records.
    """
    unique_key = struct(key.alias("key"), monotonically_increasing_id().alias("serial"))
    weight = greatest(size.cast("long"), lit(1))
    keyed_df = records.select(struct("*"), unique_key, weight).toDF(
        "record", "key", "size"
    )
    keyed_df, spark = materialize(keyed_df), keyed_df.sparkSession

    splitters = keyed_df.select("key").limit(0)
    ranged_df = keyed_df.withColumn("range", lit(0))
    for iteration in itertools.count():
        range_stats = ranged_df.groupBy("range").agg(count("*"), F.sum("size"))
        assignments, oversized = _assign_ranges_to_shards(
            sorted(range_stats.collect()), n_shards, range_size
        )
        if not oversized:
            break
        oversized_df = spark.createDataFrame(oversized, "range int, part_size double")
        new_splitters = _sample_splitters(
            ranged_df.join(broadcast(oversized_df), "range"), iteration
        )
        splitters = materialize(splitters.union(new_splitters))
        ranged_df = _with_range(keyed_df, splitters)

    assignments_df = spark.createDataFrame(
        assignments, "range int, shard int, first_slot long"
    )
    index_in_range = row_number().over(Window.partitionBy("range").orderBy("key")) - 1
    record = col("record").withField("shard", col("shard"))
    record = record.withField("slot", col("first_slot") + index_in_range)
    sharded_df = ranged_df.join(broadcast(assignments_df), "range")
    return sharded_df.select(record.alias("placed")).select("placed.*")


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write each shard to a new folder of Parquet files whose names sort in slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def _assign_ranges_to_shards(
    range_stats: list, n_shards: int, range_size: int
) -> tuple[list, list]:
    """Return each range's shard and first slot, and the target part size for oversized ranges."""
    total_size = sum(size for _, _, size in range_stats)
    assignments = []
    oversized = []
    next_slot = Counter()
    offset = 0
    for range_id, n_rows, size in range_stats:
        shard = (2 * offset + size) * n_shards // (2 * total_size)
        assignments.append((range_id, shard, next_slot[shard]))
        next_slot[shard] += n_rows
        n_boundaries = (
            (offset + size) * n_shards - 1
        ) // total_size - offset * n_shards // total_size
        if n_rows > 1 and (n_boundaries or size > range_size):
            n_parts = n_boundaries * _PARTS_PER_SHARD_END + 2 * math.ceil(
                size / range_size
            )
            oversized.append((range_id, size / n_parts))
        offset += size
    return assignments, oversized


def _sample_splitters(df: DataFrame, seed: int) -> DataFrame:
    """Return the sampled key at each multiple of ``part_size``, along with its successor key.

    The successor puts the sampled row in its own range, which quickly isolates very large rows.
    """
    sample_interval = col("part_size") / _SAMPLES_PER_PART
    random_value = pmod(xxhash64(lit(seed), "key"), lit(1 << 53)) / (1 << 53)
    sample_weight = greatest("size", sample_interval)
    cumulative_weight = F.sum(sample_weight).over(
        Window.partitionBy("range").orderBy("key")
    )
    parts_before = ceil((cumulative_weight - sample_weight) / col("part_size"))
    parts_after = ceil(cumulative_weight / col("part_size"))
    next_key = col("key").withField("serial", col("key.serial") + 1)
    return (
        df.filter(random_value * sample_interval < col("size"))
        .withColumn("is_quantile", parts_after > parts_before)
        .filter("is_quantile")
        .select(explode(array("key", next_key)).alias("key"))
    )


def _with_range(df: DataFrame, splitters: DataFrame) -> DataFrame:
    """Add ``range``, the number of splitters at or below the row's key, using binary search.

    The search is a single fold. With one column per step, each referenced several times by the
    next, the query plan would grow exponentially once a filter or join on ``range`` is pushed down.
    """

    def advance_index(index: Column, step: Column) -> Column:
        can_advance = try_element_at("splitters", index + step) <= col("key")
        return when(can_advance, index + step).otherwise(index)

    sorted_splitters = splitters.agg(sort_array(collect_list("key"))).scalar()
    powers = reversed(range(splitters.count().bit_length()))
    steps = lit([1 << power for power in powers]).cast("array<int>")
    # Make the range non-nullable, or a join on it would repeat the search for its null check.
    range_id = coalesce(aggregate(steps, lit(0), advance_index), lit(0))
    return df.withColumn("splitters", sorted_splitters).select(
        *df.columns, range_id.alias("range")
    )
