"""Approximate aggregations that scan the data once and shuffle only mergeable sketches."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
)

from caretime.functions.clock import to_local_date, truncate_to_month, seconds_between
from caretime.operators.joins import union_all

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8 percent.
_REGISTER_BITS = 14


def _distinct_sketch_sql(column: str) -> str:
    """Return SQL that builds a HyperLogLog sketch of ``column``.

    Values are hashed first because the sketch skips empty strings and does not support timestamps.
    """
    return f"hll_sketch_agg(IF({column} IS NULL, NULL, xxhash64({column})), {_REGISTER_BITS})"


def profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, null and approximate distinct counts for every column."""

    def profile_table(table_name: str, df: DataFrame) -> DataFrame:
        stats_sql = ", ".join(
            f"""struct({name!r} AS column_name, count(*) AS n_rows,
                       count_if(`{name}` IS NULL) AS n_null,
                       hll_sketch_estimate({_distinct_sketch_sql(f"`{name}`")}) AS approx_distinct)"""
            for name in df.columns
        )
        column_stats = df.selectExpr(f"array({stats_sql}) AS columns")
        return column_stats.selectExpr(
            f"{table_name!r} AS table_name", "inline(columns)"
        )

    return union_all(profile_table(table_name, df) for table_name, df in tables.items())


def estimate_active_parents(entries: DataFrame) -> DataFrame:
    """Estimate distinct ledger parents per day, month, year and overall from daily sketches."""
    daily_sketches = (
        entries.filter("parent_id IS NOT NULL")
        .groupBy("report_date")
        .agg(
            count("*").alias("n_entries"),
            expr(_distinct_sketch_sql("parent_id")).alias("sketch"),
        )
        .withColumn("day", col("report_date").cast("string"))
    )
    periods_sql = "stack(4, 'day', day, 'month', left(day, 7), 'year', left(day, 4), 'all', 'all')"
    return (
        daily_sketches.selectExpr(
            "n_entries", "sketch", f"{periods_sql} AS (level, period)"
        )
        .groupBy("level", "period")
        .agg(
            F.sum("n_entries").alias("n_entries"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_parents"),
        )
    )


def estimate_duration_quantiles(
    accepted: DataFrame, percentiles: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Estimate monthly agreement duration quantiles with a rank error of at most 0.01 percent."""
    quantiles = percentile_approx(
        seconds_between("start_time", "end_time"),
        [percentile / 100 for percentile in percentiles],
        10_000,
    )
    monthly = accepted.groupBy(
        truncate_to_month(to_local_date("start_time")).alias("month")
    ).agg(
        count("*").alias("n_agreements"),
        map_from_arrays(lit(list(percentiles)), quantiles).alias("quantiles"),
    )
    return monthly.select(
        "*", explode("quantiles").alias("percent", "length_seconds")
    ).select("month", "percent", "n_agreements", "length_seconds")


def estimate_frequent_reasons(
    details: DataFrame, min_support: float = 0.01
) -> DataFrame:
    """Return all reasons with a frequency of at least ``min_support`` and none below half of it.

    Frequency is the fraction of non-null reasons. A frequent-items sketch with
    ``100 / min_support`` counters has an error well below a quarter of ``min_support``, so the
    threshold is set to three quarters of it.
    """
    threshold = 0.75 * min_support
    top_k_sql = f"approx_top_k(reason, {int(2 / threshold)}, {int(100 / min_support)})"
    return (
        details.filter("reason IS NOT NULL")
        .selectExpr(f"{top_k_sql} AS top", "count(*) AS total_rows")
        .selectExpr("inline(top) AS (reason, approx_rows)", "total_rows")
        .filter(col("approx_rows") >= col("total_rows") * threshold)
    )
