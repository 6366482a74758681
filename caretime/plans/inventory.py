"""Row counts, column profiles and change summaries for stored tables."""

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnull, lit, xxhash64

from caretime.layers.storing import load
from caretime.layers.tables import get_table_layer, drop_audit_columns
from caretime.operators.joins import union_all
from caretime.sources.warehouse import Warehouse


def row_counts(warehouse: Warehouse, tables: Iterable[str]) -> DataFrame:
    """Return ``table_name``, ``layer`` and ``row_count`` for each of the given tables."""
    return union_all(
        warehouse[table].selectExpr(
            f"{table!r} AS table_name",
            f"{get_table_layer(table)!r} AS layer",
            "count(*) AS row_count",
        )
        for table in tables
    )


def summarize_table_changes(
    old_hashes: Mapping[str, DataFrame], warehouse: Warehouse
) -> DataFrame:
    """Count each table's rows before and after a change, and the distinct rows removed and added.

    ``old_hashes`` maps each table to its ``compute_row_hashes`` output from before the change.
    """

    def diff_table(table: str) -> DataFrame:
        versions = (old_hashes[table], True), (
            compute_row_hashes(load(warehouse, table)),
            False,
        )
        all_hashes = union_all(
            df.withColumn("is_old", lit(is_old)) for df, is_old in versions
        )
        counts = all_hashes.groupBy("forward", "backward").agg(
            expr("count_if(is_old) AS n_before"),
            expr("count_if(NOT is_old) AS n_after"),
        )
        return counts.selectExpr(
            f"{table!r} AS table_name",
            "coalesce(sum(n_before), 0) AS rows_before",
            "coalesce(sum(n_after), 0) AS rows_after",
            "count_if(n_after = 0) AS gone_rows",
            "count_if(n_before = 0) AS new_rows",
        )

    return union_all(map(diff_table, old_hashes))


def summarize_rebuild(
    old_tables: Mapping[str, DataFrame],
    warehouse: Warehouse,
    rebuilt_tables: Collection[str],
) -> DataFrame:
    """Count each table's rows before and after a rebuild, and the distinct rows added."""

    def summarize_table(table: str) -> DataFrame:
        if table in rebuilt_tables:
            changes = summarize_table_changes(
                {table: compute_row_hashes(old_tables[table])}, warehouse
            )
            metrics = "rows_before", "rows_after", "new_rows"
            return changes.selectExpr("table_name", "'rebuilt' AS action", *metrics)
        metrics = "count(*) AS rows_before", "count(*) AS rows_after", "0L AS new_rows"
        return warehouse[table].selectExpr(
            f"{table!r} AS table_name", "'kept' AS action", *metrics
        )

    return union_all(map(summarize_table, old_tables))


def profile_catalog(
    spark: SparkSession, schema: str, tables: Iterable[str]
) -> DataFrame:
    """Return the data type, row count and null count of each non-audit column in the catalog tables."""

    def profile_table(table: str) -> DataFrame:
        df = drop_audit_columns(spark.table(f"{schema}.{table}"))
        column_stats = (
            f"""struct({table!r} AS table_name, {name!r} AS column_name, {dtype!r} AS data_type,
                       count(*) AS n_rows, count_if(`{name}` IS NULL) AS n_null)"""
            for name, dtype in df.dtypes
        )
        return df.selectExpr(f"inline(array({', '.join(column_stats)}))")

    return union_all(map(profile_table, tables))


def compute_row_hashes(df: DataFrame) -> DataFrame:
    """Return two 64-bit hashes per row. Null flags are included because ``xxhash64`` skips nulls."""
    hash_inputs = [column for name in df.columns for column in (name, isnull(name))]
    return df.select(xxhash64(*hash_inputs), xxhash64(*reversed(hash_inputs))).toDF(
        "forward", "backward"
    )
