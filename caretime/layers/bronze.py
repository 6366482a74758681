"""Bronze layer: all source rows, uncleaned, with columns renamed for downstream layers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from caretime.functions.ranges import parse_range_bounds

_TIMESTAMP_COLUMNS = ("created_at", "updated_at")


def households(raw: DataFrame) -> DataFrame:
    return raw.selectExpr(
        "id AS household_id", "name AS household_name", *_TIMESTAMP_COLUMNS
    )


def parents(raw: DataFrame) -> DataFrame:
    return raw.selectExpr(
        "id AS parent_id", "name AS parent_name", "household_id", *_TIMESTAMP_COLUMNS
    )


def schedules(raw: DataFrame) -> DataFrame:
    return raw.select("parent_id", "calendar", *_TIMESTAMP_COLUMNS)


def details(raw: DataFrame) -> DataFrame:
    return raw.select("additional_agreements_id", "reason", *_TIMESTAMP_COLUMNS)


def agreements(raw: DataFrame, *extra_columns: str, strict: bool = False) -> DataFrame:
    """Return agreements with the range string parsed into ``start_time`` and ``end_time``.

    A malformed bound becomes null, or fails the job if ``strict`` is set.
    """
    start, end = parse_range_bounds(col("during"), strict)
    return raw.select(
        col("id").alias("agreement_id"),
        "from_parent_id",
        "to_parent_id",
        "during",
        start.alias("start_time"),
        end.alias("end_time"),
        *_TIMESTAMP_COLUMNS,
        *extra_columns,
    )


def deduplicate_agreements(agreements_df: DataFrame) -> DataFrame:
    """Deduplicate by ``agreement_id``. Rows that share an ID are redeliveries of one record."""
    return agreements_df.dropDuplicates(["agreement_id"])
