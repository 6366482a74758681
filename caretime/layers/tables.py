"""Warehouse table names and audit column helpers."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, lit

from caretime.functions.clock import as_utc

HOUSEHOLDS = "bronze_households"
PARENTS = "bronze_parents"
SCHEDULES = "bronze_schedules"
AGREEMENTS = "bronze_additional_agreements"
DETAILS = "bronze_additional_agreements_details"
SCHEDULE_DATES = "silver_daily_schedule_dates"
SCHEDULE_TIME = "silver_daily_schedule_time"
ADDITIONAL_TIME = "silver_daily_additional_time"
REPORT = "gold_daily_agreements_report"
REPORT_DATES = "report_dates"
REJECTED_CALENDARS = "quarantined_calendars"

# Existing downstream consumers depend on these audit column names.
LOADED_AT = "_dbt_loaded_at"
LAYER = "_dbt_layer"


def get_table_layer(table: str) -> str:
    """Return ``source``, ``bronze``, ``silver`` or ``gold`` based on the table name prefix."""
    prefix = table.partition("_")[0]
    return "source" if prefix == "raw" else prefix


def with_audit_columns(
    df: DataFrame, layer: str, loaded_at: datetime | None = None
) -> DataFrame:
    """Add the load timestamp and layer columns. ``loaded_at`` defaults to the write time."""
    load_ts = current_timestamp() if loaded_at is None else lit(as_utc(loaded_at))
    return df.withColumns({LOADED_AT: load_ts, LAYER: lit(layer)})


def drop_audit_columns(df: DataFrame) -> DataFrame:
    """Drop the audit columns, leaving only the data columns, which are stable across runs."""
    return df.drop(LOADED_AT, LAYER)
