"""Names and declared schemas of the source database's tables and change feeds."""

from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

RAW_HOUSEHOLDS = "raw_households"
RAW_PARENTS = "raw_parents"
RAW_SCHEDULES = "raw_schedules"
RAW_AGREEMENTS = "raw_additional_agreements"
RAW_DETAILS = "raw_additional_agreements_details"
AGREEMENT_CHANGES = "raw_agreement_changes"
SCHEDULE_CHANGES = "raw_schedule_changes"
HOUSEHOLD_CHANGES = "raw_household_changes"
PARENT_CHANGES = "raw_parent_changes"
HOUSEHOLD_ZONES = "raw_household_zones"

RAW_TABLES = (RAW_HOUSEHOLDS, RAW_PARENTS, RAW_SCHEDULES, RAW_AGREEMENTS, RAW_DETAILS)


def _table(*string_columns: str) -> StructType:
    """Build a schema of string columns (key first) followed by the two audit timestamps."""
    return StructType(
        [StructField(name, StringType()) for name in string_columns]
        + [StructField(name, TimestampType()) for name in ("created_at", "updated_at")]
    )


def _change_feed_schema(table_schema: StructType) -> StructType:
    """Build a CDC schema: log sequence number, operation, full new row and arrival time."""
    return StructType(
        [
            StructField("change_id", LongType()),
            StructField("op", StringType()),
            *table_schema.fields,
            StructField("received_at", TimestampType()),
        ]
    )


SCHEMAS = {
    RAW_HOUSEHOLDS: _table("id", "name"),
    RAW_PARENTS: _table("id", "name", "household_id"),
    RAW_SCHEDULES: _table("parent_id", "calendar"),
    RAW_AGREEMENTS: _table("id", "from_parent_id", "to_parent_id", "during"),
    RAW_DETAILS: _table("additional_agreements_id", "reason"),
}
SCHEMAS[AGREEMENT_CHANGES] = _change_feed_schema(SCHEMAS[RAW_AGREEMENTS])
SCHEMAS[SCHEDULE_CHANGES] = _change_feed_schema(SCHEMAS[RAW_SCHEDULES])
SCHEMAS[HOUSEHOLD_CHANGES] = _change_feed_schema(SCHEMAS[RAW_HOUSEHOLDS])
SCHEMAS[PARENT_CHANGES] = _change_feed_schema(SCHEMAS[RAW_PARENTS])
SCHEMAS[HOUSEHOLD_ZONES] = (
    StructType()
    .add("setting_id", LongType())
    .add("household_id", StringType())
    .add("time_zone", StringType())
    .add("created_at", TimestampType())
)
