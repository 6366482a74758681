"""The 102 data quality checks for the sources and the bronze, silver and gold layers."""

from pyspark.sql import DataFrame

from caretime.layers.gold import REPORT_KEYS
from caretime.layers.tables import (
    ADDITIONAL_TIME,
    AGREEMENTS,
    DETAILS,
    HOUSEHOLDS,
    PARENTS,
    REPORT,
    SCHEDULE_DATES,
    SCHEDULE_TIME,
    SCHEDULES,
)
from caretime.quality.checks import (
    QueryCheck,
    RelationshipCheck,
    RowRule,
    ZeroSumCheck,
    in_range,
    not_null,
    foreign_key,
    unique,
)
from caretime.sources import schemas

DAILY_HOURS_RANGE = (0, 24)
_MEMBER_DAY_COLUMNS = (
    "report_date",
    "parent_id",
    "parent_name",
    "household_id",
    "household_name",
)


def over_given(schedule_time: DataFrame, additional_time: DataFrame) -> DataFrame:
    """Find the days on which a parent's net outgoing transfers exceed their scheduled time."""
    outgoing = additional_time.filter("total_transfer_seconds < 0")
    available_expr = "coalesce(total_schedule_seconds, 0)"
    return (
        outgoing.join(schedule_time, REPORT_KEYS, "left")
        .selectExpr(
            "parent_id",
            "report_date",
            "-total_transfer_seconds AS time_given_away_seconds",
            f"{available_expr} AS schedule_seconds_available",
            f"-total_transfer_seconds - {available_expr} AS excess_time_given",
        )
        .filter("excess_time_given > 0")
    )


def _parent_foreign_key(table: str, column: str = "parent_id") -> RelationshipCheck:
    return foreign_key(table, column, PARENTS, "parent_id")


def _household_foreign_key(table: str) -> RelationshipCheck:
    return foreign_key(table, "household_id", HOUSEHOLDS, "household_id")


def _nearly_equal(table: str, name: str, column: str, expected: str) -> RowRule:
    return RowRule(table=table, name=name, holds=f"abs({column} - ({expected})) < 0.01")


def _extract_range_part(group_index: int) -> str:
    """Build SQL for the year (group 1) or hour (group 2) of a range's first timestamp, or null."""
    pattern = r"(\d{4})-\d{2}-\d{2} (\d{2}):\d{2}:\d{2}"
    return f"try_cast(regexp_extract(during, r'{pattern}', {group_index}) AS int)"


SOURCE_CHECKS = [
    check
    for table in schemas.RAW_TABLES
    for check in (
        unique(table, schemas.SCHEMAS[table].names[0]),
        *not_null(table, *schemas.SCHEMAS[table].names),
    )
]

RANGE_RULES = [
    RowRule(
        table=AGREEMENTS, name="valid_time_intervals", holds="start_time < end_time"
    ),
    RowRule(
        table=AGREEMENTS,
        name="valid_interval_notation",
        holds="left(during, 1) IN ('[', '(') AND right(during, 1) IN (']', ')')",
    ),
    RowRule(
        table=AGREEMENTS,
        name="no_timezone_shift_on_parsing",
        holds=f"{_extract_range_part(2)} = pmod(unix_seconds(start_time), 86400) DIV 3600",
        where="contains(during, '+00:00')",
    ),
    RowRule(
        table=AGREEMENTS,
        name="parsing_preserves_datetime_values",
        holds=f"""{_extract_range_part(1)} =
                  year(date_from_unix_date(int(floor(unix_seconds(start_time) / 86400))))""",
    ),
]

BRONZE_CHECKS = [
    unique(HOUSEHOLDS, "household_id"),
    *not_null(HOUSEHOLDS, "household_id", "household_name"),
    unique(PARENTS, "parent_id"),
    *not_null(PARENTS, "parent_id", "parent_name", "household_id"),
    _household_foreign_key(PARENTS),
    unique(SCHEDULES, "parent_id"),
    *not_null(SCHEDULES, "parent_id", "calendar"),
    _parent_foreign_key(SCHEDULES),
    unique(AGREEMENTS, "agreement_id"),
    *not_null(AGREEMENTS, "agreement_id", "from_parent_id", "to_parent_id"),
    *not_null(AGREEMENTS, "during", "start_time", "end_time"),
    _parent_foreign_key(AGREEMENTS, "from_parent_id"),
    _parent_foreign_key(AGREEMENTS, "to_parent_id"),
    *RANGE_RULES,
    unique(DETAILS, "additional_agreements_id"),
    *not_null(DETAILS, "additional_agreements_id", "reason"),
    foreign_key(DETAILS, "additional_agreements_id", AGREEMENTS, "agreement_id"),
]

HOURS_RULES = [
    _nearly_equal(table, name, f"{metric}_hours", f"{metric}_seconds / 3600")
    for table, metric, name in (
        (SCHEDULE_TIME, "total_schedule", "schedule_hours_seconds_consistency"),
        (ADDITIONAL_TIME, "total_transfer", "transfer_hours_seconds_consistency"),
        (REPORT, "net_time", "net_time_hours_seconds_consistent"),
    )
]

LEDGER_ZERO_SUM_CHECK = ZeroSumCheck(
    table=ADDITIONAL_TIME,
    name="zero_sum_transfers_per_day",
    group="report_date",
    amount="total_transfer_seconds",
)

SILVER_CHECKS = [
    *not_null(SCHEDULE_DATES, "schedule_id", "event_date", "start_at", "end_at"),
    *not_null(SCHEDULE_TIME, *_MEMBER_DAY_COLUMNS, "num_schedule_blocks"),
    *not_null(SCHEDULE_TIME, "total_schedule_seconds", "total_schedule_hours"),
    _parent_foreign_key(SCHEDULE_TIME),
    _household_foreign_key(SCHEDULE_TIME),
    in_range(SCHEDULE_TIME, "total_schedule_hours", *DAILY_HOURS_RANGE),
    *not_null(ADDITIONAL_TIME, "report_date", "parent_id", "num_agreements"),
    *not_null(ADDITIONAL_TIME, "total_transfer_seconds", "total_transfer_hours"),
    _parent_foreign_key(ADDITIONAL_TIME),
    LEDGER_ZERO_SUM_CHECK,
    *(rule for rule in HOURS_RULES if rule.table != REPORT),
]

REPORT_HOURS_IN_RANGE = {
    column: in_range(REPORT, column, *DAILY_HOURS_RANGE)
    for column in ("schedule_time_hours", "net_time_hours")
}

GOLD_CHECKS = [
    *not_null(
        REPORT, *_MEMBER_DAY_COLUMNS, "num_schedule_blocks", "num_additional_agreements"
    ),
    *not_null(
        REPORT, "schedule_time_seconds", "additional_time_seconds", "net_time_seconds"
    ),
    *not_null(REPORT, "schedule_time_hours", "additional_time_hours", "net_time_hours"),
    _parent_foreign_key(REPORT),
    _household_foreign_key(REPORT),
    *REPORT_HOURS_IN_RANGE.values(),
    _nearly_equal(
        REPORT,
        "net_time_calculation_correct",
        "net_time_seconds",
        "schedule_time_seconds + additional_time_seconds",
    ),
    *(rule for rule in HOURS_RULES if rule.table == REPORT),
    RelationshipCheck(
        table=REPORT,
        name="all_dates_have_reports",
        column="report_date",
        target=SCHEDULE_TIME,
        target_column="report_date",
    ),
]

OVER_GIVEN_CHECK = QueryCheck(
    table=ADDITIONAL_TIME,
    name="over_given",
    find=lambda tables: over_given(tables[SCHEDULE_TIME], tables[ADDITIONAL_TIME]),
)

ALL_CHECKS = [
    *SOURCE_CHECKS,
    *BRONZE_CHECKS,
    *SILVER_CHECKS,
    OVER_GIVEN_CHECK,
    *GOLD_CHECKS,
]
