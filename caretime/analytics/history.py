"""Agreement and schedule history, reconstructed from source tables and their change feeds."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_add,
    expr,
    lead,
    struct,
    timestamp_micros,
    unix_micros,
)

from caretime.calendars.horizon import Horizon
from caretime.calendars.parsing import parse_calendars
from caretime.calendars.recurrence import expand_calendars
from caretime.functions.clock import to_local_date
from caretime.operators.joins import null_safe_join, union_all
from caretime.operators.periods import daily_overlap
from caretime.operators.running import with_running_aggregates
from caretime.plans.changes import IS_UPSERT, get_latest_changes

_TRACKED_COLUMNS_SQL = "struct(from_parent_id, to_parent_id, during)"


def build_agreement_versions(
    raw_agreements: DataFrame, changes: DataFrame
) -> DataFrame:
    """Build the SCD Type 2 history of each agreement, ignoring no-op changes."""
    initial_rows = raw_agreements.selectExpr(
        "id", f"{_TRACKED_COLUMNS_SQL} AS terms", "updated_at"
    ).distinct()
    change_rows = changes.selectExpr(
        "id",
        "change_id",
        f"IF({IS_UPSERT}, {_TRACKED_COLUMNS_SQL}, NULL) AS terms",
        "updated_at",
    ).distinct()
    changed_ids = changes.select("id").distinct()

    # An agreement's initial row has a null change_id, so it sorts before its changes.
    change_log = with_running_aggregates(
        union_all([initial_rows.join(changed_ids, "id", "left_semi"), change_rows]),
        keys=["id"],
        order=["change_id"],
        before={"previous": ("max", struct("change_id", "terms"))},
    )
    effective_changes = with_running_aggregates(
        change_log.filter("NOT terms <=> previous.terms").drop("previous"),
        keys=["id"],
        order=["change_id"],
        before={"n_earlier": ("sum", expr("int(terms IS NOT NULL)"))},
        after={"next": ("min", struct("change_id", "updated_at"))},
    )
    unchanged_rows = initial_rows.join(changed_ids, "id", "left_anti")
    return union_all(
        [effective_changes.filter("terms IS NOT NULL"), unchanged_rows]
    ).selectExpr(
        "id AS agreement_id",
        "int(coalesce(n_earlier, 0) + 1) AS version",
        "terms.*",
        "updated_at AS valid_from",
        "next.updated_at AS valid_to",
        "next IS NULL AS is_current",
    )


def compute_effective_schedule_time(
    schedules: DataFrame, changes: DataFrame, horizon: Horizon
) -> DataFrame:
    """Compute daily scheduled seconds using the calendar in effect at the start of each day."""
    just_before_update = timestamp_micros(unix_micros("updated_at") - 1)
    dated_changes = changes.select(
        "parent_id",
        date_add(to_local_date(just_before_update), 1).alias("first_day"),
        "change_id",
        expr(f"IF({IS_UPSERT}, calendar, NULL) AS calendar"),
    )
    # Each parent's window has at most one row per day. Skip changes superseded by a higher
    # change_id that took effect earlier.
    parent_window = Window.partitionBy("parent_id").orderBy("first_day")
    versions = (
        get_latest_changes(dated_changes, "parent_id", "first_day")
        .withColumn("highest", F.max("change_id").over(parent_window))
        .filter("change_id = highest")
        .withColumn("replaced_on", lead("first_day").over(parent_window))
        .drop("highest")
    )
    first_change_dates = dated_changes.groupBy("parent_id").agg(
        F.min("first_day").alias("replaced_on")
    )
    initial_versions = schedules.select("parent_id", "calendar")
    initial_versions = null_safe_join(
        initial_versions, first_change_dates, ["parent_id"], "left"
    )

    occurrences = expand_calendars(
        parse_calendars(union_all([versions, initial_versions])),
        ["parent_id", "change_id", "first_day", "replaced_on"],
        horizon,
    )
    return (
        daily_overlap(occurrences, "start_at", "end_at")
        .filter("first_day IS NULL OR report_date >= first_day")
        .filter("replaced_on IS NULL OR report_date < replaced_on")
        .groupBy("parent_id", "report_date", "change_id")
        .agg(F.sum("seconds").alias("schedule_seconds"))
        .select("parent_id", "report_date", "schedule_seconds", "change_id")
    )
