"""Weekly, monthly and yearly aggregations of the daily report.

All-zero rows do not affect these metrics, so ``report`` may omit them.
``members`` and ``spine`` define the parents and dates that the report covers.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    datediff,
    explode,
    expr,
    lag,
    max_by,
    next_day,
)

from caretime.functions.clock import truncate_to_month, rounded_hours
from caretime.operators.grid import dense_grid
from caretime.operators.joins import null_safe_join
from caretime.session import materialize

_MEMBER_KEYS = ["parent_id", "household_id"]


def _share_sql(value_col: str, total_col: str) -> str:
    return f"CASE WHEN {total_col} > 0 THEN {value_col} / {total_col} END"


def _fill_missing_member_periods(
    totals: DataFrame, members: DataFrame, periods: DataFrame
) -> DataFrame:
    """Return totals for every member and period, filling missing values with zero."""
    grid = dense_grid(members.select(_MEMBER_KEYS), periods.distinct())
    return grid.join(totals, grid.columns, "left").fillna(0)


def _with_household_sums(
    totals: DataFrame, members: DataFrame, periods: DataFrame, *metric_cols: str
) -> DataFrame:
    """Apply ``_fill_missing_member_periods`` and add a ``household_<metric>`` sum per metric."""
    totals = materialize(totals)
    keys = ["household_id", *periods.columns]
    household_totals = totals.groupBy(keys).agg(
        *(F.sum(name).alias(f"household_{name}") for name in metric_cols)
    )
    return null_safe_join(
        _fill_missing_member_periods(totals, members, periods),
        household_totals,
        keys,
        "left",
    )


def monthly_statement(
    report: DataFrame, members: DataFrame, spine: DataFrame
) -> DataFrame:
    """Return each member's monthly time and share of the household total.

    Daily values below 0 or above 24 hours are not clamped. The share is null unless the
    household's net time for the month is positive.
    """
    month = truncate_to_month("report_date").alias("month")
    monthly_totals = report.groupBy(*_MEMBER_KEYS, month).agg(
        expr("sum(schedule_time_seconds) AS schedule_seconds"),
        expr("sum(additional_time_seconds) AS additional_seconds"),
        expr("sum(net_time_seconds) AS net_seconds"),
        expr("count_if(net_time_seconds > 0) AS days_with_time"),
    )
    return _with_household_sums(
        monthly_totals, members, spine.select(month), "net_seconds"
    ).select(
        "parent_id",
        "month",
        "household_id",
        "schedule_seconds",
        "additional_seconds",
        "net_seconds",
        rounded_hours(col("net_seconds")).alias("net_hours"),
        "days_with_time",
        expr(_share_sql("net_seconds", "household_net_seconds")).alias(
            "household_share"
        ),
    )


def compute_rolling_share(
    report: DataFrame, members: DataFrame, spine: DataFrame, weeks: int = 4
) -> DataFrame:
    """Compute members' scheduled and actual shares over the ``weeks`` ending each reported Sunday."""
    metric_cols = ("schedule_seconds", "net_seconds")
    weekly_totals = report.groupBy(
        *_MEMBER_KEYS, next_day("report_date", "Monday").alias("monday")
    ).agg(
        expr("sum(schedule_time_seconds) AS schedule_seconds"),
        expr("sum(net_time_seconds) AS net_seconds"),
    )
    window_ends = array(
        *(date_add("monday", 7 * week_offset - 1) for week_offset in range(weeks))
    )
    rolling_totals = (
        weekly_totals.withColumn("week_end", explode(window_ends))
        .groupBy(*_MEMBER_KEYS, "week_end")
        .agg(*(F.sum(name).alias(name) for name in metric_cols))
    )
    sundays = spine.filter("weekday(report_date) = 6").toDF("week_end")
    return _with_household_sums(
        rolling_totals, members, sundays, *metric_cols
    ).selectExpr(
        "parent_id",
        "week_end",
        *metric_cols,
        f"{_share_sql('schedule_seconds', 'household_schedule_seconds')} AS scheduled_share",
        f"{_share_sql('net_seconds', 'household_net_seconds')} AS actual_share",
    )


def find_primary_carers(
    report: DataFrame, members: DataFrame, spine: DataFrame
) -> DataFrame:
    """Count the days per year each member ranked first, alone or tied, and flag the primary carer.

    Each day, a household's parents with positive net time are ranked by that time. The primary
    carer has more untied first-ranked days than anyone else; on a tie, the household has none.
    """
    year = F.year("report_date").alias("report_year")
    contact_days = report.filter("net_time_seconds > 0")
    contact_days = contact_days.select(*_MEMBER_KEYS, "report_date", "net_time_seconds")
    flagged_days = _with_leader_flags(
        materialize(contact_days), "report_date", "net_time_seconds"
    )
    yearly_counts = (
        flagged_days.filter("leads")
        .groupBy(*_MEMBER_KEYS, year)
        .agg(
            expr("count_if(NOT is_tied) AS main_days"),
            expr("count_if(is_tied) AS tied_days"),
        )
    )
    flagged_years = _with_leader_flags(
        materialize(yearly_counts), "report_year", "main_days"
    )
    return _fill_missing_member_periods(
        flagged_years, members, spine.select(year)
    ).selectExpr(
        "parent_id",
        "report_year",
        "household_id",
        "main_days",
        "tied_days",
        "main_days > 0 AND leads AND NOT is_tied AS is_main_carer",
    )


def _with_leader_flags(df: DataFrame, period_col: str, score_col: str) -> DataFrame:
    """Flag the top score per household and period (``leads``) and whether it ``is_tied``."""
    keys = ["household_id", period_col]
    score_counts = df.groupBy(*keys, score_col).count()
    top_scores = score_counts.groupBy(keys).agg(
        F.max(score_col).alias("top_score"),
        (max_by("count", score_col) > 1).alias("is_tied"),
    )
    return null_safe_join(df, top_scores, keys).withColumn(
        "leads", col(score_col) == col("top_score")
    )


def summarize_absences(report: DataFrame) -> DataFrame:
    """Return the absence count and longest absence for each parent with at least one contact day.

    A contact day has positive net time, and an absence is a gap between two contact days. Ties
    for the longest absence go to the earliest.
    """
    # Each window partition has at most one row per calendar day.
    prev_contact_date = lag("report_date").over(
        Window.partitionBy("parent_id").orderBy("report_date")
    )
    contact_days = report.filter("net_time_seconds > 0").select(
        "parent_id",
        "report_date",
        (datediff("report_date", prev_contact_date) - 1).alias("away"),
    )
    longest_absence_sql = "min(struct(-away AS shortness, report_date AS back_on)) FILTER (WHERE away > 0)"
    return (
        contact_days.groupBy("parent_id")
        .agg(
            count("*").alias("contact_days"),
            expr("count_if(away > 0) AS n_absences"),
            expr(f"{longest_absence_sql} AS longest"),
        )
        .selectExpr(
            "parent_id",
            "contact_days",
            "n_absences",
            "coalesce(-longest.shortness, 0L) AS longest_days",
            "date_add(longest.back_on, longest.shortness) AS first_day",
            "date_sub(longest.back_on, 1) AS last_day",
        )
    )


def compute_monthly_totals(report: DataFrame) -> DataFrame:
    """Compute monthly control totals for the full report, to compare before and after a backfill."""
    return report.groupBy(truncate_to_month("report_date").alias("month")).agg(
        count("*").alias("n_rows"),
        expr("sum(num_additional_agreements) AS agreement_days"),
        expr("sum(abs(additional_time_seconds)) AS moved_seconds"),
        expr("sum(net_time_seconds) AS net_seconds"),
    )
