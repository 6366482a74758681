"""Care timelines for parents and households, at one-second resolution."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    lower,
    max_by,
    sequence,
    str_to_map,
    struct,
    trim,
    try_element_at,
)

from caretime.calendars.horizon import Horizon
from caretime.calendars.recurrence import expand_events
from caretime.functions.clock import (
    SECONDS_PER_DAY,
    as_utc,
    to_local_date,
    get_iana_zones,
    start_of_day,
    seconds_between,
)
from caretime.layers.silver import build_ledger_entries
from caretime.operators.joins import null_safe_join, union_all
from caretime.operators.periods import daily_overlap, split_by_month, explode_days
from caretime.operators.running import with_running_aggregates
from caretime.operators.timeline import (
    merge_intervals,
    merge_across_months,
    sweep_intervals,
    with_previous_interval,
)
from caretime.session import materialize

_PARENT_KEYS = ["parent_id"]
_HOUSEHOLD_KEYS = ["household_id"]


def _duration_seconds() -> Column:
    return seconds_between("start_at", "end_at")


def _with_household(df: DataFrame, parents: DataFrame) -> DataFrame:
    household_lookup = parents.filter("household_id IS NOT NULL").select(
        "parent_id", "household_id"
    )
    return df.join(household_lookup, "parent_id")


def merge_blocks_into_stays(occurrences: DataFrame) -> DataFrame:
    """Merge each parent's blocks into continuous stays and compute the double-counted time.

    Overlapping or adjacent blocks are merged transitively into one stay.
    """
    monthly_blocks = split_by_month(occurrences).withColumns(
        {
            "n_occurrences": col("is_first_piece").cast("long"),
            "block_seconds": _duration_seconds(),
        }
    )
    aggs = {"n_occurrences": F.sum, "block_seconds": F.sum}
    return merge_across_months(
        merge_intervals(monthly_blocks, _PARENT_KEYS, **aggs), _PARENT_KEYS, **aggs
    ).select(
        "parent_id",
        "start_at",
        "end_at",
        _duration_seconds().alias("stay_seconds"),
        "n_occurrences",
        (col("block_seconds") - _duration_seconds()).alias("double_counted_seconds"),
    )


def compute_daily_coverage(occurrences: DataFrame, parents: DataFrame) -> DataFrame:
    """Compute covered, shared and uncovered schedule time per household and day.

    Dates range from the household's first scheduled day to its last. Transfers are ignored, and
    overlapping blocks of the same parent do not count as shared time.
    """
    stays = _with_household(
        merge_intervals(split_by_month(occurrences), _PARENT_KEYS), parents
    )
    covered = sweep_intervals(stays, _HOUSEHOLD_KEYS, carers=lit(1)).filter(
        "carers > 0"
    )
    daily_coverage = (
        daily_overlap(covered, "start_at", "end_at", "covered_date")
        .groupBy("household_id", "month", "covered_date")
        .agg(
            expr("sum(seconds) AS covered"),
            expr("sum(IF(carers > 1, seconds, 0)) AS shared"),
        )
    )
    # Fill date gaps up to the next covered day. Each household's window has at most one row per day.
    next_date = lead("covered_date").over(
        Window.partitionBy(_HOUSEHOLD_KEYS).orderBy("covered_date")
    )
    is_covered = "report_date = covered_date"
    return (
        daily_coverage.withColumn(
            "last_date", coalesce(date_sub(next_date, 1), "covered_date")
        )
        .withColumn("report_date", explode(sequence("covered_date", "last_date")))
        .selectExpr(
            "household_id",
            "report_date",
            f"IF({is_covered}, covered, 0) AS covered_seconds",
            f"IF({is_covered}, shared, 0) AS shared_seconds",
            f"{SECONDS_PER_DAY} - IF({is_covered}, covered, 0) AS uncovered_seconds",
        )
    )


def find_schedule_conflicts(occurrences: DataFrame, parents: DataFrame) -> DataFrame:
    """Return the periods in which stays of two parents in the same household overlap.

    When two stays overlap, one starts during the other. Numbering a household's stays by start
    time gives consecutive numbers to those that start during a given stay. Joining on these
    numbers generates only overlapping pairs, each exactly once.
    """
    stays = _with_household(merge_blocks_into_stays(occurrences), parents)
    stays = materialize(
        stays.selectExpr("household_id", "struct(start_at, parent_id, end_at) AS stay")
    )
    boundaries = stays.selectExpr(
        "*", "stack(2, stay.start_at, 1, stay.end_at, 0) AS (at, is_start)"
    )
    aggs = {"n_begun": ("sum", col("is_start"))}
    numbered = with_running_aggregates(
        boundaries, _HOUSEHOLD_KEYS, ["at", "is_start", "stay"], before=aggs
    )
    numbered = materialize(
        numbered.groupBy("household_id", "stay").agg(
            F.min("n_begun").alias("number"),
            (F.max("n_begun") - 1).alias("last_within"),
        )
    )
    overlaps = numbered.filter("number < last_within").selectExpr(
        "household_id",
        "stay AS earlier",
        "explode(sequence(number + 1, last_within)) AS number",
    )
    return (
        overlaps.join(
            numbered.withColumnRenamed("stay", "later"), [*_HOUSEHOLD_KEYS, "number"]
        )
        .selectExpr(
            "least(earlier.parent_id, later.parent_id) AS parent_a",
            "greatest(earlier.parent_id, later.parent_id) AS parent_b",
            "later.start_at AS conflict_start",
            "least(earlier.end_at, later.end_at) AS conflict_end",
            "household_id",
        )
        .withColumn(
            "conflict_seconds", seconds_between("conflict_start", "conflict_end")
        )
    )


def find_coverage_gaps(occurrences: DataFrame, parents: DataFrame) -> DataFrame:
    """Return gaps in each household's schedule, with the parents scheduled before and after."""
    monthly_blocks = split_by_month(_with_household(occurrences, parents)).selectExpr(
        "*",
        "struct(start_at, parent_id) AS opener",
        "struct(-unix_seconds(end_at) AS earliness, parent_id) AS closer",
    )
    covered = merge_intervals(
        monthly_blocks, _HOUSEHOLD_KEYS, opener=F.min, closer=F.min
    )
    return (
        with_previous_interval(covered, _HOUSEHOLD_KEYS, "end_at", "closer")
        .filter("previous.end_at < start_at")
        .select(
            "household_id",
            col("previous.end_at").alias("gap_start"),
            col("start_at").alias("gap_end"),
            seconds_between("previous.end_at", "start_at").alias("gap_seconds"),
            col("previous.closer.parent_id").alias("parent_before"),
            col("opener.parent_id").alias("parent_after"),
        )
    )


def _compute_care_segments(occurrences: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return intervals where scheduled (0 or 1) + agreements received - agreements given > 0."""
    transfers = accepted.selectExpr(
        "stack(2, from_parent_id, -1, to_parent_id, 1) AS (parent_id, gain)",
        "start_time AS start_at",
        "end_time AS end_at",
    )
    intervals = split_by_month(
        union_all([occurrences.withColumn("gain", lit(0)), transfers])
    )
    segments = sweep_intervals(
        intervals, _PARENT_KEYS, blocks=expr("int(gain = 0)"), gained=col("gain")
    )
    return merge_intervals(
        segments.filter("int(blocks > 0) + gained > 0"), _PARENT_KEYS
    )


def compute_care_periods(
    occurrences: DataFrame, accepted: DataFrame, parents: DataFrame
) -> DataFrame:
    """Compute each known parent's effective care periods after applying transfers.

    Being scheduled counts as one, regardless of how many blocks overlap. Each agreement received
    adds one and each given subtracts one. A care period lasts while the count is positive.
    """
    matched_occurrences = occurrences.join(parents, "parent_id", "left_semi")
    periods = merge_across_months(
        _compute_care_segments(matched_occurrences, accepted), _PARENT_KEYS
    )
    return periods.withColumn("care_seconds", _duration_seconds())


def find_handovers(
    occurrences: DataFrame, accepted: DataFrame, parents: DataFrame
) -> DataFrame:
    """Return every change of a household's sole carer.

    ``unclear_seconds`` is the time in between, when there is no carer or more than one. The same
    parent resuming care after such a period does not count as a handover.
    """
    segments = _with_household(_compute_care_segments(occurrences, accepted), parents)
    sole_care = sweep_intervals(
        segments, _HOUSEHOLD_KEYS, owner="parent_id", carers=lit(1)
    ).filter("carers = 1")
    return (
        with_previous_interval(sole_care, _HOUSEHOLD_KEYS, "parent_id", "end_at")
        .filter("previous.parent_id != parent_id")
        .select(
            "household_id",
            col("start_at").alias("taken_at"),
            col("previous.end_at").alias("released_at"),
            col("previous.parent_id").alias("from_parent_id"),
            col("parent_id").alias("to_parent_id"),
            seconds_between("previous.end_at", "start_at").alias("unclear_seconds"),
        )
    )


def get_household_timezones(settings: DataFrame) -> DataFrame:
    """Return each household's latest valid time zone as ``zone``, matched case-insensitively."""
    iana_zones = get_iana_zones(settings.sparkSession)
    zone_lookup = str_to_map(
        lit(",".join(f"{zone.lower()}:{zone}" for zone in iana_zones))
    )
    zone = try_element_at(zone_lookup, lower(trim("time_zone")))
    valid_settings = settings.withColumn("zone", zone).filter("zone IS NOT NULL")
    return valid_settings.groupBy("household_id").agg(
        max_by("zone", "setting_id").alias("zone")
    )


def count_overnights(
    occurrences: DataFrame,
    accepted: DataFrame,
    parents: DataFrame,
    zones: DataFrame,
    year: int,
) -> DataFrame:
    """Count overnight stays per parent and year after applying transfers.

    A night is assigned at midnight in the household's time zone (UTC by default) and belongs to
    the year of the preceding evening. It counts toward a parent's ``sole_nights``, or
    ``contested_nights`` if there are multiple carers; ``household_nights`` counts it once either
    way. Every parent has a row for ``year`` and for each year in which their household has a night.
    """
    segments = _with_household(_compute_care_segments(occurrences, accepted), parents)
    segments = null_safe_join(segments, zones, _HOUSEHOLD_KEYS, "left").fillna(
        {"zone": "UTC"}
    )
    midnight = start_of_day("morning", col("zone"))
    overnights = materialize(
        explode_days(segments, "start_at", "end_at", "morning", col("zone"))
        .filter((col("start_at") <= midnight) & (midnight < col("end_at")))
        .selectExpr(
            "household_id", "year(morning - 1) AS report_year", "morning", "parent_id"
        )
    )
    year_keys = ["household_id", "report_year"]
    nights = overnights.groupBy(*year_keys, "morning").agg(count("*").alias("n_claims"))
    parent_counts = (
        null_safe_join(overnights, nights, [*year_keys, "morning"])
        .groupBy("parent_id", "report_year")
        .agg(
            expr("count_if(n_claims = 1) AS sole"),
            expr("count_if(n_claims > 1) AS shared"),
        )
    )
    members = parents.filter("household_id IS NOT NULL").select(
        "parent_id", "household_id"
    )
    household_years = union_all(
        [nights, members.select("household_id", lit(year).alias("report_year"))]
    )
    household_years = household_years.groupBy(year_keys).agg(
        count("morning").alias("household_nights")
    )
    return (
        null_safe_join(members, household_years, _HOUSEHOLD_KEYS)
        .join(parent_counts, ["parent_id", "report_year"], "left")
        .selectExpr(
            "parent_id",
            "report_year",
            "household_id",
            "zeroifnull(sole) AS sole_nights",
            "zeroifnull(shared) AS contested_nights",
            "household_nights",
            "try_divide(zeroifnull(sole), household_nights) AS sole_share",
        )
    )


def lapsing_schedules(
    events: DataFrame, as_of: datetime, margin: timedelta
) -> DataFrame:
    """Return parents whose regular plan ends within ``margin`` before or after ``as_of``.

    The regular plan is the event type (``repeating``, ``yearly`` or ``single``) with the most
    scheduled time in that range, so a yearly holiday or one-off visit does not mask the end of a
    weekly plan. ``days_left`` is negative once ``plan_ends_at`` has passed. As in the report,
    blocks beyond the horizon are excluded.
    """
    as_of = as_utc(as_of)
    plan_type_sql = """CASE WHEN rrule IS NULL OR recurrence_at IS NOT NULL THEN 'single'
                   WHEN contains(upper(rrule), 'FREQ=YEARLY') THEN 'yearly' ELSE 'repeating' END"""
    horizon = Horizon(
        as_of - margin, max(Horizon.around(as_of).end, as_of + 2 * margin)
    )
    blocks = expand_events(
        events.withColumn("plan", expr(plan_type_sql)), ["parent_id", "plan"], horizon
    )
    clipped_bounds = greatest("start_at", lit(as_of - margin)), least(
        "end_at", lit(as_of + margin)
    )
    plans = blocks.groupBy("parent_id", "plan").agg(
        F.sum(greatest(seconds_between(*clipped_bounds), lit(0))).alias("seconds"),
        F.max("end_at").alias("plan_ends_at"),
    )
    return (
        plans.groupBy("parent_id")
        .agg(F.max(struct("seconds", "plan_ends_at", "plan")).alias("regular"))
        .select("parent_id", "regular.plan", "regular.plan_ends_at")
        .filter(col("plan_ends_at") <= as_of + margin)
        .withColumn(
            "days_left", datediff(to_local_date("plan_ends_at"), lit(as_of.date()))
        )
    )


def compute_local_daily_time(
    occurrences: DataFrame, accepted: DataFrame, zone: str
) -> DataFrame:
    """Sum scheduled and transferred seconds per day in ``zone``; days are not always 24 hours."""
    scheduled = daily_overlap(occurrences, "start_at", "end_at", zone=zone)
    entries = union_all(
        [
            scheduled.select("parent_id", "report_date", "seconds"),
            build_ledger_entries(accepted, zone).select(
                "parent_id", "report_date", "signed_seconds"
            ),
        ]
    )
    day_bounds = start_of_day("local_date", zone), start_of_day(
        date_add("local_date", 1), zone
    )
    return (
        entries.groupBy("parent_id", col("report_date").alias("local_date"))
        .agg(
            expr("coalesce(sum(seconds), 0) AS schedule_seconds"),
            expr("coalesce(sum(signed_seconds), 0) AS transfer_seconds"),
        )
        .withColumns(
            {
                "net_seconds": expr("schedule_seconds + transfer_seconds"),
                "day_seconds": seconds_between(*day_bounds),
            }
        )
    )
