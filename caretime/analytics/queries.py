"""Entry points that run each analysis directly on a directory of raw tables."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from caretime.analytics import audits, care, history, sketches, statements, trading
from caretime.calendars.parsing import extract_typed_events
from caretime.layers import bronze, silver
from caretime.snapshot import DEFAULT_AS_OF, Snapshot
from caretime.sources.schemas import (
    AGREEMENT_CHANGES,
    HOUSEHOLD_ZONES,
    RAW_AGREEMENTS,
    SCHEDULE_CHANGES,
)
from caretime.sources.warehouse import Warehouse

AGREEMENT_HISTORY = "agreement_history"


def merged_schedule_blocks(
    spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Merge each parent's blocks into continuous stays and compute the double-counted time."""
    return care.merge_blocks_into_stays(Snapshot(spark, source_dir, as_of).occurrences)


def household_daily_coverage(
    spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return covered, shared and uncovered schedule time per household and day."""
    snapshot = Snapshot(spark, source_dir, as_of)
    return care.compute_daily_coverage(snapshot.occurrences, snapshot.parents)


def schedule_conflicts(
    spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the periods in which two parents in the same household are both scheduled."""
    snapshot = Snapshot(spark, source_dir, as_of)
    return care.find_schedule_conflicts(snapshot.occurrences, snapshot.parents)


def coverage_gaps(
    spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the periods in which no parent in a household is scheduled."""
    snapshot = Snapshot(spark, source_dir, as_of)
    return care.find_coverage_gaps(snapshot.occurrences, snapshot.parents)


def effective_care_periods(
    spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each parent's care periods after applying transfers to the schedule."""
    snapshot = Snapshot(spark, source_dir, as_of)
    return care.compute_care_periods(
        snapshot.occurrences, snapshot.accepted, snapshot.parents
    )


def handovers(
    spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return every change of carer within a household."""
    snapshot = Snapshot(spark, source_dir, as_of)
    return care.find_handovers(
        snapshot.occurrences, snapshot.accepted, snapshot.parents
    )


def yearly_overnights(
    spark: SparkSession,
    source_dir: str,
    zone: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Count sole and contested nights per parent and year; ``zone`` overrides household zones."""
    snapshot = Snapshot(spark, source_dir, as_of)
    if zone:
        zones = snapshot.parents.select(
            "household_id", lit(zone).alias("zone")
        ).distinct()
    else:
        zones = care.get_household_timezones(snapshot.raw(HOUSEHOLD_ZONES))
    return care.count_overnights(
        snapshot.occurrences, snapshot.accepted, snapshot.parents, zones, as_of.year
    )


def lapsing_schedules(
    spark: SparkSession,
    source_dir: str,
    weeks: int = 26,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Return parents whose regular plan is expiring, so they can be asked to renew it."""
    events = extract_typed_events(Snapshot(spark, source_dir).calendars, ["parent_id"])
    return care.lapsing_schedules(events, as_of, timedelta(weeks=weeks))


def daily_time_local(
    spark: SparkSession,
    source_dir: str,
    zone: str = "Europe/Berlin",
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Return scheduled and transferred time per local date in ``zone``."""
    snapshot = Snapshot(spark, source_dir, as_of)
    return care.compute_local_daily_time(snapshot.occurrences, snapshot.accepted, zone)


def unbacked_transfers(
    spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return agreements that transfer time not covered by the giver's calendar."""
    snapshot = Snapshot(spark, source_dir, as_of)
    return audits.find_uncovered_agreements(snapshot.accepted, snapshot.occurrences)


def overlapping_agreements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return agreements that overlap others from the same giver."""
    return audits.find_overlapping_agreements(Snapshot(spark, source_dir).accepted)


def double_submissions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return duplicate agreements submitted under a new ID, which the report double-counts."""
    return audits.double_submissions(Snapshot(spark, source_dir).accepted)


def time_reconciliation(
    spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Measure transferred time that the report drops or overcounts because of duplicate rows."""
    snapshot = Snapshot(spark, source_dir, as_of)
    return audits.reconcile_ledger(
        snapshot.agreements, snapshot.details, snapshot.members, snapshot.spine
    )


def monthly_statement(
    spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each parent's monthly time and share of the household total."""
    snapshot = Snapshot(spark, source_dir, as_of)
    return statements.monthly_statement(
        snapshot.active_report, snapshot.members, snapshot.spine
    )


def yearly_main_carer(
    spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count the days per year on which each parent had the most time and flag the primary carer."""
    snapshot = Snapshot(spark, source_dir, as_of)
    return statements.find_primary_carers(
        snapshot.active_report, snapshot.members, snapshot.spine
    )


def rolling_time_share(
    spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each parent's scheduled and actual share over the 28 days ending each Sunday."""
    snapshot = Snapshot(spark, source_dir, as_of)
    return statements.compute_rolling_share(
        snapshot.active_report, snapshot.members, snapshot.spine
    )


def longest_absence(
    spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each parent's longest run of consecutive days without the child."""
    return statements.summarize_absences(
        Snapshot(spark, source_dir, as_of).active_report
    )


def pair_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the monthly running balance of transferred time for each pair of parents."""
    return trading.pair_balances(Snapshot(spark, source_dir).accepted)


def makeup_time_settlement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report which agreements are settled by make-up time and which are still outstanding."""
    return trading.compute_fifo_settlement(Snapshot(spark, source_dir).accepted)


def notice_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize each parent's notice periods and how often they record transfers retroactively."""
    return trading.summarize_notice_periods(Snapshot(spark, source_dir).accepted)


def reason_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each month's top ten reasons by transferred time."""
    snapshot = Snapshot(spark, source_dir)
    return trading.get_top_reasons(snapshot.accepted, snapshot.details)


def transfer_chains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trace received time that was transferred onward or returned to the original giver."""
    return trading.trace_transfer_chains(Snapshot(spark, source_dir).accepted)


def household_networks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return groups of households connected by transfers, such as blended families."""
    snapshot = Snapshot(spark, source_dir)
    return trading.find_household_networks(snapshot.accepted, snapshot.households)


def agreement_history(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Write and return every version of each agreement with its validity period."""
    snapshot = Snapshot(spark, source_dir)
    warehouse = Warehouse(spark, target)
    versions = history.build_agreement_versions(
        snapshot.raw(RAW_AGREEMENTS), snapshot.raw(AGREEMENT_CHANGES)
    )
    warehouse.replace(AGREEMENT_HISTORY, versions)
    return warehouse[AGREEMENT_HISTORY]


def schedule_time_as_in_force(
    spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return daily scheduled time from point-in-time calendars, so edits are not retroactive."""
    snapshot = Snapshot(spark, source_dir, as_of)
    return history.compute_effective_schedule_time(
        snapshot.schedules, snapshot.raw(SCHEDULE_CHANGES), snapshot.horizon
    )


def approx_source_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return row, null and approximate distinct counts for each source column."""
    return sketches.profile(Snapshot(spark, source_dir).raw_tables)


def approx_active_parents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the number of distinct parents with transfers per day, month, year and overall."""
    agreements = bronze.deduplicate_agreements(Snapshot(spark, source_dir).agreements)
    return sketches.estimate_active_parents(silver.build_ledger_entries(agreements))


def approx_length_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate monthly quantiles of transfer duration."""
    return sketches.estimate_duration_quantiles(Snapshot(spark, source_dir).accepted)


def approx_frequent_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate which reason values account for at least one percent of all reasons."""
    return sketches.estimate_frequent_reasons(Snapshot(spark, source_dir).details)
