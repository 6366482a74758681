"""Entry points that train and apply each model directly from a directory of raw tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from caretime.calendars.horizon import Horizon
from caretime.functions.clock import as_utc
from caretime.learning import anomalies, forecast, patterns, topics, withdrawals
from caretime.snapshot import DEFAULT_AS_OF, Snapshot
from caretime.sources.schemas import AGREEMENT_CHANGES


def schedule_pattern_clusters(
    spark: SparkSession,
    source_dir: str,
    year: int = 2025,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Cluster parents by their weekly schedule pattern in ``year``, such as weekends only."""
    horizon = Horizon(datetime(year, 1, 1), datetime(year + 1, 1, 1))
    schedule_time = Snapshot(spark, source_dir, as_of).schedule_time_within(horizon)
    return patterns.cluster_schedules(schedule_time, year)


def withdrawal_risk(
    spark: SparkSession,
    source_dir: str,
    cutoff: datetime = datetime(2026, 3, 1, tzinfo=UTC),
) -> DataFrame:
    """Return the withdrawal probability and actual outcome of each agreement from ``cutoff`` on."""
    return withdrawals.score_withdrawals(
        Snapshot(spark, source_dir).raw(AGREEMENT_CHANGES), cutoff
    )


def transfer_forecast(
    spark: SparkSession,
    source_dir: str,
    cutoff: datetime = datetime(2025, 10, 1, tzinfo=UTC),
) -> DataFrame:
    """Return each parent's forecast and actual transfer counts for the quarter from ``cutoff``."""
    return forecast.forecast_transfers(Snapshot(spark, source_dir).accepted, cutoff)


def reason_topics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each distinct reason with its topic, such as work, illness or travel."""
    return topics.reason_topics(Snapshot(spark, source_dir).details)


def unusual_household_months(
    spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each household's completed months, flagging anomalies against its own baseline."""
    report = Snapshot(spark, source_dir, as_of).active_report
    return anomalies.score_household_months(
        report, before=as_utc(as_of).date().replace(day=1)
    )
