"""A source database snapshot and the DataFrames derived from it without writing tables."""

from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from caretime.calendars.horizon import Horizon
from caretime.calendars.parsing import parse_calendars
from caretime.calendars.recurrence import expand_calendars
from caretime.layers import bronze, gold, silver
from caretime.quality.validation import accepted_agreements
from caretime.session import materialize
from caretime.sources import schemas
from caretime.sources.layout import MONTH
from caretime.sources.raw import read_raw

# A fixed default keeps ad-hoc query results reproducible from day to day.
DEFAULT_AS_OF = datetime(2026, 1, 1, tzinfo=UTC)


class Snapshot:
    """The raw tables in ``source_dir`` and their derived layers, built lazily on first access."""

    def __init__(
        self, spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF
    ):
        self.spark = spark
        self.source_dir = source_dir
        self.horizon = Horizon.around(as_of)
        self._raw: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            self._raw[name] = read_raw(self.spark, self.source_dir, name)
        return self._raw[name]

    @property
    def raw_tables(self) -> dict[str, DataFrame]:
        return {name: self.raw(name) for name in schemas.RAW_TABLES}

    @cached_property
    def households(self) -> DataFrame:
        return bronze.households(self.raw(schemas.RAW_HOUSEHOLDS))

    @cached_property
    def parents(self) -> DataFrame:
        return bronze.parents(self.raw(schemas.RAW_PARENTS))

    @cached_property
    def schedules(self) -> DataFrame:
        return bronze.schedules(self.raw(schemas.RAW_SCHEDULES))

    @cached_property
    def agreements(self) -> DataFrame:
        return bronze.agreements(self.raw(schemas.RAW_AGREEMENTS))

    @cached_property
    def details(self) -> DataFrame:
        return bronze.details(self.raw(schemas.RAW_DETAILS))

    @cached_property
    def members(self) -> DataFrame:
        return silver.get_household_members(self.parents, self.households)

    @cached_property
    def accepted(self) -> DataFrame:
        return accepted_agreements(self.agreements, self.parents)

    @cached_property
    def calendars(self) -> DataFrame:
        return parse_calendars(self.schedules)

    @cached_property
    def occurrences(self) -> DataFrame:
        return self.occurrences_within(self.horizon)

    def occurrences_within(self, window: Horizon) -> DataFrame:
        return expand_calendars(self.calendars, ["parent_id"], window)

    def schedule_time_within(self, window: Horizon) -> DataFrame:
        """Return daily scheduled time within ``window``, which must start and end at midnight."""
        dates = silver.schedule_dates(
            self.occurrences_within(self.horizon.narrowed_to(window))
        )
        return silver.daily_schedule_time(
            dates.filter(window.holds_day("event_date")), self.members
        )

    @cached_property
    def schedule_time(self) -> DataFrame:
        return silver.daily_schedule_time(
            silver.schedule_dates(self.occurrences), self.members
        )

    @cached_property
    def additional_time(self) -> DataFrame:
        return silver.daily_additional_time(self.agreements, self.details)

    @cached_property
    def spine(self) -> DataFrame:
        return materialize(
            gold.date_spine(silver.get_scheduled_segments(self.member_dates))
        )

    @cached_property
    def report_by_month(self) -> DataFrame:
        """The daily report, including its month partition column."""
        return gold.daily_report(self._sparse_report, self.spine)

    @cached_property
    def report(self) -> DataFrame:
        return self.report_by_month.drop(MONTH)

    @cached_property
    def staged_report(self) -> DataFrame:
        """The report for jobs that read it more than once; only its sparse form is materialized."""
        return gold.daily_report(materialize(self._sparse_report), self.spine).drop(
            MONTH
        )

    @cached_property
    def active_report(self) -> DataFrame:
        totals = silver.compute_scheduled_totals(self.member_dates)
        return gold.active_report(
            totals, self.additional_time, self.members, self.spine
        )

    @cached_property
    def member_dates(self) -> DataFrame:
        """Members' schedule dates, expanded once and reused for the report's dates and metrics."""
        occurrences = self.occurrences.join(self.members, "parent_id", "left_semi")
        return silver.schedule_dates(materialize(occurrences))

    @cached_property
    def _sparse_report(self) -> DataFrame:
        totals = silver.compute_scheduled_totals(self.member_dates)
        return gold.build_sparse_report(
            totals, self.additional_time, self.members, self.spine
        )
