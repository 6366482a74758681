"""The time window that limits the expansion of unbounded recurrences."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col

from caretime.functions.clock import as_utc

# Ten 365-day years on each side of the as-of timestamp.
HORIZON_DAYS = 3650


@dataclass(frozen=True)
class Horizon:
    """The half-open interval ``[start, end)``. Naive datetimes are treated as UTC."""

    start: datetime
    end: datetime

    def __post_init__(self):
        object.__setattr__(self, "start", as_utc(self.start))
        object.__setattr__(self, "end", as_utc(self.end))

    @classmethod
    def around(cls, as_of: datetime) -> "Horizon":
        delta = timedelta(days=HORIZON_DAYS)
        return cls(as_utc(as_of) - delta, as_utc(as_of) + delta)

    def narrowed_to(self, other: "Horizon") -> "Horizon":
        """Return the intersection, which matches exactly the intervals that both horizons match."""
        return Horizon(max(self.start, other.start), min(self.end, other.end))

    def admits(self, start_col: str = "start_at", end_col: str = "end_at") -> Column:
        """Check whether an interval overlaps the horizon or, if zero-length, falls within it."""
        return (col(start_col) < self.end) & (
            (col(end_col) > self.start) | (col(start_col) >= self.start)
        )

    def holds_day(self, date_col: str) -> Column:
        """Check whether a UTC date falls within the horizon, assuming midnight-aligned bounds."""
        return (col(date_col) >= self.start.date()) & (col(date_col) < self.end.date())
