"""Split periods at day and month boundaries without a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    add_months,
    col,
    date_add,
    explode,
    greatest,
    least,
    lit,
    month,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
    year,
)

from caretime.functions.clock import (
    to_local_date,
    start_of_day,
    truncate_to_month,
    seconds_between,
)


def explode_days(
    periods: DataFrame,
    start_col: str,
    end_col: str,
    day_col: str,
    zone: Column | str = "UTC",
) -> DataFrame:
    """Explode each period into one row per day, from its start date to its end date inclusive.

    Periods with a null bound or a start after their end produce no rows.
    """
    days = sequence(to_local_date(start_col, zone), to_local_date(end_col, zone))
    return periods.withColumn(
        day_col, explode(when(col(start_col) <= col(end_col), days))
    )


def clip_to_day(
    start_col: str, end_col: str, day_col: str, zone: str = "UTC"
) -> tuple[Column, Column]:
    """Return a period's start and end, clipped to the given day."""
    return (
        greatest(start_col, start_of_day(day_col, zone)),
        least(end_col, start_of_day(date_add(day_col, 1), zone)),
    )


def split_days(
    periods: DataFrame,
    start_col: str,
    end_col: str,
    day_col: str = "report_date",
    zone: str = "UTC",
) -> DataFrame:
    """Split periods into one row per day, adding ``day_col``, ``piece_start`` and ``piece_end``."""
    piece_start, piece_end = clip_to_day(start_col, end_col, day_col, zone)
    return explode_days(periods, start_col, end_col, day_col, zone).withColumns(
        {"piece_start": piece_start, "piece_end": piece_end}
    )


def daily_overlap(
    periods: DataFrame,
    start_col: str,
    end_col: str,
    day_col: str = "report_date",
    zone: str = "UTC",
) -> DataFrame:
    """Return each period's overlap per ``day_col`` in whole ``seconds``, dropping zero overlaps."""
    seconds = seconds_between(*clip_to_day(start_col, end_col, day_col, zone))
    days = explode_days(periods, start_col, end_col, day_col, zone)
    return days.withColumn("seconds", seconds).filter("seconds > 0")


def split_by_month(
    periods: DataFrame, start_col: str = "start_at", end_col: str = "end_at"
) -> DataFrame:
    """Split periods into non-empty pieces, one per UTC ``month``.

    ``start_col`` and ``end_col`` are overwritten with each piece's bounds, and ``is_first_piece``
    flags the first piece of each period.
    """
    first_month = truncate_to_month(to_local_date(start_col))
    last_month = truncate_to_month(
        to_local_date(timestamp_micros(unix_micros(end_col) - 1))
    )
    month_diff = (
        (year(last_month) - year(first_month)) * 12
        + month(last_month)
        - month(first_month)
    )
    month_offsets = when(col(start_col) < col(end_col), sequence(lit(0), month_diff))
    return (
        periods.withColumn("_step", explode(month_offsets))
        .withColumn("month", add_months(first_month, col("_step")))
        .withColumns(
            {
                start_col: greatest(start_col, start_of_day("month")),
                end_col: least(end_col, start_of_day(add_months("month", 1))),
                "is_first_piece": col("_step") == 0,
            }
        )
        .drop("_step")
    )
