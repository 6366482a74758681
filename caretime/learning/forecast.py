"""Forecast how many transfers each parent will enter in the next quarter.

A parent's rate is their agreements per day of tenure, with exponential time decay. The decay
constant and scale factor are tuned by grid search, backtesting on the last quarter before the
cutoff using only the history before that quarter.
"""

from datetime import datetime
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, when

from caretime.functions.clock import SECONDS_PER_DAY, as_utc, seconds_between
from caretime.session import materialize

_MEMORY_DAYS = (360, 180, 720, 90)
_SCALES = (1.0, 0.95, 1.05, 0.9, 1.1)
# Smoothing term added to every parent's exposure, so a first agreement does not inflate the rate.
_QUIET_DAYS = 20
# The median minimizes absolute error, and for a Poisson count it is about this far below the mean.
_MEDIAN_SHIFT = 1 / 6


def forecast_transfers(accepted: DataFrame, cutoff: datetime) -> DataFrame:
    """Return each giver's counts for the three months before and after ``cutoff``, and a forecast.

    ``cutoff`` must be the start of a month. Rows created at or after it do not affect the forecast.
    """
    cutoff = as_utc(cutoff)
    backtest_start = _add_months(cutoff, -3)
    forecast_end = _add_months(cutoff, 3)
    transfers = materialize(accepted.select("from_parent_id", "created_at").dropna())

    param_grid = list(product(_MEMORY_DAYS, _SCALES))
    backtest = _build_giver_histories(
        transfers.filter(col("created_at") < cutoff), backtest_start, cutoff
    )
    errors = backtest.selectExpr(
        *(
            f"coalesce(sum(abs({_forecast_sql(*params)} - actual_count)), 0)"
            for params in param_grid
        )
    ).first()
    best_params = param_grid[errors.index(min(errors))]

    return _build_giver_histories(transfers, cutoff, forecast_end).selectExpr(
        "from_parent_id",
        "previous_count",
        "actual_count",
        f"double({_forecast_sql(*best_params)}) AS forecast",
    )


def _add_months(timestamp: datetime, months: int) -> datetime:
    years, month = divmod(timestamp.month - 1 + months, 12)
    return timestamp.replace(year=timestamp.year + years, month=month + 1)


def _build_giver_histories(
    transfers: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Compute each giver's features as of ``start`` and ``actual_count`` in ``[start, end)``."""
    created_at = col("created_at")
    age_days = when(
        created_at < start, seconds_between(created_at, lit(start)) / SECONDS_PER_DAY
    )

    def count_between(since: datetime, until: datetime) -> Column:
        return count_if((created_at >= since) & (created_at < until))

    return (
        transfers.withColumn("age", age_days)
        .groupBy("from_parent_id")
        .agg(
            F.max("age").alias("tenure"),
            count_between(_add_months(start, -3), start).alias("previous_count"),
            count_between(start, end).alias("actual_count"),
            *(
                expr(f"sum(exp(-age / {days})) AS recent_{days}")
                for days in _MEMORY_DAYS
            ),
        )
        .filter("tenure IS NOT NULL")
        .withColumn("days_ahead", lit((end - start).days))
    )


def _forecast_sql(decay_days: int, scale: float) -> str:
    exposure = f"{decay_days} * (1 - exp(-tenure / {decay_days})) + {_QUIET_DAYS}"
    expected = f"{scale} * days_ahead * recent_{decay_days} / ({exposure})"
    return f"CAST(greatest({expected} - {_MEDIAN_SHIFT}, 0) AS decimal(18, 3))"
