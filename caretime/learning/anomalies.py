"""Detect anomalous months relative to each household's own baseline."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count_if,
    explode,
    lit,
    median,
    months_between,
    sequence,
    try_divide,
    when,
)

from caretime.functions.clock import truncate_to_month
from caretime.operators.joins import null_safe_join, with_group_aggregates
from caretime.session import materialize

# Maps each measure to its variance-stabilizing transform and minimum standard deviation.
# Square-root-transformed Poisson counts have a standard deviation of about 0.5 (Anscombe, 1948).
# Net hours and shifted share are only scored from the plan's first full month.
_MEASURES = {
    "agreement_days": ("sqrt(agreement_days + 3 / 8)", 0.5),
    "moved_hours": ("cbrt(moved_hours + 1)", 0.5),
    "net_hours_per_day": ("IF(month > plan_began, net_hours_per_day, NULL)", 0.5),
    "shifted_share": ("IF(month > plan_began, shifted_share, NULL)", 0.04),
    "impossible_days": ("sqrt(impossible_days + 3 / 8)", 0.5),
}
_SUMS = {
    "agreement_days": "num_additional_agreements",
    "moved_seconds": "abs(additional_time_seconds)",
    "net_seconds": "net_time_seconds",
    "impossible_days": "int(net_time_hours NOT BETWEEN 0 AND 24)",
    "scheduled_days": "int(num_schedule_blocks > 0)",
}
_HOUSEHOLD_MONTH_KEYS = ["household_id", "month"]
# Weight of the pooled variance prior, expressed in months of a household's own history.
_PRIOR_MONTHS = 6
# Scales a median absolute deviation (MAD) to a standard deviation, assuming normality.
_MAD_TO_DEVIATION = 1.4826


def score_household_months(
    report: DataFrame, before: date, threshold: float = 5.0
) -> DataFrame:
    """Score each month from a household's first report row until ``before``, including empty ones.

    ``score`` is the largest absolute robust z-score across measures, relative to the household's
    median over months with scheduled care. For short histories, the variance shrinks toward the
    pooled variance of all households. ``main_measure`` and ``direction`` identify the largest
    deviation, and ``is_unusual`` flags scores above ``threshold``. ``shifted_share`` is the
    fraction of the month's time reallocated between parents relative to their usual shares.

    ``has_plan`` is true from the first month with at least half the household's typical scheduled
    days. Earlier months, which contain only occasional holidays, form a separate baseline and are
    scored on transfers only.
    """
    parent_months = materialize(
        report.filter(col("report_date") < before)
        .groupBy(
            "household_id", truncate_to_month("report_date").alias("month"), "parent_id"
        )
        .agg(*(F.expr(f"sum({expr}) AS {name}") for name, expr in _SUMS.items()))
    )
    months = materialize(_aggregate_household_months(parent_months, before))
    months = months.join(
        _compute_share_shifts(parent_months, months), _HOUSEHOLD_MONTH_KEYS, "left"
    )

    # Window partitions stay small: each holds only one row per month.
    window = Window.partitionBy("household_id", "has_plan")
    is_baseline = F.expr("scheduled_days > 0 OR NOT has_plan")
    residuals, scale_stats = {}, {}
    for name, (transform_sql, _) in _MEASURES.items():
        baseline = median(when(is_baseline, F.expr(transform_sql))).over(window)
        residuals[f"{name}_off"] = F.expr(transform_sql) - baseline
        scale_stats[f"{name}_mad"] = median(
            when(is_baseline, F.abs(f"{name}_off"))
        ).over(window)
    scale_stats["n_months"] = count_if(is_baseline & col("has_plan")).over(window)
    months = materialize(months.withColumns(residuals).withColumns(scale_stats))

    # Estimate pooled variances from the mean absolute deviation to reduce sensitivity to outliers.
    scheduled_months = months.filter("has_plan AND scheduled_days > 0")
    pooled_variances = scheduled_months.selectExpr(
        *(f"zeroifnull(pow(avg(abs({c})), 2) * pi() / 2)" for c in residuals)
    )
    score_exprs = map(_anomaly_score_sql, _MEASURES, pooled_variances.first())
    return (
        months.withColumn("largest", F.expr(f"greatest({', '.join(score_exprs)})"))
        .select(*_HOUSEHOLD_MONTH_KEYS, "has_plan", *_MEASURES, "largest.*")
        .withColumn("is_unusual", col("score") > threshold)
    )


def _aggregate_household_months(parent_months: DataFrame, before: date) -> DataFrame:
    monthly_totals = parent_months.groupBy(_HOUSEHOLD_MONTH_KEYS).agg(
        *(F.sum(name).alias(name) for name in _SUMS)
    )
    last_month = lit((before - timedelta(days=1)).replace(day=1))
    month_offsets = sequence(lit(0), months_between(last_month, "first").cast("int"))
    month_spine = (
        monthly_totals.groupBy("household_id")
        .agg(F.min("month").alias("first"))
        .withColumn("step", explode(month_offsets))
        .select("household_id", add_months("first", col("step")).alias("month"))
    )
    window = Window.partitionBy("household_id")
    days = col("scheduled_days")
    # Weight the mean by scheduled days so years with only occasional holidays have little effect.
    typical_days = try_divide(F.sum(days**2).over(window), F.sum(days).over(window))
    plan_start = F.min(when(2 * days >= col("typical_days"), col("month"))).over(window)
    return (
        month_spine.join(monthly_totals, _HOUSEHOLD_MONTH_KEYS, "left")
        .fillna(0)
        .withColumn("typical_days", typical_days)
        .withColumn("plan_began", plan_start)
        .withColumn("has_plan", F.expr("coalesce(month >= plan_began, false)"))
        .withColumn("moved_hours", F.expr("moved_seconds / 3600"))
        .withColumn(
            "net_hours_per_day", F.expr("net_seconds / 3600 / day(last_day(month))")
        )
    )


def _compute_share_shifts(parent_months: DataFrame, months: DataFrame) -> DataFrame:
    """Sum, per household and month, each parent's time share in excess of their plan-wide share."""
    plan_months = null_safe_join(
        parent_months,
        months.filter("has_plan").select(_HOUSEHOLD_MONTH_KEYS),
        _HOUSEHOLD_MONTH_KEYS,
        "left_semi",
    )
    shares = materialize(plan_months.filter("net_seconds > 0"))
    total_seconds = F.sum("net_seconds")
    grouping_keys = {
        "of_month": _HOUSEHOLD_MONTH_KEYS,
        "of_household": _HOUSEHOLD_MONTH_KEYS[:1],
        "of_parent": ["parent_id"],
    }
    for name, keys in grouping_keys.items():
        shares = with_group_aggregates(shares, keys, **{name: total_seconds})
    excess_sql = "greatest(net_seconds / of_month - of_parent / of_household, 0)"
    return shares.groupBy(_HOUSEHOLD_MONTH_KEYS).agg(
        F.expr(f"round(sum({excess_sql}), 6) AS shifted_share")
    )


def _anomaly_score_sql(name: str, common_variance: float) -> str:
    weighted_variance = f"n_months * pow({_MAD_TO_DEVIATION} * {name}_mad, 2)"
    variance = f"({weighted_variance} + {_PRIOR_MONTHS * common_variance}) / (n_months + {_PRIOR_MONTHS})"
    stddev = f"greatest(sqrt({variance}), {_MEASURES[name][1]})"
    return f"""struct(zeroifnull(round(abs({name}_off) / {stddev}, 3)) AS score,
                      {name!r} AS main_measure, IF({name}_off < 0, 'low', 'high') AS direction)"""
