"""Grouping parents by the weekly shape of their schedule, with k-means.

MLlib's k-means samples its first centres per partition, so its groups change with the layout of
the data. Here the starts follow from the data alone and all sums are whole seconds, which makes the
groups the same on any cluster. A pass is one aggregation that returns a row per start and centre.
"""

import json
from collections import Counter, defaultdict
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, from_json, lit, posexplode, xxhash64

from caretime.functions.clock import SECONDS_PER_HOUR
from caretime.operators.running import with_running_aggregates
from caretime.session import materialize

Centroids = list[list[float]]

_WEEKDAY_SECONDS = [f"seconds_{weekday}" for weekday in range(7)]


def cluster_schedules(
    schedule_time: DataFrame, year: int, k: int = 6, starts: int = 4
) -> DataFrame:
    """Each parent's mean hours per weekday in ``year``, Monday first, and one of ``k`` clusters.

    One start ranks the parents by total time and cuts them into ``k`` equal bands; as no pass makes
    a grouping worse, the result is at least as tight as those bands. The others start from parents
    picked by hash. The search ends when no start gains a thousandth.
    """
    divisors = [SECONDS_PER_HOUR * count for count in _count_weekdays(year)]
    profiles = materialize(_build_weekday_profiles(schedule_time, year, divisors))
    n_parents, squares = profiles.selectExpr(
        "count(*)",
        "sum(bigint(aggregate(profile, 0D, (sum, x) -> sum + x * x) * 1e4)) / 1e4",
    ).first()
    if not n_parents:
        return profiles.select("parent_id", "profile", lit(0).alias("cluster"))

    banded, _ = _compute_centroids(
        _assign_quantile_clusters(profiles, n_parents, k), divisors
    )
    picks = (
        profiles.orderBy(xxhash64("parent_id"), "parent_id")
        .limit(k * (starts - 1))
        .collect()
    )
    picked = [row.profile for row in picks]
    candidates = banded + [
        picked[first : first + k] for first in range(0, len(picked), k)
    ]

    costs = [float("inf")] * len(candidates)
    while True:
        every_start = posexplode(_array_literal(candidates, depth=3)).alias(
            "start", "centres"
        )
        assigned = profiles.select("*", every_start).withColumn(
            "cluster", _nearest_centroid()
        )
        candidates, explained = _compute_centroids(assigned, divisors)
        previous, costs = costs, [squares - part for part in explained]
        if all(old - new <= abs(new) / 1000 for old, new in zip(previous, costs)):
            break

    best = _array_literal(candidates[costs.index(min(costs))], depth=2)
    assigned = profiles.withColumn("centres", best).withColumn(
        "cluster", _nearest_centroid()
    )
    return assigned.select("parent_id", "profile", "cluster")


def _count_weekdays(year: int) -> list[int]:
    days = range(date(year, 1, 1).toordinal(), date(year, 12, 31).toordinal() + 1)
    counts = Counter(date.fromordinal(day).weekday() for day in days)
    return [counts[weekday] for weekday in range(7)]


def _build_weekday_profiles(
    schedule_time: DataFrame, year: int, divisors: list[int]
) -> DataFrame:
    sums = (
        expr(f"sum(IF(weekday(report_date) = {day}, total_schedule_seconds, 0))")
        .cast("long")
        .alias(name)
        for day, name in enumerate(_WEEKDAY_SECONDS)
    )
    hours = (col(name) / divisor for name, divisor in zip(_WEEKDAY_SECONDS, divisors))
    in_year = schedule_time.filter(F.year("report_date") == year)
    return in_year.groupBy("parent_id").agg(*sums).withColumn("profile", array(*hours))


def _assign_quantile_clusters(profiles: DataFrame, n_parents: int, k: int) -> DataFrame:
    totals = profiles.selectExpr(
        "*", "0 AS start", f"{' + '.join(_WEEKDAY_SECONDS)} AS total"
    )
    ranked = with_running_aggregates(
        totals, ["start"], ["total", "parent_id"], {"rank": ("sum", lit(1))}
    )
    return ranked.withColumn("cluster", expr(f"{k} * rank DIV {n_parents}"))


def _compute_centroids(
    assigned: DataFrame, divisors: list[int]
) -> tuple[list[Centroids], list[float]]:
    """Per start, its clusters' means and how much of the sum of squares they account for."""
    sums = assigned.groupBy("start", "cluster").agg(
        F.count("*"), *map(F.sum, _WEEKDAY_SECONDS)
    )
    centres = defaultdict(list)
    explained = defaultdict(float)
    for start, _, size, *seconds in sorted(sums.collect()):
        mean = [total / divisor / size for total, divisor in zip(seconds, divisors)]
        centres[start].append(mean)
        explained[start] += size * sum(hours * hours for hours in mean)
    return list(centres.values()), list(explained.values())


def _array_literal(numbers: list, depth: int) -> Column:
    return from_json(lit(json.dumps(numbers)), f"{'array<' * depth}double{'>' * depth}")


def _nearest_centroid() -> Column:
    squares = "zip_with(profile, centre, (a, b) -> (a - b) * (a - b))"
    distance = f"aggregate({squares}, 0D, (sum, x) -> sum + x)"
    return expr(
        f"array_min(transform(centres, (centre, i) -> struct({distance}, i AS i))).i"
    )
