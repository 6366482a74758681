"""Tests that sketch estimates stay within their stated error bounds of the exact values."""

from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import product

import pytest

from caretime.analytics import queries
from tests.brute_force.jobs import month
from tests.brute_force.layers import group_by
from tests.helpers import collect_rows

pytestmark = pytest.mark.parametrize("dataset", ["larger", "awkward", "empty"])


def approx_estimate(exact):
    return pytest.approx(exact, rel=0.05, abs=2)


def test_source_profile(spark, sources, brute_force, dataset):
    rows = collect_rows(queries.approx_source_profile(spark, sources[dataset]))
    exact = brute_force(dataset).load_csv_export
    assert sorted(rows) == [
        (*row[:4], approx_estimate(row[4])) for row in sorted(exact)
    ]


def test_active_parents(spark, sources, brute_force, dataset):
    entries = [
        entry
        for entry in brute_force(dataset).double_entry
        if entry.parent_id is not None
    ]
    exact = [
        (
            level,
            period,
            len(group),
            approx_estimate(len({entry.parent_id for entry in group})),
        )
        for level, fmt in (
            ("all", "all"),
            ("day", "%Y-%m-%d"),
            ("month", "%Y-%m"),
            ("year", "%Y"),
        )
        for period, group in sorted(
            group_by(entries, lambda e, fmt=fmt: f"{e.day:{fmt}}").items()
        )
    ]
    assert (
        sorted(collect_rows(queries.approx_active_parents(spark, sources[dataset])))
        == exact
    )


def test_length_quantiles(spark, sources, brute_force, dataset):
    months = group_by(
        brute_force(dataset).accepted, lambda agreement: month(agreement.start)
    )
    rows = collect_rows(queries.approx_length_quantiles(spark, sources[dataset]))
    assert sorted(row[:2] for row in rows) == list(
        product(sorted(months), (10, 50, 90, 99))
    )
    for month_start, percentile, count, length in rows:
        lengths = sorted(agreement.seconds for agreement in months[month_start])
        ranks = range(
            bisect_left(lengths, length) + 1, bisect_right(lengths, length) + 1
        )
        assert count == len(lengths)
        assert (
            min(abs(rank - percentile * count / 100) for rank in ranks)
            <= 0.005 * count + 1
        )


def test_frequent_reasons(spark, sources, brute_force, dataset):
    exact = Counter(
        row.reason for row in brute_force(dataset).details if row.reason is not None
    )
    total = exact.total()
    rows = collect_rows(queries.approx_frequent_reasons(spark, sources[dataset]))
    frequent = {reason for reason, count in exact.items() if count >= total / 100}
    assert frequent <= {row[0] for row in rows}
    for reason, estimate, total_rows in rows:
        assert exact[reason] >= total / 200 >= abs(estimate - exact[reason])
        assert total_rows == total
