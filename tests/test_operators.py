from datetime import date, timedelta
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from caretime.operators.containment import find_latest_containing
from caretime.operators.graph import connected_components, resolve_roots
from caretime.operators.ledger import double_entry
from caretime.operators.periods import daily_overlap, split_by_month
from caretime.operators.running import with_running_aggregates
from caretime.operators.timeline import (
    merge_intervals,
    merge_across_months,
    with_previous_interval,
)
from tests.brute_force.jobs import merge_periods
from tests.helpers import assert_same_rows, at, settings

PERIODS_SCHEMA = "key string, start_at timestamp, end_at timestamp"


def test_transfer_across_year_boundary_creates_daily_entries_for_both_parents(spark):
    transfer_df = spark.createDataFrame(
        [("a", at("2025-12-31T22"), at("2026-01-02"))], PERIODS_SCHEMA
    )
    daily_df = daily_overlap(
        transfer_df.withColumn("other", lit("b")), "start_at", "end_at"
    )
    assert_same_rows(
        double_entry(daily_df, "key", "other").select(
            "report_date", "parent_id", "signed_seconds"
        ),
        [
            (date(2025, 12, 31), "a", -7_200),
            (date(2025, 12, 31), "b", 7_200),
            (date(2026, 1, 1), "a", -86_400),
            (date(2026, 1, 1), "b", 86_400),
        ],
    )


def test_merges_intervals_across_multiple_months(spark):
    rng, periods = Random(1), []
    for _ in range(400):
        start = at("2023-12-01") + timedelta(days=rng.randrange(900))
        duration = timedelta(days=rng.choice([-1, 0] + [1, 2, 5] * 5 + [100]))
        periods.append(
            (rng.choice(["hot", "hot", "cold", None]), start, start + duration)
        )
    merged_df = merge_intervals(
        split_by_month(spark.createDataFrame(periods, PERIODS_SCHEMA)), ["key"]
    )
    expected = [
        (key, *interval)
        for key in ("hot", "cold", None)
        for interval in merge_periods(
            (start, end) for k, start, end in periods if k == key and start < end
        )
    ]
    assert_same_rows(merge_across_months(merged_df, ["key"]), expected)


def test_finds_previous_interval_across_multi_month_gaps(spark):
    starts = [
        at(f"2025-{day}")
        for day in ("01-01", "01-05", "01-09", "04-02", "07-01", "07-03")
    ]
    periods_df = spark.createDataFrame(
        [("k", s, s + timedelta(days=1)) for s in starts], PERIODS_SCHEMA
    )
    result_df = with_previous_interval(split_by_month(periods_df), ["key"], "start_at")
    assert_same_rows(
        result_df.select("start_at", "previous.start_at"), zip(starts, [None, *starts])
    )


def test_running_aggregates_for_key_spanning_multiple_partitions(spark):
    rng = Random(2)
    keys = ["hot"] * 12 + ["a", "z", None]
    rows = [
        (rng.choice(keys), n, rng.choice([None, *range(-9, 9)])) for n in range(300)
    ]
    with settings(spark, {"spark.sql.shuffle.partitions": "11"}):
        result_df = with_running_aggregates(
            spark.createDataFrame(rows, "key string, place int, value int"),
            ["key"],
            ["place"],
            before={"total": ("sum", col("value")), "most": ("max", col("value"))},
            after={"least": ("min", col("value"))},
        )

    def build_expected_row(key, position, value):
        key_rows = [(p, v) for k, p, v in rows if k == key and v is not None]
        preceding = [v for p, v in key_rows if p < position]
        following = [v for p, v in key_rows if p > position]
        return (
            key,
            position,
            value,
            sum(preceding),
            max(preceding, default=None),
            min(following, default=None),
        )

    assert_same_rows(result_df, [build_expected_row(*row) for row in rows])


def test_resolves_root_of_long_chain(spark):
    edges_df = spark.range(1, 300).selectExpr("id AS node", "id - 1 AS target")
    assert_same_rows(
        resolve_roots(edges_df), [(node, 0, node) for node in range(1, 300)]
    )


def test_connected_components_of_shuffled_path_and_star_with_max_id_hub(spark):
    path = Random(3).sample(range(120), 120)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(200, 260)),
        (500, 500),
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges * 2, "a int, b int")),
        [(node, 0) for node in range(1, 120)]
        + [(node, 200) for node in (999, *range(201, 260))],
    )


@pytest.mark.parametrize("n_seekers, n_holders", [(200, 200), (3000, 40), (5, 3000)])
def test_containment_join_matches_brute_force_on_skewed_data(
    spark, n_seekers, n_holders
):
    rng = Random(4)

    def generate_period(period_id):
        start = at("2025-03-01") + timedelta(
            seconds=rng.choice([0, 1, 3600, 86_399, 86_400])
        )
        start += timedelta(days=rng.choice([0, 0, 0, 1, 9]))
        end = start + timedelta(
            seconds=rng.choice([1, 2, 3600, 86_400, 2**20 - 1, 2**20])
        )
        recorded_at = at("2025-01-01") + timedelta(microseconds=rng.randrange(30))
        return (
            f"{period_id}",
            rng.choice(["hot"] * 5 + ["cold"]),
            start,
            end,
            recorded_at,
        )

    def find_containing_id(probe):
        matches = [
            c for c in sorted(candidates) if c[1] == probe[1] and c[4] < probe[4]
        ]
        matches = [c for c in matches if c[2] <= probe[2] and probe[3] <= c[3]]
        return max(matches, key=lambda candidate: candidate[4], default=[None])[0]

    probes = list(map(generate_period, range(n_seekers)))
    candidates = list(map(generate_period, range(n_holders)))
    input_dfs = (
        spark.createDataFrame(
            rows, f"id string, {PERIODS_SCHEMA}, recorded_at timestamp"
        )
        for rows in (probes, candidates)
    )
    assert_same_rows(
        find_latest_containing(*input_dfs),
        [(p[0], find_containing_id(p)) for p in probes if find_containing_id(p)],
    )
