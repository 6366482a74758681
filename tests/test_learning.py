"""Evaluate the models against simple baselines and on held-out data."""

from datetime import date, timedelta
from random import Random

import numpy
import pytest
from pyspark.sql.functions import col

from caretime.learning import (
    anomalies,
    forecast,
    patterns,
    queries,
    topics,
    withdrawals,
)
from caretime.snapshot import Snapshot
from caretime.sources.schemas import AGREEMENT_CHANGES
from tests.brute_force.layers import group_by
from tests.helpers import assert_same_rows, at, create_raw_df, collect_rows, settings
from tests.unseen_reasons import UNSEEN_REASONS


def within_cluster_sum_of_squares(groups):
    return sum(
        ((numpy.array(group) - numpy.mean(group, axis=0)) ** 2).sum()
        for group in groups
    )


def roc_auc(scores, labels):
    scores = numpy.array(scores)
    labels = numpy.array(labels)
    return (numpy.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


@pytest.mark.parametrize(
    "job",
    [
        queries.schedule_pattern_clusters,
        queries.withdrawal_risk,
        queries.transfer_forecast,
        queries.reason_topics,
        queries.unusual_household_months,
    ],
)
@pytest.mark.parametrize("dataset", ["awkward", "empty"])
def test_models_handle_edge_case_and_empty_tables(job, dataset, job_rows):
    rows = job_rows(job, dataset)
    assert all(
        numpy.isfinite(value)
        for row in rows
        for value in row
        if isinstance(value, float)
    )
    assert dataset != "empty" or not rows


def test_clusters_have_lower_inertia_than_total_time_quantiles(
    spark, sources, brute_force
):
    rows = collect_rows(queries.schedule_pattern_clusters(spark, sources["larger"]))
    daily_rows = [
        row for row in brute_force("larger").daily_schedule_time if row[0].year == 2025
    ]
    weekday_seconds = {
        parent: [
            sum(row[5] for row in parent_rows if row[0].weekday() == day)
            for day in range(7)
        ]
        for parent, parent_rows in group_by(
            daily_rows, lambda row: row.parent_id
        ).items()
    }
    weekday_counts = numpy.array([52, 52, 53, 52, 52, 52, 52])
    assert {row[0]: row[1] for row in rows} == {
        parent: pytest.approx(tuple(seconds / weekday_counts / 3600))
        for parent, seconds in weekday_seconds.items()
    }

    ranked = enumerate(
        sorted(rows, key=lambda row: (sum(weekday_seconds[row[0]]), row[0]))
    )
    quantile_buckets = group_by(ranked, lambda item: 6 * item[0] // len(rows)).values()
    clusters = group_by(rows, lambda row: row[2])
    assert clusters.keys() <= set(range(6))
    assert within_cluster_sum_of_squares(
        [row[1] for row in group] for group in clusters.values()
    ) < within_cluster_sum_of_squares(
        [row[1] for _, row in bucket] for bucket in quantile_buckets
    )


def test_clustering_separates_weekday_patterns_regardless_of_partitioning(spark):
    daily_rows = [
        (f"p{n}", date(2025, 3, 3 + n % 3 * 2), 40_000.0 + n) for n in range(90)
    ]
    schedule_df = spark.createDataFrame(
        daily_rows, ["parent_id", "report_date", "total_schedule_seconds"]
    )
    rows = collect_rows(patterns.cluster_schedules(schedule_df, 2025))
    for members in group_by(rows, lambda row: row[2]).values():
        assert len({int(row[0][1:]) % 3 for row in members}) == 1
    with settings(spark, {"spark.sql.shuffle.partitions": "13"}):
        assert_same_rows(
            patterns.cluster_schedules(schedule_df.repartition(5), 2025), rows
        )


def test_withdrawal_risk_is_calibrated_and_comparable_to_lead_time_baseline(
    spark, sources, brute_force
):
    ids, withdrawn, risk = zip(
        *collect_rows(queries.withdrawal_risk(spark, sources["larger"]))
    )
    examples = brute_force("larger").withdrawal_examples(at("2026-03-01"))
    assert dict(zip(ids, withdrawn)) == {
        id_: label for id_, (label, _) in examples.items()
    }
    assert abs(numpy.mean(risk) - numpy.mean(withdrawn)) < 0.1
    lead_times = [examples[id_][1] for id_ in ids]
    assert roc_auc(risk, withdrawn) > roc_auc(lead_times, withdrawn) - 0.05


def test_withdrawal_risk_has_no_leakage_from_deletes_after_cutoff(spark, sources):
    changes_df = Snapshot(spark, sources["larger"]).raw(AGREEMENT_CHANGES)
    cutoff = at("2026-03-01")
    censored_df = changes_df.filter(
        (col("op") != "delete") | (col("updated_at") < cutoff)
    )
    full_scores, censored_scores = (
        dict(
            collect_rows(
                withdrawals.score_withdrawals(feed_df, cutoff).drop("withdrawn")
            )
        )
        for feed_df in (changes_df, censored_df)
    )
    assert full_scores == pytest.approx(censored_scores)


def test_forecast_beats_previous_quarter_baseline_without_leakage(
    spark, sources, brute_force
):
    accepted_df = Snapshot(spark, sources["larger"]).accepted
    cutoff = at("2025-10-01")
    rows = collect_rows(forecast.forecast_transfers(accepted_df, cutoff))
    dated_agreements = [
        agreement
        for agreement in brute_force("larger").accepted
        if agreement.created_at
    ]
    quarters = (at("2025-07-01"), cutoff), (cutoff, at("2026-01-01"))
    expected_counts = [
        (
            giver,
            *(
                sum(start <= a.created_at < end for a in agreements)
                for start, end in quarters
            ),
        )
        for giver, agreements in group_by(
            dated_agreements, lambda agreement: agreement.giver
        ).items()
        if min(agreement.created_at for agreement in agreements) < cutoff
    ]
    assert_same_rows([row[:3] for row in rows], expected_counts)
    assert sum(abs(row[3] - row[2]) for row in rows) < sum(
        abs(row[1] - row[2]) for row in rows
    )

    censored_forecast_df = forecast.forecast_transfers(
        accepted_df.filter(col("created_at") < cutoff), cutoff
    )
    assert_same_rows(
        censored_forecast_df.select("from_parent_id", "forecast"),
        [row[::3] for row in rows],
    )


def test_topics_generalize_across_languages_and_to_unseeded_words(spark):
    # Synthetic reasons: "migraine" co-occurs with only one topic, "town" with two.
    corpus = [
        f"Sick with migraine in {name} town" for name in ("Aa", "Bb", "Cc", "Dd", "Ee")
    ]
    corpus += [
        f"Overtime with {name} in town" for name in ("Gg", "Hh", "Ii", "Jj", "Kk")
    ]
    expected = {
        "migraine": "illness",
        "Overtmie": "work",
        "  WORK trip": "work",
        "Überstunden": "work",
        "出張のため": "work",
        "Урок, потом школа": "school",
        "Holiday - sorry, can make up for it after work": "travel",
        "in town with Zz": "other",
        "-": "unspecified",
        "NULL": "unspecified",
    }
    reasons_df = spark.createDataFrame(
        list(zip([*corpus, *expected, None, "-"])), "reason string"
    )
    rows_by_reason = {
        row[0]: row for row in collect_rows(topics.reason_topics(reasons_df))
    }
    assert {reason: rows_by_reason[reason][1] for reason in expected} == expected
    assert rows_by_reason["-"][3] == 2 and None not in rows_by_reason


def test_withdrawal_risk_trains_on_agreements_just_before_cutoff(spark):
    created_at = at("2026-02-28T23:00")
    period = "[2026-04-01,2026-04-02)"
    rows = [
        (n, "insert", f"a{n}", "p", "q", period, created_at, created_at, created_at)
        for n in range(8)
    ]
    rows.append((9, "insert", "new", "p", "q", period, *[at("2026-03-02")] * 3))
    changes_df = create_raw_df(spark, AGREEMENT_CHANGES, rows)
    scored_df = withdrawals.score_withdrawals(changes_df, at("2026-03-01"))
    assert_same_rows(scored_df, [("new", False, 0.1)])


def test_topics_match_stems_in_compounds_and_typos_in_words_of_any_length(spark):
    # These reasons are synthetic.
    long_word = "sick" + "long" * 20
    reasons = [f"{long_word} {n}" for n in range(2)] + [f"flu {n}" for n in range(30)]
    expected = {
        "Kinderkrankenhausbesuch": "illness",
        long_word.replace("sick", "sikc"): "illness",
        "ful": "illness",
        "Holiday: cousin's wedding": "family",
        "flu": "illness",
        "cat": "other",
    }
    reasons_df = spark.createDataFrame(
        zip([*reasons, *expected, "car", "car!"]), "reason string"
    )
    topic_by_reason = dict(
        collect_rows(topics.reason_topics(reasons_df).select("reason", "topic"))
    )
    assert {reason: topic_by_reason[reason] for reason in expected} == expected


def test_topic_precision_and_recall_on_unseen_reasons(spark):
    labels = {
        reason: topic for topic, reasons in UNSEEN_REASONS.items() for reason in reasons
    }
    reasons_df = spark.createDataFrame(list(zip(labels)), "reason string")
    predictions = collect_rows(
        topics.reason_topics(reasons_df).filter("topic != 'other'")
    )
    n_correct = sum(labels[reason] == topic for reason, topic, *_ in predictions)
    assert n_correct >= 0.6 * len(labels) and n_correct >= 0.85 * len(predictions)


def test_detects_anomalous_months_against_per_household_baseline(spark):
    rng, rows = Random(6), []
    injected_anomalies = {
        ("h3", date(2024, 5, 1)): ("busy", "high"),
        ("h4", date(2024, 8, 1)): ("no days", "low"),
        ("h5", date(2025, 3, 1)): ("six days", "low"),
        ("h6", date(2025, 6, 1)): ("reversed", "high"),
        ("h7", date(2025, 12, 1)): ("no days", "low"),
        ("h8", date(2025, 2, 1)): ("short", "low"),
    }
    for household_index in range(12):
        household = f"h{household_index}"
        rows.append(
            (household, f"{household}a", date(2015, 12, 24), 1, 0, 0, 86_400, 24)
        )
        for day in (date(2024, 1, 1) + timedelta(days=n) for n in range(731)):
            anomaly_type, _ = injected_anomalies.get(
                (household, day.replace(day=1)), (None, None)
            )
            has_transfer = rng.random() < (
                0.9 if household_index == 0 or anomaly_type == "busy" else 0.1
            )
            hours = 2 if anomaly_type == "short" else rng.randint(18, 24)
            parent = (
                household + "ab"[(day.weekday() > 4) != (anomaly_type == "reversed")]
            )
            if anomaly_type != "no days" and (
                anomaly_type != "six days" or day.day <= 6
            ):
                metrics = 1, int(has_transfer), has_transfer * 7200, hours * 3600, hours
                rows.append((household, parent, day, *metrics))
    report_df = spark.createDataFrame(
        rows,
        """household_id string, parent_id string, report_date date, num_schedule_blocks int,
           num_additional_agreements int, additional_time_seconds int, net_time_seconds int,
           net_time_hours int""",
    )
    scored_df = anomalies.score_household_months(report_df, before=date(2026, 1, 1))
    assert scored_df.count() == 12 * 121
    flagged_df = scored_df.filter("is_unusual").select(
        "household_id", "month", "direction"
    )
    assert_same_rows(
        flagged_df,
        [(*key, direction) for key, (_, direction) in injected_anomalies.items()],
    )
