"""Tests for the physical plan properties that let the jobs scale to large, skewed data."""

import math
import re

import pytest
from pyspark.sql import functions as F

from caretime.analytics import care, trading
from caretime.layers import gold
from caretime.layers.queries import bronze_parents
from caretime.operators import joins
from caretime.quality.validation import classify_agreements
from caretime.session import repartition_evenly
from caretime.snapshot import Snapshot
from caretime.sources.layout import MONTH
from tests.helpers import get_executed_plan, settings

# Disable adaptive broadcast joins and lower the partition skew threshold to a few kilobytes.
LARGE_SCALE_CONF = {
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


def get_final_plan(df):
    df.collect()
    return get_executed_plan(df).split("== Initial Plan ==")[0]


@pytest.fixture(scope="module")
def data(spark, sources):
    return Snapshot(spark, sources["sample"])


def test_report_pipeline_has_no_python_udfs_cross_joins_or_auto_broadcasts(data):
    for df in (data.schedule_time, data.report):
        assert not re.search(
            "Python|Pandas|Cartesian|NestedLoop", get_executed_plan(df)
        )
    assert "Broadcast" not in get_executed_plan(data.schedule_time)


def test_report_broadcasts_date_spine_only_within_limit(
    spark, sources, data, monkeypatch
):
    monkeypatch.setattr(joins, "_MAX_BROADCAST_KEYS", 10)
    shuffled = Snapshot(spark, sources["sample"]).report
    assert "Broadcast" not in get_executed_plan(shuffled)
    assert shuffled.count() == data.members.count() * data.spine.count()


def test_report_rows_are_generated_after_last_shuffle(data):
    plan = get_executed_plan(data.report)
    assert plan.index("BroadcastHashJoin") < plan.index("Exchange")


def test_month_partitioned_write_does_not_sort_report_rows(spark, data, tmp_path):
    empty_df = data.report_by_month.limit(0)
    empty_df.write.saveAsTable("by_month", partitionBy=MONTH, path=str(tmp_path))
    explain_sql = "EXPLAIN INSERT INTO by_month SELECT * FROM {rows}"
    [plan] = spark.sql(explain_sql, rows=data.report_by_month).first()
    assert (
        plan.index("WriteFiles") < plan.index("BroadcastHashJoin") < plan.index("Sort")
    )


def test_report_partition_count_scales_with_row_count(spark, sources, monkeypatch):
    monkeypatch.setattr(gold, "_REPORT_ROWS_PER_TASK", 2000)
    report = Snapshot(spark, sources["sample"]).report
    assert report.rdd.getNumPartitions() == math.ceil(report.count() / 2000)


def test_disjoint_stays_on_same_day_are_not_joined(spark):
    def create_stays(ids, seconds):
        bounds = "timestamp_seconds(2 * id)", f"timestamp_seconds(2 * id + {seconds})"
        return ids.selectExpr(f"{seconds} + id % 2", *bounds).toDF(
            "parent_id", "start_at", "end_at"
        )

    blocks = create_stays(spark.range(40_000), 1).union(
        create_stays(spark.range(1), 10)
    )
    parents = spark.range(20).selectExpr("id AS parent_id", "'h' AS household_id")
    conflicts = care.find_schedule_conflicts(blocks, parents)
    join_node = next(
        line for line in get_executed_plan(conflicts).splitlines() if "Join" in line
    )
    assert "number#" in join_node and join_node.endswith("Inner")
    assert conflicts.count() == 5


def test_job_leaves_session_config_unchanged(spark, sources):
    session = spark.newSession()
    before = session.conf.getAll
    bronze_parents(session, sources["sample"]).count()
    assert session.conf.getAll == before


def test_expansion_prunes_columns_and_repartitions_calendars_then_rules(data):
    plan = get_executed_plan(data.occurrences)
    assert "ReadSchema: struct<parent_id:string,calendar:string>" in plan
    assert (plan.count("Exchange"), plan.count("Exchange RoundRobin")) == (3, 2)


def test_repartitioning_large_scan_does_not_reduce_partition_count(spark, data):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        scan = data.schedules.select("calendar")
        assert (
            repartition_evenly(scan).rdd.getNumPartitions()
            >= scan.rdd.getNumPartitions()
            > 16
        )


def test_timeline_window_partitions_do_not_span_full_key_history(data):
    for df in (
        care.merge_blocks_into_stays(data.occurrences),
        care.find_coverage_gaps(data.occurrences, data.parents),
        care.find_handovers(data.occurrences, data.accepted, data.parents),
    ):
        windows = re.findall(r"windowspecdefinition\((.*?) ASC", get_executed_plan(df))
        assert windows and all(
            re.search("month#|_inside#", window) for window in windows
        )


def test_top_reasons_apply_group_limit_before_shuffle(data):
    plan = get_executed_plan(trading.get_top_reasons(data.accepted, data.details))
    assert re.search("WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize("limit, is_broadcast", [(3, True), (2, False)])
def test_keys_are_broadcast_only_within_limit(
    warehouse, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(joins, "_MAX_BROADCAST_KEYS", limit)
    table = warehouse.spark.range(10)
    keys = warehouse.spark.range(3)
    warehouse.replace("t", table)
    warehouse.upsert("t", keys.where("id = 0"), keys)
    for df, n_rows in ((joins.filter_by_keys(table, keys), 3), (warehouse["t"], 8)):
        assert (
            "Exchange hashpartitioning" not in get_executed_plan(df)
        ) == is_broadcast
        assert df.count() == n_rows


def test_group_aggregates_use_skew_join_for_hot_key(spark):
    df = spark.range(0, 30_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "hash(id) AS x"
    )
    with settings(spark, LARGE_SCALE_CONF):
        totals = joins.with_group_aggregates(df, ["key"], total=F.sum("x"))
        assert "skew=true" in get_final_plan(totals)


def test_parent_lookups_use_skew_joins_for_hot_giver_and_receiver_keys(spark):
    agreements = spark.range(30_000).selectExpr(
        "md5(string(id)) AS agreement_id",
        "IF(id % 3 = 0, 0, id) AS from_parent_id",
        "IF(id % 3 = 1, 1, id) AS to_parent_id",
        "'' AS during",
        *(
            f"timestamp_seconds(id) AS {name}"
            for name in ("start_time", "end_time", "created_at")
        ),
    )
    parents = spark.range(30_000).selectExpr("id AS parent_id", "id AS household_id")
    with settings(spark, LARGE_SCALE_CONF):
        assert (
            get_final_plan(classify_agreements(agreements, parents)).count("skew=true")
            == 2
        )
