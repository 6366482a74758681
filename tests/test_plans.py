"""Tests for the warehouse state after batch jobs, including interrupted runs and reruns."""

import json
import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, raise_error, year

from caretime.analytics.statements import compute_monthly_totals
from caretime.cli import main
from caretime.layers import gold, tables
from caretime.layers.storing import load
from caretime.plans import (
    build,
    checking,
    current_agreements,
    erasure,
    incremental,
    publish,
)
from caretime.plans.backfill import backfill_month
from caretime.plans.inventory import profile_catalog, summarize_rebuild
from caretime.snapshot import DEFAULT_AS_OF, Snapshot
from caretime.sources.raw import MissingColumnError
from caretime.sources.schemas import (
    AGREEMENT_CHANGES,
    HOUSEHOLD_CHANGES,
    PARENT_CHANGES,
    RAW_DETAILS,
    SCHEDULE_CHANGES,
)
from caretime.sources.warehouse import Warehouse
from tests.brute_force.jobs import ReferenceJobs
from tests.brute_force.layers import group_by
from tests.helpers import (
    assert_same_rows,
    at,
    create_raw_df,
    collect_rows,
    write_sources,
)


@pytest.fixture(scope="module")
def original(spark, sources, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("built")))
    build.build(warehouse, sources["awkward"], DEFAULT_AS_OF)
    return warehouse


@pytest.fixture
def built(spark, original, tmp_path):
    return Warehouse(spark, str(shutil.copytree(original.root, tmp_path / "copy")))


@pytest.fixture
def data(spark, sources):
    return Snapshot(spark, sources["awkward"])


@pytest.fixture
def expected(brute_force):
    return brute_force("awkward")


def assert_warehouse_matches(warehouse, expected):
    for table, rows in expected.stored.items():
        assert_same_rows(load(warehouse, table), rows)
    rejects = (
        warehouse[tables.REJECTED_CALENDARS].groupBy("parent_id", "reason").count()
    )
    assert_same_rows(rejects, expected.schedule_rejects)


def folders(warehouse):
    return {table: warehouse.folders(table) for table in build.TABLES}


def stop(*_):
    raise InterruptedError


def test_build_writes_all_tables_with_audit_columns(original, expected):
    assert_warehouse_matches(original, expected)
    for table in set(build.TABLES) - {tables.SCHEDULE_DATES}:
        audit_df = original[table].select(
            tables.LAYER, col(tables.LOADED_AT).isNotNull()
        )
        assert collect_rows(audit_df.distinct()) == [(table.split("_")[0], True)]
    assert tables.LAYER not in original[tables.SCHEDULE_DATES].columns


def test_missing_column_fails_build_before_any_table_is_replaced(built, tmp_path):
    before = folders(built)
    source = write_sources(tmp_path, {})
    shutil.copy(tmp_path / "raw_parents.parquet", tmp_path / f"{RAW_DETAILS}.parquet")
    with pytest.raises(MissingColumnError):
        build.build(built, source, DEFAULT_AS_OF)
    assert folders(built) == before


def test_audit_columns_accept_explicit_load_time(spark):
    df = tables.with_audit_columns(spark.range(1), "bronze", loaded_at=at("2025-05-05"))
    assert collect_rows(df) == [(0, at("2025-05-05"), "bronze")]


@pytest.mark.parametrize(
    "table, key",
    [
        (tables.SCHEDULE_DATES, lambda row: row[:2]),
        (tables.SCHEDULE_TIME, lambda row: (-row[0].toordinal(), row[3], row[1])),
        (tables.ADDITIONAL_TIME, lambda row: (-row[0].toordinal(), row[1] or "")),
        (tables.REPORT, lambda row: (-row[0].toordinal(), row[3], row[1])),
    ],
)
def test_ordered_load_returns_sorted_rows(original, expected, table, key):
    rows = collect_rows(load(original, table, ordered=True))
    assert list(map(key, rows)) == sorted(map(key, expected.stored[table]))
    assert_same_rows(rows, expected.stored[table])


def test_monthly_totals_reconcile_with_daily_report(original, expected):
    months = group_by(expected.daily_report, lambda row: row[0].replace(day=1))
    metrics = {
        month: [(1, r[10], abs(r[8]), r[12]) for r in months[month]] for month in months
    }
    totals = [(month, *map(sum, zip(*rows))) for month, rows in metrics.items()]
    assert_same_rows(compute_monthly_totals(original[tables.REPORT]), totals)


def test_rebuild_summary_counts_duplicates_and_distinguishes_null_positions(
    spark, warehouse
):
    old, new = (
        spark.createDataFrame(rows, "a string, b string")
        for rows in ([("x", None), ("y", "y")], [(None, "x"), (None, "x"), ("y", "y")])
    )
    warehouse.replace("changed", new)
    warehouse.replace("same", old)
    summary = summarize_rebuild({"changed": old, "same": old}, warehouse, ["changed"])
    assert_same_rows(
        summary, [("changed", "rebuilt", 2, 3, 1), ("same", "kept", 2, 2, 0)]
    )


def test_resume_preserves_completed_tables_and_horizon(
    spark, built, sources, monkeypatch, caplog
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(gold, "daily_report", stop)
        build.build(built, sources["awkward"], at("2016-01-01"))
    assert "calendar(s) for reason 'structure'" in caplog.text
    before = folders(built)
    assert build.resume_build(Warehouse(spark, built.root)) == [tables.REPORT]
    assert [
        name for name, after in folders(built).items() if after != before[name]
    ] == [tables.REPORT]
    assert built[tables.REPORT].agg(F.max(year("report_date"))).first()[0] == 2025
    assert build.resume_build(built) == []


def test_only_tables_downstream_of_changed_source_are_rebuilt(spark, built, expected):
    before = folders(built)
    details = expected.details[::2]
    rebuilt = build.rebuild_downstream(
        built, RAW_DETAILS, create_raw_df(spark, RAW_DETAILS, details)
    )
    assert rebuilt == [tables.DETAILS, tables.ADDITIONAL_TIME, tables.REPORT]
    assert [
        table for table, after in folders(built).items() if after != before[table]
    ] == rebuilt
    assert_warehouse_matches(built, ReferenceJobs(expected.source_dir, details=details))


def test_out_of_order_changes_match_full_refresh(built, data, expected):
    feeds = data.raw(AGREEMENT_CHANGES), data.raw(SCHEDULE_CHANGES)
    for predicate in ("change_id % 2 = 1", "change_id % 2 = 0"):
        incremental.update_report(built, *(feed.filter(predicate) for feed in feeds))
    assert incremental.update_report(built, *feeds).isEmpty()
    assert main(["compact", built.root, tables.REPORT]) == 0
    assert len(built.folders(tables.REPORT)) == 1
    assert_warehouse_matches(built, expected.later)


def test_single_change_reads_only_affected_month_partitions(spark, built):
    for table in (tables.SCHEDULE_TIME, tables.ADDITIONAL_TIME, tables.REPORT):
        for file in Path(*built.folders(table)).glob("*/*.parquet"):
            if not file.parent.name.endswith("2025-10-01"):
                file.write_text("Deliberately corrupted for the test.")
    changed_at = at("2026-01-05")
    period = "[2025-10-09 10:00:00,2025-10-09 11:00:00)"
    inserted = (
        1,
        "insert",
        "new",
        "p1",
        "p2",
        period,
        changed_at,
        changed_at,
        changed_at,
    )
    change = create_raw_df(spark, AGREEMENT_CHANGES, [inserted])
    restated = incremental.update_report(
        built, change, create_raw_df(spark, SCHEDULE_CHANGES, [])
    )
    deltas = restated.selectExpr("parent_id", "new_net_seconds - old_net_seconds")
    assert_same_rows(deltas, [("p1", -3600), ("p2", 3600)])


def test_advancing_horizon_incrementally_matches_full_refresh(built, expected):
    incremental.advance_horizon(built, at("2031-05-05"))
    assert main(["advance", built.root, "--as-of", "2035-10-12T06:00"]) == 0
    assert incremental.advance_horizon(built, at("2035-10-12T06:00")).isEmpty()
    assert_warehouse_matches(built, expected.as_of(at("2035-10-12T06:00")))


def test_out_of_order_member_changes_match_full_refresh(built, data, expected):
    feeds = data.raw(PARENT_CHANGES), data.raw(HOUSEHOLD_CHANGES)
    incremental.merge_member_changes(
        built, *(feed.filter("change_id % 2 = 1") for feed in feeds)
    )
    assert main(["members", built.root, data.source_dir]) == 0
    assert incremental.merge_member_changes(built, *feeds).isEmpty()
    assert_warehouse_matches(built, expected.with_later_members)


def test_erasure_reports_prior_versions_and_leaves_no_intermediate_ones(
    built, data, expected
):
    prior_folders = {str(folder) for folder in Path(built.root).glob("[bsgq]*/*")}
    prior_folders -= set(built.folders(tables.HOUSEHOLDS))
    deleted_parents = erasure.get_deleted_parents(data.raw(PARENT_CHANGES))
    for _ in range(2):
        assert set(erasure.erase_parents(built, deleted_parents)) == prior_folders
    assert len(list(Path(built.root).glob("[bsgq]*/*"))) == 2 * len(prior_folders) + 1
    assert_warehouse_matches(built, expected.after_erasure)


def test_interrupted_update_rolls_back_and_can_be_retried(
    built, data, expected, monkeypatch
):
    before = folders(built)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(gold, "report_rows", stop)
        incremental.merge_schedule_changes(built, data.raw(SCHEDULE_CHANGES))
    assert folders(built) == before
    incremental.merge_schedule_changes(built, data.raw(SCHEDULE_CHANGES))
    assert_warehouse_matches(
        built, ReferenceJobs(expected.source_dir, schedules=expected.later.schedules)
    )


def test_replaying_old_batches_does_not_restore_deleted_rows(warehouse, data, expected):
    changes = data.raw(AGREEMENT_CHANGES)
    current_agreements.initialize(warehouse, data.agreements)
    current_agreements.merge_batch(warehouse, changes)
    assert current_agreements.merge_batch(
        warehouse, changes.filter("op != 'delete'")
    ).isEmpty()
    stored = warehouse[current_agreements.CURRENT_AGREEMENTS]
    assert_same_rows(stored, expected.merge_agreement_changes)


def test_backfill_writes_one_month_and_is_idempotent(built, data, expected):
    built.replace(
        tables.REPORT,
        built[tables.REPORT].filter("day(report_date) = 1"),
        "report_date",
    )
    backfill_month(built, data, date(2025, 10, 17))
    assert main(["backfill", built.root, data.source_dir, "2025-10"]) == 0
    partitions = Path(built.folders(tables.REPORT)[-1]).glob("*=*")
    assert [folder.name[-10:] for folder in partitions] == ["2025-10-01"]
    expected_rows = [
        row
        for row in expected.daily_report
        if row[0].day == 1 or f"{row[0]:%y%m}" == "2510"
    ]
    assert_same_rows(load(built, tables.REPORT), expected_rows)
    with pytest.raises(ValueError, match="undo the backfill of 2025-10"):
        main(["update", built.root, data.source_dir])


def test_every_row_is_published_or_quarantined_and_failure_preserves_both_tables(
    built, expected
):
    report = load(built, tables.REPORT)
    publish.validate_and_publish(built, report)
    failing_report = report.withColumn(
        "net_time_seconds", raise_error("lost").cast("double")
    )
    with pytest.raises(PySparkException):
        publish.validate_and_publish(built, failing_report)

    quarantined = built[publish.QUARANTINED_REPORT]
    combined = built[publish.PUBLISHED_REPORT].union(quarantined.drop("failed_checks"))
    assert_same_rows(combined, expected.daily_report)
    assert {
        name for (name,) in collect_rows(quarantined.select(explode("failed_checks")))
    } == {
        "not_null_parent_name",
        "not_null_household_name",
        "accepted_range_schedule_time_hours",
        "accepted_range_net_time_hours",
    }


def test_export_overwrites_previous_output_with_one_line_per_document(
    built, expected, capsys
):
    publish.export_documents(built, built[tables.REPORT])
    assert main(["export", built.root]) == 0
    files = Path(capsys.readouterr().out.strip()).glob("*.json")
    documents = [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]
    assert len(documents) == len(list(expected.export_parent_documents))


def test_check_command_fails_on_errors_and_failing_rows_are_queryable(built, expected):
    assert main(["check", built.root]) == 1
    assert built[checking.CHECK_RESULTS].count() == 102
    failures = checking.failing_rows(built, tables.ADDITIONAL_TIME, "over_given")
    assert_same_rows(failures, expected.over_given)


def test_stored_failures_are_complete_and_overwrite_previous_run(built, expected):
    checking.store_failures(built)
    records = collect_rows(checking.count_failures_by_record(built))
    per_check = group_by(records, lambda record: record[:2])
    results = expected.source_checks + expected.bronze_checks + expected.silver_checks
    results += expected.gold_checks
    results += [(tables.ADDITIONAL_TIME, "over_given", len(expected.over_given))]
    assert_same_rows(
        [
            (*check, sum(record[4] for record in group))
            for check, group in per_check.items()
        ],
        [result[:3] for result in results if result[2]],
    )
    over_given = [
        record[2:4] for record in per_check[tables.ADDITIONAL_TIME, "over_given"]
    ]
    assert_same_rows(over_given, [row[:2] for row in expected.over_given])
    assert (tables.PARENTS, "not_null_parent_name", "p5", None, 1) in records

    household_fk_check = (tables.PARENTS, "relationships_household_id")
    stored = tables.drop_audit_columns(
        checking.load_failures(built, *household_fk_check)
    )
    assert_same_rows(
        stored, [row for row in expected.parents if row.household_id == "gone"]
    )
    built.replace(
        tables.PARENTS, built[tables.PARENTS].filter("household_id != 'gone'")
    )
    checking.store_failures(built)
    assert checking.load_failures(built, *household_fk_check).isEmpty()


def test_all_tables_are_readable_via_catalog_in_another_session(spark, built, expected):
    assert main(["catalog", built.root, "care"]) == 0
    profile = profile_catalog(spark.newSession(), "care", build.TABLES)
    assert_same_rows(
        profile.select("table_name", "n_rows", "n_null"),
        [
            (table, len(column), column.count(None))
            for table, rows in expected.stored.items()
            for column in zip(*rows)
        ],
    )
