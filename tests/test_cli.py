"""End-to-end tests for the CLI commands."""

import pytest

from caretime.cli import main
from caretime.layers import tables
from caretime.plans.publish import publication_summary
from caretime.sources.schemas import RAW_HOUSEHOLDS
from caretime.sources.warehouse import Warehouse
from caretime.streaming import agreement_feed, agreements, schedule_feed
from tests.awkward_tables import generate_edge_case_tables
from tests.helpers import assert_same_rows, at, write_stream_file, write_dump


def test_pipeline_end_to_end_with_streaming_and_incremental_update(
    warehouse, tmp_path, brute_force, capsys
):
    expected = brute_force("awkward")

    def run(command, *args):
        assert main([command, warehouse.root, *args]) == 0
        return capsys.readouterr().out

    assert "Malformed records: 0" in run("land", write_dump(tmp_path, expected.raw))
    assert tables.REPORT in run(
        "build", f"warehouse:{warehouse.root}", "--as-of", "2026-01-01"
    )
    assert "Built: nothing" in run("resume")
    assert f"Rebuilt: {tables.HOUSEHOLDS} {tables.SCHEDULE_TIME}" in run(
        "rebuild", RAW_HOUSEHOLDS
    )
    assert "Lou" in run("failures", tables.PARENTS, "relationships_household_id")

    for name, rows in generate_edge_case_tables(seed=1).items():
        write_stream_file(tmp_path, name, rows)
    for stream, table, rows in (
        ("ingest", agreements.INGESTED_AGREEMENTS, expected.stream_bronze_agreements),
        ("reasons", agreements.AGREEMENT_REASONS, expected.stream_agreement_reasons),
        ("alerts", agreements.OVER_GIVEN_ALERTS, expected.stream_over_given_alerts),
        ("transfers", agreement_feed.DAILY_TRANSFERS, expected.stream_daily_transfers),
    ):
        run("stream", str(tmp_path), stream)
        assert_same_rows(tables.drop_audit_columns(warehouse[table]), rows)
    run("stream", str(tmp_path), "occurrences")
    status_df = schedule_feed.refresh_status(warehouse, at("2026-04-01"))
    assert_same_rows(status_df, expected.stream_schedule_refresh)

    assert "updated" in run("update", expected.source_dir)
    run("publish")
    assert_same_rows(
        publication_summary(warehouse), expected.later.publish_checked_report
    )


def test_partial_build_can_be_queried(spark, sources, tmp_path, capsys):
    root = str(tmp_path)
    assert main(["build", root, sources["awkward"], "--up-to", tables.PARENTS]) == 0
    assert tables.HOUSEHOLDS not in Warehouse(spark, root)
    assert main(["query", root, sources["awkward"], "all_parents"]) == 0
    anti_join_sql = "bronze_parents ANTI JOIN result_all_parents USING (parent_id)"
    assert (
        main(["sql", root, f"SELECT count(*) || ' left out' FROM {anti_join_sql}"]) == 0
    )
    assert "3 left out" in capsys.readouterr().out


def test_sql_command_saves_result_without_truncation(warehouse):
    assert (
        main(["sql", warehouse.root, "SELECT repeat(id, 100) AS text FROM range(300)"])
        == 0
    )
    assert_same_rows(warehouse["result_sql"], [(str(n) * 100,) for n in range(300)])


def test_query_command_runs_job_on_warehouse_with_options(warehouse, brute_force):
    expected = brute_force("awkward")

    def run_query(job, *options):
        assert main(["query", warehouse.root, expected.source_dir, job, *options]) == 0
        return warehouse[f"result_{job}"]

    run_query("daily_report", "--as-of", "2026-01-01")
    assert tables.REPORT in warehouse and tables.PARENTS not in warehouse
    assert_same_rows(
        run_query("run_checks", "--as-of", "2026-01-01"), expected.run_checks
    )
    assert tables.PARENTS in warehouse

    occurrences_df = run_query(
        "occurrences_between", "--start", "2025-06-01", "--end", "2025-07-01"
    )
    expected_occurrences = expected.occurrences((at("2025-06-01"), at("2025-07-01")))
    assert_same_rows(occurrences_df.drop("seconds_in_window"), expected_occurrences)
    with pytest.raises(SystemExit, match="takes no zone"):
        run_query("all_parents", "--zone", "UTC")
