from datetime import datetime

import pytest

from caretime.sources.csv_dump import MALFORMED_RECORDS, control_totals, land_dump
from caretime.sources.raw import MissingColumnError, conform_to_schema, read_raw
from caretime.sources.schemas import RAW_HOUSEHOLDS, RAW_TABLES
from tests.helpers import assert_same_rows, at, collect_rows, write_dump


def test_read_fails_on_missing_column(spark, tmp_path):
    spark.sql("SELECT 'h' AS id").write.parquet(
        str(tmp_path / f"{RAW_HOUSEHOLDS}.parquet")
    )
    with pytest.raises(MissingColumnError, match="name, created_at, updated_at"):
        read_raw(spark, str(tmp_path), RAW_HOUSEHOLDS)


def test_columns_are_matched_by_name_and_ntz_timestamps_are_utc(spark):
    df = spark.createDataFrame(
        [(None, datetime(2025, 9, 28, 3), "extra", "Berg", "h")],
        "updated_at timestamp, created_at timestamp_ntz, note string, NAME string, id string",
    )
    assert collect_rows(conform_to_schema(df, RAW_HOUSEHOLDS)) == [
        ("h", "Berg", at("2025-09-28T03"), None)
    ]


def test_raw_tables_can_be_read_from_catalog(spark, sources):
    households = read_raw(spark, sources["awkward"], RAW_HOUSEHOLDS)
    households.createOrReplaceGlobalTempView(RAW_HOUSEHOLDS)
    assert_same_rows(read_raw(spark, "catalog:global_temp", RAW_HOUSEHOLDS), households)


@pytest.mark.parametrize(
    "dataset, line_end", [("awkward", "\n"), ("awkward", "\r\n"), ("empty", "\n")]
)
def test_csv_dump_is_ingested_unchanged(
    spark, warehouse, tmp_path, brute_force, dataset, line_end
):
    expected = brute_force(dataset)
    assert (
        land_dump(warehouse, write_dump(tmp_path, expected.raw, line_end), line_end)
        == 0
    )
    ingested = {
        name: read_raw(spark, f"warehouse:{warehouse.root}", name)
        for name in RAW_TABLES
    }
    for name, df in ingested.items():
        assert_same_rows(df, expected.raw[name])
    assert_same_rows(control_totals(ingested), expected.load_csv_export)


def test_malformed_records_are_quarantined(warehouse, tmp_path):
    # Synthetic records, deliberately malformed for this test.
    malformed = [
        ("h2", "Bad time", "soon", None),
        ("h3", "Too short"),
        ("h4", "", None, None, "x"),
    ]
    dump = write_dump(
        tmp_path, {RAW_HOUSEHOLDS: [("h1", "Fine", None, None), *malformed]}
    )
    assert land_dump(warehouse, dump) == 3
    assert collect_rows(warehouse[RAW_HOUSEHOLDS]) == [("h1", "Fine", None, None)]
    assert (RAW_HOUSEHOLDS, '"h3","Too short"') in collect_rows(
        warehouse[MALFORMED_RECORDS]
    )


def test_header_mismatch_fails_without_loading_any_table(warehouse, tmp_path):
    dump = write_dump(tmp_path, {})
    (tmp_path / f"{RAW_HOUSEHOLDS}.csv").write_text(
        'name,id,created_at,updated_at\n"Berg","h",,\n'
    )
    with pytest.raises(Exception, match="header does not conform"):
        land_dump(warehouse, dump)
    assert not any(name in warehouse for name in RAW_TABLES)
