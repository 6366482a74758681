from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from caretime.session import materialize, run_concurrently, short_lived_copies
from caretime.sources.warehouse import Warehouse
from tests.helpers import assert_same_rows, get_executed_plan

JULY, AUGUST = date(2025, 7, 9), date(2025, 8, 1)


def create_key_value_df(spark, *rows):
    return spark.createDataFrame(list(rows), "key string, value int")


def days(spark, *rows):
    return spark.createDataFrame(list(rows), "day date, value int")


def test_failed_write_preserves_previous_version(spark, warehouse):
    warehouse.replace("t", spark.range(3))
    with pytest.raises(PySparkException):
        warehouse.replace("t", spark.range(100).filter("assert_true(id < 99) IS NULL"))
    assert Warehouse(spark, warehouse.root)["t"].count() == 3


def test_transaction_is_atomic(spark, warehouse):
    with pytest.raises(InterruptedError), warehouse.transaction() as txn:
        txn.replace("t", spark.range(3))
        assert "t" in txn and "t" not in warehouse
        raise InterruptedError
    assert "t" not in warehouse
    with warehouse.transaction() as txn:
        txn.replace("t", spark.range(3))
        warehouse.set_note("meanwhile", 1)
    assert warehouse["t"].count() == 3 and warehouse.note("meanwhile") == 1


def test_overlapping_nested_transactions_do_not_lose_updates(warehouse):
    with warehouse.transaction() as outer_txn:
        outer_txn.set_note("step", 1)
        with outer_txn.transaction() as long_txn:
            with outer_txn.transaction() as short_txn:
                short_txn.set_note("step", 2)
            long_txn.set_note("other", 1)
    assert (warehouse.note("step"), warehouse.note("other")) == (2, 1)


def test_readers_have_snapshot_isolation(spark, warehouse):
    warehouse.replace("t", spark.range(3))
    snapshot = warehouse["t"]
    warehouse.replace("t", snapshot.filter("id > 0"))
    assert (snapshot.count(), warehouse["t"].count()) == (3, 2)


@pytest.mark.parametrize("merge_every, n_folders", [(16, 8), (3, 5), (2, 3)])
def test_upserts_replace_delete_and_restore_rows(
    spark, tmp_path, merge_every, n_folders
):
    warehouse = Warehouse(spark, str(tmp_path), merge_every)

    def upsert(keys, *rows):
        keys_df = spark.createDataFrame(list(zip(keys)), "key string")
        warehouse.upsert("t", create_key_value_df(spark, *rows), keys_df)

    upsert([], ("a", 1), ("a", 2), ("b", 1), (None, 1), ("c", 1))
    upsert(["a", "b", None], ("a", 3))
    warehouse.append("t", create_key_value_df(spark, ("d", 1), (None, 2)))
    upsert(["b"], ("b", 4))
    upsert(["d"])
    assert_same_rows(warehouse["t"], [("a", 3), ("b", 4), ("c", 1), (None, 2)])
    assert len(warehouse.folders("t")) == n_folders


def test_replacing_a_month_also_replaces_its_upserts(spark, warehouse):
    warehouse.replace("t", days(spark, (JULY, 1), (AUGUST, 1)), by_month_of="day")
    updates = days(spark, (JULY, 2), (AUGUST, 2))
    warehouse.upsert("t", updates, updates.select("day"))
    warehouse.replace_month("t", days(spark, (JULY, 3), (AUGUST, 3)), JULY)
    assert_same_rows(warehouse["t"], [(JULY, 3), (AUGUST, 2)])
    assert_same_rows(warehouse.read("t", month=AUGUST), [(AUGUST, 2)])
    warehouse.replace_month("t", days(spark), JULY)
    assert_same_rows(warehouse["t"], [(AUGUST, 2)])


def test_repeated_upserts_do_not_rewrite_base_files(spark, warehouse):
    warehouse.replace("t", spark.range(1000).selectExpr("id", "0L AS version"))
    [base_folder] = warehouse.folders("t")
    for n in range(1, 41):
        updates = spark.range(n, n + 2, numPartitions=1).selectExpr(
            "id", f"{n}L AS version"
        )
        warehouse.upsert("t", updates, updates.select("id"))
    assert (
        warehouse.folders("t")[0] == base_folder and len(warehouse.folders("t")) == 11
    )
    assert_same_rows(
        warehouse["t"], [(n, min(n, 40) if n <= 41 else 0) for n in range(1000)]
    )


def test_months_without_upserts_are_read_without_a_join(spark, warehouse):
    warehouse.replace("t", days(spark, (JULY, 1), (AUGUST, 1)), by_month_of="day")
    warehouse.upsert("t", days(spark, (JULY, 2)), days(spark, (JULY, 2)).select("day"))
    assert "Join" in get_executed_plan(warehouse.read("t", month=JULY))
    assert "Join" not in get_executed_plan(warehouse.read("t", month=AUGUST))
    assert_same_rows(warehouse["t"], [(JULY, 2), (AUGUST, 1)])


def test_catalog_tables_reflect_every_write_in_another_session(spark, warehouse):
    reader = spark.newSession()
    warehouse.replace("t", days(spark), by_month_of="day")
    warehouse.keep_in_catalog("followed", ["t"])
    assert reader.table("followed.t").dtypes == [("day", "date"), ("value", "int")]
    warehouse.replace("t", days(spark, (JULY, 1), (AUGUST, 1)), by_month_of="day")
    assert reader.sql("SELECT * FROM followed.t").count() == 2
    Warehouse(spark, warehouse.root).upsert(
        "t", days(spark), days(spark, (JULY, 0)).select("day")
    )
    assert_same_rows(reader.sql("SELECT * FROM followed.t"), [(AUGUST, 1)])


def test_discard_history_deletes_only_versions_from_current_run(spark, warehouse):
    Warehouse(spark, warehouse.root).replace("t", spark.range(1))
    prior_folders = warehouse.folders("t")
    for size in (2, 3):
        warehouse.replace("t", spark.range(size))
    assert warehouse.discard_history("t") == prior_folders
    remaining_folders = {str(folder) for folder in Path(warehouse.root, "t").iterdir()}
    assert remaining_folders == {*prior_folders, *warehouse.folders("t")}


def test_invalid_operations_raise_errors(spark, warehouse):
    df = create_key_value_df(spark, ("a", 1))
    with pytest.raises(KeyError):
        warehouse.read("t")
    warehouse.replace("t", df)
    warehouse.upsert("t", df, df.select("key"))
    with pytest.raises(ValueError, match="updated by"):
        warehouse.upsert("t", df, df.select("value"))
    with pytest.raises(ValueError, match="not kept by month"):
        warehouse.replace_month("t", df, JULY)


def test_materialize_uses_checkpoint_dir_and_only_temporary_copies_are_deleted(spark):
    def get_input_paths(df):
        return [Path(name.removeprefix("file://")) for name in df.inputFiles()]

    persistent = get_input_paths(materialize(spark.range(3)))
    with short_lived_copies():
        [temporary] = run_concurrently(
            spark, lambda: get_input_paths(materialize(spark.range(3)))
        )
    assert all(
        file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        for file in persistent
    )
    assert persistent and all(file.exists() for file in persistent)
    assert temporary and not any(file.exists() for file in temporary)
