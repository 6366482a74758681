from collections import Counter
from pathlib import Path
from random import Random
from zlib import crc32

import pyarrow.parquet as parquet
from pyspark.sql.functions import col, length, lit

from caretime.llm import queries
from caretime.llm.sharding import assign_shards, write_shards
from tests.helpers import assert_same_rows, get_executed_plan
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    create_documents_df,
    preserves_other_columns,
)


def assign_shards_by_running_sum(sizes, n_shards):
    """Yield the (shard, slot) of each record, given the record sizes in key order."""
    offset, total, slots = 0, sum(sizes), Counter()
    for size in sizes:
        shard = (2 * offset + size) * n_shards // (2 * total)
        yield shard, slots[shard]
        slots[shard] += 1
        offset += size


def test_balanced_shards_match_running_sum_reference(spark, sources):
    result = queries.balanced_shards(spark, sources["larger"])
    assert result.schema.simpleString() == (
        "struct<doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,"
        "grown_shard:int>"
    )
    texts = read_column_by_id(sources["larger"], "documents", "text")
    records = sorted(
        (crc32(t.encode()), len(t.encode()) + 16, n) for n, t in texts.items()
    )
    assignments = assign_shards_by_running_sum([size for _, size, _ in records], 40)
    expected = [
        (*record[::-1], "bytes", *assignment, None)
        for record, assignment in zip(records, assignments)
    ]
    assert_same_rows(result, expected)


def test_sharding_is_exact_with_hot_key_oversized_record_and_nulls(spark, tmp_path):
    rng = Random(1)
    rows = [(n, "x" * rng.randrange(40)) for n in range(10, 4000)] + [
        (-1, "copy")
    ] * 2000
    rows += [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (9, "y" * 40_000)]
    docs = create_documents_df(spark, rows).withColumn("shard", lit("theirs"))
    assigned = assign_shards(docs, col("doc_id"), length("text"), 7, range_size=3000)
    rows.sort(key=lambda row: (row[0] is not None, row[0]))
    assignments = list(
        assign_shards_by_running_sum([len(text or "?") for _, text in rows], 7)
    )
    expected = [
        (doc_id, *assignment) for (doc_id, _), assignment in zip(rows, assignments)
    ]
    assert_same_rows(assigned.select("doc_id", "shard", "slot"), expected)
    assert preserves_other_columns(assigned)

    write_shards(assigned, f"{tmp_path}/shards")
    for shard, n_rows in Counter(shard for shard, _ in assignments).items():
        files = sorted(Path(tmp_path, "shards", f"shard={shard}").glob("*.parquet"))
        slots = [
            slot
            for file in files
            for slot in parquet.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(n_rows))


def test_query_plan_size_is_bounded_with_many_splitters(spark):
    assigned = assign_shards(spark.range(300), col("id"), lit(1), 2)
    assert len(get_executed_plan(assigned)) < 20_000
    assert_same_rows(assigned, [(n, *divmod(n, 150)) for n in range(300)])


def test_thousands_of_splitters_are_searched_once_per_row(spark):
    assigned = assign_shards(spark.range(20_000), col("id"), lit(1), 40)
    assert get_executed_plan(assigned).count("aggregate([") == 1
    assert_same_rows(assigned, [(n, *divmod(n, 500)) for n in range(20_000)])


def test_handles_fewer_records_than_shards_and_empty_input(spark):
    docs = create_documents_df(spark, [(1, "b"), (2, "a")])
    assigned = assign_shards(docs, col("text"), lit(1), 8)
    assert_same_rows(assigned.select("doc_id", "shard", "slot"), [(2, 2, 0), (1, 6, 0)])
    assert assign_shards(docs.limit(0), col("text"), lit(1), 8).isEmpty()
