from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import collect_list

from caretime.llm import queries
from caretime.llm.minhash_dedup import (
    MinHash,
    drop_near_duplicates,
    near_duplicate_classes,
    signature_families,
)
from caretime.llm.tiles import TILE_KEYS, replicate_to_tiles
from tests.helpers import assert_same_rows, collect_rows
from tests.llm import brute_force
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    create_documents_df,
    preserves_other_columns,
    capture_member_counts,
    generate_text,
)


def apply_random_edits(text, seed, n_edits):
    rng, words = Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def test_sample_duplicates_match_brute_force(spark, sources):
    result_df = queries.minhash_duplicates(spark, sources["larger"])
    assert result_df.schema.simpleString() == (
        "struct<doc_id:bigint,n_shingles:bigint,component_id:bigint,kept:boolean>"
    )
    texts = read_column_by_id(sources["larger"], "documents", "text")
    assert_same_rows(result_df, brute_force.cluster_by_jaccard(texts, 4))


def test_multi_block_clusters_and_edge_case_texts_match_brute_force(spark):
    base_text = generate_text(1, 200)
    edit_chain = [generate_text(2, 300)]
    long_text = generate_text(3, 60_000)
    for step in range(12):
        edit_chain.append(apply_random_edits(edit_chain[-1], step, 4))
    near_threshold = [
        apply_random_edits(base_text, seed, seed % 7) for seed in range(90)
    ]
    at_threshold = generate_text(4, 104)
    below_threshold = generate_text(5, 104)
    texts = [
        *near_threshold,
        *edit_chain,
        long_text,
        long_text.upper() + " end",
        apply_random_edits(long_text, 0, 50),
    ]
    texts += [at_threshold, " ".join(at_threshold.split()[:84])]
    texts += [below_threshold, " ".join(below_threshold.split()[:83])]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "äö ü 🎈 出張",
        "two words",
        "two\n words",
    ]
    Random(0).shuffle(texts)
    texts = dict(enumerate(texts, -5))
    result_df = near_duplicate_classes(
        create_documents_df(spark, texts.items()), MinHash(block_rows=8)
    )
    assert_same_rows(result_df, brute_force.cluster_by_jaccard(texts, 5))


@pytest.mark.parametrize("n_chunks, chunk_errors", [(24, 1), (40, 0), (16, 2)])
def test_join_matches_worst_case_pair_at_max_distance_but_not_beyond(
    spark, n_chunks, chunk_errors
):
    minhash = MinHash(n_chunks=n_chunks, chunk_errors=chunk_errors)
    signature_bytes = np.zeros((4, n_chunks, 8), np.uint8)
    signature_bytes[2:, :, : minhash.chunk_length] = 9
    signature_bytes[1::2, :, : chunk_errors + 1] += 1
    signature_bytes[1, -1, 0] = 0
    assert (signature_bytes[0] != signature_bytes[1]).sum() == minhash.max_distance
    signatures = signature_bytes.view("<i8").reshape(4, -1).tolist()
    nodes_df = spark.createDataFrame(
        enumerate(signatures), "node long, signature array<long>"
    )
    assert_same_rows(signature_families(nodes_df, minhash), [(1, 0)])


def test_near_duplicates_are_not_replicated_to_every_shared_bucket(spark, monkeypatch):
    base_text = generate_text(1, 300)
    member_counts = capture_member_counts(monkeypatch)
    docs_df = create_documents_df(
        spark, [(n, apply_random_edits(base_text, n, 1)) for n in range(400)]
    )
    result_df = near_duplicate_classes(docs_df, MinHash(block_rows=64))
    assert_same_rows(
        result_df.select("doc_id", "component_id"), [(n, 0) for n in range(400)]
    )
    assert sum(member_counts) < 30 * 400


def test_node_without_identical_chunk_finds_its_only_match_in_large_bucket(spark):
    minhash = MinHash(block_rows=8)
    signature_bytes = np.zeros((42, minhash.n_chunks, 8), np.uint8)
    signature_bytes[:40, 0, 5] = np.arange(40)
    signature_bytes[40, :, :2], signature_bytes[41, :, :2] = 1, 2
    signature_bytes[40:, -1, 0] = 0
    signature_bytes[41, 1, 2] = 2
    distances = (signature_bytes[40] != signature_bytes).sum(axis=(1, 2))
    assert np.flatnonzero(distances <= minhash.max_distance).tolist() == [0, 40]
    signatures = signature_bytes.view("<i8").reshape(42, -1).tolist()
    nodes_df = spark.createDataFrame(
        enumerate(signatures), "node long, signature array<long>"
    )
    assert_same_rows(
        signature_families(nodes_df, minhash), [(n, 0) for n in range(1, 41)]
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(1, 50)
    other_text = generate_text(2, 50)
    rows = [
        (3, text),
        (3, text),
        (4, text),
        (4, other_text),
        (None, text),
        (6, None),
        (7, None),
    ]
    deduplicated_df = drop_near_duplicates(
        create_documents_df(spark, [*rows, (5, other_text), (8, text)])
    )
    assert_same_rows(deduplicated_df.select("doc_id", "text"), set(rows))
    assert preserves_other_columns(deduplicated_df)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_classes(create_documents_df(spark, [])).isEmpty()


def test_tiles_have_bounded_size_and_cover_all_unresolved_pairs(spark):
    members_df = spark.range(300).selectExpr("0 AS group", "id AS node", "0.1D AS load")
    tiles = replicate_to_tiles(
        members_df.selectExpr("*", "node >= 25 AS settled")
    ).select(*TILE_KEYS, "node")
    tiles = [
        sorted(row[-1])
        for row in collect_rows(tiles.groupBy(*TILE_KEYS).agg(collect_list("node")))
    ]
    covered_pairs = {pair for tile in tiles for pair in combinations(tile, 2)}
    assert covered_pairs >= {
        pair for pair in combinations(range(300), 2) if pair[0] < 25
    }
    assert max(map(len, tiles)) < 50 and sum(map(len, tiles)) < 6 * 300
