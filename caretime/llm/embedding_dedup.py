"""Detect near-duplicate embeddings using random-projection LSH and a sorted sliding window.

Each pass sorts the distinct vectors by the sign bits of 64 random projections, so that similar
vectors tend to sort close together, and computes the exact cosine similarity of each vector with
the next ``window`` vectors. The verified pairs from all passes are merged into connected components.

A cluster of near-duplicates may be larger than any window. When a bucket of vectors with the same
key prefix exceeds the window, the vectors outside its largest component are therefore compared with
every member of the bucket. Exact link counts are then computed within each component.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    lit,
    shiftright,
    size,
    sqrt,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
    zip_with,
)

from caretime.llm.batches import (
    Batches,
    map_batches,
    to_matrix,
    align_batches_to_groups,
)
from caretime.llm.frames import stored
from caretime.llm.tiles import (
    TILE_KEYS,
    repartition_by_tile,
    label_components,
    replicate_to_tiles,
)
from caretime.llm.vectors import usable_vectors
from caretime.operators.graph import connected_components
from caretime.operators.joins import null_safe_join, union_all, with_group_aggregates
from caretime.operators.running import with_running_aggregates
from caretime.session import materialize, task_count_for

_SORT_KEY_SCHEMA = "pass int, length int, key long, node long"
_WINDOWS_PER_BLOCK = 3
_ROW_BATCH_SIZE = 256


@stored
def near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.9,
    window: int = 1024,
    miss_rate: float = 1e-4,
    passes_per_job: int = 8,
    seed: int = 0,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    ``n_links`` counts the other vectors with similarity of at least ``min_cosine``.
    ``component_id`` is the smallest id in the connected component, and that vector is marked
    ``kept``. Rows excluded by ``usable_vectors`` have no links and are kept; rows with the same id
    all get that id's result. Only vectors of the same dimension are compared.

    The number of passes is chosen so that a pair exactly at the threshold is missed with probability
    of about ``miss_rate``, regardless of local density. Each pass shuffles the vectors once, and
    those in oversized buckets again; ``passes_per_job`` passes use disk space at the same time.
    """
    vectors = usable_vectors(embeddings)
    nodes = materialize(
        vectors.groupBy("vector").agg(
            F.min("vec_id").alias("node"), count("*").alias("copies")
        )
    )
    n_nodes = nodes.count()
    passes = range(compute_required_passes(n_nodes, min_cosine, window, miss_rate))
    jobs = [
        passes[start : start + passes_per_job] for start in passes[::passes_per_job]
    ]
    links = union_all(
        _find_window_links(nodes, job, min_cosine, window, seed) for job in jobs
    )
    roots = connected_components(links)
    if n_signs := _compute_prefix_bits(n_nodes, window):
        for job in jobs:
            missed_links = _find_oversized_bucket_links(
                nodes, roots, job, n_signs, min_cosine, window, seed
            )
            if not missed_links.isEmpty():
                roots = connected_components(missed_links.union(roots))
    members = roots.union(roots.select("root", "root").distinct()).toDF("node", "group")
    link_counts = _count_links_within_groups(
        members.join(nodes, "node"), min_cosine, window
    )

    per_node = nodes.join(link_counts, "node", "left").select(
        "vector",
        (col("copies") - 1 + zeroifnull("n_links")).alias("n_links"),
        coalesce("group", "node").alias("component_id"),
    )
    per_id = null_safe_join(vectors, per_node, ["vector"]).drop("vector")
    component = coalesce("component_id", "vec_id")
    return (
        embeddings.select(col("vec_id").cast("long"))
        .join(per_id, "vec_id", "left")
        .withColumns({"n_links": zeroifnull("n_links"), "component_id": component})
        .withColumn("kept", expr("vec_id <=> component_id"))
    )


def compute_required_passes(
    n_vectors: int, min_cosine: float, window: int, miss_rate: float
) -> int:
    """Return the number of passes needed to achieve ``miss_rate``.

    A pair is found by any pass in which its keys share a prefix of ``_compute_prefix_bits`` bits.
    """
    if n_vectors <= window + 1:
        return 1
    bit_match_prob = 1 - math.acos(min_cosine) / math.pi
    collision_prob = min(bit_match_prob ** _compute_prefix_bits(n_vectors, window), 0.9)
    return math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))


def _compute_prefix_bits(n_vectors: int, window: int) -> int:
    """Return the prefix length that limits buckets to half a window, assuming uniform vectors."""
    return math.ceil(math.log2(2 * n_vectors / window)) if n_vectors > window + 1 else 0


@stored
def _find_window_links(
    nodes: DataFrame, passes: range, min_cosine: float, window: int, seed: int
) -> DataFrame:
    """Return spanning edges for the pairs verified in ``passes``. Sorts only keys, not vectors."""
    keys = map_batches(nodes, _sort_keys, _SORT_KEY_SCHEMA, passes, seed)
    ranked = with_running_aggregates(
        keys, ["pass", "length"], ["key", "node"], before={"rank": ("sum", lit(1))}
    )
    node_ranks = ranked.groupBy("node").agg(
        collect_list(struct("pass", "rank")).alias("places")
    )

    # Replicate each block's first window to the previous block to catch pairs across the boundary.
    block_size = _WINDOWS_PER_BLOCK * window
    block_ids = expr(
        f"sequence((rank - {window}) div {block_size}, rank div {block_size})"
    )
    partitioned = (
        nodes.join(node_ranks, "node")
        .select("node", "vector", size("vector").alias("length"), inline("places"))
        .withColumn("block", explode(block_ids))
        .repartition(task_count_for(nodes), "pass", "length", "block")
        .sortWithinPartitions("pass", "length", "block", "rank")
    )
    return map_batches(
        partitioned, _verify_windows, "a long, b long", min_cosine, window
    ).distinct()


@stored
def _find_oversized_bucket_links(
    nodes: DataFrame,
    roots: DataFrame,
    passes: range,
    n_signs: int,
    min_cosine: float,
    window: int,
    seed: int,
) -> DataFrame:
    """Return edges between component roots for links in prefix buckets that exceed the window."""
    keys = map_batches(nodes, _sort_keys, _SORT_KEY_SCHEMA, passes, seed)
    bucketed = materialize(
        keys.join(roots, "node", "left").select(
            xxhash64("pass", "length", shiftright("key", 64 - n_signs)).alias("group"),
            "node",
            coalesce("root", "node").alias("root"),
        )
    )
    component_sizes = bucketed.groupBy("group", "root").agg(count("*").alias("n_nodes"))
    bucket_stats = component_sizes.groupBy("group").agg(
        expr("max(struct(n_nodes, root)).root AS main_root"),
        expr(f"count(*) > 1 AND sum(n_nodes) > {window + 1} AS is_crowded"),
    )
    oversized_buckets = materialize(bucket_stats.filter("is_crowded"))
    if oversized_buckets.isEmpty():
        return roots.limit(0).toDF("a", "b")
    members = null_safe_join(bucketed, oversized_buckets, ["group"]).selectExpr(
        "group", "node", "root", "root = main_root AS settled", f"1 / {window} AS load"
    )
    tiles = replicate_to_tiles(materialize(members)).join(
        nodes.select("node", "vector"), "node"
    )
    return map_batches(
        repartition_by_tile(tiles), _verify_tiles, "a long, b long", min_cosine
    ).distinct()


def _count_links_within_groups(
    members: DataFrame, min_cosine: float, block_size: int
) -> DataFrame:
    """Count each node's links to the other nodes in its group, including their exact duplicates.

    By the triangle inequality, vectors within half the threshold angle of the group's mean are all
    linked to each other. Those links are counted with one sum; only the other pairs are compared.
    """
    mean = vector_to_array(Summarizer.mean(array_to_vector("vector")))
    norm_product = sqrt(_dot("vector", "vector") * _dot("mean", "mean"))
    cosine_to_mean = try_divide(_dot("vector", "mean"), norm_product)
    is_central = cosine_to_mean.between(
        math.cos(math.acos(min_cosine) / 2) + 1e-9, 2
    ).eqNullSafe(True)
    flagged = with_group_aggregates(members, ["group"], mean=mean).withColumn(
        "settled", is_central
    )
    members = materialize(flagged.drop("mean").withColumn("load", lit(1 / block_size)))

    central = with_group_aggregates(
        members.filter("settled"), ["group"], total=F.sum("copies")
    )
    schema = "group long, node long, n_links long"
    pairwise_counts = map_batches(
        repartition_by_tile(replicate_to_tiles(members)),
        _count_links,
        schema,
        min_cosine,
    )
    counts = pairwise_counts.union(
        central.selectExpr("group", "node", "total - copies")
    )
    return counts.groupBy("group", "node").agg(F.sum("n_links").alias("n_links"))


def _dot(left: str, right: str) -> Column:
    products = zip_with(left, right, lambda a, b: a.cast("double") * b)
    return aggregate(products, lit(0.0), lambda acc, product: acc + product)


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    values = to_matrix(vectors, np.float64)
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _sort_keys(batches: Batches, passes: range, seed: int) -> Iterator[tuple]:
    for batch in batches:
        dims = batch["vector"].value_lengths().to_numpy()
        for dim in np.unique(dims):
            dim_mask = dims == dim
            rows = batch.filter(dim_mask)
            unit_vectors = _normalize_vectors(rows["vector"])
            for pass_index in passes:
                hyperplanes = np.random.default_rng([seed, pass_index]).normal(
                    size=(dim, 64)
                )
                signatures = (
                    np.packbits(unit_vectors @ hyperplanes > 0, axis=1)
                    .view(">i8")
                    .ravel()
                )
                keys = signatures.astype(np.int64)
                yield np.full(len(keys), pass_index), dims[dim_mask], keys, rows["node"]


def _verify_windows(
    batches: Batches, min_cosine: float, window: int
) -> Iterator[tuple]:
    for batch, block_bounds in align_batches_to_groups(
        batches, "pass", "length", "block"
    ):
        for start, stop in block_bounds:
            block = batch.slice(start, stop - start)
            adjacency = _match_within_window(
                _normalize_vectors(block["vector"]), min_cosine, window
            )
            yield _spanning_edges(block["node"].to_numpy(), adjacency)


def _verify_tiles(batches: Batches, min_cosine: float) -> Iterator[tuple]:
    for batch, tile_bounds in align_batches_to_groups(batches, *TILE_KEYS):
        for start, stop in tile_bounds:
            tile = batch.slice(start, stop - start)
            unit_vectors = _normalize_vectors(tile["vector"])
            roots = tile["root"].to_numpy()
            low_mask = tile["block"].to_numpy() == tile["low_block"].to_numpy()
            high_mask = tile["block"].to_numpy() == tile["high_block"].to_numpy()
            is_similar = (
                unit_vectors[low_mask] @ unit_vectors[high_mask].T >= min_cosine
            )
            is_similar &= roots[low_mask, None] != roots[high_mask]
            if is_similar.any():
                adjacency = np.zeros((len(roots), len(roots)), bool)
                adjacency[np.ix_(low_mask, high_mask)] = is_similar
                yield _spanning_edges(roots, adjacency | adjacency.T)


def _spanning_edges(
    ids: np.ndarray, adjacency: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    non_isolated = np.flatnonzero(adjacency.any(axis=1))
    ids, adjacency = ids[non_isolated], adjacency[non_isolated][:, non_isolated]
    return (
        ids,
        ids[
            label_components(
                len(ids), lambda node, candidates: adjacency[node, candidates]
            )
        ],
    )


def _match_within_window(
    unit_vectors: np.ndarray, min_cosine: float, window: int
) -> np.ndarray:
    adjacency = np.zeros((len(unit_vectors), len(unit_vectors)), bool)
    for start in range(0, len(unit_vectors), _ROW_BATCH_SIZE):
        rows = slice(start, start + _ROW_BATCH_SIZE)
        candidates = slice(start, rows.stop + window)
        is_similar = unit_vectors[rows] @ unit_vectors[candidates].T >= min_cosine
        adjacency[rows, candidates] = band = np.tril(np.triu(is_similar, 1), window)
        adjacency[candidates, rows] |= band.T
    return adjacency


def _count_links(batches: Batches, min_cosine: float) -> Iterator[tuple]:
    for batch, tile_bounds in align_batches_to_groups(batches, *TILE_KEYS):
        copies, block, low_block, high_block, is_central = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("copies", "block", "low_block", "high_block", "settled")
        )
        counts = np.zeros(batch.num_rows, np.int64)
        for start, stop in tile_bounds:
            rows = slice(start, stop)
            unit_vectors = _normalize_vectors(batch["vector"][rows])
            adjacency = unit_vectors @ unit_vectors.T >= min_cosine
            adjacency &= ~np.outer(is_central[rows], is_central[rows])
            adjacency &= (block[rows, None] != block[rows]) | (
                low_block[start] == high_block[start]
            )
            np.fill_diagonal(adjacency, False)
            counts[rows] = adjacency @ copies[rows]
        yield batch["group"], batch["node"], counts
