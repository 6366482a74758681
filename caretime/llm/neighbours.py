"""Approximate nearest neighbour search by inner product, using one HNSW graph per shard.

The index is a table with one row per shard and vector length, so it can be persisted and reused
like any other table. Each query block is searched against every shard, and the results are merged
per query.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    avg,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)

from caretime.llm.batches import (
    Batches,
    map_batches,
    to_matrix,
    align_batches_to_groups,
)
from caretime.llm.frames import stored
from caretime.llm.hnsw import Graph
from caretime.llm.vectors import usable_vectors
from caretime.operators.joins import union_all
from caretime.session import task_count

_INDEX_SCHEMA = (
    "shard long, vec_ids array<long>, id_offsets array<int>, vectors array<double>, "
    "layer_sizes array<int>, neighbours array<int>"
)
_QUERY_BATCH_SIZE = 256


@stored
def build_index(
    embeddings: DataFrame,
    shard_rows: int = 20_000,
    min_shards: int = 8,
    degree: int = 32,
    beam: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Index all ``usable_vectors``, hashed by id into shards of up to about ``shard_rows`` rows.

    Identical vectors in a shard share one node; ``id_offsets`` delimits each node's ``vec_ids``.
    """
    vectors = usable_vectors(embeddings).withColumn("length", size("vector"))
    n_shards = max(math.ceil(vectors.count() / shard_rows), min_shards)
    sharded = vectors.withColumn("shard", pmod(xxhash64("vec_id"), lit(n_shards)))
    partitioned = sharded.repartitionById(n_shards, col("shard").cast("int"))
    ordered = partitioned.sortWithinPartitions("shard", "length", "vec_id")
    return map_batches(ordered, _build, _INDEX_SCHEMA, degree, beam, seed)


@stored
def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    beam: int | None = 128,
    block_rows: int = 8192,
) -> DataFrame:
    """Return the top ``k`` matches per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``queries`` has the embeddings schema, and only its ``usable_vectors`` produce results. A query
    matches only vectors of the same length, excluding its own id. The score is the exact inner
    product, with ties broken by the smaller id. A wider ``beam`` improves recall; ``None`` runs an
    exact brute-force search.
    """
    queries = usable_vectors(queries).withColumn("length", size("vector"))
    index = index.withColumn("length", expr("int(size(vectors) div layer_sizes[0])"))
    n_blocks = max(math.ceil(queries.count() / block_rows), 1)
    n_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1

    def explode_range(count: int) -> Column:
        return explode(sequence(lit(0).cast("long"), lit(count - 1)))

    query_blocks = queries.withColumn("block", pmod(xxhash64("vec_id"), lit(n_blocks)))
    query_blocks = query_blocks.withColumn("shard", explode_range(n_shards))
    search_input = union_all(
        [query_blocks, index.withColumn("block", explode_range(n_blocks))]
    )
    search_input = search_input.withColumn(
        "visit", col("block") * n_shards + col("shard")
    )
    n_tasks = min(n_blocks * n_shards, max(n_shards, task_count(index.sparkSession)))
    partitioned = search_input.repartitionById(
        n_tasks, (col("visit") % n_tasks).cast("int")
    )
    # The shard's index row has a null vec_id, so it sorts first in each (visit, length) group.
    ordered = partitioned.sortWithinPartitions(
        "visit", "length", asc_nulls_first("vec_id")
    )
    candidates = map_batches(
        ordered, _answer, "query_id long, vec_id long, score double", k, beam
    )

    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= k)


def compute_recall(
    index: DataFrame, queries: DataFrame, k: int = 20, beam: int = 128
) -> float:
    """Return recall@k against an exact search, or 1 if there are no true neighbours."""
    approximate = search(index, queries, k, beam).select(
        "query_id", "vec_id", lit(1).alias("found")
    )
    joined = search(index, queries, k, None).join(
        approximate, ["query_id", "vec_id"], "left"
    )
    return joined.agg(coalesce(avg(zeroifnull("found")), lit(1.0))).first()[0]


def _build(batches: Batches, degree: int, beam: int, seed: int) -> Iterator[tuple]:
    for batch, shards in align_batches_to_groups(batches, "shard", "length"):
        for start, stop in shards:
            shard = batch.slice(start, stop - start)
            rows = to_matrix(shard["vector"], np.float64)
            distinct, inverse = np.unique(rows, axis=0, return_inverse=True)
            permutation = np.random.default_rng(seed).permutation(len(distinct))
            vectors = distinct[permutation]
            nodes = np.argsort(permutation)[inverse]
            graph = Graph.build(_to_scaled_float32(vectors), degree, beam)
            yield (
                shard["shard"][:1],
                [shard["vec_id"].to_numpy()[np.argsort(nodes, kind="stable")]],
                [np.append(0, np.cumsum(np.bincount(nodes))).astype(np.int32)],
                [vectors.ravel()],
                [graph.layer_sizes.astype(np.int32)],
                [graph.neighbours],
            )


def _answer(batches: Batches, k: int, beam: int | None) -> Iterator[tuple]:
    for batch, groups in align_batches_to_groups(batches, "visit", "length"):
        for start, stop in groups:
            if batch["vec_ids"][start].is_valid:
                yield from _search_shard(batch.slice(start, stop - start), k, beam)


def _search_shard(rows: pa.RecordBatch, k: int, beam: int | None) -> Iterator[tuple]:
    vec_ids, offsets, vectors, layer_sizes, neighbours = (
        rows[name][0].values.to_numpy()
        for name in ("vec_ids", "id_offsets", "vectors", "layer_sizes", "neighbours")
    )
    vectors = vectors.reshape(layer_sizes[0], -1)
    graph = Graph(_to_scaled_float32(vectors), layer_sizes, neighbours)
    for batch_start in range(1, rows.num_rows, _QUERY_BATCH_SIZE):
        batch = rows.slice(batch_start, _QUERY_BATCH_SIZE)
        queries = to_matrix(batch["vector"], np.float64)
        query_ids = batch["vec_id"].to_numpy()
        if beam is None:
            candidates = [np.arange(len(vectors))] * len(queries)
        else:
            candidates = graph.search(
                _to_scaled_float32(queries, axis=1), max(beam, k + 1)
            )

        results = []
        for query_id, query, nodes in zip(query_ids, queries, candidates):
            # Only a node's k smallest ids, excluding the query's own, can appear in the top k.
            counts = np.minimum(offsets[nodes + 1] - offsets[nodes], k + 1)
            starts = np.repeat(offsets[nodes] - np.cumsum(counts) + counts, counts)
            ids = vec_ids[starts + np.arange(len(starts))]
            scores = np.repeat((vectors[nodes] * query).sum(axis=1), counts)
            best = np.lexsort((ids, -scores))
            best = best[ids[best] != query_id][:k]
            results.append((np.full(len(best), query_id), ids[best], scores[best]))
        yield tuple(map(np.concatenate, zip(*results)))


def _to_scaled_float32(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Scale to avoid overflow and cast to float32, which is precise enough for graph traversal."""
    return (vectors / np.abs(vectors).max(axis=axis, keepdims=True)).astype(np.float32)
