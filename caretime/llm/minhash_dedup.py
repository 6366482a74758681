"""Near-duplicate detection using a multi-index Hamming join of 8-bit MinHash signatures.

1. Collapse documents with identical shingle sets into one node.
2. Split each node's signature into chunks. By the pigeonhole principle, signatures within
   ``max_distance`` have a chunk with at most ``chunk_errors`` differences. Masking each combination
   of that many positions in every chunk yields bucket keys, and such a pair shares at least one.
3. Link close signatures within each bucket to form candidate connected components.
4. Fetch text only for nodes in those components, and verify their edges on the full shingle sets.

Bucket and component sizes are not capped; see ``tiles`` for how large ones are partitioned.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    struct,
)

from caretime.llm.batches import (
    Batches,
    map_batches,
    to_matrix,
    split_batches_by_size,
    align_batches_to_groups,
)
from caretime.llm.frames import document_id, stored, text_bytes
from caretime.llm.tiles import (
    TILE_KEYS,
    LinkPredicate,
    repartition_by_tile,
    components_within_groups,
    connect_within_blocks,
    connect_remaining,
    get_multi_root_groups,
    label_components,
    with_roots,
)
from caretime.session import materialize, task_count_for

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class MinHash:
    """Near-duplicate matching parameters and MinHash signature computation.

    Two texts are linked if their shingle sets (``shingle_words`` consecutive words per shingle)
    have a Jaccard similarity of at least ``min_percent`` percent. Text is split on ASCII whitespace
    and only A-Z is lowercased. A shorter text yields one shingle, and one without words has none.

    ``miss_rate`` bounds the false negative probability: the chance that a pair exactly at the
    threshold has signatures more than ``max_distance`` apart. A task compares two blocks at a time,
    each limited to roughly ``block_rows`` documents or ``block_shingles`` shingles.
    """

    shingle_words: int = 5
    min_percent: int = 80
    n_chunks: int = 24
    chunk_errors: int = 1
    miss_rate: float = 2e-4
    block_rows: int = 1024
    block_shingles: int = 1_000_000
    seed: int = 0

    @property
    def max_distance(self) -> int:
        """The largest Hamming distance at which the join is guaranteed to find a pair."""
        return self.n_chunks * (self.chunk_errors + 1) - 1

    @cached_property
    def chunk_length(self) -> int:
        """The longest chunk length that satisfies ``miss_rate``, which minimizes bucket size."""
        p_mismatch = 1 - self.min_percent / 100
        for length in range(8, self.chunk_errors, -1):
            n_hashes = length * self.n_chunks
            p_false_negative = sum(
                math.comb(n_hashes, n)
                * p_mismatch**n
                * (1 - p_mismatch) ** (n_hashes - n)
                for n in range(self.max_distance + 1, n_hashes + 1)
            )
            if p_false_negative <= self.miss_rate:
                return length
        raise ValueError("This miss rate needs more chunks or more errors per chunk.")

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the text's distinct shingles as sorted 64-bit hashes."""
        words = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        if not len(words):
            return words
        width = min(self.shingle_words, len(words))
        hashes = np.zeros(len(words) - width + 1, np.uint64)
        for offset in range(width):
            hashes = (hashes + words[offset : offset + len(hashes)]) * _ODD_MULTIPLIER
            hashes ^= hashes >> 32
        hashes.sort()
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return one byte of each permutation's minimum hash, packed into one long per chunk."""
        values = shingles.astype(np.uint32)[:, None] | 1
        min_hashes = np.full(len(self._permutations), 2**32 - 1, np.uint32)
        for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
            permuted = values[start : start + _SHINGLE_BATCH_SIZE] * self._permutations
            min_hashes = np.minimum(min_hashes, permuted.min(axis=0))
        chunks = np.zeros((self.n_chunks, 8), np.uint8)
        chunks[:, : self.chunk_length] = (min_hashes * _ODD_MULTIPLIER >> 56).reshape(
            self.n_chunks, -1
        )
        return chunks.view("<i8").ravel()

    def error_masks(self) -> list[int]:
        """Return a 64-bit mask for each combination of ``chunk_errors`` bytes in a chunk."""
        position_sets = combinations(range(self.chunk_length), self.chunk_errors)
        masks = (
            bytes(255 * (idx in positions) for idx in range(8))
            for positions in position_sets
        )
        return [int.from_bytes(mask, "little", signed=True) for mask in masks]

    @cached_property
    def _permutations(self) -> np.ndarray:
        n_hashes = self.n_chunks * self.chunk_length
        return (
            np.random.default_rng(self.seed).integers(
                2**32, size=n_hashes, dtype=np.uint32
            )
            | 1
        )


@stored
def near_duplicate_classes(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in the connected component, and that document is ``kept``.
    Rows with null text, no words or a null id are never linked and are always kept. Rows with a
    duplicate id each get the result for their own text.
    """
    texts = docs.select(document_id(), text_bytes())
    schema = "doc_id long, n_shingles long, digest binary, signature array<long>"
    signatures = materialize(map_batches(texts, _sign, schema, minhash))
    eligible = signatures.filter("doc_id IS NOT NULL AND n_shingles > 0")
    by_shingle_set = eligible.groupBy("digest", "n_shingles", "signature")
    nodes = materialize(by_shingle_set.agg(F.min("doc_id").alias("node")))

    roots = _confirmed(signature_families(nodes, minhash), nodes, texts, minhash)
    digest_roots = nodes.join(roots, "node", "left").selectExpr(
        "digest", "coalesce(root, node) AS root"
    )
    component = "IF(doc_id IS NULL, NULL, coalesce(root, doc_id))"
    return signatures.join(digest_roots, "digest", "left").selectExpr(
        "doc_id",
        "n_shingles",
        f"{component} AS component_id",
        f"doc_id <=> {component} AS kept",
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return all columns of the documents whose id is ``kept``, deduplicated by id and text."""
    by_id = near_duplicate_classes(docs, minhash).groupBy("doc_id")
    duplicate_ids = (
        by_id.agg(bool_or("kept").alias("kept")).filter("NOT kept").select("doc_id")
    )
    retained_docs = docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )
    return retained_docs.dropDuplicates(["doc_id", "text"])


@stored
def signature_families(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Link all signatures within ``max_distance`` and return each ``node`` with its ``root``.

    Near-duplicates share most of their buckets, so a first pass links each node within the bucket
    of its most common chunk. Buckets whose members are then already connected cannot add an edge,
    so only the remaining buckets are enumerated and compared.
    """
    signatures = nodes.select("node", "signature")
    partitioned = signatures.repartition(task_count_for(signatures), "node")

    def find_edges(tiles: DataFrame) -> DataFrame:
        rows = repartition_by_tile(
            tiles.select(*TILE_KEYS, "node", "root").join(signatures, "node")
        )
        return map_batches(
            rows,
            _link_tiles,
            "a long, b long",
            partial(_make_signature_matcher, minhash),
        )

    same_chunk = get_multi_root_groups(
        _assign_lsh_buckets(partitioned.withColumn("root", col("node")), [0], minhash)
    )
    largest_buckets = same_chunk.groupBy("node").agg(
        F.max(struct("size", "group")).alias("bucket")
    )
    # Nodes without their component's most common chunk connect via a node that has both chunks.
    bridge = expr("max(struct(bucket, node)).node AS node")
    bridges = same_chunk.join(largest_buckets, "node").groupBy("group").agg(bridge)
    roots = connect_within_blocks(
        largest_buckets.select("node", "bucket.*"), find_edges, guests=bridges
    )

    members = _assign_lsh_buckets(
        with_roots(partitioned, roots), minhash.error_masks(), minhash
    )
    return connect_remaining(get_multi_root_groups(members), roots, find_edges)


def _assign_lsh_buckets(
    nodes: DataFrame, masks: list[int], minhash: MinHash
) -> DataFrame:
    """Assign each node to one bucket (``group``) per combination of signature chunk and mask."""
    bucket_key = expr("xxhash64(position, mask, chunk | mask) AS group")
    return (
        nodes.select("node", "root", posexplode("signature").alias("position", "chunk"))
        .withColumn("mask", explode(lit(masks).cast("array<long>")))
        .select(bucket_key, "node", "root", lit(1 / minhash.block_rows).alias("load"))
    )


def _confirmed(
    candidates: DataFrame, nodes: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    members = candidates.union(candidates.select("root", "root").distinct()).toDF(
        "node", "group"
    )
    load = greatest(
        col("n_shingles") / minhash.block_shingles, lit(1 / minhash.block_rows)
    )
    loads = nodes.select("node", least(load, lit(1)).alias("load"))
    members = materialize(members.join(loads, "node"))
    member_texts = materialize(
        texts.toDF("node", "text").join(members, "node", "left_semi").distinct()
    )

    def find_edges(tiles: DataFrame) -> DataFrame:
        rows = repartition_by_tile(
            tiles.select(*TILE_KEYS, "node", "root").join(member_texts, "node")
        )
        return map_batches(
            rows, _link_tiles, "a long, b long", partial(_make_shingle_matcher, minhash)
        )

    return components_within_groups(members, find_edges)


def _sign(batches: Batches, minhash: MinHash) -> Iterator[tuple]:
    for batch in split_batches_by_size(batches, "text"):
        shingle_sets = [minhash.shingles(text) for text in batch["text"].to_pylist()]
        digests = [
            xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets
        ]
        yield batch["doc_id"], list(map(len, shingle_sets)), digests, list(
            map(minhash.signature, shingle_sets)
        )


def _link_tiles(
    batches: Batches, rule: Callable[[pa.RecordBatch], LinkPredicate]
) -> Iterator[tuple]:
    for batch, tiles in align_batches_to_groups(batches, *TILE_KEYS):
        labels = [
            start + label_components(stop - start, rule(batch[start:stop]))
            for start, stop in tiles
        ]
        roots = batch["root"].to_numpy()
        new_roots = roots[np.concatenate(labels)]
        yield roots[roots != new_roots], new_roots[roots != new_roots]


def _make_signature_matcher(minhash: MinHash, tile: pa.RecordBatch) -> LinkPredicate:
    return partial(
        _is_within_max_distance,
        minhash,
        to_matrix(tile["signature"], np.int64).view(np.uint8),
    )


def _make_shingle_matcher(minhash: MinHash, tile: pa.RecordBatch) -> LinkPredicate:
    shingle_sets = [minhash.shingles(text) for text in tile["text"].to_pylist()]
    sizes = np.array(list(map(len, shingle_sets)))
    signatures = np.stack(list(map(minhash.signature, shingle_sets))).view(np.uint8)

    def is_similar(item: int, others: np.ndarray) -> np.ndarray:
        is_match = _is_within_max_distance(minhash, signatures, item, others)
        if is_match.any():
            candidates = others[is_match]
            other_shingles = np.concatenate(
                [shingle_sets[other] for other in candidates]
            )
            is_shared = (
                shingle_sets[item].take(
                    shingle_sets[item].searchsorted(other_shingles), mode="clip"
                )
                == other_shingles
            )
            starts = np.cumsum(sizes[candidates]) - sizes[candidates]
            intersection = np.add.reduceat(is_shared, starts, dtype=np.int64)
            union = sizes[item] + sizes[candidates] - intersection
            is_match[is_match.copy()] = (
                100 * intersection >= minhash.min_percent * union
            )
        return is_match

    return is_similar


def _is_within_max_distance(
    minhash: MinHash, places: np.ndarray, item: int, others: np.ndarray
) -> np.ndarray:
    mismatches = (places[others] != places[item]).view(np.uint64)
    return np.bitwise_count(mismatches).sum(axis=1) <= minhash.max_distance
