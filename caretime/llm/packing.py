"""Sequence packing using shortest-pack-first histogram packing (Krell et al., 2021).

Documents are split into chunks no longer than one sequence. The packing plan is computed from the
chunk length histogram alone, so its cost scales with sequence length rather than corpus size.
Chunks are then matched to the plan by their rank among chunks of the same length.
"""

import heapq
import math
from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    when,
)

from caretime.llm.batches import Batches, map_batches, split_batches_by_size
from caretime.llm.frames import document_id, stored, text_bytes
from caretime.llm.tokenizing import BroadcastTokenizer
from caretime.operators.joins import broadcast_if_small
from caretime.operators.running import with_running_aggregates

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long"


class Placement(NamedTuple):
    """Maps a piece of each of ``count`` consecutively ranked chunks to consecutive sequences."""

    chunk_length: int
    first_rank: int
    count: int
    skip: int
    length: int
    first_sequence: int
    offset: int


class _PackGroup(NamedTuple):
    """Consecutive sequences with the same packing pattern, each holding ``used`` tokens."""

    used: int
    first: int
    count: int


def pack_documents(
    docs: DataFrame,
    vocabulary: BroadcastTokenizer,
    capacity: int = 1024,
    max_padding: float = 0.002,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, returning one row per piece.

    Each piece has a ``doc_id``, a ``start`` and ``length`` within the document's ``doc_tokens``
    tokens, a ``sequence_id`` and ``offset`` in that sequence, and ``token_ids`` as little-endian
    unsigned 32-bit integers. Every input row is packed regardless of its id, including duplicates.
    Null or empty text yields only the end token. See ``plan_packs`` for ``max_padding``.
    """
    chunks = _build_chunks_with_ids(
        docs.select(document_id(), text_bytes()), vocabulary, capacity
    )
    placed_chunks = chunks.drop("length").join(
        _assign_placements(chunks.drop("ids"), capacity, max_padding), "chunk"
    )
    schema = f"{_PIECE_SCHEMA}, sequence_id long, offset long, token_ids binary"
    return map_batches(placed_chunks, _pieces, schema, vocabulary.dtype)


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Aggregate pieces into one row per sequence, with ``token_ids``, ``doc_ids`` and ``lengths``.

    A sequence is padded to ``capacity``, unless its length is a power of two.
    """
    piece = struct("offset", "doc_id", "length", "token_ids")
    sequences = pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(piece)).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    token_ids = aggregate("pieces.token_ids", lit(b""), lambda acc, x: concat(acc, x))
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        capacity
    )
    padded_ids = rpad(
        token_ids, (4 * padded_length).cast("int"), lit(pad_id.to_bytes(4, "little"))
    )
    return sequences.select(
        "sequence_id",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
        padded_ids.alias("token_ids"),
    )


def plan_packs(
    histogram: Mapping[int, int], capacity: int, max_padding: float
) -> list[Placement]:
    """Assign chunks to the shortest open packs or to new packs, in descending order of length.

    The pack count is capped to limit padding to ``max_padding`` of the token count, rounded up to a
    whole pack. At the cap, a chunk that fits no pack is split to fill the shortest one, and its
    remainder is requeued. If ``max_padding`` is 1, chunks are never split.
    """
    n_tokens = sum(length * count for length, count in histogram.items())
    max_packs = math.ceil(n_tokens * (1 + max_padding) / capacity)
    n_packs = 0
    pending = defaultdict(
        list, {length: [(length, 0, n)] for length, n in histogram.items() if n}
    )
    open_packs: list[_PackGroup] = []
    placements = []
    for length in range(capacity, 0, -1):
        while pending[length]:
            chunk_length, rank, n_chunks = pending[length].pop()
            if n_packs == max_packs or (
                open_packs and open_packs[0].used + length <= capacity
            ):
                packs = heapq.heappop(open_packs)
            else:
                packs_needed = -(-n_chunks // (capacity // length))
                packs = _PackGroup(0, n_packs, min(packs_needed, max_packs - n_packs))
                n_packs += packs.count

            count, piece_length = min(n_chunks, packs.count), min(
                length, capacity - packs.used
            )
            skip = chunk_length - length
            placements.append(
                Placement(
                    chunk_length,
                    rank,
                    count,
                    skip,
                    piece_length,
                    packs.first,
                    packs.used,
                )
            )
            if packs.used + piece_length < capacity:
                heapq.heappush(
                    open_packs,
                    _PackGroup(packs.used + piece_length, packs.first, count),
                )
            if count < packs.count:
                remaining_packs = _PackGroup(
                    packs.used, packs.first + count, packs.count - count
                )
                heapq.heappush(open_packs, remaining_packs)
            if piece_length < length:
                pending[length - piece_length].append((chunk_length, rank, count))
            if count < n_chunks:
                pending[length].append((chunk_length, rank + count, n_chunks - count))
    return placements


@stored
def _build_chunks_with_ids(
    texts: DataFrame, vocabulary: BroadcastTokenizer, capacity: int
) -> DataFrame:
    chunks = map_batches(
        texts, _chunks, f"{_PIECE_SCHEMA}, ids binary", vocabulary, capacity
    )
    return chunks.withColumn("chunk", monotonically_increasing_id())


@stored
def _assign_placements(
    chunks: DataFrame, capacity: int, max_padding: float
) -> DataFrame:
    placements = plan_packs(
        dict(chunks.groupBy("length").count().collect()), capacity, max_padding
    )
    schema = ", ".join(f"{name} long" for name in Placement._fields)
    plan_df = chunks.sparkSession.createDataFrame(placements, schema)

    # Rank by hash to avoid packing adjacent documents into the same sequence.
    hashed_chunks = chunks.selectExpr(
        "chunk", "length AS chunk_length", "xxhash64(doc_id, start) AS turn"
    )
    rank_agg = {"rank": ("sum", lit(1))}
    return (
        with_running_aggregates(
            hashed_chunks, ["chunk_length"], ["turn", "chunk"], before=rank_agg
        )
        .join(broadcast_if_small(plan_df, len(placements)), "chunk_length")
        .filter("rank >= first_rank AND rank < first_rank + count")
        .withColumn("sequence_id", expr("first_sequence + rank - first_rank"))
        .select("chunk", "skip", "length", "sequence_id", "offset")
    )


def _chunks(
    batches: Batches, vocabulary: BroadcastTokenizer, capacity: int
) -> Iterator[tuple]:
    for batch in split_batches_by_size(batches, "text"):
        encoded = vocabulary.encode(batch["text"].to_pylist())
        rows = []
        for doc_id, token_ids in zip(batch["doc_id"].to_pylist(), encoded):
            for start in range(0, len(token_ids), capacity):
                chunk = token_ids[start : start + capacity]
                rows.append(
                    (doc_id, start, len(chunk), len(token_ids), chunk.tobytes())
                )
        yield tuple(zip(*rows))


def _pieces(batches: Batches, dtype: np.dtype) -> Iterator[tuple]:
    for batch in split_batches_by_size(batches, "ids"):
        slices = zip(*(batch[name].to_pylist() for name in ("ids", "skip", "length")))
        yield (
            batch["doc_id"],
            batch["start"].to_numpy() + batch["skip"].to_numpy(),
            *(
                batch[name]
                for name in ("length", "doc_tokens", "sequence_id", "offset")
            ),
            [
                np.frombuffer(token_ids, dtype)[skip : skip + length]
                .astype("<u4")
                .tobytes()
                for token_ids, skip, length in slices
            ],
        )
