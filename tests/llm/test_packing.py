import math
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
from hypothesis import given, settings, strategies

from caretime.llm import queries
from caretime.llm.packing import assemble_sequences, pack_documents, plan_packs
from caretime.llm.tokenizing import BroadcastTokenizer
from tests.brute_force.layers import group_by
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    create_documents_df,
    generate_text,
    token_ids,
)

HISTOGRAMS = strategies.dictionaries(
    strategies.integers(1, 16), strategies.integers(1, 12)
)


def contiguous_length(spans):
    """Assert that the (start, length) spans are contiguous from 0 and return their total length."""
    offset = 0
    for start, length in sorted(spans):
        assert start == offset and length > 0
        offset += length
    return offset


def expand_placements(placements):
    chunks = defaultdict(list)
    sequences = defaultdict(list)
    for placement in placements:
        for n in range(placement.count):
            chunks[placement.chunk_length, placement.first_rank + n].append(
                (placement.skip, placement.length)
            )
            sequences[placement.first_sequence + n].append(
                (placement.offset, placement.length)
            )
    return chunks, sequences


@given(HISTOGRAMS, strategies.sampled_from([0, 0.1, 1]))
@settings(max_examples=300, deadline=None, derandomize=True)
def test_plan_packs_every_token_once_within_padding_limit(histogram, max_padding):
    chunks, sequences = expand_placements(plan_packs(histogram, 16, max_padding))
    expected = {
        (length, n): length for length, count in histogram.items() for n in range(count)
    }
    assert {
        chunk: contiguous_length(spans) for chunk, spans in chunks.items()
    } == expected
    assert all(contiguous_length(spans) <= 16 for spans in sequences.values())
    assert sorted(sequences) == list(range(len(sequences)))
    assert len(sequences) <= math.ceil(sum(expected.values()) * (1 + max_padding) / 16)
    assert max_padding < 1 or all(len(spans) == 1 for spans in chunks.values())


def test_chunk_is_assigned_to_shortest_pack():
    _, sequences = expand_placements(plan_packs({7: 1, 6: 1, 3: 1, 2: 1}, 10, 1))
    assert sequences == {0: [(0, 7), (7, 2)], 1: [(0, 6), (6, 3)]}


def test_plan_size_is_bounded_for_large_corpus():
    histogram = {length: 10**9 + length**3 for length in range(1, 1025)}
    assert len(plan_packs(histogram, 1024, 0.002)) < 50_000


def test_packed_pieces_cover_documents_and_sequences_without_gaps_or_overlaps(
    spark, sources
):
    result = queries.packed_pieces(spark, sources["sample"])
    assert result.schema.simpleString() == (
        "struct<doc_id:bigint,start:bigint,length:bigint,ids_crc32:bigint,doc_tokens:bigint,"
        "sequence_id:bigint,offset:bigint>"
    )
    pieces = result.collect()
    by_document = group_by(pieces, lambda piece: piece.doc_id)
    for doc_id, text in read_column_by_id(
        sources["sample"], "documents", "text"
    ).items():
        ids, group = np.array(token_ids(text), "<u4"), by_document[doc_id]
        assert (
            contiguous_length((p.start, p.length) for p in group)
            == len(ids)
            == group[0].doc_tokens
        )
        assert all(p.ids_crc32 == crc32(ids[p.start :][: p.length]) for p in group)
    sequences = group_by(pieces, lambda piece: piece.sequence_id).values()
    lengths = [
        contiguous_length((p.offset, p.length) for p in group) for group in sequences
    ]
    assert max(lengths) == 1024 and np.mean(lengths) > 0.99 * 1024


def test_sequences_preserve_all_tokens_of_edge_case_and_duplicate_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (50, generate_text(0, 5000)),
        *[(51, generate_text(1, 9))] * 40,
    ]
    pieces = pack_documents(
        create_documents_df(spark, rows),
        BroadcastTokenizer(spark, queries.TOKENIZER),
        64,
    )
    actual = Counter()
    for sequence in assemble_sequences(pieces, 64, pad_id=70_000).collect():
        ids = np.frombuffer(sequence.token_ids, "<u4").tolist()
        n_tokens = sum(sequence.lengths)
        assert ids[n_tokens:] == [70_000] * (
            0 if n_tokens.bit_count() == 1 else 64 - n_tokens
        )
        doc_ids = (
            n
            for n, length in zip(sequence.doc_ids, sequence.lengths)
            for _ in range(length)
        )
        actual.update(zip(doc_ids, ids))
    assert actual == Counter(
        (doc_id, n) for doc_id, text in rows for n in token_ids(text)
    )


def test_handles_empty_input(spark):
    assert pack_documents(
        create_documents_df(spark, []), BroadcastTokenizer(spark, queries.TOKENIZER)
    ).isEmpty()
