import math
import mmap
from itertools import accumulate
from pathlib import Path
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings, strategies

from caretime.llm import elias_fano, queries, token_files
from caretime.llm.tokenizing import BroadcastTokenizer
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    create_documents_df,
    generate_text,
    token_ids,
)

FRAGMENTS = [*" \n\t\x1c\x85\xa0 é7.🎈", " ", "  ", "word", "'s", "'", "<|endoftext|>"]
TEXTS = strategies.lists(strategies.sampled_from(FRAGMENTS), max_size=30).map("".join)


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def vocabulary(spark):
    return BroadcastTokenizer(spark, queries.TOKENIZER)


@given(strategies.lists(TEXTS | strategies.text(), max_size=8))
@settings(max_examples=400, deadline=None, derandomize=True)
def test_cached_encoding_matches_reference_tokenizer(vocabulary, texts):
    encoded = vocabulary.encode([text.encode() for text in texts])
    assert [ids.tolist() for ids in encoded] == list(map(token_ids, texts))


def test_supports_alternate_tokenizer_and_end_id_above_uint16(spark):
    text = "Two  WORDS, and more. "
    tokenizer_file = "word_bpe_49k.json"
    [ids] = BroadcastTokenizer(spark, tokenizer_file, end_id=70_000).encode(
        [text.encode()]
    )
    assert ids.tolist() == [*token_ids(text, tokenizer_file)[:-1], 70_000]


@given(
    strategies.lists(
        strategies.integers(0, 9) | strategies.integers(0, 2**64 - 1)
    ).map(sorted)
)
@settings(deadline=None, derandomize=True)
def test_elias_fano_round_trip(values):
    decoded = elias_fano.EliasFano(elias_fano.encode(values))
    assert decoded.to_array().tolist() == list(decoded) == values


def test_elias_fano_supports_random_access_in_near_optimal_space():
    values = np.cumsum(np.random.default_rng(1).integers(2000, size=10_000)).tolist()
    encoded = elias_fano.encode(values)
    assert 8 * len(encoded) / len(values) < 2.2 + math.log2(values[-1] / len(values))
    indices = [0, 255, 256, 257, 5000, 9999]
    assert [elias_fano.EliasFano(encoded)[n] for n in indices] == [
        values[n] for n in indices
    ]


def test_token_file_contents_match_documents_in_id_order(spark, sources):
    result = queries.token_file_contents(spark, sources["sample"])
    assert result.schema.simpleString() == (
        "struct<doc_id:bigint,start:bigint,n_tokens:bigint,ids_crc32:bigint>"
    )
    texts = read_column_by_id(sources["sample"], "documents", "text")
    ids = {doc_id: token_ids(texts[doc_id]) for doc_id in sorted(texts)}
    starts = accumulate(map(len, ids.values()), initial=0)
    expected = [
        (n, start, len(ids[n]), crc32(pack_token_ids(ids[n])))
        for n, start in zip(ids, starts)
    ]
    assert_same_rows(result, expected)


def test_edge_case_rows_round_trip_across_multiple_files(spark, vocabulary, tmp_path):
    rows = [(7 * n, generate_text(n, n)) for n in range(-20, 60)] + list(
        enumerate(EDGE_CASE_TEXTS, 500)
    )
    rows += [
        (None, "no id"),
        (0, "again"),
        (0, "again"),
        (-(2**63), "least"),
        (2**63 - 1, "most"),
    ]
    rows += [(3, generate_text(3, 50_000))]
    token_files.write_token_files(
        create_documents_df(spark, rows), vocabulary, str(tmp_path), 300
    )
    result = token_files.read_token_files(spark, str(tmp_path))
    result = token_files.with_corpus_offset(result, str(tmp_path))
    expected = [(doc_id, pack_token_ids(token_ids(text))) for doc_id, text in rows]
    assert_same_rows(result.select("doc_id", "token_ids"), expected)
    starts, lengths, doc_ids = zip(
        *sorted(collect_rows(result.select("start", "n_tokens", "doc_id")))
    )
    assert starts == tuple(accumulate(lengths[:-1], initial=0))
    assert doc_ids == (None, *sorted(doc_ids[1:]))

    files = list(Path(tmp_path, "data").glob("part-*"))
    assert len(files) > 10
    for path in files:
        with path.open("rb") as f:
            token_file = token_files.TokenFile(
                mmap.mmap(f.fileno(), 0, access=mmap.ACCESS_READ)
            )
        candidates = [
            token_ids(text)
            for doc_id, text in rows
            if doc_id == token_file.doc_ids()[-1]
        ]
        assert token_file[len(token_file) - 1].tolist() in candidates
    # A file truncated at either end must be rejected.
    for truncated in (files[0].read_bytes()[:-5], files[0].read_bytes()[1:]):
        with pytest.raises(ValueError, match="token file"):
            token_files.TokenFile(truncated)


def test_handles_empty_input(spark, vocabulary, tmp_path):
    token_files.write_token_files(
        create_documents_df(spark, []), vocabulary, str(tmp_path)
    )
    result = token_files.read_token_files(spark, str(tmp_path))
    assert token_files.with_corpus_offset(result, str(tmp_path)).isEmpty()
