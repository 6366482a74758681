from hashlib import sha256
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings, strategies

from caretime.llm import queries
from caretime.llm.substring_dedup import (
    bytes_outside_spans,
    remove_repeats,
    with_repeated_spans,
)
from caretime.llm.suffix_array import compute_lcp_array, build_suffix_array
from tests.helpers import assert_same_rows
from tests.llm import brute_force
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    create_documents_df,
    preserves_other_columns,
    generate_text,
)

SMALL_ALPHABET_BYTES = strategies.lists(
    strategies.sampled_from(b"\x00ab\xff"), min_size=1
).map(bytes)


@given(
    SMALL_ALPHABET_BYTES | strategies.binary(min_size=1),
    strategies.sampled_from([1, 3, 1000]),
)
@settings(max_examples=300, deadline=None, derandomize=True)
def test_suffix_and_lcp_arrays_match_brute_force(text, depth):
    suffix_array = build_suffix_array(np.frombuffer(text, np.uint8), depth)
    assert sorted(suffix_array) == list(range(len(text)))
    prefixes = [text[start : start + depth] for start in suffix_array]
    assert prefixes == sorted(prefixes, key=lambda prefix: prefix.ljust(depth, b"\x00"))
    expected_lcp = [len(commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)]
    assert (
        compute_lcp_array(np.frombuffer(text, np.uint8), suffix_array, depth).tolist()
        == expected_lcp
    )


def test_repeated_passages_match_brute_force(spark, sources):
    result = queries.repeated_passages(spark, sources["larger"])
    assert result.schema.simpleString() == (
        "struct<doc_id:bigint,n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string>"
    )
    texts = read_column_by_id(sources["larger"], "documents", "text")
    expected = [
        (
            doc_id,
            size := len(text.encode()),
            size - len(deduped),
            len(spans),
            sha256(deduped).hexdigest(),
        )
        for (doc_id, text), (spans, deduped) in zip(
            texts.items(), brute_force.find_repeated_spans(texts.values(), 400)
        )
    ]
    assert_same_rows(result, expected)


@pytest.mark.parametrize(
    "window, array_bytes", [(60, 300), (60, 1 << 17), (9, 1 << 17), (1, 64)]
)
def test_spans_are_exact_for_frequent_passages_periodic_texts_and_edge_cases(
    spark, window, array_bytes
):
    rng = Random(1)
    passage = generate_text(0, 20)
    long_text = generate_text(1, 30_000)
    texts = [
        f"{generate_text(n, 9)} {passage[n % 3 * 20 :]} {generate_text(-n - 99, n % 9)}"
        for n in range(2, 50)
    ]
    texts += ["".join(rng.choices("ab", [12, 1], k=400)) for _ in range(6)]
    texts += [
        "y" * window,
        "z" * (window + 1),
        "pq" * window,
        long_text + long_text[90_000:90_070],
    ]
    for length, alphabet in ((window, "0123456789"), (window - 1, "ABCDEFGHIJ")):
        shared = "".join(rng.choices(alphabet, k=length))
        texts += [f"<{shared}>", f"[{shared}]"]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS]),
        (0, generate_text(70, 30)),
        *[(None, generate_text(71, 30))] * 2,
    ]
    result = with_repeated_spans(create_documents_df(spark, rows), window, array_bytes)
    expected = zip(
        rows, brute_force.find_repeated_spans([text for _, text in rows], window)
    )
    assert_same_rows(
        result.select("doc_id", "spans", bytes_outside_spans()),
        [(doc_id, *reference) for (doc_id, _), reference in expected],
    )


def test_matches_do_not_cross_documents_and_partial_characters_are_removed(spark):
    rows = [
        (1, "abcd"),
        (2, "efgh"),
        (3, "abcdefgh"),
        (4, "1 shared é."),
        (5, "2 shared è."),
    ]
    result = remove_repeats(
        create_documents_df(spark, [*rows, (6, None)]).coalesce(1), min_bytes=8
    )
    assert_same_rows(
        result.select("doc_id", "text"), [*rows[:3], (4, "1."), (5, "2."), (6, None)]
    )
    assert preserves_other_columns(result)


def test_handles_empty_input(spark):
    assert remove_repeats(create_documents_df(spark, [])).isEmpty()
