from collections import Counter
from itertools import combinations, product
from random import Random

import pytest
from pyspark.sql.functions import array, col, inline, lit

from caretime.llm import queries
from caretime.llm.flow import allocate_capped_shares, solve_min_cost_flow
from caretime.llm.mixing import mix_sources, repeat_copies, word_count
from tests.brute_force.layers import group_by
from tests.helpers import assert_same_rows, collect_rows, settings
from tests.llm import brute_force
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    create_documents_df,
    preserves_other_columns,
    generate_text,
)


def cap_and_redistribute(total, weights, caps):
    """Allocate the total by weight, redistributing the excess until no share exceeds its cap."""
    shares = {
        name: total * weight / sum(weights.values()) for name, weight in weights.items()
    }
    capped = {name: caps[name] for name in shares if shares[name] > caps[name]}
    remaining = {name: weight for name, weight in weights.items() if name not in capped}
    return (
        capped | cap_and_redistribute(total - sum(capped.values()), remaining, caps)
        if capped
        else shares
    )


@pytest.mark.parametrize("seed", range(20))
def test_capped_shares_match_recursive_redistribution(seed):
    rng = Random(seed)
    weights, caps = ({n: rng.randint(low, 9) for n in range(6)} for low in (1, 0))
    expected = cap_and_redistribute(seed * 2, weights, caps)
    assert allocate_capped_shares(seed * 2, weights, caps) == pytest.approx(expected)


def test_shared_tokens_are_allocated_to_source_without_exclusive_tokens():
    flow = solve_min_cost_flow(
        {("a", "b"): 320, ("a",): 320}, {"a": 320, "b": 320}, max_passes=2
    )
    assert flow == {"a": {("a",): 320}, "b": {("a", "b"): 320}}


@pytest.mark.parametrize("seed", range(25))
def test_min_cost_flow_matches_brute_force_optimum(seed):
    rng = Random(seed)
    patterns = rng.sample([p for n in (1, 2, 3) for p in combinations("abc", n)], 3)
    quotas = {name: rng.randrange(40) for name in "abc"}
    flow = solve_min_cost_flow(dict.fromkeys(patterns, 32), quotas, max_passes=1)
    assert all(name in pattern for name in flow for pattern in flow[name])
    assert all(flow[name].total() <= quotas[name] for name in quotas)

    subsets = [subset for n in (1, 2, 3) for subset in combinations(range(3), n)]
    capacity = {
        s: sum(quotas[name] for name in {n for p in s for n in patterns[p]})
        for s in subsets
    }
    allocations = product(range(33), repeat=3)
    feasible = (
        a
        for a in allocations
        if all(sum(a[p] for p in s) <= capacity[s] for s in subsets)
    )

    def objective(allocation):
        return sum(allocation), -sum(tokens**2 for tokens in allocation)

    actual = [sum(flow.values(), Counter())[pattern] for pattern in patterns]
    assert objective(actual) == max(map(objective, feasible))


def test_source_mix_approximates_targets_regardless_of_partitioning(spark, sources):
    result = queries.source_mix(spark, sources["larger"])
    assert result.schema.simpleString().startswith(
        "struct<doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint"
    )
    texts = read_column_by_id(sources["larger"], "documents", "text")
    rows = result.collect()
    assert {r.doc_id: r.size for r in rows} == {
        n: len(brute_force.words(texts[n])) for n in texts
    }
    assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)

    by_source = group_by(rows, lambda row: row.source)
    sizes = {
        name: sum(row.size for row in group)
        for name, group in sorted(by_source.items())
    }
    weights = {name: (3, 1, 2)[index % 3] for index, name in enumerate(sizes)}
    targets = cap_and_redistribute(
        1.5 * sum(sizes.values()), weights, {n: 2 * sizes[n] for n in sizes}
    )
    for name, group in by_source.items():
        assert (group[0].source_size, group[0].target) == (
            sizes[name],
            pytest.approx(targets[name]),
        )
        deviation = sum(row.taken for row in group) - targets[name]
        assert abs(deviation) <= max(row.size for row in group) / 2 + 1
    with settings(spark, {"spark.sql.shuffle.partitions": "11"}):
        assert_same_rows(queries.source_mix(spark, sources["larger"]), rows)


def test_overlapping_sources_meet_quotas_with_minimal_repetition(spark):
    memberships = [["web"], ["web"], ["books", "web", "web"], ["news", "books"]]
    rows = [(n, generate_text(n, 10), memberships[n % 4]) for n in range(400)]
    docs = create_documents_df(spark, rows, ", sources array<string>")
    mixed = mix_sources(
        docs, col("sources"), word_count(), {"web": 2, "books": 1, "news": 1}
    )
    draws = (
        mixed.select(inline("draws"))
        .groupBy("source", "target", "routed")
        .sum("copies")
    )
    expected = {"web": 200, "books": 100, "news": 100}
    assert_same_rows(draws, [(name, 10 * n, 10 * n, n) for name, n in expected.items()])
    assert_same_rows(repeat_copies(mixed), docs)


def test_different_seeds_sample_different_documents(spark):
    docs = create_documents_df(spark, [(n, "two words") for n in range(100)])
    mixes = (
        mix_sources(docs, lit(None), word_count(), {None: 1}, 0.5, seed=n)
        for n in (1, 2)
    )
    first, second = (
        set(collect_rows(repeat_copies(mix).select("doc_id"))) for mix in mixes
    )
    assert len(first) == len(second) == 50 and first != second


def test_handles_null_sources_empty_texts_and_duplicate_rows(spark):
    rows = [(n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(None, None, "empty"), (20, "a b", "Twice"), (20, "a b", "Twice")]
    mixed = queries.build_standard_mix(
        create_documents_df(spark, rows, ", source string"), word_count()
    )
    assert mixed.count() == len(rows) and preserves_other_columns(mixed)
    shares = (
        mixed.select(inline("draws"))
        .select("source", "source_size", "target")
        .distinct()
    )
    assert_same_rows(shares, [("Twice", 4, 8), ("empty", 0, 0), (None, 11, 14.5)])
    assert repeat_copies(mixed).filter("doc_id = 20").count() == 4


def test_handles_empty_input_and_rejects_too_many_patterns(spark):
    assert queries.build_standard_mix(
        create_documents_df(spark, [], ", source string"), word_count()
    ).isEmpty()
    docs = create_documents_df(spark, [(n, "word") for n in range(3)])
    with pytest.raises(ValueError, match="more than 2 patterns"):
        mix_sources(docs, array("doc_id"), word_count(), {}, max_patterns=2)
