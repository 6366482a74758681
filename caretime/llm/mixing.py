"""Mix overlapping sources to match target weights.

Document sizes are aggregated by membership pattern, the set of sources a document belongs to. A
minimum-cost flow over these totals decides how many tokens each source samples from each pattern.
A pattern's documents are sorted by a seeded hash, the same order for every pass, and its sources
are assigned consecutive ranges of that sequence. Each range is defined by its two boundaries, so
sampling does not shuffle the text.
"""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    lit,
    regexp_count,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from caretime.llm.flow import allocate_capped_shares, solve_min_cost_flow
from caretime.llm.frames import stored, unique_column_name
from caretime.operators.running import with_running_aggregates
from caretime.session import materialize

Name = str | None
Weights = Mapping[Name, float] | Callable[[Sequence[Name]], Mapping[Name, float]]


def word_count() -> Column:
    """Count the words in ``text``, split on ASCII whitespace; null text counts as 0."""
    return zeroifnull(regexp_count("text", lit(r"[^\x20\x09-\x0D]+"))).cast("long")


def mix_sources(
    docs: DataFrame,
    sources: Column,
    size: Column,
    weights: Weights,
    budget: float = 1.0,
    max_passes: int = 2,
    seed: int = 0,
    max_patterns: int = 100_000,
) -> DataFrame:
    """Add each document's sample count (``copies``) and its per-source breakdown (``draws``).

    ``sources`` is the array of source names for a document. Null is a valid name, and is also used
    for a null or empty array. A null or negative ``size`` is treated as 0. ``budget`` times the
    total size is split among sources by ``weights``, either a mapping or a function of the source
    names (in code point order, nulls last). Sources without a weight get nothing. Each target is
    capped at ``max_passes`` times the source size, and each document at ``max_passes`` copies.

    ``draws`` has one entry per source of the document: the ``source``, its ``source_size`` and
    ``target``, the amount ``routed`` to it by the flow (below target only if overlapping sources
    exhaust their shared capacity), and the ``copies`` sampled for it. Documents are never split, so
    a source's total is within one document per pattern of the routed amount. Rows with the same
    ``doc_id`` are sampled together.

    The flow is solved on the driver, so more than ``max_patterns`` patterns raises ``ValueError``.
    """
    names = sort_array(array_distinct(sources.cast("array<string>")))
    pattern = when(F.size(names) > 0, names).otherwise(array(lit(None)))
    sort_key = xxhash64(lit(seed), "doc_id")
    sized = docs.select(pattern, sort_key, greatest(size.cast("long"), lit(0)))
    plan = _plan_mix(
        sized.toDF("pattern", "turn", "size"), weights, budget, max_passes, max_patterns
    )

    def count_copies_before(boundary: Column) -> Column:
        return boundary["passes"] + (sort_key <= boundary["last_turn"]).eqNullSafe(
            True
        ).cast("int")

    def build_draw(source_range: Column) -> Column:
        copies = count_copies_before(source_range["ends"]) - count_copies_before(
            source_range["begins"]
        )
        return source_range["share"].withField("copies", copies)

    join_key = unique_column_name(docs, "pattern")
    ranges_col = unique_column_name(docs, "stretches")
    return (
        docs.withColumn(join_key, pattern)
        .join(broadcast(plan.toDF(join_key, ranges_col)), join_key)
        .withColumn("draws", transform(ranges_col, build_draw))
        .withColumn("copies", expr("aggregate(draws.copies, 0, (sum, n) -> sum + n)"))
        .drop(join_key, ranges_col)
    )


def repeat_copies(mixed: DataFrame) -> DataFrame:
    """Explode the output of ``mix_sources`` into one row per sampled copy."""
    copy_col = unique_column_name(mixed, "copy")
    repeated = mixed.withColumn(copy_col, explode(array_repeat(lit(0), "copies")))
    return repeated.drop(copy_col, "copies", "draws")


@stored
def _plan_mix(
    sized: DataFrame,
    weights: Weights,
    budget: float,
    max_passes: int,
    max_patterns: int,
) -> DataFrame:
    """Return each ``pattern`` with the document ranges (``stretches``) assigned to its sources."""
    doc_sizes = materialize(
        sized.groupBy("pattern", "turn").agg(F.sum("size").alias("size"))
    )
    totals = (
        doc_sizes.groupBy("pattern")
        .sum("size")
        .orderBy("pattern")
        .take(max_patterns + 1)
    )
    if len(totals) > max_patterns:
        raise ValueError(f"The sources overlap in more than {max_patterns} patterns.")
    pattern_sizes = {tuple(pattern): size for pattern, size in totals}
    source_ranges = sized.sparkSession.createDataFrame(
        _allocate_source_ranges(pattern_sizes, weights, budget, max_passes),
        "pattern array<string>, "
        "share struct<source: string, source_size: long, target: double, routed: long>, "
        "begins struct<passes: int, rest: long>, ends struct<passes: int, rest: long>",
    )

    def resolve_boundary(name: str) -> Column:
        """Resolve a boundary to the sort key of the last document whose midpoint precedes it."""
        is_before = 2 * col("before") + col("size") < 2 * col(f"{name}.rest")
        last_sort_key = F.max(when(is_before, col("turn"))).alias("last_turn")
        return struct(F.max(f"{name}.passes").alias("passes"), last_sort_key).alias(
            name
        )

    return (
        with_running_aggregates(
            doc_sizes, ["pattern"], ["turn"], before={"before": ("sum", col("size"))}
        )
        .join(broadcast(source_ranges), "pattern")
        .groupBy("pattern", "share")
        .agg(resolve_boundary("begins"), resolve_boundary("ends"))
        .groupBy("pattern")
        .agg(
            sort_array(collect_list(struct("share", "begins", "ends"))).alias(
                "stretches"
            )
        )
    )


def _allocate_source_ranges(
    pattern_sizes: dict[tuple, int], weights: Weights, budget: float, max_passes: int
) -> list:
    source_sizes = Counter()
    for pattern, size in pattern_sizes.items():
        source_sizes.update(dict.fromkeys(pattern, size))
    names = sorted(source_sizes, key=lambda name: (name is None, name))
    weights = weights(names) if callable(weights) else weights
    targets = allocate_capped_shares(
        budget * sum(pattern_sizes.values()),
        {name: weights.get(name, 0) for name in names},
        {name: max_passes * source_sizes[name] for name in names},
    )
    flows = solve_min_cost_flow(
        pattern_sizes, {name: round(targets[name]) for name in names}, max_passes
    )
    shares = {n: (n, source_sizes[n], targets[n], flows[n].total()) for n in names}

    rows = []
    for pattern, size in pattern_sizes.items():
        end = 0
        for name in pattern:
            start, end = end, end + flows[name][pattern]
            rows.append(
                (
                    pattern,
                    shares[name],
                    divmod(start, size or 1),
                    divmod(end, size or 1),
                )
            )
    return rows
