"""Allocate a token budget across sources and fill their quotas from overlapping token pools."""

from collections import Counter, defaultdict, deque
from collections.abc import Hashable, Mapping
from fractions import Fraction

Source = Hashable
Pattern = tuple[Source, ...]

_STEPS_PER_PASS = 32


def allocate_capped_shares(
    total: float, weights: Mapping[Source, float], caps: Mapping[Source, float]
) -> dict[Source, float]:
    """Allocate ``total`` by weight, capping each share and redistributing the excess."""
    shares = dict.fromkeys(weights, 0.0)
    active_weights = {
        source: Fraction(weight) for source, weight in weights.items() if weight > 0
    }
    remaining = Fraction(total)
    remaining_weight = sum(active_weights.values())
    for source in sorted(
        active_weights,
        key=lambda source: Fraction(caps[source]) / active_weights[source],
    ):
        share = min(
            remaining * active_weights[source] / remaining_weight,
            Fraction(caps[source]),
        )
        shares[source] = float(share)
        remaining = remaining - share
        remaining_weight = remaining_weight - active_weights[source]
    return shares


def solve_min_cost_flow(
    sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_passes: int
) -> dict[Source, Counter[Pattern]]:
    """Return the number of tokens each source draws from each pattern it belongs to.

    This is a min-cost max-flow problem. A pattern's capacity is ``max_passes`` times its size,
    released in small steps of increasing per-token cost, so repetition is spread as evenly as the
    overlaps allow. Those steps are the only arcs with a cost, so the cheapest augmenting path is
    any path from the cheapest step that has one.
    """
    flow: dict[Source, Counter[Pattern]] = defaultdict(Counter)
    demand, used = Counter(quotas), Counter()
    active_patterns = list(sizes)
    for step in range(1, max_passes * _STEPS_PER_PASS + 1):
        blocked = set()
        for pattern in active_patterns:
            capacity = sizes[pattern] * step // _STEPS_PER_PASS
            while used[pattern] < capacity and pattern not in blocked:
                used[pattern] += _augment(
                    pattern, capacity - used[pattern], flow, demand, blocked
                )
        active_patterns = [
            pattern for pattern in active_patterns if pattern not in blocked
        ]
    return {source: +flow[source] for source in quotas}


def _augment(
    start: Pattern, supply: int, flow: dict, demand: Counter, blocked: set
) -> int:
    """Push tokens along an augmenting path from ``start`` to an unmet quota and return the amount.

    Saturated sources on the path are rerouted to other patterns. If there is no path, the visited
    patterns are added to ``blocked``.
    """
    prev_pattern: dict[Source, Pattern] = {}
    prev_source: dict[Pattern, Source] = {}
    queue = deque([start])
    while queue:
        pattern = queue.popleft()
        for source in (source for source in pattern if source not in prev_pattern):
            prev_pattern[source] = pattern
            if demand[source] > 0:
                path = [source]
                while prev_pattern[path[-1]] != start:
                    path.append(prev_source[prev_pattern[path[-1]]])
                reverse_arcs = [
                    (prev, prev_pattern[node]) for node, prev in zip(path, path[1:])
                ]
                amount = min(
                    supply,
                    demand[source],
                    *(flow[prev][supplier] for prev, supplier in reverse_arcs)
                )
                for node in path:
                    flow[node][prev_pattern[node]] += amount
                for prev, supplier in reverse_arcs:
                    flow[prev][supplier] -= amount
                demand[source] -= amount
                return amount
            for neighbour, amount in flow[source].items():
                if (
                    amount
                    and neighbour != start
                    and neighbour not in prev_source
                    and neighbour not in blocked
                ):
                    prev_source[neighbour] = source
                    queue.append(neighbour)
    blocked.update([start], prev_source)
    return 0
