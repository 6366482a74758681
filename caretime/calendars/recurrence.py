"""Expand events into occurrences, supporting every RFC 5545 rule part.

Each rule is split into cycle ranges, which are repartitioned evenly to avoid skew from large
calendars or high-frequency rules. Each range is then exploded into cycles, and each cycle into
start times. Only cycles near the horizon become rows, so the cost scales with the output size, and
no array holds more than one cycle's start times.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from caretime.calendars.grammar import instant
from caretime.calendars.horizon import Horizon
from caretime.calendars.parsing import extract_typed_events
from caretime.calendars.rules import CYCLE_STARTS, RULE_COLUMNS, cycle_index_sql
from caretime.functions.clock import SECONDS_PER_DAY
from caretime.session import repartition_evenly

# Larger than any time zone's UTC offset in either direction.
_ZONE_MARGIN_SECONDS = SECONDS_PER_DAY

# Approximate cap on start times per cycle range. A single-cycle range may exceed it.
_STARTS_PER_RANGE = 4096

_STARTS_PER_CYCLE = """size(cycle_parts) * IF(in_months, 31L, 1L) * size(tick_offsets)
                       * greatest(86400 DIV (tick * every), 1)"""

# Convert COUNT to a last start time, counting DTSTART as the first occurrence. Unless the rule has
# a fixed step, cycles are scanned in batches that double in size, so a small COUNT stays cheap.
_POWERS_OF_TWO = "transform(sequence(0, int(log2(n_cycles))), n -> shiftleft(1L, n))"
_LAST_START_BY_COUNT = f"""IF(NOT in_months AND NOT contains(upper(rule), 'BY'),
    bigint(least(wall_limit, wall_start + double(max_count - 1) * every * tick
                                          * IF(freq = 'WEEKLY', 7, 1))),
    aggregate({_POWERS_OF_TWO}, struct(max_count - 1 AS owed, wall_start AS wall),
        (earlier, width) -> IF(earlier.owed <= 0, earlier,
            aggregate(sequence(width - 1, least(2 * width - 2, n_cycles - 1)), earlier,
                (so_far, cycle) -> IF(so_far.owed <= 0, so_far, aggregate({CYCLE_STARTS}, so_far,
                    (last, wall) -> IF(last.owed > 0 AND wall > wall_start,
                        struct(last.owed - 1 AS owed, wall AS wall), last)))))).wall)"""

# The null range produces the row for the explicitly listed occurrences (DTSTART and RDATE).
_RANGES = """concat(array(NULL), IF(first_cycle <= last_cycle,
                                    sequence(first_cycle, last_cycle, per_range), array()))"""

_EXCLUSIONS_IN_RANGE = f"""filter(removed, start -> IF(range_start IS NULL,
    array_contains(listed.start_at, start),
    {cycle_index_sql(f"unix_seconds(start) + {_ZONE_MARGIN_SECONDS}")} >= range_start
    AND {cycle_index_sql(f"unix_seconds(start) - {_ZONE_MARGIN_SECONDS}")} <= range_end))"""

_IS_RECURRENCE = f"""
    wall > wall_start AND wall <= wall_limit
    AND (until_is_utc IS NOT TRUE OR wall < until - {_ZONE_MARGIN_SECONDS}
         OR unix_seconds({instant("wall", "zone")}) <= until)"""

_BLOCKS = f"""CASE
    WHEN cycle IS NULL THEN listed
    WHEN {_IS_RECURRENCE} THEN array(struct({instant("wall", "zone")} AS start_at,
                                            {instant("wall + wall_length", "zone")} AS end_at))
    END"""


def expand_calendars(parsed: DataFrame, keys: list[str], horizon: Horizon) -> DataFrame:
    """Expand parsed calendars into distinct, unclipped occurrences.

    The result has the columns ``keys``, ``start_at`` and ``end_at``.
    """
    return expand_events(extract_typed_events(parsed, keys), keys, horizon)


def expand_events(events: DataFrame, keys: list[str], horizon: Horizon) -> DataFrame:
    """Expand typed events into the distinct occurrences that overlap the horizon.

    An event occurs at DTSTART, at each RDATE and at each start time generated by its rule, unless
    excluded by an EXDATE or overridden by an event with RECURRENCE-ID. Occurrences keep the event's
    wall-clock times across DST transitions. Occurrences that end before they start are dropped.
    """
    return expand_events_with_duplicates(events, keys, horizon).distinct()


def expand_events_with_duplicates(
    events: DataFrame, keys: list[str], horizon: Horizon
) -> DataFrame:
    """Expand events like ``expand_events``, but skip the final deduplication and its shuffle."""
    start_times = _apply_column_steps(
        repartition_evenly(_split_into_cycle_ranges(events, horizon).drop("parts")),
        {"cycle": "explode_outer(sequence(range_start, range_end))"},
        {"walls": f"IF(cycle IS NULL, NULL, {CYCLE_STARTS})"},
        {"wall": "explode_outer(walls)"},
    )
    return (
        start_times.selectExpr(*keys, "removed", f"inline({_BLOCKS})")
        .filter("start_at <= end_at AND NOT array_contains(removed, start_at)")
        .filter(horizon.admits())
        .drop("removed")
    )


def _split_into_cycle_ranges(events: DataFrame, horizon: Horizon) -> DataFrame:
    """Return a row per rule and cycle range near the horizon, with only that range's exclusions."""
    lower_bound = f"{int(horizon.start.timestamp()) - _ZONE_MARGIN_SECONDS} - greatest(wall_length, 0)"
    upper_bound = int(horizon.end.timestamp()) + _ZONE_MARGIN_SECONDS
    return _apply_column_steps(
        events,
        # A RECURRENCE-ID override occurs once, regardless of its own recurrence properties.
        {
            "listed": """concat(array(struct(start_at, end_at)),
                                IF(recurrence_at IS NULL, added, array()))""",
            "removed": "IF(recurrence_at IS NULL, concat(skipped, moved), array())",
            "rule": "explode_outer(IF(recurrence_at IS NULL, rules, NULL))",
        },
        *RULE_COLUMNS,
        {
            "wall_limit": f"least({upper_bound}L, until + IF(until_is_utc, {_ZONE_MARGIN_SECONDS}, 0))"
        },
        {"n_cycles": f"greatest({cycle_index_sql('wall_limit')}, 0L) + 1"},
        {"wall_limit": f"IF(max_count IS NULL, wall_limit, {_LAST_START_BY_COUNT})"},
        {
            "first_cycle": f"greatest({cycle_index_sql(lower_bound)}, 0L)",
            "last_cycle": cycle_index_sql("wall_limit"),
            "per_range": f"1 + {_STARTS_PER_RANGE} DIV greatest({_STARTS_PER_CYCLE}, 1)",
        },
        {"range_start": f"explode({_RANGES})"},
        {"range_end": "least(range_start + per_range - 1, last_cycle)"},
        {
            "listed": "IF(range_start IS NULL, listed, NULL)",
            "removed": _EXCLUSIONS_IN_RANGE,
        },
    )


def _apply_column_steps(df: DataFrame, *steps: dict[str, str]) -> DataFrame:
    for step in steps:
        df = df.withColumns({name: expr(sql) for name, sql in step.items()})
    return df
