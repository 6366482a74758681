"""Parse recurrence rules into columns and generate the start times within each cycle.

A *cycle* is the year, month, week or day given by the rule's FREQ, or a day for sub-daily
frequencies. Cycle 0 contains DTSTART. A *tick* is the unit the rule steps by (day, hour, minute or
second). BYHOUR, BYMINUTE and BYSECOND expand a tick when their unit is smaller than the tick.

With BYWEEKNO, a year runs from week 1 to its last week, even across calendar year boundaries.
"""

from caretime.calendars.grammar import MAX_DURATION_SECONDS, WEEKDAYS, wall_seconds


def _to_date_sql(wall_seconds: str) -> str:
    return f"date_from_unix_date(int(floor(({wall_seconds}) / 86400)))"


def _weekday_number_sql(weekday: str) -> str:
    return f"(find_in_set({weekday}, '{','.join(WEEKDAYS)}') - 1)"


def _midweek_sql(day: str) -> str:
    """Build SQL for the fourth day of a date's week, which determines its week-based year."""
    return f"date_add({day}, 3 - pmod(weekday({day}) - week_start, 7))"


def _cycle_reference_day_sql(day: str) -> str:
    """Build SQL for the date that sets a day's cycle: itself, or midweek for week-based years."""
    return f"IF(in_week_years, {_midweek_sql(day)}, {day})"


def _int_list_part_sql(part: str) -> str:
    return f"CAST(split(parts.{part}, ',') AS array<int>)"


def _capped_int_part_sql(part: str) -> str:
    """Build SQL that parses COUNT or INTERVAL, capped at ``MAX_DURATION_SECONDS``.

    Both may have any number of digits, but all values above the cap behave the same.
    """
    capped = f"bigint(least(double(parts.{part}), {MAX_DURATION_SECONDS}))"
    return f"IF(parts.{part} IS NULL, NULL, {capped})"


def _matches_by_part_sql(part_values: str, *positions: str) -> str:
    """Build a SQL predicate that is true if a BYxxx part is absent or contains any given position.

    Several ``positions`` can be passed because a part may count from the start or from the end.
    """
    contains_any = " OR ".join(
        f"array_contains({part_values}, {position})" for position in positions
    )
    return f"({part_values} IS NULL OR {contains_any})"


def _select_positions_sql(candidates: str, positions: str) -> str:
    """Build SQL that filters an array column to the elements selected by BYSETPOS."""
    is_selected = _matches_by_part_sql(
        positions, "place + 1", f"place - size({candidates})"
    )
    return f"filter({candidates}, (candidate, place) -> {is_selected})"


def _expand_time_unit_sql(part_values: str, unit_seconds: int, modulus: int) -> str:
    """Build SQL for the hours, minutes or seconds into which a coarser tick expands."""
    default_values = (
        f"array(int(pmod(wall_start, {unit_seconds * modulus}) DIV {unit_seconds}))"
    )
    explicit_values = f"sort_array(array_distinct({part_values}))"
    return f"IF(tick > {unit_seconds}, coalesce({explicit_values}, {default_values}), array(0))"


_PARSED_RULE_COLUMNS = {
    "freq": "parts.FREQ",
    "every": f"coalesce({_capped_int_part_sql('INTERVAL')}, 1L)",
    "max_count": _capped_int_part_sql("COUNT"),
    "until_text": "parts.UNTIL",
    "until_is_utc": "endswith(parts.UNTIL, 'Z')",
    "week_start": _weekday_number_sql("coalesce(parts.WKST, 'MO')"),
    "by_month": _int_list_part_sql("BYMONTH"),
    "by_week": _int_list_part_sql("BYWEEKNO"),
    "by_year_day": _int_list_part_sql("BYYEARDAY"),
    "by_month_day": _int_list_part_sql("BYMONTHDAY"),
    "by_day": "split(parts.BYDAY, ',')",
    "by_hour": _int_list_part_sql("BYHOUR"),
    "by_minute": _int_list_part_sql("BYMINUTE"),
    "by_second": _int_list_part_sql("BYSECOND"),
    "by_position": _int_list_part_sql("BYSETPOS"),
    "names_no_day": """coalesce(parts.BYDAY, parts.BYMONTHDAY, parts.BYYEARDAY, parts.BYWEEKNO)
                       IS NULL""",
    "names_only_weeks": """(parts.FREQ = 'WEEKLY' OR parts.BYWEEKNO IS NOT NULL)
                           AND coalesce(parts.BYDAY, parts.BYMONTHDAY, parts.BYYEARDAY) IS NULL""",
    "in_week_years": "parts.FREQ = 'YEARLY' AND parts.BYWEEKNO IS NOT NULL",
    "in_months": "parts.FREQ IN ('YEARLY', 'MONTHLY')",
    "tick": """CASE parts.FREQ WHEN 'SECONDLY' THEN 1 WHEN 'MINUTELY' THEN 60
                               WHEN 'HOURLY' THEN 3600 ELSE 86400 END""",
    "start_day": _to_date_sql("wall_start"),
}

# Omitted rule parts default to values derived from DTSTART.
_DEFAULTED_RULE_COLUMNS = {
    "by_month": """coalesce(by_month,
                            IF(freq = 'YEARLY' AND names_no_day, array(month(start_day)), NULL))""",
    "by_month_day": "IF(in_months AND names_no_day, array(day(start_day)), by_month_day)",
    "by_weekday": f"""IF(names_only_weeks, array(weekday(start_day)),
                         transform(by_day, item -> {_weekday_number_sql("right(item, 2)")}))""",
    # Encode the nth weekday as 7 * n + weekday, where n = 0 matches every such weekday.
    "by_nth_weekday": f"""
        transform(IF(in_months AND parts.BYDAY RLIKE '[0-9]', by_day, NULL), item ->
            7 * coalesce(try_cast(left(item, length(item) - 2) AS int), 0)
            + {_weekday_number_sql("right(item, 2)")})""",
    "nth_of_year": "freq = 'YEARLY' AND by_month IS NULL",
    "tick_offsets": f"""
        flatten(transform({_expand_time_unit_sql("by_hour", 3600, 24)}, h ->
            flatten(transform({_expand_time_unit_sql("by_minute", 60, 60)}, m ->
                transform({_expand_time_unit_sql("by_second", 1, 60)}, s -> h * 3600L + m * 60 + s)))))""",
    "origin": f"""CASE freq
        WHEN 'YEARLY' THEN trunc({_cycle_reference_day_sql("start_day")}, 'year')
        WHEN 'MONTHLY' THEN trunc(start_day, 'month')
        WHEN 'WEEKLY' THEN date_sub(start_day, pmod(weekday(start_day) - week_start, 7))
        ELSE start_day END""",
    "stride": """CASE freq WHEN 'YEARLY' THEN 12 * every WHEN 'WEEKLY' THEN 7 * every
                 ELSE IF(tick = 86400, every, 1L) END""",
    "until": f"{wall_seconds('until_text')} + IF(length(until_text) = 8, 86399, 0)",
}

_CYCLE_COLUMNS = {
    # Month or day offsets from the beginning of a cycle that can contain a start time.
    "cycle_parts": f"""CASE freq
        WHEN 'YEARLY' THEN filter(IF(in_week_years, sequence(-1, 12), sequence(0, 11)), later ->
                                  {_matches_by_part_sql("by_month", "pmod(later, 12) + 1")})
        WHEN 'WEEKLY' THEN filter(sequence(0, 6), later ->
                                  {_matches_by_part_sql("by_weekday", "(week_start + later) % 7")})
        ELSE array(0) END""",
    "tick_offsets": f"""IF(tick = 86400, tick_offsets,
                           {_select_positions_sql("tick_offsets", "by_position")})""",
}

# Steps that derive the columns used below from a ``rule`` string and its event's ``wall_start``.
RULE_COLUMNS = (
    {"parts": "str_to_map(upper(rule), ';', '=')"},
    _PARSED_RULE_COLUMNS,
    _DEFAULTED_RULE_COLUMNS,
    _CYCLE_COLUMNS,
)


def cycle_index_sql(wall_seconds: str) -> str:
    """Build SQL for the index of the last cycle that begins at or before a wall-clock time."""
    day = _to_date_sql(wall_seconds)
    reference_day = _cycle_reference_day_sql(_to_date_sql(wall_seconds))
    month_offset = f"(year({reference_day}) - year(origin)) * 12 + month({reference_day}) - month(origin)"
    return f"""floor(CASE WHEN in_months THEN {month_offset}
                          WHEN NOT in_months THEN datediff({day}, origin) END / stride)"""


_CYCLE_DAYS = """
    IF(in_months,
       flatten(transform(cycle_parts, part -> sequence(
           add_months(origin, int(cycle * stride) + part),
           last_day(add_months(origin, int(cycle * stride) + part))))),
       transform(cycle_parts, part -> date_add(origin, int(cycle * stride) + part)))"""


def _days_left_in_year_sql(day: str) -> str:
    return f"datediff(make_date(year({day}), 12, 31), {day})"


_DAYS_LEFT_IN_MONTH = "datediff(last_day(d), d)"
_DAYS_BEFORE = "(IF(nth_of_year, dayofyear(d), day(d)) - 1)"
_DAYS_AFTER = f"IF(nth_of_year, {_days_left_in_year_sql('d')}, {_DAYS_LEFT_IN_MONTH})"
_MIDWEEK = _midweek_sql("d")

_DAY_CONDITIONS = (
    _matches_by_part_sql("by_weekday", "pmod(unix_date(d) + 3, 7)"),
    _matches_by_part_sql("by_month_day", "day(d)", f"-1 - {_DAYS_LEFT_IN_MONTH}"),
    _matches_by_part_sql(
        "by_nth_weekday",
        "weekday(d)",
        f"7 * int(1 + {_DAYS_BEFORE} DIV 7) + weekday(d)",
        f"7 * int(-1 - {_DAYS_AFTER} DIV 7) + weekday(d)",
    ),
    _matches_by_part_sql("by_month", "month(d)"),
    _matches_by_part_sql(
        "by_year_day", "dayofyear(d)", f"-1 - {_days_left_in_year_sql('d')}"
    ),
    _matches_by_part_sql(
        "by_week",
        f"int((dayofyear({_MIDWEEK}) + 6) DIV 7)",
        f"int(-1 - {_days_left_in_year_sql(_MIDWEEK)} DIV 7)",
    ),
    f"(NOT in_week_years OR year({_MIDWEEK}) = year(origin) + cycle * every)",
)

# Sub-daily intervals carry over midnight, so the first tick is computed separately for each day.
_FIRST_TICK = (
    "pmod(wall_start - pmod(wall_start, tick) - unix_date(d) * 86400L, tick * every)"
)

_SECONDS_OF_DAY = f"""
    IF(tick = 86400, tick_offsets, flatten(transform(
        filter(sequence({_FIRST_TICK}, greatest({_FIRST_TICK}, 86399L), tick * every), t ->
            t < 86400
            AND {_matches_by_part_sql("by_hour", "int(t DIV 3600)")}
            AND (tick > 60 OR {_matches_by_part_sql("by_minute", "int(t DIV 60 % 60)")})
            AND (tick > 1 OR {_matches_by_part_sql("by_second", "int(t % 60)")})),
        t -> transform(tick_offsets, offset -> t + offset))))"""

_CANDIDATES = f"""
    flatten(transform(filter({_CYCLE_DAYS}, d -> {" AND ".join(_DAY_CONDITIONS)}),
                      d -> transform({_SECONDS_OF_DAY}, s -> unix_date(d) * 86400L + s)))"""

# The sorted wall-clock start times that the rule generates for the cycle at index ``cycle``.
CYCLE_STARTS = f"""
    transform(array({_CANDIDATES}), found -> IF(by_position IS NULL OR tick < 86400, found,
                                                {_select_positions_sql("found", "by_position")}))[0]"""
