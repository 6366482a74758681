"""Parse calendar text into typed events, recording a reject reason for invalid calendars.

Each calendar is parsed within its own row, so a malformed calendar cannot affect the others and no
shuffle by parent is needed.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, expr

from caretime.calendars import grammar
from caretime.calendars.grammar import duration_seconds, instant, wall_seconds
from caretime.functions.clock import get_iana_zones
from caretime.session import materialize, repartition_evenly

_UNFOLDED = r"""
    '\n' || replace(regexp_replace(calendar, r'\r?\n[ \t]', ''), '\r\n', '\n') || '\n'"""

_COMPONENT_LINES = f"""
    transform(regexp_extract_all(text, r'{grammar.COMPONENT_LINE}'), line -> upper(line))"""

# ``expected`` is a stack of pending END lines. It becomes null at the first mismatched line.
_IS_WELL_NESTED = """
    get(component_lines, 0) = 'BEGIN:VCALENDAR'
    AND array_position(component_lines, 'END:VCALENDAR') = size(component_lines)
    AND 0 = array_size(aggregate(component_lines, CAST(array() AS array<string>),
        (expected, line) -> CASE
            WHEN line = get(expected, 0) THEN slice(expected, 2, size(expected))
            WHEN startswith(line, 'BEGIN:') THEN concat(array('END:' || substr(line, 7)), expected)
        END))"""

# Nested components are extracted innermost first. Usually the first pass finds every event.
_EVENT_BODIES = f"""
    aggregate(sequence(0, n_events), struct(text AS rest, array_repeat('', 0) AS found),
        (so_far, pass) -> IF(size(so_far.found) = n_events, so_far, transform(
            array(IF(pass = 0, text,
                     regexp_replace(so_far.rest, r'{grammar.INNERMOST_EVENT}', ''))),
            rest -> struct(rest AS rest, concat(so_far.found,
                regexp_extract_all(rest, r'{grammar.INNERMOST_EVENT}')) AS found))[0])).found"""

_BODIES_WITHOUT_SUBCOMPONENTS = rf"""
    transform({_EVENT_BODIES}, body ->
        aggregate(regexp_extract_all(body, r'(?i)\nBEGIN:', 0), body,
                  (rest, opening) -> regexp_replace(rest, r'{grammar.INNERMOST_COMPONENT}', '')))"""

_TIME_LINES = f"""
    transform(regexp_extract_all(body, r'{grammar.TIME_LINE}'), line -> struct(
        upper(regexp_extract(line, r'{grammar.LINE_NAME}')) AS name,
        {grammar.parameter_sql("line", "TZID")} AS tzid,
        upper(coalesce({grammar.parameter_sql("line", "VALUE")}, 'DATE-TIME')) AS value_type,
        split(upper(regexp_extract(line, r'{grammar.LINE_VALUE}')), ',') AS items))"""

# ``ends`` is one value of a date/time property split on "/", which only an RDATE period may contain.
_IS_VALID_TIME_ITEM = """
    (size(line.items) = 1 OR line.name IN ('RDATE', 'EXDATE'))
    AND CASE WHEN line.value_type = 'PERIOD'
             THEN line.name = 'RDATE' AND size(ends) = 2 AND length(ends[0]) > 8
             ELSE size(ends) = 1 AND line.value_type = IF(length(ends[0]) = 8, 'DATE', 'DATE-TIME')
        END"""

# All of an event's date/time values as a flat array. Malformed values have a null ``wall``.
_TIMES = f"""
    flatten(transform({_TIME_LINES}, line ->
        transform(transform(line.items, item -> split(item, '/')), ends -> struct(
            line.name AS name,
            line.tzid AS tzid,
            length(ends[0]) = 8 AS is_date,
            IF(length(ends[0]) = 15, coalesce(line.tzid, 'UTC'), 'UTC') AS zone,
            CASE WHEN {_IS_VALID_TIME_ITEM} THEN {wall_seconds("ends[0]")} END AS wall,
            size(ends) = 2 AS is_period,
            CASE WHEN size(ends) = 2 THEN coalesce(
                {duration_seconds("ends[1]")},
                {wall_seconds("ends[1]")} - {wall_seconds("ends[0]")}
            ) END AS period_seconds))))"""

_EVENTS = f"""
    CASE WHEN {_IS_WELL_NESTED} THEN transform({_BODIES_WITHOUT_SUBCOMPONENTS}, body -> struct(
        get({grammar.property_values_sql("body", "UID")}, 0) AS uid,
        {grammar.property_values_sql("body", "RRULE")} AS rules,
        transform({grammar.property_values_sql("body", "DURATION")},
                  value -> {duration_seconds("upper(value)")}) AS durations,
        {_TIMES} AS times))
    END"""


def _is_valid_duration_sql(seconds: str) -> str:
    return f"coalesce(abs({seconds}) <= {grammar.MAX_DURATION_SECONDS}, false)"


def _reject_reason_sql(valid_zones: str) -> str:
    return rf"""CASE
        WHEN calendar IS NULL OR NOT calendar RLIKE r'(?U)\S' THEN 'empty'
        WHEN events IS NULL THEN 'structure'
        WHEN NOT forall(events, event ->
            array_contains(event.times.name, 'DTSTART')
            AND forall(event.durations, seconds -> {_is_valid_duration_sql("seconds")})
            AND forall(event.times, moment ->
                moment.wall IS NOT NULL
                AND (NOT moment.is_period OR {_is_valid_duration_sql("moment.period_seconds")})
                AND (moment.tzid IS NULL OR array_contains(split('{valid_zones}', ','), moment.tzid))))
        THEN 'time'
        WHEN NOT forall(transform(flatten(events.rules), rule -> upper(rule)),
                        rule -> {grammar.is_valid_rule_sql("rule")})
        THEN 'rule'
    END"""


def parse_calendars(schedules: DataFrame) -> DataFrame:
    """Parse the ``calendar`` column, adding ``events`` and a reject ``reason``.

    ``reason`` is null for a valid calendar. Otherwise it names the first failed check: ``empty``,
    ``structure`` (not a single well-nested VCALENDAR), ``time`` (an event with no start, or with an
    invalid date, duration or time zone) or ``rule`` (an invalid RRULE). One invalid event rejects
    the whole calendar.
    """
    return (
        repartition_evenly(schedules)
        .withColumn("text", expr(_UNFOLDED))
        .withColumn("component_lines", expr(_COMPONENT_LINES))
        .withColumn(
            "n_events", expr("size(filter(component_lines, l -> l = 'BEGIN:VEVENT'))")
        )
        # The generator blocks predicate pushdown, which would repeat the parsing in later filters.
        .selectExpr(*schedules.columns, f"explode(array({_EVENTS})) AS events")
        .withColumn(
            "reason",
            expr(_reject_reason_sql(",".join(get_iana_zones(schedules.sparkSession)))),
        )
    )


def parse_and_materialize(schedules: DataFrame) -> DataFrame:
    """Parse and materialize calendars for reuse, keeping the raw text only for rejected rows."""
    rejected_text = expr("IF(reason IS NULL, NULL, calendar)")
    return materialize(parse_calendars(schedules).withColumn("calendar", rejected_text))


def get_rejected_calendars(parsed: DataFrame) -> DataFrame:
    """Return the rejected calendars with their raw text and ``reason``."""
    return parsed.filter("reason IS NOT NULL").drop("events")


def _event_times_sql(event: str, property_name: str) -> str:
    return f"filter({event}.times, moment -> moment.name = '{property_name}')"


def _to_instant_sql(time_struct: str) -> str:
    return instant(f"{time_struct}.wall", f"{time_struct}.zone")


def _event_wall_time_sql(time_struct: str) -> str:
    """Build SQL that converts a date/time value to wall-clock time in the DTSTART time zone."""
    return f"""IF({time_struct}.zone = dtstart.zone, {time_struct}.wall,
                  unix_seconds(from_utc_timestamp({_to_instant_sql(time_struct)}, dtstart.zone)))"""


_OVERRIDES = f"""
    CASE WHEN reason IS NULL THEN flatten(transform(events, other ->
        transform(slice({_event_times_sql("other", "RECURRENCE-ID")}, 1, 1),
                  planned -> struct(other.uid AS uid, {_to_instant_sql("planned")} AS planned_at))))
    END"""

# Only the few series that have overrides scan the override list, which keeps large calendars cheap.
_EVENTS_WITH_OVERRIDES = """
    transform(IF(reason IS NULL, events, NULL), event -> struct(
        event AS event,
        IF(array_contains(overridden_uids, event.uid)
           AND NOT array_contains(event.times.name, 'RECURRENCE-ID'),
           filter(overrides, override -> override.uid = event.uid).planned_at,
           array()) AS moved))"""

_WALL_DURATION = f"""
    coalesce({_event_wall_time_sql("dtend")} - dtstart.wall,
             bigint(get(event.durations, 0)),
             IF(dtstart.is_date, 86400, 0))"""

_RDATE_END = f"{_event_wall_time_sql('extra')} + coalesce(bigint(extra.period_seconds), wall_length)"

_EVENT_COLUMNS = {
    "uid": "event.uid",
    "start_at": _to_instant_sql("dtstart"),
    "end_at": f"""coalesce({_to_instant_sql("dtend")},
                           {instant("dtstart.wall + wall_length", "dtstart.zone")})""",
    "tzid": "dtstart.tzid",
    "all_day": "dtstart.is_date",
    "rrule": "get(event.rules, 0)",
    "recurrence_at": _to_instant_sql("recurrence_id"),
    "zone": "dtstart.zone",
    "wall_start": "dtstart.wall",
    "wall_length": "wall_length",
    "rules": "event.rules",
    "added": f"""transform({_event_times_sql("event", "RDATE")}, extra -> struct(
                     {_to_instant_sql("extra")} AS start_at,
                     {instant(_RDATE_END, "dtstart.zone")} AS end_at))""",
    "skipped": f"transform({_event_times_sql('event', 'EXDATE')}, skip -> {_to_instant_sql('skip')})",
    "moved": "moved",
}


def extract_typed_events(parsed: DataFrame, keys: list[str]) -> DataFrame:
    """Return one row per event in the valid calendars, with the calendar's ``keys``.

    Besides the event's own times, each row holds everything needed for recurrence expansion: the
    wall-clock fields (``zone``, ``wall_start``, ``wall_length``), the ``rules``, the occurrences
    ``added`` by RDATE, and the start times ``skipped`` by EXDATE or ``moved`` by an override in the
    same calendar.
    """
    return (
        parsed.withColumn("overrides", expr(_OVERRIDES))
        .withColumn("overridden_uids", array_distinct("overrides.uid"))
        .selectExpr(*keys, f"inline({_EVENTS_WITH_OVERRIDES})")
        .selectExpr(
            "*",
            f"get({_event_times_sql('event', 'DTSTART')}, 0) AS dtstart",
            f"get({_event_times_sql('event', 'DTEND')}, 0) AS dtend",
            f"get({_event_times_sql('event', 'RECURRENCE-ID')}, 0) AS recurrence_id",
        )
        .withColumn("wall_length", expr(_WALL_DURATION))
        .selectExpr(
            *keys, *(f"{sql} AS {name}" for name, sql in _EVENT_COLUMNS.items())
        )
    )


def extract_recurrence_exceptions(parsed: DataFrame, keys: list[str]) -> DataFrame:
    """Return each distinct skipped, added or moved occurrence with its planned and actual start."""
    exceptions_sql = """concat(
        transform(skipped, planned -> struct('skipped' AS kind, planned, NULL AS actual)),
        transform(added.start_at, actual -> struct('added' AS kind, NULL AS planned, actual)),
        IF(recurrence_at IS NULL, array(),
           array(struct('moved' AS kind, recurrence_at AS planned, start_at AS actual))))"""
    return (
        extract_typed_events(parsed, keys)
        .selectExpr(
            *keys, "uid", f"inline({exceptions_sql}) AS (kind, planned_at, actual_at)"
        )
        .distinct()
    )
