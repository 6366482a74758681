"""Regular expressions and value parsers for the subset of the RFC 5545 grammar used by events.

The calendar code is written as SQL strings because it consists of nested lambdas. Patterns apply to
unfolded text in which a line feed precedes and follows every line. A wall-clock time (``wall``) is
a local date and time expressed in seconds since the Unix epoch, as if its time zone were UTC.
"""

COMPONENT_LINE = r"(?i)\n((?:BEGIN|END):[^\n]*)"
# Match an event with no nested event, and a component with no nested component, respectively.
INNERMOST_EVENT = (
    r"(?i)\nBEGIN:VEVENT((?:\n(?!(?:BEGIN|END):VEVENT\n)[^\n]*+)*+)\nEND:VEVENT(?=\n)"
)
INNERMOST_COMPONENT = r"(?i)\nBEGIN:[^\n]*+(?:\n(?!BEGIN:|END:)[^\n]*+)*+\nEND:[^\n]*+"
TIME_LINE = r"(?i)\n((?:DTSTART|DTEND|RDATE|EXDATE|RECURRENCE-ID)(?![^;:\n])[^\n]*)"

_PARAMETER = r'(?:;(?:[^";:\n]++|"[^"\n]*+")*+)'
LINE_NAME = r"^([^;:]*)"
LINE_VALUE = rf"(?s)^[^;:]*+{_PARAMETER}*+:(.*)"

_DATE_OR_DATETIME = r"(?!0000)\d{8}(?:T(?:[01]\d|2[0-3])[0-5]\d(?:[0-5]\d|60)Z?)?"
_DURATION_TIME = r"T(?:\d+H(?:\d+M(?:\d+S)?)?|\d+M(?:\d+S)?|\d+S)"
_DURATION = rf"[+-]?P(?:\d+W|\d+D(?:{_DURATION_TIME})?|{_DURATION_TIME})"
_UNIT_SECONDS = {"W": 604_800, "D": 86_400, "H": 3_600, "M": 60, "S": 1}
# Covers all four-digit years; a longer duration cannot end on a valid date.
MAX_DURATION_SECONDS = 10_000 * 366 * 86_400

WEEKDAYS = ("MO", "TU", "WE", "TH", "FR", "SA", "SU")
_WEEKDAY = f"(?:{'|'.join(WEEKDAYS)})"
_UP_TO_31 = r"[+-]?(?:3[01]|[12]\d|0?[1-9])"
_UP_TO_53 = r"[+-]?(?:5[0-3]|[1-4]\d|0?[1-9])"
_UP_TO_366 = r"[+-]?(?:36[0-6]|3[0-5]\d|[12]\d\d|0?[1-9]\d|0{0,2}[1-9])"


def _list_pattern(item_pattern: str) -> str:
    return f"(?:{item_pattern})(?:,(?:{item_pattern}))*+"


_RULE_PARTS = {
    "FREQ": "SECONDLY|MINUTELY|HOURLY|DAILY|WEEKLY|MONTHLY|YEARLY",
    "UNTIL": _DATE_OR_DATETIME,
    "COUNT": r"\d+",
    "INTERVAL": r"0*[1-9]\d*",
    "BYSECOND": _list_pattern(r"60|[0-5]?\d"),
    "BYMINUTE": _list_pattern(r"[0-5]?\d"),
    "BYHOUR": _list_pattern(r"2[0-3]|[01]?\d"),
    "BYDAY": _list_pattern(f"(?:{_UP_TO_53})?{_WEEKDAY}"),
    "BYMONTHDAY": _list_pattern(_UP_TO_31),
    "BYYEARDAY": _list_pattern(_UP_TO_366),
    "BYWEEKNO": _list_pattern(_UP_TO_53),
    "BYMONTH": _list_pattern("1[0-2]|0?[1-9]"),
    "BYSETPOS": _list_pattern(_UP_TO_366),
    "WKST": _WEEKDAY,
}
_RULE_PART = "|".join(f"{name}=(?:{pattern})" for name, pattern in _RULE_PARTS.items())
_REPEATED_PART = r"(?:^|;)([A-Z]+=).*;\1"


def property_values_sql(body: str, name: str) -> str:
    """Build SQL that extracts all values of a property from an event body."""
    return rf"regexp_extract_all({body}, r'(?i)\n{name}{_PARAMETER}*+:([^\n]*)')"


def parameter_sql(line: str, name: str) -> str:
    """Build SQL that extracts an unquoted parameter value from a line; null if absent."""
    pattern = rf'(?i)^[^;:]*+{_PARAMETER}*?;{name}=("[^"]*"|[^;:]*)'
    return f"""btrim(get(regexp_extract_all({line}, r'{pattern}'), 0), '"')"""


def wall_seconds(value: str) -> str:
    """Build SQL that parses an upper-case DATE or DATE-TIME to wall-clock time; null if invalid."""
    fields = ", ".join(
        f"int('0' || substr({value}, {position}, {width}))"
        for position, width in ((1, 4), (5, 2), (7, 2), (10, 2), (12, 2), (14, 2))
    )
    return rf"""CASE WHEN {value} RLIKE r'^{_DATE_OR_DATETIME}\z'
                THEN unix_seconds(try_make_timestamp({fields}, 'UTC')) END"""


def duration_seconds(value: str) -> str:
    """Build SQL that parses an upper-case DURATION to seconds as a double; null if malformed."""
    total_seconds = " + ".join(
        rf"double('0' || regexp_extract({value}, r'(\d+){unit}')) * {seconds}"
        for unit, seconds in _UNIT_SECONDS.items()
    )
    return rf"""CASE WHEN {value} RLIKE r'^{_DURATION}\z'
                THEN IF(startswith({value}, '-'), -1, 1) * ({total_seconds}) END"""


def is_valid_rule_sql(value: str) -> str:
    """Build a SQL predicate that validates an upper-case RRULE value against the grammar."""
    until = f"regexp_extract({value}, 'UNTIL=([^;]*)')"
    return rf"""(
        forall(split({value}, ';'), part -> part RLIKE r'^(?:{_RULE_PART})\z')
        AND contains({value}, 'FREQ=')
        AND NOT {value} RLIKE r'{_REPEATED_PART}'
        AND (NOT contains({value}, 'UNTIL=')
             OR NOT contains({value}, 'COUNT=')
                AND exists(array({until}), last -> {wall_seconds("last")} IS NOT NULL)))"""


def instant(wall_seconds: str, zone: str) -> str:
    """Build SQL that converts a wall-clock time in ``zone`` to a UTC timestamp.

    A time in a DST gap or overlap uses the offset in effect before the transition.
    """
    wall_timestamp = f"timestamp_seconds({wall_seconds})"
    return f"IF({zone} = 'UTC', {wall_timestamp}, to_utc_timestamp({wall_timestamp}, {zone}))"
