"""Reference iCalendar implementation: parses line by line and expands recurrences with dateutil."""

import re
from collections import defaultdict
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from functools import cache
from itertools import islice
from zoneinfo import ZoneInfo, available_timezones

from dateutil.rrule import rrulestr

ZONES = available_timezones()
WEEKDAYS = "MO,TU,WE,TH,FR,SA,SU"
CONTENT_LINE_PATTERN = re.compile(r'([^;:]*)((?:;(?:"[^"]*"|[^";:])*)*):(.*)', re.S)
DURATION = re.compile(
    r"([+-]?)P(?:(\d+)W|(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)S)?)?)"
)


class InvalidCalendarError(Exception):
    pass


@dataclass
class ZonedDateTime:
    wall: datetime
    zone: ZoneInfo
    tzid: str | None
    is_date: bool

    @property
    def instant(self):
        return to_instant(self.wall, self.zone)

    def wall_in(self, zone):
        converted = self.instant.astimezone(zone).replace(tzinfo=None)
        return self.wall if zone is self.zone else converted


@dataclass
class Event:
    uid: str | None
    start: ZonedDateTime
    end_at: datetime
    length: timedelta
    rules: list[str]
    added: list[ZonedDateTime]
    skipped: list[datetime]
    recurrence_at: datetime | None


def to_instant(local_dt, zone):
    return local_dt.replace(tzinfo=zone).astimezone(UTC)


def parse_event_properties(text):
    open_components = []
    events = []
    calendar_count = 0
    for line in re.split(r"\r?\n", re.sub(r"\r?\n[ \t]", "", text)):
        match = CONTENT_LINE_PATTERN.fullmatch(line)
        if not match:
            continue
        name = match[1].upper()
        parameters = match[2]
        value = match[3]
        if name == "BEGIN":
            calendar_count += value.upper() == "VCALENDAR"
            if (value.upper() == "VCALENDAR") == bool(open_components):
                raise InvalidCalendarError("structure")
            open_components.append((value.upper(), defaultdict(list)))
        elif name == "END":
            if not open_components or open_components[-1][0] != value.upper():
                raise InvalidCalendarError("structure")
            component_type, properties = open_components.pop()
            if component_type == "VEVENT":
                events.append(properties)
        elif open_components:
            open_components[-1][1][name].append((parameters, value))
    if open_components or calendar_count != 1:
        raise InvalidCalendarError("structure")
    return events


def parse_datetimes(lines):
    parsed = []
    for parameters, values in lines:
        pairs = re.findall(r';([\w-]+)=("[^"]*"|[^;]*)', parameters)
        params_by_name = {name.upper(): value.strip('"') for name, value in pairs}
        tzid = params_by_name.get("TZID")
        for value in values.upper().split(","):
            if (
                not re.fullmatch(r"\d{8}(T\d{6}Z?)?", value)
                or (tzid or "UTC") not in ZONES
            ):
                raise InvalidCalendarError("time")
            if (
                params_by_name.get("VALUE", "DATE-TIME").upper()
                != ("DATE-TIME", "DATE")[len(value) == 8]
            ):
                raise InvalidCalendarError("time")
            try:
                local_dt = datetime.strptime((value + "T000000")[:15], "%Y%m%dT%H%M%S")
            except ValueError:
                raise InvalidCalendarError("time") from None
            zone = ZoneInfo(tzid if tzid and len(value) == 15 else "UTC")
            parsed.append(ZonedDateTime(local_dt, zone, tzid, len(value) == 8))
    return parsed


def parse_duration(value):
    match = DURATION.fullmatch(value.upper())
    if not match or not any(match.groups()[1:]):
        raise InvalidCalendarError("time")
    weeks, days, hours, minutes, seconds = (
        int(part or 0) for part in match.groups()[1:]
    )
    duration = timedelta(
        weeks=weeks, days=days, hours=hours, minutes=minutes, seconds=seconds
    )
    return -duration if match[1] == "-" else duration


def parse_event(properties):
    if not properties["DTSTART"]:
        raise InvalidCalendarError("time")
    start = parse_datetimes(properties["DTSTART"])[0]
    durations = [parse_duration(value) for _, value in properties["DURATION"]]
    duration = durations[0] if durations else timedelta(days=start.is_date)
    end_at = to_instant(start.wall + duration, start.zone)
    for end in parse_datetimes(properties["DTEND"])[:1]:
        duration = end.wall_in(start.zone) - start.wall
        end_at = end.instant
    return Event(
        uid=next((value for _, value in properties["UID"]), None),
        start=start,
        end_at=end_at,
        length=duration,
        rules=[value for _, value in properties["RRULE"]],
        added=parse_datetimes(properties["RDATE"]),
        skipped=[exdate.instant for exdate in parse_datetimes(properties["EXDATE"])],
        recurrence_at=next(
            (dt.instant for dt in parse_datetimes(properties["RECURRENCE-ID"])), None
        ),
    )


@cache
def read(text):
    """Parse a calendar, returning ``(events, None)`` if valid and ``([], reason)`` otherwise."""
    try:
        if text is None or not text.strip():
            raise InvalidCalendarError("empty")
        events = [
            parse_event(properties) for properties in parse_event_properties(text)
        ]
        for rule in (rule for event in events for rule in event.rules):
            try:
                rrulestr(rule, ignoretz=True)
            except (ValueError, TypeError):
                raise InvalidCalendarError("rule") from None
            if re.search(r"INTERVAL=(0+(;|$)|-)", rule.upper()):
                raise InvalidCalendarError("rule")
        return events, None
    except InvalidCalendarError as error:
        return [], str(error)


def week_numbers(day, first_weekday):
    """Return the day's week-based year and its positive and negative week numbers.

    Needed because dateutil counts in calendar years rather than week-based years.
    """

    def get_first_week_start(year):
        jan_4 = date(year, 1, 4)
        return jan_4 - timedelta(days=(jan_4.weekday() - first_weekday) % 7)

    year = max(
        year
        for year in range(day.year - 1, day.year + 2)
        if get_first_week_start(year) <= day
    )
    numbers = (day - get_first_week_start(year)).days // 7 + 1, (
        day - get_first_week_start(year + 1)
    ).days // 7
    return year, set(map(str, numbers))


def expand_rrule(rule, start, last):
    parts = dict(part.split("=") for part in rule.upper().split(";"))
    until, count, weeks = (
        parts.pop(name, None) for name in ("UNTIL", "COUNT", "BYWEEKNO")
    )
    if weeks:
        parts.setdefault("BYDAY", WEEKDAYS.split(",")[start.wall.weekday()])
        interval = int(parts.pop("INTERVAL", 1))
    unbounded = rrulestr(";".join(map("=".join, parts.items())), dtstart=start.wall)
    bounded = unbounded.replace(until=last.replace(tzinfo=None) + timedelta(days=2))
    candidates = (dt for dt in bounded if dt > start.wall)
    if weeks:
        first_weekday = WEEKDAYS.split(",").index(parts.get("WKST", "MO"))
        target_weeks = weeks.split(",")
        first_year, _ = week_numbers(start.wall.date(), first_weekday)
        with_weeks = (
            (dt, *week_numbers(dt.date(), first_weekday)) for dt in candidates
        )
        on_interval = (
            (dt, numbers)
            for dt, year, numbers in with_weeks
            if not (year - first_year) % interval
        )
        candidates = (dt for dt, numbers in on_interval if numbers & set(target_weeks))
    for local_dt in islice(candidates, max(int(count) - 1, 0) if count else None):
        comparable_dt = (
            to_instant(local_dt, start.zone)
            if until and until.endswith("Z")
            else local_dt
        )
        if until and comparable_dt.strftime("%Y%m%dT%H%M%SZ")[: len(until)] > until:
            return
        yield local_dt


@cache
def occurrences(text, first, last, series_only=False):
    events, all_blocks = read(text)[0], set()
    for event in events:
        if series_only and (event.recurrence_at or not event.rules):
            continue
        blocks = {(event.start.instant, event.end_at)}
        if event.recurrence_at is None:
            zone = event.start.zone
            for local_dt in (
                dt
                for rule in event.rules
                for dt in expand_rrule(rule, event.start, last)
            ):
                blocks.add(
                    (
                        to_instant(local_dt, zone),
                        to_instant(local_dt + event.length, zone),
                    )
                )
            for rdate in event.added:
                blocks.add(
                    (
                        rdate.instant,
                        to_instant(rdate.wall_in(zone) + event.length, zone),
                    )
                )
            overridden = [
                e.recurrence_at
                for e in events
                if e.uid == event.uid and e.uid is not None
            ]
            blocks = {
                block for block in blocks if block[0] not in event.skipped + overridden
            }
        all_blocks |= blocks
    return {
        (start, end)
        for start, end in all_blocks
        if (start < end and start < last and end > first)
        or (first <= start == end < last)
    }
