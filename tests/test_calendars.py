"""Tests for calendar parsing and recurrence expansion. The malformed calendars are synthetic."""

from datetime import timedelta
from random import Random

import pytest
from pyspark.sql.functions import spark_partition_id

from caretime.calendars.grammar import WEEKDAYS
from caretime.calendars.horizon import Horizon
from caretime.calendars.parsing import parse_calendars, extract_typed_events
from caretime.calendars.recurrence import (
    expand_calendars,
    expand_events_with_duplicates,
)
from tests.brute_force import calendars as slowly
from tests.helpers import assert_same_rows, at, calendar, event, collect_rows

START = "DTSTART:20250106T100000Z"
YEAR_2025 = Horizon(at("2025-01-01"), at("2026-01-01"))
MANY_DAILY_EVENTS = [
    event(f"DTSTART:20250101T{n // 60:02}{n % 60:02}00Z", "RRULE:FREQ=DAILY")
    for n in range(300)
]


def single_event_calendar(*lines):
    return calendar(event(*lines))


def parse_calendar_texts(spark, texts):
    calendars_df = spark.createDataFrame(
        list(texts.items()), "name string, calendar string"
    )
    return parse_calendars(calendars_df)


REJECT_CASES = {
    "null": (None, "empty"),
    "blank": (" \t\r\n ", "empty"),
    "error page": ("<html>Sign in</html>", "structure"),
    "cut off": (single_event_calendar(START)[:-15], "structure"),
    "two calendars": (single_event_calendar(START) * 2, "structure"),
    "crossed components": (
        calendar(event(START, "BEGIN:VALARM"), ["END:VALARM"]),
        "structure",
    ),
    "event after the end": (
        single_event_calendar(START) + "\n".join(event(START)),
        "structure",
    ),
    "calendar in a calendar": (calendar(calendar().split()), "structure"),
    "date not declared as one": (single_event_calendar("DTSTART:20250109"), "time"),
    "no start": (single_event_calendar("UID:1", "X-DTSTART:20250106T100000Z"), "time"),
    "start only in the alarm": (
        single_event_calendar("BEGIN:VALARM", START, "END:VALARM"),
        "time",
    ),
    "impossible date": (single_event_calendar("DTSTART:20250229T100000Z"), "time"),
    "impossible hour": (single_event_calendar(START, "DTEND:20250106T240000Z"), "time"),
    "two starts on a line": (
        single_event_calendar(f"{START},20250107T100000Z"),
        "time",
    ),
    "date with a time": (
        single_event_calendar("DTSTART;VALUE=DATE:20250106T100000"),
        "time",
    ),
    "offset as zone": (
        single_event_calendar('DTSTART;TZID="+02:00":20250106T100000'),
        "time",
    ),
    "abbreviation as zone": (
        single_event_calendar("DTSTART;TZID=PST:20250106T100000"),
        "time",
    ),
    "bad zone of an override": (
        single_event_calendar(START, "RECURRENCE-ID;TZID=Mars:20250106T100000"),
        "time",
    ),
    "empty exception": (
        single_event_calendar(START, "EXDATE:20250106T100000Z,"),
        "time",
    ),
    "duration without unit": (single_event_calendar(START, "DURATION:PT5"), "time"),
    "endless duration": (
        single_event_calendar(START, f"DURATION:P{'9' * 30}W"),
        "time",
    ),
    "period without end": (
        single_event_calendar(START, "RDATE;VALUE=PERIOD:20250107T100000Z/"),
        "time",
    ),
    "time before rule": (calendar(event(START, "RRULE:x"), event("DTSTART:x")), "time"),
    "unknown frequency": (
        single_event_calendar(START, "RRULE:FREQ=FORTNIGHTLY"),
        "rule",
    ),
    "no frequency": (single_event_calendar(START, "RRULE:COUNT=3"), "rule"),
    "zero interval": (
        single_event_calendar(START, "RRULE:FREQ=DAILY;INTERVAL=0"),
        "rule",
    ),
    "repeated part": (
        single_event_calendar(START, "RRULE:FREQ=DAILY;COUNT=2;COUNT=3"),
        "rule",
    ),
    "count and until": (
        single_event_calendar(START, "RRULE:FREQ=DAILY;COUNT=2;UNTIL=20250301"),
        "rule",
    ),
    "impossible until": (
        single_event_calendar(START, "RRULE:FREQ=DAILY;UNTIL=20250230"),
        "rule",
    ),
    "thirteenth month": (
        single_event_calendar(START, "RRULE:FREQ=YEARLY;BYMONTH=13"),
        "rule",
    ),
    "no events": (calendar(), None),
    "reversed event": (single_event_calendar(START, "DTEND:20250101T100000Z"), None),
    "bad task": (
        calendar(["BEGIN:VTODO", "DTSTART:soon", "RRULE:never", "END:VTODO"]),
        None,
    ),
}

# Each case pairs a calendar with its expected 2025 blocks, as {start: duration in hours}.
BLOCK_CASES = {
    "spring clock change": (
        single_event_calendar(
            "DTSTART;TZID=Europe/Berlin:20250329T023000",
            "DURATION:P1D",
            "RRULE:FREQ=DAILY;COUNT=2",
        ),
        {"2025-03-29T01:30": 24, "2025-03-30T01:30": 23},
    ),
    "repeated hour": (
        single_event_calendar(
            "DTSTART;TZID=Europe/Berlin:20251026T023000", "DURATION:PT1H"
        ),
        {"2025-10-26T00:30": 2},
    ),
    "until is an inclusive instant": (
        single_event_calendar(
            "DTSTART;TZID=Asia/Tokyo:20250106T080000",
            "RRULE:FREQ=DAILY;UNTIL=20250106T230000Z",
        ),
        {"2025-01-05T23": 0, "2025-01-06T23": 0},
    ),
    "until a date includes that day": (
        single_event_calendar(START, "RRULE:FREQ=DAILY;UNTIL=20250107"),
        {"2025-01-06T10": 0, "2025-01-07T10": 0},
    ),
    "count comes before exceptions and horizon": (
        single_event_calendar(
            "DTSTART:20241231T100000Z",
            "RRULE:FREQ=DAILY;COUNT=3",
            "EXDATE:20250101T100000Z",
        ),
        {"2025-01-02T10": 0},
    ),
    "a start off the rule is counted first": (
        single_event_calendar(START, "RRULE:FREQ=WEEKLY;BYDAY=FR;COUNT=2"),
        {"2025-01-06T10": 0, "2025-01-10T10": 0},
    ),
    "short months are skipped": (
        single_event_calendar(
            "DTSTART;VALUE=DATE:20250131", "RRULE:FREQ=MONTHLY;COUNT=3"
        ),
        {"2025-01-31": 24, "2025-03-31": 24, "2025-05-31": 24},
    ),
    "plain and numbered weekdays add up": (
        single_event_calendar(
            "DTSTART:20250121T100000Z", "RRULE:FREQ=MONTHLY;BYDAY=TU,-1FR;COUNT=3"
        ),
        {"2025-01-21T10": 0, "2025-01-28T10": 0, "2025-01-31T10": 0},
    ),
    "huge numbers": (
        single_event_calendar(
            START, f"RRULE:FREQ=WEEKLY;INTERVAL={'9' * 30};COUNT={'9' * 30}"
        ),
        {"2025-01-06T10": 0},
    ),
    "a few seconds": (
        single_event_calendar(START, "RRULE:FREQ=SECONDLY;COUNT=2"),
        {"2025-01-06T10": 0, "2025-01-06T10:00:01": 0},
    ),
    "two rules": (
        single_event_calendar(
            START, "RRULE:FREQ=DAILY;COUNT=2", "rrule:freq=weekly;count=2"
        ),
        {"2025-01-06T10": 0, "2025-01-07T10": 0, "2025-01-13T10": 0},
    ),
    "added dates and periods": (
        single_event_calendar(
            START,
            "DURATION:PT2H",
            "RDATE;TZID=Asia/Tokyo:20250201T090000",
            "RDATE;VALUE=PERIOD:20250301T100000Z/PT5H,20250401T100000Z/20250402T100000Z",
        ),
        {"2025-01-06T10": 2, "2025-02-01": 2, "2025-03-01T10": 5, "2025-04-01T10": 24},
    ),
    "end in another zone": (
        single_event_calendar(
            START, "DTEND;TZID=Asia/Tokyo:20250106T220000", "RRULE:FREQ=DAILY;COUNT=2"
        ),
        {"2025-01-06T10": 3, "2025-01-07T10": 3},
    ),
    "an override moves its own series only": (
        calendar(
            event("UID:a", START, "DURATION:PT1H", "RRULE:FREQ=DAILY;COUNT=2"),
            event("UID:b", "DTSTART:20250107T100000Z", "DURATION:PT2H"),
            event(
                "UID:a",
                "RECURRENCE-ID:20250107T100000Z",
                "DTSTART;VALUE=DATE:20250109",
                "RRULE:FREQ=DAILY",
            ),
        ),
        {"2025-01-06T10": 1, "2025-01-07T10": 2, "2025-01-09": 24},
    ),
    "edges of the horizon": (
        calendar(
            event("DTSTART;VALUE=DATE:20241231"),
            event("DTSTART:20250101T000000Z"),
            event("DTSTART:20260101T000000Z"),
            event(
                "DTSTART:20231201T000000Z", "DURATION:P5W", "RRULE:FREQ=YEARLY;COUNT=2"
            ),
        ),
        {"2025-01-01": 0, "2024-12-01": 840},
    ),
    "a component within its own kind": (
        single_event_calendar(
            "BEGIN:X-A", "BEGIN:X-A", "END:X-A", "DURATION:P9D", "END:X-A", START
        ),
        {"2025-01-06T10": 0},
    ),
    "an event within an event": (
        single_event_calendar(
            *event("DTSTART:20250201T100000Z", "DURATION:PT1H"), START, "DURATION:PT2H"
        ),
        {"2025-01-06T10": 2, "2025-02-01T10": 1},
    ),
    "a numbered week takes the weekday of the start": (
        single_event_calendar(
            "DTSTART:20240515T100000Z", "RRULE:FREQ=YEARLY;BYWEEKNO=20"
        ),
        {"2025-05-14T10": 0},
    ),
    "week 1 of 2026 begins in 2025": (
        single_event_calendar(
            "DTSTART:20240101T100000Z",
            "RRULE:FREQ=YEARLY;INTERVAL=2;BYWEEKNO=1;BYDAY=MO,FR",
        ),
        {"2025-12-29T10": 0},
    ),
    "negative length": (
        single_event_calendar(START, "DURATION:-PT1H", "RRULE:FREQ=DAILY"),
        {},
    ),
}


@pytest.fixture(scope="module")
def reasons(spark):
    texts = {name: text for name, (text, _) in REJECT_CASES.items()}
    return dict(
        collect_rows(parse_calendar_texts(spark, texts).select("name", "reason"))
    )


@pytest.fixture(scope="module")
def blocks(spark):
    texts = {name: text for name, (text, _) in (BLOCK_CASES | REJECT_CASES).items()}
    return collect_rows(
        expand_calendars(parse_calendar_texts(spark, texts), ["name"], YEAR_2025)
    )


@pytest.mark.parametrize("name", REJECT_CASES)
def test_rejection_reason(name, reasons, blocks):
    assert reasons[name] == REJECT_CASES[name][1]
    assert not [block for block in blocks if block[0] == name]


@pytest.mark.parametrize("name", BLOCK_CASES)
def test_expands_calendar_into_expected_blocks(name, blocks):
    expected = [
        (at(start), at(start) + timedelta(hours=hours))
        for start, hours in BLOCK_CASES[name][1].items()
    ]
    assert_same_rows([block[1:] for block in blocks if block[0] == name], expected)


def test_unfolds_lines_and_ignores_properties_of_other_components(spark):
    text = calendar(
        [
            "BEGIN:VTIMEZONE",
            "BEGIN:STANDARD",
            "DTSTART:1970",
            "END:STANDARD",
            "END:VTIMEZONE",
        ],
        ["begin:vevent", "BEGIN:VALARM", "UID:alarm", "DURATION:PT5M", "end:valarm"],
        [
            "DESCRIPTION:quoting END:VEVENT\\nDTEND:x",
            " DTEND:x",
            'uid;X-NOTE="a:b":one',
            "\t two",
        ],
        [
            'dtstart;X-A=";TZID=Mars";tzid="Asia/Tokyo":2025010',
            " 6t090000",
            "End:VEvent",
        ],
        line_end="\n",
    )
    events_df = extract_typed_events(
        parse_calendar_texts(spark, {"noisy": text}), ["name"]
    )
    assert collect_rows(
        events_df.select("uid", "start_at", "end_at", "tzid", "all_day", "rrule")
    ) == [("one two", at("2025-01-06"), at("2025-01-06"), "Asia/Tokyo", False, None)]


def test_parses_large_calendar_without_truncation(spark):
    starts = [at("2025-01-01") + timedelta(hours=n) for n in range(8_000)]
    events = [
        event(f"UID:{start}", f"DTSTART:{start:%Y%m%dT%H%M%SZ}") for start in starts
    ]
    text = calendar([f"DESCRIPTION:{'x' * 500_000}"], *events)
    occurrences_df = expand_calendars(
        parse_calendar_texts(spark, {"long": text}), ["name"], YEAR_2025
    )
    assert_same_rows(occurrences_df.select("start_at"), zip(starts))


def test_applies_thousands_of_overrides_to_one_series(spark):
    original_starts = [at("2025-01-06T10") + timedelta(hours=n) for n in range(3_000)]
    overrides = [
        event(
            "UID:a",
            f"RECURRENCE-ID:{start:%Y%m%dT%H0000Z}",
            f"DTSTART:{start:%Y%m%dT%H3000Z}",
        )
        for start in original_starts[1:]
    ]
    text = calendar(event("UID:a", START, "RRULE:FREQ=HOURLY;COUNT=3000"), *overrides)
    occurrences_df = expand_calendars(
        parse_calendar_texts(spark, {"moved": text}), ["name"], YEAR_2025
    )
    expected = [
        original_starts[0],
        *(start + timedelta(minutes=30) for start in original_starts[1:]),
    ]
    assert_same_rows(occurrences_df.select("start_at"), zip(expected))


def test_exdates_apply_to_every_expansion_range_of_long_rule(spark):
    starts = [at("2025-01-06T10") + timedelta(minutes=n) for n in range(20_000)]
    exdates = ",".join(f"{start:%Y%m%dT%H%M%SZ}" for start in starts[::7])
    dtstart = "DTSTART;TZID=Pacific/Kiritimati:20250107T000000"
    text = single_event_calendar(
        dtstart, "RRULE:FREQ=MINUTELY;COUNT=20000", f"EXDATE:{exdates}"
    )
    occurrences_df = expand_calendars(
        parse_calendar_texts(spark, {"dense": text}), ["name"], YEAR_2025
    )
    assert_same_rows(
        occurrences_df.select("start_at"), zip(set(starts) - set(starts[::7]))
    )


@pytest.mark.parametrize(
    "events, n_starts",
    [
        (MANY_DAILY_EVENTS, 300 * 365),
        (
            [event("DTSTART:20240101T000000Z", "RRULE:FREQ=MINUTELY;INTERVAL=5")],
            288 * 365,
        ),
    ],
    ids=["many events", "one dense rule"],
)
def test_single_calendar_expansion_is_distributed_across_partitions(
    spark, events, n_starts
):
    events_df = extract_typed_events(
        parse_calendar_texts(spark, {"hot": calendar(*events)}), ["name"]
    )
    occurrences_df = expand_events_with_duplicates(events_df, ["name"], YEAR_2025)
    partition_sizes = dict(
        collect_rows(occurrences_df.groupBy(spark_partition_id()).count())
    )
    assert (
        sum(partition_sizes.values()) == n_starts
        and max(partition_sizes.values()) < n_starts / 2
    )


def generate_random_rrule(rng):
    def sample_csv(values):
        return ",".join(map(str, rng.sample(list(values), rng.randint(1, 3))))

    def sample_byday(*ordinals):
        return "BYDAY=" + sample_csv(
            f"{ordinal}{day}" for ordinal in ordinals for day in WEEKDAYS
        )

    by_month = f"BYMONTH={sample_csv(range(1, 13))}"
    by_month_day = f"BYMONTHDAY={sample_csv([1, 15, 28, -1, -9])}"
    by_set_pos = f"BYSETPOS={sample_csv([1, 2, -1, -2])}"
    by_time = f"BYHOUR={sample_csv(range(24))};BYMINUTE={sample_csv(range(60))}"
    parts_by_freq = {
        "YEARLY": [
            by_month,
            by_month_day,
            sample_byday(1, 20, -1, -30, 53),
            f"{by_month};{sample_byday(1, 2, -1)}",
            f"{by_month};{sample_byday('')};{by_set_pos}",
            f"BYYEARDAY={sample_csv([1, 60, 366, -1, -366, 200])}",
            f"BYWEEKNO={sample_csv([1, 2, 20, 52, 53, -1])};{sample_byday('')}",
        ],
        "MONTHLY": [
            by_month,
            by_month_day,
            sample_byday(1, 5, -2),
            f"{sample_byday('')};{by_time};{by_set_pos}",
        ],
        "WEEKLY": [sample_byday(""), f"{sample_byday('')};{by_month}", by_time],
        "DAILY": [
            sample_byday(""),
            by_month_day,
            f"{by_month};BYSECOND={sample_csv(range(60))}",
        ],
        "HOURLY": [f"{by_month_day};BYMINUTE=5,25,45;{by_set_pos}", sample_byday("")],
        "MINUTELY": [f"{by_month_day};BYHOUR={sample_csv(range(24))}"],
    }
    freq = rng.choice([*parts_by_freq, "YEARLY", "YEARLY", "MONTHLY", "WEEKLY"])
    end_conditions = [f"COUNT={rng.randint(1, 60)}", "UNTIL=20270301T120000Z", ""]
    parts = [
        f"FREQ={freq};INTERVAL={rng.choice([1, 1, 2, 5])};WKST={rng.choice(WEEKDAYS)}",
        rng.choice([*parts_by_freq[freq], ""]),
        (
            end_conditions[0]
            if freq in ("HOURLY", "MINUTELY")
            else rng.choice(end_conditions)
        ),
    ]
    return ";".join(filter(None, parts))


def test_random_rrules_match_dateutil(spark):
    rng, texts = Random(5), {}
    for _ in range(600):
        start = at("2023-06-01") + timedelta(seconds=rng.randrange(3 * 365 * 86_400))
        zone = rng.choice(["UTC", "America/New_York", "Australia/Lord_Howe"])
        lines = (
            f"DTSTART;TZID={zone}:{start:%Y%m%dT%H%M%S}",
            f"RRULE:{generate_random_rrule(rng)}",
        )
        texts[" ".join(lines)] = single_event_calendar(*lines, "DURATION:P1DT2H")
    window = at("2024-02-29"), at("2029-01-03")
    assert_same_rows(
        expand_calendars(
            parse_calendar_texts(spark, texts), ["name"], Horizon(*window)
        ),
        [
            (name, *block)
            for name in texts
            for block in slowly.occurrences(texts[name], *window)
        ],
    )
