"""Small source tables covering many edge cases. All names, calendars and reasons are synthetic.

The data uses few parents and few distinct timestamps, within a few weeks spanning two month ends
and a DST transition, so ties, adjacent periods, duplicates and long chains are common. Agreements
are skewed: most involve the same parent.
"""

from datetime import timedelta
from random import Random

from caretime.sources import schemas
from tests.helpers import at, calendar, event

ONE_HOUR = timedelta(hours=1)
DEFAULT_TIMESTAMP = at("2025-01-01")

HOUSEHOLDS = [
    ("h1", "Berg"),
    ("h2", None),
    ("h3", ""),
    ("h4", ' "Ö" 🎈, \\'),
    ("h5", "Alone"),
]
PARENTS = [
    ("p1", "Kim", "h1"),
    ("p2", "NULL", "h1"),
    ("p3", " Sam ", "h1"),
    ("p4", "Alex", "h2"),
    ("p5", None, "h3"),
    ("P6", "", "h3"),
    ("ö7", "Robin", "h4"),
    ("p8", "Noa", None),
    ("p9", "Lou", "gone"),
    ("p10", "Max", "gone"),
]
PARTIES = (
    ["p1"] * 8 + ["p2"] * 4 + [parent[0] for parent in PARENTS] + ["stranger", None]
)
REASONS = [
    None,
    "",
    " ",
    "NULL",
    "Sick",
    "sick ",
    "SICK\r\n\tagain",
    'a; "b", \\',
    "Café",
]
REASONS += [
    "Cafe\u0301",
    "No reason provided",
    "出張",
    "🎂",
    "ﬁ",
    "Work trip",
    "Überstunden",
    "Swap",
]
EDGE_CASE_RANGES = [
    None,
    "",
    "empty",
    "next weekend, maybe Monday too",
    "[,2025-10-27 00:00:00+00:00)",
    "[2025-10-27 00:00:00+00:00,infinity)",
    '["2025-10-27 00:00:00+00","2025-10-28 00:00:00+00")',
    "[2025-02-30 00:00:00+00:00,2025-10-28 00:00:00+00:00)",
    "[2025-10-27 10:00:00.2+00:00,2025-10-27 10:00:00.9+00:00)",
    "[2025-10-27 23:59:59.9+00:00,2025-10-28 00:00:00.1+00:00)",
    "[2026-01-01 00:30:00+02:00,2026-01-01 05:00:00+00:00)",
    "2025-06-29,2025-08-02",
    "(2025-07-20T10:00:00Z, 2025-07-22 10:00:00-05]",
    "[2053-01-01 00:00:00,2053-01-02 12:00:00)",
    "[1969-12-31 22:00:00.5+00:00,1970-01-01 01:00:00+00:00)",
]
INVALID_CALENDARS = [
    None,
    " \r\n",
    "<html>Sign in again.</html>",
    calendar(event("DTSTART:20251001T100000Z"))[:-20],
    calendar(event("DTSTART;TZID=Home/Kitchen:20251001T100000")),
    calendar(event("DTSTART:20251001T100000Z", "RRULE:FREQ=FORTNIGHTLY")),
]
ZONES = [
    ("h1", "Asia/Tokyo"),
    ("h1", " europe/berlin"),
    ("h1", "Home/Kitchen"),
    ("h2", None),
]
ZONES += [("h3", "America/St_Johns"), ("nowhere", "UTC")]
RECURRENCE_RULES = [
    "FREQ=DAILY;INTERVAL=3;COUNT=5",
    "FREQ=WEEKLY;BYDAY=SA,SU;UNTIL=20251130T060000Z",
    "FREQ=WEEKLY;INTERVAL=2;BYDAY=SU,TU;WKST=SU;COUNT=22",
    "FREQ=MONTHLY;BYDAY=MO,FR;BYSETPOS=-1;COUNT=5",
    "FREQ=YEARLY",
]


def generate_edge_case_tables(seed):
    rng = Random(seed)

    def random_start():
        return at("2025-09-29") + rng.randrange(4 * 37) * 6 * ONE_HOUR

    def random_duration():
        return rng.choice([-6, 0, 6, 6, 12, 18, 24, 48, 72, 240]) * ONE_HOUR

    def random_timestamp():
        evening = at(rng.choice(["2025-07-14T20:00", "2025-09-30T20:00"]))
        hour = evening + rng.randrange(8) * ONE_HOUR
        return rng.choice([hour] * 8 + [hour + timedelta(microseconds=500_001), None])

    def random_range():
        start = random_start()
        return rng.choice(
            [f"[{start},{start + random_duration()})"] * 9
            + [rng.choice(EDGE_CASE_RANGES)]
        )

    def random_terms():
        return rng.choice(PARTIES), rng.choice(PARTIES), random_range()

    def random_event():
        start = random_start()
        fmt = rng.choice(
            [":%Y%m%dT%H%M%SZ"] * 3 + [";TZID=Europe/Berlin:%Y%m%dT%H%M%S"]
        )
        uid = f"u{rng.randrange(3)}"
        end = start + random_duration()
        lines = [f"UID:{uid}", f"DTSTART{start:{fmt}}", f"DTEND{end:{fmt}}"]
        optional_lines = [
            f"RRULE:{rng.choice(RECURRENCE_RULES)}",
            f"EXDATE{start + 72 * ONE_HOUR:{fmt}}",
            f"RDATE{random_start():{fmt}}",
        ]
        return event(*lines, *(line for line in optional_lines if rng.random() < 0.3))

    def random_calendar():
        valid_calendar = calendar(*(random_event() for _ in range(rng.randrange(7))))
        return rng.choice([valid_calendar] * 4 + [rng.choice(INVALID_CALENDARS)])

    def add_duplicates(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 8)
        rng.shuffle(rows)
        return rows

    def generate_change_feed(size, keys, make_values):
        rows = []
        for change_id in rng.sample(range(10 * size), size):
            updated_at = at("2025-10-20") + rng.randrange(30) * 12 * ONE_HOUR
            received_at = updated_at + rng.choice([-1, 0, 1, 1.5, 200]) * ONE_HOUR
            op = rng.choice(["insert", "update", "update", "delete"])
            row = (*make_values(), random_timestamp())
            row = [None] * len(row) if op == "delete" else row
            rows.append(
                (change_id, op, rng.choice(keys), *row, updated_at, received_at)
            )
        return add_duplicates(rows)

    override_calendar = calendar(
        event(
            "UID:u",
            "DTSTART:20250601T180000Z",
            "DURATION:P2D",
            "RRULE:FREQ=WEEKLY;COUNT=12",
        ),
        event("UID:u", "RECURRENCE-ID:20250713T180000Z", "DTSTART;VALUE=DATE:20250731"),
    )
    beyond_horizon = event("DTSTART:20360329T060000Z", "DURATION:P2D")
    long_stay = calendar(
        event("DTSTART;VALUE=DATE:20250801", "DURATION:P122D"), beyond_horizon
    )
    parent_ids = [parent[0] for parent in PARENTS] + ["p1", "p1", "stranger"]
    schedules = [(parent_id, random_calendar()) for parent_id in parent_ids] + [
        ("p2", override_calendar),
        ("p5", long_stay),
    ]
    schedules += [(rng.choice(parent_ids), text) for text in INVALID_CALENDARS]

    terms = [random_terms() for _ in range(260)] + [
        ("p1", "p2", text) for text in EDGE_CASE_RANGES
    ]
    terms += rng.choices(terms, k=30)
    agreements = [
        (f"a{n}", *row, random_timestamp(), random_timestamp())
        for n, row in enumerate(terms)
    ]
    ids = [row[0] for row in agreements] + ["unknown"]
    details = [
        (rng.choice(ids), rng.choice(REASONS), random_timestamp(), random_timestamp())
        for _ in range(300)
    ]
    shared_terms = [random_terms() for _ in range(4)] + [(None, None, None)]
    household_ids = ["h1", "h2", "h3", "h4", "gone"]
    names = ["Kim", "kim ", "", None]

    return {
        schemas.RAW_HOUSEHOLDS: [
            (*row, DEFAULT_TIMESTAMP, random_timestamp()) for row in HOUSEHOLDS
        ],
        schemas.RAW_PARENTS: [
            (*row, random_timestamp(), DEFAULT_TIMESTAMP) for row in PARENTS
        ],
        schemas.RAW_SCHEDULES: add_duplicates(
            [(*row, random_timestamp(), DEFAULT_TIMESTAMP) for row in schedules]
        ),
        schemas.RAW_AGREEMENTS: add_duplicates(agreements),
        schemas.RAW_DETAILS: add_duplicates(details),
        schemas.AGREEMENT_CHANGES: generate_change_feed(
            120,
            ids[:25] + ["a0"] * 12 + ["new1", "new2"],
            lambda: rng.choice([random_terms(), rng.choice(shared_terms)]),
        ),
        schemas.SCHEDULE_CHANGES: generate_change_feed(
            24, parent_ids[3:], lambda: [random_calendar()]
        ),
        schemas.HOUSEHOLD_CHANGES: generate_change_feed(
            9, household_ids[1:], lambda: [rng.choice(names)]
        ),
        schemas.PARENT_CHANGES: generate_change_feed(
            24,
            parent_ids[1:],
            lambda: [rng.choice(names), rng.choice([*household_ids, None])],
        ),
        schemas.HOUSEHOLD_ZONES: [
            (n, *setting, DEFAULT_TIMESTAMP) for n, setting in enumerate(ZONES)
        ],
    }
