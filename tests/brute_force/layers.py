"""Row-by-row reference layers and data quality checks. Properties are named after their jobs."""

import re
from collections import Counter, defaultdict, namedtuple
from datetime import UTC, datetime, time, timedelta
from decimal import ROUND_HALF_UP, Decimal
from functools import cache, cached_property

import pyarrow.parquet as parquet

from tests.brute_force import calendars

DAY = timedelta(days=1)
SECOND = timedelta(seconds=1)
MICRO = timedelta(microseconds=1)
AS_OF = datetime(2026, 1, 1, tzinfo=UTC)
HORIZON = (AS_OF - 3650 * DAY, AS_OF + 3650 * DAY)
RAW = {
    "raw_households": "households",
    "raw_parents": "parents",
    "raw_schedules": "schedules",
    "raw_additional_agreements": "agreements",
    "raw_additional_agreements_details": "details",
}
FEEDS = {
    "raw_agreement_changes": "agreement_changes",
    "raw_schedule_changes": "schedule_changes",
    "raw_household_changes": "household_changes",
    "raw_parent_changes": "parent_changes",
    "raw_household_zones": "zone_settings",
}

MEMBER_DAY_FIELDS = "report_date parent_id parent_name household_id household_name"
Agreement = namedtuple(
    "Agreement",
    "agreement_id from_parent_id to_parent_id during start_time end_time created_at updated_at",
)
ScheduleDate = namedtuple("ScheduleDate", "schedule_id event_date start_at end_at")
ScheduleDay = namedtuple(
    "ScheduleDay",
    f"{MEMBER_DAY_FIELDS} total_schedule_seconds total_schedule_hours num_schedule_blocks",
)
TransferDay = namedtuple(
    "TransferDay",
    """report_date parent_id total_transfer_seconds total_transfer_hours num_agreements
       transfer_reasons""",
)
ReportDay = namedtuple(
    "ReportDay",
    f"""{MEMBER_DAY_FIELDS} schedule_time_seconds schedule_time_hours num_schedule_blocks
        additional_time_seconds additional_time_hours num_additional_agreements
        additional_agreement_reasons net_time_seconds net_time_hours""",
)
Entry = namedtuple("Entry", "agreement_id day side parent_id counterpart_id seconds")


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


@cache
def hours(seconds):
    return float((Decimal(seconds) / 3600).quantize(Decimal("0.01"), ROUND_HALF_UP))


def midnight(day, zone=UTC):
    return datetime.combine(day, time(), zone).astimezone(UTC)


def date_range(start_date, end_date):
    return [start_date + n * DAY for n in range((end_date - start_date).days + 1)]


def split_period_by_day(start, end, zone=UTC):
    if start is not None and end is not None and start <= end:
        for day in date_range(
            start.astimezone(zone).date(), end.astimezone(zone).date()
        ):
            yield day, max(start, midnight(day, zone)), min(
                end, midnight(day + DAY, zone)
            )


def truncate_to_second(timestamp):
    return timestamp and timestamp.replace(microsecond=0)


def seconds_by_day(start, end, zone=UTC):
    segments = split_period_by_day(
        truncate_to_second(start), truncate_to_second(end), zone
    )
    return [
        (day, (stop - begin) // SECOND) for day, begin, stop in segments if begin < stop
    ]


def parse_range_bound(text, index):
    bound = [*(text or "").split(","), ""][index].strip("[]() ")
    pattern = r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d(:\d\d)?)?)?"
    try:
        parsed = (
            datetime.fromisoformat(bound)
            if re.fullmatch(pattern, bound, re.ASCII)
            else None
        )
    except ValueError:
        return None
    return parsed and parsed.replace(tzinfo=parsed.tzinfo or UTC).astimezone(UTC)


def parse_agreement(row):
    start = parse_range_bound(row.during, 0)
    end = parse_range_bound(row.during, 1)
    parent_ids = (row.from_parent_id, row.to_parent_id)
    timestamps = (row.created_at, row.updated_at)
    return Agreement(row.id, *parent_ids, row.during, start, end, *timestamps)


def iter_ledger_entries(agreement):
    agreement_id, from_parent_id, to_parent_id = agreement[:3]
    for day, seconds in seconds_by_day(agreement.start_time, agreement.end_time):
        yield Entry(agreement_id, day, "given", from_parent_id, to_parent_id, -seconds)
        yield Entry(
            agreement_id, day, "received", to_parent_id, from_parent_id, seconds
        )


def range_failures(agreement):
    text = agreement.during
    start = agreement.start_time
    end = agreement.end_time
    if start and end and start >= end:
        yield "valid_time_intervals"
    if text is not None and not (
        text.startswith(("[", "(")) and text.endswith(("]", ")"))
    ):
        yield "valid_interval_notation"
    match = re.search(r"(\d{4})-\d\d-\d\d (\d\d):\d\d:\d\d", text or "", re.ASCII)
    if match and start:
        if "+00:00" in text and int(match[2]) != start.hour:
            yield "no_timezone_shift_on_parsing"
        if int(match[1]) != start.year:
            yield "parsing_preserves_datetime_values"


def count_nulls(rows, columns, but=()):
    counts = {
        name: sum(row[i] is None for row in rows) for i, name in enumerate(columns)
    }
    return {
        f"not_null_{name}": count for name, count in counts.items() if name not in but
    }


def count_nulls_and_duplicates(rows, columns):
    n_duplicate_keys = sum(
        count > 1 for count in Counter(row[0] for row in rows).values()
    )
    return count_nulls(rows, columns) | {f"unique_{columns[0]}": n_duplicate_keys}


def count_dangling_references(rows, column, referenced_rows):
    valid_keys = {None} | {ref[0] for ref in referenced_rows}
    return {
        f"relationships_{column}": sum(
            getattr(row, column) not in valid_keys for row in rows
        )
    }


def count_out_of_range(rows, column):
    return {
        f"accepted_range_{column}": sum(
            not 0 <= getattr(row, column) <= 24 for row in rows
        )
    }


def count_rounding_errors(rows, metric):
    pairs = (
        (getattr(row, f"{metric}_hours"), getattr(row, f"{metric}_seconds"))
        for row in rows
    )
    return sum(
        abs(rounded_hours - seconds / 3600) >= 0.01 for rounded_hours, seconds in pairs
    )


def to_check_results(**tables):
    return [
        (t, name, n, n == 0)
        for t, failures in tables.items()
        for name, n in failures.items()
    ]


def count_by_row(rows):
    return [(*row, count) for row, count in Counter(rows).items()]


class ReferenceLayers:
    def __init__(self, source_dir, horizon=HORIZON, **overrides):
        self.source_dir = source_dir
        self.horizon = horizon
        self.columns = {}
        for table, alias in (RAW | FEEDS).items():
            arrow_table = parquet.read_table(f"{source_dir}/{table}.parquet")
            self.columns[table] = arrow_table.column_names
            row_type = namedtuple("Row", arrow_table.column_names)
            setattr(
                self,
                alias,
                overrides.get(alias, [row_type(**r) for r in arrow_table.to_pylist()]),
            )
        self.raw = {table: getattr(self, alias) for table, alias in RAW.items()}
        self.bronze_households, self.bronze_parents = self.households, self.parents
        self.bronze_schedules, self.bronze_agreement_details = (
            self.schedules,
            self.details,
        )
        self.bronze_agreements = [parse_agreement(row) for row in self.agreements]
        self.distinct_agreements = set(self.bronze_agreements)

    @cached_property
    def events(self):
        return [
            (r.parent_id, e)
            for r in self.schedules
            for e in calendars.read(r.calendar)[0]
        ]

    @property
    def calendar_events(self):
        return [
            (parent_id, e.uid, e.start.instant, e.end_at, e.start.tzid, e.start.is_date)
            + (next(iter(e.rules), None), e.recurrence_at)
            for parent_id, e in self.events
        ]

    @property
    def schedule_rejects(self):
        reasons = [
            (row.parent_id, calendars.read(row.calendar)[1]) for row in self.schedules
        ]
        return count_by_row(pair for pair in reasons if pair[1])

    @property
    def schedule_exceptions(self):
        exceptions = set()
        for parent_id, event in self.events:
            exceptions |= {
                (parent_id, event.uid, "skipped", ts, None) for ts in event.skipped
            }
            exceptions |= {
                (parent_id, event.uid, "added", None, ts.instant) for ts in event.added
            }
            if event.recurrence_at:
                exceptions.add(
                    (
                        parent_id,
                        event.uid,
                        "moved",
                        event.recurrence_at,
                        event.start.instant,
                    )
                )
        return exceptions

    def occurrences(self, window):
        return {
            (row.parent_id, *occurrence)
            for row in self.schedules
            for occurrence in calendars.occurrences(row.calendar, *window)
        }

    @cached_property
    def calendar_occurrences(self):
        return self.occurrences(self.horizon)

    @property
    def occurrences_between(self):
        window_start = datetime(2025, 10, 20, tzinfo=UTC)
        window_end = datetime(2025, 11, 10, tzinfo=UTC)
        return [
            (
                parent_id,
                start,
                end,
                (min(end, window_end) - max(start, window_start)) // SECOND,
            )
            for parent_id, start, end in self.occurrences((window_start, window_end))
        ]

    @cached_property
    def schedule_dates(self):
        return [
            ScheduleDate(parent_id, day, start, end)
            for parent_id, start, end in self.calendar_occurrences
            for day, _, _ in split_period_by_day(start, end)
        ]

    @property
    def schedule_dates_recurring(self):
        return {
            (row.parent_id, day, start, end)
            for row in self.schedules
            for start, end in calendars.occurrences(
                row.calendar, *HORIZON, series_only=True
            )
            for day, _, _ in split_period_by_day(start, end)
        }

    @cached_property
    def all_parents(self):
        names = {household.id: household.name for household in self.households}
        return [
            (*p[:3], names[p.household_id])
            for p in self.parents
            if p.household_id in names
        ]

    @cached_property
    def daily_schedule_time(self):
        members = {member[0]: member for member in self.all_parents}
        daily_durations = defaultdict(list)
        for parent_id, start, end in self.calendar_occurrences:
            for day, seconds in seconds_by_day(start, end):
                daily_durations[day, parent_id].append(seconds)
        return [
            ScheduleDay(
                day,
                *members[parent_id],
                sum(durations),
                hours(sum(durations)),
                len(durations),
            )
            for (day, parent_id), durations in daily_durations.items()
            if parent_id in members
        ]

    @property
    def parsed_ranges(self):
        return [(a.agreement_id, *a[3:6]) for a in self.distinct_agreements]

    @property
    def split_days(self):
        return [
            (a.agreement_id, day, start, end, (end - start) // MICRO)
            for a in self.distinct_agreements
            for day, start, end in split_period_by_day(a.start_time, a.end_time)
        ]

    @cached_property
    def double_entry(self):
        return [
            entry
            for agreement in self.distinct_agreements
            for entry in iter_ledger_entries(agreement)
        ]

    @property
    def daily_overlap(self):
        return [
            (e.agreement_id, e.day, e.seconds)
            for e in self.double_entry
            if e.seconds > 0
        ]

    @cached_property
    def daily_additional_time(self):
        details = group_by(self.details, lambda row: row[0])
        daily_entries = defaultdict(list)
        for agreement in self.bronze_agreements:
            for reason in [row.reason for row in details[agreement.agreement_id]] or [
                None
            ]:
                for entry in iter_ledger_entries(agreement):
                    reason_text = "No reason provided" if reason is None else reason
                    daily_entries[entry.day, entry.parent_id].append(
                        (entry.seconds, entry[0], reason_text)
                    )
        rows = []
        for key, entries in daily_entries.items():
            seconds, ids, reasons = zip(*entries)
            joined_reasons = "; ".join(sorted(set(reasons)))
            total = sum(seconds)
            rows.append(
                TransferDay(*key, total, hours(total), len(set(ids)), joined_reasons)
            )
        return rows

    @cached_property
    def date_spine(self):
        return {row[:1] for row in self.daily_schedule_time}

    @property
    def dense_grid(self):
        return [day + member for day in self.date_spine for member in self.all_parents]

    @cached_property
    def daily_report(self):
        scheduled = {row[:2]: row[5:] for row in self.daily_schedule_time}
        transferred = {row[:2]: row[2:] for row in self.daily_additional_time}
        rows = []
        for grid_row in self.dense_grid:
            schedule = scheduled.get(grid_row[:2], (0, 0, 0))
            transfer = transferred.get(grid_row[:2], (0, 0, 0, None))
            rows.append(
                ReportDay(
                    *grid_row,
                    *schedule,
                    *transfer,
                    schedule[0] + transfer[0],
                    hours(schedule[0] + transfer[0]),
                )
            )
        return rows

    @property
    def stored(self):
        return {
            "bronze_households": self.households,
            "bronze_parents": self.parents,
            "bronze_schedules": self.schedules,
            "bronze_additional_agreements": self.bronze_agreements,
            "bronze_additional_agreements_details": self.details,
            "silver_daily_schedule_dates": self.schedule_dates,
            "silver_daily_schedule_time": self.daily_schedule_time,
            "silver_daily_additional_time": self.daily_additional_time,
            "gold_daily_agreements_report": self.daily_report,
        }

    @property
    def build_all_layers(self):
        return [
            (table, table.split("_")[0], len(rows))
            for table, rows in self.stored.items()
        ]

    @property
    def source_checks(self):
        return to_check_results(
            **{
                t: count_nulls_and_duplicates(self.raw[t], self.columns[t])
                for t in self.raw
            }
        )

    @property
    def bronze_checks(self):
        agreements = self.bronze_agreements
        details_key = "additional_agreements_id"
        failure_counts = Counter(
            valid_time_intervals=0,
            valid_interval_notation=0,
            no_timezone_shift_on_parsing=0,
            parsing_preserves_datetime_values=0,
        )
        failure_counts.update(
            name for agreement in agreements for name in range_failures(agreement)
        )
        return to_check_results(
            bronze_households=count_nulls_and_duplicates(
                self.households, MEMBER_DAY_FIELDS.split()[3:]
            ),
            bronze_parents=count_nulls_and_duplicates(
                self.parents, MEMBER_DAY_FIELDS.split()[1:4]
            )
            | count_dangling_references(self.parents, "household_id", self.households),
            bronze_schedules=count_nulls_and_duplicates(
                self.schedules, ["parent_id", "calendar"]
            )
            | count_dangling_references(self.schedules, "parent_id", self.parents),
            bronze_additional_agreements=count_nulls_and_duplicates(
                agreements, Agreement._fields[:6]
            )
            | count_dangling_references(agreements, "from_parent_id", self.parents)
            | count_dangling_references(agreements, "to_parent_id", self.parents)
            | dict(failure_counts),
            bronze_additional_agreements_details=count_dangling_references(
                self.details, details_key, agreements
            )
            | count_nulls_and_duplicates(self.details, [details_key, "reason"]),
        )

    @property
    def silver_checks(self):
        scheduled = self.daily_schedule_time
        transfers = self.daily_additional_time
        daily_groups = group_by(transfers, lambda row: row.report_date).values()
        n_unbalanced = sum(
            len(group)
            for group in daily_groups
            if sum(r.total_transfer_seconds for r in group)
        )
        return to_check_results(
            silver_daily_schedule_dates=count_nulls(
                self.schedule_dates, ScheduleDate._fields
            ),
            silver_daily_schedule_time=count_nulls(scheduled, ScheduleDay._fields)
            | count_dangling_references(scheduled, "parent_id", self.parents)
            | count_dangling_references(scheduled, "household_id", self.households)
            | count_out_of_range(scheduled, "total_schedule_hours")
            | {
                "schedule_hours_seconds_consistency": count_rounding_errors(
                    scheduled, "total_schedule"
                )
            },
            silver_daily_additional_time=count_nulls(
                transfers, TransferDay._fields, but=["transfer_reasons"]
            )
            | count_dangling_references(transfers, "parent_id", self.parents)
            | {
                "transfer_hours_seconds_consistency": count_rounding_errors(
                    transfers, "total_transfer"
                )
            }
            | {"zero_sum_transfers_per_day": n_unbalanced},
        )

    @cached_property
    def gold_checks(self):
        rows = self.daily_report
        n_mismatches = sum(
            r.net_time_seconds != r.schedule_time_seconds + r.additional_time_seconds
            for r in rows
        )
        return to_check_results(
            gold_daily_agreements_report=count_dangling_references(
                rows, "parent_id", self.parents
            )
            | count_dangling_references(rows, "household_id", self.households)
            | count_nulls(rows, ReportDay._fields, but=["additional_agreement_reasons"])
            | count_out_of_range(rows, "schedule_time_hours")
            | count_out_of_range(rows, "net_time_hours")
            | {"net_time_calculation_correct": n_mismatches}
            | {
                "net_time_hours_seconds_consistent": count_rounding_errors(
                    rows, "net_time"
                )
            }
            | {
                "all_dates_have_reports": sum(
                    row[:1] not in self.date_spine for row in rows
                )
            }
        )

    @property
    def hours_checks(self):
        return [
            row
            for row in self.silver_checks + self.gold_checks
            if "hours_seconds" in row[1]
        ]

    @property
    def over_given(self):
        scheduled = Counter(
            {r[:2]: r.total_schedule_seconds for r in self.daily_schedule_time}
        )
        return [
            (
                parent_id,
                day,
                -net,
                scheduled[day, parent_id],
                -net - scheduled[day, parent_id],
            )
            for day, parent_id, net, *_ in self.daily_additional_time
            if -net > scheduled[day, parent_id]
        ]

    @property
    def run_checks(self):
        results = (
            self.source_checks
            + self.bronze_checks
            + self.silver_checks
            + self.gold_checks
        )
        results.append(
            ("silver_daily_additional_time", "over_given", len(self.over_given))
        )
        for table, checks in group_by(results, lambda row: row[0]).items():
            counts = [check[2] for check in checks]
            layer = table.split("_")[0].replace("raw", "source")
            status = "error" if any(counts) else "pass"
            yield table, layer, len(counts), sum(map(bool, counts)), sum(counts), status

    @property
    def check_not_null(self):
        return count_by_row(
            (table, row[0], column)
            for table, rows in self.raw.items()
            for row in rows
            for column, value in row._asdict().items()
            if value is None
        )

    @property
    def check_unique(self):
        return [
            (table, key, len(group), len(set(group)))
            for table, rows in self.raw.items()
            for key, group in group_by(rows, lambda row: row[0]).items()
            if len(group) > 1
        ]

    @property
    def check_relationship(self):
        for table, column, referenced_rows in (
            ("raw_parents", "household_id", self.households),
            ("raw_schedules", "parent_id", self.parents),
            ("raw_additional_agreements", "from_parent_id", self.parents),
            ("raw_additional_agreements", "to_parent_id", self.parents),
            (
                "raw_additional_agreements_details",
                "additional_agreements_id",
                self.agreements,
            ),
        ):
            valid_keys = {None} | {ref.id for ref in referenced_rows}
            values = (getattr(row, column) for row in self.raw[table])
            yield from count_by_row(
                (table, column, value) for value in values if value not in valid_keys
            )

    @property
    def check_range(self):
        return [
            (*row[:2], column, value, "below" if value < 0 else "above")
            for row in self.daily_report
            for column in ("schedule_time_hours", "net_time_hours")
            if not 0 <= (value := getattr(row, column)) <= 24
        ]

    @property
    def check_expression(self):
        return count_by_row(
            (agreement.agreement_id, name, agreement.during)
            for agreement in self.bronze_agreements
            for name in range_failures(agreement)
        )

    @property
    def check_interval_shape(self):
        def extract_brackets(text):
            opening = text[0] if text.startswith(("[", "(")) else None
            return opening, text[-1] if text.endswith(("]", ")")) else None

        non_null_rows = [
            row for row in self.bronze_agreements if row.during is not None
        ]
        for brackets, rows in group_by(
            non_null_rows, lambda row: extract_brackets(row.during)
        ).items():
            yield *brackets, len(rows), sum(
                None in (row.start_time, row.end_time) for row in rows
            )

    @property
    def check_zero_sum(self):
        for layer, rows, column in (
            ("silver", self.daily_additional_time, "total_transfer_seconds"),
            ("gold", self.daily_report, "additional_time_seconds"),
        ):
            for day, group in group_by(rows, lambda row: row.report_date).items():
                amounts = [getattr(row, column) for row in group]
                if sum(amounts):
                    yield layer, day, sum(amounts), sum(map(bool, amounts))
