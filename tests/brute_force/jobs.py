"""Pure-Python reference for the analysis and change jobs. Properties are named after their jobs."""

import re
from collections import Counter, defaultdict, namedtuple
from datetime import UTC, date, datetime
from functools import cached_property
from itertools import accumulate, combinations, pairwise
from statistics import median
from zoneinfo import ZoneInfo

from tests.brute_force import calendars
from tests.brute_force.layers import (
    AS_OF,
    DAY,
    HORIZON,
    MICRO,
    SECOND,
    ReferenceLayers,
    date_range,
    iter_ledger_entries,
    truncate_to_second,
    group_by,
    hours,
    midnight,
    parse_agreement,
    seconds_by_day,
)

Accepted = namedtuple("Accepted", "id giver receiver start end created_at seconds")


def month(day):
    return date(day.year, day.month, 1)


def sweep_periods(periods):
    """Split (start, end, label) periods at every boundary and yield (start, end, active labels)."""
    by_start, active = group_by(periods, lambda period: period[0]), []
    for start, end in pairwise(
        sorted({bound for period in periods for bound in period[:2]})
    ):
        active = [period for period in active + by_start[start] if period[1] > start]
        yield start, end, [period[2] for period in active]


def merge_periods(periods):
    merged = []
    for start, end in sorted(periods):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def overlap_seconds(start, end, periods):
    clipped = [
        (max(start, a), min(end, b)) for a, b in periods if a < end and start < b
    ]
    return sum((b - a) // SECOND for a, b in merge_periods(clipped))


def compute_share(amount, total):
    return amount / total if total > 0 else None


def apply_changes(rows, changes, columns):
    key = columns[0]
    latest = {
        getattr(change, key): change
        for change in sorted(changes, key=lambda c: c.change_id)
    }
    row_type = namedtuple("Row", columns)
    upserts = [
        row_type(*change[2:-1]) for change in latest.values() if change.op != "delete"
    ]
    return [row for row in rows if getattr(row, key) not in latest] + upserts


def diff_cells(old, new):
    for key in old.keys() | new.keys():
        if old.get(key) != new.get(key):
            action = (
                "inserted"
                if key not in old
                else "deleted" if key not in new else "updated"
            )
            yield *key, action, old.get(key, [None])[0], new.get(key, [None])[0]


class ReferenceJobs(ReferenceLayers):
    @cached_property
    def home(self):
        return {parent.id: parent.household_id for parent in self.parents}

    def by_household(self, periods):
        non_empty = [
            (start, end, parent) for parent, start, end, *_ in periods if start < end
        ]
        groups = group_by(non_empty, lambda period: self.home.get(period[2]))
        return [
            (household, rows)
            for household, rows in groups.items()
            if household is not None
        ]

    @cached_property
    def validate_agreements(self):
        rows = []
        for agreement, copies in Counter(self.bronze_agreements).items():
            id_, giver, receiver = agreement[:3]
            start = truncate_to_second(agreement.start_time)
            end = truncate_to_second(agreement.end_time)
            if None in (giver, receiver):
                status = "missing_parent"
            elif None in (start, end):
                status = "unreadable_range"
            elif start >= end:
                status = "empty_range"
            elif giver == receiver:
                status = "self_transfer"
            else:
                status = (
                    "accepted"
                    if {giver, receiver} <= self.home.keys()
                    else "unknown_parent"
                )
            same_household = self.home.get(giver) == self.home.get(receiver) is not None
            rows.append(
                (id_, giver, receiver, start, end, status, same_household, copies)
            )
        return rows

    @cached_property
    def accepted(self):
        created_at_by_id = {row.id: row.created_at for row in self.agreements}
        return [
            Accepted(*row[:5], created_at_by_id[row[0]], (row[4] - row[3]) // SECOND)
            for row in self.validate_agreements
            if row[5] == "accepted"
        ]

    @cached_property
    def blocks_of(self):
        blocks = defaultdict(list)
        for parent, start, end in self.calendar_occurrences:
            if start < end:
                blocks[parent].append((start, end))
        return blocks

    @cached_property
    def merged_schedule_blocks(self):
        rows = []
        for parent, blocks in self.blocks_of.items():
            for start, end in merge_periods(blocks):
                durations = [(b - a) // SECOND for a, b in blocks if start <= a < end]
                seconds = (end - start) // SECOND
                rows.append(
                    (
                        parent,
                        start,
                        end,
                        seconds,
                        len(durations),
                        sum(durations) - seconds,
                    )
                )
        return rows

    @property
    def household_daily_coverage(self):
        for household, blocks in self.by_household(self.calendar_occurrences):
            covered, shared = Counter(), Counter()
            for start, end, parents in sweep_periods(blocks):
                for day, seconds in seconds_by_day(start, end) if parents else []:
                    covered[day] += seconds
                    shared[day] += seconds * (len(set(parents)) > 1)
            for day in date_range(min(covered), max(covered)):
                yield household, day, covered[day], shared[day], 86400 - covered[day]

    @property
    def schedule_conflicts(self):
        for household, blocks in self.by_household(self.merged_schedule_blocks):
            for left, right in combinations(blocks, 2):
                if left[2] != right[2] and left[0] < right[1] and right[0] < left[1]:
                    start = max(left[0], right[0])
                    end = min(left[1], right[1])
                    parents = sorted([left[2], right[2]])
                    yield *parents, start, end, household, (end - start) // SECOND

    @property
    def coverage_gaps(self):
        for household, blocks in self.by_household(self.calendar_occurrences):
            for start, end, parents in sweep_periods(blocks):
                if not parents:
                    prev_parent = min(parent for _, b, parent in blocks if b == start)
                    next_parent = min(parent for a, _, parent in blocks if a == end)
                    yield household, start, end, (
                        end - start
                    ) // SECOND, prev_parent, next_parent

    @cached_property
    def effective_care_periods(self):
        periods = {
            p: [(*block, 0) for block in self.blocks_of.get(p, [])] for p in self.home
        }
        for agreement in self.accepted:
            periods[agreement.giver].append((agreement.start, agreement.end, -1))
            periods[agreement.receiver].append((agreement.start, agreement.end, 1))
        return [
            (parent, start, end, (end - start) // SECOND)
            for parent, parent_periods in periods.items()
            for start, end in merge_periods(
                (a, b)
                for a, b, deltas in sweep_periods(parent_periods)
                if (0 in deltas) + sum(deltas) > 0
            )
        ]

    @property
    def handovers(self):
        for household, periods in self.by_household(self.effective_care_periods):
            sole_care = [
                (a, b, carers[0])
                for a, b, carers in sweep_periods(periods)
                if len(carers) == 1
            ]
            for (_, prev_end, giver), (next_start, _, receiver) in pairwise(sole_care):
                if giver != receiver:
                    yield household, next_start, prev_end, giver, receiver, (
                        next_start - prev_end
                    ) // SECOND

    @property
    def yearly_overnights(self):
        zone_names = {name.lower(): name for name in calendars.ZONES}
        zones = defaultdict(lambda: UTC)
        for _, household, text, _ in sorted(self.zone_settings):
            if name := zone_names.get((text or "").strip().lower()):
                zones[household] = ZoneInfo(name)
        nights = defaultdict(lambda: defaultdict(set))
        for parent, start, end, _ in self.effective_care_periods:
            for evening in date_range(start.date() - 2 * DAY, end.date() + DAY):
                if start <= midnight(evening + DAY, zones[self.home[parent]]) < end:
                    nights[self.home[parent]][evening].add(parent)
        for parent, household in self.home.items():
            years = {AS_OF.year, *(evening.year for evening in nights[household])}
            for year in years if household is not None else []:
                carer_sets = [
                    carers
                    for day, carers in nights[household].items()
                    if day.year == year
                ]
                sole_nights = carer_sets.count({parent})
                contested_nights = (
                    sum(parent in carers for carers in carer_sets) - sole_nights
                )
                metrics = (
                    sole_nights,
                    contested_nights,
                    len(carer_sets),
                    compute_share(sole_nights, len(carer_sets)),
                )
                yield parent, year, household, *metrics

    @property
    def daily_time_local(self):
        zone = ZoneInfo("Europe/Berlin")
        totals = defaultdict(lambda: [0, 0])
        for parent, start, end in self.calendar_occurrences:
            for day, seconds in seconds_by_day(start, end, zone):
                totals[parent, day][0] += seconds
        for agreement in self.accepted:
            for day, seconds in seconds_by_day(agreement.start, agreement.end, zone):
                totals[agreement.giver, day][1] -= seconds
                totals[agreement.receiver, day][1] += seconds
        for (parent, day), metrics in totals.items():
            day_seconds = (midnight(day + DAY, zone) - midnight(day, zone)) // SECOND
            yield parent, day, *metrics, sum(metrics), day_seconds

    @property
    def unbacked_transfers(self):
        for a in self.accepted:
            backed_seconds = overlap_seconds(
                a.start, a.end, self.blocks_of.get(a.giver, [])
            )
            if backed_seconds < a.seconds:
                yield a.id, a.giver, a.seconds, backed_seconds, a.seconds - backed_seconds

    @property
    def overlapping_agreements(self):
        for giver, agreements in group_by(self.accepted, lambda a: a.giver).items():
            for a in agreements:
                overlaps = [
                    b[3:5]
                    for b in agreements
                    if b.start < a.end and a.start < b.end and b != a
                ]
                if overlaps:
                    yield a.id, giver, len(overlaps), overlap_seconds(
                        a.start, a.end, overlaps
                    )

    @property
    def double_submissions(self):
        max_timestamp = datetime.max.replace(tzinfo=UTC)
        for group in group_by(self.accepted, lambda a: a[1:5]).values():
            first, *duplicates = sorted(
                group, key=lambda a: (a.created_at or max_timestamp, a.id)
            )
            for a in duplicates:
                delay = a.created_at and (a.created_at - first.created_at) // MICRO
                yield a.id, first.id, a.seconds, delay

    @property
    def time_reconciliation(self):
        parent_ids = {parent[0] for parent in self.all_parents}
        copies = Counter(row[0] for row in self.agreements)
        n_details = Counter(row[0] for row in self.details)

        def get_group_key(entry):
            status = "reported" if (entry.day,) in self.date_spine else "no_date"
            return (
                month(entry.day),
                entry.side,
                status if entry.parent_id in parent_ids else "no_parent",
            )

        for key, entries in group_by(self.double_entry, get_group_key).items():
            booked_seconds = sum(
                e.seconds * copies[e[0]] * max(n_details[e[0]], 1) for e in entries
            )
            yield *key, len(entries), sum(e.seconds for e in entries), booked_seconds

    @property
    def monthly_statement(self):
        by_month = group_by(
            self.daily_report, lambda r: (month(r.report_date), r.household_id)
        )
        for key, household_rows in by_month.items():
            total = sum(row.net_time_seconds for row in household_rows)
            for parent, rows in group_by(
                household_rows, lambda row: row.parent_id
            ).items():
                scheduled = sum(row.schedule_time_seconds for row in rows)
                additional = sum(row.additional_time_seconds for row in rows)
                net = scheduled + additional
                contact_days = sum(row.net_time_seconds > 0 for row in rows)
                yield parent, *key, scheduled, additional, net, hours(
                    net
                ), contact_days, compute_share(net, total)

    @property
    def yearly_main_carer(self):
        by_year = group_by(
            self.daily_report, lambda r: (r.report_date.year, r.household_id)
        )
        for key, household_rows in by_year.items():
            lead_days, tied_days = Counter(), Counter()
            for day_rows in group_by(
                household_rows, lambda row: row.report_date
            ).values():
                max_seconds = max(row.net_time_seconds for row in day_rows)
                leaders = [
                    row.parent_id
                    for row in day_rows
                    if row.net_time_seconds == max_seconds > 0
                ]
                (lead_days if len(leaders) == 1 else tied_days).update(leaders)
            for parent in {row.parent_id for row in household_rows}:
                other_lead_days = [
                    days for other, days in lead_days.items() if other != parent
                ]
                yield parent, *key, lead_days[parent], tied_days[parent], lead_days[
                    parent
                ] > max([0, *other_lead_days])

    @property
    def rolling_time_share(self):
        rows_by_key = {row[:2]: row for row in self.daily_report}
        households = group_by(self.all_parents, lambda member: member[2]).values()
        for sunday in (day for (day,) in self.date_spine if day.weekday() == 6):
            window = [
                d
                for d in date_range(sunday - 27 * DAY, sunday)
                if (d,) in self.date_spine
            ]
            for members in households:
                rows = {
                    m[0]: [rows_by_key[day, m[0]] for day in window] for m in members
                }
                scheduled = {
                    p: sum(r.schedule_time_seconds for r in days)
                    for p, days in rows.items()
                }
                net = {
                    p: sum(r.net_time_seconds for r in days) for p, days in rows.items()
                }
                for parent in rows:
                    shares = (
                        compute_share(totals[parent], sum(totals.values()))
                        for totals in (scheduled, net)
                    )
                    yield parent, sunday, scheduled[parent], net[parent], *shares

    @property
    def longest_absence(self):
        contact_rows = [row for row in self.daily_report if row.net_time_seconds > 0]
        for parent, rows in group_by(contact_rows, lambda row: row.parent_id).items():
            days = sorted(row.report_date for row in rows)
            gaps = [
                ((b - a).days - 1, a + DAY, b - DAY)
                for a, b in pairwise(days)
                if b - a > DAY
            ]
            longest = max(gaps, key=lambda gap: gap[0], default=(0, None, None))
            yield parent, len(days), len(gaps), *longest

    @property
    def export_parent_documents(self):
        report = self.daily_report
        active = [
            row
            for row in report
            if row.num_schedule_blocks or row.num_additional_agreements
        ]
        for key, rows in group_by(
            active, lambda r: (r[1], month(r[0]), r[2], r[3])
        ).items():
            days = sorted(
                (r[0], r.net_time_seconds, r.additional_agreement_reasons) for r in rows
            )
            yield *key, len(days), tuple(days)

    @property
    def publish_checked_report(self):
        def is_invalid(row):
            hours_in_range = (
                0 <= row.schedule_time_hours <= 24 and 0 <= row.net_time_hours <= 24
            )
            return None in (row.parent_name, row.household_name) or not hours_in_range

        counts = defaultdict(lambda: [0, 0, 0])
        for (day, _), rows in group_by(
            self.daily_report, lambda r: (r[0], r.household_id)
        ).items():
            n_invalid = sum(map(is_invalid, rows))
            counts[month(day)][1 if n_invalid else 0] += len(rows)
            counts[month(day)][2] += n_invalid
        return [(month_start, *metrics) for month_start, metrics in counts.items()]

    @property
    def pair_balances(self):
        for pair, agreements in group_by(
            self.accepted, lambda a: tuple(sorted(a[1:3]))
        ).items():
            segments = [
                (d, a, s) for a in agreements for d, s in seconds_by_day(a.start, a.end)
            ]
            balance = 0
            for month_start, group in sorted(
                group_by(segments, lambda segment: month(segment[0])).items()
            ):
                given = [
                    sum(s for _, a, s in group if a.giver == parent) for parent in pair
                ]
                balance += given[0] - given[1]
                yield *pair, month_start, *given, len(
                    {a.id for _, a, _ in group}
                ), balance

    @property
    def makeup_time_settlement(self):
        by_direction = group_by(
            sorted(self.accepted, key=lambda a: (a.start, a.id)), lambda a: a[1:3]
        )
        for (giver, receiver), outgoing in list(by_direction.items()):
            incoming = by_direction[receiver, giver]
            incoming_totals = list(
                zip(incoming, accumulate(a.seconds for a in incoming))
            )
            total_returned = sum(a.seconds for a in incoming)
            for a, running_given in zip(
                outgoing, accumulate(a.seconds for a in outgoing)
            ):
                settled = len(
                    range(running_given - a.seconds, min(running_given, total_returned))
                )
                settled_by = next(
                    (
                        b.id
                        for b, running_returned in incoming_totals
                        if running_returned >= running_given
                    ),
                    None,
                )
                yield a.id, settled, a.seconds - settled, settled_by

    @property
    def reason_ranking(self):
        reasons = defaultdict(set)
        by_month = defaultdict(lambda: defaultdict(list))
        for row in self.details:
            reasons[row[0]].add(
                re.sub(r"[ \t\r\n]+", " ", (row.reason or "").lower()).strip(" ")
            )
        for a in self.accepted:
            for reason in reasons[a.id] - {""} or {"no reason provided"}:
                by_month[month(a.start)][reason].append(a.seconds)
        for month_start, durations in by_month.items():
            ranked = sorted(
                durations.items(), key=lambda item: (-sum(item[1]), item[0])
            )
            for rank, (reason, seconds) in enumerate(ranked[:10], 1):
                yield month_start, rank, reason, len(seconds), sum(seconds)

    @property
    def notice_periods(self):
        for giver, agreements in group_by(self.accepted, lambda a: a.giver).items():
            notices = [
                (a.start - truncate_to_second(a.created_at)) // SECOND
                for a in agreements
                if a.created_at
            ]
            n_late = sum(n < 0 for n in notices)
            n_short = sum(0 <= n < 86400 for n in notices)
            median_notice = median(notices) if notices else None
            yield giver, len(agreements), len(agreements) - len(
                notices
            ), n_late, n_short, median_notice

    @property
    def transfer_chains(self):
        by_receiver = group_by(
            sorted(a for a in self.accepted if a.created_at), lambda a: a.receiver
        )

        def find_predecessor(a):
            enclosing = [
                b for b in by_receiver[a.giver] if b.start <= a.start and a.end <= b.end
            ]
            earlier = [
                b for b in enclosing if a.created_at and b.created_at < a.created_at
            ]
            return max(earlier, key=lambda b: b.created_at, default=None)

        for a in self.accepted:
            chain = [a]
            while predecessor := find_predecessor(chain[-1]):
                chain.append(predecessor)
            root = chain[-1]
            predecessor_id = chain[1].id if len(chain) > 1 else None
            yield a.id, predecessor_id, root.id, len(
                chain
            ) - 1, root.giver, a.receiver == root.giver

    @property
    def household_networks(self):
        adjacency = {household.id: set() for household in self.households}
        for a in self.accepted:
            src = self.home[a.giver]
            dst = self.home[a.receiver]
            if src != dst and src in adjacency and dst in adjacency:
                adjacency[src].add(dst)
                adjacency[dst].add(src)
        for household, neighbours in adjacency.items():
            component, frontier = set(), {household}
            while frontier:
                component |= frontier
                frontier = {
                    neighbour for node in frontier for neighbour in adjacency[node]
                } - component
            yield household, min(component), len(component), len(neighbours)

    @property
    def agreement_history(self):
        records = [
            *set(self.agreements),
            *sorted(set(self.agreement_changes), key=lambda c: c[0]),
        ]
        for id_, history in group_by(records, lambda record: record.id).items():
            states = [(None, None)]
            for record in history:
                terms = (record.from_parent_id, record.to_parent_id, record.during)
                state = None if getattr(record, "op", None) == "delete" else terms
                if state != states[-1][0]:
                    states.append((state, record.updated_at))
            versions = [
                (*current, next_state)
                for current, next_state in pairwise([*states, None])
                if current[0]
            ]
            for version, (terms, valid_from, next_state) in enumerate(versions, 1):
                yield id_, version, *terms, valid_from, next_state and next_state[
                    1
                ], next_state is None

    @property
    def schedule_time_as_in_force(self):
        changes = group_by(set(self.schedule_changes), lambda change: change.parent_id)
        blocks = {
            (parent, None, *block) for parent, *block in self.calendar_occurrences
        } | {
            (change.parent_id, change.change_id, *block)
            for change in self.schedule_changes
            if change.op != "delete"
            for block in calendars.occurrences(change.calendar, *HORIZON)
        }
        totals = Counter()
        for parent, version, start, end in blocks:
            for day, seconds in seconds_by_day(start, end):
                prior_ids = [
                    c.change_id
                    for c in changes[parent]
                    if c.updated_at <= midnight(day)
                ]
                if max(prior_ids, default=None) == version:
                    totals[parent, day, version] += seconds
        return [
            (parent, day, seconds, version)
            for (parent, day, version), seconds in totals.items()
        ]

    @cached_property
    def later(self):
        """Return the reference tables with the agreement and schedule change feeds applied."""
        agreement_columns = self.columns["raw_additional_agreements"]
        schedule_columns = self.columns["raw_schedules"]
        return ReferenceJobs(
            self.source_dir,
            agreements=apply_changes(
                self.agreements, self.agreement_changes, agreement_columns
            ),
            schedules=apply_changes(
                self.schedules, self.schedule_changes, schedule_columns
            ),
        )

    @property
    def merge_agreement_changes(self):
        latest_change_ids = {
            c.id: c.change_id
            for c in sorted(self.agreement_changes, key=lambda c: c[0])
        }
        return [
            (*row, latest_change_ids.get(row[0]))
            for row in self.later.distinct_agreements
        ]

    @property
    def merge_schedule_changes(self):
        old, new = (
            {
                row[:2]: (row.total_schedule_seconds, row.num_schedule_blocks)
                for row in rows
            }
            for rows in (self.daily_schedule_time, self.later.daily_schedule_time)
        )
        return diff_cells(old, new)

    @property
    def incremental_daily_report(self):
        return self.net_differences(self.later)

    def net_differences(self, other):
        reports = self.daily_report, other.daily_report
        old, new = (
            {row[:2]: [row.net_time_seconds] for row in rows} for rows in reports
        )
        return diff_cells(old, new)

    def as_of(self, instant):
        return ReferenceJobs(
            self.source_dir, (instant - 3650 * DAY, instant + 3650 * DAY)
        )

    @property
    def advance_horizon(self):
        return self.net_differences(self.as_of(datetime(2026, 4, 1, 6, 30, tzinfo=UTC)))

    @cached_property
    def with_later_members(self):
        columns = self.columns["raw_parents"], self.columns["raw_households"]
        return ReferenceJobs(
            self.source_dir,
            parents=apply_changes(self.parents, self.parent_changes, columns[0]),
            households=apply_changes(
                self.households, self.household_changes, columns[1]
            ),
        )

    @property
    def merge_parent_changes(self):
        reports = self.daily_report, self.with_later_members.daily_report
        snapshots = ({row[:2]: [row] for row in rows} for rows in reports)
        for *key, action, old, new in diff_cells(*snapshots):
            new_values = (*new[2:5], new.net_time_seconds) if new else [None] * 4
            yield *key, action, old and old.household_id, *new_values

    @cached_property
    def after_erasure(self):
        last_op = {c.id: c.op for c in sorted(self.parent_changes, key=lambda c: c[0])}
        erased = {parent for parent, op in last_op.items() if op == "delete"}
        affected_agreement_ids = {
            row.id for row in self.agreements if erased & set(row[1:3])
        }

        def anonymize(row):
            giver, receiver = (
                None if parent in erased else parent for parent in row[1:3]
            )
            return row._replace(from_parent_id=giver, to_parent_id=receiver)

        return ReferenceJobs(
            self.source_dir,
            parents=[row for row in self.parents if row[0] not in erased],
            schedules=[row for row in self.schedules if row[0] not in erased],
            agreements=list(map(anonymize, self.agreements)),
            details=[
                row for row in self.details if row[0] not in affected_agreement_ids
            ],
        )

    @property
    def erase_departed_parents(self):
        for (table, old), new in zip(
            self.stored.items(), self.after_erasure.stored.values()
        ):
            yield table, len(old), len(new), len(set(old) - set(new)), len(
                set(new) - set(old)
            )

    @property
    def resume_build(self):
        return [
            (table, "kept" if index < 6 else "built", len(rows))
            for index, (table, rows) in enumerate(self.stored.items())
        ]

    @property
    def rebuild_downstream(self):
        rebuilt = ReferenceLayers(
            self.source_dir, agreements=list(set(self.later.agreements))
        ).stored
        for index, (table, rows) in enumerate(self.stored.items()):
            action = "rebuilt" if index in (3, 7, 8) else "kept"
            yield table, action, len(rows), len(rebuilt[table]), len(
                set(rebuilt[table]) - set(rows)
            )

    @property
    def backfill_report_month(self):
        cutoff = datetime(2025, 7, 15, tzinfo=UTC)
        july = date(2025, 7, 1)
        before_cutoff = [
            row for row in self.agreements if row.created_at and row.created_at < cutoff
        ]
        stale_report = ReferenceLayers(
            self.source_dir, agreements=before_cutoff
        ).daily_report
        rows = [r for r in stale_report if month(r[0]) != july]
        rows += [r for r in self.daily_report if month(r[0]) == july]
        for month_start, group in group_by(rows, lambda row: month(row[0])).items():
            agreement_days = sum(row.num_additional_agreements for row in group)
            transferred = sum(abs(row.additional_time_seconds) for row in group)
            yield month_start, len(group), agreement_days, transferred, sum(
                row.net_time_seconds for row in group
            )

    @property
    def load_csv_export(self):
        for table, rows in self.raw.items():
            for index, column in enumerate(self.columns[table]):
                values = [row[index] for row in rows if row[index] is not None]
                n_chars = sum(len(value) for value in values if isinstance(value, str))
                yield table, column, len(rows), len(rows) - len(values), len(
                    set(values)
                ), n_chars

    @property
    def stream_bronze_agreements(self):
        return [
            row for row in self.distinct_agreements if row.start_time and row.end_time
        ]

    @property
    def stream_daily_transfers(self):
        ledger = [
            e
            for row in set(self.later.agreements)
            for e in iter_ledger_entries(parse_agreement(row))
        ]
        for (day, parent), entries in group_by(
            ledger, lambda e: (e.day, e.parent_id)
        ).items():
            if parent is not None:
                given = sum(-e.seconds for e in entries if e.side == "given")
                received = sum(e.seconds for e in entries if e.side == "received")
                yield day, parent, given, received, received - given, len(
                    {e[0] for e in entries}
                )

    @property
    def stream_agreement_reasons(self):
        valid_details = [
            row for row in self.details if row.created_at and row.reason is not None
        ]
        details = group_by(valid_details, lambda row: row[0])
        for a in {row for row in self.agreements if row.created_at}:
            yield from {
                (a.id, a.created_at, row.reason, row.created_at, True)
                for row in details[a.id]
                if -3600 * SECOND <= row.created_at - a.created_at <= DAY
            } or [(a.id, a.created_at, "No reason provided", None, False)]

    @property
    def stream_over_given_alerts(self):
        scheduled = Counter(
            {r[:2]: r.total_schedule_seconds for r in self.daily_schedule_time}
        )
        given = Counter()
        for a in self.accepted:
            for day, seconds in seconds_by_day(a.start, a.end):
                given[day, a.giver] += seconds
        for (day, parent), seconds in given.items():
            if seconds > scheduled[day, parent]:
                yield parent, day, seconds, scheduled[day, parent], seconds - scheduled[
                    day, parent
                ]

    @property
    def stream_schedule_refresh(self):
        original = group_by(self.calendar_occurrences, lambda row: row[0])
        for parent, changes in group_by(
            set(self.schedule_changes), lambda c: c.parent_id
        ).items():
            valid_changes = [
                c
                for c in changes
                if c.op == "delete" or not calendars.read(c.calendar)[1]
            ]
            latest = max(
                valid_changes, key=lambda change: change.change_id, default=None
            )
            blocks = [row[1:] for row in original[parent]]
            if latest:
                text = None if latest.op == "delete" else latest.calendar
                blocks = calendars.occurrences(text, *HORIZON)
            total = sum((end - start) // SECOND for start, end in blocks)
            upcoming = [
                start
                for start, _ in blocks
                if start >= datetime(2026, 4, 1, tzinfo=UTC)
            ]
            counts = len(changes) - len(valid_changes), len(blocks), total
            yield parent, latest and latest.change_id, *counts, min(
                upcoming, default=None
            )

    @property
    def stream_change_activity(self):
        def get_window_start(change):
            return change.updated_at.replace(minute=0, second=0, microsecond=0)

        for start, deliveries in group_by(
            self.agreement_changes, get_window_start
        ).items():
            delays = [(c.received_at - c.updated_at) // MICRO for c in set(deliveries)]
            n_deletes = sum(change.op == "delete" for change in set(deliveries))
            n_late = sum(delay > 3_600_000_000 for delay in delays)
            yield start, len(deliveries), len(delays), n_deletes, n_late, max(delays)

    def withdrawal_examples(self, cutoff):
        """Map each agreement inserted at or after ``cutoff`` to (withdrawn, notice in seconds)."""
        examples = {}
        sorted_changes = sorted(
            self.agreement_changes, key=lambda change: change.change_id
        )
        for id_, changes in group_by(sorted_changes, lambda change: change.id).items():
            ops = [change.op for change in changes]
            if "insert" in ops:
                inserted = parse_agreement(changes[ops.index("insert")])
                start = inserted.start_time
                end = inserted.end_time
                if start and end and start < end and inserted.updated_at >= cutoff:
                    withdrawn = "delete" in ops[ops.index("insert") :]
                    examples[id_] = withdrawn, (start - inserted.updated_at) / SECOND
        return examples
