"""Build, check and maintain the care-time tables."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from caretime.jobs import JOBS
from caretime.layers.storing import load
from caretime.layers.tables import AGREEMENTS, PARENTS, REPORT, SCHEDULE_TIME, SCHEDULES
from caretime.plans import build, checking, erasure, incremental, publish
from caretime.plans.backfill import backfill_month
from caretime.plans.inventory import row_counts
from caretime.quality.checks import summarize_check_results
from caretime.session import configure
from caretime.snapshot import Snapshot
from caretime.sources import schemas
from caretime.sources.csv_dump import land_dump
from caretime.sources.raw import read_raw, stream_raw
from caretime.sources.warehouse import Warehouse
from caretime.streaming import agreement_feed, agreements, schedule_feed

_MAX_DISPLAY_ROWS = 200
_STREAMS = ("ingest", "reasons", "alerts", "transfers", "activity", "occurrences")
_JOB_OPTIONS = {
    **dict.fromkeys(["as_of", "start", "end", "cutoff"], datetime.fromisoformat),
    **dict.fromkeys(["year", "weeks"], int),
    "zone": str,
}


def _show(rows: DataFrame) -> None:
    rows.show(_MAX_DISPLAY_ROWS, truncate=60)


def _save_and_show(warehouse: Warehouse, table: str, rows: DataFrame) -> None:
    """Store a whole result, show its beginning and say where the rest is."""
    warehouse.replace(table, rows)
    _show(warehouse[table])
    print(f"All rows are in table {table}:", *warehouse.folders(table))


def _build(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Refresh the bronze, silver and gold tables in full."""
    _show(
        row_counts(
            warehouse, build.build(warehouse, args.source, args.as_of, args.up_to)
        )
    )


def _resume(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Finish a refresh that stopped midway."""
    print("Built:", *build.resume_build(warehouse) or ["nothing"])


def _rebuild(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Rebuild the tables that depend on one changed source."""
    print("Rebuilt:", *build.rebuild_downstream(warehouse, args.changed))


def _update(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Merge both change feeds into the tables."""
    feeds = (schemas.AGREEMENT_CHANGES, schemas.SCHEDULE_CHANGES)
    changes = (read_raw(warehouse.spark, args.source, feed) for feed in feeds)
    _show(incremental.update_report(warehouse, *changes).groupBy("action").count())


def _members(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Merge the change feeds of parents and households into the tables."""
    feeds = (schemas.PARENT_CHANGES, schemas.HOUSEHOLD_CHANGES)
    changes = (read_raw(warehouse.spark, args.source, feed) for feed in feeds)
    restated = incremental.merge_member_changes(warehouse, *changes)
    _show(incremental.consolidate_restatements([restated]).groupBy("action").count())


def _advance(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Move the tables' horizon on, by default to now."""
    _show(incremental.advance_horizon(warehouse, args.as_of).groupBy("action").count())


def _erase(warehouse: Warehouse, args: argparse.Namespace) -> int:
    """Erase the parents who closed their accounts; exit with 1 while old folders remain."""
    changes = read_raw(warehouse.spark, args.source, schemas.PARENT_CHANGES)
    remaining = erasure.erase_parents(warehouse, erasure.get_deleted_parents(changes))
    if remaining:
        print(
            "Remove these folders of earlier runs to finish the erasure:",
            *remaining,
            sep="\n",
        )
    return 1 if remaining else 0


def _catalog(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Keep the nine tables readable by name in a schema of Spark's catalog."""
    warehouse.keep_in_catalog(args.schema, build.TABLES)


def _backfill(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Recompute one month of the report from the sources."""
    as_of = datetime.fromisoformat(build.Build.latest(warehouse).as_of)
    backfill_month(warehouse, Snapshot(warehouse.spark, args.source, as_of), args.month)


def _check(warehouse: Warehouse, args: argparse.Namespace) -> int:
    """Run all data checks; exit with 1 if an error check fails."""
    passed = checking.check_warehouse(warehouse)
    results = warehouse[checking.CHECK_RESULTS]
    _show(results.orderBy("table_name", "check_name"))
    _show(summarize_check_results(results).orderBy("table_name"))
    if args.store_failures:
        checking.store_failures(warehouse)
    return 0 if passed else 1


def _failures(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Store and show the rows that fail one check."""
    _save_and_show(
        warehouse, args.into, checking.failing_rows(warehouse, args.table, args.check)
    )


def _publish(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Publish the report's sound rows and quarantine the others."""
    publish.validate_and_publish(warehouse, warehouse[REPORT])
    _show(publish.publication_summary(warehouse).orderBy("month"))


def _export(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Export the report as JSON documents and print their folder."""
    publish.export_documents(warehouse, warehouse[REPORT])
    print(*warehouse.folders(publish.PARENT_DOCUMENTS))


def _land(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Load a CSV dump of the source database as raw tables."""
    print("Malformed records:", land_dump(warehouse, args.dump))


def _compact(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Rewrite a table as one plain Parquet folder and print that."""
    warehouse.compact(args.table)
    print(*warehouse.folders(args.table))


def _sql(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run a SQL query on the stored tables; store and show its result."""
    warehouse.create_views()
    _save_and_show(warehouse, args.into, warehouse.spark.sql(args.statement))


def _query(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run a job with the warehouse as its target, and store its result as result_<job>."""
    job = JOBS[args.job]
    taken = inspect.signature(job).parameters
    given = {
        name: value
        for name in _JOB_OPTIONS
        if (value := getattr(args, name)) is not None
    }
    if refused := given.keys() - taken.keys():
        raise SystemExit(f"{args.job} takes no {' or '.join(sorted(refused))}")
    defaults = {"target": warehouse.root, "as_of": datetime.now(UTC)}
    options = {
        name: value for name, value in (defaults | given).items() if name in taken
    }
    _save_and_show(
        warehouse, f"result_{args.job}", job(warehouse.spark, args.source, **options)
    )


def _stream(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Follow the Parquet files delivered to <inbox>/<source table>."""

    def feed(name: str) -> DataFrame:
        return stream_raw(warehouse.spark, f"{args.inbox}/{name}", name)

    match args.stream:
        case "ingest":
            start = agreements.ingest
            inputs = [feed(schemas.RAW_AGREEMENTS)]
        case "reasons":
            start = agreements.pair_with_reasons
            inputs = [feed(schemas.RAW_AGREEMENTS), feed(schemas.RAW_DETAILS)]
        case "alerts":
            start = agreements.alert_on_over_giving
            inputs = [
                feed(schemas.RAW_AGREEMENTS),
                warehouse[PARENTS],
                warehouse[SCHEDULE_TIME],
            ]
        case "transfers":
            start = agreement_feed.track_daily_transfers
            inputs = [load(warehouse, AGREEMENTS), feed(schemas.AGREEMENT_CHANGES)]
        case "activity":
            start = agreement_feed.watch_activity
            inputs = [feed(schemas.AGREEMENT_CHANGES)]
        case "occurrences":
            start = schedule_feed.refresh_occurrences
            horizon = build.Build.latest(warehouse).horizon
            inputs = [
                load(warehouse, SCHEDULES),
                feed(schemas.SCHEDULE_CHANGES),
                horizon,
            ]
    start(warehouse, *inputs, every=args.every).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="caretime", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run, *positional: str) -> argparse.ArgumentParser:
        added = commands.add_parser(run.__name__.lstrip("_"), help=run.__doc__)
        added.set_defaults(run=run)
        for name in ("warehouse", *positional):
            added.add_argument(name)
        return added

    full = command(_build, "source")
    full.add_argument("--as-of", type=datetime.fromisoformat, default=datetime.now(UTC))
    full.add_argument("--up-to", choices=build.TABLES, default=REPORT)
    command(_resume)
    command(_rebuild).add_argument("changed", choices=schemas.RAW_TABLES)
    command(_update, "source")
    command(_members, "source")
    command(_advance).add_argument("--as-of", type=datetime.fromisoformat)
    command(_erase, "source")
    command(_catalog, "schema")
    command(_backfill, "source").add_argument(
        "month",
        type=lambda text: datetime.strptime(text, "%Y-%m").date(),
        help="yyyy-mm",
    )
    command(_check).add_argument("--store-failures", action="store_true")
    command(_failures, "table", "check").add_argument(
        "--into", default="result_failures"
    )
    command(_publish)
    command(_export)
    command(_land, "dump")
    command(_compact, "table")
    command(_sql, "statement").add_argument("--into", default="result_sql")
    query = command(_query, "source")
    query.add_argument("job", choices=sorted(JOBS), metavar="job")
    for name, kind in _JOB_OPTIONS.items():
        query.add_argument(f"--{name.replace('_', '-')}", type=kind)
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "jobs:\n" + "\n".join(
        f"  {name}: {job.__doc__}" for name, job in JOBS.items()
    )
    stream = command(_stream, "inbox")
    stream.add_argument("stream", choices=_STREAMS)
    stream.add_argument(
        "--every", help="such as '1 minute'; without it, stop when caught up"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    spark = SparkSession.builder.appName("caretime").getOrCreate()
    configure(spark)
    return args.run(Warehouse(spark, args.warehouse), args) or 0
