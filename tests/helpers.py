"""Helpers for building small test inputs and comparing results."""

from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from uuid import uuid4

import pyarrow
import pyarrow.parquet as parquet
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from caretime.sources.schemas import RAW_TABLES, SCHEMAS


def at(text):
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def event(*lines):
    return ["BEGIN:VEVENT", *lines, "END:VEVENT"]


def calendar(*components, line_end="\r\n"):
    lines = [line for component in components for line in component]
    return line_end.join(
        ["BEGIN:VCALENDAR", "VERSION:2.0", *lines, "END:VCALENDAR", ""]
    )


def _to_arrow_table(table_name, rows):
    records = [dict(zip(SCHEMAS[table_name].names, row, strict=True)) for row in rows]
    return pyarrow.Table.from_pylist(records, to_arrow_schema(SCHEMAS[table_name]))


def create_raw_df(spark, table_name, rows):
    """Create a DataFrame from tuples using the schema of the source table ``table_name``."""
    return spark.createDataFrame(_to_arrow_table(table_name, rows))


def write_sources(output_dir, tables):
    """Write every source table to Parquet; those missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        parquet.write_table(
            _to_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_dump(output_dir, tables, line_end="\n"):
    """Write the five raw tables from tuples in the database's CSV dump format."""

    def format_field(value):
        return (
            '"' + value.replace('"', '""') + '"'
            if isinstance(value, str)
            else str(value or "")
        )

    for name in RAW_TABLES:
        lines = [
            SCHEMAS[name].names,
            *(map(format_field, row) for row in tables.get(name, [])),
        ]
        text = "".join(",".join(line) + line_end for line in lines)
        (output_dir / f"{name}.csv").write_bytes(text.encode())
    return str(output_dir)


def write_stream_file(landing_dir, table_name, rows):
    """Add a Parquet file to the streaming input directory for ``table_name``."""
    table_dir = Path(landing_dir, table_name)
    table_dir.mkdir(parents=True, exist_ok=True)
    parquet.write_table(
        _to_arrow_table(table_name, rows), table_dir / f"{uuid4().hex}.parquet"
    )


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _plain(value):
    if isinstance(value, (list, dict)):
        return tuple(map(_plain, value.values() if isinstance(value, dict) else value))
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def collect_rows(result):
    """Collect the rows of a DataFrame or Arrow table as tuples, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(map(_plain, column.to_pylist()) for column in table.columns)))


def assert_same_rows(actual, expected):
    """Assert that DataFrames or row collections match, ignoring order but counting duplicates."""
    actual, expected = (
        Counter(collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows))
        for rows in (actual, expected)
    )
    unexpected = actual - expected
    missing = expected - actual
    if unexpected or missing:
        raise AssertionError(
            f"{unexpected.total()} surplus rows, such as {sorted(unexpected, key=repr)[:3]}; "
            f"{missing.total()} missing rows, such as {sorted(missing, key=repr)[:3]}"
        )
