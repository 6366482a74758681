"""Readers that enforce the declared schemas of the raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, col, concat, concat_ws, expr, lit, when
from pyspark.sql.types import StructField, StructType

from caretime.sources.schemas import SCHEMAS
from caretime.sources.warehouse import Warehouse

# Defaults the Parquet reader uses for columns missing from a file, to distinguish them from nulls.
_MISSING_COLUMN_SENTINELS = {
    "long": "-9223372036854775807L",
    "string": r"'\u0000absent\u0000'",
    "timestamp": "TIMESTAMP '1901-01-01 01:01:01.010101Z'",
}


class MissingColumnError(ValueError):
    """A source lacks a declared column, which Spark would otherwise fill with nulls."""


def _require_columns(df: DataFrame, name: str) -> None:
    actual_columns = {column.lower() for column in df.columns}
    missing_columns = [
        column for column in SCHEMAS[name].names if column not in actual_columns
    ]
    if missing_columns:
        raise MissingColumnError(
            f"{name} lacks the column(s) {', '.join(missing_columns)}"
        )


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Cast ``df`` to the declared schema of the source ``name``, failing if it is incompatible.

    Extra columns are dropped, and timestamps without a time zone are interpreted as UTC.
    """
    _require_columns(df, name)
    ntz_columns = [column for column, dtype in df.dtypes if dtype == "timestamp_ntz"]
    if ntz_columns:
        df = df.withColumns(
            {c: expr(f"timestamp(string(`{c}`) || 'Z')") for c in ntz_columns}
        )
    return df.to(SCHEMAS[name])


def read_raw(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a raw table or change feed with its declared schema.

    ``source`` is a folder that holds ``<name>.parquet``, or ``catalog:<database>`` for tables in
    Spark's catalog (which may be JDBC tables), or ``warehouse:<root>`` for a landed CSV dump.
    """
    scheme, _, location = source.partition(":")
    if scheme == "catalog":
        return conform_to_schema(spark.table(f"{location}.{name}"), name)
    if scheme == "warehouse":
        return conform_to_schema(Warehouse(spark, location)[name], name)
    path = f"{source}/{name}.parquet"
    _require_columns(spark.read.parquet(path), name)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def stream_raw(
    spark: SparkSession, input_dir: str, name: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Stream the Parquet files of the source ``name`` as they arrive in ``input_dir``.

    A file with a missing column fails the stream before its rows are marked as seen. To recover,
    remove the file, deliver a corrected one, and run the stream once with
    ``spark.sql.files.ignoreMissingFiles`` enabled.
    """
    sentinels = [
        (field, _MISSING_COLUMN_SENTINELS[field.dataType.typeName()])
        for field in SCHEMAS[name]
    ]
    fields = [
        StructField(f.name, f.dataType, True, {"EXISTS_DEFAULT": s})
        for f, s in sentinels
    ]
    reader = spark.readStream.schema(StructType(fields))
    df = reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(input_dir)
    missing = concat_ws(
        ", ", *(when(col(f.name) == expr(s), f.name) for f, s in sentinels)
    )
    error_message = concat("_metadata.file_path", lit(" lacks the column(s) "), missing)
    return df.filter(assert_true(missing == "", error_message).isNull())
