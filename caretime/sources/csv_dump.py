"""Load a CSV dump of the source database into typed raw tables.

The dump has one folder or file per table, in UTF-8 with a header. Strings are double-quoted with
inner quotes doubled, null is an unquoted empty field, and timestamps include their offset. Values
may span lines, so files are not splittable: export a large table as multiple files.
"""

import logging
from collections.abc import Mapping
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StringType, StructField, StructType

from caretime.operators.joins import union_all
from caretime.session import materialize, run_concurrently
from caretime.sources.schemas import RAW_TABLES, SCHEMAS
from caretime.sources.warehouse import Warehouse

MALFORMED_RECORDS = "quarantined_csv_records"

logger = logging.getLogger(__name__)


def read_csv(
    spark: SparkSession, path: str, name: str, line_sep: str = "\n"
) -> DataFrame:
    """Read one table's CSV files, failing if a header does not match the schema.

    The extra column ``malformed_record`` holds the raw text of records that fail to parse.
    """
    schema = StructType(
        [*SCHEMAS[name].fields, StructField("malformed_record", StringType())]
    )
    return spark.read.csv(
        path,
        schema,
        header=True,
        enforceSchema=False,
        multiLine=True,
        escape='"',
        # Auto-detecting the line separator would also normalize line endings inside calendars.
        lineSep=line_sep,
        # The default null value is the empty string, which would also match quoted empty strings.
        nullValue=uuid4().hex,
        columnNameOfCorruptRecord="malformed_record",
    )


def land_dump(warehouse: Warehouse, dump_dir: str, line_sep: str = "\n") -> int:
    """Load ``<dump_dir>/<table>.csv`` into the five raw tables in a single transaction.

    Quarantine malformed records with their table name and return their count.
    """

    def load_table(txn: Warehouse, name: str) -> DataFrame:
        records = materialize(
            read_csv(txn.spark, f"{dump_dir}/{name}.csv", name, line_sep)
        )
        txn.replace(
            name, records.filter("malformed_record IS NULL").drop("malformed_record")
        )
        malformed = records.filter("malformed_record IS NOT NULL")
        return malformed.select(lit(name).alias("table_name"), "malformed_record")

    with warehouse.transaction() as txn:
        load_tasks = (partial(load_table, txn, name) for name in RAW_TABLES)
        malformed = run_concurrently(txn.spark, *load_tasks)
        txn.replace(MALFORMED_RECORDS, union_all(malformed))
    n_malformed = warehouse[MALFORMED_RECORDS].count()
    if n_malformed:
        logger.warning(
            "Set %d malformed record(s) aside in %s", n_malformed, MALFORMED_RECORDS
        )
    return n_malformed


def control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact row, null, distinct and character counts per column for reconciliation."""

    def unpivot_table(table_name: str, df: DataFrame) -> DataFrame:
        stack_args = ", ".join(
            (
                f"{name!r}, {name}, length({name})"
                if dtype == "string"
                else f"{name!r}, string(unix_micros({name})), 0"
            )
            for name, dtype in df.dtypes
        )
        # Add a zero-weight row so that empty tables still appear in the output.
        weighted = union_all(
            [df.withColumn("weight", lit(1)), df.sparkSession.sql("SELECT 0 AS weight")]
        )
        return weighted.selectExpr(
            f"{table_name!r} AS table_name",
            f"stack({len(df.columns)}, {stack_args}) AS (column_name, value, chars)",
            "weight",
        )

    value_counts = (
        union_all(unpivot_table(table_name, df) for table_name, df in tables.items())
        .groupBy("table_name", "column_name", "value", "chars")
        .agg(F.sum("weight").alias("n"))
    )
    return value_counts.groupBy("table_name", "column_name").agg(
        expr("sum(n) AS n_rows"),
        expr("sum(IF(value IS NULL, n, 0)) AS n_null"),
        expr("count(value) AS n_distinct"),
        expr("coalesce(sum(n * chars), 0) AS n_chars"),
    )
