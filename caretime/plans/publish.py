"""Publish the report as a validated table and as JSON documents for the app."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, count, expr, sort_array

from caretime.functions.clock import truncate_to_month
from caretime.layers.tables import REPORT
from caretime.operators.joins import broadcast_if_small
from caretime.quality.checks import failed_rule_names, not_null
from caretime.quality.suite import REPORT_HOURS_IN_RANGE
from caretime.session import materialize, run_concurrently
from caretime.sources.warehouse import Warehouse

PUBLISHED_REPORT = "published_report"
QUARANTINED_REPORT = "quarantined_report"
PARENT_DOCUMENTS = "parent_documents"

DOCUMENT_SCHEMA = """
    parent_id string, month date, parent_name string, household_id string, n_days bigint,
    days array<struct<report_date: date, net_seconds: bigint, reasons: string>>"""

_PUBLISH_RULES = [
    *not_null(REPORT, "parent_name", "household_name"),
    *REPORT_HOURS_IN_RANGE.values(),
]
# Encode quarantined days as one bitmask per household and month to keep the lookup table small.
_DAY_BIT = "shiftleft(1, day(report_date) - 1)"


def validate_and_publish(warehouse: Warehouse, report: DataFrame) -> None:
    """Publish household-days where every row passes validation, and quarantine all other rows.

    Quarantined rows list their ``failed_checks``; the list is empty if only other rows of the same
    household-day failed. Both tables are replaced atomically, and their previous versions remain
    visible until the commit.
    """
    month = truncate_to_month("report_date").alias("month")
    invalid_df = report.filter(" OR ".join(rule.fails for rule in _PUBLISH_RULES))
    day_masks = invalid_df.groupBy("household_id", month).agg(
        expr(f"bit_or({_DAY_BIT}) AS held_days")
    )
    day_masks = materialize(day_masks)
    flagged = report.select("*", month).join(
        broadcast_if_small(day_masks, day_masks.count()),
        ["household_id", "month"],
        "left",
    )
    is_quarantined = expr(f"coalesce(held_days, 0) & {_DAY_BIT} != 0")
    published = flagged.filter(~is_quarantined).select(*report.columns)
    quarantined = flagged.filter(is_quarantined).select(
        *report.columns, failed_rule_names(_PUBLISH_RULES).alias("failed_checks")
    )
    with warehouse.transaction() as tables:
        run_concurrently(
            warehouse.spark,
            lambda: tables.replace(PUBLISHED_REPORT, published),
            lambda: tables.replace(QUARANTINED_REPORT, quarantined),
        )


def publication_summary(warehouse: Warehouse) -> DataFrame:
    """Return monthly counts of published rows, quarantined rows and rows that failed a check."""
    combined_df = warehouse[PUBLISHED_REPORT].unionByName(
        warehouse[QUARANTINED_REPORT], allowMissingColumns=True
    )
    return combined_df.groupBy(truncate_to_month("report_date").alias("month")).agg(
        expr("count_if(failed_checks IS NULL) AS published_rows"),
        expr("count(failed_checks) AS quarantined_rows"),
        expr("count_if(array_size(failed_checks) > 0) AS failing_rows"),
    )


def export_documents(warehouse: Warehouse, report: DataFrame) -> None:
    """Overwrite the export with one JSON line per parent and month that has a block or agreement."""
    day_struct = expr("""struct(report_date, bigint(net_time_seconds) AS net_seconds,
                  additional_agreement_reasons AS reasons)""")
    documents = (
        report.filter("num_schedule_blocks > 0 OR num_additional_agreements > 0")
        .groupBy(
            "parent_id",
            truncate_to_month("report_date").alias("month"),
            "parent_name",
            "household_id",
        )
        .agg(
            count("*").alias("n_days"),
            sort_array(collect_list(day_struct)).alias("days"),
        )
    )
    warehouse.replace(PARENT_DOCUMENTS, documents, file_format="json")


def read_documents(warehouse: Warehouse) -> DataFrame:
    """Read the current export as the app does, failing on any malformed record."""
    reader = warehouse.spark.read.schema(DOCUMENT_SCHEMA).option("mode", "FAILFAST")
    return reader.json(warehouse.folders(PARENT_DOCUMENTS))
