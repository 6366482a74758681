"""Erase the personal data of parents who have closed their accounts."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from caretime.layers.storing import load, store
from caretime.layers.tables import (
    AGREEMENTS,
    DETAILS,
    PARENTS,
    REJECTED_CALENDARS,
    SCHEDULES,
)
from caretime.operators.joins import broadcast_if_small
from caretime.plans.build import Build, rebuild_derived_layers, require_layers_in_sync
from caretime.plans.changes import IS_UPSERT, get_latest_changes
from caretime.session import materialize, run_concurrently, short_lived_copies
from caretime.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def get_deleted_parents(parent_changes: DataFrame) -> DataFrame:
    """Return the ``parent_id`` of each parent whose latest change is a delete."""
    latest = get_latest_changes(parent_changes.select("id", "change_id", "op"), "id")
    return latest.filter(f"NOT {IS_UPSERT}").selectExpr("id AS parent_id")


def erase_parents(warehouse: Warehouse, parents: DataFrame) -> list[str]:
    """Erase these parents from all built tables; return old folders that may still hold their data.

    Their rows, calendars and agreement reasons are deleted. Agreements are retained for the other
    party, with the erased parent's ID set to null. A patch would only hide the data, so the tables
    are rewritten. Superseded folders from this run are deleted. Folders from earlier runs are
    returned, and the warehouse owner must delete them to complete the erasure.
    """
    require_layers_in_sync(warehouse)
    with short_lived_copies(), warehouse.transaction() as tables:
        erased_ids = materialize(parents.select("parent_id").distinct())
        cleaned_tables = _exclude_erased_parents(
            tables, broadcast_if_small(erased_ids, erased_ids.count())
        )
        run_concurrently(
            tables.spark,
            *(partial(store, tables, *entry) for entry in cleaned_tables.items()),
        )
        rebuild_derived_layers(tables)

    built_tables = [*Build.latest(warehouse).tables, REJECTED_CALENDARS]
    remaining_folders = [
        folder for table in built_tables for folder in warehouse.discard_history(table)
    ]
    if remaining_folders:
        logger.warning(
            "%d folder(s) of earlier runs may still hold erased data",
            len(remaining_folders),
        )
    return remaining_folders


def _exclude_erased_parents(
    tables: Warehouse, erased_ids: DataFrame
) -> dict[str, DataFrame]:
    agreements = flagged = load(tables, AGREEMENTS)
    for side in ("from", "to"):
        id_column = f"{side}_parent_id"
        flag_column = f"{side}_erased"
        flags = erased_ids.toDF(id_column).withColumn(flag_column, lit(True))
        flagged = flagged.join(flags, id_column, "left")
        flagged = flagged.withColumn(
            id_column, when(isnull(flag_column), col(id_column))
        )
    affected_agreement_ids = flagged.filter("from_erased OR to_erased").select(
        "agreement_id"
    )
    join_key = "additional_agreements_id"
    return {
        PARENTS: load(tables, PARENTS).join(erased_ids, "parent_id", "left_anti"),
        SCHEDULES: load(tables, SCHEDULES).join(erased_ids, "parent_id", "left_anti"),
        AGREEMENTS: flagged.select(agreements.columns),
        DETAILS: load(tables, DETAILS).join(
            affected_agreement_ids.toDF(join_key), join_key, "left_anti"
        ),
    }
