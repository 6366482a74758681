"""Dense grids with one row per entity and day, week or month."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, inline, struct

from caretime.session import repartition_evenly


def dense_grid(entities: DataFrame, spine: DataFrame) -> DataFrame:
    """Cross join ``entities`` with a date ``spine`` that has at most one row per calendar day.

    The spine's size is bounded by the date range, regardless of the entity count: 7,300 rows for
    twenty years, or 3.7 million if a mistyped block spans all four-digit years. It is sent to the
    tasks as a single array, which each task explodes for the entities in its partition.
    """
    periods = spine.agg(collect_list(struct("*"))).scalar()
    return repartition_evenly(entities).select("*", inline(periods))
