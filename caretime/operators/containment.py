"""Interval containment join: match each period to the latest earlier record that contains it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, isnull, lit, unix_micros

from caretime.functions.clock import to_local_date
from caretime.operators.joins import union_all, with_group_aggregates
from caretime.operators.periods import explode_days
from caretime.operators.running import with_running_aggregates

_BUCKET_KEYS = ["key", "day"]
# The most recently recorded candidate has the lowest rank; ties go to the smallest ID.
_RECENCY_RANK_EXPR = "struct(-unix_micros(recorded_at) AS age, id AS holder_id)"


def find_latest_containing(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Match each query period to an earlier-recorded candidate with the same key that contains it.

    Both inputs need ``id``, ``key``, ``start_at``, ``end_at`` and a non-null ``recorded_at``.
    Returns each matched query's ``id`` and, as ``holder_id``, the ID of its most recently recorded
    match. Ties go to the smallest ID.

    Each query is compared only with candidates that cover its start date, without generating
    pairs. The n rows in a (key, day) bucket are ranked by start and by end, and each is exploded
    into at most log2(n) squared rows that express both inequalities as equality keys. The match is
    then a running minimum ordered by ``recorded_at``.
    """
    queries = queries.withColumn("day", to_local_date("start_at"))
    candidates = explode_days(candidates, "start_at", "end_at", "day").withColumn(
        "rank", expr(_RECENCY_RANK_EXPR)
    )
    combined = union_all([queries, candidates]).withColumns(
        {"is_seeker": isnull("rank"), "end_from_last": -unix_micros("end_at")}
    )
    combined = with_group_aggregates(
        combined, _BUCKET_KEYS, n_rows=count("*"), n_holders=count("rank")
    )
    combined = combined.filter("0 < n_holders AND n_holders < n_rows")

    # A candidate contains a query if it precedes the query in both sort orders.
    for position_col, bound_col in (
        ("by_start", "start_at"),
        ("by_end", "end_from_last"),
    ):
        combined = with_running_aggregates(
            combined,
            _BUCKET_KEYS,
            [bound_col, "is_seeker", "id"],
            {position_col: ("sum", lit(1))},
        )
    for position_col in ("by_start", "by_end"):
        combined = combined.withColumn(
            position_col, explode(_bit_prefix_join_keys(position_col))
        )

    # A query has a null rank, so it sorts before candidates with the same recorded_at.
    keys = [*_BUCKET_KEYS, "by_start", "by_end"]
    order = ["recorded_at", "rank", "id"]
    running_min = with_running_aggregates(
        combined.select(*keys, *order), keys, order, {"best": ("min", col("rank"))}
    )
    matches = running_min.filter("rank IS NULL AND best IS NOT NULL")
    return matches.groupBy("id").agg(F.min("best")["holder_id"].alias("holder_id"))


def _bit_prefix_join_keys(position_col: str) -> Column:
    """Build join keys that a candidate at position x and a query at position y share only if x < y.

    If x < y, exactly one bit is 0 in x and 1 in y with all higher bits equal. Candidates therefore
    emit a key per unset bit and queries a key per set bit, each prefixed with the higher bits.
    """
    bits = "sequence(0, length(bin(n_rows - 1)) - 1)"
    return expr(
        f"""transform(filter({bits}, bit -> getbit({position_col}, bit) = int(is_seeker)),
                      bit -> shiftright({position_col}, bit + 1) * 64 + bit)"""
    )
