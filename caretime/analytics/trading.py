"""Time transfer analytics: balances, settlements, notice periods, reasons and networks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, row_number

from caretime.functions.clock import (
    SECONDS_PER_DAY,
    to_local_date,
    truncate_to_month,
    seconds_between,
)
from caretime.functions.text import normalize_text
from caretime.layers.silver import NO_REASON
from caretime.operators.containment import find_latest_containing
from caretime.operators.graph import connected_components, resolve_roots
from caretime.operators.joins import null_safe_join, with_group_aggregates
from caretime.operators.periods import split_by_month
from caretime.operators.running import with_running_aggregates
from caretime.session import materialize

_PAIR_KEYS = ["parent_a", "parent_b"]


def _duration_seconds() -> Column:
    return seconds_between("start_time", "end_time")


def _normalize_parent_pairs(accepted: DataFrame) -> DataFrame:
    return accepted.selectExpr(
        "agreement_id",
        "least(from_parent_id, to_parent_id) AS parent_a",
        "greatest(from_parent_id, to_parent_id) AS parent_b",
        "from_parent_id < to_parent_id AS a_gives",
        "start_time",
        "end_time",
    )


def pair_balances(accepted: DataFrame) -> DataFrame:
    """Compute each parent pair's monthly totals in both directions and its running balance."""
    monthly_totals = (
        split_by_month(_normalize_parent_pairs(accepted), "start_time", "end_time")
        .withColumn("seconds", _duration_seconds())
        .groupBy(*_PAIR_KEYS, "month")
        .agg(
            expr("sum(IF(a_gives, seconds, 0)) AS a_gave_seconds"),
            expr("sum(IF(a_gives, 0, seconds)) AS b_gave_seconds"),
            count("*").alias("n_agreements"),
        )
    )
    cumulative_window = Window.partitionBy(_PAIR_KEYS).orderBy("month")
    balance = expr("sum(a_gave_seconds - b_gave_seconds)").over(cumulative_window)
    return monthly_totals.withColumn("balance_seconds", balance)


def compute_fifo_settlement(accepted: DataFrame) -> DataFrame:
    """Compute each agreement's settled and open seconds by FIFO matching within its parent pair.

    Durations are accumulated per direction into a running total (``reach``). An agreement is
    settled by the first one in the opposite direction with an equal or greater running total. If
    there is none, it is settled only up to the opposite direction's final total.
    """
    running_totals = with_running_aggregates(
        _normalize_parent_pairs(accepted).withColumn("seconds", _duration_seconds()),
        keys=[*_PAIR_KEYS, "a_gives"],
        order=["start_time", "agreement_id"],
        before={"offset": ("sum", col("seconds"))},
    ).selectExpr(
        *_PAIR_KEYS, "a_gives", "agreement_id", "seconds", "offset + seconds AS reach"
    )

    totals_by_side = {
        side: expr(f"IF({condition}, struct(reach, agreement_id), NULL)")
        for side, condition in (("a", "a_gives"), ("b", "NOT a_gives"))
    }
    with_neighbours = with_running_aggregates(
        running_totals,
        keys=_PAIR_KEYS,
        order=["reach", "a_gives"],
        before={
            f"last_{side}": ("max", total) for side, total in totals_by_side.items()
        },
        after={
            f"next_{side}": ("min", total) for side, total in totals_by_side.items()
        },
    ).selectExpr(
        "*",
        "IF(a_gives, last_b, last_a) AS last",
        "IF(a_gives, next_b, next_a) AS next",
    )

    open_seconds_sql = (
        "IF(next IS NULL, least(reach - coalesce(last.reach, 0), seconds), 0)"
    )
    return with_neighbours.selectExpr(
        "agreement_id",
        f"seconds - {open_seconds_sql} AS settled_seconds",
        f"{open_seconds_sql} AS open_seconds",
        "IF(last.reach = reach, last.agreement_id, next.agreement_id) AS settled_by",
    )


def summarize_notice_periods(accepted: DataFrame) -> DataFrame:
    """Summarize notice periods (creation to start) per giving parent, with the exact median.

    Notice is short if under a day, backdated if negative, and unknown without a creation time.
    """
    notice_periods = accepted.select(
        "from_parent_id",
        "agreement_id",
        seconds_between("created_at", "start_time").alias("notice"),
    )
    is_known = expr("int(notice IS NOT NULL)")
    ranked = with_running_aggregates(
        notice_periods,
        keys=["from_parent_id"],
        order=["notice", "agreement_id"],
        before={"n_below": ("sum", is_known)},
        after={"n_above": ("sum", is_known)},
    )
    return ranked.groupBy("from_parent_id").agg(
        count("*").alias("n_agreements"),
        expr("count_if(notice IS NULL) AS n_unknown"),
        expr("count_if(notice < 0) AS n_backdated"),
        expr(f"count_if(notice >= 0 AND notice < {SECONDS_PER_DAY}) AS n_short"),
        expr(
            "avg(notice) FILTER (WHERE abs(n_below - n_above) <= 1) AS median_notice_seconds"
        ),
    )


def get_top_reasons(
    accepted: DataFrame, details: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each month's ``top_n`` reasons by time transferred, ignoring case and spacing.

    An agreement is attributed entirely to its start month, and counts once under each of its
    distinct reasons.
    """
    join_keys = ["agreement_id"]
    reasons = details.select(
        col("additional_agreements_id").alias("agreement_id"),
        normalize_text("reason").alias("reason"),
    ).filter("reason != ''")
    durations = accepted.select(
        *join_keys,
        truncate_to_month(to_local_date("start_time")).alias("month"),
        _duration_seconds().alias("seconds"),
    )
    # Avoid a single left join, which could not split a skewed key (an agreement with many reasons).
    matched = null_safe_join(durations, reasons.distinct(), join_keys)
    unmatched = null_safe_join(
        durations, reasons.select(join_keys).distinct(), join_keys, "left_anti"
    )
    totals = (
        matched.unionByName(unmatched.withColumn("reason", lit(NO_REASON.lower())))
        .groupBy("month", "reason")
        .agg(count("*").alias("n_agreements"), F.sum("seconds").alias("total_seconds"))
    )
    # Spark applies the top-N limit within each task before shuffling by month.
    rank_window = Window.partitionBy("month").orderBy(desc("total_seconds"), "reason")
    ranked = totals.withColumn("position", row_number().over(rank_window))
    return ranked.filter(col("position") <= top_n).select(
        "month", "position", "reason", "n_agreements", "total_seconds"
    )


def trace_transfer_chains(accepted: DataFrame) -> DataFrame:
    """Trace each agreement back to the root of its transfer chain.

    An agreement's predecessor is the latest earlier agreement in which its giving parent received
    the entire period.
    """
    agreements = materialize(
        accepted.selectExpr(
            "agreement_id AS id",
            "from_parent_id",
            "to_parent_id",
            "start_time AS start_at",
            "end_time AS end_at",
            "created_at AS recorded_at",
        )
    )
    outgoing, incoming = (
        agreements.filter("recorded_at IS NOT NULL").selectExpr(
            "id", f"{parent_col} AS key", "start_at", "end_at", "recorded_at"
        )
        for parent_col in ("from_parent_id", "to_parent_id")
    )
    edges = materialize(
        find_latest_containing(outgoing, incoming).toDF("node", "target")
    )
    origins = agreements.selectExpr("id AS root", "from_parent_id AS origin")
    lineage = resolve_roots(edges).join(origins, "root").join(edges, "node")
    return agreements.join(
        lineage.withColumnRenamed("node", "id"), "id", "left"
    ).selectExpr(
        "id AS agreement_id",
        "target AS predecessor_id",
        "coalesce(root, id) AS root_id",
        "coalesce(depth, 0) AS depth",
        "coalesce(origin, from_parent_id) AS origin_parent_id",
        "to_parent_id <=> origin AS returned",
    )


def find_household_networks(accepted: DataFrame, households: DataFrame) -> DataFrame:
    """Group households into networks: the connected components of the transfer graph.

    A network's id is its smallest household id. An isolated household forms its own network.
    """
    household_ids = households.select("household_id")
    edges = (
        accepted.filter("from_household_id != to_household_id")
        .selectExpr(
            "least(from_household_id, to_household_id) AS a",
            "greatest(from_household_id, to_household_id) AS b",
        )
        .distinct()
        .join(household_ids.toDF("a"), "a", "left_semi")
        .join(household_ids.toDF("b"), "b", "left_semi")
    )
    edges = materialize(edges)
    endpoints = edges.selectExpr("stack(2, a, b) AS household_id")
    degrees = endpoints.groupBy("household_id").agg(count("*").alias("n_neighbours"))
    memberships = household_ids.join(
        connected_components(edges).toDF("household_id", "root"), "household_id", "left"
    ).selectExpr("household_id", "coalesce(root, household_id) AS network_id")
    return (
        with_group_aggregates(memberships, ["network_id"], network_size=count("*"))
        .join(degrees, "household_id", "left")
        .select("household_id", "network_id", "network_size", "n_neighbours")
        .fillna({"n_neighbours": 0})
    )
