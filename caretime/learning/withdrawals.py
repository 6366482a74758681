"""Predict the probability that a newly entered agreement will be withdrawn."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, asinh, col, expr, lit, log1p

from caretime.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    as_utc,
    seconds_between,
)
from caretime.functions.ranges import parse_range_bounds
from caretime.session import materialize


def build_labelled_agreements(changes: DataFrame) -> DataFrame:
    """Label each agreement's first insert by whether a delete followed, dropping invalid ranges.

    ``features`` uses only values known at entry time: the period's lead time and duration.
    """
    per_agreement = changes.groupBy(col("id").alias("agreement_id")).agg(
        expr(
            "min(IF(op = 'insert', struct(change_id, during, updated_at), NULL)) AS entry"
        ),
        expr("max(IF(op = 'delete', change_id, NULL)) AS last_delete"),
    )
    start, end = parse_range_bounds(col("entry.during"))
    notice_days = seconds_between("entry.updated_at", "start") / SECONDS_PER_DAY
    duration_hours = seconds_between("start", "end") / SECONDS_PER_HOUR
    return (
        per_agreement.withColumns({"start": start, "end": end})
        .filter("start < end")
        .select(
            "agreement_id",
            col("entry.updated_at").alias("entered_at"),
            expr("coalesce(last_delete > entry.change_id, false) AS withdrawn"),
            array_to_vector(array(asinh(notice_days), log1p(duration_hours))).alias(
                "features"
            ),
        )
    )


def score_withdrawals(changes: DataFrame, cutoff: datetime) -> DataFrame:
    """Fit a logistic regression on the changes before ``cutoff`` and score the later agreements."""
    cutoff = as_utc(cutoff)
    history = build_labelled_agreements(changes.filter(col("updated_at") < cutoff))
    training = materialize(history.selectExpr("features", "double(withdrawn) AS label"))
    holdout = build_labelled_agreements(changes).filter(col("entered_at") >= cutoff)

    n_examples, n_withdrawn = training.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if 0 < n_withdrawn < n_examples:
        model = LogisticRegression(regParam=1 / n_examples, tol=1e-4).fit(training)
        holdout = model.transform(holdout)
        risk = vector_to_array(col("probability"))[1]
    else:
        risk = lit((n_withdrawn + 1) / (n_examples + 2))
    return holdout.select("agreement_id", "withdrawn", risk.alias("risk"))
