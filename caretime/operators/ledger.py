"""Double-entry bookkeeping for transfers between parties."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, stack

GIVEN = "given"
RECEIVED = "received"


def double_entry(
    transfers: DataFrame,
    giver_col: str,
    receiver_col: str,
    party_col: str = "parent_id",
) -> DataFrame:
    """Post each row's ``seconds`` as a debit to the giver and a credit to the receiver in one pass.

    Replaces ``giver_col`` and ``receiver_col`` with ``transfer_type``, ``party_col``,
    ``counterpart_id`` and ``signed_seconds``.
    """
    seconds = col("seconds")
    entries = stack(
        lit(2),
        *(lit(GIVEN), giver_col, receiver_col, -seconds),
        *(lit(RECEIVED), receiver_col, giver_col, seconds),
    )
    other_cols = [
        column
        for column in transfers.columns
        if column not in (giver_col, receiver_col)
    ]
    return transfers.select(
        *other_cols,
        entries.alias("transfer_type", party_col, "counterpart_id", "signed_seconds"),
    )
