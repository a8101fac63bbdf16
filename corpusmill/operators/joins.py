"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROW_LIMIT = 200_000


def broadcast_if_small(df: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcasting when it counts at most ``row_limit`` rows."""
    return F.broadcast(df) if df.count() <= row_limit else df


def join_dimension(big: DataFrame, small: DataFrame, on: list[str], how: str = "left",
                   row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join a per-key summary table onto a large table.

    The summary is broadcast only after counting it below ``row_limit``
    rows; a larger one takes a shuffle join, where adaptive execution splits
    skewed keys.
    """
    return big.join(broadcast_if_small(small, row_limit), on, how)
