"""Top-k per group.

``row_number() <= k`` over a window is planned by Spark as a partial
``WindowGroupLimit`` before the shuffle and a final one after it, so each
task forwards at most k rows per group, however hot the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows ranked 1..k within each ``by`` group by ``order`` (ties must be broken)."""
    window = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    return (
        df.withColumn(rank_col, F.row_number().over(window))
        .where(F.col(rank_col) <= k)
        .withColumn(rank_col, F.col(rank_col).cast("int"))
    )


def by_count_then_key(count_col: str, key_col: str) -> list[Column]:
    """Count descending, then key ascending: the tie-break every ranking uses."""
    return [F.col(count_col).desc(), F.col(key_col).asc()]
