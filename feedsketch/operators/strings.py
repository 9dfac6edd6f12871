"""Strings joined in order, in parts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def joined_in_order(df: DataFrame, by: Sequence[str], order: Sequence[str], text: str) -> DataFrame:
    """``by, n, joined``: each group's row count and its ``text`` values as one string, ordered by ``order``.

    Rows are dealt to tasks by ranges of ``order``, so a large group is joined
    piece by piece, and only its finished pieces come together.  Nulls add
    nothing; a group without texts has null.
    """
    keys = ", ".join(order)
    dealt = df.repartitionByRange(*by, *order).withColumn("_piece", F.spark_partition_id())
    pieces = dealt.groupBy(*by, "_piece").agg(
        F.count("*").alias("n"), F.expr(f"listagg({text}, '') WITHIN GROUP (ORDER BY {keys})").alias("joined"))
    return pieces.groupBy(*by).agg(F.sum("n").alias("n"), F.expr("listagg(joined, '') WITHIN GROUP (ORDER BY _piece)").alias("joined"))
