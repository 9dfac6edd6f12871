"""Exact quantiles of a collection at many moments, while its values come and go."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedsketch.session import stored

#: Bits of a value settled in each step.
STEP = 8


def quantiles_over_time(changes: DataFrame, moments: DataFrame, shares: Sequence[float]) -> DataFrame:
    """``at, share, value``: for each moment and share p of 0 to 1, the value of rank ``max(1, ceil(p N))`` among the N present.

    ``changes`` has ``at, value, n``: ``n`` copies of a whole number arrive
    (or leave, if negative) at a moment.  Moments at which nothing is present
    have no rows.

    The values' range is cut into 256 parts, the part holding the rank is
    found for each moment, and only the parts found are cut further.  So the
    rows compared grow with the changes and the moments, not their product.
    """
    changes = stored(changes.groupBy("at", "value").agg(F.sum("n").alias("n")).where("n <> 0"), "value-changes")
    lowest, highest = changes.agg(F.min("value"), F.max("value")).first()
    lowest = lowest or 0
    steps = max(1, -(-((highest or 0) - lowest).bit_length() // STEP))
    wanted = moments.select("at", F.explode(F.array(*map(F.lit, shares))).alias("share"), F.lit(0).cast("long").alias("part"), F.lit(None).cast("long").alias("rank"))
    for shift in reversed(range(0, steps * STEP, STEP)):
        inner = F.shiftright(F.col("value") - F.lit(lowest), shift)
        cells = changes.groupBy("at", inner.alias("inner")).agg(F.sum("n").alias("n")).withColumn("part", F.shiftright("inner", STEP))
        cells = cells.join(wanted.select("part").distinct(), "part", "left_semi")
        asked = wanted.select("part", "at").distinct().join(cells.select("part", "inner").distinct(), "part")
        present = F.sum("n").over(Window.partitionBy("part", "inner").orderBy("at").rangeBetween(Window.unboundedPreceding, 0))
        rows = cells.select("part", "inner", "at", "n", F.lit(False).alias("asked")).union(asked.select("part", "inner", "at", F.lit(0), F.lit(True)))
        counts = rows.withColumn("present", present).where("asked and present > 0").select("part", "inner", "at", "present")

        order = Window.partitionBy("at", "share").orderBy("inner")
        ranked = wanted.join(counts, ["part", "at"]).withColumn("upto", F.sum("present").over(order))
        whole = F.sum("present").over(Window.partitionBy("at", "share"))
        ranked = ranked.withColumn("rank", F.coalesce("rank", F.greatest(F.lit(1), F.ceil(F.col("share") * whole))))
        wanted = ranked.where("rank <= upto and rank > upto - present").select(
            "at", "share", F.col("inner").alias("part"), (F.col("rank") - F.col("upto") + F.col("present")).alias("rank"))
        wanted = stored(wanted, "quantile-parts")
    return wanted.select("at", "share", (F.col("part") + F.lit(lowest)).alias("value"))
