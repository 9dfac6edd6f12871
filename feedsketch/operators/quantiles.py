"""Dyadic histograms: mergeable summaries for ranges and quantiles.

A summary at ``level`` L holds one row per leaf ``floor(value / 2^L)``
with the count ``n`` and the ``total`` of its values; the leaf covers
``[leaf * 2^L, (leaf + 1) * 2^L)``.  Summaries of disjoint rows merge by
adding ``n`` and ``total`` per leaf, and a summary coarsens to level L + s
by grouping leaves on ``floor(leaf / 2^s)``.  Quantile answers are leaf
intervals that are guaranteed to hold the exact quantile; range answers
are lower and upper bounds from leaves wholly inside or overlapping.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsketch.operators.joins import join_on
from feedsketch.operators.scan import prefix_scan

QUARTILES = (0.25, 0.5, 0.75)


def leaf_of(value: Column, level: int) -> Column:
    """Leaf index of ``value`` at ``level`` (exact for integers at level >= 0)."""
    if level >= 0:
        return F.shiftright(value.cast("long"), level)
    return F.floor(value * F.lit(2.0 ** -level)).cast("long")


def edges(leaf: Column, level) -> tuple[Column, Column]:
    """(lower, upper) of a leaf at ``level`` (an int or an int column), as doubles."""
    width = F.pow(F.lit(2.0), level if isinstance(level, Column) else F.lit(float(level)))
    return (leaf * width).cast("double"), ((leaf + 1) * width).cast("double")


def range_summary(df: DataFrame, value: str, by: Sequence[str], level: int = 0,
                  payload: str | None = None) -> DataFrame:
    """Leaf rows ``by..., leaf, n, total`` (and ``payload``, the sum of a payload column)."""
    rows = df.where(F.col(value).isNotNull())
    aggs = [F.count("*").cast("long").alias("n"), F.sum(value).cast("long").alias("total")]
    if payload:
        aggs.append(F.coalesce(F.sum(payload), F.lit(0)).cast("long").alias("payload"))
    return rows.groupBy(*by, leaf_of(F.col(value), level).alias("leaf")).agg(*aggs)


def merge(summary: DataFrame, by: Sequence[str], sums: Sequence[str] = ("n", "total")) -> DataFrame:
    """Merge leaf rows of disjoint parts by adding their sums per leaf."""
    return summary.groupBy(*by, "leaf").agg(*[F.sum(c).cast("long").alias(c) for c in sums])


def coarsen(summary: DataFrame, by: Sequence[str], levels: int, sums: Sequence[str] = ("n", "total")) -> DataFrame:
    """Merge leaves ``levels`` levels upward: new leaf ``floor(leaf / 2^levels)``."""
    shifted = summary.withColumn("leaf", F.shiftright(F.col("leaf"), levels))
    return merge(shifted, by, sums)


def _bit_length(x: Column) -> Column:
    return F.when(x == 0, F.lit(0)).otherwise(F.length(F.bin(x)))


def extent(summary: DataFrame, by: Sequence[str], level: int = 0) -> DataFrame:
    """Count and the smallest dyadic interval holding all leaves: ``by..., count, lower, upper``.

    The interval is ``[a 2^j, (a + 1) 2^j)`` with ``j >= level``; when the
    leaves have both signs no such interval exists and the outer leaf
    edges are returned instead.
    """
    agg = summary.groupBy(*by).agg(
        F.sum("n").cast("long").alias("count"), F.min("leaf").alias("_lo"), F.max("leaf").alias("_hi"))
    same_sign = (F.col("_lo") < 0) == (F.col("_hi") < 0)
    up = _bit_length(F.col("_lo").bitwiseXOR(F.col("_hi")))
    a = F.floor(F.col("_lo") / F.pow(F.lit(2.0), up)).cast("long")
    lower, upper = edges(a, up + F.lit(level))
    lo_edge, _ = edges(F.col("_lo"), level)
    _, hi_edge = edges(F.col("_hi"), level)
    return agg.select(
        *by, "count",
        F.when(same_sign, lower).otherwise(lo_edge).alias("lower"),
        F.when(same_sign, upper).otherwise(hi_edge).alias("upper"),
    )


def halves(summary: DataFrame, by: Sequence[str], level: int = 0) -> DataFrame:
    """Counts and totals below and at or above the extent's midpoint, both halves always present."""
    ext = extent(summary, by, level).withColumn("mid", (F.col("lower") + F.col("upper")) / 2)
    leaf_lower, _ = edges(F.col("leaf"), level)
    tagged = join_on(summary, ext.drop("count"), by).withColumn("_below", leaf_lower < F.col("mid"))
    sums = tagged.groupBy(*by).agg(
        F.sum(F.when(F.col("_below"), F.col("n")).otherwise(0)).cast("long").alias("n_lower"),
        F.sum(F.when(F.col("_below"), F.col("total")).otherwise(0)).cast("long").alias("t_lower"),
        F.sum(F.when(~F.col("_below"), F.col("n")).otherwise(0)).cast("long").alias("n_upper"),
        F.sum(F.when(~F.col("_below"), F.col("total")).otherwise(0)).cast("long").alias("t_upper"),
    )
    both = join_on(ext, sums, by)
    lower_half = both.select(*by, F.lit("lower").alias("half"), F.col("lower"), F.col("mid").alias("upper"),
                             F.col("n_lower").alias("n"), F.col("t_lower").alias("total"))
    upper_half = both.select(*by, F.lit("upper").alias("half"), F.col("mid").alias("lower"), F.col("upper"),
                             F.col("n_upper").alias("n"), F.col("t_upper").alias("total"))
    return lower_half.unionByName(upper_half)


def quantile_bounds(summary: DataFrame, by: Sequence[str], level: int = 0,
                    ps: Sequence[float] = QUARTILES, block_leaves: int = 4096) -> DataFrame:
    """Per group and p: the first leaf whose running count reaches rank max(1, ceil(p N)).

    Returns ``by..., p, n_values, lower, upper``.  The running count is a
    per-group prefix scan over leaves in blocks of ``block_leaves``.
    """
    block = F.floor(F.col("leaf") / F.lit(block_leaves))
    scanned = prefix_scan(summary.select(*by, "leaf", "n"), "leaf", block, {"n": "sum"}, by=by)
    sizes = summary.groupBy(*by).agg(F.sum("n").cast("long").alias("n_values"))
    ps_col = F.array(*[F.lit(float(p)) for p in ps])
    ranked = join_on(scanned, sizes, by)
    ranked = ranked.select(*by, "leaf", "n_run", "n_values", F.explode(ps_col).alias("p"))
    rank = F.greatest(F.lit(1), F.ceil(F.col("p") * F.col("n_values")))
    first = ranked.where(F.col("n_run") >= rank).groupBy(*by, "p", "n_values").agg(F.min("leaf").alias("leaf"))
    lower, upper = edges(F.col("leaf"), level)
    return first.select(*by, "p", "n_values", lower.alias("lower"), upper.alias("upper"))


def range_bounds(summary: DataFrame, ranges: Sequence[tuple[int, int]], level: int,
                 sums: Sequence[str] = ("n", "payload")) -> DataFrame:
    """Lower and upper bounds of each sum over value ranges ``[a, b)``.

    Leaves wholly inside a range give the lower bound; leaves overlapping it
    the upper.  Ranges are a short parameter list, evaluated against every
    leaf row.
    """
    lit_ranges = F.array(*[F.struct(F.lit(int(a)).cast("long").alias("a"), F.lit(int(b)).cast("long").alias("b"))
                           for a, b in ranges])
    lower, upper = edges(F.col("leaf"), level)
    rows = summary.select(*sums, lower.alias("_lo"), upper.alias("_hi"), F.explode(lit_ranges).alias("_r"))
    rows = rows.where((F.col("_lo") < F.col("_r.b")) & (F.col("_hi") > F.col("_r.a")))
    inside = (F.col("_lo") >= F.col("_r.a")) & (F.col("_hi") <= F.col("_r.b"))
    agg = rows.groupBy(F.col("_r.a").alias("range_lower"), F.col("_r.b").alias("range_upper")).agg(
        *[F.sum(F.when(inside, F.col(c)).otherwise(0)).cast("long").alias(f"{c}_lower") for c in sums],
        *[F.sum(c).cast("long").alias(f"{c}_upper") for c in sums],
    )
    every = F.array(*[F.struct(F.lit(int(a)).cast("long").alias("range_lower"),
                               F.lit(int(b)).cast("long").alias("range_upper")) for a, b in ranges])
    all_ranges = summary.sparkSession.range(1).select(F.explode(every).alias("_r")).select("_r.*")
    out = all_ranges.join(agg, ["range_lower", "range_upper"], "left")
    return out.select("range_lower", "range_upper",
                      *[F.coalesce(F.col(f"{c}_{side}"), F.lit(0)).cast("long").alias(f"{c}_{side}")
                        for c in sums for side in ("lower", "upper")])
