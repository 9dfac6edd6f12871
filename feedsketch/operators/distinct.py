"""Distinct counting: exact, HyperLogLog sketches, and running totals.

Sketch rows use Spark's built-in HyperLogLog (``hll_sketch_agg``), whose
binary sketches merge with ``hll_union_agg``; sketches of one ``lg_k`` merge
into the sketch of the union, so hourly sketches roll up to days without
rereading rows.

Running ("so far") estimates for every bucket are computed from registers
instead of by unioning a growing sketch per bucket, which would serialise a
2^lg_k-register sketch once per output row.  Each key contributes to one
register; a register only changes when a key raises its maximum, so the
per-bucket changes of the estimator's register sums are scanned over time.
"""

from __future__ import annotations

import math
from collections.abc import Sequence


from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedsketch.operators.scan import prefix_scan


def hll_sketches(df: DataFrame, key: str, by: Sequence[str], lg_k: int = 18) -> DataFrame:
    """One HyperLogLog sketch per group: ``by..., lg_k, sketch, estimate``."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(*by)
        .agg(F.hll_sketch_agg(key, lg_k).alias("sketch"))
        .select(*by, F.lit(lg_k).alias("lg_k"), "sketch",
                F.hll_sketch_estimate("sketch").alias("estimate"))
    )


def hll_merge(sketches: DataFrame, by: Sequence[str], sketch: str = "sketch") -> DataFrame:
    """Merge sketch rows per group into ``by..., sketch, estimate``.

    Sketches of different ``lg_k`` refuse to merge.
    """
    return (
        sketches.groupBy(*by)
        .agg(F.hll_union_agg(sketch).alias("sketch"))
        .select(*by, "sketch", F.hll_sketch_estimate("sketch").alias("estimate"))
    )


def exact_distinct(df: DataFrame, key: str, by: Sequence[str], name: str = "exact") -> DataFrame:
    """Exact distinct non-null ``key`` values per group."""
    return df.where(F.col(key).isNotNull()).groupBy(*by).agg(F.countDistinct(key).alias(name))


def running_distinct(df: DataFrame, key: str, bucket: str, block: Column) -> DataFrame:
    """Per non-empty bucket: ``bucket, n_new, n_overall``.

    ``n_new`` counts keys first seen in the bucket; ``n_overall`` is the
    running sum of ``n_new``.  Buckets with keys but none new are kept.
    """
    keyed = df.where(F.col(key).isNotNull())
    buckets = keyed.select(bucket).distinct()
    first = keyed.groupBy(key).agg(F.min(bucket).alias(bucket))
    new = first.groupBy(bucket).agg(F.count("*").alias("n_new"))
    per_bucket = buckets.join(new, bucket, "left").select(
        bucket, F.coalesce("n_new", F.lit(0)).cast("long").alias("n_new")
    )
    scanned = prefix_scan(per_bucket, bucket, block, {"n_new": "sum"})
    return scanned.select(bucket, "n_new", F.col("n_new_run").cast("long").alias("n_overall"))


def register_and_rank(key: Column, lg_k: int) -> tuple[Column, Column]:
    """HyperLogLog register index and rank (leading zeros + 1) of a 64-bit hash."""
    h = F.xxhash64(key)
    index = F.shiftrightunsigned(h, 64 - lg_k)
    rest = F.shiftleft(h, lg_k)
    lead = (
        F.when(rest < 0, F.lit(0))
        .when(rest == 0, F.lit(64))
        .otherwise(F.lit(64) - F.length(F.bin(rest)))
    )
    rank = F.least(lead, F.lit(64 - lg_k)) + 1
    return index.cast("int"), rank.cast("int")


def _series(x: Column, term) -> Column:
    """Sum of ``term(x, k)`` for k = 1 .. 64 (enough for double precision)."""
    return F.aggregate(F.sequence(F.lit(1), F.lit(64)), F.lit(0.0), lambda acc, k: acc + term(x, k.cast("double")))


def hll_estimate_column(low_sum: Column, zeros: Column, maxed: Column, lg_k: int) -> Column:
    """HyperLogLog estimate from three sums over the 2^lg_k registers.

    ``low_sum`` is the sum of 2^-M over registers with 1 <= M <= q (q = 64 -
    lg_k), ``zeros`` the number of registers at 0 and ``maxed`` the number at
    q + 1.  This is the improved raw estimator of Ertl ("New cardinality
    estimation algorithms for HyperLogLog sketches", 2017),

        E = m^2 / (2 ln 2) / (m sigma(zeros / m) + low_sum + m tau(1 - maxed / m) 2^-q),

    unbiased from small to very large cardinalities without correction
    tables; sigma and tau are its two power series.
    """
    m = float(2**lg_k)
    q = 64 - lg_k
    x0 = zeros.cast("double") / F.lit(m)
    x1 = F.lit(1.0) - maxed.cast("double") / F.lit(m)
    sigma = x0 + _series(x0, lambda x, k: F.pow(x, F.pow(F.lit(2.0), k)) * F.pow(F.lit(2.0), k - 1))
    tau = (F.lit(1.0) - x1 - _series(
        x1, lambda x, k: F.pow(F.lit(1.0) - F.pow(x, F.pow(F.lit(2.0), -k)), 2) * F.pow(F.lit(2.0), -k))) / 3
    tau = F.when((x1 == 0) | (x1 == 1), F.lit(0.0)).otherwise(tau)
    z = F.lit(m) * sigma + low_sum + F.lit(m * 2.0 ** -q) * tau
    return F.when(x0 == 1, F.lit(0)).otherwise(F.round(F.lit(m * m / (2 * math.log(2))) / z)).cast("long")


def running_hll(df: DataFrame, key: str, bucket: str, block: Column, lg_k: int = 18) -> DataFrame:
    """Per non-empty bucket, the HyperLogLog estimate of all keys so far: ``bucket, estimate``.

    Equivalent to unioning the bucket sketches up to each bucket, but computed
    from register changes: O(keys + buckets) rows, partitioned by register.
    """
    keyed = df.where(F.col(key).isNotNull())
    buckets = keyed.select(bucket).distinct()
    first = keyed.groupBy(key).agg(F.min(bucket).alias(bucket))
    reg, rank = register_and_rank(F.col(key), lg_k)
    cells = first.select(bucket, reg.alias("reg"), rank.alias("rho"))
    # Highest rank per register and bucket, then the register's running max.
    cells = cells.groupBy("reg", bucket).agg(F.max("rho").alias("rho"))
    earlier = Window.partitionBy("reg").orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.withColumn("old", F.coalesce(F.max("rho").over(earlier), F.lit(0)))
    q = 64 - lg_k
    changes = cells.where(F.col("rho") > F.col("old")).select(bucket, "old", "rho")

    def low(v):
        return F.when((v >= 1) & (v <= q), F.pow(F.lit(2.0), -v)).otherwise(F.lit(0.0))

    # Per bucket: the change of the estimator's three register sums.
    per_bucket = changes.groupBy(bucket).agg(
        F.sum(low(F.col("rho")) - low(F.col("old"))).alias("_low"),
        (-F.count_if(F.col("old") == 0)).alias("_zeros"),
        F.count_if(F.col("rho") == q + 1).alias("_maxed"),
    )
    per_bucket = buckets.join(per_bucket, bucket, "left").select(
        bucket, F.coalesce("_low", F.lit(0.0)).alias("_low"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("_zeros", "_maxed")])
    scanned = prefix_scan(per_bucket, bucket, block, {"_low": "sum", "_zeros": "sum", "_maxed": "sum"})
    zeros = F.lit(2**lg_k) + F.col("_zeros_run")
    return scanned.select(bucket, hll_estimate_column(F.col("_low_run"), zeros, F.col("_maxed_run"), lg_k)
                          .alias("estimate"))


def standard_error(lg_k: int) -> float:
    """Relative standard error of a HyperLogLog with 2^lg_k registers."""
    return 1.04 / math.sqrt(2**lg_k)


def distinct_report(df: DataFrame, key: str, by: Sequence[str], lg_k: int = 18) -> DataFrame:
    """Exact and HyperLogLog distinct counts per group with error and 3-sigma bounds."""
    se = standard_error(lg_k)
    keyed = df.where(F.col(key).isNotNull())
    agg = keyed.groupBy(*by).agg(
        F.countDistinct(key).alias("exact"),
        F.hll_sketch_estimate(F.hll_sketch_agg(key, lg_k)).alias("estimate"),
    )
    return agg.select(
        *by,
        F.lit(lg_k).cast("int").alias("lg_k"),
        F.col("exact").cast("long").alias("exact"),
        F.col("estimate").cast("long").alias("estimate"),
        ((F.col("estimate") - F.col("exact")) / F.col("exact")).cast("double").alias("rel_error"),
        (F.col("estimate") * F.lit(1 - 3 * se)).cast("double").alias("lower"),
        (F.col("estimate") * F.lit(1 + 3 * se)).cast("double").alias("upper"),
    )
