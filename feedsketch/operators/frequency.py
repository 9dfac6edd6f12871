"""Frequencies: exact per-key counts, running counts, and Count-Min sketches.

A Count-Min sketch is kept as cell rows ``(by..., row, col, n)``: ``depth``
rows of ``width`` counters, where hash ``row`` of the seeded family maps a
key to column ``h_row(key) mod width``.  Cells of disjoint inputs merge by
adding ``n`` per cell, which is an ordinary grouped sum, and a key's
estimate is the minimum of its ``depth`` cells.  Keys are counted before
they are hashed, so each distinct key of a group is hashed once however
often it occurs (a hot key costs one digest per partition and group).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedsketch.functions.hashing import with_key_hashes
from feedsketch.operators.ranking import by_count_then_key, top_k
from feedsketch.operators.scan import prefix_scan


def cms_shape(eps: float, delta: float) -> tuple[int, int]:
    """(depth, width) for error ``eps * N`` with probability ``1 - delta``."""
    return math.ceil(math.log(1.0 / delta)), math.ceil(math.e / eps)


def with_cms_positions(df: DataFrame, key: str, eps: float, delta: float, seed: int) -> DataFrame:
    """Add ``row, col`` rows: one per sketch row, the key's column in it (posexplode)."""
    depth, width = cms_shape(eps, delta)
    hashed = with_key_hashes(df, key, seed, depth)
    cols = [c for c in df.columns]
    return hashed.select(
        *cols, F.posexplode(F.transform("_hashes", lambda h: F.pmod(h, F.lit(width)).cast("int"))).alias("row", "col")
    )


def exact_counts(df: DataFrame, key: str, by: Sequence[str], name: str = "n") -> DataFrame:
    """Rows per non-null key per group: ``by..., key, n``."""
    return df.where(F.col(key).isNotNull()).groupBy(*by, key).agg(F.count("*").alias(name))


def cms_cells_from_counts(
    counts: DataFrame, key: str, by: Sequence[str], eps: float = 0.01, delta: float = 1e-10,
    seed: int = 1, n: str = "n",
) -> DataFrame:
    """Count-Min cells from pre-counted keys: ``by..., row, col, n``."""
    exploded = with_cms_positions(counts.select(*by, key, F.col(n).alias("_n")), key, eps, delta, seed)
    return (
        exploded.groupBy(*by, "row", "col")
        .agg(F.sum("_n").alias("n"))
        .select(*by, F.col("row").cast("int"), F.col("col").cast("int"), F.col("n").cast("long"))
    )


def cms_cells(
    df: DataFrame, key: str, by: Sequence[str], eps: float = 0.01, delta: float = 1e-10, seed: int = 1
) -> DataFrame:
    """Count-Min sketch of non-null ``key`` per group as cell rows."""
    return cms_cells_from_counts(exact_counts(df, key, by), key, by, eps, delta, seed)


def cms_merge(cells: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge cell rows (of one shape and seed) by adding them per cell."""
    return cells.groupBy(*by, "row", "col").agg(F.sum("n").cast("long").alias("n"))


def cms_total(cells: DataFrame, by: Sequence[str]) -> DataFrame:
    """Items a sketch holds: the sum of any one of its rows (row 0)."""
    return cells.where(F.col("row") == 0).groupBy(*by).agg(F.sum("n").cast("long").alias("n_total"))


def cms_estimate(
    cells: DataFrame, probes: DataFrame, key: str, by: Sequence[str], eps: float = 0.01,
    delta: float = 1e-10, seed: int = 1, name: str = "estimate",
) -> DataFrame:
    """Estimate of each probe key (seen or not): ``by..., key, estimate``.

    ``probes`` holds ``by..., key`` rows; a cell missing from ``cells`` is 0.
    """
    positions = with_cms_positions(probes.select(*by, key), key, eps, delta, seed)
    joined = positions.join(cells, [*by, "row", "col"], "left")
    return joined.groupBy(*by, key).agg(F.min(F.coalesce(F.col("n"), F.lit(0))).cast("long").alias(name))


def running_counts(counts: DataFrame, key: str, bucket: str, n: str = "n") -> DataFrame:
    """Add ``n_overall``: a key's count over all buckets up to each of its buckets.

    The window is partitioned by key and holds one row per bucket the key
    was active in, so even the hottest key has at most one row per bucket.
    """
    w = Window.partitionBy(key).orderBy(bucket).rowsBetween(Window.unboundedPreceding, 0)
    return counts.withColumn("n_overall", F.sum(n).over(w).cast("long"))


def bucket_index(buckets: DataFrame, bucket: str, block: Column) -> DataFrame:
    """Number the distinct buckets 0, 1, 2, ... in time order: ``bucket, idx``."""
    ones = buckets.select(bucket).distinct().withColumn("_one", F.lit(1))
    scanned = prefix_scan(ones, bucket, block, {"_one": "sum"})
    # One row per bucket, so the unpartitioned max is over a small table.
    return scanned.select(
        bucket,
        (F.col("_one_run") - 1).cast("long").alias("idx"),
        (F.max("_one_run").over(Window.partitionBy()) - 1).cast("long").alias("last_idx"),
    )


def carry_forward(changes: DataFrame, keys: Sequence[str], bucket: str, index: DataFrame) -> DataFrame:
    """Repeat each ``keys`` row at every indexed bucket until the key's next change.

    ``changes`` holds one row per key and bucket where the key's value was
    set; ``index`` is ``bucket_index`` of all buckets to report.  A value
    set at bucket b holds for b and every later bucket before the next
    change of the same key.
    """
    w = Window.partitionBy(*keys).orderBy(bucket)
    spans = (
        changes.join(index, bucket)
        .withColumn("_next", F.lead("idx").over(w))
        .withColumn("_end", F.coalesce(F.col("_next") - 1, F.col("last_idx")))
    )
    expanded = spans.withColumn("idx", F.explode(F.sequence(F.col("idx"), F.col("_end")))).drop(
        bucket, "_next", "last_idx", "_end"
    )
    return expanded.join(index.select(bucket, "idx"), "idx").drop("idx")


def _merge_top(entries: Column, k: int) -> Column:
    """The k best distinct keys of an array of ``struct(neg_n, key)`` entries.

    Entries sort by count descending then key ascending; a key's first
    entry is its largest count, later ones are skipped.
    """
    ordered = F.sort_array(entries)
    empty = F.array().cast("array<struct<neg_n:bigint,key:bigint>>")
    return F.aggregate(
        ordered,
        empty,
        lambda acc, x: F.when(
            (F.size(acc) >= k) | F.exists(acc, lambda y: y["key"] == x["key"]), acc
        ).otherwise(F.concat(acc, F.array(x))),
    )


def running_top_k(
    counts: DataFrame, key: str, bucket: str, k: int, block: Column, block_buckets: int = 128
) -> DataFrame:
    """Top ``k`` keys by count so far after every non-empty bucket: ``bucket, rank, key, n``.

    ``counts`` holds ``bucket, key, n`` for the keys active in each bucket;
    idle keys keep their totals.  Counts only grow, so a key in the top k
    after bucket B is in the top k of the keys active in its own last bucket
    before B, with its running count then.  The top k so far is therefore
    the top k of the merged per-bucket top-k lists up to B (a key's latest,
    largest count winning), an associative merge that is scanned in blocks
    of ``block_buckets`` buckets: within a block, then across block
    summaries.  No key is carried through buckets where it is idle.
    """
    run = running_counts(counts, key, bucket)
    local = top_k(run, [bucket], by_count_then_key("n_overall", key), k)
    entry = F.struct((-F.col("n_overall")).cast("long").alias("neg_n"), F.col(key).cast("long").alias("key"))
    per_bucket = local.groupBy(bucket).agg(F.collect_list(entry).alias("_top"))
    index = bucket_index(per_bucket.select(bucket), bucket, block)
    per_bucket = per_bucket.join(index.select(bucket, "idx"), bucket).withColumn(
        "_blk", F.floor(F.col("idx") / F.lit(block_buckets)))
    inside = Window.partitionBy("_blk").orderBy("idx").rowsBetween(Window.unboundedPreceding, 0)
    per_bucket = per_bucket.withColumn("_prefix", _merge_top(F.flatten(F.collect_list("_top").over(inside)), k))
    last_in_block = Window.partitionBy("_blk").orderBy(F.col("idx").desc())
    blocks = (
        per_bucket.withColumn("_last", F.row_number().over(last_in_block) == 1)
        .where("_last").select("_blk", F.col("_prefix").alias("_summary"))
    )
    # One row per block: a short, bounded scan.
    before = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("_blk", _merge_top(F.flatten(F.collect_list("_summary").over(before)), k).alias("_off"))
    merged = per_bucket.join(blocks, "_blk").select(
        bucket, _merge_top(F.concat(F.coalesce("_off", F.array()), F.col("_prefix")), k).alias("_top"))
    return merged.select(bucket, F.posexplode("_top").alias("_pos", "_e")).select(
        bucket, (F.col("_pos") + 1).cast("int").alias("rank"),
        F.col("_e.key").alias(key), (-F.col("_e.neg_n")).cast("long").alias("n"))


def cumulative_cells(cells: DataFrame, bucket: str) -> DataFrame:
    """Running cell sums: ``bucket, row, col, n`` where ``n`` counts all buckets up to this one.

    Rows exist only where a cell changed; the window is partitioned by cell,
    so its size is the number of buckets, whatever the data volume.
    """
    w = Window.partitionBy("row", "col").orderBy(bucket).rowsBetween(Window.unboundedPreceding, 0)
    return cells.select(bucket, "row", "col", F.sum("n").over(w).cast("long").alias("n"))


def cms_running_estimate(
    cumulative: DataFrame, probes: DataFrame, key: str, bucket: str, eps: float = 0.01,
    delta: float = 1e-10, seed: int = 1, name: str = "estimate",
) -> DataFrame:
    """Estimate of ``key`` from the merged sketch of all buckets up to ``bucket``.

    ``probes`` holds ``bucket, key`` rows; ``cumulative`` is ``cumulative_cells``.
    Each probe cell takes the latest cumulative value at or before its
    bucket: an as-of lookup done as one window per cell over the union of
    cell changes and probes.
    """
    positions = with_cms_positions(probes.select(bucket, key), key, eps, delta, seed)
    changes = cumulative.select(
        bucket, F.lit(None).cast(probes.schema[key].dataType).alias(key), "row", "col",
        F.lit(0).alias("_kind"), F.col("n").alias("_value"),
    )
    asked = positions.select(bucket, key, "row", "col", F.lit(1).alias("_kind"),
                             F.lit(None).cast("long").alias("_value"))
    w = Window.partitionBy("row", "col").orderBy(bucket, "_kind").rowsBetween(Window.unboundedPreceding, 0)
    looked_up = (
        changes.unionByName(asked)
        .withColumn("_asof", F.last("_value", ignorenulls=True).over(w))
        .where(F.col("_kind") == 1)
    )
    return looked_up.groupBy(bucket, key).agg(
        F.min(F.coalesce(F.col("_asof"), F.lit(0))).cast("long").alias(name))
