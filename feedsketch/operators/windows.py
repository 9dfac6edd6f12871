"""Sliding-window counts without expanding every row into every window.

A window of length W sliding by S ends at every multiple E of S and holds
rows with ``E - W <= ts < E``.  Rows are first counted per pane (the slide
interval they fall in).  A pane's count enters the window ending one slide
after the pane starts and leaves W later, so each key's count is a step
function of E that changes only at those two points.  A running sum over
the change points gives each key's count on intervals of window ends, and
only intervals with a positive count are expanded into one row per window
end.  This produces exactly the non-zero (window end, key) rows, with no
aggregation after the expansion, instead of W/S copies of every pane.

Rankings need no such rows either: ``top_of_windows`` takes the intervals with the
largest counts first and fills the places of the windows they cover.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedsketch.functions.time import bucket_seconds, floor_time
from feedsketch.operators.dense_sketches import stretches

# Functions of this module travel with the tasks, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Windows that are ranked together.
BLOCK = 600
#: Intervals that are dealt out at a time.
CHUNK = 2000


def pane_counts(df: DataFrame, ts: str, key: str, slide=1) -> DataFrame:
    """Occurrences per pane: ``_pane`` (pane start, epoch microseconds), ``key``, ``_n``."""
    s_s = bucket_seconds(slide)
    return (
        df.select(F.unix_micros(floor_time(ts, s_s)).alias("_pane"), key)
        .groupBy("_pane", key).agg(F.count("*").alias("_n"))
    )


def _steps(panes: DataFrame, key: str, window, slide) -> tuple[DataFrame, int]:
    """``key, _n, _at, _until``: each key's positive counts, with the first window end they hold for and the first they don't; and the slide in microseconds."""
    w_s, s_s = bucket_seconds(window), bucket_seconds(slide)
    if w_s % s_s:
        raise ValueError("window length must be a multiple of the slide")
    w_us, s_us = w_s * 1_000_000, s_s * 1_000_000
    changes = panes.select(
        key, F.explode(F.array(
            F.struct((F.col("_pane") + s_us).alias("_at"), F.col("_n").alias("_d")),
            F.struct((F.col("_pane") + s_us + w_us).alias("_at"), (-F.col("_n")).alias("_d")),
        )).alias("_c")
    ).groupBy(key, F.col("_c._at").alias("_at")).agg(F.sum("_c._d").alias("_d"))
    # Per key: one row per change point, at most two per pane of that key.
    w = Window.partitionBy(key).orderBy("_at")
    steps = (
        changes.withColumn("_n", F.sum("_d").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_until", F.lead("_at").over(w))
        .where(F.col("_n") > 0)
    )
    return steps, s_us


def sliding_from_panes(panes: DataFrame, key: str, window=300, slide=1) -> DataFrame:
    """Sliding counts from pane counts (see ``pane_counts``): ``window_end, key, n`` with n > 0."""
    steps, s_us = _steps(panes, key, window, slide)
    ends = steps.select(
        key, F.col("_n").cast("long").alias("n"),
        F.explode(F.sequence(F.col("_at"), F.col("_until") - s_us, F.lit(s_us))).alias("_end"),
    )
    return ends.select(F.timestamp_micros("_end").alias("window_end"), key, "n")


def covered(starts: np.ndarray, ends: np.ndarray, free: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each interval's number with each free place it covers, by place and then by number."""
    open_before = np.concatenate([[0], np.cumsum(free)])
    row = np.flatnonzero(open_before[ends] > open_before[starts])
    sizes = (ends - starts)[row]
    at = np.arange(sizes.sum()) + np.repeat(starts[row] - np.cumsum(sizes) + sizes, sizes)
    row = np.repeat(row, sizes)[free[at]]
    at = at[free[at]]
    order = np.argsort(at, kind="stable")
    return row[order], at[order]


def top_of_windows(panes: DataFrame, key: str, window=300, slide=1, k: int = 10) -> DataFrame:
    """``window_end, rank, key, n``: the ``k`` largest sliding counts of each window end, smaller keys first among equals.

    A task ranks ``BLOCK`` window ends at a time.  It sees their intervals by
    falling count, so each one takes the next free place of the windows it covers.
    """
    steps, s_us = _steps(panes, key, window, slide)
    first, end = (F.floor(F.col(name) / s_us) for name in ("_at", "_until"))
    start = F.col("_block") * BLOCK
    pieces = steps.select(key, "_n", first.alias("_first"), end.alias("_end")).withColumn(
        "_block", F.explode(F.sequence(F.floor(F.col("_first") / BLOCK), F.floor((F.col("_end") - 1) / BLOCK))))
    pieces = pieces.select("_block", F.greatest(F.col("_first") - start, F.lit(0)).alias("_from"),
                           F.least(F.col("_end") - start, F.lit(BLOCK)).alias("_to"), F.col("_n").cast("long").alias("n"), key)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, taken = None, np.zeros(0, "i8")
        for (block,), rows in stretches(batches, "_block"):
            if block != last:
                last, taken = block, np.zeros(BLOCK, "i8")
            for i in range(0, rows.num_rows, CHUNK):
                part = rows.slice(i, CHUNK)
                row, at = covered(part["_from"].to_numpy(), part["_to"].to_numpy(), taken < k)
                asked = np.bincount(at, minlength=BLOCK)
                place = taken[at] + np.arange(len(at)) - (np.cumsum(asked) - asked)[at]
                taken = np.minimum(taken + asked, k)
                row, at, place = (x[place < k] for x in (row, at, place))
                yield pa.RecordBatch.from_arrays(
                    [pa.array((block * BLOCK + at) * s_us), pa.array((place + 1).astype("i4")), part[key].take(pa.array(row)), part["n"].take(pa.array(row))],
                    ["_at", "rank", key, "n"])

    ordered = pieces.repartition("_block").sortWithinPartitions("_block", F.col("n").desc(), key)
    ranked = ordered.mapInArrow(run, f"_at long, rank int, {key} {panes.schema[key].dataType.simpleString()}, n long")
    return ranked.select(F.timestamp_micros("_at").alias("window_end"), "rank", key, "n")


def sliding_counts(df: DataFrame, ts: str, key: str, window=300, slide=1) -> DataFrame:
    """Occurrences of each key per sliding window: ``window_end, key, n`` (n > 0 only).

    ``df`` has one row per occurrence.  The window must be a whole multiple
    of the slide.
    """
    return sliding_from_panes(pane_counts(df, ts, key, slide), key, window, slide)
