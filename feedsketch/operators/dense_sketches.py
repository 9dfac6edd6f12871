"""Count-Min estimates of many keys over many time buckets.

The cells are those of ``frequency``, but a bucket's sketch is one packed
array, not a row for each cell, and keys are looked up with NumPy where
sketch and keys meet in a task.  A key is shuffled once, not once for each of
the sketch's rows.

Sketches and keys arrive as one sorted stream, the sketches first, so a task
holds one sketch (or one block of them) and one Arrow batch of keys, however
many keys a bucket has.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedsketch.functions.hashing import MERSENNE_PRIME, hash_coefficients, key_digest_parts
from feedsketch.operators.frequency import bucket_index, cms_shape
from feedsketch.operators.ranking import by_count_then_key, top_k
from feedsketch.session import stored

# Functions of this module travel with the tasks, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Buckets whose running sketches a task holds at a time.
BLOCK = 64
#: About how many keys a task looks up in each block.
KEYS_PER_TASK = 200_000


def cell_finder(eps: float, delta: float, seed: int) -> tuple[int, int, Callable[[pa.RecordBatch], np.ndarray]]:
    """Depth and width of the sketch, and a function from digested keys (``_u, _v``) to their cells, one column for each sketch row."""
    depth, width = cms_shape(eps, delta)
    a, b, c = np.array(hash_coefficients(seed, depth), "i8").T
    prime, starts = MERSENNE_PRIME, np.arange(depth) * width

    def cells(batch: pa.RecordBatch) -> np.ndarray:
        u, v = (batch[name].to_numpy(zero_copy_only=False).astype("i8")[:, None] for name in ("_u", "_v"))
        return (a * u + b * v + c) % prime % width + starts

    return depth, width, cells


def pack(cells: np.ndarray) -> bytes:
    return zlib.compress(cells.astype("i8").tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(packed), "i8")


def stretches(batches: Iterator[pa.RecordBatch], *names: str) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """The batches cut where one of the integer columns ``names`` changes, each part with its values of them."""
    for batch in batches:
        if batch.num_rows:
            keys = np.stack([batch[name].to_numpy(zero_copy_only=False) for name in names])
            edges = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
            for start, end in zip([0, *edges.tolist()], [*edges.tolist(), batch.num_rows]):
                yield tuple(keys[:, start].tolist()), batch.slice(start, end - start)


def digested(counts: DataFrame, key: str, seed: int) -> DataFrame:
    u, v = key_digest_parts(F.col(key), seed)
    return counts.withColumn("_u", u).withColumn("_v", v)


def bucket_sketches(counts: DataFrame, key: str, bucket: str, eps: float, delta: float, seed: int) -> DataFrame:
    """``_at, _cells``: the packed sketch of each bucket (as microseconds) of ``bucket, key, n`` rows."""
    depth, width, cells = cell_finder(eps, delta, seed)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(at: int, held: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([at], pa.int64()), pa.array([pack(held)], pa.binary())], ["_at", "_cells"])

        last, held = None, np.zeros(0, "i8")
        for (at,), part in stretches(batches, "_at"):
            if at != last:
                if last is not None:
                    yield packed(last, held)
                last, held = at, np.zeros(depth * width, "i8")
            np.add.at(held, cells(part), part["n"].to_numpy(zero_copy_only=False).astype("i8")[:, None])
        if last is not None:
            yield packed(last, held)

    rows = digested(counts, key, seed).select(F.unix_micros(bucket).alias("_at"), "_u", "_v", "n")
    return rows.repartition("_at").sortWithinPartitions("_at").mapInArrow(run, "_at long, _cells binary")


def counted_estimates(counts: DataFrame, key: str, bucket: str, eps: float = 0.01, delta: float = 1e-10, seed: int = 1) -> DataFrame:
    """``counts`` (``bucket, key, n`` and others) with each key's ``estimate`` in its bucket's sketch and the bucket's ``n_total``."""
    depth, width, cells = cell_finder(eps, delta, seed)
    names = counts.columns
    schema = counts.limit(0).withColumn("estimate", F.lit(0).cast("long")).withColumn("n_total", F.lit(0).cast("long")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch = np.zeros(0, "i8")
        for (_, is_key), part in stretches(batches, "_at", "_is_key"):
            if not is_key:
                sketch = unpack(part["_cells"][0].as_py())
                continue
            found = sketch[cells(part)].min(axis=1)
            total = np.full(part.num_rows, sketch[:width].sum())
            columns = [*(part[name] for name in names), pa.array(found), pa.array(total)]
            yield pa.RecordBatch.from_arrays(columns, [*names, "estimate", "n_total"])

    keys = digested(counts, key, seed).withColumn("_at", F.unix_micros(bucket)).withColumn("_is_key", F.lit(1))
    sketches = bucket_sketches(counts, key, bucket, eps, delta, seed).withColumn("_is_key", F.lit(0))
    stream = keys.unionByName(sketches, allowMissingColumns=True)
    return stream.repartition("_at").sortWithinPartitions("_at", "_is_key").mapInArrow(run, schema)


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of each block's sketches."""
    last, held = None, np.zeros(0, "i8")

    def packed() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([last], pa.int64()), pa.array([pack(held)], pa.binary())], ["_block", "_cells"])

    for (block,), part in stretches(batches, "_block"):
        if block != last:
            if last is not None:
                yield packed()
            last, held = block, 0
        for cells in part["_cells"]:
            held = held + unpack(cells.as_py())
    if last is not None:
        yield packed()


def _before(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of all sketches before each block, from the blocks' sums in order."""
    held = None
    for batch in batches:
        for block, cells in zip(batch["_block"].to_pylist(), batch["_cells"]):
            own = unpack(cells.as_py())
            held = np.zeros_like(own) if held is None else held
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.int64()), pa.array([pack(held)], pa.binary())], ["_block", "_cells"])
            held = held + own


class Leaders:
    """The keys that are among the ``k`` best in some bucket of a block, with their estimates in all of its buckets."""

    def __init__(self, k: int, buckets: int):
        self.k = k
        self.keys, self.found = np.zeros(0, "i8"), np.zeros((0, buckets), "i8")

    def bound(self) -> int:
        """An estimate that a key must reach by the block's end to be among the best anywhere in it."""
        return 0 if len(self.keys) < self.k else int(np.sort(self.found, axis=0)[-self.k].min())

    def add(self, keys: np.ndarray, found: np.ndarray) -> None:
        keys, found = np.concatenate([self.keys, keys]), np.concatenate([self.found, found])
        order = np.argsort(keys, kind="stable")
        keys, found = keys[order], found[order]
        best = np.unique(np.argsort(-found, axis=0, kind="stable")[:self.k])
        self.keys, self.found = keys[best], found[best]


def running_sketches(counts: DataFrame, key: str, bucket: str, block: Column, eps: float, delta: float, seed: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The numbered buckets, their sketches by blocks of ``BLOCK`` buckets, and the sum of all sketches before each block."""
    index = stored(bucket_index(counts.select(bucket), bucket, block), "bucket-index")
    numbered = index.select(F.unix_micros(bucket).alias("_at"), "idx", F.floor(F.col("idx") / BLOCK).alias("_block"))
    sketches = stored(bucket_sketches(counts, key, bucket, eps, delta, seed).join(numbered.hint("merge"), "_at").select("_block", "idx", "_cells"), "bucket-sketches")
    sums = sketches.select("_block", "_cells").repartition("_block").sortWithinPartitions("_block").mapInArrow(_summed, "_block long, _cells binary")
    # One row per block: a short scan.
    before = sums.repartition(1).sortWithinPartitions("_block").mapInArrow(_before, "_block long, _cells binary")
    return index, sketches, before


def asked_by_block(keys: DataFrame, sketches: DataFrame, before: DataFrame, key: str, parts: int) -> DataFrame:
    """One sorted stream of sketches and the ``keys`` to look up in them, each block's keys dealt to ``parts`` tasks."""
    each_part = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("_part")
    own = sketches.unionByName(before.withColumn("idx", F.lit(-1).cast("long"))).select("_block", "idx", "_cells", each_part, F.lit(0).alias("_is_key"))
    asked = keys.withColumns({"_part": F.pmod(F.xxhash64(key), F.lit(parts)), "_is_key": F.lit(1)})
    return asked.unionByName(own, allowMissingColumns=True).repartition("_block", "_part").sortWithinPartitions("_block", "_part", "_is_key", "idx")


def top_estimates_so_far(counts: DataFrame, since: DataFrame, key: str, bucket: str, k: int, share: float, block: Column,
                         eps: float = 0.01, delta: float = 1e-10, seed: int = 1) -> DataFrame:
    """``bucket, rank, key, estimate``: after each bucket, the ``k`` keys with the largest estimates in the merged sketch so far.

    ``counts`` holds ``bucket, key, n``; ``since`` holds each candidate ``key``
    once, with the first ``bucket`` it may be ranked in.  Keys whose estimate
    is below ``share`` of all rows so far are not ranked.  Keys are long.

    Buckets are cut into blocks of ``BLOCK``.  A task takes one block's running
    sketches and a part of the keys.  Estimates never decrease, so a key is
    looked up at the block's end first, and only those that can still be
    among the best are looked up in every bucket.
    """
    depth, width, cells = cell_finder(eps, delta, seed)
    index, sketches, before = running_sketches(counts, key, bucket, block, eps, delta, seed)
    candidates = stored(digested(since.join(index, bucket), key, seed).select(key, "_u", "_v", F.col("idx").alias("_since"), "last_idx"), "candidates")
    parts = 1 + candidates.count() // KEYS_PER_TASK

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def ranked() -> Iterator[pa.RecordBatch]:
            enough = share * running[:width].sum(axis=0)
            at, place = np.nonzero((leaders.found >= np.maximum(enough, 1)).T)
            yield pa.RecordBatch.from_arrays([pa.array(first + at), pa.array(leaders.keys[place]), pa.array(leaders.found[place, at])], ["idx", key, "estimate"])

        last, first, running, leaders = None, 0, np.zeros((0, 0), "i8"), None
        columns: list[np.ndarray] = []
        for (number, part, is_key), rows in stretches(batches, "_block", "_part", "_is_key"):
            if (number, part) != last:
                if leaders:
                    yield from ranked()
                last, first, columns, leaders = (number, part), number * BLOCK, [], None
            if not is_key:
                columns += [unpack(x.as_py()) for x in rows["_cells"]]
                continue
            if leaders is None:
                # The sum of the blocks before comes first, then each bucket's own cells.
                running = np.ascontiguousarray(np.cumsum(columns, axis=0)[1:].T)
                leaders = Leaders(k, running.shape[1])
            places, keys, start = cells(rows), rows[key].to_numpy(), rows["_since"].to_numpy()
            near = running[:, -1][places].min(axis=1) >= leaders.bound()
            places, keys, start = places[near], keys[near], start[near]
            found = running[places[:, 0]]
            for i in range(1, depth):
                np.minimum(found, running[places[:, i]], out=found)
            found[first + np.arange(running.shape[1]) < start[:, None]] = 0
            leaders.add(keys, found)
        if leaders:
            yield from ranked()

    blocks = F.sequence(F.floor(F.col("_since") / BLOCK), F.floor(F.col("last_idx") / BLOCK))
    asked = candidates.select(key, "_u", "_v", "_since", F.explode(blocks).alias("_block"))
    found = asked_by_block(asked, sketches, before, key, parts).mapInArrow(run, f"idx long, {key} long, estimate long")
    best = top_k(found, ["idx"], by_count_then_key("estimate", key), k)
    return best.join(index.select(bucket, "idx"), "idx").select(bucket, "rank", key, "estimate")


def estimates_so_far(counts: DataFrame, since: DataFrame, key: str, bucket: str, share: float, block: Column,
                     eps: float = 0.01, delta: float = 1e-10, seed: int = 1) -> DataFrame:
    """``bucket, key, estimate, exact``: after each bucket, all keys whose estimate in the merged sketch so far is at least ``share`` of all rows so far.

    Arguments are those of ``top_estimates_so_far``.  A key is sent once for
    each block, with its count before the block and its counts within, and
    becomes rows only where they are returned.
    """
    depth, width, cells = cell_finder(eps, delta, seed)
    index, sketches, before = running_sketches(counts, key, bucket, block, eps, delta, seed)
    first = since.join(index, bucket).select(key, F.col("idx").alias("_since"))
    held = counts.join(index, bucket).groupBy(key, F.floor(F.col("idx") / BLOCK).alias("_block"), "last_idx").agg(
        F.sum("n").alias("_sum"), F.collect_list(F.pmod("idx", F.lit(BLOCK)).cast("int")).alias("_places"), F.collect_list(F.col("n").cast("long")).alias("_counts"))
    of_key = Window.partitionBy(key).orderBy("_block")
    total = F.sum("_sum").over(of_key.rowsBetween(Window.unboundedPreceding, 0))
    held = held.withColumn("_total", total).withColumn(
        "_until", F.coalesce(F.lead("_block").over(of_key) - 1, F.floor(F.col("last_idx") / BLOCK)))
    # A key has rows for the blocks in which it is idle, too.
    held = digested(held.join(first.hint("merge"), key), key, seed).withColumn("_first", F.col("_block")).withColumn("_block", F.explode(F.sequence("_block", "_until")))
    active = F.col("_block") == F.col("_first")
    held = held.where((F.col("_block") + 1) * BLOCK > F.col("_since")).select(
        key, "_u", "_v", "_since", "_block", F.when(active, F.col("_total") - F.col("_sum")).otherwise(F.col("_total")).cast("long").alias("_before"),
        *(F.when(active, F.col(name)).otherwise(F.array()).alias(name) for name in ("_places", "_counts")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, running, enough = None, None, np.zeros(0)
        columns: list[np.ndarray] = []
        for (number, part, is_key), rows in stretches(batches, "_block", "_part", "_is_key"):
            if (number, part) != last:
                last, columns, running = (number, part), [], None
            if not is_key:
                columns += [unpack(x.as_py()) for x in rows["_cells"]]
                continue
            if running is None:
                running = np.ascontiguousarray(np.cumsum(columns, axis=0)[1:].T)
                enough = share * running[:width].sum(axis=0)
            places = cells(rows)
            found = running[places[:, 0]]
            for i in range(1, depth):
                np.minimum(found, running[places[:, i]], out=found)
            exact = np.zeros((rows.num_rows, BLOCK), "i8")
            exact[:, 0] = rows["_before"].to_numpy()
            owner = np.repeat(np.arange(rows.num_rows), rows["_places"].value_lengths().to_numpy())
            np.add.at(exact, (owner, rows["_places"].flatten().to_numpy()), rows["_counts"].flatten().to_numpy())
            exact = np.cumsum(exact, axis=1)
            at = number * BLOCK + np.arange(found.shape[1])
            row, place = np.nonzero((found >= enough) & (at >= rows["_since"].to_numpy()[:, None]))
            for i in range(0, len(row), 100_000):
                r, p = row[i:i + 100_000], place[i:i + 100_000]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(at[p]), pa.array(rows[key].to_numpy()[r]), pa.array(found[r, p]), pa.array(exact[r, p])], ["idx", key, "estimate", "exact"])

    parts = 1 + since.count() // KEYS_PER_TASK
    stream = asked_by_block(held, sketches, before, key, parts)
    found = stream.mapInArrow(run, f"idx long, {key} long, estimate long, exact long")
    return found.join(index.select(bucket, "idx"), "idx").select(bucket, key, "estimate", "exact")
