"""How many different members the unions of many sets have, by HyperLogLog.

Groups share their sets: an account followed by millions may have used
thousands of hashtags.  Merging one sketch for each use would move that
account's sketch thousands of times.  Here the registers are dealt to
``PARTS`` tasks instead.  A task holds its share of every set's registers once
and walks over the groups, so what moves is each member once and each group's
list of sets ``PARTS`` times, never a sketch.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsketch.operators.dense_sketches import stretches
from feedsketch.operators.distinct import hll_estimate_column, register_and_rank

# Functions of this module travel with the tasks, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Tasks that share the registers of a sketch.
PARTS = 16
#: Sets that fill at least one in so many registers are held as a row of all registers.
SPARSE = 64
#: Up to so many members in a task's share, a group's members are counted by their whole hashes: registers that two of them share would show.
FEW = 512


class Registers:
    """One task's registers of all sets: the filled ones of small sets, all of large ones."""

    def __init__(self, sets: np.ndarray, hashes: np.ndarray, places: np.ndarray, ranks: np.ndarray, width: int):
        """``sets`` is sorted; ``places`` are below ``width``."""
        self.hashes, self.places, self.ranks = hashes, places, ranks
        self.sets, self.starts, sizes = np.unique(sets, return_index=True, return_counts=True)
        self.ends = self.starts + sizes
        large = np.flatnonzero(sizes * SPARSE >= width)
        self.row = np.full(len(self.sets), -1)
        self.row[large] = np.arange(len(large))
        self.full = np.zeros((len(large), width), "u1")
        for row, i in enumerate(large):
            self.full[row, places[self.starts[i]:self.ends[i]]] = ranks[self.starts[i]:self.ends[i]]

    def raise_to(self, held: np.ndarray, few: set[int], sets: np.ndarray) -> None:
        """Merge the registers of ``sets`` into ``held``, and add their hashes to ``few`` while it holds no more than ``FEW``."""
        if not len(self.sets):
            return
        at = np.minimum(np.searchsorted(self.sets, sets), len(self.sets) - 1)
        at = at[self.sets[at] == sets]
        for i in at:
            if len(few) > FEW:
                break
            few.update(self.hashes[self.starts[i]:self.ends[i]][:FEW + 1].tolist())
        for row in self.row[at[self.row[at] >= 0]]:
            np.maximum(held, self.full[row], out=held)
        small = at[self.row[at] < 0]
        if len(small):
            sizes = self.ends[small] - self.starts[small]
            found = np.arange(sizes.sum()) + np.repeat(self.starts[small] - np.cumsum(sizes) + sizes, sizes)
            np.maximum.at(held, self.places[found], self.ranks[found])


def union_sizes(groups: DataFrame, members: DataFrame, group: list[str], key: str, member: str, lg_k: int = 18) -> DataFrame:
    """``group..., estimate``: about how many different members the sets of each group have together.

    ``groups`` holds ``group..., key`` rows with integer group columns, which
    are never null; ``members`` holds ``key, member``.  Keys are long.  Groups
    none of whose sets has a member may be missing.
    """
    width, ranks_to = 2**lg_k // PARTS, 64 - lg_k
    weights = np.array([0.0, *(2.0 ** -rank for rank in range(1, ranks_to + 1)), 0.0])
    names = [*group, "_low", "_zeros", "_maxed", "_few"]
    types = [*[pa.int64()] * len(group), pa.float64(), pa.int64(), pa.int64(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, loading, registers, last, held = None, [], None, None, np.zeros(width, "u1")
        few: set[int] = set()
        done: list[list] = []

        def finish() -> None:
            if last is not None:
                counts = np.bincount(held, minlength=ranks_to + 2)
                done.append([*last, float(counts @ weights), int(counts[0]), int(counts[-1]), len(few)])
                held[:] = 0
                few.clear()

        def packed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*done), types)], names)

        for (number, is_group, *found), rows in stretches(batches, "_part", "_is_group", *group):
            if (number, is_group and found) != (part, last):
                finish()
                last = None
            if number != part:
                part, loading, registers = number, [], None
            if not is_group:
                loading.append([rows[name].to_numpy() for name in (key, "_hash", "_place", "_rank")])
                continue
            if registers is None:
                sets, hashes, places, ranks = (np.concatenate(x) for x in zip(*loading)) if loading else np.zeros((4, 0), "i8")
                registers, loading = Registers(sets, hashes, places, ranks.astype("u1"), width), []
            last = found
            registers.raise_to(held, few, rows[key].to_numpy())
            if len(done) >= 5000:
                yield packed()
                done.clear()
        finish()
        if done:
            yield packed()

    register, rank = register_and_rank(F.col(member), lg_k)
    members = members.where(F.col(member).isNotNull())
    # In ascending order of rank, so that the highest rank of a register is written last.
    filled = members.select(key, F.xxhash64(member).alias("_hash"), register.alias("_register"), rank.alias("_rank")).distinct()
    filled = filled.select(
        key, "_hash", F.floor(F.col("_register") / width).alias("_part"), F.pmod("_register", F.lit(width)).alias("_place"), "_rank",
        *(F.lit(0).cast("long").alias(name) for name in group), F.lit(0).alias("_is_group"))
    asked = groups.join(members.select(key).distinct(), key, "left_semi").select(
        key, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long"))).alias("_part"),
        F.lit(0).cast("long").alias("_hash"), F.lit(0).alias("_place"), F.lit(0).alias("_rank"), *(F.col(name).cast("long") for name in group), F.lit(1).alias("_is_group"))
    stream = filled.unionByName(asked).repartition(PARTS, "_part").sortWithinPartitions("_part", "_is_group", *group, key, "_rank")
    parts = stream.mapInArrow(run, ", ".join([*(f"{name} long" for name in group), "_low double, _zeros long, _maxed long, _few long"]))
    whole = parts.groupBy(*group).agg(*(F.sum(name).alias(name) for name in ("_low", "_zeros", "_maxed", "_few")), F.max("_few").alias("_most"))
    estimate = hll_estimate_column(F.col("_low"), F.col("_zeros"), F.col("_maxed"), lg_k)
    return whole.select(*group, F.when(F.col("_most") <= FEW, F.col("_few")).otherwise(estimate).alias("estimate"))
