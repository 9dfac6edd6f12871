"""Running (prefix) aggregates over an ordered bucket column, computed in blocks.

A window ordered by time with no partition runs in a single task.  Instead,
rows are cut into blocks (for example hours or days of their bucket): block
totals are scanned first (one small row per block), then each block scans
its own rows in its own task and adds the offset of the blocks before it.
The work spreads over as many tasks as there are blocks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_COMBINE = {"sum": F.sum, "max": F.max, "min": F.min}


def prefix_scan(
    df: DataFrame,
    order: str,
    block: Column,
    columns: Mapping[str, str],
    suffix: str = "_run",
    by: Sequence[str] = (),
    exclusive: bool = False,
) -> DataFrame:
    """Add ``<col><suffix>``: the aggregate of ``col`` over all rows up to this one.

    With ``exclusive``, this row is left out, and the first has null.

    ``columns`` maps column name to ``"sum"``, ``"max"`` or ``"min"``.  Rows
    are ordered by ``order``; ``block`` must be a non-decreasing function of
    it.  Rows with equal ``order`` values must be unique (pre-aggregate
    first).  With ``by``, each group is scanned separately.
    """
    by = list(by)
    blocked = df.withColumn("_block", block)
    totals = blocked.groupBy(*by, "_block").agg(
        *[_COMBINE[how](name).alias(name) for name, how in columns.items()]
    )
    # The block table has one row per block: small by construction.
    before = Window.partitionBy(*by).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *by, "_block",
        *[_COMBINE[how](name).over(before).alias(f"_off_{name}") for name, how in columns.items()],
    )
    inside = Window.partitionBy(*by, "_block").orderBy(order).rowsBetween(Window.unboundedPreceding, -1 if exclusive else 0)
    scanned = blocked
    for name, how in columns.items():
        scanned = scanned.withColumn(f"_in_{name}", _COMBINE[how](name).over(inside))
    # Group keys may be null (a null group is still a group): join null-safely.
    renamed = offsets.select(*[F.col(c).alias(f"_g_{c}") for c in by], *[c for c in offsets.columns if c not in by])
    cond = [scanned["_block"] == renamed["_block"]] + [scanned[c].eqNullSafe(renamed[f"_g_{c}"]) for c in by]
    joined = scanned.join(renamed, cond, "left").drop(renamed["_block"]).drop(*[f"_g_{c}" for c in by])
    for name, how in columns.items():
        inner, off = F.col(f"_in_{name}"), F.col(f"_off_{name}")
        if how == "sum":
            value = F.coalesce(inner + off, inner, off)
        else:
            # Both skip nulls.
            value = F.greatest(inner, off) if how == "max" else F.least(inner, off)
        joined = joined.withColumn(f"{name}{suffix}", value)
    return joined.drop("_block", *[f"_in_{n}" for n in columns], *[f"_off_{n}" for n in columns])


def block_of(bucket: str, seconds: int) -> Column:
    """Block key for ``prefix_scan``: the bucket floored to ``seconds``."""
    micros = F.unix_micros(F.col(bucket))
    return micros - F.pmod(micros, F.lit(seconds * 1_000_000))


def default_block_seconds(bucket_seconds: int) -> int:
    """Blocks of about a thousand buckets, at least an hour long."""
    return max(3600, bucket_seconds * 1000)
