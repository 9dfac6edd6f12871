"""Helpers the document operators share: intermediate tables and Arrow batches."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from types import ModuleType
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedsketch.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared checkpoint folder and read it back.

    It cuts the lineage at a point several later steps start from, and
    survives lost executors.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def kept(name: str, make: Callable[[], Any]) -> Any:
    """What ``make`` returns, made once in the life of a Python worker and shared by its tasks.

    The package's own modules travel with each task, so what is to last lies in a module of its own.
    """
    shared = sys.modules.setdefault("_kept_by_worker", ModuleType("_kept_by_worker"))
    if not hasattr(shared, name):
        setattr(shared, name, make())
    return getattr(shared, name)


def text_or_empty(column: str = "text"):
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def map_rows(df: DataFrame, rows: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str, batch: int = 2000) -> DataFrame:
    """Apply ``rows`` to each partition's rows, both sides as plain tuples moved in Arrow batches."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def source() -> Iterator[tuple]:
            for b in batches:
                for start in range(0, b.num_rows, 256):
                    yield from zip(*(c.to_pylist() for c in b.slice(start, 256).columns))

        def packed(held: list[tuple]) -> pa.RecordBatch:
            columns = zip(*held)
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

        held: list[tuple] = []
        for row in rows(source()):
            held.append(row)
            if len(held) == batch:
                yield packed(held)
                held = []
        if held:
            yield packed(held)

    return df.mapInArrow(run, schema)

