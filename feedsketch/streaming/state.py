"""State tables for micro-batch reports.

Each ``foreachBatch`` call reads state written by earlier batches and adds
its own rows to each table once, in a folder of their own.  A folder counts
only when its write job has committed, so what a lost job left half written
is never read, and the replayed batch writes a new folder.  A batch replayed
after it committed a table leaves that table as it is (the source replays the
same rows, so it holds the same result).  Nothing is counted twice and
nothing is deleted.  All tables live under one run folder on shared storage,
beside the query's checkpoint.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: A running table is merged into one write every so many batches.
MERGE_EVERY = 50


class BatchState:
    """The state tables of one query, under the folder ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/state/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoint/{name}"

    def committed(self, name: str) -> list[tuple[int, int, str]]:
        """Batch number, newest bucket (in microseconds) and folder of every committed write to table ``name``."""
        marks = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path(name)}/*/_SUCCESS")
        fs = marks.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        folders = [mark.getPath().getParent() for mark in fs.globStatus(marks) or []]
        parts = [(folder.getName().split("_"), folder.toString()) for folder in folders]
        return [(int(batch), int(newest), folder) for (batch, newest, _), folder in parts]

    def write(self, name: str, df: DataFrame, batch_id: int, newest: int = 0) -> None:
        """Add the rows of batch ``batch_id`` to table ``name``, unless a replay finds them committed.

        ``newest`` tells readers that want recent buckets only whether to open the folder.
        """
        if any(batch == batch_id for batch, _, _ in self.committed(name)):
            return
        (
            df.withColumn("batch", F.lit(int(batch_id)).cast("long"))
            .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .parquet(f"{self.path(name)}/{int(batch_id)}_{int(newest)}_{uuid.uuid4().hex}")
        )

    def _rows(self, schema: T.StructType, folders: list[str]) -> DataFrame:
        full = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
        return self.spark.read.schema(full).parquet(*folders) if folders else self.spark.createDataFrame([], full)

    def read(self, name: str, schema: T.StructType, before: int | None = None, since: int | None = None,
             after: int = -1) -> DataFrame:
        """All rows of ``name``, with their ``batch``: those of batches before ``before`` and after ``after``,
        and of buckets from ``since`` (in microseconds) on."""
        folders = [folder for batch, newest, folder in self.committed(name)
                   if batch > after and (before is None or batch < before) and (since is None or newest >= since)]
        rows = self._rows(schema, folders)
        return rows if since is None else rows.where(F.col("bucket") >= F.timestamp_micros(F.lit(since)))

    def latest(self, name: str, schema: T.StructType, before: int | None = None) -> DataFrame:
        """What the most recent batch before ``before`` wrote to ``name`` (empty if none)."""
        last = self.last_batch(name, before)
        return self._rows(schema, [folder for batch, _, folder in self.committed(name) if batch == last]).drop("batch")

    def last_batch(self, name: str, before: int | None = None) -> int | None:
        return max((batch for batch, _, _ in self.committed(name) if before is None or batch < before), default=None)

    def running(self, name: str, schema: T.StructType, merge: Callable[[DataFrame], DataFrame], before: int) -> DataFrame:
        """Table ``name`` merged over all batches before ``before``."""
        start = self.last_batch(f"{name}-merged", before)
        rows = self.read(name, schema, before, after=-1 if start is None else start).drop("batch")
        return merge(rows if start is None else rows.unionByName(self.latest(f"{name}-merged", schema, before)))

    def add_running(self, name: str, schema: T.StructType, merge: Callable[[DataFrame], DataFrame], df: DataFrame, batch_id: int) -> None:
        """Add rows to a table that is read by ``running``, which never has to open more than ``MERGE_EVERY`` batches."""
        self.write(name, df, batch_id)
        if batch_id % MERGE_EVERY == MERGE_EVERY - 1:
            self.write(f"{name}-merged", self.running(name, schema, merge, batch_id + 1), batch_id)
