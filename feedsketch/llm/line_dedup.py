"""Removal of lines that an earlier document already has, batch by batch.

The lines seen so far are kept as sorted runs of 128-bit line hashes.  A new
batch is merge-anti-joined with the runs; what they lack becomes a run of its
own.  When a level holds ``fanout`` runs they are merged into one run of the
next level, so a batch meets few runs however many came before it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsketch.llm.tables import map_rows, stored
from feedsketch.session import new_run_dir


def line_key(line: bytes, least: int) -> bytes | None:
    """The hash a line is known by, or None for lines of fewer than ``least`` code points.

    ASCII whitespace at the ends and the case of A-Z don't count.
    """
    line = line.strip().lower()
    if len(line) < 4 * least and len(line.decode()) < least:
        return None
    return xxhash.xxh3_128_digest(line)


class LineRuns:
    """The sorted runs of one corpus, in a new folder under the checkpoint folder.

    Together they hold every key once, with the first document that has it.
    A run has as many buckets as the session's shuffles have partitions, so
    they meet without another shuffle of the run.
    """

    def __init__(self, spark: SparkSession, fanout: int = 3):
        self.spark, self.fanout = spark, fanout
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.folder = new_run_dir(spark, "line-runs")
        self.levels: list[list[DataFrame]] = []

    @property
    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def _write(self, lines: DataFrame) -> DataFrame:
        """Bucketed and sorted by key.  Only the files are kept, not the catalog's entry."""
        name = f"line_run_{uuid.uuid4().hex}"
        (lines.repartition(self.buckets, "key").write.bucketBy(self.buckets, "key").sortBy("key")
         .option("path", f"{self.folder}/{name}").saveAsTable(name))
        run = self.spark.table(name)
        self.spark.sql(f"DROP TABLE {name}")
        return run

    def add(self, lines: DataFrame) -> None:
        """Take in a batch's ``doc_id, key`` pairs, whose ids are larger than those before."""
        firsts = lines.groupBy("key").agg(F.min("doc_id").alias("doc_id"))
        run = self._write(reduce(lambda left, run: left.join(run.select("key"), "key", "left_anti"), self.runs, firsts))
        self._place(run, 0)

    def _place(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == self.fanout:
            merged = self._write(reduce(DataFrame.unionByName, self.levels[level]))
            self.levels[level] = []
            self._place(merged, level + 1)

    def repeated(self, lines: DataFrame) -> DataFrame:
        """The ``doc_id, key`` pairs of ``lines`` whose key stands in an earlier document."""
        firsts = reduce(DataFrame.unionByName, self.runs).select("key", F.col("doc_id").alias("_first"))
        return lines.join(firsts, "key").where("doc_id <> _first").select("doc_id", "key")


def drop_repeated_lines(docs: DataFrame, least: int = 10, batches: int = 4) -> DataFrame:
    """``doc_id, text, n_lines, n_dropped``: every document without the lines that one with a smaller id has.

    Documents enter the runs in ``batches`` batches of ascending ids.  Lines
    of fewer than ``least`` code points always stay, as do lines repeated
    within one document only.

    Null and empty texts are one empty line.  Rows that repeat an id count as
    one document.  Rows without an id keep all their lines and lend none.
    Other columns are ignored.
    """
    def keys(source: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in source:
            found = {line_key(line, least) for line in text.encode().split(b"\n")}
            yield from ((doc_id, key) for key in found if key)

    named = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    bounds = docs.where("doc_id is not null").approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.01)
    batch = sum((F.col("doc_id") > int(b)).cast("int") for b in bounds) if bounds else F.lit(0)
    lines = stored(map_rows(named, keys, "doc_id long, key binary", batch=20000).withColumn("batch", batch), "lines")

    runs = LineRuns(docs.sparkSession)
    for b in range(batches):
        runs.add(lines.where(F.col("batch") == b))
    repeated = runs.repeated(lines).groupBy("doc_id").agg(F.collect_set("key").alias("repeated"))

    def kept(source: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text, gone in source:
            lines, gone = (text or "").split("\n"), set(gone or ())
            left = [line for line in lines if line_key(line.encode(), least) not in gone] if gone else lines
            yield doc_id, "\n".join(left), len(lines), len(lines) - len(left)

    return map_rows(docs.select("doc_id", "text").join(repeated, "doc_id", "left"), kept,
                    "doc_id long, text string, n_lines long, n_dropped long", batch=500)
