"""Hourly summaries of a feed in named tables, which every later load adds to.

Each landed file is summarised once, hour by hour.  A load writes its rows
first and then the list of its files; rows whose load isn't on that list, left
by a run that was lost, are never read.  A file that has been replaced since is
summarised anew, and its older rows no longer count.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedsketch.functions.time import DAY_MICROS, floor_time, hour_of
from feedsketch.operators.joins import join_on
from feedsketch.session import checkpoint_root, name_for, named_table
from feedsketch.sources import read_feed, table_path

QUARTILES = (0.25, 0.5, 0.75)
TABLES = {
    "files": "load string, file string, size long, modified timestamp, added timestamp",
    "hours": "load string, file string, hour timestamp, n_rows long, authors binary",
    "likes": "load string, file string, hour timestamp, like_count long, n long",
}


class FeedSummaries:
    """The stored summaries of the feed at ``feed_path``, in ``folder`` or a fixed one under the checkpoint folder.

    The tables ``feed_summaries_<feed>_hours``, ``_likes`` and ``_files``
    belong to this feed alone.
    """

    def __init__(self, spark: SparkSession, feed_path: str, folder: str | None = None, lg_k: int = 18):
        self.spark, self.feed_path, self.lg_k = spark, feed_path, lg_k
        folder = folder or f"{checkpoint_root(spark).rstrip('/')}/feedsketch/feed-summaries/{name_for(feed_path)}"
        feed = name_for(f"{folder} {feed_path}")
        self.names = {part: named_table(spark, f"feed_summaries_{feed}_{part}", columns, f"{folder}/{part}") for part, columns in TABLES.items()}

    def _table(self, part: str) -> DataFrame:
        return self.spark.table(self.names[part])

    def _current(self) -> DataFrame:
        """Each file with the load that summarised it last."""
        return self._table("files").groupBy("file").agg(F.max_by(F.struct("load", "size", "modified"), F.struct("added", "load")).alias("_")).select("file", "_.*")

    def add_landed(self) -> int:
        """Summarise the files that aren't yet, and return how many there were."""
        listed = self.spark.read.format("binaryFile").load(self.feed_path).select(
            F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size"),
            F.col("_metadata.file_modification_time").alias("modified"))
        new = listed.join(self._current(), ["file", "size", "modified"], "left_anti").collect()
        if not new:
            return 0
        load = uuid.uuid4().hex
        feed = read_feed(self.spark, [row.file for row in new]).withColumns(
            {"load": F.lit(load), "file": F.col("_metadata.file_path"), "hour": hour_of("received_at")})
        by = ["load", "file", "hour"]
        feed.groupBy(*by).agg(F.count("*").alias("n_rows"), F.hll_sketch_agg("user.id", self.lg_k).alias("authors")).write.insertInto(self.names["hours"])
        feed.where("like_count is not null").groupBy(*by, "like_count").agg(F.count("*").alias("n")).write.insertInto(self.names["likes"])
        files = self.spark.createDataFrame([(load, *row) for row in new], "load string, file string, size long, modified timestamp")
        # One file of rows, so that a load counts as a whole or not at all.
        files.withColumn("added", F.current_timestamp()).coalesce(1).write.insertInto(self.names["files"])
        return len(new)

    def _counted(self, part: str) -> DataFrame:
        """The rows of a table that count, once for their day and once for the whole feed."""
        rows = self._table(part).join(self._current().select("file", "load"), ["file", "load"])
        day = F.struct(F.lit("day").alias("scope"), floor_time("hour", DAY_MICROS // 1_000_000).alias("period"))
        everything = F.struct(F.lit("all").alias("scope"), F.lit(None).cast("timestamp").alias("period"))
        return rows.withColumn("_", F.explode(F.array(day, everything))).select("_.*", *(c for c in rows.columns))

    def report(self) -> DataFrame:
        """``scope, period, n_rows, authors, like_q25, like_q50, like_q75`` of each day and of the whole feed."""
        periods = ["scope", "period"]
        totals = self._counted("hours").groupBy(*periods).agg(
            F.sum("n_rows").alias("n_rows"), F.hll_sketch_estimate(F.hll_union_agg("authors")).alias("authors"))
        # One row for each value, not for each post.
        likes = self._counted("likes").groupBy(*periods, "like_count").agg(F.sum("n").alias("n"))
        period = Window.partitionBy(*periods)
        likes = likes.withColumn("_all", F.sum("n").over(period)).withColumn("_upto", F.sum("n").over(period.orderBy("like_count")))
        quartiles = likes.groupBy(*periods).agg(*(
            F.min(F.when(F.col("_upto") >= F.ceil(F.col("_all") * p), F.col("like_count"))).alias(f"like_q{round(100 * p)}") for p in QUARTILES))
        return join_on(totals, quartiles, periods, "left").select(*periods, "n_rows", "authors", *(f"like_q{round(100 * p)}" for p in QUARTILES))


def feed_summary_store(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Add what has landed of the feed to its stored summaries, and report each day and the whole feed from them."""
    summaries = FeedSummaries(spark, table_path(root, "feed_posts"), folder)
    summaries.add_landed()
    return summaries.report()
