"""Inputs shared by the jobs and the report writer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsketch.functions.time import bucket_seconds, floor_time
from feedsketch.session import new_run_dir
from feedsketch.operators.scan import block_of, default_block_seconds
from feedsketch.sources import (
    read_feed,
    read_follows,
    read_post_deletions,
    read_unfollows,
    read_watch_accounts,
    read_watch_words,
    table_path,
)


def feed(spark: SparkSession, root: str) -> DataFrame:
    """The landed feed under data folder ``root``, read with its declared schema."""
    return read_feed(spark, table_path(root, "feed_posts"))


def follows(spark: SparkSession, root: str) -> DataFrame:
    return read_follows(spark, table_path(root, "follows"))


def unfollows(spark: SparkSession, root: str) -> DataFrame:
    return read_unfollows(spark, table_path(root, "unfollows"))


def post_deletions(spark: SparkSession, root: str) -> DataFrame:
    return read_post_deletions(spark, table_path(root, "post_deletions"))


def watch_words(spark: SparkSession, root: str) -> DataFrame:
    return read_watch_words(spark, table_path(root, "watch_words"))


def watch_accounts(spark: SparkSession, root: str) -> DataFrame:
    return read_watch_accounts(spark, table_path(root, "watch_accounts"))


def authors_by_bucket(feed_df: DataFrame, length) -> DataFrame:
    """``bucket, user_id`` for every row with an author: the input of author summaries."""
    return feed_df.select(
        floor_time("received_at", length).alias("bucket"), F.col("user.id").alias("user_id")
    ).where(F.col("user_id").isNotNull())


def scan_block(length) -> Column:
    """Block column for running totals over buckets of ``length``."""
    return block_of("bucket", default_block_seconds(bucket_seconds(length)))


def resolve_out(spark: SparkSession, out: str | None, name: str) -> str | None:
    """Where a report is written: ``out`` itself, or with ``out="checkpoint"`` a fresh
    folder under the session's checkpoint root (shared storage on a cluster)."""
    if out == "checkpoint":
        return new_run_dir(spark, name) + "/report"
    return out


def save_report(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as a new Parquet table at ``path`` and read it back.

    The write fails if ``path`` exists: a report never replaces data it did
    not create.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path).select(*df.columns)
