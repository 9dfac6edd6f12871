"""How far hashtags and posts spread: tags used together, accounts they could reach, reposts over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedsketch.functions.text import hashtags
from feedsketch.functions.time import day_of, hour_of
from feedsketch.operators.audience_unions import union_sizes
from feedsketch.operators.dense_sketches import counted_estimates
from feedsketch.plans.common import feed, follows


def hashtag_cooccurrence(spark: SparkSession, root: str, eps: float = 0.001, delta: float = 1e-10, seed: int = 1) -> DataFrame:
    """Per arrival hour, the posts that hold both of two hashtags, exactly and by a Count-Min sketch of the hour's pairs."""
    tags = feed(spark, root).select(hour_of("received_at").alias("hour"), F.array_sort(F.array_distinct(hashtags("text"))).alias("tags"))
    firsts = tags.select("hour", "tags", F.posexplode("tags").alias("at", "tag_a"))
    pairs = firsts.select("hour", "tag_a", F.explode(F.expr("slice(tags, at + 2, size(tags))")).alias("tag_b"))
    counts = pairs.groupBy("hour", "tag_a", "tag_b").agg(F.count("*").cast("long").alias("n"))
    # Tags hold no spaces, so a space between two of them makes one key.
    counts = counts.withColumn("pair", F.concat_ws(" ", "tag_a", "tag_b"))
    return counted_estimates(counts, "pair", "hour", eps, delta, seed).select("hour", "tag_a", "tag_b", "n", "estimate")


def hashtag_reach(spark: SparkSession, root: str, lg_k: int = 18) -> DataFrame:
    """Per arrival day, and with a null day over all days, each hashtag's authors and about how many accounts follow any of them.

    Followers are hashed once for each author they follow, and no sketch is
    repeated for every hashtag.
    """
    used = feed(spark, root).select(
        day_of("received_at").alias("day"), F.explode(hashtags("text")).alias("tag"), F.col("user.id").alias("followee_id"))
    used = used.where("followee_id is not null").distinct()
    used = used.select(F.explode(F.array_distinct(F.array("day", F.lit(None)))).alias("day"), "tag", "followee_id").distinct()
    # Days and tags as numbers; tags are hashed as followers are.
    numbers = {"_day": F.coalesce(F.unix_date("day"), F.lit(-2**31)).cast("long"), "_tag": F.xxhash64("tag")}
    reached = union_sizes(used.withColumns(numbers), follows(spark, root), ["_tag", "_day"], "followee_id", "follower_id", lg_k)
    authors = used.groupBy("day", "tag").agg(F.count("*").cast("long").alias("authors")).withColumns(numbers)
    return authors.join(reached, ["_tag", "_day"], "left").select(
        "day", "tag", "authors", F.coalesce("estimate", F.lit(0)).cast("long").alias("reach"))


def repost_cascades(spark: SparkSession, root: str, lg_k: int = 18) -> DataFrame:
    """Per reposted post and arrival hour: reposts and their distinct authors, in the hour and so far.

    However often a repost is delivered, it counts once, in its first hour.
    """
    rows = feed(spark, root).where("repost_of_post_id is not null").groupBy(
        F.col("repost_of_post_id").alias("original_id"), "post_id", F.col("user.id").alias("author")).agg(F.min("received_at").alias("_at"))
    first = F.min("_at").over(Window.partitionBy("original_id", "post_id"))
    rows = rows.withColumn("hour", hour_of(first))
    hours = rows.groupBy("original_id", "hour").agg(
        F.count_distinct(F.struct("post_id")).alias("reposts"), F.count_distinct("author").alias("authors"))
    new = rows.where("author is not null").groupBy("original_id", "author").agg(F.min("hour").alias("hour"))
    new = new.groupBy("original_id", "hour").agg(F.count("*").alias("_new"), F.hll_sketch_agg("author", lg_k).alias("_sketch"))
    so_far = Window.partitionBy("original_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    return hours.join(new, ["original_id", "hour"], "left").select(
        "original_id", "hour", "reposts", "authors",
        F.sum("reposts").over(so_far).alias("reposts_so_far"),
        F.coalesce(F.sum("_new").over(so_far), F.lit(0)).alias("authors_so_far"),
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("_sketch").over(so_far)), F.lit(0)).alias("authors_estimate"))
