"""Totals of the feed that stay right while authors take posts back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedsketch.functions.time import hour_of
from feedsketch.operators.changing import quantiles_over_time
from feedsketch.operators.scan import block_of, prefix_scan
from feedsketch.plans.common import feed, post_deletions
from feedsketch.session import stored

# Reference SQL: every row compared with every hour.
TOTALS_AFTER_DELETIONS_SQL = """
WITH notices AS (SELECT post_id, min(epoch_us(received_at)) AS gone FROM post_deletions GROUP BY post_id),
posts AS (SELECT epoch_us(received_at) AS got, gone, "user".id AS author, like_count FROM feed_posts LEFT JOIN notices USING (post_id)),
hours AS (SELECT epoch_us(received_at) // 3600000000 AS h FROM feed_posts UNION SELECT epoch_us(received_at) // 3600000000 FROM post_deletions),
seen AS (SELECT h, author, like_count, coalesce(gone >= (h + 1) * 3600000000, true) AS stands
         FROM hours LEFT JOIN posts ON got < (h + 1) * 3600000000),
ranked AS (SELECT h, like_count, row_number() OVER (PARTITION BY h ORDER BY like_count) AS place, count(*) OVER (PARTITION BY h) AS n
           FROM seen WHERE stands AND like_count IS NOT NULL),
quartiles AS (SELECT h, min(like_count) FILTER (place >= ceil(0.25 * n)) AS q25, min(like_count) FILTER (place >= ceil(0.5 * n)) AS q50,
                     min(like_count) FILTER (place >= ceil(0.75 * n)) AS q75 FROM ranked GROUP BY h)
SELECT make_timestamp(h * 3600000000) AS hour, count(*) FILTER (stands) AS n_rows, count(*) FILTER (NOT stands) AS n_withdrawn,
       count(DISTINCT author) FILTER (stands) AS authors, any_value(q25) AS like_q25, any_value(q50) AS like_q50, any_value(q75) AS like_q75
FROM seen LEFT JOIN quartiles USING (h) GROUP BY h
"""


def totals_after_deletions(spark: SparkSession, root: str) -> DataFrame:
    """After each hour, the rows, distinct authors and like quartiles of what was delivered and not taken back.

    A notice withdraws all deliveries of its post, those that arrive after it
    too.  Each row adds to the totals in its own hour and is taken off in that
    of the first notice, so no row is compared with every hour.
    """
    notices = post_deletions(spark, root).groupBy("post_id").agg(hour_of(F.min("received_at")).alias("gone"))
    posts = feed(spark, root).select("post_id", hour_of("received_at").alias("hour"), F.col("user.id").alias("author"), "like_count")
    posts = posts.join(notices, "post_id", "left").groupBy("hour", "gone", "author", "like_count").agg(F.count("*").alias("n"))
    arrives = F.struct("hour", F.col("n").alias("received"), F.when(F.coalesce(F.col("gone") > F.col("hour"), F.lit(True)), F.col("n")).otherwise(0).alias("n"))
    leaves = F.when(F.col("gone") > F.col("hour"), F.struct(F.col("gone").alias("hour"), F.lit(0).cast("long").alias("received"), (-F.col("n")).alias("n")))
    changes = posts.select("author", "like_count", F.inline(F.array_compact(F.array(arrives, leaves))))
    changes = stored(changes.groupBy("hour", "author", "like_count").agg(F.sum("received").alias("received"), F.sum("n").alias("n")), "feed-changes")

    own = Window.partitionBy("author").orderBy("hour")
    authors = changes.where("author is not null").groupBy("author", "hour").agg(F.sum("n").alias("n")).withColumn("now", F.sum("n").over(own))
    change = (F.col("now") > 0).cast("long") - (F.col("now") > F.col("n")).cast("long")
    authors = authors.groupBy("hour").agg(F.sum(change).alias("authors"))

    hours = changes.groupBy("hour").agg(F.sum("received").alias("received"), F.sum("n").alias("n_rows"))
    noticed = post_deletions(spark, root).select(hour_of("received_at").alias("hour")).distinct()
    hours = hours.join(noticed, "hour", "full").join(authors, "hour", "left").na.fill(0)
    totals = stored(prefix_scan(hours, "hour", block_of("hour", 30 * 86400), dict.fromkeys(["received", "n_rows", "authors"], "sum")), "hourly-totals")

    likes = changes.where("like_count is not null").select(F.col("hour").alias("at"), F.col("like_count").alias("value"), "n")
    likes = quantiles_over_time(likes, totals.select(F.col("hour").alias("at")), [0.25, 0.5, 0.75])
    likes = likes.groupBy(F.col("at").alias("hour")).agg(*(F.max(F.when(F.col("share") == p, F.col("value"))).alias(f"like_q{round(100 * p)}") for p in (0.25, 0.5, 0.75)))
    return totals.join(likes, "hour", "left").select(
        "hour", F.col("n_rows_run").alias("n_rows"), (F.col("received_run") - F.col("n_rows_run")).alias("n_withdrawn"),
        F.col("authors_run").alias("authors"), "like_q25", "like_q50", "like_q75")
