"""What is trending: tokens, hashtag counts per bucket and per sliding window, top tags."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedsketch.functions.text import hashtags, tokens
from feedsketch.functions.time import bucket_seconds, day_of, floor_time, hour_of
from feedsketch.operators.ranking import by_count_then_key, top_k
from feedsketch.operators.windows import pane_counts, sliding_counts, top_of_windows
from feedsketch.plans.sql_fragments import DAY as SQL_DAY
from feedsketch.plans.sql_fragments import TOKENS as SQL_TOKENS
from feedsketch.plans.sql_fragments import bucket as sql_bucket
from feedsketch.plans.common import feed, save_report, resolve_out
from feedsketch.sources import flat_posts


# Reference SQL: the flat post form.
READ_POSTS_SQL = """
SELECT post_id, make_timestamp(epoch_us(received_at)) AS ts, "user".id AS user_id, text FROM feed_posts
"""

# Reference SQL: one row per post row and token position.
POST_TOKENS_SQL = f"""
SELECT post_id, make_timestamp(epoch_us(received_at)) AS received_at,
       CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos, unnest(toks) AS token
FROM (SELECT post_id, received_at, {SQL_TOKENS} AS toks FROM feed_posts)
"""

# Reference SQL: posts, tokens and distinct tokens per 120-second bucket.
TOKEN_COUNTS_SQL = f"""
WITH r AS (SELECT {sql_bucket(120)} AS bucket, {SQL_TOKENS} AS toks FROM feed_posts WHERE text IS NOT NULL),
p AS (SELECT bucket, CAST(count(*) AS BIGINT) AS n_posts, CAST(sum(len(toks)) AS BIGINT) AS n_tokens
      FROM r GROUP BY bucket),
d AS (SELECT bucket, count(DISTINCT tok) AS n FROM (SELECT bucket, unnest(toks) AS tok FROM r) GROUP BY bucket)
SELECT p.bucket, n_posts, n_tokens, CAST(coalesce(d.n, 0) AS BIGINT) AS n_distinct
FROM p LEFT JOIN d ON d.bucket = p.bucket
"""

_TAGS_SQL = f"""
SELECT received_at, tag FROM (SELECT received_at, unnest({SQL_TOKENS}) AS tag FROM feed_posts)
WHERE starts_with(tag, '#')
"""

# Reference SQL: hashtag occurrences per one-hour arrival bucket.
HASHTAG_COUNTS_SQL = f"""
SELECT {sql_bucket(3600)} AS bucket, tag, CAST(count(*) AS BIGINT) AS n FROM ({_TAGS_SQL}) GROUP BY ALL
"""

_SLIDING_SQL = f"""
SELECT make_timestamp((sec + k) * 1000000) AS window_end, tag, CAST(sum(n) AS BIGINT) AS n
FROM (SELECT epoch_us(received_at) // 1000000 AS sec, tag, count(*) AS n FROM ({_TAGS_SQL}) GROUP BY ALL),
     range(1, 301) AS t(k)
GROUP BY ALL
"""

# Reference SQL: every hashtag's count per 300-second window sliding by one second.
SLIDING_HASHTAG_COUNTS_SQL = _SLIDING_SQL

# Reference SQL: the ten most frequent hashtags of every sliding window.
TRENDING_HASHTAGS_SQL = f"""
SELECT window_end, CAST(rank AS INTEGER) AS rank, tag, n FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY n DESC, tag) AS rank FROM ({_SLIDING_SQL}))
WHERE rank <= 10
"""

# Reference SQL: the ten most used hashtags per arrival day and over the whole feed.
TOP_HASHTAGS_DAILY_SQL = f"""
WITH d AS (SELECT {SQL_DAY} AS day, tag, count(*) AS n FROM ({_TAGS_SQL}) GROUP BY ALL),
both_scopes AS (SELECT day, tag, n FROM d UNION ALL SELECT NULL, tag, sum(n) FROM d GROUP BY tag)
SELECT day, CAST(rank AS INTEGER) AS rank, tag, CAST(n AS BIGINT) AS n FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY n DESC, tag) AS rank FROM both_scopes)
WHERE rank <= 10
"""

# Reference SQL: stays in the ranking of sliding windows, neighbours at most 300 seconds apart.
TREND_EPISODES_SQL = f"""
WITH ranked AS ({TRENDING_HASHTAGS_SQL}),
starts AS (SELECT *, coalesce(epoch_us(window_end) - lag(epoch_us(window_end)) OVER (PARTITION BY tag ORDER BY window_end) > 300000000, true) AS new FROM ranked),
episodes AS (SELECT *, count(*) FILTER (new) OVER (PARTITION BY tag ORDER BY window_end) AS episode FROM starts)
SELECT tag, min(window_end) AS first_end, max(window_end) AS last_end, count(*) AS seconds_ranked, min(rank) AS best_rank,
       max(n) AS peak_n, arg_max(window_end, n * 10000000000 - epoch(window_end)) AS peak_end
FROM episodes GROUP BY tag, episode
"""


def read_posts(spark: SparkSession, root: str) -> DataFrame:
    """The feed in flat post form (post_id, ts, user_id, text), nothing dropped."""
    return flat_posts(feed(spark, root))


def post_tokens(spark: SparkSession, root: str) -> DataFrame:
    """One row per post row and token position."""
    return feed(spark, root).select(
        "post_id", "received_at", F.posexplode(tokens("text")).alias("pos", "token")
    ).select("post_id", "received_at", F.col("pos").cast("int"), "token")


def token_counts(spark: SparkSession, root: str, length=120) -> DataFrame:
    """Posts, tokens and distinct tokens per arrival bucket."""
    rows = feed(spark, root).where(F.col("text").isNotNull()).select(
        floor_time("received_at", length).alias("bucket"), tokens("text").alias("toks"))
    posts = rows.groupBy("bucket").agg(
        F.count("*").cast("long").alias("n_posts"), F.sum(F.size("toks")).cast("long").alias("n_tokens"))
    distinct = (
        rows.select("bucket", F.explode("toks").alias("token"))
        .groupBy("bucket").agg(F.countDistinct("token").cast("long").alias("n_distinct"))
    )
    return posts.join(distinct, "bucket", "left").select(
        "bucket", "n_posts", "n_tokens", F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct"))


def _tags(spark: SparkSession, root: str) -> DataFrame:
    """One row per hashtag occurrence: ``received_at, tag``."""
    return feed(spark, root).select("received_at", F.explode(hashtags("text")).alias("tag"))


def hashtag_counts(spark: SparkSession, root: str, length=3600) -> DataFrame:
    """Hashtag occurrences per tumbling arrival bucket."""
    return (
        _tags(spark, root).groupBy(floor_time("received_at", length).alias("bucket"), "tag")
        .agg(F.count("*").cast("long").alias("n"))
    )


def sliding_hashtag_counts(spark: SparkSession, root: str, window=300, slide=1) -> DataFrame:
    """Occurrences of every hashtag in each sliding arrival window (n > 0 only)."""
    return sliding_counts(_tags(spark, root), "received_at", "tag", window, slide).select("window_end", "tag", "n")


def trending_hashtags(
    spark: SparkSession, root: str, window=300, slide=1, k: int = 10, out: str | None = "checkpoint"
) -> DataFrame:
    """The k most frequent hashtags of every sliding arrival window."""
    ranked = top_of_windows(pane_counts(_tags(spark, root), "received_at", "tag", slide), "tag", window, slide, k)
    if not out:
        return ranked
    # Clustered by window end so a reader of one window touches few files.
    clustered = ranked.repartitionByRange("window_end").sortWithinPartitions("window_end", "rank")
    return save_report(clustered, resolve_out(spark, out, "trending_hashtags"))


def trending_hashtags_at(
    spark: SparkSession, root: str, end: dt.datetime | str | None = None, length=300, k: int = 10
) -> DataFrame:
    """The k most frequent hashtags of the window of ``length`` seconds ending at ``end``.

    An ``end`` without a time zone is in UTC.  Without ``end``, the window is
    the feed's last: it ends at the first whole second after the latest arrival.
    """
    posts = feed(spark, root)
    if end is None:
        latest = posts.agg(F.max("received_at")).collect()[0][0]
        end_ts = floor_time(F.lit(latest), 1) + F.expr("INTERVAL 1 SECOND")
    else:
        moment = dt.datetime.fromisoformat(str(end))
        end_ts = F.lit(moment if moment.tzinfo else moment.replace(tzinfo=dt.timezone.utc))
    start_ts = end_ts - F.make_interval(secs=F.lit(bucket_seconds(length)))
    tags = posts.where(
        (F.col("received_at") >= start_ts) & (F.col("received_at") < end_ts)
    ).select(F.explode(hashtags("text")).alias("tag"))
    counts = tags.groupBy("tag").agg(F.count("*").cast("long").alias("n"))
    return top_k(counts, [], by_count_then_key("n", "tag"), k).select("rank", "tag", "n")


def trend_episodes(spark: SparkSession, root: str, window=300, slide=1, k: int = 10, gap=300) -> DataFrame:
    """When each hashtag trended: its stays among the k most frequent, and the rank and count at their height.

    A stay lasts while the hashtag is ranked again within ``gap``.  Stays are
    joined up within each hour first and then across hours, so a hashtag
    that always trends is never sorted whole in one task.
    """
    ranked = trending_hashtags(spark, root, window, slide, k, out=None)
    stays = ranked.select("tag", F.col("window_end").alias("first_end"), F.col("window_end").alias("last_end"), F.lit(1).alias("seconds_ranked"),
                          F.col("rank").alias("best_rank"), F.struct("n", (-F.unix_micros("window_end")).alias("at")).alias("peak"))
    for by in (["tag", hour_of("first_end")], ["tag"]):
        order = Window.partitionBy(*by).orderBy("first_end")
        pause = F.unix_micros("first_end") - F.unix_micros(F.lag("last_end").over(order))
        stays = stays.withColumn("_new", F.when(pause <= bucket_seconds(gap) * 1_000_000, 0).otherwise(1))
        stays = stays.withColumn("_stay", F.sum("_new").over(order)).groupBy(*by, "_stay").agg(
            F.min("first_end").alias("first_end"), F.max("last_end").alias("last_end"), F.sum("seconds_ranked").alias("seconds_ranked"),
            F.min("best_rank").alias("best_rank"), F.max("peak").alias("peak"))
    return stays.select("tag", "first_end", "last_end", "seconds_ranked", "best_rank", F.col("peak.n").alias("peak_n"),
                        F.timestamp_micros(-F.col("peak.at")).alias("peak_end"))


def top_hashtags_daily(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k most used hashtags of each arrival day, and of the whole feed (day null)."""
    per_day = _tags(spark, root).groupBy(day_of("received_at").alias("day"), "tag").agg(
        F.count("*").cast("long").alias("n"))
    overall = per_day.groupBy("tag").agg(F.sum("n").cast("long").alias("n")).select(
        F.lit(None).cast("date").alias("day"), "tag", "n")
    both = per_day.unionByName(overall)
    return top_k(both, ["day"], by_count_then_key("n", "tag"), k).select("day", "rank", "tag", "n")
