"""How many distinct authors (and followers, and tokens), exactly and by HyperLogLog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsketch.functions.text import tokens
from feedsketch.functions.time import day_of, hour_of
from feedsketch.operators import distinct
from feedsketch.operators.joins import join_on
from feedsketch.plans.sql_fragments import bucket as sql_bucket
from feedsketch.plans.common import authors_by_bucket, feed, follows, save_report, scan_block, resolve_out


# Reference SQL: exact distinct authors and rows per one-second arrival bucket.
DISTINCT_USERS_EXACT_SQL = f"""
SELECT bucket, CAST(count(DISTINCT uid) AS BIGINT) AS n_users, CAST(count(*) AS BIGINT) AS n_rows
FROM (SELECT {sql_bucket(1)} AS bucket, "user".id AS uid FROM feed_posts WHERE "user".id IS NOT NULL)
GROUP BY bucket
"""


def distinct_users_exact(spark: SparkSession, root: str, length=1) -> DataFrame:
    """Distinct authors and rows with an author, per arrival bucket."""
    rows = authors_by_bucket(feed(spark, root), length)
    return rows.groupBy("bucket").agg(
        F.countDistinct("user_id").cast("long").alias("n_users"),
        F.count("*").cast("long").alias("n_rows"),
    )


# Reference SQL: authors first seen per one-second bucket and distinct authors so far.
DISTINCT_USERS_RUNNING_SQL = f"""
WITH r AS (SELECT {sql_bucket(1)} AS bucket, "user".id AS uid FROM feed_posts WHERE "user".id IS NOT NULL),
first AS (SELECT uid, min(bucket) AS bucket FROM r GROUP BY uid),
fresh AS (SELECT bucket, count(*) AS n FROM first GROUP BY bucket),
buckets AS (SELECT DISTINCT bucket FROM r)
SELECT b.bucket, CAST(coalesce(f.n, 0) AS BIGINT) AS n_new,
       CAST(sum(coalesce(f.n, 0)) OVER (ORDER BY b.bucket) AS BIGINT) AS n_overall
FROM buckets b LEFT JOIN fresh f ON f.bucket = b.bucket
"""


def distinct_users_running(spark: SparkSession, root: str, length=1) -> DataFrame:
    """Per arrival bucket: authors first seen in it and distinct authors so far."""
    rows = authors_by_bucket(feed(spark, root), length)
    return distinct.running_distinct(rows, "user_id", "bucket", scan_block(length))


# Reference SQL: whole-feed distinct authors, rows and rows without an author.
DISTINCT_USERS_TOTAL_SQL = """
SELECT CAST(count(DISTINCT "user".id) AS BIGINT) AS n_users, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE "user".id IS NULL) AS BIGINT) AS n_null_user
FROM feed_posts
"""


def distinct_users_total(spark: SparkSession, root: str) -> DataFrame:
    """Distinct authors, rows, and rows without an author over the whole feed."""
    return feed(spark, root).agg(
        F.countDistinct("user.id").cast("long").alias("n_users"),
        F.count("*").cast("long").alias("n_rows"),
        F.count_if(F.col("user.id").isNull()).cast("long").alias("n_null_user"),
    )


def hll_sketches(spark: SparkSession, root: str, length=1, lg_k: int = 18, out: str | None = "checkpoint") -> DataFrame:
    """One HyperLogLog sketch of authors per arrival bucket, optionally saved for later merges."""
    rows = authors_by_bucket(feed(spark, root), length)
    sketches = distinct.hll_sketches(rows, "user_id", ["bucket"], lg_k).select(
        "bucket", F.col("lg_k").cast("int"), "sketch", F.col("estimate").cast("long")
    )
    return save_report(sketches, resolve_out(spark, out, "hll_sketches")) if out else sketches


def hll_overall(spark: SparkSession, root: str, length=1, lg_k: int = 18) -> DataFrame:
    """Whole-feed distinct authors: exact, and the union of the bucket sketches."""
    rows = authors_by_bucket(feed(spark, root), length)
    sketches = distinct.hll_sketches(rows, "user_id", ["bucket"], lg_k)
    merged = sketches.agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("long").alias("estimate"))
    exact = rows.agg(F.countDistinct("user_id").cast("long").alias("exact"))
    return join_on(exact, merged, []).select("exact", "estimate")


def hll_rollup(spark: SparkSession, root: str, lg_k: int = 18) -> DataFrame:
    """Hourly author sketches merged into days and the whole feed, beside exact counts."""
    rows = authors_by_bucket(feed(spark, root), 3600).withColumnRenamed("bucket", "hour")
    hourly = distinct.hll_sketches(rows, "user_id", ["hour"], lg_k).withColumn(
        "day", F.timestamp_micros(F.unix_micros("hour") - F.pmod(F.unix_micros("hour"), F.lit(86_400_000_000)))
    )
    daily = distinct.hll_merge(hourly, ["day"])
    overall = distinct.hll_merge(daily, [])
    pairs = rows.select("hour", "user_id").distinct().withColumn(
        "day", F.timestamp_micros(F.unix_micros("hour") - F.pmod(F.unix_micros("hour"), F.lit(86_400_000_000)))
    )
    exact_hour = pairs.groupBy("hour").agg(F.count("*").alias("exact"))
    exact_day = pairs.groupBy("day").agg(F.countDistinct("user_id").alias("exact"))
    exact_all = pairs.agg(F.countDistinct("user_id").alias("exact"))
    hour_rows = hourly.join(exact_hour, "hour").select(
        F.lit("hour").alias("level"), F.col("hour").alias("period"), "exact", "estimate")
    day_rows = daily.join(exact_day, "day").select(
        F.lit("day").alias("level"), F.col("day").alias("period"), "exact", "estimate")
    all_rows = join_on(overall, exact_all, []).select(
        F.lit("all").alias("level"), F.lit(None).cast("timestamp").alias("period"), "exact", "estimate")
    return hour_rows.unionByName(day_rows).unionByName(all_rows).select(
        "level", "period", F.col("exact").cast("long"), F.col("estimate").cast("long"))


def distinct_report(
    spark: SparkSession, root: str, key: str = "user.id", lg_k: int = 18
) -> DataFrame:
    """Exact and HyperLogLog distinct keys per arrival day and post language, with bounds."""
    rows = feed(spark, root).select(
        day_of("received_at").alias("day"), F.col("lang"), F.col(key).alias("_key"))
    return distinct.distinct_report(rows, "_key", ["day", "lang"], lg_k)


def account_audience_size(spark: SparkSession, root: str, lg_k: int = 18) -> DataFrame:
    """Distinct followers per account, exactly and by HyperLogLog, with follow rows."""
    edges = follows(spark, root)
    return edges.groupBy("followee_id").agg(
        F.countDistinct("follower_id").cast("long").alias("exact"),
        F.hll_sketch_estimate(F.hll_sketch_agg("follower_id", lg_k)).cast("long").alias("estimate"),
        F.count("*").cast("long").alias("n_rows"),
    )


def distinct_tokens_daily(spark: SparkSession, root: str, lg_k: int = 18) -> DataFrame:
    """Distinct tokens per arrival day and overall, exactly and by HyperLogLog."""
    toks = feed(spark, root).select(
        day_of("received_at").alias("day"), F.explode(tokens("text")).alias("token"))
    per_day_pairs = toks.groupBy("day", "token").agg(F.lit(1).alias("_one")).drop("_one")
    exact_day = per_day_pairs.groupBy("day").agg(F.count("*").alias("exact"))
    exact_all = per_day_pairs.agg(F.countDistinct("token").alias("exact"))
    sketches = distinct.hll_sketches(per_day_pairs, "token", ["day"], lg_k)
    overall = distinct.hll_merge(sketches, [])
    days = sketches.join(exact_day, "day").select("day", "exact", "estimate")
    everything = join_on(overall, exact_all, []).select(
        F.lit(None).cast("date").alias("day"), "exact", "estimate")
    return days.unionByName(everything).select(
        "day", F.col("exact").cast("long"), F.col("estimate").cast("long"))


def audience_size(
    spark: SparkSession, root: str, length=1, lg_k: int = 18, out: str | None = "checkpoint"
) -> DataFrame:
    """Distinct authors per arrival batch and so far, exactly and by HyperLogLog.

    The batch estimate comes from the bucket's sketch; the running estimate
    from register changes over time (see ``distinct.running_hll``).
    """
    report = audience_from_authors(authors_by_bucket(feed(spark, root), length), length, lg_k)
    return save_report(report, resolve_out(spark, out, "audience_size")) if out else report


def audience_from_authors(rows: DataFrame, length=1, lg_k: int = 18) -> DataFrame:
    """The audience report of ``bucket, user_id`` rows."""
    block = scan_block(length)
    batch = rows.groupBy("bucket").agg(
        F.countDistinct("user_id").cast("long").alias("exact_batch"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("long").alias("approx_batch"),
    )
    running = distinct.running_distinct(rows, "user_id", "bucket", block).select(
        "bucket", F.col("n_overall").alias("exact_overall"))
    approx_running = distinct.running_hll(rows, "user_id", "bucket", block, lg_k).select(
        "bucket", F.col("estimate").alias("approx_overall"))
    return batch.join(running, "bucket").join(approx_running, "bucket").select(
        "bucket", "exact_batch", "approx_batch", "exact_overall", "approx_overall")


# Reference SQL: rows and distinct authors for every subset of day, language and client.
AUDIENCE_CUBE_SQL = """
WITH r AS (SELECT CAST(make_timestamp(epoch_us(received_at)) AS DATE) AS day, lang, source, "user".id AS uid FROM feed_posts)
SELECT grouping(day) = 0 AS by_day, grouping(lang) = 0 AS by_lang, grouping(source) = 0 AS by_source, day, lang, source,
       count(*) AS n_rows, count(DISTINCT uid) AS authors
FROM r GROUP BY CUBE (day, lang, source)
"""


def audience_cube(spark: SparkSession, root: str, lg_k: int = 18) -> DataFrame:
    """Rows and distinct authors for every combination of arrival day, language and client, with all subtotals.

    ``by_day``, ``by_lang`` and ``by_source`` tell which columns a row is
    grouped by; the others are null and stand for all values.
    """
    by = ["day", "lang", "source"]
    # An author's rows are counted first, so that subtotals start from authors, not from posts.
    authors = feed(spark, root).select(day_of("received_at").alias("day"), "lang", "source", F.col("user.id").alias("user_id"))
    authors = authors.groupBy(*by, "user_id").agg(F.count("*").alias("n"))
    return authors.cube(*by).agg(
        *((F.grouping(column) == 0).alias(f"by_{column}") for column in by), F.sum("n").alias("n_rows"),
        F.count_distinct("user_id").alias("authors"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)), F.lit(0)).alias("authors_estimate"),
    ).select("by_day", "by_lang", "by_source", *by, "n_rows", "authors", "authors_estimate")
