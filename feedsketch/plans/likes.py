"""How likes are distributed: dyadic summaries of like counts, their quantiles and ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsketch.functions.time import day_of, hour_of
from feedsketch.operators import quantiles as qt
from feedsketch.operators.strings import joined_in_order
from feedsketch.plans.sql_fragments import DAY as SQL_DAY
from feedsketch.plans.common import feed, save_report, resolve_out

DEFAULT_RANGES = ((0, 1), (1, 10), (10, 100), (100, 1000), (1000, 100000), (100000, 2**62))


def _likes(spark: SparkSession, root: str) -> DataFrame:
    return feed(spark, root).where(F.col("like_count").isNotNull()).select(
        day_of("received_at").alias("day"), hour_of("received_at").alias("hour"),
        "like_count", "repost_count", "source")


def _daily(spark: SparkSession, root: str, level: int) -> DataFrame:
    return qt.range_summary(_likes(spark, root), "like_count", ["day"], level)


_LIKES_SQL = f"""
SELECT {SQL_DAY} AS day, make_timestamp(epoch_us(received_at) - epoch_us(received_at) % 3600000000) AS hour,
       like_count, repost_count FROM feed_posts WHERE like_count IS NOT NULL
"""

# Reference SQL: daily like-count leaves at level 0 with count and sum.
LIKE_RANGE_SUMMARY_SQL = f"""
SELECT day, 0 AS level, like_count AS leaf, CAST(like_count AS DOUBLE) AS lower, CAST(like_count + 1 AS DOUBLE) AS upper,
       CAST(count(*) AS BIGINT) AS n, CAST(sum(like_count) AS BIGINT) AS total
FROM ({_LIKES_SQL}) GROUP BY day, like_count
"""

# Reference SQL: whole-feed like-count leaves at level 0 with summed repost counts.
LIKE_PAYLOAD_SUMMARY_SQL = f"""
SELECT like_count AS leaf, CAST(like_count AS DOUBLE) AS lower, CAST(like_count + 1 AS DOUBLE) AS upper,
       CAST(count(*) AS BIGINT) AS n, CAST(coalesce(sum(repost_count), 0) AS BIGINT) AS payload
FROM ({_LIKES_SQL}) GROUP BY like_count
"""

# Reference SQL: daily summary coarsened four levels (leaves 16 wide).
SUMMARY_COARSEN_SQL = f"""
SELECT day, 4 AS level, like_count >> 4 AS leaf, CAST((like_count >> 4) * 16 AS DOUBLE) AS lower,
       CAST(((like_count >> 4) + 1) * 16 AS DOUBLE) AS upper, CAST(count(*) AS BIGINT) AS n,
       CAST(sum(like_count) AS BIGINT) AS total
FROM ({_LIKES_SQL}) GROUP BY day, like_count >> 4
"""

# Reference SQL: per day, the unit leaf holding each quartile (rank max(1, ceil(p N))).
QUANTILE_BOUNDS_SQL = f"""
WITH leaves AS (SELECT day, like_count AS leaf, count(*) AS n FROM ({_LIKES_SQL}) GROUP BY ALL),
run AS (SELECT day, leaf, sum(n) OVER (PARTITION BY day ORDER BY leaf) AS c, sum(n) OVER (PARTITION BY day) AS total
        FROM leaves),
ps AS (SELECT unnest([0.25, 0.5, 0.75]) AS p)
SELECT day, CAST(p AS DOUBLE) AS p, CAST(min(leaf) AS DOUBLE) AS lower, CAST(min(leaf) + 1 AS DOUBLE) AS upper
FROM run CROSS JOIN ps WHERE c >= greatest(1, ceil(p * total)) GROUP BY day, p
"""

# Reference SQL: count and repost bounds over the default ranges from 16-wide leaves.
RANGE_BOUNDS_SQL = f"""
WITH leaves AS (SELECT like_count >> 4 AS leaf, count(*) AS n, coalesce(sum(repost_count), 0) AS payload
                FROM ({_LIKES_SQL}) GROUP BY ALL),
ranges AS (SELECT * FROM (VALUES (0, 1), (1, 10), (10, 100), (100, 1000), (1000, 100000),
                                 (100000, 4611686018427387904)) AS t(a, b))
SELECT CAST(a AS BIGINT) AS range_lower, CAST(b AS BIGINT) AS range_upper,
  CAST(coalesce(sum(n) FILTER (WHERE leaf * 16 >= a AND (leaf + 1) * 16 <= b), 0) AS BIGINT) AS count_lower,
  CAST(coalesce(sum(n) FILTER (WHERE leaf * 16 < b AND (leaf + 1) * 16 > a), 0) AS BIGINT) AS count_upper,
  CAST(coalesce(sum(payload) FILTER (WHERE leaf * 16 >= a AND (leaf + 1) * 16 <= b), 0) AS BIGINT) AS payload_lower,
  CAST(coalesce(sum(payload) FILTER (WHERE leaf * 16 < b AND (leaf + 1) * 16 > a), 0) AS BIGINT) AS payload_upper
FROM ranges CROSS JOIN leaves GROUP BY a, b
"""

# Reference SQL: daily and whole-feed like-count leaves (level 0).
RANGE_SUMMARY_ROLLUP_SQL = f"""
SELECT 'day' AS scope, make_timestamp(epoch_us(hour) - epoch_us(hour) % 86400000000) AS period, like_count AS leaf,
       CAST(count(*) AS BIGINT) AS n, CAST(sum(like_count) AS BIGINT) AS total
FROM ({_LIKES_SQL}) GROUP BY ALL
UNION ALL
SELECT 'all', NULL, like_count, CAST(count(*) AS BIGINT), CAST(sum(like_count) AS BIGINT) FROM ({_LIKES_SQL}) GROUP BY ALL
"""


def like_range_summary(spark: SparkSession, root: str, level: int = 0) -> DataFrame:
    """Per arrival day, leaves of width 2^level with the count and sum of like counts."""
    summary = _daily(spark, root, level)
    lower, upper = qt.edges(F.col("leaf"), level)
    return summary.select("day", F.lit(level).cast("int").alias("level"), "leaf",
                          lower.alias("lower"), upper.alias("upper"), "n", "total")


def like_payload_summary(spark: SparkSession, root: str, level: int = 0) -> DataFrame:
    """Whole-feed like-count leaves with the summed repost counts as payload."""
    summary = qt.range_summary(_likes(spark, root), "like_count", [], level, payload="repost_count")
    lower, upper = qt.edges(F.col("leaf"), level)
    return summary.select("leaf", lower.alias("lower"), upper.alias("upper"), "n", "payload")


def text_payload_summary(spark: SparkSession, root: str, level: int = 0, payload: str = "source", joined: bool = False) -> DataFrame:
    """Like-count leaves with a string payload: the rows' ``payload`` strings in value order.

    The concatenation is kept in run-length form, one ``(value, text,
    repeat)`` entry per distinct value and string in ascending order, so a
    leaf holding most rows stays as small as its distinct strings; expand
    the runs to get the concatenated string.  With ``joined`` the payload is
    that string.  Null strings add nothing.
    """
    rows = _likes(spark, root).select("like_count", F.col(payload).alias("_text"))
    lower, upper = qt.edges(F.col("leaf"), level)
    if joined:
        strings = joined_in_order(rows.withColumn("leaf", qt.leaf_of(F.col("like_count"), level)), ["leaf"], ["like_count", "_text"], "_text")
        return strings.select("leaf", lower.alias("lower"), upper.alias("upper"), "n", F.coalesce("joined", F.lit("")).alias("payload"))
    runs = rows.groupBy(qt.leaf_of(F.col("like_count"), level).alias("leaf"), "like_count", "_text").agg(
        F.count("*").cast("long").alias("repeat"))
    entry = F.struct(F.col("like_count").alias("value"), F.col("_text").alias("text"), "repeat")
    summary = runs.groupBy("leaf").agg(
        F.sum("repeat").cast("long").alias("n"),
        F.array_sort(F.collect_list(F.when(F.col("_text").isNotNull(), entry))).alias("payload"))
    return summary.select("leaf", lower.alias("lower"), upper.alias("upper"), "n", "payload")


# Reference SQL: the texts of two ranges of like counts, joined in value and text order.
LIKE_RANGE_TEXTS_SQL = """
SELECT range_lower, range_upper, count(like_count) AS n, coalesce(string_agg(text, '' ORDER BY like_count, text), '') AS payload
FROM (VALUES (1000::BIGINT, 100000::BIGINT), (100000, 4611686018427387904)) AS ranges(range_lower, range_upper)
LEFT JOIN feed_posts ON like_count >= range_lower AND like_count < range_upper
GROUP BY range_lower, range_upper
"""


def like_range_texts(spark: SparkSession, root: str, ranges: Sequence[tuple[int, int]] = DEFAULT_RANGES[-2:]) -> DataFrame:
    """For each range ``[a, b)`` of like counts, its rows' number and their texts as one string in value order."""
    wanted = spark.createDataFrame(list(dict.fromkeys(ranges)), "range_lower long, range_upper long")
    lists = F.array(*(F.struct(F.lit(a).cast("long").alias("range_lower"), F.lit(b).cast("long").alias("range_upper")) for a, b in ranges))
    held = F.filter(F.array_distinct(lists), lambda r: (F.col("like_count") >= r.range_lower) & (F.col("like_count") < r.range_upper))
    rows = feed(spark, root).select(F.explode(held).alias("_"), "like_count", "text").select("_.*", "like_count", "text")
    by = ["range_lower", "range_upper"]
    return wanted.join(joined_in_order(rows, by, ["like_count", "text"], "text"), by, "left").select(
        *by, F.coalesce("n", F.lit(0)).cast("long").alias("n"), F.coalesce("joined", F.lit("")).alias("payload"))


def summary_extent(spark: SparkSession, root: str, level: int = 0) -> DataFrame:
    """Per day: value count and the smallest dyadic interval covering all like counts."""
    return qt.extent(_daily(spark, root, level), ["day"], level).select("day", "count", "lower", "upper")


def summary_halves(spark: SparkSession, root: str, level: int = 0) -> DataFrame:
    """Per day: counts and totals in the lower and upper half of the extent."""
    return qt.halves(_daily(spark, root, level), ["day"], level).select("day", "half", "lower", "upper", "n", "total")


def summary_coarsen(spark: SparkSession, root: str, level: int = 0, levels: int = 4) -> DataFrame:
    """The daily summary merged ``levels`` levels upward."""
    coarse = qt.coarsen(_daily(spark, root, level), ["day"], levels)
    new_level = level + levels
    lower, upper = qt.edges(F.col("leaf"), new_level)
    return coarse.select("day", F.lit(new_level).cast("int").alias("level"), "leaf",
                         lower.alias("lower"), upper.alias("upper"), "n", "total")


def quantile_bounds(spark: SparkSession, root: str, level: int = 0) -> DataFrame:
    """Per day and quartile: the leaf interval holding it."""
    return qt.quantile_bounds(_daily(spark, root, level), ["day"], level).select("day", "p", "lower", "upper")


def range_bounds(spark: SparkSession, root: str, level: int = 4,
                 ranges: Sequence[tuple[int, int]] = DEFAULT_RANGES) -> DataFrame:
    """Bounds on the count and repost total of rows whose like count lies in each range."""
    summary = qt.range_summary(_likes(spark, root), "like_count", [], level, payload="repost_count")
    out = qt.range_bounds(summary, ranges, level)
    return out.select("range_lower", "range_upper", F.col("n_lower").alias("count_lower"),
                      F.col("n_upper").alias("count_upper"), "payload_lower", "payload_upper")


def quantile_points(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Per day, approximate quartile values with rank error at most N / accuracy."""
    ps = list(qt.QUARTILES)
    agg = _likes(spark, root).groupBy("day").agg(
        F.percentile_approx("like_count", ps, accuracy).alias("_v"))
    return agg.select("day", F.posexplode("_v").alias("_i", "value")).select(
        "day", F.element_at(F.array(*[F.lit(p) for p in ps]), F.col("_i") + 1).alias("p"),
        F.col("value").cast("long"))


def follower_count_quantiles(spark: SparkSession, root: str, level: int = 0) -> DataFrame:
    """Quartile intervals of authors' follower counts per profile language."""
    users = feed(spark, root).where(F.col("user.id").isNotNull() & F.col("user.followers_count").isNotNull())
    # Largest count first; on ties the smallest language, a null one last.
    best = users.groupBy(F.col("user.id").alias("user_id")).agg(F.min(F.struct(
        (-F.col("user.followers_count")).alias("neg"), F.col("user.lang").isNull().alias("_null"),
        F.col("user.lang").alias("lang"))).alias("_b"))
    authors = best.select(F.col("_b.lang").alias("lang"), (-F.col("_b.neg")).alias("followers"))
    summary = qt.range_summary(authors, "followers", ["lang"], level)
    bounds = qt.quantile_bounds(summary, ["lang"], level)
    return bounds.select("lang", "p", F.col("n_values").alias("n_authors"), "lower", "upper")


def range_summary_rollup(spark: SparkSession, root: str, level: int = 0) -> DataFrame:
    """Hourly like-count summaries merged into days and the whole feed, without rereading rows."""
    hourly = qt.range_summary(_likes(spark, root), "like_count", ["hour"], level)
    day = F.timestamp_micros(F.unix_micros("hour") - F.pmod(F.unix_micros("hour"), F.lit(86_400_000_000)))
    daily = qt.merge(hourly.withColumn("period", day), ["period"])
    overall = qt.merge(daily, []).withColumn("period", F.lit(None).cast("timestamp"))
    return daily.select(F.lit("day").alias("scope"), "period", "leaf", "n", "total").unionByName(
        overall.select(F.lit("all").alias("scope"), "period", "leaf", "n", "total"))


def like_quantile_report(spark: SparkSession, root: str, level: int = 0, out: str | None = "checkpoint") -> DataFrame:
    """One row per day: count, extent, half counts and quartile intervals of like counts."""
    summary = _daily(spark, root, level)
    ext = qt.extent(summary, ["day"], level)
    halves = qt.halves(summary, ["day"], level).groupBy("day").agg(
        F.sum(F.when(F.col("half") == "lower", F.col("n"))).cast("long").alias("lower_half_n"),
        F.sum(F.when(F.col("half") == "upper", F.col("n"))).cast("long").alias("upper_half_n"))
    bounds = qt.quantile_bounds(summary, ["day"], level).groupBy("day").pivot("p", list(qt.QUARTILES)).agg(
        F.first("lower").alias("lower"), F.first("upper").alias("upper"))
    names = {0.25: "q25", 0.5: "q50", 0.75: "q75"}
    cols = []
    for p, tag in names.items():
        cols += [F.col(f"`{p}_lower`").alias(f"{tag}_lower"), F.col(f"`{p}_upper`").alias(f"{tag}_upper")]
    report = ext.join(halves, "day").join(bounds, "day").select(
        "day", "count", F.col("lower").alias("ext_lower"), F.col("upper").alias("ext_upper"),
        "lower_half_n", "upper_half_n", *cols)
    return save_report(report, resolve_out(spark, out, "like_quantile_report")) if out else report
