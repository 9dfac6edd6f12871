"""The follow graph as it changes: audiences over time, influence, and whom to follow next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedsketch.functions.time import day_of
from feedsketch.operators.similarity import exact_similar_pairs
from feedsketch.plans.common import follows, unfollows
from feedsketch.session import stored

# Reference SQL: accounts gained, lost and held per followed account and month.
AUDIENCE_HISTORY_SQL = """
WITH events AS (
  SELECT follower_id, followee_id, epoch_us(followed_at) AS t, 0 AS gone FROM follows
  UNION SELECT follower_id, followee_id, epoch_us(unfollowed_at), 1 FROM unfollows),
months AS (SELECT *, CAST(date_trunc('month', make_timestamp(t)) AS DATE) AS month FROM events),
ends AS (SELECT follower_id, followee_id, month, 1 - gone AS held FROM months
         QUALIFY row_number() OVER (PARTITION BY follower_id, followee_id, month ORDER BY t DESC, gone DESC) = 1),
changes AS (SELECT followee_id, month, held - lag(held, 1, 0) OVER (
              PARTITION BY follower_id, followee_id ORDER BY month NULLS FIRST) AS change FROM ends),
sums AS (SELECT followee_id, month, count(*) FILTER (change = 1) AS gained, count(*) FILTER (change = -1) AS lost
         FROM changes WHERE change <> 0 GROUP BY ALL)
SELECT *, CAST(sum(gained - lost) OVER (PARTITION BY followee_id ORDER BY month NULLS FIRST) AS BIGINT) AS followers FROM sums
"""


def follow_events(spark: SparkSession, root: str) -> DataFrame:
    """``follower_id, followee_id, event``: events of a pair sort by time, unknown times first, and unfollows last among equals."""
    def events(df: DataFrame, at: str, gone: bool) -> DataFrame:
        return df.select("follower_id", "followee_id", F.struct(F.col(at).alias("at"), F.lit(gone).alias("gone")).alias("event"))

    return events(follows(spark, root), "followed_at", False).union(events(unfollows(spark, root), "unfollowed_at", True))


def _following(events: DataFrame) -> DataFrame:
    """``follower_id, followee_id`` of the pairs whose latest event is a follow."""
    latest = events.groupBy("follower_id", "followee_id").agg(F.max("event").alias("event"))
    return latest.where("not event.gone").select("follower_id", "followee_id")


def audience_history(spark: SparkSession, root: str) -> DataFrame:
    """Per account and month (UTC): followers gained and lost, and how many follow it at the month's end.

    Follows without a time come before the first month, in a period whose
    month is null.  Who leaves and returns within a month is neither gained nor lost.
    """
    month = F.trunc(day_of("event.at"), "month").alias("month")
    ends = follow_events(spark, root).groupBy("follower_id", "followee_id", month).agg(F.max("event").alias("event"))
    held = F.when(F.col("event.gone"), 0).otherwise(1)
    before = F.lag(held, 1, 0).over(Window.partitionBy("follower_id", "followee_id").orderBy(F.col("month").asc_nulls_first()))
    changes = ends.select("followee_id", "month", (held - before).alias("change")).where("change <> 0")
    months = changes.groupBy("followee_id", "month").agg(F.count_if(F.col("change") > 0).alias("gained"), F.count_if(F.col("change") < 0).alias("lost"))
    so_far = Window.partitionBy("followee_id").orderBy(F.col("month").asc_nulls_first())
    return months.withColumn("followers", F.sum(F.col("gained") - F.col("lost")).over(so_far))


def account_influence(spark: SparkSession, root: str, damping: float = 0.85, tolerance: float = 2e-7) -> DataFrame:
    """Each account's followers, followees and PageRank in the follow graph after all unfollows.

    Accounts that follow nobody give their influence to all accounts alike.
    That adds the same amount to each, so it is left out of the rounds and
    made up for by scaling the sum to 1 at the end.

    Every account starts from 1 and only rises.  Once no account rises by more
    than ``tolerance`` in a round, none is further from its final value than
    that share of it: what is still to come is at most ``tolerance`` times
    what all rounds together have given.

    There is a value for each account, too many to broadcast in every round,
    so they are merge-joined.
    """
    edges = _following(follow_events(spark, root)).where("follower_id <> followee_id")
    ends = edges.select(F.col("follower_id").alias("account_id"), F.lit(0).alias("in"), F.lit(1).alias("out")).union(
        edges.select("followee_id", F.lit(1), F.lit(0)))
    accounts = stored(ends.groupBy("account_id").agg(F.sum("in").alias("followers"), F.sum("out").alias("followees")), "accounts")
    edges = stored(edges, "follow-edges")
    values = accounts.select("account_id", "followees", F.lit(1.0).alias("value"), F.lit(1.0).alias("rise"))
    rise = 1.0
    while rise > tolerance:
        # What rose in the last round is passed on; the values are its sum.
        given = edges.join(values.where("followees > 0").select(F.col("account_id").alias("follower_id"), (F.col("rise") / F.col("followees")).alias("part")).hint("merge"), "follower_id")
        given = given.groupBy(F.col("followee_id").alias("account_id")).agg((damping * F.sum("part")).alias("new"))
        new = F.coalesce("new", F.lit(0.0))
        values = stored(values.join(given.hint("merge"), "account_id", "left").select("account_id", "followees", (F.col("value") + new).alias("value"), new.alias("rise")), "influence")
        rise = values.agg(F.max("rise")).first()[0] or 0.0
    whole = values.agg(F.sum("value")).first()[0]
    return accounts.join(values.select("account_id", "value").hint("merge"), "account_id").select(
        "account_id", "followers", "followees", (F.col("value") / F.lit(whole)).alias("influence"))


def follow_suggestions(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """Accounts whose audience resembles that of an account the user follows, and which the user never followed or left.

    Accounts with equal audiences are compared as one: who follows one of
    them follows all, so none of them is ever suggested because of another.
    """
    events = follow_events(spark, root)
    now = stored(_following(events), "follows-now")
    member = F.col("follower_id")
    audience = [F.count("*").alias("_n"), F.bit_xor(F.xxhash64(member)).alias("_x"), F.bit_xor(F.xxhash64(member, F.lit(1))).alias("_y")]
    accounts = now.groupBy("followee_id").agg(*audience)
    firsts = accounts.groupBy("_n", "_x", "_y").agg(F.min("followee_id").alias("first"))
    accounts = stored(accounts.join(firsts, ["_n", "_x", "_y"]).select("followee_id", "first"), "equal-audiences")

    sets = stored(now.join(accounts.where("followee_id = first"), "followee_id").select(F.col("first").alias("set_id"), member.alias("element")), "audiences")
    pairs = stored(exact_similar_pairs(sets, threshold).select("a", "b", "jaccard"), "similar-audiences")
    pairs = pairs.union(pairs.select("b", "a", "jaccard"))
    found = pairs.join(sets.select(F.col("set_id").alias("a"), F.col("element").alias("account_id")), "a")
    best = found.groupBy("account_id", "b").agg(F.max(F.struct("jaccard", -F.col("a"))).alias("best"))
    suggested = best.join(accounts.select(F.col("first").alias("b"), F.col("followee_id").alias("suggested_id")), "b")
    known = events.select(F.col("follower_id").alias("account_id"), F.col("followee_id").alias("suggested_id"))
    return suggested.where("account_id <> suggested_id").join(known, ["account_id", "suggested_id"], "left_anti").select(
        "account_id", "suggested_id", F.col("best.jaccard").alias("similarity"), (-F.col("best")["col2"]).alias("because_of"))
