"""Helpers for tests: building small feeds and comparing with reference SQL."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

from feedsketch.sources import FEED_SCHEMA

EPOCH = dt.datetime(2024, 1, 1, 0, 0, 0)


def at(second: float) -> dt.datetime:
    return EPOCH + dt.timedelta(seconds=second)


def feed_rows(spark, rows):
    """A feed DataFrame from (post_id, second, user_id, text[, like_count, repost_count]) tuples."""
    full = []
    for r in rows:
        post_id, second, user_id, text = r[:4]
        likes = r[4] if len(r) > 4 else 0
        reposts = r[5] if len(r) > 5 else 0
        user = (user_id, None, None, None, None)
        full.append((post_id, at(second), at(second), user, text, None, None, None, None, likes, reposts))
    return spark.createDataFrame(full, FEED_SCHEMA)


def write_feed(spark, rows, folder):
    feed_rows(spark, rows).coalesce(1).write.mode("overwrite").parquet(f"{folder}/feed_posts.parquet")


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def sql_rows(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ["feed_posts", "follows", "unfollows", "post_deletions", "watch_words", "watch_accounts"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=repr)
