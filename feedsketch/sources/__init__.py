"""Readers for the feed and its side tables, always with declared schemas."""

from feedsketch.sources.feed import (
    FEED_SCHEMA,
    FOLLOWS_SCHEMA,
    POST_DELETIONS_SCHEMA,
    UNFOLLOWS_SCHEMA,
    WATCH_ACCOUNTS_SCHEMA,
    WATCH_WORDS_SCHEMA,
    SchemaMismatchError,
    flat_posts,
    read_feed,
    read_feed_stream,
    read_follows,
    read_post_deletions,
    read_table,
    read_unfollows,
    read_watch_accounts,
    read_watch_words,
    table_path,
)

__all__ = [
    "FEED_SCHEMA",
    "FOLLOWS_SCHEMA",
    "POST_DELETIONS_SCHEMA",
    "UNFOLLOWS_SCHEMA",
    "WATCH_ACCOUNTS_SCHEMA",
    "WATCH_WORDS_SCHEMA",
    "SchemaMismatchError",
    "flat_posts",
    "read_feed",
    "read_feed_stream",
    "read_follows",
    "read_post_deletions",
    "read_table",
    "read_unfollows",
    "read_watch_accounts",
    "read_watch_words",
    "table_path",
]
