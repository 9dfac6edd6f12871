"""Tokenising post text.

Posts are split at the space character (U+0020) only, as a plain
``String.split(" ")`` on the JVM does: trailing empty tokens are dropped,
leading and inner empty tokens (from leading or doubled spaces) are kept,
text made only of spaces has no tokens, and empty text is one empty token.
Tabs, newlines, punctuation and case stay inside tokens, so a ``#tag`` right
after a newline is not a hashtag token.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tokens(text: Column | str) -> Column:
    """array<string> of the space-split tokens of ``text``; null for null text."""
    t = F.col(text) if isinstance(text, str) else text
    # rtrim removes only U+0020, which is exactly the set of trailing empty
    # tokens a split would drop.
    trimmed = F.rtrim(t)
    return (
        F.when(t.isNull(), F.lit(None).cast("array<string>"))
        .when(t == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " "))
    )


def is_hashtag(token: Column) -> Column:
    """A hashtag is a token whose first character is '#', kept as written."""
    return token.startswith("#")


def hashtags(text: Column | str) -> Column:
    """array<string> of the hashtag tokens of ``text`` (repeats kept)."""
    return F.filter(tokens(text), lambda tok: tok.startswith("#"))
