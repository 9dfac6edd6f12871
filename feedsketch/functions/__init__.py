"""Column expressions shared by the jobs."""

from feedsketch.functions.hashing import (
    MERSENNE_PRIME,
    hash_coefficients,
    hash_family,
    key_digest_parts,
)
from feedsketch.functions.text import hashtags, is_hashtag, tokens
from feedsketch.functions.time import day_of, floor_time, hour_of

__all__ = [
    "MERSENNE_PRIME",
    "day_of",
    "floor_time",
    "hash_coefficients",
    "hash_family",
    "hashtags",
    "hour_of",
    "is_hashtag",
    "key_digest_parts",
    "tokens",
]
