"""A seeded, portable family of hash functions.

Each key is digested once with MD5 over ``"<seed>:<key>"``; hex digits 1-7
and 8-14 of the digest give two 28-bit numbers ``u`` and ``v``.  Hash ``i``
of the family is the Carter-Wegman form

    h_i = (a_i * u + b_i * v + c_i) mod P,   P = 2^31 - 1,

whose coefficients are the first three 8-digit hex groups of
MD5(``"<seed>#<i>"``) taken modulo P.  The family is pairwise independent
over (u, v), every intermediate stays below 2^61 (no long overflow), and
any engine with MD5 and 64-bit integers can recompute it, which is what lets
sketches built here be checked in plain SQL.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MERSENNE_PRIME = 2**31 - 1


@lru_cache(maxsize=64)
def hash_coefficients(seed: int, count: int) -> tuple[tuple[int, int, int], ...]:
    """The (a_i, b_i, c_i) of hashes 0 .. count-1 for ``seed``."""
    out = []
    for i in range(count):
        digest = hashlib.md5(f"{seed}#{i}".encode()).hexdigest()
        out.append(tuple(int(digest[k * 8:(k + 1) * 8], 16) % MERSENNE_PRIME for k in range(3)))
    return tuple(out)


def key_digest_parts(key: Column, seed: int) -> tuple[Column, Column]:
    """(u, v): two 28-bit numbers from MD5 of ``"<seed>:<key as string>"``."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    u = F.conv(F.substring(digest, 1, 7), 16, 10).cast("long")
    v = F.conv(F.substring(digest, 8, 7), 16, 10).cast("long")
    return u, v


def hash_family(u: Column, v: Column, seed: int, count: int) -> Column:
    """array<long> of the ``count`` hash values of a key digested to (u, v).

    The array is built from one expression per hash, so ``u`` and ``v`` are
    referenced many times and the optimizer keeps the digest in a separate
    projection: each key is digested once, not once per hash.
    """
    prime = F.lit(MERSENNE_PRIME)
    return F.array(
        *[
            F.pmod(F.lit(a) * u + F.lit(b) * v + F.lit(c), prime)
            for a, b, c in hash_coefficients(seed, count)
        ]
    )


def key_hashes(key: Column, seed: int, count: int) -> Column:
    """array<long> of the ``count`` hash values of ``key``.

    Prefer ``with_key_hashes`` on a DataFrame: it digests each row once.
    """
    u, v = key_digest_parts(key, seed)
    return hash_family(u, v, seed, count)


def with_key_hashes(df: DataFrame, key: str, seed: int, count: int, name: str = "_hashes") -> DataFrame:
    """Add ``name``: the ``count`` hash values of column ``key``, digesting each row once."""
    u, v = key_digest_parts(F.col(key), seed)
    digested = df.withColumn("_u", u).withColumn("_v", v)
    return digested.withColumn(name, hash_family(F.col("_u"), F.col("_v"), seed, count)).drop("_u", "_v")


def python_key_hashes(key, seed: int, count: int) -> list[int]:
    """The same family evaluated in Python, for small checks."""
    digest = hashlib.md5(f"{seed}:{key}".encode()).hexdigest()
    u, v = int(digest[0:7], 16), int(digest[7:14], 16)
    return [(a * u + b * v + c) % MERSENNE_PRIME for a, b, c in hash_coefficients(seed, count)]
