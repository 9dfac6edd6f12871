"""Near-duplicate groups by an inverted index on MinHash signature coordinates.

A document is the set of its word shingles.  Documents with equal sets are one
node.  Two nodes as similar as asked agree in most coordinates of their
signatures, so each node is posted under its rarest coordinate values only:
as many as make sure that a similar pair meets in one list.  The frequent
values are skipped, and values no other node has need no list.

Within a list every node is compared with one leader, not with every other
node, and what links them is merged.  Where a list still holds several groups, the
links between them are looked for: in a short list pair by pair, in a long one
by posting its nodes again, now under their rarest shingles, which no similar
pair escapes.  Parity bits of the shingle sets, which bound their difference
from below, turn most of these pairs away within the join.  All links are
confirmed on the full shingle sets.

Every table here grows with the corpus, so all joins are merge joins: files
are much smaller than their rows in memory, and a table that looks small
enough to broadcast may not fit into the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import accumulate
from math import comb

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedsketch.llm.tables import map_rows, stored
from feedsketch.operators.similarity import connected_components

COORDINATES = 32
#: Lists up to this length are searched pair by pair.
SHORT_LIST = 64
#: 64-bit words of parity bits for each set.
PARITY_WORDS = 8
_random = np.random.default_rng(7)
FACTORS = _random.integers(1, 1 << 63, COORDINATES, dtype="u8") | np.uint64(1)
SHIFTS = _random.integers(0, 1 << 63, COORDINATES, dtype="u8")


def least_matches(similarity: float, missed: float = 1e-6) -> int:
    """How many coordinates a pair of that similarity has in common, but for a share ``missed`` of such pairs."""
    chances = (comb(COORDINATES, n) * similarity ** n * (1 - similarity) ** (COORDINATES - n) for n in range(COORDINATES + 1))
    return max(1, sum(total <= missed for total in accumulate(chances)))


def shingles(text: str | None, size: int) -> np.ndarray:
    """The sorted 64-bit hashes of a text's distinct shingles of ``size`` words.

    Words stand between ASCII whitespace, A-Z in lower case.  Fewer words are
    one shingle together; without words there is none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, "u8")
    size = min(size, len(words))
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), "u8", len(words))
    mixed = np.full(len(words) - size + 1, size, "u8")
    for i in range(size):
        mixed = (mixed ^ codes[i:len(codes) - size + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def signature(found: np.ndarray) -> np.ndarray:
    """The smallest value of each coordinate's hash function over a set."""
    parts = [((found[i:i + 20_000, None] * FACTORS + SHIFTS) >> np.uint64(32)).min(axis=0) for i in range(0, len(found), 20_000)]
    return np.min(parts, axis=0).astype("u4").view("i4")


def parity(found: np.ndarray) -> np.ndarray:
    """Whether an odd number of a set's values falls to each bit.  Two sets differ in at least as many values as bits."""
    bits = PARITY_WORDS * 64
    counts = np.bincount((found >> np.uint64(40)).astype("i8") % bits, minlength=bits)
    return np.packbits((counts & 1).astype("u1")).view("i8")


def rarest(tokens: DataFrame, token: list[str], allowed: Column) -> DataFrame:
    """``node`` and token columns: the ``allowed`` rarest tokens of each node, without those of one node only.

    ``tokens`` has a row for each node and token, and the node's number of
    tokens as ``size``, on which ``allowed`` may depend.
    """
    shared = tokens.groupBy(*token).agg(F.count("*").alias("_n")).where("_n > 1")
    place = Window.partitionBy("node").orderBy("_n", *token)
    own = Window.partitionBy("node")
    found = tokens.join(shared.hint("merge"), token).withColumn("_alone", F.col("size") - F.count("*").over(own))
    found = found.withColumn("_place", F.row_number().over(place) + F.col("_alone"))
    return found.where(F.col("_place") <= allowed).select("node", *token)


def linked(pairs: DataFrame, texts: DataFrame, size: int, share: tuple[int, int]) -> DataFrame:
    """The pairs ``src, dst`` whose full shingle sets are at least ``share`` similar."""
    def confirmed(source: Iterator[tuple]) -> Iterator[tuple]:
        last, right = None, np.zeros(0, "u8")
        for src, dst, text, other in source:
            if dst != last:
                last, right = dst, shingles(other, size)
            left = shingles(text, size)
            both = len(np.intersect1d(left, right, assume_unique=True))
            if both * share[1] >= share[0] * (len(left) + len(right) - both):
                yield src, dst

    found = pairs.join(texts.select(F.col("node").alias("src"), "text").hint("merge"), "src")
    found = found.join(texts.select(F.col("node").alias("dst"), F.col("text").alias("other")).hint("merge"), "dst")
    return map_rows(found.select("src", "dst", "text", "other"), confirmed, "src long, dst long", batch=20000)


def near_duplicates(docs: DataFrame, size: int = 5, share: tuple[int, int] = (4, 5)) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of every row of ``docs``.

    Documents are linked if their sets of ``size``-word shingles are at least
    ``share`` (a fraction) similar; ``component_id`` is the smallest id
    reachable over links, and the document that has it is kept.

    Null texts and texts without words have no shingles and no links.  Rows
    that repeat an id get the smallest group of any of their texts.  Rows
    without an id stay by themselves and are kept.  Other columns are ignored.
    """
    def sets(source: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in source:
            found = shingles(text, size)
            yield (doc_id, len(found), xxhash.xxh3_128_digest(found.tobytes()), signature(found), parity(found)) if len(found) else (doc_id, 0, None, None, None)

    least = least_matches(share[0] / share[1])
    rows = stored(map_rows(docs.select("doc_id", "text"), sets,
                           "doc_id long, n_shingles long, content binary, signature array<int>, parity array<long>", batch=5000), "shingle-sets")
    known = rows.where("doc_id is not null and content is not null")
    nodes = known.groupBy("content").agg(F.min("doc_id").alias("node"), *(F.any_value(c).alias(c) for c in ("signature", "parity", "n_shingles")))
    nodes = stored(nodes, "shingle-nodes")

    tokens = nodes.select("node", F.lit(COORDINATES).alias("size"), F.posexplode("signature").alias("coordinate", "value"))
    posted = stored(rarest(tokens, ["coordinate", "value"], F.lit(COORDINATES - least + 1)), "posted-coordinates")
    posted_lists = posted.groupBy("coordinate", "value")
    leaders = posted_lists.agg(F.min("node").alias("dst"), F.count("*").alias("_n")).where("_n > 1").drop("_n")
    pairs = posted.join(leaders.hint("merge"), ["coordinate", "value"]).where("node <> dst").select(F.col("node").alias("src"), "dst").distinct()

    def of(column: str) -> DataFrame:
        return nodes.select(F.col("node").alias(column), F.col("signature").alias(f"_{column}")).hint("merge")

    matches = F.expr("aggregate(zip_with(_src, _dst, (a, b) -> if(a = b, 1, 0)), 0, (n, x) -> n + x)")

    def agreeing(found: DataFrame) -> DataFrame:
        return found.join(of("src"), "src").join(of("dst"), "dst").where(matches >= least).select("src", "dst")

    def of_like_size(found: DataFrame) -> DataFrame:
        """The pairs whose sizes allow them to be similar; only these need their signatures."""
        for column in ("src", "dst"):
            found = found.join(nodes.select(F.col("node").alias(column), F.col("n_shingles").alias(f"_{column}")).hint("merge"), column)
        return found.where(F.least("_src", "_dst") * share[1] >= F.greatest("_src", "_dst") * share[0]).select("src", "dst").distinct()

    pairs = stored(agreeing(of_like_size(pairs)), "leader-pairs")

    def texts_of(*wanted: DataFrame) -> DataFrame:
        """The texts of some nodes: few are compared in full, and only theirs are sent from one step to the next."""
        chosen = reduce(DataFrame.union, wanted).toDF("node").distinct()
        return stored(docs.select(F.col("doc_id").alias("node"), "text").join(chosen.hint("merge"), "node"), "candidate-texts")

    wanted = posted.select("node").distinct()
    links = stored(linked(pairs, texts_of(pairs.select("src"), pairs.select("dst")), size, share), "leader-links")
    groups = connected_components(wanted, links)

    def across(posts: DataFrame, token: list[str]) -> DataFrame:
        """The pairs of nodes under one token that belong to different groups, but for those whose parity bits differ too much."""
        left, right = (posts.select(F.col("node").alias(node), F.struct("label", "parity", "n_shingles").alias(f"_{node}"), *token) for node in ("src", "dst"))
        differing = " + ".join(f"bit_count(_src.parity[{i}] ^ _dst.parity[{i}])" for i in range(PARITY_WORDS))
        near = f"({differing}) * {share[1] + share[0]} <= (_src.n_shingles + _dst.n_shingles) * {share[1] - share[0]}"
        return left.join(right.hint("merge"), token).where(f"src < dst and _src.label <> _dst.label and {near}").select("src", "dst").distinct()

    coordinate = ["coordinate", "value"]
    groups = groups.join(nodes.select("node", "parity", "n_shingles").hint("merge"), "node")
    grouped = posted.join(groups.hint("merge"), "node")
    mixed = grouped.groupBy(*coordinate).agg(F.min("label").alias("_a"), F.max("label").alias("_b"), F.count("*").alias("_n"))
    grouped = stored(grouped.join(mixed.where("_a <> _b").select(*coordinate, "_n").hint("merge"), coordinate), "mixed-lists")
    short = stored(agreeing(across(grouped.where(F.col("_n") <= SHORT_LIST), coordinate)), "short-list-pairs")
    rest = grouped.where(F.col("_n") > SHORT_LIST).select("node", "label", "parity", "n_shingles").distinct()

    def exploded(source: Iterator[tuple]) -> Iterator[tuple]:
        for node, text in source:
            found = shingles(text, size)
            yield from ((node, len(found), s) for s in found.view("i8").tolist())

    texts = texts_of(rest.select("node"), short.select("src"), short.select("dst"))
    again = map_rows(texts.join(rest.select("node").hint("merge"), "node").select("node", "text"), exploded, "node long, size long, shingle long", batch=50000)
    allowed = F.col("size") - F.ceil(F.col("size") * share[0] / share[1]) + 1
    again = stored(rarest(stored(again, "rest-shingles"), ["shingle"], allowed).join(rest.hint("merge"), "node"), "posted-shingles")
    more = stored(linked(short.union(across(again, ["shingle"])).distinct(), texts, size, share), "further-links")

    groups = connected_components(wanted, links.unionByName(more))
    # Equal sets share a node; the texts of a repeated id may have several.
    same = known.join(nodes.select("content", "node").hint("merge"), "content").select("doc_id", "node")
    labelled = same.join(groups.hint("merge"), "node", "left").select("doc_id", F.coalesce("label", "node").alias("component_id"))
    labelled = labelled.groupBy("doc_id").agg(F.min("component_id").alias("component_id"))
    return rows.join(labelled.hint("merge"), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)).alias("kept"))
