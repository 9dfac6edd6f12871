"""Similarity join on word n-grams by signature trees.

A document is the set of its word shingles; documents with equal sets are one
node.  The shingles of a set fall into parts by hash, one part more than two
similar sets can differ in, so such sets have a part in common and meet in one
family.  A family is searched by a signature tree: its sets, ordered by size,
are the leaves, and each node above holds the OR of their bitmaps and the
range of their sizes.  Walking the tree against itself, pairs of nodes whose
bitmaps can't share enough are left out together with all sets below them, and
so are those already known to be connected.  What remains is confirmed on the
shingles.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from math import exp

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsketch.llm.near_dedup import shingles
from feedsketch.llm.tables import map_rows, stored
from feedsketch.operators.similarity import connected_components

FANOUT = 32
#: Shingles searched by one tree.  Larger families are cut, and every two cuts searched together.
TREE_SHINGLES = 500_000
#: 64-bit words of a bitmap at most; a fuller bitmap only prunes less.
MOST_WORDS = 4096
ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray, salt: int) -> np.ndarray:
    """Other 64-bit hashes of hashes, one function for each ``salt``."""
    values = (values ^ np.uint64(salt * 0xBF58476D1CE4E5B9 & (1 << 64) - 1)) * ODD
    values = (values ^ (values >> np.uint64(32))) * ODD
    return values ^ (values >> np.uint64(29))


class PartKeys:
    """The keys under which sets at least ``share`` similar meet.

    Sizes fall into classes.  A set is cut as its own class asks, and as the
    next one does if that holds similar sets.
    """

    def __init__(self, share: tuple[int, int]):
        self.share, (near, whole) = share, share
        if 4 * near < 3 * whole:
            raise ValueError(f"sets {near}/{whole} similar differ in too much to have parts in common; ask for 3/4 at least")
        # Up to this size only equal sets are similar.
        self.bounds = [-(-(whole + near) // (2 * (whole - near))) - 1]
        while self.bounds[-1] < 1 << 40:
            self.bounds.append(max(self.bounds[-1] + 1, self.bounds[-1] * 5 // 4))

    def of(self, found: np.ndarray) -> list[int]:
        near, whole = self.share
        own, last = (bisect_left(self.bounds, size) for size in (len(found), len(found) * whole // near))
        return [key for c in range(max(own, 1), last + 1) for key in self._cut(found, c)]

    def _cut(self, found: np.ndarray, size_class: int) -> Iterator[int]:
        near, whole = self.share
        apart = 2 * self.bounds[size_class] * (whole - near) // (whole + near)
        # The parts that the smallest sets of this cut may well leave empty.
        spare = 1 + int(3 * apart * exp(-self.bounds[size_class - 1] * near / (whole * apart)))
        parts, salt, empty = apart + 1 + spare, 0, spare + 1
        # Similar sets share more than ``spare`` parts.  Only if all of those are empty
        # do they need another cut, and then both sets know.
        while empty > spare:
            hashes = mixed(found, size_class << 20 | salt)
            place = (hashes >> np.uint64(33)).astype("i8") % parts
            sums = np.zeros(parts, "u8")
            np.add.at(sums, place, hashes)
            filled = np.flatnonzero(np.bincount(place, minlength=parts))
            yield from mixed(sums[filled] ^ filled.astype("u8"), size_class << 20 | salt).view("i8").tolist()
            salt, empty = salt + 1, parts - len(filled)


class SignatureTree:
    """Sets of sorted shingle hashes under nodes that bound what two of them can share.

    ``labels`` tells which sets are connected; sets with one label needn't be compared.
    """

    def __init__(self, sets: list[np.ndarray], labels: np.ndarray, share: tuple[int, int]):
        order = sorted(range(len(sets)), key=lambda i: (len(sets[i]), labels[i], sets[i][0]))
        self.order, self.sets, self.labels, self.share = order, [sets[i] for i in order], labels[order], share
        sizes = np.array([len(s) for s in self.sets])
        words = min(1 << max(2, int(sizes.max() * 16 // 64).bit_length()), MOST_WORDS)
        bits = np.zeros((len(sets), words), "u8")
        for row, found in zip(bits, self.sets):
            np.bitwise_or.at(row, (found >> np.uint64(6)).astype("i8") % words, np.uint64(1) << (found & np.uint64(63)))
        # Shingles that share a bit with another of their set.
        hidden = sizes - np.bitwise_count(bits).sum(axis=1, dtype="i8")
        self.levels = [(bits, sizes, sizes, hidden)]
        while len(self.levels[-1][0]) > 1:
            bits, least, most, hidden = self.levels[-1]
            starts = np.arange(0, len(bits), FANOUT)
            self.levels.append((np.bitwise_or.reduceat(bits, starts), np.minimum.reduceat(least, starts),
                                np.maximum.reduceat(most, starts), np.maximum.reduceat(hidden, starts)))

    def connect(self) -> np.ndarray:
        """The label of each set, in the order given, once all links are found."""
        if len(self.sets) > 1:
            self._walk(0, 0, len(self.levels) - 1)
        found = np.empty_like(self.labels)
        found[self.order] = self.labels
        return found

    def _connected(self, left: int, right: int, level: int) -> bool:
        width = FANOUT ** level
        first = self.labels[left * width]
        return all((self.labels[n * width:(n + 1) * width] == first).all() for n in (left, right))

    def _walk(self, left: int, right: int, level: int) -> None:
        """Compare the sets below two nodes of a level."""
        if self._connected(left, right, level):
            return
        below, near, whole = level - 1, *self.share
        a, b = (slice(n * FANOUT, (n + 1) * FANOUT) for n in (left, right))
        bits, least, most, hidden = self.levels[below]
        common = np.bitwise_count(bits[a, None] & bits[None, b]).sum(axis=2, dtype="i8") + np.minimum(hidden[a, None], hidden[None, b])
        common = np.minimum(common, np.minimum(most[a, None], most[None, b]))
        possible = common * (whole + near) >= near * (least[a, None] + least[None, b])
        if not below:
            possible &= self.labels[a, None] != self.labels[None, b]
        for i, j in np.argwhere(np.triu(possible) if left == right else possible).tolist():
            i, j = i + a.start, j + b.start
            if below:
                self._walk(i, j, below)
            elif self.labels[i] != self.labels[j] and self._similar(self.sets[i], self.sets[j]):
                old, new = sorted((self.labels[i], self.labels[j]), reverse=True)
                self.labels[self.labels == old] = new

    def _similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        both = len(np.intersect1d(left, right, assume_unique=True))
        return both * self.share[1] >= self.share[0] * (len(left) + len(right) - both)


def searched(sets: DataFrame, keys: list[str], share: tuple[int, int]) -> DataFrame:
    """``node, label`` for the sets of each group of ``keys``: the smallest label that links lead to."""
    def search(group: pa.Table) -> pa.Table:
        found = [np.frombuffer(s, "u8") for s in group["shingles"].to_pylist()]
        labels = SignatureTree(found, group["label"].to_numpy().copy(), share).connect()
        return pa.table({"node": group["node"], "label": labels})

    return sets.select(*keys, "node", "label", "shingles").groupBy(*keys).applyInArrow(search, "node long, label long")


def cut(sets: DataFrame, by: list[str]) -> DataFrame:
    """``sets`` with their ``tree``: as many to each group of ``by`` as its shingles ask for."""
    totals = sets.groupBy(*by).agg(F.ceil(F.sum(F.octet_length("shingles")) / (8 * TREE_SHINGLES)).alias("trees"))
    return sets.join(totals, by).withColumn("tree", F.pmod(F.xxhash64("node"), "trees"))


def joined_families(sets: DataFrame, share: tuple[int, int]) -> DataFrame:
    """``node, label`` of sets (``family, node, shingles``): the smallest node that links lead to.

    A family of one tree is done once that is searched.  Of a larger one, the
    trees' groups are first connected by one set each.  Then the sets
    outside its largest group are compared with all others, two cuts at a time.
    """
    sets = stored(cut(sets.withColumn("label", F.col("node")), ["family"]), "family-sets")
    first = stored(searched(sets, ["family", "tree"], share), "tree-labels")
    large = sets.where("trees > 1").drop("label", "tree", "trees")
    if large.isEmpty():
        return first
    links = first.join(large.select("node"), "node", "left_semi").select(F.col("node").alias("src"), F.col("label").alias("dst"))
    links = stored(links, "large-family-links")
    ones = large.join(links.select(F.col("dst").alias("node")).distinct(), "node").withColumn("label", F.col("node"))
    more = searched(cut(ones, ["family"]), ["family", "tree"], share)
    links = stored(links.unionByName(more.select(F.col("node").alias("src"), F.col("label").alias("dst"))), "large-family-links")
    labels = connected_components(large.select("node"), links)

    large = large.join(labels, "node")
    main = large.groupBy("family", "label").count().groupBy("family").agg(F.max_by("label", F.struct("count", "label")).alias("main"), F.count("*").alias("_n"))
    large = large.join(main.where("_n > 1"), "family").withColumn("rest", F.col("label") != F.col("main"))
    large = stored(cut(large, ["family", "rest"]), "large-family-sets")
    cuts = large.select("family", "rest", "tree").distinct()
    left, right = (cuts.select("family", F.struct("rest", "tree").alias(side)) for side in ("one", "other"))
    pairs = left.join(right, "family").where("one <= other and other.rest").withColumn("pair", F.struct("one", "other"))
    pairs = pairs.select("family", "pair", F.explode(F.array_distinct(F.array("one", "other"))).alias("own"))
    both = large.withColumn("own", F.struct("rest", "tree")).join(pairs, ["family", "own"])
    more = searched(both, ["family", "pair"], share).select(F.col("node").alias("src"), F.col("label").alias("dst"))
    links = stored(links.unionByName(more), "large-family-links")
    return first.join(links.select(F.col("src").alias("node")).distinct(), "node", "left_anti").unionByName(
        connected_components(links.select(F.col("src").alias("node")), links))


def similar_documents(docs: DataFrame, size: int = 5, share: tuple[int, int] = (4, 5)) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row of ``docs``.

    Documents are linked if their sets of ``size``-word shingles are at least
    ``share`` (a fraction, 3/4 at least) similar; ``component_id`` is the
    smallest id reachable over links.

    Null texts and texts without words have no shingles and no links.  Rows
    that repeat an id get the smallest group of any of their texts.  Rows
    without an id stay by themselves.  Other columns are ignored.
    """
    keys = PartKeys(share)

    def sets(source: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in source:
            found = shingles(text, size)
            yield doc_id, len(found), xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None, keys.of(found) if len(found) else []

    rows = stored(map_rows(docs.select("doc_id", "text"), sets, "doc_id long, n_shingles long, content binary, keys array<long>"), "shingle-parts")
    known = rows.where("doc_id is not null and content is not null")
    nodes = stored(known.groupBy("content").agg(F.min("doc_id").alias("node"), F.any_value("keys").alias("keys")), "distinct-sets")
    posted = nodes.select("node", F.explode("keys").alias("key"))
    firsts = posted.groupBy("key").agg(F.min("node").alias("dst"), F.max("node").alias("_last")).where("dst <> _last")
    meetings = posted.join(firsts.select("key", "dst").hint("merge"), "key").where("node <> dst").select(F.col("node").alias("src"), "dst")
    meetings = stored(meetings.distinct(), "shared-parts")
    members = meetings.select(F.col("src").alias("node")).union(meetings.select("dst")).distinct()
    families = connected_components(members, meetings).withColumnRenamed("label", "family")

    def full(source: Iterator[tuple]) -> Iterator[tuple]:
        yield from ((family, node, shingles(text, size).tobytes()) for family, node, text in source)

    texts = docs.select(F.col("doc_id").alias("node"), "text").join(families.hint("merge"), "node")
    found = map_rows(texts.select("family", "node", "text"), full, "family long, node long, shingles binary", batch=500).where("shingles <> X''")
    groups = stored(joined_families(found, share).groupBy("node").agg(F.min("label").alias("label")), "set-groups")

    # Equal sets share a node; the texts of a repeated id may have several.
    same = known.select("doc_id", "content").join(nodes.select("content", "node"), "content")
    labelled = same.join(groups, "node", "left").groupBy("doc_id").agg(F.min(F.coalesce("label", "node")).alias("component_id"))
    return rows.join(labelled, "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
