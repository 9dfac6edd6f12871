"""A Merkle manifest of a dataset: one root hash, and for every document the proof that it belongs to it.

Each source has a tree of its own, whose leaves are the hashes of its
documents in id order.  A leaf's place comes from bitmaps of the source's ids:
the words of 64 ids that hold any, with a directory of how many ids precede
each word, so the documents themselves are never sorted.  Nodes then fall into
arrays by their place, ``SLOTS`` to an array, and each array is reduced level
by level to one node of the next.  The sources' roots form the topmost tree in
the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsketch.llm.tables import stored
from feedsketch.operators.scan import prefix_scan

#: So many consecutive nodes are hashed into one.
RUN = 16
#: Nodes of one array: three levels.
SLOTS = RUN ** 3
PATH = "path array<struct<before: string, after: string>>"


def digest(parts: Iterable[str]) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_hash(columns: Iterable[str]) -> Column:
    """The hash of a row: each value as its length in bytes, a colon and the value, null as a hyphen."""
    values = (F.col(c).cast("string") for c in columns)
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values)), 256)


def levels(nodes: list[str], block: int) -> list[list[str]]:
    """An array's nodes and those above them, up to the one it is reduced to.

    Only the first array of a tree can be the whole tree, which may need fewer than three levels.
    """
    found = [nodes]
    while len(found[-1]) > 1 or (block and len(found) < 4):
        found.append([digest(found[-1][i:i + RUN]) for i in range(0, len(found[-1]), RUN)])
    return found


def siblings(found: list[list[str]], slot: int) -> list[tuple[str, str]]:
    """What stands before and after a node in its run, level by level."""
    path = []
    for nodes in found[:-1]:
        start = slot // RUN * RUN
        path.append(("".join(nodes[start:slot]), "".join(nodes[slot + 1:start + RUN])))
        slot //= RUN
    return path


def placed(slots: list[int], hashes: list[str]) -> list[list[str]]:
    """The different hashes of each slot, in order; more than one only where rows repeat an id."""
    found = [set() for _ in range(max(slots) + 1)]
    for slot, value in zip(slots, hashes):
        found[slot].add(value)
    return [sorted(f) for f in found]


def slot_nodes(slots: list[list[str]]) -> list[str]:
    return [s[0] if len(s) == 1 else digest(s) for s in slots]


def _keyed(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / SLOTS)).withColumn("slot", F.col("place") % SLOTS)


def raised(nodes: DataFrame) -> DataFrame:
    """``tree, place, hash`` of the nodes that the arrays of ``nodes`` are reduced to."""
    def top(group: pa.Table) -> pa.Table:
        tree, block = group["tree"][0].as_py(), group["block"][0].as_py()
        slots = placed(group["slot"].to_pylist(), group["hash"].to_pylist())
        return pa.table({"tree": [tree], "place": [block], "hash": [levels(slot_nodes(slots), block)[-1][0]]})

    keyed = _keyed(nodes).select("tree", "block", "slot", "hash")
    return keyed.groupBy("tree", "block").applyInArrow(top, "tree string, place long, hash string")


def climbed(nodes: DataFrame) -> list[DataFrame]:
    """The nodes of each round of reduction, from ``nodes`` to one node for each tree."""
    floors = [nodes]
    while True:
        last = floors[-1].where(F.col("place") >= SLOTS).isEmpty()
        floors.append(stored(raised(floors[-1]), "manifest-nodes"))
        if last:
            return floors


def paths_below(nodes: DataFrame, paths: DataFrame) -> DataFrame:
    """``tree, place, path`` of ``nodes``, given the paths of the nodes they are reduced to."""
    def down(group: pa.Table, above: pa.Table) -> pa.Table:
        tree, block, path = (above[c][0].as_py() for c in ("tree", "block", "path"))
        own, slots = group["slot"].to_pylist(), placed(group["slot"].to_pylist(), group["hash"].to_pylist())
        found = levels(slot_nodes(slots), block)
        full = [[{"before": b, "after": a} for b, a in siblings(found, slot)] + path for slot in own]
        return pa.table({"tree": [tree] * len(own), "place": [block * SLOTS + s for s in own], "path": full},
                        schema=pa.schema([("tree", pa.string()), ("place", pa.int64()), ("path", above.schema.field("path").type)]))

    keyed = _keyed(nodes).select("tree", "block", "slot", "hash")
    above = paths.select("tree", F.col("place").alias("block"), "path")
    return keyed.groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInArrow(down, f"tree string, place long, {PATH}")


def ranked(leaves: DataFrame) -> DataFrame:
    """``leaves`` with their ``place``: how many different ids of their ``tree`` are smaller."""
    word, bit = F.shiftright("doc_id", 6), F.col("doc_id").bitwiseAND(63).cast("int")
    keyed = leaves.withColumn("word", word).withColumn("bit", bit)
    words = keyed.groupBy("tree", "word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("ids"))
    words = words.withColumn("n", F.bit_count("ids").cast("long"))
    low, high = leaves.agg(F.min(word), F.max(word)).first()
    # Equal parts of the id range, so that no directory block grows with the number of ids alone.
    width = ((high or 0) - (low or 0)) // 4096 + 1
    directory = prefix_scan(words, "word", F.floor((F.col("word") - F.lit(low or 0)) / width), {"n": "sum"}, by=["tree"])
    directory = directory.select("tree", "word", "ids", (F.col("n_run") - F.col("n")).alias("before"))
    smaller = F.bit_count(F.expr("ids & ~shiftleft(-1L, bit)"))
    return keyed.join(directory, ["tree", "word"]).withColumn("place", F.col("before") + smaller).drop("word", "bit", "ids", "before")


def numbered(trees: DataFrame) -> DataFrame:
    """``trees`` with their ``place`` in the order of ``tree``."""
    parts = stored(trees.repartitionByRange("tree").sortWithinPartitions("tree").withColumn("at", F.monotonically_increasing_id()), "manifest-trees")
    part = F.shiftright("at", 33)
    # One number for each partition, not for each tree.
    sizes = sorted(parts.groupBy(part.alias("part")).count().collect())
    before, starts = 0, {}
    for number, size in sizes:
        starts[number] = before
        before += size
    start = F.element_at(F.create_map(*(F.lit(x) for pair in starts.items() for x in pair)), part) if starts else F.lit(0)
    return parts.withColumn("place", (start + F.col("at").bitwiseAND((1 << 33) - 1)).cast("long")).drop("at")


def verify_documents(docs: DataFrame, received: DataFrame,
                     columns: Iterable[str] = ("doc_id", "source", "lang", "n_chars", "text")) -> DataFrame:
    """The manifest of ``docs``, and whether each document of a ``received`` copy still belongs to it.

    ``doc_id, leaf, subroot, root, proof_sha256`` describe ``docs``: a
    document's own hash, its source's, the dataset's, and the hash of all
    siblings on the way up.  ``folded_root`` is the root that follows from
    the received document and the original siblings; ``verified`` tells
    whether it is the same.

    A document that wasn't received isn't verified.  Rows that repeat an id
    within a source are hashed together first, equal rows as one; each is
    verified if an equal row was received.  Rows without an id have a leaf
    but no place in the tree, and aren't verified.  Null is a source of its
    own.  Columns other than ``columns`` are ignored.
    """
    columns = list(columns)
    tree = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("tree")
    copies = received.where("doc_id is not null").select("doc_id", leaf_hash(columns).alias("leaf"))
    copies = copies.groupBy("doc_id").agg(F.collect_set("leaf").alias("copies"))
    leaves = docs.select("doc_id", tree, leaf_hash(columns).alias("hash")).join(copies.hint("merge"), "doc_id", "left")
    leaves = stored(leaves.select("tree", "doc_id", "hash", F.when(F.array_contains("copies", F.col("hash")), F.col("hash"))
                                  .otherwise(F.array_min("copies")).alias("received")), "manifest-leaves")
    nodes = stored(ranked(leaves.where("doc_id is not null")), "manifest-places")

    floors = climbed(nodes)
    subroots = stored(numbered(floors[-1].select("tree", F.col("hash").alias("subroot"))), "manifest-subroots")
    tops = climbed(subroots.select(F.lit("").alias("tree"), "place", F.col("subroot").alias("hash")))
    top = tops[-1].first()
    root = top.hash if top else None

    paths = tops[-1].select("tree", "place", F.expr("cast(array() as array<struct<before: string, after: string>>)").alias("path"))
    for floor in reversed(tops[:-1]):
        paths = paths_below(floor, paths)
    paths = subroots.join(paths.drop("tree"), "place").select("tree", F.lit(0).cast("long").alias("place"), "path")
    for floor in reversed(floors[1:-1]):
        paths = paths_below(floor, paths)

    def proofs(group: pa.Table, above: pa.Table) -> pa.Table:
        block, path = above["block"][0].as_py(), [(p["before"], p["after"]) for p in above["path"][0].as_py()]
        own, hashes, got = (group[c].to_pylist() for c in ("slot", "hash", "received"))
        slots = placed(own, hashes)
        found = levels(slot_nodes(slots), block)
        proved, folded = [], []
        for slot, value, node in zip(own, hashes, got):
            way = siblings(found, slot) + path
            if len(slots[slot]) > 1:
                i = slots[slot].index(value)
                way.insert(0, ("".join(slots[slot][:i]), "".join(slots[slot][i + 1:])))
            proved.append(digest(before + after for before, after in way))
            for before, after in way if node else ():
                node = digest((before, node, after))
            folded.append(node)
        return pa.table({"tree": group["tree"], "doc_id": group["doc_id"], "leaf": group["hash"],
                         "proof_sha256": pa.array(proved, pa.string()), "folded_root": pa.array(folded, pa.string())})

    above = paths.select("tree", F.col("place").alias("block"), "path")
    keyed = _keyed(nodes).select("tree", "block", "slot", "doc_id", "hash", "received")
    proved = keyed.groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInArrow(
        proofs, "tree string, doc_id long, leaf string, proof_sha256 string, folded_root string")
    proved = proved.join(subroots.select("tree", "subroot"), "tree").withColumn("root", F.lit(root).cast("string"))
    unplaced = leaves.where("doc_id is null").select("doc_id", F.col("hash").alias("leaf"))
    return proved.unionByName(unplaced, allowMissingColumns=True).select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root",
        F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified"))
