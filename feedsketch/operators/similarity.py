"""Set similarity: MinHash signatures, LSH banding, exact Jaccard pairs, clusters.

Sets are rows ``(set_id, element)``.  A signature holds, for each hash of
the seeded family, the minimum hash over the set's elements (hashed in
their string form), so the signature of a union is the position-wise
minimum of its parts' signatures and the share of equal positions of two
signatures estimates the sets' Jaccard similarity.

Partial signatures are computed per Arrow batch with NumPy (one matrix of
``batch x num_hashes`` hash values), then merged by a grouped Spark ``min``
per position, so a set spread over many partitions, or holding a third of
all rows, is still merged by partial aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedsketch.functions.hashing import MERSENNE_PRIME, hash_coefficients, key_digest_parts
from feedsketch.session import stored


def _partial_signatures(num_hashes: int, seed: int):
    coeffs = np.array(hash_coefficients(seed, num_hashes), dtype=np.int64)
    a, b, c = coeffs[:, 0], coeffs[:, 1], coeffs[:, 2]
    prime = MERSENNE_PRIME

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                continue
            ids = pdf["set_id"].to_numpy()
            u = pdf["_u"].to_numpy(dtype=np.int64)[:, None]
            v = pdf["_v"].to_numpy(dtype=np.int64)[:, None]
            hashed = (a[None, :] * u + b[None, :] * v + c[None, :]) % prime
            order = np.argsort(ids, kind="stable")
            ids_sorted = ids[order]
            starts = np.flatnonzero(np.r_[True, ids_sorted[1:] != ids_sorted[:-1]])
            mins = np.minimum.reduceat(hashed[order], starts, axis=0)
            sizes = np.diff(np.r_[starts, len(ids_sorted)])
            yield pd.DataFrame({"set_id": ids_sorted[starts], "_n": sizes, "sig": mins.tolist()})

    return run


def minhash_signatures(sets: DataFrame, num_hashes: int = 256, seed: int = 1) -> DataFrame:
    """``set_id, n_elements, signature array<long>`` from distinct ``set_id, element`` rows.

    Each Arrow batch yields one partial signature per set it holds; the
    partials of a set are merged by one ``min`` per position, an ordinary
    aggregate that Spark combines in each task before the shuffle.
    """
    key_type = sets.schema["set_id"].dataType.simpleString()
    u, v = key_digest_parts(F.col("element").cast("string"), seed)
    digested = sets.select("set_id", u.alias("_u"), v.alias("_v"))
    partial = digested.mapInPandas(_partial_signatures(num_hashes, seed),
                                   schema=f"set_id {key_type}, _n long, sig array<long>")
    return partial.groupBy("set_id").agg(
        F.sum("_n").cast("long").alias("n_elements"),
        F.array(*[F.min(F.col("sig")[i]) for i in range(num_hashes)]).alias("signature"),
    )


def merge_signatures(a, b):
    """Position-wise minimum of two signature columns (the signature of the union)."""
    return F.zip_with(a, b, lambda x, y: F.least(x, y))


def signature_similarity(a, b):
    """Share of equal positions of two signature columns."""
    equal = F.zip_with(a, b, lambda x, y: F.when(x == y, 1).otherwise(0))
    return (F.aggregate(equal, F.lit(0), lambda acc, x: acc + x) / F.size(a)).cast("double")


def band_candidates(signatures: DataFrame, bands: int, rows: int) -> DataFrame:
    """Pairs ``a < b`` of distinct signatures that agree on all ``rows`` values of some band.

    Sets with identical signatures are grouped first, so exact copies meet
    in one row instead of filling band buckets; returns ``a, b`` pairs of
    those groups' ids (the smallest set id of each signature).
    """
    groups = signatures.groupBy("signature").agg(F.min("set_id").alias("gid"))
    banded = groups.select(
        "gid", F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(bands - 1)),
                                        lambda i: F.xxhash64(F.slice("signature", i * rows + 1, rows)))).alias("band", "key"))
    left = banded.select(F.col("gid").alias("a"), "band", "key")
    right = banded.select(F.col("gid").alias("b"), "band", "key")
    return left.join(right, ["band", "key"]).where(F.col("a") < F.col("b")).select("a", "b").distinct()


def signature_groups(signatures: DataFrame) -> DataFrame:
    """``set_id, gid``: each set with the smallest set id sharing its signature."""
    w = Window.partitionBy("signature")
    return signatures.select("set_id", F.min("set_id").over(w).alias("gid"))


def _ratio(threshold: float) -> tuple[int, int]:
    frac = Fraction(threshold).limit_denominator(10_000)
    return frac.numerator, frac.denominator


def similar_candidates(sets: DataFrame, threshold: float) -> DataFrame:
    """``a, b, n_both``: the pairs of sets that may be ``threshold`` similar, with the sum of their sizes.

    Prefix filtering (Chaudhuri et al. 2006; Bayardo et al. 2007): order
    elements by how many sets hold them, rarest first.  Two sets reaching
    the threshold share an element among the first ``|x| - ceil(t |x|) + 1``
    of each, so only sets sharing such a prefix element, and of compatible
    sizes, are considered.  One of their prefixes ends first in the common
    order.  What its set shares with the other lies in both prefixes or past
    its end, where ``ceil(t |x|) - 1`` elements are left.  Pairs that share too
    few prefix elements for that to suffice are left out.
    """
    num, den = _ratio(threshold)
    sizes = sets.groupBy("set_id").agg(F.count("*").alias("_size"))
    # A null element counts in its set's size but is shared with no other set.
    sets = sets.where("set_id is not null and element is not null")
    freq = sets.groupBy("element").agg(F.count("*").alias("_df"))
    ranked = sets.join(freq, "element").join(sizes, "set_id")
    w = Window.partitionBy("set_id").orderBy("_df", "element")

    def need(size):  # ceil(t * size)
        return F.floor((F.lit(num) * size + F.lit(den - 1)) / F.lit(den))

    prefix = (
        ranked.withColumn("_pos", F.row_number().over(w) - 1)
        .where(F.col("_pos") < F.col("_size") - need(F.col("_size")) + 1)
        .select("set_id", "element", "_size")
    )
    left = prefix.select(F.col("set_id").alias("a"), "element", F.col("_size").alias("_sa"))
    right = prefix.select(F.col("set_id").alias("b"), "element", F.col("_size").alias("_sb"))
    # Size filter: t |a| <= |b| <= |a| / t.
    met = (
        left.join(right, "element")
        .where((F.col("a") < F.col("b"))
               & (F.col("_sb") * den >= F.col("_sa") * num) & (F.col("_sa") * den >= F.col("_sb") * num))
        .groupBy("a", "b", "_sa", "_sb").agg(F.count("*").alias("_met"))
    )
    most_shared = F.col("_met") + need(F.greatest("_sa", "_sb")) - 1
    return met.withColumn("n_both", F.col("_sa") + F.col("_sb")).where(
        most_shared * (num + den) >= F.col("n_both") * num).select("a", "b", "n_both")


def exact_similar_pairs(sets: DataFrame, threshold: float) -> DataFrame:
    """Every pair ``a < b`` of sets with exact Jaccard similarity >= ``threshold``.

    ``sets`` has distinct rows.  Only the elements of candidate pairs are
    joined and counted.  Returns ``a, b, n_shared, n_union, jaccard``.
    """
    num, den = _ratio(threshold)
    known = sets.where("set_id is not null and element is not null")
    members_a = known.select(F.col("set_id").alias("a"), "element")
    members_b = known.select(F.col("set_id").alias("b"), "element")
    scored = (
        similar_candidates(sets, threshold).join(members_a, "a").join(members_b, ["b", "element"])
        .groupBy("a", "b", "n_both").agg(F.count("*").alias("n_shared"))
        .withColumn("n_union", F.col("n_both") - F.col("n_shared"))
    )
    return scored.where(F.col("n_shared") * den >= F.col("n_union") * num).select(
        "a", "b", F.col("n_shared").cast("long"), F.col("n_union").cast("long"),
        (F.col("n_shared") / F.col("n_union")).cast("double").alias("jaccard"))


def pair_overlap(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``a, b, n_shared, n_union`` for given pairs, counted by joining their elements."""
    sizes = sets.groupBy("set_id").agg(F.count("*").alias("_size"))
    members_a = sets.select(F.col("set_id").alias("a"), "element")
    members_b = sets.select(F.col("set_id").alias("b"), "element")
    shared = (
        pairs.select("a", "b").join(members_a, "a").join(members_b, ["b", "element"])
        .groupBy("a", "b").agg(F.count("*").alias("n_shared"))
    )
    out = (
        pairs.select("a", "b").join(shared, ["a", "b"], "left")
        .join(sizes.select(F.col("set_id").alias("a"), F.col("_size").alias("_sa")), "a")
        .join(sizes.select(F.col("set_id").alias("b"), F.col("_size").alias("_sb")), "b")
        .withColumn("n_shared", F.coalesce("n_shared", F.lit(0)))
    )
    return out.select("a", "b", F.col("n_shared").cast("long"),
                      (F.col("_sa") + F.col("_sb") - F.col("n_shared")).cast("long").alias("n_union"))


def _roots(parents: DataFrame) -> DataFrame:
    """``node, label`` with each label followed to its end: a node that is its own label."""
    while True:
        further = parents.select(F.col("node").alias("label"), F.col("label").alias("_next"))
        moved = stored(parents.select("node", "label").join(further.hint("merge"), "label").select(
            "node", F.col("_next").alias("label"), (F.col("_next") != F.col("label")).alias("_moved")), "component-roots")
        parents = moved.drop("_moved")
        if moved.where("_moved").isEmpty():
            return parents


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node, label``: the smallest node id of each node's connected component.

    Each round, every node points to its smallest neighbour or, if none is
    smaller, to itself.  Pointers are followed to their ends, and all nodes
    with one end become one node.  Only the edges between such nodes are left
    for the next round, each once.  Two rounds at least halve the nodes that
    have edges, and most edges go in the first, so that all rounds together
    read little more than the edges once.

    Every round's tables are written to the session's checkpoint folder, so
    the plan does not grow with the number of rounds.  Labels are
    merge-joined: there is one for each node, too many to broadcast, however
    small their files are.
    """
    labels = nodes.select(F.col("node"), F.col("node").alias("label")).distinct()
    rest = stored(edges.where("src <> dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct(), "component-edges")
    while not rest.isEmpty():
        both = rest.unionByName(rest.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        parents = both.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("label")).select("node", F.least("node", "label").alias("label"))
        ends = _roots(stored(parents, "component-parents"))
        for end in ("src", "dst"):
            rest = rest.join(ends.select(F.col("node").alias(end), F.col("label").alias("_end")).hint("merge"), end).drop(end).withColumnRenamed("_end", end)
        rest = stored(rest.where("src <> dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct(), "component-edges")
        joined = labels.join(ends.select(F.col("node").alias("label"), F.col("label").alias("_end")).hint("merge"), "label", "left")
        labels = stored(joined.select("node", F.coalesce("_end", "label").alias("label")), "component-labels")
    return labels
