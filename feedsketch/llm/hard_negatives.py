"""Hard negatives: for an anchor and a similar row of its label, the closest rows of other labels.

Scores are exact inner products of integers.  Several rows share one wide
integer for each component: their values, raised to be no less than zero,
stand in fields of their own, wide enough for the whole sum.  Multiplied once
by the anchor's component and added up, the fields hold each row's product.
Where the fields fit into the 53 bits a float64 holds exactly, the products
are one matrix multiplication; wider ones use Python's integers.

Anchors meet rows tile by tile, first those of their own label to find the
positives, then the others.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedsketch.llm.tables import stored

#: Integers up to this many bits are exact in a float64.
EXACT_BITS = 53
#: Rows of a tile scored at a time.
CHUNK = 1024


def components(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors as the rows of a matrix, shorter ones filled up with zeros."""
    lists = column.combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lists), lengths.max(initial=0)), "i8")
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix


def products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The inner product of every anchor with every row, several rows to a multiplication."""
    width = min(anchors.shape[1], rows.shape[1])
    if not width or not len(rows):
        return np.zeros((len(anchors), len(rows)), "i8")
    anchors, rows = anchors[:, :width], rows[:, :width]
    low, least = int(anchors.min()), int(rows.min())
    field = (width * (int(anchors.max()) - low) * (int(rows.max()) - least)).bit_length() or 1
    kind, fields = ("f8", EXACT_BITS // field) if field <= EXACT_BITS else (object, 8)
    whole = "i8" if kind == "f8" else object
    raised = np.zeros((-(-len(rows) // fields) * fields, width), whole)
    raised[:len(rows)] = rows.astype(whole) - least
    packed = sum(raised[i::fields] * (1 << field * i) for i in range(fields))
    sums = ((anchors.astype(whole) - low).astype(kind) @ packed.astype(kind).T).astype(whole)
    found = np.empty((len(anchors), len(raised)), whole)
    for i in range(fields):
        found[:, i::fields] = (sums >> field * i) & ((1 << field) - 1)
    anchors, rows = anchors.astype(whole), rows.astype(whole)
    return found[:, :len(rows)] + low * rows.sum(axis=1) + least * anchors.sum(axis=1)[:, None] - width * low * least


def best_first(scores: np.ndarray) -> np.ndarray:
    """For each anchor the rows by falling score; rows stand in id order, which decides ties."""
    return np.argsort(-scores, axis=1, kind="stable")


def nearest(rows: pa.Table, anchors: pa.Table, most: int) -> pa.Table:
    """The ``most`` best rows of a tile for each anchor, itself left out."""
    rows, found = rows.sort_by("vec_id"), []
    own, vectors = anchors["vec_id"].to_numpy(), components(anchors["vector"])
    for start in range(0, len(rows) if len(anchors) else 0, CHUNK):
        part = rows.slice(start, CHUNK)
        ids, scores = part["vec_id"].to_numpy(), products(vectors, components(part["vector"]))
        repeats = int(np.unique(ids, return_counts=True)[1].max())
        order = best_first(scores)[:, :most + repeats]
        for anchor, line, chosen in zip(own, scores, order):
            found += [(anchor, ids[i], line[i]) for i in chosen if ids[i] != anchor][:most]
    return _table(found, ("anchor_id", "vec_id", "score"))


def in_band(rows: pa.Table, anchors: pa.Table, most: int, lowest: tuple[int, int], highest: tuple[int, int]) -> pa.Table:
    """The ``most`` best rows of other labels for each anchor and positive, between two shares of the positive's score."""
    rows, found = rows.sort_by("vec_id"), []
    own, vectors = anchors["vec_id"].to_numpy(), components(anchors["vector"])
    labels, positives = anchors["label"].to_pylist(), anchors["positives"].to_pylist()
    for start in range(0, len(rows) if len(anchors) else 0, CHUNK):
        part = rows.slice(start, CHUNK)
        ids, theirs = part["vec_id"].to_numpy(), np.array(part["label"].to_pylist(), object)
        scores = products(vectors, components(part["vector"]))
        for anchor, label, wanted, line, order in zip(own, labels, positives, scores, best_first(scores)):
            order = order[theirs[order] != label]
            falling = -line[order]
            for positive in wanted:
                score = positive["score"]
                top, bottom = score * highest[0] // highest[1], -(-score * lowest[0] // lowest[1])
                first, last = np.searchsorted(falling, -top), np.searchsorted(falling, -bottom, "right")
                found += [(anchor, positive["vec_id"], score, ids[i], line[i]) for i in order[first:min(last, first + most)]]
    return _table(found, ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"))


def _table(found: list[tuple], names: tuple[str, ...]) -> pa.Table:
    columns = zip(*found) if found else ([] for _ in names)
    return pa.table({name: pa.array([int(x) for x in column], pa.int64()) for name, column in zip(names, columns)})


def mine_hard_negatives(vectors: DataFrame, anchors: str, positives: int = 5, negatives: int = 3,
                        lowest: tuple[int, int] = (1, 2), highest: tuple[int, int] = (19, 20),
                        scale: int = 256, tile: int = 8192) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``anchors`` is
    the condition that makes a row an anchor.  Components count as
    ``floor(scale * x)``.  An anchor's positives are the ``positives`` best
    other rows of its label.  For each of them, the ``negatives`` best rows
    of other labels follow whose score lies from ``lowest`` to ``highest``, as
    fractions of the positive's.  Of equal scores the smaller id comes first.

    Rows without an id, label or vector, or with a component that is null or
    not finite, take no part.  Shorter vectors count as filled up with zeros.
    Rows that repeat an id are rows of their own, but never positives of an
    anchor with that id; of anchors that do, the smallest label and vector
    asks.  Scores must fit into 64 bits.  Other columns are ignored.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).select(
        "vec_id", "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"), F.expr(anchors).alias("_anchor"))
    rows = stored(rows, "scaled-vectors")
    n_rows, n_anchors = rows.agg(F.count("*"), F.count_if("_anchor")).first()

    def tiles(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        """Each row in its own tile, once for each tile of the other side."""
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(-(-n // tile) or 1))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit((-(-m // tile) or 1) - 1).cast("long"))))

    def meet(asking: DataFrame, keys: list[str], score, schema: str) -> DataFrame:
        left = tiles(rows.drop("_anchor"), "row_tile", n_rows, "anchor_tile", n_anchors)
        right = tiles(asking, "anchor_tile", n_anchors, "row_tile", n_rows)
        return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(score, schema)

    asking = rows.where("_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("_least")).select("vec_id", "_least.*")
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    found = meet(asking, ["label", "row_tile", "anchor_tile"], partial(nearest, most=positives), "anchor_id long, vec_id long, score long")
    found = found.withColumn("_place", F.row_number().over(best)).where(F.col("_place") <= positives)
    found = found.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    asking = stored(asking.join(found, "vec_id"), "anchors-with-positives")

    pair = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    found = meet(asking, ["row_tile", "anchor_tile"], partial(in_band, most=negatives, lowest=lowest, highest=highest),
                 "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return found.withColumn("rank", F.row_number().over(pair)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
