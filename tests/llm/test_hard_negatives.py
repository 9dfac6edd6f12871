"""Hard negatives against plain loops over made-up vectors."""

import math

import numpy as np
import pytest

from feedsketch.llm.hard_negatives import mine_hard_negatives, products

SCHEMA = "vec_id long, label int, embedding array<float>, vector string"


def expected(rows, anchors, scale=256):
    rows = [(i, label, [math.floor(scale * x) for x in v]) for i, label, v in rows
            if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for anchor, label, vector in rows:
        if anchor % anchors:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, other, v in rows)
        for best, positive, _ in [s for s in scored if s[2] == label and s[1] != anchor][:5]:
            band = [(i, -s) for s, i, other in scored if other != label and 50 * -best <= 100 * -s <= 95 * -best]
            found += [(anchor, positive, rank, i, -best, score) for rank, (i, score) in enumerate(band[:3], 1)]
    return sorted(found)


@pytest.mark.parametrize("tile", [50, 8192])
def test_negatives_equal_plain_loops(spark, tile):
    random = np.random.default_rng(3)
    rows = [(i, int(random.integers(4)), np.float32(random.normal(size=8)).tolist()) for i in range(300)]
    rows += [(i, 1, rows[5][2]) for i in range(300, 330)]  # one vector many times
    rows += [(330, None, [1.0] * 8), (331, 1, None), (332, 1, [math.nan] * 8), (333, 2, [None, 1.0]), (334, 2, [math.inf]),
             (335, 2, []), (340, 3, [2.0, 1.0]), (None, 1, [1.0])]
    found = mine_hard_negatives(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA), "vec_id % 20 = 0", tile=tile)
    assert sorted(map(tuple, found.collect())) == expected(rows, 20)


def test_packed_products_are_exact():
    random = np.random.default_rng(4)
    for bits in (1, 8, 20, 28):
        left, right = (random.integers(-(1 << bits), 1 << bits, (n, 12)) for n in (5, 23))
        assert (products(left, right) == left @ right.T).all()
    assert products(np.ones((2, 0), "i8"), np.ones((3, 4), "i8")).tolist() == [[0] * 3] * 2


def test_no_rows_and_no_anchors(spark):
    rows = spark.createDataFrame([(1, 1, [1.0], "x"), (2, 2, [1.0], "x")], SCHEMA)
    assert mine_hard_negatives(rows, "vec_id = 7").collect() == []
    assert mine_hard_negatives(rows.limit(0), "vec_id = 7").collect() == []
