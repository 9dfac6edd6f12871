"""Estimates from packed sketches equal those computed key by key."""

import random
from collections import Counter

from feedsketch.functions.hashing import python_key_hashes
from feedsketch.operators import dense_sketches, frequency as fq
from feedsketch.operators.scan import block_of
from feedsketch.plans import activity, spread

from tests.helpers import at

EPS, DELTA = 0.2, 0.05


def estimate(key, counts):
    """The smallest total of keys that share one of the key's cells."""
    depth, width = fq.cms_shape(EPS, DELTA)
    cells = {k: [h % width for h in python_key_hashes(k, 1, depth)] for k in {*counts, key}}
    return min(sum(n for k, n in counts.items() if cells[k][i] == cells[key][i]) for i in range(depth))


def test_ranking_so_far_equals_looking_up_every_key_in_every_bucket(spark, monkeypatch):
    monkeypatch.setattr(dense_sketches, "KEYS_PER_TASK", 10)
    draw = random.Random(5)
    rows = sorted({(b, draw.randrange(40)): draw.randrange(1, 4) for b in range(150) for _ in range(3)}.items())
    counts = spark.createDataFrame([(at(b), key, n) for (b, key), n in rows], "bucket timestamp, user_id long, n long")
    first = {key: max(b for (b, other), _ in rows if other == key) // 2 * 2 for key in range(0, 40, 2)}
    first = {key: next(b for (b, _), _ in rows if b >= start) for key, start in first.items()}
    since = spark.createDataFrame([(key, at(b)) for key, b in first.items()], "user_id long, bucket timestamp")
    found = dense_sketches.top_estimates_so_far(counts, since, "user_id", "bucket", 3, 0.05, block_of("bucket", 50), EPS, DELTA)

    so_far, want = Counter(), []
    for b in sorted({b for (b, _), _ in rows}):
        so_far.update({key: n for (other, key), n in rows if other == b})
        ranked = sorted((-estimate(key, so_far), key) for key, start in first.items() if start <= b)
        ranked = [(n, key) for n, key in ranked if -n >= 0.05 * so_far.total()][:3]
        want += [(at(b), place, key, -n) for place, (n, key) in enumerate(ranked, 1)]
    assert sorted((r.bucket.replace(tzinfo=None), *r[1:]) for r in found.collect()) == want


def test_bucket_estimates_equal_looking_up_every_key(spark):
    draw = random.Random(6)
    groups = {b: {f"#{draw.randrange(99)}": draw.randrange(1, 9) for _ in range(30)} for b in range(5)}
    counts = spark.createDataFrame([(at(b), key, n) for b, own in groups.items() for key, n in own.items()], "hour timestamp, tag string, n long")
    found = dense_sketches.counted_estimates(counts, "tag", "hour", EPS, DELTA).collect()
    want = [(at(b), key, n, estimate(key, own), sum(own.values())) for b, own in groups.items() for key, n in own.items()]
    assert sorted((r.hour.replace(tzinfo=None), *r[1:]) for r in found) == sorted(want)


def _plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def test_authors_are_not_repeated_for_each_row_of_the_sketch(spark, small, capsys):
    for report in (activity.heavy_hitters, activity.approx_top_users):
        assert "Generate" not in _plan(report(spark, small), capsys)


def test_pairs_are_not_repeated_for_each_row_of_the_sketch(spark, small, capsys):
    # The tags of a post are exploded twice to make its pairs.
    assert _plan(spread.hashtag_cooccurrence(spark, small), capsys).count("Generate ") <= 4


def test_estimates_so_far_of_busy_and_idle_keys(spark):
    draw = random.Random(5)
    # After the 150th second only one key goes on; the others stay in the report.
    rows = Counter((b, draw.randrange(30) if b < 150 else 7) for b in range(200) for _ in range(4) if b % 11)
    counts = spark.createDataFrame([(at(b), key, n) for (b, key), n in rows.items()], "bucket timestamp, user_id long, n long")
    first = {key: min(b for b, other in rows if other == key) for _, key in rows}
    since = spark.createDataFrame([(key, at(b)) for key, b in first.items()], "user_id long, bucket timestamp")
    found = dense_sketches.estimates_so_far(counts, since, "user_id", "bucket", 0.05, block_of("bucket", 50), EPS, DELTA)

    so_far, want = Counter(), []
    for b in sorted({b for b, _ in rows}):
        so_far.update({key: n for (other, key), n in rows.items() if other == b})
        found_here = [(at(b), key, estimate(key, so_far), so_far[key]) for key in so_far]
        want += [row for row in found_here if row[2] >= 0.05 * so_far.total()]
    assert sorted((r.bucket.replace(tzinfo=None), *r[1:]) for r in found.collect()) == sorted(want)
