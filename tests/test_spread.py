"""Reports on spreading tags, posts and texts against plain Python over small tables."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest

from feedsketch.operators.audience_unions import union_sizes
from feedsketch.plans import spread
from feedsketch.plans.common import feed, follows


@pytest.fixture(scope="module")
def posts(spark, odd):
    return feed(spark, odd).select("post_id", "text", "received_at", "repost_of_post_id", "user.id").collect()


def tokens(text):
    return set((text or "").rstrip(" ").split(" ")) if text == "" or (text or "").strip(" ") else set()


def tags(text):
    return {t for t in tokens(text) if t.startswith("#")}


def hour(at):
    return at.replace(minute=0, second=0, microsecond=0)


def test_pairs_of_hashtags(spark, odd, posts):
    expected = Counter((hour(p.received_at), *pair) for p in posts for pair in combinations(sorted(tags(p.text)), 2))
    totals = Counter()
    for key, n in expected.items():
        totals[key[0]] += n
    found = spread.hashtag_cooccurrence(spark, odd).collect()
    assert {(r.hour, r.tag_a, r.tag_b): r.n for r in found} == expected
    assert all(r.n <= r.estimate <= r.n + 0.001 * totals[r.hour] for r in found)


def test_reach_of_hashtags(spark, odd, posts):
    followers, authors = defaultdict(set), defaultdict(set)
    for row in follows(spark, odd).collect():
        followers[row.followee_id] |= {row.follower_id} - {None}
    for p in posts:
        for tag in tags(p.text) if p.id is not None else ():
            authors[p.received_at.date(), tag].add(p.id)
            authors[None, tag].add(p.id)
    found = {(r.day, r.tag): r for r in spread.hashtag_reach(spark, odd).collect()}
    assert {k: r.authors for k, r in found.items()} == {k: len(v) for k, v in authors.items()}
    for key, ids in authors.items():
        exact = len(set().union(*(followers[i] for i in ids)))
        assert abs(found[key].reach - exact) <= max(2, 0.01 * exact)


def test_reach_repeats_no_sketch_for_each_hashtag(spark, odd, capsys):
    spread.hashtag_reach(spark, odd).explain()
    assert "sketch" not in capsys.readouterr().out


def test_reach_of_sets_small_and_large(spark):
    sizes = {1: 0, 2: 3, 3: 40_000, 4: 90_000}
    members = spark.createDataFrame([(k, n) for k, n in sizes.items() if n], "key long, n long").selectExpr("key", "explode(sequence(key, n * key, key)) as member")
    groups = {10: [1], 20: [1, 2], 30: [2, 3, 4], 40: [4]}
    asked = spark.createDataFrame([(g, k) for g, keys in groups.items() for k in keys], "g long, key long")
    found = {r.g: r.estimate for r in union_sizes(asked, members, ["g"], "key", "member").collect()}
    assert set(found) == {20, 30, 40}
    for g, estimate in found.items():
        exact = len({k * i for k in groups[g] for i in range(1, sizes[k] + 1)})
        assert abs(estimate - exact) <= max(2, 0.01 * exact)


def test_reposts_over_time(spark, odd, posts):
    reposts = defaultdict(list)
    for p in posts:
        if p.repost_of_post_id is not None:
            reposts[p.repost_of_post_id, p.post_id].append(p)
    hours = defaultdict(list)
    for (original, _), rows in reposts.items():
        hours[original, hour(min(r.received_at for r in rows))].append({r.id for r in rows} - {None})
    found = {(r.original_id, r.hour): r for r in spread.repost_cascades(spark, odd).collect()}
    assert set(found) == set(hours)
    for (original, at), row in found.items():
        past = [a for (o, h), sets in hours.items() if o == original and h <= at for a in sets]
        assert (row.reposts, row.authors) == (len(hours[original, at]), len(set().union(*hours[original, at])))
        assert (row.reposts_so_far, row.authors_so_far) == (len(past), len(set().union(*past)))
        assert abs(row.authors_estimate - row.authors_so_far) <= max(2, 0.01 * row.authors_so_far)
