"""The reports on a ten-row post stream whose answers are worked out by hand."""

import pytest

from feedsketch.plans import activity, audience, trends
from tests.helpers import at, write_feed

# Made-up posts: (post_id, second, user_id, text).
POSTS = [
    (1, 0, 1, "#spark is fast #data"),
    (2, 0, 1, "#spark #spark politics"),
    (3, 1, 2, "#Spark  #data,"),
    (4, 50, 1, "no tags "),
    (5, 99, 9, "# a#b"),
    (6, 100, 2, "line\n#hidden #data"),
    (7, 120, 3, "politic #data"),
    (8, 299, 2, ""),
    (9, 300, 3, "#late"),
    (10, 650, 1, " "),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("stream"))
    write_feed(spark, POSTS, path)
    return path


def test_trending_windows(spark, folder):
    got = {}
    for r in trends.trending_hashtags(spark, folder, out=None).collect():
        got.setdefault(r["window_end"], []).append((r["rank"], r["tag"], r["n"]))
    assert got[at(1)] == [(1, "#spark", 3), (2, "#data", 1)]
    assert got[at(300)] == [(1, "#data", 3), (2, "#spark", 3), (3, "#", 1), (4, "#Spark", 1), (5, "#data,", 1)]
    assert got[at(301)] == [(1, "#data", 2), (2, "#", 1), (3, "#Spark", 1), (4, "#data,", 1), (5, "#late", 1)]
    assert got[at(302)] == [(1, "#data", 2), (2, "#", 1), (3, "#late", 1)]
    assert at(601) not in got


def test_distinct_and_most_active(spark, folder):
    dist = {r["bucket"]: (r["exact_batch"], r["exact_overall"], r["approx_batch"], r["approx_overall"])
            for r in audience.audience_size(spark, folder, length=100, out=None).collect()}
    assert dist == {at(0): (3, 3, 3, 3), at(100): (2, 4, 2, 4), at(200): (1, 4, 1, 4),
                    at(300): (1, 4, 1, 4), at(600): (1, 4, 1, 4)}
    report = activity.most_active_users(spark, folder, out=None).collect()

    def ranking(bucket, method, scope):
        rows = sorted((r["rank"], r["user_id"], r["n"]) for r in report
                      if r["bucket"] == at(bucket) and r["method"] == method and r["scope"] == scope)
        return [(u, n) for _, u, n in rows]

    assert ranking(0, "exact", "batch") == [(1, 3), (2, 1), (9, 1)]
    assert ranking(100, "exact", "overall") == [(1, 3), (2, 2), (3, 1), (9, 1)]
    assert ranking(600, "exact", "overall") == [(1, 4), (2, 3), (3, 2), (9, 1)]
    assert ranking(0, "cms", "batch") == [(1, 3), (2, 1), (9, 1)]
    assert ranking(300, "cms", "overall") == [(1, 3), (2, 3), (3, 2), (9, 1)]
    keyed = {}
    for r in sorted(activity.top_users_by_key(spark, folder).collect(), key=lambda x: (x["bucket"], x["rank"])):
        keyed.setdefault(r["bucket"], []).append((r["user_id"], r["n"]))
    assert keyed[at(0)] == [(9, 1), (2, 1), (1, 3)]
    assert keyed[at(100)] == [(3, 1), (2, 1)]
