"""Follow-graph reports against plain computations over small tables."""

from collections import defaultdict

import numpy as np
import pytest

from feedsketch.plans import graph
from feedsketch.plans.common import follows, unfollows
from tests.helpers import rows, sql_rows


@pytest.fixture(scope="module")
def pairs(spark, odd):
    """Whether each pair's latest event is a follow."""
    events = [(r.followed_at is not None, r.followed_at and r.followed_at.timestamp(), 0, r.follower_id, r.followee_id) for r in follows(spark, odd).collect()]
    events += [(True, r.unfollowed_at.timestamp(), 1, r.follower_id, r.followee_id) for r in unfollows(spark, odd).collect()]
    return {(follower, followee): not gone for *_, gone, follower, followee in sorted(events, key=lambda e: (e[0], e[1] or 0, e[2]))}


def test_audiences_by_month(spark, odd):
    assert rows(graph.audience_history(spark, odd)) == sql_rows(odd, graph.AUDIENCE_HISTORY_SQL)


def test_influence_solves_its_equations(spark, odd, pairs):
    edges = [pair for pair, now in pairs.items() if now and pair[0] != pair[1]]
    accounts = sorted({a for pair in edges for a in pair})
    place = {a: i for i, a in enumerate(accounts)}
    n, links = len(accounts), np.zeros((len(accounts), len(accounts)))
    for follower, followee in edges:
        links[place[followee], place[follower]] = 1
    followees = links.sum(axis=0)
    links = np.where(followees > 0, links / np.maximum(followees, 1), 1 / n)
    exact = np.linalg.solve(np.eye(n) - 0.85 * links, np.full(n, 0.15 / n))
    found = {r.account_id: r for r in graph.account_influence(spark, odd).collect()}
    assert sorted(found) == accounts
    assert np.allclose([found[a].influence for a in accounts], exact, rtol=1e-6, atol=0)
    assert [found[a].followees for a in accounts] == followees.tolist()
    assert abs(sum(r.influence for r in found.values()) - 1) < 1e-9


def test_suggestions_equal_a_comparison_of_all_audiences(spark, odd, pairs):
    audiences, followed = defaultdict(set), defaultdict(set)
    for (follower, followee), now in pairs.items():
        if now:
            audiences[followee].add(follower)
            followed[follower].add(followee)
    similar = defaultdict(list)
    for a, own in audiences.items():
        for b in set().union(*(followed[u] for u in own)) - {a}:
            share = len(own & audiences[b]) / len(own | audiences[b])
            if share >= 0.5:
                similar[a].append((share, b))
    expected = {}
    for u, own in followed.items():
        for a in own:
            for share, b in similar[a]:
                if b != u and (u, b) not in pairs:
                    expected[u, b] = max(expected.get((u, b), (0, 0)), (share, -a))
    found = {(r.account_id, r.suggested_id): (r.similarity, -r.because_of) for r in graph.follow_suggestions(spark, odd).collect()}
    assert expected and found == expected


def test_influence_broadcasts_no_table_of_accounts(spark, small, capsys):
    graph.account_influence(spark, small).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_suggestions_look_events_up_as_they_are(spark, small, capsys):
    graph.follow_suggestions(spark, small).explain()
    # The events stand last in the plan; an anti join needs no distinct ones.
    events = capsys.readouterr().out.rsplit("Exchange", 1)[-1]
    assert "Union" in events and "Aggregate" not in events
