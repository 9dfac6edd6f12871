"""Jobs compared with their reference SQL on the odd tables (nulls, repeats, dirty text)."""

import pytest

from feedsketch.plans import arrivals, audience, likes, trends
from tests.helpers import rows, sql_rows


def test_sliding_and_trending_equal_reference_sql(spark, small):
    assert rows(trends.sliding_hashtag_counts(spark, small)) == sql_rows(small, trends.SLIDING_HASHTAG_COUNTS_SQL)
    assert rows(trends.trending_hashtags(spark, small, out=None)) == sql_rows(small, trends.TRENDING_HASHTAGS_SQL)
    assert rows(trends.trend_episodes(spark, small)) == sql_rows(small, trends.TREND_EPISODES_SQL)


def test_texts_of_neighbouring_ranges_join_up(spark, odd):
    found = {(r.range_lower, r.range_upper): r for r in likes.like_range_texts(spark, odd, [(0, 3), (3, 50), (0, 50), (5, 5)]).collect()}
    assert found[0, 3].payload + found[3, 50].payload == found[0, 50].payload
    assert found[0, 3].n + found[3, 50].n == found[0, 50].n
    assert (found[5, 5].n, found[5, 5].payload) == (0, "")


def test_text_payloads_as_strings_and_as_runs_agree(spark, odd):
    runs = {r.leaf: "".join(e.text * e.repeat for e in r.payload) for r in likes.text_payload_summary(spark, odd, level=2).collect()}
    assert runs == {r.leaf: r.payload for r in likes.text_payload_summary(spark, odd, level=2, joined=True).collect()}


def test_a_longer_watermark_never_makes_more_rows_late(spark, odd):
    short, long = ({r.hour: r.n_late for r in arrivals.late_arrival_report(spark, odd, w).collect()} for w in ("1 minute", "1 hour"))
    assert all(long[hour] <= short[hour] for hour in short) and sum(long.values()) < sum(short.values())


def test_subtotals_of_every_kind(spark, odd):
    cube = audience.audience_cube(spark, odd)
    assert rows(cube.drop("authors_estimate")) == sql_rows(odd, audience.AUDIENCE_CUBE_SQL)
    assert cube.where("abs(authors_estimate - authors) > greatest(2, 0.01 * authors)").isEmpty()
