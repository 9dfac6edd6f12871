"""Stored feed summaries: loads that add up, repeated loads, and loads that were lost."""

import pytest

from feedsketch.plans.store import FeedSummaries, feed_summary_store
from tests.helpers import feed_rows, rows, sql_rows

# Reference SQL: rows, authors and like quartiles of each arrival day and of the whole feed.
SUMMARY_SQL = """
WITH r AS (SELECT *, make_timestamp(epoch_us(received_at) - epoch_us(received_at) % 86400000000) AS day FROM feed_posts),
periods AS (SELECT 'day' AS scope, day AS period, * FROM r UNION ALL SELECT 'all', NULL, * FROM r)
SELECT scope, period, count(*), count(DISTINCT "user".id),
       quantile_disc(like_count, 0.25), quantile_disc(like_count, 0.5), quantile_disc(like_count, 0.75)
FROM periods GROUP BY scope, period
"""


def test_one_load_or_several_give_the_same_report(spark, odd, tmp_path):
    whole = rows(feed_summary_store(spark, odd, str(tmp_path / "whole")))
    exact = sql_rows(odd, SUMMARY_SQL)
    assert [r[:3] + r[4:] for r in whole] == [r[:3] + r[4:] for r in exact]
    assert all(abs(a[3] - b[3]) <= max(2, 0.01 * b[3]) for a, b in zip(whole, exact))

    parts = spark.read.parquet(f"{odd}/feed_posts.parquet").randomSplit([1.0, 1.0, 1.0], 5)
    folder, summaries = str(tmp_path / "feed_posts.parquet"), None
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(folder)
        summaries = feed_summary_store(spark, str(tmp_path), str(tmp_path / "parts"))
    found = rows(summaries)
    assert [r[:3] + r[4:] for r in found] == [r[:3] + r[4:] for r in whole]
    assert FeedSummaries(spark, folder, str(tmp_path / "parts")).add_landed() == 0
    assert rows(feed_summary_store(spark, str(tmp_path), str(tmp_path / "parts"))) == found


def test_a_lost_load_and_a_replaced_file_count_once(spark, tmp_path, monkeypatch):
    folder = str(tmp_path / "feed_posts.parquet")
    feed_rows(spark, [(1, 0, 1, "a", 5), (2, 1, None, "b", None)]).coalesce(1).write.parquet(folder)
    summaries = FeedSummaries(spark, folder, str(tmp_path / "store"))

    def lose(*_):
        raise RuntimeError("lost before the load was complete")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(spark, "createDataFrame", lose)
        summaries.add_landed()
    assert summaries.report().collect() == []
    assert summaries.add_landed() == 1
    assert {tuple(r)[2:] for r in summaries.report().collect()} == {(2, 1, 5, 5, 5)}
    old = next((tmp_path / "feed_posts.parquet").glob("part-*"))
    feed_rows(spark, [(1, 0, 1, "a", 7)] * 3).coalesce(1).write.parquet(str(tmp_path / "other"))
    old.write_bytes(next((tmp_path / "other").glob("part-*")).read_bytes())
    next((tmp_path / "feed_posts.parquet").glob(".part-*.crc")).unlink()
    assert summaries.add_landed() == 1
    assert {tuple(r)[2:] for r in summaries.report().collect()} == {(3, 1, 7, 7, 7)}
