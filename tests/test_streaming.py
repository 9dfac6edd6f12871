"""Streaming jobs: replay landed files in arrival order, stop halfway, resume, compare with tables."""

import glob
import os
import shutil
import threading
import time

import pytest
from pyspark.sql import functions as F

from feedsketch.plans import activity, audience, trends
from feedsketch.streaming import jobs
from tests.helpers import at, feed_rows, rows, sql_rows

N_FILES = 4


@pytest.fixture(scope="module", params=["in order", "overlapping"])
def landed(request, spark, small, tmp_path_factory):
    """The small feed cut into files: one after the other in arrival time, or each with rows from the whole time."""
    staging = str(tmp_path_factory.mktemp("staging")) + "/feed"
    feed = spark.read.parquet(f"{small}/feed_posts.parquet")
    parts = feed.repartitionByRange(N_FILES, "received_at") if request.param == "in order" else feed.repartition(N_FILES, F.xxhash64("post_id", "text"))
    parts.sortWithinPartitions("received_at").write.parquet(staging)
    return sorted(glob.glob(f"{staging}/part-*.parquet"))


def _land(parts, folder, upto):
    os.makedirs(folder, exist_ok=True)
    for i, part in enumerate(parts[:upto]):
        target = f"{folder}/feed_posts-{i:03d}.parquet"
        if not os.path.exists(target):
            shutil.copy(part, target)
            os.utime(target, (1_000_000 + i, 1_000_000 + i))


def _two_phase(spark, job, parts, tmp_path, **kw):
    """Run ``job`` on the first half of the files, stop, land the rest and resume."""
    source, run = str(tmp_path / "source"), str(tmp_path / "run")
    _land(parts, source, 2)
    job(spark, source, run, max_files=1, **kw)
    _land(parts, source, len(parts))
    return job(spark, source, run, max_files=1, **kw)


def test_audience_size_stream_equals_table(spark, small, landed, tmp_path):
    got = _two_phase(spark, jobs.audience_size_stream, landed, tmp_path)
    want = audience.audience_size(spark, small, out=None)
    assert rows(got.select("bucket", "exact_batch", "exact_overall")) == rows(
        want.select("bucket", "exact_batch", "exact_overall"))
    for r in got.collect():
        assert abs(r["approx_overall"] - r["exact_overall"]) <= max(2, 0.01 * r["exact_overall"])


def test_trending_stream_equals_table(spark, small, landed, tmp_path, capsys):
    got = _two_phase(spark, jobs.trending_hashtags_stream, landed, tmp_path)
    assert rows(got) == rows(trends.trending_hashtags(spark, small, out=None))
    assert "window_end" in capsys.readouterr().out


# Reference SQL: the ten hashtags that rose most from one five-minute window to the next.
RISING_SQL = """
WITH tags AS (SELECT epoch_us(received_at) // 300000000 AS w, unnest(string_split(text, ' ')) AS tag FROM feed_posts),
counts AS (SELECT w, tag, count(*) AS n FROM tags WHERE starts_with(tag, '#') GROUP BY w, tag),
rose AS (SELECT a.w, a.tag, a.n, coalesce(b.n, 0) AS previous FROM counts a LEFT JOIN counts b ON b.w = a.w - 1 AND b.tag = a.tag)
SELECT make_timestamp(w * 300000000), CAST(row_number() OVER (PARTITION BY w ORDER BY n - previous DESC, tag) AS INTEGER) AS rank,
       tag, n, previous, n - previous AS rise
FROM rose WHERE n > previous QUALIFY rank <= 10
"""


def test_rising_stream_equals_sql(spark, small, landed, tmp_path, capsys):
    got = _two_phase(spark, jobs.rising_hashtags_stream, landed, tmp_path)
    assert rows(got) == sql_rows(small, RISING_SQL)
    assert "previous" in capsys.readouterr().out


def test_a_window_can_lose_its_last_riser(spark, tmp_path):
    source, run = str(tmp_path / "source"), str(tmp_path / "run")
    feed_rows(spark, [(1, 400, 1, "#a")]).coalesce(1).write.parquet(f"{source}/feed_posts-1.parquet")
    assert jobs.rising_hashtags_stream(spark, source, run).count() == 1
    feed_rows(spark, [(2, 100, 1, "#a")]).coalesce(1).write.parquet(f"{source}/feed_posts-2.parquet")
    assert [(r.window_start, r.tag) for r in jobs.rising_hashtags_stream(spark, source, run).collect()] == [(at(0), "#a")]


# Reference SQL: the earliest delivery of every post, of several at once the smallest author, then text.
UNIQUE_SQL = """
SELECT post_id, received_at, "user".id, text FROM feed_posts
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at, "user".id NULLS LAST, text NULLS LAST) = 1
"""


def test_most_active_stream_equals_table(spark, small, landed, tmp_path):
    got = _two_phase(spark, jobs.most_active_users_stream, landed, tmp_path)
    assert rows(got) == rows(activity.most_active_users(spark, small, out=None))


def test_running_totals_survive_a_restart(spark, small, landed, tmp_path):
    distinct = _two_phase(spark, jobs.running_distinct_stream, landed, tmp_path / "d").collect()[0]
    assert distinct["exact"] == audience.distinct_users_total(spark, small).collect()[0]["n_users"]
    cells = _two_phase(spark, jobs.cms_state_stream, landed, tmp_path / "c")
    table = activity.cms_cells(spark, small).groupBy("row", "col").agg(F.sum("n").alias("n"))
    assert rows(cells) == rows(table.select("row", "col", F.col("n").cast("long")))
    hourly = _two_phase(spark, jobs.hashtag_counts_stream, landed, tmp_path / "h")
    assert rows(hourly) == rows(trends.hashtag_counts(spark, small))
    top = _two_phase(spark, jobs.user_counts_stream, landed, tmp_path / "u")
    totals = activity.user_counts(spark, small).groupBy("user_id").agg(F.sum("n").alias("n"))
    want = sorted(((r["user_id"], r["n"]) for r in totals.collect()), key=lambda x: (-x[1], x[0]))[:5]
    assert [(r["user_id"], r["n"]) for r in sorted(top.collect(), key=lambda r: r["rank"])] == want


def test_event_time_jobs_report_closed_windows(spark, landed, tmp_path):
    trending = _two_phase(spark, jobs.trending_hashtags_event_time, landed, tmp_path / "t")
    assert trending.count() > 0
    assert trending.groupBy("window_start", "rank").count().where("count > 1").count() == 0
    sizes = _two_phase(spark, jobs.audience_size_event_time, landed, tmp_path / "a")
    ordered = sorted(sizes.collect(), key=lambda r: r["bucket"])
    assert all(a["approx_overall"] <= b["approx_overall"] + 2 for a, b in zip(ordered, ordered[1:]))
