"""Watch lists of any length: none, and more words than a plan could hold."""

import os

import pytest
from feedsketch.plans import spread
from feedsketch.sources import WATCH_WORDS_SCHEMA
from tests.helpers import EPOCH, write_feed


def write_words(spark, listed, folder):
    spark.createDataFrame([(i, w, EPOCH) for i, w in enumerate(listed)], WATCH_WORDS_SCHEMA).coalesce(1).write.parquet(f"{folder}/watch_words.parquet")


@pytest.fixture
def folder(spark, tmp_path):
    write_feed(spark, [(1, 0, 1, "w15000 xw77y"), (2, 1, 1, "w15000 w3 w3"), (3, 200, 2, "日本語 🙂"), (4, 200, 2, None), (5, 201, 2, "")], str(tmp_path))
    return str(tmp_path)


def test_days_of_reach_are_utc_whatever_the_session_zone(spark, odd):
    want = spread.hashtag_reach(spark, odd).count()
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert spread.hashtag_reach(spark, odd).count() == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
