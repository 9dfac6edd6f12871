"""Word reports against their definition, and window ends against the session's time zone."""

import datetime as dt

from feedsketch.plans import trends


def test_window_end_is_in_utc_whatever_the_session_zone(spark, odd):
    ends = ["2026-02-03 12:00:00", "2026-02-03T14:00:00+02:00", dt.datetime(2026, 2, 3, 12)]
    want = trends.trending_hashtags_at(spark, odd, ends[0], length=36000).collect()
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        found = [trends.trending_hashtags_at(spark, odd, end, length=36000).collect() for end in ends]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert want and all(f == want for f in found)
