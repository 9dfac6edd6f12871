"""Null groups in joined summaries, and feeds that land as a folder of part files."""
from feedsketch.operators.quantiles import quantile_bounds
from feedsketch.sources import read_feed, read_feed_stream


def test_a_null_group_has_quantiles(spark):
    summary = spark.createDataFrame([(None, 3, 2), ("en", 5, 1)], "lang string, leaf long, n long")
    found = {(r.lang, r.lower) for r in quantile_bounds(summary, ["lang"]).collect()}
    assert found == {(None, 3), ("en", 5)}


def test_a_foldered_feed_streams_whole(spark, small, tmp_path):
    feed = read_feed(spark, f"{small}/feed_posts.parquet")
    feed.repartition(3).write.parquet(str(tmp_path / "land" / "feed_posts.parquet"))
    stream = read_feed_stream(spark, str(tmp_path / "land"), "feed_posts*.parquet")
    query = stream.writeStream.format("memory").queryName("foldered").option("checkpointLocation", str(tmp_path / "c")).trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("foldered").count() == feed.count()
