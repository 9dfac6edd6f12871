"""Error guarantees and laws of the sketch reports on the odd tables."""

from pyspark.sql import functions as F

from feedsketch.plans import activity, audience, likes


def test_hll_reports_stay_within_error(spark, odd):
    for r in audience.audience_size(spark, odd, out=None).collect():
        assert abs(r["approx_batch"] - r["exact_batch"]) <= max(2, 0.01 * r["exact_batch"])
        assert abs(r["approx_overall"] - r["exact_overall"]) <= max(2, 0.01 * r["exact_overall"])
    for r in audience.hll_rollup(spark, odd).collect():
        assert abs(r["estimate"] - r["exact"]) <= max(2, 0.01 * r["exact"])
    for r in audience.account_audience_size(spark, odd).collect():
        assert abs(r["estimate"] - r["exact"]) <= max(2, 0.01 * r["exact"])
        assert r["n_rows"] >= r["exact"]


def test_count_min_reports_keep_their_bounds(spark, odd):
    for r in activity.heavy_hitters(spark, odd).collect():
        assert r["exact"] <= r["estimate"] <= r["exact"] + r["eps_n"]
    cells = activity.cms_cells(spark, odd)
    sums = cells.groupBy("bucket", "row").agg(F.sum("n").alias("s")).join(
        activity.cms_total(spark, odd), "bucket")
    assert sums.where(F.col("s") != F.col("n_total")).count() == 0
    for r in activity.cms_estimate_watch(spark, odd).collect():
        assert r["exact"] <= r["estimate"] <= r["exact"] + 0.001 * r["n_total"]


def test_quantile_bounds_hold_the_exact_quantile(spark, odd):
    values = {}
    for r in spark.read.parquet(f"{odd}/feed_posts.parquet").where("like_count is not null").select(
            F.to_date("received_at").alias("day"), "like_count").collect():
        values.setdefault(r["day"], []).append(r["like_count"])
    for r in likes.quantile_bounds(spark, odd).collect():
        vs = sorted(values[r["day"]])
        exact = vs[max(1, -(-int(r["p"] * len(vs) * 1000) // 1000)) - 1]
        assert r["lower"] <= exact < r["upper"]
