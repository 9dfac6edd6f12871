"""Rankings of sliding windows against the ranked counts of every window."""

import random

from pyspark.sql import functions as F

from feedsketch.operators.ranking import by_count_then_key, top_k
from feedsketch.operators.windows import pane_counts, sliding_counts, top_of_windows
from feedsketch.plans import trends
from tests.helpers import at, rows


def test_equals_ranking_every_count(spark):
    rnd = random.Random(3)
    found = [(at(rnd.choice([rnd.uniform(-900, 2000), rnd.gauss(600, 20)])), f"#{int(rnd.paretovariate(0.6)) % 40}") for _ in range(4000)]
    df = spark.createDataFrame(found, "ts timestamp, tag string")
    for window, slide, k in ((60, 1, 3), (300, 30, 10)):
        want = top_k(sliding_counts(df, "ts", "tag", window, slide), ["window_end"], by_count_then_key("n", "tag"), k)
        got = top_of_windows(pane_counts(df, "ts", "tag", slide), "tag", window, slide, k)
        assert rows(got) == rows(want.select(*got.columns))


def test_trending_hashtags_sorts_no_row_for_each_second(spark, small):
    ranked = trends.trending_hashtags(spark, small, out=None)
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" not in plan and ranked.where(F.col("rank") > 10).isEmpty()
