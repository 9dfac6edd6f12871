import random
import time

from pyspark.sql import functions as F

from feedsketch.operators import distinct, frequency as fq
from feedsketch.operators.scan import block_of


def test_small_hll_is_exact(spark):
    df = spark.createDataFrame([(k,) for k in [1, 1, 2, 2, 3, 3, 4, 4, 5, 5]], "key int")
    row = distinct.distinct_report(df, "key", [], 4).collect()[0]
    assert (row["exact"], row["estimate"]) == (5, 5)


def test_merged_sketches_equal_the_sketch_of_the_union(spark):
    df = spark.range(0, 50000).select((F.col("id") % 7).alias("g"), F.col("id").alias("k"))
    parts = distinct.hll_sketches(df, "k", ["g"], 12)
    merged = distinct.hll_merge(parts, []).collect()[0]["estimate"]
    whole = df.agg(F.hll_sketch_estimate(F.hll_sketch_agg("k", 12))).collect()[0][0]
    assert merged == whole
    assert abs(whole - 50000) <= 50000 * 5 * 1.04 / 64


def test_running_hll_tracks_the_exact_running_count(spark):
    rnd = random.Random(7)
    rows = [(b, rnd.randrange(0, 40000)) for b in range(60) for _ in range(500)]
    df = spark.createDataFrame(rows, "b long, key long").select(
        F.timestamp_seconds("b").alias("bucket"), "key")
    block = block_of("bucket", 10)
    est = {r["bucket"]: r["estimate"] for r in distinct.running_hll(df, "key", "bucket", block, 14).collect()}
    run = {r["bucket"]: r["n_overall"] for r in distinct.running_distinct(df, "key", "bucket", block).collect()}
    assert est.keys() == run.keys()
    for b, exact in run.items():
        assert abs(est[b] - exact) <= max(2, 5 * 1.04 / 128 * exact)


def test_count_min_matches_the_small_example(spark):
    df = spark.createDataFrame([(k,) for k in [1, 1, 3, 4, 5]], "key long")
    cells = fq.cms_cells(df, "key", [], eps=0.001, delta=1e-10, seed=1)
    assert fq.cms_total(cells, []).collect()[0]["n_total"] == 5
    probes = spark.createDataFrame([(1,), (2,), (3,)], "key long")
    got = {r["key"]: r["estimate"] for r in fq.cms_estimate(cells, probes, "key", [], 0.001, 1e-10, 1).collect()}
    assert got == {1: 2, 2: 0, 3: 1}


def test_count_min_never_undercounts_and_rows_sum_to_n(spark):
    rnd = random.Random(3)
    keys = [int(rnd.paretovariate(1.2)) for _ in range(5000)]
    df = spark.createDataFrame([(k,) for k in keys], "key long")
    cells = fq.cms_cells(df, "key", [], eps=0.05, delta=0.01, seed=1)
    sums = {r["row"]: r["s"] for r in cells.groupBy("row").agg(F.sum("n").alias("s")).collect()}
    assert set(sums.values()) == {5000}
    exact = {}
    for k in keys:
        exact[k] = exact.get(k, 0) + 1
    probes = spark.createDataFrame([(k,) for k in exact], "key long")
    for r in fq.cms_estimate(cells, probes, "key", [], 0.05, 0.01, 1).collect():
        assert exact[r["key"]] <= r["estimate"] <= exact[r["key"]] + 0.05 * 5000 * 3


def test_register_estimator_is_accurate_across_ranges(spark):
    import numpy as np

    from feedsketch.operators.distinct import hll_estimate_column

    lg_k = 12
    m, q = 2**lg_k, 64 - lg_k
    rng = np.random.default_rng(2)
    rows = []
    for n in [50, 3000, 12000, 40000, 300000]:
        registers = [0] * m
        for h in (int(x) for x in rng.integers(0, 2**63, size=n, dtype=np.int64)):
            h = (h << 1) | (h & 1)
            index, rest = h >> (64 - lg_k), (h << lg_k) & (2**64 - 1)
            registers[index] = max(registers[index], min(64 - rest.bit_length(), q) + 1)
        low = sum(2.0 ** -r for r in registers if 1 <= r <= q)
        rows.append((n, low, registers.count(0), registers.count(q + 1)))
    df = spark.createDataFrame(rows, "n long, low double, zeros long, maxed long")
    for r in df.select("n", hll_estimate_column(F.col("low"), F.col("zeros"), F.col("maxed"), lg_k).alias("e")).collect():
        assert abs(r["e"] - r["n"]) <= max(2, 4 * 1.04 / 64 * r["n"])
