"""Operators against brute-force versions on small made-up inputs with odd rows."""

import random
from collections import Counter

from pyspark.sql import functions as F

from feedsketch.operators import frequency as fq
from feedsketch.operators import quantiles as qt
from feedsketch.operators import similarity as sim
from feedsketch.operators.scan import block_of, prefix_scan
from feedsketch.operators.windows import sliding_counts
from feedsketch.session import stored


def test_sliding_counts_equal_brute_force(spark):
    rnd = random.Random(5)
    occ = [(rnd.randrange(0, 400), rnd.choice(["#a", "#b", "#B", "#", "#c,"])) for _ in range(300)]
    occ += [(17, "#a")] * 5  # a repeated row
    df = spark.createDataFrame(occ, "s long, tag string").select(F.timestamp_seconds("s").alias("ts"), "tag")
    got = {(r["window_end"].timestamp(), r["tag"]): r["n"] for r in sliding_counts(df, "ts", "tag", 30, 3).collect()}
    want = Counter()
    for s, tag in occ:
        for end in range(0, 500, 3):
            if end - 30 <= s < end:
                want[(float(end), tag)] += 1
    assert got == dict(want)


def test_running_top_k_equals_brute_force(spark):
    rnd = random.Random(9)
    rows = [(b, rnd.choice([1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 1, 1, 2])) for b in range(0, 400) for _ in range(rnd.randrange(0, 4))]
    counts = Counter(rows)
    df = spark.createDataFrame([(b, u, n) for (b, u), n in counts.items()], "b long, user_id long, n long").select(
        F.timestamp_seconds("b").alias("bucket"), "user_id", "n")
    got = {}
    for r in fq.running_top_k(df, "user_id", "bucket", 3, block_of("bucket", 50), block_buckets=16).collect():
        got.setdefault(int(r["bucket"].timestamp()), []).append((r["rank"], r["user_id"], r["n"]))
    totals = Counter()
    want = {}
    for b in sorted({b for b, _ in counts}):
        for (bb, u), n in counts.items():
            if bb == b:
                totals[u] += n
        ranked = sorted(totals.items(), key=lambda kv: (-kv[1], kv[0]))[:3]
        want[b] = [(i + 1, u, n) for i, (u, n) in enumerate(ranked)]
    assert {b: sorted(v) for b, v in got.items()} == want


def test_prefix_scan_with_null_groups(spark):
    df = spark.createDataFrame([("x", 1, 1), ("x", 2, 2), (None, 1, 5), (None, 9, 1)], "g string, o long, v long")
    out = prefix_scan(df, "o", F.floor(F.col("o") / 2), {"v": "sum"}, by=["g"])
    assert sorted(((r["g"], r["o"], r["v_run"]) for r in out.collect()), key=repr) == sorted(
        [("x", 1, 1), ("x", 2, 3), (None, 1, 5), (None, 9, 6)], key=repr)


def _summary(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "value long")
    return qt.range_summary(df, "value", [], 0)


def test_quantile_examples(spark):
    cases = [
        (list(range(1, 7)), (6, 0.0, 8.0), (3, 3), [(2.0, 3.0), (3.0, 4.0), (5.0, 6.0)]),
        ([v for v in range(1, 9) for _ in range(2)], (16, 0.0, 16.0), (14, 2), [(2.0, 3.0), (4.0, 5.0), (6.0, 7.0)]),
        (list(range(1, 33)), (32, 0.0, 64.0), (31, 1), [(8.0, 9.0), (16.0, 17.0), (24.0, 25.0)]),
    ]
    for values, ext, halves, bounds in cases:
        s = _summary(spark, values)
        e = qt.extent(s, [], 0).collect()[0]
        assert (e["count"], e["lower"], e["upper"]) == ext
        h = {r["half"]: r["n"] for r in qt.halves(s, [], 0).collect()}
        assert (h["lower"], h["upper"]) == halves
        b = sorted((r["p"], r["lower"], r["upper"]) for r in qt.quantile_bounds(s, [], 0).collect())
        assert [(lo, hi) for _, lo, hi in b] == bounds


def test_extent_with_both_signs_uses_outer_edges(spark):
    e = qt.extent(_summary(spark, [-3, 5]), [], 0).collect()[0]
    assert (e["lower"], e["upper"]) == (-3.0, 6.0)


def test_coarsen_equals_building_at_the_coarser_level(spark):
    rnd = random.Random(1)
    df = spark.createDataFrame([(rnd.randrange(0, 5000),) for _ in range(2000)], "value long")
    coarse = qt.coarsen(qt.range_summary(df, "value", [], 0), [], 4)
    direct = qt.range_summary(df, "value", [], 4)
    assert sorted(map(tuple, coarse.collect())) == sorted(map(tuple, direct.select("leaf", "n", "total").collect()))


def test_exact_similar_pairs_equal_brute_force(spark):
    rnd = random.Random(4)
    sets = {i: {rnd.randrange(0, 25) for _ in range(rnd.randrange(1, 12))} for i in range(60)}
    sets[60] = set(sets[3])  # an exact copy
    rows = [(i, e) for i, s in sets.items() for e in s]
    df = spark.createDataFrame(rows, "set_id long, element long")
    for t in (0.5, 0.8):
        got = {(r["a"], r["b"]) for r in sim.exact_similar_pairs(df, t).collect()}
        want = {(a, b) for a in sets for b in sets if a < b
                and len(sets[a] & sets[b]) >= t * len(sets[a] | sets[b])}
        assert got == want


def test_sets_that_share_few_rare_elements_are_not_compared(spark):
    # Both hold 0 and 1, which are as rare as their own elements; 3 and 4 differ in one element.
    sets = {1: [0, 1, *range(10, 40)], 2: [0, 1, *range(40, 70)], 3: [*range(100, 130)], 4: [*range(101, 131)]}
    df = spark.createDataFrame([(i, e) for i, s in sets.items() for e in s], "set_id long, element long")
    assert [(r.a, r.b, r.n_both) for r in sim.similar_candidates(df, 0.5).collect()] == [(3, 4, 60)]


def test_null_elements_count_in_sizes_but_are_not_shared(spark):
    rows = [(1, 5), (1, 6), (1, 7), (1, None), (2, 5), (2, 6), (2, 7), (2, None), (3, None), (4, None), (None, 5), (None, 6)]
    df = spark.createDataFrame(rows, "set_id long, element long")
    assert [tuple(r) for r in sim.exact_similar_pairs(df, 0.5).collect()] == [(1, 2, 3, 5, 0.6)]


def test_minhash_estimates_known_similarities(spark):
    def pair(j, unshared, shared):
        rows = [("x", f"s{i}") for i in range(shared)] + [("y", f"s{i}") for i in range(shared)]
        rows += [("x", f"a{i}") for i in range(unshared)] + [("y", f"b{i}") for i in range(unshared)]
        return rows
    for j, unshared, shared in [(0.8, 1111, 8888), (0.25, 6000, 4000), (1.0, 0, 10000)]:
        df = spark.createDataFrame(pair(j, unshared, shared), "set_id string, element string")
        sigs = {r["set_id"]: r["signature"] for r in sim.minhash_signatures(df, 256, 1).collect()}
        est = sum(a == b for a, b in zip(sigs["x"], sigs["y"])) / 256
        assert abs(est - j) <= 4 * (j * (1 - j) / 256) ** 0.5 + 1e-9


def test_signature_of_union_is_positionwise_min(spark):
    rows = [(1, str(i)) for i in range(50)] + [(2, str(i)) for i in range(30, 90)]
    df = spark.createDataFrame(rows, "set_id long, element string")
    sigs = {r["set_id"]: r["signature"] for r in sim.minhash_signatures(df, 64, 1).collect()}
    union = spark.createDataFrame([(3, str(i)) for i in range(90)], "set_id long, element string")
    whole = sim.minhash_signatures(union, 64, 1).collect()[0]["signature"]
    assert whole == [min(a, b) for a, b in zip(sigs[1], sigs[2])]


def test_connected_components_follow_chains(spark):
    nodes = spark.createDataFrame([(i,) for i in range(1, 9)], "node long")
    edges = spark.createDataFrame([(5, 4), (4, 3), (3, 2), (7, 8)], "src long, dst long")
    labels = {r["node"]: r["label"] for r in sim.connected_components(nodes, edges).collect()}
    assert labels == {1: 1, 2: 2, 3: 2, 4: 2, 5: 2, 6: 6, 7: 7, 8: 7}


def test_connected_components_join_each_edge_about_once(spark, monkeypatch):
    chance = random.Random(3)
    edges = [(chance.randrange(600), chance.randrange(600)) for _ in range(500)]
    # One dense group, in which nearly every edge lies inside what the first round connects.
    edges += [(a, b) for a in range(1000, 1060) for b in range(1000, a)]
    want = {node: node for edge in edges for node in edge}
    while any(want[a] != want[b] for a, b in edges):
        for a, b in edges:
            want[a] = want[b] = min(want[a], want[b])
    left = []

    def counted(df, name):
        table = stored(df, name)
        if name == "component-edges":
            left.append(table.count())
        return table

    monkeypatch.setattr(sim, "stored", counted)
    got = sim.connected_components(spark.createDataFrame([(n,) for n in want], "node long"), spark.createDataFrame(edges, "src long, dst long"))
    assert {r["node"]: r["label"] for r in got.collect()} == want
    assert left[-1] == 0 and sum(left) < 1.2 * left[0]


def test_cms_overall_ranking_equals_evaluating_every_candidate(spark, small):
    from feedsketch.plans import activity
    from feedsketch.plans.common import scan_block

    got = sorted(map(tuple, activity.approx_top_users_overall(spark, small).collect()))
    counts = activity._counts(spark, small, 100)
    sizes = prefix_scan(counts.groupBy("bucket").agg(F.sum("n").alias("n_total")), "bucket", scan_block(100),
                        {"n_total": "sum"}).select("bucket", F.col("n_total_run").alias("n_so_far"))
    est = activity._batch_estimates(counts, 0.01, 1e-10, 1)
    first = est.where(F.col("estimate") >= 0.001 * F.col("n_total")).groupBy("user_id").agg(
        F.min("bucket").alias("bucket"))
    index = fq.bucket_index(counts.select("bucket"), "bucket", scan_block(100))
    everyone = fq.carry_forward(first, ["user_id"], "bucket", index)
    cells = fq.cms_cells_from_counts(counts, "user_id", ["bucket"])
    overall = fq.cms_running_estimate(fq.cumulative_cells(cells, "bucket"), everyone, "user_id", "bucket")
    scored = overall.join(sizes, "bucket").where(F.col("estimate") >= 0.001 * F.col("n_so_far"))
    from feedsketch.operators.ranking import by_count_then_key, top_k
    want = sorted(map(tuple, top_k(scored, ["bucket"], by_count_then_key("estimate", "user_id"), 5).select(
        "bucket", "rank", "user_id", "estimate").collect()))
    assert got == want
