"""Who posts most: exact counts, rankings, and Count-Min sketches of authors.

Buckets are 100-second arrival windows by default, as in the original
report; every job takes the length as a parameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsketch.functions.text import hashtags
from feedsketch.functions.time import floor_time
from feedsketch.operators import frequency as fq
from feedsketch.operators.dense_sketches import counted_estimates, estimates_so_far, top_estimates_so_far
from feedsketch.operators.joins import join_on
from feedsketch.operators.ranking import by_count_then_key, top_k
from feedsketch.operators.scan import prefix_scan
from feedsketch.session import new_run_dir
from feedsketch.plans.sql_fragments import bucket as sql_bucket
from feedsketch.plans.common import (
    authors_by_bucket,
    feed,
    resolve_out,
    save_report,
    scan_block,
    watch_accounts,
)

EPS, DELTA, SEED, SHARE = 0.01, 1e-10, 1, 0.001


def _counts(spark: SparkSession, root: str, length) -> DataFrame:
    return fq.exact_counts(authors_by_bucket(feed(spark, root), length), "user_id", ["bucket"])


_COUNTS_SQL = f"""
SELECT {sql_bucket(100)} AS bucket, "user".id AS user_id, CAST(count(*) AS BIGINT) AS n
FROM feed_posts WHERE "user".id IS NOT NULL GROUP BY ALL
"""

# Reference SQL: rows per author per 100-second arrival bucket.
USER_COUNTS_SQL = _COUNTS_SQL

# Reference SQL: per bucket and active author, rows in the bucket and rows so far.
RUNNING_USER_COUNTS_SQL = f"""
SELECT bucket, user_id, n AS n_batch,
       CAST(sum(n) OVER (PARTITION BY user_id ORDER BY bucket) AS BIGINT) AS n_overall
FROM ({_COUNTS_SQL})
"""

# Reference SQL: five authors with most rows per bucket, count desc then id asc.
TOP_USERS_BY_COUNT_SQL = f"""
SELECT bucket, CAST(rank AS INTEGER) AS rank, user_id, n FROM (
  SELECT *, row_number() OVER (PARTITION BY bucket ORDER BY n DESC, user_id) AS rank FROM ({_COUNTS_SQL}))
WHERE rank <= 5
"""

# Reference SQL: the five largest author ids per bucket with their counts.
TOP_USERS_BY_KEY_SQL = f"""
SELECT bucket, CAST(rank AS INTEGER) AS rank, user_id, n FROM (
  SELECT *, row_number() OVER (PARTITION BY bucket ORDER BY user_id DESC) AS rank FROM ({_COUNTS_SQL}))
WHERE rank <= 5
"""

# Reference SQL: after each bucket, five authors with most rows so far (idle authors keep totals).
TOP_USERS_OVERALL_SQL = f"""
WITH c AS ({_COUNTS_SQL}),
run AS (SELECT bucket, user_id, sum(n) OVER (PARTITION BY user_id ORDER BY bucket) AS tot FROM c),
buckets AS (SELECT DISTINCT bucket FROM c),
latest AS (SELECT b.bucket, r.user_id, max(r.tot) AS n FROM buckets b JOIN run r ON r.bucket <= b.bucket
           GROUP BY b.bucket, r.user_id)
SELECT bucket, CAST(rank AS INTEGER) AS rank, user_id, CAST(n AS BIGINT) AS n FROM (
  SELECT *, row_number() OVER (PARTITION BY bucket ORDER BY n DESC, user_id) AS rank FROM latest)
WHERE rank <= 5
"""

# Reference SQL: items per 100-second bucket and items up to it.
CMS_TOTAL_SQL = f"""
SELECT bucket, n_total, CAST(sum(n_total) OVER (ORDER BY bucket) AS BIGINT) AS n_overall FROM (
  SELECT {sql_bucket(100)} AS bucket, CAST(count(*) AS BIGINT) AS n_total
  FROM feed_posts WHERE "user".id IS NOT NULL GROUP BY ALL)
"""


def user_counts(spark: SparkSession, root: str, length=100) -> DataFrame:
    """Rows per author per arrival bucket."""
    return _counts(spark, root, length).select("bucket", "user_id", F.col("n").cast("long"))


def running_user_counts(spark: SparkSession, root: str, length=100) -> DataFrame:
    """For each author active in a bucket: rows in the bucket and rows so far."""
    counts = _counts(spark, root, length)
    return fq.running_counts(counts, "user_id", "bucket").select(
        "bucket", "user_id", F.col("n").alias("n_batch"), "n_overall")


def top_users_by_count(spark: SparkSession, root: str, length=100, k: int = 5) -> DataFrame:
    """The k authors with most rows in each bucket (count desc, id asc)."""
    ranked = top_k(_counts(spark, root, length), ["bucket"], by_count_then_key("n", "user_id"), k)
    return ranked.select("bucket", "rank", "user_id", "n")


def top_users_by_key(spark: SparkSession, root: str, length=100, k: int = 5) -> DataFrame:
    """The k largest author ids in each bucket with their counts.

    This is the per-batch list as the original report printed it: ordered
    by id, not by count.
    """
    ranked = top_k(_counts(spark, root, length), ["bucket"], [F.col("user_id").desc()], k)
    return ranked.select("bucket", "rank", "user_id", "n")


def _top_overall(counts: DataFrame, length, k: int) -> DataFrame:
    return fq.running_top_k(counts, "user_id", "bucket", k, scan_block(length)).select(
        "bucket", "rank", "user_id", "n")


def top_users_overall(spark: SparkSession, root: str, length=100, k: int = 5) -> DataFrame:
    """After each bucket, the k authors with most rows so far; idle authors keep totals."""
    return _top_overall(_counts(spark, root, length), length, k)


def cms_cells(spark: SparkSession, root: str, length=100, eps=EPS, delta=DELTA, seed=SEED) -> DataFrame:
    """Count-Min sketch of authors per bucket, as non-zero cell rows."""
    counts = _counts(spark, root, length)
    return fq.cms_cells_from_counts(counts, "user_id", ["bucket"], eps, delta, seed)


def cms_total(spark: SparkSession, root: str, length=100) -> DataFrame:
    """Items each bucket's sketch holds, and items up to and including it."""
    rows = authors_by_bucket(feed(spark, root), length)
    per_bucket = rows.groupBy("bucket").agg(F.count("*").cast("long").alias("n_total"))
    scanned = prefix_scan(per_bucket, "bucket", scan_block(length), {"n_total": "sum"})
    return scanned.select("bucket", "n_total", F.col("n_total_run").cast("long").alias("n_overall"))


def cms_overall(spark: SparkSession, root: str, length=100, eps=EPS, delta=DELTA, seed=SEED) -> DataFrame:
    """After each bucket, the merged sketch of all buckets so far, as cell rows."""
    counts = _counts(spark, root, length)
    cells = fq.cms_cells_from_counts(counts, "user_id", ["bucket"], eps, delta, seed)
    cumulative = fq.cumulative_cells(cells, "bucket")
    index = fq.bucket_index(counts.select("bucket"), "bucket", scan_block(length))
    return fq.carry_forward(cumulative, ["row", "col"], "bucket", index).select("bucket", "row", "col", "n")


def cms_estimate_watch(spark: SparkSession, root: str, eps: float = 0.001, delta=DELTA, seed=SEED) -> DataFrame:
    """Whole-feed Count-Min estimate of each watched account, beside its exact count."""
    rows = authors_by_bucket(feed(spark, root), 1).select("user_id")
    counts = rows.groupBy("user_id").agg(F.count("*").alias("n"))
    cells = fq.cms_cells_from_counts(counts, "user_id", [], eps, delta, seed)
    n_total = rows.agg(F.count("*").cast("long").alias("n_total"))
    probes = (
        watch_accounts(spark, root).where(F.col("account_id").isNotNull())
        .select(F.col("account_id").alias("user_id")).distinct()
    )
    est = fq.cms_estimate(cells, probes, "user_id", [], eps, delta, seed)
    exact = probes.join(counts, "user_id", "left").select(
        "user_id", F.coalesce("n", F.lit(0)).cast("long").alias("exact"))
    return (
        join_on(exact.join(est, "user_id"), n_total, [])
        .select(F.col("user_id").alias("account_id"), "exact", "estimate", "n_total")
    )


def batch_estimates(counts: DataFrame, eps=EPS, delta=DELTA, seed=SEED) -> DataFrame:
    """Per bucket and active author: exact count ``n``, sketch ``estimate`` and bucket size ``n_total``."""
    return _batch_estimates(counts, eps, delta, seed)


def _batch_estimates(counts: DataFrame, eps, delta, seed) -> DataFrame:
    """Per bucket and active author: exact count, sketch estimate and bucket size N."""
    return counted_estimates(counts.select("bucket", "user_id", "n"), "user_id", "bucket", eps, delta, seed)


def heavy_hitters(spark: SparkSession, root: str, length=100, share=SHARE, eps=EPS, delta=DELTA, seed=SEED) -> DataFrame:
    """Authors whose bucket estimate reaches ``share`` of the bucket's rows."""
    est = _batch_estimates(_counts(spark, root, length), eps, delta, seed)
    return est.where(F.col("estimate") >= F.lit(share) * F.col("n_total")).select(
        "bucket", "user_id", "estimate", F.col("n").cast("long").alias("exact"),
        (F.lit(share) * F.col("n_total")).cast("double").alias("threshold"),
        (F.lit(eps) * F.col("n_total")).cast("double").alias("eps_n"),
    )


def _approx_top_batch(est: DataFrame, k: int, share) -> DataFrame:
    heavy = est.where(F.col("estimate") >= F.lit(share) * F.col("n_total"))
    return top_k(heavy, ["bucket"], by_count_then_key("estimate", "user_id"), k).select(
        "bucket", "rank", "user_id", "estimate")


def approx_top_users(spark: SparkSession, root: str, length=100, k: int = 5, share=SHARE, eps=EPS,
                     delta=DELTA, seed=SEED) -> DataFrame:
    """Top k authors per bucket among the bucket sketch's heavy hitters, by estimate."""
    return _approx_top_batch(_batch_estimates(_counts(spark, root, length), eps, delta, seed), k, share)


def _kept(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in the checkpoint folder, for results that several steps start from."""
    return save_report(df, new_run_dir(df.sparkSession, name))


def _approx_top_overall(counts: DataFrame, est: DataFrame, length, k: int, share, eps, delta, seed,
                        prior_heavy: DataFrame | None = None) -> DataFrame:
    """Top k by the merged sketch so far, among authors heavy in some bucket so far.

    ``est`` is ``batch_estimates`` of ``counts``, which is read more than once.
    """
    heavy_rows = est.where(F.col("estimate") >= F.lit(share) * F.col("n_total")).select(
        "user_id", F.col("bucket").alias("first_heavy"))
    if prior_heavy is not None:
        # The summary bucket of the past is not a bucket of its own: its heavy
        # authors are those heavy in some earlier bucket.
        marker = F.to_timestamp(F.lit(HISTORY_BUCKET))
        heavy_rows = heavy_rows.where(F.col("first_heavy") != marker).unionByName(prior_heavy)
    first_heavy = heavy_rows.groupBy("user_id").agg(F.min("first_heavy").alias("bucket"))
    return top_estimates_so_far(counts, first_heavy, "user_id", "bucket", k, share, scan_block(length), eps, delta, seed)


def approx_top_users_overall(spark: SparkSession, root: str, length=100, k: int = 5, share=SHARE, eps=EPS,
                             delta=DELTA, seed=SEED) -> DataFrame:
    """After each bucket, top k authors by the merged sketch's estimates so far."""
    counts = _kept(_counts(spark, root, length), "author-counts")
    return _approx_top_overall(counts, _batch_estimates(counts, eps, delta, seed), length, k, share, eps, delta, seed)


def most_active_users(spark: SparkSession, root: str, length=100, k: int = 5, share=SHARE, eps=EPS,
                      delta=DELTA, seed=SEED, out: str | None = "checkpoint") -> DataFrame:
    """Four rankings per bucket: exact and Count-Min, of the bucket and of all buckets so far."""
    report = most_active_from_counts(_counts(spark, root, length), length, k, share, eps, delta, seed)
    return save_report(report, resolve_out(spark, out, "most_active_users")) if out else report


HISTORY_BUCKET = "1970-01-01 00:00:00"


def most_active_from_counts(counts: DataFrame, length=100, k: int = 5, share=SHARE, eps=EPS, delta=DELTA,
                            seed=SEED, history: DataFrame | None = None,
                            history_heavy: DataFrame | None = None) -> DataFrame:
    """The four rankings from per-bucket author counts ``bucket, user_id, n``.

    ``history`` (``user_id, n``: totals of all earlier buckets) and
    ``history_heavy`` (``user_id``: authors heavy in some earlier bucket) let
    a caller rank new buckets against a summary of the past instead of all
    of its buckets.  The summary becomes one bucket before the others: its
    counts give the totals so far and its Count-Min cells the merged sketch,
    since cells of disjoint rows add.  Its own rows are not reported.
    """
    prior_heavy = None
    if history is not None:
        marker = F.to_timestamp(F.lit(HISTORY_BUCKET))
        counts = counts.unionByName(history.select(marker.alias("bucket"), "user_id", F.col("n").cast("long")))
        if history_heavy is not None:
            prior_heavy = history_heavy.select("user_id", marker.alias("first_heavy"))
    report = _four_rankings(counts, length, k, share, eps, delta, seed, prior_heavy)
    if history is not None:
        report = report.where(F.col("bucket") != F.to_timestamp(F.lit(HISTORY_BUCKET)))
    return report


def _four_rankings(counts: DataFrame, length, k, share, eps, delta, seed, prior_heavy) -> DataFrame:
    counts = _kept(counts, "author-counts")
    est = _kept(_batch_estimates(counts, eps, delta, seed), "batch-estimates")
    exact_batch = top_k(counts, ["bucket"], by_count_then_key("n", "user_id"), k).select(
        "bucket", F.lit("exact").alias("method"), F.lit("batch").alias("scope"), "rank", "user_id", "n")
    exact_overall = _top_overall(counts, length, k).select(
        "bucket", F.lit("exact").alias("method"), F.lit("overall").alias("scope"), "rank", "user_id", "n")
    cms_batch = _approx_top_batch(est, k, share).select(
        "bucket", F.lit("cms").alias("method"), F.lit("batch").alias("scope"), "rank", "user_id",
        F.col("estimate").alias("n"))
    cms_overall_rank = _approx_top_overall(counts, est, length, k, share, eps, delta, seed,
                                           prior_heavy=prior_heavy).select(
        "bucket", F.lit("cms").alias("method"), F.lit("overall").alias("scope"), "rank", "user_id",
        F.col("estimate").alias("n"))
    return (
        exact_batch.unionByName(exact_overall).unionByName(cms_batch).unionByName(cms_overall_rank)
        .select("bucket", "method", "scope", F.col("rank").cast("int"), "user_id", F.col("n").cast("long"))
    )


def hashtag_heavy_hitters(spark: SparkSession, root: str, length=3600, share: float = 0.001,
                          eps: float = 0.0002, delta=DELTA, seed=SEED) -> DataFrame:
    """Hashtags holding at least ``share`` of each hour's hashtag occurrences, via Count-Min.

    Candidates are the bucket's distinct tags; a tag is reported when its
    estimate reaches ``share * N``.
    """
    tags = feed(spark, root).select(
        floor_time("received_at", length).alias("bucket"), F.explode(hashtags("text")).alias("tag"))
    counts = tags.groupBy("bucket", "tag").agg(F.count("*").alias("n"))
    return (
        counted_estimates(counts, "tag", "bucket", eps, delta, seed)
        .where(F.col("estimate") >= F.lit(share) * F.col("n_total"))
        .select("bucket", "tag", "estimate", F.col("n").cast("long").alias("exact"), "n_total")
    )


def heavy_hitters_overall(spark: SparkSession, root: str, length=100, share=SHARE, eps=EPS, delta=DELTA,
                          seed=SEED) -> DataFrame:
    """After each bucket, authors whose merged-sketch estimate reaches ``share`` of all rows so far.

    Candidates are the authors reported heavy in some bucket so far (an
    author heavy overall is heavy in at least one bucket), each looked up in
    every later bucket's merged sketch.
    """
    counts = _kept(_counts(spark, root, length), "author-counts")
    est = _batch_estimates(counts, eps, delta, seed)
    first_heavy = _kept(
        est.where(F.col("estimate") >= F.lit(share) * F.col("n_total"))
        .groupBy("user_id").agg(F.min("bucket").alias("bucket")), "first-heavy")
    return estimates_so_far(counts, first_heavy, "user_id", "bucket", share, scan_block(length), eps, delta, seed)
