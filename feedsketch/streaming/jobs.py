"""Streaming forms of the feed reports.

Each job reads landed feed files as a stream with the declared schema and
keeps its state in a checkpoint under ``run_dir`` (a folder on shared
storage), so that a stopped query resumes without losing or recounting a
batch.  Two state styles are used:

* Spark's own stateful operators (deduplication, grouped aggregation) where
  the report is a running total: distinct authors, sketch cells, per-author
  and per-hour counts.
* ``foreachBatch`` with ``BatchState`` tables where a report row depends on
  its arrival bucket and on everything before it.  Files may come in any order
  and split a bucket: each batch adds a summary of its rows to the state, and
  the buckets it touched, with all later ones that depend on them, are
  reported again.  The latest report of a bucket counts.

A job ends when it has read what has landed.  With ``every`` (such as
``"10 seconds"``) it keeps looking for new files until its query is stopped,
for example by ``spark.streams.active[0].stop()`` in another thread.

Every job returns the current report as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedsketch.functions.text import hashtags, tokens
from feedsketch.functions.time import bucket_seconds, floor_time
from feedsketch.operators import frequency as fq
from feedsketch.operators.ranking import by_count_then_key, top_k
from feedsketch.operators.windows import top_of_windows
from feedsketch.plans import activity as activity_plans
from feedsketch.plans import words as word_plans
from feedsketch.plans.audience import audience_from_authors
from feedsketch.plans.common import authors_by_bucket
from feedsketch.session import new_run_dir
from feedsketch.sources import read_feed_stream
from feedsketch.streaming.state import BatchState


FEED_FILES = "feed_posts*.parquet"


def _source(spark: SparkSession, source_dir: str, file_glob: str | None, max_files: int | None) -> DataFrame:
    return read_feed_stream(spark, source_dir, file_glob, max_files)


def _state(spark: SparkSession, run_dir: str | None, name: str) -> BatchState:
    """State of one run of job ``name``: ``run_dir``, or a new folder under the checkpoint root."""
    return BatchState(spark, run_dir or new_run_dir(spark, name))


def run_query(stream: DataFrame, state: BatchState, name: str, handler, mode: str = "append", every: str | None = None) -> None:
    """Run ``stream`` with its checkpoint in the state folder, over what has landed or until it is stopped."""
    writer = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", state.checkpoint(name))
        .foreachBatch(handler)
    )
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    query = writer.start()
    query.awaitTermination()


def _summarised(state: BatchState, summarise, report):
    """A batch handler that adds ``summarise(batch)`` to the state and calls ``report`` for the time it touched.

    The summary has one row or more for each ``bucket``; ``report`` gets the
    batch number and the first and last bucket, in microseconds.
    """
    def handler(batch: DataFrame, batch_id: int) -> None:
        rows = summarise(batch).persist()
        micros = F.unix_micros("bucket")
        first, last = rows.agg(F.min(micros), F.max(micros)).first()
        if first is not None:
            state.write("summary", rows, batch_id, last)
            report(batch_id, first, last)
        rows.unpersist()

    return handler


def _latest_report(state: BatchState, name: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """The report rows of each key from the latest batch that wrote them."""
    rows = state.read(name, schema)
    w = Window.partitionBy(*keys).orderBy(F.col("batch").desc())
    return rows.withColumn("_r", F.rank().over(w)).where("_r = 1").drop("_r", "batch")


# -- running totals in Spark's own state ----------------------------------------------------------

RUNNING_DISTINCT_SCHEMA = T.StructType([T.StructField("exact", T.LongType()), T.StructField("estimate", T.LongType())])


def running_distinct_stream(spark: SparkSession, source_dir: str, run_dir: str | None = None, file_glob: str | None = FEED_FILES,
                            max_files: int | None = None, every: str | None = None, lg_k: int = 18) -> DataFrame:
    """One running count of distinct authors, exact (deduplication state) and by HyperLogLog."""
    state = _state(spark, run_dir, "running_distinct_stream")
    authors = _source(spark, source_dir, file_glob, max_files).select(F.col("user.id").alias("user_id")).where(
        F.col("user_id").isNotNull())
    totals = authors.dropDuplicates(["user_id"]).groupBy().agg(
        F.count("*").cast("long").alias("exact"), F.hll_sketch_agg("user_id", lg_k).alias("sketch"))

    def handler(df: DataFrame, batch_id: int) -> None:
        state.write("result", df.select("exact", F.hll_sketch_estimate("sketch").cast("long").alias("estimate")), batch_id)

    run_query(totals, state, "running_distinct", handler, mode="complete", every=every)
    return state.latest("result", RUNNING_DISTINCT_SCHEMA)


CELL_SCHEMA = T.StructType([T.StructField(n, t) for n, t in
                            [("row", T.IntegerType()), ("col", T.IntegerType()), ("n", T.LongType())]])


def cms_state_stream(spark: SparkSession, source_dir: str, run_dir: str | None = None, file_glob: str | None = FEED_FILES,
                     max_files: int | None = None, every: str | None = None, eps: float = 0.01, delta: float = 1e-10, seed: int = 1) -> DataFrame:
    """The whole-feed Count-Min sketch of authors as streaming aggregation state.

    The state is one counter per cell (depth x width), so complete output
    stays the size of the sketch whatever the feed's volume.
    """
    state = _state(spark, run_dir, "cms_state_stream")
    authors = _source(spark, source_dir, file_glob, max_files).select(F.col("user.id").alias("user_id")).where(
        F.col("user_id").isNotNull())
    cells = fq.with_cms_positions(authors, "user_id", eps, delta, seed).groupBy("row", "col").agg(
        F.count("*").cast("long").alias("n"))

    def handler(df: DataFrame, batch_id: int) -> None:
        state.write("result", df.select(F.col("row").cast("int"), F.col("col").cast("int"), "n"), batch_id)

    run_query(cells, state, "cms_state", handler, mode="complete", every=every)
    return state.latest("result", CELL_SCHEMA)


TOP_SCHEMA = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("n", T.LongType())])


def user_counts_stream(spark: SparkSession, source_dir: str, run_dir: str | None = None, file_glob: str | None = FEED_FILES,
                       max_files: int | None = None, every: str | None = None, k: int = 5) -> DataFrame:
    """Per-author totals as streaming state, and the overall top k.

    Only authors whose totals changed leave the state each batch (update
    mode).  Totals only grow, so the new top k lies within the previous top
    k and the changed authors; nothing else is read.
    """
    state = _state(spark, run_dir, "user_counts_stream")
    totals = (
        _source(spark, source_dir, file_glob, max_files).select(F.col("user.id").alias("user_id"))
        .where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count("*").cast("long").alias("n"))
    )

    def handler(changed: DataFrame, batch_id: int) -> None:
        previous = state.latest("top", TOP_SCHEMA, batch_id)
        merged = previous.unionByName(changed.select("user_id", "n")).groupBy("user_id").agg(F.max("n").alias("n"))
        state.write("top", top_k(merged, [], by_count_then_key("n", "user_id"), k).select("user_id", "n"), batch_id)

    run_query(totals, state, "user_counts", handler, mode="update", every=every)
    top = state.latest("top", TOP_SCHEMA)
    return top_k(top, [], by_count_then_key("n", "user_id"), k).select("rank", "user_id", "n")


HOURLY_SCHEMA = T.StructType([T.StructField("bucket", T.TimestampType()), T.StructField("tag", T.StringType()),
                              T.StructField("n", T.LongType())])


def hashtag_counts_stream(spark: SparkSession, source_dir: str, run_dir: str | None = None, file_glob: str | None = FEED_FILES,
                          max_files: int | None = None, every: str | None = None, length=3600) -> DataFrame:
    """Hourly hashtag counts kept current; each batch writes the counts it changed.

    Buckets are arrival hours, so a row is never late for its own bucket and
    nothing is dropped.  The report is each (bucket, tag)'s latest count.
    """
    state = _state(spark, run_dir, "hashtag_counts_stream")
    counts = (
        _source(spark, source_dir, file_glob, max_files)
        .select(floor_time("received_at", length).alias("bucket"), F.explode(hashtags("text")).alias("tag"))
        .groupBy("bucket", "tag").agg(F.count("*").cast("long").alias("n"))
    )

    def handler(changed: DataFrame, batch_id: int) -> None:
        state.write("changes", changed.select("bucket", "tag", "n"), batch_id)

    run_query(counts, state, "hashtag_counts", handler, mode="update", every=every)
    return _latest_report(state, "changes", ["bucket", "tag"], HOURLY_SCHEMA).select("bucket", "tag", "n")


# -- per-bucket reports with foreachBatch state ---------------------------------------------------

AUTHOR_ROWS = T.StructType([T.StructField("bucket", T.TimestampType()), T.StructField("user_id", T.LongType())])
AUDIENCE_SCHEMA = T.StructType([T.StructField(n, t) for n, t in [
    ("bucket", T.TimestampType()), ("exact_batch", T.LongType()), ("approx_batch", T.LongType()),
    ("exact_overall", T.LongType()), ("approx_overall", T.LongType())]])


def _first_buckets(rows: DataFrame) -> DataFrame:
    return rows.groupBy("user_id").agg(F.min("bucket").alias("bucket"))


def audience_size_stream(spark: SparkSession, source_dir: str, run_dir: str | None = None, file_glob: str | None = FEED_FILES,
                         max_files: int | None = None, every: str | None = None, length=1, lg_k: int = 18) -> DataFrame:
    """Distinct authors per arrival bucket and so far, exactly and by HyperLogLog, from a stream.

    State: the authors of each bucket, and the bucket each author was first
    seen in.  The authors from before a batch's first bucket count as one
    earlier bucket, so its report costs what they and its own time hold.
    """
    state = _state(spark, run_dir, "audience_size_stream")
    rows = authors_by_bucket(_source(spark, source_dir, file_glob, max_files), length)

    def report(batch_id: int, first: int, last: int) -> None:
        known = state.running("authors", AUTHOR_ROWS, _first_buckets, batch_id)
        recent = state.read("summary", AUTHOR_ROWS, batch_id + 1, since=first)
        own = _first_buckets(recent.where(F.col("batch") == batch_id))
        fresh = own.join(known.withColumnRenamed("bucket", "_known"), "user_id", "left").where("_known is null or bucket < _known")
        state.add_running("authors", AUTHOR_ROWS, _first_buckets, fresh.select("bucket", "user_id"), batch_id)
        start = F.timestamp_micros(F.lit(first))
        past = F.timestamp_micros(F.lit(first - bucket_seconds(length) * 1_000_000))
        earlier = known.where(F.col("bucket") < start).select(past.alias("bucket"), "user_id")
        found = audience_from_authors(recent.drop("batch").unionByName(earlier), length, lg_k)
        state.write("report", found.where(F.col("bucket") >= start), batch_id)

    handler = _summarised(state, lambda batch: batch.distinct(), report)
    run_query(rows, state, "audience_size", handler, every=every)
    return _latest_report(state, "report", ["bucket"], AUDIENCE_SCHEMA)


TEXT_ROWS = T.StructType([T.StructField("bucket", T.TimestampType()), T.StructField("text", T.StringType())])
WORD_SCHEMA = T.StructType([T.StructField(n, t) for n, t in [
    ("bucket", T.TimestampType()), ("word", T.StringType()), ("n_tokens", T.LongType()),
    ("bloom_hit", T.BooleanType()), ("token_hit", T.BooleanType()), ("substring_hit", T.BooleanType()),
    ("mismatch", T.BooleanType()), ("false_positive", T.BooleanType())]])


def word_watch_stream(spark: SparkSession, source_dir: str, run_dir: str | None = None, word: str = "politic",
                      file_glob: str | None = FEED_FILES, max_files: int | None = None, every: str | None = None, length=120,
                      fpp: float = 0.005, seed: int = 1) -> DataFrame:
    """The batch word check on a stream: each bucket's filter is built from all its texts and from them only.

    A filter's size follows from its bucket's number of tokens, so the state
    keeps the texts, and a bucket that gets more is filtered anew.
    """
    state = _state(spark, run_dir, "word_watch_stream")
    rows = _source(spark, source_dir, file_glob, max_files).where(F.col("text").isNotNull()).select(
        floor_time("received_at", length).alias("bucket"), "text")

    def report(batch_id: int, first: int, last: int) -> None:
        recent = state.read("summary", TEXT_ROWS, batch_id + 1, since=first)
        touched = recent.where(F.col("batch") == batch_id).select("bucket").distinct()
        texts = recent.join(touched, "bucket", "left_semi").withColumn("toks", tokens("text"))
        state.write("report", word_plans.word_watch_columns(word_plans.probe_bucket_rows(texts, fpp, seed, [word])), batch_id)

    run_query(rows, state, "word_watch", _summarised(state, lambda batch: batch, report), every=every)
    return _latest_report(state, "report", ["bucket", "word"], WORD_SCHEMA)


TAG_COUNTS = T.StructType([T.StructField("bucket", T.TimestampType()), T.StructField("tag", T.StringType()),
                           T.StructField("n", T.LongType())])
TRENDING_SCHEMA = T.StructType([T.StructField(n, t) for n, t in [
    ("window_end", T.TimestampType()), ("rank", T.IntegerType()), ("tag", T.StringType()), ("n", T.LongType())]])


def _tag_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("bucket", "tag").agg(F.count("*").alias("n"))


def trending_hashtags_stream(spark: SparkSession, source_dir: str, run_dir: str | None = None, file_glob: str | None = FEED_FILES,
                             max_files: int | None = None, every: str | None = None, window=300, slide=1, k: int = 10,
                             console: bool = True) -> DataFrame:
    """Top k hashtags of every sliding arrival window, from a stream.

    State: hashtag counts per pane (slide interval).  A batch ranks the
    windows again that hold one of its panes, and reads no older ones than
    they do.  With ``console``, each batch prints the ranking of the window
    that ends with its newest pane.
    """
    state = _state(spark, run_dir, "trending_hashtags_stream")
    slide_us, window_us = bucket_seconds(slide) * 1_000_000, bucket_seconds(window) * 1_000_000
    rows = _source(spark, source_dir, file_glob, max_files).select(
        floor_time("received_at", slide).alias("bucket"), F.explode(hashtags("text")).alias("tag"))

    def report(batch_id: int, first: int, last: int) -> None:
        until = F.timestamp_micros(F.lit(last + window_us))
        panes = state.read("summary", TAG_COUNTS, batch_id + 1, since=first - window_us).where(F.col("bucket") < until)
        panes = panes.groupBy(F.unix_micros("bucket").alias("_pane"), "tag").agg(F.sum("n").alias("_n"))
        ranked = top_of_windows(panes, "tag", window, slide, k).where(
            (F.col("window_end") > F.timestamp_micros(F.lit(first))) & (F.col("window_end") <= until))
        state.write("report", ranked, batch_id)
        if console:
            newest = state.latest("report", TRENDING_SCHEMA).where(F.col("window_end") == F.timestamp_micros(F.lit(last + slide_us)))
            newest.orderBy("rank").show(k, truncate=False)

    run_query(rows, state, "trending", _summarised(state, _tag_counts, report), every=every)
    return _latest_report(state, "report", ["window_end"], TRENDING_SCHEMA)


RISING_SCHEMA = T.StructType([T.StructField(n, t) for n, t in [
    ("window_start", T.TimestampType()), ("rank", T.IntegerType()), ("tag", T.StringType()), ("n", T.LongType()),
    ("previous", T.LongType()), ("rise", T.LongType())]])


def rising_tags(counts: DataFrame, length=300, k: int = 10) -> DataFrame:
    """The k tags whose count rose most from each window to the next, from ``bucket, tag, n`` rows.

    Every count stands for its own window and, as the earlier one, for the next.
    """
    following = F.timestamp_micros(F.unix_micros("bucket") + bucket_seconds(length) * 1_000_000)
    own = counts.select(F.col("bucket").alias("window_start"), "tag", "n", F.lit(0).alias("previous"))
    before = counts.select(following.alias("window_start"), "tag", F.lit(0).alias("n"), F.col("n").alias("previous"))
    both = own.unionByName(before).groupBy("window_start", "tag").agg(F.sum("n").alias("n"), F.sum("previous").alias("previous"))
    rose = both.withColumn("rise", F.col("n") - F.col("previous")).where("rise > 0")
    return top_k(rose, ["window_start"], by_count_then_key("rise", "tag"), k).select("window_start", "rank", "tag", "n", "previous", "rise")


def rising_hashtags_stream(spark: SparkSession, source_dir: str, run_dir: str | None = None, file_glob: str | None = FEED_FILES,
                           max_files: int | None = None, every: str | None = None, length=300, k: int = 10,
                           console: bool = True) -> DataFrame:
    """The k hashtags whose use rose most from one arrival window to the next, from a stream.

    State: hashtag counts per window.  A batch ranks the windows again that
    it adds to, and the one after each.  With ``console``, it prints them.
    """
    state = _state(spark, run_dir, "rising_hashtags_stream")
    step = bucket_seconds(length) * 1_000_000
    rows = _source(spark, source_dir, file_glob, max_files).select(
        floor_time("received_at", length).alias("bucket"), F.explode(hashtags("text")).alias("tag"))

    def report(batch_id: int, first: int, last: int) -> None:
        counts = state.read("summary", TAG_COUNTS, batch_id + 1, since=first - step).where(
            F.col("bucket") <= F.timestamp_micros(F.lit(last + step)))
        again = F.col("window_start").between(F.timestamp_micros(F.lit(first)), F.timestamp_micros(F.lit(last + step)))
        ranked = rising_tags(counts, length, k).where(again)
        # A window may lose its last riser when more of the earlier one comes in; rank 0 says it was looked at.
        windows = F.array("bucket", F.timestamp_micros(F.unix_micros("bucket") + step))
        looked_at = counts.select(F.explode(windows).alias("window_start"), F.lit(0).alias("rank")).distinct().where(again)
        state.write("report", ranked.unionByName(looked_at, allowMissingColumns=True), batch_id)
        if console:
            shown = state.latest("report", RISING_SCHEMA).where("rank > 0").orderBy("window_start", "rank")
            shown.show(k * ((last - first) // step + 2), truncate=False)

    run_query(rows, state, "rising", _summarised(state, _tag_counts, report), every=every)
    return _latest_report(state, "report", ["window_start"], RISING_SCHEMA).where("rank > 0")


# -- event time with watermarks ------------------------------------------------------------------

EVENT_TRENDING_SCHEMA = T.StructType([T.StructField(n, t) for n, t in [
    ("window_start", T.TimestampType()), ("window_end", T.TimestampType()), ("rank", T.IntegerType()),
    ("tag", T.StringType()), ("n", T.LongType())]])


def trending_hashtags_event_time(spark: SparkSession, source_dir: str, run_dir: str | None = None, file_glob: str | None = FEED_FILES,
                                 max_files: int | None = None, every: str | None = None, window="300 seconds", slide="60 seconds",
                                 lateness="10 minutes", k: int = 10) -> DataFrame:
    """Top k hashtags per creation-time window; rows later than the watermark are dropped.

    Windows are emitted once the watermark (latest creation time seen minus
    ``lateness``) passes their end, so each is final when reported.
    """
    state = _state(spark, run_dir, "trending_hashtags_event_time")
    counts = (
        _source(spark, source_dir, file_glob, max_files)
        .withWatermark("created_at", lateness)
        .select("created_at", F.explode(hashtags("text")).alias("tag"))
        .groupBy(F.window("created_at", window, slide).alias("w"), "tag")
        .agg(F.count("*").cast("long").alias("n"))
    )

    def handler(closed: DataFrame, batch_id: int) -> None:
        flat = closed.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "tag", "n")
        ranked = top_k(flat, ["window_start", "window_end"], by_count_then_key("n", "tag"), k)
        state.write("report", ranked.select("window_start", "window_end", "rank", "tag", "n"), batch_id)

    run_query(counts, state, "trending_event_time", handler, mode="append", every=every)
    return state.read("report", EVENT_TRENDING_SCHEMA).drop("batch")


EVENT_AUDIENCE_SCHEMA = T.StructType([T.StructField(n, t) for n, t in [
    ("bucket", T.TimestampType()), ("n_rows", T.LongType()), ("approx_batch", T.LongType()),
    ("approx_overall", T.LongType())]])


def audience_size_event_time(spark: SparkSession, source_dir: str, run_dir: str | None = None, file_glob: str | None = FEED_FILES,
                             max_files: int | None = None, every: str | None = None, length="1 minute", lateness="10 minutes",
                             lg_k: int = 18) -> DataFrame:
    """Distinct authors per creation-time bucket (HyperLogLog), finalised by watermark, and overall.

    Each closed bucket's sketch is merged into a running overall sketch kept
    in batch state, in bucket order.
    """
    state = _state(spark, run_dir, "audience_size_event_time")
    sketches = (
        _source(spark, source_dir, file_glob, max_files)
        .withWatermark("created_at", lateness)
        .where(F.col("user.id").isNotNull())
        .groupBy(F.window("created_at", length).alias("w"))
        .agg(F.count("*").cast("long").alias("n_rows"), F.hll_sketch_agg(F.col("user.id"), lg_k).alias("_sk"))
    )
    sketch_schema = T.StructType([T.StructField("sketch", T.BinaryType())])

    def handler(closed: DataFrame, batch_id: int) -> None:
        if closed.isEmpty():
            # No bucket closed; an empty union would carry a default precision.
            state.write("overall", state.latest("overall", sketch_schema, batch_id), batch_id)
            return
        prev = state.latest("overall", sketch_schema, batch_id).collect()
        prev_sketch = prev[0]["sketch"] if prev else None
        w = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
        run = closed.select(F.col("w.start").alias("bucket"), "n_rows", "_sk").withColumn(
            "_run", F.hll_union_agg("_sk").over(w))
        union = F.hll_union("_run", F.lit(prev_sketch)) if prev_sketch is not None else F.col("_run")
        report = run.select("bucket", "n_rows", F.hll_sketch_estimate("_sk").cast("long").alias("approx_batch"),
                            F.hll_sketch_estimate(union).cast("long").alias("approx_overall"))
        state.write("report", report, batch_id)
        parts = closed.select("_sk")
        if prev_sketch is not None:
            parts = parts.unionByName(spark.createDataFrame([(bytearray(prev_sketch),)], "_sk binary"))
        merged = parts.agg(F.hll_union_agg("_sk").alias("sketch"))
        state.write("overall", merged, batch_id)

    run_query(sketches, state, "audience_event_time", handler, mode="append", every=every)
    return state.read("report", EVENT_AUDIENCE_SCHEMA).drop("batch")


COUNTS_SCHEMA = T.StructType([T.StructField("bucket", T.TimestampType()), T.StructField("user_id", T.LongType()),
                              T.StructField("n", T.LongType())])
RANKING_SCHEMA = T.StructType([T.StructField(n, t) for n, t in [
    ("bucket", T.TimestampType()), ("method", T.StringType()), ("scope", T.StringType()), ("rank", T.IntegerType()),
    ("user_id", T.LongType()), ("n", T.LongType())]])


def _total_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("user_id").agg(F.sum("n").cast("long").alias("n"))


def most_active_users_stream(spark: SparkSession, source_dir: str, run_dir: str | None = None,
                             file_glob: str | None = FEED_FILES, max_files: int | None = None, every: str | None = None, length=100,
                             k: int = 5, share: float = 0.001, eps: float = 0.01, delta: float = 1e-10,
                             seed: int = 1) -> DataFrame:
    """Exact and Count-Min top authors per arrival bucket and overall, from a stream.

    State is this query's own: every author's count per bucket and in total,
    and the authors heavy in some bucket.  A batch ranks its buckets and all
    later ones against a summary of the past (see ``most_active_from_counts``),
    which is the totals less those buckets' counts.
    """
    state = _state(spark, run_dir, "most_active_users_stream")
    rows = authors_by_bucket(_source(spark, source_dir, file_glob, max_files), length)

    def report(batch_id: int, first: int, last: int) -> None:
        recent = state.read("summary", COUNTS_SCHEMA, batch_id + 1, since=first)
        added = recent.where(F.col("batch") == batch_id)
        state.add_running("totals", TOP_SCHEMA, _total_counts, _total_counts(added), batch_id)
        counts = recent.groupBy("bucket", "user_id").agg(F.sum("n").cast("long").alias("n")).persist()
        totals = state.running("totals", TOP_SCHEMA, _total_counts, batch_id + 1)
        past = _total_counts(totals.unionByName(counts.select("user_id", (-F.col("n")).alias("n")))).where("n > 0")
        heavy = state.read("heavy", AUTHOR_ROWS, batch_id).where(F.col("bucket") < F.timestamp_micros(F.lit(first)))
        ranked = activity_plans.most_active_from_counts(
            counts, length, k, share, eps, delta, seed, past, heavy.select("user_id").distinct())
        state.write("report", ranked, batch_id)
        estimates = activity_plans.batch_estimates(counts, eps, delta, seed)
        state.write("heavy", estimates.where(F.col("estimate") >= F.lit(share) * F.col("n_total")).select("bucket", "user_id"), batch_id)
        counts.unpersist()

    def summarise(batch: DataFrame) -> DataFrame:
        return batch.groupBy("bucket", "user_id").agg(F.count("*").alias("n"))

    run_query(rows, state, "most_active_users", _summarised(state, summarise, report), every=every)
    return _latest_report(state, "report", ["bucket"], RANKING_SCHEMA)
