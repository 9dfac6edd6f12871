"""How late the feed's rows arrive, to choose the watermarks of event-time jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedsketch.functions.time import bucket_seconds, hour_of
from feedsketch.operators.scan import block_of, prefix_scan
from feedsketch.plans.common import feed

# Reference SQL: per creation hour, rows later than ten minutes behind the newest row that came before them.
LATE_ARRIVAL_REPORT_SQL = """
WITH times AS (SELECT epoch_us(received_at) AS got, epoch_us(created_at) AS made FROM feed_posts),
newest AS (SELECT got, max(max(made)) OVER (ORDER BY got ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM times GROUP BY got),
delays AS (SELECT made, greatest(coalesce(seen - made, 0), 0) AS delay FROM times JOIN newest USING (got)),
ranked AS (SELECT made - made % 3600000000 AS hour, delay, delay > 600000000 AS late,
                  row_number() OVER (PARTITION BY made - made % 3600000000, delay > 600000000 ORDER BY delay) AS place,
                  count(*) OVER (PARTITION BY made - made % 3600000000, delay > 600000000) AS n FROM delays)
SELECT make_timestamp(hour) AS hour, count(*) AS n_rows, count(*) FILTER (late) AS n_late,
       CAST(min(delay // 1000000) FILTER (late AND place >= ceil(0.25 * n)) AS BIGINT) AS delay_q25,
       CAST(min(delay // 1000000) FILTER (late AND place >= ceil(0.5 * n)) AS BIGINT) AS delay_q50,
       CAST(min(delay // 1000000) FILTER (late AND place >= ceil(0.75 * n)) AS BIGINT) AS delay_q75,
       CAST(max(delay // 1000000) FILTER (late) AS BIGINT) AS delay_max
FROM ranked GROUP BY hour
"""


def late_arrival_report(spark: SparkSession, root: str, watermark="10 minutes") -> DataFrame:
    """Per creation hour: rows, rows that arrive after the watermark, and quartiles of how late those are.

    A row's delay is how far its creation lies behind the newest creation time
    among the rows that arrived before it.  Rows arriving at the same instant
    don't precede each other.
    """
    rows = feed(spark, root).groupBy("received_at", "created_at").agg(F.count("*").alias("n"))
    arrivals = rows.groupBy("received_at").agg(F.max("created_at").alias("newest"))
    arrivals = prefix_scan(arrivals, "received_at", block_of("received_at", 60), {"newest": "max"}, exclusive=True)
    delay = F.greatest(F.unix_micros("newest_run") - F.unix_micros("created_at"), F.lit(0))
    delayed = rows.join(arrivals.select("received_at", "newest_run"), "received_at").select(hour_of("created_at").alias("hour"), "n", delay.alias("delay"))

    late = F.col("delay") > bucket_seconds(watermark) * 1_000_000
    hours = delayed.groupBy("hour").agg(F.sum("n").alias("n_rows"), F.sum(F.when(late, F.col("n")).otherwise(0)).alias("n_late"))
    # Whole seconds keep their order, so ranks among them are those among the delays, over one row for each second.
    seconds = delayed.where(late).groupBy("hour", F.floor(F.col("delay") / 1_000_000).alias("delay")).agg(F.sum("n").alias("n"))
    seconds = seconds.withColumn("_upto", F.sum("n").over(Window.partitionBy("hour").orderBy("delay")))
    seconds = seconds.join(hours.select("hour", "n_late"), "hour")
    quartiles = seconds.groupBy("hour").agg(
        *(F.min(F.when(F.col("_upto") >= F.ceil(F.col("n_late") * p), F.col("delay"))).alias(f"delay_q{round(100 * p)}") for p in (0.25, 0.5, 0.75)),
        F.max("delay").alias("delay_max"))
    return hours.join(quartiles, "hour", "left").select("hour", "n_rows", "n_late", "delay_q25", "delay_q50", "delay_q75", "delay_max")
