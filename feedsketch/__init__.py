"""feedsketch: summaries of a social post feed as Spark DataFrame jobs.

The library answers a handful of questions about a feed of posts (trending
hashtags, distinct authors, most active authors, word presence, audience
similarity, like-count distributions) both exactly and with mergeable
sketches (HyperLogLog, Count-Min, Bloom filters, MinHash, dyadic
histograms).  Every summary is an ordinary DataFrame of rows, so it
partitions, shuffles, spills and persists like any other table.

Layout:

* ``sources``    -- declared schemas and readers for the feed and its side tables
* ``functions``  -- column expressions: tokens, hashtags, time buckets, hashes
* ``operators``  -- DataFrame -> DataFrame building blocks (sketches, rankings, scans)
* ``plans``      -- the end-to-end jobs, one function per report
* ``streaming``  -- the same reports kept current from a streaming feed
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "session"]
