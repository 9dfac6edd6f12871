"""Exact deduplication by content hash, with the bytes of equal hashes compared."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedsketch.llm.tables import stored, text_or_empty

WHITESPACE = r"[\x20\x09-\x0D]+"


def without_whitespace(text: Column) -> Column:
    """The text with every ASCII whitespace character deleted."""
    return F.regexp_replace(text, WHITESPACE, "")


def content_hash(text: Column) -> Column:
    """128 bits of a text's content."""
    return F.unhex(F.md5(text))


def exact_duplicates(docs: DataFrame, hash_of=content_hash) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs``.

    Rows whose texts are equal without whitespace form a group.  The row with
    the most code points in its original text stays, then the one with the
    smallest id.

    Rows are grouped by a 128-bit hash.  Texts that share a hash are told
    apart by grouping on the text itself: copies collapse inside each task, so
    a text moves once however many copies it has.  Should one hash turn out to
    stand for several texts, each gets a group of its own.

    Null texts count as empty, and all empty texts are one group.  Rows that
    repeat an id are separate members of their group; if theirs is the id that
    stays, each of them is marked as kept.  A null id ranks after all others.
    Other columns are ignored.
    """
    text = without_whitespace(text_or_empty())
    members = docs.select("doc_id", F.length(text_or_empty()).alias("_length"), text.alias("_text"))
    members = members.withColumn("_hash", hash_of(F.col("_text")))

    texts = members.groupBy("_hash", "_text").count()
    several = texts.groupBy("_hash").agg(F.count("*").alias("_n")).where("_n > 1").select("_hash")
    several = stored(several, "colliding-hashes")
    rows = members.withColumn("text_sha256", F.sha2("_text", 256))
    if several.isEmpty():
        rows = rows.withColumn("_variant", F.lit(0))
    else:
        order = Window.partitionBy("_hash").orderBy("_text")
        variants = texts.join(several, "_hash").select("_hash", "_text", F.row_number().over(order).alias("_variant"))
        rows = rows.join(variants, ["_hash", "_text"], "left").fillna(0, ["_variant"])
    rows = stored(rows.select("doc_id", "_length", "_hash", "_variant", "text_sha256"), "exact-dedup")

    first = F.min(F.struct((-F.col("_length")).alias("l"), F.col("doc_id").isNull().alias("n"), "doc_id"))
    groups = rows.groupBy("_hash", "_variant").agg(first["doc_id"].alias("keep_id"), F.count("*").alias("group_size"))
    return rows.join(groups, ["_hash", "_variant"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
