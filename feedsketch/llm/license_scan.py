"""License phrases and notices in documents, found by voting on word offsets.

Every rolling word trigram of every text is joined to the places where
templates have it.  A place in the text less the place in the template is a
diagonal: a faithful copy puts all its votes on one, a copy with words added
or left out on a few neighbouring ones.  For notices neighbouring diagonals are
merged, and the words where most votes stand are compared with the template's.
Everything is built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that count only when their words stand together, and their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Longer notices, found also with a few words changed.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit-notice",
    "licensed under the apache license version 2 0": "apache-2-notice",
    "licensed under the gnu general public license version 3": "gpl-3-notice",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd-notice",
    "this work is licensed under a creative commons attribution": "cc-notice",
    "all rights reserved no part of this publication may be reproduced": "reserved-notice",
}

#: Words that tell licenses apart, besides version numbers: a notice has those of its template and no others.
TELLING = ("apache", "general", "affero", "lesser", "library", "mozilla", "eclipse", "creative", "commons", "documentation",
           "font", "organization", "unicode")


def words_of(text: Column) -> Column:
    """A text's words in lower case."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS), lambda w: w != "")


def trigrams(words: str) -> Column:
    """The hashes of a words column's rolling trigrams, by position."""
    return F.expr(f"transform(slice({words}, 1, greatest(size({words}) - 2, 0)),"
                  f" (w, i) -> xxhash64(w, {words}[i + 1], {words}[i + 2]))")


def letters(words: Column, template: Column) -> Column:
    """Each word as one character, so that the edit distance of strings is that of words.

    From U+4E00 on are the words that tell licenses apart.  ``v3`` is read as
    ``3``, and the 0 of 2.0 as a plain word.
    """
    def code(word: Column) -> Column:
        number = F.regexp_extract(word, "^v?([0-9]*[1-9][0-9]*)$", 1)
        return (F.when(number != "", F.pmod(F.xxhash64(number), F.lit(4096)) + 0x5000)
                .when(word.isin(*TELLING), F.array_position(F.array(*map(F.lit, TELLING)), word) + 0x4E00)
                .otherwise(F.array_position(template, word) + 0x100))

    return F.decode(F.unhex(F.array_join(F.transform(words, lambda w: F.lpad(F.hex(code(w)), 4, "0")), "")), "UTF-16BE")


def likeness(near: Column, template: Column, drift: int) -> Column:
    """The best share of ``template`` that stands in order in a part of ``near`` with the same telling words, both as letters."""
    def telling(part: Column) -> Column:
        return F.regexp_replace(part, "[\u0100-\u4dff]", "")

    size = F.length(template)
    starts = F.sequence(F.lit(1), F.greatest(F.length(near) - size + drift + 1, F.lit(1)))
    lengths = F.sequence(F.greatest(size - drift, F.lit(1)), size + drift)
    parts = F.flatten(F.transform(starts, lambda a: F.transform(lengths, lambda n: F.substring(near, a, n))))
    alike = F.filter(parts, lambda part: telling(part) == telling(template))
    return F.coalesce(F.array_max(F.transform(alike, lambda part: 1 - F.levenshtein(part, template) / size)), F.lit(0.0))


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
                  coverage: float = 0.6, drift: int = 3) -> DataFrame:
    """``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score`` of every row.

    ``n_base`` counts the places of ``phrases``; ``first_word`` and
    ``last_word`` are the smallest and largest word number at which one starts.
    ``labels`` adds the notices of which at least ``coverage`` of the words
    stands in order, up to ``drift`` words more or fewer, with the same words
    that tell licenses apart.
    ``score`` is the best share of a template found, 0 without labels.

    A null text has no words.  Rows that repeat an id get a result each by
    their own text.  Other columns are ignored.  Templates need three words.
    """
    spark = docs.sparkSession
    rows = [F.struct(F.lit(text).alias("template"), F.lit(label).alias("label"), F.lit(base).alias("base"))
            for source, base in ((phrases, True), (notices, False)) for text, label in source.items()]
    templates = spark.range(1).select(F.inline(F.array(*rows)))
    places = templates.withColumn("_template", words_of(F.col("template"))).select(
        "template", "label", "base", "_template", (F.size("_template") - 2).alias("size"), F.posexplode(trigrams("_template")).alias("place", "gram"))
    listed = places.select("gram", "size").collect()
    known, reach = list({r.gram for r in listed}), drift + 2 + max((r.size for r in listed), default=0)

    # Trigrams of no template are left out before rows are made; the others take the words around them along.
    texts = docs.select("doc_id", F.xxhash64("text").alias("_text"), words_of(F.col("text")).alias("_words"))
    hits = F.filter(F.transform(trigrams("_words"), lambda gram, at: F.struct(at.alias("at"), gram.alias("gram"))), lambda h: h["gram"].isin(known))
    around = F.transform(hits, lambda h: F.struct(
        h["at"].alias("at"), h["gram"].alias("gram"), F.slice("_words", F.greatest(h["at"] - reach, F.lit(0)) + 1, 2 * reach + 1).alias("around")))
    grams = texts.select("doc_id", "_text", F.inline(around))
    document = ["doc_id", "_text"]
    start = F.col("at") - F.col("place")
    first = F.greatest(start - drift, F.lit(0)) - F.greatest(F.col("at") - reach, F.lit(0)) + 1
    near = F.when(~F.col("base"), F.slice("around", first, F.least(start - drift, F.lit(0)) + F.size("_template") + 2 * drift))
    diagonals = (
        grams.join(places, "gram").withColumn("near", near)
        .groupBy(*document, "template", "label", "base", "size", "_template", start.alias("start"))
        .agg(F.countDistinct("place").alias("votes"), F.first("near").alias("near")))
    # A word more or less moves the rest of a notice to a neighbouring diagonal.  Those within
    # reach of each other are one place, which is read where most votes stand.
    along = Window.partitionBy(*document, "template").orderBy("start")
    apart = F.coalesce(F.col("start") - F.lag("start").over(along) > drift, F.lit(True)).cast("int")
    merged = diagonals.where("not base").withColumn("apart", apart).withColumn("part", F.sum("apart").over(along)).groupBy(
        *document, "template", "label", "base", "_template", "part").agg(
        F.max_by(F.struct("start", "near"), F.struct("votes", -F.col("start"))).alias("_best"))

    exact = diagonals.where("base and votes = size").withColumn("share", F.lit(1.0))
    own = F.col("_template")
    verified = merged.select(*document, "label", "base", "_template", "_best.*").withColumn(
        "share", likeness(letters(F.col("near"), own), letters(own, own), drift)).where(F.col("share") >= coverage)

    columns = [*document, "label", "base", "start", "share"]
    base = F.col("base")
    found = exact.select(columns).unionByName(verified.select(columns)).groupBy(*document).agg(
        F.count(F.when(base, 1)).alias("n_base"),
        F.min(F.when(base, F.col("start"))).alias("first_word"), F.max(F.when(base, F.col("start"))).alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(base, F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"), F.max("share").alias("score"))
    found = found.withColumnsRenamed({"doc_id": "_id", "_text": "_own"})

    counted = texts.select("doc_id", "_text", F.size("_words").cast("long").alias("n_words"))
    same = counted["doc_id"].eqNullSafe(found["_id"]) & counted["_text"].eqNullSafe(found["_own"])
    return counted.join(found, same, "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        F.col("first_word").cast("long").alias("first_word"), F.col("last_word").cast("long").alias("last_word"),
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
