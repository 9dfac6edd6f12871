"""Language identification by known words, and by character n-grams for the others.

The most frequent words are sent to every task and scored where the text is
read.  The texts' other words are joined to the rest of the vocabulary, and
those that no learned text holds are scored by their n-grams, each once.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedsketch.llm.tables import map_rows, stored

WORD = re.compile(r"[^\W\d_]+")
LONGEST, HELD = 4, 400_000


@dataclass
class Languages:
    """What was learned: per language, in the order of ``names``, the log frequency of words and n-grams."""

    names: list[str]
    #: The most frequent words.
    words: dict[str, list[float]]
    #: For n from 1 to ``LONGEST``, the codes of the known n-grams.
    grams: list[dict[int, list[float]]]
    #: All other words: ``word, scores``.
    vocabulary: DataFrame


def word_ngrams(words: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For n from 1 to ``LONGEST``: codes of the words' character n-grams, ends marked, and which word each is from."""
    letters = np.frombuffer("".join([f"^{w}$" for w in words]).encode("utf-32-le"), "<u4").astype("u8")
    owner = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), "i8", len(words)) + 2)
    codes, found = np.zeros(len(letters), "u8"), []
    for n in range(1, LONGEST + 1):
        codes = codes[:len(letters) - n + 1] * np.uint64(0x9E3779B97F4A7C15) + letters[n - 1:]
        inside = owner[:len(codes)] == owner[n - 1:]
        found.append((codes[inside].view("i8"), owner[:len(codes)][inside]))
    return found


def learn_languages(docs: DataFrame, least_share: float = 2e-5) -> Languages:
    """Learn from ``text`` and ``lang`` how often each language uses every word and n-gram.

    All words of all documents are counted and kept.  ``least_share`` only
    says which of them travel to every task: those whose share, as the mean
    over the languages, is at least a quarter of it, so ``4 / least_share`` at
    most.  An n-gram is known if it makes up ``least_share`` of some
    language's n-grams of its length.  N-grams are counted over the different
    words, as they serve for words not seen before.
    """
    def words(source: Iterator[tuple]) -> Iterator[tuple]:
        counts: dict[str, Counter] = {}
        for lang, text in source:
            own = counts.setdefault(lang, Counter())
            own.update(WORD.findall(text.lower()))
            if len(own) > HELD:
                yield from ((lang, w, n) for w, n in own.items())
                own.clear()
        yield from ((lang, w, n) for lang, own in counts.items() for w, n in own.items())

    def grams(source: Iterator[tuple]) -> Iterator[tuple]:
        while held := list(islice(source, 50_000)):
            for lang in {row[0] for row in held}:
                for n, (codes, _) in enumerate(word_ngrams([w for own, w in held if own == lang]), 1):
                    yield from ((lang, n, int(c), int(k)) for c, k in zip(*np.unique(codes, return_counts=True)))

    learned = docs.where("text is not null and lang is not null").select("lang", "text")
    # Each task has counted its words already, so they are dealt out by word once, for both groupings.
    counted = map_rows(learned, words, "lang string, item string, n long", batch=20000).repartition("item")
    counted = counted.groupBy("lang", "item").agg(F.sum("n").alias("n"))
    counted = stored(counted.groupBy(F.col("item").alias("word")).agg(F.collect_list(F.struct("lang", "n")).alias("uses")), "word-counts")
    by_language = counted.select("word", F.inline("uses"))
    wholes = dict(by_language.groupBy("lang").agg(F.sum("n")).collect())
    names = sorted(wholes)

    def score(share: Column, floor: float) -> Column:
        return F.log(F.greatest(F.coalesce(share, F.lit(0.0)), F.lit(floor)))

    # A word that a language lacks counts as half a word of the largest one.
    absent = 0.5 / max(wholes.values(), default=1)
    uses = F.map_from_entries("uses")
    shares = [F.try_element_at(uses, F.lit(lang)) / wholes[lang] for lang in names]
    mean = sum((F.coalesce(share, F.lit(0.0)) for share in shares), F.lit(0.0)) / max(len(names), 1)
    scored = F.array(*(score(share, absent) for share in shares)).cast("array<double>")
    vocabulary = counted.select("word", scored.alias("scores"), mean.alias("mean"))
    frequent = F.col("mean") >= least_share / 4
    known = {word: scores for word, scores in vocabulary.where(frequent).select("word", "scores").collect()}

    by_gram = map_rows(by_language.select("lang", "word"), grams, "lang string, length int, item long, n long", batch=50000)
    by_gram = by_gram.groupBy("lang", "length", "item").agg(F.sum("n").alias("n"))
    whole = by_gram.groupBy("lang", "length").agg(F.sum("n").alias("whole"))
    by_gram = by_gram.join(whole, ["lang", "length"]).withColumn("share", F.col("n") / F.col("whole"))
    best = F.max("share").over(Window.partitionBy("length", "item"))
    tables: list[dict] = [{} for _ in range(LONGEST)]
    place, floor = {lang: i for i, lang in enumerate(names)}, least_share / 20
    for lang, length, item, share in by_gram.withColumn("best", best).where(F.col("best") >= least_share).select("lang", "length", "item", "share").toLocalIterator():
        tables[length - 1].setdefault(item, [float(np.log(floor))] * len(names))[place[lang]] = float(np.log(max(share, floor)))
    return Languages(names, known, tables, vocabulary.where(~frequent).select("word", "scores"))


def ngram_scores(words: list[str], grams: list[tuple[np.ndarray, np.ndarray]], languages: int) -> np.ndarray:
    """The mean score of each word's longest n-grams of which any is known; 0 where none is."""
    scores, open_ = np.zeros((len(words), languages)), np.ones(len(words), bool)
    for (codes, owner), (known, values) in reversed(list(zip(word_ngrams(words), grams))):
        if not len(known):
            continue
        at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
        hit = (known[at] == codes) & open_[owner]
        at, owner = at[hit], owner[hit]
        count = np.bincount(owner, minlength=len(words))
        for i in range(languages):
            scores[:, i] += np.bincount(owner, values[at, i], len(words)) / np.maximum(count, 1)
        open_ &= count == 0
    return scores


def predict_languages(docs: DataFrame, learned: Languages) -> DataFrame:
    """``doc_id, lang_pred, score`` of every row.

    The score is the language's share of the likelihood.  A text that is null
    or has no letters is ``und`` with score 0, as is every text if nothing was
    learned.  Ties go to the language first in the alphabet.
    """
    names, known, tables = learned.names, learned.words, learned.grams
    if not names:
        return docs.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))

    def frequent(source: Iterator[tuple]) -> Iterator[tuple]:
        places = {w: i for i, w in enumerate(known)}
        scores = np.array([*known.values(), [0.0] * len(names)])  # the last row is for all other words
        for row, doc_id, text in source:
            words = WORD.findall((text or "").lower())
            found = [places.get(w, -1) for w in words]
            others = Counter(w for w, i in zip(words, found) if i < 0)
            at, counts = np.unique(np.array(found, "i8"), return_counts=True)
            letters = any(any(map(str.isalpha, w)) for w in words)
            yield row, doc_id, letters, (counts @ scores[at]).tolist(), list(others.items())

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = [(np.array(sorted(g), "i8"), np.array([g[c] for c in sorted(g)], "f8")) for g in tables]
        for batch in batches:
            scores, new = np.zeros((batch.num_rows, len(names))), batch["scores"].is_null().to_numpy(zero_copy_only=False)
            scores[~new] = batch["scores"].flatten().to_numpy().reshape(-1, len(names))
            unseen = batch["word"].filter(pa.array(new)).dictionary_encode()
            if len(unseen):
                scores[new] = ngram_scores(unseen.dictionary.to_pylist(), grams, len(names))[unseen.indices.to_numpy()]
            scores *= batch["n"].to_numpy()[:, None]
            ends = pa.array(np.arange(batch.num_rows + 1) * len(names), pa.int32())
            yield pa.RecordBatch.from_arrays([batch["row"], pa.ListArray.from_arrays(ends, pa.array(scores.ravel()))], ["row", "scores"])

    texts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    texts = stored(map_rows(texts, frequent, "row long, doc_id long, letters boolean, scores array<double>, others array<struct<word: string, n: long>>", batch=1000), "frequent-word-scores")
    # The words are sent once, to where the vocabulary is; what it lacks is scored there.
    others = texts.select("row", F.inline("others")).join(learned.vocabulary.hint("merge"), "word", "left").select("row", "word", "n", "scores")
    rest = others.mapInArrow(rare, "row long, scores array<double>").groupBy("row").agg(
        F.array(*(F.sum(F.col("scores")[i]) for i in range(len(names)))).alias("rest"))

    whole = F.when(F.col("rest").isNull(), F.col("scores")).otherwise(F.zip_with("scores", "rest", lambda a, b: a + b))
    best = F.array_max("whole")
    odds = F.aggregate("whole", F.lit(0.0), lambda total, x: total + F.exp(x - best))
    language = F.element_at(F.array(*map(F.lit, names)), F.array_position("whole", best).cast("int"))
    return texts.drop("others").join(rest, "row", "left").withColumn("whole", whole).select(
        "doc_id", F.when(F.col("letters"), language).otherwise("und").alias("lang_pred"), F.when(F.col("letters"), 1 / odds).otherwise(0.0).alias("score"))
