"""From raw documents to token ids, in stages that each start from what the last one kept.

``run(spark, folder)`` applies ``STAGES`` to the folder's ``documents`` table.
Each stage's result is written to the shared checkpoint folder and read again
by the next, so a lost executor costs no more than a part of one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from feedsketch.llm.decontamination import contaminated
from feedsketch.llm.exact_dedup import exact_duplicates
from feedsketch.llm.near_dedup import near_duplicates
from feedsketch.llm.pieces import encode_documents
from feedsketch.llm.quality import score_quality, train_quality
from feedsketch.llm.tables import stored


def without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """The documents whose id isn't in ``gone``; those without an id stay."""
    return docs.join(gone.select("doc_id").distinct().hint("merge"), "doc_id", "left_anti")


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are likely bad, by a classifier learned from the folder's ``labels``."""
    model = train_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return without(docs, score_quality(docs, model).where("score < 0.3"))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return without(docs, exact_duplicates(docs).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group with nearly the same five-word shingles."""
    return without(docs, near_duplicates(docs).where("not kept"))


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold items of the folder's ``benchmark``."""
    return without(docs, contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet")))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, the bytes each covers, and the text they decode to."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The result of the last stage."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline-{name.replace(' ', '-')}")
    return docs
