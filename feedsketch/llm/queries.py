"""The document reports: each applies one operator to a folder's ``documents`` table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsketch.llm.decontamination import contaminated
from feedsketch.llm.exact_dedup import exact_duplicates
from feedsketch.llm.jaccard_join import similar_documents
from feedsketch.llm.language_id import learn_languages, predict_languages
from feedsketch.llm.license_scan import scan_licenses
from feedsketch.llm.line_dedup import drop_repeated_lines
from feedsketch.llm.near_dedup import near_duplicates
from feedsketch.llm.pieces import encode_documents
from feedsketch.llm.pseudonyms import pseudonymise_documents
from feedsketch.llm.quality import score_quality, train_quality
from feedsketch.llm.token_files import read_token_files, write_token_files
from feedsketch.session import new_run_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """The fold a document belongs to, from its id alone."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds, F.lit(0))


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the copy of its text that stays."""
    return exact_duplicates(_table(spark, folder, "documents"))


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, digests of its SentencePiece ids and of the text they decode to.

    ``aligned_bytes`` is how much of the original text the pieces cover.
    """
    encoded = encode_documents(_table(spark, folder, "documents"), _tokenizer("piece_bpe_32k.model"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.element_at("offsets", -1).cast("long").alias("aligned_bytes"))


def token_file_output(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files and report each document as read back from them."""
    path = new_run_dir(spark, "token-files")
    write_token_files(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), path)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how many lines it loses to earlier documents and a digest of the rest."""
    return drop_repeated_lines(_table(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how likely it is good; learned on four fifths of the labels."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = train_quality(docs, labels.where(_fold(5) != 0))
    return score_quality(docs, model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, its language; learned on three quarters of the documents."""
    docs = _table(spark, folder, "documents")
    learned = learn_languages(docs.where(_fold(4) != 2))
    return predict_languages(docs, learned).select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the license phrases and notices in it."""
    return scan_licenses(_table(spark, folder, "documents"))


def personal_data_pseudonyms(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms of the same format.

    The key comes from the environment variable ``PSEUDONYM_KEY``; without it
    a fixed one is used, which hides values from readers but not from anyone
    who knows this library.
    """
    return pseudonymise_documents(_table(spark, folder, "documents"), os.environ.get("PSEUDONYM_KEY", "feedsketch"))


def near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, its group of documents with nearly the same word pairs."""
    return near_duplicates(_table(spark, folder, "documents"), size=2)


def shingle_join(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the group it is linked to by sharing nine tenths of its word triples."""
    return similar_documents(_table(spark, folder, "documents"), size=3, share=(9, 10))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold benchmark items, as written or with other values put in."""
    return contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
