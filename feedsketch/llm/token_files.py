"""Token ids of documents in compressed blocks, each document readable by itself.

A token folder holds two tables.  ``dictionary`` has one row: a zstandard
dictionary and its hash.  ``blocks`` has the documents in id order, some
hundred to a row: their ids, the offset index of their frames, and the frames,
each compressed alone with the shared dictionary.  One short document is read
by finding its block, slicing its frame and decompressing a few bytes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import regex
import tokenizers
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedsketch.llm.tables import kept, map_rows

#: How this kind of tokenizer cuts a text before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
LATIN = re.compile("[\n\x20-\x7e¡-ſ]+")
CACHED_CHARACTERS = 8_000_000
#: Longer texts don't train the dictionary, which is there for short ones.
SAMPLED_CHARACTERS = 10_000


class TokenEncoder:
    """Token ids as the library gives them, as bytes of little-endian unsigned 32-bit integers.

    Byte-level merges never reach over the start of a word, so each word is
    encoded once and remembered.  Texts that hold an added token, such as the
    one for the end of a text, are encoded whole.
    """

    def __init__(self, definition: str):
        self.library = tokenizers.Tokenizer.from_str(definition)
        added = [re.escape(t.content) for t in self.library.get_added_tokens_decoder().values()]
        self.not_by_word = re.compile("|".join([r"\s ", *added]))
        self.by_word = (self.library.normalizer is None and isinstance(self.library.pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
                        and isinstance(self.library.model, tokenizers.models.BPE)
                        and not self.library.pre_tokenizer.add_prefix_space)
        printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        others = (b for b in range(256) if b not in printable)
        self.letters = {b: b for b in printable} | {b: 256 + n for n, b in enumerate(others)}
        self.merge = self.library.model.tokenize
        self.words: dict[str, bytes] = {}
        self.held = 0

    def _whole(self, text: str) -> bytes:
        return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _word(self, word: str) -> bytes:
        if not LATIN.fullmatch(word):
            return self._whole(word)
        ids = [t.id for part in WORDS.findall(word)
               for t in self.merge(part.encode().decode("latin-1").translate(self.letters))]
        return np.array(ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        if not self.by_word or self.not_by_word.search(text):
            return self._whole(text)
        first, *words = text.split(" ")
        if new := set(words).difference(self.words):
            self.held += sum(map(len, new))
            if self.held > CACHED_CHARACTERS:
                self.words, new = {}, set(words)
                self.held = sum(map(len, new))
            for word in new:
                self.words[word] = self._word(" " + word)
        known = self.words
        return self._whole(first) + b"".join([known[w] for w in words])


def train_dictionary(docs: DataFrame, definition: str, sample: int, size: int) -> bytes:
    """A zstandard dictionary from the id arrays of ``sample`` documents of up to ``SAMPLED_CHARACTERS``.

    The trainer needs its samples in one process, hence the bounds.  The
    dictionary only changes how small the frames get, never what they hold.
    Too few or too short documents give no dictionary, and an empty one is used.
    """
    encoder = TokenEncoder(definition)
    texts = docs.where(F.length("text") <= SAMPLED_CHARACTERS).select("text").limit(sample).collect()
    try:
        return zstandard.train_dictionary(size, [encoder.encode(r.text) for r in texts]).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = 0, block_docs: int = 200,
                      dictionary_sample: int = 500, dictionary_bytes: int = 65536) -> None:
    """Write the token ids of every row of ``docs`` to a new token folder at ``path``.

    Each document's ids end with ``end_id``.  A null text counts as empty.
    Documents lie in ascending id order, those without an id first and rows
    that repeat an id side by side; other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    dictionary = train_dictionary(docs, definition, dictionary_sample, dictionary_bytes)
    name, tokenizer = xxhash.xxh3_128_hexdigest(dictionary), xxhash.xxh3_128_hexdigest(definition)
    spark = docs.sparkSession
    spark.createDataFrame([(name, bytearray(dictionary))], "dictionary_hash string, dictionary binary").coalesce(1).write.parquet(f"{path}/dictionary")

    def rows(source: Iterator[tuple]) -> Iterator[tuple]:
        # Frequent words are encoded once in a worker, not once in each task.
        encoder = kept(f"tokens_{tokenizer}", lambda: TokenEncoder(definition))
        shared = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(level=1, dict_data=shared, write_content_size=True)
        end, shard, start = np.array([end_id], "<u4").tobytes(), TaskContext.get().partitionId(), 0
        ids, frames, counts = [], [], []

        def block() -> tuple:
            ends = np.cumsum([len(f) for f in frames])
            return shard, start, name, list(ids), list(counts), [0, *ends.tolist()], b"".join(frames)

        for doc_id, text in source:
            tokens = encoder.encode(text or "") + end
            ids.append(doc_id)
            counts.append(len(tokens) // 4)
            frames.append(compressor.compress(tokens))
            if len(ids) == block_docs:
                yield block()
                start += sum(counts)
                ids, frames, counts = [], [], []
        if ids:
            yield block()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    map_rows(ordered, rows, "shard long, start long, dictionary_hash string, doc_ids array<long>, counts array<long>, "
                            "offsets array<long>, frames binary", batch=4).write.parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str, doc_id: int | None = None) -> DataFrame:
    """``doc_id, start, ids`` of the documents in a token folder, or of one of them.

    ``start`` counts the ids of all documents before it; ``ids`` holds
    little-endian unsigned 32-bit integers.
    """
    stored = spark.read.parquet(f"{path}/dictionary").first()
    dictionary, name = bytes(stored.dictionary), stored.dictionary_hash
    blocks = spark.read.parquet(f"{path}/blocks")
    # One row for each file of the folder, so the unpartitioned window stays small.
    totals = blocks.groupBy("shard").agg(F.sum(F.expr("aggregate(counts, 0L, (a, x) -> a + x)")).alias("total"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))
    if doc_id is not None:
        blocks = blocks.where(F.array_contains("doc_ids", doc_id))
    blocks = blocks.join(starts, "shard").select(
        (F.col("start") + F.col("before")).alias("start"), "dictionary_hash", "doc_ids", "counts", "offsets", "frames")

    def rows(source: Iterator[tuple]) -> Iterator[tuple]:
        shared = zstandard.ZstdCompressionDict(dictionary)
        decompressor = zstandard.ZstdDecompressor(dict_data=shared)
        for start, used, ids, counts, offsets, frames in source:
            if used != name:
                raise ValueError(f"block compressed with dictionary {used}, the folder has {name}")
            for i, (own, count) in enumerate(zip(ids, counts)):
                if doc_id is None or own == doc_id:
                    yield own, start, decompressor.decompress(frames[offsets[i]:offsets[i + 1]])
                start += count

    return map_rows(blocks, rows, "doc_id long, start long, ids binary", batch=500)
