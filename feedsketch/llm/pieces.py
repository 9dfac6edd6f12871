"""SentencePiece encoding that knows which bytes of the text each piece covers."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2

from feedsketch.llm.tables import map_rows

SPACE = "▁"
CACHED_CHARACTERS = 16_000_000


class CharacterMap:
    """The compiled character map of a model: the longest known prefix and what replaces it.

    The map is a little-endian length, a double-array trie over UTF-8 bytes of
    that length, and the replacement strings, each ended by a zero byte.
    """

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little") if compiled else 0
        self.units = np.frombuffer(compiled[4:4 + size], "<u4").tolist()
        self.strings = compiled[4 + size:]

    @staticmethod
    def _child_base(node: int, unit: int) -> int:
        return node ^ ((unit >> 10) << ((unit & 0x200) >> 6))

    def longest(self, data: bytes, at: int) -> tuple[bytes, int] | None:
        """The replacement of the longest prefix of ``data[at:]`` in the map, and the prefix's length."""
        if not self.units:
            return None
        node, found = self._child_base(0, self.units[0]), None
        for end in range(at, len(data)):
            node ^= data[end]
            if node >= len(self.units):
                break
            unit = self.units[node]
            if unit & 0x800000FF != data[end]:
                break
            node = self._child_base(node, unit)
            if unit & 0x100:
                found = self.units[node] & 0x7FFFFFFF, end + 1 - at
        if found is None:
            return None
        start, length = found
        return self.strings[start:self.strings.index(b"\0", start)], length


class PieceEncoder:
    """Token ids of a text as the library gives them, with the byte offsets of their pieces.

    ``offsets`` has one entry more than there are ids: piece ``i`` covers bytes
    ``offsets[i]`` to ``offsets[i + 1]`` of the text in UTF-8.
    """

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.rules = proto.normalizer_spec
        self.map = CharacterMap(self.rules.precompiled_charsmap)
        kind = sentencepiece_model_pb2.ModelProto.SentencePiece
        self.byte_ids = {i for i, p in enumerate(proto.pieces) if p.type == kind.BYTE}
        self.symbols = sorted((p.piece.encode() for p in proto.pieces if p.type == kind.USER_DEFINED), key=len, reverse=True)
        self.suffix = proto.trainer_spec.treat_whitespace_as_suffix
        self.piece_bytes = np.array([1 if i in self.byte_ids else len(p.piece.encode()) for i, p in enumerate(proto.pieces)], "i4")
        # Where no piece reaches over the start of a word and the text stays as
        # it is, every word is encoded by itself: most words of a corpus recur.
        self.by_word = (
            not self.map.units and not self.symbols and not self.suffix and bool(self.byte_ids)
            and self.rules.add_dummy_prefix and self.rules.escape_whitespaces
            and not self.rules.remove_extra_whitespaces
            and proto.trainer_spec.model_type == sentencepiece_model_pb2.TrainerSpec.BPE
            and not any(re.search(f"[^{SPACE}]{SPACE}", p.piece) for p in proto.pieces))
        self.words: dict[str, bytes] = {}
        self.held = 0

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        if not text:
            return np.zeros(0, "i4"), np.zeros(1, "i4")
        if self.by_word and SPACE not in text:
            ids = self._by_word(text)
            sizes = self.piece_bytes[ids]
        else:
            ids, pieces = np.array(self.library.encode(text), "i4"), self.library.encode(text, out_type=str)
            sizes = [1 if i in self.byte_ids else len(p.encode()) for i, p in zip(ids.tolist(), pieces)]
        _, source = self.normalised(text)
        ends = np.zeros(len(ids) + 1, "i8")
        np.cumsum(sizes, out=ends[1:])
        return ids, np.asarray(source, "i4")[ends]

    def _by_word(self, text: str) -> np.ndarray:
        words = text.split(" ")
        if "" in words:  # runs of spaces stay with the word after them, those at the end with the last word
            words = [w[1:] for w in re.findall(r" +[^ ]+(?: +\Z)?| +\Z", " " + text)]
        if new := list(set(words).difference(self.words)):
            self.held += sum(map(len, new))
            if self.held > CACHED_CHARACTERS:
                self.words, new = {}, list(set(words))
                self.held = sum(map(len, new))
            for word, ids in zip(new, self.library.encode(new, num_threads=1)):
                self.words[word] = np.array(ids, "i4").tobytes()
        known = self.words
        return np.frombuffer(b"".join([known[w] for w in words]), "i4")

    def normalised(self, text: str) -> tuple[bytes, list[int] | np.ndarray]:
        """The text as the model reads it, and for each of its bytes (and its end) the offset in the original."""
        data, at = text.encode(), 0
        out, source = bytearray(), []
        space = SPACE.encode() if self.rules.escape_whitespaces else b" "
        squeeze = self.rules.remove_extra_whitespaces
        if data and not (self.map.units or self.symbols or squeeze or self.suffix):  # only spaces change
            before = b" " * self.rules.add_dummy_prefix
            data = before + data
            sizes = np.ones(len(data) + 1, "i4")
            sizes[:-1][np.frombuffer(data, "u1") == 0x20] = len(space)
            places = np.maximum(np.arange(len(data) + 1, dtype="i4") - len(before), 0)
            return data.replace(b" ", space), np.repeat(places, sizes)

        def put(part: bytes, offset: int) -> None:
            part = part.replace(b" ", space)
            out.extend(part)
            source.extend([offset] * len(part))

        after_space, begun = squeeze, False
        while at < len(data):
            symbol = next((s for s in self.symbols if data.startswith(s, at)), None)
            found = (symbol, len(symbol)) if symbol else self.map.longest(data, at)
            if found is None:
                first = data[at]
                length = 1 if first < 0x80 else 2 if first < 0xE0 else 3 if first < 0xF0 else 4
                found = data[at:at + length], length
            part, length = found
            if after_space:
                part = part.lstrip(b" ")
            if part or not squeeze:
                if not begun and self.rules.add_dummy_prefix and not self.suffix:
                    put(b" ", at)
                begun = True
            if part:
                put(part, at)
                after_space = squeeze and part.endswith(b" ")
            at += length
        end = len(data)
        while squeeze and out.endswith(space):
            end = source[len(out) - len(space)]
            del out[-len(space):], source[-len(space):]
        if begun and self.rules.add_dummy_prefix and self.suffix:
            put(b" ", end)
        return bytes(out), [*source, end]


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, ids, offsets, decoded`` of every row of ``docs``.

    ``ids`` are the library's, with the end id after them; ``offsets`` say
    which bytes of the text each id covers (none, for the end id); ``decoded``
    is the text the ids give back.  The model is read here and travels with
    the tasks.

    A null text is encoded as the empty one.  Repeated rows and null ids give
    a row each; other columns are ignored.
    """
    with open(model_file, "rb") as f:
        model = f.read()

    def rows(source: Iterator[tuple]) -> Iterator[tuple]:
        encoder = PieceEncoder(model)
        end = encoder.library.eos_id()
        for doc_id, text in source:
            ids, offsets = encoder.encode(text or "")
            ids = np.append(ids, np.int32(end))
            yield doc_id, ids, np.append(offsets, offsets[-1]), encoder.library.decode(ids.tolist())

    return map_rows(docs.select("doc_id", "text"), rows,
                    "doc_id long, ids array<int>, offsets array<int>, decoded string", batch=200)
