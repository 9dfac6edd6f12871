"""Benchmark questions in documents, also with other numbers, names or units put in.

Texts are read as templates: numbers, quantities and names become typed
placeholders.  Windows of template words are hash-joined with those of the
benchmark.  A matching window stands only if its slots are consistent: one value
of the question must have become what it has become in most places.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsketch.llm.tables import map_rows, stored

NUMBER, QUANTITY, NAME = 1, 2, 3
TITLE, ENDS, DIGITS, MEASURED, UNIT = (1 << n for n in range(58, 63))
VALUE = (1 << 58) - 1
LINE_BREAK = "\x00"
FILTER_BITS = 1 << 22

#: Words that give a number its measure.
UNITS = frozenset("""
    mm cm m km in ft yd mi mile miles meter meters metre metres kilometer kilometers kilometre kilometres inch inches foot feet
    mg g kg gram grams kilogram kilograms oz lb lbs pound pounds ton tons ml l liter liters litre litres gallon gallons
    s sec second seconds min minute minutes h hr hour hours day days week weeks month months year years
    kmh mph hz khz mhz w kw v a j kj cal kcal c f k percent dollar dollars euro euros cent cents
""".split())


class Words(dict):
    """What each word with its punctuation is: a value hash and marks, worked out once."""

    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        plain = "".join(filter(str.isalnum, word))
        code = xxhash.xxh3_64_intdigest(plain.lower()) & VALUE | 8 if plain else 0
        if word == LINE_BREAK or word.rstrip("\"')]»”")[-1:] in (".", "!", "?", ":"):
            code |= ENDS
        if plain[:1].isdigit():
            number = re.match(r"\d+", plain)[0]
            code |= DIGITS | (MEASURED if plain[len(number):].lower() in UNITS or "%" in word else 0)
        elif plain.lower() in UNITS:
            code |= UNIT
        if plain[:1].isupper() and (len(plain) == 1 or plain[1:].islower()):
            code |= TITLE
        self[word] = code
        return code


def template(text: str, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The text's template codes and the values behind them."""
    found = text.replace("\n", f" {LINE_BREAK} ").split()
    codes = np.fromiter(map(words.__getitem__, found), "i8", len(found))
    starts = np.ones(len(codes), bool)
    starts[1:] = codes[:-1] & ENDS != 0
    real = codes & VALUE != 0
    codes, starts = codes[real], starts[real]
    values, number = codes & VALUE, codes & DIGITS != 0
    unit = np.zeros(len(codes), bool)
    unit[1:] = number[:-1] & (codes[1:] & UNIT != 0)
    measured = codes & MEASURED != 0
    measured[:-1] |= unit[1:]
    kinds = np.where(number, np.where(measured, QUANTITY, NUMBER), np.where((codes & TITLE != 0) & ~starts, NAME, values))
    return kinds[~unit], values[~unit]


def hashes(codes: np.ndarray, size: int, chosen: np.ndarray | slice = slice(None)) -> np.ndarray:
    """Hashes of the windows of ``size`` codes, or of the chosen ones."""
    count = max(len(codes) - size + 1, 0)
    mixed = np.zeros(count, "u8")[chosen]
    for i in range(size):
        mixed = (mixed ^ codes[i:i + count][chosen].view("u8")) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(31)
    return mixed.view("i8")


def windows(kinds: np.ndarray, values: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the windows of ``size`` template words, and which are of the words as written.

    Placeholders stand for values only where at least half of a window is
    plain words: too many texts share the other templates.
    """
    count = max(len(kinds) - size + 1, 0)
    slots = np.concatenate([[0], np.cumsum(kinds <= NAME)])
    written = (slots[size:] - slots[:count]) * 2 > size
    found = hashes(kinds, size)
    found[written] = hashes(values, size, written)
    return found, written


def consistent(found: list[tuple[int, list[int], list[int]]]) -> tuple[list[int], int]:
    """Which windows of an item stand in a text in one alignment, and how many of its values differ there.

    Each window has its place in the item, the item's slots and the text's.
    Each value of the item belongs to the value it has become at most places;
    of several, to itself, or else to the one in most windows.  Windows with
    another value there are left out.
    """
    pairs = [[(at + i, pair) for i, pair in enumerate(zip(own, theirs)) if pair[0]] for at, own, theirs in found]
    places = Counter(pair for _, pair in {p for window in pairs for p in window})
    held = Counter(pair for window in pairs for pair in {pair for _, pair in window})
    become = dict(sorted(places, key=lambda p: (places[p], p[0] == p[1], held[p], p[1])))
    left = [at for (at, _, _), window in zip(found, pairs) if all(become[own] == theirs for _, (own, theirs) in window)]
    return left, sum(own != theirs for own, theirs in places)


def contaminated(docs: DataFrame, benchmark: DataFrame, size: int = 8, coverage: float = 0.5) -> DataFrame:
    """``doc_id, item_id, coverage, n_changed`` for each document and benchmark item found in it.

    ``docs`` has ``doc_id, text`` and ``benchmark`` has ``item_id, text``.  An
    item is found if at least ``coverage`` of its windows of ``size`` template
    words stand in the document with consistent slots; ``n_changed`` counts
    the slot values that differ from the item's.

    An item of fewer than ``size`` words is one window of its own length, so a
    very short one is found wherever its words stand together.

    Clean documents give no row.  Null texts match nothing.  Rows without an id are passed over; rows that
    repeat one are one document.  Other columns are ignored.
    """
    def cut(source: Iterator[tuple], seen: np.ndarray | None = None, shorter: tuple[int, ...] = ()) -> Iterator[tuple]:
        words = Words()
        for row_id, text in source:
            kinds, values = template(text or "", words)
            for length in (size, *shorter) if seen is not None else (min(size, len(kinds)),) if len(kinds) else ():
                found = [windows(kinds, values, length)]
                count = len(found[0][0])
                if length < size:  # a single window must not be lost to a capital letter read as a name
                    found.append((hashes(values, length), np.ones(count, bool)))
                for codes, written in found:
                    keep = np.ones(count, bool)
                    if seen is not None:
                        places = codes & (FILTER_BITS - 1)
                        keep = seen[places >> 3] >> (places & 7).astype("u1") & 1 == 1
                    for at in np.flatnonzero(keep).tolist():
                        own = values[at:at + length]
                        slots = own if written[at] else np.where(kinds[at:at + length] <= NAME, own, 0)
                        yield row_id, at, int(codes[at]), slots, length, count

    schema = "id long, at int, window long, slots array<long>, length int, n_windows int"
    items = stored(map_rows(benchmark.where("item_id is not null").select("item_id", "text"), cut, schema), "benchmark-windows")

    # A filter of fixed size, however large the benchmark: most windows of a corpus end here and are never shuffled.
    place = F.col("window").bitwiseAND(FILTER_BITS - 1)
    bits = items.groupBy(F.shiftright(place, 3).cast("int").alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1, cast(window & 7 as int))")).alias("bits"),
        F.collect_set("length").alias("lengths")).toPandas()
    seen = np.zeros(FILTER_BITS // 8, "u1")
    seen[bits["at"].to_numpy("i8")] = bits["bits"].to_numpy("i8")
    shorter = tuple(sorted({int(n) for lengths in bits["lengths"] for n in lengths} - {size}))

    found = map_rows(docs.where("doc_id is not null").select("doc_id", "text"), lambda source: cut(source, seen, shorter), schema)
    found = found.select(F.col("id").alias("doc_id"), "window", F.col("at").alias("_at"), F.col("slots").alias("_slots"))
    aligned = found.join(items, "window").groupBy("doc_id", F.col("id").alias("item_id"), "n_windows", (F.col("_at") - F.col("at")).alias("shift")).agg(
        F.collect_set(F.struct("at", "slots", "_slots")).alias("found"))

    def standing(source: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, item_id, n_windows, matched in source:
            places, changed = consistent([tuple(m.values()) for m in matched])
            if places:
                yield doc_id, item_id, n_windows, places, changed

    left = map_rows(aligned.drop("shift"), standing, "doc_id long, item_id long, n_windows int, places array<int>, changed long")
    return left.groupBy("doc_id", "item_id", "n_windows").agg(
        F.size(F.array_distinct(F.flatten(F.collect_set("places")))).alias("_found"), F.max("changed").alias("n_changed"),
    ).withColumn("coverage", F.col("_found") / F.col("n_windows")).where(F.col("coverage") >= coverage).select(
        "doc_id", "item_id", "coverage", "n_changed")
