"""Pseudonyms for personal data that keep its format.

A value is read as a number below the count of all values of its format.  A
keyed Feistel permutation of that range gives the number of its pseudonym, so
equal values get equal pseudonyms in every document, different values get
different ones, and only the key can undo it.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator
from datetime import date, timedelta
from hashlib import blake2b
from math import isqrt, prod

from pyspark.sql import DataFrame

from feedsketch.llm.tables import map_rows

ROUNDS = 8
PART = 200
FIRST_DAY, DAYS = date(1900, 1, 1), (date(2100, 1, 1) - date(1900, 1, 1)).days


def permute(value: int, size: int, key: bytes, undo: bool = False) -> int:
    """The place of ``value`` in a keyed permutation of ``range(size)``, or back."""
    if size < 2:
        return value
    left_size = isqrt(size - 1) + 1
    right_size = -(-size // left_size)
    width = (left_size.bit_length() + 7) // 8 + 8

    def mix(step: int, half: int) -> int:
        seed = b"%d %d %d" % (size, step, half)
        return int.from_bytes(b"".join(blake2b(seed + b" %d" % i, key=key).digest() for i in range(-(-width // 64))), "big")

    while True:
        left, right = divmod(value, right_size)
        for step in range(ROUNDS - 1, -1, -1) if undo else range(ROUNDS):
            sign = -1 if undo else 1
            if step % 2:
                right = (right + sign * mix(step, left)) % right_size
            else:
                left = (left + sign * mix(step, right)) % left_size
        value = left * right_size + right
        if value < size:  # else on along the cycle until it is back in range
            return value


def permute_characters(text: str, key: bytes, undo: bool = False) -> str:
    """Digits, small and capital Latin letters change within their kind; all else stays."""
    kinds = [next(((ord(a), n) for a, n in (("0", 10), ("a", 26), ("A", 26)) if 0 <= ord(c) - ord(a) < n), None) for c in text]
    number = 0
    for c, kind in zip(text, kinds):
        if kind:
            number = number * kind[1] + ord(c) - kind[0]
    number = permute(number, prod(kind[1] for kind in kinds if kind), key, undo)
    out = []
    for c, kind in zip(reversed(text), reversed(kinds)):
        if kind:
            number, digit = divmod(number, kind[1])
            c = chr(kind[0] + digit)
        out.append(c)
    return "".join(reversed(out))


def luhn_digit(digits: str) -> str:
    """The check digit that payment card numbers end with."""
    doubled = (int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits)))
    return str(-sum(d // 10 + d % 10 for d in doubled) % 10)


def _refill(shape: str, digits: str) -> str:
    """``shape`` with its digits replaced by ``digits`` in order."""
    rest = iter(digits)
    return re.sub("[0-9]", lambda _: next(rest), shape)


def _valid(digits: str) -> bool:
    return luhn_digit(digits[:-1]) == digits[-1]


def _stretches(sizes: list[int]) -> list[tuple[int, int]]:
    """Which neighbouring digit groups, from one up to another, may be a card number, likely ones first.

    There are 13 to 19 digits in up to eight groups, or in all there are.
    """
    found = []
    for first in range(len(sizes)):
        n = 0
        for end in range(first + 1, len(sizes) + 1):
            n += sizes[end - 1]
            if n > 19:
                break
            if n >= 13 and (end - first <= 8 or end - first == len(sizes)):
                usual = end - first == 1 or tuple(sizes[first:end]) in CARD_GROUPS
                found.append((not usual, first, -end))
    return [(first, -end) for _, first, end in sorted(found)]


def replace_cards(groups: list[str], key: bytes, undo: bool = False) -> tuple[list[str], int]:
    """Digit groups that stand side by side with the card numbers among them replaced, and how many there were.

    A stretch of groups is a card number if its check digit is right and that
    of no likelier stretch it shares digits with is.  A pseudonym that would
    change the latter is permuted again, so each stretch can be undone by
    itself, the last one first.
    """
    ends = [0]
    for group in groups:
        ends.append(ends[-1] + len(group))
    digits, count = "".join(groups), 0
    order = _stretches([len(g) for g in groups])
    ranks: dict[int, list[tuple[int, int]]] = {}
    for rank, (first, end) in enumerate(order):
        ranks.setdefault(first, []).append((rank, end))
    reach = max((end - first for first, end in order), default=0)
    for rank, (first, end) in sorted(enumerate(order), reverse=undo):
        start, stop = ends[first], ends[end]
        if not _valid(digits[start:stop]):
            continue
        likelier = [(ends[f], ends[e]) for f in range(max(first - reach, 0), end) for r, e in ranks.get(f, ()) if r < rank and e > first]
        if any(_valid(digits[a:b]) for a, b in likelier):
            continue
        while True:
            new = permute_characters(digits[start:stop - 1], key, undo)
            digits = digits[:start] + new + luhn_digit(new) + digits[stop:]
            if not any(_valid(digits[a:b]) for a, b in likelier):
                break
        count += 1
    return [digits[a:b] for a, b in zip(ends, ends[1:])], count


def address(m: re.Match, key: bytes, undo: bool) -> str | None:
    parts = m[0].split(".")
    if any(int(p) > 255 or p != str(int(p)) for p in parts):
        return None
    number = permute(int.from_bytes(bytes(map(int, parts)), "big"), 1 << 32, key, undo)
    return ".".join(map(str, number.to_bytes(4, "big")))


def phone(m: re.Match, key: bytes, undo: bool) -> str:
    """The country code or the zero before an area code stays."""
    kept, rest = (g for g in m.groups() if g is not None)
    return kept + _refill(rest, permute_characters(re.sub("[^0-9]", "", rest), key, undo))


def day(m: re.Match, key: bytes, undo: bool) -> str | None:
    year, month, dom = (m[1], m[3], m[4]) if m[1] else (m[8], m[7], m[5])
    try:
        number = (date(int(year), int(month), int(dom)) - FIRST_DAY).days
    except ValueError:
        return None
    if not 0 <= number < DAYS:
        return None
    new = FIRST_DAY + timedelta(permute(number, DAYS, key, undo))
    return f"{new.year}{m[2]}{new.month:02d}{m[2]}{new.day:02d}" if m[1] else f"{new.day:02d}{m[6]}{new.month:02d}{m[6]}{new.year}"


def characters(m: re.Match, key: bytes, undo: bool) -> str:
    """Long values change part by part, each by a key that depends on the parts before it."""
    parts = []
    for start in range(0, len(m[2]), PART):
        old = m[2][start:start + PART]
        parts.append(permute_characters(old, key, undo))
        key = blake2b((parts[-1] if undo else old).encode(), key=key, digest_size=32).digest()
    return m[1] + "".join(parts) + (m[3] if m.re.groups > 2 else "")


#: How card numbers are mostly written, when not in one group.
CARD_GROUPS = {(4, 4, 4, 4), (4, 6, 5), (4, 6, 4), (4, 4, 4, 4, 3), (4, 4, 5)}

PHONE = re.compile(r"""
    (\+[0-9]{1,3}[ -])(\(?[0-9]{2,4}\)?(?:[ -]?[0-9]{2,4}){2,4})(?![0-9])
    # +15551234567
    | (?<!\w)(\+[0-9]{2})([0-9]{7,13})(?![0-9])
    # (555) 123-4567, 1-555-123-4567, 555.123.4567
    | (?<![\w.+])((?:1[ .-])?)((?:\([0-9]{3}\)[ ]?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4})(?![0-9])
    # 020 7946 0958, (0171) 123-4567, 030/12345678, 01 23 45 67 89, 01711234567
    | (?<![\w.+])(?<![0-9][ -])(\(?0)([0-9]{1,4}\)?[ /-]{1,2}[0-9]{3,4}[ -][0-9]{3,5}|[0-9]{1,4}\)?[ /-]{1,2}[0-9]{5,8}
        |[0-9](?:(?:[ ][0-9]{2}){4}|(?:\.[0-9]{2}){4}|(?:-[0-9]{2}){4})|[0-9]{10})(?![0-9])
    """, re.VERBOSE)

#: Each kind: a sign that a text may hold it, its pattern, and how a match changes (None: it isn't valid, and stays).
KINDS: dict[str, tuple[str, re.Pattern, Callable]] = {
    "email": ("@", re.compile(r"(?<![\w.+-])()([A-Za-z0-9._%+-]{1,64})(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)"), characters),
    "secret": ("=", re.compile(r"((?i:password|token|secret|key)\s{0,3}=\s{0,3}[\"']?)([A-Za-z0-9_+/-]{8,})"), characters),
    "access_key": ("AKIA", re.compile(r"\b(AKIA)([A-Z0-9]{16})\b"), characters),
    "phone": ("", PHONE, phone),
    "ip": (".", re.compile(r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]|\.[0-9])"), address),
    "date": ("", re.compile(r"(?<![0-9])(?:([0-9]{4})([-/.])([0-9]{2})\2([0-9]{2})|([0-9]{2})([-/.])([0-9]{2})\6([0-9]{4}))(?![0-9])"), day),
}
#: Digit groups that may hold card numbers; looked at last, in what the other kinds leave.
CARD_RUN = re.compile(r"(?<![0-9.+-])[0-9](?:[ -]?[0-9]){12,}")
NUMBER = re.compile(r"[0-9][0-9 .()/-]{4}")


def pseudonymise(text: str, key: bytes, undo: bool = False) -> tuple[str, dict[str, int]]:
    """The text with its personal data replaced, and how often each kind was."""
    found: dict[str, int] = {}
    numbers = NUMBER.search(text)
    if not numbers and not any(sign in text for sign in ("@", "=", "AKIA")):
        return text, found
    taken: list[tuple[int, int, str]] = []  # in order, without overlaps

    def free(start: int, end: int) -> bool:
        before = bisect_left(taken, (end,))
        return not before or taken[before - 1][1] <= start

    for kind, (sign, pattern, change) in KINDS.items():
        for m in pattern.finditer(text) if sign in text and (sign or numbers) else ():
            if free(*m.span()) and (new := change(m, key, undo)) is not None:
                insort(taken, (*m.span(), new))
                found[kind] = found.get(kind, 0) + 1
    for run in CARD_RUN.finditer(text) if numbers else ():
        together: list[list[re.Match]] = [[]]
        for group in re.compile("[0-9]+").finditer(text, *run.span()):
            if free(*group.span()):
                together[-1].append(group)
            else:
                together.append([])
        for groups in together:
            new, count = replace_cards([g[0] for g in groups], key, undo)
            if count:
                for g, digits in zip(groups, new):
                    insort(taken, (*g.span(), digits))
                found["card"] = found.get("card", 0) + count
    out, at = [], 0
    for start, end, new in taken:
        out += [text[at:start], new]
        at = end
    return "".join([*out, text[at:]]), found


def pseudonymise_documents(docs: DataFrame, key: str, undo: bool = False) -> DataFrame:
    """``doc_id, text, n_replaced, kinds`` of every row; with ``undo``, the original texts again.

    Payment card numbers need a right check digit, IP addresses parts up to
    255, and dates a real day from 1900 to 2099; what fails stays as it is.
    Phone numbers in international and common national formats, mail names,
    secrets given to a name and access keys are replaced too.  A null text
    stays null.  Repeated rows and null ids give a row each; other columns are
    ignored.
    """
    secret = blake2b(key.encode(), digest_size=32).digest()

    def rows(source: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in source:
            new, found = (None, {}) if text is None else pseudonymise(text, secret, undo)
            yield doc_id, new, sum(found.values()), ",".join(sorted(found))

    return map_rows(docs.select("doc_id", "text"), rows, "doc_id long, text string, n_replaced long, kinds string", batch=500)
