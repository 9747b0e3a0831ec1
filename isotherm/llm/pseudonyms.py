"""Replace personal data in texts by pseudonyms of the same format.

Numbers and dates are found by pattern, validated (check digits, number ranges, calendar) and then
permuted with a keyed Feistel network over the values of their own format: a card number becomes
another valid card number, a date another date, written alike. The same value always gets the same
pseudonym, so documents stay linked, and only the holder of the key can reverse it.
"""

from __future__ import annotations

import math
import re
import secrets
from collections.abc import Callable
from datetime import date
from functools import lru_cache
from hashlib import blake2b
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from isotherm.llm.batches import add_columns

ROUNDS = 10
KEY_SETTING = "spark.isotherm.pseudonymKey"
LETTERS = "abcdefghijklmnopqrstuvwxyz"
#: Assigned country calling codes of one and two digits; all others have three.
SHORT_COUNTRY_CODES = frozenset("""1 7 20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58
60 61 62 63 64 65 66 81 82 84 86 90 91 92 93 94 95 98""".split())


def permute(value: int, size: int, key: bytes, tweak: str, reverse: bool = False) -> int:
    """A keyed permutation of ``range(size)``.

    A balanced Feistel network permutes the next square; results outside the range go through it
    again until they fall inside. ``reverse`` undoes it.
    """
    side = math.isqrt(size - 1) + 1
    while True:
        left, right = divmod(value, side)
        for turn in reversed(range(ROUNDS)) if reverse else range(ROUNDS):
            fixed = left if reverse else right
            salt = f"{tweak}|{size}|{turn}|{fixed}".encode()
            mask = int.from_bytes(blake2b(salt, key=key, digest_size=16 + side.bit_length() // 8).digest(), "big") % side
            if reverse:
                left, right = (right - mask) % side, left
            else:
                left, right = right, (left + mask) % side
        value = left * side + right
        if value < size:
            return value


def _digits(text: str) -> str:
    return re.sub(r"\D", "", text)


def _filled(pattern: str, digits: str) -> str:
    """``pattern`` with its digits replaced in order."""
    rest = iter(digits)
    return re.sub(r"[0-9]", lambda _: next(rest), pattern)


def check_digit(digits: str) -> int:
    """The digit that makes ``digits`` and it pass the Luhn test."""
    doubled = [int(d) * 2 if i % 2 == 0 else int(d) for i, d in enumerate(reversed(digits))]
    return -sum(d - 9 if d > 9 else d for d in doubled) % 10


def card(text: str, key: bytes) -> str | None:
    digits = _digits(text)
    if len(set(digits)) < 2 or check_digit(digits[:-1]) != int(digits[-1]):
        return None
    body = str(permute(int(digits[:-1]), 10 ** (len(digits) - 1), key, "card")).zfill(len(digits) - 1)
    return _filled(text, body + str(check_digit(body)))


def phone(text: str, key: bytes) -> str | None:
    """The country code stays, whatever separators follow it."""
    digits = _digits(text)
    if not 9 <= len(digits) <= 15:
        return None
    kept = next((n for n in (1, 2) if digits[:n] in SHORT_COUNTRY_CODES), 3) if text.startswith("+") else 0
    rest = digits[kept:]
    return _filled(text, digits[:kept] + str(permute(int(rest), 10 ** len(rest), key, "phone")).zfill(len(rest)))


def address(text: str, key: bytes) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return None
    return ".".join(map(str, permute(int.from_bytes(bytes(parts), "big"), 2 ** 32, key, "address").to_bytes(4, "big")))


def social_number(text: str, key: bytes) -> str | None:
    area, group, serial = (int(p) for p in text.split("-"))
    if area in (0, 666) or area >= 900 or not group or not serial:
        return None
    areas = [a for a in range(1, 900) if a != 666]
    place, serial = divmod(permute((areas.index(area) * 99 + group - 1) * 9999 + serial - 1, len(areas) * 99 * 9999, key, "social"), 9999)
    return f"{areas[place // 99]:03}-{place % 99 + 1:02}-{serial + 1:04}"


FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()


def day(text: str, key: bytes) -> str | None:
    """Year first, or day, month and year. Days and months written without leading zeros stay so."""
    parts = re.split(r"\D", text)
    year_first = len(parts[0]) == 4
    year, month, day_number = (int(p) for p in (parts if year_first else reversed(parts)))
    try:
        ordinal = date(year, month, day_number).toordinal() - FIRST_DAY
    except ValueError:
        return None
    if not 0 <= ordinal <= LAST_DAY - FIRST_DAY:
        return None
    new = date.fromordinal(FIRST_DAY + permute(ordinal, LAST_DAY - FIRST_DAY + 1, key, "date"))
    width = min(map(len, parts))
    new_parts = [f"{new.year}", f"{new.month:0{width}}", f"{new.day:0{width}}"]
    return re.sub(r"\d+", lambda _: new_parts.pop(0 if year_first else -1), text)


def mail(text: str, key: bytes) -> str | None:
    """Letters become letters and digits digits before the @; the domain stays."""
    name, _, domain = text.partition("@")
    sizes = [26 if c.isalpha() else 10 for c in name if c.isalnum()]
    total, value = 1, 0
    for size, c in zip(sizes, (c for c in name.lower() if c.isalnum())):
        value, total = value * size + (LETTERS.index(c) if size == 26 else int(c)), total * size
    value, new = permute(value, total, key, "mail"), []
    for size in reversed(sizes):
        value, part = divmod(value, size)
        new.append(LETTERS[part] if size == 26 else str(part))
    return re.sub(r"[A-Za-z0-9]", lambda _: new.pop(), name) + "@" + domain


#: Kind, pattern and the function that validates a match and gives its pseudonym. Earlier kinds win.
KINDS: tuple[tuple[str, str, Callable[[str, bytes], str | None]], ...] = (
    ("mail", r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}", mail),
    ("address", r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d)", address),
    ("date", r"(?<![\d/.-])(?:\d{4}-\d{1,2}-\d{1,2}|\d{1,2}([/.])\d{1,2}\1\d{4})(?![\d/-]|\.\d)", day),
    ("social", r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])", social_number),
    ("card", r"(?<![\d-])\d(?:[ -]?\d){12,18}(?![\d-])", card),
    ("phone", r"(?<![\d+])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})(?![\d-])", phone),
)
_PATTERNS = [(kind, re.compile(pattern, re.ASCII), replace) for kind, pattern, replace in KINDS]
#: All kinds but mail consist of digits and these separators, seven characters at least.
_NUMBERS = re.compile(r"[0-9+(][0-9 ./()+-]{6,}")
#: Characters of text for each such part below which the parts are searched as one.
DENSE = 50


@lru_cache(maxsize=100_000)
def _pseudonym(number: int, text: str, key: bytes) -> str | None:
    return _PATTERNS[number][2](text, key)


def number_spans(text: str) -> list[tuple[int, int]]:
    """Start and end of the parts of ``text`` that may hold numbers or dates; no match reaches beyond its part.

    Where they are dense, as in tables of numbers, all from the first on is one part: that is quicker to
    search and saves a long list.
    """
    most = len(text) // DENSE
    spans = [match.span() for match in islice(_NUMBERS.finditer(text), most + 1)]
    return spans if len(spans) <= most else [(spans[0][0], len(text))]


def pseudonymise(text: str, key: bytes) -> tuple[str, list[str]]:
    """The text with personal data replaced, and the kinds replaced in the order of their places."""
    found: list[tuple[int, int, str, str]] = []
    taken = bytearray(len(text))
    mails, numbers = [(0, len(text))] if "@" in text else [], number_spans(text)
    for number, (kind, pattern, _) in enumerate(_PATTERNS):
        for match in chain.from_iterable(pattern.finditer(text, *span) for span in (mails if kind == "mail" else numbers)):
            start, end = match.span()
            if taken.find(1, start, end) >= 0:
                continue
            new = _pseudonym(number, match[0], key)
            if new is not None:
                found.append((start, end, new, kind))
                taken[start:end] = b"\1" * (end - start)
    found.sort()
    pieces, left = [], 0
    for start, end, new, _ in found:
        pieces += [text[left:start], new]
        left = end
    return "".join([*pieces, text[left:]]), [kind for *_, kind in found]


def pseudonymise_texts(docs: DataFrame, key: bytes, text_column: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text_column`` replaced and ``replaced`` added: the kinds found, in order.

    Covers mail addresses, IPv4 addresses, dates from 1900 to 2099, social security numbers, card
    numbers and phone numbers. What looks like one but fails its validation stays, and so do null
    and empty texts. A column named ``replaced`` is replaced.
    """

    def replace(batch: pa.RecordBatch) -> dict:
        found = [(None, []) if text is None else pseudonymise(text, key) for text in batch[text_column].to_pylist()]
        return {text_column: pa.array([text for text, _ in found], pa.string()),
                "replaced": pa.array([kinds for _, kinds in found], pa.list_(pa.string()))}

    names = [c for c in docs.columns if c.lower() != "replaced"]
    added = StructType([StructField(text_column, StringType()), StructField("replaced", ArrayType(StringType()))])
    return add_columns(docs.select(*names), text_column, replace, added).select(*names, "replaced")


def session_key(spark: SparkSession) -> bytes:
    """The key set for the session, or a new random one: pseudonyms then agree within one result only."""
    key = spark.conf.get(KEY_SETTING, None)
    return blake2b(key.encode(), digest_size=32).digest() if key else secrets.token_bytes(32)


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms, and how much was replaced."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return pseudonymise_texts(docs, session_key(spark)).withColumn("n_replaced", F.size("replaced").cast("long"))
