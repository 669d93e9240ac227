"""Format-preserving pseudonyms for personal data in texts.

Card and account numbers, phone numbers, network addresses, mail addresses,
dates and long hexadecimal secrets are found by their form and checked.  Each
is replaced by another value of the same form: a keyed Feistel permutation runs
over all values of that form, so equal values get equal pseudonyms in every
document, different ones stay different, and who has the key can undo them.
"""

from __future__ import annotations

import datetime as dt
import math
import re
from hashlib import blake2b

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import pandas_udf

from newsloom.session import ship_package

ROUNDS = 8
FIRST_DAY, DAYS = dt.date(1900, 1, 1).toordinal(), 73_049  # to the end of 2099

#: What may be personal, by form; checks follow in :func:`pseudonym`.
FORMS = re.compile(r"""
    (?P<mail>(?<![\w.+-])[\w.+-]++@[\w-]+(?:\.[\w-]+)+)
  | (?P<address>(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d))
  | (?P<date>(?<![\w./-])(?:\d{4}-\d{2}-\d{2}(?=T\d{2})|(?:\d{4}-\d{2}-\d{2}|\d{2}[./]\d{2}[./]\d{4})(?![\w/-]|\.\d)))
  | (?P<phone>(?<![\w+])\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,4}(?!\w))
  | (?P<secret>(?<!\w)(?=[0-9]*[a-fA-F])(?=[a-fA-F]*[0-9])(?:[0-9a-f]{24,}|[0-9A-F]{24,})(?!\w))
  | (?P<account>(?<![\w-])[A-Z]{2}\d{2}[A-Z0-9]{11,30}(?![\w-]))
  | (?P<number>(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-]))
""", re.VERBOSE | re.ASCII)
_LOWER, _UPPER, _DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"


def permute(value: int, size: int, key: bytes, undo: bool = False) -> int:
    """A keyed permutation of the numbers below ``size``.

    A balanced Feistel network permutes the next larger square of a power of
    two; results outside are permuted again until one is inside.
    """
    half = max(1, math.ceil((size - 1).bit_length() / 2))
    mask, width = (1 << half) - 1, (half + 7) // 8

    def mix(number: int, part: int) -> int:
        found = b""
        while len(found) < width:
            found += blake2b(b"%d,%d,%d,%d" % (size, number, len(found), part), key=key).digest()
        return int.from_bytes(found[:width], "big") & mask

    while True:
        left, right = value >> half, value & mask
        if undo:
            for number in reversed(range(ROUNDS)):
                left, right = right ^ mix(number, left), left
        else:
            for number in range(ROUNDS):
                left, right = right, left ^ mix(number, right)
        value = left << half | right
        if value < size:
            return value


def _spelled(text: str, alphabets: list[str], key: bytes, undo: bool) -> str:
    """Permute a text among all that draw each character from its own alphabet; an empty one keeps the character."""
    value, size = 0, 1
    for char, letters in zip(text, alphabets):
        if letters:
            value, size = value * len(letters) + letters.index(char), size * len(letters)
    value, out = permute(value, size, key, undo), []
    for char, letters in zip(reversed(text), reversed(alphabets)):
        if letters:
            value, place = divmod(value, len(letters))
            char = letters[place]
        out.append(char)
    return "".join(reversed(out))


def has_check_digit(number: str) -> bool:
    """Whether the digits of a card number pass the Luhn check."""
    digits = [int(c) for c in reversed(number) if c.isdigit()]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def account_check_digits(country: str, rest: str) -> str:
    """The two digits that follow the country in an international account number (IBAN)."""
    return f"{98 - int(''.join(str(int(c, 36)) for c in rest + country + '00')) % 97:02}"


def _account(text: str, key: bytes, undo: bool) -> str | None:
    country, rest = text[:2], text[4:]
    if account_check_digits(country, rest) != text[2:4]:
        return None
    while True:
        rest = _spelled(rest, [_DIGITS if c in _DIGITS else _UPPER for c in rest], key, undo)
        new = country + account_check_digits(country, rest) + rest
        # One that reads as a secret could not be undone.
        if FORMS.fullmatch(new).lastgroup == "account":
            return new


def _date(text: str, key: bytes, undo: bool) -> str | None:
    """Day first, or month first where that alone gives a date; the pseudonym reads the same way."""
    for form in ["%Y-%m-%d"] if text[4] == "-" else [f"%d{text[2]}%m{text[5]}%Y", f"%m{text[2]}%d{text[5]}%Y"]:
        try:
            day = dt.datetime.strptime(text, form).date().toordinal() - FIRST_DAY
            break
        except ValueError:
            continue
    else:
        return None
    if not 0 <= day < DAYS:
        return None
    new = dt.date.fromordinal(FIRST_DAY + permute(day, DAYS, key, undo))
    while form.startswith("%m") and new.day <= 12:
        new = dt.date.fromordinal(FIRST_DAY + permute(new.toordinal() - FIRST_DAY, DAYS, key, undo))
    return form.replace("%Y", f"{new.year:04}").replace("%m", f"{new.month:02}").replace("%d", f"{new.day:02}")


def pseudonym(kind: str, text: str, key: bytes, undo: bool = False) -> str | None:
    """Another value of the same form, or null when the text fails the check of its kind."""
    key = blake2b(kind.encode(), key=key).digest()
    digits = [_DIGITS if c in _DIGITS else "" for c in text]
    if kind == "date":
        return _date(text, key, undo)
    if kind == "account":
        return _account(text, key, undo)
    if kind == "address":
        parts = [int(p) for p in text.split(".")]
        if max(parts) > 255 or any(str(p) != q for p, q in zip(parts, text.split("."))):
            return None
        return ".".join(map(str, permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key, undo).to_bytes(4, "big")))
    if kind == "mail":
        name = text.index("@")
        return _spelled(text[:name], [next((a for a in (_LOWER, _UPPER, _DIGITS) if c in a), "") for c in text[:name]],
                        key, undo) + text[name:]
    if kind == "secret":
        letters = "0123456789ABCDEF" if text.upper() == text else "0123456789abcdef"
        return _spelled(text, [letters] * len(text), key, undo)
    if kind == "phone":
        country = re.match(r"\+\d{1,3}(?=\D)|\+\d", text).end()
        return text[:country] + _spelled(text[country:], digits[country:], key, undo)
    # Card numbers stay valid, other long numbers stay invalid.
    valid, new = has_check_digit(text), _spelled(text, digits, key, undo)
    while has_check_digit(new) != valid:
        new = _spelled(new, digits, key, undo)
    return new


def pseudonymise(text: str | None, key: bytes, undo: bool = False) -> tuple[str | None, list[str]]:
    """The text with pseudonyms, and the kinds of what was replaced, in order."""
    found: list[str] = []

    def replaced(match: re.Match) -> str:
        new = pseudonym(match.lastgroup, match[0], key, undo)
        if new is None:
            return match[0]
        found.append(match.lastgroup)
        return new

    return (text if text is None else FORMS.sub(replaced, text)), found


def pseudonymised(spark: SparkSession, text, key: bytes) -> Column:
    """Struct column ``(text, kinds)`` of a text column; texts without personal data, and nulls, stay as they are."""
    ship_package(spark)

    @pandas_udf("text string, kinds array<string>")
    def column(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([pseudonymise(t, key) for t in texts], columns=["text", "kinds"])

    return column(text)
