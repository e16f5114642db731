"""Replace personal data with pseudonyms of the same format.

Each kind of value is found by pattern and, where it has one, validated: card
numbers by their check digit, bank accounts by their remainder, addresses and
dates by their ranges.  A keyed Feistel network then permutes the value
within its own format: a card becomes another valid card, a date another
date, and letters, digits and separators stay in their places.  The same key
maps equal values to equal pseudonyms, so they stay linked across documents,
and different values of a format never meet.

A match that fails its check may have taken in what follows the value, such as
a card's expiry date: shorter spans are tried, then the other kinds, then later
starts within it.

Null texts stay null; texts without personal data come back unchanged.  All
other columns of the input are kept as they are.
"""

from __future__ import annotations

import datetime as dt
import re
from bisect import bisect_left
from collections.abc import Callable
from functools import lru_cache
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1).toordinal(), dt.date(2099, 12, 31).toordinal()

_DIGITS, _UPPER, _LOWER, _HEX = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789abcdef"
_ALPHABET = {c: a for a in (_DIGITS, _UPPER, _LOWER) for c in a}


def permute(value: int, size: int, key: bytes, format_name: str) -> int:
    """A keyed permutation of ``range(size)``: a Feistel network, walked until it falls in range."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    while True:
        left, right = value >> half, value & mask
        for turn in range(ROUNDS):
            seen = f"{format_name}/{size}/{turn}/{right}".encode()
            left, right = right, left ^ (int.from_bytes(blake2b(seen, key=key, digest_size=(half + 7) // 8).digest()) & mask)
        value = left << half | right
        if value < size:
            return value


def permute_text(text: str, key: bytes, format_name: str, alphabets: dict[str, str] = _ALPHABET) -> str:
    """Permute the letters and digits of ``text`` within their alphabets; other characters stay."""
    places = [alphabets.get(c) for c in text]
    value, size = 0, 1
    for c, alphabet in zip(text, places):
        if alphabet:
            value, size = value * len(alphabet) + alphabet.index(c), size * len(alphabet)
    value = permute(value, size, key, format_name)
    out = []
    for c, alphabet in zip(reversed(text), reversed(places)):
        if alphabet:
            value, at = divmod(value, len(alphabet))
            c = alphabet[at]
        out.append(c)
    return "".join(reversed(out))


def luhn_sum(digits: str) -> int:
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))


def _refill(text: str, digits: str) -> str:
    """``text`` with its digits replaced in order."""
    new = iter(digits)
    return "".join(next(new) if c.isdigit() else c for c in text)


def _card(text: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", text)
    if luhn_sum(digits) % 10:
        return None
    body = permute_text(digits[:-1], key, "card")
    return _refill(text, body + str(-luhn_sum(body + "0") % 10))


def _iban_rest(account: str) -> int:
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97


def _iban(text: str, key: bytes) -> str | None:
    account = text.replace(" ", "")
    if _iban_rest(account) != 1:
        return None
    body = permute_text(account[4:], key, "iban" + account[:2])
    check = 98 - _iban_rest(account[:2] + "00" + body)
    new = iter(f"{account[:2]}{check:02}{body}")
    return "".join(c if c == " " else next(new) for c in text)


def _address(text: str, key: bytes) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return None
    return ".".join(map(str, permute(int.from_bytes(parts), 1 << 32, key, "ipv4").to_bytes(4)))


@lru_cache(maxsize=4)
def _days_written(month_width: int, day_width: int) -> list[int]:
    """All days whose month and day fit fields of these widths; wider fields are padded with a zero."""
    days = map(dt.date.fromordinal, range(FIRST_DAY, LAST_DAY + 1))
    return [day.toordinal() for day in days if day.month < 10**month_width and day.day < 10**day_width]


def _date(text: str, key: bytes) -> str | None:
    """Year first, day first, or month first where the day can't be; the field widths are kept."""
    fields = re.split(r"(\D)", text)
    for order in [(0, 2, 4)] if len(fields[0]) == 4 else [(4, 2, 0), (4, 0, 2)]:
        try:
            day = dt.date(*(int(fields[i]) for i in order)).toordinal()
        except ValueError:
            continue
        if not FIRST_DAY <= day <= LAST_DAY:
            return None
        widths = [len(fields[i]) for i in order[1:]]
        days = _days_written(*widths)
        new = dt.date.fromordinal(days[permute(bisect_left(days, day), len(days), key, "date" if widths == [2, 2] else f"date{widths}")])
        for i, value in zip(order, (new.year, new.month, new.day)):
            fields[i] = str(value).zfill(len(fields[i]))
        return "".join(fields)
    return None


def _phone(text: str, key: bytes) -> str:
    """The country code stays."""
    code = re.match(r"\+\d{1,3}(?=[ (.-])|", text)[0]
    return code + permute_text(text[len(code) :], key, "phone")


def _secret(text: str, key: bytes) -> str:
    """Only the value after the sign of equality changes."""
    name, mark, value = re.fullmatch(r"(\w+)(\s*[=:]\s*[\"']?)(.+)", text).groups()
    if set(value) <= set(_HEX):
        return name + mark + permute_text(value, key, "hex", dict.fromkeys(_HEX, _HEX))
    return name + mark + permute_text(value, key, "secret")


# Kinds of values in the order in which they are tried at a place in the text.
KINDS: dict[str, tuple[str, Callable[[str, bytes], str | None]]] = {
    # The name of an address has 64 characters at most.
    "email": (r"[A-Za-z0-9][\w.+%-]{0,63}@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}", lambda text, key: permute_text(text.rpartition(".")[0], key, "email") + "." + text.rpartition(".")[2]),
    "secret": (r"(?i:password|passwd|pwd|token|secret|api_?key)\s*[=:]\s*[\"']?[\w+/.~-]{6,}", _secret),
    "access_key": (r"(?:AKIA|ASIA)[0-9A-Z]{16}", lambda text, key: text[:4] + permute_text(text[4:], key, "access_key", dict.fromkeys(_UPPER + _DIGITS, _UPPER + _DIGITS))),
    "iban": (r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?", _iban),
    "ipv4": (r"\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)", _address),
    "date": (r"(?:\d{4}-\d{2}-\d{2}|\d{1,2}/\d{1,2}/\d{4}|\d{1,2}\.\d{1,2}\.\d{4})", _date),
    "card": (r"\d(?:[ -]?\d){12,18}", _card),
    "social_security": (r"\d{3}-\d{2}-\d{4}", lambda text, key: permute_text(text, key, "social_security")),
    "phone": (r"(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}|\+\d{1,3}(?:[ .-]?\d{2,4}){3,5}|\d{3}[.-]\d{3}[.-]\d{4}", _phone),
}

_FOUND = re.compile(r"(?<![\w.+-])(?:(?<!\d)|(?=\+))(?:" + "|".join(f"(?P<{kind}>{pattern}(?!\\w))" for kind, (pattern, _) in KINDS.items()) + ")")
_MAY_HOLD = re.compile(r"[0-9@=:]")


# Kinds that may take in a word or number that follows them.
_GREEDY = {"iban", "card"}
_ALONE = {kind: re.compile(pattern + r"(?!\w)") for kind, (pattern, _) in KINDS.items()}
_SEPARATOR = re.compile(r"[ -](?=[^ -]*$)")
# Cards are written in groups of four digits or more, apart from the last; columns of small numbers are not.
_CARD_GROUPS = re.compile(r"(?:\d{4,}[ -]?)+\d*")


def _value_at(text: str, match: re.Match, key: bytes, again: bool) -> tuple[int, str] | None:
    """End and pseudonym of the first valid value where ``match`` starts; ``again`` if it lies within a refused one."""
    start, kinds = match.start(), list(KINDS)
    for kind in kinds[kinds.index(match.lastgroup) :]:
        found, shorter = _ALONE[kind].match(text, start), again
        while found:
            if not (shorter and kind == "card") or _CARD_GROUPS.fullmatch(found[0]):
                new = _pseudonym(kind, found[0], key)
                if new is not None:
                    return found.end(), new
            cut = _SEPARATOR.search(found[0]) if kind in _GREEDY else None
            found, shorter = cut and _ALONE[kind].match(text, start, start + cut.start()), True
    return None


def pseudonymise_text(text: str, key: bytes) -> tuple[str, int]:
    """The text with its personal data replaced, and the number of values replaced."""
    if not _MAY_HOLD.search(text):
        return text, 0
    parts, done, replaced, refused = [], 0, 0, 0
    match = _FOUND.search(text)
    while match:
        value = _value_at(text, match, key, match.start() < refused)
        if value:
            parts += text[done : match.start()], value[1]
            done = after = value[0]
            replaced += 1
        else:
            refused, after = max(refused, match.end()), match.start() + 1
        match = _FOUND.search(text, after)
    return "".join(parts) + text[done:], replaced


@lru_cache(maxsize=65_536)
def _pseudonym(kind: str, text: str, key: bytes) -> str | None:
    return KINDS[kind][1](text, key)


def pseudonymise(docs: DataFrame, key: bytes, text: str = "text", count: str | None = None) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced; ``count`` names a column for the number of values."""

    @F.pandas_udf("text string, n int")
    def replaced(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(None, 0) if t is None else pseudonymise_text(t, key) for t in texts], columns=["text", "n"])

    made = replaced(F.col(text).cast("string"))
    columns = [made["text"].alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns]
    return docs.select(*columns, *([made["n"].alias(count)] if count else []))
