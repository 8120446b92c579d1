"""Replace personal data in texts by pseudonyms of the same format.

A value that passes its format's checks (a card's check digit, a calendar date, ...) becomes a number
within the format, a keyed Feistel network permutes that number, and the result is written in the
original's form.  The same value and key always give the same pseudonym, so documents stay linked,
and without the key it can't be reversed.
"""

from __future__ import annotations

import datetime
import hashlib
import re
from collections.abc import Callable

from pyspark.sql import DataFrame

from telemetron.llm.batches import map_texts

ROUNDS = 8
#: Characters that are permuted as one number.
PIECE_CHARS = 1000
_DIGITS = "0123456789"
_HEX = "0123456789abcdef"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_ALPHABETS = (_DIGITS, _LOWER, _LOWER.upper())
_FIRST_DAY = datetime.date(1900, 1, 1).toordinal()
_DAYS = datetime.date(2100, 1, 1).toordinal() - _FIRST_DAY


def permute(value: int, size: int, key: bytes, kind: str) -> int:
    """The place of ``value`` in a keyed permutation of 0 ... ``size`` - 1.

    A balanced Feistel network permutes the next even number of bits; places beyond ``size`` are permuted
    again until one falls inside.
    """
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    label = f"{kind}:{size}".encode()
    blocks = -(-half // 512)

    def mixed(data: bytes) -> int:
        """As many keyed bits as the half has."""
        if blocks == 1:
            return int.from_bytes(hashlib.blake2b(data, key=key).digest(), "big") & mask
        seed = hashlib.blake2b(data, key=key).digest()
        parts = (hashlib.blake2b(seed + block.to_bytes(8, "big"), key=key).digest() for block in range(blocks))
        return int.from_bytes(b"".join(parts), "big") & mask

    while True:
        left, right = value >> half, value & mask
        for i in range(ROUNDS):
            data = label + bytes([i]) + right.to_bytes(half // 8 + 1, "big")
            left, right = right, left ^ mixed(data)
        value = left << half | right
        if value < size:
            return value


def _permute_characters(text: str, key: bytes, kind: str, alphabets: tuple[str, ...] = _ALPHABETS) -> str:
    """Each character replaced by one of its own alphabet; characters of none stay where they are.

    A long text is permuted in pieces, each in a way that depends on the ones before it.
    """
    if len(text) > PIECE_CHARS:
        done, before = [], b""
        for start in range(0, len(text), PIECE_CHARS):
            done.append(_permute_characters(text[start : start + PIECE_CHARS], key, kind + before.hex(), alphabets))
            before = hashlib.blake2b(before + done[-1].encode(), digest_size=16).digest()
        return "".join(done)
    own = [next((a for a in alphabets if c in a), None) for c in text]
    value, size = 0, 1
    for c, a in zip(text, own):
        if a:
            value, size = value * len(a) + a.index(c), size * len(a)
    value, out = permute(value, size, key, kind), []
    for c, a in zip(reversed(text), reversed(own)):
        if a:
            value, place = divmod(value, len(a))
            c = a[place]
        out.append(c)
    return "".join(reversed(out))


def _with_digits(form: str, digits: str) -> str:
    """``form`` with its digits replaced in order."""
    following = iter(digits)
    return "".join(next(following) if c in _DIGITS else c for c in form)


def luhn_digit(digits: str) -> str:
    """The check digit that completes a card number."""
    total = sum(sum(divmod(2 * int(d), 10)) if i % 2 == 0 else int(d) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _card(text: str, key: bytes) -> str | None:
    digits = re.sub("[^0-9]", "", text)
    if not 13 <= len(digits) <= 19 or luhn_digit(digits[:-1]) != digits[-1]:
        return None
    n = len(digits) - 1
    body = f"{permute(int(digits[:-1]), 10**n, key, 'card'):0{n}d}"
    return _with_digits(text, body + luhn_digit(body))


def _phone(text: str, key: bytes) -> str | None:
    """North American numbers: area and exchange code start with 2 to 9.  A country code stays."""
    digits = re.sub("[^0-9]", "", text)
    national = digits[-10:]
    if national[0] in "01" or national[3] in "01":
        return None
    value = (int(national[:3]) - 200) * 8_000_000 + (int(national[3:6]) - 200) * 10_000 + int(national[6:])
    area, rest = divmod(permute(value, 800 * 8_000_000, key, "phone"), 8_000_000)
    return _with_digits(text, digits[:-10] + f"{area + 200}{rest // 10_000 + 200}{rest % 10_000:04d}")


def _social(text: str, key: bytes) -> str | None:
    area, group, serial = map(int, text.split("-"))
    if area in (0, 666) or area >= 900 or not group or not serial:
        return None
    areas = [a for a in range(1, 900) if a != 666]
    value = (areas.index(area) * 99 + group - 1) * 9999 + serial - 1
    value, serial = divmod(permute(value, len(areas) * 99 * 9999, key, "social"), 9999)
    return f"{areas[value // 99]:03d}-{value % 99 + 1:02d}-{serial + 1:04d}"


def _address(text: str, key: bytes) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return None
    return ".".join(map(str, permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key, "address").to_bytes(4, "big")))


def _date(text: str, key: bytes) -> str | None:
    """Year first, or day first with dots, or month first with slashes; 1900 to 2099."""
    mark = text[4] if text[:4].isdigit() else text[2]
    order = {"-": "ymd", ".": "dmy", "/": "mdy"}[mark] if not text[:4].isdigit() else "ymd"
    parts = dict(zip(order, map(int, text.split(mark))))
    try:
        day = datetime.date(parts["y"], parts["m"], parts["d"])
    except ValueError:
        return None
    if not 0 <= day.toordinal() - _FIRST_DAY < _DAYS:
        return None
    day = datetime.date.fromordinal(_FIRST_DAY + permute(day.toordinal() - _FIRST_DAY, _DAYS, key, "date"))
    written = {"y": f"{day.year:04d}", "m": f"{day.month:02d}", "d": f"{day.day:02d}"}
    return mark.join(written[part] for part in order)


def _email(text: str, key: bytes) -> str:
    name, _, host = text.partition("@")
    return f"{_permute_characters(name, key, 'email')}@{host}"


def _access_key(text: str, key: bytes) -> str:
    return text[:4] + _permute_characters(text[4:], key, "access key")


def _secret(text: str, key: bytes) -> str:
    """The value of an assignment such as ``password=...``; its name and quotes stay."""
    start = re.search(r"[=:]\s*[\"']?", text).end()
    value = text[start:]
    alphabets = (_HEX,) if not value.strip(_HEX) else _ALPHABETS
    return text[:start] + _permute_characters(value, key, "secret", alphabets)


#: First group of a card number written in groups: issuers' numbers start with 22 to 27 or 3 to 6, unlike years.
_ISSUED = r"(?:2[2-7]\d\d|[3-6]\d{3})"
#: Formats in order of precedence: name, pattern, and the pseudonym of a match (None: not valid, stays).
FORMATS: list[tuple[str, str, Callable[[str, bytes], str | None]]] = [
    ("email", r"[A-Za-z0-9][A-Za-z0-9._%+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", _email),
    ("secret", r"(?i:password|passwd|secret|token|api[_-]?key)[\"']?\s*[=:]\s*(?:\"[^\"\s]{6,}|'[^'\s]{6,}|[^\s\"',;]{6,})", _secret),
    ("access_key", r"(?:AKIA|ASIA)[A-Z0-9]{16}(?![A-Za-z0-9])", _access_key),
    ("date", r"(?:\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4})(?![\d/-])", _date),
    ("social", r"\d{3}-\d\d-\d{4}(?![\d-])", _social),
    ("card", rf"(?:\d{{13,19}}|{_ISSUED}(?:(?: \d{{4}}){{3}}|(?:-\d{{4}}){{3}}|[ -]\d{{6}}[ -]\d{{4,5}}))(?!\d)", _card),
    ("phone", r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)", _phone),
    ("address", r"\d{1,3}(?:\.\d{1,3}){3}(?![\d])(?!\.\d)", _address),
]
_BEFORE = r"(?<![A-Za-z0-9._%+-])"
#: A secret's name may end a longer one: ``DB_PASSWORD``, ``client-secret``, ``accessToken``.
_IN_NAME = r"(?:(?<![A-Za-z0-9.%+])|(?<=[a-z0-9])(?=[A-Z]))"
_START = re.compile("|".join((_IN_NAME if name == "secret" else _BEFORE) + f"(?:{pattern})" for name, pattern, _ in FORMATS), re.ASCII)
_FORMATS = [(name, re.compile(pattern, re.ASCII), function) for name, pattern, function in FORMATS]
#: A card number in any other grouping.  It is looked for last, between the values found, so that it can't run into them.
_LOOSE_CARD = re.compile(_BEFORE + r"\d(?:[ -]?\d){12,18}(?!\d)", re.ASCII)


def _value_at(text: str, start: int, key: bytes) -> tuple[str, int, str] | None:
    """The first format with a valid value at ``start``, where the value ends, and its pseudonym."""
    for name, pattern, function in _FORMATS:
        match = pattern.match(text, start)
        new = function(match[0], key) if match else None
        if new is not None:
            return name, match.end(), new
    return None


def pseudonymise_text(text: str, key: bytes) -> tuple[str, dict[str, int]]:
    """The text with all personal data replaced, and how many values of each format were.

    Where no format has a valid value, the search goes on with the next character, so a number beside a value
    doesn't hide it.
    """
    found: dict[str, int] = {}

    def loose(match: re.Match) -> str:
        new = _card(match[0], key)
        if new is None:
            return match[0]
        found["card"] = found.get("card", 0) + 1
        return new

    out, done, at = [], 0, 0
    while start := _START.search(text, at):
        value = _value_at(text, start.start(), key)
        if value is None:
            at = start.start() + 1
            continue
        name, at, new = value
        found[name] = found.get(name, 0) + 1
        out += [_LOOSE_CARD.sub(loose, text[done : start.start()]), new]
        done = at
    return "".join([*out, _LOOSE_CARD.sub(loose, text[done:])]), found


def pseudonymise(docs: DataFrame, key: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its ``text`` with pseudonyms, and ``replaced``: a map from format to number of values.

    ``key`` (16 to 64 bytes) must be kept secret; keep using it to keep later documents linked.  Null texts
    stay null and empty ones empty, with an empty map.  Repeated rows get the same result each.
    """
    if not 16 <= len(key) <= 64:
        raise ValueError("the key must have 16 to 64 bytes")

    def function(texts: list) -> dict:
        out = [(None, {}) if text is None else pseudonymise_text(text.decode(), key) for text in texts]
        return {"text": [text for text, _ in out], "replaced": [list(found.items()) for _, found in out]}

    return map_texts(docs, id_col, text_col, "text string, replaced map<string, long>", lambda: function)
