"""Personal numbers, dates and addresses replaced by pseudonyms of the same format.

A keyed Feistel network permutes all values of a format among themselves. So a card number
stays a valid card number and a date a date, equal values get equal pseudonyms in every
document however they are written, different ones never share one, and the holder of the key
can undo it.
"""

from __future__ import annotations

import datetime as dt
import re
import secrets
from collections.abc import Callable, Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripclock.llm.tables import text_of

ROUNDS = 8
#: Longest part of a mail name that is permuted as one number; the network mixes up to twice 128 bits.
MAIL_PART = 48
_FIRST_DAY, _DAYS = dt.date(1900, 1, 1).toordinal(), 73_049  # up to the end of 2099

#: Names of the months in several languages, in full and cut short.
MONTHS = [
    names.split()
    for names in (
        "january february march april may june july august september october november december",
        "jan feb mar apr may jun jul aug sep oct nov dec",
        "januar februar märz april mai juni juli august september oktober november dezember",
        "janvier février mars avril mai juin juillet août septembre octobre novembre décembre",
        "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre",
    )
]
_MONTH_OF = {name: (names, i + 1) for names in reversed(MONTHS) for i, name in enumerate(names)} | {"sept": (MONTHS[1], 9)}
_MONTH = "(?i:" + "|".join(sorted(_MONTH_OF, key=len, reverse=True)) + ")"


class Permutation:
    """A keyed permutation of the whole numbers below a limit, one for each ``(kind, size)``."""

    def __init__(self, key: bytes):
        self.key = key

    def _mix(self, kind: str, turn: int, half: int, bits: int) -> int:
        said = f"{kind}/{turn}/{half}".encode()
        return int.from_bytes(blake2b(said, key=self.key, digest_size=16).digest(), "big") & ((1 << bits) - 1)

    def _once(self, value: int, bits: int, kind: str, undo: bool) -> int:
        left, right = value >> bits, value & ((1 << bits) - 1)
        for turn in reversed(range(ROUNDS)) if undo else range(ROUNDS):
            if undo:
                left, right = right ^ self._mix(kind, turn, left, bits), left
            else:
                left, right = right, left ^ self._mix(kind, turn, right, bits)
        return left << bits | right

    def apply(self, value: int, size: int, kind: str, undo: bool = False) -> int:
        """The pseudonym of ``value`` among 0 to ``size`` - 1: repeated until it falls into the range."""
        bits = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
        value = self._once(value, bits, f"{kind}/{size}", undo)
        while value >= size:
            value = self._once(value, bits, f"{kind}/{size}", undo)
        return value


def luhn_digit(digits: str) -> str:
    """The check digit that completes ``digits``."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _with_digits(pattern: str, digits: str) -> str:
    """``pattern`` with its digits replaced in order."""
    rest = iter(digits)
    return "".join(next(rest) if c.isdigit() else c for c in pattern)


def _digits(text: str) -> str:
    return "".join(c for c in text if c.isdigit())


def _permuted(p: Permutation, digits: str, kind: str, undo: bool) -> str:
    return str(p.apply(int(digits), 10 ** len(digits), kind, undo)).zfill(len(digits)) if digits else ""


def _card(text: str, p: Permutation, undo: bool) -> str | None:
    """Payment cards keep their first digit and get a valid check digit; other long numbers keep an invalid one."""
    digits = _digits(text)
    body = digits[0] + _permuted(p, digits[1:-1], "card" + digits[0], undo)
    error = int(digits[-1]) - int(luhn_digit(digits[:-1]))
    return _with_digits(text, body + str((int(luhn_digit(body)) + error) % 10))


def _phone(text: str, p: Permutation, undo: bool) -> str | None:
    """Phone numbers keep their country code and length; North American ones are the same with and without it."""
    digits = _digits(text)
    if len(digits) == 10 and text[0] != "+" or len(digits) == 11 and digits[0] == "1":
        code, number = digits[:-10], digits[-10:]
        new = _permuted(p, number, "phone", undo)
        while _dialled(new) != _dialled(number):
            new = _permuted(p, new, "phone", undo)
        return _with_digits(text, code + new)
    kept = len(digits) - min(10, len(digits) - 1)
    return _with_digits(text, digits[:kept] + _permuted(p, digits[kept:], "phone" + digits[:kept], undo))


def _dialled(number: str) -> bool:
    """Whether ten digits have the form of a North American number."""
    return number[0] > "1" and number[3] > "1"


def _social(text: str, p: Permutation, undo: bool) -> str | None:
    """Valid US social security numbers become other valid ones."""
    digits = _digits(text)
    area, group, serial = int(digits[:3]), int(digits[3:5]), int(digits[5:])
    if area in (0, 666) or area > 899 or not group or not serial:
        return None
    value = ((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1
    rest, serial = divmod(p.apply(value, 898 * 99 * 9999, "social", undo), 9999)
    area, group = divmod(rest, 99)
    return _with_digits(text, f"{area + 1 + (area >= 665):03}{group + 1:02}{serial + 1:04}")


def _address(text: str, p: Permutation, undo: bool) -> str | None:
    """Network addresses become other ones of four numbers up to 255."""
    parts = [int(x) for x in text.split(".")]
    if max(parts) > 255:
        return None
    value = p.apply(int.from_bytes(bytes(parts), "big"), 1 << 32, "address", undo)
    return ".".join(map(str, value.to_bytes(4, "big")))


def _other_day(year: str, month: int, day: str, p: Permutation, undo: bool, late: bool = False) -> dt.date | None:
    """The pseudonym of a real date of 1900 to 2099; with ``late`` one after the 12th of its month."""
    try:
        at = dt.date(int(year), month, int(day)).toordinal() - _FIRST_DAY
    except ValueError:
        return None
    if not 0 <= at < _DAYS:
        return None
    at = p.apply(at, _DAYS, "date", undo)
    while late and dt.date.fromordinal(at + _FIRST_DAY).day <= 12:
        at = p.apply(at, _DAYS, "date", undo)
    return dt.date.fromordinal(at + _FIRST_DAY)


def _date(text: str, p: Permutation, undo: bool) -> str | None:
    """Dates in digits, year first or last, become other such dates.

    With slashes the month comes first, unless it can't be one; such a date stays recognizable by a day after
    the 12th. Undone, a date written without leading zeros may get them.
    """
    a, sep, b, _, c = re.split(r"([-/.])", text)
    year_first = len(a) == 4
    year, month, day = (a, b, c) if year_first else (c, b, a)
    slashed = not year_first and sep == "/"
    month_first = slashed and int(a) <= 12
    if month_first:
        month, day = day, month
    new = _other_day(year, int(month), day, p, undo, late=slashed and not month_first)
    if new is None:
        return None
    width = 2 if len(month) == len(day) == 2 else 1
    month, day = f"{new.month:0{width}}", f"{new.day:0{width}}"
    parts = (str(new.year), month, day) if year_first else (month, day, str(new.year)) if month_first else (day, month, str(new.year))
    return sep.join(parts)


def _named_date(text: str, p: Permutation, undo: bool) -> str | None:
    """Dates with the month's name become other ones, named in the same language and length."""
    name = next((m[0] for m in re.finditer(r"[^\W\d_]+", text) if m[0].lower() in _MONTH_OF), None)
    if name is None:
        return None
    names, month = _MONTH_OF[name.lower()]
    day, year = re.findall(r"[0-9]+", text)
    new = _other_day(year, month, day, p, undo)
    if new is None:
        return None
    said = names[new.month - 1]
    said = said.upper() if name.isupper() else said.capitalize() if name[0].isupper() else said
    ending = "th" if new.day in (11, 12, 13) else {1: "st", 2: "nd", 3: "rd"}.get(new.day % 10, "th")
    values = {name: said, day: str(new.day), year: str(new.year)}
    made = re.sub(r"[^\W\d_]+|[0-9]+", lambda m: values.get(m[0], m[0]), text)
    return re.sub(r"(?<=[0-9])(?:st|nd|rd|th)\b", ending, made)


def _account(text: str, p: Permutation, undo: bool) -> str | None:
    """Valid international bank account numbers keep country and length, with new valid check digits."""

    def rest(country: str, body: str) -> int:
        return int("".join(str(int(c, 36)) for c in body + country + "00")) % 97

    plain = text.replace(" ", "")
    country, check, body = plain[:2], plain[2:4], plain[4:]
    if len(body) < 11 or 98 - rest(country, body) != int(check):
        return None
    new = _with_digits(body, _permuted(p, _digits(body), "account" + re.sub(r"\d", "0", plain), undo))
    made = iter(f"{country}{98 - rest(country, new):02}{new}")
    return "".join(c if c == " " else next(made) for c in text)


def _mail(text: str, p: Permutation, undo: bool) -> str | None:
    """Mail addresses keep their domain; letters of the name become letters, digits digits."""
    name, domain = text.rsplit("@", 1)
    parts = (name[at : at + MAIL_PART] for at in range(0, len(name), MAIL_PART))
    return "".join(_mail_part(part, p, undo) for part in parts) + "@" + domain


def _mail_part(name: str, p: Permutation, undo: bool) -> str:
    sizes = [26 if c.isalpha() else 10 if c.isdigit() else 1 for c in name]
    value, total = 0, 1
    for c, size in zip(name.lower(), sizes):
        value = value * size + (ord(c) - 97 if size == 26 else int(c) if size == 10 else 0)
        total *= size
    value = p.apply(value, total, "mail" + re.sub("[a-z]", "a", re.sub(r"\d", "0", name.lower())), undo)
    made = []
    for c, size in zip(reversed(name), reversed(sizes)):
        value, digit = divmod(value, size)
        made.append(chr(97 + digit) if size == 26 else str(digit) if size == 10 else c)
    return "".join(reversed(made))


_MAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_MAIL_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def _mails(text: str) -> Iterator[re.Match]:
    """Mail addresses from left to right, looked for around each ``@``: long runs of letters cost one look."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _MAIL_NAME:
            start -= 1
        if found := _MAIL.match(text, start):
            yield found
            free = found.end()
        at = text.find("@", max(at + 1, free))


#: Kinds of personal data in the order in which they are tried at a place, after mail addresses.
FORMATS: dict[str, tuple[str, Callable[[str, Permutation, bool], str | None]]] = {
    "account": (r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b", _account),
    "date": (r"(?<![\d.])(?:[0-9]{4}([-/.])[0-9]{1,2}\1[0-9]{1,2}|[0-9]{1,2}([-/.])[0-9]{1,2}\2[0-9]{4})(?![\d])", _date),
    "named date": (
        rf"(?<![\w.])[0-9]{{1,2}}(?:st|nd|rd|th|er|\.)?[ -](?:of |de )?{_MONTH}\.?,?[ -](?:de |del )?[0-9]{{4}}(?!\w)"
        rf"|(?<!\w){_MONTH}\.? [0-9]{{1,2}}(?:st|nd|rd|th)?,? [0-9]{{4}}(?!\w)",
        _named_date,
    ),
    "social": (r"(?<![\w.-])[0-9]{3}([- ])[0-9]{2}\1[0-9]{4}(?![\w-])", _social),
    "address": (r"(?<![\d.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![\d]|\.[0-9])", _address),
    "phone": (
        r"(?<!\w)(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)[ .-]?|[0-9]{3}[ .-])[0-9]{3}[ .-]?[0-9]{4}(?!\w)"
        r"|(?<!\w)\+[0-9]{1,3}(?:[ .-]?[0-9]{2,4}){2,5}(?!\w)"
        r"|(?<![\w.])1?[2-9][0-9]{2}[2-9][0-9]{6}(?!\w|\.[0-9])",
        _phone,
    ),
    "card": (r"(?<![\w.])[0-9](?:[ -]?[0-9]){12,18}(?!\w)", _card),
}
_USEFUL = re.compile(r"[0-9]|@")
_SEARCHES = [("mail", _mails, _mail)]
_SEARCHES += [(kind, re.compile(pattern).finditer, change) for kind, (pattern, change) in FORMATS.items()]


def pseudonymized(text: str, key: bytes, undo: bool = False) -> tuple[str, list[tuple[int, int, str]]]:
    """The text with pseudonyms, and start, end and kind of each in the new text."""
    if not _USEFUL.search(text):
        return text, []
    permutation = Permutation(key)
    found: list[tuple[int, int, str, str]] = []
    free = text
    for kind, search, change in _SEARCHES:
        taken = []
        for m in search(free):
            old = m[0]
            new = change(old, permutation, undo)
            while new is None and kind == "account" and " " in old:
                old = old.rpartition(" ")[0]  # the last group may be a word that follows the number
                new = change(old, permutation, undo)
            if new is not None:
                taken.append((m.start(), m.start() + len(old), kind.split()[-1], new))
        if taken:
            ends = [0, *(end for _, end, *_ in taken)]
            starts = [*(start for start, *_ in taken), len(free)]
            blanks = [*("\0" * (end - start) for start, end, *_ in taken), ""]
            free = "".join(free[a:b] + blank for a, b, blank in zip(ends, starts, blanks))
            found += taken
    parts, spans, at, size = [], [], 0, 0
    for start, end, kind, new in sorted(found):
        parts += [text[at:start], new]
        size += start - at
        spans.append((size, size + len(new), kind))
        size, at = size + len(new), end
    return "".join([*parts, text[at:]]), spans


def pseudonymize(
    docs: DataFrame, key: bytes | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id``, the ``text`` with pseudonyms for personal data, and their ``spans`` in it.

    Without a ``key`` a random one is made for this call: values stay linked within its result
    and nobody can undo it. Null texts stay null and have no spans. Repeated rows are each returned,
    other columns are ignored, and an empty table gives no rows.
    """
    key = key or secrets.token_bytes(32)
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))

    def change(texts: pa.Array) -> pa.Array:
        made = [pseudonymized(t.as_py(), key) for t in texts]
        spans = [[{"start": a, "end": b, "kind": k} for a, b, k in found] for _, found in made]
        return pa.StructArray.from_arrays(
            [pa.array([t for t, _ in made], pa.string()), pa.array(spans, span)], names=["text", "spans"]
        )

    changed = F.arrow_udf(change, "text string, spans array<struct<start:int,end:int,kind:string>>")
    found = docs.select(
        F.col(id_col).alias("id"),
        F.col(text_col).isNull().alias("absent"),
        changed.asNondeterministic()(text_of(text_col)).alias("made"),
    )
    return found.select("id", F.when(~F.col("absent"), F.col("made.text")).alias("text"), "made.spans")
