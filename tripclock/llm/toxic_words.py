"""What a text's words, signs and capitals tell about its being toxic.

Python workers load this module to read texts. It needs Arrow and the standard library only, so
that they hold no machine learning packages in memory.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa

#: Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine ihr euch euer tu te toi ton ta tes vous votre vos "
    "tú ti tus usted ustedes vosotros vuestro vuestra".encode().split()
)
#: Signs and digits that stand for letters in disguised words.
DISGUISE = str.maketrans("013457@$!|", "oieastasii")
_DISGUISED = re.compile(r"(?<!\S)(?=\S*[a-z][013457@$!|*]{1,3}[a-z])[a-z013457@$!|*]{3,20}(?!\S)")
_SPACED = re.compile(r"(?<!\w)[A-Za-z0-9](?:[ .\-_*][A-Za-z0-9]){3,}(?!\w)")
#: Classes of bytes for a quick look whether a text can have disguised (letter, sign, letter) or spaced words.
_SIGN_CLASS = bytes(49 if chr(b) in "013457@$!|*" else 97 if b < 128 and chr(b).isalpha() else 32 for b in range(256))
_GAP_CLASS = bytes(97 if b > 127 or chr(b).isalnum() else 32 if chr(b) in " .-_*" else 46 for b in range(256))
_CAPITAL = re.compile(r"[A-ZÀ-ÖØ-Þ]")
_NOT_LETTER = bytes(b for b in range(128) if not chr(b).isalpha())
_LETTERS = bytes.maketrans(_NOT_LETTER, b" " * len(_NOT_LETTER))
_PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_STEMS = (4, 5, 6, 7, 8)
_HEAD = 4
FEATURES = [
    "strong_share", "strong_count", "strong_kinds", "mild_share", "top_stem_share", "weight_share",
    "near_second_person", "capitals", "punctuation", "exclamations", "disguised", "words",
]


def stems_of(word: bytes) -> set[bytes]:
    """The word itself, marked as whole, and its beginnings of 4 to 8 bytes."""
    return {word + b"$", *(word[:n] for n in _STEMS if len(word) >= n)}


def letters_of(text: str) -> list[bytes]:
    """Lower-case words of letters, in UTF-8."""
    return text.lower().encode("utf-8", "replace").translate(_LETTERS).split()


@dataclass(frozen=True)
class Lexicon:
    """Stems with the logarithm of how much likelier toxic texts use them."""

    weights: dict[bytes, float]

    def heads(self) -> frozenset[bytes]:
        return frozenset(s.rstrip(b"$")[:_HEAD] for s in self.weights)


def lexicon_of(counts: list[tuple[bytes, int, int]], toxic: int, clean: int, least_lift: float = 4.0) -> Lexicon:
    """Lexicon from ``(stem, toxic texts, clean texts)`` counts."""
    weights = {}
    for stem, bad, good in counts:
        lift = (bad + 0.5) / (toxic + 1) * (clean + 1) / (good + 0.5)
        if bad >= 4 and lift >= least_lift:
            weights[bytes(stem)] = math.log(lift)
    return Lexicon(weights)


def features_of(text: str, lexicon: Lexicon, heads: frozenset[bytes]) -> list[float]:
    """The feature values of one text, in the order of ``FEATURES``."""
    words = letters_of(text)
    raw = text.encode("utf-8", "replace")
    signs, disguised, spaced = raw.translate(_SIGN_CLASS), [], []
    if b"a1a" in signs or b"a11a" in signs or b"a111a" in signs:
        disguised = [m.group() for m in _DISGUISED.finditer(text.lower())]
    if b" a a " in raw.translate(_GAP_CLASS):
        spaced = [re.sub(r"\W|_", "", m.group()).lower() for m in _SPACED.finditer(text)]
    plain = [w.translate(DISGUISE).replace("*", "") for w in disguised] + spaced
    n = len(words) + len(plain)
    hits, stems, near = [], Counter(), 0
    at = [i for i, w in enumerate(words) if w[:_HEAD] in heads]
    for i, word in [(i, words[i]) for i in at] + [(-9, w.encode()) for w in plain]:
        weight, stem = max((lexicon.weights.get(s, 0.0), s) for s in stems_of(word))
        if weight:
            hits.append(weight)
            stems[stem[:_HEAD]] += weight
            near += i >= 0 and not SECOND_PERSON.isdisjoint(words[max(0, i - 5) : i + 6])
    strong = [w for w in hits if w > 3]
    per = 1 / max(n, 1)
    chars = 1 / max(len(text), 1)
    return [
        len(strong) * per,
        math.log1p(len(strong)),
        float(sum(1 for v in stems.values() if v > 3)),
        (len(hits) - len(strong)) * per,
        max(stems.values(), default=0.0) * per,
        sum(hits) * per,
        near * per,
        len(_CAPITAL.findall(text)) * chars,
        (len(raw) - len(raw.translate(None, _PUNCTUATION))) * chars,
        text.count("!") * chars,
        (len(disguised) + len(spaced)) * per,
        math.log1p(n),
    ]


def stem_rows(counts: list[Counter]) -> Iterator[pa.RecordBatch]:
    """Every counted stem with its four counts."""
    stems = list(set().union(*counts))
    columns = [pa.array(stems, pa.binary()), *(pa.array([c[s] for s in stems], pa.int64()) for c in counts)]
    yield from pa.table(columns, names=["stem", "toxic0", "clean0", "toxic1", "clean1"]).to_batches(max_chunksize=10_000)
