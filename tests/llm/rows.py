"""Small document tables that the tests build, odd rows included. All texts are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, row string, keep string, id long, score double"
WORDS = "river stone paper green walk seven lamp cloud north table quiet bread über señal éclair".split()


def prose(seed: int, words: int) -> str:
    """Made-up text of random words and punctuation."""
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", ",", ".", ".\n"]) for _ in range(words))


def odd_documents() -> list[tuple]:
    """Nulls, empty and long texts, ties, repeated rows, repeated and missing ids, and clashing column names."""
    long = prose(1, 6000)
    texts = [
        (1, long), (2, long), (3, long + "x"), (4, ""), (5, None), (6, " \n\t"), (7, "One"), (8, "one"), (9, "one"),
        (10, prose(2, 80)), (10, prose(2, 80)), (10, prose(3, 80)), (None, prose(4, 50)), (None, prose(4, 50)),
        (None, None), (11, "z" * 20_000), (12, "z" * 20_000), (13, "日本語 テキスト 🙂 " * 30), (14, prose(5, 300)),
    ]
    return [(i, t, "r", None, n, 0.5) for n, (i, t) in enumerate(texts)]


def documents(spark, rows: list[tuple] | None = None):
    """The odd documents, or ``(doc_id, text)`` rows, as a DataFrame."""
    rows = odd_documents() if rows is None else [(i, t, "r", None, 0, 0.5) for i, t in rows]
    return spark.createDataFrame(rows, SCHEMA)
