"""Small document tables for the tests. All texts, names and credentials are made up for the tests."""

import random

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
#: Null, empty, blank, one-word, repeated and very long texts, with null and repeated keys around them.
ODD_TEXTS = [None, "", " \n\t ", "one", "same text here", "same text here", "long words go on " * 20_000, "ß Ünïcode 漢字 😀"]


def sentence(rng: random.Random, words: int = 12) -> str:
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(words))


def documents(spark, texts, **columns):
    """One row per text; ``columns`` override the defaults by position."""
    rows = [(i, t, "en", f"site{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    names = ["doc_id", "text", "lang", "source", "n_chars"]
    for name, values in columns.items():
        rows = [tuple(v if n == name else old for n, old in zip(names, row)) for row, v in zip(rows, values)]
    return spark.createDataFrame(rows, COLUMNS)
