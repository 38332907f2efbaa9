"""Small made-up corpora for the tests of corpus operators."""

import random

LETTERS = "abcdefghijklmnopqrstuvwxyzéñ"
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def prose(rng: random.Random, words: int) -> list[str]:
    return ["".join(rng.choices(LETTERS, k=rng.randint(2, 7))) for _ in range(words)]


def documents(spark, texts, sources=None):
    """A table of documents with ids 0, 1, ... in the order of ``texts``."""
    sources = sources or ["web"] * len(texts)
    return spark.createDataFrame(
        [(k, t, None, s, len(t or "")) for k, (t, s) in enumerate(zip(texts, sources))], SCHEMA)


def odd_texts() -> list:
    """Null, empty, blank, short, non-Latin and very long texts."""
    return [None, "", " \t\n ", "one", "ONE", "one\x0btwo", "漢字 кот", "x" * 30_000,
            "la " * 20_000, "a b 　 c", "tail\r\n"]
