"""Small tables that the tests build."""

from __future__ import annotations

WORDS = "the road runs along a quiet river past seven old mills and then turns north to the harbour where ships wait".split()


def prose(seed: int, words: int) -> str:
    """Invented text: words of the list above, in an order that the seed decides."""
    state, out = seed * 7919 + 13, []
    for _ in range(words):
        state = (state * 1103515245 + 12345) % 2**31
        out.append(WORDS[(state >> 8) % len(WORDS)] + str((state >> 16) % 40))
    return " ".join(out)


def documents(spark, rows):
    """A table of documents with a null or a value in every column, and columns
    named like those that the operators add or use."""
    return spark.createDataFrame(
        [(*r, None, "x", 1) for r in rows],
        "doc_id long, text string, lang string, source string, size long, id string, pick long",
    )
