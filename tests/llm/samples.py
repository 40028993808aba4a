"""Rows made up for the tests: odd documents with the columns that the operators use."""

from __future__ import annotations

# A column named like a result column, which operators must not confuse with their own.
SCHEMA = "doc_id long, text string, lang string, source string, score string, quality string, n_tokens string"

LONG = "The quiet river carries seven old boats past the mill. " * 4000
TEXTS = [
    "The quiet river carries seven old boats past the mill, and nobody is in a hurry.",
    None,
    "",
    " \t\n ",
    "a",
    "Don't stop: it's 12.5% of 'them'  --  they'll see…\n\n\tΩmega naïve 日本語 😀 'S",
    LONG,
    "\x00\x1c<|endoftext|> İ ß ́x",
]


def odd_documents(spark, texts=TEXTS):
    """Every text, the last one twice with one id, and one row whose columns are all null."""
    rows = [(i, t, "en", f"src{i % 3}", "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1], (None,) * 7], SCHEMA)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


def prose(seed: int, words: int = 60) -> str:
    """Different words for each seed."""
    return " ".join(f"{chr(97 + (seed * 7 + i * i) % 26)}{chr(97 + (seed + 3 * i) % 26)}o{(seed * 31 + i) % 97}n" for i in range(words))
