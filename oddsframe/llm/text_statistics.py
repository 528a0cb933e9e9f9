"""Counts that describe how a text is written, the inputs of the quality operators."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oddsframe.llm.texts import add_columns

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\r\x0b\x0c"
UPPER = bytes(range(65, 91))
LOWER = bytes(range(97, 123))
DIGITS = b"0123456789"
MARKS = b".,;:!?'\"()-"
FOLLOWING = bytes(range(0x80, 0xC0))  # every byte of a character but its first

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
          "n_distinct_words", "n_upper", "n_lower", "n_digits", "n_marks"]


def repeated_words(hashes: np.ndarray) -> int:
    """How many words lie in a run of three words that the text holds twice or more."""
    if len(hashes) < 4:
        return 0
    runs = (hashes[:-2] * np.uint64(0x9E3779B97F4A7C15) ^ hashes[1:-1]) \
        * np.uint64(0xC2B2AE3D27D4EB4F) ^ hashes[2:]
    order = np.argsort(runs, kind="stable")
    same = runs[order][1:] == runs[order][:-1]
    if not same.any():
        return 0
    twice = np.zeros(len(hashes), bool)
    starts = np.concatenate((order[1:][same], order[:-1][same]))
    for i in range(3):
        twice[starts + i] = True
    return int(twice.sum())


def describe(text: bytes) -> list[int]:
    """The values of ``COUNTS`` for one text."""
    def count(characters: bytes) -> int:
        return len(text) - len(text.translate(None, characters))

    words = text.split()
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return [len(words), len(text) - count(SPACES + FOLLOWING), count(SYMBOLS),
            len(lines) - len(set(lines)), repeated_words(hashes), len(lines), len(set(words)),
            count(UPPER), count(LOWER), count(DIGITS), count(MARKS)]


def add_statistics(documents: DataFrame) -> DataFrame:
    """Add the columns of ``COUNTS``, taken from each whole text.

    Words are runs of characters other than ASCII white space. ``n_dup_lines``
    counts lines with a word that equal an earlier line. Null texts count
    nothing. Input columns with these names are replaced.
    """
    fields = [T.StructField(name, T.LongType()) for name in COUNTS]
    return add_columns(documents, fields, lambda texts: list(zip(*map(describe, texts))))


def ratios() -> dict[str, Column]:
    """Size-free measures over the counts, all defined for empty texts."""
    def share(part: str, whole: str) -> Column:
        return F.col(part) / F.greatest(F.col(whole), F.lit(1))

    return {
        "log_words": F.log1p(F.col("n_words").cast("double")),
        "word_length": share("word_chars", "n_words"),
        "symbols_per_word": share("n_symbols", "n_words"),
        "upper_share": share("n_upper", "word_chars"),
        "lower_share": share("n_lower", "word_chars"),
        "digit_share": share("n_digits", "word_chars"),
        "mark_share": share("n_marks", "word_chars"),
        "repeated_lines": share("n_dup_lines", "n_lines"),
        "repeated_words": share("n_repeat_words", "n_words"),
        "distinct_words": share("n_distinct_words", "n_words"),
    }
