"""Phrase mining against a plain reading of made-up texts."""

from __future__ import annotations

import random
import re
import string
from collections import Counter, defaultdict

import pytest

from oddsframe.llm import collocations

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def counted(rows):
    """Occurrences of every phrase of up to five words, and words per language."""
    phrases, words = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            found = re.findall("[^ \t]+", piece)
            words[lang] += len(found)
            for i in range(len(found)):
                for j in range(i + 1, min(i + 5, len(found)) + 1):
                    phrases[lang, tuple(found[i:j])] += 1
    return phrases, words


def judged(rows, least, top):
    f, n = counted(rows)
    frequent = {p: a for p, a in f.items() if len(p[1]) > 1 and a >= least}
    inside = {(lang, p[i:j]) for (lang, p), a in frequent.items() for i in range(len(p))
              for j in range(i + 2, len(p) + 1) if j - i < len(p) and a >= f[lang, p[i:j]]}
    best = defaultdict(list)
    for (lang, p), a in frequent.items():
        if (lang, p) not in inside:
            score, k = min((1000 * a * n[lang] // (f[lang, p[:k]] * f[lang, p[k:]]), k)
                           for k in range(1, len(p)))
            best[lang].append((-score, -a, " ".join(p).encode(), f[lang, p[:k]], f[lang, p[k:]]))
    return sorted((lang, rank, p.decode(), -a, left, right, n[lang], -s)
                  for lang, found in best.items()
                  for rank, (s, a, p, left, right) in enumerate(sorted(found)[:top], 1))


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(5)
    vocabulary = ["the", "The", "of", "a", "a\x01", "a\0b", "é", "zürich", "#", "\x85x", "b", "c"]
    gaps = [" "] * 12 + ["  ", "\t", " \t ", ". ", ",", "\n", "\r\n", " \n ", "!?"]
    text = lambda: "".join(draw.choice(vocabulary) + draw.choice(gaps)
                           for _ in range(draw.randrange(60)))
    found = [(text(), draw.choice(["en", "en", "de", "", None])) for _ in range(400)]
    return found + [(None, "en"), ("", "fr"), (" \n\t.", "fr"), ("the of " * 5000, "en")] + found[:30]


@pytest.fixture(scope="module")
def texts(spark, rows):
    return spark.createDataFrame([(t, lang, "x") for t, lang in rows],
                                 "text string, lang string, n string").repartition(5)


def test_collocations_equal_a_plain_reading(texts, rows):
    found = collocations.find_collocations(texts, least=8, top=40)
    assert sorted(map(tuple, found.collect())) == judged(rows, 8, 40)


@pytest.mark.parametrize("tasks", [1, 9, 60])
def test_counts_do_not_depend_on_the_number_of_ranges(texts, rows, tasks):
    counts = collocations.count_phrases(collocations.count_suffixes(texts), tasks, least=8)
    found = {(r["lang"], tuple(bytes(r["phrase"]).decode().replace("\t", "\n").replace("\0", " ")
                               .replace("\n", "\0").split(" "))): r["f"] for r in counts.collect()}
    phrases, words = counted(rows)
    totals = {(lang, ("",)): n for lang, n in words.items()}
    assert found == {p: a for p, a in (phrases | totals).items() if a >= 8}


def test_no_texts(spark):
    nothing = spark.createDataFrame([], "text string, lang string")
    assert collocations.find_collocations(nothing).collect() == []


def test_many_ranges_are_enough_for_a_search_by_halves():
    sizes = [collocations.range_count(n * collocations.RANGE_BYTES) for n in (0, 20, 63, 64, 128, 150)]
    assert sizes == [1, 21, 64, 144, 144, 151]
