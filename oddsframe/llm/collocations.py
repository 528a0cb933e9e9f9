"""Counts of frequent phrases, and the phrases whose words stick together.

Every word starts a suffix: itself and the words after it, up to the longest
phrase. Suffixes are dealt to tasks by ranges of their leading words, so that
the occurrences of a phrase lie side by side. A task sorts pointers to its
suffixes word by word and gives up on every part that is too small to hold a
frequent phrase.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oddsframe.llm.texts import text_bytes, write_down

LONGEST = 5
LEAST = 100
# Texts whose suffixes are counted together before they are written.
RUN_BYTES = 8 << 20
# The text whose suffixes a sorting task gets, on average.
RANGE_BYTES = 8 << 20
# Spark compares a row with all bounds between ranges one by one, unless there are
# over 128; then it searches them by halves. Bounds that coincide count once, so
# this number of ranges leaves some to spare.
SEARCHED_RANGES = 144

# A-Z become a-z, blanks become NUL and the ends of pieces become line feeds. As
# no byte sorts below NUL, all suffixes that begin with the same words are
# neighbours. A NUL within a word becomes a tab, which no word can hold.
_GAP, _END = b"\0", b"\n"
_SIGNS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ \t\0.,;:!?\x0b\x0c\r",
                         b"abcdefghijklmnopqrstuvwxyz\0\0\t" + _END * 9)


def suffixes(text: bytes, longest: int = LONGEST) -> list[bytes]:
    """For every word, the phrase of up to ``longest`` words that it starts within its piece."""
    signs = np.frombuffer(_END + text.translate(_SIGNS) + _END, np.uint8)
    apart = (signs == _GAP[0]) | (signs == _END[0])
    # Only the first of several blanks stays, so that equal phrases are equal bytes.
    stays = np.concatenate(([True], ~((signs[1:] == _GAP[0]) & apart[:-1])))
    signs, apart = signs[stays], apart[stays]
    starts = np.flatnonzero(apart[:-1] & ~apart[1:]) + 1
    ends = np.flatnonzero(~apart[:-1] & apart[1:]) + 1
    if not len(starts):
        return []
    piece = np.cumsum(signs == _END[0])[starts]
    last_of_piece = np.searchsorted(piece, piece, "right") - 1
    last = np.minimum(np.arange(len(starts)) + longest - 1, last_of_piece)
    flat = signs.tobytes()
    return [flat[a:b] for a, b in zip(starts.tolist(), ends[last].tolist())]


def count_suffixes(documents: DataFrame, longest: int = LONGEST, text: str = "text",
                   language: str = "lang") -> DataFrame:
    """``lang``, ``suffix`` (words joined by NUL) and its count ``n`` within some texts."""
    def count(batches):
        for batch in batches:
            texts = text_bytes(batch.column(0))
            languages = batch.column(1).to_pylist()
            held, size = {}, 0
            for i, (words, lang) in enumerate(zip(texts, languages)):
                held.setdefault(lang, []).append(words)
                size += len(words)
                if size < RUN_BYTES and i + 1 < len(texts):
                    continue
                for name, found in held.items():
                    counts = Counter(suffixes(_END.join(found), longest))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(counts), pa.string()),
                         pa.array(list(counts), pa.binary()),
                         pa.array(list(counts.values()), pa.int64())],
                        names=["lang", "suffix", "n"])
                held, size = {}, 0

    source = documents.select(F.col(text).cast("string"),
                              F.coalesce(F.col(language).cast("string"), F.lit("und")))
    return source.mapInArrow(count, "lang string, suffix binary, n long")


def frequent_starts(words: np.ndarray, counts: np.ndarray,
                    least: int) -> Iterator[tuple[int, int, int]]:
    """Phrases that begin at least ``least`` suffixes: a suffix, their length and their count.

    ``words`` holds the numbered words of one suffix per row, and -1 after its
    end. Three-way quicksort of row pointers: rows are split into those whose
    word is below, above or equal to a pivot; equal rows share a phrase and are
    sorted on by their next word.
    """
    parts = [(np.arange(len(words)), 0)]
    while parts:
        rows, depth = parts.pop()
        column = words[rows, depth]
        pivot = np.sort(column[[0, len(column) // 2, -1]])[1]
        for side in (column < pivot, column > pivot):
            other = rows[side]
            if len(other) and counts[other].sum() >= least:
                parts.append((other, depth))
        equal = rows[column == pivot]
        total = int(counts[equal].sum())
        if pivot >= 0 and total >= least:
            yield int(equal[0]), depth + 1, total
            if depth + 1 < words.shape[1]:
                parts.append((equal, depth + 1))


def _numbered(suffix: pa.Array, longest: int) -> np.ndarray:
    """Suffixes as rows of word numbers, -1 after their end."""
    lists = pc.split_pattern(suffix, _GAP)
    offsets = lists.offsets.to_numpy()
    numbers = lists.flatten().dictionary_encode().indices.to_numpy()
    sizes = np.diff(offsets)
    words = np.full((len(suffix), longest), -1, np.int32)
    row = np.repeat(np.arange(len(suffix)), sizes)
    words[row, np.arange(len(numbers)) - np.repeat(offsets[:-1] - offsets[0], sizes)] = numbers
    return words


def range_count(size: int) -> int:
    """Into how many ranges the suffixes of ``size`` bytes of text are dealt."""
    count = size // RANGE_BYTES + 1
    return max(count, SEARCHED_RANGES) if count > 64 else count


def count_phrases(suffix_counts: DataFrame, tasks: int, longest: int = LONGEST,
                  least: int = LEAST) -> DataFrame:
    """Every phrase of up to ``longest`` words that occurs ``least`` times: ``lang``,
    ``phrase`` (words joined by NUL) and its exact count ``f``.

    Only phrases at the ends of a task's range can continue in another task.
    Their counts are always reported and added up. So is that of the empty
    phrase, which begins every suffix: it is the number of words.
    """
    def sort(batches):
        tables = [pa.Table.from_batches([b]) for b in batches]
        if not tables:
            return
        table = pa.concat_tables(tables)
        languages = table["lang"].to_numpy()
        for name in pc.unique(table["lang"]).to_pylist():
            part = table.filter(pc.equal(table["lang"], name)) if len(set(languages)) > 1 else table
            suffix = pa.concat_arrays(part["suffix"].chunks)
            counts, words = part["n"].to_numpy(), _numbered(suffix, longest)
            found = {b"": int(counts.sum())}
            for row, length, total in frequent_starts(words, counts, least):
                found[_GAP.join(suffix[row].as_py().split(_GAP)[:length])] = total
            edges = pc.min_max(suffix)
            for edge in (edges["min"], edges["max"]):
                at = pc.index(suffix, edge).as_py()
                same = np.ones(len(words), bool)
                for length, word in enumerate(edge.as_py().split(_GAP), 1):
                    same &= words[:, length - 1] == words[at, length - 1]
                    found[_GAP.join(edge.as_py().split(_GAP)[:length])] = int(counts[same].sum())
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(found), pa.string()), pa.array(list(found), pa.binary()),
                 pa.array(list(found.values()), pa.int64())], names=["lang", "phrase", "f"])

    ranges = suffix_counts.repartitionByRange(tasks, "lang", "suffix")
    parts = ranges.mapInArrow(sort, "lang string, phrase binary, f long")
    return parts.groupBy("lang", "phrase").agg(F.sum("f").alias("f")).where(F.col("f") >= least)


def score_phrases(counts: DataFrame) -> DataFrame:
    """Judge each phrase of two words or more by its weakest cut.

    A cut parts a phrase of count ``a`` into two of counts ``l`` and ``r``; its
    score is ``1000 * a * n / (l * r)``, rounded down, with ``n`` words in the
    language. Of equal scores the earlier cut counts.
    """
    words = F.split(F.decode("phrase", "UTF-8"), "\\x00")
    phrases = counts.withColumn("words", words).where(F.size("words") > 1)
    cuts = phrases.select("lang", "phrase", F.col("f").alias("a"), "words", F.explode(
        F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    joined = lambda part: F.encode(F.array_join(part, "\0"), "UTF-8")
    cuts = cuts.select("lang", "phrase", "a", "k",
                       joined(F.slice("words", F.lit(1), F.col("k"))).alias("first"),
                       joined(F.slice("words", F.col("k") + 1, F.size("words"))).alias("rest"))
    first = counts.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l"))
    rest = counts.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r"))
    totals = counts.where(F.length("phrase") == 0).select("lang", F.col("f").alias("n"))
    known = cuts.join(first, ["lang", "first"]).join(rest, ["lang", "rest"]).join(totals, "lang")
    exact = known.withColumns({c: F.col(c).cast("decimal(18,0)") for c in "alrn"})
    score = F.expr("(cast(1000 as decimal(4,0)) * a * n) div (l * r)")
    return (exact.withColumn("score", score).groupBy("lang", "phrase")
            .agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut"))
            .select("lang", "phrase", "cut.score",
                    *[F.col(f"cut.{c}").cast("long").alias(c) for c in "alrn"]))


def drop_fragments(phrases: DataFrame, share: int = 100) -> DataFrame:
    """Drop phrases that mostly occur inside one longer phrase of the table.

    That is, ``100 * f(longer) >= share * f(phrase)`` for some longer one.
    """
    words = F.split(F.decode("phrase", "UTF-8"), "\\x00")
    size = F.size("words")
    longer = phrases.select("lang", F.col("a").alias("around"), words.alias("words")).where(size > 2)
    # Every run of two words or more that is shorter than the phrase.
    runs = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda length: F.transform(
        F.sequence(F.lit(1), size - length + 1), lambda start: F.encode(
            F.array_join(F.slice("words", start, length), "\0"), "UTF-8"))))
    inside = longer.select("lang", "around", F.explode(runs).alias("phrase"))
    most = inside.groupBy("lang", "phrase").agg(F.max("around").alias("around"))
    return phrases.join(most, ["lang", "phrase"], "left").where(
        F.col("around").isNull() | (100 * F.col("around") < share * F.col("a"))).drop("around")


def first_of_each(phrases: DataFrame, count: int) -> DataFrame:
    """The ``count`` best phrases of each language, with their ``rank``.

    Parts of a language are cut to ``count`` first, so that no task sorts a
    whole language.
    """
    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(256))
    few = (phrases.withColumn("part", part)
           .withColumn("place", F.row_number().over(
               Window.partitionBy("lang", "part").orderBy(*order)))
           .where(F.col("place") <= count).drop("part", "place"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order))
    return few.withColumn("rank", rank).where(F.col("rank") <= count)


def find_collocations(documents: DataFrame, longest: int = LONGEST, least: int = LEAST,
                      top: int = 2000, text: str = "text", language: str = "lang") -> DataFrame:
    """Each language's ``top`` phrases by how much oftener they occur than their parts suggest.

    Returns ``lang, rank, phrase, a, l, r, n, score`` (see ``score_phrases``).
    Words are what stands between blanks; full stops, commas, semicolons,
    colons, exclamation and question marks and line ends part pieces, which no
    phrase crosses. Differences of ASCII case do not count. A null language is
    ``und``, and a null text has no words. Equal scores are ordered by count,
    then by the phrase's bytes. Other columns play no part.
    """
    size = documents.agg(F.sum(F.octet_length(text))).first()[0] or 0
    counts = write_down(
        count_phrases(count_suffixes(documents, longest, text, language),
                      range_count(size), longest, least), "phrase-counts")
    scored = drop_fragments(score_phrases(counts))
    readable = F.replace(F.replace(F.decode("phrase", "UTF-8"), F.lit("\0"), F.lit(" ")),
                         F.lit("\t"), F.lit("\0"))
    return first_of_each(scored.withColumn("phrase", readable), top).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
