"""Removing lines that nearly repeat an earlier line of any document.

An exact set-similarity join over the five-word shingles of lines. Each distinct
line puts its rarest shingles, enough that two similar lines must share one,
into an index. Lines that meet there and pass filters on length, position and a
bit signature are compared on all their shingles. Shingles are hashed in Arrow
batches; all joins are Spark's.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from oddsframe.llm.texts import run_hashes, runs, text_bytes, write_down

SHINGLE = 5
SIMILARITY = 0.8
# Shingles are counted in this many hash classes, at any corpus size.
CLASS_BITS = 14
SIGNATURE = [f"bits_{i}" for i in range(4)]

_GAP = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))
_BYTE = np.where(_GAP, 0, np.random.default_rng(1).integers(1, 1 << 63, 256)).astype(np.uint64)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def hash_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of some UTF-8 bytes starts, and its hash."""
    gap = _GAP[data]
    starts = np.flatnonzero(~gap & np.concatenate(([True], gap[:-1]))) if len(data) else gap
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    data = data[starts[0]:]
    lengths = np.diff(starts - starts[0], append=len(data))
    powers = np.multiply.accumulate(np.full(lengths.max(), _FACTOR))
    offset = np.arange(len(data)) - np.repeat(starts - starts[0], lengths)
    hashes = np.add.reduceat(_BYTE[data] * powers[offset], starts - starts[0])
    return starts, hashes ^ (hashes >> np.uint64(32))


def line_shingles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the shingles of all lines with words, one line after the other.

    Returns the number of the text and of the line in it, how many shingles
    each line has, and the hashes. A line of one to four words is one shingle.
    """
    data = np.frombuffer(b"\n".join(texts), np.uint8)
    starts, words = hash_words(data)
    count = np.bincount(np.searchsorted(np.flatnonzero(data == 10), starts))
    lines = np.flatnonzero(count)
    count = count[lines]
    first = np.cumsum(count) - count
    hashes = np.zeros(len(words), np.uint64)
    for length in range(SHINGLE, 0, -1):
        at = first[count == length] if length < SHINGLE else slice(0, len(words) - SHINGLE + 1)
        if len(words) >= length:
            hashes[at] = run_hashes(words, length)[at]
    sizes = np.maximum(count - SHINGLE + 1, 1)
    at = np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)
    text_ends = np.cumsum([t.count(b"\n") + 1 for t in texts])
    text = np.searchsorted(text_ends, lines, "right")
    return text, lines - np.concatenate(([0], text_ends))[text], sizes, hashes[at]


def count_classes(documents: DataFrame) -> np.ndarray:
    """How common shingles are: the binary logarithm of the number in each hash class."""
    def count(batches):
        total = np.zeros(1 << CLASS_BITS, np.int64)
        for batch in batches:
            for start, end in runs(batch.column(0)):
                hashes = line_shingles(text_bytes(batch.column(0).slice(start, end - start)))[3]
                total += np.bincount((hashes >> np.uint64(64 - CLASS_BITS)).astype(np.int64),
                                     minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)],
                                         names=["hash_class", "n"])

    levels = np.zeros(1 << CLASS_BITS, np.uint64)
    counted = (documents.select("text").mapInArrow(count, "hash_class long, n long")
               .groupBy("hash_class").agg(F.sum("n").alias("n")).where("n > 0"))
    for row in counted.collect():
        levels[row["hash_class"]] = row["n"].bit_length() - 1
    return levels


def describe_lines(documents: DataFrame, levels: np.ndarray, similarity: float | None) -> DataFrame:
    """All lines with words: ``doc_id, text_key, line_no, line_key, size``, a signature, ``tokens``.

    Tokens are the distinct shingles as numbers that sort by rarity: how common
    their class is in the first bits, then their hash. Only as many of the rarest
    are listed as lines of the given ``similarity`` need to meet; all if it is None.
    ``line_key`` stands for the whole set, ``size`` is its size. An array column
    ``wanted`` of ``documents`` limits the lines to those numbers.
    """
    limited = "wanted" in documents.columns
    source = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text",
                              *(["wanted"] if limited else []))
    names = ["line_no", "line_key", "size", *SIGNATURE]
    schema = T.StructType([source.schema["doc_id"], source.schema["text_key"],
                           *[T.StructField(n, T.LongType()) for n in names],
                           T.StructField("tokens", T.ArrayType(T.LongType()))])

    def describe(batches):
        for batch in batches:
            for start, end in runs(batch.column(2)):
                part = batch.slice(start, end - start)
                text, line_no, sizes, hashes = line_shingles(text_bytes(part.column(2)))
                if not len(text):
                    continue
                tokens = (levels[hashes >> np.uint64(64 - CLASS_BITS)] << np.uint64(57)
                          | (hashes >> np.uint64(7)))
                ends = np.cumsum(sizes)
                for a, b in zip((ends - sizes).tolist(), ends.tolist()):
                    tokens[a:b].sort()
                new = np.concatenate(([True], tokens[1:] != tokens[:-1]))
                new[ends - sizes] = True
                sizes = np.add.reduceat(new.astype(np.int64), ends - sizes)
                tokens = tokens[new]
                first = np.cumsum(sizes) - sizes
                mixed = (tokens ^ (tokens >> np.uint64(31))) * _FACTOR
                mixed = (mixed ^ (mixed >> np.uint64(29))) * _FACTOR
                bit = np.uint64(1) << (tokens & np.uint64(63))
                place = (tokens >> np.uint64(6)) & np.uint64(3)
                columns = [line_no, np.add.reduceat(mixed ^ (mixed >> np.uint64(32)), first), sizes,
                           *[np.bitwise_or.reduceat(np.where(place == i, bit, np.uint64(0)), first)
                             for i in range(len(SIGNATURE))]]
                listed = sizes if similarity is None else (
                    sizes - np.ceil(sizes * similarity - 1e-9).astype(np.int64) + 1)
                at = np.arange(listed.sum()) + np.repeat(first - np.cumsum(listed) + listed, listed)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.concatenate(([0], np.cumsum(listed))), pa.int32()),
                    pa.array(tokens[at].view(np.int64)))
                found = pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(text)), part.column(1).take(pa.array(text)),
                     *[pa.array(c.view(np.int64)) for c in columns], lists], names=schema.names)
                if limited:
                    wanted = [set(w) for w in part.column(3).to_pylist()]
                    found = found.filter(pa.array([n in wanted[t] for t, n in zip(
                        text.tolist(), line_no.tolist())]))
                yield found

    return source.mapInArrow(describe, schema)


def _may_be_similar(a: str, b: str, similarity: float) -> Column:
    """Whether two index entries can belong to similar lines, by length, position and signature."""
    size_a, size_b, at_a, at_b = (F.col(f"{x}.{c}") for c in ("size", "at") for x in (a, b))
    both = size_a + size_b
    needed = both * (similarity / (1 + similarity)) - 1e-9
    # What two lines can still share from this token on must suffice.
    rest = F.least(size_a - at_a, size_b - at_b) + F.least(at_a, at_b)
    # Each differing bit comes from a shingle that only one of the lines has.
    differing = sum((F.bit_count(F.col(f"{a}.{c}").bitwiseXOR(F.col(f"{b}.{c}")))
                     for c in SIGNATURE), F.lit(0))
    return ((size_a >= size_b * similarity - 1e-9) & (size_b >= size_a * similarity - 1e-9)
            & (rest >= needed) & (differing <= both - 2 * needed))


def _similar(pairs: DataFrame, documents: DataFrame, levels: np.ndarray,
             similarity: float) -> DataFrame:
    """The ``line_key`` of each ``b`` that is similar to its ``a``, compared on all shingles."""
    pairs = write_down(pairs.select("a.line_key", "a.first", F.col("b.line_key").alias("b_key"),
                                    F.col("b.first").alias("b_first")).distinct(), "line-pairs")
    members = pairs.select("first").unionAll(pairs.select("b_first")).distinct()
    wanted = members.groupBy(F.col("first.doc_id").alias("id"), F.col("first.text_key").alias("key")
                             ).agg(F.collect_set("first.line_no").alias("wanted"))
    texts = documents.select("doc_id", "text").join(
        wanted, F.col("doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("text") == F.col("key")))
    sets = write_down(describe_lines(texts, levels, None).select("line_key", "tokens")
                      .dropDuplicates(["line_key"]), "line-sets")
    common = F.size(F.array_intersect("tokens", "b_tokens"))
    return (pairs.join(sets, "line_key")
            .join(sets.select(F.col("line_key").alias("b_key"), F.col("tokens").alias("b_tokens")),
                  "b_key")
            .where(common >= similarity * (F.size("tokens") + F.size("b_tokens") - common) - 1e-9)
            .select(F.col("b_key").alias("line_key")).distinct())


def find_repeated_lines(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The lines to remove: ``doc_id``, ``text_key`` (a hash of the text) and ``line_no`` (from 0).

    A line goes if an earlier one, by ``doc_id``, ``text_key`` and position, is equal
    or similar, whether or not that one goes too. A line of one to four words is
    similar only to lines of the same words. Lines without words stay.
    """
    levels = count_classes(documents)
    lines = write_down(describe_lines(documents, levels, similarity), "lines")
    place = F.struct("doc_id", "text_key", "line_no")
    firsts = write_down(lines.groupBy("line_key").agg(
        F.min(place).alias("first"), F.count("*").alias("copies"),
        *[F.first(c).alias(c) for c in ("size", *SIGNATURE)]), "distinct-lines")

    by_token = Window.partitionBy("token")
    index = (lines.select("line_key", "tokens").dropDuplicates(["line_key"])
             .select("line_key", F.posexplode("tokens").alias("at", "token"))
             .withColumn("n", F.count("*").over(by_token)).where("n > 1").drop("n"))
    entry = F.struct("first", "line_key", "size", "at", *SIGNATURE)
    index = write_down(index.join(firsts, "line_key").select("token", entry.alias("b")),
                       "line-index")
    # Most lines of a family resemble its earliest one, so all are compared with that first.
    # Only those left over are compared with every earlier line that shares a token.
    to_first = index.withColumn("a", F.min("b").over(by_token)).where("a.first < b.first")
    near = write_down(_similar(to_first.where(_may_be_similar("a", "b", similarity)),
                               documents, levels, similarity), "similar-lines")
    rest = index.join(near.select(F.col("line_key").alias("done")),
                      F.col("b.line_key") == F.col("done"), "left_anti")
    to_all = rest.join(index.select("token", F.col("b").alias("a")), "token").where(
        "a.first < b.first").where(_may_be_similar("a", "b", similarity))
    near = near.unionAll(_similar(to_all, documents, levels, similarity))

    known = (firsts.select("line_key", "first", "copies")
             .join(near.withColumn("near", F.lit(True)), "line_key", "left")
             .where("copies > 1 or near"))
    return (lines.select("line_key", place.alias("place")).join(known, "line_key")
            .where("near or place > first").select("place.*").distinct())


def remove_repeated_lines(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``documents`` without the lines of ``find_repeated_lines``; adds ``n_removed_lines``.

    Every row stays; one whose lines all go has an empty text. Null texts stay
    null. A null ``doc_id`` comes first. Rows that share both id and text count as
    one row and lose the same lines. An input column ``n_removed_lines`` is replaced.
    """
    gone = find_repeated_lines(documents, similarity).groupBy("doc_id", "text_key").agg(
        F.collect_list("line_no").alias("gone"))
    # The caller's columns travel in one struct, so that none can clash.
    same = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (
        F.xxhash64("row.text") == F.col("text_key"))
    marked = documents.select(F.struct("*").alias("row")).join(gone, same, "left")
    kept = F.filter(F.split("row.text", "\n"),
                    lambda line, i: ~F.array_contains("gone", i.cast("long")))
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n"))
    return marked.select(
        *[text.alias(c) if c.lower() == "text" else F.col("row")[c].alias(c)
          for c in documents.columns if c.lower() != "n_removed_lines"],
        F.coalesce(F.size("gone"), F.lit(0)).alias("n_removed_lines"))
