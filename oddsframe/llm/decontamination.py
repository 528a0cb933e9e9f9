"""Finding and removing benchmark passages in training texts.

The benchmark's word windows are small next to a corpus: they are collected
into a hash index, broadcast, and every text is scanned against it in its own
row, without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oddsframe.llm.texts import (Shared, add_columns, only_text_named, plain_words, run_hashes,
                                  word_hashes)

WINDOW = 10
# The most benchmark text that one index holds. A larger benchmark is scanned
# for in several passes, each with an index of this size.
INDEX_BYTES = 32 << 20

_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


class WindowTable:
    """The windows of one length: sorted hashes, and where in the benchmark each starts."""

    def __init__(self, hashes: np.ndarray, starts: np.ndarray):
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.starts = hashes[order], starts[order]
        # One bit per hash class; at most one class in sixteen is taken.
        self.classes = np.uint64((1 << (16 * len(hashes)).bit_length()) - 1)
        taken = np.zeros(int(self.classes) + 1, bool)
        taken[hashes & self.classes] = True
        self.taken = np.packbits(taken, bitorder="little")

    def find(self, hashes: np.ndarray) -> list[tuple[int, int, int]]:
        """Places in ``hashes`` that are in the table, with the range of their entries."""
        at = hashes & self.classes
        places = np.flatnonzero(self.taken[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1)
        first, last = (np.searchsorted(self.hashes, hashes[places], side) for side in ("left", "right"))
        found = last > first
        return list(zip(*(x[found].tolist() for x in (places, first, last))))


class WindowIndex:
    """Word windows of benchmark items, found by hash and verified on their words.

    The items' words are kept once, as text; a window is a hash and a place in
    it. An item with fewer words than ``window`` is one window. A window that an
    item repeats is kept once.
    """

    def __init__(self, items: list[tuple[str | None, bytes]], window: int = WINDOW):
        self.names, firsts, texts, lengths, windows, at = [], [], [], [], {}, 0
        for name, text in items:
            words = plain_words(text)
            if not words:
                continue
            length = min(window, len(words))
            hashes, starts = np.unique(run_hashes(word_hashes(words), length), return_index=True)
            windows.setdefault(length, []).append((hashes, (starts + at).astype(np.uint32)))
            self.names.append(name)
            firsts.append(at)
            texts.append(b" ".join(words))
            lengths.append(np.fromiter(map(len, words), np.uint32, len(words)))
            at += len(words)
        self.firsts, self.text = np.array(firsts, np.int64), b" ".join(texts)
        self.places = np.concatenate([[0], *lengths]).astype(np.uint32)
        self.places[1:] += 1
        self.places = np.cumsum(self.places, dtype=np.uint32)
        self.tables = {n: WindowTable(*map(np.concatenate, zip(*w))) for n, w in windows.items()}

    def owners(self, words: bytes, length: int, starts: np.ndarray) -> set:
        """The items in which ``words`` stand at one of ``starts``."""
        ends = self.places[starts + np.uint32(length)] - 1
        same = [self.text[a:b] == words for a, b in zip(self.places[starts].tolist(), ends.tolist())]
        return {self.names[i] for i in np.searchsorted(self.firsts, starts[same], "right") - 1}

    def scan(self, text: bytes) -> tuple[int, list[tuple[int, int]], set]:
        """Number of words, hit word ranges (end exclusive) and the items found."""
        found = plain_words(text)
        if not found or not self.tables:
            return len(found), [], set()
        hashes = word_hashes(found)
        hit, items, known = np.zeros(len(found) + 1, np.int64), set(), {}
        for length, table in self.tables.items():
            if length > len(found):
                continue
            for start, first, last in table.find(run_hashes(hashes, length)):
                words = b" ".join(found[start:start + length])
                if words not in known:
                    known[words] = self.owners(words, length, table.starts[first:last])
                    items |= known[words]
                if known[words]:
                    hit[start] += 1
                    hit[start + length] -= 1
        covered = np.concatenate(([0], (np.cumsum(hit) > 0)[:-1], [0])).astype(np.int8)
        edges = np.flatnonzero(np.diff(covered))
        return len(found), list(zip(edges[::2].tolist(), edges[1::2].tolist())), items


def cut(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """``text`` without the words in ``spans`` and what stands between them."""
    places = [m.span() for m in _WORD.finditer(text)]
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at:places[start][0]])
        at = places[end - 1][1]
    return b"".join(kept + [text[at:]])


def _blocks(benchmark: DataFrame, index_bytes: int) -> Iterator[list[tuple[str | None, bytes]]]:
    """Benchmark items in blocks of about ``index_bytes`` of text, each fetched when its turn comes."""
    items = benchmark.select(F.col("item_id").cast("string"), "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = size // index_bytes + 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(count))
    for i in range(count):
        yield [(r[0], r[1].encode()) for r in items.where(block == i).collect()]


def find_benchmark_text(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                        index_bytes: int = INDEX_BYTES) -> DataFrame:
    """Mark the words of each document that repeat a passage of ``benchmark``.

    Adds ``n_words``, ``hit_spans`` (ranges of word positions, end exclusive;
    overlapping ranges are merged) and ``item_ids`` (the items found, as
    strings in string order). A null or empty text has no words. An item
    without an id marks words but is not listed; an item without words marks
    nothing. Input columns with these names are replaced.
    """
    span = T.StructType([T.StructField("start", T.IntegerType()),
                         T.StructField("end", T.IntegerType())])
    fields = [T.StructField("n_words", T.LongType()),
              T.StructField("hit_spans", T.ArrayType(span)),
              T.StructField("item_ids", T.ArrayType(T.StringType()))]
    found = None
    for items in _blocks(benchmark, index_bytes):
        index = Shared(documents.sparkSession, WindowIndex(items, window))

        def scan(texts, index=index):
            rows = [index.value.scan(t) for t in texts]
            return [[r[0] for r in rows],
                    [[{"start": a, "end": b} for a, b in r[1]] for r in rows],
                    [sorted(i for i in r[2] if i is not None) for r in rows]]

        if found is None:
            found = add_columns(documents, fields, scan)
            continue
        # One index in memory at a time: the marks so far are written down first.
        found = (found.withColumnsRenamed({"hit_spans": "_spans", "item_ids": "_items"})
                 .checkpoint())
        found = add_columns(found, fields, scan).withColumns({
            "hit_spans": merged_spans(F.concat("_spans", "hit_spans")),
            "item_ids": F.array_sort(F.array_union("_items", "item_ids"))}).drop("_spans", "_items")
    return found


def merged_spans(spans):
    """Sort ranges and join those that overlap or touch."""
    return F.aggregate(
        F.array_sort(spans), F.slice(spans, 1, 0),
        lambda done, s: F.when(
            (F.size(done) > 0) & (F.element_at(done, -1)["end"] >= s["start"]),
            F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
                F.element_at(done, -1)["start"].alias("start"),
                F.greatest(F.element_at(done, -1)["end"], s["end"]).alias("end")))))
        .otherwise(F.concat(done, F.array(s))))


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                        whole_documents: bool = True) -> DataFrame:
    """Drop the documents that hold benchmark passages, or only those passages.

    The columns of ``documents`` are returned unchanged. With ``whole_documents=False``
    every document stays and only the passages are cut from its text.
    """
    own = only_text_named(documents)
    marked = find_benchmark_text(own, benchmark, window)
    if whole_documents:
        clear = marked.where(F.size("hit_spans") == 0)
        return clear.select(*own.columns).toDF(*documents.columns)
    at, spans_at = marked.columns.index("text"), marked.columns.index("hit_spans")

    def clean(batches):
        for batch in batches:
            texts = batch.column(at).to_pylist()
            for i, spans in enumerate(batch.column(spans_at).to_pylist()):
                if spans:
                    hit = [(s["start"], s["end"]) for s in spans]
                    texts[i] = cut(texts[i].encode(), hit).decode()
            yield batch.set_column(at, batch.schema.field(at),
                                   pa.array(texts, batch.column(at).type))

    return (marked.mapInArrow(clean, marked.schema).select(*own.columns)
            .toDF(*documents.columns))
