"""Removing passages that occur more than once in a corpus.

Every window of ``WINDOW`` words belongs to the rarest-looking short run of
words inside it, its anchor. Equal windows have equal anchors, so a window can
repeat only where its anchor does, and all its occurrences meet in the anchor's
shard. Stretches of windows with one anchor are compared by hash first; what is
left is looked up in an FM-index of the shard.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oddsframe.llm.fm_index import FMIndex
from oddsframe.llm.texts import add_columns, run_hashes, without, word_hashes, write_down

WINDOW = 35
ANCHOR = 10
# Stretches in one index. A shard with more, as where very many texts meet the
# same passage, is split into blocks, each searched for the stretches of all.
BLOCK = 20_000


def stretches(text: bytes, window: int = WINDOW, anchor: int = ANCHOR):
    """Runs of neighbouring windows with one anchor.

    Returns the hash of each anchor, a hash of all words in the stretch, and
    its place: 64 * first window + number of windows.
    """
    hashes = word_hashes(text.split())
    if len(hashes) < window:
        return np.zeros((3, 0), np.int64)
    runs = run_hashes(hashes, anchor)
    inside = np.lib.stride_tricks.sliding_window_view(runs, window - anchor + 1)
    at = inside.argmin(1) + np.arange(len(inside))
    starts = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
    ends = np.append(starts[1:], len(at))
    data = hashes.tobytes()
    whole = np.array([xxhash.xxh3_64_intdigest(data[8 * a:8 * (b + window - 1)])
                      for a, b in zip(starts.tolist(), ends.tolist())], np.uint64)
    return np.stack([runs[at[starts]].view(np.int64), whole.view(np.int64),
                     starts * 64 + ends - starts])


def search_shard(table: pa.Table, window: int) -> pa.Table:
    """Index the stretches of one block and look up the windows of another's single ones."""
    indexed = table["block"].to_numpy() == table["index_block"][0].as_py()
    asking = (table["copies"].to_numpy() == 1) & (
        table["block"].to_numpy() == table["query_block"][0].as_py())
    if not indexed.any() or not asking.any():
        return pa.table({"row": pa.array([], pa.int64()), "place": pa.array([], pa.int64())})
    words = [np.frombuffer(w, np.uint32) for w in table["words"].to_pylist()]
    lengths = np.array([len(w) + 1 for w in words])
    ends = np.cumsum(lengths) - 1
    text = np.zeros(lengths.sum(), np.int64)
    filled = np.ones(len(text), bool)
    filled[ends] = False
    symbols, numbers = np.unique(np.concatenate(words), return_inverse=True)
    text[filled] = numbers + 1
    index = FMIndex(text[np.repeat(indexed, lengths)], len(symbols) + 1, window)
    windows = lengths - window
    row = np.repeat(np.flatnonzero(asking), windows[asking])
    number = np.arange(len(row)) - np.repeat(np.cumsum(windows[asking]) - windows[asking],
                                             windows[asking])
    last = (ends - lengths + 1)[row] + number + window - 1
    own = 2 if table["index_block"][0] == table["query_block"][0] else 1
    # A window with a word that the index holds too few times need not be looked up.
    rare = np.concatenate(([0], np.cumsum(np.diff(index.starts)[text] < own)))
    likely = rare[last + 1] == rare[last + 1 - window]
    row, number, last = row[likely], number[likely], last[likely]
    found = index.repeated(text, last, window, own)
    place = table["place"].to_numpy()[row[found]] // 64 * 64 + number[found] * 64 + 1
    return pa.table({"row": pa.array(table["row"].to_numpy()[row[found]]), "place": place})


def find_repeats(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Places of all windows of the ``row``s of ``documents`` (row, text) that occur elsewhere."""
    fields = [T.StructField("found", T.ArrayType(T.StructType([
        T.StructField(n, T.LongType()) for n in ("anchor", "whole", "place")])))]

    def sign(texts):
        return [[[{"anchor": a, "whole": w, "place": p} for a, w, p in stretches(t, window).T.tolist()]
                 for t in texts]]

    pieces = add_columns(documents, fields, sign, drop_text=True).select("row", F.inline("found"))
    again = pieces.groupBy("anchor").count().where("count > 1").select("anchor")
    pieces = write_down(pieces.join(again, "anchor"), "repeated-anchors")
    kinds = write_down(pieces.groupBy("anchor", "whole").agg(
        F.count("*").alias("copies"), F.min(F.struct("row", "place")).alias("sample")), "stretches")
    same = pieces.join(kinds.where("copies > 1").select("anchor", "whole"), ["anchor", "whole"])

    # Only anchors with a stretch that stands alone leave something to search for.
    open_anchors = (kinds.groupBy("anchor").agg(F.count("*").alias("kinds"),
                                                F.min("copies").alias("least"))
                    .where("kinds > 1 and least = 1").select("anchor"))
    wanted = kinds.join(open_anchors, "anchor")
    shards = wanted.count() // BLOCK + 1
    listed = wanted.select("sample.row", F.struct(
        F.pmod("anchor", F.lit(shards)).alias("shard"), "copies", "sample.place",
        "whole").alias("piece")).groupBy("row").agg(F.collect_list("piece").alias("pieces"))
    texts = documents.join(listed, "row")
    at = {c: i for i, c in enumerate(texts.columns)}

    def extract(batches):
        for batch in batches:
            for row, text, wanted in zip(*(batch.column(at[c]).to_pylist()
                                           for c in ("row", "text", "pieces"))):
                words = word_hashes(text.encode().split()).astype(np.uint32)
                spans = [(p["place"] // 64, p["place"] % 64) for p in wanted]
                yield pa.RecordBatch.from_pydict({
                    "shard": [p["shard"] for p in wanted], "whole": [p["whole"] for p in wanted],
                    "copies": [p["copies"] for p in wanted], "row": [row] * len(wanted),
                    "place": [p["place"] for p in wanted],
                    "words": [words[a:a + n + window - 1].tobytes() for a, n in spans]})

    words = write_down(texts.mapInArrow(
        extract, "shard long, whole long, copies long, row long, place long, words binary"),
        "stretch-words").dropDuplicates(["row", "place"])
    sizes = words.groupBy("shard").agg(F.ceil(F.count("*") / (2 * BLOCK)).alias("blocks"))
    every = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    blocked = words.join(sizes, "shard").withColumn("block", F.pmod("whole", F.col("blocks")))
    as_index = blocked.withColumns({"index_block": F.col("block"), "query_block": F.explode(every)})
    as_query = (blocked.where("copies = 1 and blocks > 1")
                .withColumns({"query_block": F.col("block"), "index_block": F.explode(every)})
                .where("query_block != index_block"))
    searched = (as_index.unionByName(as_query).groupBy("shard", "index_block", "query_block")
                .applyInArrow(lambda table: search_shard(table, window), "row long, place long"))
    return same.select("row", "place").unionByName(searched)


def remove_repeats(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove every word inside a window of ``window`` words that also starts somewhere else.

    Adds ``n_words`` and ``n_removed``; ``kept_text`` holds the other words
    joined by single spaces. Words are runs of characters other than ASCII white space and
    are compared as they are. All occurrences go, the first included, also
    within one document. Windows are judged on the input. Null texts have no
    words; texts shorter than a window stay whole. Input columns with the new names
    are replaced. Rows are told apart by a hash of id and text; equal rows have equal
    results.
    """
    rows = (without(documents, ["n_words", "n_removed", "kept_text", "row", "_places"])
            .withColumn("row", F.xxhash64("doc_id", "text")))
    places = find_repeats(rows.select("row", "text"), window)
    hits = places.groupBy("row").agg(F.collect_set("place").alias("_places"))
    marked = rows.join(hits, "row", "left").drop("row")
    columns = [c for c in marked.columns if c not in ("text", "_places")]
    at = {c: i for i, c in enumerate(marked.columns)}
    kept = [f for f in marked.schema.fields if f.name in columns]

    def remove(batches):
        for batch in batches:
            counts, removed, texts = [], [], []
            for text, places in zip(batch.column(at["text"]).to_pylist(),
                                    batch.column(at["_places"]).to_pylist()):
                words = (text or "").encode().split()
                change = np.zeros(len(words) + 1, np.int64)
                for place in places or ():
                    change[place // 64] += 1
                    change[place // 64 + place % 64 + window - 1] -= 1
                stay = np.cumsum(change)[:-1] == 0
                counts.append(len(words))
                removed.append(len(words) - int(stay.sum()))
                texts.append(b" ".join([words[i] for i in np.flatnonzero(stay).tolist()]).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column(at[c]) for c in columns]
                + [pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts)],
                names=[*columns, "n_words", "n_removed", "kept_text"])

    return marked.mapInArrow(remove, T.StructType(kept + [
        T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()),
        T.StructField("kept_text", T.StringType())]))
