"""Documents that share most of their five-word shingles.

MinHash bands bring likely pairs together; every pair that meets is then
compared on the full shingle sets. Documents with equal sets are one node from
the start, so copies are counted, not compared.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oddsframe.llm.components import connected_components
from oddsframe.llm.texts import add_columns, plain_words, run_hashes, word_hashes

SHINGLE = 5
SIMILARITY = 0.8
RECALL = 0.9999
HASHES = 128
# Documents are signed together until they hold this many shingles, which fit a core's cache.
SIGN_SHINGLES = 32_768
# Likely duplicates are compared in blocks of about this many documents and
# shingles; a larger group is compared block against block, in many tasks.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 1000, 2_000_000


def band_shape(similarity: float, recall: float, hashes: int) -> tuple[int, int]:
    """Bands and rows per band: the longest bands that still find a pair of the given
    similarity with probability ``recall``, using up to ``hashes`` hash functions."""
    best = None
    for rows in range(1, hashes + 1):
        meet = similarity ** rows
        bands = 1 if meet >= 1 else math.ceil(math.log(1 - recall) / math.log(1 - meet))
        if bands * rows <= hashes:
            best = bands, rows
    if best is None:
        raise ValueError(f"{hashes} hashes are too few for recall {recall}")
    return best


def shingles(text: bytes, length: int = SHINGLE) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``length`` words (of all words if there are fewer)."""
    words = plain_words(text)
    if not words:
        return np.zeros(0, np.uint64)
    # On short arrays sorting takes a fraction of the time of np.unique.
    ordered = np.sort(run_hashes(word_hashes(words), min(length, len(words))))
    return ordered[np.append(True, ordered[1:] != ordered[:-1])]


def band_keys(sets: list[np.ndarray], bands: int, rows: int) -> np.ndarray:
    """One hash per band of the MinHash signature of each shingle set (none may be empty).

    A hash function takes the members of all sets in one step: most sets are so
    small that a step for each would cost more than the hashing.
    """
    draw = np.random.default_rng(1)
    factors = draw.integers(0, 1 << 63, bands * rows, np.uint64) * np.uint64(2) + np.uint64(1)
    shifts = draw.integers(0, 1 << 63, bands * rows, np.uint64)
    members = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    values = np.empty_like(members)
    least = np.empty((len(sets), bands * rows), np.uint64)
    for i in range(bands * rows):
        np.multiply(members, factors[i], out=values)
        values += shifts[i]
        least[:, i] = np.minimum.reduceat(values, starts)
    least ^= least >> np.uint64(32)
    keys = run_hashes(least.ravel(), rows)[::rows].reshape(len(sets), bands)
    return keys ^ np.arange(bands, dtype=np.uint64)


def sign_documents(documents: DataFrame, bands: int, rows: int) -> DataFrame:
    """Per document: ``node`` (a 128-bit digest of its shingle set) and its band keys.

    Texts without words have no node.
    """
    def sign(texts):
        nodes, keys, sets, size = [], [], [], 0
        for i, text in enumerate(texts, 1):
            members = shingles(text)
            nodes.append(xxhash.xxh3_128_digest(members.tobytes()) if len(members) else None)
            if len(members):
                sets.append(members)
                size += len(members)
            if sets and (size >= SIGN_SHINGLES or i == len(texts)):
                keys.extend(band_keys(sets, bands, rows).view(np.int64))
                sets, size = [], 0
        signed = iter(keys)
        return [nodes, [None if node is None else next(signed) for node in nodes]]

    return add_columns(documents, [T.StructField("node", T.BinaryType()),
                                   T.StructField("bands", T.ArrayType(T.LongType()))], sign,
                       drop_text=True)


def compare_sets(sets: list[np.ndarray], split: int | None, similarity: float) -> np.ndarray:
    """Which pairs of sets are similar, as a matrix.

    With ``split`` only pairs of one of the first ``split`` sets and a later one count.
    Only members that two sets share are laid out, some columns at a time.
    """
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    members, column, count = np.unique(np.concatenate(sets), return_inverse=True,
                                       return_counts=True)
    shared = count[column] > 1
    owner, column = owner[shared], (np.cumsum(count > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, (start, start + 4096))
        table = np.zeros((len(sets), 4096), np.float32)
        table[owner[a:b], column[a:b] - start] = 1
        common += table @ table.T
    sizes = np.array([len(s) for s in sets], np.float32)
    union = sizes[:, None] + sizes - common
    similar = common >= similarity * union - 1e-3
    np.fill_diagonal(similar, False)
    if split is not None:
        similar[:split, :split] = similar[split:, split:] = False
    return similar


def find_near_duplicates(documents: DataFrame, similarity: float = SIMILARITY,
                         recall: float = RECALL, hashes: int = HASHES) -> DataFrame:
    """Classes of near-duplicate documents: ``doc_id``, ``class_id`` and ``n_links``.

    Two documents are linked when the Jaccard similarity of their sets of
    five-word shingles is at least ``similarity``; classes are the connected
    groups, named by their least ``doc_id``. ``n_links`` counts all other
    documents linked to this one, copies included. A pair at the threshold is
    found with probability ``recall``, a closer one with a higher one, and
    every pair reported has been checked on its full sets.

    One row comes back per input row. Words are compared without punctuation
    and ASCII case. A null text or one without words has no links and is its
    own class. Rows with a null ``doc_id`` take part; their class is null if
    all its ids are.
    """
    bands, rows = band_shape(similarity, recall, hashes)
    texts = documents.select("doc_id", "text")
    signed = sign_documents(texts.withColumn("text_key", F.xxhash64("text")), bands, rows)
    signed = signed.checkpoint()
    nodes = (signed.where("node is not null").groupBy("node")
             .agg(F.min(F.struct("doc_id", "text_key")).alias("sample"), F.min("doc_id").alias("least_id"),
                  F.count("*").alias("copies"), F.first("bands").alias("bands")))
    nodes = nodes.checkpoint()

    # Nodes that share a band key hang on the least of them.
    keys = nodes.select("node", F.posexplode("bands").alias("band", "key"))
    least = (keys.groupBy("band", "key").agg(F.min("node").alias("least"), F.count("*").alias("n"))
             .where("n > 1").drop("n"))
    likely = connected_components(
        keys.join(least, ["band", "key"]).where("node > least")
        .select(F.col("node").alias("a"), F.col("least").alias("b")))

    links = _verify(texts, nodes.join(likely, "node").drop("bands"), similarity).checkpoint()
    classes = connected_components(links.select(F.col("node").alias("a"), F.col("least").alias("b")))
    joined = (nodes.select("node", "least_id", "copies")
              .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
              .join(classes, "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    named = joined.groupBy("component").agg(F.min("least_id").alias("class_id"))
    found = joined.join(named, "component").select(
        "node", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return signed.select("doc_id", "node").join(found, "node", "left").select(
        "doc_id", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("class_id"))
        .alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def _verify(texts: DataFrame, members: DataFrame, similarity: float) -> DataFrame:
    """Compare the members of each likely group on their full shingle sets.

    Returns ``node``, the ``least`` node it hangs together with in one
    comparison, and the number of documents it is linked to there.
    """
    chosen = members.select("node", "component", "copies", F.col("sample.doc_id").alias("_id"),
                            F.col("sample.text_key").alias("_key"))
    sets = add_columns(
        texts.join(chosen, F.col("doc_id").eqNullSafe(F.col("_id"))
                   & (F.xxhash64("text") == F.col("_key"))).select(
            "node", "component", "copies", "text"),
        [T.StructField("members", T.BinaryType())],
        lambda batch: [[shingles(t).tobytes() for t in batch]], drop_text=True)
    # A text that fills several rows with one id is one member.
    sets = sets.dropDuplicates(["node"]).checkpoint()
    blocks = sets.groupBy("component").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_DOCUMENTS),
        F.ceil(F.sum(F.octet_length("members")) / (8 * BLOCK_SHINGLES))).alias("blocks"))
    mine = F.pmod(F.xxhash64("node"), F.col("blocks"))
    cells = (sets.join(blocks, "component").withColumn("mine", mine)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .withColumns({"low": F.least("mine", "other"), "high": F.greatest("mine", "other")}))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("mine")
        mine = table["mine"].to_numpy()
        low, high = table["low"][0].as_py(), table["high"][0].as_py()
        split = None if low == high else int((mine == low).sum())
        similar = compare_sets([np.frombuffer(m, np.uint64) for m in table["members"].to_pylist()],
                               split, similarity)
        links = similar @ table["copies"].to_numpy()
        node = table["node"].to_pylist()
        order = np.argsort(np.array(node, object), kind="stable")
        ranks, label = similar[np.ix_(order, order)], np.arange(len(node))
        np.fill_diagonal(ranks, True)
        while True:
            lower = np.array([label[row].min() for row in ranks])
            if (lower == label).all():
                break
            label = lower
        least = [None] * len(node)
        for place, at in enumerate(order):
            least[at] = node[order[label[place]]]
        kept = np.flatnonzero(links)
        return pa.table({"node": pa.array([node[i] for i in kept], pa.binary()),
                         "least": pa.array([least[i] for i in kept], pa.binary()),
                         "links": pa.array(links[kept].astype(np.int64))})

    return (cells.select("component", "low", "high", "mine", "node", "copies", "members")
            .groupBy("component", "low", "high")
            .applyInArrow(compare, "node binary, least binary, links long"))


def keep_one_of_each(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``documents`` without those that nearly repeat a document with a smaller id.

    Of every class the document with the least id stays, unchanged. Texts
    without words all stay, and so do rows with a null id, which cannot be told
    apart. Rows that repeat one id stay or go together.
    """
    gone = (find_near_duplicates(documents, similarity)
            .where("doc_id > class_id").select("doc_id").distinct())
    return documents.join(gone, "doc_id", "left_anti").select(*documents.columns)
