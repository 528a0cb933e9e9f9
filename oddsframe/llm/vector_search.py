"""Exact search for the vectors with the highest inner products.

Beside the vectors lies a file of approximations, one byte per component: the
number of the cell in which the component lies. A search scans only this file,
in blocks of queries against blocks of vectors, and gets bounds for every inner
product. It then reads exact vectors in the order of their bounds until no
unread one can enter a query's best ``k``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oddsframe.llm.texts import write_down

CELLS = 256
# Approximations and queries that one task compares at a time.
BLOCK_VECTORS, BLOCK_QUERIES = 8192, 4096
# The most bounds held in memory at once.
BOUNDS = 1 << 22


def store_vectors(vectors: DataFrame, keep: int, id_column: str, vector: str) -> DataFrame:
    """Write each distinct vector once: ``row``, ``x`` and its ``keep`` smallest ids.

    Copies of a vector have equal scores, and ties go to smaller ids, so more
    ids than a search can return are never needed.
    """
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector).alias("x")).where(
        "id is not null and x is not null").distinct()
    place = F.row_number().over(Window.partitionBy("x").orderBy("id"))
    few = rows.withColumn("place", place).where(F.col("place") <= keep)
    stored = few.groupBy("x").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    return write_down(stored.select(F.monotonically_increasing_id().alias("row"), "x", "ids"),
                      "vectors")


def approximate(stored: DataFrame) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Write the cells of every stored vector; also return the cells' lowest values and widths.

    Each dimension is cut into equal cells between its extreme values.
    """
    extremes = stored.select(F.posexplode("x")).groupBy("pos").agg(F.min("col"), F.max("col"))
    found = sorted(extremes.collect())
    low = np.array([r[1] for r in found], np.int64)
    width = np.array([(r[2] - r[1]) // CELLS + 1 for r in found], np.int64)

    def encode(batches):
        for batch in batches:
            lists = batch.column(1)
            sizes = np.diff(lists.offsets.to_numpy())
            ends = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
            at = np.arange(ends[-1]) - np.repeat(ends[:-1], sizes)
            cells = (lists.flatten().to_numpy() - low[at]) // width[at]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.Array.from_buffers(
                pa.binary(), len(batch),
                [None, pa.py_buffer(ends), pa.py_buffer(cells.astype(np.uint8))])],
                names=["row", "cells"])

    cells = stored.select("row", "x").mapInArrow(encode, "row long, cells binary")
    return write_down(cells, "vector-approximations"), low, width


def scan_cells(approximations: DataFrame, queries: DataFrame, low: np.ndarray,
               width: np.ndarray, keep: int) -> DataFrame:
    """For each query, the vectors that may be among its best ``keep``, with an upper ``bound``.

    Within a block, a vector is left out if ``keep`` others are surely better.
    """
    def blocks(frame, key, size, others):
        count, other_count = frame.count() // size + 1, others[0].count() // others[1] + 1
        own = F.pmod(F.xxhash64(key), F.lit(count))
        other = F.explode(F.sequence(F.lit(0), F.lit(other_count - 1)))
        return own, other

    vector_block, each_query_block = blocks(approximations, "row", BLOCK_VECTORS,
                                            (queries, BLOCK_QUERIES))
    query_block, each_vector_block = blocks(queries, "query", BLOCK_QUERIES,
                                            (approximations, BLOCK_VECTORS))
    left = approximations.select("row", "cells", F.length("cells").alias("size"),
                                 vector_block.cast("int").alias("v"), each_query_block.alias("q"))
    right = queries.select("query", "x", F.size("x").alias("size"),
                           query_block.cast("int").alias("q"), each_vector_block.alias("v"))

    def bound(vectors: pa.Table, wanted: pa.Table) -> pa.Table:
        found = []
        if len(vectors) and len(wanted):
            size = vectors["size"][0].as_py()
            cells = np.frombuffer(b"".join(vectors["cells"].to_pylist()), np.uint8)
            middle = (low[:size] + cells.reshape(len(vectors), size) * width[:size]
                      + (width[:size] - 1) / 2)
            x = wanted["x"].combine_chunks().flatten().to_numpy().astype(float)
            x = x.reshape(len(wanted), size)
            # Half a cell to each side, and what doubles may lose in a sum of large products.
            slack = np.abs(x) @ ((width[:size] - 1) / 2 + 1e-12 * np.abs(middle).max(0))
            rows, numbers = vectors["row"].to_numpy(), wanted["query"].to_numpy()
            step = max(1, BOUNDS // len(vectors))
            for start in range(0, len(x), step):
                centre = x[start:start + step] @ middle.T
                room = slack[start:start + step, None]
                least = np.full((len(centre), 1), -np.inf)
                if len(vectors) > keep:
                    least = np.partition(centre, -keep, axis=1)[:, [-keep]] - room
                query, vector = np.nonzero(centre + room >= least)
                found.append(pa.table([numbers[start + query], rows[vector],
                                       (centre + room)[query, vector]],
                                      names=["query", "row", "bound"]))
        return pa.concat_tables(found) if found else pa.table(
            [pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], pa.float64())],
            names=["query", "row", "bound"])

    keys = ["size", "v", "q"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        bound, "query long, row long, bound double")


def _scores(candidates: DataFrame, queries: DataFrame, stored: DataFrame) -> DataFrame:
    """Read the exact vectors of some candidates."""
    products = F.zip_with("wanted", "x", lambda a, b: a * b)
    return (candidates.join(stored, "row")
            .join(queries.select("query", "query_id", F.col("x").alias("wanted")), "query")
            .select("query", "query_id", "row", "ids", (F.col("wanted") == F.col("x")).alias("same"),
                    F.aggregate(products, F.lit(0).cast("long"), lambda s, p: s + p)
                    .alias("score")))


def best_matches(vectors: DataFrame, queries: DataFrame, k: int = 5, id_column: str = "vec_id",
                 vector: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the highest inner product for every row of ``queries``.

    Both tables hold vectors of longs, whose products must add up within 64
    bits. Returns ``query_id``, ``rank`` from 1, the id and the ``score``; ties
    go to the smaller id, and all vectors are returned where there are fewer
    than ``k``. A query is not matched with its own row. Rows without id or
    vector take no part, and rows that repeat both count once. Where an id has
    several vectors, each is a row and a query of its own. Only vectors of
    equal length are compared.
    """
    # One more than asked for, as a query may find its own row.
    keep = k + 1
    stored = store_vectors(vectors, keep, id_column, vector)
    asked = queries.select(F.col(id_column).alias("query_id"), F.col(vector).alias("x")).where(
        "query_id is not null and x is not null").distinct()
    asked = write_down(asked.select(F.monotonically_increasing_id().alias("query"), "*"), "queries")
    approximations, low, width = approximate(stored)
    candidates = write_down(scan_cells(approximations, asked, low, width, keep), "candidates")

    by_bound = Window.partitionBy("query").orderBy(F.desc("bound"), "row")
    placed = candidates.withColumn("place", F.row_number().over(by_bound))
    first = write_down(_scores(placed.where(F.col("place") <= keep), asked, stored), "first-read")
    reached = first.groupBy("query").agg(F.min("score").alias("least"))
    rest = placed.where(F.col("place") > keep).join(reached, "query").where("bound >= least")
    read = first.unionByName(_scores(rest.select("query", "row"), asked, stored))

    matches = read.select("query", "query_id", "score", "same", F.explode("ids").alias(id_column))
    others = matches.where(~(F.col("same") & (F.col(id_column) == F.col("query_id"))))
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), id_column))
    return others.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query_id", "rank", id_column, "score")
