"""Reproducible shuffling of a table into training shards.

Rows get global numbers 0..n-1, a keyed permutation of those numbers gives each
row its place in the shuffled order, and the place alone decides shard and slot.
Any reader can therefore compute where row ``i`` went from ``i``, ``n``, the
number of shards and the seed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddsframe.llm.texts import without

# Row numbers are dealt per hash bucket of the key. The table of bucket offsets
# has this many rows at any input size, so it can always be broadcast.
BUCKETS = 4096
ROUNDS = 4
# A step leaves the range 0..total-1 with probability below 2 / sqrt(total), and
# a small range is left at most 2 * sqrt(total) + 4 times in a row.
WALKS = 64


def permuted(position: Column, total: Column, seed: int = 0) -> Column:
    """Where ``position`` lands in a keyed permutation of 0..total-1.

    A Feistel network permutes pairs (left, right) of digits to base ``side``,
    the least number whose square covers the range; a result outside the range
    is permuted again until it falls inside.
    """
    side = F.ceil(F.sqrt(total.cast("double"))).cast("long")

    def network(number: Column) -> Column:
        pair = F.struct((number / side).cast("long").alias("left"),
                        (number % side).alias("right"))
        turned = F.aggregate(
            F.array(*[F.lit(seed * ROUNDS + r).cast("long") for r in range(ROUNDS)]), pair,
            lambda p, key: F.struct(
                p["right"].alias("left"),
                F.pmod(p["left"] + F.pmod(F.xxhash64(p["right"], key), side), side)
                .alias("right")))
        return turned["left"] * side + turned["right"]

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(WALKS)), network(position),
        lambda number, _: F.when(number < total, number).otherwise(network(number)))


def number_rows(rows: DataFrame, key: str) -> DataFrame:
    """Add ``row_number`` (0..n-1, gapless) and ``total_rows`` (n).

    The numbers depend on the rows alone, not on files or partitions. They run
    through hash buckets of ``key`` and, inside one, in the order of all
    columns. Repeated rows are counted before the shuffle and expanded after
    it, so a row that fills a third of the table is one row to the sort. Rows
    with a null key share a bucket. Columns must be of types that can be
    grouped.
    """
    rows = without(rows, ["row_number", "total_rows"])
    columns = rows.columns
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(BUCKETS)).alias("_bucket")
    sizes = rows.groupBy(bucket).agg(F.count("*").alias("_size"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"),
        F.sum("_size").over(Window.partitionBy()).alias("total_rows"))
    inside = (Window.partitionBy("_bucket").orderBy(*columns)
              .rowsBetween(Window.unboundedPreceding, -1))
    counted = (rows.groupBy(bucket, *columns).agg(F.count("*").alias("_copies"))
               .withColumn("_start", F.coalesce(F.sum("_copies").over(inside), F.lit(0))))
    return (counted.join(F.broadcast(offsets), "_bucket")
            .select(*columns, "total_rows",
                    F.explode(F.sequence(F.col("_offset") + F.col("_start"),
                                         F.col("_offset") + F.col("_start")
                                         + F.col("_copies") - 1)).alias("row_number")))


def shard_rows(rows: DataFrame, key: str, shards: int, seed: int = 0) -> DataFrame:
    """Shuffle ``rows`` into ``shards`` shards whose sizes differ by one row at most.

    Adds ``shard`` (0..shards-1) and ``slot`` (0, 1, ... without gaps in each
    shard); input columns of these names are replaced. Pass the columns that
    identify a row (an id, a digest) and join the rest afterwards or write
    whole rows: every column given here is shuffled once. An empty table stays
    empty; nulls count as values; equal rows get different slots.
    """
    numbered = number_rows(without(rows, ["shard", "slot"]), key)
    place = permuted(F.col("row_number"), F.col("total_rows"), seed)
    return (numbered.withColumn("_place", place)
            .withColumn("shard", (F.col("_place") % shards).cast("int"))
            .withColumn("slot", F.floor(F.col("_place") / shards))
            .drop("_place", "row_number", "total_rows"))
