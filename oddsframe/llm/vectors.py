"""Embedding vectors as whole numbers.

Rounding components to a grid makes sums and inner products exact, so results
do not depend on the order in which tasks add them up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRID = 256


def usable(vector: str) -> Column:
    """Whether a vector is there and all of its components are finite numbers."""
    return F.col(vector).isNotNull() & F.forall(
        vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))


def on_grid(vectors: DataFrame, vector: str = "embedding", grid: int = GRID) -> DataFrame:
    """Replace each vector by ``floor(grid * component)`` as longs; drop unusable vectors."""
    return vectors.where(usable(vector)).withColumn(
        vector, F.transform(vector, lambda c: F.floor(c.cast("double") * grid).cast("long")))
