"""Whitening of embeddings: leading principal components with unit variance.

A fit reads the distinct vectors three times, each time as sums per task that
Spark adds up: means, covariance, and the covariance of the whitened vectors
as a check. Only the means and one dimensions-by-dimensions matrix reach the
driver, however many vectors there are.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oddsframe.llm.eigenvectors import leading_eigenvectors
from oddsframe.llm.texts import without, write_down

COMPONENTS = 4
# Components with less than this share of all variance are rounding errors.
NO_VARIANCE = 1e-12


@dataclass
class Whitening:
    """A fitted projection.

    ``sums`` adds up the ``count`` distinct vectors of the fit, ``components``
    holds a unit vector per row, ``variances`` the variance along each,
    ``explained`` its share of all variance. ``identity_error`` is the largest
    absolute entry of the whitened vectors' covariance minus the identity.
    """

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def projection(self) -> Callable[[np.ndarray], np.ndarray]:
        """What turns vectors, as rows, into whitened coordinates."""
        # Whole numbers are centred in two steps, each without loss: large means
        # would otherwise cost the digits in which the vectors differ.
        near = np.rint(self.sums / self.count)
        rest = (self.sums - self.count * near) / self.count
        axes = self.components.T / np.sqrt(self.variances)
        return lambda rows: ((rows - near) - rest) @ axes


def _matrix(column, size: int) -> np.ndarray:
    """An Arrow column of lists of one length as a matrix of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)


def _summed(vectors: DataFrame, size: int, add: Callable[[np.ndarray], np.ndarray],
            shape: tuple[int, ...]) -> np.ndarray:
    """The sum of ``add(rows)`` over all batches of ``vectors``."""
    def partial(batches):
        total = np.zeros(shape)
        for batch in batches:
            total += add(_matrix(batch.column(0), size))
        flat = total.ravel()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(flat.size)), pa.array(flat)],
                                         names=["cell", "value"])

    cells = vectors.mapInArrow(partial, "cell long, value double")
    total = np.zeros(shape)
    for cell, value in cells.groupBy("cell").agg(F.sum("value")).collect():
        total.flat[cell] = value
    return total


def fit_whitening(vectors: DataFrame, vector: str = "embedding",
                  components: int = COMPONENTS) -> Whitening:
    """Fit on each distinct vector once, so that copies do not bend the axes.

    Vectors must hold finite numbers. Null and empty ones are left out, and so
    are those of another length than most distinct vectors have (the longer of
    two equally common lengths counts). Directions without variance give no
    component; without vectors there is none at all.
    """
    distinct = write_down(vectors.select(vector).where(F.size(vector) > 0).distinct(),
                          "distinct-vectors")
    lengths = distinct.groupBy(F.size(vector).alias("size")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("size")).first()
    if common is None:
        nothing = np.zeros(0)
        return Whitening(0, nothing, np.zeros((0, 0)), nothing, nothing)
    size, count = common
    rows = distinct.where(F.size(vector) == size)
    sums = _summed(rows, size, lambda x: x.sum(0), (size,))
    centre = Whitening(count, sums, np.eye(size), np.ones(size), np.ones(size))

    def squares(rows, centred=centre.projection()):
        projected = centred(rows)
        return projected.T @ projected

    covariance = _summed(rows, size, squares, (size, size)) / count
    variances, axes = leading_eigenvectors(covariance, components)
    everything = np.trace(covariance)
    real = variances > NO_VARIANCE * everything
    model = Whitening(count, sums, axes[real], variances[real],
                      variances[real] / (everything or 1.0))
    found = int(real.sum())
    if found:
        # The whitened vectors' own means are zero up to rounding; they are
        # taken off all the same.
        def moments(rows, project=model.projection()):
            projected = np.column_stack((project(rows), np.ones(len(rows))))
            return projected.T @ projected

        total = _summed(rows, size, moments, (found + 1, found + 1)) / count
        means = total[-1, :-1]
        model.identity_error = float(np.abs(
            total[:-1, :-1] - np.outer(means, means) - np.eye(found)).max())
    return model


def whiten(vectors: DataFrame, model: Whitening, vector: str = "embedding",
           into: str = "whitened") -> DataFrame:
    """Add ``into``: each vector's coordinates along the components, as doubles.

    A vector that is null or not of the model's length gets null. An input
    column named ``into`` is replaced.
    """
    source = without(vectors, [into])
    if not len(model.variances):
        return source.withColumn(into, F.when(F.size(vector) == len(model.sums),
                                              F.array().cast("array<double>")))
    at, size, apply = source.columns.index(vector), len(model.sums), model.projection()

    def project(batches):
        for batch in batches:
            column = batch.column(at)
            fits = pc.fill_null(pc.equal(pc.list_value_length(column), size), False)
            found = iter(apply(_matrix(column.filter(fits), size)).tolist())
            values = [next(found) if f else None for f in fits.to_pylist()]
            yield pa.RecordBatch.from_arrays(
                batch.columns + [pa.array(values, pa.list_(pa.float64()))],
                names=batch.schema.names + [into])

    added = T.StructField(into, T.ArrayType(T.DoubleType()))
    return source.mapInArrow(project, T.StructType(source.schema.fields + [added]))
