"""Helpers for operators that read whole texts inside Arrow batches."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from oddsframe.session import fresh_dir

# Texts are handed to Python functions in runs of at most this many bytes, so
# that a batch of very long texts needs no more memory than one of short ones.
RUN_BYTES = 4 << 20
# Whether Spark removes the shuffle files of a query as soon as it ends.
_REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_bytes(column) -> list[bytes]:
    """The texts of an Arrow column in UTF-8; a null text is an empty one."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return [x or b"" for x in column.cast(kind).to_pylist()]


# What separates plain words becomes a space, and A-Z become a-z. A plain word is
# a run of digits, letters and characters beyond ASCII.
_PLAIN = bytes(c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128
               else c + 32 if 65 <= c <= 90 else 32 for c in range(256))


def plain_words(text: bytes) -> list[bytes]:
    """The words of a text in UTF-8, without punctuation and differences of ASCII case."""
    return text.translate(_PLAIN).split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of every word, the same in every process."""
    return np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words)), np.uint64)


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` (up to all) consecutive word hashes."""
    count = len(hashes) - length + 1
    mixed = np.zeros(count, np.uint64)
    for i in range(length):
        mixed = (mixed ^ hashes[i:i + count]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


def runs(column) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose texts hold up to ``RUN_BYTES`` together (one row at least)."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + RUN_BYTES, "right")))
        yield start, end
        start = end


def without(frame: DataFrame, names) -> DataFrame:
    """``frame`` without the named columns, compared as Spark compares names."""
    taken = {n.lower() for n in names}
    return frame.select(*[frame[c] for c in frame.columns if c.lower() not in taken])


def only_text_named(frame: DataFrame) -> DataFrame:
    """``frame`` with new names for all columns but the text, so that none of an operator's
    own columns can replace one. ``toDF(*frame.columns)`` gives the names back."""
    return frame.toDF(*["text" if c.lower() == "text" else f"column_{i}"
                        for i, c in enumerate(frame.columns)])


def add_columns(frame: DataFrame, fields: list[T.StructField],
                compute: Callable[[list[bytes]], list], text: str = "text",
                drop_text: bool = False) -> DataFrame:
    """Add columns computed from the text of each row, batch by batch.

    ``compute`` gets the texts of some rows (null as empty) and returns one
    list of values per field. Input columns named like a new one are replaced.
    """
    names = [f.name for f in fields]
    source = without(frame, [n for n in names if n.lower() != text.lower()])
    kept = [f for f in source.schema.fields if not (drop_text and f.name.lower() == text.lower())]
    at = next(i for i, f in enumerate(source.schema.fields) if f.name.lower() == text.lower())
    new = [to_arrow_schema(T.StructType([f])).field(0).type for f in fields]
    order = [i for i, f in enumerate(source.schema.fields) if f in kept]

    def convert(batches):
        for batch in batches:
            for start, end in runs(batch.column(at)):
                values = compute(text_bytes(batch.column(at).slice(start, end - start)))
                old = [batch.column(i).slice(start, end - start) for i in order]
                yield pa.RecordBatch.from_arrays(
                    old + [pa.array(v, t) for v, t in zip(values, new)],
                    names=[f.name for f in kept] + names)

    return source.mapInArrow(convert, T.StructType(kept + list(fields)))


class Shared:
    """An object that tasks read through ``value``, broadcast with its class.

    A plain broadcast names the class of an object, which workers without this
    package cannot find. Each worker unpacks the object once.
    """

    def __init__(self, spark: SparkSession, value):
        self.packed = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    @property
    def value(self):
        if not hasattr(self.packed, "unpacked"):
            self.packed.unpacked = pickle.loads(self.packed.value)
        return self.packed.unpacked


def write_down(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to the shared checkpoint folder and read it back.

    Cuts the lineage like ``checkpoint()``, in compressed columns. What was
    shuffled for it is not needed again and leaves the disk at once.
    """
    path, conf = fresh_dir(frame.sparkSession, name), frame.sparkSession.conf
    before = conf.get(_REMOVE_SHUFFLES, None)
    conf.set(_REMOVE_SHUFFLES, "true")
    try:
        frame.write.option("compression", "zstd").parquet(path)
    finally:
        if before is None:
            conf.unset(_REMOVE_SHUFFLES)
        else:
            conf.set(_REMOVE_SHUFFLES, before)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
