"""Readers for the input tables, always with a declared schema.

A declared schema keeps the scan independent of file order and of what the
first file happens to contain, and a file whose columns do not fit fails the
read instead of being coerced. Filters and projections applied afterwards are
pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsframe import schemas
from oddsframe.session import table_path


def _read(spark: SparkSession, path: str, schema, fmt: str) -> DataFrame:
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "json":
        return reader.option("mode", "FAILFAST").json(path)
    if fmt == "orc":
        return reader.orc(path)
    raise ValueError(f"unsupported format {fmt!r}")


def read_snapshots(spark: SparkSession, path: str, fmt: str = "parquet",
                   feed: str | None = None) -> DataFrame:
    """Captured pages: ``snapshot_id, feed, url, captured_at, html, text``.

    With ``feed`` only that feed's pages are returned (exact, case-sensitive
    match); the filter reaches the Parquet scan.
    """
    df = _read(spark, path, schemas.SNAPSHOTS, fmt)
    if feed is not None:
        df = df.where(F.col("feed") == F.lit(feed))
    return df


def read_elements(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """DOM matches recorded at capture time for pages stored without markup."""
    return _read(spark, path, schemas.ELEMENTS, fmt)


def read_results_store(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The keyed results table as stored."""
    return _read(spark, path, schemas.RESULTS, fmt)


def read_odds_csv_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw lines of historical odds CSV files: ``file_name, line_no, line``."""
    return _read(spark, path, schemas.ODDS_CSV_LINES, fmt)


def read_loose_pages(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Pages saved as loose HTML files, one file per page.

    The capture time is the file's modification time and the id a hash of its
    path, so rereading the same files gives the same rows.
    """
    files = (spark.read.text(path, wholetext=True)
             .select(F.col("value").alias("html"),
                     F.col("_metadata.file_path").alias("url"),
                     F.col("_metadata.file_modification_time").alias("captured_at")))
    return files.select(
        F.xxhash64("url").alias("snapshot_id"), F.lit(feed).alias("feed"), "url",
        "captured_at", "html", F.lit(None).cast("string").alias("text"))


class Tables:
    """The input tables of one folder, each read with its declared schema."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def path(self, name: str) -> str:
        return table_path(self.tables_dir, name)

    def snapshots(self, feed: str | None = None) -> DataFrame:
        return read_snapshots(self.spark, self.path("snapshots"), feed=feed)

    def grid_captures(self) -> DataFrame:
        """Grid pages set aside because their size was unusual, laid out like snapshots."""
        return read_snapshots(self.spark, self.path("grid_captures"))

    def elements(self) -> DataFrame:
        return read_elements(self.spark, self.path("elements"))

    def results_store(self) -> DataFrame:
        return read_results_store(self.spark, self.path("results_store"))

    def odds_csv_lines(self) -> DataFrame:
        return read_odds_csv_lines(self.spark, self.path("odds_csv_lines"))
