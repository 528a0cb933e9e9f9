"""Results jobs: keyed, dated match results, backfills and the scheduled run.

The stored results table is versioned: every merge writes a new version
folder and never overwrites the one it read. Each stored key keeps the order
``(captured_at, snapshot_id, pos)`` of the occurrence that set its
``match_time``, so replays and late captures cannot undo newer values.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsframe.functions.patterns import (BACKFILL_END, BACKFILL_START, BACKFILL_STEP,
                                          RESULTS_HEADLINE, RESULTS_ITEM,
                                          RESULTS_SCHEDULED_OFFSET)
from oddsframe.functions.times import heading_date
from oddsframe.operators import results as R
from oddsframe.schemas import RESULT_COLUMNS, WIN_ORDER_COLUMNS
from oddsframe.sources.markup import select_elements

RESULTS_FEED = "hltv_results"


def page_offset(url_col: str = "url"):
    """The integer ``offset`` query parameter of a page address, or null."""
    return F.try_parse_url(F.col(url_col), F.lit("QUERY"), F.lit("offset")).try_cast("int")


def results_pages(snapshots: DataFrame) -> DataFrame:
    return snapshots.where(F.col("feed") == RESULTS_FEED)


def elements_of(elements: DataFrame, pages: DataFrame) -> DataFrame:
    """The recorded elements of the given pages (a semi join on ``snapshot_id``)."""
    return elements.join(pages.select("snapshot_id"), "snapshot_id", "left_semi")


def match_results(elements: DataFrame, snapshots: DataFrame, with_order: bool = False) -> DataFrame:
    """Keyed, dated results, one row per content key, newest occurrence winning."""
    keyed = R.keyed_results(elements, snapshots.select("snapshot_id", "captured_at"))
    return keyed if with_order else keyed.select(*RESULT_COLUMNS)


def page_elements(pages: DataFrame) -> DataFrame:
    """Each page with its headings and result items as ``html_elements``, in place of ``html``."""
    return select_elements(pages, {"html": ["." + RESULTS_HEADLINE, "." + RESULTS_ITEM]})


def match_results_from_html(snapshots: DataFrame, with_order: bool = False) -> DataFrame:
    """Keyed, dated results from results pages stored as HTML, each parsed once."""
    pages = results_pages(snapshots).where(F.col("html").isNotNull())
    keyed = R.keyed_results_of_pages(
        page_elements(pages.select("snapshot_id", "captured_at", "html")))
    return keyed if with_order else keyed.select(*RESULT_COLUMNS)


def results_rejects(snapshots: DataFrame, elements: DataFrame) -> DataFrame:
    """Results pages without a date (``pos`` -1) and result items that cannot be read.

    A page is judged by its recorded elements, or by its markup if it has none.
    """
    pages = results_pages(snapshots)
    recorded = elements_of(elements.where(F.col("selector").isin(RESULTS_HEADLINE, RESULTS_ITEM)),
                           pages).dropDuplicates(["snapshot_id", "selector", "pos"])
    items = recorded.where(F.col("selector") == RESULTS_ITEM).select(
        "snapshot_id", "pos", R.item_problem(F.col("text")).alias("reason"), F.col("text").alias("raw"))
    known = recorded.select("snapshot_id").distinct()
    undated = known.join(R.mean_heading_date(recorded), "snapshot_id", "left_anti").select(
        "snapshot_id", F.lit(-1).alias("pos"), F.lit("date").alias("reason"),
        F.lit(None).cast("string").alias("raw"))

    others = pages.join(known, "snapshot_id", "left_anti").select(
        "snapshot_id", F.coalesce("html", F.lit("")).alias("html"))
    parsed = page_elements(others)
    dated = F.exists("html_elements", lambda e: (e["selector"] == "." + RESULTS_HEADLINE)
                     & heading_date(e["text"]).isNotNull())
    page = F.struct(F.lit(-1).alias("pos"), F.lit("date").alias("reason"),
                    F.lit(None).cast("string").alias("raw"))
    found = F.transform(
        F.filter("html_elements", lambda e: e["selector"] == "." + RESULTS_ITEM),
        lambda e: F.struct(e["pos"].cast("int").alias("pos"), R.item_problem(e["text"]).alias("reason"),
                           e["text"].alias("raw")))
    # The page and its items in one array, so that its markup is parsed once.
    from_html = parsed.select("snapshot_id", F.inline(
        F.when(dated, found).otherwise(F.concat(F.array(page), found))))
    return (items.unionByName(undated).unionByName(from_html).where(F.col("reason").isNotNull())
            .select("snapshot_id", "pos", "reason", "raw"))


def offset_pages(snapshots: DataFrame, start: int, end: int, step: int) -> DataFrame:
    """Results pages whose offset lies in ``range(start, end, step)``."""
    o = page_offset()
    return results_pages(snapshots).where(
        (o >= start) & (o < end) & (F.pmod(o - start, F.lit(step)) == 0))


def backfill_updates(snapshots: DataFrame, elements: DataFrame, start: int = BACKFILL_START,
                     end: int = BACKFILL_END, step: int = BACKFILL_STEP,
                     from_html: bool = False) -> DataFrame:
    """Keyed results of the archive pages in the offset range, with their order."""
    pages = offset_pages(snapshots, start, end, step)
    if from_html:
        return match_results_from_html(pages, with_order=True)
    return match_results(elements_of(elements, pages), pages, with_order=True)


def backfill_missing_pages(spark: SparkSession, snapshots: DataFrame,
                           start: int = BACKFILL_START, end: int = BACKFILL_END,
                           step: int = BACKFILL_STEP) -> DataFrame:
    """Offsets of the range for which no results page was captured."""
    present = (results_pages(snapshots).select(page_offset().alias("offset"))
               .where(F.col("offset").isNotNull()))
    expected = spark.range(start, end, step).select(F.col("id").cast("int").alias("offset"))
    return expected.join(present, "offset", "left_anti")


def scheduled_updates(snapshots: DataFrame, elements: DataFrame,
                      offset: int = RESULTS_SCHEDULED_OFFSET) -> DataFrame:
    """Keyed results of the regularly fetched results page, with their order."""
    pages = results_pages(snapshots).where(page_offset() == offset)
    return match_results(elements_of(elements, pages), pages, with_order=True)


class ResultsStore:
    """A versioned results table below ``root``: ``root/v=000001``, ``v=000002``, ...

    A version is complete once its ``_SUCCESS`` marker exists. Writing always
    creates the next version; the version that was read stays untouched.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        return path, path.getFileSystem(conf), jvm

    def _folders(self) -> dict[int, bool]:
        """Version numbers taken so far, and whether each version is complete."""
        path, fs, jvm = self._fs()
        if not fs.exists(path):
            return {}
        names = {st.getPath().getName(): st.getPath() for st in fs.listStatus(path)}
        return {int(name[2:]): fs.exists(jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS"))
                for name, folder in names.items() if re.fullmatch(r"v=\d+", name)}

    def versions(self) -> list[int]:
        return sorted(number for number, complete in self._folders().items() if complete)

    def latest(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def version_path(self, version: int) -> str:
        return f"{self.root}/v={version:06d}"

    def read(self, version: int | None = None) -> DataFrame | None:
        version = self.latest() if version is None else version
        if version is None:
            return None
        return self.spark.read.parquet(self.version_path(version))

    def write(self, df: DataFrame) -> int:
        """Write ``df`` as the next version and return its number.

        A number whose write was killed is passed over; its folder is never read.
        """
        version = max(self._folders(), default=0) + 1
        df.select(*RESULT_COLUMNS, *WIN_ORDER_COLUMNS).write.mode("errorifexists") \
            .parquet(self.version_path(version))
        return version

    def merge(self, updates: DataFrame, initial: DataFrame | None = None) -> int:
        """Merge keyed updates into the latest version (or ``initial``) as a new version."""
        current = self.read()
        if current is None:
            if initial is None:
                raise ValueError("empty store: give the initial table")
            current = initial
        return self.write(R.upsert_results(current, updates))
