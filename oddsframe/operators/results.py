"""Match results: page dates from headings, parsed and keyed result items, the merge.

Results pages show date headings and five-line result items. A page's items
all get one estimated date, the mean of its usable headings. Each item is
keyed by the MD5 of its raw text; when a key is seen on several captures the
newest occurrence, ordered by ``(captured_at, snapshot_id, pos)``, wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsframe.functions import arrays as A
from oddsframe.functions.patterns import RESULTS_HEADLINE, RESULTS_ITEM
from oddsframe.functions.times import heading_date
from oddsframe.schemas import RESULT_COLUMNS, WIN_ORDER_COLUMNS

_SCORE = r"^(\d+) - (\d+)\z"


def heading_times(elements: DataFrame) -> DataFrame:
    """Every heading element with its date as UTC midnight epoch seconds (or null)."""
    return (elements.where(F.col("selector") == RESULTS_HEADLINE)
            .select("snapshot_id", "pos", "text", heading_date(F.col("text")).alias("heading_time")))


def mean_heading_date(elements: DataFrame) -> DataFrame:
    """Each page's estimated date: the integer mean of its usable headings.

    Copies of a heading element count once. Pages without a usable heading
    are absent. Copies are merged by ``(snapshot_id, pos)``, then each page's
    sum and count are aggregated with map-side partial sums, so no page's
    headings are ever held together.
    """
    usable = heading_times(elements).where(F.col("heading_time").isNotNull())
    headings = usable.groupBy("snapshot_id", "pos").agg(F.max("heading_time").alias("t"))
    per_page = headings.groupBy("snapshot_id").agg(F.sum("t").alias("total"),
                                                   F.count(F.lit(1)).alias("n"))
    return per_page.select("snapshot_id",
                           F.floor(F.col("total") / F.col("n")).cast("long").alias("page_time"),
                           F.col("n").cast("long").alias("n_headings"))


def result_items(elements: DataFrame) -> DataFrame:
    """Non-empty result items with their lines split and validity checked.

    Adds the fields of an item and ``valid``: exactly five lines, the second
    ``a - b`` with non-negative integers that fit an int.
    """
    return split_items(elements.where(
        (F.col("selector") == RESULTS_ITEM) & F.col("text").isNotNull() & (F.col("text") != ""))
        .select("snapshot_id", "pos", "text"))


def split_items(items: DataFrame) -> DataFrame:
    """Result items with what their ``text`` says; see ``result_items``."""
    rest = items.columns
    items = items.withColumn("lines", F.split("text", "\n", -1))
    score = F.get("lines", 1)
    a = F.regexp_extract(score, _SCORE, 1).try_cast("int")
    b = F.regexp_extract(score, _SCORE, 2).try_cast("int")
    valid = (F.size("lines") == 5) & F.coalesce(score.rlike(_SCORE), F.lit(False)) \
        & a.isNotNull() & b.isNotNull()
    return items.select(
        *rest, valid.alias("valid"),
        F.get("lines", 0).alias("team_1"), F.get("lines", 2).alias("team_2"),
        a.alias("team_1_score"), b.alias("team_2_score"),
        F.get("lines", 3).alias("tournament"), F.get("lines", 4).alias("matchtype"))


def item_problem(text: Column) -> Column:
    """Why a result item cannot be read: ``lines`` if it has not exactly five, ``score`` if the
    second is no score; null for a readable or empty item."""
    lines = F.split(text, "\n", -1)
    goals = [F.regexp_extract(F.get(lines, 1), _SCORE, i).try_cast("int") for i in (1, 2)]
    return (F.when(F.coalesce(text, F.lit("")) == "", None).when(F.size(lines) != 5, "lines")
            .when(goals[0].isNull() | goals[1].isNull(), "score"))


def fingerprint_rows(elements: DataFrame) -> DataFrame:
    """Content key of every non-empty result item: lower-case hex MD5 of its raw text."""
    return (elements.where((F.col("selector") == RESULTS_ITEM) & F.col("text").isNotNull()
                           & (F.col("text") != ""))
            .select("snapshot_id", "pos", "text", F.md5("text").alias("hash_id")))


def parse_results(elements: DataFrame) -> DataFrame:
    """Valid five-line items split into teams, scores, tournament and match type.

    Copies of an element row count once.
    """
    items = result_items(elements.dropDuplicates(["snapshot_id", "selector", "pos"]))
    return items.where("valid").select("snapshot_id", "pos", "team_1", "team_2",
                                       "team_1_score", "team_2_score", "tournament", "matchtype")


def attach_page_date(parsed: DataFrame, page_dates: DataFrame) -> DataFrame:
    """Every parsed result with its page's date as ``match_time`` (-1 when undated)."""
    return (parsed.join(page_dates.select("snapshot_id", "page_time"), "snapshot_id", "left")
            .withColumn("match_time", F.coalesce("page_time", F.lit(-1).cast("long")))
            .drop("page_time"))


def keyed_results(elements: DataFrame, captures: DataFrame) -> DataFrame:
    """One row per content key: the newest occurrence on a dated page wins.

    ``captures`` gives ``snapshot_id, captured_at``. Copies of an element need
    no separate pass: they carry the same key and order.
    """
    dates = mean_heading_date(elements)
    pages = dates.join(captures.select("snapshot_id", "captured_at"), "snapshot_id")
    return newest_of_each(result_items(elements).where("valid").join(pages, "snapshot_id"))


def keyed_results_of_pages(pages: DataFrame) -> DataFrame:
    """As ``keyed_results``, from pages that hold their parsed elements.

    ``pages`` gives ``snapshot_id, captured_at, html_elements``. A page is dated
    and its items are read in its own row, so only the keyed results shuffle.
    """
    def chosen(name: str) -> Column:
        return F.filter("html_elements", lambda e: e["selector"] == "." + name)

    times = F.filter(F.transform(chosen(RESULTS_HEADLINE), lambda e: heading_date(e["text"])),
                     lambda t: t.isNotNull())
    dated = A.materialize(pages, {"_times": times, "_items": chosen(RESULTS_ITEM)})
    total = F.aggregate("_times", F.lit(0).cast("long"), lambda n, t: n + t)
    page_time = F.when(F.size("_times") > 0, F.floor(total / F.size("_times")).cast("long"))
    items = A.explode_rows(dated.withColumn("page_time", page_time).where("page_time is not null"),
                           "_items", "i", "snapshot_id", "captured_at", "page_time")
    items = items.select("snapshot_id", "captured_at", "page_time",
                         F.col("i.pos").cast("int").alias("pos"), F.col("i.text").alias("text"))
    return newest_of_each(split_items(items.where("text != ''")).where("valid"))


def newest_of_each(items: DataFrame) -> DataFrame:
    """The newest of the dated items with the same text, as a keyed result.

    Returns the result columns plus the winning order (``win_captured_at,
    win_snapshot_id, win_pos``). The shuffle on ``hash_id`` is preceded by a
    map-side partial ``max_by``, so a key repeated on many captures is reduced
    before it moves.
    """
    row = F.struct(F.md5("text").alias("hash_id"), "team_1", "team_2", "team_1_score",
                   "team_2_score", "tournament", "matchtype",
                   F.col("page_time").alias("match_time"),
                   F.col("captured_at").alias("win_captured_at"),
                   F.col("snapshot_id").alias("win_snapshot_id"),
                   F.col("pos").alias("win_pos"))
    order = F.struct("captured_at", "snapshot_id", "pos")
    best = (items.groupBy(F.md5("text").alias("k"))
            .agg(F.max_by(row, order).alias("r")))
    return best.select("r.*")


def result_rejects(elements: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Malformed result items and results pages without a usable date heading."""
    feeds = snapshots.select("snapshot_id", "feed")
    bad_items = (result_items(elements).where(~F.col("valid"))
                 .dropDuplicates(["snapshot_id", "pos"])
                 .select("snapshot_id", "pos",
                         F.lit("result item is not five lines with an a - b score").alias("reason"),
                         F.col("text").alias("raw")))
    dated = mean_heading_date(elements).select("snapshot_id")
    pages = elements.select("snapshot_id").distinct()
    undated = (pages.join(dated, "snapshot_id", "left_anti")
               .select("snapshot_id", F.lit(None).cast("int").alias("pos"),
                       F.lit("results page without a usable date heading").alias("reason"),
                       F.lit(None).cast("string").alias("raw")))
    return (bad_items.unionByName(undated).join(feeds, "snapshot_id", "left")
            .select("snapshot_id", F.coalesce("feed", F.lit("hltv_results")).alias("feed"),
                    "pos", "reason", "raw"))


def with_order(results: DataFrame) -> DataFrame:
    """Result rows with the order of the occurrence that set them, null where unknown."""
    for c, t in zip(WIN_ORDER_COLUMNS, ["timestamp", "long", "int"]):
        if c not in results.columns:
            results = results.withColumn(c, F.lit(None).cast(t))
    return results.select(*RESULT_COLUMNS, *WIN_ORDER_COLUMNS)


def upsert_results(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge keyed updates into the stored results.

    New keys are inserted; a known key keeps its stored teams, scores,
    tournament and match type and takes the update's ``match_time`` when the
    update's order is newer than the stored one (a stored row without an
    order is older than any update). Merging the same updates again changes
    nothing. Returns the result columns plus the winning order, so the next
    merge can tell newer from older. One shuffle join on ``hash_id``.
    """
    cur = with_order(current).alias("c")
    upd = with_order(updates).alias("u")
    merged = cur.join(upd, F.col("c.hash_id") == F.col("u.hash_id"), "full_outer")
    in_cur = F.col("c.hash_id").isNotNull()
    in_upd = F.col("u.hash_id").isNotNull()
    c_order = F.struct(*[F.col(f"c.{c}") for c in WIN_ORDER_COLUMNS])
    u_order = F.struct(*[F.col(f"u.{c}") for c in WIN_ORDER_COLUMNS])
    newer = in_upd & (F.col("c.win_captured_at").isNull() | (u_order > c_order))
    out = []
    for c in RESULT_COLUMNS:
        if c == "hash_id":
            out.append(F.coalesce("c.hash_id", "u.hash_id").alias(c))
        elif c == "match_time":
            out.append(F.when(~in_cur | newer, F.col("u.match_time"))
                       .otherwise(F.col("c.match_time")).alias(c))
        else:
            out.append(F.when(in_cur, F.col(f"c.{c}")).otherwise(F.col(f"u.{c}")).alias(c))
    for c in WIN_ORDER_COLUMNS:
        out.append(F.when(~in_cur | newer, F.col(f"u.{c}")).otherwise(F.col(f"c.{c}")).alias(c))
    return merged.select(*out)
