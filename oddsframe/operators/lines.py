"""Page text as ordered lines, trimmed of page furniture and cut into records.

The operators here take and return *pages*: one row per captured page, with

* ``tokens``: the page's lines still in play, as ``array<string>``;
* ``base``:   the line number (zero-based) of ``tokens[0]`` in the page text.

Segmenters add ``records``: ``array<struct<record_no, pos, tokens>>``, where
``pos`` is the line number of the record's first token. Keeping a page in one
row means boundaries, carried labels and positions are computed where the page
already is: no shuffle, no window over exploded lines. ``lines_view`` and
``records_view`` turn pages into one row per line or per record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsframe.functions import arrays as A
from oddsframe.functions.patterns import (CLOCK, EGB_LIVE, GGBET_OVER, GGBET_UNDER)
from oddsframe.functions.prices import is_number

PAGE_KEYS = ["snapshot_id", "feed", "url", "captured_at"]


def page_lines(snapshots: DataFrame, text_col: str = "text") -> DataFrame:
    """Pages with text, as ``tokens``: the text split at every newline.

    Only ``\\n`` separates lines; empty lines stay and nothing is trimmed.
    """
    keys = [c for c in PAGE_KEYS if c in snapshots.columns]
    pages = snapshots.where(F.col(text_col).isNotNull()).select(*keys, text_col)
    pages = A.materialize(pages, {"tokens": F.split(F.col(text_col), "\n", -1)})
    return pages.select(*keys, F.col(text_col).alias("page_text"), "tokens",
                        F.lit(0).alias("base"),
                        F.size("tokens").alias("n_lines"))


def explode_lines(snapshots: DataFrame) -> DataFrame:
    """One row per line of every page with text: ``snapshot_id, pos, token``."""
    return lines_view(page_lines(snapshots))


def lines_view(pages: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per token still in play: ``snapshot_id, pos, token``."""
    extra = extra or []
    return (A.explode_rows(pages, "tokens", "token", "snapshot_id", *extra, "base", pos="i")
            .select("snapshot_id", (F.col("base") + F.col("i")).cast("int").alias("pos"),
                    "token", *extra))


def trim_skip(pages: DataFrame, skip: int) -> DataFrame:
    """Drop the first ``skip`` lines. A page of ``skip`` lines or fewer keeps none."""
    pages = A.materialize(pages, {
        "tokens": A.take(F.col("tokens"), F.lit(skip), F.size("tokens") - skip)})
    return pages.withColumn("base", F.col("base") + skip)


def trim_after(pages: DataFrame, marker: str) -> DataFrame:
    """Keep the lines after the first line equal to ``marker``.

    Adds ``has_marker``; a page without the marker keeps no lines.
    """
    m = F.array_position("tokens", marker).cast("int")
    return A.materialize(pages, {
        "has_marker": m > 0,
        "tokens": F.when(m > 0, A.take(F.col("tokens"), m, F.size("tokens") - m))
                   .otherwise(F.array().cast("array<string>")),
        "base": F.col("base") + F.greatest(m, F.lit(0)),
    })


def trim_between(pages: DataFrame, after: str, before: str) -> DataFrame:
    """Keep the lines strictly between the first ``after`` and the first ``before``.

    Adds ``has_markers``; a page missing either marker keeps no lines.
    """
    a = F.array_position("tokens", after).cast("int")
    b = F.array_position("tokens", before).cast("int")
    ok = (a > 0) & (b > 0)
    return A.materialize(pages, {
        "has_markers": ok,
        "tokens": F.when(ok, A.take(F.col("tokens"), a, b - a - 1))
                   .otherwise(F.array().cast("array<string>")),
        "base": F.col("base") + F.greatest(a, F.lit(0)),
    })


def _records(tokens: Column, base: Column, bounds: Column, keep_last: bool,
             keep: Column | None = None) -> Column:
    segs = A.segment_bounds(bounds, F.size(tokens))
    if not keep_last:
        segs = F.filter(segs, lambda _s, k: k < F.size(bounds) - 1)

    def record(s, k):
        if keep is None:
            toks = A.take(tokens, s["start"], s["len"])
        else:
            toks = F.filter(A.take(tokens, s["start"], s["len"]),
                            lambda _t, i: F.get(keep, s["start"] + i))
        return F.struct(k.alias("record_no"), (base + s["start"]).cast("int").alias("pos"),
                        toks.alias("tokens"))

    return F.transform(segs, record)


def segment_by_anchor(pages: DataFrame, keep_last: bool = False) -> DataFrame:
    """Cut each page into records that start at ``Live!`` or one token before a clock.

    Tokens before the first start form a record of their own. The last record
    of a page is dropped unless ``keep_last``; historically it was never emitted.
    """
    tokens = F.col("tokens")
    pages = A.materialize(pages, {"_starts": A.positions(
        tokens, lambda t, i: (t == EGB_LIVE) | F.get(tokens, i + 1).rlike(CLOCK))})
    starts = F.col("_starts")
    pages = A.materialize(pages, {"_bounds":
        F.when(F.size(tokens) == 0, F.array().cast("array<int>"))
        .when((F.size(starts) == 0) | (F.get(starts, 0) > 0), F.concat(F.array(F.lit(0)), starts))
        .otherwise(starts)})
    return (pages.withColumn("records", _records(tokens, F.col("base"), F.col("_bounds"), keep_last))
            .drop("_starts", "_bounds"))


def segment_by_terminator(pages: DataFrame) -> DataFrame:
    """Cut each page into records that end after an Over/Under market.

    A terminator is a token ``Under`` directly after ``Over``. The first token
    starts a record; a later non-numeric token starts one when the nearest
    earlier non-numeric token is a terminator. Terminators are removed from
    the records; the last record is kept.
    """
    tokens = F.col("tokens")
    pages = A.materialize(pages, {
        "_terms": F.transform(tokens, lambda t, i: F.coalesce(
            (i > 0) & (t == GGBET_UNDER) & (F.get(tokens, i - 1) == GGBET_OVER), F.lit(False))),
        "_words": A.positions(tokens, lambda t, i: ~is_number(t))})
    terms = F.col("_terms")
    words = F.col("_words")
    later = F.filter(
        F.transform(words, lambda p, k: F.when((k > 0) & F.get(terms, F.get(words, k - 1)), p)),
        lambda p: p.isNotNull())
    pages = A.materialize(pages, {
        "_bounds": F.when(F.size(tokens) == 0, F.array().cast("array<int>"))
        .otherwise(F.concat(F.array(F.lit(0)), later)),
        "_keep": F.transform(terms, lambda x: ~x)})
    return (pages.withColumn("records", _records(tokens, F.col("base"), F.col("_bounds"), True,
                                                 F.col("_keep")))
            .drop("_terms", "_words", "_bounds", "_keep"))


def segment_fixed_width(pages: DataFrame, start: int, stop: int, width: int) -> DataFrame:
    """Cut lines ``start <= pos < stop`` into consecutive records of ``width``.

    A trailing group shorter than ``width`` is dropped.
    """
    tokens = F.col("tokens")
    lo = F.greatest(F.lit(start) - F.col("base"), F.lit(0))
    hi = F.least(F.lit(stop) - F.col("base"), F.size(tokens))
    span = A.take(tokens, lo, hi - lo)
    count = F.floor(F.size(span) / width).cast("int")
    groups = A.indices(F.array_repeat(F.lit(0), count))
    return pages.withColumn("records", F.transform(groups, lambda k: F.struct(
        k.alias("record_no"),
        (F.col("base") + lo + k * width).cast("int").alias("pos"),
        A.take(span, k * width, F.lit(width)).alias("tokens"))))


def records_view(pages: DataFrame, extra: list[str] | None = None,
                 col: str = "records") -> DataFrame:
    """One row per record: ``snapshot_id, record_no, pos, tokens`` (plus ``extra``)."""
    extra = extra or []
    return (A.explode_rows(pages, col, "r", "snapshot_id", *extra)
            .select("snapshot_id", *extra, F.col("r.record_no").cast("int").alias("record_no"),
                    "r.pos", "r.tokens"))
