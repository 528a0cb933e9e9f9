"""Day labels carried down a page, and records gathered around an anchor token."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsframe.functions import arrays as A
from oddsframe.functions import times


def fill_day_label(pages: DataFrame, labels: dict[str, int], long_dates: bool = False) -> DataFrame:
    """Add ``days``: for every token, the date set by the latest label at or before it.

    ``labels`` maps a label token to a day offset from the capture's UTC date
    (``{'Today': 0, 'Tomorrow': 1}``). With ``long_dates`` a token such as
    'August 16th, 2019' also sets the day, to that date. Tokens before the
    first label get null.
    """
    tokens = F.col("tokens")
    today = times.utc_date(F.col("captured_at"))

    def label_date(t: Column) -> Column:
        value = F.lit(None).cast("date")
        for word, offset in labels.items():
            value = F.when(t == word, F.date_add(today, offset)).otherwise(value)
        if long_dates:
            value = F.coalesce(value, times.long_date(t))
        return value

    pages = A.materialize(pages, {"_labels": A.positions(
        tokens, lambda t, _i: label_date(t).isNotNull())})
    marks = F.col("_labels")
    first = F.coalesce(F.get(marks, 0), F.size(tokens))
    runs = F.flatten(F.transform(
        A.segment_bounds(marks, F.size(tokens)),
        lambda s: F.array_repeat(label_date(F.get(tokens, s["start"])), s["len"])))
    pages = A.materialize(pages, {
        "days": F.concat(F.array_repeat(F.lit(None).cast("date"), first), runs)})
    return pages.drop("_labels")


def gather_around_anchor(pages: DataFrame, anchor: str, offsets: dict[str, int]) -> DataFrame:
    """Add ``anchors``: one struct per ``anchor`` token with the fields at ``offsets``.

    Offsets count within the page's kept tokens. ``complete`` is false when an
    offset falls outside them; ``day`` is the token's entry of ``days`` if
    the page has one.
    """
    tokens = F.col("tokens")
    has_days = "days" in pages.columns
    lo, hi = min(offsets.values()), max(offsets.values())

    def gather(v: Column) -> Column:
        fields = [F.when((v + off >= 0), F.get(tokens, v + off)).alias(name)
                  for name, off in offsets.items()]
        day = F.get(F.col("days"), v) if has_days else F.lit(None).cast("date")
        return F.struct((F.col("base") + v).cast("int").alias("pos"), *fields,
                        day.alias("day"),
                        ((v + lo >= 0) & (v + hi < F.size(tokens))).alias("complete"))

    pages = A.materialize(pages, {"_anchors": A.positions(tokens, lambda t, _i: t == anchor)})
    return pages.withColumn("anchors", F.transform("_anchors", gather)).drop("_anchors")
