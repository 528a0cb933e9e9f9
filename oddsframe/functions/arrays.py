"""Array helpers for working on a page inside its own row.

A page's lines are an ``array<string>``; positions are zero-based. Working on
the array keeps a page's tokens together, so record boundaries, carried labels
and pairings need no shuffle and no window over exploded rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def indices(arr: Column) -> Column:
    """0, 1, ..., size(arr) - 1 (empty for an empty array)."""
    return F.transform(arr, lambda _x, i: i)


def positions(arr: Column, pred: Callable[[Column, Column], Column]) -> Column:
    """Ascending positions i where ``pred(arr[i], i)`` holds."""
    return F.filter(indices(arr), lambda i: F.coalesce(pred(F.get(arr, i), i), F.lit(False)))


def first_position(arr: Column, pred: Callable[[Column, Column], Column]) -> Column:
    """The first position where ``pred`` holds, or null."""
    return F.get(positions(arr, pred), 0)


def take(arr: Column, start: Column, length: Column) -> Column:
    """``length`` elements from zero-based ``start``; never fails on bad bounds."""
    start = F.greatest(start, F.lit(0))
    return F.slice(arr, start + 1, F.greatest(length, F.lit(0)))


def segment_bounds(starts: Column, total: Column) -> Column:
    """For ascending start positions, ``struct(start, len)`` of each segment.

    Segment k runs from ``starts[k]`` up to the next start, or to ``total``.
    """
    return F.transform(
        starts,
        lambda s, k: F.struct(
            s.alias("start"),
            (F.coalesce(F.get(starts, k + 1), total) - s).alias("len")))


def explode_rows(df, arr: str | Column, alias: str, *keep, pos: str | None = None):
    """One row per element of ``arr`` (none for a null or empty array).

    Uses the outer form of explode and drops its null row: Catalyst infers a
    ``size(arr) > 0`` filter for a plain explode and pushes it below the
    projections that build ``arr``, which would compute the array twice.
    """
    col = F.col(arr) if isinstance(arr, str) else arr
    if pos is None:
        out = df.select(*keep, F.explode_outer(col).alias(alias))
        return out.where(F.col(alias).isNotNull())
    out = df.select(*keep, F.posexplode_outer(col).alias(pos, alias))
    return out.where(F.col(pos).isNotNull())


def materialize(df, cols: dict):
    """Add (or replace) columns that later lambdas index into, computed once per row.

    Catalyst inlines a projected expression into its single consumer, even
    when that consumer is a lambda that runs once per array element; an array
    built that way would be rebuilt for every element. A generator is a
    boundary that projection collapsing does not cross, so the columns are
    produced by an outer ``inline`` of a one-element array.
    """
    rest = [c for c in df.columns if c not in cols]
    packed = F.struct(*[expr.alias(name) for name, expr in cols.items()])
    return df.select(*rest, F.inline_outer(F.array(packed)))


def settle(df):
    """The same rows, with every column computed before anything that follows.

    Filters on parsed columns are otherwise pushed into the expressions that
    parse a page, which then run several times a row.
    """
    return materialize(df, {c: F.col(c) for c in df.columns})
