"""Records under tournament headings: headings, market types, carried labels, prices.

Used by the ggbet feed, whose board lists matches under tournament headings.
A heading record names its tournament before its time token and sets the
market type of the records that follow it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsframe.functions import arrays as A
from oddsframe.functions.patterns import (CLOCK, GGBET_HEADING_STOPWORDS, GGBET_THREE_WAY,
                                          GGBET_TODAY, GGBET_VERSUS, GGBET_WINNER, MISSING,
                                          SIDE_MARKET_STOPWORDS, GGBET_TOTAL)
from oddsframe.functions.prices import is_number, squeeze


def cut_index(tokens: Column) -> Column:
    """Where a record's tournament text ends: the first clock token, else the
    first token containing ``TODAY``, else the last token."""
    return F.coalesce(
        A.first_position(tokens, lambda t, _i: t.rlike(CLOCK)),
        A.first_position(tokens, lambda t, _i: t.contains(GGBET_TODAY)),
        F.size(tokens) - 1)


def heading_candidates(tokens: Column, cut: Column) -> Column:
    """Distinct tokens before the cut that are not stop words."""
    stop = F.array(*[F.lit(w) for w in GGBET_HEADING_STOPWORDS])
    return F.array_except(F.slice(tokens, 1, F.greatest(cut, F.lit(0))), stop)


def market_type(tokens: Column) -> Column:
    """``three-way`` if the joined tokens contain 1X2, else ``winner`` if a token
    is WINNER, else ``NA``."""
    return (F.when(F.array_join(tokens, "").contains(GGBET_THREE_WAY), F.lit("three-way"))
            .when(F.array_contains(tokens, GGBET_WINNER), F.lit("winner"))
            .otherwise(F.lit("NA")))


def describe_records(pages: DataFrame) -> DataFrame:
    """Add ``cut``, ``is_heading``, ``heading_name`` and ``bet_type`` to every record."""
    def describe(r):
        cut = cut_index(r["tokens"])
        cands = heading_candidates(r["tokens"], cut)
        heading = (F.size(cands) == 1) & (F.get(cands, 0) != "NA")
        return F.struct(r["record_no"].alias("record_no"), r["pos"].alias("pos"),
                        r["tokens"].alias("tokens"), cut.alias("cut"),
                        F.coalesce(heading, F.lit(False)).alias("is_heading"),
                        F.when(heading, F.get(cands, 0)).alias("heading_name"),
                        market_type(r["tokens"]).alias("bet_type"))
    return A.materialize(pages, {"records": F.transform("records", describe)})


def fill_group_header(pages: DataFrame) -> DataFrame:
    """Give every record the tournament and market type of its governing heading.

    The governing heading is the latest heading at or before the record (a
    heading governs itself); records before a page's first heading are
    dropped. Works on each page's record array, one pass per heading run.
    """
    recs = F.col("records")
    pages = A.materialize(pages, {"_heads": A.positions(recs, lambda r, _i: r["is_heading"])})
    heads = F.col("_heads")
    first = F.coalesce(F.get(heads, 0), F.size(recs))
    runs = F.flatten(F.transform(A.segment_bounds(heads, F.size(recs)),
                                 lambda s: F.array_repeat(s["start"], s["len"])))
    pages = A.materialize(pages, {"_gov": F.concat(F.array_repeat(F.lit(None).cast("int"), first), runs)})
    gov = F.col("_gov")

    def governed(r, i):
        head = F.get(recs, F.get(gov, i))
        return F.struct(r["record_no"].alias("record_no"), r["pos"].alias("pos"),
                        r["tokens"].alias("tokens"), r["cut"].alias("cut"),
                        r["is_heading"].alias("is_heading"),
                        head["heading_name"].alias("tournament_name"),
                        head["bet_type"].alias("bet_type"))

    return (pages.withColumn("records", F.filter(
        F.transform(recs, governed), lambda r: r["tournament_name"].isNotNull()))
        .drop("_heads", "_gov"))


def _nth_equal(tokens: Column, value: str, after: Column) -> Column:
    """Zero-based position of the first ``value`` after position ``after``, or -1."""
    rest = F.slice(tokens, after + 2, F.greatest(F.size(tokens) - after - 1, F.lit(0)))
    p = F.array_position(rest, value).cast("int")
    return F.when(p > 0, after + p).otherwise(F.lit(-1))


def with_market_prices(rows: DataFrame, tokens: str = "tokens", bet_type: str = "bet_type",
                       draw_second: bool = False) -> DataFrame:
    """Add teams and prices read at the offsets of each record's market.

    Adds ``x`` (position of the first ``X``, -1 when there is none),
    ``team_1`` and ``team_2`` (its neighbours), the price texts ``p1``, ``p2``
    and ``p_draw`` (a -1 literal where the market has no such price), and
    ``team_1_winner_odds``, ``team_2_winner_odds`` and ``draw_odds``: doubles,
    all three -1 when any price is not a number. Three-way boards are read as
    home, away, draw, or home, draw, away with ``draw_second``.

    Positions, texts and the validity flag are projected in stages, so each
    is computed once per record and the expressions stay small.
    """
    toks, kind = F.col(tokens), F.col(bet_type)
    x1 = (F.array_position(toks, GGBET_VERSUS) - 1).cast("int")
    rows = rows.select("*", x1.alias("x"),
                       (F.array_position(toks, GGBET_WINNER) - 1).cast("int").alias("_w"))
    x, w = F.col("x"), F.col("_w")
    rows = rows.select("*", _nth_equal(toks, GGBET_VERSUS, x).alias("_x2"))
    anchor = F.when(F.col("_x2") >= 0, F.col("_x2")).otherwise(x)
    missing = F.lit(str(MISSING))

    def at(i):
        return F.when(i >= 0, F.get(toks, i))

    three = kind == "three-way"
    winner = kind == "winner"
    if draw_second:
        t1, dr, t2 = anchor + 2, anchor + 3, anchor + 4
    else:
        t1, t2, dr = anchor + 2, anchor + 3, anchor + 4
    rows = rows.select(
        "*",
        F.when(x >= 1, F.get(toks, x - 1)).alias("team_1"),
        F.when(x >= 0, F.get(toks, x + 1)).alias("team_2"),
        (F.when(three, at(F.when(x >= 0, t1))).when(winner & (w >= 0), at(w + 1))
         .when(winner, at(F.when(x >= 0, x + 2))).otherwise(missing)).alias("p1"),
        (F.when(three, at(F.when(x >= 0, t2))).when(winner & (w >= 0), at(w + 2))
         .when(winner, at(F.when(x >= 0, x + 3))).otherwise(missing)).alias("p2"),
        F.when(three, at(F.when(x >= 0, dr))).otherwise(missing).alias("p_draw"))
    p1, p2, pd = F.col("p1"), F.col("p2"), F.col("p_draw")
    rows = rows.select("*", (is_number(p1) & is_number(p2) & is_number(pd)).alias("_ok"))
    miss = F.lit(float(MISSING))

    def conv(p):
        return F.when(F.col("_ok"), squeeze(p).try_cast("double")).otherwise(miss)

    return (rows.select("*", conv(p1).alias("team_1_winner_odds"),
                        conv(p2).alias("team_2_winner_odds"), conv(pd).alias("draw_odds"))
            .drop("_w", "_x2", "_ok"))


def side_market_fields(rows: DataFrame, tokens: str = "tokens") -> DataFrame:
    """Add winner, handicap and map over/under fields of each record row, as text.

    ``ok`` is false for records the extraction skips: no time token, no
    WINNER token, a date of TODAY, or fewer than six map tokens. Intermediate
    arrays are computed once per row, in stages.
    """
    stop = F.array(*[F.lit(w) for w in SIDE_MARKET_STOPWORDS])
    rows = A.materialize(rows, {
        "_toks": F.filter(F.col(tokens), lambda t: ~F.array_contains(stop, t))})
    toks = F.col("_toks")
    rows = A.materialize(rows, {"_t": A.first_position(toks, lambda x, _i: x.contains(":"))})
    t = F.col("_t")
    rows = A.materialize(rows, {
        "time": F.get(toks, t), "date": F.get(toks, t + 1),
        "_rest": A.take(toks, t + 2, F.size(toks) - t - 2)})
    rest = F.col("_rest")
    rows = A.materialize(rows, {
        "_w": A.first_position(rest, lambda x, _i: x.contains(GGBET_WINNER)),
        "_num": A.first_position(rest, lambda x, _i: is_number(x))})
    w, num = F.col("_w"), F.col("_num")
    total_first = F.array_contains(A.take(rest, F.lit(0), w), GGBET_TOTAL)
    rows = A.materialize(rows, {"_total_first": total_first})
    total_first = F.col("_total_first")
    resume = F.when(total_first, F.coalesce(num + 2, F.size(rest))).otherwise(w + 1)
    rows = A.materialize(rows, {
        "contestants": F.when(total_first,
                              A.take(rest, F.lit(0), F.coalesce(num, F.size(rest))))
        .otherwise(A.take(rest, F.lit(0), w)),
        "_after": A.take(rest, resume, F.size(rest) - resume)})
    after = F.col("_after")
    rows = A.materialize(rows, {"_maps": A.take(after, F.lit(7), F.size(after) - 7)})
    maps = F.col("_maps")
    ok = (t.isNotNull() & w.isNotNull() & F.col("date").isNotNull()
          & (F.col("date") != GGBET_TODAY) & (F.size(maps) >= 6))
    rows = rows.withColumns({
        "ok": F.coalesce(ok, F.lit(False)),
        "winner_odds": A.take(after, F.lit(0), F.lit(2)),
        "handicap_type": F.get(after, 2),
        "handicap_odds": A.take(after, F.lit(3), F.lit(4)),
        "map_type": F.get(maps, 0), "map_total": F.get(maps, 3),
        "map_over_odds": F.get(maps, 4), "map_under_odds": F.get(maps, 5),
    })
    return rows.drop("_toks", "_t", "_rest", "_w", "_num", "_total_first", "_after", "_maps")
