"""Studies of collected prices: how they moved, who offers the best, whether they came true."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddsframe.functions.arrays import explode_rows, settle
from oddsframe.functions.patterns import MISSING
from oddsframe.functions.prices import price_or_missing
from oddsframe.operators.conform import union_feeds
from oddsframe.plans import egb, ggbet, hltv, rivalry
from oddsframe.sources.odds_csv import load_odds_history

# A result's date is the average of its page, so it may be off by this many seconds.
DATE_TOLERANCE = 3 * 86400
BOOKMAKERS = ("pinnacle", "bet365")
OUTCOMES = {"home": "H", "draw": "D", "away": "A"}


def timed_quotes(snapshots: DataFrame) -> DataFrame:
    """The quotes of feeds that show match times, on whole minutes; grid pages show none."""
    return union_feeds(egb.egb_odds(snapshots, year="nearest"),
                       ggbet.ggbet_odds(snapshots, year="nearest"),
                       rivalry.rivalry_odds(snapshots, absolute_dates=True, zero_seconds=True))


def closing_odds(quotes: DataFrame) -> DataFrame:
    """First and last prices quoted for each match before it began, per source.

    Quotes without a match time or without both teams' prices do not count. Of
    quotes at the same time, the one captured last and then the one with the
    higher prices is taken.
    """
    before = quotes.where((F.col("match_time") != MISSING) & (F.col("team_1_winner_odds") != MISSING)
                          & (F.col("team_2_winner_odds") != MISSING)
                          & (F.col("scrape_time") <= F.col("match_time")))
    rest = ["snapshot_id", "team_1_winner_odds", "team_2_winner_odds", "draw_odds"]
    ends = (before.groupBy("source", "tournament_name", "team_1", "team_2", "bet_type", "match_time")
            .agg(F.count_distinct("scrape_time").alias("captures"),
                 F.max(F.struct((-F.col("scrape_time")).alias("t"), *rest)).alias("opening"),
                 F.max(F.struct(F.col("scrape_time").alias("t"), *rest)).alias("closing")))

    def quote(end: str) -> list[Column]:
        return [F.abs(f"{end}.t").alias(f"{end}_time")] + [
            F.col(f"{end}.{price}").alias(f"{end}_{price.replace('_winner', '')}")
            for price in rest[1:]]

    return ends.select("source", "tournament_name", "team_1", "team_2", "bet_type", "match_time",
                       "captures", *quote("opening"), *quote("closing"))


def best_prices(snapshots: DataFrame) -> DataFrame:
    """The best price on each side of every grid match and the bookmakers that offer it.

    ``book_sum`` adds the inverse best prices; below 1, backing both sides pays
    whoever wins. Prices of 1 or less do not count.
    """
    sections = hltv.sections(snapshots).where(F.col("problem").isNull())
    cells = explode_rows(sections, "pairs", "p", "snapshot_id", "section_no", "n_providers")
    match_no = F.floor(F.col("p.cell_no") / (2 * F.col("n_providers"))).cast("int")
    sides = [F.struct(price_or_missing(F.col(f"p.price_{i}_text")).alias("price"), "p.bookmaker")
             for i in (1, 2)]
    # A match has one cell for each bookmaker column of its page.
    matches = (cells.groupBy(F.col("snapshot_id").cast("long").alias("snapshot_id"),
                             F.col("section_no").cast("int").alias("section_no"),
                             match_no.alias("match_no"))
               .agg(*[F.max(f"p.{c}").alias(c) for c in ("team_1", "team_2", "format")],
                    *[F.collect_list(side).alias(f"offers_{i}") for i, side in enumerate(sides, 1)]))
    for i in (1, 2):
        offers = F.filter(f"offers_{i}", lambda o: o["price"] > 1)
        matches = matches.withColumn(f"best_{i}", F.array_max(offers)["price"])

    def offering(i: int) -> Column:
        best = F.filter(f"offers_{i}", lambda o: F.coalesce(o["price"] == F.col(f"best_{i}"), F.lit(False)))
        return F.array_sort(F.array_distinct(F.transform(best, lambda o: o["bookmaker"])))

    matches = matches.withColumns({f"bookmakers_{i}": offering(i) for i in (1, 2)})
    return matches.select("snapshot_id", "section_no", "match_no", "team_1", "team_2", "format",
                          "best_1", "bookmakers_1", "best_2", "bookmakers_2",
                          (1 / F.col("best_1") + 1 / F.col("best_2")).alias("book_sum"))


def collected_quotes(snapshots: DataFrame, zero_seconds: bool = False) -> DataFrame:
    """The quotes of all feeds, each match put in the year or on the day its page means.

    With ``zero_seconds`` no match time carries the seconds of its capture.
    """
    return union_feeds(egb.egb_odds(snapshots, year="nearest"),
                       ggbet.ggbet_odds(snapshots, year="nearest"),
                       rivalry.rivalry_odds(snapshots, absolute_dates=True,
                                            zero_seconds=zero_seconds),
                       hltv.hltv_odds(snapshots))


def team_name(name: str) -> Column:
    """A team's name without outer white space and differences of case."""
    return F.lower(F.regexp_replace(name, r"(?U)^\s+|\s+\z", ""))


def _by_pair(rows: DataFrame) -> DataFrame:
    """Rows with both teams, and the pair (``_a``, ``_b``) whatever their order."""
    return (rows.where(F.col("team_1").isNotNull() & F.col("team_2").isNotNull())
            .withColumns({"_a": F.least(team_name("team_1"), team_name("team_2")),
                          "_b": F.greatest(team_name("team_1"), team_name("team_2"))}))


def odds_with_results(quotes: DataFrame, results: DataFrame) -> DataFrame:
    """Every quote on a match with a known result, with its score in the quote's team order.

    The result of the same two teams nearest in time is taken, at most
    ``DATE_TOLERANCE`` away; ties go to the later one, then to the smallest key.
    Each result first gets the span of time in which it is the nearest, so that
    a quote meets one result and not all those of its teams.
    """
    dated = (_by_pair(results.where(F.col("match_time") != MISSING))
             .groupBy("_a", "_b", F.col("match_time").alias("result_time"))
             .agg(F.min(F.struct("hash_id", "team_1_score", "team_2_score",
                                 team_name("team_1").alias("first"))).alias("r")))
    quotes = settle(quotes)
    order = Window.partitionBy("_a", "_b").orderBy("result_time")
    when = F.col("result_time")
    spans = dated.withColumns({"_from": F.lag("result_time").over(order) + when,
                               "_to": F.lead("result_time").over(order) + when})
    period = F.floor(when / DATE_TOLERANCE)
    spans = spans.withColumn("_period", F.explode(F.array(period - 1, period, period + 1)))
    asked = F.when(F.col("match_time") != MISSING, F.col("match_time")).otherwise(F.col("scrape_time"))
    asking = _by_pair(quotes).withColumn("_time", asked)
    asking = asking.withColumn("_period", F.floor(F.col("_time") / DATE_TOLERANCE))
    twice = 2 * F.col("_time")
    found = asking.join(spans, ["_a", "_b", "_period"]).where(
        (F.abs(F.col("_time") - when) <= DATE_TOLERANCE)
        & (F.col("_from").isNull() | (twice >= F.col("_from")))
        & (F.col("_to").isNull() | (twice < F.col("_to"))))
    same = team_name("team_1") == F.col("r.first")
    return found.select(
        *quotes.columns, "r.hash_id",
        F.when(same, F.col("r.team_1_score")).otherwise(F.col("r.team_2_score")).alias("team_1_score"),
        F.when(same, F.col("r.team_2_score")).otherwise(F.col("r.team_1_score")).alias("team_2_score"),
        "result_time")


def football_price_calibration(lines: DataFrame) -> DataFrame:
    """How often football prices of each size came true and what they paid, per bookmaker.

    ``implied_wins`` are the wins to expect from the prices once the bookmaker's
    margin is removed. Repeated lines and resent files count once.
    """
    matches = load_odds_history(lines).drop("file_name", "line_no").distinct()

    def bets(bookmaker: str) -> DataFrame:
        prices = {name: F.col(f"{bookmaker}_{name}_odds") for name in OUTCOMES}
        priced = matches.where(F.col("result").isin(*OUTCOMES.values())
                               & reduce(Column.__and__, [p > 1 for p in prices.values()]))
        margin = sum(1 / p for p in prices.values())
        return priced.select(F.lit(bookmaker).alias("bookmaker"), F.inline(F.array(*[
            F.struct(F.lit(name).alias("outcome"), p.alias("price"), (1 / p / margin).alias("chance"),
                     (F.col("result") == OUTCOMES[name]).alias("hit")) for name, p in prices.items()])))

    return (reduce(DataFrame.unionAll, map(bets, BOOKMAKERS))
            .groupBy("bookmaker", "outcome", F.floor("price").alias("price_band"))
            .agg(F.count("*").alias("bets"), F.count_if("hit").alias("won"),
                 F.sum("chance").alias("implied_wins"),
                 (F.sum(F.when(F.col("hit"), F.col("price")).otherwise(0.0)) / F.count("*"))
                 .alias("return_rate")))


# What counts as a team's form: its results of the last 90 days, but for the
# last three. Result dates are page averages, so later ones could tell how the
# quoted match itself ended.
FORM_FROM, FORM_TO = 90 * 86400, 3 * 86400


def team_records(results: DataFrame, moments: DataFrame) -> DataFrame:
    """``matches`` and ``wins`` of each ``team`` in the time before each ``moment`` (see above).

    A team's results and the ends of the asked periods are put in one order of
    time and counted up; a record is the difference between two of the counts.
    So no moment is compared with single results.
    """
    sides = F.array(*[F.struct(team_name(f"team_{i}").alias("team"),
                               (F.col(f"team_{i}_score") > F.col(f"team_{3 - i}_score"))
                               .cast("long").alias("won")) for i in (1, 2)])
    played = (results.where((F.col("match_time") != MISSING)
                            & (team_name("team_1") != team_name("team_2")))
              .select(F.col("match_time").alias("at"), F.inline(sides))
              .groupBy("team", "at").agg(F.count("*").alias("played"), F.sum("won").alias("won")))
    nothing = F.lit(0).cast("long")
    # At one time, a period's begin comes before the results and its end after them.
    ends = moments.select("team", "moment", F.inline(F.array(
        F.struct((F.col("moment") - FORM_FROM).alias("at"), F.lit(0).alias("turn"), F.lit(-1).alias("sign")),
        F.struct((F.col("moment") - FORM_TO).alias("at"), F.lit(2).alias("turn"), F.lit(1).alias("sign")))))
    events = ends.withColumns({"played": nothing, "won": nothing}).unionByName(
        played.withColumn("turn", F.lit(1)), allowMissingColumns=True)
    so_far = (Window.partitionBy("team").orderBy("at", "turn")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    counted = events.withColumns({c: F.sum(c).over(so_far) for c in ("played", "won")})
    return counted.where("moment is not null").groupBy("team", "moment").agg(
        F.sum(F.col("sign") * F.col("played")).alias("matches"),
        F.sum(F.col("sign") * F.col("won")).alias("wins"))


def odds_with_form(quotes: DataFrame, results: DataFrame) -> DataFrame:
    """Every quote with both teams' recent record as it was known when the quote was captured."""
    # Checkpointed, so that pages are parsed once for the records and the quotes.
    quotes = quotes.checkpoint()
    moments = (quotes.select(F.explode(F.array(team_name("team_1"), team_name("team_2"))).alias("team"),
                             F.col("scrape_time").alias("moment"))
               .where("team is not null").distinct())
    records = team_records(results, moments)
    found = quotes
    for i in (1, 2):
        found = found.withColumn("_team", team_name(f"team_{i}")).join(
            records.select(F.col("team").alias("_team"), F.col("moment").alias("scrape_time"),
                           F.col("matches").alias(f"team_{i}_matches"),
                           F.col("wins").alias(f"team_{i}_wins")), ["_team", "scrape_time"], "left")
    return found.select(*quotes.columns, *[
        F.coalesce(f"team_{i}_{c}", F.lit(0).cast("long")).alias(f"team_{i}_{c}")
        for i in (1, 2) for c in ("matches", "wins")])


def source_accuracy(resulted: DataFrame) -> DataFrame:
    """How well each source's prices foretold winners, and how all sources did on the same matches.

    ``resulted`` are quotes with their match's score (see ``odds_with_results``).
    A source gives a match's winner the mean chance over its quotes before the
    match; its loss is minus the logarithm of that. Lower is better.
    """
    one, two = F.col("team_1_winner_odds"), F.col("team_2_winner_odds")
    won = F.col("team_1_score") > F.col("team_2_score")
    before = resulted.where(
        (one > 1) & (two > 1) & (F.col("team_1_score") != F.col("team_2_score"))
        & ((F.col("match_time") == MISSING) | (F.col("scrape_time") <= F.col("match_time"))))
    chance = F.when(won, two).otherwise(one) / (one + two)
    losses = before.groupBy("source", "hash_id").agg((-F.log(F.avg(chance))).alias("loss"))
    peers = losses.withColumn("peers", F.avg("loss").over(Window.partitionBy("hash_id")))
    return peers.groupBy("source").agg(F.count("*").alias("matches"), F.avg("loss").alias("log_loss"),
                                       F.avg("peers").alias("peer_log_loss"))
