"""Every job as a function of ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the input tables as ``<name>.parquet``
(``snapshots``, ``elements``, ``results_store``, ``odds_csv_lines``). Each
function reads what it needs with declared schemas and returns the job's
result as a DataFrame, without collecting it. Jobs that write (the odds
history, the versioned results table, streams) write into a fresh folder
below the session's checkpoint folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsframe.functions import times
from oddsframe.functions.arrays import explode_rows
from oddsframe.functions.prices import coerce_prices as _coerce_prices
from oddsframe.functions.prices import to_price
from oddsframe.operators import lines as L
from oddsframe.operators import results as R
from oddsframe.operators.rejects import union_rejects
from oddsframe.plans import (egb, fair_prices as _fair_prices, feeds, ggbet, hltv, ingest,
                             price_history, price_studies, rivalry, teams)
from oddsframe.plans import results as P
from oddsframe.schemas import RESULT_COLUMNS
from oddsframe.session import fresh_dir, table_path
from oddsframe.sources.markup import extract_elements as _extract_elements
from oddsframe.sources.odds_csv import load_odds_history as _load_odds_history
from oddsframe.sources.tables import Tables
from oddsframe.streaming import incremental, price_moves


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


# -- whole feed jobs ----------------------------------------------------------

def egb_odds(spark, tables_dir):
    """Winner odds of every upcoming egb match, one row per capture and match."""
    return egb.egb_odds(_t(spark, tables_dir).snapshots())


def egb_odds_keep_last(spark, tables_dir):
    """egb winner odds including each page's final match, which is otherwise dropped."""
    return egb.egb_odds(_t(spark, tables_dir).snapshots(), keep_last=True)


def egb_odds_nearest_year(spark, tables_dir):
    """egb winner odds with each match put in the year nearest its capture."""
    return egb.egb_odds(_t(spark, tables_dir).snapshots(), year="nearest")


def ggbet_odds(spark, tables_dir):
    """ggbet winner and three-way odds under their tournament headings (match year 2019)."""
    return ggbet.ggbet_odds(_t(spark, tables_dir).snapshots())


def ggbet_odds_capture_year(spark, tables_dir):
    """ggbet odds with match dates in the capture's year."""
    return ggbet.ggbet_odds(_t(spark, tables_dir).snapshots(), year="capture")


def ggbet_odds_nearest_year(spark, tables_dir):
    """ggbet odds with match dates in the year nearest the capture."""
    return ggbet.ggbet_odds(_t(spark, tables_dir).snapshots(), year="nearest")


def ggbet_odds_draw_second(spark, tables_dir):
    """ggbet odds reading three-way boards as home, draw, away."""
    return ggbet.ggbet_odds(_t(spark, tables_dir).snapshots(), draw_second=True)


def hltv_odds(spark, tables_dir):
    """Odds per match and visible bookmaker from bookmaker-grid pages."""
    return hltv.hltv_odds(_t(spark, tables_dir).snapshots())


def rivalry_odds(spark, tables_dir):
    """rivalry winner odds dated by the latest Today or Tomorrow label."""
    return rivalry.rivalry_odds(_t(spark, tables_dir).snapshots())


def rivalry_odds_absolute_dates(spark, tables_dir):
    """rivalry winner odds where long date labels also set the day."""
    return rivalry.rivalry_odds(_t(spark, tables_dir).snapshots(), absolute_dates=True)


def rivalry_odds_zero_seconds(spark, tables_dir):
    """rivalry winner odds with match times on whole minutes."""
    return rivalry.rivalry_odds(_t(spark, tables_dir).snapshots(), zero_seconds=True)


def hltv_rejects_detail(spark, tables_dir):
    """Rejected grid sections, also of pages set aside for their size, with what they hold."""
    t = _t(spark, tables_dir)
    return hltv.hltv_rejects_detail(
        t.snapshots("hltv").unionByName(t.grid_captures()))


def side_markets(spark, tables_dir):
    """Winner, handicap and map over/under markets of every governed ggbet record."""
    return ggbet.side_markets(_t(spark, tables_dir).snapshots())


def union_feeds(spark, tables_dir):
    """The odds history of all four feeds: their bag union."""
    return feeds.odds_history(_t(spark, tables_dir).snapshots())


def text_feed_odds_from_html(spark, tables_dir):
    """Odds of egb, ggbet and rivalry captures stored only as markup."""
    return feeds.text_feed_odds_from_html(_t(spark, tables_dir).snapshots())


def odds_rejects(spark, tables_dir):
    """Pages, sections, records and result items that no parser can read, with a reason."""
    t = _t(spark, tables_dir)
    return union_rejects(feeds.odds_rejects(t.snapshots()),
                         R.result_rejects(t.elements(), t.snapshots()))


# -- lines and records ----------------------------------------------------------

def explode_lines(spark, tables_dir):
    """Every line of every page with text: snapshot_id, pos, token."""
    return L.explode_lines(_t(spark, tables_dir).snapshots())


def trim_lines_skip(spark, tables_dir):
    """egb lines after the six header lines."""
    return L.lines_view(egb.egb_pages(_t(spark, tables_dir).snapshots()))


def trim_lines_after(spark, tables_dir):
    """ggbet lines after the first RESULTS line."""
    snaps = _t(spark, tables_dir).snapshots().where(F.col("feed") == "ggbet")
    return L.lines_view(L.trim_after(L.page_lines(snaps), "RESULTS"))


def trim_lines_between(spark, tables_dir):
    """rivalry lines strictly between the title and the footer line."""
    return L.lines_view(rivalry.rivalry_pages(_t(spark, tables_dir).snapshots()))


def segment_by_anchor(spark, tables_dir):
    """egb records, each starting at Live! or one line before a clock."""
    return egb.egb_records(_t(spark, tables_dir).snapshots()).select(
        "snapshot_id", "record_no", "tokens")


def segment_fixed_width(spark, tables_dir):
    """egb lines 6 to 215 cut into consecutive records of seven."""
    return egb.fixed_width_records(_t(spark, tables_dir).snapshots())


def records_to_columns(spark, tables_dir):
    """Seven-line egb records with their fields named."""
    rows = egb.records_to_columns(egb.egb_records(_t(spark, tables_dir).snapshots()))
    return rows.select("snapshot_id", "record_no", *egb.FIELDS)


def coerce_prices(spark, tables_dir):
    """The two egb price fields as doubles, null where not a number."""
    rows = egb.records_to_columns(egb.egb_records(_t(spark, tables_dir).snapshots()))
    return _coerce_prices(rows.select("snapshot_id", "record_no", "odds_1", "odds_2"),
                          ["odds_1", "odds_2"])


def resolve_match_time_day_month(spark, tables_dir):
    """egb match times from day.month and hour:minute in the capture's year."""
    rows = egb.records_to_columns(egb.egb_records(_t(spark, tables_dir).snapshots()))
    return rows.select("snapshot_id", "record_no",
                       times.or_missing(egb.match_time()).alias("match_time"))


def segment_by_terminator(spark, tables_dir):
    """ggbet records, each ending after an Over/Under market."""
    return ggbet.ggbet_records(_t(spark, tables_dir).snapshots()).select(
        "snapshot_id", "record_no", "tokens")


def detect_group_headers(spark, tables_dir):
    """ggbet records that open a tournament, with its name."""
    rows = ggbet.described_records(_t(spark, tables_dir).snapshots())
    return rows.select("snapshot_id", F.col("record_no").cast("int"), "is_heading",
                       F.col("heading_name").alias("tournament_name"))


def classify_markets(spark, tables_dir):
    """The market type of every ggbet record: three-way, winner or NA."""
    rows = ggbet.described_records(_t(spark, tables_dir).snapshots())
    return rows.select("snapshot_id", F.col("record_no").cast("int"), "bet_type")


def fill_group_header(spark, tables_dir):
    """ggbet records with the tournament and market of their governing heading."""
    rows = ggbet.governed_records(_t(spark, tables_dir).snapshots())
    return rows.select("snapshot_id", F.col("record_no").cast("int"), "tournament_name",
                       "bet_type")


def extract_market_prices(spark, tables_dir):
    """Teams and prices of governed ggbet records at their market's offsets."""
    from oddsframe.operators import markets
    rows = markets.with_market_prices(ggbet.governed_records(_t(spark, tables_dir).snapshots()))
    return (rows.where((F.col("x") >= 1) & F.col("team_2").isNotNull())
            .select("snapshot_id", F.col("record_no").cast("int"), "team_1", "team_2",
                    "team_1_winner_odds", "team_2_winner_odds", "draw_odds"))


def resolve_match_time_month_day(spark, tables_dir):
    """ggbet match times from 'MMM d' and 'H:m' in the year 2019."""
    rows = ggbet.described_records(_t(spark, tables_dir).snapshots())
    return rows.select("snapshot_id", F.col("record_no").cast("int"),
                       times.or_missing(ggbet.match_time()).alias("match_time"))


def fill_day_label(spark, tables_dir):
    """rivalry lines with the day set by the latest Today or Tomorrow label."""
    pages = rivalry.labelled_pages(_t(spark, tables_dir).snapshots())
    rows = explode_rows(pages, F.arrays_zip("tokens", "days"), "z", "snapshot_id", "base",
                        pos="i")
    return rows.select("snapshot_id", (F.col("base") + F.col("i")).cast("int").alias("pos"),
                       F.col("z.tokens").alias("token"), F.col("z.days").alias("day"))


def gather_around_anchor(spark, tables_dir):
    """One rivalry record per VS line with the fields at fixed offsets."""
    rows = rivalry.usable_records(_t(spark, tables_dir).snapshots())
    return rows.select("snapshot_id", "pos", "time", "tournament", "format", "team_1",
                       "odds_1", "odds_2", "team_2", "day")


def resolve_match_time_relative(spark, tables_dir):
    """rivalry match times from the record's day and its 'H:m UTC' time."""
    rows = rivalry.usable_records(_t(spark, tables_dir).snapshots())
    return rows.select("snapshot_id", "pos",
                       times.or_missing(rivalry.match_time()).alias("match_time"))


def resolve_match_time_long_date(spark, tables_dir):
    """rivalry long date labels such as 'August 16th, 2019' as dates."""
    rows = L.lines_view(rivalry.rivalry_pages(_t(spark, tables_dir).snapshots()))
    return (rows.withColumn("label_date", times.long_date(F.col("token")))
            .where(F.col("label_date").isNotNull()))


# -- grids -------------------------------------------------------------------------

def count_providers(spark, tables_dir):
    """Visible bookmaker columns of every grid page, listed and counted."""
    return hltv.provider_counts(_t(spark, tables_dir).snapshots())


def split_sections(spark, tables_dir):
    """Tournament sections of every grid page with their teams and formats."""
    return hltv.split_sections(_t(spark, tables_dir).snapshots())


def extract_price_cells(spark, tables_dir):
    """Visible price cells of every grid section, numbered in order."""
    return hltv.price_cells(_t(spark, tables_dir).snapshots())


def label_price_cells(spark, tables_dir):
    """Grid price cells with the team and format their position gives them."""
    return hltv.labelled_cells(_t(spark, tables_dir).snapshots())


def pair_sides(spark, tables_dir):
    """Grid cells paired with their opposite cells: one row per match and bookmaker."""
    return hltv.pair_sides(_t(spark, tables_dir).snapshots())


def conform_odds(spark, tables_dir):
    """Paired grid rows projected onto the odds history columns."""
    rows = hltv.paired_rows(_t(spark, tables_dir).snapshots())
    rows = rows.withColumns({"price_1": to_price(F.col("price_1_text")),
                             "price_2": to_price(F.col("price_2_text"))})
    return hltv.conform_pairs(rows)


# -- sources and sinks ---------------------------------------------------------------

def read_snapshots(spark, tables_dir):
    """The captured egb pages, read with the declared schema."""
    return _t(spark, tables_dir).snapshots(feed="egb")


def extract_elements(spark, tables_dir):
    """Elements chosen by class or id from every page's markup, in document order."""
    selectors = [".standard-headline", ".result", ".provider-cell", ".table-bets",
                 "#betting__container", "#__nuxt"]
    return _extract_elements(_t(spark, tables_dir).snapshots(), selectors).drop("raw_text")


def load_odds_history(spark, tables_dir):
    """Rows of the historical football odds files with their prices."""
    return _load_odds_history(_t(spark, tables_dir).odds_csv_lines())


def append_odds(spark, tables_dir):
    """The odds history as stored after appending all odds as one batch."""
    target = fresh_dir(spark, "odds-history")
    ingest.append_odds(feeds.odds_history(_t(spark, tables_dir).snapshots()), target, 0)
    return ingest.read_history(spark, target)


def ingest_odds_history(spark, tables_dir):
    """The full batch ingest; returns the odds history it wrote."""
    t = _t(spark, tables_dir)
    target = fresh_dir(spark, "ingest")
    paths = ingest.ingest_odds_history(spark, t.snapshots(), t.elements(), target, "run-0")
    return ingest.read_history(spark, paths["odds"])


def ingest_report(spark, tables_dir):
    """Rows each capture contributes, and whether it gave none (dry run)."""
    t = _t(spark, tables_dir)
    return ingest.dry_run_report(t.snapshots(), t.elements())


def _stream_source(tables_dir: str) -> str:
    # The file stream source needs a folder or a glob; a one-character class
    # turns the single snapshots file into a glob that matches only itself.
    return table_path(tables_dir, "snapshots")[:-1] + "[t]"


def ingest_incremental_odds(spark, tables_dir):
    """The odds history written by streaming every capture once."""
    work = fresh_dir(spark, "stream-odds")
    incremental.ingest_incremental_odds(spark, _stream_source(tables_dir),
                                        f"{work}/out", f"{work}/checkpoint",
                                        base_path=tables_dir)
    return ingest.read_history(spark, f"{work}/out/odds")


def ingest_incremental_results(spark, tables_dir):
    """The results table after streaming every results capture into it."""
    t = _t(spark, tables_dir)
    work = fresh_dir(spark, "stream-results")
    incremental.ingest_incremental_results(
        spark, _stream_source(tables_dir), t.elements(), f"{work}/store",
        t.results_store(), f"{work}/checkpoint", base_path=tables_dir)
    return P.ResultsStore(spark, f"{work}/store").read().select(*RESULT_COLUMNS)


# -- results -------------------------------------------------------------------------

def fingerprint_rows(spark, tables_dir):
    """Every non-empty result item with the MD5 content key of its text."""
    return R.fingerprint_rows(_t(spark, tables_dir).elements())


def parse_results(spark, tables_dir):
    """Valid five-line result items split into teams, scores and labels."""
    return R.parse_results(_t(spark, tables_dir).elements())


def mean_heading_date(spark, tables_dir):
    """The estimated date of every results page: the mean of its headings."""
    return R.mean_heading_date(_t(spark, tables_dir).elements())


def resolve_match_time_heading(spark, tables_dir):
    """Every results heading with its date as midnight epoch seconds."""
    return R.heading_times(_t(spark, tables_dir).elements())


def attach_page_date(spark, tables_dir):
    """Parsed results with their page's estimated date."""
    els = _t(spark, tables_dir).elements()
    return R.attach_page_date(R.parse_results(els), R.mean_heading_date(els))


def match_results(spark, tables_dir):
    """Keyed, dated results from recorded elements, newest occurrence winning."""
    t = _t(spark, tables_dir)
    return P.match_results(t.elements(), t.snapshots())


def match_results_from_html(spark, tables_dir):
    """Keyed, dated results from results pages stored as markup."""
    return P.match_results_from_html(_t(spark, tables_dir).snapshots())


def _merged(spark, t: Tables, updates: DataFrame, name: str) -> DataFrame:
    store = P.ResultsStore(spark, fresh_dir(spark, name))
    store.merge(updates, initial=t.results_store())
    return store.read().select(*RESULT_COLUMNS)


def upsert_results(spark, tables_dir):
    """The stored results table after merging in all parsed results."""
    t = _t(spark, tables_dir)
    return _merged(spark, t, P.match_results(t.elements(), t.snapshots(), with_order=True),
                   "results-upsert")


def backfill_results(spark, tables_dir):
    """The stored results table after merging the archive range's pages."""
    t = _t(spark, tables_dir)
    return _merged(spark, t, P.backfill_updates(t.snapshots(), t.elements()), "results-backfill")


def backfill_results_from_html(spark, tables_dir):
    """As backfill_results, reading the archive pages' markup."""
    t = _t(spark, tables_dir)
    return _merged(spark, t, P.backfill_updates(t.snapshots(), t.elements(), from_html=True),
                   "results-backfill-html")


def backfill_missing_pages(spark, tables_dir):
    """Archive offsets of the backfill range that no capture covers."""
    return P.backfill_missing_pages(spark, _t(spark, tables_dir).snapshots())


def scheduled_results(spark, tables_dir):
    """The stored results table after merging the scheduled page's captures."""
    t = _t(spark, tables_dir)
    return _merged(spark, t, P.scheduled_updates(t.snapshots(), t.elements()),
                   "results-scheduled")


def results_rejects(spark, tables_dir):
    """Results pages without a date and result items that cannot be read."""
    t = _t(spark, tables_dir)
    return P.results_rejects(t.snapshots(), t.elements())


# -- studies of prices --------------------------------------------------------

def typed_side_markets(spark, tables_dir):
    """Side-market matches with numeric winner prices and an epoch match time."""
    return ggbet.typed_side_markets(_t(spark, tables_dir).snapshots())


def side_market_rejects(spark, tables_dir):
    """Side-market rows without two teams or a match time."""
    return ggbet.side_market_rejects(_t(spark, tables_dir).snapshots())


def closing_odds(spark, tables_dir):
    """First and last prices quoted for each match before it began."""
    return price_studies.closing_odds(
        price_studies.timed_quotes(_t(spark, tables_dir).snapshots()))


def best_prices(spark, tables_dir):
    """Best price on each side of every grid match, and who offers it."""
    return price_studies.best_prices(_t(spark, tables_dir).snapshots())


def odds_with_results(spark, tables_dir):
    """Every quote on a match with a known result, with its score."""
    quotes = price_studies.collected_quotes(_t(spark, tables_dir).snapshots())
    return price_studies.odds_with_results(quotes, upsert_results(spark, tables_dir))


def odds_with_form(spark, tables_dir):
    """Every quote with both teams' recent record as known at that moment."""
    return price_studies.odds_with_form(union_feeds(spark, tables_dir),
                                        upsert_results(spark, tables_dir))


def source_accuracy(spark, tables_dir):
    """Which sources' prices foretold winners best, each compared with the others."""
    return price_studies.source_accuracy(odds_with_results(spark, tables_dir))


def football_price_calibration(spark, tables_dir):
    """How often football prices of each size came true and what they paid."""
    return price_studies.football_price_calibration(_t(spark, tables_dir).odds_csv_lines())


def price_intervals(spark, tables_dir):
    """Spans of captures in which a source's prices for a match did not change."""
    return price_history.price_intervals(price_studies.collected_quotes(
        _t(spark, tables_dir).snapshots(), zero_seconds=True))


def best_price_over_time(spark, tables_dir):
    """The best open prices on each pair of teams at every moment, and who offered them."""
    return price_history.best_price_over_time(
        price_studies.collected_quotes(_t(spark, tables_dir).snapshots()))


def price_shocks(spark, tables_dir):
    """The days by which a team's chances, as priced, had lastingly risen or fallen."""
    return price_history.price_shocks(union_feeds(spark, tables_dir))


def fair_prices(spark, tables_dir):
    """Every quote with the chances behind its prices, freed of the bookmaker's margin."""
    return _fair_prices.fair_prices(union_feeds(spark, tables_dir))


def price_quantiles(spark, tables_dir):
    """How each source's prices are spread by month, from stored daily summaries."""
    path = fresh_dir(spark, "price-summaries")
    _fair_prices.add_price_summaries(union_feeds(spark, tables_dir), path)
    return _fair_prices.monthly_price_quantiles(spark, path)


def streamed_price_moves(spark, tables_dir):
    """Alerts on changed chances, from streaming every capture once."""
    work = fresh_dir(spark, "price-moves")
    price_moves.stream_price_moves(spark, _stream_source(tables_dir), f"{work}/out",
                                   f"{work}/checkpoint", base_path=tables_dir)
    return price_moves.read_price_moves(spark, f"{work}/out")


# -- teams --------------------------------------------------------------------

def canonical_teams(spark, tables_dir):
    """One name for each team across all odds feeds and the results."""
    return teams.canonical_teams(union_feeds(spark, tables_dir), upsert_results(spark, tables_dir))


def team_ratings(spark, tables_dir):
    """How strong each team is, judged by all known results and its opponents' strength."""
    return teams.team_ratings(upsert_results(spark, tables_dir))
