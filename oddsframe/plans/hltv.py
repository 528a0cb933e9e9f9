"""hltv: a bookmaker grid to odds, one row per match and visible bookmaker."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsframe.functions.arrays import explode_rows
from oddsframe.functions.prices import price_or_missing
from oddsframe.operators import grid
from oddsframe.operators.conform import conform_odds


def hltv_pages(snapshots: DataFrame) -> DataFrame:
    """Grid pages with markup."""
    return (snapshots.where((F.col("feed") == "hltv") & F.col("html").isNotNull())
            .select("snapshot_id", "feed", "captured_at", "html"))


def provider_counts(snapshots: DataFrame) -> DataFrame:
    """``snapshot_id, n_providers, providers`` of every grid page."""
    return grid.count_providers(hltv_pages(snapshots)).select(
        "snapshot_id", "n_providers", "providers")


def sections(snapshots: DataFrame) -> DataFrame:
    """Every section of every grid page, read, labelled and paired.

    The page's provider count travels with its sections, so nothing shuffles.
    """
    return grid.label_and_pair(grid.read_sections(hltv_pages(snapshots)))


def split_sections(snapshots: DataFrame) -> DataFrame:
    """``snapshot_id, section_no, tournament_name, teams, formats`` per section."""
    read = grid.read_sections(hltv_pages(snapshots))
    return read.select(F.col("snapshot_id").cast("long"), F.col("section_no").cast("int"),
                       "tournament_name", "teams", "formats")


def price_cells(snapshots: DataFrame) -> DataFrame:
    """Visible price cells: ``snapshot_id, section_no, cell_no, bookmaker, price_text``."""
    rows = explode_rows(sections(snapshots), "visible", "c", "snapshot_id", "section_no")
    return rows.select(F.col("snapshot_id").cast("long"), F.col("section_no").cast("int"),
                       F.col("c.cell_no").cast("int").alias("cell_no"), "c.bookmaker",
                       "c.price_text")


def labelled_cells(snapshots: DataFrame) -> DataFrame:
    """Price cells of readable-by-label sections, with their team and format."""
    secs = sections(snapshots).where(
        F.col("problem").isNull() | (F.col("problem") == "unpaired cell"))
    rows = explode_rows(secs, "visible", "c", "snapshot_id", "section_no")
    return rows.select(F.col("snapshot_id").cast("long"), F.col("section_no").cast("int"),
                       F.col("c.cell_no").cast("int").alias("cell_no"), "c.bookmaker",
                       "c.price_text", "c.team", "c.format")


def paired_rows(snapshots: DataFrame, secs: DataFrame | None = None) -> DataFrame:
    """One row per match and bookmaker of every readable section.

    ``secs`` are the pages' judged sections (see ``sections``) if already computed.
    """
    secs = (sections(snapshots) if secs is None else secs).where(F.col("problem").isNull())
    rows = explode_rows(secs, "pairs", "p", "snapshot_id", "feed", "captured_at", "section_no",
                        "tournament_name")
    return rows.select("snapshot_id", "feed", "captured_at", "section_no", "tournament_name",
                       "p.*")


def pair_sides(snapshots: DataFrame) -> DataFrame:
    """``snapshot_id, section_no, cell_no, team_1, team_2, bookmaker, format, price_1, price_2``."""
    rows = paired_rows(snapshots)
    return rows.select(F.col("snapshot_id").cast("long"), F.col("section_no").cast("int"),
                       F.col("cell_no").cast("int"), "team_1", "team_2", "bookmaker", "format",
                       price_or_missing(F.col("price_1_text")).alias("price_1"),
                       price_or_missing(F.col("price_2_text")).alias("price_2"))


def conform_pairs(pairs: DataFrame) -> DataFrame:
    """Paired grid rows (with capture time and tournament) as odds rows."""
    return conform_odds(pairs, team_1=F.col("team_1"), team_2=F.col("team_2"),
                        odds_1=F.col("price_1"), odds_2=F.col("price_2"),
                        bet_type=F.col("format"), tournament=F.col("tournament_name"),
                        source=F.concat(F.col("bookmaker"), F.lit(" (hltv)")))


def hltv_odds(snapshots: DataFrame) -> DataFrame:
    """Odds per match and visible bookmaker from grid pages."""
    return odds_of_sections(sections(snapshots))


def odds_of_sections(secs: DataFrame) -> DataFrame:
    """Odds rows of already judged grid sections (see ``sections``)."""
    rows = paired_rows(None, secs)
    rows = rows.withColumns({"price_1": price_or_missing(F.col("price_1_text")),
                             "price_2": price_or_missing(F.col("price_2_text"))})
    return conform_pairs(rows)


def hltv_rejects_detail(snapshots: DataFrame) -> DataFrame:
    """Every rejected section with what was read of it: its teams, formats and number of
    visible cells tell a changed page layout from a capture that broke off."""
    return (sections(snapshots).where(F.col("problem").isNotNull())
            .select(F.col("snapshot_id").cast("long"), F.col("section_no").cast("int"),
                    "teams", "formats", F.size("visible").cast("long").alias("visible_cells"),
                    F.col("n_providers").cast("long"), F.col("problem").alias("reason")))


def hltv_rejects(snapshots: DataFrame, secs: DataFrame | None = None) -> DataFrame:
    """Sections that cannot be read: no visible bookmaker, too few teams or formats,
    or an unpaired cell. ``raw`` is the section's text as the page shows it.
    ``secs`` are the judged sections if already computed."""
    secs = (sections(snapshots) if secs is None else secs).where(F.col("problem").isNotNull())
    return secs.select(F.col("snapshot_id").cast("long"), "feed",
                       F.col("section_no").cast("int").alias("pos"),
                       F.col("problem").alias("reason"),
                       F.col("section_text").alias("raw"))
