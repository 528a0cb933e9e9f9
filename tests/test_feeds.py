"""The four odds feeds on small hand-made pages, with expected rows traced by hand.

All page contents here are made up for the tests.
"""

from __future__ import annotations

from pagetext import page

from oddsframe.functions.patterns import HLTV_SECTION_MARKER
from oddsframe.plans import egb, ggbet, hltv, rivalry

COLS = ["team_1", "team_2", "team_1_winner_odds", "team_2_winner_odds", "draw_odds",
        "bet_type", "scrape_time", "match_time", "tournament_name", "source"]

EGB = page("""h1|h2|h3|h4|h5|h6
14.08|18:45|Spring Cup|Alpha|1.50|Bravo|2.60
Live!|Spring Cup|Charlie|1.10|Delta|6.00
15.08|9:00|Open League|Echo|-|Foxtrot|1.90
29.02|10:00|Open League|Golf|2.00|Hotel|1.80
16.08|10:00|Open League|India|1.40|Juliet|2.90""")

GGBET = page("""MENU|RESULTS
11:00|AUG 15|Lost|X|Orphan|1.20|4.00|Total|Over|Under|2.5|1.90|1.90
Spring Cup|18:00|AUG 15|Alpha|X|Bravo|WINNER|1.50|2.60|Total|Over|Under|2.5|1.80|2.00
STREAM|20:00|TODAY|Charlie|X|Delta|1.10|6.00|Total|Over|Under|2.5|1.70|2.10
Open League|20:30|AUG 15|Echo|X|Foxtrot|1|X|2|2.10|3.30|3.90|Total|Over|Under|2.5|1.85|1.95
10:00|AUG 16|Golf|X|Hotel|2.00|-|3.10|Total|Over|Under|2.5|1.90|1.90""")

RIVALRY = page("""Menu|Counter Strike Betting - Bet on Counter Strike Matches
Today|18:45 UTC|Spring Cup|BO3|Alpha|1.50|VS|2.60|Bravo
Tomorrow|09:00 UTC|Open League|BO1|Charlie|1.10|VS|6.00|Delta
August 16th, 2019|10:00 UTC|Open League|BO1|Echo|2.00|VS|1.80|Foxtrot
LIVE|Open League|BO1|Golf|1.30|VS|3.40|Hotel
CONNECT WITH US:|footer""")

GRID = """<table><tr>
<td class="provider-cell betting-list-acme"></td>
<td class="provider-cell betting-list-ghost hidden"></td>
<td class="provider-cell betting-list-zeta"></td>
</tr></table>
<div class="event-header"><a>Spring Cup</a></div>
<table>
<tr><td><div class="bet-best-of">BO3</div><div class="team-name">Alpha</div></td>
<td class="odds betting-list-odds betting-list-odds-provider-acme">1.50</td>
<td class="odds betting-list-odds betting-list-odds-provider-ghost hidden">9.99</td>
<td class="odds betting-list-odds betting-list-odds-provider-zeta">1.55</td></tr>
<tr><td><div class="team-name">Bravo</div></td>
<td class="odds betting-list-odds betting-list-odds-provider-acme">2.60</td>
<td class="odds betting-list-odds betting-list-odds-provider-ghost hidden">9.99</td>
<td class="odds betting-list-odds betting-list-odds-provider-zeta"></td></tr>
</table>"""

SCRAPE = 1565784037


def rows(df):
    return sorted(tuple(r) for r in df.select(*COLS).collect())


def test_egb_rows(snapshot):
    got = rows(egb.egb_odds(snapshot([(1, "egb", EGB, None)])))
    assert got == sorted([
        ("Alpha", "Bravo", 1.5, 2.6, -1.0, "winner", SCRAPE, 1565808300, "Spring Cup", "egb"),
        ("Echo", "Foxtrot", -1.0, 1.9, -1.0, "winner", SCRAPE, 1565859600, "Open League", "egb"),
        ("Golf", "Hotel", 2.0, 1.8, -1.0, "winner", SCRAPE, -1, "Open League", "egb"),
    ])


def test_egb_keep_last_recovers_final_match(snapshot):
    got = rows(egb.egb_odds(snapshot([(1, "egb", EGB, None)]), keep_last=True))
    assert ("India", "Juliet", 1.4, 2.9, -1.0, "winner", SCRAPE, 1565949600, "Open League",
            "egb") in got
    assert len(got) == 4


def test_egb_short_page_is_rejected_not_emitted(snapshot):
    snaps = snapshot([(1, "egb", "a|b|c", None), (2, "egb", EGB, None)])
    assert egb.egb_odds(snaps).where("snapshot_id = 1").count() == 0
    rej = egb.egb_rejects(snaps).collect()
    assert [r.snapshot_id for r in rej] == [1]


def test_egb_nearest_year_moves_january_forward(snapshot):
    import datetime as dt
    text = page("h|h|h|h|h|h\n03.01|10:00|Cup|A|1.5|B|2.5\n04.01|10:00|Cup|C|1.5|D|2.5")
    december = dt.datetime(2019, 12, 30, 8, 0, 0, tzinfo=dt.timezone.utc)
    snaps = snapshot([(1, "egb", text, None)], captured=december)
    capture = egb.egb_odds(snaps).first().match_time
    nearest = egb.egb_odds(snaps, year="nearest").first().match_time
    assert capture == 1546509600  # 2019-01-03 10:00 UTC
    assert nearest == 1578045600  # 2020-01-03 10:00 UTC


def test_ggbet_rows(snapshot):
    got = rows(ggbet.ggbet_odds(snapshot([(1, "ggbet", GGBET, None)])))
    assert got == sorted([
        ("Alpha", "Bravo", 1.5, 2.6, -1.0, "winner", SCRAPE, 1565892000, "Spring Cup", "ggbet"),
        ("Charlie", "Delta", 1.1, 6.0, -1.0, "winner", SCRAPE, -1, "Spring Cup", "ggbet"),
        ("Echo", "Foxtrot", 2.1, 3.3, 3.9, "three-way", SCRAPE, 1565901000, "Open League",
         "ggbet"),
        ("Golf", "Hotel", -1.0, -1.0, -1.0, "three-way", SCRAPE, 1565949600, "Open League",
         "ggbet"),
    ])


def test_ggbet_draw_second_reorders_three_way_prices(snapshot):
    got = ggbet.ggbet_odds(snapshot([(1, "ggbet", GGBET, None)]), draw_second=True)
    echo = got.where("team_1 = 'Echo'").first()
    assert (echo.team_1_winner_odds, echo.draw_odds, echo.team_2_winner_odds) == (2.1, 3.3, 3.9)


def test_ggbet_record_without_x_is_rejected(snapshot):
    text = page("RESULTS\nCup|18:00|AUG 15|Alpha|Bravo|WINNER|1.50|2.60|Total|Over|Under|2.5|1|2")
    snaps = snapshot([(1, "ggbet", text, None)])
    assert ggbet.ggbet_odds(snaps).count() == 0
    assert [r.reason for r in ggbet.ggbet_rejects(snaps).collect()] == ["record without X"]


def test_side_markets(snapshot):
    text = page("""RESULTS
Spring Cup|18:00|AUG 15|Alpha|X|Bravo|WINNER|1.50|2.60
HANDICAP|-1.5|2.40|+1.5|1.55|MAPS|Total|Over|Under|2.5|1.80|2.00""")
    got = ggbet.side_markets(snapshot([(1, "ggbet", text, None)])).collect()
    assert len(got) == 1
    r = got[0]
    assert r.contestants == ["Alpha", "X", "Bravo"]
    assert r.winner_odds == ["1.50", "2.60"]
    assert (r.handicap_type, r.handicap_odds) == ("HANDICAP", ["-1.5", "2.40", "+1.5", "1.55"])
    assert (r.map_type, r.map_total, r.map_over_odds, r.map_under_odds) == \
        ("MAPS", "2.5", "1.80", "2.00")
    assert r.tournament_name == "Spring Cup"


def test_side_markets_with_numbers_and_match_times(snapshot):
    text = page("""RESULTS
Spring Cup|18:00|AUG 15|Alpha|X|Bravo|WINNER|1.50|n/a
HANDICAP|-1.5|2.40|+1.5|1.55|MAPS|Total|Over|Under|2.5|1.80|2.00""")
    pages = snapshot([(1, "ggbet", text, None), (2, "ggbet", text.replace("AUG 15", "FEB 29"), None)])
    assert [tuple(r) for r in ggbet.typed_side_markets(pages).collect()] == [
        (1, "Spring Cup", "Alpha", "Bravo", 1.5, None, 1565892000)]
    rejected, = ggbet.side_market_rejects(pages).collect()
    assert (rejected.snapshot_id, rejected.reason) == (2, "no match time") and "FEB 29" in rejected.raw


def test_rivalry_rows(snapshot):
    got = rows(rivalry.rivalry_odds(snapshot([(1, "rivalry", RIVALRY, None)])))
    assert got == sorted([
        ("Alpha", "Bravo", 1.5, 2.6, -1.0, "winner", SCRAPE, 1565808337, "Spring Cup", "rivalry"),
        ("Charlie", "Delta", 1.1, 6.0, -1.0, "winner", SCRAPE, 1565859637, "Open League",
         "rivalry"),
        ("Echo", "Foxtrot", 2.0, 1.8, -1.0, "winner", SCRAPE, 1565863237, "Open League",
         "rivalry"),
        ("Golf", "Hotel", 1.3, 3.4, -1.0, "winner", SCRAPE, -1, "Open League", "rivalry"),
    ])


def test_rivalry_options(snapshot):
    snaps = snapshot([(1, "rivalry", RIVALRY, None)])
    got = {r.team_1: r.match_time
           for r in rivalry.rivalry_odds(snaps, absolute_dates=True, zero_seconds=True).collect()}
    assert got == {"Alpha": 1565808300, "Charlie": 1565859600, "Echo": 1565949600, "Golf": -1}


def test_rivalry_missing_marker_and_early_vs_are_rejected(snapshot):
    early = page("""Counter Strike Betting - Bet on Counter Strike Matches
x|18:45 UTC|Cup|BO3|A|1.50|VS|2.60|B
CONNECT WITH US:""")
    snaps = snapshot([(1, "rivalry", "no markers here", None), (2, "rivalry", early, None)])
    assert rivalry.rivalry_odds(snaps).count() == 0
    reasons = sorted(r.reason for r in rivalry.rivalry_rejects(snaps).collect())
    assert reasons == ["VS before any day label", "page without title or footer line"]


def test_hltv_rows(snapshot):
    got = rows(hltv.hltv_odds(snapshot([(1, "hltv", None, GRID)])))
    assert got == sorted([
        ("Alpha", "Bravo", 1.5, 2.6, -1.0, "BO3", SCRAPE, -1, "Spring Cup", "acme (hltv)"),
        ("Alpha", "Bravo", 1.55, -1.0, -1.0, "BO3", SCRAPE, -1, "Spring Cup", "zeta (hltv)"),
    ])


def test_hltv_unpaired_section_is_rejected(snapshot):
    broken = GRID.replace(
        '<td class="odds betting-list-odds betting-list-odds-provider-zeta"></td></tr>', "</tr>")
    snaps = snapshot([(1, "hltv", None, broken)])
    assert hltv.hltv_odds(snaps).count() == 0
    assert [r.reason for r in hltv.hltv_rejects(snaps).collect()] == ["unpaired cell"]


def test_one_broken_page_leaves_the_others(snapshot):
    good = snapshot([(1, "egb", EGB, None)])
    mixed = snapshot([(1, "egb", EGB, None), (2, "egb", "only|three|lines", None),
                      (3, "egb", None, None)])
    assert rows(egb.egb_odds(good)) == rows(egb.egb_odds(mixed))


def test_a_grid_without_visible_bookmakers_is_rejected_in_detail(snapshot):
    """A made-up page whose only bookmaker column is hidden."""
    page = ('<table><td class="provider-cell hidden">x</td>'
            + HLTV_SECTION_MARKER + '"><a>Cup</a><div class="team-name">A</div></table>')
    pages = snapshot([(1, "hltv", None, page)])
    row, = hltv.hltv_rejects_detail(pages).collect()
    assert (row["section_no"], row["n_providers"], row["visible_cells"]) == (1, 0, 0)
    assert row["reason"] == "no visible bookmaker" and hltv.hltv_rejects(pages).count() == 1
