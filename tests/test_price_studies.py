"""Studies of prices on small tables. Matches, prices and pages are made up for the tests."""

from __future__ import annotations

import math
import random

import pytest

from oddsframe.plans import price_studies as S
from oddsframe.schemas import ODDS_CSV_LINES, RESULTS

QUOTES = ("snapshot_id long, team_1 string, team_2 string, team_1_winner_odds double, "
          "team_2_winner_odds double, draw_odds double, bet_type string, scrape_time long, "
          "match_time long, tournament_name string, source string")
DAY = 86400


def quote(sid, scraped, match=1000, one=1.5, two=2.5, teams=("Alpha", "Bravo"), cup="Cup"):
    return (sid, *teams, one, two, -1.0, "winner", scraped, match, cup, "egb")


def test_first_and_last_quote_before_the_match(spark):
    rows = [quote(1, 100), quote(2, 100, one=1.4), quote(3, 900, one=1.8), quote(4, 900, one=1.7),
            quote(5, 500, two=-1.0), quote(6, 1001), quote(7, 100, match=-1), quote(8, 1000, match=1000, cup=None)]
    found = {r.tournament_name: r for r in S.closing_odds(spark.createDataFrame(rows, QUOTES)).collect()}
    cup = found["Cup"]
    assert (cup.captures, cup.opening_time, cup.opening_team_1_odds) == (2, 100, 1.4)
    assert (cup.closing_time, cup.closing_team_1_odds, cup.closing_draw_odds) == (900, 1.7, -1.0)
    assert found[None].opening_time == found[None].closing_time == 1000 and len(found) == 2


def test_quotes_meet_the_nearest_result_as_in_a_plain_search(spark):
    draw = random.Random(4)
    teams = ["Alpha", " alpha", "BRAVO ", "bravo", "Charlie", None]
    results = [(f"{i:02}", *(draw.choice(teams[:-1]) for _ in range(2)), i, 100 + i, "Cup", "bo1",
                draw.choice([-1, *range(0, 40 * DAY, DAY // 2)])) for i in range(80)]
    quotes = [quote(i, draw.randrange(40) * DAY, draw.choice([-1, draw.randrange(80) * DAY // 2]),
                    teams=[draw.choice(teams) for _ in range(2)]) for i in range(150)]
    quotes += quotes[:5]

    def plain(name):
        return name and name.strip().lower()

    expected = []
    for q in quotes:
        ours, at = [plain(q[1]), plain(q[2])], q[8] if q[8] != -1 else q[7]
        fits = [(abs(r[7] - at), -r[7], r[0], r) for r in results
                if r[7] != -1 and None not in ours and sorted(ours) == sorted([plain(r[1]), plain(r[2])])
                and abs(r[7] - at) <= 3 * DAY]
        if fits:
            r = min(fits)[3]
            scores = (r[3], r[4]) if ours == [plain(r[1]), plain(r[2])] else (r[4], r[3])
            expected.append((*q, r[0], *scores, r[7]))
    found = S.odds_with_results(spark.createDataFrame(quotes, QUOTES),
                                spark.createDataFrame(results, RESULTS))
    assert len(expected) > 50
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))


def test_football_prices_against_outcomes(spark):
    def line(result, *prices):
        cells = ["01/02/2019", "7", "2019"] + [""] * 29
        cells[8], cells[9], cells[12], cells[23:26] = "Home", "Away", result, prices
        return ",".join(cells)
    bodies = [line("H", "2.0", "4.0", "4.0"), line("H", "2.0", "4.0", "4.0"), line("A", "2.5", "5", "4.5"),
              line("D", "1.0", "5", "4.5"), line("", "2", "5", "4.5"), line("H", "2", "-", "4.5")]
    rows = [("f.csv", n, text) for n, text in enumerate(["h", "s", "s", *bodies])]
    found = {(r.outcome, r.price_band): r for r in S.football_price_calibration(
        spark.createDataFrame(rows, ODDS_CSV_LINES)).collect()}
    home, away = found["home", 2], found["away", 4]
    assert (home.bookmaker, home.bets, home.won, home.return_rate) == ("pinnacle", 2, 1, 1.0)
    assert (away.bets, away.won, away.return_rate) == (2, 1, 2.25)
    assert home.implied_wins == pytest.approx(0.5 + 0.4 / (0.4 + 0.2 + 1 / 4.5))
    assert sorted(found) == [("away", 4), ("draw", 4), ("draw", 5), ("home", 2)]


def test_best_prices_of_a_grid(spark, monkeypatch):
    """Two matches by three bookmakers, given as an already read section."""
    prices = {("a", 0): ("1.5", "2.6"), ("b", 0): ("1.6", "-"), ("c", 0): ("1.6", "2.5"),
              ("a", 1): ("-", "1.2"), ("b", 1): ("1", "1.3"), ("c", 1): ("", "1.3")}
    pairs = [(6 * match + "abc".index(who), f"x{match}", f"y{match}", who, "BO3", *both)
             for (who, match), both in prices.items()]
    section = spark.createDataFrame(
        [(1, 1, 3, None, pairs)],
        "snapshot_id long, section_no int, n_providers long, problem string, pairs array<struct<"
        "cell_no: int, team_1: string, team_2: string, bookmaker: string, format: string, "
        "price_1_text: string, price_2_text: string>>")
    monkeypatch.setattr(S.hltv, "sections", lambda snapshots: snapshots)
    first, second = sorted(S.best_prices(section).collect())
    assert (first.best_1, first.bookmakers_1, first.best_2, first.bookmakers_2) == (1.6, ["b", "c"], 2.6, ["a"])
    assert first.book_sum == pytest.approx(1 / 1.6 + 1 / 2.6) and first.team_1 == "x0"
    assert (second.match_no, second.best_1, second.bookmakers_1, second.book_sum) == (1, None, [], None)
    assert second.bookmakers_2 == ["b", "c"]


def test_form_counts_results_known_at_the_quote(spark):
    draw = random.Random(8)
    teams = ["Alpha", " alpha", "BRAVO ", "bravo", "Charlie", None]
    results = [(f"{i:03}", draw.choice(teams[:-1]), draw.choice(teams[:-1]), draw.randrange(3),
                draw.randrange(3), "Cup", "bo1", draw.choice([-1, *range(0, 200 * DAY, DAY)]))
               for i in range(300)]
    quotes = [quote(i, draw.randrange(230) * DAY, teams=[draw.choice(teams) for _ in range(2)])
              for i in range(100)]
    quotes += quotes[:5]

    def record(name, scraped):
        name = name and name.strip().lower()
        found = []
        for _, one, two, a, b, _, _, time in results:
            sides = (one.strip().lower(), two.strip().lower())
            if (time != -1 and sides[0] != sides[1] and name in sides
                    and scraped - 90 * DAY <= time <= scraped - 3 * DAY):
                found.append(a > b if name == sides[0] else b > a)
        return len(found), sum(found)

    want = [(*q, *record(q[1], q[7]), *record(q[2], q[7])) for q in quotes]
    found = S.odds_with_form(spark.createDataFrame(quotes, QUOTES), spark.createDataFrame(results, RESULTS))
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, want))


def test_sources_are_judged_on_the_same_matches(spark):
    def priced(source, key, one, two, a=2, b=1, scraped=10, match=1000):
        return (*quote(1, scraped, match, one, two)[:-1], source, key, a, b, match)

    rows = [priced("x", "m1", 1.5, 3.0), priced("x", "m1", 2.0, 2.0), priced("y", "m1", 3.0, 1.5),
            priced("x", "m2", 1.25, 5.0, a=0), priced("z", "m3", 2.0, 3.0), priced("z", "m3", 0.5, 3.0),
            priced("z", "m4", 2.0, 3.0, a=1), priced("z", "m5", 2.0, 3.0, scraped=1001)]
    frame = spark.createDataFrame(
        rows, QUOTES + ", hash_id string, team_1_score int, team_2_score int, result_time long")
    found = {r.source: (r.matches, r.log_loss, r.peer_log_loss) for r in S.source_accuracy(frame).collect()}
    x1, y1, x2, z3 = (-math.log(c) for c in ((2 / 3 + 1 / 2) / 2, 1 / 3, 1 / 5, 3 / 5))
    assert found == {"x": (2, pytest.approx((x1 + x2) / 2), pytest.approx(((x1 + y1) / 2 + x2) / 2)),
                     "y": (1, pytest.approx(y1), pytest.approx((x1 + y1) / 2)),
                     "z": (1, pytest.approx(z3), pytest.approx(z3))}
