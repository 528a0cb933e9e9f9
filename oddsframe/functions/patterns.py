"""Literal values that the page layouts define: markers, patterns and word lists.

Every value here is part of a feed's layout or of the historical parsing rules,
so changing one changes which rows a job emits.
"""

from __future__ import annotations

# A clock token such as 18:45 (also matches scores such as 1:0). Java regex;
# \z anchors at the very end, so a trailing carriage return does not match.
CLOCK = r"^\d{1,2}:\d{1,2}\z"

# A price or other plain decimal number, tested after all white space is removed.
# Words such as nan or Infinity, hex floats and Java suffixes (1f, 1.5d) do not match.
NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"

# Sentinel written for a missing price or time.
MISSING = -1

# egb: header lines before the first match, live-game marker, match record width.
EGB_HEADER_LINES = 6
EGB_LIVE = "Live!"
EGB_RECORD_WIDTH = 7

# ggbet: the menu ends at this line; markets and the boards they use.
GGBET_MENU_END = "RESULTS"
GGBET_OVER = "Over"
GGBET_UNDER = "Under"
GGBET_TOTAL = "Total"
GGBET_VERSUS = "X"
GGBET_WINNER = "WINNER"
GGBET_THREE_WAY = "1X2"
GGBET_TODAY = "TODAY"
GGBET_FIXED_YEAR = 2019

# ggbet: tokens that never name a tournament heading: page furniture and the
# numbers 0 to 99 (built below from the rule).
GGBET_HEADING_STOPWORDS = ["_", "LIVE", "", "-", "STREAM", "TODAY"] + [str(n) for n in range(100)]

# ggbet side markets: the notebook's shorter stop list.
SIDE_MARKET_STOPWORDS = ["_", "LIVE", "", "-"]

# rivalry: the title and footer lines around the matches, anchor, day labels.
RIVALRY_TITLE = "Counter Strike Betting - Bet on Counter Strike Matches"
RIVALRY_FOOTER = "CONNECT WITH US:"
RIVALRY_ANCHOR = "VS"
RIVALRY_TODAY = "Today"
RIVALRY_TOMORROW = "Tomorrow"
# Offsets from the anchor: time, tournament, format, team 1, price 1, price 2, team 2.
RIVALRY_OFFSETS = {"time": -5, "tournament": -4, "format": -3, "team_1": -2,
                   "odds_1": -1, "odds_2": 1, "team_2": 2}

# hltv bookmaker grid.
HLTV_SECTION_MARKER = '<div class="event-header'
HLTV_CELL_END = "/td>"
HLTV_CELL_MARKER = "odds betting-list-odds"
HLTV_PROVIDER_CLASS = "provider-cell"
HLTV_PRICE_PROVIDER = "betting-list-odds-provider"
HLTV_PROVIDER_PREFIX_LEN = 27
HLTV_TEAM_CLASS = "team-name"
HLTV_FORMAT_CLASS = "bet-best-of"
HLTV_HIDDEN = "hidden"
HLTV_NOT_FOUND = "Not Found"

# hltv results: element classes, the heading to skip, the prefix cut from
# headings ("Results for "), and the minimum heading length.
RESULTS_HEADLINE = "standard-headline"
RESULTS_ITEM = "result"
RESULTS_FEATURED = "Featured results"
RESULTS_HEADING_PREFIX_LEN = 12
RESULTS_HEADING_MIN_LEN = 8
RESULTS_SCHEDULED_OFFSET = 100
# The archive range the backfill walks: first offset, end (exclusive), step.
BACKFILL_START = 19300
BACKFILL_END = 48000
BACKFILL_STEP = 100

# English month names, January first.
MONTHS = ["January", "February", "March", "April", "May", "June", "July",
          "August", "September", "October", "November", "December"]

# Containers of the text feeds when only the page markup was captured.
TEXT_FEED_CONTAINERS = {"egb": ".table-bets", "ggbet": "#betting__container",
                        "rivalry": "#__nuxt"}
