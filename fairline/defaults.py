"""Default job settings. Each can be overridden through job arguments."""

BASKETBALL = "HOOP"
FOOTBALL = "GRID"

# Sportsbooks whose live quotes are retained, in priority order.
LIVE_BOOKS = ("dunlark", "fenwyx")
# Sportsbooks at which a backtest may place bets.
BACKTEST_BOOKS = ("pelvane", "dunlark")

CURRENT_SEASON = "2024-25"
SEASON_TYPE = "Regular Season"
MIN_SEASON_ID = 22020

DECISION_OFFSET_MIN = 30
MAX_VIG = 0.3
IDLE_SECONDS = 120

EV_THRESHOLD = 0.01
KELLY_FRACTION = 0.25
START_BANKROLL = 1000.0

FLAT_STAKE = 100.0
BOARD_SIZE = 10
BOARD_REFRESH_INTERVAL = "15 minutes"

SEED = 42
