"""Column expressions for expected value, stake sizing and bet outcomes."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, try_divide, when

from fairline.functions.thresholds import above, at_least

HOME = "HOME"
AWAY = "AWAY"


def edge(p: Column, implied_p: Column) -> Column:
    """Return predicted minus implied probability, in percentage points. Vig is not removed."""
    return (p - implied_p) * 100


def expected_value(p: Column, price: Column, stake: float = 1.0) -> Column:
    return (p * price - 1) * stake


def worth_betting(ev: Column, threshold: Column | float) -> Column:
    """Check whether the EV per unit staked is positive and meets the threshold. Never null."""
    return coalesce(at_least(ev, threshold) & above(ev, 0.0), lit(False))


def kelly_stake_fraction(ev: Column, price: Column, fraction: Column | float) -> Column:
    """Return the fractional-Kelly stake for a positive-EV bet, as a share of the bankroll."""
    return try_divide(fraction * ev, price - 1)


def unit_profit(price: Column, y: Column) -> Column:
    """Return the profit per unit staked at ``price``; ``y`` is 1 for a win and 0 for a loss."""
    return y * price - 1


def recommend_side(ev_home: Column, ev_away: Column) -> Column:
    """Return the side with the higher positive EV (AWAY on a tie); null if neither is positive."""
    return when((ev_home > ev_away) & (ev_home > 0), HOME).when(ev_away > 0, AWAY)


def winner_by_score(home_score: Column, away_score: Column) -> Column:
    """Return the higher-scoring side (AWAY on a tie), or null if either score is missing."""
    return when(home_score > away_score, HOME).when(home_score <= away_score, AWAY)


def win_label(runner: Column, winner: Column) -> Column:
    """Return 1 if the runner is the winner, 0 if not, or null if the winner is unknown."""
    return (runner == winner).cast("int")


def margin_label(margin: Column) -> Column:
    """Return 1 if the margin is positive, 0 if not, or null if it is unknown."""
    return (margin > 0).cast("int")


def matchup_label(home: Column, away: Column) -> Column:
    return concat(home.cast("string"), lit(" vs "), away.cast("string"))
