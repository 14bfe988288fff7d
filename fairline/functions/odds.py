"""Conversions between American odds, decimal prices and probabilities.

A decimal price is the payout per unit staked, stake included. American odds of +150 win 150 on a
stake of 100, and odds of -200 need a stake of 200 to win 100. Vig is the amount by which the
sum of both sides' implied probabilities exceeds 1.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, lit, try_divide, when

from fairline.functions.cleaning import finite
from fairline.functions.probability import sigmoid
from fairline.functions.thresholds import at_least

POINTS_PER_LOG_ODDS = 10.0


def american_to_decimal(odds: Column) -> Column:
    return 1 + when(odds >= 0, odds / 100).otherwise(try_divide(lit(-100), odds))


def american_to_probability(odds: Column) -> Column:
    """Convert American odds to an implied probability (stake / payout). Odds of 0 return 0."""
    stake = when(odds > 0, lit(100)).otherwise(F.abs(odds))
    return stake / (F.abs(odds) + 100)


def implied_probability(price: Column) -> Column:
    """Return the break-even probability of a decimal price; null unless the price is positive."""
    return 1 / when(price > 0, price)


def fair_price(p: Column) -> Column:
    """Return the break-even decimal price, or null if it is not finite."""
    return finite(try_divide(lit(1.0), p))


def fair_moneyline(p: Column) -> Column:
    """Return the break-even American odds, rounded to a whole number; null unless 0 < p < 1.

    Uses half-even rounding. Values are first rounded to six decimals so that floating-point error
    does not hide an exact tie.
    """
    favourite_odds = try_divide(-100 * p, 1 - p)
    underdog_odds = try_divide(100 * (1 - p), p)
    moneyline = when(at_least(p, 0.5), favourite_odds).otherwise(underdog_odds)
    return when((p > 0) & (p < 1), bround(F.round(moneyline, 6)))


def vig_spread(home_p: Column, away_p: Column) -> Column:
    return home_p + away_p - 1


def home_away_ratio(home_p: Column, away_p: Column) -> Column:
    """Return the home-to-away probability ratio minus 1, which is 0 for an even game."""
    return try_divide(home_p, away_p) - 1


def no_vig_probability(side_p: Column, opponent_p: Column) -> Column:
    """Normalise one side's implied probability so that both sides sum to 1."""
    return try_divide(side_p, side_p + opponent_p)


def margin_probability(margin: Column, scale: float = POINTS_PER_LOG_ODDS) -> Column:
    """Convert a point margin to a win probability using a sigmoid, without a fitted model."""
    return sigmoid(margin / scale)
