"""Betting-market analytics on Spark: calibrated probabilities and backtests from odds data."""

__version__ = "0.1.0"
