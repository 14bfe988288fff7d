"""Conversions between probabilities and log-odds, and per-row loss functions."""

from pyspark.sql import Column
from pyspark.sql.functions import exp, log, when

MACHINE_EPSILON = 2.0**-52


def clip_probability(p: Column) -> Column:
    """Clip a probability to [eps, 1 - eps] so that its logarithm is finite. Preserves nulls."""
    low, high = MACHINE_EPSILON, 1 - MACHINE_EPSILON
    return when(p < low, low).when(p > high, high).otherwise(p)


def sigmoid(x: Column) -> Column:
    return 1 / (1 + exp(-x))


def log_odds(p: Column) -> Column:
    return log(clip_probability(p) / (1 - clip_probability(p)))


def squared_error(p: Column, y: Column) -> Column:
    """Return the per-row squared error, whose mean is the Brier score."""
    return (p - y) * (p - y)


def cross_entropy(p: Column, y: Column) -> Column:
    """Return the per-row binary cross-entropy, whose mean is the log loss."""
    return -(y * log(clip_probability(p)) + (1 - y) * log(1 - clip_probability(p)))
