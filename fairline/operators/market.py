"""Market aggregations across books: consensus, fair lines and model features."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, lit, when

from fairline import defaults
from fairline.functions import odds
from fairline.functions.betting import AWAY, HOME, margin_label
from fairline.functions.thresholds import at_most, below
from fairline.operators.games import with_minutes_to_start
from fairline.operators.history import TEAM_PAIR, filter_played_games
from fairline.operators.keyed import GAME_KEY, RUNNER_KEY, repartition_by_input_size
from fairline.operators.ticks import usable_ticks

SNAPSHOT_KEY = (*GAME_KEY, "ts_utc")
MARKET_INPUTS = ("imp_prob_mean", "vig_spread", "home_away_ratio")
SNAPSHOT_VALUES = (
    "imp_prob_mean",
    "imp_prob_vigadj",
    "vig_spread",
    "home_away_ratio",
    "mins_to_start",
)


def consensus_aggregates() -> list[Column]:
    """Return aggregate expressions over a runner's ticks, using only positive prices.

    The consensus is the mean of the implied probabilities, not the probability of the mean price.
    """
    price = when(col("price_decimal") > 0, col("price_decimal"))
    return [
        count(price).alias("n_ticks"),
        avg(1 / price).alias("imp_prob_mean"),
        F.max(price).alias("price_best"),
    ]


def market_consensus(ticks: DataFrame) -> DataFrame:
    """Compute each runner's mean implied probability and best price across all books and times."""
    return _filter_priced_ticks(ticks).groupBy(*RUNNER_KEY).agg(*consensus_aggregates())


def pivot_market(ticks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pivot ticks to one row per two-way market, with each side's consensus and best price.

    The output columns are ``home_p``, ``away_p``, ``home_best`` and ``away_best``. A single
    conditional aggregation avoids a self-join. One-sided markets are dropped.
    """
    aggs = []
    for side, runner in (("home", HOME), ("away", AWAY)):
        price = when(col("runner") == runner, col("price_decimal"))
        aggs += [avg(1 / price).alias(f"{side}_p"), F.max(price).alias(f"{side}_best")]
    return (
        _filter_priced_ticks(ticks)
        .groupBy(*keys)
        .agg(*aggs)
        .dropna(subset=["home_p", "away_p"])
    )


def unpivot_market(
    markets: DataFrame, extra_columns: Mapping[str, tuple[Column, Column]] | None = None
) -> DataFrame:
    """Unpivot each two-way market into a HOME row and an AWAY row with market features.

    ``vig_spread`` and ``home_away_ratio`` are market-level features, identical on both rows.
    ``extra_columns`` maps additional column names to their (HOME, AWAY) expressions.
    """
    home_p, away_p = col("home_p"), col("away_p")
    side_columns = {
        "imp_prob_mean": (home_p, away_p),
        "imp_prob_vigadj": (
            odds.no_vig_probability(home_p, away_p),
            odds.no_vig_probability(away_p, home_p),
        ),
        "price_best": (col("home_best"), col("away_best")),
        **(extra_columns or {}),
    }
    is_home = col("runner") == HOME
    return markets.withColumn("runner", explode(lit([HOME, AWAY]))).withColumns(
        {
            name: when(is_home, home).otherwise(away)
            for name, (home, away) in side_columns.items()
        }
        | {
            "vig_spread": odds.vig_spread(home_p, away_p),
            "home_away_ratio": odds.home_away_ratio(home_p, away_p),
        }
    )


def filter_valid_features(
    features: DataFrame, max_vig: float = defaults.MAX_VIG
) -> DataFrame:
    """Drop rows whose features imply an invalid quote. Negative vig is legitimate and is kept."""
    p = col("imp_prob_mean")
    return features.filter(
        (p > 0) & at_most(p, 1.0) & below(col("vig_spread"), max_vig)
    )


def fair_lines(ticks: DataFrame) -> DataFrame:
    """Compute each runner's no-vig consensus as a probability, decimal price and moneyline."""
    p = col("imp_prob_vigadj")
    return unpivot_market(pivot_market(ticks, GAME_KEY)).select(
        *RUNNER_KEY,
        p.alias("p"),
        when(p < 1, odds.fair_price(p)).alias("fair_price"),
        odds.fair_moneyline(p).alias("fair_moneyline"),
    )


def pregame_features(
    ticks: DataFrame, history: DataFrame, max_vig: float = defaults.MAX_VIG
) -> DataFrame:
    """Build one league's training table: one row per played game and runner, labelled by margin.

    ``margin``, ``fg_diff`` and ``label`` are outcomes from the runner's perspective.
    """
    games = filter_played_games(history).select(
        "game_id", *TEAM_PAIR, "margin", "fg_diff"
    )
    margin = col("margin")
    fg_diff = col("fg_diff")
    outcomes = {
        "margin": (margin, 0 - margin),
        "fg_diff": (fg_diff, 0 - fg_diff),
        "label": (margin_label(margin), 1 - margin_label(margin)),
    }
    features = unpivot_market(
        pivot_market(ticks, ["game_id"]).join(games, "game_id"), outcomes
    )
    return filter_valid_features(features, max_vig).select(
        "game_id", "runner", *TEAM_PAIR, *MARKET_INPUTS, *outcomes
    )


def compute_snapshot_features(
    ticks: DataFrame, schedule: DataFrame, max_vig: float = defaults.MAX_VIG
) -> DataFrame:
    """Compute market features per runner at each timestamp where both sides of a game were quoted.

    A snapshot uses only the ticks at its own timestamp; prices are not forward-filled.
    """
    pivoted = pivot_market(
        repartition_by_input_size(usable_ticks(ticks), SNAPSHOT_KEY), SNAPSHOT_KEY
    )
    markets = with_minutes_to_start(pivoted, schedule)
    return filter_valid_features(unpivot_market(markets), max_vig).select(
        *SNAPSHOT_KEY, "runner", *SNAPSHOT_VALUES
    )


def _filter_priced_ticks(ticks: DataFrame) -> DataFrame:
    return ticks.filter(col("game_id").isNotNull() & (col("price_decimal") > 0))
