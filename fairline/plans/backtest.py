"""Backtest stored labels against stored ticks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, lit, max_by, struct

from fairline import defaults
from fairline.desk import Desk
from fairline.models import recipes, store
from fairline.models.boosting import BoostingParams
from fairline.operators.backtest import (
    Staking,
    backtest_summary,
    first_signal_ledger,
    kelly_ledger,
)
from fairline.operators.prices import PRICE_MODES
from fairline.sources import tables
from fairline.sources.reports import INPLAY_BACKTEST, write_reports

CONSENSUS_PROBABILITY = "imp_prob_vigadj"


def backtest_model(
    desk: Desk,
    league: str,
    books: Sequence[str] | None = defaults.BACKTEST_BOOKS,
    staking: Staking = Staking(),
    price_mode: str = "as_of",
) -> DataFrame:
    """Backtest the saved market model, overwriting the league's signals and report."""
    model = desk.models.load(league, store.MARKET)
    scored = model.score(_load_priced_labels(desk, league, books, price_mode))
    signals = store_signals(desk, league, scored, "p_hat", staking)
    report_backtest(desk, league, staking)
    return signals


def backtest_consensus(
    desk: Desk,
    league: str | None,
    books: Sequence[str] | None = defaults.BACKTEST_BOOKS,
    staking: Staking = Staking(),
    price_mode: str = "as_of",
) -> DataFrame:
    """Backtest the no-vig consensus probability, overwriting the signals and reports."""
    priced_labels = _load_priced_labels(desk, league, books, price_mode)
    signals = store_signals(desk, league, priced_labels, CONSENSUS_PROBABILITY, staking)
    report_backtest(desk, league, staking)
    return signals


def backtest_inplay(
    desk: Desk,
    league: str,
    staking: Staking = Staking(),
    boosting: BoostingParams = recipes.INPLAY_BOOSTING,
) -> DataFrame:
    """Backtest each game's first in-play signal using out-of-fold predictions.

    Overwrites the league's in-play bets table and report, and returns the table.
    """
    warehouse = desk.warehouse
    features = warehouse.read(tables.INPLAY_FEATURES, league)
    results = warehouse.read(tables.RESULTS, league)
    scored = recipes.score_inplay_out_of_fold(features, results, boosting)
    ledger = warehouse.replace(
        tables.INPLAY_BETS, first_signal_ledger(scored, staking), league
    )
    final_growth = max_by("log_growth", struct("ts", "tick_seq"))
    summary = ledger.filter(col("log_growth").isNotNull()).agg(
        lit(league).alias("league"),
        count("*").alias("n_bets"),
        coalesce(avg("ev"), lit(0.0)).alias("avg_ev"),
        coalesce(final_growth, lit(0.0)).alias("log_growth"),
    )
    write_reports(summary, desk.reports, INPLAY_BACKTEST)
    return ledger


def store_signals(
    desk: Desk,
    league: str | None,
    priced_labels: DataFrame,
    prob_col: str,
    staking: Staking = Staking(),
) -> DataFrame:
    """Overwrite the signals table with the priced labels' Kelly ledger, based on ``prob_col``."""
    return desk.warehouse.replace(
        tables.SIGNALS, kelly_ledger(priced_labels, prob_col, staking), league
    )


def report_backtest(
    desk: Desk, league: str | None, staking: Staking = Staking()
) -> None:
    """Write a JSON summary of the stored signals.

    If ``league`` is given, its report is written even when it has no signals.
    """
    signals = desk.warehouse.read(tables.SIGNALS, league)
    if league is None:
        summary = backtest_summary(signals, staking.start_bankroll)
    else:
        summary = backtest_summary(signals, staking.start_bankroll, by=())
        summary = summary.withColumn("league", lit(league))
    write_reports(summary, desk.reports)


def _load_priced_labels(
    desk: Desk, league: str | None, books: Sequence[str] | None, price_mode: str
) -> DataFrame:
    labels = desk.warehouse.read(tables.LABELS, league)
    return PRICE_MODES[price_mode](
        labels, desk.warehouse.read(tables.TICKS, league), books
    )
