"""Backtests and diagnostics for the market's no-vig probability. No trained model is required."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from fairline import defaults
from fairline.desk import Desk
from fairline.functions.betting import win_label
from fairline.functions.thresholds import DECIMALS
from fairline.models import calibration, metrics
from fairline.operators import backtest, books, labels, risk
from fairline.operators.keyed import GAME_KEY, RUNNER_KEY, join_lookup
from fairline.operators.market import SNAPSHOT_KEY
from fairline.operators.prices import with_best_price_as_of
from fairline.plans.backtest import (
    CONSENSUS_PROBABILITY,
    report_backtest,
    store_signals,
)
from fairline.queries.features import (
    DECISION_LABELS_SQL,
    FINAL_RESULTS_SQL,
    SNAPSHOT_FEATURES_SQL,
    labels_at_offsets_sql,
)
from fairline.queries.inputs import QueryInputs
from fairline.queries.ticks import STARTS_SQL, TICKS_SQL, USABLE_TICKS_SQL
from fairline.sources.reports import read_reports
from fairline.sources.scratch import materialize

STANDING_PRICES_SQL = f"""
SELECT league, game_id, runner, book, arg_max(price_decimal, ts_utc) AS price,
       max(ts_utc) AS quoted_at
FROM ({DECISION_LABELS_SQL}) JOIN ({USABLE_TICKS_SQL}) USING (league, game_id, runner)
WHERE ts_utc <= decision_ts GROUP BY ALL
"""

PRICED_LABELS_SQL = f"""
SELECT * FROM ({DECISION_LABELS_SQL}) LEFT JOIN (
    SELECT league, game_id, runner, price AS price_best, book AS best_book, quoted_at
    FROM ({STANDING_PRICES_SQL}) WHERE book IN ('pelvane', 'dunlark')
    QUALIFY row_number() OVER (PARTITION BY league, game_id, runner ORDER BY price DESC, book) = 1
) USING (league, game_id, runner)
"""

_GROWTH_FIGURES = """
count(*) FILTER (is_bet) AS n_bets, coalesce(avg(ev) FILTER (is_bet), 0) AS avg_ev,
sum(ln(1 + gain)) AS log_growth
"""


def _bets_sql(
    priced_labels_sql: str, threshold: str = "0.01", kelly_fraction: str = "0.25"
) -> str:
    return f"""
    SELECT *, if(price_best > 1, imp_prob_vigadj * price_best - 1, NULL) AS ev,
           coalesce(y IS NOT NULL AND round(ev, 9) >= {threshold} AND round(ev, 9) > 0, false)
               AS is_bet,
           if(is_bet, {kelly_fraction} * ev / (price_best - 1), 0) AS share,
           if(is_bet AND y = 1, share * (price_best - 1), 0 - share) AS gain
    FROM ({priced_labels_sql})
    """


def best_price_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled runner's best price across the configured books as of decision time."""
    priced_labels = QueryInputs(spark, data_dir).priced_labels()
    return priced_labels.select(
        *RUNNER_KEY, "decision_ts", "price_best", "best_book", "quoted_at"
    )


BEST_PRICE_AS_OF_SQL = f"""
SELECT league, game_id, runner, decision_ts, price_best, best_book, quoted_at
FROM ({PRICED_LABELS_SQL})
"""


def kelly_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settle labelled runners in time order, with quarter-Kelly stakes and one bankroll per league."""
    priced_labels = QueryInputs(spark, data_dir).priced_labels()
    signals = store_signals(
        Desk.temporary(spark), None, priced_labels, CONSENSUS_PROBABILITY
    )
    return signals.drop("is_bet", "log_growth")


SIGNALS_SQL = f"""
SELECT league, game_id, runner, row_no, decision_ts, y, imp_prob_vigadj AS p, price_best, ev,
       share * before AS stake, gain * before AS pnl, before * (1 + gain) AS bankroll, is_bet
FROM (
    SELECT *, count(*) OVER earlier + 1 AS row_no,
           1000 * coalesce(product(1 + gain) OVER earlier, 1) AS before
    FROM ({_bets_sql(PRICED_LABELS_SQL)})
    WINDOW earlier AS (PARTITION BY league ORDER BY decision_ts, game_id, runner
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
"""

KELLY_LEDGER_SQL = f"SELECT * EXCLUDE (is_bet) FROM ({SIGNALS_SQL})"


def backtest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the JSON summary of each league's Kelly backtest and read it back."""
    desk = Desk.temporary(spark)
    store_signals(
        desk, None, QueryInputs(spark, data_dir).priced_labels(), CONSENSUS_PROBABILITY
    )
    report_backtest(desk, league=None)
    return read_reports(spark, desk.reports)


BACKTEST_REPORT_SQL = f"""
SELECT league, count(*) FILTER (is_bet) AS n_bets, coalesce(avg(ev) FILTER (is_bet), 0) AS avg_ev,
       1000::DOUBLE AS start_bankroll, arg_max(bankroll, row_no) AS final_bankroll,
       final_bankroll / 1000 - 1 AS roi
FROM ({SIGNALS_SQL}) GROUP BY league
"""


def equity_curve_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the Kelly ledger into a daily equity curve with drawdown."""
    priced_labels = QueryInputs(spark, data_dir).priced_labels()
    return backtest.daily_equity(
        backtest.kelly_ledger(priced_labels, CONSENSUS_PROBABILITY)
    )


EQUITY_CURVE_DAILY_SQL = f"""
SELECT *, greatest(1000, max(bankroll) OVER (PARTITION BY league ORDER BY bet_date)) AS peak,
       1 - bankroll / peak AS drawdown
FROM (
    SELECT league, (decision_ts AT TIME ZONE 'UTC')::DATE AS bet_date,
           count(*) FILTER (is_bet) AS n_bets, sum(stake) AS staked, sum(pnl) AS pnl,
           arg_max(bankroll, row_no) AS bankroll
    FROM ({SIGNALS_SQL}) GROUP BY ALL
)
"""


def bankroll_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute growth and drawdown for 1,000 bootstrap samples of each league's Kelly backtest."""
    priced_labels = QueryInputs(spark, data_dir).priced_labels()
    signals = store_signals(
        Desk.temporary(spark), None, priced_labels, CONSENSUS_PROBABILITY
    )
    return risk.bootstrap_bankroll_risk(signals)


def backtest_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Kelly backtests over a grid of four EV thresholds and four Kelly fractions."""
    return backtest.sweep_staking(
        QueryInputs(spark, data_dir).priced_labels(), CONSENSUS_PROBABILITY
    )


_EVERY_SETTING_SQL = f"""
SELECT *, unnest([0.1, 0.25, 0.5, 1]::DOUBLE[]) AS kelly_fraction
FROM (SELECT *, unnest([0, 0.01, 0.02, 0.05]::DOUBLE[]) AS ev_threshold FROM ({PRICED_LABELS_SQL}))
"""

BACKTEST_SWEEP_SQL = f"""
SELECT league, ev_threshold, kelly_fraction, {_GROWTH_FIGURES}
FROM ({_bets_sql(_EVERY_SETTING_SQL, "ev_threshold", "kelly_fraction")}) GROUP BY ALL
"""


def backtest_by_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each bookmaker separately to compare profitability."""
    ticks, labels_df = QueryInputs(spark, data_dir).ticks_and_labels()
    return backtest.compare_books(labels_df, ticks, CONSENSUS_PROBABILITY)


_PRICED_BY_BOOK_SQL = f"""
SELECT *, price AS price_best FROM (SELECT DISTINCT league, book FROM ({USABLE_TICKS_SQL}))
LEFT JOIN ({STANDING_PRICES_SQL}) USING (league, book)
LEFT JOIN ({DECISION_LABELS_SQL}) USING (league, game_id, runner)
"""

BACKTEST_BY_BOOK_SQL = f"""
SELECT league, book, count(price_best) AS n_priced, {_GROWTH_FIGURES}
FROM ({_bets_sql(_PRICED_BY_BOOK_SQL)}) GROUP BY ALL
"""


def backtest_hindsight_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure look-ahead bias by backtesting all-time best prices against as-of prices."""
    ticks, labels_df = QueryInputs(spark, data_dir).ticks_and_labels()
    return backtest.compare_price_modes(labels_df, ticks, CONSENSUS_PROBABILITY)


_PRICED_BOTH_WAYS_SQL = f"""
SELECT league, 'as_of' AS price_mode, imp_prob_vigadj, y, price_best FROM ({PRICED_LABELS_SQL})
UNION ALL
SELECT league, 'all_time', imp_prob_vigadj, y, price_best FROM ({DECISION_LABELS_SQL})
LEFT JOIN (SELECT league, game_id, runner, max(price_decimal) AS price_best FROM ({TICKS_SQL})
           WHERE book IN ('pelvane', 'dunlark') GROUP BY ALL) USING (league, game_id, runner)
"""

BACKTEST_HINDSIGHT_PRICES_SQL = f"""
SELECT league, price_mode, count(price_best) AS n_priced, {_GROWTH_FIGURES}
FROM ({_bets_sql(_PRICED_BOTH_WAYS_SQL)}) GROUP BY ALL
"""


def closing_line_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each backtested bet's expected value at the market's closing probability."""
    inputs = QueryInputs(spark, data_dir)
    ticks = inputs.stored_prices()
    snapshots = materialize(inputs.snapshots(ticks))
    labels_df = materialize(labels.build_decision_labels(snapshots, inputs.results()))
    bets = backtest.size_bets(
        with_best_price_as_of(labels_df, ticks),
        CONSENSUS_PROBABILITY,
        defaults.EV_THRESHOLD,
        defaults.KELLY_FRACTION,
    )
    return backtest.closing_line_value(bets, snapshots)


CLOSING_LINE_VALUE_SQL = f"""
SELECT league, game_id, runner, decision_ts, price_best, ev, close_ts, p_close,
       p_close * price_best - 1 AS closing_ev
FROM ({_bets_sql(PRICED_LABELS_SQL)}) LEFT JOIN (
    SELECT league, game_id, runner, arg_min(ts_utc, mins_to_start) AS close_ts,
           arg_min(imp_prob_vigadj, mins_to_start) AS p_close
    FROM ({SNAPSHOT_FEATURES_SQL}) WHERE mins_to_start >= 0 GROUP BY ALL
) USING (league, game_id, runner)
WHERE is_bet
"""


def reliability_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed win rates by probability bin, with flat-stake returns."""
    priced_labels = QueryInputs(spark, data_dir).priced_labels()
    return backtest.reliability_table(priced_labels, CONSENSUS_PROBABILITY)


RELIABILITY_TABLE_SQL = f"""
SELECT league, least(floor(round(10 * imp_prob_vigadj, 8)), 9)::INT AS band, count(*) AS n_rows,
       avg(imp_prob_vigadj) AS mean_p, avg(y) AS win_rate,
       count(*) FILTER (price_best > 1) AS n_priced,
       avg(y * price_best - 1) FILTER (price_best > 1) AS flat_return
FROM ({PRICED_LABELS_SQL}) WHERE y IS NOT NULL GROUP BY ALL
"""


def decision_offset_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare market coverage and accuracy across decision time offsets."""
    inputs = QueryInputs(spark, data_dir)
    return labels.sweep_offsets(inputs.snapshots(), inputs.results())


DECISION_OFFSET_SWEEP_SQL = f"""
SELECT league, offset_min, count(*) AS n_labels, count(*) FILTER (source = 'primary') AS n_primary,
       avg(mins_to_start) FILTER (source = 'primary') AS mean_mins_to_start,
       avg((imp_prob_vigadj - y) ** 2) FILTER (source = 'primary') AS brier
FROM ({labels_at_offsets_sql([0, 15, 30, 60, 240, 1440])}) GROUP BY ALL
"""


def probability_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Brier score, log loss and exact AUC for the no-vig probability at decision time."""
    scored = (
        QueryInputs(spark, data_dir)
        .labels()
        .withColumn("p", F.round(CONSENSUS_PROBABILITY, DECIMALS))
    )
    return metrics.compute_probability_metrics(
        scored, "p", "y", by=["league", "source"]
    )


def _metrics_sql(source_sql: str, p: str, by: str) -> str:
    return f"""
    WITH scored AS (
        SELECT {by}, y, round({p}, 9) AS score,
               least(greatest(score, 2 ** -52), 1 - 2 ** -52) AS safe
        FROM ({source_sql}) WHERE y IS NOT NULL
    ), ranked AS (
        SELECT *, rank() OVER (PARTITION BY {by} ORDER BY score)
                  + (count(*) OVER (PARTITION BY {by}, score) - 1) / 2 AS mid_rank
        FROM scored
    )
    SELECT {by}, count(*) AS n_rows, avg((score - y) ** 2) AS brier,
           avg(-ln(if(y = 1, safe, 1 - safe))) AS log_loss,
           (sum(y * mid_rank) - sum(y) * (sum(y) + 1) / 2) / nullif(sum(y) * sum(1 - y), 0) AS auc
    FROM ranked GROUP BY ALL
    """


PROBABILITY_METRICS_SQL = _metrics_sql(
    DECISION_LABELS_SQL, "imp_prob_vigadj", "league, source"
)


def book_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each league's bookmakers by the accuracy of their closing forecasts."""
    inputs = QueryInputs(spark, data_dir)
    forecasts = books.closing_forecasts(inputs.ticks(), inputs.schedule())
    return metrics.rank_books(forecasts, inputs.results()).orderBy(
        "league", "accuracy_rank"
    )


_CLOSING_FORECASTS_SQL = f"""
WITH ticks AS ({USABLE_TICKS_SQL})
SELECT league, book, a.price_decimal / (h.price_decimal + a.price_decimal) AS p_home,
       (winner = 'HOME')::INT AS y
FROM ticks h JOIN ticks a USING (league, game_id, ts_utc, book)
JOIN ({STARTS_SQL}) USING (league, game_id) JOIN ({FINAL_RESULTS_SQL}) USING (league, game_id)
WHERE h.runner = 'HOME' AND a.runner = 'AWAY' AND ts_utc <= start_time
  AND winner IN ('HOME', 'AWAY')
QUALIFY ts_utc = max(ts_utc) OVER (PARTITION BY league, game_id, book)
"""

BOOK_ACCURACY_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY league ORDER BY round(brier, 9), book)::INT
              AS accuracy_rank
FROM ({_metrics_sql(_CLOSING_FORECASTS_SQL, "p_home", "league, book")})
"""


def approx_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate AUC of the no-vig probability by league and time-to-start horizon."""
    inputs = QueryInputs(spark, data_dir)
    mins_to_start = col("mins_to_start")
    horizon = (
        when(mins_to_start < 0, "in_play")
        .when(mins_to_start < 30, "late")
        .when(mins_to_start < 24 * 60, "same_day")
        .otherwise("early")
    )
    labelled_snapshots = join_lookup(
        inputs.snapshots(), inputs.results(), GAME_KEY
    ).withColumns({"horizon": horizon, "y": win_label(col("runner"), col("winner"))})
    return metrics.approx_auc(
        labelled_snapshots, CONSENSUS_PROBABILITY, "y", by=["league", "horizon"]
    )


def isotonic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each snapshot's no-vig probability with isotonic regression fitted per league."""
    inputs = QueryInputs(spark, data_dir)
    p_raw = F.round(CONSENSUS_PROBABILITY, DECIMALS).alias("p_raw")
    snapshots = materialize(inputs.snapshots())
    labels_df = labels.build_decision_labels(snapshots, inputs.results()).select(
        "league", p_raw, "y"
    )
    uncalibrated_df = snapshots.select(*SNAPSHOT_KEY, "runner", p_raw)
    return calibration.calibrate_isotonic_by_league(
        uncalibrated_df, materialize(labels_df), "p_raw", "y"
    )


def sigmoid_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each labelled runner's no-vig probability with a sigmoid fitted per league."""
    p_raw = col(CONSENSUS_PROBABILITY).alias("p_raw")
    labels_df = materialize(
        QueryInputs(spark, data_dir).labels().select(*RUNNER_KEY, "y", p_raw)
    )
    return calibration.calibrate_sigmoid_by_league(labels_df, labels_df, "p_raw", "y")
