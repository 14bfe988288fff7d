"""Check training, sampling and approximate queries against brute force or holdout accuracy."""

import inspect
from threading import Lock

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import spark_partition_id
from pytest import approx

from fairline.models import boosting, validation
from fairline.models.examples import content_fingerprint
from fairline.queries import backtests, features, history, live, models, ticks
from fairline.sources import files
from tests import brute_force
from tests.comparison import to_comparable_pandas, run_queries, run_sql
from tests.helpers import data_dir

QUERIES = [
    *[
        query
        for _, query in inspect.getmembers(models, inspect.isfunction)
        if query.__module__ == models.__name__ and "desk" not in query.__name__
    ],
    backtests.approx_auc,
    backtests.isotonic_calibration,
    backtests.sigmoid_calibration,
    features.approx_feature_bins,
    features.stratified_folds,
    features.stratified_holdout,
    history.team_ratings,
    live.fuzzy_team_names,
    ticks.approx_book_coverage,
]
RUNNER_KEY = ["game_id", "runner"]


def memoize_fit_rounds(fit_rounds):
    """Cache expensive fits shared by several queries, so identical inputs are trained on once."""
    locks, cache = {}, {}

    def cached_fit(examples, settings, rounds):
        rows_with_partition_ids = examples.withColumn(
            "partition", spark_partition_id()
        ).collect()
        key = (tuple(rows_with_partition_ids), settings, rounds)
        with locks.setdefault(hash(key), Lock()):
            if key not in cache:
                cache[key] = fit_rounds(examples, settings, rounds)
            return cache[key].copy()

    return cached_fit


def memoize_round_selection(select_rounds):
    """Cache boosting round selection, which both walk-forward queries repeat for each year."""
    locks, cache = {}, {}

    def cached_select_rounds(rows, task, settings):
        key = content_fingerprint(rows, task), settings
        with locks.setdefault(key, Lock()):
            if key not in cache:
                cache[key] = select_rounds(rows, task, settings)
            return cache[key]

    return cached_select_rounds


@pytest.fixture(scope="module")
def result(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(boosting, "fit_rounds", memoize_fit_rounds(boosting.fit_rounds))
        patch.setattr(
            validation,
            "helpful_rounds",
            memoize_round_selection(boosting.helpful_rounds),
        )
        futures = run_queries(spark, QUERIES, data_dir("sf0.01"), at_once=len(QUERIES))
    return lambda query: to_comparable_pandas(futures[query].result())


def sql(query: str) -> pd.DataFrame:
    return to_comparable_pandas(run_sql(query, data_dir("sf0.01")))


def keys(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return sorted(df[columns].itertuples(index=False, name=None))


def test_market_model_is_calibrated_and_matches_market_baseline(result):
    df = result(models.train_market_model)
    assert keys(df, RUNNER_KEY) == keys(sql(history.PREGAME_FEATURES_SQL), RUNNER_KEY)
    assert df.p_hat.between(0, 1).all() and df.p_raw.between(0, 1).all()
    assert df.p_hat.mean() == approx(df.label.mean(), abs=0.03)
    market_brier = brute_force.brier(df.imp_prob_mean, df.label)
    assert brute_force.brier(df.p_hat, df.label) <= market_brier + 0.01


def test_cross_validation_metrics_are_close_to_market_baseline(result):
    folds = result(models.cross_validate_market_model).set_index("fold").sort_index()
    df = sql(history.PREGAME_FEATURES_SQL)
    assert list(folds.index) == ["1", "2", "mean"]
    assert folds.n_rows["mean"] == folds.n_rows[:2].sum() == len(df)
    assert folds.best_round[:2].between(1, 300).all() and pd.isna(
        folds.best_round["mean"]
    )
    assert folds.log_loss["mean"] == approx(folds.log_loss[:2].mean())
    assert folds.brier["mean"] <= brute_force.brier(df.imp_prob_mean, df.label) + 0.03
    assert folds.auc["mean"] >= brute_force.auc(df.imp_prob_mean, df.label) - 0.08


def test_early_stopping_curve_ends_30_rounds_after_best_and_matches_cross_validation(
    result,
):
    curve = result(models.early_stopping_curve).sort_values("round_no")
    [best] = curve[curve.is_best].itertuples()
    assert list(curve.round_no) == list(range(1, best.round_no + 31))
    assert best.valid_log_loss == curve.valid_log_loss.min()
    assert curve.train_log_loss.iloc[-1] < curve.train_log_loss.iloc[0]
    second_fold = result(models.cross_validate_market_model).set_index("fold").loc["2"]
    assert (second_fold.best_round, second_fold.log_loss) == approx(
        (best.round_no, best.valid_log_loss)
    )
    validation_keys = result(features.stratified_folds).query("fold == 2")[RUNNER_KEY]
    validation_df = sql(history.PREGAME_FEATURES_SQL).merge(validation_keys)
    assert (
        best.valid_log_loss
        <= brute_force.log_loss(validation_df.imp_prob_mean, validation_df.label) + 0.07
    )


def test_retraining_promotes_model_with_lower_log_loss_on_latest_20_percent(result):
    df = result(models.retrain_and_promote)
    holdout_df = sql(f"""FROM ({history.PREGAME_FEATURES_SQL}) JOIN (
            SELECT DISTINCT game_id, game_date FROM ({history.GAME_HISTORY_SQL})
            WHERE era = 'modern'
        ) USING (game_id)
        QUALIFY 5 * dense_rank() OVER (ORDER BY game_date NULLS FIRST, game_id)
              > 4 * count(DISTINCT game_id) OVER ()""")
    market_brier = brute_force.brier(holdout_df.imp_prob_mean, holdout_df.label)
    losses = {}
    for name, model_df in df.groupby("model"):
        assert keys(model_df, [*RUNNER_KEY, "label"]) == keys(
            holdout_df, [*RUNNER_KEY, "label"]
        )
        assert (model_df.n_grown == np.minimum(model_df.best_round + 30, 300)).all()
        assert brute_force.brier(model_df.p_raw, model_df.label) <= market_brier + 0.04
        losses[name] = brute_force.log_loss(model_df.p_raw, model_df.label)
        assert list(model_df.log_loss.unique()) == approx([losses[name]])
    live_model = (
        "challenger" if losses["challenger"] < losses["incumbent"] else "incumbent"
    )
    assert list(df.is_live) == list(df.model == live_model)


def test_each_training_run_is_logged_with_separate_artifacts(result, spark):
    runs = result(models.training_run_log).sort_values("run_no")
    assert keys(runs, ["run_no", "max_leaves", "min_leaf_rows"]) == [
        (1, 64, 50),
        (2, 31, 10),
    ]
    cv_mean = result(models.cross_validate_market_model).set_index("fold").loc["mean"]
    assert (runs.n_rows.iloc[0], runs.brier_mean.iloc[0]) == approx(
        (cv_mean.n_rows, cv_mean.brier)
    )
    assert runs.artifact_path.is_unique
    assert all(
        files.exists(spark, f"{path}/fold_2/manifest.json")
        for path in runs.artifact_path
    )


def test_released_models_have_all_trees_and_cross_validation_metrics(result):
    submodels = result(models.model_release_record).set_index(["league", "part"])
    market_models = submodels.loc["HOOP"]
    team_model = submodels.loc["GRID", "final"]
    param_cols = [
        "n_trees",
        "learning_rate",
        "min_leaf_rows",
        "row_share",
        "input_share",
        "seed",
    ]
    assert keys(market_models, param_cols) == [(300, 0.05, 50, 0.8, 0.9, 42)] * 4
    assert list(team_model[param_cols]) == [100, 0.1, 1, 1, 1, 42]
    assert (
        market_models.most_leaves.between(2, 64).all()
        and 2 <= team_model.most_leaves <= 8
    )
    assert (submodels.loss_all < submodels.loss_30).all()

    final_model = market_models.loc["final"]
    n_rows = len(sql(history.PREGAME_FEATURES_SQL))
    assert (final_model.n_rows, final_model.n_fitted, market_models.n_fitted.sum()) == (
        n_rows,
        n_rows,
        3 * n_rows,
    )
    predictions = result(models.train_market_model)
    assert final_model.loss_all == approx(
        brute_force.log_loss(predictions.p_raw, predictions.label)
    )
    cv_mean = result(models.cross_validate_market_model).set_index("fold").loc["mean"]
    metric_cols = ["brier_mean", "logloss_mean", "auc_mean"]
    assert list(final_model[metric_cols]) == approx(
        [cv_mean.brier, cv_mean.log_loss, cv_mean.auc]
    )
    assert list(submodels[metric_cols].count()) == [1, 1, 1]


def test_inplay_backtest_bets_once_per_game_on_out_of_fold_scores(result):
    df = result(models.inplay_backtest).sort_values(["ts", "tick_seq"])
    outcome_cols = ["tick_seq", "y"]
    assert keys(df, outcome_cols) == keys(
        result(models.train_inplay_model), outcome_cols
    )
    games = df[["game_id", "fold"]].drop_duplicates()
    assert games.game_id.is_unique and np.ptp(games.fold.value_counts()[[1, 2]]) <= 1
    bets = df[df.ev.round(9) >= 0.01].drop_duplicates("game_id")
    assert list(df.dropna().tick_seq) == list(bets.tick_seq)
    returns = 0.25 * bets.ev / (bets.odds - 1) * (bets.y * bets.odds - 1)
    assert list(bets.log_growth) == approx(list(np.log1p(returns).cumsum()))
    assert df.p_hat.between(0, 1).all() and df.p_hat.corr(1 / df.odds) > 0.8


@pytest.mark.parametrize(
    ("query", "label", "yardstick"),
    [
        (models.train_team_model, "win", "plus_minus"),
        (models.train_matchup_model, "label", "plus_minus_diff"),
    ],
)
def test_team_models_generalize_to_stratified_holdout(result, query, label, yardstick):
    df = result(query)
    holdout_df = df[df.split == "holdout"]
    assert (
        holdout_df[label].value_counts() - df[label].value_counts() / 4
    ).abs().max() < 1
    assert df.p_hat.between(0, 1).all()
    assert holdout_df.p_hat.mean() == approx(holdout_df[label].mean(), abs=0.03)
    baseline_auc = brute_force.auc(holdout_df[yardstick], holdout_df[label])
    assert brute_force.auc(holdout_df.p_hat, holdout_df[label]) >= baseline_auc - 0.05


def test_inplay_model_generalizes_to_unseen_games(result):
    df = result(models.train_inplay_model)
    games = df[["game_id", "split"]].drop_duplicates()
    assert games.game_id.is_unique
    assert (games.split == "holdout").sum() == approx(len(games) / 4, abs=1)
    holdout_df = df[df.split == "holdout"]
    market_auc = brute_force.auc(holdout_df.implied_p, holdout_df.y)
    assert brute_force.auc(holdout_df.p_hat, holdout_df.y) >= market_auc - 0.05


def test_snapshot_scores_correlate_with_implied_probability(result):
    df = result(models.score_snapshots)
    snapshots = sql(features.SNAPSHOT_FEATURES_SQL).query("league == 'HOOP'")
    assert keys(df, [*RUNNER_KEY, "ts_utc"]) == keys(snapshots, [*RUNNER_KEY, "ts_utc"])
    assert df.p_hat.between(0, 1).all()
    assert df.p_hat.corr(df.imp_prob_mean) >= 0.7


def test_model_backtest_compounds_bankroll_after_each_bet(result):
    ledger = result(models.model_backtest).sort_values(["decision_ts", *RUNNER_KEY])
    assert list(ledger.row_no) == list(range(1, len(ledger) + 1))
    prices = sql(backtests.BEST_PRICE_AS_OF_SQL).query("league == 'HOOP'")
    price_cols = [*RUNNER_KEY, "price_best"]
    assert keys(ledger.fillna(0), price_cols) == keys(prices.fillna(0), price_cols)
    bankroll = 1000.0
    for row in ledger.itertuples():
        ev = row.p_hat * row.price_best - 1
        if row.price_best > 1 and round(ev, 9) >= 0.01 and not pd.isna(row.y):
            bankroll *= 1 + 0.25 * ev / (row.price_best - 1) * (
                row.y * row.price_best - 1
            )
        assert row.bankroll == approx(bankroll, rel=1e-9)


def test_historical_edges_use_saved_market_model(result):
    df = result(models.rank_historical_edges).merge(
        result(models.train_market_model), on=RUNNER_KEY
    )
    assert list(df.model_prob) == approx(list(df.p_hat))
    ranked_df = df.sort_values(["edge", *RUNNER_KEY], ascending=[False, True, True])
    assert list(ranked_df.edge_rank.iloc[:10]) == list(range(1, 11))
    assert ranked_df.edge_rank.count() == 10
    assert ranked_df.stake.sum() == 100 * (ranked_df.edge.iloc[:10] > 0).sum()


def test_quote_predictions_correlate_with_no_vig_probability(result):
    df = result(models.evaluate_quotes)
    assert df.p_hat.between(0, 1).all()
    assert df.p_hat.corr(df.home_no_vig) > 0.7


@pytest.mark.parametrize(
    ("query", "scorable"),
    [
        (models.hoop_value_board, "fg_pct_diff + plus_minus_diff IS NOT NULL"),
        (models.grid_value_board, "league = 'GRID'"),
    ],
)
def test_boards_rank_every_scorable_matchup_and_favour_the_better_team(
    result, query, scorable
):
    matchup_key = ["payload_id", "home_team", "away_team"]
    df = result(query).sort_values(
        ["edge", *matchup_key], ascending=[False, True, True, True]
    )
    quoted_df = sql(
        f"FROM ({live.MATCHUP_DIFFERENTIALS_SQL}) WHERE home_odds > 0 AND {scorable}"
    )
    assert keys(df, matchup_key) == keys(quoted_df, matchup_key)
    assert list(df.edge_rank) == list(df.groupby("payload_id").cumcount() + 1)
    assert list(df.on_board) == list(df.edge_rank <= 10)
    assert df.groupby("matchup").model_prob.nunique().max() == 1
    assert df.model_prob.corr(df.plus_minus_diff) > 0.5


def test_successful_requests_have_price_and_probability(result):
    df = result(models.predict_matchups)
    requests_df = sql("FROM matchup_requests WHERE league = 'HOOP'")
    assert keys(df, ["request_id"]) == keys(requests_df, ["request_id"])
    assert {"ok", "no_odds", "unknown_team"} <= set(df.status)
    for column in ("book", "home_odds", "model_prob", "fair_moneyline"):
        assert list(df[column].notna()) == list(df.status == "ok")


def test_walk_forward_scores_cover_all_years_except_first(result):
    df = result(models.walk_forward_scores)
    labels = sql(features.DECISION_LABELS_SQL)
    labels["year"] = pd.to_datetime(labels.decision_ts, unit="us").dt.year
    test_labels = labels[labels.year > labels.groupby("league").year.transform("min")]
    assert keys(df, ["league", *RUNNER_KEY]) == keys(
        test_labels, ["league", *RUNNER_KEY]
    )
    for league, year, n_train in set(keys(df, ["league", "test_year", "n_train"])):
        assert (
            n_train
            == labels[(labels.league == league) & (labels.year < year)].y.count()
        )
    well_trained_df = df[df.n_train >= 1000].dropna()
    market_brier = brute_force.brier(well_trained_df.imp_prob_vigadj, well_trained_df.y)
    assert (
        brute_force.brier(well_trained_df.p_hat, well_trained_df.y)
        <= market_brier + 0.025
    )


def test_walk_forward_backtest_aggregates_bets_from_walk_forward_scores(result):
    df = result(models.walk_forward_scores).merge(sql(backtests.BEST_PRICE_AS_OF_SQL))
    summary = result(models.walk_forward_backtest).set_index(
        ["league", "test_year", "forecast"]
    )
    by_year = df.groupby(["league", "test_year"])
    assert len(summary) == 2 * len(by_year)
    for key, year_df in by_year:
        for forecast, p in (
            ("model", year_df.p_hat),
            ("consensus", year_df.imp_prob_vigadj),
        ):
            ev = p * year_df.price_best - 1
            returns = (
                0.25
                * ev
                / (year_df.price_best - 1)
                * (year_df.y * year_df.price_best - 1)
            )
            returns = returns[(ev.round(9) >= 0.01) & year_df.y.notna()]
            actual = summary.loc[(*key, forecast)]
            assert (actual.n_bets, actual.log_growth) == approx(
                (len(returns), np.log1p(returns).sum())
            )


def test_isotonic_and_sigmoid_calibrations_are_optimal(result):
    isotonic = result(backtests.isotonic_calibration)
    sigmoid = result(backtests.sigmoid_calibration)
    for league, labels in sql(features.DECISION_LABELS_SQL).dropna().groupby("league"):
        league_isotonic = isotonic[isotonic.league == league]
        expected = brute_force.isotonic(
            labels.imp_prob_vigadj.round(9), labels.y, at=league_isotonic.p_raw
        )
        assert league_isotonic.p_hat.to_numpy() == approx(expected, abs=1e-9)
        league_sigmoid = sigmoid[sigmoid.league == league].dropna()
        gradient = brute_force.platt_gradient(
            league_sigmoid.p_raw, league_sigmoid.p_hat, league_sigmoid.y
        )
        assert gradient == approx([0, 0], abs=1e-12)


def test_approx_auc_is_close_to_exact_auc(result):
    df = sql(
        f"""SELECT *, (runner = winner)::INT AS y FROM ({features.SNAPSHOT_FEATURES_SQL})
        JOIN ({features.FINAL_RESULTS_SQL}) USING (league, game_id) WHERE winner IS NOT NULL"""
    )
    horizon_names = np.array(["in_play", "late", "same_day", "early"])
    by_horizon = df.groupby(
        ["league", horizon_names[np.digitize(df.mins_to_start, [0, 30, 1440])]]
    )
    expected = []
    for key, horizon_df in by_horizon:
        auc = brute_force.auc(horizon_df.imp_prob_vigadj, horizon_df.y)
        expected.append(
            (*key, len(horizon_df), horizon_df.y.sum(), approx(auc, abs=0.001))
        )
    actual = result(backtests.approx_auc)
    assert keys(actual, list(actual.columns)) == expected


def test_feature_bin_bounds_match_quantiles(result):
    snapshots = sql(features.SNAPSHOT_FEATURES_SQL)
    for (league, feature), bins in result(features.approx_feature_bins).groupby(
        ["league", "feature"]
    ):
        values = np.sort(snapshots[snapshots.league == league][feature])
        assert set(bins.n_rows) == {len(values)} and len(bins) == 254
        lower_rank, upper_rank = (
            values.searchsorted(bins.upper_bound + epsilon)
            for epsilon in (-1e-12, 1e-12)
        )
        assert (lower_rank / len(values) <= bins.bin_no / 255 + 0.002).all()
        assert (upper_rank / len(values) >= bins.bin_no / 255 - 0.002).all()


def test_approx_coverage_is_close_to_exact_counts(result):
    exact_df = sql(
        f"""SELECT league, book, period, count(*) AS n_ticks, count(DISTINCT game_id) AS games,
                   count(DISTINCT (game_id, ts_utc)) AS moments
        FROM (SELECT *, unnest([year(ts_utc AT TIME ZONE 'UTC')::VARCHAR, 'all']) AS period
              FROM ({ticks.USABLE_TICKS_SQL})) GROUP BY ALL"""
    )
    joined_df = result(ticks.approx_book_coverage).merge(exact_df, how="outer")
    assert list(joined_df.approx_games) == approx(
        list(joined_df.games), rel=0.03, abs=2
    )
    assert list(joined_df.approx_moments) == approx(
        list(joined_df.moments), rel=0.03, abs=2
    )


def test_holdout_samples_25_percent_of_games_stratified_by_winner(result):
    df = result(features.stratified_holdout).merge(sql(features.FINAL_RESULTS_SQL))
    assert len(df) == sql(features.DECISION_LABELS_SQL).y.count()
    games = df[["league", "game_id", "winner", "split"]].drop_duplicates()
    assert not games.duplicated(["league", "game_id"]).any()
    for _, stratum in games.groupby(["league", "winner"]):
        assert abs((stratum.split == "holdout").sum() - len(stratum) / 4) < 1


def test_team_rating_equals_sum_of_residuals(result):
    ratings = result(history.team_ratings).set_index(["season", "team_id"]).sort_index()
    games = sql(
        f"""SELECT DISTINCT * FROM ({history.GAME_HISTORY_SQL})
        WHERE season IS NOT NULL AND margin IS NOT NULL AND home_team_id <> away_team_id"""
    )
    home, away = (
        ratings.loc[list(zip(games.season, games[f"{side}_team_id"]))]
        for side in ("home", "away")
    )
    residual = (
        games.margin.values
        - home.home_edge.values
        - home.rating.values
        + away.rating.values
    )
    team_residuals = pd.concat(
        [pd.Series(residual, home.index), pd.Series(-residual, away.index)]
    )
    by_team = team_residuals.groupby(level=[0, 1])
    assert list(by_team.sum()) == approx(list(ratings.rating), abs=1e-8)
    assert list(by_team.size()) == list(ratings.n_games)
    assert pd.Series(residual).groupby(games.season).sum().abs().max() < 1e-8


def test_fuzzy_matching_returns_one_row_per_name_and_preserves_exact_matches(result):
    df = result(live.fuzzy_team_names)
    input_names = sql(
        "SELECT DISTINCT league, unnest([home_team, away_team]) AS name FROM matchup_requests"
    )
    assert keys(df, ["league", "typed_name"]) == keys(
        input_names.dropna(), ["league", "name"]
    )
    exact_matches = df.merge(
        sql("SELECT league, team_name AS typed_name FROM team_roster")
    )
    assert (exact_matches.team_name == exact_matches.typed_name).all()
    assert len(exact_matches) == (df.similarity == 1).sum()
    assert df.similarity.min() >= 0.6
