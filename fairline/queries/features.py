"""Queries that build, label, split and audit training datasets."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from fairline.concurrency import run_concurrently
from fairline.defaults import BASKETBALL
from fairline.desk import Desk
from fairline.models import splits
from fairline.models.recipes import MARKET_TASK
from fairline.operators import audits, drift
from fairline.operators.games import SCORE_COLUMNS
from fairline.operators.keyed import GAME_KEY, RUNNER_KEY
from fairline.operators.market import MARKET_INPUTS
from fairline.plans import features
from fairline.queries.history import PREGAME_FEATURES_SQL, TEAM_EFFICIENCY_SQL
from fairline.queries.inputs import QueryInputs
from fairline.queries.ticks import STARTS_SQL, USABLE_TICKS_SQL
from fairline.sources import tables
from fairline.sources.landing import INPLAY_TICKS
from fairline.sources.scratch import materialize

FINAL_RESULTS_SQL = """
SELECT league, game_id, final_home_score, final_away_score,
       CASE WHEN winner <> '' THEN winner
            WHEN final_home_score > final_away_score THEN 'HOME'
            WHEN final_home_score <= final_away_score THEN 'AWAY' END AS winner
FROM game_results WHERE game_id <> ''
QUALIFY result_id = max(result_id) OVER (PARTITION BY league, game_id)
"""


def snapshot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build market features, including minutes to start, for each game and quote timestamp."""
    inputs = QueryInputs(spark, data_dir)
    desk = inputs.desk_with(
        {tables.TICKS: inputs.ticks(), tables.SCHEDULE: inputs.schedule()}
    )
    return features.build_snapshot_features(desk, league=None)


SNAPSHOT_FEATURES_SQL = f"""
WITH sides AS (
    SELECT league, game_id, ts_utc, runner, avg(1 / price_decimal) AS p
    FROM ({USABLE_TICKS_SQL}) GROUP BY ALL
), markets AS (
    SELECT *, max(p) FILTER (runner = 'HOME') OVER moment AS h,
              max(p) FILTER (runner = 'AWAY') OVER moment AS a
    FROM sides WINDOW moment AS (PARTITION BY league, game_id, ts_utc)
)
SELECT league, game_id, ts_utc, runner, p AS imp_prob_mean, p / (h + a) AS imp_prob_vigadj,
       h + a - 1 AS vig_spread, h / a - 1 AS home_away_ratio,
       (epoch_us(start_time) - epoch_us(ts_utc)) / 6e7 AS mins_to_start
FROM markets JOIN ({STARTS_SQL}) USING (league, game_id)
WHERE round(p, 9) <= 1 AND round(h + a - 1, 9) < 0.3
"""


def decision_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each runner's outcome label with market features as of 30 minutes before the start."""
    inputs = QueryInputs(spark, data_dir)
    input_tables = {
        tables.SNAPSHOT_FEATURES: inputs.snapshots(),
        tables.RESULTS: inputs.results(),
    }
    return features.build_labels(inputs.desk_with(input_tables), league=None).drop(
        "result_id"
    )


def labels_at_offsets_sql(offsets: list[int]) -> str:
    """Return SQL that builds labels for each decision offset, identified by ``offset_min``."""
    return f"""
    SELECT league, game_id, runner, ts_utc AS decision_ts, imp_prob_mean, imp_prob_vigadj,
           vig_spread, home_away_ratio, mins_to_start, (runner = winner)::INT AS y,
           if(mins_to_start >= offset_min, 'primary', 'fallback') AS source, offset_min
    FROM (SELECT *, unnest({offsets}) AS offset_min FROM ({SNAPSHOT_FEATURES_SQL}))
    JOIN ({FINAL_RESULTS_SQL}) USING (league, game_id)
    QUALIFY row_number() OVER (PARTITION BY league, game_id, runner, offset_min
                               ORDER BY mins_to_start < offset_min,
                                        abs(mins_to_start - offset_min)) = 1
    """


DECISION_LABELS_SQL = (
    f"SELECT * EXCLUDE (offset_min) FROM ({labels_at_offsets_sql([30])})"
)


def inplay_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price change, moving averages and volatility for each in-play tick."""
    ticks = INPLAY_TICKS.read(spark, data_dir)
    return features.build_inplay_features(
        Desk.temporary(spark), BASKETBALL, ticks
    ).drop("league")


def rolling_features_sql(relation: str, partition_by: str) -> str:
    """Return SQL for rolling features over the ticks in ``relation``, per ``partition_by`` key."""
    return f"""
    WITH prices AS (SELECT * REPLACE (if(isfinite(odds), odds, NULL) AS odds) FROM {relation}),
    changes AS (
        SELECT *, coalesce(odds - lag(odds) OVER (PARTITION BY {partition_by} ORDER BY ts, tick_seq), 0)
                      AS odds_diff
        FROM prices
    )
    SELECT tick_seq, ts, game_id, market_id, runner, odds, odds_diff,
           if(odds > 0, 1 / odds, NULL) AS implied_p,
           if(count(odds) OVER last5 = 5, avg(odds) OVER last5, NULL) AS odds_ma_5,
           if(count(odds) OVER last10 = 10, avg(odds) OVER last10, NULL) AS odds_ma_10,
           if(count(odds) OVER last20 = 20, avg(odds) OVER last20, NULL) AS odds_ma_20,
           if(count(*) OVER last10 = 10, stddev_samp(odds_diff) OVER last10, NULL) AS odds_vol_10
    FROM changes
    WINDOW last5 AS (PARTITION BY {partition_by} ORDER BY ts, tick_seq ROWS 4 PRECEDING),
           last10 AS (PARTITION BY {partition_by} ORDER BY ts, tick_seq ROWS 9 PRECEDING),
           last20 AS (PARTITION BY {partition_by} ORDER BY ts, tick_seq ROWS 19 PRECEDING)
    """


INPLAY_FEATURES_SQL = rolling_features_sql("inplay_ticks", "game_id, runner")


def audit_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each game's in-play ticks arrived in timestamp order."""
    return audits.audit_time_order(INPLAY_TICKS.read(spark, data_dir))


AUDIT_TIME_ORDER_SQL = """
SELECT game_id, count(*) AS n_ticks, count(*) FILTER (setback > 0) AS n_backward,
       greatest(max(setback), 0) AS max_backward_seconds, n_backward = 0 AS in_order,
       bool_and(n_backward = 0) OVER () AS all_in_order
FROM (
    SELECT game_id,
           (epoch_us(lag(ts) OVER (PARTITION BY game_id ORDER BY tick_seq)) - epoch_us(ts)) / 1e6
               AS setback
    FROM inplay_ticks
) GROUP BY game_id
"""


def audit_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag target leakage per column in the in-play features and the labels with final scores."""
    inputs = QueryInputs(spark, data_dir)
    scores = inputs.results().select(*GAME_KEY, *SCORE_COLUMNS)
    labels_with_scores = inputs.labels().drop("result_id").join(scores, list(GAME_KEY))
    datasets = run_concurrently(
        spark,
        [
            partial(inplay_features, spark, data_dir),
            partial(materialize, labels_with_scores),
        ],
    )
    table_names = ("inplay_features", "labels_with_scores")
    return reduce(DataFrame.union, map(audits.audit_leakage, datasets, table_names))


AUDIT_LEAKAGE_SQL = f"""
WITH inplay AS (SELECT count(COLUMNS(*)) FROM ({INPLAY_FEATURES_SQL})), labelled AS (
    SELECT count(COLUMNS(* EXCLUDE (winner)))
    FROM (SELECT * FROM ({DECISION_LABELS_SQL}) JOIN ({FINAL_RESULTS_SQL}) USING (league, game_id))
), counts AS (
    SELECT 'inplay_features' AS table_name, *
    FROM (UNPIVOT inplay ON COLUMNS(*) INTO NAME column_name VALUE n_filled)
    UNION ALL
    SELECT 'labels_with_scores', *
    FROM (UNPIVOT labelled ON COLUMNS(*) INTO NAME column_name VALUE n_filled)
)
SELECT *, starts_with(column_name, 'final_') AS leaks,
       NOT bool_or(leaks) OVER (PARTITION BY table_name) AS table_passes
FROM counts
"""


def game_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile schedule, odds and results to show which games can be labelled."""
    inputs = QueryInputs(spark, data_dir)
    ticks = materialize(inputs.ticks())
    return audits.audit_game_coverage(
        inputs.schedule(), ticks, inputs.snapshots(ticks), inputs.results()
    )


GAME_COVERAGE_AUDIT_SQL = f"""
WITH scheduled AS (
    SELECT league, game_id, count(DISTINCT start_time_utc) AS starts FROM game_schedule GROUP BY ALL
), quoted AS (
    SELECT league, game_id, count(*) AS ticks, count(DISTINCT runner) AS runners
    FROM ({USABLE_TICKS_SQL}) GROUP BY ALL
), finished AS (SELECT league, game_id, true AS result FROM ({FINAL_RESULTS_SQL})),
labelled AS (SELECT DISTINCT league, game_id, true AS label FROM ({DECISION_LABELS_SQL}))
SELECT league, game_id, coalesce(starts, 0) AS n_starts, coalesce(ticks, 0) AS n_ticks,
       coalesce(runners, 0) AS n_runners, coalesce(result, false) AS has_result,
       coalesce(label, false) AS settled
FROM scheduled FULL JOIN quoted USING (league, game_id) FULL JOIN finished USING (league, game_id)
LEFT JOIN labelled USING (league, game_id)
WHERE game_id <> ''
"""


def label_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and class balance of each training table."""
    inputs = QueryInputs(spark, data_dir)
    profile_jobs = [
        partial(
            audits.label_profile, inputs.pregame_features(), "pregame_features", "label"
        ),
        partial(audits.label_profile, inputs.labels(), "decision_labels", "y"),
        partial(
            audits.label_profile, inputs.grid_teams(), "grid_team_efficiency", "win"
        ),
    ]
    return reduce(DataFrame.union, run_concurrently(spark, profile_jobs))


LABEL_PROFILE_SQL = f"""
SELECT dataset, label, count(*) AS n_rows,
       (sum(count(*)) OVER (PARTITION BY dataset))::BIGINT AS n_total,
       count(label) OVER (PARTITION BY dataset) AS n_labels
FROM (
    SELECT 'pregame_features' AS dataset, label::BIGINT AS label FROM ({PREGAME_FEATURES_SQL})
    UNION ALL SELECT 'decision_labels', y FROM ({DECISION_LABELS_SQL})
    UNION ALL SELECT 'grid_team_efficiency', win FROM ({TEAM_EFFICIENCY_SQL})
) GROUP BY dataset, label
"""


def approx_feature_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate boundaries for 255 quantile bins per league and market feature."""
    snapshots = QueryInputs(spark, data_dir).snapshots()
    return audits.approx_feature_bins(snapshots, MARKET_INPUTS, by=["league"])


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the pregame training rows into two folds, stratified by label."""
    task = MARKET_TASK
    df = materialize(
        QueryInputs(spark, data_dir).pregame_features().select(*task.keys, task.label)
    )
    return splits.stratified_folds(df, [task.label], task.keys)


def stratified_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split labelled games 75/25, stratified by league and winner, keeping both runners together."""
    inputs = QueryInputs(spark, data_dir)
    winners = inputs.results().select(*GAME_KEY, "winner").dropna()
    labels_df = materialize(
        inputs.labels().select(*RUNNER_KEY, "y").join(winners, list(GAME_KEY))
    )
    split_df = splits.group_holdout(
        labels_df, strata=["league", "winner"], group=["game_id", "league"]
    )
    return split_df.drop("winner")


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market feature's monthly population stability index against the prior year."""
    return drift.compute_feature_drift(
        QueryInputs(spark, data_dir).snapshots(), MARKET_INPUTS
    )


FEATURE_DRIFT_SQL = f"""
WITH cells AS (
    SELECT league, date_trunc('month', ts_utc AT TIME ZONE 'UTC')::DATE AS month_start,
           year(month_start) AS year,
           unnest(['imp_prob_mean', 'vig_spread', 'home_away_ratio']) AS feature,
           round(unnest([imp_prob_mean, vig_spread, home_away_ratio]), 9) AS value
    FROM ({SNAPSHOT_FEATURES_SQL})
), years AS (
    SELECT league, feature, year + 1 AS year, list(value ORDER BY value) AS sorted
    FROM cells GROUP BY 1, 2, 3
), bins AS (
    SELECT league, feature, year, bin, len(sorted) AS n_baseline,
           if(bin = 0, '-inf'::DOUBLE, sorted[(bin * n_baseline + 9) // 10]) AS low,
           if(bin = 9, 'inf'::DOUBLE, sorted[((bin + 1) * n_baseline + 9) // 10]) AS high,
           len(list_filter(sorted, lambda v: v > low AND v <= high)) AS n_then
    FROM years, range(10) AS numbers(bin)
), shares AS (
    SELECT league, feature, month_start, n_baseline, count(*) AS n_rows,
           (count(*) FILTER (value > low AND value <= high) + 0.5) / (count(*) + 5) AS m,
           (n_then + 0.5) / (n_baseline + 5) AS b
    FROM cells LEFT JOIN bins USING (league, feature, year)
    GROUP BY league, feature, month_start, n_baseline, bin, n_then
)
SELECT league, feature, month_start, n_rows, coalesce(n_baseline, 0) AS n_baseline,
       sum((m - b) * ln(m / b)) AS psi
FROM shares GROUP BY ALL
"""
