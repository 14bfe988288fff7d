"""Queries on played games and team statistics."""

from pyspark.sql import DataFrame, SparkSession

from fairline.defaults import BASKETBALL
from fairline.desk import Desk
from fairline.operators import history, ratings
from fairline.plans import features, ingest
from fairline.queries.inputs import QueryInputs
from fairline.queries.ticks import MARKET_CONSENSUS_SQL
from fairline.sources import landing, tables
from fairline.sources.scratch import materialize


def _finite_or_null_sql(column: str) -> str:
    return f"if(isfinite({column}), {column}, NULL)"


def _parse_date_sql(text: str) -> str:
    return rf"if(regexp_full_match({text}, '\d{{4}}-\d\d-\d\d'), try_cast({text} AS DATE), NULL)"


def _parse_decimal_sql(text: str) -> str:
    return rf"if(regexp_full_match({text}, '-?\d+(\.\d+)?'), try_cast({text} AS DOUBLE), NULL)"


def clean_game_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export modern-era team logs to CSV with a parsed date and win flag, and read them back."""
    logs = landing.TEAM_GAME_LOGS.read(spark, data_dir)
    return ingest.export_game_logs(Desk.temporary(spark), BASKETBALL, logs)


CLEAN_GAME_LOGS_SQL = f"""
SELECT nullif(game_date, '') AS game_date, season_id, nullif(game_id, '') AS game_id, team_id,
       nullif(team_abbreviation, '') AS team_abbreviation, nullif(team_name, '') AS team_name,
       nullif(matchup, '') AS matchup, nullif(wl, '') AS wl, pts, {_finite_or_null_sql("fg_pct")} AS fg_pct,
       {_finite_or_null_sql("fg3_pct")} AS fg3_pct, {_finite_or_null_sql("ft_pct")} AS ft_pct, reb, ast,
       {_parse_date_sql("game_date")} AS log_date, (nullif(wl, '') = 'W')::INT AS team_win
FROM team_game_logs
WHERE regexp_full_match(season_id, '[0-9]{{1,9}}') AND try_cast(season_id AS INT) >= 22020
"""

GAME_HISTORY_SQL = f"""
WITH logs AS ({CLEAN_GAME_LOGS_SQL}), games AS (
    SELECT 'legacy' AS era,
           nullif(game_date_est, '') || '_' || team_id_home || '_' || team_id_away AS game_id,
           {_parse_date_sql("game_date_est")} AS game_date, season::VARCHAR AS season,
           team_id_home AS home_team_id, team_id_away AS away_team_id,
           {_parse_decimal_sql("pts_home")} AS pts_home, {_parse_decimal_sql("pts_away")} AS pts_away,
           {_parse_decimal_sql("fg_pct_home")} AS fg_pct_home, {_parse_decimal_sql("fg_pct_away")} AS fg_pct_away,
           home_team_wins AS home_win
    FROM legacy_games
    UNION ALL
    SELECT 'modern', game_id, h.log_date, h.season_id, h.team_id, a.team_id, h.pts, a.pts,
           h.fg_pct, a.fg_pct, h.team_win
    FROM logs h JOIN logs a USING (game_id)
    WHERE regexp_matches(h.matchup, '(?s)vs.') AND contains(a.matchup, '@')
)
SELECT *, pts_home - pts_away AS margin, fg_pct_home - fg_pct_away AS fg_diff FROM games
"""

PLAYED_GAMES_SQL = f"""
SELECT * FROM (SELECT DISTINCT * FROM ({GAME_HISTORY_SQL}) WHERE era = 'modern')
QUALIFY count(*) OVER (PARTITION BY game_id) = 1 AND margin IS NOT NULL
"""


def ticks_from_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a no-vig two-way market for each historical game from its point margin."""
    inputs = QueryInputs(spark, data_dir, BASKETBALL)
    desk = inputs.desk_with({tables.HISTORY: inputs.history()})
    return ingest.backfill_margin_ticks(desk, BASKETBALL).drop("league")


TICKS_FROM_MARGINS_SQL = f"""
WITH sides AS (
    SELECT *, 1 / (1 + exp(-margin / 10)) AS p, unnest(['HOME', 'AWAY']) AS runner
    FROM ({GAME_HISTORY_SQL})
)
SELECT game_id, game_date::TIMESTAMP AT TIME ZONE 'UTC' AS ts_utc, 'pelvane' AS book,
       'moneyline' AS market, runner, {_finite_or_null_sql("price")} AS price_decimal,
       home_team_id, away_team_id
FROM (SELECT *, 1 / if(runner = 'HOME', p, 1 - p) AS price FROM sides)
"""


def hoop_team_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rostered basketball teams' averages from the current season's latest download."""
    inputs = QueryInputs(spark, data_dir)
    desk = Desk.temporary(spark)
    ingest.store_team_download(desk, BASKETBALL, inputs.raw(landing.HOOP_TEAM_STATS))
    return ingest.keep_rostered_teams(desk, BASKETBALL, inputs.roster()).drop("league")


HOOP_TEAM_SNAPSHOT_SQL = f"""
SELECT row_id, team_id, team_name, gp, {_finite_or_null_sql("fg_pct")} AS fg_pct, {_finite_or_null_sql("reb")} AS reb,
       {_finite_or_null_sql("ast")} AS ast, {_finite_or_null_sql("plus_minus")} AS plus_minus
FROM (SELECT * FROM hoop_team_stats WHERE season = '2024-25' AND season_type = 'Regular Season'
      QUALIFY fetched_at = max(fetched_at) OVER ())
WHERE team_name IN (SELECT team_name FROM team_roster WHERE league = 'HOOP')
"""

TEAM_EFFICIENCY_SQL = """
SELECT row_id, team AS team_name, off_yds_per_play AS ypp, def_yds_per_play AS ypp_def,
       point_diff AS plus_minus, win::BIGINT AS win, ypp - ypp_def AS net_ypp
FROM grid_team_stats
WHERE team <> '' AND isfinite(ypp) AND isfinite(ypp_def) AND isfinite(point_diff)
  AND win IS NOT NULL
"""


def pregame_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the basketball training table of market features and labels per game and runner."""
    inputs = QueryInputs(spark, data_dir, BASKETBALL)
    table_dfs = {
        tables.TICKS: inputs.ticks(),
        tables.HISTORY: inputs.unambiguous_history(),
    }
    return features.build_pregame_features(
        inputs.desk_with(table_dfs), BASKETBALL
    ).drop("league")


PREGAME_FEATURES_SQL = f"""
WITH consensus AS (SELECT * FROM ({MARKET_CONSENSUS_SQL}) WHERE league = 'HOOP')
SELECT game_id, c.runner, home_team_id, away_team_id, c.imp_prob_mean,
       h.imp_prob_mean + a.imp_prob_mean - 1 AS vig_spread,
       h.imp_prob_mean / a.imp_prob_mean - 1 AS home_away_ratio,
       if(c.runner = 'HOME', g.margin, 0 - g.margin) AS margin,
       if(c.runner = 'HOME', g.fg_diff, 0 - g.fg_diff) AS fg_diff,
       ((g.margin > 0) = (c.runner = 'HOME'))::INT AS label
FROM consensus c JOIN consensus h USING (game_id) JOIN consensus a USING (game_id)
JOIN ({PLAYED_GAMES_SQL}) g USING (game_id)
WHERE h.runner = 'HOME' AND a.runner = 'AWAY'
  AND round(c.imp_prob_mean, 9) <= 1 AND round(vig_spread, 9) < 0.3
"""


def head_to_head_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate prior meetings between the same home and away teams for each game with odds."""
    inputs = QueryInputs(spark, data_dir)
    games = inputs.unambiguous_history().join(
        inputs.pregame_features(), "game_id", "left_semi"
    )
    return history.head_to_head(materialize(games), inputs.history("distinct"))


HEAD_TO_HEAD_FEATURES_SQL = f"""
WITH meetings AS (
    SELECT DISTINCT game_date, home_team_id, away_team_id, pts_home, pts_away, margin
    FROM ({GAME_HISTORY_SQL}) WHERE margin IS NOT NULL
)
SELECT g.game_id, g.home_team_id, g.away_team_id, g.game_date, count(m.margin) AS n_meetings,
       avg(m.margin) AS mean_margin, avg((m.margin > 0)::INT) AS home_win_rate,
       max(m.game_date) AS last_met
FROM ({PLAYED_GAMES_SQL}) g
LEFT JOIN meetings m ON m.home_team_id = g.home_team_id AND m.away_team_id = g.away_team_id
                    AND m.game_date < g.game_date
WHERE g.game_id IN (SELECT game_id FROM ({PREGAME_FEATURES_SQL}))
GROUP BY ALL
"""


def team_form_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute differences in season-to-date team averages per game, using only prior games."""
    return history.team_form(
        materialize(QueryInputs(spark, data_dir).unambiguous_history())
    )


TEAM_FORM_FEATURES_SQL = f"""
WITH games AS (SELECT * FROM ({PLAYED_GAMES_SQL}) WHERE game_date IS NOT NULL), appearances AS (
    SELECT game_id, season, game_date, 'home' AS side, home_team_id AS team_id, margin,
           fg_pct_home AS fg_pct
    FROM games
    UNION ALL
    SELECT game_id, season, game_date, 'away', away_team_id, -margin, fg_pct_away FROM games
), form AS (
    SELECT now.game_id, now.side, count(past.margin) AS gp, avg(past.margin) AS plus_minus,
           avg(past.fg_pct) AS fg_pct
    FROM appearances now LEFT JOIN appearances past
      ON past.season = now.season AND past.team_id = now.team_id AND past.game_date < now.game_date
    GROUP BY ALL
)
SELECT game_id, game_date, season, home_team_id, away_team_id, h.gp AS home_gp, a.gp AS away_gp,
       h.plus_minus - a.plus_minus AS plus_minus_diff, h.fg_pct - a.fg_pct AS fg_pct_diff,
       (margin > 0)::INT AS label
FROM games JOIN form h USING (game_id) JOIN form a USING (game_id)
WHERE h.side = 'home' AND a.side = 'away'
"""


def team_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each season's teams by point margin, adjusted for opponents and home advantage."""
    return ratings.compute_team_ratings(
        QueryInputs(spark, data_dir).history("distinct")
    )
