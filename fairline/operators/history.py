"""Game history and the point-in-time team features derived from it."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from fairline import defaults
from fairline.functions.betting import margin_label
from fairline.functions.cleaning import (
    blank_to_null,
    finite,
    plain_decimal,
    whole_number,
)
from fairline.functions.times import parse_date
from fairline.operators.keyed import join_lookup, drop_conflicting_keys

LEGACY = "legacy"
MODERN = "modern"
TEAM_PAIR = ("home_team_id", "away_team_id")

_LOG_STRING_COLUMNS = (
    "game_date",
    "season_id",
    "game_id",
    "team_abbreviation",
    "team_name",
    "matchup",
    "wl",
)
_LOG_RATE_COLUMNS = ("fg_pct", "fg3_pct", "ft_pct")
_GAME_STATS = ("pts_home", "pts_away", "fg_pct_home", "fg_pct_away")
_DUPLICATE_STRATEGIES = {
    "multiply": lambda df: df,
    "distinct": lambda df: df.distinct(),
    "unambiguous": lambda df: drop_conflicting_keys(df, ["game_id"]),
}


def clean_game_logs(
    logs: DataFrame, min_season_id: int = defaults.MIN_SEASON_ID
) -> DataFrame:
    """Clean the team logs from ``min_season_id`` onward, and add ``log_date`` and ``team_win``.

    A season id is a phase digit followed by the year, and is compared as a single number. So
    22020 includes the playoffs (4) of every year and excludes every preseason (1).
    """
    cleaned = logs.filter(whole_number(col("season_id")) >= min_season_id).withColumns(
        {name: blank_to_null(col(name)) for name in _LOG_STRING_COLUMNS}
        | {name: finite(col(name)) for name in _LOG_RATE_COLUMNS}
    )
    return cleaned.withColumns(
        {
            "log_date": parse_date(col("game_date")),
            "team_win": (col("wl") == "W").cast("int"),
        }
    )


def pair_game_logs(logs: DataFrame, duplicate_strategy: str = "multiply") -> DataFrame:
    """Join cleaned home and away logs on ``game_id`` to produce history rows.

    ``duplicate_strategy`` handles a side that is logged more than once. The default, 'multiply',
    lets the join fan out. The others deduplicate before the join to avoid a row explosion:
    'distinct' removes exact duplicates, and 'unambiguous' also drops games whose logs conflict.
    """
    home = logs.filter(col("matchup").like("%vs_%")).select(
        "game_id",
        col("log_date").alias("game_date"),
        col("season_id").alias("season"),
        col("team_win").alias("home_win"),
        *_side_columns("home"),
    )
    away = logs.filter(col("matchup").contains("@")).select(
        "game_id", *_side_columns("away")
    )
    deduplicate = _DUPLICATE_STRATEGIES[duplicate_strategy]
    return _to_history_schema(
        deduplicate(home).join(deduplicate(away), "game_id"), MODERN
    )


def conform_legacy_games(games: DataFrame) -> DataFrame:
    """Conform legacy one-row-per-game data to the history schema, keyed by date and teams."""
    date_str = blank_to_null(col("game_date_est"))
    home = col("team_id_home")
    away = col("team_id_away")
    game_id = concat(
        date_str, lit("_"), home.cast("string"), lit("_"), away.cast("string")
    )
    conformed = games.select(
        game_id.alias("game_id"),
        parse_date(date_str).alias("game_date"),
        col("season").cast("string"),
        home.alias("home_team_id"),
        away.alias("away_team_id"),
        *[plain_decimal(col(name)).alias(name) for name in _GAME_STATS],
        col("home_team_wins").alias("home_win"),
    )
    return _to_history_schema(conformed, LEGACY)


def build_game_history(
    legacy_games: DataFrame | None,
    game_logs: DataFrame | None,
    duplicate_strategy: str = "multiply",
) -> DataFrame:
    """Union the raw legacy and modern inputs into one table of games. At least one is required.

    A game present in both eras appears twice. See ``pair_game_logs`` for ``duplicate_strategy``.
    """
    era_dfs = []
    if legacy_games is not None:
        era_dfs.append(conform_legacy_games(legacy_games))
    if game_logs is not None:
        era_dfs.append(pair_game_logs(clean_game_logs(game_logs), duplicate_strategy))
    if not era_dfs:
        raise ValueError("A game history needs legacy games, team game logs or both.")
    return reduce(DataFrame.unionByName, era_dfs)


def filter_played_games(history: DataFrame) -> DataFrame:
    """Return the modern games usable for training: no conflicting rows and a non-null margin."""
    modern = history.filter(col("era") == MODERN)
    return drop_conflicting_keys(modern, ["game_id"]).filter(col("margin").isNotNull())


def head_to_head(games: DataFrame, history: DataFrame) -> DataFrame:
    """Compute each game's head-to-head stats from earlier dates with the same home and away team.

    History rows are deduplicated on date, teams and points.
    """
    join_keys = [*TEAM_PAIR, "game_date"]
    meetings = (
        history.select(*join_keys, "pts_home", "pts_away", "margin").dropna().distinct()
    )
    games = games.select("game_id", *join_keys)
    events = meetings.unionByName(
        games.select(*join_keys).dropna(), allowMissingColumns=True
    )
    margin = col("margin")
    prior_stats = _aggregate_prior_dates(
        events,
        TEAM_PAIR,
        sums={
            "met": count(margin),
            "points": F.sum(margin),
            "wins": count_if(margin > 0),
        },
        peaks={"last_met": F.max(when(margin.isNotNull(), col("game_date")))},
    )
    return join_lookup(games, prior_stats, join_keys, "left").select(
        *games.columns,
        coalesce("met", lit(0)).alias("n_meetings"),
        try_divide("points", "met").alias("mean_margin"),
        try_divide("wins", "met").alias("home_win_rate"),
        "last_met",
    )


def team_form(games: DataFrame) -> DataFrame:
    """Compute the home-minus-away differences in season-to-date averages for each played game.

    Only games on earlier dates are included, which prevents target leakage.
    """
    games = games.dropna(subset=["game_date", "margin"])
    team_games = games.select(
        "season",
        "game_date",
        inline(array(_team_game_struct("home", 1), _team_game_struct("away", -1))),
    )
    totals = {
        "played": count("*"),
        "points": F.sum("own_margin"),
        "rated": count("own_fg_pct"),
        "rates": F.sum("own_fg_pct"),
    }
    form = _aggregate_prior_dates(
        team_games, ["season", "team_id"], sums=totals, peaks={}
    )
    for side in ("home", "away"):
        team_col = f"{side}_team_id"
        side_form = form.select(
            "season",
            "game_date",
            col("team_id").alias(team_col),
            coalesce("played", lit(0)).alias(f"{side}_gp"),
            try_divide("points", "played").alias(f"{side}_plus_minus"),
            try_divide("rates", "rated").alias(f"{side}_fg_pct"),
        )
        games = join_lookup(games, side_form, ["season", "game_date", team_col], "left")
    return games.select(
        "game_id",
        "game_date",
        "season",
        *TEAM_PAIR,
        "home_gp",
        "away_gp",
        (col("home_plus_minus") - col("away_plus_minus")).alias("plus_minus_diff"),
        (col("home_fg_pct") - col("away_fg_pct")).alias("fg_pct_diff"),
        margin_label(col("margin")).alias("label"),
    )


def _side_columns(side: str) -> list[Column]:
    return [
        col("team_id").alias(f"{side}_team_id"),
        col("pts").cast("double").alias(f"pts_{side}"),
        col("fg_pct").alias(f"fg_pct_{side}"),
    ]


def _to_history_schema(games: DataFrame, era: str) -> DataFrame:
    return games.select(
        lit(era).alias("era"),
        "game_id",
        "game_date",
        "season",
        *TEAM_PAIR,
        *_GAME_STATS,
        "home_win",
        (col("pts_home") - col("pts_away")).alias("margin"),
        (col("fg_pct_home") - col("fg_pct_away")).alias("fg_diff"),
    )


def _team_game_struct(side: str, sign: int) -> Column:
    return struct(
        col(f"{side}_team_id").alias("team_id"),
        (col("margin") * sign).alias("own_margin"),
        col(f"fg_pct_{side}").alias("own_fg_pct"),
    )


def _aggregate_prior_dates(
    events: DataFrame,
    keys: Sequence[str],
    sums: Mapping[str, Column],
    peaks: Mapping[str, Column],
) -> DataFrame:
    """Compute running sums and maxima of daily aggregates per key, excluding the current date.

    Pre-aggregating by date bounds each window partition by the number of dates, not games.
    """
    daily = events.groupBy(*keys, "game_date").agg(
        *[expr.alias(name) for name, expr in {**sums, **peaks}.items()]
    )
    date_window = Window.partitionBy(*keys).orderBy("game_date")
    prior_dates = date_window.rowsBetween(Window.unboundedPreceding, -1)
    return daily.withColumns(
        {name: F.sum(name).over(prior_dates) for name in sums}
        | {name: F.max(name).over(prior_dates) for name in peaks}
    )
