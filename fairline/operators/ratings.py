"""Team ratings per season: point margins adjusted for opponents and home advantage.

The model is ``margin = home_edge + rating[home] - rating[away]``, fitted by least squares with a
ridge penalty on the ratings. The fit depends only on the game count and total margin per pair of
teams, so games are aggregated to those totals on the map side, regardless of input size.

For a season of n games with total margin m, eliminating ``home_edge`` gives the system

    (L + penalty * I - c c' / n) rating = g - c m / n

where L is the Laplacian of the matchup graph, c is each team's home games minus its away games,
and g is its total margin. The matrix is positive definite, so the system is solved by the conjugate
gradient method for all seasons at once, with every vector stored in a DataFrame.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    first,
    inline,
    lit,
    struct,
    try_divide,
)

from fairline.operators.history import TEAM_PAIR
from fairline.operators.keyed import join_lookup
from fairline.sources.scratch import materialize

RIDGE_PENALTY = 1.0
# Convergence tolerance: an upper bound on the error in any rating.
TOLERANCE = 1e-8
MAX_ITERATIONS = 1_000

TEAM_KEY = ["season", "team_id"]


def compute_team_ratings(
    history: DataFrame, penalty: float = RIDGE_PENALTY
) -> DataFrame:
    """Return ``n_games``, ``rating`` and the season's ``home_edge`` for each season and team."""
    matchups = materialize(_aggregate_matchups(history))
    teams = matchups.groupBy(*TEAM_KEY).agg(
        *[
            F.sum(name).alias(name)
            for name in ("n_games", "home_surplus", "margin", "home_margin")
        ]
    )
    seasons = teams.groupBy("season").agg(
        (F.sum("n_games") / 2).alias("season_games"),
        (F.sum("home_margin") / F.sum("n_games")).alias("mean_margin"),
    )
    rhs = col("margin") - col("home_surplus") * col("mean_margin")
    teams = join_lookup(teams, seasons, ["season"]).withColumn("residual", rhs)
    ratings = _solve_ratings(teams, matchups, penalty)
    explained_margin = F.sum(col("home_surplus") * col("rating") / col("season_games"))
    with_edge = _with_season_totals(
        ratings, home_edge=first("mean_margin") - explained_margin
    )
    return with_edge.select(*TEAM_KEY, "n_games", "rating", "home_edge")


def _aggregate_matchups(history: DataFrame) -> DataFrame:
    """Aggregate deduplicated games per season and team pair, once from each team's perspective."""
    home, away = map(col, TEAM_PAIR)
    games = history.dropna(subset=["season", "margin"]).filter(home != away).distinct()
    sides = [
        struct(
            team.alias("team_id"),
            opponent.alias("opponent_id"),
            lit(sign).alias("sign"),
        )
        for team, opponent, sign in ((home, away, 1), (away, home, -1))
    ]
    return (
        games.select("season", "margin", inline(array(*sides)))
        .groupBy(*TEAM_KEY, "opponent_id")
        .agg(
            count("*").alias("n_games"),
            F.sum("sign").alias("home_surplus"),
            F.sum(col("sign") * col("margin")).alias("margin"),
            F.sum("margin").alias("home_margin"),
        )
    )


def _solve_ratings(teams: DataFrame, matchups: DataFrame, penalty: float) -> DataFrame:
    """Solve for the ``rating`` column that reduces each team's ``residual`` to 0.

    Uses the Chronopoulos and Gear (1989) conjugate gradient variant with a diagonal preconditioner.
    All inner products come from the same state, so each iteration materializes only one DataFrame.
    """
    residual = col("residual")
    home_surplus = col("home_surplus")
    scaled_residual = residual / (col("n_games") + penalty)
    laplacian_term = residual - col("pull")

    def with_opponent_sums(state: DataFrame) -> DataFrame:
        opponents = state.select(*TEAM_KEY, scaled_residual).toDF(
            "season", "opponent_id", "scaled"
        )
        joined = join_lookup(matchups, opponents, ["season", "opponent_id"])
        sums = joined.groupBy(*TEAM_KEY).agg(
            F.sum(col("n_games") * col("scaled")).alias("pull")
        )
        return materialize(state.join(sums, TEAM_KEY))

    solver_cols = ("rating", "direction", "product", "last_error", "last_step")
    initial_state = teams.withColumns(dict.fromkeys(solver_cols, lit(0.0)))
    gamma, home_correction, beta, alpha = map(
        col, ("error", "tilt", "momentum", "last_step")
    )
    delta = col("stiffness") - home_correction * home_correction * col("season_games")
    state = with_opponent_sums(initial_state)
    for _ in range(MAX_ITERATIONS):
        if (state.agg(F.sum(residual * residual)).first()[0] or 0) <= (
            TOLERANCE * penalty
        ) ** 2:
            return state
        with_totals = _with_season_totals(
            state,
            error=F.sum(scaled_residual * residual),
            stiffness=F.sum(scaled_residual * laplacian_term),
            tilt=F.sum(scaled_residual * home_surplus / col("season_games")),
        )
        with_step = with_totals.withColumn(
            "momentum", _safe_divide(gamma, col("last_error"))
        ).withColumns(
            {
                "direction": scaled_residual + beta * col("direction"),
                "product": laplacian_term
                - home_surplus * home_correction
                + beta * col("product"),
                "last_step": _safe_divide(
                    gamma, delta - beta * _safe_divide(gamma, alpha)
                ),
                "last_error": gamma,
            }
        )
        next_state = with_step.withColumns(
            {
                "rating": col("rating") + alpha * col("direction"),
                "residual": residual - alpha * col("product"),
            }
        )
        state = with_opponent_sums(next_state.select(*initial_state.columns))
    raise ArithmeticError(
        f"Team ratings did not converge in {MAX_ITERATIONS} iterations."
    )


def _with_season_totals(teams: DataFrame, **totals: Column) -> DataFrame:
    seasons = teams.groupBy("season").agg(
        *[value.alias(name) for name, value in totals.items()]
    )
    return join_lookup(teams, seasons, ["season"])


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide, returning 0 on division by zero so that already solved seasons take steps of 0."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))
