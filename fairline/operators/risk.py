"""Estimate the sampling variability of a backtest by bootstrapping its games."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    floor,
    lit,
    log1p,
    sequence,
    sort_array,
    struct,
    try_divide,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from fairline import defaults
from fairline.operators.keyed import GAME_KEY
from fairline.operators.resampling import PATH_SCHEMA, simulate_replicates
from fairline.operators.series import with_preceding_sums
from fairline.sources.scratch import materialize

REPLICATES = 1000
# Paths are simulated in chunks of this many games to avoid holding all samples in memory.
STRETCH_GAMES = 50_000
# Per-game growth is sent to tasks in pages of this many values.
PAGE_GAMES = 10_000
REPLICATE = ("league", "replicate_no")


def bootstrap_bankroll_risk(
    signals: DataFrame,
    replicates: int = REPLICATES,
    seed: int = defaults.SEED,
    stretch_games: int = STRETCH_GAMES,
) -> DataFrame:
    """Bootstrap each league's bankroll path, returning one row per league and replicate.

    Each replicate resamples the n games with a bet n times, with replacement, and accumulates their
    log growth from 0. ``log_growth`` is the final value and ``log_drawdown`` the maximum drawdown.
    Games are sampled by hashing the draw index, so row order and partitioning have no effect.

    Samples far outnumber games, so they are never joined or shuffled. Instead, replicates are split
    into batches, and each batch's task receives the league's growth values (8 bytes per game).
    """
    if replicates < 1:
        raise ValueError(f"There must be at least one replicate, not {replicates}.")
    bankroll_return = try_divide(col("pnl"), col("bankroll") - col("pnl"))
    # Sum as decimals, because floating-point sums depend on row order.
    growth = F.sum(log1p(bankroll_return).cast("decimal(24, 20)")).alias("growth")
    games = materialize(signals.where("is_bet").groupBy(*GAME_KEY).agg(growth))
    leagues = games.groupBy("league").agg(
        count("*").alias("n_games"),
        F.sum("growth").cast("double").alias("observed_growth"),
    )
    n_batches = min(replicates, signals.sparkSession.sparkContext.defaultParallelism)
    seeds = (
        leagues.select("league", _explode_range(1, replicates).alias("replicate_no"))
        .withColumn("seed", xxhash64(lit(seed), *REPLICATE))
        .withColumn("lot", col("replicate_no") % n_batches)
    )
    pages = materialize(_paginate_growth(games)).withColumn(
        "lot", _explode_range(0, n_batches - 1)
    )

    def group_by_batch(df: DataFrame):
        return df.repartition(4 * n_batches, "league", "lot").groupBy("league", "lot")

    def simulate(batch: pa.Table, batch_pages: pa.Table) -> pa.Table:
        return simulate_replicates(batch, batch_pages, stretch_games)

    paths = (
        group_by_batch(seeds)
        .cogroup(group_by_batch(pages))
        .applyInArrow(simulate, from_arrow_schema(PATH_SCHEMA))
    )
    metric_cols = "n_games", "observed_growth", "log_growth", "log_drawdown"
    return paths.join(leagues, "league").select(*REPLICATE, *metric_cols)


def _paginate_growth(games: DataFrame) -> DataFrame:
    """Collect each league's growth values into numbered pages, ordered by ``game_id``."""
    numbered = with_preceding_sums(games, ["league"], ["game_id"], {"game_no": lit(1)})
    game = struct("game_no", col("growth").cast("double").alias("growth"))
    page = floor(col("game_no") / PAGE_GAMES).alias("page")
    sorted_games = sort_array(collect_list(game))
    return numbered.groupBy("league", page).agg(sorted_games["growth"].alias("growth"))


def _explode_range(first: int, last: int):
    return explode(sequence(lit(first), lit(last)))
