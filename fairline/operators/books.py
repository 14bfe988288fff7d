"""Bookmaker pricing analytics: margins, line movement and best prices over time."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    dense_rank,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    stddev_samp,
    struct,
    trunc,
    when,
    xxhash64,
)

from fairline import defaults
from fairline.functions.betting import AWAY, HOME
from fairline.functions.odds import implied_probability, no_vig_probability, vig_spread
from fairline.functions.thresholds import DECIMALS, above, at_least, below
from fairline.functions.times import seconds_between, utc_date, utc_year
from fairline.operators.games import with_minutes_to_start
from fairline.operators.keyed import GAME_KEY, repartition_by_input_size
from fairline.operators.series import (
    SEGMENT,
    segment_series,
    with_lookback,
    with_preceding_sums,
)
from fairline.operators.ticks import QUOTE_KEY, TICK_KEY, usable_ticks

LINE_KEY = (*GAME_KEY, "book", "runner")
# 2^14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_PRECISION = 14


def two_way_quotes(ticks: DataFrame) -> DataFrame:
    """Return ``home`` and ``away`` prices for each timestamp at which a book quoted both sides."""
    prices = [
        F.max(_for_runner(runner, col("price_decimal"))).alias(runner.lower())
        for runner in (HOME, AWAY)
    ]
    return (
        usable_ticks(ticks)
        .groupBy(*QUOTE_KEY)
        .agg(*prices)
        .dropna(subset=["home", "away"])
    )


def closing_forecasts(ticks: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return each book's no-vig home win probability, ``p_home``, from its last pregame quote."""
    quotes = with_minutes_to_start(two_way_quotes(ticks), schedule)
    p_home = no_vig_probability(1 / col("home"), 1 / col("away"))
    pregame_ts = when(col("mins_to_start") >= 0, col("ts_utc"))
    forecasts = quotes.groupBy(*GAME_KEY, "book").agg(
        max_by(p_home, pregame_ts).alias("p_home")
    )
    return forecasts.dropna(subset=["p_home"])


def book_margins(ticks: DataFrame, max_vig: float = defaults.MAX_VIG) -> DataFrame:
    """Aggregate each book's vig by month from its two-way quotes.

    Books may quote each game just once, so a distinct count of games can take as much memory as
    the quotes. They are therefore pre-aggregated by game, with the partition count scaled to the
    input size.
    """
    month = trunc(utc_date(col("ts_utc")), "month").alias("month_start")
    quotes = two_way_quotes(ticks).select(
        *GAME_KEY, "book", month, _vig_of_prices(col("home"), col("away")).alias("vig")
    )
    vig = col("vig")
    keys = ("league", "book", "month_start")
    game_totals = (
        repartition_by_input_size(quotes, [*keys, "game_id"])
        .groupBy(*keys, "game_id")
        .agg(
            count("*").alias("n_quotes"),
            F.sum(vig).alias("total_vig"),
            count_if(below(vig, 0.0)).alias("n_negative"),
            count_if(at_least(vig, max_vig)).alias("n_excessive"),
        )
    )
    return game_totals.groupBy(*keys).agg(
        F.sum("n_quotes").alias("n_quotes"),
        count("*").alias("n_games"),
        (F.sum("total_vig") / F.sum("n_quotes")).alias("mean_vig"),
        F.sum("n_negative").alias("n_negative"),
        F.sum("n_excessive").alias("n_excessive"),
    )


def line_movement(ticks: DataFrame, schedule: DataFrame) -> DataFrame:
    """Summarize price movement per book and runner, from the opening price to game start."""
    price = col("price_decimal")
    price_delta = col("step")

    def with_price_delta(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn("step", price - lag(price).over(window))

    deltas = with_lookback(
        _usable_prices(ticks), LINE_KEY, ["ts_utc"], 1, with_price_delta
    )
    pregame = with_minutes_to_start(deltas, schedule).filter(col("mins_to_start") >= 0)
    open_price = min_by(price, "ts_utc")
    close_price = max_by(price, "ts_utc")
    return pregame.groupBy(*LINE_KEY).agg(
        count("*").alias("n_ticks"),
        open_price.alias("open_price"),
        close_price.alias("close_price"),
        (1 / close_price - 1 / open_price).alias("prob_move"),
        count_if(above(F.abs(price_delta), 0.0)).alias("n_changes"),
        stddev_samp(price_delta).alias("volatility"),
    )


def best_price_timeline(ticks: DataFrame) -> DataFrame:
    """Return each side's best active price and its book at every timestamp a game was quoted.

    A tick is forward-filled until its book quotes that runner again. Games with many ticks are
    split into segments, each seeded with the prices active at its start, and the remaining work
    needs one shuffle by segment. Assumes at most one price per timestamp, book and side.
    """
    segments = segment_series(_usable_prices(ticks), GAME_KEY, ["ts_utc"])
    prices = segments.rows
    if segments.long_rows is not None:
        prices = prices.unionByName(
            _carry_forward_prices(segments.long_rows), allowMissingColumns=True
        )

    segment_key = [SEGMENT, *GAME_KEY]
    ts_rank = col("moment")
    # Rank 1 is the latest, so a price is active from its own rank down to its successor's rank + 1.
    latest_first = Window.partitionBy(*segment_key).orderBy(desc("ts_utc"))
    successor_rank = lag(ts_rank, default=0).over(
        Window.partitionBy(SEGMENT, *LINE_KEY).orderBy(ts_rank)
    )
    active_prices = (
        repartition_by_input_size(prices, segment_key)
        .withColumn("moment", dense_rank().over(latest_first))
        .withColumn("until", successor_rank + 1)
        .withColumn("at", explode(sequence("until", ts_rank)))
    )

    offer = struct((-col("price_decimal")).alias("cost"), "book")
    best_offers = active_prices.groupBy(*segment_key, "at").agg(
        F.max(when(ts_rank == col("at"), col("ts_utc"))).alias("ts_utc"),
        F.min(_for_runner(HOME, offer)).alias("home"),
        F.min(_for_runner(AWAY, offer)).alias("away"),
    )
    home_best = -col("home.cost")
    away_best = -col("away.cost")
    vig = _vig_of_prices(home_best, away_best)
    return best_offers.filter(col("ts_utc").isNotNull()).select(
        *GAME_KEY,
        "ts_utc",
        home_best.alias("home_best"),
        col("home.book").alias("home_book"),
        away_best.alias("away_best"),
        col("away.book").alias("away_book"),
        vig.alias("vig_spread"),
        coalesce(below(vig, 0.0), lit(False)).alias("is_negative_vig"),
    )


def find_negative_vig_intervals(timeline: DataFrame) -> DataFrame:
    """Find the maximal runs of negative-vig rows in a stored ``best_price_timeline``.

    During such an interval, backing both sides at the best prices is an arbitrage. It ends at the
    game's next timestamp, ``closed_ts``, or at its own last timestamp if there is none. The
    ``deepest_*`` columns come from the row with the lowest vig, the earliest on a tie.

    Gaps and islands: an interval's rows and the row that closes it are preceded by the same number
    of rows without negative vig, so that count is the grouping key.
    """
    is_negative = col("is_negative_vig")
    numbered = with_preceding_sums(
        timeline, GAME_KEY, ["ts_utc"], {"spell": (~is_negative).cast("int")}
    )
    negative_vig_ts = when(is_negative, col("ts_utc"))
    vig = col("vig_spread")
    vig_sort_key = struct(
        F.round(vig, DECIMALS), "ts_utc", vig, "home_book", "away_book"
    )
    intervals = numbered.groupBy(*GAME_KEY, "spell").agg(
        F.min(negative_vig_ts).alias("first_ts"),
        F.max(negative_vig_ts).alias("last_ts"),
        F.max(when(~is_negative, col("ts_utc"))).alias("closed_ts"),
        count(negative_vig_ts).alias("n_moments"),
        F.min(when(is_negative, vig_sort_key)).alias("deepest"),
    )
    duration = seconds_between(col("first_ts"), coalesce("closed_ts", "last_ts"))
    return intervals.filter(col("n_moments") > 0).select(
        *intervals.drop("spell", "deepest").columns,
        duration.alias("duration_seconds"),
        col("deepest.ts_utc").alias("deepest_ts"),
        col("deepest.vig_spread").alias("deepest_vig"),
        "deepest.home_book",
        "deepest.away_book",
    )


def approx_book_coverage(ticks: DataFrame) -> DataFrame:
    """Estimate each book's distinct games and (game, timestamp) pairs, per year and overall.

    HyperLogLog sketches are built once per year, then merged for the overall figures.
    """
    year = utc_year(col("ts_utc")).cast("string").alias("year")
    yearly_sketches = (
        usable_ticks(ticks)
        .groupBy("league", "book", year)
        .agg(
            count("*").alias("n_ticks"),
            hll_sketch_agg(xxhash64("game_id"), SKETCH_PRECISION).alias("games"),
            hll_sketch_agg(xxhash64("game_id", "ts_utc"), SKETCH_PRECISION).alias(
                "moments"
            ),
        )
    )
    return (
        yearly_sketches.withColumn("period", explode(array("year", lit("all"))))
        .groupBy("league", "book", "period")
        .agg(
            F.sum("n_ticks").alias("n_ticks"),
            hll_sketch_estimate(hll_union_agg("games")).alias("approx_games"),
            hll_sketch_estimate(hll_union_agg("moments")).alias("approx_moments"),
        )
    )


def _carry_forward_prices(segmented_prices: DataFrame) -> DataFrame:
    """Return the prices active at the start of each segment after the first.

    These rows have no timestamp, so they sort as the oldest in their segment.
    """
    last_prices = segmented_prices.groupBy(*LINE_KEY, SEGMENT).agg(
        max_by("price_decimal", "ts_utc").alias("price_decimal")
    )
    next_quoted_segment = lead(SEGMENT).over(
        Window.partitionBy(*LINE_KEY).orderBy(SEGMENT)
    )
    final_segment = F.max(SEGMENT).over(Window.partitionBy(*GAME_KEY))
    return (
        last_prices.withColumn("until", coalesce(next_quoted_segment, final_segment))
        .filter(col(SEGMENT) < col("until"))
        .withColumn(SEGMENT, explode(sequence(col(SEGMENT) + 1, "until")))
        .drop("until")
    )


def _usable_prices(ticks: DataFrame) -> DataFrame:
    return usable_ticks(ticks).select(*TICK_KEY, "price_decimal")


def _for_runner(runner: str, value: Column) -> Column:
    return when(col("runner") == runner, value)


def _vig_of_prices(home: Column, away: Column) -> Column:
    return vig_spread(implied_probability(home), implied_probability(away))
