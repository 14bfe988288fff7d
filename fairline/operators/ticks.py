"""Convert raw vendor odds to ticks: one price per book, runner and timestamp."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    find_in_set,
    inline,
    lit,
    lower,
    struct,
    upper,
    when,
)

from fairline.functions.betting import AWAY, HOME
from fairline.functions.cleaning import blank_to_null, finite
from fairline.functions.odds import (
    POINTS_PER_LOG_ODDS,
    american_to_decimal,
    fair_price,
    margin_probability,
)
from fairline.functions.times import parse_timestamp, utc_midnight
from fairline.operators.keyed import RUNNER_KEY, repartition_by_input_size

MONEYLINE = "moneyline"
MOMENT_KEY = ("league", "game_id", "ts_utc")
QUOTE_KEY = (*MOMENT_KEY, "book")
TICK_KEY = (*QUOTE_KEY, "runner")
LOW_MARGIN_BOOK = "pelvane"

_MERGED_BY_MAX = ("price_decimal", "landed_at")


def normalize_ticks(raw_odds: DataFrame) -> DataFrame:
    """Normalize all vendor layouts to a common schema without dropping rows.

    Each row is parsed according to its ``file_header``: without a market column the market
    defaults to moneyline, and without a decimal price column prices are derived from American
    odds. Empty values in columns the file does have become null. Whitespace is not trimmed.
    """
    american_odds = when(
        _file_has_column("price_american"), finite(col("price_american"))
    )
    price = when(_file_has_column("price_decimal"), col("price_decimal")).otherwise(
        american_to_decimal(col("price_american"))
    )
    market = when(_file_has_column("market"), blank_to_null(col("market"))).otherwise(
        MONEYLINE
    )
    return raw_odds.withColumn("price_american", american_odds).withColumns(
        {
            "game_id": blank_to_null(col("game_id")),
            "ts_utc": parse_timestamp(col("ts_utc")),
            "book": lower(blank_to_null(col("book"))),
            "market": market,
            "runner": upper(blank_to_null(col("runner"))),
            "price_decimal": finite(price),
        }
    )


def filter_moneyline(ticks: DataFrame) -> DataFrame:
    """Keep the moneyline ticks for the home and away runners."""
    return ticks.filter((col("market") == MONEYLINE) & col("runner").isin(HOME, AWAY))


def dedupe_ticks(ticks: DataFrame) -> DataFrame:
    """Deduplicate moneyline ticks, keeping the highest price and the latest ``landed_at``.

    Books quote both sides at once, so aggregating them in one row halves the number of groups.
    Downstream aggregations by ``QUOTE_KEY`` or ``MOMENT_KEY`` need no additional shuffle.
    """
    sides = []
    for runner in (HOME, AWAY):
        is_runner = col("runner") == runner
        aggregates = [
            F.max(when(is_runner, col(name))).alias(name) for name in _MERGED_BY_MAX
        ]
        sides.append(
            struct(
                lit(runner).alias("runner"),
                F.max(is_runner).alias("quoted"),
                *aggregates
            )
        )
    quotes = (
        repartition_by_input_size(ticks, MOMENT_KEY)
        .groupBy(*QUOTE_KEY)
        .agg(array(*sides).alias("sides"))
    )
    exploded = quotes.select(
        *QUOTE_KEY, lit(MONEYLINE).alias("market"), inline("sides")
    )
    return exploded.filter("quoted").drop("quoted")


def clean_ticks(raw_odds: DataFrame) -> DataFrame:
    """Convert raw vendor odds to deduplicated moneyline ticks. Ticks with null values are kept."""
    return dedupe_ticks(filter_moneyline(normalize_ticks(raw_odds)))


def usable_ticks(ticks: DataFrame) -> DataFrame:
    """Keep the ticks that have a game ID, a timestamp, a book and a positive price."""
    return ticks.dropna(subset=["game_id", "ts_utc", "book", "price_decimal"]).filter(
        col("price_decimal") > 0
    )


def filter_books(ticks: DataFrame, books: Sequence[str] | None) -> DataFrame:
    """Keep the ticks from the given books; None keeps every book."""
    return ticks if books is None else ticks.filter(col("book").isin(list(books)))


def count_rejects(raw_odds: DataFrame) -> DataFrame:
    """Count each vendor file's usable rows, and its rejected rows by rejection reason."""

    def is_false_or_null(condition: Column) -> Column:
        return ~coalesce(condition, lit(False))

    validation_status = (
        when(is_false_or_null(col("market") == MONEYLINE), "other_market")
        .when(is_false_or_null(col("runner").isin(HOME, AWAY)), "other_runner")
        .when(col("game_id").isNull(), "no_game")
        .when(col("book").isNull(), "no_book")
        .when(col("ts_utc").isNull(), "bad_time")
        .when(is_false_or_null(col("price_decimal") > 0), "bad_price")
        .otherwise("usable")
    )
    counts = (
        normalize_ticks(raw_odds)
        .groupBy("league", "file_name", validation_status.alias("verdict"))
        .agg(count("*").alias("n_rows"))
    )
    file_row_count = F.sum("n_rows").over(Window.partitionBy("league", "file_name"))
    return counts.withColumn("share", col("n_rows") / file_row_count)


def best_american_odds(raw_odds: DataFrame) -> DataFrame:
    """Return each runner's best moneyline quoted in American odds, as ``odds_american``."""
    american_ticks = filter_moneyline(normalize_ticks(raw_odds)).filter(
        col("price_american") != 0
    )
    return american_ticks.groupBy(*RUNNER_KEY).agg(
        F.max("price_american").alias("odds_american")
    )


def price_from_margin(
    games: DataFrame,
    margin: str = "margin",
    scale: float = POINTS_PER_LOG_ODDS,
    book: str = LOW_MARGIN_BOOK,
) -> DataFrame:
    """Derive no-vig two-way prices from each game's margin, stamped at midnight UTC on its date.

    Prices derived from the final margin leak the outcome. Never train or backtest on them.
    """
    home_prob = margin_probability(col(margin), scale)
    sides = [
        struct(lit(runner).alias("runner"), fair_price(prob).alias("price_decimal"))
        for runner, prob in ((HOME, home_prob), (AWAY, 1 - home_prob))
    ]
    return games.select(
        "game_id",
        utc_midnight(col("game_date")).alias("ts_utc"),
        lit(book).alias("book"),
        lit(MONEYLINE).alias("market"),
        inline(array(*sides)),
        "home_team_id",
        "away_team_id",
    )


def _file_has_column(column: str) -> Column:
    return find_in_set(lit(column), col("file_header")) > 0
