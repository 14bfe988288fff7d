"""Look up the prices at which labelled runners could have been backed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by

from fairline import defaults
from fairline.operators.keyed import RUNNER_KEY, first_per_key, join_lookup
from fairline.operators.ticks import filter_books, usable_ticks


def get_prices_as_of(labels: DataFrame, ticks: DataFrame) -> DataFrame:
    """Return each book's latest price per runner at or before ``decision_ts``, even if stale."""
    joined = join_lookup(
        usable_ticks(ticks), labels.select(*RUNNER_KEY, "decision_ts"), RUNNER_KEY
    )
    return (
        joined.filter(col("ts_utc") <= col("decision_ts"))
        .groupBy(*RUNNER_KEY, "book")
        .agg(
            max_by("price_decimal", "ts_utc").alias("price"),
            F.max("ts_utc").alias("quoted_at"),
        )
    )


def with_best_price_as_of(
    labels: DataFrame,
    ticks: DataFrame,
    books: Sequence[str] | None = defaults.BACKTEST_BOOKS,
) -> DataFrame:
    """Add ``price_best``, ``best_book`` and ``quoted_at`` for the best price at decision time.

    Ties are broken by book name, and rows without a price are kept. ``labels`` is read twice.
    """
    prices = get_prices_as_of(labels, filter_books(ticks, books))
    best_prices = first_per_key(prices, RUNNER_KEY, [-col("price"), "book"]).select(
        *RUNNER_KEY,
        col("price").alias("price_best"),
        col("book").alias("best_book"),
        "quoted_at"
    )
    return labels.join(best_prices, list(RUNNER_KEY), "left")


def with_best_price_ever(
    labels: DataFrame,
    ticks: DataFrame,
    books: Sequence[str] | None = defaults.BACKTEST_BOOKS,
) -> DataFrame:
    """Add ``price_best`` as the all-time maximum, including post-decision prices (look-ahead)."""
    max_price = F.max("price_decimal").alias("price_best")
    best_prices = filter_books(ticks, books).groupBy(*RUNNER_KEY).agg(max_price)
    return labels.join(best_prices, list(RUNNER_KEY), "left")


PRICE_MODES = {"as_of": with_best_price_as_of, "all_time": with_best_price_ever}
