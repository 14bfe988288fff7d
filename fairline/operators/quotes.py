"""Live quote selection and as-of lookups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, struct, when

from fairline import defaults
from fairline.operators.keyed import first_per_key, join_lookup, last_per_key
from fairline.operators.series import with_preceding_max
from fairline.operators.team_names import TEAM_COLUMNS
from fairline.sources.scratch import materialize

FETCH_KEY = ("league", "fetched_at", "payload_id")
QUOTED_MATCHUP_KEY = ("payload_id", *TEAM_COLUMNS)
OK = "ok"
NO_ODDS = "no_odds"


def select_preferred_quotes(
    quotes: DataFrame, prefer: Sequence[str] = defaults.LIVE_BOOKS
) -> DataFrame:
    """Select one quote per payload and matchup, regardless of price.

    Books are ranked by their order in ``prefer``, then by name. Among duplicates, the first
    occurrence in the payload is kept.
    """
    book_order = [col("book") != book for book in prefer]
    return first_per_key(
        quotes, QUOTED_MATCHUP_KEY, [*book_order, "book", "game_pos", "book_pos"]
    )


def distinct_matchups(quotes: DataFrame) -> DataFrame:
    """Return each quoted matchup with its payload and book counts and first and last fetch times."""
    return quotes.groupBy("league", *TEAM_COLUMNS).agg(
        count_distinct("payload_id").alias("n_payloads"),
        count_distinct("book").alias("n_books"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )


def get_latest_fetches(fetches: DataFrame) -> DataFrame:
    """Return the latest fetch per league, breaking ties by last arrival (max ``payload_id``)."""
    return last_per_key(fetches, ["league"], ["fetched_at", "payload_id"])


def with_current_payload(requests: DataFrame, fetches: DataFrame) -> DataFrame:
    """Add the league's latest ``payload_id`` as of ``requested_at``, or null if there is none.

    This as-of join unions requests and fetches into one timeline per league and forward-fills the
    latest fetch, so each request matches at most one fetch.
    """
    fetch_events = fetches.select(
        "league",
        col("fetched_at").alias("_at"),
        lit(False).alias("_is_request"),
        struct("fetched_at", "payload_id").alias("_fetch"),
    )
    request_events = requests.withColumns(
        {"_at": col("requested_at"), "_is_request": lit(True)}
    )
    timeline = materialize(
        request_events.unionByName(fetch_events, allowMissingColumns=True)
    )
    order_by = ["_at", "_is_request", "request_id"]
    filled = with_preceding_max(
        timeline, ["league"], order_by, {"_latest": col("_fetch")}
    )
    return filled.filter("_is_request").select(*requests.columns, "_latest.payload_id")


def lookup_quotes(
    requests: DataFrame, fetches: DataFrame, quotes: DataFrame
) -> DataFrame:
    """Add a quote from the latest payload as of each request, using the first book by name.

    ``status`` is 'no_odds' if that payload lacks the matchup, with no fallback to older payloads.
    """
    selected = select_preferred_quotes(quotes, prefer=()).select(
        *QUOTED_MATCHUP_KEY, "book", "home_odds", "away_odds"
    )
    joined = join_lookup(
        with_current_payload(requests, fetches), selected, QUOTED_MATCHUP_KEY, "left"
    )
    return joined.withColumn(
        "status", when(col("book").isNull(), NO_ODDS).otherwise(OK)
    )
