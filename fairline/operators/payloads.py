"""Parse JSON responses from the live odds API into two-way quotes."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    get,
    inline,
    lit,
    map_keys,
    posexplode,
    size,
    when,
)

from fairline import defaults
from fairline.operators.team_names import (
    TEAM_COLUMNS,
    canonicalize_teams,
    filter_roster,
)

GAME_SCHEMA = """
    home_team string,
    away_team string,
    bookmakers array<struct<
        key: string,
        markets: array<struct<outcomes: array<struct<name: string, price: double>>>>
    >>
"""
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
ENTRY_KEY = ("payload_id", "game_pos", "book_pos")
QUOTE_COLUMNS = (*ENTRY_KEY, "league", "fetched_at", *TEAM_COLUMNS, "book")


def parse_payload_games(body: Column) -> Column:
    """Return each game's JSON string, or null if the body is not a well-formed JSON array.

    The body is wrapped in an object before parsing, because Spark would otherwise accept trailing
    text after the closing bracket.
    """
    wrapped = concat(lit('{"games":'), body, lit(',"end":[]}'))
    parsed = from_json(wrapped, "map<string, array<string>>", STRICT_JSON)
    # Filter a single-element array to validate the keys without parsing the JSON twice.
    valid = F.filter(
        array(parsed), lambda fields: map_keys(fields) == lit(["games", "end"])
    )
    return get(valid, 0)["games"]


def filter_successful_fetches(payloads: DataFrame) -> DataFrame:
    """Keep responses with a (possibly empty) game list; drop error objects and truncated bodies."""
    return payloads.filter(parse_payload_games(col("payload_json")).isNotNull())


def flatten_bookmakers(
    payloads: DataFrame, books: Sequence[str] = defaults.LIVE_BOOKS
) -> DataFrame:
    """Return one row per game and selected book whose first market has exactly two ``outcomes``.

    ``game_pos`` and ``book_pos`` are array indices in the raw response. Games are parsed
    individually so that a malformed game does not affect the others.
    """
    fetch_cols = ("payload_id", "league", "fetched_at")
    games = (
        payloads.select(
            *fetch_cols,
            posexplode(parse_payload_games(col("payload_json"))).alias(
                "game_pos", "game"
            )
        )
        .select(*fetch_cols, "game_pos", inline(array(from_json("game", GAME_SCHEMA))))
        .filter((col("home_team") != "") & (col("away_team") != ""))
    )
    entries = games.select(
        "*", posexplode("bookmakers").alias("book_pos", "entry")
    ).withColumns(
        {"book": col("entry.key"), "outcomes": get("entry.markets", 0)["outcomes"]}
    )
    is_eligible = col("book").isin(list(books)) & (size("outcomes") == 2)
    return entries.filter(is_eligible).select(*QUOTE_COLUMNS, "outcomes")


def prices_by_name(entries: DataFrame) -> DataFrame:
    """Price each side from the first outcome matching its name; drop entries missing a price."""

    def get_team_price(team_col: str) -> Column:
        first, second = _both_outcomes()
        return when(first["name"] == col(team_col), first["price"]).when(
            second["name"] == col(team_col), second["price"]
        )

    quotes = _with_prices(
        entries, get_team_price("home_team"), get_team_price("away_team")
    )
    return quotes.dropna(subset=["home_odds", "away_odds"])


def prices_by_position(entries: DataFrame) -> DataFrame:
    """Assign the first outcome to the home team if its name matches, otherwise to the away team.

    All entries are kept, including those with misspelt outcome names.
    """
    first, second = _both_outcomes()
    is_home_first = first["name"] == col("home_team")
    home_odds = when(is_home_first, first["price"]).otherwise(second["price"])
    away_odds = when(is_home_first, second["price"]).otherwise(first["price"])
    return _with_prices(entries, home_odds, away_odds)


def extract_live_quotes(
    payloads: DataFrame,
    roster: DataFrame | None = None,
    aliases: DataFrame | None = None,
    pricing: Callable[[DataFrame], DataFrame] = prices_by_name,
    books: Sequence[str] = defaults.LIVE_BOOKS,
) -> DataFrame:
    """Extract quotes from payloads, optionally canonicalizing team names and filtering by roster.

    Outcomes are matched to teams before aliases are resolved, since the API uses the same spelling
    for both.
    """
    quotes = pricing(flatten_bookmakers(payloads, books))
    if aliases is not None:
        quotes = canonicalize_teams(quotes, aliases)
    return quotes if roster is None else filter_roster(quotes, roster)


def _both_outcomes() -> tuple[Column, Column]:
    return get("outcomes", 0), get("outcomes", 1)


def _with_prices(entries: DataFrame, home: Column, away: Column) -> DataFrame:
    return entries.select(
        *QUOTE_COLUMNS, home.alias("home_odds"), away.alias("away_odds")
    )
