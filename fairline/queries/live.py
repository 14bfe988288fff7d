"""Queries on the live odds service's responses and on users' matchup requests."""

from pyspark.sql import DataFrame, SparkSession

from fairline.defaults import FOOTBALL
from fairline.desk import Desk
from fairline.operators import quotes, team_names, value
from fairline.operators.payloads import prices_by_position, filter_successful_fetches
from fairline.operators.team_stats import ALL_STATS, with_differentials
from fairline.plans import ingest
from fairline.queries.history import HOOP_TEAM_SNAPSHOT_SQL, TEAM_EFFICIENCY_SQL
from fairline.queries.inputs import QueryInputs
from fairline.sources.landing import MATCHUP_REQUESTS, ODDS_PAYLOADS

SUCCESSFUL_FETCHES_SQL = """
SELECT * FROM (SELECT *, try_cast(payload_json AS JSON) AS body FROM odds_payloads)
WHERE json_type(body) = 'ARRAY'
"""

BOOK_ENTRIES_SQL = f"""
WITH games AS (
    SELECT payload_id, league, fetched_at, unnest(body::JSON[]) AS game,
           generate_subscripts(body::JSON[], 1) - 1 AS game_pos
    FROM ({SUCCESSFUL_FETCHES_SQL})
), entries AS (
    SELECT *, unnest(game -> '$.bookmakers[*]') AS entry,
           generate_subscripts(json_extract(game, '$.bookmakers[*]'), 1) - 1 AS book_pos
    FROM games
)
SELECT payload_id, game_pos::INT AS game_pos, book_pos::INT AS book_pos, league, fetched_at,
       game ->> 'home_team' AS home_team, game ->> 'away_team' AS away_team,
       entry ->> 'key' AS book,
       from_json(json_extract(entry, '$.markets[0].outcomes'),
                 '[{{"name": "VARCHAR", "price": "DOUBLE"}}]') AS outcomes
FROM entries
WHERE home_team <> '' AND away_team <> '' AND book IN ('dunlark', 'fenwyx') AND len(outcomes) = 2
"""

QUOTES_BY_NAME_SQL = f"""
SELECT * FROM (
    SELECT * EXCLUDE (outcomes),
           [o.price FOR o IN outcomes IF o.name = home_team][1] AS home_odds,
           [o.price FOR o IN outcomes IF o.name = away_team][1] AS away_odds
    FROM ({BOOK_ENTRIES_SQL})
) WHERE home_odds IS NOT NULL AND away_odds IS NOT NULL
"""


def _canonical_sql(relation: str) -> str:
    """Build SQL that canonicalizes both team names in ``relation`` and adds ``in_roster``."""
    return f"""
    WITH renames AS (
        SELECT * FROM team_aliases WHERE alias_name NOT IN (SELECT team_name FROM team_aliases)
    ), mapped AS (
        SELECT r.* REPLACE (coalesce(h.team_name, home_team) AS home_team,
                            coalesce(a.team_name, away_team) AS away_team)
        FROM {relation} r
        LEFT JOIN renames h ON h.alias_name = home_team
        LEFT JOIN renames a ON a.alias_name = away_team
    )
    SELECT m.*, h.team_name IS NOT NULL AND a.team_name IS NOT NULL AS in_roster
    FROM mapped m
    LEFT JOIN team_roster h ON h.league = m.league AND h.team_name = home_team
    LEFT JOIN team_roster a ON a.league = m.league AND a.team_name = away_team
    """


def ingest_live_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest two-way quotes for rostered teams from all responses, using canonical team names."""
    inputs = QueryInputs(spark, data_dir)
    return ingest.ingest_live_odds(
        Desk.temporary(spark),
        None,
        inputs.raw(ODDS_PAYLOADS),
        inputs.roster(),
        inputs.aliases(),
    )


LIVE_QUOTES_SQL = f"""
SELECT * EXCLUDE (in_roster) FROM ({_canonical_sql(f"({QUOTES_BY_NAME_SQL})")}) WHERE in_roster
"""


def live_odds_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return football quotes matched by outcome name, with no roster filter or alias mapping."""
    responses = ODDS_PAYLOADS.read(spark, data_dir)
    return ingest.ingest_live_odds(Desk.temporary(spark), FOOTBALL, responses)


LIVE_ODDS_BY_NAME_SQL = f"SELECT * FROM ({QUOTES_BY_NAME_SQL}) WHERE league = 'GRID'"


def live_odds_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rostered football teams' quotes, matched by position to allow misspelled outcomes."""
    inputs = QueryInputs(spark, data_dir)
    return ingest.ingest_live_odds(
        Desk.temporary(spark),
        FOOTBALL,
        inputs.raw(ODDS_PAYLOADS),
        inputs.roster(),
        pricing=prices_by_position,
    )


LIVE_ODDS_BY_POSITION_SQL = f"""
WITH roster AS (SELECT team_name FROM team_roster WHERE league = 'GRID')
SELECT * EXCLUDE (outcomes),
       outcomes[if(outcomes[1].name = home_team, 1, 2)].price AS home_odds,
       outcomes[if(outcomes[1].name = home_team, 2, 1)].price AS away_odds
FROM ({BOOK_ENTRIES_SQL})
WHERE league = 'GRID' AND home_team IN (FROM roster) AND away_team IN (FROM roster)
"""


def distinct_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct live matchups with payload and book counts and first and last seen times."""
    return quotes.distinct_matchups(QueryInputs(spark, data_dir).quotes())


DISTINCT_MATCHUPS_SQL = f"""
SELECT league, home_team, away_team, count(DISTINCT payload_id) AS n_payloads,
       count(DISTINCT book) AS n_books, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM ({LIVE_QUOTES_SQL}) GROUP BY ALL
"""


def canonical_team_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonicalize each request's team names and flag whether both are in the league's roster."""
    inputs = QueryInputs(spark, data_dir)
    requests = inputs.raw(MATCHUP_REQUESTS).select(
        "request_id", "league", *team_names.TEAM_COLUMNS
    )
    canonical_requests = team_names.canonicalize_teams(requests, inputs.aliases())
    return team_names.flag_roster(canonical_requests, inputs.roster())


CANONICAL_TEAM_NAMES_SQL = f"""
SELECT request_id, league, home_team, away_team, in_roster
FROM ({_canonical_sql("matchup_requests")})
"""


def fuzzy_team_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each user-entered team name to the closest name in the league's roster."""
    inputs = QueryInputs(spark, data_dir)
    input_names = team_names.distinct_input_names(inputs.raw(MATCHUP_REQUESTS))
    return team_names.fuzzy_match_teams(input_names, inputs.roster())


def lookup_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each request's quote in the latest odds snapshot as of the request time."""
    inputs = QueryInputs(spark, data_dir)
    requests = inputs.raw(MATCHUP_REQUESTS).drop("home_price", "away_price")
    request_quotes = quotes.lookup_quotes(
        team_names.canonicalize_teams(requests, inputs.aliases()),
        filter_successful_fetches(inputs.raw(ODDS_PAYLOADS)),
        inputs.quotes(),
    )
    return request_quotes.select(
        "request_id", "payload_id", "status", "book", "home_odds", "away_odds"
    )


LOOKUP_QUOTES_SQL = f"""
WITH fetches AS (
    SELECT league, fetched_at, max(payload_id) AS payload_id
    FROM ({SUCCESSFUL_FETCHES_SQL}) GROUP BY ALL
), requests AS (
    SELECT request_id, home_team, away_team, payload_id
    FROM ({_canonical_sql("matchup_requests")}) r
    ASOF LEFT JOIN fetches f ON f.league = r.league AND r.requested_at >= f.fetched_at
)
SELECT request_id, payload_id, if(book IS NULL, 'no_odds', 'ok') AS status,
       book, home_odds, away_odds
FROM requests LEFT JOIN ({LIVE_QUOTES_SQL}) USING (payload_id, home_team, away_team)
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY book, game_pos, book_pos) = 1
"""


def matchup_differentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each live matchup's preferred quote with home-minus-away team stat differentials."""
    inputs = QueryInputs(spark, data_dir)
    matchups = quotes.select_preferred_quotes(inputs.quotes()).select(
        *quotes.QUOTED_MATCHUP_KEY, "league", "book", "home_odds", "away_odds"
    )
    return with_differentials(matchups, inputs.teams(), ALL_STATS)


MATCHUP_DIFFERENTIALS_SQL = f"""
WITH teams AS (
    SELECT * FROM (
        SELECT 'HOOP' AS league, * FROM ({HOOP_TEAM_SNAPSHOT_SQL})
        UNION ALL BY NAME SELECT 'GRID' AS league, * FROM ({TEAM_EFFICIENCY_SQL})
    ) QUALIFY row_id = min(row_id) OVER (PARTITION BY league, team_name)
)
SELECT payload_id, home_team, away_team, q.league, book, home_odds, away_odds,
       h.plus_minus - a.plus_minus AS plus_minus_diff, h.fg_pct - a.fg_pct AS fg_pct_diff,
       h.net_ypp - a.net_ypp AS net_ypp_diff, h.ypp - a.ypp AS ypp_diff
FROM ({LIVE_QUOTES_SQL}) q
JOIN teams h ON h.league = q.league AND h.team_name = home_team
JOIN teams a ON a.league = q.league AND a.team_name = away_team
QUALIFY row_number() OVER (PARTITION BY payload_id, home_team, away_team
                           ORDER BY book <> 'dunlark', game_pos, book_pos) = 1
"""


def baseline_value_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fetch's top ten home bets by edge, using a point-differential baseline."""
    ranked_bets = value.rank_home_bets(
        value.baseline_scorer(matchup_differentials(spark, data_dir))
    )
    value_cols = ("home_odds", "model_prob", "implied_prob", "edge", "ev", "has_value")
    return ranked_bets.filter("on_board").select(
        "payload_id", "edge_rank", "league", "matchup", "book", *value_cols
    )


BASELINE_VALUE_BOARD_SQL = f"""
SELECT payload_id,
       (row_number() OVER (PARTITION BY payload_id
                           ORDER BY round(edge, 9) DESC, home_team, away_team))::INT AS edge_rank,
       league, home_team || ' vs ' || away_team AS matchup, book, home_odds, model_prob,
       implied_prob, edge, (model_prob * home_odds - 1) * 100 AS ev, round(edge, 9) > 0 AS has_value
FROM (
    SELECT *, 1 / (1 + exp(-plus_minus_diff / 10)) AS model_prob, 1 / home_odds AS implied_prob,
           (model_prob - implied_prob) * 100 AS edge
    FROM ({MATCHUP_DIFFERENTIALS_SQL}) WHERE home_odds > 0 AND plus_minus_diff IS NOT NULL
) QUALIFY edge_rank <= 10
"""


def flat_stake_slate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each value board's positive-edge bets into a flat-stake slate."""
    return value.flat_stake_slate(
        baseline_value_board(spark, data_dir), ["payload_id", "league"]
    )


FLAT_STAKE_SLATE_SQL = f"""
SELECT payload_id, league, count(*) FILTER (has_value) AS n_bets,
       n_bets * 100::DOUBLE AS total_stake, coalesce(sum(ev) FILTER (has_value), 0) AS total_ev,
       coalesce(string_agg(matchup, ', ' ORDER BY edge_rank) FILTER (has_value), '') AS matchups
FROM ({BASELINE_VALUE_BOARD_SQL}) GROUP BY payload_id, league
"""
