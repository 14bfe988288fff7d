"""Queries on vendor ticks: data quality, market consensus and bookmaker pricing."""

from pyspark.sql import DataFrame, SparkSession

from fairline.operators import books, market, value
from fairline.operators.ticks import count_rejects
from fairline.queries.inputs import QueryInputs
from fairline.sources.landing import VENDOR_ODDS
from fairline.sources.scratch import materialize

VENDOR_LINES_SQL = r"""
WITH cells AS (
    SELECT *, string_split(file_header, ',') AS header,
           if('price_american' IN header AND isfinite(price_american), price_american, NULL) AS a,
           CASE WHEN 'price_decimal' IN header THEN price_decimal
                WHEN a >= 0 THEN 1 + a / 100 ELSE 1 - 100 / a END AS price,
           regexp_extract(
               ts_utc,
               '^(\d{4}-\d\d-\d\d[ T](?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d+)?)'
                   || '(?:Z|([+-])(\d\d):(\d\d))?$',
               ['clock', 'sign', 'hours', 'minutes']) AS t
    FROM vendor_odds
)
SELECT league, file_name, landed_at, nullif(game_id, '') AS game_id,
       (try_cast(t.clock AS TIMESTAMP) - to_minutes(coalesce(
            try_cast(t.sign || t.hours AS INT) * 60 + try_cast(t.sign || t.minutes AS INT), 0))
       ) AT TIME ZONE 'UTC' AS ts_utc,
       lower(nullif(book, '')) AS book,
       if('market' IN header, nullif(market, ''), 'moneyline') AS market,
       upper(nullif(runner, '')) AS runner,
       if(isfinite(price), price, NULL) AS price_decimal, a AS price_american
FROM cells
"""

TICKS_SQL = f"""
SELECT league, game_id, ts_utc, book, market, runner, max(price_decimal) AS price_decimal
FROM ({VENDOR_LINES_SQL})
WHERE market = 'moneyline' AND runner IN ('HOME', 'AWAY')
GROUP BY ALL
"""

USABLE_TICKS_SQL = f"""
SELECT * FROM ({TICKS_SQL})
WHERE game_id IS NOT NULL AND ts_utc IS NOT NULL AND book IS NOT NULL AND price_decimal > 0
"""

STARTS_SQL = """
SELECT league, game_id, max(start_time_utc) AS start_time FROM game_schedule
WHERE start_time_utc IS NOT NULL GROUP BY ALL
"""


def tick_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each vendor file's valid rows and its rejected rows by rejection reason."""
    return count_rejects(VENDOR_ODDS.read(spark, data_dir))


TICK_REJECTS_SQL = f"""
SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY league, file_name) AS share
FROM (
    SELECT league, file_name,
           CASE WHEN market IS DISTINCT FROM 'moneyline' THEN 'other_market'
                WHEN runner IS NULL OR runner NOT IN ('HOME', 'AWAY') THEN 'other_runner'
                WHEN game_id IS NULL THEN 'no_game'
                WHEN book IS NULL THEN 'no_book'
                WHEN ts_utc IS NULL THEN 'bad_time'
                WHEN price_decimal IS NULL OR price_decimal <= 0 THEN 'bad_price'
                ELSE 'usable' END AS verdict,
           count(*) AS n_rows
    FROM ({VENDOR_LINES_SQL}) GROUP BY ALL
)
"""


def market_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each runner's mean implied probability and best price over all books and times."""
    return market.market_consensus(QueryInputs(spark, data_dir).ticks())


MARKET_CONSENSUS_SQL = f"""
SELECT league, game_id, runner, count(*) AS n_ticks, avg(1 / price_decimal) AS imp_prob_mean,
       max(price_decimal) AS price_best
FROM ({TICKS_SQL}) WHERE game_id IS NOT NULL AND price_decimal > 0 GROUP BY ALL
"""


def fair_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each game's no-vig consensus to fair decimal and American odds."""
    return market.fair_lines(QueryInputs(spark, data_dir).ticks())


FAIR_LINES_SQL = f"""
SELECT *, if(p > 0 AND p < 1, 1 / p, NULL) AS fair_price,
       if(p > 0 AND p < 1,
          round_even(round(if(round(p, 9) >= 0.5, -100 * p / (1 - p), 100 * (1 - p) / p), 6), 0),
          NULL) AS fair_moneyline
FROM (
    SELECT league, game_id, runner, imp_prob_mean / sum(imp_prob_mean) OVER game AS p
    FROM ({MARKET_CONSENSUS_SQL})
    WINDOW game AS (PARTITION BY league, game_id) QUALIFY count(*) OVER game = 2
)
"""


def top_value_bets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each league's top ten pregame edges at the best price against the no-vig consensus."""
    inputs = QueryInputs(spark, data_dir)
    return value.top_value_bets(inputs.ticks(), inputs.schedule())


TOP_VALUE_BETS_SQL = f"""
WITH runners AS (
    SELECT league, game_id, runner, avg(1 / price_decimal) AS implied,
           max(price_decimal) AS price_best
    FROM ({USABLE_TICKS_SQL}) JOIN ({STARTS_SQL}) USING (league, game_id)
    WHERE price_decimal > 1 AND ts_utc <= start_time - INTERVAL 30 MINUTE GROUP BY ALL
), judged AS (
    SELECT *, (p - 1 / price_best) * 100 AS edge, (p * price_best - 1) * 100 AS ev
    FROM (SELECT *, implied / sum(implied) OVER game AS p FROM runners
          WINDOW game AS (PARTITION BY league, game_id) QUALIFY count(*) OVER game = 2)
)
SELECT league,
       (row_number() OVER (PARTITION BY league ORDER BY round(edge, 9) DESC, game_id, runner))::INT
           AS edge_rank,
       game_id, runner, p, price_best, edge, ev
FROM judged QUALIFY edge_rank <= 10
"""


def book_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bookmaker's monthly vig from its own two-way quotes."""
    return books.book_margins(QueryInputs(spark, data_dir).ticks())


BOOK_MARGINS_SQL = f"""
WITH ticks AS ({USABLE_TICKS_SQL}), quotes AS (
    SELECT league, game_id, ts_utc, book, 1 / h.price_decimal + 1 / a.price_decimal - 1 AS vig
    FROM ticks h JOIN ticks a USING (league, game_id, ts_utc, book)
    WHERE h.runner = 'HOME' AND a.runner = 'AWAY'
)
SELECT league, book, date_trunc('month', ts_utc AT TIME ZONE 'UTC')::DATE AS month_start,
       count(*) AS n_quotes, count(DISTINCT game_id) AS n_games, avg(vig) AS mean_vig,
       count(*) FILTER (round(vig, 9) < 0) AS n_negative,
       count(*) FILTER (round(vig, 9) >= 0.3) AS n_excessive
FROM quotes GROUP BY ALL
"""


def line_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize price movement from open to close for each book and runner."""
    inputs = QueryInputs(spark, data_dir)
    return books.line_movement(inputs.stored_prices(), inputs.schedule())


LINE_MOVEMENT_SQL = f"""
SELECT league, game_id, book, runner, count(*) AS n_ticks,
       arg_min(price_decimal, ts_utc) AS open_price, arg_max(price_decimal, ts_utc) AS close_price,
       1 / close_price - 1 / open_price AS prob_move,
       count(*) FILTER (round(step, 9) <> 0) AS n_changes, stddev_samp(step) AS volatility
FROM (
    SELECT *, price_decimal - lag(price_decimal)
                  OVER (PARTITION BY league, game_id, book, runner ORDER BY ts_utc) AS step
    FROM ({USABLE_TICKS_SQL}) JOIN ({STARTS_SQL}) USING (league, game_id)
    WHERE ts_utc <= start_time
) GROUP BY league, game_id, book, runner
"""


def best_price_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best two-way prices across books at each timestamp, flagging negative vig."""
    return books.best_price_timeline(QueryInputs(spark, data_dir).stored_prices())


BEST_PRICE_TIMELINE_SQL = f"""
WITH ticks AS ({USABLE_TICKS_SQL}), standing AS (
    SELECT *, lead(ts_utc, 1, 'infinity')
                  OVER (PARTITION BY league, game_id, book, runner ORDER BY ts_utc) AS replaced_at
    FROM ticks
)
SELECT m.league, m.game_id, m.ts_utc,
       max(price_decimal) FILTER (runner = 'HOME') AS home_best,
       first(book ORDER BY price_decimal DESC, book) FILTER (runner = 'HOME') AS home_book,
       max(price_decimal) FILTER (runner = 'AWAY') AS away_best,
       first(book ORDER BY price_decimal DESC, book) FILTER (runner = 'AWAY') AS away_book,
       1 / home_best + 1 / away_best - 1 AS vig_spread,
       coalesce(round(vig_spread, 9) < 0, false) AS is_negative_vig
FROM (SELECT DISTINCT league, game_id, ts_utc FROM ticks) m
JOIN standing s ON s.league = m.league AND s.game_id = m.game_id
               AND s.ts_utc <= m.ts_utc AND m.ts_utc < s.replaced_at
GROUP BY m.league, m.game_id, m.ts_utc
"""


def negative_vig_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each negative-vig (arbitrage) interval with its duration and minimum vig."""
    return books.find_negative_vig_intervals(
        materialize(best_price_timeline(spark, data_dir))
    )


NEGATIVE_VIG_SPELLS_SQL = f"""
WITH moments AS (
    SELECT *, lead(ts_utc) OVER game AS next_ts, row_number() OVER game AS place
    FROM ({BEST_PRICE_TIMELINE_SQL}) WINDOW game AS (PARTITION BY league, game_id ORDER BY ts_utc)
), negative AS (
    SELECT *, place - row_number() OVER (PARTITION BY league, game_id ORDER BY ts_utc) AS spell,
           (round(vig_spread, 9), ts_utc) AS depth
    FROM moments WHERE is_negative_vig
)
SELECT league, game_id, min(ts_utc) AS first_ts, max(ts_utc) AS last_ts,
       last(next_ts ORDER BY ts_utc) AS closed_ts, count(*) AS n_moments,
       (epoch_us(coalesce(closed_ts, last_ts)) - epoch_us(first_ts)) / 1e6 AS duration_seconds,
       arg_min(ts_utc, depth) AS deepest_ts, arg_min(vig_spread, depth) AS deepest_vig,
       arg_min(home_book, depth) AS home_book, arg_min(away_book, depth) AS away_book
FROM negative GROUP BY league, game_id, spell
"""


def approx_book_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each book's distinct game and quote timestamp counts, per year and overall."""
    return books.approx_book_coverage(QueryInputs(spark, data_dir).ticks())
