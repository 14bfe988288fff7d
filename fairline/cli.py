"""Run the desk's jobs from a shell or a scheduler: ``python -m fairline <command> --help``."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, desc, lit
from pyspark.sql.streaming import StreamingQuery

from fairline import defaults
from fairline.desk import Desk
from fairline.models import store
from fairline.operators import drift, payloads, risk
from fairline.operators.audits import audit_leakage
from fairline.operators.backtest import Staking
from fairline.operators.keyed import union_by_name
from fairline.operators.market import MARKET_INPUTS
from fairline.operators.prices import PRICE_MODES
from fairline.operators.team_names import TEAM_COLUMNS
from fairline.plans import (
    backtest,
    deliveries,
    features,
    full_run,
    ingest,
    inplay_run,
    intake,
    live_run,
    promotion,
    refresh,
    scoring,
    stored_order,
    training,
)
from fairline.session import build_session
from fairline.sources import landing, tables, vendor
from fairline.sources.reports import INPLAY_BACKTEST, read_reports
from fairline.sources.warehouse import Warehouse
from fairline.streaming import inplay, labels, odds, ticks

TRAINERS = {
    store.MARKET: training.train_market_model,
    store.TEAM: training.train_team_model,
    store.MATCHUP: training.train_matchup_model,
    store.INPLAY: training.train_inplay_model,
}
BOARD_PUBLISHERS = {
    "basketball": scoring.publish_hoop_board,
    "football": scoring.publish_grid_board,
}
PRICE_EXTRACTORS = {
    "name": payloads.prices_by_name,
    "position": payloads.prices_by_position,
}
QUOTE_STREAMS = {
    "history": odds.stream_quote_history,
    "current": odds.stream_current_quotes,
}
INPLAY_STREAMS = {
    "features": inplay.stream_inplay_features,
    "signals": inplay.stream_inplay_signals,
    "sessions": inplay.stream_inplay_sessions,
}
RANGE_PARTITIONED_TABLES = {table.name: table for table in tables.RANGED}
FOLDERS = ("vendors", "warehouse", "models", "reports")

OPTIONS = {
    "league": {"default": defaults.BASKETBALL},
    "landed": {"required": True, "help": "folder of the landed Parquet feeds"},
    "out": {
        "help": "write the result here as Parquet instead of showing its first rows"
    },
    "run-id": {"required": True, "help": "give the id of a stopped run to resume it"},
    "offset-min": {"type": float, "default": defaults.DECISION_OFFSET_MIN},
    "books": {"nargs": "+", "default": list(defaults.BACKTEST_BOOKS)},
    "ev-threshold": {"type": float, "default": defaults.EV_THRESHOLD},
    "kelly-fraction": {"type": float, "default": defaults.KELLY_FRACTION},
    "bankroll": {"type": float, "default": defaults.START_BANKROLL},
    "price-mode": {"choices": PRICE_MODES, "default": "as_of"},
    "consensus": {
        "action": "store_true",
        "help": "bet on the no-vig consensus, not on a model",
    },
    "top": {"type": int, "default": defaults.BOARD_SIZE},
    "stake": {"type": float, "default": defaults.FLAT_STAKE},
    "season": {"default": defaults.CURRENT_SEASON},
    "season-type": {"default": defaults.SEASON_TYPE},
    "model": {"choices": TRAINERS, "default": store.MARKET},
    "boosted": {
        "choices": (store.MARKET, store.TEAM, store.INPLAY),
        "default": store.MARKET,
    },
    "retrain": {
        "action": "store_true",
        "help": "train a new model even if one is saved",
    },
    "replicates": {"type": int, "default": risk.REPLICATES},
    "seed": {"type": int, "default": defaults.SEED},
    "sport": {"choices": BOARD_PUBLISHERS, "default": "basketball"},
    "match-by": {"choices": PRICE_EXTRACTORS, "default": "name"},
    "any-team": {
        "action": "store_true",
        "help": "apply neither the roster nor the aliases",
    },
    "json": {
        "action": "store_true",
        "help": "read VENDORS/<league>/responses/<number>.json",
    },
    "teams": {
        "nargs": 2,
        "metavar": ("HOME", "AWAY"),
        "help": "answer just this one, as of now",
    },
    "prices": {
        "nargs": 2,
        "type": float,
        "required": True,
        "metavar": ("HOME", "AWAY"),
    },
    "table": {"required": True, "help": "name of a warehouse table"},
    "ranged": {"choices": RANGE_PARTITIONED_TABLES, "default": tables.TICKS.name},
    "mend": {
        "action": "store_true",
        "help": "first store the rows anew if any is out of place",
    },
    "keep": {"choices": QUOTE_STREAMS, "default": "history"},
    "output": {"choices": INPLAY_STREAMS, "default": "features"},
    "every": {
        "default": defaults.BOARD_REFRESH_INTERVAL,
        "help": "interval between batches",
    },
    "once": {
        "action": "store_const",
        "const": None,
        "dest": "every",
        "help": "catch up and stop",
    },
}
STAKING_OPTIONS = ("books", "ev-threshold", "kelly-fraction", "bankroll")
TRIGGER_OPTIONS = ("every", "once")

Args = argparse.Namespace
COMMANDS: dict[str, tuple[Callable, Sequence[str]]] = {}


def command(name: str, *options: str) -> Callable:
    def register(handler: Callable) -> Callable:
        COMMANDS[name] = (handler, options)
        return handler

    return register


@command("ingest", "league")
def _ingest(desk: Desk, args: Args) -> None:
    """Load a league's schedule, results and odds files."""
    ingest.ingest_league(desk, args.league)


@command("archive", "league")
def _archive(desk: Desk, args: Args) -> None:
    """Archive all raw records from a league's CSV files and quarantine malformed lines."""
    intake.archive_files(desk, args.league)


@command("quarantine", "league", "out")
def _list_quarantined(desk: Desk, args: Args) -> DataFrame:
    """List the malformed lines in a league's CSV files."""
    lines = intake.quarantined_lines(desk).filter(col("league") == args.league)
    return lines.orderBy("file_path", "line_no")


@command("audit-order", "league", "ranged", "mend", "out")
def _audit_order(desk: Desk, args: Args) -> DataFrame:
    """List a table's range partitions with their sizes and misplaced row counts."""
    table = RANGE_PARTITIONED_TABLES[args.ranged]
    if args.mend:
        stored_order.restore_sort_order(desk.warehouse, table, args.league)
    return stored_order.audit_ranges(desk.warehouse, table, args.league).orderBy(
        tables.RANGE_COLUMN
    )


@command("refresh", "league", "offset-min", *STAKING_OPTIONS)
def _refresh(desk: Desk, args: Args) -> DataFrame:
    """Process a league's new odds, schedule and results files and refresh the backtest report."""
    refresh.refresh_league(
        desk, args.league, args.offset_min, args.books, _build_staking_config(args)
    )
    return read_reports(desk.spark, desk.reports).filter(col("league") == args.league)


@command("merge", "landed")
def _merge_delivery(desk: Desk, args: Args) -> None:
    """Merge a delivery of vendor lines into the stored ticks and consensus."""
    deliveries.merge_delivery(desk, landing.VENDOR_ODDS.read(desk.spark, args.landed))


@command("export-logs", "league", "landed")
def _export_logs(desk: Desk, args: Args) -> None:
    """Clean downloaded team game logs and export them to the league's vendor directory."""
    ingest.export_game_logs(
        desk, args.league, landing.TEAM_GAME_LOGS.read(desk.spark, args.landed)
    )


@command("history", "league")
def _build_history(desk: Desk, args: Args) -> None:
    """Build the game history from the legacy file and the team logs."""
    ingest.build_history(desk, args.league)


@command("margin-ticks", "league")
def _backfill_margin_ticks(desk: Desk, args: Args) -> None:
    """Backfill a vig-free market for every historical game."""
    ingest.backfill_margin_ticks(desk, args.league)


@command("hoop-teams", "league", "landed", "season", "season-type")
def _ingest_basketball_teams(desk: Desk, args: Args) -> None:
    """Ingest a basketball league's rostered teams from the latest download."""
    downloads = landing.HOOP_TEAM_STATS.read(desk.spark, args.landed)
    ingest.store_team_download(
        desk, args.league, downloads, args.season, args.season_type
    )
    ingest.keep_rostered_teams(
        desk, args.league, _read_team_lookups(desk, args)["roster"]
    )


@command("grid-teams", "league")
def _ingest_football_teams(desk: Desk, args: Args) -> None:
    """Ingest a football league's team efficiency from its statistics files."""
    ingest.ingest_team_efficiency(desk, args.league)


@command("live-odds", "league", "landed", "json", "match-by", "any-team")
def _ingest_live_odds(desk: Desk, args: Args) -> None:
    """Ingest quotes from a league's landed odds responses."""
    responses = _read_responses(desk, args)
    lookups = {} if args.any_team else _read_team_lookups(desk, args)
    ingest.ingest_live_odds(
        desk, args.league, responses, pricing=PRICE_EXTRACTORS[args.match_by], **lookups
    )


@command("features", "league")
def _build_features(desk: Desk, args: Args) -> None:
    """Build the snapshot features and the pregame training table."""
    features.build_snapshot_features(desk, args.league)
    features.build_pregame_features(desk, args.league)


@command("inplay-features", "league", "landed")
def _build_inplay_features(desk: Desk, args: Args) -> None:
    """Build rolling features for all landed in-play ticks."""
    feed = landing.INPLAY_TICKS.read(desk.spark, args.landed)
    features.build_inplay_features(desk, args.league, feed)


@command("labels", "league", "offset-min")
def _build_labels(desk: Desk, args: Args) -> None:
    """Label each runner as of the decision time."""
    features.build_labels(desk, args.league, args.offset_min)


@command("audit", "table", "out")
def _audit_leakage(desk: Desk, args: Args) -> DataFrame:
    """List a stored table's columns and flag outcome columns as target leakage."""
    return audit_leakage(
        desk.spark.read.parquet(f"{desk.warehouse.root}/{args.table}"), args.table
    )


@command("train", "league", "model")
def _train(desk: Desk, args: Args) -> None:
    """Train and save one of a league's models."""
    TRAINERS[args.model](desk, args.league)


@command("retrain", "league")
def _retrain(desk: Desk, args: Args) -> DataFrame:
    """Retrain the market model and promote it if it performs better on the latest games."""
    promotion.retrain_and_promote(desk, args.league)
    return desk.warehouse.read_or_empty(tables.PROMOTIONS, args.league).orderBy(
        desc("trial_no")
    )


@command("backtest", "league", *STAKING_OPTIONS, "price-mode", "consensus")
def _backtest(desk: Desk, args: Args) -> DataFrame:
    """Backtest fractional-Kelly stakes, and write the signals and the report."""
    job = backtest.backtest_consensus if args.consensus else backtest.backtest_model
    job(desk, args.league, args.books, _build_staking_config(args), args.price_mode)
    return read_reports(desk.spark, desk.reports).filter(col("league") == args.league)


@command("backtest-inplay", "league", "ev-threshold", "kelly-fraction")
def _backtest_inplay(desk: Desk, args: Args) -> DataFrame:
    """Backtest a bet on each game's first in-play signal, and write the bets and the report."""
    backtest.backtest_inplay(
        desk, args.league, Staking(args.ev_threshold, args.kelly_fraction)
    )
    reports = read_reports(desk.spark, desk.reports, INPLAY_BACKTEST)
    return reports.filter(col("league") == args.league)


@command("risk", "league", "replicates", "seed", "out")
def _bootstrap_risk(desk: Desk, args: Args) -> DataFrame:
    """Bootstrap the latest backtest's games to estimate growth and drawdown distributions."""
    signals = desk.warehouse.read(tables.SIGNALS, args.league)
    return risk.bootstrap_bankroll_risk(signals, args.replicates, args.seed)


@command("drift", "league", "out")
def _report_drift(desk: Desk, args: Args) -> DataFrame:
    """Report the market model's feature drift against the preceding year, latest first."""
    snapshots = desk.warehouse.read(tables.SNAPSHOT_FEATURES, args.league)
    return drift.compute_feature_drift(snapshots, MARKET_INPUTS).orderBy(
        desc("month_start"), "feature"
    )


@command("record", "league", "boosted", "out")
def _describe_model(desk: Desk, args: Args) -> DataFrame:
    """Show the settings, trees and losses of a league's current boosted model."""
    return training.describe_current_model(desk, args.league, args.boosted)


@command("run-live", "league", "sport", "landed", "stake", "retrain", "out")
def _run_live(desk: Desk, args: Args) -> DataFrame:
    """Run the live pipeline from landed odds and team files to the league's current board."""
    sport = live_run.SPORTS[args.sport]
    live_run.run_live(desk, args.league, sport, args.landed, args.stake, args.retrain)
    return desk.warehouse.read(tables.CURRENT_BOARD, args.league).orderBy("edge_rank")


@command("run-inplay", "league", "landed", "ev-threshold", "retrain")
def _run_inplay(desk: Desk, args: Args) -> None:
    """Run the in-play pipeline on newly landed files to produce features, a model and signals."""
    inplay_run.run_inplay(
        desk, args.league, args.landed, args.ev_threshold, args.retrain
    )


@command("run", "league", "run-id", "offset-min", *STAKING_OPTIONS)
def _run_pipeline(desk: Desk, args: Args) -> DataFrame:
    """Run the full pipeline from vendor files to the backtest report."""
    settings = (args.offset_min, args.books, _build_staking_config(args))
    return full_run.run_league(desk, args.league, args.run_id, *settings)


@command("score", "league", "out")
def _score(desk: Desk, args: Args) -> DataFrame:
    """Score every stored snapshot with the market model."""
    return scoring.score_snapshots(desk, args.league)


@command("edges", "league", "top", "stake", "out")
def _rank_edges(desk: Desk, args: Args) -> DataFrame:
    """Rank the market model's edges over the American odds in the vendor files."""
    lines = intake.receive_all(desk, args.league, vendor.ODDS)
    if lines is None:
        raise FileNotFoundError(f"No odds files in {desk.vendor_folder(args.league)}.")
    ranked_df = scoring.rank_historical_edges(
        desk, args.league, lines, args.top, args.stake
    )
    return ranked_df.dropna(subset=["edge_rank"]).orderBy("edge_rank")


@command("board", "league", "sport", "top", "stake", "out")
def _publish_board(desk: Desk, args: Args) -> DataFrame:
    """Publish the top home bets for each odds fetch."""
    BOARD_PUBLISHERS[args.sport](desk, args.league, args.top, args.stake)
    board = desk.warehouse.read(tables.VALUE_BOARD, args.league)
    return board.orderBy(desc("payload_id"), "edge_rank")


@command("predict", "league", "landed", "json", "teams", "out")
def _predict(desk: Desk, args: Args) -> DataFrame:
    """Return the quote, probability and edge for basketball matchup requests."""
    if args.teams:
        requests = _create_request_df(
            desk, args.league, dict(zip(TEAM_COLUMNS, args.teams))
        )
    else:
        requests = landing.MATCHUP_REQUESTS.read(desk.spark, args.landed)
    responses = _read_responses(desk, args)
    return scoring.predict_matchups(desk, args.league, requests, responses)


@command("evaluate", "league", "landed", "out")
def _evaluate(desk: Desk, args: Args) -> DataFrame:
    """Evaluate the two-way prices in user requests."""
    requests = landing.MATCHUP_REQUESTS.read(desk.spark, args.landed)
    return scoring.evaluate_quotes(desk, args.league, requests)


@command("quote", "league", "prices")
def _evaluate_quote(desk: Desk, args: Args) -> DataFrame:
    """Evaluate one pair of decimal prices."""
    request = _create_request_df(
        desk, args.league, dict(zip(("home_price", "away_price"), args.prices))
    )
    return scoring.evaluate_quotes(desk, args.league, request).drop(
        "request_id", "requested_at"
    )


@command("stream-ticks", *TRIGGER_OPTIONS)
def _stream_ticks(desk: Desk, args: Args) -> StreamingQuery:
    """Upsert ticks as odds files land in the vendor directories."""
    return ticks.stream_ticks(desk, args.every)


@command("stream-labels", "landed", "offset-min", *TRIGGER_OPTIONS)
def _stream_labels(desk: Desk, args: Args) -> StreamingQuery:
    """Label games as their results land."""
    game_results = landing.GAME_RESULTS.stream(desk.spark, args.landed)
    return labels.stream_labels(desk, game_results, args.offset_min, args.every)


@command("stream-quotes", "landed", "json", "keep", *TRIGGER_OPTIONS)
def _stream_quotes(desk: Desk, args: Args) -> StreamingQuery:
    """Update the full quote history or each league's current quotes as responses land."""
    responses = _read_responses(desk, args, streaming=True)
    return QUOTE_STREAMS[args.keep](
        desk, responses, **_read_team_lookups(desk, args), every=args.every
    )


@command("stream-board", "landed", "json", *TRIGGER_OPTIONS)
def _stream_board(desk: Desk, args: Args) -> StreamingQuery:
    """Refresh every league's value board, using its saved model if available."""
    scoring_by_table = {
        tables.HOOP_TEAMS: (store.MATCHUP, scoring.hoop_scorer),
        tables.GRID_TEAMS: (store.TEAM, scoring.grid_scorer),
    }
    team_dfs = {
        table: desk.warehouse.read(table)
        for table in scoring_by_table
        if desk.warehouse.has(table)
    }
    if not team_dfs:
        raise FileNotFoundError(
            "No team table is stored; run hoop-teams or grid-teams first."
        )
    scorers = {
        league: build_scorer(desk, league)
        for model, build_scorer in scoring_by_table.values()
        for league in desk.models.leagues_with(model)
    }
    teams = union_by_name(team_dfs.values())
    responses = _read_responses(desk, args, streaming=True)
    return odds.stream_value_board(
        desk,
        responses,
        teams,
        **_read_team_lookups(desk, args),
        scorers=scorers,
        every=args.every,
    )


@command("stream-inplay", "league", "landed", "output", *TRIGGER_OPTIONS)
def _stream_inplay(desk: Desk, args: Args) -> StreamingQuery:
    """Update features, signals or sessions as in-play ticks land."""
    feed = landing.INPLAY_TICKS.stream(desk.spark, args.landed)
    return INPLAY_STREAMS[args.output](desk, args.league, feed, every=args.every)


def _build_staking_config(args: Args) -> Staking:
    return Staking(args.ev_threshold, args.kelly_fraction, args.bankroll)


def _create_request_df(desk: Desk, league: str, fields: dict) -> DataFrame:
    return desk.spark.range(1).select(
        col("id").alias("request_id"),
        current_timestamp().alias("requested_at"),
        *[
            lit(value).alias(name)
            for name, value in {"league": league, **fields}.items()
        ],
    )


def _read_responses(desk: Desk, args: Args, streaming: bool = False) -> DataFrame:
    if args.json:
        return vendor.read_responses(desk.spark, desk.vendors, streaming)
    read = landing.ODDS_PAYLOADS.stream if streaming else landing.ODDS_PAYLOADS.read
    return read(desk.spark, args.landed)


def _read_team_lookups(desk: Desk, args: Args) -> dict[str, DataFrame]:
    return {
        "roster": landing.TEAM_ROSTER.read(desk.spark, args.landed),
        "aliases": landing.TEAM_ALIASES.read(desk.spark, args.landed),
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fairline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler, out=None)
        subparser.add_argument("--root", required=True, help="the desk's folder")
        for folder in FOLDERS:
            subparser.add_argument(f"--{folder}", help=f"default: ROOT/{folder}")
        subparser.add_argument("--range-size", type=int, default=Warehouse.range_size)
        for option in options:
            subparser.add_argument(f"--{option}", **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fairline").setLevel(logging.INFO)
    layout = {name: getattr(args, name) for name in (*FOLDERS, "range_size")}
    desk = Desk.at(spark or build_session(), args.root, **layout)
    result = args.handler(desk, args)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif result is not None and args.out:
        result.write.parquet(args.out)
    elif result is not None:
        result.show(truncate=False)
