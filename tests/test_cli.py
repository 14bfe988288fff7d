"""End-to-end CLI tests, from vendor file ingestion to reports and value boards."""

import json
import shutil
from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest

from fairline import cli
from fairline.desk import Desk
from fairline.models.recipes import MARKET_BOOSTING
from fairline.plans import full_run, training
from fairline.sources import landing, tables
from tests.comparison import run_sql
from tests.helpers import data_dir, collect_records, collect_sorted_tuples

VENDOR_FILES = {
    "HOOP/schedule.csv": """
        SELECT * REPLACE (strftime(start_time_utc AT TIME ZONE 'UTC', '%xT%XZ') AS start_time_utc)
        FROM game_schedule WHERE league = 'HOOP'""",
    "HOOP/results.csv": "FROM game_results WHERE league = 'HOOP'",
    "HOOP/odds_decimal.csv": """
        SELECT ts_utc, game_id, book, runner, price_decimal FROM vendor_odds
        WHERE league = 'HOOP' AND file_header NOT LIKE '%american%'""",
    "HOOP/odds_american.csv": """
        SELECT game_id, ts_utc, market, book, runner, price_american FROM vendor_odds
        WHERE league = 'HOOP' AND file_header LIKE '%market%american%'""",
    "HOOP/game_logs.csv": "FROM team_game_logs",
    "GRID/team_stats.csv": "FROM grid_team_stats",
}


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    root_dir = tmp_path_factory.mktemp("desk")
    for name, query in VENDOR_FILES.items():
        path = root_dir / "vendors" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        vendor_table = run_sql(
            f"SELECT COLUMNS(*)::VARCHAR FROM ({query})", data_dir("sf0.001")
        )
        vendor_table.to_pandas().to_csv(path, index=False)
    return str(root_dir)


@pytest.fixture(scope="module")
def run(spark, root):
    return lambda command, *options: cli.main(
        [command, "--root", root, *options], spark
    )


@pytest.fixture(scope="module")
def desk(spark, root):
    return Desk.at(spark, root)


@pytest.fixture(scope="module")
def stages(desk):
    """Return the stage log of a full run that fails in training and resumes with a small model."""
    stage_log = []
    run_pipeline = partial(
        full_run.run_league, desk, "HOOP", "first", after_stage=stage_log.append
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(training, "train_market_model", lambda *_: 1 / 0)
        run_pipeline()
    stage_log.append("failure")
    train_small_model = partial(
        training.train_market_model, boosting=replace(MARKET_BOOSTING, max_rounds=10)
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            training, "train_market_model", lambda *args: train_small_model(*args)
        )
        run_pipeline()
    return stage_log


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert "--root" in capsys.readouterr().out


def test_stream_trigger_defaults_to_15_minutes_unless_run_once():
    parse = cli.build_parser().parse_args
    assert parse(["stream-ticks", "--root", "x"]).every == "15 minutes"
    assert parse(["stream-ticks", "--root", "x", "--once"]).every is None


def test_run_resumes_from_failed_stage(stages, desk):
    assert stages[4:] == ["labels", "failure", "train", "backtest"]
    [summary] = collect_records(full_run.summarize_run(desk, "HOOP"))
    assert summary["n_signals"] == summary["n_labels"] >= summary["n_bets"] > 0
    [report_path] = Path(desk.reports).glob("backtest/league=HOOP/*.json")
    assert json.loads(report_path.read_text())["roi"] == pytest.approx(
        summary["final_bankroll"] / 1000 - 1
    )
    assert collect_sorted_tuples(
        desk.warehouse.read(tables.TRAINING_RUNS), "run_no"
    ) == [(1,)]


def test_trained_model_ranks_edges_and_evaluates_quotes(stages, run, spark, tmp_path):
    run("edges", "--top", "3", "--stake", "20", "--out", f"{tmp_path}/edges")
    edges_df = spark.read.parquet(f"{tmp_path}/edges")
    assert collect_sorted_tuples(edges_df, "edge_rank", "stake") == [
        (1, 20),
        (2, 20),
        (3, 20),
    ]
    run("evaluate", "--landed", data_dir("sf0.001"), "--out", f"{tmp_path}/quotes")
    assert ("HOME",) in collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/quotes"), "side"
    )


def test_record_risk_and_drift_commands_write_results(
    stages, run, desk, spark, tmp_path
):
    def run_and_read_output(command, *options):
        run(command, *options, "--out", f"{tmp_path}/{command}")
        return spark.read.parquet(f"{tmp_path}/{command}")

    metric_cols = ("brier_mean", "logloss_mean", "auc_mean")
    [logged_metrics] = collect_sorted_tuples(
        desk.warehouse.read(tables.TRAINING_RUNS), *metric_cols
    )
    validated_df = run_and_read_output("record").dropna()
    assert collect_sorted_tuples(validated_df, "part", "n_trees", *metric_cols) == [
        ("final", 10, *logged_metrics)
    ]
    assert collect_sorted_tuples(
        run_and_read_output("risk", "--replicates", "2"), "replicate_no"
    ) == [(1,), (2,)]
    assert run_and_read_output("drift").where("psi > 0").count() > 0


def test_quote_and_predict_commands_handle_single_requests(stages, run, capsys):
    run("quote", "--prices", "1.25", "5")
    assert "|HOOP  |1.25      |5.0       |0.8 " in capsys.readouterr().out
    landing_args = ("--landed", data_dir("sf0.001"))
    run("hoop-teams", *landing_args)
    run("live-odds", *landing_args)
    run("train", "--model", "matchup")
    run("predict", *landing_args, "--teams", "?", "!")
    assert "unknown_team" in capsys.readouterr().out


def test_audit_flags_score_columns_in_results_table(stages, run, capsys):
    run("audit", "--table", "results")
    flagged_lines = [
        line for line in capsys.readouterr().out.splitlines() if "|true" in line
    ]
    assert [line.split("|")[2].strip() for line in flagged_lines] == [
        "final_home_score",
        "final_away_score",
    ]


def test_streaming_football_board_matches_batch_for_same_payload(run, desk, tmp_path):
    source_dir = data_dir("sf0.001")
    landing_dir = str(tmp_path)
    for feed in (landing.ODDS_PAYLOADS, landing.TEAM_ROSTER, landing.TEAM_ALIASES):
        Path(feed.path(landing_dir)).mkdir()
        shutil.copy(feed.path(source_dir), feed.path(landing_dir))
    run("grid-teams", "--league", "GRID")
    run("live-odds", "--league", "GRID", "--landed", landing_dir)
    run("train", "--league", "GRID", "--model", "team")
    run("board", "--league", "GRID", "--sport", "football")
    run("stream-board", "--landed", landing_dir, "--once")
    stream_rows = collect_sorted_tuples(
        desk.warehouse.read(tables.CURRENT_BOARD, "GRID")
    )
    batch_rows = collect_sorted_tuples(desk.warehouse.read(tables.VALUE_BOARD, "GRID"))
    assert stream_rows and stream_rows == [
        row for row in batch_rows if row[2] == stream_rows[0][2]
    ]
