import random
from datetime import date

import pytest
from pytest import approx

from fairline.desk import Desk
from fairline.operators.market import market_consensus
from fairline.operators.ticks import clean_ticks
from fairline.plans import backtest, deliveries, features, training
from fairline.sources import landing, tables
from fairline.sources.warehouse import Warehouse
from tests.helpers import (
    START_TIME,
    at,
    get_input_files,
    collect_sorted_tuples,
    unreadable,
    write_file,
)

SCHEDULE = """\
game_id,league,season,date_utc,start_time_utc,home_team,away_team,venue
G1,L,2023,2024-03-01,2024-03-01T23:00:00Z,AAA,," The ""Kiln"",
gate 1"
"""
DECIMAL_ODDS_CSV = """\
ts_utc,game_id,book,runner,price_decimal
2024-03-01 20:00:00Z,G1,Pelvane,home,1.85

2024-03-01 20:00:00Z,G1,pelvane,AWAY,2.10
"""
AMERICAN_ODDS_CSV = """\
game_id,book,market,runner,price_american,ts_utc
G1,pelvane,moneyline,AWAY,+150,2024-03-01T15:00:00-05:00
G1,pelvane,spread,HOME,900,2024-03-01T15:00:00-05:00
"""
LEGACY_GAMES_CSV = """\
GAME_DATE_EST,SEASON,TEAM_ID_home,TEAM_ID_away,PTS_home,PTS_away,HOME_TEAM_WINS
2010-01-05,unknown,1,2,98.0,98,0
"""
SCORES_HEADER = "result_id,game_id,final_home_score,final_away_score"
LEAGUE_TABLES = (tables.SCHEDULE, tables.RESULTS, tables.TICKS)


def write_vendor_files(desk, league):
    files = {
        "schedule.csv": SCHEDULE,
        "results.csv": f"{SCORES_HEADER},winner\n1,G1,9,8,HOME\n",
        "results_late.csv": f"{SCORES_HEADER}\n2,G1,9,9\n",
        "odds_a.csv": DECIMAL_ODDS_CSV,
        "odds_b.csv": AMERICAN_ODDS_CSV,
    }
    for name, text in files.items():
        write_file(desk.vendor_folder(league), name, text)


@pytest.mark.parametrize(
    "job",
    [
        features.build_pregame_features,
        features.build_snapshot_features,
        features.build_labels,
        training.train_market_model,
        training.train_team_model,
        backtest.backtest_model,
        backtest.backtest_consensus,
    ],
)
def test_job_raises_when_inputs_are_missing(desk, job):
    with pytest.raises(FileNotFoundError):
        job(desk, "L")


def test_new_and_late_ticks_touch_only_affected_partitions(spark, tmp_path, frame):
    desk = Desk.at(spark, str(tmp_path), range_size=1)

    def merge_ticks(*ticks):
        source_metadata = (
            "L",
            "odds.csv",
            "ts_utc,game_id,book,runner,price_decimal",
            START_TIME,
        )
        rows = [
            (game, f"{day} 10:00:00", "b", None, "HOME", price, None, *source_metadata)
            for game, day, price in ticks
        ]
        deliveries.merge_delivery(desk, frame(landing.VENDOR_ODDS.schema, rows))

    unaffected_ticks = [("between", "2022-05-05", 2.0), ("between", "never", 2.0)]
    merge_ticks(
        ("old", "2020-01-01", 4.0), *unaffected_ticks, ("near", "2021-01-01", 2.0)
    )
    stored_dfs = [
        desk.warehouse.read(table) for table in (tables.TICKS, tables.CONSENSUS)
    ]
    unaffected_files = [
        file
        for df in stored_dfs
        for file in get_input_files(df.filter("game_id = 'between'"))
    ]
    with unreadable(unaffected_files):
        merge_ticks(("old", "2020-01-02", 2.0), ("new", "2024-03-01", 5.0))
    consensus = collect_sorted_tuples(
        deliveries.read_consensus(desk), "game_id", "n_ticks", "imp_prob_mean"
    )
    assert consensus == [
        ("between", 2, 0.5),
        ("near", 1, 0.5),
        ("new", 1, 0.2),
        ("old", 2, 0.375),
    ]


def test_incremental_merges_match_full_load_after_failure_and_replay(
    desk, frame, monkeypatch
):
    rng = random.Random(9)

    def make_row(day, game, timestamp, price):
        values = (game, timestamp, "b", None, rng.choice(["HOME", "AWAY"]), price, None)
        return (
            *values,
            "L",
            "odds.csv",
            "ts_utc,game_id,book,runner,price_decimal",
            at(days=day),
        )

    def make_delivery(day, games, months, prices):
        timestamps = ["pending", *[f"2023-{month}-01 10:00:00" for month in months]]
        choices = (games, timestamps, prices)
        rows = [make_row(day, *map(rng.choice, choices)) for _ in range(60)]
        return frame(landing.VENDOR_ODDS.schema, rows)

    first_df = make_delivery(
        1, ["early", "long", None], ["01", "02"], [None, 0.0, 1.5, 2.0]
    )
    second_df = make_delivery(2, ["long", "late"], ["11"], [1.8, 2.5])
    third_df = make_delivery(3, ["early", "unpriced"], [], [None, 0.0])
    deliveries.merge_delivery(desk, first_df)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Warehouse, "read_near", lambda *_: 1 / 0)
        deliveries.merge_delivery(desk, second_df)
    for delivery_df in (second_df, third_df, first_df):
        deliveries.merge_delivery(desk, delivery_df)

    full_load_df = clean_ticks(first_df.union(second_df).union(third_df))
    assert collect_sorted_tuples(
        desk.warehouse.read(tables.TICKS)
    ) == collect_sorted_tuples(full_load_df)
    consensus_df = deliveries.read_consensus(desk)
    expected = [
        approx(row) for row in collect_sorted_tuples(market_consensus(full_load_df))
    ]
    assert collect_sorted_tuples(consensus_df.drop("last_landed_at")) == expected
    expected_landed_at = {
        ("early", at(days=3)),
        ("long", at(days=2)),
        ("late", at(days=2)),
    }
    assert (
        set(collect_sorted_tuples(consensus_df, "game_id", "last_landed_at"))
        == expected_landed_at
    )
