import json
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pytest import approx

from fairline.desk import Desk
from fairline.plans import features
from fairline.plans.refresh import refresh_league
from fairline.sources import tables
from tests.helpers import (
    at,
    get_input_files,
    collect_sorted_tuples,
    unreadable,
    write_file,
)

GAMES = [f"g{i:02d}" for i in range(24)]
COMPARED_TABLES = (
    tables.TICKS,
    tables.SNAPSHOT_FEATURES,
    tables.LABELS,
    tables.SIGNALS,
)


def quotes(game, hour, home=2.2):
    prices = {
        ("pelvane", "HOME"): home,
        ("pelvane", "AWAY"): 1.8,
        ("other", "HOME"): 1.7,
    }
    return [
        f"2024-03-01 {hour}:00:00,{game},{book},{runner},{price}"
        for (book, runner), price in prices.items()
    ]


def write_vendor_files(desk, delivery_number, odds=(), schedule=(), results=()):
    files = {
        "odds": ["ts_utc,game_id,book,runner,price_decimal", *odds],
        "schedule": ["game_id,start_time_utc", *schedule],
        "results": ["result_id,game_id,final_home_score,final_away_score", *results],
    }
    for feed_name, lines in files.items():
        if lines[1:]:
            write_file(
                desk.vendor_folder("L"),
                f"{feed_name}_{delivery_number}.csv",
                "\n".join(lines),
            )


@pytest.fixture(scope="module")
def desk(spark, tmp_path_factory):
    """Load two deliveries. The second affects only the last game IDs and is retried after a failure."""
    desk = Desk.at(spark, str(tmp_path_factory.mktemp("desk")), range_size=4)
    write_vendor_files(
        desk,
        1,
        odds=[line for game in GAMES for line in quotes(game, 20) + quotes(game, 23)],
        schedule=[f"{game},2024-03-01T23:00:00Z" for game in GAMES],
        results=[f"{i},{game},{i % 3},1" for i, game in enumerate(GAMES)],
    )
    refresh_league(desk, "L")
    first_game_dfs = [
        desk.warehouse.read(table).filter("game_id = 'g00'")
        for table in COMPARED_TABLES[:3]
    ]
    unaffected_files = [file for df in first_game_dfs for file in get_input_files(df)]
    unaffected_files += Path(desk.vendor_folder("L")).glob("*.csv")

    # Add a better price, a late quote, a price that invalidates its market, and a deliberately truncated line.
    invalid_odds = [f"2024-03-01 {hour}:00:00,g23,odd,HOME,0.1" for hour in (20, 23)]
    odds = [
        *quotes("g19", 20, home=2.5),
        *quotes("g20", 22),
        *invalid_odds,
        '"2024-03-01',
    ]
    write_vendor_files(
        desk, 2, odds, ["g21,2024-03-02T01:00:00Z"], results=["99,g22,9,1", "0,g20,0,5"]
    )
    with unreadable(unaffected_files):
        with pytest.raises(StreamingQueryException):
            refresh_league(desk, "L", after_stage=lambda stage: 1 / 0)
        refresh_league(desk, "L")
    return desk


def test_refresh_is_noop_without_new_data_but_offset_change_relabels_all_games(desk):
    stages = []
    refresh_league(desk, "L", after_stage=stages.append)
    assert stages == []
    assert set(
        collect_sorted_tuples(refresh_league(desk, "L", offset_min=0), "decision_ts")
    ) == {(at(),)}


def test_league_without_files_has_no_signals(desk):
    assert refresh_league(desk, "M").isEmpty()
