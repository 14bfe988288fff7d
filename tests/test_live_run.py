from functools import partial

import pytest
from pyspark.sql.functions import lit

from fairline.models.win_model import MANIFEST
from fairline.plans.live_run import SPORTS, run_live, summarize_fetches
from fairline.sources import landing, tables
from tests.helpers import collect_sorted_tuples, write_file
from tests.odds_service import make_bookmaker_entry, make_game, make_payload

TEAM_STATS_CSV = (
    "team,off_yds_per_play,def_yds_per_play,point_diff,win\nA,6,5,3,1\nB,5,6,-3,0\n"
)
HOME_AND_AWAY_GAMES = [
    make_game("A", "B", make_bookmaker_entry("dunlark", ("A", 3.0), ("B", 1.4))),
    make_game("B", "A", make_bookmaker_entry("dunlark", ("B", 1.5), ("A", 2.5))),
]


def test_run_live_scores_only_new_payloads_and_preserves_board_on_failure(
    desk, frame, tmp_path
):
    landing_dir, stages = f"{tmp_path}/landed", []

    def append_to_feed(feed, rows):
        frame(feed.schema, rows).write.parquet(feed.path(landing_dir), mode="append")

    def run_with_stub_model(home_prob):
        """Run with a stub model that always predicts `home_prob`, or raises if it is not numeric."""
        sport = SPORTS["football"]._replace(
            train=lambda *_: write_file(
                desk.models.next_folder("L", "team"), MANIFEST, ""
            ),
            scorer=lambda *_: lambda df: df.withColumn("p_hat", lit(float(home_prob))),
        )
        run_live(desk, "L", sport, landing_dir, stake=10, after_stage=stages.append)

    read_board = partial(desk.warehouse.read, tables.CURRENT_BOARD)
    write_file(desk.vendor_folder("L"), "team_stats.csv", TEAM_STATS_CSV)
    append_to_feed(landing.TEAM_ROSTER, [("A", "L"), ("B", "L")])
    append_to_feed(landing.TEAM_ALIASES, [])
    append_to_feed(
        landing.ODDS_PAYLOADS,
        [
            make_payload(5, HOME_AND_AWAY_GAMES, minute=5),
            make_payload(6, [], league="M"),
        ],
    )
    run_with_stub_model(0.5)
    new_payloads = [
        make_payload(n, body, minute=n)
        for n, body in ((1, []), (7, HOME_AND_AWAY_GAMES[:1]), (8, "[{"))
    ]
    append_to_feed(landing.ODDS_PAYLOADS, new_payloads)
    with pytest.raises(ValueError):
        run_with_stub_model("broken")
    assert collect_sorted_tuples(read_board(), "edge_rank", "matchup") == [
        (1, "A vs B"),
        (2, "B vs A"),
    ]

    run_with_stub_model(0.75)
    run_with_stub_model(0.1)
    assert stages.count("train") == 1
    assert collect_sorted_tuples(read_board(), "payload_id", "model_prob") == [
        (7, 0.75)
    ]
    assert collect_sorted_tuples(
        summarize_fetches(desk).drop("league", "fetched_at", "best_edge")
    ) == [
        (1, True, False, 0, 0, 0, 0, 0.0),
        (5, True, False, 2, 2, 2, 1, 5.0),
        (7, True, True, 1, 1, 1, 1, 12.5),
        (8, False, False, 0, 0, 0, 0, 0.0),
    ]
