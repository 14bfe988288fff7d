from fairline.plans import refresh
from fairline.sources import tables
from tests.helpers import collect_sorted_tuples, write_file


def odds(game, book, price):
    lines = [
        f"2024-03-01 10:00:00,{game},{book},{runner},{price}\n"
        for runner in ("HOME", "AWAY")
    ]
    return "".join(["ts_utc,game_id,book,runner,price_decimal\n", *lines])


def test_repricing_joins_ticks_once_and_preserves_prices_of_unchanged_games(
    desk, monkeypatch
):
    plans = []
    priced_games = []
    original_with_best_price = refresh.with_best_price_as_of

    def spy_with_best_price(labels_df, ticks_df, books):
        plans.append(ticks_df._jdf.queryExecution().optimizedPlan().toString())
        priced_df = original_with_best_price(labels_df, ticks_df, books)
        priced_games.append(
            collect_sorted_tuples(priced_df.filter("runner = 'HOME'"), "game_id")
        )
        return priced_df

    monkeypatch.setattr(refresh, "with_best_price_as_of", spy_with_best_price)
    vendor_dir = desk.vendor_folder("L")
    start_time = "2024-03-01 23:00:00"
    write_file(
        vendor_dir,
        "schedule.csv",
        f"game_id,start_time_utc\ng,{start_time}\nh,{start_time}\n",
    )
    write_file(
        vendor_dir, "results.csv", "result_id,game_id,winner\n1,g,HOME\n2,h,AWAY\n"
    )
    for game in "gh":
        write_file(vendor_dir, f"odds_{game}.csv", odds(game, "a", 1.9))
    refresh.refresh_league(desk, "L", books=None)
    write_file(vendor_dir, "odds_late.csv", odds("g", "b", 2.0))
    refresh.refresh_league(desk, "L", books=None)

    stored_df = desk.warehouse.read(tables.PRICED_LABELS)
    assert collect_sorted_tuples(stored_df, "game_id", "price_best") == 2 * [
        ("g", 2.0)
    ] + 2 * [("h", 1.9)]
    assert priced_games == [[("g",), ("h",)], [("g",)]]
    assert not any("Join" in plan for plan in plans)
