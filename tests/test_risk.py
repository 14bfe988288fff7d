import math
from collections import Counter
from itertools import accumulate, product

from pytest import approx

from fairline.operators import risk
from fairline.operators.risk import bootstrap_bankroll_risk
from tests.helpers import settings, collect_sorted_tuples

SIGNALS_SCHEMA = (
    "league string, game_id string, pnl double, bankroll double, is_bet boolean"
)
LEDGER = [
    ("L", "a", 100.0, 200.0, True),
    ("L", "a", 100.0, 300.0, True),
    ("L", "b", -150.0, 150.0, True),
    ("L", "skipped", 0.0, 150.0, False),
    ("L", "c", -30.0, 120.0, True),
    ("idle", "a", 0.0, 100.0, False),
]
LOG_RETURNS = [math.log(factor) for factor in (3, 0.5, 0.8)]


def end_and_drawdown(log_returns):
    cumulative_returns = list(accumulate(log_returns, initial=0))
    drawdowns = [
        peak - value
        for peak, value in zip(accumulate(cumulative_returns, max), cumulative_returns)
    ]
    return round(cumulative_returns[-1], 9), round(max(drawdowns), 9)


def test_replicates_match_exact_bootstrap_distribution(frame):
    actual = collect_sorted_tuples(
        bootstrap_bankroll_risk(frame(SIGNALS_SCHEMA, LEDGER), replicates=2000)
    )
    observed_log_return = approx(math.log(1.2))
    assert [row[:4] for row in actual] == [
        ("L", n, 3, observed_log_return) for n in range(1, 2001)
    ]
    sampled_counts = Counter(
        (round(final_return, 9), round(drawdown, 9))
        for *_, final_return, drawdown in actual
    )
    exact_counts = Counter(map(end_and_drawdown, product(LOG_RETURNS, repeat=3)))
    assert {outcome: count / 2000 for outcome, count in sampled_counts.items()} == {
        outcome: approx(count / 27, abs=0.025)
        for outcome, count in exact_counts.items()
    }


def test_replicates_depend_on_seed_but_not_chunk_size_or_partitioning(frame):
    baseline = collect_sorted_tuples(
        bootstrap_bankroll_risk(frame(SIGNALS_SCHEMA, LEDGER), 200)
    )
    shuffled_df = frame(SIGNALS_SCHEMA, LEDGER[::-1]).repartition(3)
    for chunk_size in (1, 2):
        actual = collect_sorted_tuples(
            bootstrap_bankroll_risk(shuffled_df, 200, stretch_games=chunk_size)
        )
        assert actual == [approx(row) for row in baseline]
    assert (
        collect_sorted_tuples(bootstrap_bankroll_risk(shuffled_df, 200, seed=1))
        != baseline
    )


def test_sampling_matches_xxhash64_of_position_and_avoids_join(
    frame, spark, monkeypatch
):
    monkeypatch.setattr(risk, "PAGE_GAMES", 2)
    sample_expr = (
        "transform(sequence(0L, 2L), step -> pmod(xxhash64(42, 'L', int(id), step), 3))"
    )
    samples = collect_sorted_tuples(
        spark.range(1, 51).selectExpr("id", f"{sample_expr} AS games")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1g"}):
        replicates_df = bootstrap_bankroll_risk(frame(SIGNALS_SCHEMA, LEDGER), 50)
        plan = replicates_df._jdf.queryExecution().sparkPlan().toString()
    assert not [
        line for line in plan.splitlines() if "Join" in line and "game_no" in line
    ]
    assert [row[4:] for row in collect_sorted_tuples(replicates_df)] == [
        approx(end_and_drawdown([LOG_RETURNS[i] for i in game_indices]))
        for _, game_indices in samples
    ]
