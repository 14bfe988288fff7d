import math
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fairline.functions import betting, cleaning, odds, probability, thresholds, times
from tests.helpers import INF, NAN, collect_records


@pytest.fixture
def apply(frame):
    """Return a helper that applies a column function and maps each input to its result."""

    def evaluate(function, inputs, data_type="double"):
        rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
        columns = [f"x{i}" for i in range(len(rows[0]))]
        df = frame(", ".join(f"{name} {data_type}" for name in columns), rows)
        results = collect_records(
            df.select(function(*map(col, columns)).alias("result"))
        )
        return {value: row["result"] for value, row in zip(inputs, results)}

    return evaluate


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (
            odds.american_to_decimal,
            {150: 2.5, -200: 1.5, 100: 2, -100: 2, 0: 1, None: None},
        ),
        (
            odds.american_to_probability,
            {150: 0.4, -300: 0.75, 100: 0.5, 0: 0, None: None},
        ),
        (odds.implied_probability, {2: 0.5, 0.5: 2, 0: None, -110: None, None: None}),
        (odds.fair_price, {0.25: 4, 0: None, 1e-320: None}),
        (
            odds.fair_moneyline,
            {0.75: -300, 0.4: 150, 0.5: -100, 0: None, 1: None, None: None},
        ),
        (odds.fair_moneyline, {0.5 - 1e-12: -100, 100 / 212.5: 112, 100 / 213.5: 114}),
        (odds.margin_probability, {0: 0.5, 10: 1 / (1 + math.exp(-1)), None: None}),
        (odds.no_vig_probability, {(0.6, 0.6): 0.5, (0, 0): None}),
        (odds.home_away_ratio, {(0.6, 0.4): 0.5, (0.6, 0): None}),
        (cleaning.finite, {1.5: 1.5, -1e308: -1e308, INF: None, -INF: None, NAN: None}),
        (betting.edge, {(0.55, 0.5): 5}),
        (betting.expected_value, {(0.5, 2.1): 0.05, (0.5, None): None}),
        (probability.cross_entropy, {(0.5, 1): math.log(2), (1, 0): 52 * math.log(2)}),
        (probability.log_odds, {0.5: 0, None: None}),
    ],
)
def test_numeric_functions(apply, function, expected):
    assert list(apply(function, expected).values()) == pytest.approx(
        list(expected.values())
    )


def test_recommend_side_returns_away_on_positive_ev_tie(apply):
    expected = {
        (0.2, 0.1): "HOME",
        (0.1, 0.1): "AWAY",
        (-0.1, 0.1): "AWAY",
        (0, -0.1): None,
    }
    assert apply(betting.recommend_side, expected) == expected


def test_winner_is_away_on_tie_and_null_on_missing_score(apply):
    expected = {(3, 2): "HOME", (2, 2): "AWAY", (1, 2): "AWAY", (None, 2): None}
    assert apply(betting.winner_by_score, expected) == expected


def test_bet_threshold_is_inclusive_and_requires_positive_ev(apply):
    expected = {
        (0.01 - 1e-13, 0.01): True,
        (0.01 - 1e-9, 0.01): False,
        (1e-13, 0): False,
        (1e-9, 0): True,
        (None, 0): False,
    }
    assert apply(betting.worth_betting, expected) == expected


def test_threshold_comparison_ignores_floating_point_error(apply):
    expected = {(0.3 - 1e-13, 0.3): False, (0.3 - 1e-9, 0.3): True}
    assert apply(thresholds.below, expected) == expected


def test_parse_timestamp_converts_supported_formats_to_utc(apply):
    timestamp = datetime(2023, 1, 9, 19, 5, tzinfo=timezone.utc)
    expected = {
        "2023-01-09 19:05:00Z": timestamp,
        "2023-01-09T14:05:00-05:00": timestamp,
        "2023-01-10T00:35:00.000+05:30": timestamp,
        "2023-01-09 19:05:00": timestamp,
        "2023-01-09T19:05:00.1234567": timestamp.replace(microsecond=123456),
    }
    assert apply(times.parse_timestamp, expected, "string") == expected


def test_parse_timestamp_returns_null_for_invalid_input(apply):
    invalid_inputs = [
        None,
        "",
        "pending",
        "2023",
        "2023-01-09",
        "19:05:00",
        "2023-01-09 19:05",
    ]
    invalid_inputs += [
        "2023-02-30 10:00:00",
        "2023-01-09 24:00:00",
        "2023-01-09 19:61:00Z",
    ]
    invalid_inputs += [
        " 2023-01-09 19:05:00",
        "2023-01-09 19:05:00\n",
        "2023-01-09 19:05:00 EST",
    ]
    assert set(apply(times.parse_timestamp, invalid_inputs, "string").values()) == {
        None
    }


def test_parse_date_accepts_only_valid_iso_dates(apply):
    expected = dict.fromkeys(
        ["2023-02-29", "2024-2-9", "2024-02-29 10:00:00", "", None]
    )
    expected["2024-02-29"] = date(2024, 2, 29)
    assert apply(times.parse_date, expected, "string") == expected


def test_utc_date_handles_midnight_and_pre_epoch_timestamps(apply):
    expected = {
        datetime(2024, 12, 31, 23, 59, 59, 999999, timezone.utc): date(2024, 12, 31),
        datetime(2025, 1, 1, tzinfo=timezone.utc): date(2025, 1, 1),
        datetime(1969, 12, 31, 23, 59, 59, 500000, timezone.utc): date(1969, 12, 31),
    }
    assert apply(times.utc_date, expected, "timestamp") == expected


def test_numeric_parsers_accept_only_plain_numbers(apply):
    decimals = {"98": 98.0, "-0.471": -0.471} | dict.fromkeys(
        ["0,471", "NaN", "1e3", " 9", ".5"]
    )
    assert apply(cleaning.plain_decimal, decimals, "string") == decimals
    integers = {"22020": 22020} | dict.fromkeys(
        ["n/a", "1234567890", "22020\n", "٢٢٠٢٠", ""]
    )
    assert apply(cleaning.whole_number, integers, "string") == integers


@pytest.mark.parametrize("decimals", [0, 4, 9])
def test_fast_rounding_matches_spark_round_exactly(spark, frame, decimals):
    edge_cases = [
        None,
        NAN,
        INF,
        -INF,
        0.0,
        -0.0,
        -1e-12,
        5e-324,
        1.7e308,
        2.0**53,
        1.0000000005,
    ]
    midpoint_expr = f"double(concat(id - 10000, '5e-{decimals + 1}'))"
    wide_range_expr = "randn(1) * pow(10, id % 30 - 12)"
    samples_df = spark.range(20_000).selectExpr(
        f"{midpoint_expr} AS a", f"{wide_range_expr} AS b"
    )
    values_df = samples_df.selectExpr("explode(array(a, b)) AS x").union(
        frame("x double", zip(edge_cases))
    )
    rounded_cols = [
        round_fn(col("x"), decimals).cast("string")
        for round_fn in (thresholds.rounded, F.round)
    ]
    assert (
        values_df.filter(~rounded_cols[0].eqNullSafe(rounded_cols[1])).collect() == []
    )
