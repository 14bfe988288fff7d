import math

from pytest import approx

from fairline.operators.drift import compute_feature_drift
from tests.helpers import at, collect_sorted_tuples


def psi(month_counts, baseline_counts):
    proportions = [
        [(count + 0.5) / (sum(bin_counts) + 5) for count in bin_counts]
        for bin_counts in (month_counts, baseline_counts)
    ]
    return sum((m - b) * math.log(m / b) for m, b in zip(*proportions))


def test_monthly_drift_bins_by_trailing_year_deciles(frame, short_segments):
    baseline = [0.0] * 50 + [float(value) for value in range(1, 51)]
    values_by_day = {
        0: baseline,
        365: baseline,
        400: [1e-12, 10.0, 10.5, 99.0, None],
        1100: [1.0],
    }
    rows = [
        ("L", at(days=days), value)
        for days, values in values_by_day.items()
        for value in values
    ]
    actual = collect_sorted_tuples(
        compute_feature_drift(
            frame("league string, ts_utc timestamp, x double", rows), ["x"]
        )
    )
    expected_psi = psi(
        [1, 0, 0, 0, 0, 1, 1, 0, 0, 1], [50, 0, 0, 0, 0, 10, 10, 10, 10, 10]
    )
    assert [(str(row[2]), *row[3:]) for row in actual] == [
        ("2024-03-01", 100, 0, None),
        ("2025-03-01", 100, 100, 0.0),
        ("2025-04-01", 4, 100, approx(expected_psi)),
        ("2027-03-01", 1, 0, None),
    ]
