from itertools import product

from fairline.sources.ranges import (
    FIRST_RANGE_START,
    KeyRange,
    Ranges,
    _encode_sortable_hex_key,
)
from fairline.sources.tables import RANGE_COLUMN, Table
from tests.helpers import at, collect_sorted_tuples

KEY_TS_RANGE_TABLE = Table(
    "timed", "league string, key string, ts timestamp", order=("key", "ts"), ranged_by=2
)
# The encoded long keys are truncated inside the timestamp, just before it, or inside the string.
KEYS = [
    None,
    "",
    "a",
    "ab",
    "é",
    "🙂",
    *["x" * length for length in (91, 95, 98, 99, 100, 150)],
]
TIMES = [None, at(days=-30_000), at(), at(seconds=1)]


def test_assigns_rows_to_nearest_preceding_range_start_without_hex_encoding(frame):
    df = frame(KEY_TS_RANGE_TABLE.schema, list(product(["A", "AB", "B"], KEYS, TIMES)))
    ranges = Ranges(KEY_TS_RANGE_TABLE, [KeyRange("A", FIRST_RANGE_START)]).split_by(
        df.filter("league < 'B'"), 2
    )
    assigned_df = ranges.assign(df)
    assert "hex(" not in assigned_df._jdf.queryExecution().analyzed().toString()
    for league, encoded_key, assigned_start in collect_sorted_tuples(
        assigned_df,
        "league",
        _encode_sortable_hex_key(df, KEY_TS_RANGE_TABLE.order),
        RANGE_COLUMN,
    ):
        candidate_starts = [
            start
            for range_league, start in ranges.all
            if range_league == league and start <= encoded_key
        ]
        assert assigned_start == max(candidate_starts, default=FIRST_RANGE_START)


def test_range_lookup_supports_full_keys_and_key_prefixes(frame):
    df = frame(KEY_TS_RANGE_TABLE.schema, list(product(["A", "B"], KEYS, TIMES)))
    ranges = Ranges(
        KEY_TS_RANGE_TABLE,
        [KeyRange("A", FIRST_RANGE_START), KeyRange("B", FIRST_RANGE_START)],
    ).split_by(df, 2)
    for key in (None, "a", "x" * 98):
        key_df = df.filter((df.league == "B") & df.key.eqNullSafe(key))
        assigned_ranges = set(
            collect_sorted_tuples(ranges.assign(key_df), "league", RANGE_COLUMN)
        )
        assert set(ranges.holding(key_df)) == assigned_ranges
        prefix_ranges = set(ranges.holding(key_df.drop("ts")))
        assert (
            assigned_ranges <= prefix_ranges
            and len(prefix_ranges) <= len(assigned_ranges) + 1
        )
