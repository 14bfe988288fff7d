"""Range partitions that keep a table sorted by key and split automatically as they grow.

Each range is a folder named after its lower bound, using an order-preserving encoding. The folder
names therefore store the partition boundaries, and files read in name order are in key order.

On average, one key in ``range_size`` is selected by hash as a split point. Ranges therefore split
as keys arrive, without counting or sampling, and the layout does not depend on arrival order.
The probability that a range holds more than n times ``range_size`` keys is exp(-n).
"""

from collections.abc import Iterable, Sequence
from itertools import chain, repeat
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    left,
    lit,
    lpad,
    pmod,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from fairline.operators.series import with_searchsorted_index
from fairline.sources.tables import RANGE_COLUMN, Table

# The name of a league's first range, which sorts before every key.
FIRST_RANGE_START = "0"
# Folder names are limited in length. Keys whose encodings match up to this length share a range.
MAX_NAME_LENGTH = 200
# Flipping this bit converts signed microseconds to unsigned while preserving sort order.
_SIGN_BIT = 2**63


class KeyRange(NamedTuple):
    league: str
    start: str

    @property
    def bound(self) -> str:
        return f"{self.league.encode().hex().upper()}/{self.start}"


class Ranges:
    """A set of a table's range partitions. Their names are sent to tasks, like any file listing."""

    def __init__(self, table: Table, ranges: Iterable[KeyRange]):
        self._table = table
        self.all = sorted(set(ranges), key=lambda r: r.bound)

    def split_by(self, df: DataFrame, range_size: int) -> "Ranges":
        """Return these ranges plus one for each split point among the keys of ``df``."""
        columns = self._table.range_columns
        splits_df = df.filter(pmod(xxhash64(*columns), lit(range_size)) == 0)
        bounds = (
            splits_df.select("league", _encode_sortable_hex_key(df, columns))
            .distinct()
            .collect()
        )
        return Ranges(self._table, [*self.all, *[KeyRange(*row) for row in bounds]])

    def holding(self, keys: DataFrame) -> list[KeyRange]:
        """Return the ranges that may contain ``keys``. A prefix of the range columns is enough."""
        is_present = [name in keys.columns for name in self._table.range_columns] + [
            False
        ]
        prefix_columns = self._table.range_columns[: is_present.index(False)]
        indexed_df, bound = self._with_reached(keys, prefix_columns)
        positions_df = indexed_df.select(
            "league", "_reached", bound == col("_key")
        ).distinct()
        lower_bounds = self._least_keys(prefix_columns)
        candidates = set()
        for league, stop, on_boundary in positions_df.collect():
            start = stop - 1
            # If a key prefix spans a range boundary, its first rows are in the preceding range.
            if on_boundary and prefix_columns != self._table.range_columns:
                start = lower_bounds.index(lower_bounds[start]) - 1
            candidates.update(
                r for r in self.all[max(start, 0) : stop] if r.league == league
            )
        return sorted(candidates)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the range partition column to each row."""
        if all(r.start == FIRST_RANGE_START for r in self.all):
            return df.withColumn(RANGE_COLUMN, lit(FIRST_RANGE_START))
        indexed_df, bound = self._with_reached(df, self._table.range_columns)
        names = _constant_array(
            df, pa.array([[r.start for r in self.all]]), "array<string>"
        )
        start = when(bound["league"] == col("league"), get(names, col("_reached") - 1))
        return indexed_df.select(
            *df.columns, start.otherwise(FIRST_RANGE_START).alias(RANGE_COLUMN)
        )

    def _with_reached(
        self, df: DataFrame, columns: Sequence[str]
    ) -> tuple[DataFrame, Column]:
        """Add ``_key`` and ``_reached``, the number of lower bounds at or below that key.

        Also returns the greatest such bound as a column. The few range names are decoded into
        keys to avoid encoding every row's key.
        """
        names = ["league", *columns]
        ts_cols = {name for name in names if self._table.types[name] == "timestamp"}
        key_cols = [
            unix_micros(name).alias(name) if name in ts_cols else name for name in names
        ]
        key_type = pa.struct(
            [(name, pa.int64() if name in ts_cols else pa.binary()) for name in names]
        )
        key_ddl = ", ".join(
            f"{name} {'long' if name in ts_cols else 'string'}" for name in names
        )
        arrow_bounds = pa.array([self._least_keys(columns)], pa.list_(key_type))
        bounds = _constant_array(df, arrow_bounds, f"array<struct<{key_ddl}>>")
        key = col("_key")
        keyed_df = df.withColumn("_key", struct(*key_cols))
        indexed_df = with_searchsorted_index(
            keyed_df, key, bounds, len(self.all), "_reached", or_equal=True
        )
        return indexed_df, get(bounds, col("_reached") - 1)

    def _least_keys(self, columns: Sequence[str]) -> list[tuple]:
        """Decode each range's lower bound into a tuple of its league and the given columns."""
        dtypes = [self._table.types[name] for name in columns]
        return [
            (
                league.encode(),
                *map(
                    _min_value_for_hex_prefix,
                    dtypes,
                    chain(start.split("-"), repeat("")),
                ),
            )
            for league, start in self.all
        ]


def _constant_array(df: DataFrame, value: pa.Array, kind: str) -> Column:
    """Return the array as a scalar subquery. A regular column could be copied for every row."""
    array_df = df.sparkSession.createDataFrame(pa.table({"value": value}))
    return array_df.select(col("value").cast(kind)).scalar()


def _min_value_for_hex_prefix(kind: str, prefix: str) -> bytes | int | None:
    """Return the smallest string (bytes) or timestamp (microseconds) with this encoded prefix."""
    if not prefix.startswith("1"):
        return None
    digits = prefix[1:]
    if kind == "timestamp":
        return int(digits.ljust(16, "0"), 16) - _SIGN_BIT
    return bytes.fromhex(digits + "0" * (len(digits) % 2))


def _encode_sortable_hex_key(df: DataFrame, columns: Sequence[str]) -> Column:
    """Encode string and timestamp key columns as order-preserving hex, with nulls first."""
    dtypes, parts = dict(df.dtypes), []
    for name in columns:
        digits = F.hex(name)
        if dtypes[name] == "timestamp":
            unsigned_micros = unix_micros(name).bitwiseXOR(-_SIGN_BIT)
            digits = lpad(F.hex(unsigned_micros), 16, "0")
        parts.append(coalesce(concat(lit("1"), digits, lit("-")), lit("0-")))
    return left(concat(lit(""), *parts), lit(MAX_NAME_LENGTH))
