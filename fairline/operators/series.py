"""Skew-tolerant window calculations over ordered series of any length.

A window partitioned by a series' keys sends the whole series to one task, and one game or league
may hold a third of all rows. To avoid this, long series are range-partitioned into segments using
sampled boundaries. Windows run per segment, and the small amount of state needed from preceding
segments (a total, a maximum or a few rows) is propagated separately. Sampling affects only the
segment boundaries, never the result.

The input is read up to four times, so it should be a stored or materialized table.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    desc,
    get,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    when,
)

SEGMENT = "_segment"

# Session config: series with fewer rows than this are never split.
MIN_SEGMENT_ROWS_SETTING = "spark.fairline.minSegmentRows"
MIN_SEGMENT_ROWS = 20_000
# Several segments per shuffle partition balance the load across tasks. Only one boundary per
# segment is collected or broadcast.
SEGMENTS_PER_PARTITION = 4
# A task sorts a whole segment, so large inputs get more segments instead of longer ones.
MAX_SEGMENT_ROWS = 100_000
SAMPLES_PER_SEGMENT = 64


@dataclass(frozen=True)
class SegmentedSeries:
    """Series split into consecutive segments.

    ``rows`` is the input with a ``SEGMENT`` ID that increments at each boundary within a series,
    and ``window`` is an ordered window over one segment. ``long_rows`` is the subset of ``rows``
    whose series were split, or None if no series was long enough.
    """

    rows: DataFrame
    window: WindowSpec
    long_rows: DataFrame | None


def segment_series(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    min_rows: int = 1,
    shortest: int | None = None,
) -> SegmentedSeries:
    """Split each long series into segments, all but the last having at least ``min_rows`` rows.

    ``shortest`` overrides the session's minimum series length for splitting.
    """
    # Segment IDs start at a hash of the keys, so as the leading sort key they resolve most comparisons.
    base_segment_id = F.hash(*keys, lit(0)).cast("long")
    window = Window.partitionBy(SEGMENT, *keys).orderBy(*order_by)
    boundaries = _sample_segment_boundaries(df, keys, order_by, min_rows, shortest)
    if not boundaries:
        return SegmentedSeries(df.withColumn(SEGMENT, base_segment_id), window, None)

    lookup = df.sparkSession.createDataFrame(boundaries)
    max_boundaries = max(len(positions) for positions in boundaries["_cuts"])
    if keys:
        joined = _join_segment_lookup(df, lookup, keys)
    else:
        joined = df.withColumn("_cuts", lookup.scalar())
    segmented = with_searchsorted_index(
        joined, struct(*order_by), col("_cuts"), max_boundaries, SEGMENT
    )
    segmented = segmented.withColumn(SEGMENT, base_segment_id + col(SEGMENT))
    is_long = col("_cuts").isNotNull()
    for key in keys:
        # The join implies this predicate, but making it explicit allows pushdown to the scan.
        if not boundaries[key].null_count:
            is_long &= col(key).isin(boundaries[key].unique().to_pylist())
    return SegmentedSeries(
        segmented.drop("_cuts"), window, segmented.filter(is_long).drop("_cuts")
    )


def with_lookback(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    lookback: int,
    add_columns: Callable[[DataFrame, WindowSpec], DataFrame],
    shortest: int | None = None,
) -> DataFrame:
    """Apply ``add_columns(df, window)``, which may read at most ``lookback`` preceding rows.

    Each segment is padded with the last rows of the previous one. ``order_by`` must be unique
    within a series.
    """
    segments = segment_series(df, keys, order_by, lookback, shortest)
    padded = segments.rows.withColumn("_borrowed", lit(False))
    if segments.long_rows is not None:
        tail_rows = last_n_per_key(
            segments.long_rows, [SEGMENT, *keys], order_by, lookback
        )
        overlap = tail_rows.withColumns(
            {SEGMENT: col(SEGMENT) + 1, "_borrowed": lit(True)}
        )
        padded = padded.unionByName(overlap)
    computed = add_columns(padded, segments.window)
    return computed.filter(~col("_borrowed")).drop(SEGMENT, "_borrowed")


def with_preceding_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    values: Mapping[str, Column],
    shortest: int | None = None,
) -> DataFrame:
    """Add each value's running sum per series, excluding the current row (0 for the first row)."""

    def add(left: Column, right: Column) -> Column:
        return coalesce(left, lit(0)) + coalesce(right, lit(0))

    return _with_running_aggregate(
        segment_series(df, keys, order_by, shortest=shortest), keys, values, F.sum, add
    )


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add each value's running maximum per series, excluding the current row (null if none yet)."""
    return _with_running_aggregate(
        segment_series(df, keys, order_by), keys, values, F.max, greatest
    )


def last_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int
) -> DataFrame:
    """Return the last ``n`` rows per key. Spark applies the limit locally before the shuffle."""
    desc_window = Window.partitionBy(*keys).orderBy(*[desc(name) for name in order_by])
    ranked = df.withColumn("_from_end", F.row_number().over(desc_window))
    return ranked.filter(col("_from_end") <= n).drop("_from_end")


def _with_running_aggregate(
    segments: SegmentedSeries,
    keys: Sequence[str],
    values: Mapping[str, Column],
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    preceding_window = segments.window.rowsBetween(Window.unboundedPreceding, -1)
    partials = segments.rows.withColumns(
        {
            name: aggregate(value).over(preceding_window)
            for name, value in values.items()
        }
    )
    if segments.long_rows is None:
        final_columns = {name: combine(col(name), lit(None)) for name in values}
        return partials.withColumns(final_columns).drop(SEGMENT)

    totals = segments.long_rows.groupBy(SEGMENT, *keys).agg(
        *[aggregate(value).alias(name) for name, value in values.items()]
    )
    series_window = Window.partitionBy(*keys).orderBy(SEGMENT)
    prefix = struct(
        *[aggregate(col(name)).over(series_window).alias(name) for name in values]
    )
    prefixes = totals.select(
        (col(SEGMENT) + 1).alias(SEGMENT), *keys, prefix.alias("_carried")
    )
    return (
        _join_segment_lookup(partials, prefixes, [SEGMENT, *keys])
        .withColumns(
            {name: combine(col(name), col("_carried")[name]) for name in values}
        )
        .drop(SEGMENT, "_carried")
    )


def _join_segment_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join on null-safe keys, broadcasting a lookup with at most one row per split segment."""
    key_aliases = {key: f"_same_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    broadcast_lookup = broadcast(lookup.withColumnsRenamed(key_aliases))
    return df.join(broadcast_lookup, conditions, "left").drop(*key_aliases.values())


def _sample_segment_boundaries(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    min_rows: int,
    shortest: int | None,
) -> pa.Table | None:
    """Return one row per long series, with evenly spaced boundaries from a sample in ``_cuts``.

    The result is collected to the driver so that every later pass uses the same boundaries.
    """
    conf = df.sparkSession.conf
    target_segments = SEGMENTS_PER_PARTITION * int(
        conf.get("spark.sql.shuffle.partitions")
    )
    shortest = shortest or int(
        conf.get(MIN_SEGMENT_ROWS_SETTING, str(MIN_SEGMENT_ROWS))
    )
    n_rows = df.count()
    segment_rows = max(
        shortest, min_rows, min(n_rows // target_segments + 1, MAX_SEGMENT_ROWS)
    )
    if n_rows <= segment_rows:
        return None
    stride = max(min_rows, min(SAMPLES_PER_SEGMENT, segment_rows))
    sample = df.select(*keys, *order_by).sample(stride / segment_rows, seed=0)
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    split_points = sample.withColumn("_place", row_number).filter(
        col("_place") % stride == 0
    )
    boundaries = sort_array(collect_set(struct(*order_by))).alias("_cuts")
    return (
        split_points.groupBy(*keys).agg(boundaries).filter(size("_cuts") > 0).toArrow()
    )


def with_searchsorted_index(
    df: DataFrame,
    value: Column,
    sorted_array: Column,
    max_length: int,
    output_col: str,
    or_equal: bool = False,
) -> DataFrame:
    """Add the number of elements in ``sorted_array`` that are less than ``value``.

    The array must be ascending with at most ``max_length`` elements; a null array gives 0. Equal
    elements also count if ``or_equal`` is set. The binary search is unrolled into one projection per
    step, because a loop inside a single expression would be interpreted instead of compiled.
    """
    index = col(output_col)
    df = df.withColumn(output_col, lit(0))
    for bit in reversed(range(max_length.bit_length())):
        element = get(sorted_array, index + (2**bit - 1))
        should_advance = element <= value if or_equal else element < value
        df = df.withColumn(
            output_col, when(should_advance, index + 2**bit).otherwise(index)
        )
    return df
