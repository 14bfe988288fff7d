"""DataFrame utilities shared by the corpus operators."""

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from fairline.llm.arrays import portions
from fairline.operators.keyed import join_lookup

# Bytes of text that a task processes at a time, to keep temporary arrays small.
CHUNK_BYTES = 1 << 18
# Per-row overhead added to the text size, so that chunks of empty texts are bounded too.
ROW_BYTES = 64
# Documents are large rows, so ordered operations use smaller segments than the default.
SEGMENT_ROWS = 500
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
CELL_SCHEMA = "cell long, value double"


class AliasedFrame:
    """A DataFrame with positionally aliased input columns, plus an operator's derived columns.

    Aliasing prevents name collisions between input columns and intermediate columns.
    """

    def __init__(self, source: DataFrame, /, **derived_cols: Column):
        self._names = source.columns
        self.columns = [f"carried_{index}" for index in range(len(self._names))]
        self.rows = source.select("*", *derived_cols.values()).toDF(
            *self.columns, *derived_cols
        )

    def column_of(self, name: str) -> str:
        return self.columns[
            [input_name.lower() for input_name in self._names].index(name)
        ]

    def restore(self, df: DataFrame, /, **results: Column) -> DataFrame:
        """Restore the input column names. Results replace same-named columns or are appended."""
        restored_cols = [
            (
                results[name.lower()].alias(name.lower())
                if name.lower() in results
                else col(alias).alias(name)
            )
            for alias, name in zip(self.columns, self._names)
        ]
        input_names = {name.lower() for name in self._names}
        new_cols = [
            value.alias(name)
            for name, value in results.items()
            if name not in input_names
        ]
        return df.select(*restored_cols, *new_cols)


def columns(*names: str) -> dict[str, Column]:
    return {name: col(name) for name in names}


def text_or_empty(name: str = "text") -> Column:
    return coalesce(col(name), lit(""))


def uniform(*cols: Column | str) -> Column:
    """Hash the columns to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*cols), 11) / float(2**53)


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def iter_text_chunks(*arrays: pa.Array) -> Iterator[slice]:
    """Split a batch into row slices based on the byte size of its string arrays."""
    sizes = np.full(len(arrays[0]), ROW_BYTES)
    for values in arrays:
        if pa.types.is_string(values.type) or pa.types.is_large_string(values.type):
            sizes += pc.binary_length(values).fill_null(0).to_numpy()
    return portions(sizes, CHUNK_BYTES)


def text_udf(func: Callable[..., pa.Array], return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to one chunk of rows at a time."""

    def apply_in_chunks(*arrays: pa.Array) -> pa.Array:
        chunks = iter_text_chunks(*arrays)
        return pa.concat_arrays(
            [func(*[array[chunk] for array in arrays]) for chunk in chunks]
        )

    return arrow_udf(apply_in_chunks, return_type)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python workers, unless a limit is already set.

    By default a batch holds 10,000 rows and up to 64 MB, and both the JVM and Python keep several
    copies.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def release_memory() -> None:
    """Return freed memory to the OS. Reused workers would otherwise stay at their peak usage."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        trim(0)


def collect_at_most(df: DataFrame, limit: int, description: str) -> list:
    """Collect a small DataFrame. Raise instead of truncating if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"There are more than {limit} {description}.")
    return rows


def sum_over_partitions(
    df: DataFrame,
    summarize: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the results of ``summarize`` over all record batches.

    Each partition computes a partial sum, which Spark then aggregates element-wise. Only the total
    is collected, so ``shape`` bounds the data sent to the driver regardless of the partition count.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _array_to_cells(
            sum(map(summarize, batches), np.zeros(shape))
        ).to_batches()

    return _sum_cells(df.mapInArrow(sum_partition, CELL_SCHEMA), shape)


def sum_over_groups(
    groups: GroupedData,
    summarize: Callable[[pa.Table], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Like ``sum_over_partitions``, but ``summarize`` gets entire groups, which must be small."""
    return _sum_cells(
        groups.applyInArrow(
            lambda group: _array_to_cells(summarize(group)), CELL_SCHEMA
        ),
        shape,
    )


def _array_to_cells(array: np.ndarray) -> pa.Table:
    indices = np.flatnonzero(array)
    return pa.table(
        {"cell": indices, "value": array.ravel()[indices].astype(np.float64)}
    )


def _sum_cells(cells_df: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    cell_sums = cells_df.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(shape)
    total.flat[cell_sums["cell"].to_numpy()] = cell_sums["value"].to_numpy()
    return total


def with_group_aggregates(df: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Add per-key aggregates to each row. The key must not be null.

    Unlike a window, this avoids moving all rows for a key to one partition: rows are partially
    aggregated before the shuffle, and Spark splits skewed partitions when joining the results back.
    """
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    return join_lookup(df, df.groupBy(key).agg(*agg_exprs), [key])
