"""Exact top-k search by integer inner product, over a bit-sliced index."""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    forall,
    row_number,
    size,
    transform,
    xxhash64,
)

from fairline.llm.arrays import flatten_lists, list_array, lengths_to_offsets
from fairline.llm.bit_slices import (
    decode_scores,
    build_bit_slices,
    to_bitmap,
    select_top_k,
    weighted_sums,
)
from fairline.llm.frames import get_shuffle_partitions
from fairline.operators.series import with_preceding_sums
from fairline.sources.scratch import materialize, create_scratch_dir

INDEX_BLOCK_SCHEMA = "vec_ids array<long>, n_slices long, slices binary"
MATCH_SCHEMA = "query_id long, query_no long, vec_id long, score long"
RANKED_SCHEMA = "query_id long, rank int, vec_id long, score long"
# Per-task memory budget for the queries of one pass over the index and their running top-k results.
PASS_BYTES = 16 << 20


class BitSlicedIndex(NamedTuple):
    """Materialized ``blocks`` of bit-sliced vectors, quantised with the factor ``scale``."""

    blocks: DataFrame
    scale: float


def build_index(
    vectors: DataFrame, scale: float = 256, block_rows: int = 4096
) -> BitSlicedIndex:
    """Index each ``embedding`` by ``vec_id``, quantising each component x to floor(scale * x).

    Rows are skipped if the id or vector is null, or a component is null or not finite. Shorter
    vectors are zero-padded, and other columns are ignored. Rows are partitioned round-robin rather
    than by key, so no block exceeds ``block_rows`` however many duplicates a row has.
    """
    n_tasks = min(
        max(math.ceil(vectors.count() / block_rows), 1), get_shuffle_partitions(vectors)
    )
    quantised = _quantise_vectors(vectors, scale).repartition(n_tasks)
    blocks = quantised.mapInArrow(
        partial(_build_index_blocks, block_rows=block_rows), INDEX_BLOCK_SCHEMA
    )
    return BitSlicedIndex(materialize(blocks), scale)


def search(
    index: BitSlicedIndex,
    queries: DataFrame,
    k: int,
    block_rows: int = 1024,
    pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """Return up to k top matches per query, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Queries follow the same schema and rules as the input of ``build_index``. Ties go to the smaller
    ``vec_id``, and rows with the query's own id are excluded. Duplicate indexed rows are ranked
    separately, while queries are deduplicated. An id with several vectors gets a ranking for each.
    The result is empty if there are no queries or indexed rows. Scores beyond 64 bits raise an error.

    The index is scanned in place, once for each *pass* (batch) of queries. A pass is limited to
    ``pass_bytes`` plus one query, broadcast, and scored ``block_rows`` queries at a time. Each task
    emits at most k rows per query across all its blocks, and nothing else is shuffled.
    """
    spark = queries.sparkSession
    batched_queries = _assign_passes(
        _quantise_vectors(queries, index.scale), k, pass_bytes
    )
    blocks = index.blocks.coalesce(get_shuffle_partitions(batched_queries))
    output_dir = create_scratch_dir(spark, "top")
    rank_window = Window.partitionBy("query_no").orderBy(desc("score"), "vec_id")
    rank = row_number().over(rank_window).alias("rank")
    for pass_id in range(batched_queries.agg(F.max("pass") + 1).first()[0] or 0):
        pass_queries = (
            batched_queries.filter(col("pass") == pass_id)
            .select("vec_id", "vector")
            .toArrow()
        )
        if not len(pass_queries):
            continue
        broadcast_queries = spark.sparkContext.broadcast(pass_queries.combine_chunks())
        try:
            scan = partial(
                _scan_blocks, queries=broadcast_queries, k=k, block_rows=block_rows
            )
            ranked = blocks.mapInArrow(scan, MATCH_SCHEMA).select(
                "query_id", rank, "vec_id", "score"
            )
            ranked.filter(col("rank") <= k).write.parquet(output_dir, mode="append")
        finally:
            broadcast_queries.destroy()
    return spark.read.schema(RANKED_SCHEMA).parquet(output_dir)


def _quantise_vectors(vectors: DataFrame, scale: float) -> DataFrame:
    embedding = col("embedding").cast("array<double>")
    is_valid = col("vec_id").isNotNull() & forall(
        embedding, lambda x: F.abs(x) < math.inf
    )
    vector = transform(embedding, lambda x: floor(x * scale))
    return vectors.filter(is_valid).select(
        col("vec_id").cast("long"), vector.alias("vector")
    )


def _assign_passes(queries: DataFrame, k: int, pass_bytes: int) -> DataFrame:
    """Assign each distinct query to a ``pass`` by the cumulative size of queries and results."""
    query_bytes = 8 * (size("vector").cast("long") + 1 + 3 * k)
    distinct = materialize(queries.distinct().withColumn("tie", xxhash64("vector")))
    with_offsets = with_preceding_sums(
        distinct, [], ["vec_id", "tie"], {"before": query_bytes}
    )
    pass_id = floor(col("before") / pass_bytes).alias("pass")
    return materialize(with_offsets.select("vec_id", "vector", pass_id))


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    values, offsets = flatten_lists(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values.to_numpy()
    return matrix


def _split_evenly(rows: pa.RecordBatch, max_rows: int) -> list[pa.RecordBatch]:
    """Split into the fewest near-equal parts within ``max_rows``, as each has a fixed overhead."""
    n_parts = math.ceil(len(rows) / max_rows)
    return [
        rows[len(rows) * i // n_parts : len(rows) * (i + 1) // n_parts]
        for i in range(n_parts)
    ]


def _build_index_blocks(
    batches: Iterator[pa.RecordBatch], block_rows: int
) -> Iterator[pa.RecordBatch]:
    """Build index blocks with rows sorted by id, since row order breaks ties within a block."""
    for batch in batches:
        for rows in _split_evenly(batch.sort_by("vec_id"), block_rows):
            slices = build_bit_slices(_to_matrix(rows["vector"]))
            yield pa.record_batch(
                {
                    "vec_ids": list_array(
                        rows["vec_id"], lengths_to_offsets([len(rows)])
                    ),
                    "n_slices": [len(slices)],
                    "slices": [slices.tobytes()],
                }
            )


class TopKAccumulator:
    """Tracks the running top-k matches for each query in a batch."""

    def __init__(self, queries: pa.RecordBatch, k: int):
        self._queries, self._k = queries, k
        self._best = np.empty((3, 0), np.int64)

    def meet(self, vec_ids: np.ndarray, slices: np.ndarray) -> None:
        eligible = to_bitmap(self._queries["vec_id"].to_numpy()[:, None] != vec_ids)
        sums = weighted_sums(slices, _to_matrix(self._queries["vector"]))
        query_rows, rows = select_top_k(sums, eligible, self._k)
        candidates = np.hstack(
            [
                self._best,
                [query_rows, vec_ids[rows], decode_scores(sums, query_rows, rows)],
            ]
        )
        query_idx, vec_id, score = candidates
        candidates = candidates[:, np.lexsort([vec_id, -score, query_idx])]
        rank = np.arange(len(query_idx)) - np.searchsorted(candidates[0], candidates[0])
        self._best = candidates[:, rank < self._k]

    def matches(self) -> pa.RecordBatch:
        query_idx, vec_id, score = self._best
        query_keys = self._queries.select(["vec_id", "query_no"]).take(query_idx)
        return pa.record_batch(
            {
                "query_id": query_keys[0],
                "query_no": query_keys[1],
                "vec_id": vec_id,
                "score": score,
            }
        )


def _scan_blocks(
    batches: Iterator[pa.RecordBatch], queries: Broadcast, k: int, block_rows: int
) -> Iterator[pa.RecordBatch]:
    (query_batch,) = queries.value.to_batches()
    numbered = query_batch.append_column(
        "query_no", pa.array(np.arange(len(query_batch)))
    )
    accumulators = [
        TopKAccumulator(part, k) for part in _split_evenly(numbered, block_rows)
    ]
    for batch in batches:
        for block in batch.to_struct_array():
            vec_ids = block["vec_ids"].values.to_numpy()
            slices = np.frombuffer(block["slices"].as_py(), "<u8")
            slices = slices.reshape(
                block["n_slices"].as_py(), -1, math.ceil(len(vec_ids) / 64)
            )
            for accumulator in accumulators:
                accumulator.meet(vec_ids, slices)
    yield from (accumulator.matches() for accumulator in accumulators)
