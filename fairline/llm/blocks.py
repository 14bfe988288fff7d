"""Group the words or passages of a corpus and join each item's result back to its documents.

A corpus has a word every few bytes, and a shuffled row costs several times that. Documents are
therefore grouped into blocks, and each block shuffles only its distinct items, batched into
payloads. Equal items hash to the same bucket, which computes each result once, and the responses
are cogrouped with the blocks.

There are as many buckets as blocks, so a message from every block to every bucket would not scale.
Items are instead aggregated in levels, by one digit of their bucket id at a time. A group at any
level receives at most ``fan_out`` messages, combines equal items and forwards at most ``fan_out``
messages. With the defaults, one level handles 2 GB of text, two handle 500 GB and three 140 TB.
This bounds skew: even an item that makes up a third of the corpus reaches any one group at most
``fan_out`` times.

A row's block is either derived from its contents or materialized, so task retries are deterministic.
"""

import itertools
import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from fairline.llm.arrays import run_offsets
from fairline.llm.frames import (
    ROW_BYTES,
    AliasedFrame,
    columns,
    release_memory,
    text_udf,
)
from fairline.llm.parcels import PAYLOAD_SCHEMA, PAYLOAD_ARROW_TYPE, pack, unpack
from fairline.sources.scratch import materialize

BLOCK_BYTES = 8 << 20
FAN_OUT = 256
# A response keeps the sender and receiver of its request. A negative receiver marks a block's notes.
MESSAGE_SCHEMA = f"sender long, receiver long, parcel {PAYLOAD_SCHEMA}"

ItemBatch = pa.RecordBatch
# Returns the distinct items and the inverse indices that map each input item to one of them.
Combiner = Callable[[ItemBatch], tuple[ItemBatch, np.ndarray]]


class Request(NamedTuple):
    """A block's ``items``, sorted by their ``bucket`` column, and pass-through state in ``notes``."""

    items: ItemBatch | None = None
    notes: ItemBatch | None = None


class Block(NamedTuple):
    """A block's documents in deterministic order, with the responses to its last request.

    ``answers`` has one row per item, in request order, or is None if there were no items.
    """

    doc_ids: pa.Array
    texts: pa.Array
    answers: ItemBatch | None
    notes: ItemBatch | None


class PartitionedCorpus:
    """Documents hash-partitioned into ``count`` blocks of about ``block_bytes`` of text.

    There are as many buckets as blocks, so a group receives about as much data as a block sends.
    The texts are compressed and shuffled once, and Spark reuses that shuffle for every pass.

    A content hash cannot separate rows with the same id and text. If the duplicates of one row
    exceed a block, rows are partitioned by position instead and materialized to fix the assignment.
    """

    def __init__(
        self, docs: DataFrame, block_bytes: int = BLOCK_BYTES, fan_out: int = FAN_OUT
    ):
        row_bytes = coalesce(octet_length("text"), lit(0)) + ROW_BYTES
        row_hash = xxhash64("doc_id", "text")
        sizes = docs.groupBy(row_hash).agg(
            F.sum(row_bytes).alias("all"), F.max(row_bytes).alias("one")
        )
        total_bytes, max_duplicate_bytes = sizes.agg(
            F.sum("all"), F.max(col("all") - col("one"))
        ).first()
        by_position = (max_duplicate_bytes or 0) > block_bytes
        partition_hash = (
            xxhash64(monotonically_increasing_id()) if by_position else row_hash
        )
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        base, n_levels = choose_radix(
            max(math.ceil((total_bytes or 0) / block_bytes), parallelism), fan_out
        )
        self.count = base**n_levels
        self._strides = [base**level for level in reversed(range(n_levels))]
        self._carried = AliasedFrame(
            docs,
            block=pmod(partition_hash, lit(self.count)),
            doc_id=col("doc_id").cast("long"),
            packed=text_udf(_compress, "binary")("text"),
        )
        self._text = self._carried.column_of("text")
        rows = self._carried.rows.drop(self._text)
        self._rows = materialize(rows) if by_position else rows

    def ask(
        self,
        build_request: Callable[[Block], Request],
        combine: Combiner,
        process_bucket: Callable[[ItemBatch], ItemBatch],
        earlier: DataFrame | None = None,
    ) -> DataFrame:
        """Group equal items across all blocks and return the responses to each block's request.

        ``process_bucket`` takes a bucket's distinct items and returns one row per item. Pass the
        result of a previous call as ``earlier`` to make its responses available to ``build_request``.
        """
        stride, *remaining_strides = self._strides

        def send(rows: pa.Table, responses: pa.Table) -> pa.Table:
            block_id = rows["block"][0].as_py()
            items, notes = build_request(
                _decode_block(_sort_documents(rows), responses)
            )
            messages = [
                (
                    _partition_by_digit(items, block_id, stride)
                    if items
                    else _build_message_table()
                )
            ]
            if notes:
                messages.append(
                    _build_message_table(
                        [block_id], [~block_id], pack(notes, np.array([0, len(notes)]))
                    )
                )
            return pa.concat_tables(messages)

        blocks = self._rows.groupBy("block")
        if earlier is None:
            requests_df = blocks.applyInArrow(
                lambda rows: _release_memory_and_return(
                    send(rows, _build_message_table())
                ),
                MESSAGE_SCHEMA,
            )
        else:
            cogrouped = blocks.cogroup(earlier.groupBy("sender"))
            requests_df = cogrouped.applyInArrow(
                lambda rows, responses: _release_memory_and_return(
                    send(rows, responses)
                ),
                MESSAGE_SCHEMA,
            )
        return _compute_responses(
            requests_df, remaining_strides, combine, process_bucket
        )

    def finish(
        self,
        responses_df: DataFrame,
        compute: Callable[[Block], dict[str, pa.Array]],
        schema: str,
    ) -> DataFrame:
        """Add the columns in ``schema`` to the documents by calling ``compute`` on each block."""
        text_col = self._text
        other_cols = [name for name in self._carried.columns if name != text_col]

        def add_results(rows: pa.Table, responses: pa.Table) -> pa.Table:
            rows = _sort_documents(rows)
            block = _decode_block(rows, responses)
            input_columns = {name: rows[name] for name in other_cols} | {
                text_col: block.texts
            }
            return _release_memory_and_return(pa.table(input_columns | compute(block)))

        result_schema = StructType.fromDDL(schema)
        input_schema = self._carried.rows.select(*other_cols, text_col).schema
        cogrouped = self._rows.groupBy("block").cogroup(responses_df.groupBy("sender"))
        result_df = cogrouped.applyInArrow(
            add_results, StructType(input_schema.fields + result_schema.fields)
        )
        return self._carried.restore(result_df, **columns(*result_schema.names))


def choose_radix(n_buckets: int, fan_out: int) -> tuple[int, int]:
    """Return the base, up to ``fan_out``, and the fewest digits that can address ``n_buckets``."""
    if fan_out < 2:
        raise ValueError("fan_out must be at least 2.")
    n_digits = next(n for n in itertools.count(1) if fan_out**n >= n_buckets)
    return (
        next(base for base in itertools.count(1) if base**n_digits >= n_buckets),
        n_digits,
    )


def distinct_items(items: ItemBatch, key: str) -> tuple[ItemBatch, np.ndarray]:
    """Deduplicate on ``key``, returning the items in first-seen order and the inverse indices."""
    encoded = items[key].dictionary_encode()
    inverse = encoded.indices.to_numpy()
    unique_indices = np.empty(len(encoded.dictionary), np.int64)
    unique_indices[inverse] = np.arange(len(inverse))
    return (
        items.drop_columns(key)
        .take(unique_indices)
        .append_column(key, encoded.dictionary),
        inverse,
    )


def _compute_responses(
    requests_df: DataFrame,
    strides: list[int],
    combine: Combiner,
    process_bucket: Callable[[ItemBatch], ItemBatch],
) -> DataFrame:
    """Return a response for each request at one level. ``strides`` has one entry per later level."""

    def forward(requests: pa.Table) -> pa.Table:
        group_id = requests["receiver"][0].as_py()
        if group_id < 0:
            return _build_message_table()
        items, _, _ = _combine_requests(requests.sort_by("sender"), combine)
        return _partition_by_digit(items, group_id, strides[0])

    def respond(
        requests: pa.Table, downstream_responses: pa.Table | None = None
    ) -> pa.Table:
        if requests["receiver"][0].as_py() < 0:
            return requests
        requests = requests.sort_by("sender")
        items, inverse, offsets = _combine_requests(requests, combine)
        results = (
            _unpack_messages(downstream_responses) if strides else process_bucket(items)
        )
        payloads = pack(results.take(inverse), offsets)
        return _build_message_table(requests["sender"], requests["receiver"], payloads)

    groups = requests_df.groupBy("receiver")
    if not strides:
        return groups.applyInArrow(
            lambda requests: _release_memory_and_return(respond(requests)),
            MESSAGE_SCHEMA,
        )
    forwarded_df = groups.applyInArrow(
        lambda requests: _release_memory_and_return(forward(requests)), MESSAGE_SCHEMA
    )
    cogrouped = groups.cogroup(
        _compute_responses(forwarded_df, strides[1:], combine, process_bucket).groupBy(
            "sender"
        )
    )
    return cogrouped.applyInArrow(
        lambda requests, responses: _release_memory_and_return(
            respond(requests, responses)
        ),
        MESSAGE_SCHEMA,
    )


def _combine_requests(
    requests: pa.Table, combine: Combiner
) -> tuple[ItemBatch, np.ndarray, np.ndarray]:
    """Return a group's distinct items sorted by bucket, the inverse indices and payload offsets."""
    items, offsets = unpack(requests["parcel"])
    items, inverse = combine(items)
    order = np.argsort(items["bucket"].to_numpy(), kind="stable")
    return items.take(order), np.argsort(order, kind="stable")[inverse], offsets


def _partition_by_digit(items: ItemBatch, sender: int, stride: int) -> pa.Table:
    """Split items into messages, routed by the bucket's high digits and the sender's low digits."""
    high_digits = items["bucket"].to_numpy() // stride
    offsets = run_offsets(high_digits)
    receivers = high_digits[offsets[:-1]].astype(np.int64) * stride + sender % stride
    return _build_message_table(
        [sender] * len(receivers), receivers, pack(items, offsets)
    )


def _build_message_table(senders=(), receivers=(), payloads=()) -> pa.Table:
    fields = {
        "sender": pa.int64(),
        "receiver": pa.int64(),
        "parcel": PAYLOAD_ARROW_TYPE,
    }
    return pa.table([senders, receivers, payloads], schema=pa.schema(fields))


def _unpack_messages(messages: pa.Table) -> ItemBatch | None:
    return unpack(messages.sort_by("receiver")["parcel"])[0] if messages else None


def _release_memory_and_return(result: pa.Table) -> pa.Table:
    release_memory()
    return result


def _compress(texts: pa.Array) -> pa.Array:
    compress = zstandard.ZstdCompressor(level=1).compress
    raw = texts.cast(pa.large_binary()).to_pylist()
    return pa.array([text and compress(text) for text in raw], pa.binary())


def _sort_documents(rows: pa.Table) -> pa.Table:
    return rows.sort_by([("doc_id", "ascending"), ("packed", "ascending")])


def _decode_block(rows: pa.Table, responses: pa.Table) -> Block:
    decompress = zstandard.ZstdDecompressor().decompress
    raw = pa.array(
        [text and decompress(text) for text in rows["packed"].to_pylist()], pa.binary()
    )
    is_note = responses["receiver"].to_numpy() < 0
    results = _unpack_messages(responses.filter(~is_note))
    notes = _unpack_messages(responses.filter(is_note))
    return Block(rows["doc_id"].combine_chunks(), raw.view(pa.string()), results, notes)
