"""Pack many small records into a single row as a compressed columnar payload.

Per-row shuffle overhead is several times the size of a word, so records are shuffled in batches.
Records are the rows of an Arrow batch with non-null integer, binary or integer list columns.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from fairline.llm.arrays import (
    binary_array,
    flatten_bytes,
    flatten_lists,
    list_array,
    lengths_to_offsets,
)

PAYLOAD_SCHEMA = (
    "array<struct<name string, type string, lengths binary, values binary>>"
)
PAYLOAD_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "name": pa.string(),
            "type": pa.string(),
            "lengths": pa.binary(),
            "values": pa.binary(),
        }
    )
)
BYTES = "bytes"


def pack(batch: pa.RecordBatch, cuts: np.ndarray) -> pa.Array:
    """Serialize a batch into one payload per pair of consecutive row offsets in ``cuts``."""
    packed_columns = [
        _pack_column(name, batch[name], cuts) for name in batch.column_names
    ]
    return pa.array(
        [list(payload) for payload in zip(*packed_columns)], PAYLOAD_ARROW_TYPE
    )


def unpack(payloads: pa.Array | pa.ChunkedArray) -> tuple[pa.RecordBatch, np.ndarray]:
    """Deserialize one or more payloads with the same schema into a batch and their row offsets."""
    columns, row_counts = {}, []
    for parts in zip(*payloads.to_pylist()):
        columns[parts[0]["name"]], row_counts = _unpack_column(parts)
    return pa.record_batch(columns), lengths_to_offsets(row_counts)


def _pack_column(name: str, column: pa.Array, cuts: np.ndarray) -> list[tuple]:
    if pa.types.is_integer(column.type):
        return [
            (name, str(column.type), None, part)
            for part in _compress_parts(column.to_numpy(), cuts)
        ]
    if pa.types.is_nested(column.type):
        values, offsets = flatten_lists(column)
        type_name, values = str(values.type), values.to_numpy()
    else:
        type_name, (values, offsets) = BYTES, flatten_bytes(column)
    parts = zip(
        _compress_parts(np.diff(offsets), cuts), _compress_parts(values, offsets[cuts])
    )
    return [(name, type_name, *part) for part in parts]


def _unpack_column(parts: tuple[dict, ...]) -> tuple[pa.Array, list[int]]:
    type_name = parts[0]["type"]
    values, counts = _decompress_parts(
        [part["values"] for part in parts], "uint8" if type_name == BYTES else type_name
    )
    if parts[0]["lengths"] is None:
        return pa.array(values), counts
    lengths, counts = _decompress_parts([part["lengths"] for part in parts], "int64")
    return (binary_array if type_name == BYTES else list_array)(
        values, lengths_to_offsets(lengths)
    ), counts


def _compress_parts(values: np.ndarray, cuts: np.ndarray) -> list[bytes]:
    """Encode each part as a NumPy type code followed by its zstd-compressed bytes.

    Non-negative arrays are first downcast to the smallest dtype that fits.
    """
    if values.min(initial=0) >= 0:
        values = values.astype(np.min_scalar_type(values.max(initial=0)), copy=False)
    type_code = values.dtype.char.encode()
    compress = zstandard.ZstdCompressor(level=1).compress
    return [
        type_code + compress(values[start:stop].tobytes())
        for start, stop in pairwise(cuts)
    ]


def _decompress_parts(parts: list[bytes], dtype: str) -> tuple[np.ndarray, list[int]]:
    decompress = zstandard.ZstdDecompressor().decompress
    arrays = [np.frombuffer(decompress(part[1:]), chr(part[0])) for part in parts]
    return np.concatenate(arrays, dtype=dtype, casting="unsafe"), [
        len(array) for array in arrays
    ]
