"""NumPy views of batches of texts, for use inside tasks.

Ragged data is held as Arrow holds it: one flat array, and offsets that mark where each row starts.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# An odd multiplier, which therefore has an inverse modulo 2**64.
HASH_BASE = 0x9E3779B97F4A7C15


def lengths_to_offsets(lengths) -> np.ndarray:
    """Where consecutive rows of these lengths start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """The row number of every element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each element starts a run of equal values."""
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return changed


def run_offsets(values: np.ndarray) -> np.ndarray:
    """The offsets of the runs of equal values."""
    return np.append(np.flatnonzero(run_start_mask(values)), len(values))


def portions(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows into consecutive portions of at most ``limit``; a larger row goes alone."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of a string or binary array, in which a null is empty."""
    filled = strings.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = filled.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def flatten_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points and offsets of a string array, in which a null is empty."""
    filled = texts.cast(pa.large_string()).fill_null("").to_pylist()
    codes = np.frombuffer("".join(filled).encode("utf-32-le"), "<u4")
    return codes, lengths_to_offsets([len(text) for text in filled])


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The elements and offsets of a list array, in which a null is empty."""
    return lists.flatten(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields) -> pa.Array:
    return pa.record_batch(fields).to_struct_array()


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mixing of 64-bit integers, with the multipliers of SplitMix64."""
    mixed = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


class SpanHasher:
    """64-bit hashes of any spans of a byte array. Equal spans hash alike wherever they lie."""

    def __init__(self, data: np.ndarray):
        size = len(data) + 1
        terms = np.cumprod(np.full(size, HASH_BASE, np.uint64))
        terms[1:] *= data + np.uint16(1)
        self._sums = np.cumsum(terms, out=terms)
        self._inverses = np.cumprod(np.full(size, pow(HASH_BASE, -1, 2**64), np.uint64))

    def hashes(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._inverses[starts])


class TextSpans(NamedTuple):
    """Spans of a batch's bytes, such as its words, with the offsets of each text's spans."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def split_on_separators(is_separator: np.ndarray, offsets: np.ndarray) -> TextSpans:
    """The maximal runs of bytes that are not separators. No run goes on into the next text."""
    border = np.zeros(len(is_separator) + 1, bool)
    border[1:-1] = is_separator[1:] != is_separator[:-1]
    border[offsets] = True
    starts = np.flatnonzero(border[:-1] & ~is_separator)
    ends = np.flatnonzero(border[1:] & ~is_separator) + 1
    return TextSpans(starts, ends, np.searchsorted(starts, offsets))


def split_words(data: np.ndarray, offsets: np.ndarray) -> TextSpans:
    """Words are separated by ASCII white space: the space, and tab to carriage return."""
    return split_on_separators(
        (data == 0x20) | ((data >= 0x09) & (data <= 0x0D)), offsets
    )
