"""Arithmetic on bit-sliced columns of integers, after Rinfret, O'Neil and O'Neil (2001).

Slice b of a column is a bitmap of its rows' bit b, in two's complement, with 64 rows to a word.
Arrays have the slices on their first axis, least significant first, and the words on their last.
"""

import numpy as np


def to_bitmap(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis into words."""
    padding = [(0, 0)] * (flags.ndim - 1) + [(0, -flags.shape[-1] % 64)]
    packed = np.packbits(np.pad(flags, padding), axis=-1, bitorder="little")
    return np.ascontiguousarray(packed).view("<u8")


def signed_width(largest: int) -> int:
    """How many slices hold every integer of at most this magnitude."""
    if largest >= 2**63:
        raise OverflowError(
            "The quantised values or their inner products may exceed 64 bits."
        )
    return largest.bit_length() + 1


def slice_columns(values: np.ndarray) -> np.ndarray:
    """Index a matrix of rows by attributes, as slices by attributes by words."""
    width = signed_width(int(np.abs(values).max(initial=0)))
    return np.stack(
        [to_bitmap((values.T >> bit & 1).astype(bool)) for bit in range(width)]
    )


def weighted_sums(index: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The sliced inner products of the indexed rows with each row of weights, by bitmaps alone."""
    heaviest = int(np.abs(weights).sum(axis=1, dtype=object).max())
    width = signed_width(heaviest << (len(index) - 1))
    extended = index[np.minimum(np.arange(width), len(index) - 1)]
    totals = np.zeros((width, len(weights), index.shape[-1]), np.uint64)
    for attribute in range(min(index.shape[1], weights.shape[1])):
        factors, which = np.unique(weights[:, attribute], return_inverse=True)
        products = _multiples(extended[:, attribute, None], factors)
        _add(totals, (bits[which] for bits in products))
    return totals


def top_rows(
    scores: np.ndarray, eligible: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """The (query, row) numbers of each query's k highest eligible scores; ties go to early rows.

    From the top slice down, the tied rows that have the bit are either all certain or, if they are
    too many, the only ones still tied. Rows tied to the end have exactly the k-th score.
    """
    certain, tied = np.zeros_like(eligible), eligible
    for bits in (~scores[-1], *scores[-2::-1]):
        leading = certain | (tied & bits)
        all_fit = _count(leading) <= k
        certain = np.where(all_fit, leading, certain)
        tied = tied & np.where(all_fit, ~bits, bits)
    boundary = _to_flags(tied)
    boundary &= np.cumsum(boundary, axis=-1, dtype=np.int32) <= k - _count(certain)
    return np.nonzero(_to_flags(certain) | boundary)


def read_values(
    scores: np.ndarray, queries: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    bits = (scores[:, queries, rows // 64] >> (rows % 64).astype(np.uint64) & 1).view(
        np.int64
    )
    return (1 << np.arange(len(bits) - 1)) @ bits[:-1] - (bits[-1] << (len(bits) - 1))


def _add(totals: np.ndarray, addends, carry=0) -> None:
    """Ripple-carry addition in place."""
    for total, addend in zip(totals, addends):
        both = total & addend
        total ^= addend
        both |= total & carry
        total ^= carry
        carry = both


def _multiples(column: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The column times each factor, by shifting and adding; for a negative one, subtracting."""
    products = np.zeros((len(column), len(factors), column.shape[-1]), np.uint64)
    negative = _word_of(factors < 0)
    sizes = np.abs(factors)
    flipped = column ^ negative
    for shift in range(int(sizes.max()).bit_length()):
        has_bit = _word_of(sizes >> shift & 1)
        _add(products[shift:], (bits & has_bit for bits in flipped), negative & has_bit)
    return products


def _word_of(flags: np.ndarray) -> np.ndarray:
    """A word of all ones or all zeros for each flag."""
    return (-flags.astype(np.int64)).view(np.uint64)[:, None]


def _count(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=-1, keepdims=True, dtype=np.int64)


def _to_flags(bitmaps: np.ndarray) -> np.ndarray:
    return np.unpackbits(bitmaps.view(np.uint8), axis=-1, bitorder="little").view(bool)
