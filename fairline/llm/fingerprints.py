"""Document fingerprinting with polynomial prefix hashes.

The hash of any span can be derived from two entries of a prefix hash array, so spans are compared
in constant time and the longest common extension of two positions is found by binary search.
Positions are zero-based code point offsets. Hashes are computed modulo three 32-bit primes: equal
spans always match, and non-adversarial inputs collide about once in 2**96 comparisons.

These column functions need no shuffle and are unaffected by other columns, duplicate rows and empty
DataFrames. Null text is treated as empty. Texts of any length are hashed in full, in chunks, so a
long text needs little memory beyond its prefix hash arrays: 12 bytes per code point.
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from fairline.llm.arrays import (
    flatten_code_points,
    lengths_to_offsets,
    offsets_to_row_indices,
    ranges,
    struct_array,
)
from fairline.llm.frames import text_udf

# The three largest primes below 2**32, each with an arbitrary base larger than any code point.
PRIMES_AND_BASES = (
    (4294967291, 2654435761),
    (4294967279, 2246822519),
    (4294967231, 3266489917),
)
# Code points per chunk. Bounds the size of temporary arrays and power tables.
CHUNK_SIZE = 1 << 18
# Length in code points of the exact matches used to realign texts after a mismatch.
SEED_LENGTH = 16
COMPARISON_SCHEMA = (
    "fingerprint string, other_fingerprint string, common_prefix long, common_suffix long, "
    "likeness double"
)

ColumnOrName = Column | str


def fingerprint(text: ColumnOrName) -> Column:
    """Return the hash of the full text (its last prefix hash) as 24 hexadecimal digits."""
    return text_udf(partial(_fingerprint, PrefixHasher()), "string")(text)


def compare_texts(text: ColumnOrName, other: ColumnOrName) -> Column:
    """Return a struct of both fingerprints, common prefix and suffix lengths, and similarity.

    ``common_prefix`` and ``common_suffix`` never overlap. The region between them in ``text`` is
    split into *seeds* of ``SEED_LENGTH`` code points. Each seed is matched to its first occurrence
    in the corresponding region of ``other`` and extended in both directions.

    ``likeness`` is the number of code points covered by all these spans, in whichever text has the
    lower coverage, divided by the length of the longer text. It stays high after scattered edits,
    an added header or moved passages. Unequal texts are penalised by at least one code point, so
    only identical texts score 1. Later occurrences of a seed are ignored, so the similarity of
    repetitive texts may be underestimated.
    """
    return text_udf(partial(_compare, PrefixHasher()), COMPARISON_SCHEMA)(text, other)


def spans_equal(
    text: ColumnOrName,
    start: ColumnOrName,
    other: ColumnOrName,
    other_start: ColumnOrName,
    length: ColumnOrName,
) -> Column:
    """Check whether two spans are equal; false for a null start or length, or if out of bounds."""
    spans_equal_udf = text_udf(partial(_spans_equal, PrefixHasher()), "boolean")
    return spans_equal_udf(text, start, other, other_start, length)


def longest_common_extension(
    text: ColumnOrName,
    start: ColumnOrName,
    other: ColumnOrName,
    other_start: ColumnOrName,
) -> Column:
    """Return the match length from the two positions, or 0 if either is null or out of bounds."""
    return text_udf(partial(_common_extension, PrefixHasher()), "long")(
        text, start, other, other_start
    )


class ModularHasher:
    """Polynomial hashing modulo a single prime, using fixed-size power tables."""

    def __init__(self, prime: int, base: int):
        self._prime, self._base = prime, base
        self._powers = _powers(base, prime, CHUNK_SIZE)
        self._inverses = _powers(pow(base, -1, prime), prime, CHUNK_SIZE)
        self._slice_inverses = _powers(
            pow(base, -CHUNK_SIZE, prime), prime, 2**32 // CHUNK_SIZE
        )

    def running_sums(self, code_points: np.ndarray) -> np.ndarray:
        prime = self._prime
        sums = np.zeros(len(code_points) + 1, np.uint32)
        for start in range(0, len(code_points), CHUNK_SIZE):
            digits = code_points[start : start + CHUNK_SIZE] + np.uint64(1)
            chunk_sums = _modulo(
                np.cumsum(_modulo(digits * self._powers[: len(digits)], prime)), prime
            )
            if start:
                chunk_sums = _modulo(
                    chunk_sums * pow(self._base, start, prime) + sums[start], prime
                )
            sums[start + 1 : start + 1 + CHUNK_SIZE] = chunk_sums
        return sums

    def hashes(self, sums: np.ndarray, starts: np.ndarray, lengths) -> np.ndarray:
        """Return span hashes, normalised to offset 0 so that they are position-independent."""
        prime = self._prime
        raw_hashes = _modulo(
            sums[starts + lengths] + np.uint64(prime) - sums[starts], prime
        )
        hashes = _modulo(raw_hashes * self._inverses[starts & (CHUNK_SIZE - 1)], prime)
        if len(sums) > CHUNK_SIZE:
            hashes = _modulo(hashes * self._slice_inverses[starts // CHUNK_SIZE], prime)
        return hashes


class PrefixHashes(NamedTuple):
    """Prefix hashes for a batch of concatenated texts, with one prefix sum array per prime."""

    origins: np.ndarray
    lengths: np.ndarray
    tables: list[tuple[ModularHasher, np.ndarray]]

    def take(self, rows: np.ndarray) -> "PrefixHashes":
        return PrefixHashes(self.origins[rows], self.lengths[rows], self.tables)

    def cut(self, starts, lengths: np.ndarray) -> "PrefixHashes":
        """Return a view of one span per text, without rehashing."""
        return PrefixHashes(self.origins + starts, lengths, self.tables)

    def spans(self, starts, lengths) -> np.ndarray:
        """Return the hashes of one span per text, with one column per prime."""
        offsets = self.origins + starts
        return np.stack(
            [hasher.hashes(sums, offsets, lengths) for hasher, sums in self.tables],
            axis=1,
        )

    def seed_keys(self, offsets: np.ndarray) -> np.ndarray:
        """Hash the seeds at the given batch offsets, using only the first prime."""
        hasher, sums = self.tables[0]
        return hasher.hashes(sums, offsets, SEED_LENGTH).view(np.int64)

    def suffixes(self, lengths: np.ndarray) -> np.ndarray:
        return self.spans(self.lengths - lengths, lengths)

    def fingerprints(self) -> pa.Array:
        text_hashes = self.spans(0, self.lengths).astype(">u4")
        return pa.array([hashes.tobytes().hex() for hashes in text_hashes], pa.string())

    def locate(self, positions: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return bounds-checked starts and remaining lengths; 0 and -1 for invalid positions."""
        starts = positions.cast(pa.int64()).fill_null(-1).to_numpy()
        in_bounds = (starts >= 0) & (starts <= self.lengths)
        return np.where(in_bounds, starts, 0), np.where(
            in_bounds, self.lengths - starts, -1
        )


class PrefixHasher:
    """Builds prefix hash arrays, caching the power tables across batches."""

    def __init__(self):
        self._moduli = []

    def __call__(self, texts: pa.Array) -> PrefixHashes:
        self._moduli = self._moduli or [
            ModularHasher(*pair) for pair in PRIMES_AND_BASES
        ]
        code_points, offsets = flatten_code_points(texts)
        tables = [(hasher, hasher.running_sums(code_points)) for hasher in self._moduli]
        return PrefixHashes(offsets[:-1], np.diff(offsets), tables)


def _modulo(values: np.ndarray, prime: int) -> np.ndarray:
    """Reduce modulo ``prime`` in place. NumPy's division by a constant is much faster than ``%``."""
    values -= values // prime * prime
    return values


def _powers(base: int, prime: int, count: int) -> np.ndarray:
    """Compute the first ``count`` modular powers of ``base`` as an outer product of two tables."""
    width = math.isqrt(count) + 1
    low, high = [1], [1]
    for table, factor in ((low, base), (high, pow(base, width, prime))):
        while len(table) < width:
            table.append(table[-1] * factor % prime)
    products = np.outer(np.array(high, np.uint64), np.array(low, np.uint64))
    return _modulo(products.ravel()[:count], prime).astype(np.uint32)


def _longest_match(hash_left, hash_right, max_lengths: np.ndarray) -> np.ndarray:
    """Binary search each row for the greatest length, up to its maximum, with equal hashes."""
    low = np.zeros_like(max_lengths)
    high = np.maximum(max_lengths, 0)
    while (low < high).any():
        mid = (low + high + 1) // 2
        is_match = (hash_left(mid) == hash_right(mid)).all(axis=1)
        low = np.where(is_match, mid, low)
        high = np.where(is_match, high, mid - 1)
    return low


def _find_first_occurrences(
    rows: np.ndarray, keys: np.ndarray, texts: PrefixHashes
) -> np.ndarray:
    """Return the first position of each seed key in its row's text, or -1 if not found.

    A bitmap prefilter on the keys' low bits skips the binary search for most positions.
    """
    query_keys, inverse = np.unique(rows << 32 | keys, return_inverse=True)
    bit_mask = (1 << (16 * len(query_keys)).bit_length()) - 1
    bitmap = np.zeros(bit_mask + 1, bool)
    bitmap[keys & bit_mask] = True
    n_positions = (
        max((texts.origins + texts.lengths).max() - SEED_LENGTH + 1, 0)
        if len(query_keys)
        else 0
    )
    first_positions = np.full(len(query_keys), n_positions)
    for start in range(0, n_positions, CHUNK_SIZE):
        chunk_keys = texts.seed_keys(
            np.arange(start, min(start + CHUNK_SIZE, n_positions))
        )
        candidates = np.flatnonzero(bitmap[chunk_keys & bit_mask])
        candidate_rows = np.maximum(
            np.searchsorted(texts.origins, start + candidates, "right") - 1, 0
        )
        starts = start + candidates - texts.origins[candidate_rows]
        candidate_keys = candidate_rows << 32 | chunk_keys[candidates]
        indices = np.minimum(
            np.searchsorted(query_keys, candidate_keys), len(query_keys) - 1
        )
        is_match = (
            (query_keys[indices] == candidate_keys)
            & (starts >= 0)
            & (starts + SEED_LENGTH <= texts.lengths[candidate_rows])
        )
        np.minimum.at(first_positions, indices[is_match], starts[is_match])
    return np.where(first_positions < n_positions, first_positions, -1)[inverse]


def _match_seeds(left: PrefixHashes, right: PrefixHashes) -> np.ndarray:
    """Return the row and both starts of each seed match, keeping the first of a contiguous run."""
    counts = left.lengths // SEED_LENGTH
    rows = offsets_to_row_indices(lengths_to_offsets(counts))
    left_starts = ranges(np.zeros_like(counts), counts) * SEED_LENGTH
    right_starts = _find_first_occurrences(
        rows, left.seed_keys(left.origins[rows] + left_starts), right
    )
    seeds = np.stack([rows, left_starts, right_starts])[:, right_starts >= 0]
    rows, left_starts, right_starts = seeds
    hashes_equal = left.take(rows).spans(left_starts, SEED_LENGTH) == right.take(
        rows
    ).spans(right_starts, SEED_LENGTH)
    seeds = seeds[:, hashes_equal.all(axis=1)]
    return seeds[
        :,
        (np.diff(seeds, prepend=-1) != [[0], [SEED_LENGTH], [SEED_LENGTH]]).any(axis=0),
    ]


def _compute_seed_coverage(left: PrefixHashes, right: PrefixHashes) -> np.ndarray:
    """Count the code points covered by extended seeds on each side and return the smaller count."""
    n_texts = len(left.lengths)
    rows, left_starts, right_starts = _match_seeds(left, right)
    left, right = left.take(rows), right.take(rows)
    remaining = np.minimum(left.lengths - left_starts, right.lengths - right_starts)
    forward_lengths = _longest_match(
        partial(left.spans, left_starts), partial(right.spans, right_starts), remaining
    )
    backward_hash_fns = (
        left.cut(0, left_starts).suffixes,
        right.cut(0, right_starts).suffixes,
    )
    backward_lengths = _longest_match(
        *backward_hash_fns, np.minimum(left_starts, right_starts)
    )

    def count_covered(offsets: np.ndarray) -> np.ndarray:
        order = np.argsort(offsets - backward_lengths)
        max_ends = np.maximum.accumulate((offsets + forward_lengths)[order])
        added_coverage = np.minimum(
            np.diff(max_ends, prepend=0), (backward_lengths + forward_lengths)[order]
        )
        return np.bincount(rows[order], added_coverage, n_texts)

    return np.minimum(
        count_covered(left.origins + left_starts),
        count_covered(right.origins + right_starts),
    )


def _fingerprint(hasher: PrefixHasher, texts: pa.Array) -> pa.Array:
    return hasher(texts).fingerprints()


def _compare(
    hasher: PrefixHasher, left_texts: pa.Array, right_texts: pa.Array
) -> pa.Array:
    left = hasher(left_texts)
    right = hasher(right_texts)
    min_lengths, max_lengths = np.sort([left.lengths, right.lengths], axis=0)
    prefix_lengths = _longest_match(
        partial(left.spans, 0), partial(right.spans, 0), min_lengths
    )
    suffix_lengths = _longest_match(
        left.suffixes, right.suffixes, min_lengths - prefix_lengths
    )
    affix_lengths = prefix_lengths + suffix_lengths
    seed_coverage = _compute_seed_coverage(
        *[
            side.cut(prefix_lengths, side.lengths - affix_lengths)
            for side in (left, right)
        ]
    )
    matched_lengths = np.minimum(
        affix_lengths + seed_coverage, max_lengths - (prefix_lengths < max_lengths)
    )
    return struct_array(
        fingerprint=left.fingerprints(),
        other_fingerprint=right.fingerprints(),
        common_prefix=prefix_lengths,
        common_suffix=suffix_lengths,
        likeness=np.divide(
            matched_lengths,
            max_lengths,
            out=np.ones(len(max_lengths)),
            where=max_lengths > 0,
        ),
    )


def _spans_equal(
    hasher: PrefixHasher,
    left_texts,
    left_positions,
    right_texts,
    right_positions,
    lengths,
) -> pa.Array:
    left = hasher(left_texts)
    right = hasher(right_texts)
    left_starts, left_remaining = left.locate(left_positions)
    right_starts, right_remaining = right.locate(right_positions)
    span_lengths = lengths.cast(pa.int64()).fill_null(-1).to_numpy()
    in_bounds = (span_lengths >= 0) & (
        span_lengths <= np.minimum(left_remaining, right_remaining)
    )
    hashes_equal = left.spans(left_starts, span_lengths * in_bounds) == right.spans(
        right_starts, span_lengths * in_bounds
    )
    return pa.array(in_bounds & hashes_equal.all(axis=1))


def _common_extension(
    hasher: PrefixHasher, left_texts, left_positions, right_texts, right_positions
) -> pa.Array:
    left = hasher(left_texts)
    right = hasher(right_texts)
    left_starts, left_remaining = left.locate(left_positions)
    right_starts, right_remaining = right.locate(right_positions)
    hash_fns = partial(left.spans, left_starts), partial(right.spans, right_starts)
    return pa.array(
        _longest_match(*hash_fns, np.minimum(left_remaining, right_remaining))
    )
