"""Sets of word shingles, their MinHash sketches and their overlaps, for use inside tasks."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fairline.llm.arrays import (
    HASH_BASE,
    SpanHasher,
    run_start_mask,
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_row_indices,
    ranges,
    mix64,
    split_words,
)

# The most cells of an incidence matrix that are held at once.
MATRIX_CELLS = 1 << 22


def shingle_sets(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct 64-bit hashes of each text's runs of lower-cased words, and their offsets.

    A text of fewer words, even none, has one shingle: all its words.
    """
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    words = split_words(data, offsets)
    counts = np.diff(words.offsets)
    padded_offsets = lengths_to_offsets(np.maximum(counts, n_words))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[ranges(padded_offsets[:-1], counts)] = SpanHasher(data).hashes(
        words.starts, words.ends
    )
    rolled = np.zeros(len(padded) - n_words + 1, np.uint64)
    for place in range(n_words):
        rolled = rolled * HASH_BASE + padded[place : place + len(rolled)]

    n_shingles = np.diff(padded_offsets) - n_words + 1
    shingles = mix64(rolled[ranges(padded_offsets[:-1], n_shingles)])
    offsets = lengths_to_offsets(n_shingles)
    for start, stop in pairwise(offsets):
        shingles[start:stop].sort()
    is_new = run_start_mask(shingles)
    is_new[offsets[:-1]] = True
    return shingles[is_new], lengths_to_offsets(is_new)[offsets]


def minhash_signatures(
    shingles: np.ndarray, offsets: np.ndarray, size: int, seed: int
) -> np.ndarray:
    """``size`` sampled shingles per set. Two sets agree in one with their Jaccard similarity."""
    multipliers = np.random.PCG64(seed).random_raw(size) | 1
    least = [
        np.minimum.reduceat(shingles * factor, offsets[:-1]) for factor in multipliers
    ]
    return mix64(np.stack(least, axis=1)).astype(np.int32)


def count_pairwise_overlaps(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many tokens every two different sets share, from products of their incidence matrix."""
    n_sets = len(offsets) - 1
    order = np.argsort(tokens)
    is_new = run_start_mask(tokens[order])
    is_shared = ~(is_new & np.roll(is_new, -1))
    rows = offsets_to_row_indices(offsets)[order[is_shared]]
    places = np.cumsum(is_new[is_shared]) - 1
    n_shared = np.count_nonzero(is_new & is_shared)
    width = max(MATRIX_CELLS // n_sets, 1)
    shared = np.zeros((n_sets, n_sets), np.int32)
    for first in range(0, n_shared, width):
        start, stop = np.searchsorted(places, [first, first + width])
        incidence = np.zeros((n_sets, min(width, n_shared - first)), np.float32)
        incidence[rows[start:stop], places[start:stop] - first] = 1
        shared += (incidence @ incidence.T).astype(np.int32)
    return shared


def label_components(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the least id that it is connected to."""
    least = ids.copy()
    unseen = linked.any(axis=1)
    while unseen.any():
        reached = np.flatnonzero(unseen)[[ids[unseen].argmin()]]
        root = ids[reached[0]]
        while len(reached):
            least[reached], unseen[reached] = root, False
            reached = np.flatnonzero(linked[reached].any(axis=0) & unseen)
    return least
