"""Build and merge Burrows-Wheeler transforms (BWTs) of string collections.

The merge uses the interleave refinement of Holt and McMillan (2014). As in the Gap algorithm of
Egidi and Manzini (2017), it also computes longest common prefix (LCP) lengths and skips rows whose
position is already final.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from fairline.llm.arrays import run_start_mask, lengths_to_offsets

# Ends every string. Each occurrence is a distinct symbol that sorts before later ones and all bytes.
TERMINATOR = 0
# Two ranks and a position must fit in one 64-bit sort key.
MAX_SHARD_SYMBOLS = 1 << 20


def concat_with_terminators(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Concatenate strings into symbols: each byte plus one, with ``TERMINATOR`` after each string."""
    return np.insert(data + np.uint16(1), offsets[1:], TERMINATOR)


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of one shard's suffixes in sorted order.

    This generalizes prefix doubling: each pass sorts by as many ranks from the previous pass as fit
    in a key, which multiplies the sorted prefix length.
    """
    size = len(text)
    if size > MAX_SHARD_SYMBOLS:
        raise ValueError(f"A shard holds at most {MAX_SHARD_SYMBOLS} symbols.")
    is_terminator = text == TERMINATOR
    ranks = np.where(
        is_terminator, np.cumsum(is_terminator), text + is_terminator.sum()
    ).astype(np.uint64)
    positions = np.arange(size, dtype=np.uint64)
    position_bits = size.bit_length()
    prefix_length = 1
    while True:
        rank_bits = int(ranks.max()).bit_length()
        next_prefix_length = prefix_length * ((64 - position_bits) // rank_bits)
        keys = np.zeros(size, np.uint64)
        for offset in range(0, min(next_prefix_length, size), prefix_length):
            keys <<= rank_bits
            keys[: size - offset] |= ranks[offset:]
        keys = np.sort(keys << position_bits | positions)
        order = (keys & ((1 << position_bits) - 1)).view(np.int64)
        is_group_start = run_start_mask(keys >> position_bits)
        if is_group_start.all():
            return order
        ranks[order] = np.cumsum(is_group_start, dtype=np.uint64)
        prefix_length = next_prefix_length


def transform(text: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the BWT: the symbol before each sorted suffix, or ``TERMINATOR`` for a whole string."""
    return text[suffix_array - 1]


class MergedSuffixes(NamedTuple):
    """The merged suffix order of several shards.

    ``interleave`` holds row indices into the concatenated shards.
    ``common_prefixes`` is the LCP array: the prefix length each suffix shares with the previous one.
    """

    interleave: np.ndarray
    common_prefixes: np.ndarray


def merge_transforms(transforms: Sequence[np.ndarray], depth: int) -> MergedSuffixes:
    """Interleave the shards' rows by the first ``depth`` symbols of their suffixes.

    Only the transforms are used; the text is never read and suffixes are never compared directly.
    Given rows sorted by h symbols, a stable sort on the preceding symbol orders the extended
    suffixes by h + 1 symbols. Adjacent rows that first split into different groups in that pass
    have an LCP of exactly h. A row in a singleton group is final. LCPs are capped at ``depth``.
    """
    symbols = np.concatenate(transforms)
    lf_mapping = _compute_lf_mapping(transforms)
    size = len(symbols)
    interleave = np.arange(size)
    lcp = np.full(size, depth, np.int32)
    is_active = np.ones(size, bool)
    active_slots = np.arange(size)
    rows = np.arange(size)
    group_ids = np.zeros(size, np.int32)
    for prefix_length in range(depth):
        targets = lf_mapping[rows]
        active_indices = np.flatnonzero(is_active[targets])
        if not len(active_indices):
            break
        first_symbols = symbols[rows[active_indices]]
        order = np.argsort(first_symbols, kind="stable")
        first_symbols = first_symbols[order]
        active_indices = active_indices[order]
        rows = interleave[active_slots] = targets[active_indices]

        is_group_start = (
            run_start_mask(first_symbols)
            | run_start_mask(group_ids[active_indices])
            | (first_symbols == TERMINATOR)
        )
        boundaries = np.compress(is_group_start, active_slots)
        lcp[boundaries] = np.minimum(lcp[boundaries], prefix_length)
        group_ids = np.cumsum(is_group_start, dtype=np.int32)

        is_singleton = is_group_start & np.append(is_group_start[1:], True)
        is_active[np.compress(is_singleton, rows)] = False
        active_slots = np.compress(~is_singleton, active_slots)
    return MergedSuffixes(interleave, lcp)


def _compute_lf_mapping(transforms: Sequence[np.ndarray]) -> np.ndarray:
    """Compute each shard's last-to-first (LF) mapping: the row of the suffix one symbol earlier."""
    offsets = lengths_to_offsets([len(symbols) for symbols in transforms])
    lf_mapping = np.empty(offsets[-1], np.int64)
    for symbols, start in zip(transforms, offsets):
        lf_mapping[start + np.argsort(symbols, kind="stable")] = start + np.arange(
            len(symbols)
        )
    return lf_mapping
