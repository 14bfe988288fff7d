"""Exact substring deduplication across documents, by merging suffix arrays.

A *window* is ``min_bytes`` consecutive bytes of a document. Identical windows are adjacent in the
corpus-wide suffix array, but that array is far too large for one task. It is therefore partitioned
in a way that keeps identical windows together:

1. A window's *anchor* (minimizer) is the minimum hash of its half-length substrings, so identical
   windows share an anchor. Anchors are counted across the corpus, and those found in only one
   document are skipped because they cannot indicate a duplicate.
2. Consecutive windows with the same shared anchor form a *passage*, which is routed to the anchor's
   bucket. To limit skew, windows with a very frequent anchor are routed individually by their hash.
3. Each bucket builds the Burrows-Wheeler transforms of small shards of its distinct passages and
   merges them. Suffixes with a common prefix of ``min_bytes`` form an interval, which represents
   one window and identifies the earliest document containing it.
4. Each document receives the earliest ids for its own passages, and drops the windows that first
   appear in an earlier document.

Hashes are used only for routing, and identical passages are deduplicated only so they are merged
once. Every removed byte comes from an interval of the merge.
"""

from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fairline.llm.arrays import (
    SpanHasher,
    binary_array,
    run_start_mask,
    flatten_bytes,
    flatten_lists,
    list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    portions,
    ranges,
    run_offsets,
    mix64,
    split_on_separators,
    struct_array,
)
from fairline.llm.blocks import (
    BLOCK_BYTES,
    FAN_OUT,
    Block,
    PartitionedCorpus,
    ItemBatch,
    Request,
    distinct_items,
)
from fairline.llm.bwt import (
    MAX_SHARD_SYMBOLS,
    merge_transforms,
    build_suffix_array,
    concat_with_terminators,
    transform,
)
from fairline.llm.frames import CHUNK_BYTES, iter_text_chunks

# Sizes of a task's working arrays, chosen to fit in a core's cache.
STRIP_WINDOWS = 1 << 15
SHARD_SYMBOLS = (1 << 14) - 1
MERGE_BYTES = 1 << 16

UNIQUE, SHARED, CROWDED = 0, 1, 2
MAX_DOC_ID = 2**63 - 1
RESULTS = (
    "removed array<struct<start long, end long>>, kept_bytes binary, kept_text string"
)


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 50,
    crowd: int = 10_000,
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Find every byte covered by a window that also occurs in a document with a smaller ``doc_id``.

    Texts are treated as UTF-8. Windows are matched on the original input, before any removal. Adds:

    - ``removed``: the maximal spans of duplicate bytes, as half-open ``start`` and ``end`` offsets;
    - ``kept_bytes``: the remaining bytes, concatenated;
    - ``kept_text``: the remaining text, dropping partial characters at span boundaries.

    A null text is treated as empty, but its ``kept_text`` stays null. Texts shorter than a window
    are unchanged, and long texts are searched in full. A null ``doc_id`` sorts last. Rows with the
    same ``doc_id`` are not deduplicated against each other, so duplicate rows get the same result.
    Other columns pass through. Empty input gives an empty result.

    ``crowd`` is the maximum number of documents whose passages are grouped under one anchor. It,
    ``block_bytes`` and ``fan_out`` bound task memory and do not affect the result.
    """
    if not 1 <= min_bytes <= MAX_SHARD_SYMBOLS // 2:
        raise ValueError(f"min_bytes must be from 1 to {MAX_SHARD_SYMBOLS // 2}.")
    corpus = PartitionedCorpus(docs, block_bytes, fan_out)
    options = {"min_bytes": min_bytes, "n_buckets": corpus.count}
    classify = partial(_classify_anchors, crowd=crowd)
    segment = partial(_segment_passages, min_bytes=min_bytes)
    anchors = corpus.ask(
        partial(_build_anchor_request, **options), _combine_anchors, classify
    )
    segments = corpus.ask(
        partial(_build_passage_request, **options),
        _deduplicate_passages,
        segment,
        anchors,
    )
    return corpus.finish(
        segments, partial(_remove_block_spans, min_bytes=min_bytes), RESULTS
    )


class Runs(NamedTuple):
    """Runs of consecutive windows in a block. A routing key is a bucket id, then a 32-bit hash."""

    routes: np.ndarray
    starts: np.ndarray
    n_windows: np.ndarray
    doc_ids: np.ndarray

    def take(self, indexer) -> "Runs":
        return Runs(*[values[indexer] for values in self])


def _compute_routing_keys(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    mixed = mix64(hashes)
    return ((mixed >> 32) % n_buckets << 32) | (mixed & 0xFFFFFFFF)


def _build_routed_batch(keys: np.ndarray, **extra_columns) -> ItemBatch:
    key_columns = {
        "bucket": (keys >> 32).astype(np.uint32),
        "hash": keys.astype(np.uint32),
    }
    return pa.record_batch(key_columns | extra_columns)


def _concat_parts(parts: list[tuple]) -> list[np.ndarray]:
    return [np.concatenate(arrays) for arrays in zip(*parts)]


def _compute_anchors(data: np.ndarray, min_bytes: int) -> np.ndarray:
    """Compute the anchor of every window in ``data``."""
    covered = (min_bytes + 1) // 2
    min_hashes = SpanHasher(data).hashes(slice(-covered), slice(covered, None))
    n_compared = 1
    while covered < min_bytes:
        step = min(n_compared, min_bytes - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
        n_compared = n_compared + step
    return min_hashes


def _find_anchor_runs(block: Block, min_bytes: int, n_buckets: int) -> Runs:
    """Find the block's runs of windows with the same anchor, sorted by routing key and position."""
    data, offsets = flatten_bytes(block.texts)
    past_last_window = np.maximum(offsets[:-1], offsets[1:] - min_bytes + 1)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[past_last_window] = True
    n_windows = max(len(data) - min_bytes + 1, 0)
    chunks = [(np.empty(0, np.uint64), np.empty(0, np.int32))]
    for base in range(0, n_windows, STRIP_WINDOWS):
        anchors = _compute_anchors(
            data[base : base + STRIP_WINDOWS + min_bytes - 1], min_bytes
        )
        starts = np.flatnonzero(
            run_start_mask(anchors) | is_boundary[base : base + len(anchors)]
        )
        chunks.append(
            (
                _compute_routing_keys(anchors[starts], n_buckets),
                (base + starts).astype(np.int32),
            )
        )
    keys, starts = _concat_parts(chunks)
    del chunks, is_boundary
    rows = offsets_to_row_indices(np.searchsorted(starts, offsets))
    order = np.argsort(keys, kind="stable")
    order = order[(starts < past_last_window[rows])[order]]
    lengths = np.diff(starts, append=np.int32(n_windows))
    doc_ids = block.doc_ids.fill_null(MAX_DOC_ID).to_numpy()
    return Runs(keys[order], starts[order], lengths[order], doc_ids[rows[order]])


def _build_anchor_request(block: Block, min_bytes: int, n_buckets: int) -> Request:
    """Build a request with each distinct anchor and its document count within the block."""
    runs = _find_anchor_runs(block, min_bytes, n_buckets)
    per_doc_keys = runs.routes[
        run_start_mask(runs.routes) | run_start_mask(runs.doc_ids)
    ]
    offsets = run_offsets(per_doc_keys)
    return Request(
        _build_routed_batch(per_doc_keys[offsets[:-1]], n_docs=np.diff(offsets))
    )


def _combine_anchors(anchors: ItemBatch) -> tuple[ItemBatch, np.ndarray]:
    keys = (
        anchors["bucket"].to_numpy().astype(np.uint64) << 32
        | anchors["hash"].to_numpy()
    )
    keys, inverse = np.unique(keys, return_inverse=True)
    n_docs = np.bincount(inverse, anchors["n_docs"].to_numpy()).astype(np.int64)
    return _build_routed_batch(keys, n_docs=n_docs), inverse


def _classify_anchors(anchors: ItemBatch, crowd: int) -> ItemBatch:
    n_docs = anchors["n_docs"].to_numpy()
    kinds = np.select([n_docs == 1, n_docs <= crowd], [UNIQUE, SHARED], CROWDED)
    return pa.record_batch({"kind": kinds.astype(np.uint8)})


def _build_passage_request(block: Block, min_bytes: int, n_buckets: int) -> Request:
    """Build a request of distinct passages with shared anchors, recording their block positions."""
    if not (block.answers and block.answers["kind"].to_numpy().any()):
        return Request()
    data, _ = flatten_bytes(block.texts)
    runs = _find_shared_runs(block, data, min_bytes, n_buckets)
    key_order = np.argsort(runs.routes)
    batches = []
    passage_ids = np.empty(len(key_order), np.int32)
    for part in portions(runs.n_windows[key_order] + min_bytes - 1, CHUNK_BYTES):
        chunk = runs.take(key_order[part])
        batch = _build_routed_batch(
            chunk.routes,
            doc_id=chunk.doc_ids,
            passage=_extract_passages(data, chunk, min_bytes),
        )
        distinct, inverse = _deduplicate_passages(batch)
        passage_ids[key_order[part]] = sum(map(len, batches)) + inverse
        batches.append(distinct)
    start_order = np.argsort(runs.starts)
    locations = {
        "step": np.diff(runs.starts[start_order], prepend=0),
        "passage": passage_ids[start_order],
    }
    return Request(pa.concat_batches(batches), pa.record_batch(locations))


def _find_shared_runs(
    block: Block, data: np.ndarray, min_bytes: int, n_buckets: int
) -> Runs:
    runs = _find_anchor_runs(block, min_bytes, n_buckets)
    kinds = block.answers["kind"].to_numpy()[
        offsets_to_row_indices(run_offsets(runs.routes))
    ]
    shared = _split_runs(runs.take(kinds == SHARED), min_bytes)
    skewed = _split_runs(runs.take(kinds == CROWDED), 1)
    skewed = skewed._replace(
        routes=_compute_routing_keys(
            _hash_first_windows(data, skewed, min_bytes), n_buckets
        )
    )
    return Runs(*_concat_parts([shared, skewed]))


def _split_runs(runs: Runs, max_windows: int) -> Runs:
    n_parts = -(-runs.n_windows // max_windows)
    parts = runs.take(offsets_to_row_indices(lengths_to_offsets(n_parts)))
    part_offsets = ranges(np.zeros_like(n_parts), n_parts) * max_windows
    n_windows = np.minimum(parts.n_windows - part_offsets, max_windows)
    return parts._replace(starts=parts.starts + part_offsets, n_windows=n_windows)


def _extract_passages(data: np.ndarray, runs: Runs, min_bytes: int) -> pa.Array:
    lengths = runs.n_windows + min_bytes - 1
    parts = portions(lengths, MERGE_BYTES)
    passage_bytes = np.concatenate(
        [data[ranges(runs.starts[part], lengths[part])] for part in parts]
    )
    return binary_array(passage_bytes, lengths_to_offsets(lengths))


def _hash_first_windows(data: np.ndarray, runs: Runs, min_bytes: int) -> np.ndarray:
    """Compute the FNV-1a hash of the first window of each run."""
    hashes = np.full(len(runs.starts), 0xCBF29CE484222325, np.uint64)
    for offset in range(min_bytes):
        hashes ^= data[offset:][runs.starts]
        hashes *= 0x100000001B3
    return hashes


def _deduplicate_passages(passages: ItemBatch) -> tuple[ItemBatch, np.ndarray]:
    """Return the distinct passages, each with its minimum ``doc_id``, and the inverse indices."""
    distinct, inverse = distinct_items(passages.drop_columns("doc_id"), "passage")
    min_doc_ids = np.full(len(distinct), MAX_DOC_ID)
    np.minimum.at(min_doc_ids, inverse, passages["doc_id"].to_numpy())
    return distinct.append_column("doc_id", pa.array(min_doc_ids)), inverse


def _segment_passages(passages: ItemBatch, min_bytes: int) -> ItemBatch:
    """Split a bucket's passages into segments of windows with the same ``earliest`` document.

    Only passages with the same routing key can share a window, so keys are merged in small batches.
    """
    keys = passages["hash"].to_numpy()
    doc_ids = passages["doc_id"].to_numpy()
    lengths = np.diff(flatten_bytes(passages["passage"])[1])
    key_order = np.argsort(keys)
    key_offsets = run_offsets(keys[key_order])
    batches = []
    for part in portions(
        np.diff(lengths_to_offsets(lengths[key_order])[key_offsets]), MERGE_BYTES
    ):
        indices = key_order[key_offsets[part.start] : key_offsets[part.stop]]
        earliest = _find_earliest_doc_ids(
            passages["passage"].take(indices), doc_ids[indices], min_bytes
        )
        window_offsets = lengths_to_offsets(lengths[indices] - min_bytes + 1)
        is_boundary = np.append(run_start_mask(earliest), True)
        is_boundary[window_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        offsets = np.searchsorted(boundaries, window_offsets)
        columns = [
            list_array(values, offsets)
            for values in (np.diff(boundaries), earliest[boundaries[:-1]])
        ]
        batches.append(pa.record_batch(columns, ["n_windows", "earliest"]))
    return pa.concat_batches(batches).take(np.argsort(key_order))


def _find_earliest_doc_ids(
    passages: pa.Array, doc_ids: np.ndarray, min_bytes: int
) -> np.ndarray:
    """Return the minimum ``doc_id`` in each window's interval of the merged suffix array."""
    data, offsets = flatten_bytes(passages)
    text = concat_with_terminators(data, offsets)
    text_offsets = offsets + np.arange(len(offsets))
    transforms, suffixes = [], []
    for part in portions(np.diff(text_offsets), SHARD_SYMBOLS):
        shard = text[text_offsets[part.start] : text_offsets[part.stop]]
        suffix_array = build_suffix_array(shard)
        transforms.append(transform(shard, suffix_array))
        suffixes.append(text_offsets[part.start] + suffix_array)

    merged = merge_transforms(transforms, min_bytes)
    positions = np.concatenate(suffixes)[merged.interleave]
    interval_starts = np.flatnonzero(merged.common_prefixes < min_bytes)
    suffix_doc_ids = np.repeat(doc_ids, np.diff(text_offsets))[positions]
    min_doc_ids = np.minimum.reduceat(suffix_doc_ids, interval_starts)
    earliest = np.empty(len(text), np.int64)
    earliest[positions] = np.repeat(
        min_doc_ids, np.diff(interval_starts, append=len(text))
    )
    return earliest[ranges(text_offsets[:-1], np.diff(offsets) - min_bytes + 1)]


def _merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans, and return their starts and lengths in order."""
    starts, ends = np.sort(starts), np.sort(ends)
    follows_gap = np.ones(len(starts), bool)
    follows_gap[1:] = starts[1:] > ends[:-1]
    merged_starts = starts[follows_gap]
    return merged_starts, ends[np.roll(follows_gap, -1)] - merged_starts


def _build_removal_mask(
    block: Block, text_offsets: np.ndarray, min_bytes: int
) -> np.ndarray:
    """Return a mask of the block's bytes covered by a window that occurs in an earlier document."""
    is_removed = np.zeros(text_offsets[-1], bool)
    if not block.notes:
        return is_removed
    doc_ids = block.doc_ids.fill_null(MAX_DOC_ID).to_numpy()
    run_starts = np.cumsum(block.notes["step"].to_numpy())
    for base in range(0, len(run_starts), STRIP_WINDOWS):
        part = slice(base, base + STRIP_WINDOWS)
        segments = block.answers.take(block.notes["passage"][part])
        n_windows, offsets = flatten_lists(segments["n_windows"])
        run_indices = offsets_to_row_indices(offsets)
        boundaries = lengths_to_offsets(n_windows.to_numpy())
        starts = (run_starts[part] - boundaries[offsets[:-1]])[
            run_indices
        ] + boundaries[:-1]
        ends = starts + np.diff(boundaries) + min_bytes - 1
        segment_doc_ids = doc_ids[np.searchsorted(text_offsets, starts, "right") - 1]
        is_duplicate = segments["earliest"].flatten().to_numpy() < segment_doc_ids
        is_removed[ranges(*_merge_spans(starts[is_duplicate], ends[is_duplicate]))] = (
            True
        )
    return is_removed


def _remove_block_spans(block: Block, min_bytes: int) -> dict[str, pa.Array]:
    _, offsets = flatten_bytes(block.texts)
    is_removed = _build_removal_mask(block, offsets, min_bytes)
    parts = [
        _apply_removal_mask(
            block.texts[part], is_removed[offsets[part.start] : offsets[part.stop]]
        )
        for part in iter_text_chunks(block.texts)
    ]
    return {name: pa.chunked_array([part[name] for part in parts]) for name in parts[0]}


def _apply_removal_mask(texts: pa.Array, is_removed: np.ndarray) -> dict[str, pa.Array]:
    data, offsets = flatten_bytes(texts)
    removed = split_on_separators(~is_removed, offsets)
    text_starts = offsets[offsets_to_row_indices(removed.offsets)]
    spans = struct_array(
        start=removed.starts - text_starts, end=removed.ends - text_starts
    )

    retained = split_on_separators(is_removed, offsets)
    raw = data.tobytes()
    fragments = [
        raw[start:end]
        for start, end in zip(retained.starts.tolist(), retained.ends.tolist())
    ]
    fragments_by_row = [
        fragments[start:stop] for start, stop in pairwise(retained.offsets)
    ]
    decoded = [
        "".join(fragment.decode(errors="ignore") for fragment in row)
        for row in fragments_by_row
    ]
    return {
        "removed": list_array(spans, removed.offsets),
        "kept_bytes": pa.array(
            [b"".join(row) for row in fragments_by_row], pa.binary()
        ),
        "kept_text": pa.array(decoded, pa.string(), mask=texts.is_null()),
    }
