"""Executor-side operations on blocks of training rows with binned features.

A tree node is represented as a *box*: an inclusive range of bins for each feature. Each box gets
one bit in a bitmask, so finding a row's box takes one lookup per feature, regardless of tree depth.
A *cell* is one combination of bins across all features.
"""

import gc
import math
import pickle
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_BOXES = 64
BATCHES_PER_BLOCK = 8
# Size of a scoring slice (rows times trees), chosen to fit in the CPU cache.
SLICE_CELLS = 50_000
# Approximate number of cell scores cached per task. Any others are recomputed each time.
REMEMBERED_CELLS = 300_000
# Schema of the per-slot counts for each round in ``byte``, with dtype ``kind``, from slot ``first``.
COUNTS = "byte long, first long, kind string, counts binary"
# Sentinel ``byte`` value for the record of total row counts per slot, regardless of sampling.
ALL_ROWS = -1

# A tree is a pair of leaf boxes and leaf values (each leaf's contribution to a row's margin).
Tree = tuple[np.ndarray, np.ndarray]


def bin_features(inputs: pa.ListArray, cuts: Sequence[np.ndarray]) -> np.ndarray:
    """Return bin indices by feature and row. A value equal to a cut falls in the lower bin."""
    values = inputs.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(cuts))
    dtype = np.min_scalar_type(max(map(len, cuts)))
    return np.array([np.searchsorted(*pair) for pair in zip(cuts, values.T)], dtype)


def pack(
    batches: Iterator[pa.RecordBatch], cuts: Sequence[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Bin the rows and serialize them into blocks.

    Expects features, label and weight columns, followed by sampling mask bytes (one bit per round).
    """
    batches = filter(len, batches)
    while block_batches := list(islice(batches, BATCHES_PER_BLOCK)):
        inputs, label, weight, *sample_masks = pa.Table.from_batches(
            block_batches
        ).columns
        weight, sample_masks = weight.to_numpy(), [
            byte.to_numpy().astype(np.uint8) for byte in sample_masks
        ]
        block = {
            "bins": bin_features(inputs.combine_chunks(), cuts),
            "sign": (2 * label.to_numpy() - 1).astype(np.int8),
            "weight": None if (weight == 1).all() else weight,
            "drawn": [
                np.packbits(byte & (1 << bit))
                for byte in sample_masks
                for bit in range(8)
            ],
        }
        yield pa.record_batch({"block": [pickle.dumps(block)]})


def bin_counts(cuts: Sequence[np.ndarray]) -> list[int]:
    """Return the number of bins for each feature."""
    return [len(feature_cuts) + 1 for feature_cuts in cuts]


def can_index_cells(cuts: Sequence[np.ndarray]) -> bool:
    """Return whether NumPy can assign a flat index to every combination of bins."""
    return math.prod(bin_counts(cuts)) < 2**63 and len(cuts) < 32


def to_cell_ids(inputs: pa.ListArray, cuts: Sequence[np.ndarray]) -> np.ndarray:
    """Encode each row's bins as a single cell id."""
    return np.ravel_multi_index(bin_features(inputs, cuts), bin_counts(cuts))


def cells(batches: Iterator[pa.RecordBatch], cuts: Sequence[np.ndarray]) -> Iterator:
    for batch in batches:
        yield pa.record_batch({"cell": to_cell_ids(batch[0], cuts)})


def deal(
    batches: Iterator[pa.RecordBatch],
    cuts: Sequence[np.ndarray],
    filled: np.ndarray,
    sizes: np.ndarray,
    part_rows: int,
) -> Iterator[pa.RecordBatch]:
    """Assign rows, in the input format of ``pack``, to evenly sized partitions of adjacent cells.

    Each non-empty cell in ``filled`` has two consecutive *slots*: losses, then wins. Rows of a cell
    that spans several partitions are split between them at random, which does not affect the counts.
    """
    cell_starts = np.cumsum(sizes) - sizes
    rng = np.random.default_rng(0)
    for batch in filter(len, batches):
        inputs, label, _, *sample_masks = batch.columns
        cell_idx = np.searchsorted(filled, to_cell_ids(inputs, cuts))
        packed = np.stack(
            [byte.to_numpy().astype(np.uint8) for byte in sample_masks], axis=1
        )
        buffers = [None, pa.py_buffer(packed)]
        binary_masks = pa.Array.from_buffers(
            pa.binary(len(sample_masks)), len(batch), buffers
        )
        yield pa.record_batch(
            {
                "part": (cell_starts[cell_idx] + rng.integers(sizes[cell_idx]))
                // part_rows,
                "slot": 2 * cell_idx + label.to_numpy().astype(np.int64),
                "drawn": binary_masks.cast(pa.binary()),
            }
        )


def count_draws(part: pa.Table) -> pa.Table:
    """Count a partition's rows per slot, in total and in each round's sample, as ``COUNTS`` records."""
    slot = part["slot"].to_numpy()
    first_slot = int(slot.min())
    width = len(part["drawn"][0].as_py())
    binary_masks = part["drawn"].cast(pa.binary(width)).combine_chunks()
    sample_masks = np.frombuffer(
        binary_masks.buffers()[1],
        np.uint8,
        len(slot) * width,
        binary_masks.offset * width,
    )
    slot = slot - first_slot

    def encode_counts(byte: int, counts: np.ndarray) -> dict:
        downcast = counts.astype(np.min_scalar_type(int(counts.max())))
        return {
            "byte": byte,
            "first": first_slot,
            "kind": downcast.dtype.str,
            "counts": downcast.tobytes(),
        }

    records = [encode_counts(ALL_ROWS, np.bincount(slot))]
    for byte, bits in enumerate(sample_masks.reshape(-1, width).T.copy()):
        counts = np.array([np.bincount(slot, bits >> bit & 1) for bit in range(8)])
        records.append(encode_counts(byte, counts))
    return pa.Table.from_pylist(records)


def slot_rows(
    batches: Iterator[pa.RecordBatch], bins: np.ndarray, cuts: Sequence[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Convert ``ALL_ROWS`` count records to one row per non-empty slot, weighted by its row count."""
    upper_edges = [np.append(feature_cuts, np.inf) for feature_cuts in cuts]
    for record in (record for batch in batches for record in batch.to_pylist()):
        counts = np.frombuffer(record["counts"], record["kind"])
        nonempty_slots = np.flatnonzero(counts)
        cell, label = np.divmod(record["first"] + nonempty_slots, 2)
        values = np.stack(
            [
                edges[feature_bins[cell]]
                for edges, feature_bins in zip(upper_edges, bins)
            ],
            axis=1,
        ).ravel()
        offsets = np.arange(0, len(values) + 1, len(cuts), dtype=np.int32)
        yield pa.record_batch(
            {
                "inputs": pa.ListArray.from_arrays(offsets, values),
                "label": label.astype(float),
                "weight": counts[nonempty_slots].astype(float),
            }
        )


def resume(blocks: Iterable[dict], earlier: Broadcast, n_rounds: int) -> Iterator[dict]:
    """Compute margins from the ``earlier`` trees and keep only the next ``n_rounds`` sampling masks."""
    n_trees = len(earlier.value)
    tables = n_trees and build_lookup_tables(earlier.value)
    for block in blocks:
        margin = (
            margins(block["bins"], tables) if tables else np.zeros(len(block["sign"]))
        )
        yield block | {
            "margin": margin,
            "drawn": block["drawn"][n_trees : n_trees + n_rounds],
        }


def advance(blocks: Iterable[dict], trees: Sequence[Tree]) -> Iterator[dict]:
    """Add the trees' contributions to each block's margins and drop those rounds' sampling masks.

    A single lookup per feature covers all the trees.
    """
    (masks, values), slice_size = (
        build_lookup_tables(trees),
        SLICE_CELLS // len(trees) + 1,
    )
    for block in blocks:
        margin = block["margin"].copy()
        for start in range(0, len(margin), slice_size):
            rows = slice(start, start + slice_size)
            for leaves, leaf_values in zip(
                _bit_length(_match_bitmasks(block["bins"][:, rows], masks)).T, values
            ):
                margin[rows] += leaf_values.take(leaves)
        yield block | {"margin": margin, "drawn": block["drawn"][len(trees) :]}


def step(bins: np.ndarray, tables: tuple) -> np.ndarray:
    """Return a single tree's contribution to each row's margin, given its lookup tables."""
    masks, values = tables
    return values.take(_bit_length(_match_bitmasks(bins, masks[..., 0])))


def gradient(sign: np.ndarray | int, margin: np.ndarray) -> np.ndarray:
    """Return the pseudo-residual, where ``sign`` is 1 for a win and -1 for a loss."""
    return 4 * sign / (1 + np.exp(2 * sign * margin))


def next_sample(blocks: Iterable[dict], is_first: bool) -> Iterator[list[tuple]]:
    """Yield the partition's sampled rows for the next round as a single record."""
    yield [_residuals(block, is_first) for block in blocks]


def _residuals(block: dict, is_first: bool) -> tuple:
    """Return the bins, weights and weighted pseudo-residuals of the sampled rows."""
    rows = np.flatnonzero(np.unpackbits(block["drawn"][0]).view(bool))
    target = block["sign"].take(rows).astype(float)
    if not is_first:
        target = gradient(target, block["margin"].take(rows))
    weight = None if block["weight"] is None else block["weight"].take(rows)
    return (
        block["bins"].take(rows, axis=1),
        weight,
        target if weight is None else weight * target,
    )


def task_histograms(
    samples: Iterable[tuple], boxes: np.ndarray, n_bins: int
) -> np.ndarray:
    _freeze_gc_once()
    return histograms(samples, boxes, n_bins)


def histograms(
    samples: Iterable[tuple],
    boxes: np.ndarray,
    n_bins: int,
    weight_is_count: bool = False,
) -> np.ndarray:
    """Aggregate row counts, weights and residuals, each by box, feature and bin."""
    masks = _build_bin_masks(boxes, n_bins).astype(
        np.min_scalar_type(2 ** len(boxes) - 1)
    )
    split_features = np.flatnonzero((masks != 2 ** len(boxes) - 1).any(axis=1))
    size = len(boxes) * n_bins
    is_root = len(split_features) == 0
    sums = np.zeros((3, len(masks), size))
    for bins, weight, target in samples:
        if not is_root:
            box_bits = _match_bitmasks(
                [bins[feature_idx] for feature_idx in split_features],
                masks[split_features],
            )
            rows = np.flatnonzero(box_bits != 0)
            offset = (_bit_length(box_bits.take(rows)).astype(np.intp) - 1) * n_bins
            weight = None if weight is None else weight.take(rows)
            target = target.take(rows)
        for feature_idx, feature_bins in enumerate(bins):
            buckets = (
                feature_bins.astype(np.intp, copy=False)
                if is_root
                else offset + feature_bins.take(rows)
            )
            weight_sums = np.bincount(buckets, weight, size)
            is_count = weight is None or weight_is_count
            sums[0, feature_idx] += (
                weight_sums if is_count else np.bincount(buckets, minlength=size)
            )
            sums[1, feature_idx] += weight_sums
            sums[2, feature_idx] += np.bincount(buckets, target, size)
    return sums.reshape(3, len(masks), len(boxes), n_bins).swapaxes(1, 2)


def build_lookup_tables(trees: Sequence[Tree]) -> tuple[np.ndarray, np.ndarray]:
    """Build leaf bitmasks indexed by (feature, bin, tree) and leaf values by (tree, bit length)."""
    values = np.zeros((len(trees), MAX_BOXES + 1))
    for row, (_, leaf_values) in zip(values, trees):
        row[1 : len(leaf_values) + 1] = leaf_values
    masks = np.stack(
        [_build_bin_masks(boxes, boxes.max() + 1) for boxes, _ in trees], axis=-1
    )
    return masks.astype(np.min_scalar_type(masks.max())), values


def margins(bins: np.ndarray, tables: tuple) -> np.ndarray:
    """Sum the contributions of all trees for each row."""
    return np.concatenate(
        [
            [],
            *[
                values.sum(axis=1)
                for _, values in _iter_tree_contributions(bins, tables)
            ],
        ]
    )


def scorer(
    cuts: Sequence[np.ndarray], trees: Sequence[Tree]
) -> Callable[[pa.Array], pa.Array]:
    """Return a function that maps features to win probabilities.

    The lookup tables are large, so each task builds its own. Rows with identical bins have the
    same score, so margins are cached per cell.
    """
    tables, cached_cells, cached_margins = None, np.array([-1]), np.zeros(1)

    def get_or_compute_margins(inputs: pa.Array, tables: tuple) -> np.ndarray:
        nonlocal cached_cells, cached_margins
        cell_ids, inverse = np.unique(to_cell_ids(inputs, cuts), return_inverse=True)
        insert_idx = np.searchsorted(cached_cells, cell_ids, side="right")
        is_miss, cell_margins = (
            cached_cells[insert_idx - 1] != cell_ids,
            cached_margins[insert_idx - 1],
        )
        cell_margins[is_miss] = margins(
            np.array(np.unravel_index(cell_ids[is_miss], bin_counts(cuts))), tables
        )
        if len(cached_cells) < REMEMBERED_CELLS:
            cached_cells = np.insert(
                cached_cells, insert_idx[is_miss], cell_ids[is_miss]
            )
            cached_margins = np.insert(
                cached_margins, insert_idx[is_miss], cell_margins[is_miss]
            )
        return cell_margins[inverse]

    def win_probability(inputs: pa.Array) -> pa.Array:
        nonlocal tables
        tables = tables or build_lookup_tables(trees)
        if can_index_cells(cuts):
            margin = get_or_compute_margins(inputs, tables)
        else:
            margin = margins(bin_features(inputs, cuts), tables)
        return pa.array(1 / (1 + np.exp(-2 * margin)))

    return win_probability


def loss_sums(
    batches: Iterator[pa.RecordBatch],
    cuts: Sequence[np.ndarray],
    trees: Sequence[Tree],
    rounds: Sequence[int],
) -> Iterator[pa.RecordBatch]:
    """Yield the partition's total weight and weighted log loss after each of ``rounds`` (1-based)."""
    tables = build_lookup_tables(trees)
    total_weight = 0.0
    losses = np.zeros(len(rounds))
    last_tree_indices = np.array(rounds) - 1
    for batch in batches:
        sign = 2 * batch[1].to_numpy() - 1
        weight = batch[2].to_numpy()
        total_weight += weight.sum()
        for rows, contributions in _iter_tree_contributions(
            bin_features(batch[0], cuts), tables
        ):
            neg_logits = (
                -2
                * sign[rows, None]
                * contributions.cumsum(axis=1).take(last_tree_indices, axis=1)
            )
            loss = np.maximum(neg_logits, 0) + np.log1p(np.exp(-np.abs(neg_logits)))
            losses += (weight[rows, None] * loss).sum(axis=0)
    yield pa.record_batch({"weight": [total_weight], "losses": [losses]})


def _freeze_gc_once() -> None:
    """Exempt already loaded objects from garbage collection, once per worker.

    Workers run the collector after every task, and scanning the loaded modules takes longer than
    computing a histogram.
    """
    if gc.get_freeze_count() < len(sys.modules):
        gc.freeze()


def _iter_tree_contributions(
    bins: np.ndarray, tables: tuple
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield row slices along with each tree's contribution to each row's margin."""
    masks, values = tables
    tree_offsets = np.arange(len(values)) * values.shape[1]
    slice_size = SLICE_CELLS // len(values) + 1
    for start in range(0, bins.shape[1], slice_size):
        rows = slice(start, start + slice_size)
        yield rows, values.take(
            tree_offsets + _bit_length(_match_bitmasks(bins[:, rows], masks))
        )


def _build_bin_masks(boxes: np.ndarray, n_bins: int) -> np.ndarray:
    """For each feature and bin, build a bitmask of the boxes that contain that bin."""
    bin_indices = np.arange(n_bins)
    in_box = (boxes[..., :1] <= bin_indices) & (bin_indices <= boxes[..., 1:])
    bits = np.uint64(1) << np.arange(len(boxes), dtype=np.uint64)
    return (in_box * bits[:, None, None]).sum(axis=0)


def _match_bitmasks(bins: Sequence[np.ndarray], masks: np.ndarray) -> np.ndarray:
    matches = masks[0].take(bins[0], axis=0)
    for feature_masks, feature_bins in zip(masks[1:], bins[1:]):
        matches &= feature_masks.take(feature_bins, axis=0)
    return matches


def _bit_length(bits: np.ndarray) -> np.ndarray:
    """Return the bit length of each power of two, read from its float32 exponent."""
    return (bits.astype(np.float32).view(np.int32) >> 23) - 126
