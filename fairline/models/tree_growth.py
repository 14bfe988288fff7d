"""Split finding for boosted trees from residual histograms, whether local or distributed."""

import pickle
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from fairline.models.binned_rows import (
    Tree,
    gradient,
    histograms,
    build_lookup_tables,
    step,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Gain differences within this relative tolerance, and gains below the minimum, are rounding noise.
GAIN_TOLERANCE, LEAST_GAIN = 1e-11, 1e-18


class TreeParams(NamedTuple):
    """Parameters for one tree. ``offered`` yields the candidate features for each node in turn."""

    number: int
    root: np.ndarray
    max_depth: int
    min_rows: int
    rate: float
    offered: Iterable[list[int]]


def grow_tree(
    histogram_fn: Callable[[np.ndarray], np.ndarray], params: TreeParams
) -> Tree:
    """Grow one tree level by level, using histogram subtraction.

    Only the smaller sibling is aggregated; the other's histogram is the parent's minus that one.
    """
    feature_subsets, leaves = iter(params.offered), []

    def build_histograms(boxes: list[np.ndarray]) -> np.ndarray:
        return histogram_fn(np.array(boxes)).swapaxes(0, 1)

    level = [(params.root, *build_histograms([params.root]))]
    for depth in range(1, params.max_depth + 1):
        parents = []
        for box, hist in reversed(level):
            split = _find_best_split(hist, next(feature_subsets), params.min_rows)
            if split is None:
                leaves.append((box, hist))
            else:
                parents.append((hist, _split_box(box, hist, *split)))
        level = [child for _, children in parents for child in children]
        if not level or depth == params.max_depth:
            break
        smaller = [
            min(children, key=lambda child: child[1][0].sum())[0]
            for _, children in parents
        ]
        level = [
            (
                box,
                (
                    small_hist
                    if box is small_box
                    else (hist - small_hist) * (hist[0] > small_hist[0])
                ),
            )
            for (hist, children), small_box, small_hist in zip(
                parents, smaller, build_histograms(smaller)
            )
            for box, _ in children
        ]
    boxes, hist = zip(*leaves, *level)
    _, weight, residual = np.array(
        [leaf_hist[:, 0].sum(axis=1) for leaf_hist in hist]
    ).T
    return np.array(boxes), residual / np.where(weight > 0, weight, 1) * params.rate


def grow_from_counts(
    batches: Iterator[pa.RecordBatch],
    bins: np.ndarray,
    margin: np.ndarray,
    rounds: Sequence[TreeParams],
) -> Iterator[pa.RecordBatch]:
    """Grow a tree per round from ``COUNTS`` batches; yield the trees and updated cell margins."""
    chunks = [chunk for batch in batches for chunk in batch.to_pylist()]
    bins, trees = bins.astype(np.intp), []
    for params in rounds:
        n_lost, n_won = _sample_cell_counts(chunks, params.number, len(margin))
        residual = n_won - n_lost
        if params.number:
            residual = n_won * gradient(1, margin)
            residual += n_lost * gradient(-1, margin)
        sample = [(bins, n_won + n_lost, residual)]
        n_bins = int(params.root.max()) + 1
        histogram_fn = partial(histograms, sample, n_bins=n_bins, weight_is_count=True)
        trees.append(grow_tree(histogram_fn, params))
        margin = margin + step(bins, build_lookup_tables(trees[-1:]))
    yield pa.record_batch({"grown": [pickle.dumps((trees, margin))]})


def _sample_cell_counts(chunks: list[dict], round_no: int, n_cells: int) -> np.ndarray:
    """Return the loss and win counts per cell in the given round's sample."""
    byte, bit = divmod(round_no, 8)
    counts = np.zeros(2 * n_cells)
    for chunk in chunks:
        if chunk["byte"] == byte:
            chunk_counts = np.frombuffer(chunk["counts"], chunk["kind"]).reshape(8, -1)[
                bit
            ]
            counts[chunk["first"] : chunk["first"] + len(chunk_counts)] += chunk_counts
    return counts.reshape(-1, 2).T


def _find_best_split(
    hist: np.ndarray, features: list[int], min_rows: int
) -> tuple[int, int] | None:
    """Return the (feature, last left bin) split that most reduces residual variance, if any."""
    left = hist[:, features].cumsum(axis=2)
    total = left[..., -1:]
    right = total - left
    is_valid = (np.minimum(left[0], right[0]) >= min_rows) & (
        np.minimum(left[1], right[1]) > 0
    )
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = (
            left[1]
            * right[1]
            * ((left[2] / left[1] - right[2] / right[1]) / total[1]) ** 2
        )
    gain = np.where(is_valid, gain, 0)
    if gain.max() <= LEAST_GAIN:
        return None
    candidate_idx, split_bin = np.argwhere(gain >= gain.max() * (1 - GAIN_TOLERANCE))[0]
    return features[candidate_idx], split_bin


def _split_box(
    box: np.ndarray, hist: np.ndarray, feature: int, split_bin: int
) -> list[tuple]:
    """Return the left and right child boxes, each with its histogram for the split feature."""
    left, right = box.copy(), box.copy()
    left[feature, 1], right[feature, 0] = split_bin, split_bin + 1
    return list(
        zip((left, right), np.split(hist[:, [feature]], [split_bin + 1], axis=2))
    )
