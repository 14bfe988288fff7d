"""Executor-side simulation of the bootstrap paths assigned to one task."""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PATH_SCHEMA = pa.schema(
    {
        "league": pa.string(),
        "replicate_no": pa.int32(),
        "log_growth": pa.float64(),
        "log_drawdown": pa.float64(),
    }
)

_XXH64_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)


def simulate_replicates(
    replicates: pa.Table, pages: pa.Table, chunk_size: int
) -> pa.Table:
    """Resample the per-game growth in ``pages``, returning a ``PATH_SCHEMA`` row per replicate."""
    growth = pc.list_flatten(pages.sort_by("page")["growth"]).to_numpy()
    seeds = replicates["seed"].to_pylist()
    totals, drawdowns = zip(
        *[_simulate_path(growth, seed, chunk_size) for seed in seeds]
    )
    return pa.table(
        [replicates["league"], replicates["replicate_no"], totals, drawdowns],
        schema=PATH_SCHEMA,
    )


def _simulate_path(growth: np.ndarray, seed: int, chunk_size: int) -> tuple:
    """Return the total log growth and maximum drawdown of one resampled path.

    Sampled games with NaN growth are skipped. If all are skipped, both values are None.
    """
    total = peak = drawdown = 0.0
    has_valid_sample = False
    for start in range(0, len(growth), chunk_size):
        indices = np.arange(
            start, min(start + chunk_size, len(growth)), dtype=np.uint64
        )
        samples = growth.take(_xxhash64(indices, seed) % len(growth))
        path = total + samples[~np.isnan(samples)].cumsum()
        if len(path):
            peaks = np.maximum(np.maximum.accumulate(path), peak)
            total = path[-1]
            peak = peaks[-1]
            drawdown = max(drawdown, (peaks - path).max())
            has_valid_sample = True
    return (total, drawdown) if has_valid_sample else (None, None)


def _xxhash64(values: np.ndarray, seed: int) -> np.ndarray:
    """Return the signed XXH64 hash of each 64-bit integer."""
    prime1, prime2, prime3, prime4, prime5 = _XXH64_PRIMES
    hashes = _rotate_left(values * np.uint64(prime2), 31) * np.uint64(prime1)
    hashes ^= np.uint64((seed + prime5 + 8) % 2**64)
    hashes = _rotate_left(hashes, 27) * np.uint64(prime1) + np.uint64(prime4)
    for shift, prime in ((33, prime2), (29, prime3), (32, 1)):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= np.uint64(prime)
    return hashes.view(np.int64)


def _rotate_left(words: np.ndarray, bits: int) -> np.ndarray:
    return (words << np.uint64(bits)) | (words >> np.uint64(64 - bits))
