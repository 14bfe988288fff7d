"""Naive reference implementations of the statistics that the library computes at scale."""

import numpy as np


def auc(p, y) -> float:
    p, y = np.asarray(p, float), np.asarray(y)
    pairwise_diffs = p[y == 1][:, None] - p[y == 0][None, :]
    return float((np.sign(pairwise_diffs).mean() + 1) / 2)


def brier(p, y) -> float:
    return float(np.mean((np.asarray(p) - np.asarray(y)) ** 2))


def log_loss(p, y) -> float:
    p = np.clip(np.asarray(p, float), 2.0**-52, 1 - 2.0**-52)
    return float(-np.mean(np.log(np.where(np.asarray(y) == 1, p, 1 - p))))


def isotonic(p, y, at) -> np.ndarray:
    """Fit isotonic regression (pool adjacent violators) and interpolate the fit at ``at``."""
    scores, score_indices = np.unique(p, return_inverse=True)
    pools = []
    for n_pos, n_rows in zip(np.bincount(score_indices, y), np.bincount(score_indices)):
        pools.append(np.array([n_pos, n_rows, 1]))
        while pools[1:] and pools[-2][0] / pools[-2][1] > pools[-1][0] / pools[-1][1]:
            pools.append(pools.pop() + pools.pop())
    fitted = [
        n_pos / n_rows
        for n_pos, n_rows, n_scores in pools
        for _ in range(int(n_scores))
    ]
    return np.interp(at, scores, fitted)


def platt_gradient(p_raw, p_hat, y) -> list[float]:
    """Return the smoothed cross-entropy gradient w.r.t. intercept and slope (0 at the optimum)."""
    p_raw, y = np.asarray(p_raw), np.asarray(y)
    n_pos, n_neg = (y == 1).sum(), (y == 0).sum()
    residuals = np.asarray(p_hat) - np.where(
        y == 1, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2)
    )
    return [residuals.mean(), (residuals * np.log(p_raw / (1 - p_raw))).mean()]
