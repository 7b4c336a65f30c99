"""Cramér–von Mises two-sample statistic of many small windows against one large reference.

For a reference of n values and a window of m values (N = n + m), Anderson (1962):
``T = n m / N² × Σ (F_ref(z) − F_win(z))²`` over all N pooled values, standardised with its
mean ``(1 + 1/N) / 6`` and variance ``(N + 1)(4 n m N − 3(n² + m²) − 2 n m) / (180 N² n m)``.

The reference is held as distinct sorted values with counts.  Between two consecutive window
values the window's distribution is constant, so the sum over the reference splits into m + 1
segments, each read from prefix sums of c, c·F and c·F²: a window costs O(m log n), and a whole
block of windows is evaluated with array operations.
"""

from __future__ import annotations

import numpy as np


class Reference:
    """One feature's reference distribution: distinct sorted values and their counts."""

    def __init__(self, values: np.ndarray, counts: np.ndarray):
        order = np.argsort(values)
        self.v = np.asarray(values, dtype=np.float64)[order]
        c = np.asarray(counts, dtype=np.float64)[order]
        self.n = float(c.sum())
        f = np.cumsum(c) / self.n
        self.p0 = np.concatenate([[0.0], np.cumsum(c)])
        self.p1 = np.concatenate([[0.0], np.cumsum(c * f)])
        self.p2 = np.concatenate([[0.0], np.cumsum(c * f * f)])


def cvm_z(ref: Reference, windows: np.ndarray) -> np.ndarray:
    """Standardised statistic of each row of ``windows`` (shape W × m) against ``ref``."""
    return cvm_t_z(ref, windows)[1]


def cvm_t_z(ref: Reference, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Raw statistic T and its standardised value for each row of ``windows``."""
    w = np.sort(np.asarray(windows, dtype=np.float64), axis=1)
    rows, m = w.shape
    n = ref.n
    idx = np.searchsorted(ref.v, w, side="left")
    bounds = np.concatenate([np.zeros((rows, 1), dtype=np.int64), idx,
                             np.full((rows, 1), ref.v.size, dtype=np.int64)], axis=1)
    a, b = bounds[:, :-1], bounds[:, 1:]
    k = np.arange(m + 1) / m
    seg = (ref.p2[b] - ref.p2[a]) - 2 * k * (ref.p1[b] - ref.p1[a]) + k * k * (ref.p0[b] - ref.p0[a])
    f_ref_w = ref.p0[np.searchsorted(ref.v, w, side="right")] / n
    f_win_w = (w[:, None, :] <= w[:, :, None]).sum(axis=2) / m
    total = seg.sum(axis=1) + ((f_ref_w - f_win_w) ** 2).sum(axis=1)
    big_n = n + m
    t = n * m / big_n ** 2 * total
    mean = (1 + 1 / big_n) / 6
    var = (big_n + 1) * (4 * n * m * big_n - 3 * (n * n + m * m) - 2 * n * m) / (180 * big_n ** 2 * n * m)
    return t, (t - mean) / np.sqrt(var)


def cvm_z_brute(reference: np.ndarray, window: np.ndarray) -> float:
    """Direct evaluation over the pooled sample (for checking)."""
    ref, win = np.asarray(reference, float), np.asarray(window, float)
    n, m = ref.size, win.size
    pooled = np.concatenate([ref, win])
    f_ref = (ref[None, :] <= pooled[:, None]).mean(axis=1)
    f_win = (win[None, :] <= pooled[:, None]).mean(axis=1)
    big_n = n + m
    t = n * m / big_n ** 2 * ((f_ref - f_win) ** 2).sum()
    mean = (1 + 1 / big_n) / 6
    var = (big_n + 1) * (4 * n * m * big_n - 3 * (n * n + m * m) - 2 * n * m) / (180 * big_n ** 2 * n * m)
    return float((t - mean) / np.sqrt(var))
