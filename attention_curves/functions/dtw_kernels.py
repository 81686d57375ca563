"""NumPy kernels for dynamic time warping, vectorised across many pairs.

``D(i, j) = |x_i - y_j| + min(D(i-1, j), D(i, j-1), D(i-1, j-1))`` with
``D(0, 0) = 0`` and infinite borders; the distance is ``D(n, m)`` with no root
and no normalisation.  Cells of one antidiagonal don't depend on each other, so
the kernels go from one antidiagonal to the next, for all pairs of one shape in
an Arrow batch together.

``fast_dtw`` is the coarsen-project-refine approximation of Salvador and Chan,
"Toward Accurate Dynamic Time Warping in Linear Time and Space" (2007): the
series are halved until short, solved exactly there, and each finer level is
solved only inside the coarse warp path, widened by ``radius`` cells and
projected up.  That band has a bounded number of cells on each antidiagonal.
The result is never below the exact distance and equals it for short series.

This module depends on NumPy only; Spark ships it to Python workers by value.
"""

from __future__ import annotations

import numpy as np


def dtw_block(x: np.ndarray, y: np.ndarray, cells: int = 1 << 15) -> np.ndarray:
    """Exact DTW of each row pair of ``x (B, n)`` and ``y (B, m)``.

    Goes through the cost matrix by antidiagonals, whose cells don't depend on
    each other, and keeps three of them.  Pairs go through in parts of about
    ``cells`` cells on an antidiagonal, which fit the processor's cache.
    """
    if x.shape[1] > y.shape[1]:
        x, y = y, x  # the distance is symmetric
    part = max(1, cells // (x.shape[1] + 1))
    return np.concatenate([np.empty(0), *(_exact(x[at:at + part], y[at:at + part]) for at in range(0, len(x), part))])


def _exact(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    n, m = x.shape[1], y.shape[1]
    rows, back = np.ascontiguousarray(x.T), np.ascontiguousarray(y.T[::-1])
    before, last, now = (np.full((n + 1, len(x)), np.inf) for _ in range(3))
    before[0] = 0.0
    for s in range(n + m - 1):
        lo, hi = max(0, s - m + 1), min(n, s + 1)
        best = np.minimum(last[lo + 1:hi + 1], last[lo:hi])
        np.minimum(best, before[lo:hi], out=best)
        best += np.abs(rows[lo:hi] - back[m - 1 - s + lo:m - 1 - s + hi])
        now[lo + 1:hi + 1] = best
        before[0] = np.inf
        before, last, now = last, now, before
    return last[n].copy()


def warp_pairs(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Values that the cheapest warp path of each row pair brings together: row, position in ``y``, value of ``x``.

    The path is traced back from the end.  Of equally cheap steps it takes the one
    back in both series, else the one back in ``x`` only.
    """
    (pairs, n), m = x.shape, y.shape[1]
    cost = np.full((n + 1, m + 1, pairs), np.inf)
    cost[0, 0] = 0.0
    for i in range(1, n + 1):
        for j in range(1, m + 1):
            cost[i, j] = np.abs(x[:, i - 1] - y[:, j - 1]) + np.minimum(np.minimum(cost[i - 1, j - 1], cost[i - 1, j]), cost[i, j - 1])
    row, i, j = np.arange(pairs), np.full(pairs, n), np.full(pairs, m)
    found = []
    while len(row):
        found.append((row, j - 1, x[row, i - 1]))
        step = np.argmin([cost[i - 1, j - 1, row], cost[i - 1, j, row], cost[i, j - 1, row]], axis=0)
        i, j = i - (step < 2), j - (step != 1)
        more = i > 0
        row, i, j = row[more], i[more], j[more]
    rows, places, values = (np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
    return rows, places, values


def nearest_k(queries: np.ndarray, candidates: np.ndarray, k: int, rank: np.ndarray,
              limits: np.ndarray, chunk: int = 65_536) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each query row, the ``k`` candidates of least DTW within its limit, ties by ``rank``.

    Returns query indexes in order, candidate indexes and distances.  Pairs whose ends,
    peaks or lows alone lie further apart than the limit are not evaluated, the others
    in chunks, so memory stays bounded.
    """
    out = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    per = max(1, 8 * chunk // max(len(candidates), 1))
    for start in range(0, len(queries), per):
        q = queries[start:start + per]
        gap = lambda of: np.abs(of(q)[:, None] - of(candidates))
        least = np.maximum(gap(lambda x: x[:, 0]) + gap(lambda x: x[:, -1]), np.maximum(gap(lambda x: x.max(1)), gap(lambda x: x.min(1))))
        near = least <= limits[start:start + per, None] * (1 + 1e-9)
        i, j = np.nonzero(near)
        d = np.concatenate([np.empty(0), *(dtw_block(q[i[at:at + chunk]], candidates[j[at:at + chunk]]) for at in range(0, len(i), chunk))])
        order = np.lexsort((rank[j], d, i))
        order = order[np.arange(len(i)) - np.searchsorted(i, i) < k]  # i is in order already
        out.append((start + i[order], j[order], d[order]))
    return tuple(np.concatenate(x) for x in zip(*out))


def _banded(x: np.ndarray, y: np.ndarray, first: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cheapest warp path within a band, and its cost.

    The band has a few cells on each antidiagonal: cell ``w`` of antidiagonal
    ``s`` lies in row ``first[s, pair] + w`` and may be used if
    ``inside[s, pair, w]``.  Paths come back as the row of their cell on each
    antidiagonal; on one that a diagonal step jumps over it is -1.
    """
    b, n, m = len(x), x.shape[1], y.shape[1]
    steps, _, width = inside.shape
    pairs, s = np.arange(b), np.arange(steps)[:, None, None]
    row = first[:, :, None] + np.arange(width)
    cost = np.full((steps + 2, b, width + 5), np.inf)  # closed cells around the band, and two closed antidiagonals before it
    cost[2:, :, 1:width + 1] = np.where(inside, np.abs(x[pairs[:, None], np.clip(row, 0, n - 1)] - y[pairs[:, None], np.clip(s - row, 0, m - 1)]), np.inf)
    # Where a cell's neighbours stand: the band starts up to two rows further down on the next antidiagonal.
    starts = np.vstack([first[:1], first[:1], first])
    place = pairs[:, None] * (width + 5) + np.arange(width)
    above = place + (first - starts[1:-1])[:, :, None]
    corner = place + (first - starts[:-2])[:, :, None]
    flat = cost.reshape(steps + 2, -1)
    for k in range(1, steps):
        last = flat[k + 1]
        best = np.minimum(last.take(above[k]), last.take(above[k] + 1))
        cost[k + 2, :, 1:width + 1] += np.minimum(best, flat[k].take(corner[k]), out=best)

    path = np.full((steps, b), -1)
    everything, slab, line = cost.reshape(-1), b * (width + 5), pairs * (width + 5) + 1
    at, here = np.full(b, steps - 1), np.full(b, n - 1)  # every pair's place on its path
    total = everything[(at + 2) * slab + line + here - first[at, pairs]]
    for _ in range(steps):
        path[at, pairs] = here
        if not at.any():
            break
        beside = (at + 1) * slab + line + here - starts[at + 1, pairs]
        up, left = everything[beside - 1], everything[beside]
        jump = everything[at * slab + line + here - 1 - starts[at, pairs]] <= np.minimum(up, left)
        going = at > 0
        here = here - (going & (jump | (up <= left)))
        at = at - going - (going & jump)
    return total, path


def _fast(x: np.ndarray, y: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    b, n, m = len(x), x.shape[1], y.shape[1]
    s = np.arange(n + m - 1)
    if min(n, m) < radius + 2:  # so narrow that the band holds every cell
        first = np.repeat(np.maximum(0, s - m + 1)[:, None], b, axis=1)
        row = first[:, :, None] + np.arange(min(n, m))
        return _banded(x, y, first, row <= np.minimum(n - 1, s)[:, None, None])
    _, path = _fast(*((v[:, 0:v.shape[1] // 2 * 2:2] + v[:, 1::2][:, :v.shape[1] // 2]) / 2 for v in (x, y)), radius)
    # The path's row on each coarse antidiagonal, also on those it jumps over, tells where the band lies.
    near = np.maximum.accumulate(path, axis=0)
    reach = 2 * radius + 1  # rows that a finer cell can lie from the path, at most
    first = 2 * near[np.minimum(s // 2, len(path) - 1)] - reach
    inside = np.zeros((len(s), b, 2 * reach + 1), bool)
    diagonal, pair = np.nonzero(path >= 0)
    i = path[diagonal, pair]
    j = diagonal - i
    for up in range(-2 * radius, 2 * radius + 2):  # the finer cells of all coarse cells within the radius
        for left in range(-2 * radius, 2 * radius + 2):
            a, c = 2 * i + up, 2 * j + left
            ok = (a >= 0) & (a < n) & (c >= 0) & (c < m)
            p, a, c = pair[ok], a[ok], c[ok]
            inside[a + c, p, a - first[a + c, p]] = True
    return _banded(x, y, first, inside)


def _all_cells(x: np.ndarray, y: np.ndarray, band: np.ndarray | None = None) -> np.ndarray:
    """Cost matrix of each pair of columns of ``x (n, B)`` and ``y (m, B)``, closed outside the ``band``."""
    cost = np.full((len(x) + 1, len(y) + 1, x.shape[1]), np.inf)
    cost[0, 0] = 0.0
    inner = cost[1:, 1:]
    np.abs(np.subtract(x[:, None], y, out=inner), out=inner)
    if band is not None:
        inner[~band] = np.inf
    for i in range(1, len(x) + 1):
        for j in range(1, len(y) + 1):
            best = np.minimum(cost[i - 1, j - 1], cost[i - 1, j])
            cost[i, j] += np.minimum(best, cost[i, j - 1], out=best)
    return cost


def _band(cost: np.ndarray, n: int, m: int, radius: int) -> np.ndarray:
    """Cells ``(n, m, B)`` of the finer level within ``radius`` coarse cells of the cheapest path through ``cost``."""
    rows, columns, pair = n // 2 + 1, m // 2 + 1, np.arange(cost.shape[2])
    i, j = (np.full(len(pair), size - 1) for size in cost.shape[:2])
    path = np.zeros((rows + 2 * radius, columns + 2 * radius, len(pair)), bool)
    path[i - 1 + radius, j - 1 + radius, pair] = True
    while (going := (i > 1) | (j > 1)).any():
        up, left = cost[i - 1, j, pair], cost[i, j - 1, pair]
        jump = cost[i - 1, j - 1, pair] <= np.minimum(up, left)
        i, j = i - (going & (jump | (up <= left))), j - (going & (jump | (up > left)))
        path[i - 1 + radius, j - 1 + radius, pair] = True
    wide = np.logical_or.reduce([path[k:k + rows] for k in range(2 * radius + 1)])
    wide = np.logical_or.reduce([wide[:, k:k + columns] for k in range(2 * radius + 1)])
    return wide.repeat(2, axis=0)[:n].repeat(2, axis=1)[:, :m]


def _fast_short(x: np.ndarray, y: np.ndarray, radius: int) -> np.ndarray:
    """Cost matrices that FastDTW ends with, for columns ``x (n, B)`` and ``y (m, B)``.  Visits every cell, which is quicker for short series."""
    if min(len(x), len(y)) < radius + 2:
        return _all_cells(x, y)
    coarse = _fast_short(*((v[0:len(v) // 2 * 2:2] + v[1::2][:len(v) // 2]) / 2 for v in (x, y)), radius)
    return _all_cells(x, y, _band(coarse, len(x), len(y), radius))


def fast_dtw_block(x: np.ndarray, y: np.ndarray, radius: int = 1, cells: int = 1 << 22, short: int = 1 << 10) -> np.ndarray:
    """FastDTW of each row pair of ``x (B, n)`` and ``y (B, m)``.

    Time and memory grow with ``n + m``; pairs go through in parts of about
    ``cells`` band cells.  Pairs with at most ``short`` cells in all are solved
    without walking along the band, with the same result.
    """
    n, m = x.shape[1], y.shape[1]
    if n * m <= short:
        part = (1 << 19) // (n * m)
        solve = lambda a, b: _fast_short(np.ascontiguousarray(a.T), np.ascontiguousarray(b.T), radius)[n, m]
    else:
        part = max(1, cells // ((n + m) * (4 * radius + 8)))
        solve = lambda a, b: _fast(a, b, radius)[0]
    return np.concatenate([np.empty(0), *(solve(x[at:at + part], y[at:at + part]) for at in range(0, len(x), part))])


def shape_block(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """How far the shapes of equally long series lie apart, whatever their volume: summed differences of their shares."""
    return np.abs(x / x.sum(axis=1, keepdims=True) - y / y.sum(axis=1, keepdims=True)).sum(axis=1)


def _usable(s) -> bool:
    return s is not None and len(s) > 0 and not any(v is None or v != v for v in s)


def pairwise(xs, ys, kernel) -> np.ndarray:
    """Distances of pairs of ragged series (null when a side is null, empty or holds a null)."""
    out = np.full(len(xs), np.nan)
    groups: dict[tuple[int, int], list[int]] = {}
    for k, (a, b) in enumerate(zip(xs, ys)):
        if _usable(a) and _usable(b):
            groups.setdefault((len(a), len(b)), []).append(k)
    for idx in groups.values():
        x = np.array([np.asarray(xs[k], dtype=float) for k in idx])
        y = np.array([np.asarray(ys[k], dtype=float) for k in idx])
        out[idx] = kernel(x, y)
    return out


def nearest(curves: np.ndarray, centroids: np.ndarray, kernel) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest of ``centroids (k, m)`` (ties to the lowest) and its distance, for each row of ``curves``."""
    k = len(centroids)
    dist = kernel(np.repeat(curves, k, axis=0), np.tile(centroids, (len(curves), 1))).reshape(len(curves), k)
    ids = np.argmin(dist, axis=1)
    return ids, dist[np.arange(len(curves)), ids]
