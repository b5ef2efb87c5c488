"""The NumPy steps that models run inside tasks, each on a block of bounded size."""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# These functions travel with their tasks, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SOLVER_TOLERANCE = 1e-13
_BISECTIONS = 52
_DETECTION_GRID_SIZE = 48


def block_components(edges: pd.DataFrame, seed: int) -> pd.DataFrame:
    """Label each node of the edges ``a``–``b`` with the connected node of lowest hash."""
    ends, nodes = pd.factorize(np.concatenate([edges["a"], edges["b"]]))
    seeded = pd.util.hash_array(nodes, categorize=False) + np.uint64(seed)
    ranks = pd.util.hash_array(seeded).view(np.int64)
    by_rank = np.argsort(ranks)
    a, b = np.split(np.argsort(by_rank)[ends], 2)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    leaders = by_rank[root]
    return pd.DataFrame(
        {"node": nodes[by_rank], "component": nodes[leaders], "rank": ranks[leaders]}
    )


def _off_diagonal_operator(
    nodes: pa.Table, links: pa.Table
) -> Callable[[np.ndarray], np.ndarray]:
    """Multiplication by the symmetric matrix of a block's links, in the order of its ``nodes``."""
    ends = [
        pc.index_in(links[end], nodes["node"].combine_chunks()).to_numpy()
        for end in "ab"
    ]
    rows = np.concatenate(ends)
    columns = np.concatenate(ends[::-1])
    weights = np.tile(links["weight"].to_numpy(), 2)
    return lambda vector: np.bincount(rows, weights * vector[columns], len(nodes))


def _replace_column(table: pa.Table, column: str, values: np.ndarray) -> pa.Table:
    return table.set_column(table.schema.names.index(column), column, pa.array(values))


def solve_block(nodes: pa.Table, links: pa.Table) -> pa.Table:
    """Set a block's part of the ``correction``, by conjugate gradients on its own system."""
    from_links = _off_diagonal_operator(nodes, links)
    scale = nodes["scale"].to_numpy()
    diagonal = nodes["diagonal"].to_numpy()
    residual = nodes["residual"].to_numpy() * scale

    solution = np.zeros(len(nodes))
    direction = residual / diagonal
    error = residual @ direction
    good_enough = error * _SOLVER_TOLERANCE**2
    while error > good_enough:
        image = diagonal * direction + from_links(direction)
        step = error / (direction @ image)
        solution = solution + step * direction
        residual = residual - step * image
        error, previous_error = residual @ (residual / diagonal), error
        direction = residual / diagonal + error / previous_error * direction
    return _replace_column(nodes, "correction", solution * scale)


def multiply_block(nodes: pa.Table, links: pa.Table) -> pa.Table:
    """Set what a block's links contribute to the ``image`` of the correction."""
    image = _off_diagonal_operator(nodes, links)(nodes["correction"].to_numpy())
    return _replace_column(nodes, "image", image)


def _bisect_maxima(
    is_rising: Callable[[np.ndarray], np.ndarray], lo: np.ndarray, hi: np.ndarray
):
    """Bisect many intervals at once for the points at which their functions stop rising."""
    for _ in range(_BISECTIONS):
        middle = (lo + hi) / 2
        rising = is_rising(middle)
        lo = np.where(rising, middle, lo)
        hi = np.where(rising, hi, middle)
    return (lo + hi) / 2


def fit_occupancy(evidence: pd.DataFrame) -> pd.DataFrame:
    """The most probable ``occupancy`` and ``detection`` of each species, one per row.

    A row has the number of ``sites_noted``, the ``hits`` and ``misses`` at those sites, and two
    parallel arrays: numbers of ``surveys``, and the ``silent_sites`` surveyed that often.

    For a given detection rate the best occupancy is unique. Detection is located on a grid, in
    case it has several peaks, and then refined.
    """
    # The prior counts as one more of each outcome.
    noted, hits, misses = (
        evidence[["sites_noted", "hits", "misses"]].to_numpy(float).T + 1
    )
    surveys, column = np.unique(
        np.concatenate(evidence["surveys"].tolist()), return_inverse=True
    )
    row = np.repeat(np.arange(len(evidence)), evidence["surveys"].map(len))
    silent = np.zeros((len(evidence), len(surveys)))
    np.add.at(silent, (row, column), np.concatenate(evidence["silent_sites"].tolist()))

    def best_occupancy(p: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        found = -np.expm1(np.log1p(-p)[:, None] * surveys)

        def is_rising(s: np.ndarray) -> np.ndarray:
            return noted / s > 1 / (1 - s) + (
                silent * found / (1 - s[:, None] * found)
            ).sum(1)

        return _bisect_maxima(is_rising, np.zeros_like(p), noted / (noted + 1)), found

    def log_posterior(p: np.ndarray) -> np.ndarray:
        s, found = best_occupancy(p)
        at_noted = (
            noted * np.log(s) + np.log1p(-s) + hits * np.log(p) + misses * np.log1p(-p)
        )
        return at_noted + (silent * np.log1p(-s[:, None] * found)).sum(1)

    def detection_is_rising(p: np.ndarray) -> np.ndarray:
        s, found = best_occupancy(p)
        overlooked = s[:, None] * (1 - found) / (1 - s[:, None] * found)
        return hits * (1 - p) > p * (misses + (silent * overlooked) @ surveys)

    # Detection lies between its values if all silent sites were occupied and if none were.
    lowest = hits / (hits + misses + silent @ surveys)
    highest = hits / (hits + misses)
    grid = np.geomspace(lowest, highest, _DETECTION_GRID_SIZE)
    best = np.argmax([log_posterior(p) for p in grid], axis=0)
    lo, hi = (
        grid[np.clip(best + side, 0, len(grid) - 1), range(len(best))]
        for side in (-1, 1)
    )
    detection = _bisect_maxima(detection_is_rising, lo, hi)
    return pd.DataFrame(
        {"occupancy": best_occupancy(detection)[0], "detection": detection}
    )
