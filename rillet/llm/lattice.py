"""Nearest points of the E8 lattice, and cells that near vectors share."""

from __future__ import annotations

from itertools import combinations, product

import numpy as np


def _neighbour_steps() -> np.ndarray:
    """The 240 shortest vectors of E8: two entries of one, or eight halves with an even number below 0."""
    steps = []
    for i, j in combinations(range(8), 2):
        for a, b in product((-1, 1), repeat=2):
            step = [0.0] * 8
            step[i], step[j] = a, b
            steps.append(step)
    steps += [[s / 2 for s in signs] for signs in product((-1, 1), repeat=8) if signs.count(-1) % 2 == 0]
    return np.array(steps)


STEPS = _neighbour_steps()


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """Nearest integer points with an even sum: where the sum is odd, the entry
    farthest from its integer goes to its second nearest."""
    near = np.rint(x)
    odd = np.flatnonzero(near.sum(axis=1) % 2 != 0)
    worst = np.abs(x - near)[odd].argmax(axis=1)
    near[odd, worst] += np.where(x[odd, worst] >= near[odd, worst], 1.0, -1.0)
    return near


def nearest_points(x: np.ndarray) -> np.ndarray:
    """The E8 point nearest to each row: an even-sum integer point, or one shifted by a half."""
    whole, half = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    nearer = ((x - half) ** 2).sum(axis=1) < ((x - whole) ** 2).sum(axis=1)
    return np.where(nearer[:, None], half, whole)


def shared_cells(x: np.ndarray, width: float, probes: int) -> np.ndarray:
    """Lattice cells of each row of ``x``, whose columns are blocks of eight.

    The first cell is the one the row lies in.  The others change one block
    to a neighbouring lattice point, nearest ones first.  Returns twice the
    points' coordinates, which are integers: (rows, 1 + probes, columns).
    """
    blocks = [x[:, i : i + 8] / width for i in range(0, x.shape[1], 8)]
    home = [nearest_points(b) for b in blocks]
    toward = np.hstack([(b - h) @ STEPS.T for b, h in zip(blocks, home)])
    cells = np.repeat(np.hstack(home)[:, None], 1 + probes, axis=1)
    best = np.argsort(-toward, axis=1, kind="stable")[:, :probes]
    rows = np.arange(len(x))
    for probe in range(probes):
        block, step = np.divmod(best[:, probe], len(STEPS))
        columns = 8 * block[:, None] + np.arange(8)
        cells[rows[:, None], 1 + probe, columns] += STEPS[step]
    return np.rint(2 * cells).astype(np.int64)
