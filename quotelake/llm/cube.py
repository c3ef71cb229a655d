"""Balanced sampling by the cube method, for two balancing totals.

Units with a chance between 0 and 1 are decided a few at a time: three chances
move together in the one direction that leaves both the expected number of
units and the expected total size as they are, until one of them is 0 or 1.
"""

from __future__ import annotations

from itertools import product

import numpy as np

_EXACT = 1e-9
# Units that meet in the landing problem, besides those the flight leaves open.
LANDING = 10


def flight(chances: np.ndarray, sizes: np.ndarray, seed: int) -> np.ndarray:
    """Decide all but two units at most, keeping both totals.

    Returns the new chances in the given order; which way a step goes is drawn
    so that every unit keeps its chance on average.
    """
    draws = np.random.default_rng(seed).random(2 * len(chances) + 1).tolist()
    moved, sizes = chances.tolist(), sizes.tolist()
    open_units: list[int] = []
    for unit in range(len(moved)):
        if _EXACT < moved[unit] < 1 - _EXACT:
            open_units.append(unit)
        while len(open_units) == 3:
            a, b, c = open_units
            way = (sizes[c] - sizes[b], sizes[a] - sizes[c], sizes[b] - sizes[a])
            if not any(way):
                way = (1, -1, 0)
            up = min((1 - moved[k] if w > 0 else moved[k]) / abs(w) for k, w in zip(open_units, way, strict=True) if w)
            down = min((moved[k] if w > 0 else 1 - moved[k]) / abs(w) for k, w in zip(open_units, way, strict=True) if w)
            step = up if draws.pop() * (up + down) < down else -down
            for k, w in zip(open_units, way, strict=True):
                moved[k] += step * w
            open_units = [k for k in open_units if _EXACT < moved[k] < 1 - _EXACT]
    moved = np.array(moved, float)
    return np.where(moved <= _EXACT, 0.0, np.where(moved >= 1 - _EXACT, 1.0, moved))


def land(chances: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Decide the last few units: the outcome whose total size and number of
    units come closest to what the chances promise."""
    left = np.flatnonzero((chances > 0) & (chances < 1))
    picks = np.array(list(product((0.0, 1.0), repeat=len(left)))) - chances[left]
    typical = max(float(sizes[left].mean()), 1.0) if len(left) else 1.0
    miss = np.abs(picks @ sizes[left]) / typical + np.abs(picks.sum(axis=1))
    decided = chances.copy()
    decided[left] += picks[miss.argmin()]
    return decided.round()


def sample(chances: np.ndarray, sizes: np.ndarray, seed: int) -> np.ndarray:
    """Decide all units: fly until ``LANDING`` and at most two more are open."""
    flown = max(0, len(chances) - LANDING)
    return land(np.concatenate([flight(chances[:flown], sizes[:flown], seed), chances[flown:]]), sizes)
