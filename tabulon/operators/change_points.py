"""Days on which the level of a daily count changed for good."""

from __future__ import annotations

import numpy as np

#: What a further run costs. A change must explain the counts better by more than this.
PENALTY = 10.0
#: Costs closer than this count as equal; sums of logarithms differ by rounding.
EQUAL = 1e-9
#: Series cut together.
TOGETHER = 64


def cheapest_cut(days: np.ndarray, counts: np.ndarray, length: int, penalty: float = PENALTY) -> list[tuple[int, int, int]]:
    """Cut a period of ``length`` days into runs of ``(first day, day after the last, count)``.

    ``days`` are the days with a count, ascending from 0; all others count 0. A run of L days with n in all
    costs n * ln(L / n), which is little if its days have about the same count. The cheapest cut wins,
    then the one with fewer runs, then the one with earlier breaks.
    """
    return cheapest_cuts([(days, counts)], length, penalty)[0]


def cheapest_cuts(series: list[tuple[np.ndarray, np.ndarray]], length: int, penalty: float = PENALTY) -> list[list[tuple[int, int, int]]]:
    """``cheapest_cut`` for each pair of ``days, counts``. Series of about the same size are cut together, which takes
    far fewer steps than one after the other.

    A break between two counted days is cheapest next to one of them, so only such places are tried.
    """
    places = [np.unique(np.concatenate([[0, length], days, days + 1])) for days, _ in series]
    order = sorted(range(len(series)), key=lambda i: len(places[i]))
    cuts: list = [None] * len(series)
    for start in range(0, len(order), TOGETHER):
        some = order[start:start + TOGETHER]
        width = len(places[some[-1]])
        # Shorter series are filled up with their last place; what that gives is never read.
        at = np.stack([np.pad(places[i], (0, width - len(places[i])), "edge") for i in some])
        before = np.stack([np.concatenate([[0], np.cumsum(series[i][1])])[np.searchsorted(series[i][0], row)] for i, row in zip(some, at)])
        came = _last_breaks(at, before, penalty)
        for row, i in enumerate(some):
            ends = _breaks(came[row], len(places[i]) - 1)
            cuts[i] = [(int(at[row, a]), int(at[row, b]), int(before[row, b] - before[row, a])) for a, b in zip([0, *ends], ends)]
    return cuts


def _breaks(came: np.ndarray, i: int) -> list[int]:
    """The places at which the runs up to place ``i`` end."""
    found = []
    while i:
        found.append(i)
        i = came[i]
    return found[::-1]


def _last_breaks(at: np.ndarray, before: np.ndarray, penalty: float) -> np.ndarray:
    """For each row and place: where the last run of the cheapest cut up to there begins."""
    least, runs, came = np.zeros(at.shape), np.zeros(at.shape, int), np.zeros(at.shape, int)
    least[:, 0] = -penalty
    rows, exact, days = np.arange(len(at)), before.astype(float), at.astype(float)
    for j in range(1, at.shape[1]):
        n, size = exact[:, j:j + 1] - exact[:, :j], days[:, j:j + 1] - days[:, :j]
        cost = least[:, :j] + penalty + n * np.log(np.maximum(size, 1) / np.maximum(n, 1))
        tied = cost <= cost.min(axis=1, keepdims=True) + EQUAL
        came[:, j] = tied.argmax(axis=1)
        for row in np.flatnonzero((np.count_nonzero(tied, axis=1) > 1) & (at[:, j] > at[:, j - 1])):
            equal = np.flatnonzero(tied[row])
            equal = equal[runs[row, equal] == runs[row, equal].min()]
            came[row, j] = min(equal.tolist(), key=lambda i: _breaks(came[row], i))
        least[:, j], runs[:, j] = cost[rows, came[:, j]], runs[rows, came[:, j]] + 1
    return came
