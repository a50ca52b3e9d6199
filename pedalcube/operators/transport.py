"""Cheapest moves from places with a surplus to places in need."""

from __future__ import annotations

import numpy as np


def cheapest_moves(surplus: np.ndarray, need: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Units moved from each surplus place (row) to each place in need (column) at the least total cost.

    ``surplus`` and ``need`` are whole numbers above 0 with equal sums, ``cost``
    is the price per unit.  Units go along the cheapest path that still leads
    to an open need; a path may send units already placed elsewhere.  Prices of
    places keep all remaining costs at 0 or above, so a search ends at the
    nearest open need.
    """
    left, open_need = surplus.copy(), need.copy()
    moved = np.zeros(cost.shape, np.int64)
    row_price, column_price = cost.min(1), np.zeros(len(need))
    for start in range(len(left)):
        while left[start]:
            reached = np.full(len(need), np.inf)
            came_from = np.full(len(need), -1)
            done = np.zeros(len(need), bool)
            row_at, row_from = np.full(len(left), np.inf), np.full(len(left), -1)
            row_at[start], fresh, at = 0.0, np.array([start]), 0.0
            while True:
                if len(fresh):
                    ways = at + cost[fresh] - row_price[fresh, None] - column_price
                    nearest = ways.argmin(0)
                    ways = ways[nearest, np.arange(len(need))]
                    better = ~done & (ways < reached)
                    reached[better], came_from[better] = ways[better], fresh[nearest[better]]
                column = int(np.where(done, np.inf, reached).argmin())
                at, done[column] = reached[column], True
                if open_need[column]:
                    break
                fresh = np.flatnonzero((moved[:, column] > 0) & np.isinf(row_at))
                row_at[fresh], row_from[fresh] = at, column
            seen = np.isfinite(row_at)
            row_price[seen] += at - row_at[seen]
            column_price[done] -= at - reached[done]
            path, row = [(came_from[column], column, 1)], came_from[column]
            while row != start:
                path += [(row, row_from[row], -1), (came_from[row_from[row]], row_from[row], 1)]
                row = path[-1][0]
            units = min([left[start], open_need[column], *(moved[r, c] for r, c, sign in path if sign < 0)])
            for r, c, sign in path:
                moved[r, c] += sign * units
            left[start] -= units
            open_need[column] -= units
    return moved
