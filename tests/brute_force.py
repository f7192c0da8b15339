"""The slow and obvious way to some results that SQL cannot state, to check the scalable way against."""

from collections.abc import Iterable

import numpy as np
import pandas as pd

Edge = tuple[str, str, float]


def window_returns(grid: pd.DataFrame, length: int = 90) -> pd.DataFrame:
    """The grid's last rows, for the tickers that span them and are not constant there."""
    if len(grid) < length:
        return grid.iloc[:0, :0]
    spanning = grid.iloc[-1].notna() & grid.iloc[: len(grid) - length + 1].notna().any()
    window = grid.iloc[-length:].loc[:, spanning].fillna(0)
    return window.loc[:, window.min() < window.max()]


def mean_peer_correlation(window: pd.DataFrame) -> pd.Series:
    """Each ticker's mean correlation with every other one."""
    matrix = pd.DataFrame(np.corrcoef(window.T), window.columns, window.columns)
    return matrix.mask(np.eye(len(matrix), dtype=bool)).mean()


def build_spanning_forest(
    edges: Iterable[Edge],
) -> tuple[dict[str, set[str]], list[Edge]]:
    """Each ticker's connected group, and the edges that connected something new, taken in the given order."""
    groups, used = {}, []
    for a, b, weight in edges:
        one = groups.setdefault(a, {a})
        other = groups.setdefault(b, {b})
        if one is not other:
            one |= other
            groups |= dict.fromkeys(other, one)
            used.append((a, b, weight))
    return groups, used


def find_best_paths(edges: list[Edge], start: str) -> dict[str, tuple[int, float]]:
    """The fewest hops and the largest product of weights from `start` to each other ticker."""
    best, before = {start: (0, 1.0)}, None
    while best != before:
        before = dict(best)
        for a, b, weight in edges + [(b, a, weight) for a, b, weight in edges]:
            if a in best:
                hops, strength = best.get(b, (len(edges), 0.0))
                best[b] = min(hops, best[a][0] + 1), max(
                    strength, best[a][1] * min(weight, 1)
                )
    return {ticker: path for ticker, path in best.items() if ticker != start}
