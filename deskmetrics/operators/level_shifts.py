"""Lasting jumps in a monthly series, by dynamic programming over all ways to cut it.

Each stretch of a series follows a straight line.  A cut costs a penalty, so one is made only where two lines
fit so much better than one that it pays.  The code runs inside Spark tasks, one series at a time.
"""

from __future__ import annotations

import numpy as np
import pandas as pd


def line_errors(x: np.ndarray, start: int, shortest: int) -> np.ndarray:
    """The sum of squared distances from the best line, for every stretch of at least ``shortest`` values from ``start`` on."""
    y = x[start:]
    t = np.arange(len(y), dtype=float)
    n = t + 1
    sum_t, sum_y = np.cumsum(t), np.cumsum(y)
    spread = np.cumsum(t * t) - sum_t**2 / n
    common = np.cumsum(t * y) - sum_t * sum_y / n
    errors = np.cumsum(y * y) - sum_y**2 / n - np.divide(common**2, spread, out=np.zeros_like(y), where=spread > 0)
    return np.maximum(0.0, errors[shortest - 1:])


def best_cuts(x: np.ndarray, penalty: float, shortest: int = 12) -> list[int]:
    """Where to cut ``x`` (positions at which a new stretch starts) for the least total of errors and penalties.

    Equal totals go to fewer, then to earlier cuts.
    """
    n = len(x)
    total, cuts, following = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    for start in range(n - shortest, -1, -1):
        ends = np.arange(start + shortest, n + 1)
        rest = np.where(ends < n, total[ends] + penalty, 0.0)
        value = line_errors(x, start, shortest) + rest
        number = np.where(ends < n, cuts[ends] + 1, 0)
        good = np.flatnonzero(value <= value.min() + 1e-10)
        best = good[np.argmin(number[good])]
        total[start], cuts[start], following[start] = value[best], number[best], ends[best]
    found, at = [], 0
    while n >= shortest and following[at] < n:
        at = int(following[at])
        found.append(at)
    return found


def without_season(totals: np.ndarray, months: np.ndarray) -> np.ndarray:
    """Logarithms of the totals, less the mean of each calendar month over the years."""
    x = np.log(totals)
    count = np.bincount(months)
    return x - (np.bincount(months, x) / np.maximum(1, count))[months]


def shift_group(penalty: float, shortest: int = 12):
    """A task that gives one row for each cut of one account's bills (``recid``, ``bill_date``, ``total``)."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["bill_date", "recid"], kind="mergesort").reset_index(drop=True)
        months = pd.to_datetime(pdf["bill_date"]).dt.month.to_numpy()
        x = without_season(pdf["total"].to_numpy(dtype=float), months)
        cuts = best_cuts(x, penalty, shortest) if len(x) >= 2 * shortest else []
        edges, ratios = [0, *cuts, len(x)], []
        for a, b, c in zip(edges, cuts, edges[2:]):
            before, after = (np.polyfit(np.arange(i, j), x[i:j], 1) for i, j in ((a, b), (b, c)))
            ratios.append(float(np.exp(np.polyval(after, b) - np.polyval(before, b))))
        out = pdf.loc[cuts, ["account_recid", "recid", "bill_date"]]
        return out.assign(ratio=np.array(ratios, dtype=float))

    return run
