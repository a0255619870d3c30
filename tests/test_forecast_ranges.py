"""Forecast ranges cover what they promise, and reconciled forecasts add up."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from test_forecast import _bills

from conftest import write_tables
from deskmetrics.operators import sarima

MODEL = (0.6, 0.3, -0.2, -0.5)


def test_deviation_beyond_a_season():
    # Without autocorrelation, y[t] = e[t] + y[t-1] + y[t-12] - y[t-13]: errors add up, twice from the second season on.
    sd = sarima.forecast_deviation(60, 0.0, 0.0, 0.0, 0.0, 4.0, 14)
    assert sd[:12] == pytest.approx(2 * np.sqrt(np.arange(1, 13)))
    assert sd[13] == pytest.approx(2 * np.sqrt(12 + 2 * 4))


@pytest.fixture(scope="module")
def bills(spark, tmp_path_factory):
    """Made-up bills: two accounts with a season, one that stops half a year earlier, one too short to fit."""
    rng, rows = np.random.default_rng(5), []
    for account, first, n in ((1, 0, 60), (2, 6, 54), (3, 0, 54), (4, 50, 10)):
        for k in range(first, first + n):
            total = 500 * account + 3 * k + 60 * np.sin(k * np.pi / 6) + rng.normal(0, 9)
            rows.append((len(rows), account, dt.date(2015 + k // 12, k % 12 + 1, 28), 0, 1, f"{total:.2f}"))
    return write_tables(spark, str(tmp_path_factory.mktemp("bills")), {"bills": _bills(spark, rows)})
