"""Bill series, calendar arithmetic and the seasonal ARIMA model."""

from __future__ import annotations

import datetime as dt
import decimal

import numpy as np
import pytest
from oracle import compare
from pyspark.sql import types as T

from conftest import write_tables
from deskmetrics.operators import sarima
from deskmetrics.plans import forecast_reports as fr

BILLS = T.StructType([T.StructField("recid", T.LongType()), T.StructField("account_recid", T.LongType()),
                      T.StructField("bill_date", T.DateType()), T.StructField("test_bill", T.IntegerType()),
                      T.StructField("call_count", T.LongType()), T.StructField("total", T.DecimalType(18, 2))])


def _bills(spark, rows):
    return spark.createDataFrame(
        [(r, a, d, t, c, None if v is None else decimal.Decimal(v)) for r, a, d, t, c, v in rows], BILLS)


D = dt.date
# Truncation comes before the positivity test; test bills and null flags drop.
WORKED = [
    (1, 7, D(2020, 1, 31), 0, 15, "200.50"), (2, 7, D(2019, 10, 31), 0, 10, "100.99"),
    (3, 7, D(2019, 11, 30), 1, 11, "500.00"), (4, 7, D(2019, 11, 30), 0, 12, "0.99"),
    (5, 7, D(2019, 12, 31), None, 13, "300.00"), (6, 7, D(2019, 12, 31), 0, 14, "-1.50"),
]


@pytest.fixture
def worked(spark, scratch):
    return write_tables(spark, scratch, {"bills": _bills(spark, WORKED)})


def test_budget_series_truncates_then_filters(spark, worked):
    rows = fr.budget_series_report(spark, worked).orderBy("step").collect()
    assert [(r.step, r.recid, r.total) for r in rows] == [(1, 2, 100), (2, 1, 200)]


def test_future_dates_from_month_end(spark, worked):
    origin = fr.last_bill_date_report(spark, worked).collect()[0]
    assert (origin.last_bill_date, origin.n_obs) == (D(2020, 1, 31), 2)
    dates = [r.bill_date for r in fr.future_bill_dates_report(spark, worked).orderBy("step_ahead").collect()]
    assert dates[:3] == [D(2020, 2, 29), D(2020, 3, 31), D(2020, 4, 30)] and dates[-1] == D(2021, 1, 31)


def test_quarantine_reasons(spark, worked, scratch):
    from deskmetrics.plans.quarantine import bill_quarantine_report
    rows = {r.recid: r.reason for r in bill_quarantine_report(spark, worked, scratch + "/side").collect()}
    assert rows == {3: "test_bill", 4: "not_positive", 5: "null_test_flag", 6: "not_positive"}


def _simulate(rng, n, phi, ma1, ma2, sma, c, burn=300):
    b = sarima.ma_polynomial(ma1, ma2, sma)
    q = len(b) - 1
    e = rng.normal(0.0, 1.0, n + burn + q)
    w = np.zeros(n + burn)
    for t in range(n + burn):
        w[t] = c + (phi * w[t - 1] if t else 0.0) + b @ e[t + q - np.arange(q + 1)]
    y = list(rng.normal(100.0, 5.0, 13))
    for v in w[burn:]:
        k = len(y)
        y.append(v + y[k - 1] + y[k - 12] - y[k - 13])
    return np.array(y)


def test_fit_recovers_known_coefficients():
    y = _simulate(np.random.default_rng(7), 800, 0.6, 0.3, -0.2, -0.5, 0.2)
    r = sarima.fit(y)
    assert r["status"] == "ok"
    assert r["ar"] == pytest.approx(0.6, abs=0.12)
    assert r["ma1"] == pytest.approx(0.3, abs=0.12)
    assert r["sma"] == pytest.approx(-0.5, abs=0.12)
    w = sarima.difference(y)
    exact = sarima.exact_loglik(w, r["ar"], r["ma1"], r["ma2"], r["sma"], r["intercept"], r["sigma2"])
    assert r["loglik"] == pytest.approx(exact, rel=1e-9)


def test_fit_is_near_the_maximum():
    """No coefficient on a coarse grid beats the returned log-likelihood by 1."""
    y = _simulate(np.random.default_rng(11), 70, 0.4, 0.2, 0.0, -0.4, 0.0)
    r = sarima.fit(y)
    w = sarima.difference(y)
    best = -np.inf
    grid = np.linspace(-0.9, 0.9, 7)
    for phi in grid:
        for ma1 in grid:
            for sma in grid:
                res = sarima.profile_loglik(w, phi, sarima.ma_polynomial(ma1, 0.0, sma))
                if res:
                    best = max(best, res[0])
    assert r["loglik"] >= best - 1.0


def test_series_fitted_together_need_few_likelihood_calls(monkeypatch):
    """Thirty made-up series of several lengths cost hardly more calls than the slowest of them, and fit as they would alone."""
    rng, calls = np.random.default_rng(4), []
    series = [_simulate(rng, n, 0.4, 0.2, 0.1, -0.4, 0.0) for n in (36, 50, 77) for _ in range(10)] + [np.full(60, 5.0), np.arange(20.0)]
    losses = sarima.losses
    monkeypatch.setattr(sarima, "losses", lambda *args: calls.append(1) or losses(*args))
    together = sarima.fit_many(series)
    shared = len(calls)
    assert together == [sarima.fit(y) for y in series]
    assert [r["status"] for r in together[-2:]] == ["failed", "too_short"]
    assert shared < (len(calls) - shared) / 4


def test_losses_are_the_exact_likelihood():
    rng = np.random.default_rng(6)
    models = np.array([sarima.to_coefficients(u) for u in rng.normal(0, 1, (20, 4))])
    length = rng.integers(23, 40, 20)
    w = rng.normal(0.3, 1, (40, 20))
    got = sarima.losses(w, length, np.zeros(20), *models.T, np.empty((2, 20 * 16 * 40)))
    want = [-sarima.profile_loglik(w[:n, i], m[0], sarima.ma_polynomial(*m[1:]))[0] for i, (n, m) in enumerate(zip(length, models))]
    assert got == pytest.approx(want, abs=1e-6)


def test_short_and_degenerate_series_get_a_status():
    assert sarima.fit(np.arange(20.0))["status"] == "too_short"
    t = np.arange(72)
    season = np.sin(np.arange(12)) * 50
    assert sarima.fit(1000 + 10 * t + season[t % 12])["status"] in ("ok", "failed")


def test_forecast_closed_form_without_ma():
    y = _simulate(np.random.default_rng(3), 60, 0.5, 0.0, 0.0, 0.0, 0.0)
    n, w = len(y), sarima.difference(y)
    got = sarima.forecast(y, 0.5, 0.0, 0.0, 0.0, 0.0, 12)
    want = [y[n + h - 13] + y[n - 1] - y[n - 13] + w[-1] * 0.5 * (1 - 0.5 ** h) / 0.5 for h in range(1, 13)]
    assert np.allclose(got, want, atol=1e-9)


def test_forecast_with_ma_matches_long_history_recursion():
    """For a long history the exact conditional mean equals the innovations recursion."""
    phi, ma1, ma2, sma, c = 0.3, 0.4, 0.2, -0.3, 0.5
    y = _simulate(np.random.default_rng(5), 900, phi, ma1, ma2, sma, c)
    w = sarima.difference(y)
    b = sarima.ma_polynomial(ma1, ma2, sma)
    q = len(b) - 1
    mu = c / (1 - phi)
    e = np.zeros(len(w))
    for t in range(len(w)):
        pred = mu + (phi * (w[t - 1] - mu) if t else 0.0) + sum(b[j] * e[t - j] for j in range(1, q + 1) if t - j >= 0)
        e[t] = w[t] - pred
    ext_w, ext_e = list(w), list(e)
    for _ in range(12):
        t = len(ext_w)
        ext_w.append(mu + phi * (ext_w[t - 1] - mu) + sum(b[j] * ext_e[t - j] for j in range(1, q + 1)))
        ext_e.append(0.0)
    ys = list(y)
    for h in range(12):
        t = len(ys)
        ys.append(ext_w[len(w) + h] + ys[t - 1] + ys[t - 12] - ys[t - 13])
    got = sarima.forecast(y, phi, ma1, ma2, sma, c, 12)
    assert np.allclose(got, ys[len(y):], rtol=1e-6, atol=1e-6)


def test_fit_job_reports_every_account(spark, sf0001):
    fits = fr.sarima_fit_report(spark, sf0001).collect()
    accounts = fr.last_bill_date_report(spark, sf0001).collect()
    assert {r.account_recid for r in fits} == {r.account_recid for r in accounts}
    for r in fits:
        assert r.status in ("ok", "too_short", "failed")
        assert (r.status == "too_short") == (r.n_obs < 36)
        if r.status == "ok":
            assert abs(r.ar[0]) < 1 and len(r.ma) == 2 and r.seasonal_ar == [] and len(r.seasonal_ma) == 1


def test_fit_independent_of_other_accounts(spark, sf0001):
    bills = spark.read.parquet(f"{sf0001}/bills.parquet")
    from deskmetrics.operators import series
    one = bills.select("account_recid").where("account_recid IS NOT NULL").orderBy("account_recid").first()[0]
    alone = fr.fit_series(series.clean_bills(bills.where(f"account_recid = {one}")), "account_recid",
                          ["bill_date", "recid"], "total").collect()[0]
    shuffled = series.clean_bills(bills.repartition(7).sortWithinPartitions("total"))
    together = [r for r in fr.fit_series(shuffled, "account_recid", ["bill_date", "recid"], "total").collect()
                if r.account_recid == one][0]
    assert alone.asDict() == together.asDict()


def test_billing_forecast_report_shape(spark, sf0001):
    rows = fr.billing_forecast_report(spark, sf0001).collect()
    fits = {r.account_recid: r for r in fr.sarima_fit_report(spark, sf0001).collect()}
    by_account: dict = {}
    for r in rows:
        by_account.setdefault(r.account_recid, []).append(r)
    for acct, rs in by_account.items():
        hist = [r for r in rs if r.kind == "history"]
        fc = [r for r in rs if r.kind == "forecast"]
        assert len(hist) == fits[acct].n_obs
        assert len(fc) == (12 if fits[acct].status == "ok" else 0)
        assert sorted(r.step for r in rs) == list(range(1, len(rs) + 1))


EXPECTED_SQL = [
    (fr.budget_series_report, fr.BUDGET_SERIES_SQL),
    (fr.seasonal_difference_report, fr.SEASONAL_DIFFERENCE_SQL),
    (fr.last_bill_date_report, fr.LAST_BILL_DATE_SQL),
    (fr.future_bill_dates_report, fr.FUTURE_BILL_DATES_SQL),
    (fr.sarima_forecast_report, fr.SARIMA_FORECAST_SQL),
    (fr.bill_history_with_forecast_report, fr.BILL_HISTORY_WITH_FORECAST_SQL),
]


@pytest.mark.parametrize("report,sql", EXPECTED_SQL, ids=[f.__name__ for f, _ in EXPECTED_SQL])
def test_matches_expected_sql(spark, sf001, report, sql):
    assert compare(report(spark, sf001), sf001, sql, exact=True) > 0


def test_holdout_scores_a_predictable_series():
    """Trend, season and small noise: the model beats repeating last year's value."""
    rng = np.random.default_rng(21)
    t = np.arange(84)
    season = np.sin(2 * np.pi * t / 12) * 80
    y = 1000 + 12 * t + season + rng.normal(0, 3, len(t))
    import pandas as pd
    out = sarima.holdout_group(12)(pd.DataFrame({"series_key": 1, "o0": t, "y": y}))
    row = out.iloc[0]
    assert row["status"] == "ok" and row["n_train"] == 72
    assert row["mae"] < row["naive_mae"]
    assert row["mape"] < 0.02


def test_holdout_job_covers_every_account(spark, sf0001):
    rows = fr.forecast_holdout_accuracy_report(spark, sf0001).collect()
    accounts = {r.account_recid for r in fr.last_bill_date_report(spark, sf0001).collect()}
    assert {r.account_recid for r in rows} == accounts
    for r in rows:
        assert (r.status == "too_short") == (r.n_train < 36)
        assert (r.mae is not None) == (r.status == "ok")
