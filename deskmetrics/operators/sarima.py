"""Seasonal ARIMA(1,1,2)(0,1,1,12) fitted and forecast per series on Spark.

Spark gathers each series (an account's bills, a category's monthly cost)
into one row; a series holds one value per month, so rows stay small however
many series there are.  The model code below is plain NumPy and runs inside
the tasks, on one batch of rows after another: the series of a batch are
fitted side by side, which takes far less time than one after the other.

Model.  With ``w`` the first and seasonal difference of ``y``
(``w[t] = y[t] - y[t-1] - y[t-12] + y[t-13]``) and ``B`` the lag operator::

    (1 - phi B)(w[t] - mu) = (1 + th1 B + th2 B^2)(1 + Th B^12) e[t],
    e ~ N(0, sigma2),   intercept = mu (1 - phi)

The exact Gaussian likelihood of ``w`` uses the closed-form autocovariance
of an ARMA(1, q) process.  ``mu`` and ``sigma2`` are profiled out (their
maximisers are closed-form), and the remaining four coefficients are
searched by BFGS from several starting points in a transformed space that keeps ``|phi| < 1`` and
both moving-average factors invertible.  Point forecasts are exact
conditional means given every observed value, then un-differenced.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa

SEASON = 12
MIN_OBS = 36
STATUS_OK = "ok"
STATUS_SHORT = "too_short"
STATUS_FAILED = "failed"


# ------------------------------------------------------------ model math


def ma_polynomial(ma1: float, ma2: float, sma: float, season: int = SEASON) -> np.ndarray:
    """Coefficients of ``(1 + ma1 B + ma2 B^2)(1 + sma B^s)``."""
    b = np.zeros(season + 3)
    b[0], b[1], b[2] = 1.0, ma1, ma2
    b[season], b[season + 1], b[season + 2] = sma, ma1 * sma, ma2 * sma
    return b


# Index matrices reused across likelihood evaluations, keyed by size.  Plain
# dicts (not functools caches) so the module can be shipped to workers by
# value.
_LAG_DISTANCE: dict = {}
_TOEPLITZ_INDEX: dict = {}


def _lag_distance(nlags: int, q: int) -> np.ndarray:
    idx = _LAG_DISTANCE.get((nlags, q))
    if idx is None:
        idx = np.abs(np.arange(nlags + 1)[:, None] - np.arange(-q, q + 1)[None, :])
        _LAG_DISTANCE[(nlags, q)] = idx
    return idx


def _toeplitz_index(n: int) -> np.ndarray:
    idx = _TOEPLITZ_INDEX.get(n)
    if idx is None:
        i = np.arange(n)
        idx = _TOEPLITZ_INDEX[n] = np.abs(i[:, None] - i[None, :])
    return idx


def arma_autocov(phi: float, b: np.ndarray, nlags: int) -> np.ndarray:
    """Autocovariances 0..nlags of ``(1 - phi B) x = b(B) e`` with unit variance.

    With ``u = b(B) e`` (finite support) and ``x = sum phi^i u[t-i]``:
    ``gamma_x(k) = sum_l gamma_u(l) phi^|k-l| / (1 - phi^2)``.
    """
    q = len(b) - 1
    gu = np.correlate(b, b, "full")[q:]
    gl = gu[np.abs(np.arange(-q, q + 1))]
    powers = phi ** np.arange(nlags + q + 1, dtype=float)
    return powers[_lag_distance(nlags, q)] @ gl / (1.0 - phi * phi)


def _toeplitz(g: np.ndarray, n: int) -> np.ndarray:
    return g[_toeplitz_index(n)]


def difference(y: np.ndarray, season: int = SEASON) -> np.ndarray:
    """First and seasonal difference; ``len(y) - season - 1`` values."""
    return y[season + 1:] - y[season:-1] - y[1:-season] + y[:-season - 1]


def profile_loglik(w: np.ndarray, phi: float, b: np.ndarray, design: np.ndarray | None = None):
    """Exact log-likelihood maximised over ``mu`` and ``sigma2``.

    Returns ``(loglik, mu, sigma2)``, or ``None`` when the covariance is not
    positive definite or the residual variance vanishes.  ``design`` may
    pass the precomputed ``[w, 1]`` matrix.
    """
    m = len(w)
    r = _toeplitz(arma_autocov(phi, b, m - 1), m)
    try:
        chol = np.linalg.cholesky(r)
    except np.linalg.LinAlgError:
        return None
    z = np.linalg.solve(chol, np.column_stack([w, np.ones(m)]) if design is None else design)
    zw, z1 = z[:, 0], z[:, 1]
    mu = float(z1 @ zw) / float(z1 @ z1)
    resid = zw - mu * z1
    s = float(resid @ resid)
    if not np.isfinite(s) or s <= 1e-12 * max(1.0, float(w @ w)):
        return None
    sigma2 = s / m
    logdet = 2.0 * float(np.log(np.diag(chol)).sum())
    ll = -0.5 * (m * math.log(2 * math.pi) + m * math.log(sigma2) + logdet + m)
    return ll, mu, sigma2


def _undo(e: np.ndarray, ma1: np.ndarray, ma2: np.ndarray, sma: np.ndarray) -> None:
    """Turn series into the shocks whose moving averages they are, in place, for many models; time is the first axis."""
    steps = len(e)
    for t in range(SEASON, steps, SEASON):
        e[t:t + SEASON] -= sma * e[t - SEASON:t][:steps - t]
    e[1] -= ma1 * e[0]
    one, two = np.empty((2, *e.shape[1:]))
    for now, last, older in zip(e[2:], e[1:], e):
        now -= np.multiply(ma1, last, out=one)
        now -= np.multiply(ma2, older, out=two)


def _before(phi: np.ndarray, ma1: np.ndarray, ma2: np.ndarray, sma: np.ndarray) -> np.ndarray:
    """How each of the last ``SEASON + 2`` shocks before a series moves its first value, latest first, and in the last row all older ones."""
    out, weight = np.empty((SEASON + 3, len(phi))), 1.0
    for k, new in enumerate((ma1, ma2, *[0.0] * (SEASON - 3), sma, ma1 * sma, ma2 * sma)):
        weight = out[k] = phi * weight + new
    out[-1] = phi * weight / np.sqrt(1.0 - phi * phi)
    return out


def _moved(products: np.ndarray, first: np.ndarray, ma1: np.ndarray, ma2: np.ndarray, sma: np.ndarray) -> np.ndarray:
    """Products with unit changes of a series' first values (second axis), as products with the shocks before it.

    ``first`` says how these move the first value; only the moving averages carry them on to later ones.
    """
    out = products[:, :1] * first
    out[:, 0] += ma2 * products[:, 1]
    for lag, weight in ((SEASON, sma), (SEASON + 1, ma1 * sma), (SEASON + 2, ma2 * sma)):
        out[:, :lag - 1] += weight * products[:, lag - 1:0:-1]
    return out


def losses(w: np.ndarray, length: np.ndarray, least: np.ndarray, phi: np.ndarray, ma1: np.ndarray, ma2: np.ndarray,
           sma: np.ndarray, room: np.ndarray) -> np.ndarray:
    """The negative of :func:`profile_loglik` for many series, each with its own model; infinite where that has no value.

    Column ``i`` of ``w`` begins with the ``length[i]`` values of series ``i``, whose squared residuals must add up to more than
    ``least[i]``.  Given the shocks before a series, its own follow by undoing the moving averages; the earlier ones
    are normal, so least squares over them gives the exact likelihood.  Where there are several series, none depends on the others.
    ``room`` is scratch memory for two times ``SEASON + 4`` numbers per value.
    """
    steps, count = w.shape
    q = SEASON + 2
    e = room[0, :steps * 3 * count].reshape(steps, 3, count)  # shocks behind a single 1, a constant and the series, if there were none before
    e[0, :2], e[0, 2] = 1.0, w[0]
    e[1:, 0], e[1:, 1] = 0.0, 1.0 - phi
    np.subtract(w[1:], phi * w[:-1], out=e[1:, 2])
    _undo(e, ma1, ma2, sma)
    shortest = int(length.min())
    e[shortest:] *= (np.arange(shortest, steps)[:, None] < length)[:, None]

    # Products of the shocks behind a 1 at each of the first q times, the constant and the series.
    products = np.empty((q + 2, q + 2, count))
    for k in range(q):
        products[k, q:] = np.einsum("tc,tjc->jc", e[:steps - k, 0], e[k:, 1:])
        products[0, k] = np.einsum("tc,tc->c", e[:steps - k, 0], e[k:, 0])
    products[q, q:] = np.einsum("tc,tjc->jc", e[:, 1], e[:, 1:])
    products[q + 1, q + 1] = np.einsum("tc,tc->c", e[:, 2], e[:, 2])
    last = e[length - 1 - np.arange(q - 1)[:, None], 0, np.arange(count)]
    for k in range(1, q):  # a step later, the same product lacks its last term
        np.subtract(products[k - 1, k - 1:q - 1], last[k - 1] * last[k - 1:], out=products[k, k:q])
    for k in range(q + 1):
        products[k + 1:, k] = products[k, k + 1:]

    first = _before(phi, ma1, ma2, sma)
    half = _moved(products, first, ma1, ma2, sma).transpose(1, 0, 2)
    normal = np.empty((q + 3, q + 3, count))
    normal[:q + 1, :q + 1] = _moved(half[:, :q], first, ma1, ma2, sma)
    normal[:q + 1, q + 1:] = half[:, q:]
    normal[q + 1:, q + 1:] = products[q:, q:]
    each = np.arange(q + 3)
    normal[each[:-2], each[:-2]] += 1.0
    for k in range(q + 2):  # elimination; only what is right of the diagonal is read
        row = normal[k, k + 1:]
        change = room[1, :len(row) ** 2 * count].reshape(len(row), len(row), count)
        normal[k + 1:, k + 1:] -= np.multiply((row / normal[k, k])[:, None], row, out=change)
    pivots = normal[each, each]
    s = pivots[-1]
    valid = (pivots > 0).all(axis=0) & (s > least)
    pivots = np.where(valid, pivots, 1.0)
    logdet = np.log(pivots[:q + 1]).sum(axis=0)
    return np.where(valid, 0.5 * (length * (math.log(2 * math.pi) + 1.0 + np.log(pivots[-1] / length)) + logdet), np.inf)


def exact_loglik(w: np.ndarray, phi: float, ma1: float, ma2: float, sma: float,
                 intercept: float, sigma2: float) -> float:
    """Exact Gaussian log-likelihood of ``w`` at the given parameter values."""
    m = len(w)
    cov = sigma2 * _toeplitz(arma_autocov(phi, ma_polynomial(ma1, ma2, sma), m - 1), m)
    chol = np.linalg.cholesky(cov)
    z = np.linalg.solve(chol, w - intercept / (1.0 - phi))
    return -0.5 * (m * math.log(2 * math.pi) + 2.0 * float(np.log(np.diag(chol)).sum()) + float(z @ z))


def to_coefficients(u: np.ndarray):
    """Unconstrained vector to ``(phi, ma1, ma2, sma)`` in the admissible region.

    ``phi`` and ``sma`` are ``tanh`` of a free value; the MA(2) factor comes
    from two partial autocorrelations through one Durbin-Levinson step, so
    it is invertible for every input.
    """
    phi, p1, p2, sma = np.tanh(u)
    return float(phi), float(-p1 * (1.0 - p2)), float(-p2), float(sma)


def admissible(phi: float, ma1: float, ma2: float, sma: float) -> bool:
    if not (abs(phi) < 1.0 and abs(sma) < 1.0):
        return False
    roots = np.roots([ma2, ma1, 1.0]) if ma2 != 0.0 else (np.array([-1.0 / ma1]) if ma1 != 0.0 else [])
    return all(abs(r) > 1.0 for r in roots)


def _gradient(f, x: np.ndarray, fx: np.ndarray, which: np.ndarray, h: float = 1e-6) -> np.ndarray:
    n, count = x.shape
    moved = np.repeat(x, n, axis=1)  # each problem n times, each time with another coordinate moved
    moved.reshape(n, count, n)[np.arange(n), :, np.arange(n)] += h
    g = (f(moved, np.repeat(which, n)).reshape(count, n).T - fx) / h
    for i, k in zip(*np.nonzero(~np.isfinite(g))):
        back = x[:, [k]].copy()
        back[i] -= h
        g[i, k] = (fx[k] - f(back, which[[k]])[0]) / h
    return g


def _dot(a, b) -> np.ndarray:
    return sum(p * q for p, q in zip(a, b))


def bfgs_many(f, x0: np.ndarray, max_iter: int = 200, gtol: float = 1e-5, max_step: float = 1.5, ftol: float = 1e-7):
    """Minimise many smooth functions at once by BFGS with forward-difference gradients.

    Column ``k`` of ``x0`` is where the search for function ``k`` begins, and ``f(x, which)`` gives the value of function ``which[j]`` at
    column ``j`` of ``x``.  Every search takes its own steps, as if it were alone.  A backtracking (Armijo) line search keeps every accepted
    step finite, so no search leaves the region where its function is defined.  Returns the points found and their values.
    """
    best = np.array(x0, dtype=float)
    n, count = best.shape
    best_f = f(best, np.arange(count))
    eye = np.eye(n)[:, :, None]

    def direction(inv_h, g):
        p = -np.stack([_dot(row, g) for row in inv_h])
        uphill = ~(_dot(g, p) < 0)
        inv_h[:, :, uphill] = eye
        p[:, uphill] = -g[:, uphill]
        norm = np.abs(p).max(axis=0)
        p *= np.where(norm > max_step, max_step / np.maximum(norm, max_step), 1.0)
        return p

    def unfinished(g):
        return np.isfinite(g).all(axis=0) & ~(np.abs(g).max(axis=0) < gtol)

    live = np.flatnonzero(np.isfinite(best_f))
    g = _gradient(f, best[:, live], best_f[live], live) if len(live) else np.empty((n, 0))
    live, g = live[unfinished(g)], g[:, unfinished(g)]
    inv_h = np.repeat(eye, len(live), axis=2)
    p = direction(inv_h, g) if len(live) else g
    t, taken = np.ones(len(live)), np.zeros(len(live), int)
    while len(live):
        x, fx = best[:, live], best_f[live]
        xn = x + t * p
        fn = f(xn, live)
        good = np.isfinite(fn) & (fn <= fx + 1e-4 * t * _dot(g, p))
        t = np.where(good, 1.0, 0.5 * t)
        more = t > 1e-10
        at = np.flatnonzero(good)
        if len(at):
            best[:, live[at]], best_f[live[at]] = xn[:, at], fn[at]
            gn = _gradient(f, xn[:, at], fn[at], live[at])
            s, y, h = xn[:, at] - x[:, at], gn - g[:, at], inv_h[:, :, at]
            sy = _dot(s, y)
            bent = sy > 1e-12
            rho = 1.0 / np.where(bent, sy, 1.0)
            hy = np.stack([_dot(row, y) for row in h])
            across = s[:, None] * hy[None]
            change = rho * (1.0 + rho * _dot(y, hy)) * s[:, None] * s[None] - rho * (across + across.transpose(1, 0, 2))
            h = h + np.where(bent, change, 0.0)
            taken[at] += 1
            more[at] = unfinished(gn) & (fx[at] - fn[at] >= ftol) & (taken[at] < max_iter)
            g[:, at], p[:, at] = gn, direction(h, gn)
            inv_h[:, :, at] = h
        live, t, taken, g, p, inv_h = live[more], t[more], taken[more], g[:, more], p[:, more], inv_h[:, :, more]
    return best, best_f


def bfgs(f, x0: np.ndarray, **limits):
    """:func:`bfgs_many` for one function of one point."""
    x, fx = bfgs_many(lambda points, _: np.array([f(u) for u in points.T]), np.array(x0, dtype=float)[:, None], **limits)
    return x[:, 0], float(fx[0])


# Starting points for the search, in the transformed space.
_STARTS = (
    (0.0, 0.0, 0.0, 0.0),
    (0.55, 0.0, 0.0, -0.55),
    (-0.55, 0.55, 0.0, -0.55),
    (0.65, 1.5, 0.0, -0.35),
)


# Models whose likelihoods are computed together: enough to outweigh the calls, in some 15 MB.
_BLOCK = 1024


def fit(y: np.ndarray) -> dict:
    """Fit the model to one series; never raises.

    Returns a dict with ``status`` and, when it is ``ok``, the coefficients,
    ``sigma2`` and the exact ``loglik`` at the returned values.
    """
    return fit_many([y])[0]


def fit_many(series: list) -> list[dict]:
    """:func:`fit` for many series, whose searches run side by side; each result is the one that the series would get alone."""
    found = [{"status": STATUS_SHORT if len(y) < MIN_OBS else STATUS_FAILED} for y in series]
    differences = {i: difference(np.asarray(y, dtype=float)) for i, y in enumerate(series) if len(y) >= MIN_OBS}
    order = sorted((i for i, w in differences.items() if np.isfinite(w).all()), key=lambda i: len(differences[i]))
    if not order:
        return found
    scaled = [differences[i] / (float(np.std(differences[i])) or 1.0) for i in order]
    length = np.array([len(w) for w in scaled])
    least = np.array([1e-12 * max(1.0, float(w @ w)) for w in scaled])
    steps = -(-length // 8) * 8  # series of like length are filled up to the same one and handled together
    start = np.cumsum(steps) - steps
    values = np.zeros(steps.sum())
    for w, k in zip(scaled, start):
        values[k:k + len(w)] = w
    tries = len(_STARTS)
    room = np.empty((2, _BLOCK * (SEASON + 4) * int(steps.max())))

    def objective(u, which):
        out = np.full(len(which), np.inf)
        inside = np.flatnonzero(np.abs(u).max(axis=0) <= 12)
        size = steps[which[inside] // tries]
        for same in np.split(inside, np.flatnonzero(np.diff(size)) + 1):
            for k in range(0, len(same), _BLOCK):
                at = same[k:k + _BLOCK]
                at = at if len(at) > 1 else np.repeat(at, 2)  # NumPy would add up a single column in another order
                i = which[at] // tries
                phi, p1, p2, sma = np.tanh(u[:, at])
                w = values[start[i] + np.arange(steps[i[0]])[:, None]]
                out[at] = losses(w, length[i], least[i], phi, -p1 * (1.0 - p2), -p2, sma, room)
        return out

    # Every start is tried: several often share a local optimum that
    # another one surpasses.
    u, loss = bfgs_many(objective, np.tile(np.array(_STARTS).T, len(order)))
    for k, i in enumerate(order):
        best = k * tries + int(np.argmin(loss[k * tries:(k + 1) * tries]))
        if np.isfinite(loss[best]):
            found[i] = _fitted(differences[i], *to_coefficients(u[:, best]))
    return found


def _fitted(w: np.ndarray, phi: float, ma1: float, ma2: float, sma: float) -> dict:
    res = profile_loglik(w, phi, ma_polynomial(ma1, ma2, sma)) if admissible(phi, ma1, ma2, sma) else None
    if res is None:
        return {"status": STATUS_FAILED}
    ll, mu, sigma2 = res
    return {"status": STATUS_OK, "ar": phi, "ma1": ma1, "ma2": ma2, "sma": sma,
            "intercept": mu * (1.0 - phi), "sigma2": sigma2, "loglik": ll}


def forecast(y: np.ndarray, phi: float, ma1: float, ma2: float, sma: float,
             intercept: float, horizon: int) -> np.ndarray:
    """Exact conditional means of ``y[n+1..n+horizon]`` given all of ``y``.

    ``E[w_future | w] = mu + C_fo C_oo^-1 (w - mu)`` from the model's
    autocovariances, then ``y[t] = w[t] + y[t-1] + y[t-12] - y[t-13]``.
    """
    y = np.asarray(y, dtype=float)
    n = len(y)
    w = difference(y)
    m = len(w)
    mu = intercept / (1.0 - phi)
    if ma1 == 0.0 and ma2 == 0.0 and sma == 0.0:
        # Pure AR(1): the conditional mean depends on the last value only.
        # The direct form also avoids rounding from the covariance solve.
        wf = mu + phi ** np.arange(1, horizon + 1, dtype=float) * (w[-1] - mu)
    else:
        g = arma_autocov(phi, ma_polynomial(ma1, ma2, sma), m + horizon)
        c_oo = _toeplitz(g, m)
        i = np.arange(m)
        c_fo = g[(m + np.arange(horizon))[:, None] - i[None, :]]
        wf = mu + c_fo @ np.linalg.solve(c_oo, w - mu)
    ext = list(y)
    for h in range(horizon):
        t = n + h
        ext.append(wf[h] + ext[t - 1] + ext[t - SEASON] - ext[t - SEASON - 1])
    return np.array(ext[n:])


def forecast_deviation(n_obs: int, phi: float, ma1: float, ma2: float, sma: float, sigma2: float, horizon: int) -> np.ndarray:
    """Standard deviations of ``y[n+1..n+horizon]`` around their :func:`forecast`, given all ``n_obs`` values of ``y``.

    The differences to come have the covariance ``C_ff - C_fo C_oo^-1 C_of``; their errors add up as ``y`` is put together again.
    """
    m = n_obs - SEASON - 1
    g = sigma2 * arma_autocov(phi, ma_polynomial(ma1, ma2, sma), m + horizon)
    c_fo = g[(m + np.arange(horizon))[:, None] - np.arange(m)[None, :]]
    cov = _toeplitz(g, horizon) - c_fo @ np.linalg.solve(_toeplitz(g, m), c_fo.T)
    carried = np.eye(horizon)  # how an error of each difference moves each later value
    for t in range(1, horizon):
        carried[t] += carried[t - 1]
        if t >= SEASON:
            carried[t] += carried[t - SEASON]
        if t > SEASON:
            carried[t] -= carried[t - SEASON - 1]
    return np.sqrt(np.maximum(0.0, np.einsum("ij,jk,ik->i", carried, cov, carried)))


# ------------------------------------------------------- batches of series
# Each function below takes many series and gives a list of rows for each.


_COUNTS, _LISTS = ("n_obs", "n_train"), ("ar", "ma", "seasonal_ar", "seasonal_ma", "coefficients")


def _column_type(name: str, batch: pa.RecordBatch) -> pa.DataType:
    if name in ("series_key", "last"):
        return batch.schema.field(name).type
    if name in _LISTS:
        return pa.list_(pa.float64())
    return pa.int64() if name in _COUNTS else {"status": pa.string(), "step_ahead": pa.int32()}.get(name, pa.float64())


def in_batches(rows_of, columns: list[str]):
    """A ``mapInArrow`` task that applies ``rows_of`` to batches of series and returns the ``columns`` of its rows.

    The input has a row per series: its ``series_key``, its values ``y`` in order, and ``last``, which is handed on.
    """

    def run(batches):
        for batch in batches:
            series = [np.array(y, dtype=float) for y in batch.column("y").to_pylist()]
            keys, lasts = batch.column("series_key").to_pylist(), batch.column("last").to_pylist()
            rows = [{"series_key": key, "last": last, **row} for key, last, found in zip(keys, lasts, rows_of(series)) for row in found]
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([(c, _column_type(c, batch)) for c in columns]))

    return run


def fit_rows(series: list) -> list[list[dict]]:
    """One row of fitted coefficients (or a status) per series."""
    return [[{"n_obs": len(y), "status": r["status"]} if r["status"] != STATUS_OK else
             {"n_obs": len(y), "status": STATUS_OK, "intercept": r["intercept"], "ar": [r["ar"]], "ma": [r["ma1"], r["ma2"]],
              "seasonal_ar": [], "seasonal_ma": [r["sma"]], "sigma2": r["sigma2"], "loglik": r["loglik"]}]
            for y, r in zip(series, fit_many(series))]


def forecast_rows(horizon: int, coefficients: dict | None = None, min_obs: int = SEASON + 2, errors: bool = False):
    """Forecasts of each series ``horizon`` steps ahead.

    With ``coefficients`` (keys ``ar``, ``ma1``, ``ma2``, ``sma``,
    ``intercept``) every series uses them and needs ``min_obs`` values;
    without, each series is first fitted and forecast only when its fit is
    ``ok``.  Every row carries the fit ``status``; a series with nothing to forecast yields one
    row without a ``step_ahead``, so callers can report its status.  With ``errors``, rows also have the forecast's
    standard deviation ``error_sd`` and the fitted ``coefficients``: intercept, ar, ma1, ma2, seasonal ma and sigma2.
    """

    def run(series: list) -> list[list[dict]]:
        if coefficients is None:
            models = fit_many(series)
        else:
            models = [{**coefficients, "status": STATUS_OK if len(y) >= max(min_obs, SEASON + 2) else STATUS_SHORT} for y in series]
        return [ahead(y, r) for y, r in zip(series, models)]

    def ahead(y: np.ndarray, r: dict) -> list[dict]:
        row = {"n_obs": len(y), "status": r["status"]}
        if r["status"] != STATUS_OK:
            return [row]
        model = [float(r[c]) for c in ("ar", "ma1", "ma2", "sma")]
        rows = [{**row, "step_ahead": k, "forecast": float(v)} for k, v in enumerate(forecast(y, *model, float(r["intercept"]), horizon), 1)]
        if errors:
            fitted = [float(r["intercept"]), *model, float(r["sigma2"])]
            for found, e in zip(rows, forecast_deviation(len(y), *model, r["sigma2"], horizon)):
                found.update(error_sd=float(e), coefficients=fitted)
        return rows

    return run


def holdout_rows(horizon: int):
    """The model's score on each series' last ``horizon`` values.

    The model is fitted on everything before them and forecasts them; the
    row has the fit status, the mean absolute error and mean absolute
    percentage error of the forecast, and the mean absolute error of the
    seasonal naive forecast (the value twelve steps earlier) for scale.
    """

    def run(series: list) -> list[list[dict]]:
        trains = [y[:max(len(y) - horizon, 0)] for y in series]
        return [[score(y, train, r)] for y, train, r in zip(series, trains, fit_many(trains))]

    def score(y: np.ndarray, train: np.ndarray, r: dict) -> dict:
        n_train = len(train)
        row = {"n_train": n_train, "status": r["status"], "mae": None, "mape": None, "naive_mae": None}
        if n_train >= MIN_OBS:
            test = y[n_train:]
            naive = np.array([y[n_train + k - SEASON] for k in range(horizon)])
            row["naive_mae"] = float(np.mean(np.abs(test - naive)))
            if r["status"] == STATUS_OK:
                pred = forecast(train, r["ar"], r["ma1"], r["ma2"], r["sma"], r["intercept"], horizon)
                row["mae"] = float(np.mean(np.abs(test - pred)))
                nonzero = test != 0
                row["mape"] = float(np.mean(np.abs((test - pred)[nonzero] / test[nonzero]))) if nonzero.any() else None
        return row

    return run


def holdout_group(horizon: int):
    """:func:`holdout_rows` for one series given as a pandas frame: ``series_key``, ``y`` and the order columns ``o0``, ``o1``, ..."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        order = sorted(c for c in pdf.columns if c.startswith("o") and c[1:].isdigit())
        (row,), = holdout_rows(horizon)([pdf.sort_values(order, kind="mergesort")["y"].astype(float).to_numpy()])
        return pd.DataFrame([{"series_key": pdf["series_key"].iloc[0], **row}])

    return run
