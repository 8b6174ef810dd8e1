"""Executor-side kernel of the forecast job: automatic ARIMA, vectorised over a batch of series.

Order selection follows Hyndman and Khandakar (2008): KPSS tests determine the differencing order,
and a stepwise search minimises AICc. Candidates are estimated with the three-stage regression of
Hannan and Rissanen (1982), which needs no iterative optimiser and so vectorises across rows.

Every matrix has one series per row, right-aligned and zero-padded. Rows are processed
independently, so a series gets the same forecast in any batch.
"""

import numpy as np

MAX_DIFFERENCES = 2
MAX_TERMS = 5
KPSS_CRITICAL_VALUE = 0.463  # level stationarity at the 5% level
MIN_ROOT = 1.01
# Residual variance below this fraction of the squared range is rounding noise, not worth modelling.
NOISE_FLOOR = 1e-18

_CANDIDATES = [
    (p, q, drift)
    for p in range(MAX_TERMS + 1)
    for q in range(MAX_TERMS + 1 - p)
    for drift in (0, 1)
]
_INITIAL_CANDIDATES = [(0, 0, 0), (0, 0, 1), (1, 0, 0), (0, 1, 0), (2, 2, 0)]


def forecast_batch(
    histories: np.ndarray, lengths: np.ndarray, horizon: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's next ``horizon`` values (non-finite on failure) and its (p, d, q) order."""
    with np.errstate(all="ignore"):
        last_value = histories[:, -1:]
        offsets = _zero_padding(histories - last_value, lengths)
        scale = np.abs(offsets).max(axis=1, keepdims=True)
        levels = np.nan_to_num(offsets / scale)

        series, d = _difference(levels, lengths)
        model = _stepwise_search(series, lengths - d, d)
        forecast = _forecast_differenced(series, model, horizon)

        last_diff = levels[:, -1:] - levels[:, -2:-1]
        forecast = np.where(
            d[:, None] == 2, last_diff + forecast.cumsum(axis=1), forecast
        )
        forecast = np.where(d[:, None] >= 1, forecast.cumsum(axis=1), forecast)
        p, q, _ = np.array(_CANDIDATES)[model["candidate"]].T
        return last_value + scale * forecast, np.column_stack([p, d, q])


def _zero_padding(series: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.where(np.arange(series.shape[1], 0, -1) <= lengths[:, None], series, 0.0)


def _difference(
    series: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row differenced until stationary (up to ``MAX_DIFFERENCES``), and its order d."""
    d = np.zeros_like(lengths)
    for order in range(MAX_DIFFERENCES):
        needs_diff = (d == order) & (_kpss(series, lengths - d) > KPSS_CRITICAL_VALUE)
        d = d + needs_diff
        diffs = np.diff(series, axis=1, prepend=0.0)
        series = _zero_padding(
            np.where(needs_diff[:, None], diffs, series), lengths - d
        )
    return series, d


def _kpss(series: np.ndarray, n: np.ndarray) -> np.ndarray:
    centred = _zero_padding(series - (series.sum(axis=1) / n)[:, None], n)
    lags = (3 * np.sqrt(n) / 13).astype(int)
    variance = (centred**2).sum(axis=1)
    for lag in range(1, lags.max() + 1):
        weight = np.maximum(0.0, 1 - lag / (lags + 1))
        variance += 2 * weight * (centred[:, lag:] * centred[:, :-lag]).sum(axis=1)
    return (centred.cumsum(axis=1) ** 2).sum(axis=1) / (
        n * (variance + n * NOISE_FLOOR)
    )


def _stepwise_search(
    series: np.ndarray, n: np.ndarray, d: np.ndarray
) -> dict[str, np.ndarray]:
    """Move each row to its best neighbouring candidate until AICc stops improving."""
    num_series, width = series.shape
    ps, qs, drifts = np.array(_CANDIDATES).T
    order_distance = np.maximum(abs(ps - ps[:, None]), abs(qs - qs[:, None]))
    neighbours = order_distance + abs(drifts - drifts[:, None]) == 1

    # The mean is always included for d=0, optional for d=1 (drift) and never included for d=2.
    has_mean = [d == 0, d <= 1]
    means = [np.where(mask, series.sum(axis=1) / n, 0.0) for mask in has_mean]
    centred = [_zero_padding(series - mean[:, None], n) for mean in means]
    initial_residuals = [_long_ar_residuals(values, n) for values in centred]

    best = {
        "score": np.full(num_series, np.inf),
        "candidate": np.zeros(num_series, int),
        "mean": np.zeros(num_series),
        "terms": np.zeros((num_series, 2 * MAX_TERMS)),
        "shocks": np.zeros((num_series, width)),
    }
    unvisited = (3 * (ps + qs) <= n[:, None]) & ((drifts == 0) | (d[:, None] == 1))
    frontier = np.array([candidate in _INITIAL_CANDIDATES for candidate in _CANDIDATES])
    while (pending := unvisited & frontier).any():
        for candidate in np.flatnonzero(pending.any(axis=0)):
            p, q, drift = _CANDIDATES[candidate]
            rows = np.flatnonzero(pending[:, candidate])
            coefs, residuals, sse = _estimate(
                centred[drift][rows], initial_residuals[drift][rows], p, q
            )
            score = _aicc(sse, n[rows], p + q + has_mean[drift][rows] + 1)
            improved = score < best["score"][rows]
            rows = rows[improved]
            best["score"][rows], best["candidate"][rows] = score[improved], candidate
            best["mean"][rows], best["shocks"][rows] = (
                means[drift][rows],
                residuals[improved],
            )
            best["terms"][rows] = 0.0
            best["terms"][rows, :p] = coefs[improved, :p]
            best["terms"][rows, MAX_TERMS : MAX_TERMS + q] = coefs[improved, p:]
        unvisited &= ~pending
        frontier = neighbours[best["candidate"]]
    return best


def _aicc(sse: np.ndarray, n: np.ndarray, num_params: np.ndarray) -> np.ndarray:
    return n * np.log(sse / n + NOISE_FLOOR) + 2 * num_params * n / (n - num_params - 1)


def _long_ar_residuals(series: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Return the residuals of an AR fit with ``sqrt(n)`` lags per row, capped at 16."""
    lags = min(16, int(np.sqrt(series.shape[1])))
    design = _build_design_matrix(series, lags, series, 0)
    design[np.arange(1, lags + 1) ** 2 > n[:, None]] = 0.0
    return series - _linear_predictor(_regress(design, series), design)


def _estimate(
    series: np.ndarray, initial_residuals: np.ndarray, p: int, q: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit ARMA(p, q) and return its coefficients, residuals and sum of squared errors (SSE)."""
    coefs = _regress(_build_design_matrix(series, p, initial_residuals, q), series)
    coefs, residuals, sse = _evaluate(series, coefs, p)
    if q:
        jacobian = _build_design_matrix(
            _invert_ma(series, coefs[:, p:]), p, _invert_ma(residuals, coefs[:, p:]), q
        )
        refined = _evaluate(series, coefs + _regress(jacobian, residuals), p)
        improved = refined[2] < sse
        for current, updated in zip((coefs, residuals, sse), refined):
            current[improved] = updated[improved]
    return coefs, residuals, sse


def _evaluate(
    series: np.ndarray, coefs: np.ndarray, p: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute a model's residuals and SSE. Explosive or non-invertible models get infinite SSE."""
    is_valid = _is_stable(coefs[:, :p]) & _is_stable(-coefs[:, p:])
    coefs = np.where(is_valid[:, None], coefs, 0.0)
    residuals = _invert_ma(
        series
        - _linear_predictor(coefs[:, :p], _build_design_matrix(series, p, series, 0)),
        coefs[:, p:],
    )
    return coefs, residuals, np.where(is_valid, (residuals**2).sum(axis=1), np.inf)


def _build_design_matrix(
    series: np.ndarray, p: int, residuals: np.ndarray, q: int
) -> np.ndarray:
    """Build the regressors: ``p`` lags of the series followed by ``q`` lags of the residuals."""
    design = np.zeros((len(series), p + q, series.shape[1]))
    for lag in range(1, p + 1):
        design[:, lag - 1, lag:] = series[:, :-lag]
    for lag in range(1, q + 1):
        design[:, p + lag - 1, lag:] = residuals[:, :-lag]
    return design


def _linear_predictor(coefs: np.ndarray, design: np.ndarray) -> np.ndarray:
    return (coefs[:, :, None] * design).sum(axis=1)


def _regress(design: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Solve least squares per row, with a small ridge penalty to handle collinear regressors."""
    gram = design @ design.transpose(0, 2, 1)
    ridge = 1e-10 * np.trace(gram, axis1=1, axis2=2) + NOISE_FLOOR
    gram += ridge[:, None, None] * np.eye(design.shape[1])
    return np.linalg.solve(gram, design @ target[:, :, None])[:, :, 0]


def _invert_ma(series: np.ndarray, ma_coefs: np.ndarray) -> np.ndarray:
    """Recover the residuals by applying the inverse MA filter to ``series``."""
    residuals = series.T.copy()
    weights = ma_coefs.T.copy()
    for t in range(1, len(residuals) if len(weights) else 0):
        for lag, weight in enumerate(weights[:t], start=1):
            residuals[t] -= weight * residuals[t - lag]
    return residuals.T.copy()


def _is_stable(coefs: np.ndarray) -> np.ndarray:
    """Check that all roots of ``1 - coefs . (z, z^2, ...)`` exceed ``MIN_ROOT`` (Schur-Cohn)."""
    coefs = coefs * MIN_ROOT ** np.arange(1, coefs.shape[1] + 1)
    stable = np.ones(len(coefs), bool)
    while coefs.shape[1]:
        coefs, reflection = coefs[:, :-1], coefs[:, -1:]
        stable &= abs(reflection[:, 0]) < 1
        coefs = (coefs + reflection * coefs[:, ::-1]) / (1 - reflection**2)
    return stable


def _forecast_differenced(
    series: np.ndarray, model: dict[str, np.ndarray], horizon: int
) -> np.ndarray:
    """Forecast the differenced series, setting future residuals to their expected value of zero."""
    mean = model["mean"][:, None]
    future = np.zeros((len(series), horizon))
    values = np.hstack([series[:, -MAX_TERMS:] - mean, future])
    residuals = np.hstack([model["shocks"][:, -MAX_TERMS:], future])
    for step in range(horizon):
        lagged = [
            history[:, step : step + MAX_TERMS][:, ::-1]
            for history in (values, residuals)
        ]
        values[:, step + MAX_TERMS] = (model["terms"] * np.hstack(lagged)).sum(axis=1)
    return values[:, MAX_TERMS:] + mean
