"""Per-product demand model, fitted within a single task on the product's monthly totals.

Monthly units are modelled as the sale count times the average units per sale. The sale count, which
is unaffected by data entry errors in quantities, follows a Poisson regression with trend and yearly
seasonality. Priors shrink both towards zero for low-volume products with little data.

Month indices are relative to the first forecast month, so historical months are negative.
"""

import numpy as np
import pandas as pd

FORECAST_MONTHS = np.arange(12)

# Prior standard deviations of the log-rate coefficients: intercept, trend per year, two annual
# Fourier terms and two semiannual Fourier terms.
_PRIOR_SCALES = (100.0, 0.12, 0.25, 0.25, 0.03, 0.03)
_MAX_NEWTON_STEPS = 25
# Cap each month's average units per sale at this multiple of the median across months.
_SIZE_LIMIT = 4
# Sales vary in size, so the median of their sum lies about this many sales below its mean.
_MEDIAN_SHIFT = 0.4


def expected_units(
    monthly_totals: pd.DataFrame, trading_factors: pd.Series
) -> np.ndarray:
    """Forecast units for :data:`FORECAST_MONTHS` from historical monthly ``sales`` and ``units``.

    ``trading_factors`` holds the trading-day adjustment for every month, about 1 on average.
    """
    history = monthly_totals.reindex(
        np.arange(monthly_totals.index.min(), 0), fill_value=0
    )
    active_months = history[history["sales"] > 0]
    if active_months.empty:
        return np.zeros(len(FORECAST_MONTHS))
    units_per_sale = active_months["units"] / active_months["sales"]
    units_per_sale = units_per_sale.clip(
        0, _SIZE_LIMIT * max(units_per_sale.median(), 0)
    )
    sales = _expected_sales(history["sales"], trading_factors)
    return np.maximum(sales - _MEDIAN_SHIFT, 0) * np.average(
        units_per_sale, weights=active_months["sales"]
    )


def _expected_sales(counts: pd.Series, trading_factors: pd.Series) -> np.ndarray:
    months = counts.index.to_numpy()
    observed = counts.to_numpy(float)
    design = _terms(months, months.mean())
    exposure = trading_factors.loc[months].to_numpy()
    penalty = np.diag(np.power(_PRIOR_SCALES, -2.0))
    weights = np.zeros(len(_PRIOR_SCALES))
    weights[0] = np.log(observed.mean())
    for _ in range(_MAX_NEWTON_STEPS):
        rates = exposure * np.exp(design @ weights)
        gradient = design.T @ (observed - rates) - penalty @ weights
        step = np.linalg.solve((design.T * rates) @ design + penalty, gradient)
        max_change = np.abs(design @ step).max()
        weights += step / max(1.0, max_change)
        if max_change < 1e-6:
            break
    return trading_factors.loc[FORECAST_MONTHS].to_numpy() * np.exp(
        _terms(FORECAST_MONTHS, months.mean()) @ weights
    )


def _terms(months: np.ndarray, centre: float) -> np.ndarray:
    fourier_terms = [
        func(months * n * np.pi / 6) for n in (1, 2) for func in (np.sin, np.cos)
    ]
    return np.column_stack(
        [np.ones(len(months)), (months - centre) / 12, *fourier_terms]
    )
