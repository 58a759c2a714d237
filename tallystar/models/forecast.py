"""Demand forecasting: aggregate sales by month, then fit one model per product in parallel."""

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.functions.dates import before_year, month_index
from tallystar.models import demand_curve
from tallystar.models.demand_curve import FORECAST_MONTHS
from tallystar.plans.store import filter_dated_sales
from tallystar.schemas import to_ddl

# Pickle the module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(demand_curve)

_FORECAST_COLUMN_TYPES = {
    "product_id": "bigint",
    "month": "int",
    "actual_units": "bigint",
    "last_year_units": "bigint",
    "forecast_units": "double",
}


def forecast_units(sales: DataFrame, products: DataFrame, year: int) -> DataFrame:
    """Forecast monthly units in ``year`` for each stored product sold before that year.

    ``forecast_units`` is fitted only on earlier sales. ``actual_units`` and ``last_year_units``
    are included for comparison.
    """
    trading_factors = _compute_trading_day_factors(sales, year)

    def forecast_product(product_pdf: pd.DataFrame) -> pd.DataFrame:
        totals = product_pdf.set_index("month")
        history = totals[totals.index < 0]
        if history.empty:
            return pd.DataFrame()
        return pd.DataFrame(
            {
                "product_id": product_pdf["product_id"].iloc[0],
                "month": FORECAST_MONTHS + 1,
                "actual_units": totals["units"]
                .reindex(FORECAST_MONTHS, fill_value=0)
                .to_numpy(),
                "last_year_units": totals["units"]
                .reindex(FORECAST_MONTHS - 12, fill_value=0)
                .to_numpy(),
                "forecast_units": demand_curve.expected_units(history, trading_factors),
            }
        )

    month = month_index(F.col("year") - year, F.month("sale_date"))
    return (
        filter_dated_sales(sales)
        .where(before_year(F.col("sale_date"), year + 1))
        .join(products, "product_name")
        .groupBy("product_id", month.alias("month"))
        .agg(
            F.count("qty").alias("sales"),
            F.coalesce(F.sum("qty"), F.lit(0)).alias("units"),
        )
        .groupBy("product_id")
        .applyInPandas(forecast_product, to_ddl(_FORECAST_COLUMN_TYPES))
    )


def _compute_trading_day_factors(sales: DataFrame, year: int) -> pd.Series:
    """Compute monthly trading-day factors, weighting weekdays by sale count before ``year``."""
    history = sales.where(before_year(F.col("sale_date"), year))
    first_month = F.min(month_index(F.year("sale_date") - year, F.month("sale_date")))
    weekday_stats = (
        history.groupBy(F.weekday("sale_date")).agg(F.count("*"), first_month).collect()
    )
    sales_by_weekday = {day: count for day, count, _ in weekday_stats}
    months = np.arange(
        min((first for *_, first in weekday_stats), default=0), len(FORECAST_MONTHS)
    )
    starts = np.datetime64(f"{year:04}-01") + months
    weighted_days = sum(
        (sales_by_weekday.get(day, 0) + 1)
        * np.busday_count(starts, starts + 1, weekmask=name)
        for day, name in enumerate(["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"])
    )
    return pd.Series(weighted_days / weighted_days.mean(), months)
