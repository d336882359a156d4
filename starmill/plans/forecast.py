"""Monthly unit forecasts per branch."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.sources import sales

FORECAST_SCHEMA = ("Branch_ID string, Year int, Month int, forecast_units double, "
                   "history_months int, method string")

# Months forecast past each branch's last month with sales.
HORIZON = 3


def monthly_units(rows: DataFrame) -> DataFrame:
    """Units per branch and calendar month (valid Year and Month only)."""
    ok = (F.col("Branch_ID").isNotNull() & F.col("Year").isNotNull()
          & F.col("Month").between(1, 12))
    return (rows.where(ok).groupBy("Branch_ID", "Year", "Month")
            .agg(F.coalesce(F.sum("Units_Sold"), F.lit(0)).cast("double").alias("units")))


def fit_and_forecast(history: pd.DataFrame, horizon: int = HORIZON) -> pd.DataFrame:
    """Least-squares fit of level + linear trend (+ month-of-year effects when
    two full years are present) to one branch's monthly series, with months
    without sales counted as 0, then extrapolate ``horizon`` months."""
    h = history.sort_values(["Year", "Month"])
    idx = (h["Year"].astype(int) * 12 + h["Month"].astype(int) - 1).to_numpy()
    start, end = int(idx.min()), int(idx.max())
    t = np.arange(start, end + 1)
    y = np.zeros(len(t))
    y[idx - start] = h["units"].to_numpy()

    def design(ts: np.ndarray, seasonal: bool) -> np.ndarray:
        cols = [np.ones(len(ts)), (ts - start).astype(float)]
        if seasonal:
            for m in range(1, 12):
                cols.append((ts % 12 == m).astype(float))
        return np.column_stack(cols)

    seasonal = len(t) >= 24
    method = "trend+season" if seasonal else ("trend" if len(t) >= 3 else "mean")
    future = np.arange(end + 1, end + 1 + horizon)
    if method == "mean":
        pred = np.full(horizon, y.mean())
    else:
        coef, *_ = np.linalg.lstsq(design(t, seasonal), y, rcond=None)
        pred = design(future, seasonal) @ coef
    return pd.DataFrame({
        "Branch_ID": h["Branch_ID"].iloc[0],
        "Year": (future // 12).astype("int32"),
        "Month": (future % 12 + 1).astype("int32"),
        "forecast_units": np.maximum(pred, 0.0),
        "history_months": np.int32(len(t)),
        "method": method,
    })


def forecast_branch_monthly_units(rows: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Forecast each branch's units for the next ``horizon`` months.

    Rows are first aggregated to one row per branch and month in Spark, so
    each branch's series handed to pandas is bounded by the calendar, not by
    its sales volume; the per-branch fits run in parallel across tasks.
    The fitting code is shipped with the tasks, so executors need only numpy
    and pandas, not this package."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return monthly_units(rows).groupBy("Branch_ID").applyInPandas(
        lambda pdf: fit_and_forecast(pdf, horizon), FORECAST_SCHEMA)


def forecast_branch_monthly_units_from(spark: SparkSession, folder: str) -> DataFrame:
    return forecast_branch_monthly_units(sales.landing(spark, folder))
