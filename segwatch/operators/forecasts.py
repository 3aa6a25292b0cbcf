"""Two further models of a series: exponential smoothing and vector autoregression.

Both predict a day from the days before it, so that the distance from the
prediction is a second and third opinion beside the autoencoder.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segwatch.operators.model import ship_with_tasks
from segwatch.operators.scoring import model_errors
from segwatch.operators.windows import RESIDUALS
from segwatch.settings import SEASON_DAYS

STANDARDISED = ("mean_count_n", "mean_price_n")
RATES = (0.01, 0.02, 0.05, 0.1, 0.2, 0.4, 0.8)
LAG_DAYS = 5


def smooth(x: np.ndarray, period: int = SEASON_DAYS, rates: tuple[float, ...] = RATES) -> np.ndarray:
    """One-step forecasts of a series by a level and a seasonal pattern, NaN for the first period.

    Both follow the forecast error at rates of their own.  Every pair of
    ``rates`` is tried; the least sum of squared errors wins, and of equal ones
    the slower level, then the slower season.
    """
    found = np.full(len(x), np.nan)
    if len(x) <= period or np.isnan(x).any():
        return found
    level_rate, season_rate = np.repeat(rates, len(rates)), np.tile(rates, len(rates))
    level = np.full(len(level_rate), x[:period].mean())
    season = np.repeat((x[:period] - x[:period].mean())[:, None], len(level_rate), axis=1)
    tried = np.empty((len(x) - period, len(level_rate)))
    for t in range(period, len(x)):
        tried[t - period] = level + season[t % period]
        gap = x[t] - tried[t - period]
        level = level + level_rate * gap
        season[t % period] += season_rate * gap
    loss = ((x[period:, None] - tried) ** 2).sum(0)
    found[period:] = tried[:, np.flatnonzero(loss <= loss.min() * (1 + 1e-9))[0]]
    return found


def smoothing_scores(rows: DataFrame) -> DataFrame:
    """Forecasts of both standardised channels and their errors, per ``series_id`` and ``day``.

    One task folds over the days of one series; series are dealt out by Spark.
    """

    def run(series: pa.Table) -> pa.Table:
        series = series.sort_by("day")
        made = {c: series.column(c) for c in ("series_id", "day", *STANDARDISED)}
        for c in STANDARDISED:
            forecast = smooth(series.column(c).to_numpy().astype(float))
            made[f"{c[:-2]}_f_expsm"] = pa.array(forecast, mask=np.isnan(forecast))
        return pa.table(made)

    schema = (
        "series_id int, day date, mean_count_n double, mean_price_n double, mean_count_f_expsm double, mean_price_f_expsm double"
    )
    ship_with_tasks(__name__)
    slim = rows.select(F.col("series_id").cast("int").alias("series_id"), "day", *STANDARDISED)
    forecasts = slim.groupBy("series_id").applyInArrow(run, schema)
    return model_errors(forecasts, "expsm", [F.col("mean_count_f_expsm"), F.col("mean_price_f_expsm")], STANDARDISED)


def _inputs(days: int) -> list[Column]:
    """A constant, then both residuals of each earlier day."""
    before = Window.partitionBy("series_id").orderBy("day")
    return [F.lit(1.0), *[F.lag(c, k).over(before) for k in range(1, days + 1) for c in RESIDUALS]]


def with_inputs(rows: DataFrame, days: int = LAG_DAYS) -> DataFrame:
    """``z``: what predicts each day, NULL where it or the day itself is incomplete."""
    z = F.array(*_inputs(days))
    whole = ~F.exists(z, lambda v: v.isNull()) & F.col(RESIDUALS[0]).isNotNull() & F.col(RESIDUALS[1]).isNotNull()
    return rows.select("series_id", "day", *RESIDUALS, z.alias("_z")).select(
        "series_id", "day", *RESIDUALS, F.when(whole, F.col("_z")).alias("z")
    )


def fit_autoregression(rows: DataFrame, days: int = LAG_DAYS) -> np.ndarray | None:
    """Coefficients (inputs x channels) with the least squared error over all complete days of all series.

    Spark adds up the products of the inputs with each other and with the
    channels; the driver gets those few sums and solves for the coefficients.
    None if no day is complete.
    """
    size = 1 + days * len(RESIDUALS)
    own = [F.get("z", i) for i in range(size)]
    sums = [F.sum(own[i] * own[j]) for i in range(size) for j in range(i, size)]
    sums += [F.sum(x * F.col(c)) for x in own for c in RESIDUALS]
    found = rows.where("z IS NOT NULL").agg(*[s.alias(f"s{n}") for n, s in enumerate(sums)]).first()
    if found[0] is None:
        return None
    products = np.zeros((size, size))
    upper = np.triu_indices(size)
    products[upper] = found[: len(upper[0])]
    products = products + np.triu(products, 1).T
    return np.linalg.lstsq(products, np.array(found[len(upper[0]) :]).reshape(size, len(RESIDUALS)), rcond=1e-13)[0]


def autoregression_scores(rows: DataFrame, coefficients: np.ndarray | None) -> DataFrame:
    """Predictions of both residuals and their errors, per ``series_id`` and ``day``; NULL on incomplete days."""
    for n, name in enumerate(("mean_count_f_var", "mean_price_f_var")):
        told = F.lit(None).cast("double")
        if coefficients is not None:
            weights = F.array(*[F.lit(float(b)) for b in coefficients[:, n]])
            terms = F.zip_with("z", weights, lambda z, b: z * b)
            told = F.when(F.col("z").isNotNull(), F.aggregate(terms, F.lit(0.0), lambda total, t: total + t))
        rows = rows.withColumn(name, told)
    return model_errors(rows, "var", [F.col("mean_count_f_var"), F.col("mean_price_f_var")], RESIDUALS).drop("z")
