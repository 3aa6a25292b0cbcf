"""Error metrics across the channels of one row (the samples are channels, not days).

Each takes a list of observed columns and a list of predicted columns of the
same length and returns a native Spark expression.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from segwatch.settings import MAPE_EPSILON


def _sum(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, cols)


def _errors(y: list[Column], p: list[Column]) -> list[Column]:
    if len(y) != len(p) or not y:
        raise ValueError("observed and predicted channels must be non-empty and equal in number")
    return [a - b for a, b in zip(y, p)]


def mse(y: list[Column], p: list[Column]) -> Column:
    """Mean squared error."""
    e = _errors(y, p)
    return _sum([x * x for x in e]) / float(len(e))


def mae(y: list[Column], p: list[Column]) -> Column:
    """Mean absolute error."""
    e = _errors(y, p)
    return _sum([F.abs(x) for x in e]) / float(len(e))


def median_ae(y: list[Column], p: list[Column]) -> Column:
    """Median absolute error: the middle value, or the mean of the two middle values."""
    e = _errors(y, p)
    k = len(e)
    s = F.array_sort(F.array(*[F.abs(x) for x in e]))
    if k % 2:
        return F.get(s, k // 2)
    return (F.get(s, k // 2 - 1) + F.get(s, k // 2)) / 2.0


def r2(y: list[Column], p: list[Column]) -> Column:
    """Coefficient of determination; 1 or 0 when the observed values are all equal."""
    e = _errors(y, p)
    ybar = _sum(y) / float(len(y))
    sse = _sum([x * x for x in e])
    sst = _sum([(a - ybar) * (a - ybar) for a in y])
    score = F.when(sst != 0, 1.0 - sse / sst).when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0))
    return F.when(sse.isNotNull() & sst.isNotNull(), score)


def mape(y: list[Column], p: list[Column], eps: float = MAPE_EPSILON) -> Column:
    """Mean absolute error relative to max(|observed|, eps), as a fraction."""
    e = _errors(y, p)
    terms = [F.abs(x) / F.greatest(F.abs(a), F.lit(eps)) for x, a in zip(e, y)]
    return _sum(terms) / float(len(e))


METRICS = {"mse": mse, "mde": median_ae, "mae": mae, "r2s": r2, "map": mape}


def mean_of_present(cols: list[Column]) -> Column:
    """Mean of the non-NULL values among ``cols``; NULL when all are NULL."""
    present = _sum([F.when(c.isNotNull(), 1).otherwise(0) for c in cols])
    total = _sum([F.coalesce(c, F.lit(0.0)) for c in cols])
    return F.when(present > 0, total / present)
