"""Preprocessing of the loaded panel into two residual channels per series-day.

All steps are native window or group expressions keyed by ``series_id``;
the panel is hash-partitioned by series once and every later window
(partitioned by series, or by series and something finer) reuses that
partitioning.  Statistics depend on the loaded date range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segwatch.settings import ROLLING_DAYS, SEASON_DAYS

CHANNELS = ("mean_count", "mean_price")


def zscore(x: str, part: list[str]) -> Column:
    """(x - mean) / sample deviation within ``part``, NULLs skipped.

    NULL when x is NULL, when fewer than two values exist, or when all values
    are equal (tested with min = max, so rounding noise cannot produce a
    large score).
    """
    w = Window.partitionBy(*part)
    ok = (F.count(x).over(w) >= 2) & (F.min(x).over(w) != F.max(x).over(w))
    return F.when(
        ok & F.col(x).isNotNull(), (F.col(x) - F.avg(x).over(w)) / F.stddev_samp(x).over(w)
    )


def series_zscore(panel: DataFrame) -> DataFrame:
    """Add ``fs_n`` and ``fp_n``: shares standardised per series and model pair.

    The statistics are one aggregate per (series, pair), at most
    k x model pairs rows, joined back to the panel; adaptive execution
    broadcasts them after measuring their size, so the panel itself is
    neither sorted nor shuffled for this step.
    """
    part = ["series_id", "pair_id"]
    aggs = []
    for x in ("fs", "fp"):
        aggs += [
            F.count(x).alias(f"_{x}_n"),
            F.min(x).alias(f"_{x}_lo"),
            F.max(x).alias(f"_{x}_hi"),
            F.avg(x).alias(f"_{x}_mean"),
            F.stddev_samp(x).alias(f"_{x}_sd"),
        ]
    stats = panel.groupBy(*part).agg(*aggs)
    out = panel.join(stats, part, "left")
    for x in ("fs", "fp"):
        ok = (F.col(f"_{x}_n") >= 2) & (F.col(f"_{x}_lo") != F.col(f"_{x}_hi")) & F.col(x).isNotNull()
        out = out.withColumn(f"{x}_n", F.when(ok, (F.col(x) - F.col(f"_{x}_mean")) / F.col(f"_{x}_sd")))
    return out.drop(*[f"_{x}_{s}" for x in ("fs", "fp") for s in ("n", "lo", "hi", "mean", "sd")])


def channel_means(zscored: DataFrame) -> DataFrame:
    """Average the pair shares of each series-day into a count and a price channel.

    The divisor is always the series' ``n_pairs``: NULL shares count as 0 and
    an all-NULL sum is 0.
    """
    n = F.col("n_pairs").cast("double")
    return zscored.groupBy("series_id", "day", "n_pairs").agg(
        (F.coalesce(F.sum("fs"), F.lit(0.0)) / n).alias("mean_count"),
        (F.coalesce(F.sum("fp"), F.lit(0.0)) / n).alias("mean_price"),
        (F.coalesce(F.sum("fs_n"), F.lit(0.0)) / n).alias("mean_count_n"),
        (F.coalesce(F.sum("fp_n"), F.lit(0.0)) / n).alias("mean_price_n"),
    )


def rolling_mean(means: DataFrame, days: int = ROLLING_DAYS) -> DataFrame:
    """Trailing mean of the standardised channels over the current and ``days - 1`` earlier rows."""
    w = Window.partitionBy("series_id").orderBy("day").rowsBetween(-(days - 1), 0)
    return means.withColumn("mean_count_ma", F.avg("mean_count_n").over(w)).withColumn(
        "mean_price_ma", F.avg("mean_price_n").over(w)
    )


def global_detrend(means: DataFrame) -> DataFrame:
    """Subtract each day's cross-series mean of the standardised channels.

    The daily means have one row per loaded day; adaptive execution
    broadcasts them after measuring their size, which keeps the series
    partitioning of ``means``.
    """
    g = means.groupBy("day").agg(
        F.avg("mean_count_n").alias("_g_count"), F.avg("mean_price_n").alias("_g_price")
    )
    return (
        means.join(g, "day", "left")
        .withColumn("mean_count_t", F.col("mean_count_n") - F.col("_g_count"))
        .withColumn("mean_price_t", F.col("mean_price_n") - F.col("_g_price"))
        .drop("_g_count", "_g_price")
    )


def positive_shift(means: DataFrame) -> DataFrame:
    """Shift each standardised channel by ``abs(global minimum) + 1``.

    The two minima are one aggregate row brought to the driver as literals.
    """
    m_count, m_price = means.agg(F.min("mean_count_n"), F.min("mean_price_n")).first()
    shift_c = abs(m_count) + 1.0 if m_count is not None else None
    shift_p = abs(m_price) + 1.0 if m_price is not None else None
    return means.withColumn(
        "mean_count_s", F.col("mean_count_n") + F.lit(shift_c).cast("double")
    ).withColumn("mean_price_s", F.col("mean_price_n") + F.lit(shift_p).cast("double"))


def seasonal_residual(
    frame: DataFrame, x: str, out: str, period: int = SEASON_DAYS, order: str = "day"
) -> DataFrame:
    """Residual of an additive, centred moving-average decomposition per series.

    trend[t] is the mean of x over the ``period`` rows centred on t (NULL
    near the ends); m[k] is the mean of x - trend over rows with
    t mod period = k; the seasonal term is m[k] minus the unweighted mean of
    the m's.  A series with a missing x or fewer than two periods gets NULL
    residuals.  An even period uses period + 1 taps with half weight at the
    ends.
    """
    return seasonal_residuals(frame, [(x, out)], period, order)


def seasonal_residuals(
    frame: DataFrame, channels: list[tuple[str, str]], period: int = SEASON_DAYS, order: str = "day"
) -> DataFrame:
    """:func:`seasonal_residual` for several (input, output) columns in shared window passes."""
    by_series = Window.partitionBy("series_id")
    ordered = by_series.orderBy(order)
    half = period // 2
    taps = ordered.rowsBetween(-half, half)
    n_rows = F.count(F.lit(1)).over(by_series)

    def trend(x: str) -> Column:
        if period % 2:
            return F.when(F.count(x).over(taps) == period, F.avg(x).over(taps))
        ends = F.first(x).over(taps) + F.last(x).over(taps)
        return F.when(
            F.count(x).over(taps) == period + 1,
            (F.sum(x).over(taps) - ends / 2.0) / float(period),
        )

    cols = {"_t": F.row_number().over(ordered) - 1}
    for i, (x, _) in enumerate(channels):
        cols[f"_d{i}"] = F.col(x) - trend(x)
        cols[f"_v{i}"] = (n_rows >= 2 * period) & (n_rows == F.count(x).over(by_series))
    frame = frame.withColumns(cols).withColumn("_k", F.col("_t") % period)
    by_phase = Window.partitionBy("series_id", "_k")
    phase = {"_nk": F.count(F.lit(1)).over(by_phase)}
    for i in range(len(channels)):
        phase[f"_m{i}"] = F.avg(f"_d{i}").over(by_phase)
    frame = frame.withColumns(phase)
    resid = {}
    for i, (_, out) in enumerate(channels):
        mean_m = F.sum(F.col(f"_m{i}") / F.col("_nk")).over(by_series) / float(period)
        resid[out] = F.when(F.col(f"_v{i}"), F.col(f"_d{i}") - (F.col(f"_m{i}") - mean_m))
    frame = frame.withColumns(resid)
    drop = ["_t", "_k", "_nk"] + [f"_{c}{i}" for i in range(len(channels)) for c in ("d", "v", "m")]
    return frame.drop(*drop)


def preprocess(panel: DataFrame) -> DataFrame:
    """Z-score, channel means, rolling mean, detrend and seasonal residuals in one plan.

    Output per series-day: the four channel means, ``*_ma``, ``*_t``,
    ``*_r`` and ``complete`` (both residuals present).
    """
    means = channel_means(series_zscore(panel)).repartition("series_id")
    means = rolling_mean(means)
    means = global_detrend(means)
    means = seasonal_residuals(
        means, [("mean_count_n", "mean_count_r"), ("mean_price_n", "mean_price_r")]
    )
    return means.withColumn(
        "complete", F.col("mean_count_r").isNotNull() & F.col("mean_price_r").isNotNull()
    )
