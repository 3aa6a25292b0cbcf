"""Positions within a series and the fixed-length windows the autoencoder reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segwatch.settings import WINDOW_DAYS

RESIDUALS = ("mean_count_r", "mean_price_r")


def series_position(frame: DataFrame) -> DataFrame:
    """Add ``pos`` (0-based rank of the day in its series) and ``n_days``."""
    w = Window.partitionBy("series_id").orderBy("day")
    return frame.withColumn("pos", (F.row_number().over(w) - 1).cast("int")).withColumn(
        "n_days", F.count(F.lit(1)).over(Window.partitionBy("series_id")).cast("int")
    )


def _step(i: int) -> F.Column:
    w = Window.partitionBy("series_id").orderBy("day")
    vals = [F.coalesce(F.col(c), F.lit(0.0)) for c in RESIDUALS]
    if i == 0:
        return F.array(*vals)
    return F.array(*[F.lead(v, i).over(w) for v in vals])


def sequence_windows(positioned: DataFrame, lag: int = WINDOW_DAYS) -> DataFrame:
    """Non-overlapping windows of ``lag`` days: starts 0, lag, 2*lag, ... while start + lag < N.

    One row per window with ``start_pos``, ``start_day`` and
    ``x`` = lag entries of [count residual, price residual], NULL read as 0.
    The last 1 to lag days of a series are in no window.
    """
    frame = positioned.withColumn("x", F.array(*[_step(i) for i in range(lag)]))
    keep = ((F.col("pos") % lag) == 0) & ((F.col("pos") + lag) < F.col("n_days"))
    return frame.where(keep).select(
        "series_id",
        F.col("pos").alias("start_pos"),
        F.col("day").alias("start_day"),
        "x",
    )


def next_step_targets(positioned: DataFrame, lag: int = WINDOW_DAYS) -> DataFrame:
    """The day after each window and its two residuals (NULL read as 0)."""
    w = Window.partitionBy("series_id").orderBy("day")
    vals = [F.coalesce(F.col(c), F.lit(0.0)) for c in RESIDUALS]
    frame = positioned.withColumn("target_day", F.lead("day", lag).over(w)).withColumn(
        "y", F.array(*[F.lead(v, lag).over(w) for v in vals])
    )
    keep = ((F.col("pos") % lag) == 0) & ((F.col("pos") + lag) < F.col("n_days"))
    return frame.where(keep).select(
        "series_id", F.col("pos").alias("start_pos"), "target_day", "y"
    )
