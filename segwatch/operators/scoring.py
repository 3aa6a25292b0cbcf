"""Scores per series-day: reconstruction aligned on days, error metrics, reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segwatch.functions import metrics as M
from segwatch.settings import SERIES_KEYS, WINDOW_DAYS

EDGE_DAYS = 3


def align_reconstruction(
    positioned: DataFrame, recon: DataFrame, lag: int = WINDOW_DAYS
) -> DataFrame:
    """Put each window's reconstruction on the days it reconstructs.

    A day at ``pos`` takes entry ``pos - s`` of the window starting at
    ``s = lag * floor(pos / lag)``; days no window covers get 0 and
    ``is_padded``.  Windows are exploded to days and joined on
    (series_id, pos), both sides partitioned by series.
    """
    days = recon.select(
        "series_id",
        "start_pos",
        F.posexplode("recon").alias("_i", "_v"),
    ).select(
        "series_id",
        (F.col("start_pos") + F.col("_i")).cast("int").alias("pos"),
        F.get("_v", 0).alias("f_count"),
        F.get("_v", 1).alias("f_price"),
        F.lit(False).alias("_covered"),
    )
    joined = positioned.join(days, ["series_id", "pos"], "left")
    return joined.withColumn("is_padded", F.col("_covered").isNull()).withColumn(
        "f_count", F.coalesce(F.col("f_count"), F.lit(0.0))
    ).withColumn("f_price", F.coalesce(F.col("f_price"), F.lit(0.0))).drop("_covered")


def add_scores(aligned: DataFrame, edge: int = EDGE_DAYS) -> DataFrame:
    """Observed channels (NULL residual read as 0), edge flag and the five metrics."""
    frame = aligned.withColumn(
        "y_count", F.coalesce(F.col("mean_count_r"), F.lit(0.0))
    ).withColumn("y_price", F.coalesce(F.col("mean_price_r"), F.lit(0.0)))
    frame = frame.withColumn(
        "is_edge", (F.col("pos") < edge) | (F.col("pos") >= F.col("n_days") - edge)
    )
    y = [F.col("y_count"), F.col("y_price")]
    p = [F.col("f_count"), F.col("f_price")]
    for name, fn in M.METRICS.items():
        frame = frame.withColumn(f"{name}_auto", fn(y, p))
    return frame


def model_errors(frame: DataFrame, model: str, pred: list, y=("y_count", "y_price")) -> DataFrame:
    """Add the five metrics of one model's predictions as ``<metric>_<model>``."""
    ys = [F.col(c) for c in y]
    for name, fn in M.METRICS.items():
        frame = frame.withColumn(f"{name}_{model}", fn(ys, pred))
    return frame


def ensemble_errors(frame: DataFrame, models: list[str]) -> DataFrame:
    """Each metric averaged over the listed models, skipping NULL scores."""
    for name in M.METRICS:
        frame = frame.withColumn(
            f"{name}_mean", M.mean_of_present([F.col(f"{name}_{m}") for m in models])
        )
    return frame


def ranked_rows(scored: DataFrame) -> DataFrame:
    """Scored rows that are neither padded nor on a series edge."""
    return scored.where(~F.col("is_padded") & ~F.col("is_edge"))


def daily_top(scored: DataFrame, k: int = 5, keys: tuple[str, ...] = SERIES_KEYS) -> DataFrame:
    """The k worst-reconstructed series of every day (by mse, ties by keys)."""
    w = Window.partitionBy("day").orderBy(
        F.col("mse_auto").desc(), *[F.col(c).asc_nulls_last() for c in keys]
    )
    return (
        ranked_rows(scored)
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("day", "rank", *keys, "mse_auto", "mae_auto")
    )


def series_summary(scored: DataFrame, top: DataFrame, keys: tuple[str, ...] = SERIES_KEYS) -> DataFrame:
    """Per top series: scored days, mean and max mse and the earliest worst day."""
    per = (
        ranked_rows(scored)
        .groupBy("series_id")
        .agg(
            F.count(F.lit(1)).alias("n_days"),
            F.avg("mse_auto").alias("mean_mse"),
            F.max_by("day", F.struct(F.col("mse_auto"), F.negative(F.unix_date("day")))).alias("worst_day"),
            F.max("mse_auto").alias("max_mse"),
        )
    )
    ids = top.select(F.col("rank").alias("series_id"), *keys)
    return ids.join(per, "series_id", "left").select(
        *keys,
        F.coalesce(F.col("n_days"), F.lit(0)).cast("bigint").alias("n_days"),
        "mean_mse",
        "max_mse",
        "worst_day",
    )


def score_quantiles(scored: DataFrame, probs=(0.5, 0.9, 0.99, 0.999), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of ``mse_auto`` without a full sort.

    Greenwald-Khanna summaries merged across tasks; the rank error is at most
    n / accuracy, and every returned value is one of the scores.
    """
    q = ranked_rows(scored).agg(
        F.percentile_approx("mse_auto", list(probs), accuracy).alias("v")
    )
    return q.select(
        F.inline(
            F.arrays_zip(
                F.array(*[F.lit(float(p)) for p in probs]).alias("q"), F.col("v").alias("value")
            )
        )
    )
