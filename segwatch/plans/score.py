"""From the loaded panel to residuals, windows, reconstructions and scores."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segwatch.operators import model as MD
from segwatch.operators import scoring as SC
from segwatch.operators import windows as WN
from segwatch.operators.preprocess import preprocess
from segwatch.settings import WINDOW_DAYS


def residual_rows(loaded: DataFrame) -> DataFrame:
    """Preprocessed series-days with their position in the series."""
    return WN.series_position(preprocess(loaded))


def scored_days(
    positioned: DataFrame, params: dict[str, np.ndarray], lag: int = WINDOW_DAYS
) -> DataFrame:
    """Every series-day with its reconstruction, flags and the five metrics."""
    windows = WN.sequence_windows(positioned, lag)
    recon = MD.reconstruct_windows(windows, params, lag=lag)
    return SC.add_scores(SC.align_reconstruction(positioned, recon, lag))


SCORE_COLUMNS = (
    "day", "y_count", "y_price", "f_count", "f_price", "is_padded", "is_edge",
    "mse_auto", "mde_auto", "mae_auto", "r2s_auto", "map_auto",
)


def window_errors(windows: DataFrame, params: dict[str, np.ndarray], *groups: str) -> DataFrame:
    """Per group: windows, mean absolute reconstruction error, and that of an all-zero reconstruction."""
    recon = MD.reconstruct_windows(windows, params, keep=("series_id", "start_pos"))
    both = windows.select("series_id", "start_pos", "x", *groups).join(recon, ["series_id", "start_pos"])
    x, y = F.flatten("x"), F.flatten("recon")
    errors = F.zip_with(x, y, lambda a, b: F.struct(F.abs(a - b).alias("gap"), F.abs(a).alias("size")))
    return both.select(*groups, F.posexplode(errors)).groupBy(*groups).agg(
        F.count_if(F.col("pos") == 0).alias("n_windows"), F.avg("col.gap").alias("mae"), F.avg("col.size").alias("zero_mae")
    )
