"""Jobs for further anomaly models, and for judging one model against another.

Each takes ``(spark, folder)`` like those of :mod:`segwatch.plans.jobs`.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segwatch.operators import cells as C
from segwatch.operators import forecasts as FC
from segwatch.operators import model as MD
from segwatch.operators import windows as WN
from segwatch.operators.dimensions import derive_dimensions
from segwatch.operators.panel import pairs_side_by_side, widen_cells
from segwatch.operators.preprocess import series_zscore
from segwatch.operators.reviews import with_risk_in_force
from segwatch.operators.scoring import ensemble_errors, ranked_rows
from segwatch.plans.build import PanelBuild
from segwatch.plans.score import residual_rows, scored_days
from segwatch.session import run_dir, work_dir
from segwatch.settings import ENCODER_UNITS, EPOCHS, SERIES_KEYS
from segwatch.sources import sinks
from segwatch.sources.tables import read_ae_weights, read_risk_history, read_scoring_orders

KEYS = list(SERIES_KEYS)
ERRORS = ("mse", "mde", "mae", "r2s", "map")
PRICE_MEASURES = ("price_sum", "price_min", "price_max", "price_avg", "price_std", "price_rsd")


def score_by_smoothing(spark: SparkSession, folder: str) -> DataFrame:
    """Every segment-day's distance from a one-day-ahead exponential-smoothing forecast."""
    b = PanelBuild.from_folder(spark, folder)
    scored = FC.smoothing_scores(residual_rows(b.load_series()))
    return b.with_keys(scored).select(*KEYS, "day", "mean_count_f_expsm", "mean_price_f_expsm", *[f"{e}_expsm" for e in ERRORS])


def store_coefficients(spark: SparkSession, coefficients: np.ndarray | None, path: str) -> None:
    """Store an autoregression as one row per input and predicted channel."""
    names = ["constant", *[f"{c}, {k} days before" for k in range(1, FC.LAG_DAYS + 1) for c in WN.RESIDUALS]]
    rows = [] if coefficients is None else [
        (name, channel, float(b)) for name, line in zip(names, coefficients) for channel, b in zip(WN.RESIDUALS, line)
    ]
    spark.createDataFrame(rows, "input string, channel string, coefficient double").coalesce(1).write.parquet(path)


def score_by_autoregression(spark: SparkSession, folder: str) -> DataFrame:
    """Segment-days scored by one linear model of both channels on the five days before."""
    b = PanelBuild.from_folder(spark, folder)
    work_dir(spark)
    rows = FC.with_inputs(residual_rows(b.load_series())).checkpoint()  # fitted, then scored
    coefficients = FC.fit_autoregression(rows)
    store_coefficients(spark, coefficients, f"{run_dir(spark, 'score_by_autoregression')}/coefficients")
    scored = b.with_keys(FC.autoregression_scores(rows, coefficients))
    return scored.select(*KEYS, "day", "mean_count_f_var", "mean_price_f_var", *[f"{e}_var" for e in ERRORS])


def write_wide_results(spark: SparkSession, folder: str) -> DataFrame:
    """One stored row per segment-day with the shares of all pairs, both channels, and three models' forecasts and errors.

    ``*_mean`` averages an error over the models that scored the day.  The
    columns follow the pairs in use.  NULL segment keys are stored as ''.
    """
    b = PanelBuild.from_folder(spark, folder)
    out = run_dir(spark, "wide_results")
    panel = sinks.write_stage(b.load_series(), f"{out}/panel")
    rows = sinks.write_stage(residual_rows(panel), f"{out}/channels")
    shares = pairs_side_by_side(series_zscore(panel), [p[0] for p in b.model_pairs], ("fs", "fp", "fs_n", "fp_n"))
    channels = [f"mean_{c}{stage}" for stage in ("", "_n", "_t", "_r") for c in ("count", "price")]
    told = [F.col("f_count").alias("mean_count_r_f_ae"), F.col("f_price").alias("mean_price_r_f_ae")]
    frame = scored_days(rows, MD.load_params(read_ae_weights(spark, folder))).select(
        "series_id", "day", *channels, *told, *[f"{e}_auto" for e in ERRORS]
    )
    lagged = FC.with_inputs(rows)
    for model, scored in (
        ("expsm", FC.smoothing_scores(rows)), ("var", FC.autoregression_scores(lagged, FC.fit_autoregression(lagged)))
    ):
        own = [f"mean_count_f_{model}", f"mean_price_f_{model}", *[f"{e}_{model}" for e in ERRORS]]
        frame = frame.join(scored.select("series_id", "day", *own), ["series_id", "day"])
    frame = b.with_keys(ensemble_errors(shares.join(frame, ["series_id", "day"]), ["auto", "expsm", "var"]))
    keys = [F.coalesce(k, F.lit("")).alias(k) for k in KEYS]
    values = [c for c in frame.columns if c not in ("series_id", "day", *KEYS)]
    stored = frame.select(F.col("day").cast("timestamp_ntz").alias("recorded_date"), *keys, *values)
    return sinks.write_stage(stored, f"{out}/results", unique=["recorded_date", *KEYS])


def planted_bursts(panel: DataFrame, strength: int) -> DataFrame:
    """The panel with one burst per series: on one day all its shares rise by ``strength`` deviations of their own."""
    spread = panel.groupBy("series_id", "pair_id").agg(F.stddev_samp("fs").alias("_fs"), F.stddev_samp("fp").alias("_fp"))
    hit = F.col("pos") == burst_position(F.col("series_id"))
    rise = {c: F.when(hit, F.col(c) + strength * F.coalesce(f"_{c}", F.lit(0.0))).otherwise(F.col(c)) for c in ("fs", "fp")}
    return panel.join(spread, ["series_id", "pair_id"]).withColumns(rise).drop("_fs", "_fp")


def burst_position(rank: Column) -> Column:
    """Day of a series' burst, counted from the start of the panel; spread over its inner days."""
    return 20 + (37 * rank) % 320


def backtest_detectors(spark: SparkSession, folder: str, strengths: tuple[int, ...] = (1, 2, 4)) -> DataFrame:
    """How many planted bursts of known size each model ranks among the five worst segments of their day."""
    b = PanelBuild.from_folder(spark, folder)
    params = MD.load_params(read_ae_weights(spark, folder))
    work_dir(spark)
    loaded = b.load_series().checkpoint()
    parts = []
    for strength in strengths:
        rows = residual_rows(planted_bursts(loaded, strength)).checkpoint()  # each model reads them
        lagged = FC.with_inputs(rows).checkpoint()
        residual = F.when(F.col("complete"), (F.col("mean_count_r") ** 2 + F.col("mean_price_r") ** 2) / 2)
        errors = {
            "auto": scored_days(rows, params).withColumn("error", F.col("mse_auto")),
            "residual": rows.withColumn("error", residual),
            "expsm": FC.smoothing_scores(rows).withColumn("error", F.col("mse_expsm")),
            "var": FC.autoregression_scores(lagged, FC.fit_autoregression(lagged)).withColumn("error", F.col("mse_var")),
        }
        for model, scored in errors.items():
            day = F.date_diff("day", F.lit(b.start))
            named = (F.lit(model).alias("model"), F.lit(strength).alias("strength"))
            parts.append(scored.select(*named, F.col("series_id").cast("int"), "day", day.alias("pos"), "error"))
    all_errors = parts[0]
    for part in parts[1:]:
        all_errors = all_errors.unionByName(part)
    worst = Window.partitionBy("model", "strength", "day").orderBy(F.col("error").desc_nulls_last())
    ranked = all_errors.withColumn("place", F.rank().over(worst)).where(F.col("pos") == burst_position(F.col("series_id")))
    found = F.count_if((F.col("place") <= 5) & F.col("error").isNotNull())
    return ranked.groupBy("model", "strength").agg(F.count("*").alias("n_planted"), found.alias("n_found"))


def compare_scores_with_risk(spark: SparkSession, folder: str) -> DataFrame:
    """The financial risk of the orders behind every scored segment-day, beside its anomaly score."""
    b = PanelBuild.from_folder(spark, folder)
    scored = ranked_rows(scored_days(residual_rows(b.load_series()), MD.load_params(read_ae_weights(spark, folder))))
    work_dir(spark)
    scored = b.with_keys(scored.select("series_id", "day", "mse_auto")).checkpoint()
    facts = with_risk_in_force(derive_dimensions(read_scoring_orders(spark, folder)), read_risk_history(spark, folder))
    cells = C.pair_daily_stats(C.pair_day_partials(facts, b.model_pairs))
    return risk_beside_scores(scored, cells, b.model_pairs)


def risk_beside_scores(scored: DataFrame, cells: DataFrame, pairs: list[tuple[int, str, str]]) -> DataFrame:
    """Mean risk of each segment-day over its pair cells that have one, each cell counting once."""
    measures = ("frisk_tot_avg", "frisk_avg_neg")
    wide = widen_cells(scored, cells, pairs, measures, ["series_id", *KEYS, "day"], by_day=True)
    present = F.col("matched") & F.col("frisk_tot_avg").isNotNull()
    risk = wide.where(present).groupBy("series_id", "day").agg(
        F.count("*").cast("int").alias("n_cells"), *[F.avg(m).alias(m) for m in measures]
    )
    return scored.join(risk, ["series_id", "day"], "left").select(
        *KEYS, "day", "mse_auto", F.coalesce("n_cells", F.lit(0)).alias("n_cells"), *measures
    )


def risk_examples(cells: DataFrame, pairs: list[tuple[int, str, str]]) -> DataFrame:
    """One row per segment-day: its mean ``risk``, and the order and price measures of all its pair cells.

    Prices span many powers of ten, so their inverse hyperbolic sine is taken.
    """
    names = ("count_tot", *PRICE_MEASURES)
    inputs = [
        F.coalesce(F.asinh(F.sum(F.when(F.col("pair_id") == p, F.col(m).cast("double")))), F.lit(0.0)).alias(f"{m}_{p}")
        for p, _, _ in pairs for m in names
    ]
    risk = F.avg(F.when(F.col("matched"), F.col("frisk_tot_avg")))
    return cells.groupBy("series_id", "day").agg(risk.alias("risk"), *inputs)


def train_risk_detector(spark: SparkSession, folder: str, first_held_out: dt.date = dt.date(2025, 10, 18)) -> DataFrame:
    """Predict the financial risk of every segment-day from its order and price measures.

    A linear regression over the days before ``first_held_out``.  The model and
    its error on both parts are stored.
    """
    b = PanelBuild.from_folder(spark, folder)
    measures = ("count_tot", *PRICE_MEASURES, "frisk_tot_avg")
    cells = widen_cells(b.grid, b.daily_stats, b.model_pairs, measures, ["series_id", *KEYS, "day"], by_day=True)
    rows = risk_examples(cells, b.model_pairs)
    inputs = [c for c in rows.columns if c not in ("series_id", "day", "risk")]
    part = F.when(F.col("day") < F.lit(first_held_out), "train").otherwise("holdout")
    work_dir(spark)
    whole = b.grid.select("series_id", "day").join(rows, ["series_id", "day"], "left").fillna(0.0, inputs)
    examples = VectorAssembler(inputCols=inputs, outputCol="inputs").transform(whole.withColumn("part", part))
    examples = examples.select("series_id", "day", "part", "risk", "inputs").checkpoint()
    out = run_dir(spark, "train_risk_detector")
    known = examples.where("part = 'train' AND risk IS NOT NULL")
    if known.isEmpty():
        predicted = examples.withColumn("predicted_risk", F.lit(0.0))
    else:
        fitted = LinearRegression(featuresCol="inputs", labelCol="risk", predictionCol="predicted_risk", regParam=1e-3).fit(known)
        fitted.write().save(f"{out}/model")
        predicted = fitted.transform(examples)
    stored = sinks.write_stage(b.with_keys(predicted).select(*KEYS, "day", "part", "risk", "predicted_risk"), f"{out}/predictions")
    error = F.avg((F.col("predicted_risk") - F.col("risk")) ** 2).alias("mse")
    sinks.write_stage(stored.groupBy("part").agg(error, F.var_pop("risk").alias("mse_of_mean")), f"{out}/errors")
    return stored


def resume_training(
    spark: SparkSession, folder: str, epochs: int = EPOCHS, stop_after: int = EPOCHS // 2, units: int = ENCODER_UNITS, seed: int = 0
) -> DataFrame:
    """Train the autoencoder in two runs; the second one goes on from what the first one stored.

    A run prepares the windows from the orders only if none are stored yet.
    """
    progress = f"{run_dir(spark, 'resume_training')}/progress"
    for stop in (stop_after, None):
        windows = MD.stored_windows(spark, progress)
        if windows is None:
            windows = WN.sequence_windows(residual_rows(PanelBuild.from_folder(spark, folder).load_series()))
        params, _ = MD.fit_sequence_model(
            windows, units=units, epochs=epochs, seed=seed, progress=progress, stop_after=stop
        )
    return MD.weights_frame(spark, params)
