"""Ready-made jobs over a folder of raw tables.

Each job takes ``(spark, folder)``, where ``folder`` holds
``scoring_orders.parquet``, ``financial_risk.parquet`` and
``ae_weights.parquet``, and returns a DataFrame.  Jobs that store results
write them below the shared work folder (``spark.checkpoint.dir``) in a
fresh folder per run and return what they stored, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segwatch.functions.text import canon, day_start, day_text, signed_parts, to_day
from segwatch.functions.text import postal_region as region_of
from segwatch.operators import cells as C
from segwatch.operators import model as MD
from segwatch.operators import pairs as P
from segwatch.operators import reviews as R
from segwatch.operators import scoring as SC
from segwatch.operators import windows as WN
from segwatch.operators.dimensions import derive_dimensions, dimension_expressions
from segwatch.operators.feed import latest_versions
from segwatch.operators.panel import widen_cells
from segwatch.operators.preprocess import (
    channel_means as _channel_means,
    global_detrend as _global_detrend,
    positive_shift as _positive_shift,
    rolling_mean as _rolling_mean,
    seasonal_residuals as _seasonal_residuals,
    series_zscore as _series_zscore,
)
from segwatch.operators.series import coverage_histogram as histogram_of
from segwatch.operators.series import null_safe_on, series_order
from segwatch.plans.build import PanelBuild
from segwatch.plans.score import SCORE_COLUMNS, residual_rows, scored_days, window_errors
from segwatch.session import run_dir
from segwatch.settings import (
    DIMENSIONS,
    ENCODER_UNITS,
    EPOCHS,
    SERIES_KEYS,
    WINDOW_DAYS,
    period_days,
)
from segwatch.sources import sinks
from segwatch.sources.tables import (
    read_ae_weights,
    read_financial_risk,
    read_order_feed,
    read_risk_history,
    read_scoring_orders,
    table_path,
)
from segwatch.streaming import daily as ST

KEYS = list(SERIES_KEYS)


def _build(spark: SparkSession, folder: str, **kw) -> PanelBuild:
    return PanelBuild.from_folder(spark, folder, **kw)


# -- raw tables and scalar functions ---------------------------------------


def scan_facts(spark: SparkSession, folder: str) -> DataFrame:
    """The order table with its declared schema, exactly as stored."""
    return read_scoring_orders(spark, folder, verify=True)


def ingest_scoring_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Typed fact table: order columns, day, the ten dimensions and the joined risk, stored."""
    orders = read_scoring_orders(spark, folder, verify=True)
    risk = read_financial_risk(spark, folder, verify=True)
    facts = C.join_risk(derive_dimensions(orders), risk)
    cols = ["order_id", "recorded_date", "day", "total_price_ttc", "idnt_comp_fact", *DIMENSIONS, "risk"]
    out = facts.select(*cols)
    path = f"{run_dir(spark, 'ingest_scoring_orders')}/facts"
    out.hint("rebalance", "day").write.mode("errorifexists").partitionBy("day").parquet(path)
    return spark.read.schema(out.schema).parquet(path).select(*cols)


def derive_dimensions_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten dimensions of every order row."""
    orders = read_scoring_orders(spark, folder)
    return derive_dimensions(orders, keep=("order_id",)).drop("day")


def _value_counts(frame: DataFrame, col: str) -> DataFrame:
    return frame.groupBy(col).agg(F.count(F.lit(1)).alias("n_rows"))


def bank_code(spark: SparkSession, folder: str) -> DataFrame:
    """Bank code of every distinct account number, with its row count."""
    counts = _value_counts(read_scoring_orders(spark, folder), "iban")
    return counts.select("iban", dimension_expressions()["code_banque"].alias("code_banque"), "n_rows")


def postal_region(spark: SparkSession, folder: str) -> DataFrame:
    """Department of every distinct holder or delivery postcode, with its row count."""
    orders = read_scoring_orders(spark, folder)
    both = orders.select(
        F.explode(F.array("titulaire_zip_code", "zipcode")).alias("postcode")
    )
    counts = _value_counts(both, "postcode")
    return counts.select("postcode", region_of("postcode").alias("departement"), "n_rows")


def email_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Upper-cased domain of every distinct holder e-mail, with its row count."""
    counts = _value_counts(read_scoring_orders(spark, folder), "titulaire_email")
    return counts.select(
        "titulaire_email", dimension_expressions()["domaine_email"].alias("domaine_email"), "n_rows"
    )


def to_day_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every calendar day of the orders with its day-first text and midnight timestamp."""
    orders = read_scoring_orders(spark, folder)
    counts = orders.groupBy(to_day("recorded_date").alias("day")).agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.select("day", day_text("day").alias("day_text"), day_start("day").alias("day_start"), "n_rows")


CANONICAL_COLUMNS = (
    "concat_type_order",
    "end_sales_context_sales_ch",
    "logistics_delivery_mode",
    "device_brand_label",
)


def canonical_keys(spark: SparkSession, folder: str) -> DataFrame:
    """How raw categorical values collapse to their canonical spelling."""
    orders = read_scoring_orders(spark, folder)
    long = orders.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw"))
                    for c in CANONICAL_COLUMNS
                ]
            )
        )
    )
    counts = long.groupBy("column_name", "raw").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.select("column_name", "raw", canon("raw").alias("canonical"), "n_rows")


def signed_split(spark: SparkSession, folder: str) -> DataFrame:
    """Negative and non-negative parts of every risk amount."""
    risk = read_financial_risk(spark, folder)
    neg, pos = signed_parts("mtt_rk_12")
    return risk.select("idnt_comp_fact", "mtt_rk_12", neg.alias("risk_neg"), pos.alias("risk_pos"))


def join_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Every order row with the risk of each matching account row (or NULL)."""
    orders = read_scoring_orders(spark, folder)
    risk = read_financial_risk(spark, folder)
    return C.join_risk(orders, risk).select("order_id", "idnt_comp_fact", "total_price_ttc", "risk")


def date_range_filter(
    spark: SparkSession, folder: str, date_min: dt.date = dt.date(2025, 11, 24),
    date_max: dt.date = dt.date(2025, 11, 30),
) -> DataFrame:
    """Orders recorded on the calendar days of an inclusive range."""
    orders = read_scoring_orders(spark, folder)
    return orders.where(
        to_day("recorded_date").between(F.lit(date_min), F.lit(date_max))
    ).select("order_id", "recorded_date", "total_price_ttc", "idnt_comp_fact")


# -- pairs -------------------------------------------------------------------


def pair_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct combinations of each of the 45 dimension pairs."""
    b = _build(spark, folder)
    return b.pair_cardinality.select("col_1", "col_2", "cardinality")


def rank_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """The 45 pairs numbered by ascending cardinality."""
    return _build(spark, folder).pairs_frame.drop("kept")


def filter_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """The kept pairs (cardinality below the limit), in id order."""
    return _build(spark, folder).kept_frame


def retained_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Which dimensions take part in a kept pair."""
    return P.retained_dimensions(_build(spark, folder).kept_frame)


def discover_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pair table with ids and the kept flag; stores it with the retained dimensions."""
    b = _build(spark, folder)
    out = run_dir(spark, "discover_pairs")
    pairs = sinks.write_stage(b.pairs_frame.coalesce(1), f"{out}/pairs", unique=["pair_id"])
    sinks.write_stage(P.retained_dimensions(b.kept_frame).coalesce(1), f"{out}/dimensions")
    return pairs


def approx_pair_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """One-pass HyperLogLog estimate of every pair's cardinality."""
    facts = derive_dimensions(read_scoring_orders(spark, folder))
    return P.approx_pair_cardinality(facts)


# -- pair cells and statistics ---------------------------------------------


def pair_cells(spark: SparkSession, folder: str) -> DataFrame:
    """One row per risk-joined order row and kept pair."""
    return _build(spark, folder).cells


def pair_stats(spark: SparkSession, folder: str) -> DataFrame:
    """The 13 measures of every kept pair cell over all time."""
    return _build(spark, folder).stats


def pair_daily_stats(spark: SparkSession, folder: str) -> DataFrame:
    """The 13 measures of every kept pair cell and day."""
    return _build(spark, folder).daily_stats


def pair_active_days(spark: SparkSession, folder: str) -> DataFrame:
    """Active days of every kept pair cell."""
    return _build(spark, folder).active_days


def build_pair_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Store the daily and all-time pair statistics (one row per key) and return the daily table."""
    b = _build(spark, folder)
    out = run_dir(spark, "build_pair_statistics")
    daily = sinks.write_stage(b.daily_stats, f"{out}/pair_daily_stats", unique=list(C.CELL_DAY_KEY))
    partials = spark.read.parquet(_store_partials(b, out))
    b.use_partials(partials)
    sinks.write_stage(b.stats, f"{out}/pair_stats", unique=list(C.CELL_KEY))
    return daily


def _store_partials(b: PanelBuild, out: str) -> str:
    path = f"{out}/pair_day_partials"
    b.partials.write.mode("errorifexists").parquet(path)
    return path


# -- series, coverage, panel -----------------------------------------------


def series_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct combination of the six series dimensions."""
    return _build(spark, folder).catalog


def series_days(spark: SparkSession, folder: str) -> DataFrame:
    """Observed (day, series) combinations with their row counts."""
    return _build(spark, folder).observed.select("day", *KEYS, "n_rows")


def attach_active_days(spark: SparkSession, folder: str) -> DataFrame:
    """Each series' active-day count of each model pair cell."""
    return _build(spark, folder).attached


def series_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Usable pairs and period coverage of every series."""
    return _build(spark, folder).coverage


def coverage_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """100 equal-width bins of series coverage."""
    return histogram_of(_build(spark, folder).coverage)


def top_series(spark: SparkSession, folder: str) -> DataFrame:
    """The 200 best-covered series."""
    return _build(spark, folder).top


def select_series(spark: SparkSession, folder: str) -> DataFrame:
    """Observed series-days of the top series (null-safe keys), with n_pairs."""
    b = _build(spark, folder)
    top = b.top.select(*KEYS, "n_pairs")
    obs = b.observed
    joined = obs.join(top, null_safe_on(obs, top, SERIES_KEYS), "inner")
    return joined.select("day", *[obs[k] for k in KEYS], "n_rows", "n_pairs")


def densify_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """One row per top series and period day, with position and observed flag."""
    return _build(spark, folder).grid.select(*KEYS, "day", "pos", "observed")


def daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and price totals of every day, without the risk join."""
    return _build(spark, folder).totals


def join_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The day's totals attached to every top series-day."""
    b = _build(spark, folder)
    grid = b.grid.select(*KEYS, "day")
    in_period = b.totals.where(F.col("day").between(F.lit(b.start), F.lit(b.end)))
    side = in_period
    return grid.join(side, "day", "left").select(
        *KEYS, "day", "day_count", "day_price_sum", "day_price_avg", "day_price_min", "day_price_max"
    )


def widen_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily measures of every model pair cell of every top series-day."""
    b = _build(spark, folder)
    return b.widened_daily.select(
        *KEYS, "day", "pair_id", "matched", "count_tot", "price_sum", "price_max", "price_avg"
    )


def widen_overall(spark: SparkSession, folder: str) -> DataFrame:
    """All-time measures of every model pair cell of every series."""
    return _build(spark, folder).widened_overall


def daily_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each top series-day's pair measures as shares of the day's totals."""
    b = _build(spark, folder)
    return b.shares.select(*KEYS, "day", "pair_id", "fs", "fp", "fa", "fm")


def build_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Raw orders to the stored panel; pairs, statistics, coverage and totals are stored beside it."""
    b = _build(spark, folder)
    out = run_dir(spark, "build_panel")
    sinks.write_stage(b.pairs_frame.coalesce(1), f"{out}/pairs", unique=["pair_id"])
    b.use_partials(spark.read.parquet(_store_partials(b, out)))
    sinks.write_stage(b.daily_stats, f"{out}/pair_daily_stats")
    sinks.write_stage(b.stats, f"{out}/pair_stats")
    sinks.write_stage(b.coverage, f"{out}/series_coverage")
    sinks.write_stage(b.totals, f"{out}/daily_totals")
    panel = b.panel.select(*KEYS, "day", "pair_id", "fs", "fp")
    return sinks.write_stage(panel, f"{out}/panel", partition_by=None)


def load_series(
    spark: SparkSession, folder: str, date_min: dt.date | None = None, date_max: dt.date | None = None
) -> DataFrame:
    """Panel rows of the top series in an inclusive date range, with n_pairs."""
    b = _build(spark, folder)
    return b.load_series(date_min, date_max).select(*KEYS, "day", "pair_id", "fs", "fp", "n_pairs")


def panel_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Days, series, model pairs and rows of the loaded panel."""
    loaded = _build(spark, folder).load_series()
    return loaded.agg(
        F.count_distinct("day").alias("n_days"),
        F.count_distinct("series_id").alias("n_series"),
        F.count_distinct("pair_id").alias("n_model_pairs"),
        F.count(F.lit(1)).alias("n_rows"),
    )


# -- preprocessing ---------------------------------------------------------


def _means(b: PanelBuild) -> DataFrame:
    return _channel_means(_series_zscore(b.load_series())).repartition("series_id")


def series_zscore(spark: SparkSession, folder: str) -> DataFrame:
    """Shares standardised per series and model pair."""
    b = _build(spark, folder)
    z = _series_zscore(b.load_series())
    return z.select(*KEYS, "day", "pair_id", "fs_n", "fp_n")


def channel_means(spark: SparkSession, folder: str) -> DataFrame:
    """Count and price channels, raw and standardised, per series-day."""
    b = _build(spark, folder)
    return b.with_keys(_means(b)).select(
        *KEYS, "day", "n_pairs", "mean_count", "mean_price", "mean_count_n", "mean_price_n"
    )


def rolling_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing 15-day mean of the standardised channels."""
    b = _build(spark, folder)
    return b.with_keys(_rolling_mean(_means(b))).select(*KEYS, "day", "mean_count_ma", "mean_price_ma")


def global_detrend(spark: SparkSession, folder: str) -> DataFrame:
    """Standardised channels minus the day's cross-series mean."""
    b = _build(spark, folder)
    return b.with_keys(_global_detrend(_means(b))).select(*KEYS, "day", "mean_count_t", "mean_price_t")


def positive_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Standardised channels shifted to be at least 1."""
    b = _build(spark, folder)
    return b.with_keys(_positive_shift(_means(b))).select(*KEYS, "day", "mean_count_s", "mean_price_s")


def seasonal_residual(spark: SparkSession, folder: str) -> DataFrame:
    """Residuals after removing a centred 7-day trend and a weekly pattern."""
    b = _build(spark, folder)
    m = _seasonal_residuals(
        _means(b), [("mean_count_n", "mean_count_r"), ("mean_price_n", "mean_price_r")]
    )
    return b.with_keys(m).select(*KEYS, "day", "mean_count_r", "mean_price_r")


PREPROCESS_COLUMNS = (
    "day", "mean_count", "mean_price", "mean_count_n", "mean_price_n", "mean_count_ma",
    "mean_price_ma", "mean_count_t", "mean_price_t", "mean_count_r", "mean_price_r", "complete",
)


def preprocess_series(spark: SparkSession, folder: str) -> DataFrame:
    """All preprocessing columns of every top series-day."""
    b = _build(spark, folder)
    return b.with_keys(residual_rows(b.load_series())).select(*KEYS, *PREPROCESS_COLUMNS)


def series_position(spark: SparkSession, folder: str) -> DataFrame:
    """0-based position of each day in its series, and the series length."""
    b = _build(spark, folder)
    return b.with_keys(residual_rows(b.load_series())).select(*KEYS, "day", "pos", "n_days")


def order_series(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical order of the preprocessed rows: keys (NULL last), then day.

    The sequence number is the series' offset plus the day's position, where
    the offsets come from a running sum over the k series; no global sort of
    the rows is needed.
    """
    b = _build(spark, folder)
    rows = residual_rows(b.load_series())
    sizes = rows.groupBy("series_id").agg(F.count(F.lit(1)).alias("_n"))
    keyed = b.with_keys(sizes)
    w = Window.orderBy(*series_order(SERIES_KEYS)).rowsBetween(Window.unboundedPreceding, -1)
    offsets = keyed.select("series_id", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    out = rows.join(offsets, "series_id")
    return b.with_keys(out).select(*KEYS, "day", (F.col("_off") + F.col("pos") + 1).cast("bigint").alias("seq"))


def top_residual_segment_days(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The n segment-days with the largest mean squared residual, without a model."""
    b = _build(spark, folder)
    rows = residual_rows(b.load_series()).where("complete")
    scored = rows.withColumn(
        "score", (F.col("mean_count_r") ** 2 + F.col("mean_price_r") ** 2) / 2.0
    )
    keyed = b.with_keys(scored)
    return keyed.orderBy(F.col("score").desc(), *series_order(SERIES_KEYS), F.col("day")).limit(n).select(
        *KEYS, "day", "score"
    )


# -- windows and model -------------------------------------------------------


def _positioned(b: PanelBuild, date_min=None, date_max=None) -> DataFrame:
    return residual_rows(b.load_series(date_min, date_max))


def sequence_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Non-overlapping 5-day residual windows of every top series."""
    b = _build(spark, folder)
    w = WN.sequence_windows(_positioned(b))
    return b.with_keys(w).select(*KEYS, "start_pos", "start_day", "x")


def next_step_targets(spark: SparkSession, folder: str) -> DataFrame:
    """The day after each window and its residuals."""
    b = _build(spark, folder)
    t = WN.next_step_targets(_positioned(b))
    return b.with_keys(t).select(*KEYS, "start_pos", "target_day", "y")


def _saved_params(spark: SparkSession, folder: str):
    return MD.load_params(read_ae_weights(spark, folder))


def reconstruct_windows(spark: SparkSession, folder: str) -> DataFrame:
    """The saved autoencoder's reconstruction of every window."""
    b = _build(spark, folder)
    recon = MD.reconstruct_windows(WN.sequence_windows(_positioned(b)), _saved_params(spark, folder))
    return b.with_keys(recon).select(*KEYS, "start_pos", "recon")


def align_reconstruction(spark: SparkSession, folder: str) -> DataFrame:
    """Reconstructions put back on their own days, uncovered days zero-filled."""
    b = _build(spark, folder)
    pos = _positioned(b)
    recon = MD.reconstruct_windows(WN.sequence_windows(pos), _saved_params(spark, folder))
    aligned = SC.align_reconstruction(pos, recon)
    return b.with_keys(aligned).select(*KEYS, "day", "f_count", "f_price", "is_padded")


def scored_frame(
    spark: SparkSession, folder: str, params=None, date_min=None, date_max=None, build: PanelBuild | None = None
) -> DataFrame:
    """Every top series-day of a range scored with a model (the saved one by default).

    Several ranges of one folder can share a ``build``, which reads the orders once.
    """
    b = build or _build(spark, folder)
    params = params if params is not None else _saved_params(spark, folder)
    scored = scored_days(_positioned(b, date_min, date_max), params)
    return b.with_keys(scored).select(*KEYS, *SCORE_COLUMNS)


def _metric_job(metric: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return scored_frame(spark, folder).select(*KEYS, "day", metric)

    job.__name__ = f"row_{metric}"
    job.__doc__ = f"``{metric}`` of every scored series-day."
    return job


row_mse = _metric_job("mse_auto")
row_median_ae = _metric_job("mde_auto")
row_mae = _metric_job("mae_auto")
row_r2 = _metric_job("r2s_auto")
row_mape = _metric_job("map_auto")


def score_segment_days(
    spark: SparkSession, folder: str, date_min: dt.date | None = None, date_max: dt.date | None = None
) -> DataFrame:
    """Score every top series-day with the saved model and store the results table."""
    scored = scored_frame(spark, folder, date_min=date_min, date_max=date_max)
    out = run_dir(spark, "score_segment_days")
    stored = sinks.write_stage(scored, f"{out}/scores", unique=["day", *KEYS])
    sinks.write_results_table(stored, f"{out}/results")
    return stored


def daily_top_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """The five worst-reconstructed top series of every day."""
    return SC.daily_top(scored_frame(spark, folder))


def series_anomaly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per top series: scored days, mean and max mse and the worst day."""
    b = _build(spark, folder)
    scored = scored_days(_positioned(b), _saved_params(spark, folder))
    return SC.series_summary(scored, b.top)


def approx_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of the anomaly score."""
    return SC.score_quantiles(scored_frame(spark, folder))


def write_results_table(spark: SparkSession, folder: str) -> DataFrame:
    """Scored series-days written to the results table and read back."""
    scored = scored_frame(spark, folder)
    return sinks.write_results_table(scored, f"{run_dir(spark, 'write_results_table')}/results")


CSV_COLUMNS = T.StructType(
    [T.StructField(k, T.StringType()) for k in KEYS]
    + [T.StructField("day", T.DateType())]
    + [T.StructField(m, T.DoubleType()) for m in sinks.RESULT_METRICS]
)


def write_results_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Scored series-days exported as ';'-separated text and read back."""
    scored = scored_frame(spark, folder).select(*CSV_COLUMNS.fieldNames())
    path = f"{run_dir(spark, 'write_results_csv')}/scores_csv"
    sinks.write_csv(scored, path)
    return sinks.read_csv(spark, path, CSV_COLUMNS)


def model_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Save the model with its settings, reload it and compare every tensor."""
    given = read_ae_weights(spark, folder)
    path = f"{run_dir(spark, 'model_roundtrip')}/model"
    sinks.save_model(spark, MD.load_params(given), path, WINDOW_DAYS)
    back = sinks.stored_weights(spark, path).select("tensor", "shape", F.col("values").alias("back"))
    gaps = F.zip_with("back", "values", lambda a, b: F.abs(a.cast("double") - b))
    return back.join(given.select("tensor", "values"), "tensor").select(
        "tensor", "shape", F.size("back").cast("bigint").alias("n_values"), F.coalesce(F.array_max(gaps), F.lit(0.0)).alias("max_abs_diff")
    )


def fit_sequence_model(
    spark: SparkSession, folder: str, epochs: int = EPOCHS, units: int = ENCODER_UNITS, seed: int = 0
) -> DataFrame:
    """Train the autoencoder on all residual windows and return its weights table."""
    windows = WN.sequence_windows(_positioned(_build(spark, folder)))
    params, _ = MD.fit_sequence_model(windows, units=units, epochs=epochs, seed=seed)
    return MD.weights_frame(spark, params)


def train_autoencoder(
    spark: SparkSession, folder: str, epochs: int = EPOCHS, units: int = ENCODER_UNITS, seed: int = 0
) -> DataFrame:
    """Train, save the model, score every series-day in sample and export the scores as text."""
    b = _build(spark, folder)
    rows = _positioned(b).checkpoint()  # trained on, then scored
    params, _ = MD.fit_sequence_model(WN.sequence_windows(rows), units=units, epochs=epochs, seed=seed)
    out = run_dir(spark, "train_autoencoder")
    sinks.save_model(spark, params, f"{out}/model", WINDOW_DAYS)
    saved, _ = sinks.load_model(spark, f"{out}/model")
    scored = b.with_keys(scored_days(rows, saved)).select(*KEYS, "day", *sinks.RESULT_METRICS)
    stored = sinks.write_stage(scored, f"{out}/scores", unique=["day", *KEYS])
    sinks.write_csv(stored, f"{out}/scores_csv")
    return stored


def validate_autoencoder(
    spark: SparkSession, folder: str, first_held_out: int = 290, epochs: int = EPOCHS, units: int = ENCODER_UNITS,
    seed: int = 0,
) -> DataFrame:
    """Error of a model trained on the earlier windows only, on those and on the later ones."""
    windows = WN.sequence_windows(_positioned(_build(spark, folder))).checkpoint()
    early = F.col("start_pos") < first_held_out
    params, _ = MD.fit_sequence_model(windows.where(early), units=units, epochs=epochs, seed=seed)
    return window_errors(windows.withColumn("part", F.when(early, "train").otherwise("holdout")), params, "part")


# -- data checks ---------------------------------------------------------------


def unique_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Order numbers on two or more rows, with the number of distinct row versions.

    Only order ids are shuffled for every row; full rows are compared only
    for the repeated ids (adaptive execution broadcasts that set when small).
    """
    orders = read_scoring_orders(spark, folder)
    repeated = orders.groupBy("order_id").agg(F.count(F.lit(1)).alias("n_rows")).where("n_rows > 1")
    rows = orders.join(repeated.select("order_id"), "order_id", "left_semi")
    versions = rows.groupBy(*orders.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_id = versions.groupBy("order_id").agg(F.count(F.lit(1)).alias("n_versions"))
    return repeated.join(per_id, "order_id").select(
        "order_id", F.col("n_rows").cast("bigint"), F.col("n_versions").cast("bigint")
    )


def risk_key_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts with several risk rows, their distinct amounts and their order rows."""
    risk = read_financial_risk(spark, folder)
    orders = read_scoring_orders(spark, folder)
    dup = risk.groupBy("idnt_comp_fact").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("mtt_rk_12").alias("n_amounts")
    ).where("n_rows > 1")
    # counted before the join, so that one hot account is one row there
    hits = orders.groupBy("idnt_comp_fact").agg(F.count(F.lit(1)).alias("n_orders"))
    return dup.join(hits, "idnt_comp_fact", "left").select(
        "idnt_comp_fact",
        F.col("n_rows").cast("bigint"),
        F.col("n_amounts").cast("bigint"),
        F.coalesce(F.col("n_orders"), F.lit(0)).cast("bigint").alias("n_orders"),
    )


# -- streaming -----------------------------------------------------------------


def stream_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Run the day-totals stream over the order files to completion and return its table."""
    out = run_dir(spark, "stream_daily_totals")
    ST.stream_daily_totals(spark, table_path(folder, "scoring_orders"), f"{out}/table", f"{out}/checkpoint")
    return ST.read_daily_totals(spark, f"{out}/table")


def stream_daily_pair_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily pair-statistics stream to completion and return its table."""
    b = _build(spark, folder)
    out = run_dir(spark, "stream_daily_pair_stats")
    ST.stream_daily_pair_stats(
        spark, table_path(folder, "scoring_orders"), read_financial_risk(spark, folder),
        b.kept, f"{out}/table", f"{out}/checkpoint",
    )
    return ST.read_daily_pair_stats(spark, f"{out}/table")


def stream_changed_days(spark: SparkSession, folder: str) -> DataFrame:
    """Run the order feed as a stream and list which recorded days each day of arrival changed."""
    out = run_dir(spark, "stream_changed_days")
    ST.stream_changed_days(spark, table_path(folder, "order_feed"), f"{out}/table", f"{out}/checkpoint")
    return ST.read_changed_days(spark, f"{out}/table")


def stream_series_days(spark: SparkSession, folder: str) -> DataFrame:
    """Run the observed series-days stream to completion and return its table."""
    out = run_dir(spark, "stream_series_days")
    ST.stream_series_days(spark, table_path(folder, "scoring_orders"), f"{out}/table", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/table").select("day", *KEYS)


def risk_in_force(spark: SparkSession, folder: str) -> DataFrame:
    """Every order with the risk amount in force for its account on its day."""
    return R.risk_in_force(read_scoring_orders(spark, folder), read_risk_history(spark, folder))


def scores_by_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Anomaly scores of every day rolled up to each single dimension value."""
    return R.scores_by_dimension(scored_frame(spark, folder), KEYS)


def anomaly_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Daily alerts of one segment on consecutive days, joined into episodes."""
    return R.anomaly_episodes(daily_top_anomalies(spark, folder), KEYS)


def ingest_order_feed(spark: SparkSession, folder: str) -> DataFrame:
    """One current record per order of the feed; orders with conflicting last versions go to quarantine."""
    feed = read_order_feed(spark, folder, verify=True)
    latest = latest_versions(feed)
    out = run_dir(spark, "ingest_order_feed")
    latest = sinks.write_stage(latest, f"{out}/latest")
    disputed = latest.where("n_latest > 1").select("order_id")
    sinks.write_stage(feed.join(disputed, "order_id", "left_semi").select(*feed.columns), f"{out}/quarantine")
    return sinks.write_stage(latest.where("n_latest = 1").drop("n_latest"), f"{out}/orders")


def pair_share_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    """How far each pair cell of every flagged segment-day lies from the segment's own history."""
    b = _build(spark, folder)
    loaded = b.load_series().checkpoint()  # scored, and explained
    flagged = SC.daily_top(b.with_keys(scored_days(residual_rows(loaded), _saved_params(spark, folder))))
    ids = b.top.select(F.col("rank").alias("series_id"), *KEYS)
    named = flagged.join(ids, null_safe_on(flagged, ids, SERIES_KEYS)).select("series_id", "day")
    return R.pair_moves(_series_zscore(loaded), named, b.pairs_frame)


def flagged_cell_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The orders behind the pair cell that moved most on each flagged segment-day."""
    return R.cell_orders(derive_dimensions(read_scoring_orders(spark, folder)), pair_share_drilldown(spark, folder))


def build_feature_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Store all 13 measures of every segment's pair cells, per day and over all time; returns the daily table."""
    b = _build(spark, folder)
    out = run_dir(spark, "build_feature_tables")
    sinks.write_stage(widen_cells(b.catalog, b.stats, b.model_pairs, C.MEASURES, KEYS, by_day=False), f"{out}/overall")
    daily = widen_cells(b.grid, b.daily_stats, b.model_pairs, C.MEASURES, [*KEYS, "day"], by_day=True)
    return sinks.write_stage(daily, f"{out}/daily")


def score_chosen_period(
    spark: SparkSession, folder: str, date_min: dt.date = dt.date(2025, 6, 1), date_max: dt.date | None = dt.date(2026, 1, 31)
) -> DataFrame:
    """Score every top series on the days of any period, up to today if ``date_max`` is None."""
    b = _build(spark, folder).over(date_min, date_max or dt.date.today())
    scored = b.with_keys(scored_days(_positioned(b), _saved_params(spark, folder))).select(*KEYS, *SCORE_COLUMNS)
    out = run_dir(spark, "score_chosen_period")
    stored = sinks.write_stage(scored, f"{out}/scores")
    sinks.write_results_table(stored, f"{out}/results")
    return stored
