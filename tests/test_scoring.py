"""Model-based queries against a brute-force pandas/NumPy recomputation on the small tables."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from segwatch.operators import lstm
from segwatch.operators import model as MD
from segwatch.plans import jobs
from segwatch.plans.score import window_errors
from segwatch.sources.tables import read_ae_weights

KEYS = list(jobs.KEYS)


def _key(df):
    return df[KEYS].apply(lambda r: repr(tuple(None if pd.isna(v) else v for v in r)), axis=1)


@pytest.fixture(scope="module")
def expected(spark, small_dir):
    """Scores recomputed series by series from the preprocessed residuals."""
    params = MD.load_params(read_ae_weights(spark, small_dir))
    pre = jobs.preprocess_series(spark, small_dir).toPandas()
    pre["series"] = _key(pre)
    out = []
    for _, g in pre.sort_values("day").groupby("series", sort=False):
        g = g.reset_index(drop=True)
        y = np.stack([g["mean_count_r"].fillna(0).to_numpy(), g["mean_price_r"].fillna(0).to_numpy()], axis=1)
        n = len(g)
        f = np.zeros_like(y)
        padded = np.ones(n, dtype=bool)
        starts = list(range(0, n, 5))
        starts = [s for s in starts if s + 5 < n]
        if starts:
            rec = lstm.reconstruct(params, np.stack([y[s:s + 5] for s in starts]))
            for i, s in enumerate(starts):
                f[s:s + 5] = rec[i]
                padded[s:s + 5] = False
        e = y - f
        ybar = y.mean(axis=1, keepdims=True)
        sse = (e ** 2).sum(axis=1)
        sst = ((y - ybar) ** 2).sum(axis=1)
        r2 = np.where(sst != 0, 1 - sse / np.where(sst == 0, 1, sst), np.where(sse == 0, 1.0, 0.0))
        frame = g[KEYS + ["day", "series"]].copy()
        frame["mse_auto"] = (e ** 2).mean(axis=1)
        frame["mae_auto"] = np.abs(e).mean(axis=1)
        frame["mde_auto"] = np.median(np.abs(e), axis=1)
        frame["r2s_auto"] = r2
        frame["map_auto"] = (np.abs(e) / np.maximum(np.abs(y), 2.220446049250313e-16)).mean(axis=1)
        frame["is_padded"] = padded
        frame["is_edge"] = (np.arange(n) < 3) | (np.arange(n) >= n - 3)
        out.append(frame)
    return pd.concat(out, ignore_index=True)


def test_scores_match_brute_force(spark, small_dir, expected):
    got = jobs.scored_frame(spark, small_dir).toPandas()
    got["series"] = _key(got)
    both = got.merge(expected, on=["series", "day"], suffixes=("", "_x"))
    assert len(both) == len(expected) == len(got)
    for m in ("mse_auto", "mae_auto", "mde_auto", "r2s_auto", "map_auto"):
        assert np.allclose(both[m], both[f"{m}_x"], rtol=1e-7, atol=1e-9), m
    assert (both["is_padded"] == both["is_padded_x"]).all()
    assert (both["is_edge"] == both["is_edge_x"]).all()


def _ranked(expected):
    return expected[~expected["is_padded"] & ~expected["is_edge"]]


def test_daily_top_matches_brute_force(spark, small_dir, expected):
    got = jobs.daily_top_anomalies(spark, small_dir).toPandas()
    r = _ranked(expected).copy()
    r = r.sort_values(["day", "mse_auto"], ascending=[True, False], kind="mergesort")
    want = r.groupby("day").head(5)
    assert len(got) == len(want)
    g = got.sort_values(["day", "rank"])
    assert np.allclose(g["mse_auto"].to_numpy(), want["mse_auto"].to_numpy(), rtol=1e-9)
    assert set(g["rank"]) <= {1, 2, 3, 4, 5}


def test_series_summary_matches_brute_force(spark, small_dir, expected):
    got = jobs.series_anomaly_summary(spark, small_dir).toPandas()
    got["series"] = _key(got)
    r = _ranked(expected)
    assert len(got) == expected["series"].nunique()
    for s, g in r.groupby("series"):
        row = got[got["series"] == s].iloc[0]
        assert row["n_days"] == len(g)
        assert row["mean_mse"] == pytest.approx(g["mse_auto"].mean(), rel=1e-9)
        assert row["max_mse"] == pytest.approx(g["mse_auto"].max(), rel=1e-12)
        assert row["worst_day"] == g.loc[g["mse_auto"] == g["mse_auto"].max(), "day"].min()


def test_quantiles_are_scores_of_the_right_rank(spark, small_dir, expected):
    got = jobs.approx_score_quantiles(spark, small_dir).toPandas().sort_values("q")
    scores = np.sort(_ranked(expected)["mse_auto"].to_numpy())
    n = len(scores)
    prev = -math.inf
    for q, v in zip(got["q"], got["value"]):
        ranks = np.nonzero(np.isclose(scores, v, rtol=1e-12, atol=0))[0] + 1
        target = math.ceil(q * n)
        assert len(ranks) and min(abs(ranks - target)) <= 0.001 * n + 1
        assert v >= prev
        prev = v


def test_training_beats_the_zero_reconstruction(spark, small_dir):
    weights = jobs.fit_sequence_model(spark, small_dir, epochs=2, units=32)
    assert weights.count() == 6
    params = MD.params_from_rows(weights.collect())
    assert all(np.isfinite(v).all() for v in params.values())
    windows = jobs.sequence_windows(spark, small_dir).withColumn("series_id", F.monotonically_increasing_id()).checkpoint()
    errors = window_errors(windows, params).first()
    assert errors["n_windows"] == windows.count() and errors["mae"] < errors["zero_mae"]


def test_validation_trains_on_the_earlier_windows_only(spark, small_dir):
    rows = {r["part"]: r for r in jobs.validate_autoencoder(spark, small_dir, epochs=2, units=32).collect()}
    per_series = {part: r["n_windows"] / 200 for part, r in rows.items()}
    assert per_series == {"train": 58, "holdout": 15}  # 73 windows of 5 days, 58 of them before day 290
    assert rows["train"]["mae"] < rows["train"]["zero_mae"] and np.isfinite(rows["holdout"]["mae"])
