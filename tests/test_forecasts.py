"""Forecast models against plain loops and series that follow a known rule."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from segwatch.operators import forecasts as FC

DAYS = [dt.date(2025, 1, 1) + dt.timedelta(n) for n in range(60)]


def plain_forecast(x: list[float]) -> list:
    """One pair of rates after the other, one day after the other."""
    best = None
    for a in FC.RATES:
        for g in FC.RATES:
            level = sum(x[:7]) / 7
            season = [v - level for v in x[:7]]
            told, loss = [None] * 7, 0.0
            for t in range(7, len(x)):
                told.append(level + season[t % 7])
                gap = x[t] - told[-1]
                level, season[t % 7], loss = level + a * gap, season[t % 7] + g * gap, loss + gap * gap
            if best is None or loss < best[0] * (1 - 1e-9):
                best = loss, told
    return best[1]


def test_smoothing_equals_a_plain_loop(spark):
    rng = np.random.default_rng(1)
    series = {1: rng.normal(size=60).cumsum(), 2: np.tile([1.0, 2, 3, 4, 5, 6, 9], 9)[:60], 3: rng.normal(size=6)}
    rows = [(n, d, float(v), float(-v)) for n, x in series.items() for d, v in zip(DAYS, x)]
    frame = spark.createDataFrame(rows, "series_id int, day date, mean_count_n double, mean_price_n double")
    found = {(r["series_id"], r["day"]): r for r in FC.smoothing_scores(frame).collect()}
    assert len(found) == len(rows)
    for n, x in series.items():
        wanted = plain_forecast(x.tolist()) if len(x) > 7 else [None] * len(x)
        for day, value in zip(DAYS, wanted):
            row = found[n, day]
            if value is None:
                assert row["mean_count_f_expsm"] is row["mse_expsm"] is row["r2s_expsm"] is row["map_expsm"] is None
            else:
                assert row["mean_count_f_expsm"] == pytest.approx(value)
                assert row["mean_price_f_expsm"] == pytest.approx(-value)
    assert max(found[2, d]["mse_expsm"] for d in DAYS[7:]) < 1e-20


def ruled_series(rng, weights) -> np.ndarray:
    x = list(rng.normal(size=(5, 2)))
    for _ in range(55):
        x.append(np.r_[1.0, np.concatenate(x[:-6:-1])] @ weights)
    return np.array(x)


def test_autoregression_recovers_the_rule_behind_a_series(spark):
    rng = np.random.default_rng(2)
    weights = rng.normal(size=(11, 2)) / 6
    rows = [
        (n, d, float(a), None if (n, i) == (3, 20) else float(b))
        for n in range(12) for i, (d, (a, b)) in enumerate(zip(DAYS, ruled_series(rng, weights)))
    ]
    frame = FC.with_inputs(spark.createDataFrame(rows, "series_id int, day date, mean_count_r double, mean_price_r double"))
    found = FC.fit_autoregression(frame)
    assert found == pytest.approx(weights, abs=1e-6)
    scored = {(r["series_id"], r["day"]): r["mse_var"] for r in FC.autoregression_scores(frame, found).collect()}
    unusable = {(n, DAYS[i]) for n in range(12) for i in range(5)} | {(3, DAYS[i]) for i in range(20, 26)}
    assert {k for k, v in scored.items() if v is None} == unusable
    assert max(v for v in scored.values() if v is not None) < 1e-12


def test_without_complete_days_nothing_is_predicted(spark):
    frame = FC.with_inputs(spark.createDataFrame([(1, DAYS[0], 1.0, 1.0)], "series_id int, day date, mean_count_r double, mean_price_r double"))
    assert FC.fit_autoregression(frame) is None
    assert FC.autoregression_scores(frame, None).first()["mse_var"] is None
