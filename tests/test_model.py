"""The autoencoder: gradients, scoring on Spark against plain NumPy, training, save and reload."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest

from segwatch.operators import lstm
from segwatch.operators import model as MD
from segwatch.sources import sinks
from segwatch.sources.tables import read_ae_weights


def _manual_lstm(x, w, u, b):
    """One LSTM layer written out step by step, for comparison."""
    h = np.zeros(u.shape[0])
    c = np.zeros(u.shape[0])
    n = u.shape[0]
    out = []

    def sig(v):
        return 1 / (1 + np.exp(-v))

    for t in range(x.shape[0]):
        z = x[t] @ w + h @ u + b
        i, f, g, o = z[:n], z[n:2 * n], z[2 * n:3 * n], z[3 * n:]
        c = sig(f) * c + sig(i) * np.tanh(g)
        h = sig(o) * np.tanh(c)
        out.append(h)
    return np.array(out)


def _manual_autoencoder(p, window):
    enc = _manual_lstm(window, p["encoder/kernel"], p["encoder/recurrent_kernel"], p["encoder/bias"])
    rep = np.repeat(enc[-1][None, :], window.shape[0], axis=0)
    return _manual_lstm(rep, p["decoder/kernel"], p["decoder/recurrent_kernel"], p["decoder/bias"])


def test_gradients_match_finite_differences():
    p = lstm.init_params(4, 2, seed=1)
    x = np.random.default_rng(0).normal(size=(3, 5, 2)) * 0.5
    _, g = lstm.mae_loss_and_grads(p, x)
    rng = np.random.default_rng(2)
    for name, v in p.items():
        for _ in range(4):
            idx = tuple(int(rng.integers(0, s)) for s in v.shape)
            old = v[idx]
            v[idx] = old + 1e-6
            up, _ = lstm.mae_loss_and_grads(p, x)
            v[idx] = old - 1e-6
            down, _ = lstm.mae_loss_and_grads(p, x)
            v[idx] = old
            assert (up - down) / 2e-6 == pytest.approx(g[name][idx], abs=1e-7)


def test_zero_weights_reconstruct_zero():
    p = {k: np.zeros(s) for k, s in lstm.param_shapes(8, 2).items()}
    x = np.random.default_rng(0).normal(size=(4, 5, 2))
    assert np.all(lstm.reconstruct(p, x) == 0)


def test_reconstruction_needs_little_memory_however_many_windows():
    p = lstm.init_params(64, 2, seed=1)
    x = np.random.default_rng(0).normal(size=(10_000, 5, 2))
    tracemalloc.start()
    y = lstm.reconstruct(p, x)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 20 << 20
    assert np.allclose(y[-3:], [_manual_autoencoder(p, w) for w in x[-3:]])


def test_saved_model_scores_on_spark_like_plain_numpy(spark, small_dir):
    params = MD.load_params(read_ae_weights(spark, small_dir))
    rng = np.random.default_rng(5)
    x = rng.normal(size=(37, 5, 2))
    rows = [(i, 0, x[i].tolist()) for i in range(len(x))]
    df = spark.createDataFrame(rows, "series_id int, start_pos int, x array<array<double>>").repartition(3)
    got = {r["series_id"]: np.array(r["recon"]) for r in MD.reconstruct_windows(df, params).collect()}
    for i in (0, 17, 36):
        assert np.allclose(got[i], _manual_autoencoder(params, x[i]), atol=1e-10)
    assert all(np.all(np.abs(v) < 1) for v in got.values())


def test_training_lowers_the_error_and_a_seed_repeats_it(spark):
    rng = np.random.default_rng(0)
    base = np.sin(np.arange(5) / 2.0)[None, :, None] * rng.normal(size=(400, 1, 2)) * 0.6
    rows = [(i // 10, (i % 10) * 5, base[i].tolist()) for i in range(len(base))]
    df = spark.createDataFrame(rows, "series_id int, start_pos int, x array<array<double>>")
    p1, losses = MD.fit_sequence_model(df, units=16, epochs=6, local_epochs=2, rows_per_shard=150, seed=3)
    assert len(losses) == 3
    err = np.mean(np.abs(lstm.reconstruct(p1, base) - base))
    assert err < np.mean(np.abs(base))
    p2, _ = MD.fit_sequence_model(df, units=16, epochs=6, local_epochs=2, rows_per_shard=150, seed=3)
    for k in p1:
        assert np.allclose(p1[k], p2[k])


def test_model_store_round_trip(spark, small_dir, tmp_path):
    params = MD.load_params(read_ae_weights(spark, small_dir))
    sinks.save_model(spark, params, str(tmp_path / "model"), 5)
    back, settings = sinks.load_model(spark, str(tmp_path / "model"))
    assert settings["units"] == 256 and settings["window_days"] == 5
    for k in params:
        assert back[k].shape == params[k].shape
        assert np.array_equal(back[k].astype(np.float32), params[k].astype(np.float32))
