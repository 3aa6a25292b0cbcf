"""Risk beside scores, planted bursts, and a training that is broken off; all values are made up."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from segwatch.operators import model as MD
from segwatch.plans import detectors as D
from segwatch.settings import SERIES_KEYS

DAY = dt.date(2025, 5, 1)


def test_each_cell_with_a_risk_counts_once(spark):
    schema = "series_id int, " + ", ".join(f"{k} string" for k in SERIES_KEYS) + ", day date, mse_auto double"
    scored = spark.createDataFrame([(1, "WEB", "A", "75", "HOME", None, "01", DAY, 0.5), (2, None, "B", "75", "HOME", None, "01", DAY, 0.1)], schema)
    pairs = [(1, SERIES_KEYS[0], SERIES_KEYS[1]), (2, SERIES_KEYS[0], SERIES_KEYS[2]), (3, SERIES_KEYS[0], SERIES_KEYS[3])]
    orders = spark.createDataFrame(
        [(1, "WEB", "A", -4.0), (1, "WEB", "A", 2.0), (2, "WEB", "75", 5.0), (2, "WEB", "75", None), (3, "WEB", "HOME", None)],
        "pair_id int, val_1 string, val_2 string, risk double",
    ).selectExpr("*", "date'2025-05-01' AS day", "cast(1 AS decimal(18,2)) AS price")
    cells = D.C.pair_daily_stats(D.C.cell_partials(orders))
    rows = {r["concat_type_order"]: tuple(r)[-4:] for r in D.risk_beside_scores(scored, cells, pairs).collect()}
    assert rows == {"A": (0.5, 2, 2.0, -1.0), "B": (0.1, 0, None, None)}


def test_a_burst_lifts_one_day_by_the_series_own_deviation(spark):
    values = [float(n % 5) for n in range(100)]
    rows = [(1, 7, n, v, None if n % 3 else 2 * v) for n, v in enumerate(values)]
    panel = spark.createDataFrame(rows, "series_id int, pair_id int, pos int, fs double, fp double")
    found = {r["pos"]: r for r in D.planted_bursts(panel, 2).collect()}
    changed = {n for n, v in enumerate(values) if found[n]["fs"] != v}
    assert changed == {57} and found[57]["fs"] == pytest.approx(values[57] + 2 * np.std(values, ddof=1))
    known = [r[4] for r in rows if r[4] is not None]
    assert found[57]["fp"] == pytest.approx(2 * values[57] + 2 * np.std(known, ddof=1)) and found[58]["fp"] is None


def test_training_goes_on_from_its_last_stored_round(spark, tmp_path):
    rng = np.random.default_rng(3)
    rows = [(n // 10, n % 10, rng.normal(size=(5, 2)).tolist()) for n in range(90)]
    windows = spark.createDataFrame(rows, "series_id int, start_pos int, x array<array<double>>")
    settings = {"units": 3, "epochs": 6, "local_epochs": 2, "rows_per_shard": 40, "batch_size": 16}
    whole, losses = MD.fit_sequence_model(windows, **settings)
    progress = str(tmp_path / "progress")
    _, early = MD.fit_sequence_model(windows, **settings, progress=progress, stop_after=2)
    half = tmp_path / "progress" / "rounds" / ".spark-staging-1" / "load=4"  # a round that was being written
    half.mkdir(parents=True)
    (half / "part-0.parquet").write_bytes(b"PAR1")
    nothing = windows.limit(0)  # the stored windows are used
    resumed, late = MD.fit_sequence_model(nothing, **settings, progress=progress)
    assert len(early) == 1 and early + late == losses
    assert all((resumed[k] == whole[k]).all() for k in whole)


def test_a_resumed_training_does_not_read_the_orders_again(spark, small_dir, monkeypatch):
    built = []
    from_folder = D.PanelBuild.from_folder
    monkeypatch.setattr(D.PanelBuild, "from_folder", lambda *given: built.append(given) or from_folder(*given))
    weights = D.resume_training(spark, small_dir, epochs=20, stop_after=10, units=3)
    assert weights.count() == 6 and len(built) == 1


def test_risk_detector_learns_from_the_earlier_part(spark, small_dir):
    rows = D.train_risk_detector(spark, small_dir).toPandas()
    assert np.isfinite(rows["predicted_risk"]).all()
    assert set(rows["part"][rows["day"] < dt.date(2025, 10, 18)]) == {"train"}
    known = rows[(rows["part"] == "train") & rows["risk"].notna()]
    assert ((known["predicted_risk"] - known["risk"]) ** 2).mean() < known["risk"].var(ddof=0)
