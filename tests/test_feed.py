"""The current record of each order (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest

from segwatch.operators.feed import latest_versions
from segwatch.operators.lstm import init_params
from segwatch.operators.model import FAN_IN, MODEL_ROWS, average_models
from segwatch.plans.build import PanelBuild


def at(hour: int) -> dt.datetime:
    return dt.datetime(2026, 1, 5, hour)


def test_a_late_copy_does_not_undo_a_correction(spark):
    feed = spark.createDataFrame(
        [(1, 10, None, at(9)), (1, 8, None, at(10)), (1, 10, None, at(11)), (2, 5, "x", at(9)), (2, 6, "x", at(9)),
         (3, None, "", at(9)), (3, None, "", at(12)), (4, 1, "a", at(8)), (4, 2, "a", at(8)), (4, 3, "a", at(9))],
        "order_id long, price int, note string, arrived_at timestamp_ntz",
    )
    rows = {r["order_id"]: tuple(r)[1:] for r in latest_versions(feed).collect()}
    assert rows[1] == (8, None, at(10), 3, 2, 1)
    assert rows[2][-1] == 2  # both last versions arrived at once
    assert rows[3] == (None, "", at(9), 2, 1, 1)
    assert rows[4] == (3, "a", at(9), 3, 3, 1)


def test_a_period_that_ends_before_it_starts_is_refused(spark):
    build = PanelBuild(spark.createDataFrame([], "order_id long"))
    with pytest.raises(ValueError, match="before it starts"):
        build.over(dt.date(2025, 2, 1), dt.date(2025, 1, 1))


def test_shard_models_are_averaged_by_their_windows(spark):
    shards = FAN_IN * 2 + 3
    models = init_params(2, 1, seed=4)["encoder/kernel"].astype("float32")
    rows = [(s, s + 1, s, float(s), "p:k", (models * s).tobytes()) for s in range(shards)]
    (row,) = average_models(spark.createDataFrame(rows, MODEL_ROWS), shards).collect()
    weight = sum(s * (s + 1) for s in range(shards)) / sum(range(1, shards + 1))
    import numpy as np

    assert np.allclose(np.frombuffer(row["body"], np.float32), (models * weight).ravel(), rtol=1e-5)
    assert row["loss"] == pytest.approx(weight) and row["step"] == shards - 1
