"""The results table with one column for every pair and model; all values are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from segwatch.operators.panel import pairs_side_by_side
from segwatch.plans.detectors import ERRORS, write_wide_results
from segwatch.settings import SERIES_KEYS


def test_each_pair_gets_its_own_columns(spark):
    day = dt.date(2025, 5, 1)
    rows = [(1, day, 7, 0.5, None), (1, day, 3, 0.25, -1.0), (2, day, 3, 0.0, 2.0)]
    panel = spark.createDataFrame(rows, "series_id int, day date, pair_id int, fs double, fs_n double")
    wide = pairs_side_by_side(panel, [3, 7], ("fs", "fs_n")).orderBy("series_id")
    assert wide.columns == ["series_id", "day", "fs_0", "fs_1", "fs_0_n", "fs_1_n"]
    assert [tuple(r)[2:] for r in wide.collect()] == [(0.25, 0.5, -1.0, None), (0.0, None, 2.0, None)]
    assert pairs_side_by_side(panel, [], ("fs",)).count() == 2


def test_stored_rows_agree_with_themselves(spark, small_dir):
    wide = write_wide_results(spark, small_dir)
    shares = [c for c in wide.columns if c.startswith("fs_") and not c.endswith("_n")]
    rows = wide.collect()
    assert len({tuple(r[c] for c in ("recorded_date", *SERIES_KEYS)) for r in rows}) == len(rows) > 0
    per_day = {}
    for row in rows:
        per_day.setdefault(row["recorded_date"], []).append(row)
        for error in ERRORS:
            known = [v for m in ("auto", "expsm", "var") if (v := row[f"{error}_{m}"]) is not None]
            assert row[f"{error}_mean"] == (pytest.approx(sum(known) / len(known)) if known else None)
        assert (row["mean_count"] > 0) == any(row[c] for c in shares)
    assert len({len(day) for day in per_day.values()}) == 1 and len(per_day) == 367
