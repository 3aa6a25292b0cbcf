"""Hand-computed cases for the pair, cell, series and preprocessing operators."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from segwatch.operators import cells as C
from segwatch.operators import pairs as P
from segwatch.operators import preprocess as PP
from segwatch.operators import scoring as SC
from segwatch.operators import series as S
from segwatch.operators import windows as WN
from segwatch.operators.panel import widen_cells


def test_pair_cardinality_counts_null_as_a_value(spark):
    df = spark.createDataFrame(
        [("a", "x"), ("a", "x"), ("a", None), (None, None)], "d1 string, d2 string"
    )
    row = P.pair_cardinality(df, ("d1", "d2")).first()
    assert row["cardinality"] == 3


def test_rank_and_filter_break_ties_by_name_and_keep_strictly_below(spark):
    card = spark.createDataFrame(
        [("b", "c", 999), ("a", "c", 999), ("a", "b", 1000)], "col_1 string, col_2 string, cardinality bigint"
    )
    ranked = P.rank_pairs(card)
    rows = [tuple(r) for r in ranked.orderBy("pair_id").collect()]
    assert rows == [(1, "a", "c", 999), (2, "b", "c", 999), (3, "a", "b", 1000)]
    assert [r["pair_id"] for r in P.filter_pairs(ranked).collect()] == [1, 2]


def _joined(spark, rows):
    from decimal import Decimal

    fixed = [(a, b, d, None if p is None else Decimal(str(p)).quantize(Decimal("0.01")), r) for a, b, d, p, r in rows]
    return spark.createDataFrame(
        fixed, "a string, b string, day date, total_price_ttc decimal(18,2), risk double"
    )


def test_cell_measures_example(spark):
    d = dt.date(2025, 1, 1)
    joined = _joined(spark, [("x", "y", d, 10, -6.0), ("x", "y", d, 20, 3.0), ("x", "y", d, 30, None)])
    partials = C.pair_day_partials(joined, [(1, "a", "b")])
    r = C.pair_stats(partials).first().asDict()
    assert r["count_tot"] == 3 and float(r["price_sum"]) == 60
    assert r["price_avg"] == pytest.approx(20)
    assert r["price_std"] == pytest.approx(8.164966, rel=1e-6)
    assert r["price_rsd"] == pytest.approx(0.408248, rel=1e-5)
    assert r["frisk_tot_sum"] == -3 and r["frisk_tot_neg"] == -6 and r["frisk_tot_pos"] == 3
    assert r["frisk_tot_avg"] == -1.5 and r["frisk_avg_neg"] == -3 and r["frisk_avg_pos"] == 1


def test_cell_measures_without_risk_and_zero_mean(spark):
    d = dt.date(2025, 1, 1)
    joined = _joined(spark, [("x", "y", d, -5, None), ("x", "y", d, 5, None)])
    r = C.pair_stats(C.pair_day_partials(joined, [(1, "a", "b")])).first().asDict()
    assert r["price_rsd"] is None
    assert r["frisk_tot_sum"] is None and r["frisk_tot_avg"] is None
    assert r["frisk_tot_neg"] is None and r["frisk_avg_neg"] is None
    assert r["frisk_tot_pos"] == 0 and r["frisk_avg_pos"] == 0


def test_all_time_stats_equal_direct_aggregation_over_days(spark):
    rng = np.random.default_rng(3)
    rows = [
        (str(rng.integers(0, 3)), None if rng.random() < 0.1 else str(rng.integers(0, 2)),
         dt.date(2025, 1, 1 + int(rng.integers(0, 5))), float(round(rng.normal(100, 40), 2)),
         None if rng.random() < 0.2 else float(rng.normal()))
        for _ in range(300)
    ]
    joined = _joined(spark, [(a, b, d, p, r) for a, b, d, p, r in rows])
    merged = C.pair_stats(C.pair_day_partials(joined, [(1, "a", "b")]))
    direct = C.finalize_measures(
        C.pair_day_partials(joined, [(1, "a", "b")], with_day=False), C.CELL_KEY
    )
    a = {(r["val_1"], r["val_2"]): r for r in merged.collect()}
    b = {(r["val_1"], r["val_2"]): r for r in direct.collect()}
    assert a.keys() == b.keys()
    for k in a:
        for m in C.MEASURES:
            x, y = a[k][m], b[k][m]
            assert (x is None and y is None) or float(x) == pytest.approx(float(y), rel=1e-9, abs=1e-9)


def test_null_cell_values_never_match_when_widening(spark):
    grid = spark.createDataFrame([("a", None)], "k1 string, k2 string")
    stats = spark.createDataFrame(
        [(1, "a", None, 5)], "pair_id int, val_1 string, val_2 string, count_tot bigint"
    )
    out = widen_cells(grid, stats, [(1, "k1", "k2")], ("count_tot",), ["k1", "k2"], by_day=False).first()
    assert out["matched"] is False and out["count_tot"] == 0


def test_widening_keeps_nulls_of_a_matched_cell(spark):
    grid = spark.createDataFrame([("a", "b")], "k1 string, k2 string")
    stats = spark.createDataFrame(
        [(1, "a", "b", None)], "pair_id int, val_1 string, val_2 string, count_tot bigint"
    )
    out = widen_cells(grid, stats, [(1, "k1", "k2")], ("count_tot",), ["k1", "k2"], by_day=False).first()
    assert out["matched"] is True and out["count_tot"] is None


def test_coverage_example(spark):
    att = spark.createDataFrame([("s", 1, 10), ("s", 2, 0), ("s", 3, 20)], "k string, pair_id int, st bigint")
    r = S.series_coverage(att, att.select("k").distinct(), 30, ("k",)).first()
    assert r["n_pairs"] == 2 and r["avg_steps"] == 15 and r["avg_steps_percent"] == 0.5


def test_coverage_is_null_without_usable_pairs(spark):
    att = spark.createDataFrame([("s", 1, 0)], "k string, pair_id int, st bigint")
    r = S.series_coverage(att, att.select("k").distinct(), 30, ("k",)).first()
    assert r["n_pairs"] == 0 and r["avg_steps"] is None and r["avg_steps_percent"] is None


def test_histogram_example_and_equal_extremes(spark):
    cov = spark.createDataFrame([(0.0,), (0.5,), (1.0,), (None,)], "avg_steps_percent double")
    rows = S.coverage_histogram(cov, bins=2).orderBy("bin").collect()
    assert [r["n"] for r in rows] == [1, 2]
    one = spark.createDataFrame([(0.3,), (0.3,)], "avg_steps_percent double")
    rows = S.coverage_histogram(one, bins=100).orderBy("bin").collect()
    assert len(rows) == 100 and sum(r["n"] for r in rows) == 2
    assert rows[0]["lo"] == pytest.approx(-0.2) and rows[-1]["hi"] == pytest.approx(0.8)


def test_top_series_null_safe_ties(spark):
    cov = spark.createDataFrame(
        [("b", 1, 0.5), (None, 1, 0.5), ("a", 1, 0.5), ("c", 1, None), ("z", 1, 0.9)],
        "k string, n_pairs int, avg_steps_percent double",
    )
    rows = S.top_series(cov, 3, ("k",)).orderBy("rank").collect()
    assert [(r["k"], r["rank"]) for r in rows] == [("z", 1), ("a", 2), ("b", 3)]


def test_null_safe_series_join_does_not_match_a_sentinel(spark):
    left = spark.createDataFrame([(None,), ("_join",)], "k string")
    right = spark.createDataFrame([(None, 1)], "k string, v int")
    rows = left.join(right, S.null_safe_on(left, right, ("k",)), "inner").select(left["k"], "v").collect()
    assert [(r[0], r[1]) for r in rows] == [(None, 1)]


def _series(spark, values_by_series):
    rows = []
    for sid, values in values_by_series.items():
        for t, x in enumerate(values):
            rows.append((sid, dt.date(2025, 1, 1) + dt.timedelta(days=t), x))
    return spark.createDataFrame(rows, "series_id int, day date, x double")


def test_zscore_and_constant_series(spark):
    df = _series(spark, {1: [1.0, 2.0, 3.0], 2: [5.0, 5.0, 5.0]})
    got = df.withColumn("z", PP.zscore("x", ["series_id"])).orderBy("series_id", "day").collect()
    assert [r["z"] for r in got] == [pytest.approx(-1), pytest.approx(0), pytest.approx(1), None, None, None]


def test_channel_means_divide_by_n_pairs(spark):
    df = spark.createDataFrame(
        [(1, dt.date(2025, 1, 1), 3, p, 0.1, 0.1, z, None) for p, z in ((1, 1.0), (2, None), (3, 2.0))]
        + [(2, dt.date(2025, 1, 1), 3, 1, None, None, None, None)],
        "series_id int, day date, n_pairs int, pair_id int, fs double, fp double, fs_n double, fp_n double",
    )
    rows = {r["series_id"]: r for r in PP.channel_means(df).collect()}
    assert rows[1]["mean_count_n"] == pytest.approx(1.0)
    assert rows[2]["mean_count_n"] == 0.0 and rows[2]["mean_count"] == 0.0


def test_rolling_mean_stays_in_its_series(spark):
    df = _series(spark, {1: [1.0, 3.0], 2: [10.0]}).withColumnRenamed("x", "mean_count_n").withColumn(
        "mean_price_n", F.col("mean_count_n")
    )
    rows = PP.rolling_mean(df).orderBy("series_id", "day").collect()
    assert [r["mean_count_ma"] for r in rows] == [1.0, 2.0, 10.0]


def test_global_detrend_and_positive_shift(spark):
    df = spark.createDataFrame(
        [(1, dt.date(2025, 1, 1), 1.0, -2.0), (2, dt.date(2025, 1, 1), 3.0, 0.0), (3, dt.date(2025, 1, 2), 0.0, 3.0)],
        "series_id int, day date, mean_count_n double, mean_price_n double",
    )
    det = {r["series_id"]: r["mean_count_t"] for r in PP.global_detrend(df).collect()}
    assert det == {1: -1.0, 2: 1.0, 3: 0.0}
    sh = {r["series_id"]: r["mean_price_s"] for r in PP.positive_shift(df).collect()}
    assert sh == {1: 1.0, 2: 3.0, 3: 6.0}


def _residuals(spark, values):
    df = _series(spark, {1: values})
    out = PP.seasonal_residual(df, "x", "r").orderBy("day").collect()
    return [r["r"] for r in out]


def test_seasonal_residual_of_a_single_spike(spark):
    x = [0.0] * 21
    x[10] = 7.0
    r = _residuals(spark, x)
    expect = {10: 27 / 7, 3: -15 / 7, 17: -15 / 7}
    expect.update({t: -9 / 14 for t in (7, 8, 9, 11, 12, 13)})
    expect.update({t: 5 / 14 for t in (4, 5, 6, 14, 15, 16)})
    for t in range(21):
        if t in expect:
            assert r[t] == pytest.approx(expect[t], abs=1e-12)
        else:
            assert r[t] is None


def test_seasonal_residual_needs_two_periods(spark):
    assert all(v is None for v in _residuals(spark, [float(i) for i in range(13)]))


def test_line_plus_weekly_pattern_has_zero_residual(spark):
    pattern = [0.5, -1.0, 2.0, 0.0, 1.5, -0.5, -2.5]
    x = [0.3 * t + 1 + pattern[t % 7] for t in range(50)]
    r = [v for v in _residuals(spark, x) if v is not None]
    assert len(r) == 44 and max(abs(v) for v in r) < 1e-9


def test_missing_value_voids_the_series(spark):
    x = [float(i % 7) for i in range(30)]
    x[12] = None
    assert all(v is None for v in _residuals(spark, x))


@pytest.mark.parametrize("n,windows", [(5, 0), (6, 1), (10, 1), (11, 2), (30, 5), (367, 73)])
def test_window_counts(spark, n, windows):
    df = _series(spark, {1: [float(i) for i in range(n)]}).select(
        "series_id", "day", F.col("x").alias("mean_count_r"), (-F.col("x")).alias("mean_price_r")
    )
    pos = WN.series_position(df)
    w = WN.sequence_windows(pos).orderBy("start_pos").collect()
    assert len(w) == windows
    if windows:
        assert w[0]["x"] == [[float(i), -float(i)] for i in range(5)]
        t = WN.next_step_targets(pos).orderBy("start_pos").collect()
        assert [r["y"] for r in t] == [[float(5 * (k + 1)), -float(5 * (k + 1))] for k in range(windows)]


def test_alignment_puts_predictions_on_their_day_and_pads_the_tail(spark):
    df = _series(spark, {1: [0.0] * 7}).select("series_id", "day")
    pos = WN.series_position(df)
    recon = spark.createDataFrame(
        [(1, 0, [[float(i), 10.0 + i] for i in range(5)])], "series_id int, start_pos int, recon array<array<double>>"
    )
    rows = SC.align_reconstruction(pos, recon).orderBy("day").collect()
    assert [r["f_count"] for r in rows] == [0.0, 1.0, 2.0, 3.0, 4.0, 0.0, 0.0]
    assert [r["is_padded"] for r in rows] == [False] * 5 + [True] * 2


def test_approximate_cardinality_is_within_five_percent(spark, mid_dir):
    from segwatch.operators.dimensions import derive_dimensions
    from segwatch.sources.tables import read_scoring_orders

    facts = derive_dimensions(read_scoring_orders(spark, mid_dir))
    exact = {(r["col_1"], r["col_2"]): r["cardinality"] for r in P.pair_cardinality(facts).collect()}
    approx = P.approx_pair_cardinality(facts).collect()
    assert len(approx) == 45
    for r in approx:
        e = exact[(r["col_1"], r["col_2"])]
        assert abs(r["approx_cardinality"] - e) <= 0.05 * e
        if abs(e - 1000) > 50:
            assert r["kept_estimate"] == (e < 1000)
