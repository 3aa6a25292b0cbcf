"""Hand-computed cases for the scalar rules: dimensions, risk split, error metrics."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from segwatch.functions import metrics as M
from segwatch.functions.text import bank_code, canon, email_domain, parse_day_text, postal_region, signed_parts


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_bank_code_takes_characters_5_to_9(spark):
    # Account numbers here are made up for the test.
    assert _one(spark, bank_code, ["XX001234567890", "abc", "FR76 1234 5678", None]) == ["12345", "", " 1234", None]


def test_postal_region_pads_trims_and_cuts(spark):
    got = _one(spark, postal_region, [" 1200 ", "75011", "", None, "L-1450"])
    assert got == ["01", "75", "00", None, "L-"]


def test_email_domain_skips_empty_pieces(spark):
    # Addresses here are made up for the test.
    got = _one(spark, email_domain, ["a@b.fr", "a@@b.fr", "@b.fr", "abc", None, "x@y.fr "])
    assert got == ["B.FR", "B.FR", None, None, None, "Y.FR"]


def test_canonical_values_collapse(spark):
    got = _one(spark, canon, ["web", "WEB ", " web", "élan ", None])
    assert got == ["WEB", "WEB", " WEB", "ÉLAN", None]
    again = _one(spark, canon, [g for g in got if g is not None])
    assert again == [g for g in got if g is not None]


def test_day_text_round_trip(spark):
    df = spark.createDataFrame([("2025-03-07",)], "d string").select(F.to_date("d").alias("d"))
    row = df.select(F.date_format("d", "dd/MM/yyyy").alias("t"), "d").select(parse_day_text("t"), "d").first()
    assert row[0] == row[1]


def test_signed_split_keeps_null_negative_and_zero_positive(spark):
    df = spark.createDataFrame([(-6.0,), (3.0,), (None,), (0.0,)], "r double")
    neg, pos = signed_parts("r")
    got = [(r[0], r[1]) for r in df.select(neg, pos).collect()]
    assert got == [(-6.0, 0.0), (0.0, 3.0), (None, 0.0), (0.0, 0.0)]


def _metrics(spark, y, p):
    cols = [f"y{i}" for i in range(len(y))] + [f"p{i}" for i in range(len(p))]
    df = spark.createDataFrame([tuple(y) + tuple(p)], ", ".join(f"{c} double" for c in cols))
    ys = [F.col(f"y{i}") for i in range(len(y))]
    ps = [F.col(f"p{i}") for i in range(len(p))]
    return df.select(*[fn(ys, ps).alias(n) for n, fn in M.METRICS.items()]).first().asDict()


def test_metrics_on_two_channels(spark):
    got = _metrics(spark, [1.0, 3.0], [0.5, 1.0])
    assert got["mse"] == pytest.approx(2.125)
    assert got["mde"] == pytest.approx(1.25)
    assert got["mae"] == pytest.approx(1.25)
    assert got["r2s"] == pytest.approx(-1.125)
    assert got["map"] == pytest.approx(0.583333, rel=1e-5)


def test_r2_with_constant_observations(spark):
    assert _metrics(spark, [0.0, 0.0], [0.0, 0.0])["r2s"] == 1.0
    assert _metrics(spark, [0.0, 0.0], [0.1, 0.0])["r2s"] == 0.0


def test_median_of_three_errors(spark):
    assert _metrics(spark, [1.0, 2.0, 9.0], [0.0, 0.0, 0.0])["mde"] == 2.0


def test_mape_on_zero_observation_is_huge(spark):
    got = _metrics(spark, [0.0, 1.0], [0.5, 1.0])["map"]
    assert got > 1e14 and math.isfinite(got)


def test_ensemble_mean_skips_missing(spark):
    df = spark.createDataFrame([(1.0, None, 3.0), (None, None, None)], "a double, b double, c double")
    got = [r[0] for r in df.select(M.mean_of_present([F.col("a"), F.col("b"), F.col("c")])).collect()]
    assert got == [2.0, None]


def test_metrics_are_null_without_a_prediction(spark):
    df = spark.createDataFrame([(1.0, 2.0, None, None)], "y0 double, y1 double, p0 double, p1 double")
    ys, ps = [F.col("y0"), F.col("y1")], [F.col("p0"), F.col("p1")]
    row = df.select(*[fn(ys, ps).alias(n) for n, fn in M.METRICS.items()]).first()
    assert all(v is None for v in row)
