"""Runs in which no dimension pair stays below the limit, and exports with unusual keys."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from segwatch.plans.build import PanelBuild
from segwatch.session import run_dir
from segwatch.sources import sinks


def test_coverage_lists_every_series_without_pairs(spark, small_dir):
    build = PanelBuild.from_folder(spark, small_dir, limit=1)
    rows = build.coverage.collect()
    assert len(rows) == build.catalog.count() > 0
    assert {(r["n_pairs"], r["avg_steps"]) for r in rows} == {(0, None)}


def test_text_export_keeps_blanks_and_empty_keys(spark):
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("n", T.IntegerType())])
    rows = [(" WEB", 1), ("WEB", 2), ("", 3), (None, 4), ("SHOP ", 5)]
    path = f"{run_dir(spark, 'test_export')}/rows"
    sinks.write_csv(spark.createDataFrame(rows, schema), path)
    assert sorted(map(tuple, sinks.read_csv(spark, path, schema).collect()), key=lambda r: r[1]) == rows


def test_merge_refuses_repeated_keys(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "b")], "k int, v string")
    with pytest.raises(sinks.DuplicateKey):
        sinks.merge_by_key(spark, f"{run_dir(spark, 'test_merge')}/table", rows, ["k"], "k")
