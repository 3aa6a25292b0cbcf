"""Stored tables: schema checks, repeated keys, results layout, CSV, keyed merge, appends."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from segwatch.sources import sinks
from segwatch.sources.tables import SchemaMismatch, read_financial_risk


def test_a_file_with_other_types_is_rejected(spark, tmp_path):
    folder = tmp_path / "bad"
    folder.mkdir()
    # A made-up account, stored with an integer amount instead of a double.
    table = pa.table({"idnt_comp_fact": ["CF1"], "mtt_rk_12": pa.array([1], type=pa.int64())})
    pq.write_table(table, folder / "financial_risk.parquet")
    with pytest.raises(SchemaMismatch):
        read_financial_risk(spark, str(folder))


def test_repeated_key_fails_the_write(spark, tmp_path):
    df = spark.createDataFrame([(1, "a"), (1, "b")], "k int, v string")
    with pytest.raises(sinks.DuplicateKey):
        sinks.write_stage(df, str(tmp_path / "t"), unique=["k"])


def _scored(spark, keys):
    rows = [
        (*keys, dt.date(2025, 1, 2), 1.0, 3.0, 0.5, 1.0, 2.125, 1.25, 1.25, -1.125, 0.5833),
    ]
    schema = (
        "end_sales_context_sales_ch string, concat_type_order string, departement string, "
        "logistics_delivery_mode string, device_brand_label string, departement_livraison string, "
        "day date, y_count double, y_price double, f_count double, f_price double, mse_auto double, "
        "mde_auto double, mae_auto double, r2s_auto double, map_auto double"
    )
    return spark.createDataFrame(rows, schema)


def test_results_table_layout(spark, tmp_path):
    df = _scored(spark, ("WEB", None, "75", None, "X", "01"))
    out = sinks.write_results_table(df, str(tmp_path / "results")).first()
    assert out["recorded_date"] == dt.datetime(2025, 1, 2)
    assert out["concat_type_order"] == "" and out["end_sales_context_sales_ch"] == "WEB"
    assert out["mean_count_r_f_ae"] == 0.5 and out["mse_auto"] == 2.125


def test_results_table_refuses_keys_that_collide_after_blanking(spark, tmp_path):
    df = _scored(spark, ("WEB", None, "75", None, "X", "01")).unionByName(
        _scored(spark, ("WEB", "", "75", None, "X", "01"))
    )
    with pytest.raises(sinks.DuplicateKey):
        sinks.write_results_table(df, str(tmp_path / "results"))


def test_csv_round_trip(spark, tmp_path):
    df = _scored(spark, ("WEB", None, "75", None, "X", "01")).select(
        "end_sales_context_sales_ch", "concat_type_order", "day", "mse_auto"
    )
    sinks.write_csv(df, str(tmp_path / "csv"))
    text = "".join(p.read_text() for p in (tmp_path / "csv").glob("*.csv"))
    assert text.splitlines()[0] == "end_sales_context_sales_ch;concat_type_order;day;mse_auto"
    back = sinks.read_csv(spark, str(tmp_path / "csv"), df.schema).first()
    assert back == df.first()


def test_merge_by_key_replaces_adds_and_is_repeatable(spark, tmp_path):
    root = str(tmp_path / "merged")
    first = spark.createDataFrame([(None, 1, 1.0), ("a", 2, 2.0)], "k string, d int, v double")
    sinks.merge_by_key(spark, root, first, ["k", "d"], "d")
    second = spark.createDataFrame([(None, 1, 9.0), ("b", 3, 3.0)], "k string, d int, v double")
    def rows(df):
        return sorted((tuple(r) for r in df.collect()), key=repr)

    once = rows(sinks.merge_by_key(spark, root, second, ["k", "d"], "d"))
    assert once == sorted([(None, 1, 9.0), ("a", 2, 2.0), ("b", 3, 3.0)], key=repr)
    twice = rows(sinks.merge_by_key(spark, root, second, ["k", "d"], "d"))
    assert twice == once


def test_merge_rewrites_only_the_days_it_touches(spark, tmp_path):
    root = tmp_path / "merged"
    rows = spark.createDataFrame([("a", 1, 1.0), ("a", 2, 2.0), (None, 2, 3.0)], "k string, d int, v double")
    sinks.merge_by_key(spark, str(root), rows, ["k", "d"], "d")
    before = {p: p.stat().st_mtime_ns for p in root.glob("d=*/*.parquet")}
    merged = sinks.merge_by_key(spark, str(root), rows.where("k = 'a' AND d = 2").withColumn("v", F.lit(9.0)), ["k", "d"], "d")
    assert {tuple(r) for r in merged.collect()} == {("a", 1, 1.0), ("a", 2, 9.0), (None, 2, 3.0)}
    after = {p: p.stat().st_mtime_ns for p in root.glob("d=*/*.parquet")}
    assert {p.parent.name for p in before.items() & after.items() for p in p[:1]} == {"d=1"}
    assert {p.parent.name for p in after} == {"d=1", "d=2"}  # no old versions


def test_append_refuses_a_stored_pair(spark, tmp_path):
    path = str(tmp_path / "stats")
    spark.createDataFrame([(1, "a", 3)], "pair_id int, val_1 string, count_tot bigint").write.parquet(path)
    new = spark.createDataFrame([(2, "b", 4)], "pair_id int, val_1 string, count_tot bigint")
    assert sinks.append_new_pairs(spark, path, new).count() == 2
    with pytest.raises(sinks.DuplicateKey):
        sinks.append_new_pairs(spark, path, new)
    assert spark.read.parquet(path).where(F.col("pair_id") == 2).count() == 1


def test_materialized_table_keeps_comment_and_replaces_on_rerun(spark, tmp_path):
    df = spark.createDataFrame([(1,), (2,)], "x int")
    loc = str(tmp_path / "stage")
    for _ in range(2):
        sinks.materialize_table(df.where("x = 1"), "segwatch_test_stage", loc, "overwrite", "a stage")
        sinks.materialize_table(df.where("x = 2"), "segwatch_test_stage", loc, "append")
    assert sorted(r["x"] for r in spark.table("segwatch_test_stage").collect()) == [1, 2]
    assert sinks.table_comment(spark, "segwatch_test_stage") == "a stage"
