"""Streaming jobs reach the batch result, including after a stop and restart."""

from __future__ import annotations

import shutil

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.compare import _norm
from segwatch.operators.panel import daily_totals
from segwatch.operators.dimensions import derive_dimensions
from segwatch.operators.series import series_days
from segwatch.plans.build import PanelBuild
from segwatch.sources.tables import read_financial_risk, read_scoring_orders
from segwatch.sources.loads import add_load, read_loads
from segwatch.streaming import daily as ST


def _split(src: str, dest, parts: int) -> list:
    """Cut a table into ``parts`` files in arrival order; returns their paths."""
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        p = dest / f"part-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), p)
        paths.append(p)
    return paths


def _rows(df, cols):
    return sorted((tuple(_norm(r[c], 9) for c in cols) for r in df.collect()), key=repr)


def test_daily_totals_stream_survives_a_restart(spark, small_dir, tmp_path):
    staged = tmp_path / "staged"
    staged.mkdir()
    files = _split(f"{small_dir}/scoring_orders.parquet", staged, 3)
    live = tmp_path / "live"
    live.mkdir()
    for p in files[:2]:
        shutil.copy(p, live / p.name)
    sink, ck = str(tmp_path / "sink"), str(tmp_path / "ck")
    ST.stream_daily_totals(spark, str(live), sink, ck, max_files_per_trigger=1)
    shutil.copy(files[2], live / files[2].name)
    ST.stream_daily_totals(spark, str(live), sink, ck, max_files_per_trigger=1)
    got = ST.read_daily_totals(spark, sink)
    want = daily_totals(derive_dimensions(read_scoring_orders(spark, small_dir)))
    cols = want.columns
    assert _rows(got.select(*cols), cols) == _rows(want, cols)


def test_pair_stats_and_series_days_streams_match_batch(spark, small_dir, tmp_path):
    live = tmp_path / "live"
    live.mkdir()
    _split(f"{small_dir}/scoring_orders.parquet", live, 2)
    b = PanelBuild.from_folder(spark, small_dir)
    risk = read_financial_risk(spark, small_dir)
    sink, ck = str(tmp_path / "pairs"), str(tmp_path / "pairs_ck")
    ST.stream_daily_pair_stats(spark, str(live), risk, b.kept, sink, ck, max_files_per_trigger=1)
    got = ST.read_daily_pair_stats(spark, sink)
    want = b.daily_stats
    cols = want.columns
    assert _rows(got.select(*cols), cols) == _rows(want, cols)

    sd_sink, sd_ck = str(tmp_path / "days"), str(tmp_path / "days_ck")
    ST.stream_series_days(spark, str(live), sd_sink, sd_ck, max_files_per_trigger=1)
    ST.stream_series_days(spark, str(live), sd_sink, sd_ck, max_files_per_trigger=1)
    days = spark.read.parquet(sd_sink)
    expect = series_days(b.facts).drop("n_rows")
    cols = expect.columns
    assert days.count() == expect.count()
    assert _rows(days.select(*cols), cols) == _rows(expect, cols)
    assert days.groupBy(*cols).count().where(F.col("count") > 1).count() == 0


def test_changed_days_survive_a_restart_and_take_late_records(spark, small_dir, tmp_path):
    staged, live = tmp_path / "staged", tmp_path / "live"
    staged.mkdir()
    live.mkdir()
    files = _split(f"{small_dir}/order_feed.parquet", staged, 3)
    sink, ck = str(tmp_path / "changed"), str(tmp_path / "changed_ck")
    for part in (files[1:], files[:1]):  # the oldest records come after their days were stored
        for file in part:
            shutil.copy(file, live / file.name)
        ST.stream_changed_days(spark, str(live), sink, ck, max_files_per_trigger=1)
    rows = pq.read_table(f"{small_dir}/order_feed.parquet").to_pylist()
    want = {}
    for r in rows:
        key = (r["arrived_at"].date(), r["recorded_date"] and r["recorded_date"].date())
        n, price, last = want.get(key, (0, None, r["arrived_at"]))
        if r["total_price_ttc"] is not None:
            price = (price or 0) + r["total_price_ttc"]
        want[key] = (n + 1, price, max(last, r["arrived_at"]))
    found = {(r["arrival_day"], r["day"]): tuple(r)[2:] for r in ST.read_changed_days(spark, sink).collect()}
    assert found == want


def test_a_batch_that_runs_again_replaces_itself(spark, tmp_path):
    rows = spark.createDataFrame([(1,), (2,)], "x int")
    for load in ("0", "1", "1"):
        add_load(rows, str(tmp_path / "table"), load)
    assert read_loads(spark, str(tmp_path / "table"), "x int").count() == 4
