"""Later loads: the result is that of all orders together, and a repeated load has no effect."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from segwatch.operators import pairs as P
from segwatch.operators.dimensions import derive_dimensions
from segwatch.plans import increments as I
from segwatch.plans.build import PanelBuild
from segwatch.plans.jobs import ingest_order_feed
from segwatch.sources.tables import read_financial_risk, read_order_feed, read_scoring_orders


def test_sketches_follow_the_exact_cardinality(spark, small_dir, tmp_path):
    store = str(tmp_path / "sketches")
    first = derive_dimensions(read_scoring_orders(spark, small_dir)).withColumn("load_day", F.lit(None).cast("date"))
    feed = derive_dimensions(read_order_feed(spark, small_dir), keep=("order_id", "recorded_date", "arrived_at"))
    feed = feed.withColumn("load_day", F.to_date("arrived_at"))

    def estimates():
        stored = spark.read.schema("pair_idx int, sketch binary, load_day date").parquet(store)
        return {tuple(r)[:3]: r["approx_cardinality"] for r in P.growing_cardinality(stored, "load_day").collect()}

    I.store_pair_sketches(first, store)
    I.store_pair_sketches(feed, store)
    once = estimates()
    I.store_pair_sketches(feed, store)
    I.store_pair_sketches(first, store)
    assert estimates() == once
    days = sorted({k[0] for k in once if k[0]})
    assert len(once) == 45 * (1 + len(days))
    for day in (None, days[len(days) // 2], days[-1]):
        seen = first.select(*P.DIMENSIONS).unionByName(feed.where(F.col("load_day") <= F.lit(day)).select(*P.DIMENSIONS))
        for row in P.pair_cardinality(seen).collect():
            assert once[day, row["col_1"], row["col_2"]] == pytest.approx(row["cardinality"], rel=0.05)


def test_pairs_kept_without_counting_the_wide_ones(spark, small_dir):
    for limit in (1000, 30, 3):  # the lower ones look at a part of the rows first
        short, whole = (PanelBuild.from_folder(spark, small_dir, limit=limit) for _ in range(2))
        assert whole.pair_rows and short.kept == whole.kept


def test_panel_of_two_loads_equals_that_of_all_orders(spark, small_dir, tmp_path):
    first = PanelBuild.from_folder(spark, small_dir)
    store, start, end = str(tmp_path / "statistics"), dt.date(2025, 12, 1), dt.date(2026, 3, 3)
    I.store_panel_statistics(first, store)
    feed, risk = ingest_order_feed(spark, small_dir), read_financial_risk(spark, small_dir)
    for _ in range(2):
        I.take_in_orders(feed, risk, store, "feed")
    columns = ["series_id", "day", "pair_id", F.round("fs", 9), F.round("fp", 9)]
    found = I.stored_panel(spark, store, start, end).load_series().select(*columns)
    orders = read_scoring_orders(spark, small_dir)
    fresh = PanelBuild(orders.unionByName(feed.select(*orders.columns)), risk, start=start, end=end)
    fresh.__dict__ |= {"kept": first.kept, "top": first.top}
    wanted = fresh.load_series().select(*columns)
    assert found.count() == wanted.count() > 0
    assert found.exceptAll(wanted).count() == 0
