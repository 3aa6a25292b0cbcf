"""Jobs of the panel chain against the same sums written plainly in pandas, and what the storing jobs leave behind."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from segwatch.operators.dimensions import derive_dimensions
from segwatch.operators.preprocess import series_zscore
from segwatch.plans import jobs
from segwatch.plans.build import PanelBuild
from segwatch.session import work_dir
from segwatch.settings import SERIES_KEYS
from segwatch.sources.tables import read_scoring_orders

KEYS = list(SERIES_KEYS)


@pytest.fixture(scope="module")
def build(spark, small_dir):
    b = PanelBuild.from_folder(spark, small_dir)
    b.__dict__["panel"] = b.panel.checkpoint()
    return b


@pytest.fixture(scope="module")
def orders(spark, small_dir):
    return derive_dimensions(read_scoring_orders(spark, small_dir)).toPandas()


@pytest.fixture
def stored(spark):
    """Folders that jobs have written below the work folder since the test began."""
    root = work_dir(spark).removeprefix("file:")
    before = set(Path(root).glob("segwatch/*/*"))
    return lambda: set(Path(root).glob("segwatch/*/*")) - before


def test_catalog_holds_every_combination_once(spark, small_dir, orders):
    found = [tuple(r[k] for k in KEYS) for r in jobs.series_catalog(spark, small_dir).collect()]
    assert len(found) == len(set(found))
    assert set(found) == {tuple(None if pd.isna(v) else v for v in row) for row in orders[KEYS].itertuples(index=False)}


def test_day_totals_are_attached_to_every_series(spark, small_dir, orders):
    rows = jobs.join_daily_totals(spark, small_dir).toPandas()
    own = orders.groupby("day").agg(n=("order_id", "size"), price=("total_price_ttc", lambda x: sum(v for v in x if v is not None)))
    assert (rows.groupby("day").size() == len(rows) / 367).all()
    for row in rows.drop_duplicates("day").itertuples():
        if row.day in own.index:
            assert row.day_count == own.n[row.day] and row.day_price_sum == own.price[row.day]
        else:
            assert pd.isna(row.day_count)


def test_shares_are_those_of_the_whole_day(build, orders):
    pair, first, second = build.model_pairs[0]
    joined = build.joined.select(first, second, "day").toPandas()  # an account with two risk rows counts twice
    cells = joined.dropna().groupby([first, second, "day"]).size()
    days = orders.groupby("day").size()
    rows = build.panel.where(F.col("pair_id") == pair).sample(0.05, 3).collect()
    assert rows
    for row in rows:
        count = cells.get((row[first], row[second], row["day"]), 0)
        assert row["fs"] == pytest.approx(count / days[row["day"]]) if row["day"] in days else row["fs"] is None


def test_loaded_range_and_its_standard_scores(spark, small_dir, build):
    low, high = dt.date(2025, 3, 1), dt.date(2025, 4, 30)
    loaded = jobs.load_series(spark, small_dir, low, high)
    whole = build.panel.where(F.col("day").between(F.lit(low), F.lit(high))).select(*loaded.columns)
    assert loaded.count() == whole.count() > 0 and loaded.exceptAll(whole).count() == 0
    rows = series_zscore(build.load_series(low, high)).toPandas().sort_values("day")
    for _, own in list(rows.groupby(["series_id", "pair_id"]))[:40]:
        x = own["fs"].to_numpy(float)
        known = x[~np.isnan(x)]
        if len(known) < 2 or known.min() == known.max():
            assert own["fs_n"].isna().all()
        else:
            assert np.allclose(own["fs_n"], (x - known.mean()) / known.std(ddof=1), equal_nan=True)


def test_build_panel_stores_its_parts(spark, small_dir, build, stored):
    panel = jobs.build_panel(spark, small_dir)
    columns = [*KEYS, "day", "pair_id"]
    assert panel.select(*columns).exceptAll(build.panel.select(*columns)).count() == 0 and panel.count() == build.panel.count()
    made = {p.name for run in stored() for p in run.iterdir()}
    assert {"panel", "pairs", "pair_stats", "pair_daily_stats", "series_coverage", "daily_totals"} <= made


def test_feature_tables_and_pair_statistics_agree(spark, small_dir, build):
    daily = jobs.build_pair_statistics(spark, small_dir)
    assert daily.count() == build.daily_stats.count()
    features = jobs.build_feature_tables(spark, small_dir)
    assert features.count() == build.top.count() * 367 * len(build.model_pairs)
    pair, first, second = build.model_pairs[0]
    cells = daily.where(F.col("pair_id") == pair).select(F.col("val_1").alias(first), F.col("val_2").alias(second), "day", F.col("count_tot").alias("n"))
    matched = features.where((F.col("pair_id") == pair) & F.col("matched")).join(cells, [first, second, "day"])
    assert matched.count() > 0 and matched.where("count_tot <> n").count() == 0


def test_chosen_period_equals_the_default_range_on_shared_settings(spark, small_dir):
    low, high = dt.date(2025, 1, 1), dt.date(2026, 1, 2)
    chosen = jobs.score_chosen_period(spark, small_dir, low, high).select(*KEYS, "day", F.round("mse_auto", 9))
    usual = jobs.scored_frame(spark, small_dir).select(*KEYS, "day", F.round("mse_auto", 9))
    assert chosen.count() == usual.count() and chosen.exceptAll(usual).count() == 0


def test_training_scores_every_series_day(spark, small_dir, build, stored):
    scored = jobs.train_autoencoder(spark, small_dir, epochs=1, units=3)
    assert scored.count() == build.top.count() * 367 and scored.where("mse_auto IS NULL OR isnan(mse_auto)").count() == 0
    assert {"model", "scores", "scores_csv"} <= {p.name for run in stored() for p in run.iterdir()}
