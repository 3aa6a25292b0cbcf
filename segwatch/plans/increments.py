"""Jobs that take in later loads of orders without reading the old ones again.

Like :mod:`segwatch.plans.jobs`, each takes ``(spark, folder)``; the folder also
holds ``order_feed.parquet``.  The functions with a ``store`` argument are the
parts that a daily schedule would call.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segwatch.operators import cells as C
from segwatch.operators import model as MD
from segwatch.operators import pairs as P
from segwatch.operators import panel as PN
from segwatch.operators.dimensions import derive_dimensions
from segwatch.plans.build import PanelBuild
from segwatch.plans.jobs import ingest_order_feed
from segwatch.plans.score import SCORE_COLUMNS, residual_rows, scored_days
from segwatch.session import run_dir
from segwatch.settings import SERIES_KEYS
from segwatch.sources import sinks
from segwatch.sources.loads import add_load, read_loads
from segwatch.sources.tables import read_ae_weights, read_financial_risk, read_order_feed, read_scoring_orders

LOAD_DAY = "load_day"


def store_pair_sketches(facts: DataFrame, store: str) -> None:
    """Add one small sketch per dimension pair and ``load_day`` to the table ``store``.

    A day that is already there is replaced, so a repeated load has no effect.
    """
    sketches = P.pair_sketches(facts, by=(LOAD_DAY,))
    sketches.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(LOAD_DAY).parquet(store)


def incremental_pair_sketches(spark: SparkSession, folder: str) -> DataFrame:
    """Cardinality of every dimension pair after the first load and after each day of the feed."""
    store = f"{run_dir(spark, 'incremental_pair_sketches')}/sketches"
    first = derive_dimensions(read_scoring_orders(spark, folder))
    store_pair_sketches(first.withColumn(LOAD_DAY, F.lit(None).cast("date")), store)
    feed = read_order_feed(spark, folder)
    days = derive_dimensions(feed, keep=("order_id", "recorded_date", "arrived_at"))
    store_pair_sketches(days.withColumn(LOAD_DAY, F.to_date("arrived_at")), store)
    sketches = spark.read.schema(f"pair_idx int, sketch binary, {LOAD_DAY} date").parquet(store)
    return P.growing_cardinality(sketches, LOAD_DAY)


def store_panel_statistics(build: PanelBuild, store: str) -> None:
    """Store what scoring needs of the orders so far: kept pairs, top series, pair cells and totals by day."""
    sinks.write_stage(build.kept_frame, f"{store}/pairs")
    sinks.write_stage(build.top, f"{store}/top_series")
    add_load(build.partials, f"{store}/cells", "first")
    add_load(PN.daily_sums(build.facts), f"{store}/totals", "first")


def take_in_orders(orders: DataFrame, risk: DataFrame, store: str, load: str) -> None:
    """Add later orders to stored panel statistics; the same ``load`` taken in again replaces itself."""
    facts = derive_dimensions(orders)
    kept = [tuple(r) for r in orders.sparkSession.read.parquet(f"{store}/pairs").select("pair_id", "col_1", "col_2").collect()]
    add_load(C.pair_day_partials(C.join_risk(facts, risk), kept), f"{store}/cells", load)
    add_load(PN.daily_sums(facts), f"{store}/totals", load)


def stored_panel(spark: SparkSession, store: str, start: dt.date, end: dt.date) -> PanelBuild:
    """The panel of the stored top series over any period, from all loads taken in so far."""
    pairs = spark.read.parquet(f"{store}/pairs").withColumn("kept", F.lit(True)).collect()
    cells = C.merge_partials(read_loads(spark, f"{store}/cells", C.DAY_PARTIALS), C.CELL_DAY_KEY)
    totals = PN.merge_daily_sums(read_loads(spark, f"{store}/totals", PN.DAILY_SUMS))
    return PanelBuild.from_statistics(cells, totals, spark.read.parquet(f"{store}/top_series"), pairs, start, end)


def score_arrived_days(
    spark: SparkSession, folder: str, start: dt.date = dt.date(2025, 3, 3), first_new: dt.date = dt.date(2026, 1, 3),
    end: dt.date = dt.date(2026, 3, 3),
) -> DataFrame:
    """Score the days that the order feed brought, with the orders before it only as stored statistics."""
    out = run_dir(spark, "score_arrived_days")
    store_panel_statistics(PanelBuild.from_folder(spark, folder), f"{out}/statistics")
    feed = ingest_order_feed(spark, folder)
    take_in_orders(feed, read_financial_risk(spark, folder), f"{out}/statistics", "feed")
    panel = stored_panel(spark, f"{out}/statistics", start, end)
    scored = scored_days(residual_rows(panel.load_series()), MD.load_params(read_ae_weights(spark, folder)))
    new = panel.with_keys(scored).where(F.col("day") >= F.lit(first_new)).select(*SERIES_KEYS, *SCORE_COLUMNS)
    stored = sinks.write_stage(new, f"{out}/scores")
    sinks.write_results_table(stored, f"{out}/results")
    return stored
