"""From raw orders to the normalised series-by-day panel.

:class:`PanelBuild` declares the whole chain lazily; properties are
evaluated once per instance.  The only action on the way is the collection
of the pair table (one row per candidate pair, 45 for ten dimensions),
because the kept pairs decide which columns the later plans read.
"""

from __future__ import annotations

import datetime as dt
from copy import copy
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segwatch.operators import cells as C
from segwatch.operators import pairs as P
from segwatch.operators import panel as PN
from segwatch.operators import series as S
from segwatch.operators.dimensions import derive_dimensions
from segwatch.session import literal_frame, tune_for_jobs, work_dir
from segwatch.settings import (
    CARDINALITY_LIMIT,
    DIMENSIONS,
    PERIOD_END,
    PERIOD_START,
    SERIES_KEYS,
    TOP_SERIES,
    period_days,
)
from segwatch.sources.tables import read_financial_risk, read_scoring_orders

#: Rows of the first look at the pairs, as a multiple of the cardinality limit.
FIRST_LOOK = 10

WIDEN_DAILY_MEASURES = ("count_tot", "price_sum", "price_max", "price_avg")
WIDEN_OVERALL_MEASURES = ("count_tot", "price_sum", "price_std", "frisk_tot_sum", "frisk_avg_pos")


class PanelBuild:
    """The panel-building chain over one order table and one risk table."""

    def __init__(
        self,
        orders: DataFrame,
        risk: DataFrame | None = None,
        *,
        start: dt.date = PERIOD_START,
        end: dt.date = PERIOD_END,
        k: int = TOP_SERIES,
        limit: int = CARDINALITY_LIMIT,
        keys: tuple[str, ...] = SERIES_KEYS,
        dims: tuple[str, ...] = DIMENSIONS,
        materialize: bool = True,
        scan_partitions: int | None = None,
    ):
        self.spark: SparkSession = orders.sparkSession
        self.materialize = materialize
        tune_for_jobs(self.spark)
        # a table stored as one unsplittable file can be spread over more tasks
        self.orders = orders.repartition(scan_partitions) if scan_partitions else orders
        self.risk = risk
        self.start, self.end, self.k, self.limit = start, end, k, limit
        self.keys, self.dims = keys, dims

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, verify: bool = True, **kw) -> "PanelBuild":
        """Read ``scoring_orders`` and ``financial_risk`` from a folder of Parquet tables."""
        return cls(
            read_scoring_orders(spark, folder, verify),
            read_financial_risk(spark, folder, verify),
            **kw,
        )

    @classmethod
    def from_statistics(
        cls, partials: DataFrame, totals: DataFrame, top: DataFrame, pairs: list, start: dt.date, end: dt.date
    ) -> "PanelBuild":
        """A panel over stored statistics, without the orders behind them.

        ``pairs`` are rows of the pair table.  The panel's ``observed`` flags
        need the orders, so they are all false here.
        """
        build = cls(partials, start=start, end=end)
        unseen = top.select(*build.keys, F.lit(None).cast("date").alias("day")).where(F.lit(False))
        build.__dict__ |= {"partials": partials, "totals": totals, "top": top, "pair_rows": pairs, "observed": unseen}
        return build

    # -- dimensions and pairs -------------------------------------------------
    @cached_property
    def facts(self) -> DataFrame:
        return derive_dimensions(self.orders)

    @cached_property
    def pair_cardinality(self) -> DataFrame:
        return P.pair_cardinality(self.facts, self.dims)

    @cached_property
    def ranked_pairs(self) -> DataFrame:
        return P.rank_pairs(self.pair_cardinality)

    @cached_property
    def pair_rows(self) -> list:
        """The ranked pair table on the driver (one row per candidate pair)."""
        return sorted(P.mark_kept(self.ranked_pairs, self.limit).collect(), key=lambda r: r["pair_id"])

    @cached_property
    def pairs_frame(self) -> DataFrame:
        schema = T.StructType(
            [
                T.StructField("pair_id", T.IntegerType()),
                T.StructField("col_1", T.StringType()),
                T.StructField("col_2", T.StringType()),
                T.StructField("cardinality", T.LongType()),
                T.StructField("kept", T.BooleanType()),
            ]
        )
        rows = [tuple(r[f.name] for f in schema.fields) for r in self.pair_rows]
        return literal_frame(self.spark, rows, schema)

    @cached_property
    def kept(self) -> list[tuple[int, str, str]]:
        """Kept pairs and their ids; the others are counted only where the pair table is asked for."""
        rows = self.__dict__.get("pair_rows")
        if rows is None:
            part = FIRST_LOOK * self.limit / max(1, self.orders.count())
            look = derive_dimensions(self.orders.sample(part, seed=1)) if part < 1 else None
            return P.pairs_below(self.facts, self.limit, self.dims, look)
        return [(r["pair_id"], r["col_1"], r["col_2"]) for r in rows if r["kept"]]

    @cached_property
    def model_pairs(self) -> list[tuple[int, str, str]]:
        keys = set(self.keys)
        return [p for p in self.kept if p[1] in keys and p[2] in keys]

    @cached_property
    def kept_frame(self) -> DataFrame:
        return self.pairs_frame.where("kept").drop("kept").orderBy("pair_id")

    # -- pair cells -------------------------------------------------------------
    @cached_property
    def joined(self) -> DataFrame:
        if self.risk is None:
            raise ValueError("this step needs the risk table")
        return C.join_risk(self.facts, self.risk)

    @cached_property
    def cells(self) -> DataFrame:
        return C.pair_cells(self.joined, self.kept)

    @cached_property
    def partials(self) -> DataFrame:
        """Daily partial measures per kept pair cell, materialised once.

        They feed the daily and all-time statistics, the active days and the
        widened panel.  A kept pair has fewer cells than the cardinality
        limit, so the table holds fewer than (kept pairs x limit x days)
        rows; it is checkpointed to the shared folder rather than recomputed
        from the fact table for each consumer.
        """
        frame = C.pair_day_partials(self.joined, self.kept)
        return self._materialize(frame)

    def use_partials(self, frame: DataFrame) -> None:
        """Replace the daily partials with a stored or checkpointed copy."""
        self.__dict__["partials"] = frame
        for name in ("daily_stats", "stats", "active_days"):
            self.__dict__.pop(name, None)

    @cached_property
    def daily_stats(self) -> DataFrame:
        return C.pair_daily_stats(self.partials)

    @cached_property
    def stats(self) -> DataFrame:
        return C.pair_stats(self.partials)

    @cached_property
    def active_days(self) -> DataFrame:
        return C.pair_active_days(self.partials)

    def over(self, start: dt.date, end: dt.date) -> "PanelBuild":
        """The same pairs and top series with a panel over other days, both ends inclusive."""
        if end < start:
            raise ValueError(f"the period ends on {end}, before it starts on {start}")
        other = copy(self)
        other.__dict__ |= {"partials": self.partials, "top": self.top, "start": start, "end": end}
        for name in ("grid", "widened_daily", "shares", "panel", "coverage"):
            other.__dict__.pop(name, None)
        return other

    # -- series -----------------------------------------------------------------
    @cached_property
    def catalog(self) -> DataFrame:
        return S.series_catalog(self.facts, self.keys)

    @cached_property
    def observed(self) -> DataFrame:
        return S.series_days(self.facts, self.keys)

    @cached_property
    def attached(self) -> DataFrame:
        return S.attach_active_days(
            self.catalog, self.active_days, self.model_pairs, self.keys, self.limit
        )

    @cached_property
    def coverage(self) -> DataFrame:
        return S.series_coverage(
            self.attached, self.catalog, period_days(self.start, self.end), self.keys
        )

    @cached_property
    def top(self) -> DataFrame:
        """The k best-covered series, materialised once (at most k rows)."""
        return self._materialize(S.top_series(self.coverage, self.k, self.keys))

    def _materialize(self, frame: DataFrame) -> DataFrame:
        if not self.materialize:
            return frame
        work_dir(self.spark)
        return frame.checkpoint(eager=True)

    # -- panel ------------------------------------------------------------------
    @cached_property
    def totals(self) -> DataFrame:
        return PN.daily_totals(self.facts)

    @cached_property
    def grid(self) -> DataFrame:
        return PN.densify_calendar(self.top, self.observed, self.start, self.end, self.keys, self.k)

    @cached_property
    def widened_daily(self) -> DataFrame:
        carry = ["series_id", *self.keys, "day", "pos", "n_pairs"]
        return PN.widen_cells(
            self.grid, self.daily_stats, self.model_pairs, WIDEN_DAILY_MEASURES, carry, by_day=True,
        )

    @cached_property
    def widened_overall(self) -> DataFrame:
        return PN.widen_cells(
            self.catalog, self.stats, self.model_pairs, WIDEN_OVERALL_MEASURES,
            list(self.keys), by_day=False,
        )

    @cached_property
    def shares(self) -> DataFrame:
        in_period = self.totals.where(F.col("day").between(F.lit(self.start), F.lit(self.end)))
        return PN.daily_share(self.widened_daily, in_period)

    @cached_property
    def panel(self) -> DataFrame:
        """One row per top series, period day and model pair with ``fs``, ``fp`` and ``n_pairs``."""
        return self.shares.select(
            "series_id", *self.keys, "day", "pos", "pair_id", "fs", "fp", "n_pairs"
        )

    def load_series(self, date_min: dt.date | None = None, date_max: dt.date | None = None) -> DataFrame:
        """The panel restricted to an inclusive date range (default: the whole period)."""
        lo = date_min or self.start
        hi = date_max or self.end
        return self.panel.where(F.col("day").between(F.lit(lo), F.lit(hi)))

    def with_keys(self, frame: DataFrame) -> DataFrame:
        """Attach the six series keys to a frame keyed by ``series_id``.

        The top-series table has at most k rows, so it is broadcast.
        """
        ids = self.top.select(F.col("rank").alias("series_id"), *self.keys)
        return frame.join(ids, "series_id", "inner")
