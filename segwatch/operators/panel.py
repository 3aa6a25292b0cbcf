"""The series-by-day panel: calendar grid, daily totals, widened cells and shares.

Everything here runs on the top series only, so its size is bounded by
k x days x model pairs whatever the size of the order table.  Series carry
an integer ``series_id`` (their rank) so joins and windows use one key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segwatch.operators.series import null_safe_on, series_pair_values
from segwatch.settings import SERIES_KEYS, TOP_SERIES


DAILY_SUMS = (
    "day date, day_count long, n_price long, day_price_sum decimal(38,2), day_price_min decimal(18,2), "
    "day_price_max decimal(18,2)"
)


def daily_sums(facts: DataFrame) -> DataFrame:
    """What each day's orders add to its totals; sums of several loads can be added up."""
    return facts.groupBy("day").agg(
        F.count(F.lit(1)).alias("day_count"),
        F.count("total_price_ttc").alias("n_price"),
        F.sum("total_price_ttc").cast("decimal(38,2)").alias("day_price_sum"),
        F.min("total_price_ttc").alias("day_price_min"),
        F.max("total_price_ttc").alias("day_price_max"),
    )


def merge_daily_sums(sums: DataFrame) -> DataFrame:
    """Daily totals from the sums of one or more loads."""
    price = F.sum("day_price_sum").cast("decimal(38,2)")
    return sums.groupBy("day").agg(
        F.sum("day_count").alias("day_count"),
        price.alias("day_price_sum"),
        (price.cast("double") / F.sum("n_price")).alias("day_price_avg"),
        F.min("day_price_min").alias("day_price_min"),
        F.max("day_price_max").alias("day_price_max"),
    )


def daily_totals(facts: DataFrame) -> DataFrame:
    """Row count and price totals of every day, over the order rows themselves.

    Not risk-joined, so duplicate risk rows do not inflate the totals.
    """
    return merge_daily_sums(daily_sums(facts))


def densify_calendar(
    top: DataFrame,
    observed_days: DataFrame,
    start: dt.date,
    end: dt.date,
    keys: tuple[str, ...] = SERIES_KEYS,
    k: int = TOP_SERIES,
) -> DataFrame:
    """One row per top series and calendar day of ``[start, end]``.

    ``pos`` is the day's 0-based place in the period and ``observed`` tells
    whether the series has rows that day.  The observed days are first cut
    to the top series with a broadcast of the k top rows (null-safe keys).
    """
    grid = top.select(
        F.col("rank").alias("series_id"),
        *keys,
        "n_pairs",
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day"),
    ).withColumn("pos", F.datediff("day", F.lit(start)).cast("int"))
    ids = top.select(F.col("rank").alias("series_id"), *keys)
    seen = (
        observed_days.where(F.col("day").between(F.lit(start), F.lit(end)))
        .join(ids, null_safe_on(observed_days, ids, keys), "inner")
        .select(ids["series_id"], observed_days["day"])
        .distinct()
        .withColumn("observed", F.lit(True))
    )
    return grid.join(seen, ["series_id", "day"], "left").withColumn(
        "observed", F.coalesce(F.col("observed"), F.lit(False))
    )


def widen_cells(
    grid: DataFrame,
    stats: DataFrame,
    pairs: list[tuple[int, str, str]],
    measures: tuple[str, ...],
    carry: list,
    by_day: bool,
) -> DataFrame:
    """Attach to every grid row and model pair the measures of its cell.

    Plain equality on the values (NULL never matches).  ``matched`` tells
    whether the cell exists; unmatched rows get 0 in every measure while a
    matched cell keeps its NULLs.  The statistics are first cut to the cells
    of the grid's series with a semi join against their (pair, values) set.
    """
    expanded = series_pair_values(grid, pairs, carry)
    cell_key = ["pair_id", "val_1", "val_2"] + (["day"] if by_day else [])
    cells = expanded.select("pair_id", "val_1", "val_2").distinct()
    right = (
        stats.join(cells, ["pair_id", "val_1", "val_2"], "left_semi")
        .select(
            *[F.col(c).alias(f"_{c}") for c in cell_key],
            *measures,
            F.lit(True).alias("matched"),
        )
    )
    cond = None
    for c in cell_key:
        term = expanded[c] == right[f"_{c}"]
        cond = term if cond is None else cond & term
    joined = expanded.join(right, cond, "left")
    out = [expanded[c] for c in carry if c != "day"]
    if by_day:
        out.append(expanded["day"])
    out += [expanded["pair_id"], F.coalesce(right["matched"], F.lit(False)).alias("matched")]
    for m in measures:
        dtype = dict(stats.dtypes)[m]
        out.append(
            F.when(right["matched"].isNull(), F.lit(0).cast(dtype)).otherwise(right[m]).alias(m)
        )
    return joined.select(*out)


def daily_share(widened: DataFrame, totals: DataFrame) -> DataFrame:
    """Each cell's count, price sum, mean and max as shares of the day's totals.

    NULL when a numerator or divisor is NULL or the divisor is 0.
    """
    t = totals.select(
        F.col("day").alias("_tday"), "day_count", "day_price_sum", "day_price_avg", "day_price_max"
    )
    joined = widened.join(t, widened["day"] == t["_tday"], "left")
    return joined.select(
        *[c for c in widened.columns if c not in ("count_tot", "price_sum", "price_avg", "price_max", "matched")],
        F.try_divide(F.col("count_tot").cast("double"), F.col("day_count").cast("double")).alias("fs"),
        F.try_divide(F.col("price_sum").cast("double"), F.col("day_price_sum").cast("double")).alias("fp"),
        F.try_divide(F.col("price_avg"), F.col("day_price_avg")).alias("fa"),
        F.try_divide(F.col("price_max").cast("double"), F.col("day_price_max").cast("double")).alias("fm"),
    )


def pairs_side_by_side(panel: DataFrame, pair_ids: list[int], measures: tuple[str, ...]) -> DataFrame:
    """One row per ``series_id`` and ``day`` with the measures of all pairs in columns of their own.

    Columns are numbered by the place of the pair in ``pair_ids``, before any
    suffix: ``fs`` and ``fs_n`` of the first pair become ``fs_0`` and ``fs_0_n``.
    """
    cells = []
    for measure in measures:
        stem, mark, suffix = measure.partition("_")
        cells += [
            F.max(F.when(F.col("pair_id") == pair, F.col(measure))).alias(f"{stem}_{place}{mark}{suffix}")
            for place, pair in enumerate(pair_ids)
        ]
    days = panel.groupBy("series_id", "day")
    return days.agg(*cells) if cells else panel.select("series_id", "day").distinct()
