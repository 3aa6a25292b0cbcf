"""Series (segments): catalog, observed days, coverage, histogram and the top k.

A series is one combination of the six series dimensions; NULL is a key
value of its own.  Coverage measures how many days the series' pair cells
are active, not the series' own orders.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segwatch.operators.pairs import explode_pairs
from segwatch.settings import CARDINALITY_LIMIT, HISTOGRAM_BINS, SERIES_KEYS, TOP_SERIES


def null_safe_on(left: DataFrame, right: DataFrame, keys: tuple[str, ...]) -> Column:
    """Join condition on ``keys`` where NULL equals NULL and nothing else."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def series_catalog(facts: DataFrame, keys: tuple[str, ...] = SERIES_KEYS) -> DataFrame:
    """Every distinct combination of the series dimensions."""
    return facts.select(*keys).distinct()


def series_days(facts: DataFrame, keys: tuple[str, ...] = SERIES_KEYS) -> DataFrame:
    """Days on which each series has rows, with the row count (NULL day included)."""
    return facts.groupBy("day", *keys).agg(F.count(F.lit(1)).alias("n_rows"))


def series_pair_values(
    frame: DataFrame, pairs: list[tuple[int, str, str]], carry: list
) -> DataFrame:
    """One row per input row and model pair with the row's two values of that pair."""
    return explode_pairs(frame, pairs, carry)


def attach_active_days(
    catalog: DataFrame,
    active_days: DataFrame,
    pairs: list[tuple[int, str, str]],
    keys: tuple[str, ...] = SERIES_KEYS,
    limit: int = CARDINALITY_LIMIT,
) -> DataFrame:
    """Each series' active-day count ``st`` of each model pair cell it belongs to.

    Plain equality on the cell values, so a NULL value never matches and
    gives 0.  The active-day table has fewer than (pairs x cardinality
    limit) rows, a bound independent of the data size, so it is broadcast.
    """
    if not pairs:
        return catalog.select(*keys).withColumn("pair_id", F.lit(None).cast("int")).withColumn(
            "st", F.lit(0).cast("bigint")
        ).where(F.lit(False))
    expanded = series_pair_values(catalog, pairs, list(keys))
    cells = active_days.select(
        "pair_id", F.col("val_1").alias("_v1"), F.col("val_2").alias("_v2"), "active_days"
    )
    joined = expanded.join(
        cells,
        (expanded["pair_id"] == cells["pair_id"])
        & (expanded["val_1"] == cells["_v1"])
        & (expanded["val_2"] == cells["_v2"]),
        "left",
    )
    return joined.select(
        *[expanded[k] for k in keys],
        expanded["pair_id"],
        F.coalesce(cells["active_days"], F.lit(0)).cast("bigint").alias("st"),
    )


def series_coverage(
    attached: DataFrame, catalog: DataFrame, period_days: int, keys: tuple[str, ...] = SERIES_KEYS
) -> DataFrame:
    """Usable pairs, active days and share of the period covered, for every series of ``catalog``.

    n_pairs counts model pairs with st > 0; avg_steps = sum(st) / n_pairs and
    avg_steps_percent = avg_steps / period_days, both NULL at 0 usable pairs.
    """
    # one inactive row each, so that a series stays even when no pair is kept
    listed = catalog.select(*keys, F.lit(0).cast("bigint").alias("st"))
    agg = attached.select(*keys, "st").unionByName(listed).groupBy(*keys).agg(
        F.count_if(F.col("st") > 0).cast("int").alias("n_pairs"),
        F.coalesce(F.sum("st"), F.lit(0)).cast("double").alias("somme_tot"),
    )
    avg_steps = F.when(F.col("n_pairs") > 0, F.col("somme_tot") / F.col("n_pairs"))
    return agg.select(
        *keys,
        "n_pairs",
        "somme_tot",
        avg_steps.alias("avg_steps"),
        (avg_steps / F.lit(float(period_days))).alias("avg_steps_percent"),
    )


def coverage_histogram(coverage: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width bins of ``avg_steps_percent`` between its minimum and maximum.

    The last bin is closed; equal extremes widen the range by 0.5 each way;
    empty bins count 0, so there are always ``bins`` rows.  The two extremes
    are one small aggregate brought to the driver as literals.
    """
    x = coverage.select(F.col("avg_steps_percent").alias("x")).where(F.col("x").isNotNull())
    lo, hi = x.agg(F.min("x"), F.max("x")).first()
    spark = coverage.sparkSession
    if lo is None:
        lo, hi = -0.5, 0.5
    elif lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins

    def edge(b):
        return F.lit(lo) + (b - 1) * F.lit(width)

    # First guess from the width, then moved so that lo_b <= x < lo_(b+1)
    # holds for the very edges that are reported.
    guess = F.floor((F.col("x") - F.lit(lo)) / F.lit(width)).cast("int") + 1
    exact = (
        F.when(F.col("x") < edge(guess), guess - 1)
        .when(F.col("x") >= edge(guess + 1), guess + 1)
        .otherwise(guess)
    )
    counts = (
        x.select(F.least(F.greatest(exact, F.lit(1)), F.lit(bins)).alias("bin"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    counts = counts.withColumn("bin", F.col("bin").cast("int"))
    return grid.join(counts, "bin", "left").select(
        "bin",
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lo"),
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


def series_order(keys: tuple[str, ...] = SERIES_KEYS) -> list[Column]:
    """Canonical order of series: keys ascending by character code, NULL after values."""
    return [F.col(k).asc_nulls_last() for k in keys]


def top_series(
    coverage: DataFrame, k: int = TOP_SERIES, keys: tuple[str, ...] = SERIES_KEYS
) -> DataFrame:
    """The k series with the highest coverage, ties by keys; ``rank`` 1..k.

    ``orderBy().limit()`` runs as a distributed top-k (each task keeps k
    rows); only the k survivors are numbered, in one bounded partition.
    """
    best = (
        coverage.where(F.col("avg_steps_percent").isNotNull())
        .orderBy(F.col("avg_steps_percent").desc(), *series_order(keys))
        .limit(k)
    )
    w = Window.orderBy(F.col("avg_steps_percent").desc(), *series_order(keys))
    return best.select(
        *keys,
        F.row_number().over(w).cast("int").alias("rank"),
        "n_pairs",
        "avg_steps_percent",
    )
