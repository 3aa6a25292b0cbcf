"""Pair cells: the risk join, the (pair, value, value) rows and their 13 measures.

Measures are first aggregated per cell and day into decomposable partials
(counts, exact decimal sums, min, max, and the sum of squared deviations).
The daily statistics are finalised from them, and the all-time statistics
are the same partials merged over days, so the fact table is scanned and
joined once for both tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segwatch.functions.text import signed_parts
from segwatch.operators.pairs import explode_pairs

CELL_KEY = ("pair_id", "val_1", "val_2")
CELL_DAY_KEY = ("pair_id", "val_1", "val_2", "day")

MEASURES = (
    "count_tot",
    "price_sum",
    "price_min",
    "price_max",
    "price_avg",
    "price_std",
    "price_rsd",
    "frisk_tot_sum",
    "frisk_tot_neg",
    "frisk_tot_pos",
    "frisk_tot_avg",
    "frisk_avg_neg",
    "frisk_avg_pos",
)


#: Columns of the partial measures per cell and day.
DAY_PARTIALS = (
    "pair_id int, val_1 string, val_2 string, day date, count_tot long, n_price long, price_sum decimal(28,2), "
    "price_min decimal(18,2), price_max decimal(18,2), price_m2 double, n_risk long, risk_sum double, neg_sum double, "
    "pos_sum double"
)


def join_risk(orders: DataFrame, risk: DataFrame, account: str = "idnt_comp_fact") -> DataFrame:
    """Left-join each order row to the risk rows of its account, adding ``risk``.

    Exact text equality; a NULL account matches nothing.  An account with two
    risk rows gives two rows per order, as a relational left join does.  The
    join shuffles both sides on the account; adaptive execution splits the
    partitions of a hot account (one reseller holds a large share of rows).
    """
    r = risk.select(F.col(account).alias("_risk_account"), F.col("mtt_rk_12").alias("risk"))
    joined = orders.join(r, orders[account] == r["_risk_account"], "left")
    return joined.drop("_risk_account")


def pair_cells(joined: DataFrame, kept: list[tuple[int, str, str]]) -> DataFrame:
    """One row per joined row and kept pair: ``(order_id, pair_id, val_1, val_2, day, price, risk)``."""
    return explode_pairs(
        joined,
        kept,
        ["order_id", "day", F.col("total_price_ttc").alias("price"), F.col("risk")],
    ).select("order_id", "pair_id", "val_1", "val_2", "day", "price", "risk")


def _partial_aggs():
    return [
        F.count(F.lit(1)).alias("count_tot"),
        F.count("price").alias("n_price"),
        F.sum("price").alias("price_sum"),
        F.min("price").alias("price_min"),
        F.max("price").alias("price_max"),
        (F.coalesce(F.var_pop("price"), F.lit(0.0)) * F.count("price")).alias("price_m2"),
        F.count("risk").alias("n_risk"),
        F.sum("risk").alias("risk_sum"),
        F.sum("_neg").alias("neg_sum"),
        F.sum("_pos").alias("pos_sum"),
    ]


def cell_partials(cells: DataFrame, key: tuple[str, ...] = CELL_DAY_KEY) -> DataFrame:
    """Decomposable partial measures per cell (and day), from explicit pair-cell rows.

    ``price_m2`` is the sum of squared deviations from the cell mean; merging
    uses Chan's formula, which stays accurate where a sum of squares would not.
    """
    neg, pos = signed_parts("risk")
    return (
        cells.select(*key, "price", "risk", neg.alias("_neg"), pos.alias("_pos"))
        .groupBy(*key)
        .agg(*_partial_aggs())
    )


def pair_day_partials(
    joined: DataFrame, kept: list[tuple[int, str, str]], with_day: bool = True
) -> DataFrame:
    """Partial measures of every kept pair cell (and day) from risk-joined order rows.

    The rows are first brought together by day, as the risk join leaves every
    day in every partition.  Each row is then expanded once per kept pair
    inside the aggregation stage and combined there, so that few partial rows
    per cell and day are left to shuffle.  A large day may fill several
    partitions.
    """
    key = CELL_DAY_KEY if with_day else CELL_KEY
    carry = (["day"] if with_day else []) + [F.col("total_price_ttc").alias("price"), "risk"]
    if not kept:
        empty = joined.select(
            F.lit(None).cast("int").alias("pair_id"),
            F.lit(None).cast("string").alias("val_1"),
            F.lit(None).cast("string").alias("val_2"),
            *carry,
        ).where(F.lit(False))
        return cell_partials(empty, key)
    if with_day:
        used = dict.fromkeys(c for _, a, b in kept for c in (a, b))
        joined = joined.select("day", "total_price_ttc", "risk", *used).hint("rebalance", "day")
    return cell_partials(explode_pairs(joined, kept, carry), key)


def merge_partials(partials: DataFrame, key: tuple[str, ...] = CELL_KEY) -> DataFrame:
    """Merge per-day partials into partials of a coarser key (e.g. all time).

    The merged deviation sum is ``sum(m2_i) + sum(n_i * (mean_i - mean)^2)``;
    the window that supplies the overall mean shares the aggregate's shuffle.
    """
    w = Window.partitionBy(*key)
    n_all = F.sum("n_price").over(w)
    mean_all = F.sum(F.col("price_sum").cast("double")).over(w) / n_all
    mean_i = F.col("price_sum").cast("double") / F.col("n_price")
    spread = F.when(
        F.col("n_price") > 0, F.col("n_price") * F.pow(mean_i - mean_all, 2)
    ).otherwise(F.lit(0.0))
    return (
        partials.withColumn("_spread", spread)
        .groupBy(*key)
        .agg(
            F.sum("count_tot").alias("count_tot"),
            F.sum("n_price").alias("n_price"),
            F.sum("price_sum").alias("price_sum"),
            F.min("price_min").alias("price_min"),
            F.max("price_max").alias("price_max"),
            (F.sum("price_m2") + F.sum("_spread")).alias("price_m2"),
            F.sum("n_risk").alias("n_risk"),
            F.sum("risk_sum").alias("risk_sum"),
            F.sum("neg_sum").alias("neg_sum"),
            F.sum("pos_sum").alias("pos_sum"),
        )
    )


def finalize_measures(partials: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """The 13 measures from partials.

    price_std is the population deviation (0 for one value); price_rsd is
    NULL when the mean is 0; risk means divide by rows with risk, except
    frisk_avg_pos, which divides by every row.
    """
    n_price = F.col("n_price")
    price_avg = F.when(n_price > 0, F.col("price_sum").cast("double") / n_price)
    price_std = F.when(n_price > 0, F.sqrt(F.greatest(F.col("price_m2"), F.lit(0.0)) / n_price))
    n_risk = F.col("n_risk")
    return partials.select(
        *key,
        F.col("count_tot").cast("bigint").alias("count_tot"),
        F.col("price_sum").cast("decimal(38,2)").alias("price_sum"),
        F.col("price_min").cast("decimal(38,2)").alias("price_min"),
        F.col("price_max").cast("decimal(38,2)").alias("price_max"),
        price_avg.alias("price_avg"),
        price_std.alias("price_std"),
        F.try_divide(price_std, price_avg).alias("price_rsd"),
        F.col("risk_sum").cast("double").alias("frisk_tot_sum"),
        F.col("neg_sum").cast("double").alias("frisk_tot_neg"),
        F.col("pos_sum").cast("double").alias("frisk_tot_pos"),
        F.when(n_risk > 0, F.col("risk_sum") / n_risk).alias("frisk_tot_avg"),
        F.when(n_risk > 0, F.col("neg_sum") / n_risk).alias("frisk_avg_neg"),
        (F.col("pos_sum") / F.col("count_tot")).alias("frisk_avg_pos"),
    )


def pair_daily_stats(partials: DataFrame) -> DataFrame:
    """The 13 measures per kept pair cell and day (NULL day included)."""
    return finalize_measures(partials, CELL_DAY_KEY)


def pair_stats(partials: DataFrame) -> DataFrame:
    """The 13 measures per kept pair cell over all time, merged from the daily partials.

    A kept pair has fewer combinations than the cardinality limit, so this
    table has fewer than (kept pairs) x limit rows whatever the data size.
    """
    return finalize_measures(merge_partials(partials, CELL_KEY), CELL_KEY)


def pair_active_days(partials: DataFrame) -> DataFrame:
    """Distinct non-NULL days with activity per cell (0 for a cell seen only without a day).

    Bounded like :func:`pair_stats`: fewer than (kept pairs) x limit rows.
    """
    return partials.groupBy(*CELL_KEY).agg(F.count("day").alias("active_days"))
