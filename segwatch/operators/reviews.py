"""Reports that help a reviewer judge anomaly scores, and the risk in force per order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segwatch.settings import SERIES_KEYS


def with_risk_in_force(facts: DataFrame, history: DataFrame) -> DataFrame:
    """``facts`` with ``risk``, the amount that holds for their account on their ``day``, and its ``valid_from``.

    A statement holds from ``valid_from`` until the account's next one.  Of
    several on one date the lowest amount holds, a NULL one only if alone.
    Each order meets at most one statement, so none counts twice.
    """
    dated = history.where("valid_from IS NOT NULL").groupBy("idnt_comp_fact", "valid_from").agg(
        F.min("mtt_rk_12").alias("risk")
    )
    until = F.lead("valid_from").over(Window.partitionBy("idnt_comp_fact").orderBy("valid_from"))
    spans = dated.select(F.col("idnt_comp_fact").alias("_account"), "valid_from", "risk", until.alias("_until"))
    holds = (
        (F.col("idnt_comp_fact") == F.col("_account"))
        & (F.col("day") >= F.col("valid_from"))
        & (F.col("_until").isNull() | (F.col("day") < F.col("_until")))
    )
    return facts.join(spans, holds, "left").drop("_account", "_until")


def risk_in_force(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Every order with the risk amount that holds for its account on its day."""
    days = orders.select("order_id", "idnt_comp_fact", F.to_date("recorded_date").alias("day"))
    return with_risk_in_force(days, history).select("order_id", "idnt_comp_fact", "day", "valid_from", "risk")


def scores_by_dimension(scored: DataFrame, keys: tuple[str, ...] = SERIES_KEYS) -> DataFrame:
    """Mean and largest score of every day and single key value, against the day's mean.

    Padded and edge days are left out.  Each segment-day counts once in every
    dimension, so a common cause stands out as one value with a high ``excess``.
    """
    values = F.array(*[F.struct(F.lit(k).alias("dimension"), F.col(k).alias("value")) for k in keys])
    rows = scored.where("NOT is_padded AND NOT is_edge").select("day", "mse_auto", F.inline(values))
    groups = rows.groupBy("day", "dimension", "value").agg(
        F.count(F.lit(1)).alias("n_series"), F.avg("mse_auto").alias("mean_mse"), F.max("mse_auto").alias("max_mse"),
        F.sum("mse_auto").alias("_sum"), F.count("mse_auto").alias("_n"),
    )
    day = Window.partitionBy("day", "dimension")
    mean = F.try_divide(F.sum("_sum").over(day), F.sum("_n").over(day))
    return groups.withColumn("day_mean_mse", mean).select(
        "day", "dimension", "value", "n_series", "mean_mse", "max_mse", "day_mean_mse",
        F.try_divide("mean_mse", "day_mean_mse").alias("excess"),
    )


def anomaly_episodes(listed: DataFrame, keys: tuple[str, ...] = SERIES_KEYS) -> DataFrame:
    """Alerts of one segment on consecutive days, joined into one row per episode."""
    order = F.row_number().over(Window.partitionBy(*keys).orderBy("day"))
    runs = listed.select(*keys, "day", "mse_auto", F.date_sub("day", order).alias("_run"))
    episodes = runs.groupBy(*keys, "_run").agg(
        F.min("day").alias("start_day"), F.max("day").alias("end_day"), F.count(F.lit(1)).cast("int").alias("n_days"),
        F.max("mse_auto").alias("peak_mse"), F.min(F.struct(-F.col("mse_auto"), "day")).getField("day").alias("peak_day"),
        F.avg("mse_auto").alias("mean_mse"),
    )
    return episodes.drop("_run")


def pair_moves(shares: DataFrame, flagged: DataFrame, pairs: DataFrame, keys: tuple[str, ...] = SERIES_KEYS) -> DataFrame:
    """How far each pair cell of a flagged segment-day lies from the segment's own history.

    ``shares`` are the standardised shares of every series, day and pair,
    ``flagged`` names days by ``series_id``, ``pairs`` the dimensions by
    ``pair_id``.  ``move`` is the larger of the two standardised shares in
    absolute terms, so that a fall counts like a rise; rank 1 moved most.
    """
    usual = shares.groupBy("series_id", "pair_id").agg(F.avg("fs").alias("fs_usual"), F.avg("fp").alias("fp_usual"))
    rows = shares.join(flagged, ["series_id", "day"]).join(usual, ["series_id", "pair_id"])
    rows = rows.join(pairs.select("pair_id", "col_1", "col_2"), "pair_id")
    value = _values(keys)
    move = F.greatest(F.abs("fs_n"), F.abs("fp_n"))
    order = Window.partitionBy("series_id", "day").orderBy(F.round("move", 9).desc_nulls_last(), "pair_id")
    return rows.withColumn("move", move).select(
        *keys, "day", "pair_id", "col_1", "col_2", value[F.col("col_1")].alias("val_1"), value[F.col("col_2")].alias("val_2"),
        "fs", "fp", "fs_usual", "fp_usual", "fs_n", "fp_n", "move", F.row_number().over(order).cast("int").alias("rank"),
    )


def _values(names: tuple[str, ...]) -> Column:
    return F.create_map(*[x for k in names for x in (F.lit(k), F.col(k))])


def cell_orders(facts: DataFrame, moves: DataFrame, keys: tuple[str, ...] = SERIES_KEYS) -> DataFrame:
    """The orders of the cell that moved most on each flagged segment-day; a shared cell is taken once."""
    cells = moves.where("rank = 1 AND move IS NOT NULL").select("day", "pair_id", "col_1", "col_2", "val_1", "val_2").distinct()
    orders = facts.select(
        "day", "order_id", "recorded_date", "total_price_ttc", "idnt_comp_fact", _values(keys).alias("_values")
    )
    inside = (F.col("_values")[F.col("col_1")] == F.col("val_1")) & (F.col("_values")[F.col("col_2")] == F.col("val_2"))
    return orders.join(cells, "day").where(inside).select(
        "day", "pair_id", "val_1", "val_2", "order_id", "recorded_date", "total_price_ttc", "idnt_comp_fact"
    )
