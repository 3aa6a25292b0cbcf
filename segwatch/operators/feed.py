"""One current record per order out of a feed with re-deliveries and corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_versions(feed: DataFrame, key: str = "order_id", arrival: str = "arrived_at") -> DataFrame:
    """The version of every order that first arrived last.

    Records that agree in all columns but ``arrival`` are one version, which
    counts from its first arrival; a late copy of an old version therefore
    does not undo a correction.  ``n_latest`` above 1 marks an order whose
    latest versions arrived at the same moment, so none of them is current.
    All three steps aggregate before they shuffle: copies of one order never
    meet as rows.
    """
    columns = [c for c in feed.columns if c != arrival]
    versions = feed.groupBy(*columns).agg(F.min(arrival).alias(arrival), F.count("*").alias("_copies"))
    moments = versions.groupBy(key, arrival).agg(
        F.any_value(F.struct(*columns)).alias("_row"), F.count("*").alias("_versions"), F.sum("_copies").alias("_copies")
    )
    orders = moments.groupBy(key).agg(
        F.max_by(F.struct("_row", "_versions"), arrival).alias("_last"), F.max(arrival).alias(arrival),
        F.sum("_copies").alias("n_records"), F.sum("_versions").alias("n_versions"),
    )
    return orders.select(
        *[F.col(f"_last._row.{c}").alias(c) for c in columns], arrival, "n_records", "n_versions",
        F.col("_last._versions").alias("n_latest"),
    )
